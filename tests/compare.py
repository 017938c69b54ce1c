"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _same(a, b, rel: float) -> bool:
    if hasattr(a, "__len__") and hasattr(b, "__len__") and not isinstance(a, str) and not isinstance(b, str):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    try:
        a_null = a_null or bool(pd.isna(a))
        b_null = b_null or bool(pd.isna(b))
    except (TypeError, ValueError):
        pass
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if hasattr(a, "year") and hasattr(b, "year"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return str(a) == str(b)


def assert_frames_match(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9) -> None:
    left = _normalise(spark_df.toPandas())
    right = _normalise(duck_df)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    keys = list(left.columns)

    def order(df):
        return df.assign(**{c: df[c].astype(str) for c in keys}).sort_values(keys).index

    left = left.loc[order(left)].reset_index(drop=True)
    right = right.loc[order(right)].reset_index(drop=True)
    for c in keys:
        for i, (a, b) in enumerate(zip(left[c].tolist(), right[c].tolist())):
            assert _same(a, b, rel), f"column {c} row {i}: {a!r} != {b!r}"


def sql_of(module_file: str, name: str) -> str:
    with open(os.path.join(os.path.dirname(module_file), f"{name}.sql")) as f:
        return f.read()
