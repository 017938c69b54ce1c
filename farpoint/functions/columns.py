"""Column-level helpers: feature validity and normalised category keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four flower lengths, in centimetres, in the order of the feature vector.
LENGTHS = ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]

# The string columns of the measurement tables, in schema order.
MEASUREMENT_STRINGS = ["specimen_tag", "species", "collector", "instrument", "soil", "notes"]

POS_INF = float("inf")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def is_finite(c: str | Column) -> Column:
    """True for a non-null, non-NaN, finite value; never null itself."""
    c = col_of(c)
    return F.coalesce(~F.isnan(c) & (F.abs(c) != F.lit(POS_INF)), F.lit(False))


def all_finite(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [is_finite(c) for c in cols])


def first_invalid_reason(cols: list[str]) -> Column:
    """'<column>:null|nan|infinite' for the first bad column, else 'valid'."""
    expr = F.when(F.lit(False), F.lit(None))
    for c in cols:
        col = F.col(c)
        expr = (expr.when(col.isNull(), F.lit(f"{c}:null"))
                    .when(F.isnan(col), F.lit(f"{c}:nan"))
                    .when(F.abs(col) == F.lit(POS_INF), F.lit(f"{c}:infinite")))
    return expr.otherwise(F.lit("valid"))


def normalized_key(c: str | Column) -> Column:
    """Trim surrounding white space and lower-case; accents are kept."""
    return F.lower(F.regexp_replace(col_of(c), r"^\s+|\s+$", ""))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000))
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the whole UTC hour holding an instant."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(col_of(ts)) / hour) * hour)
