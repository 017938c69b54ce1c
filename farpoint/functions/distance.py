"""Squared Euclidean distances to a small set of centres, as column expressions.

Centres are model parameters (k centres, or one centroid per category) and are
written into the plan as literals, so scoring a row is plain arithmetic inside
whole-stage code generation: no join, no shuffle, no Python.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import add
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from farpoint.functions.columns import col_of


#: Up to this many centres are unrolled into code; more are one literal that every row walks through.
MAX_INLINE_CENTRES = 512


def literal_rows(rows: list[dict], schema: str) -> Column:
    """A list of records as one constant column."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")


def key_type(keys: Sequence[object]) -> str:
    return "string" if isinstance(keys[0], str) else "int" if max(map(abs, keys)) < 1 << 31 else "bigint"


def sq_distance(cols: Sequence[str | Column], center: Sequence[float]) -> Column:
    """Sum over dimensions of (x_j - c_j)^2, unrolled."""
    if len(cols) != len(center):
        raise ValueError(f"centre has {len(center)} dimensions, rows have {len(cols)}")
    terms = []
    for c, v in zip(cols, center):
        diff = col_of(c) - F.lit(float(v))
        terms.append(diff * diff)
    return reduce(add, terms)


def nearest_struct(cols: Sequence[str | Column], centers: Sequence[tuple[object, Sequence[float]]]) -> Column:
    """struct(sq_distance, key) of the nearest centre.

    ``centers`` is a list of (key, vector).  The minimum of the structs orders by
    distance first and key second, so ties go to the smaller key (lower id, or
    the earlier string in code-point order).
    """
    if not centers:
        raise ValueError("no centres to score against")
    if len(centers) > MAX_INLINE_CENTRES:
        table = literal_rows([{"key": k, "center": [float(x) for x in v]} for k, v in centers],
                             f"key: {key_type([k for k, _ in centers])}, center: array<double>")
        return F.array_min(F.transform(table, lambda c: F.struct(
            reduce(add, [(col_of(x) - c["center"][j]) * (col_of(x) - c["center"][j]) for j, x in enumerate(cols)])
            .alias("sq_distance"), c["key"].alias("key"))))
    return F.array_min(F.array(*[
        F.struct(sq_distance(cols, vec).alias("sq_distance"), F.lit(key).alias("key"))
        for key, vec in centers]))


def array_sq_distance(arr: str | Column, center: Sequence[float]) -> Column:
    """Squared distance between an array<double> column and a literal centre."""
    a = col_of(arr)
    return sq_distance([a.getItem(i) for i in range(len(center))], center)
