"""How the features of each category vary together, learned without its odd rows.

A category's model is the mean and covariance of its typical rows.  Which rows are typical
depends on the model, so both are renewed in turn until no row changes sides.  Every round
is one grouped aggregate; what reaches the driver is one small matrix for each category
that holds a stated share of all rows, so there can be no more of them than that share allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.distance import sq_distance

#: A normal row of four features is farther than this only once in a thousand.
REACH = 18.47


@dataclass
class CategoryModel:
    key: str
    n: int
    mean: np.ndarray
    covariance: np.ndarray
    inverse: np.ndarray

    def distance(self, cols: Sequence[str]) -> Column:
        """Squared Mahalanobis distance of a row."""
        off = [F.col(c) - F.lit(float(m)) for c, m in zip(cols, self.mean, strict=True)]
        terms = [off[i] * off[j] * F.lit(float(self.inverse[i, j]) * (1 if i == j else 2))
                 for i in range(len(off)) for j in range(i, len(off))]
        return reduce(add, terms)

    def shift(self, cols: Sequence[str]) -> Column:
        """How far the sum of a row's features lies above the usual one, in standard deviations."""
        off = [F.col(c) - F.lit(float(m)) for c, m in zip(cols, self.mean, strict=True)]
        return reduce(add, off) / F.lit(float(np.sqrt(self.covariance.sum())))


def shift_of_typical(models: Sequence[CategoryModel], cols: Sequence[str], key: str, reach: float = REACH) -> Column:
    """Shift of a row against its own category; null without a model or beyond its reach."""
    own = F.lit(None).cast("double")
    for model in models:
        own = F.when((F.col(key) == model.key) & (model.distance(cols) <= reach), model.shift(cols)).otherwise(own)
    return own


def distance_to_own(models: Sequence[CategoryModel], cols: Sequence[str], key: str) -> Column:
    """Distance to the model of the row's own category; null without one."""
    own = F.lit(None).cast("double")
    for model in models:
        own = F.when(F.col(key) == model.key, model.distance(cols)).otherwise(own)
    return own


def nearest_model(models: Sequence[CategoryModel], cols: Sequence[str]) -> Column:
    """struct(distance, key) of the model that fits best; ties go to the smaller key, and without models both are null."""
    if not models:
        return F.struct(F.lit(None).cast("double").alias("distance"), F.lit(None).cast("string").alias("key"))
    return F.array_min(F.array(*[F.struct(m.distance(cols).alias("distance"), F.lit(m.key).alias("key")) for m in models]))


def _moments(rows: DataFrame, cols: Sequence[str], key: str) -> dict[str, tuple]:
    """Per category: a mark of which rows these are, their number, mean and covariance."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    found = rows.groupBy(key).agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("_row")), *[F.avg(c) for c in cols],
                                  *[F.covar_samp(a, b) for a, b in pairs]).collect()  # a row for each modelled category
    out = {}
    for name, n, mark, *values in found:
        covariance = np.zeros((len(cols), len(cols)))
        if n > 1:
            upper = np.triu_indices(len(cols))
            covariance[upper] = values[len(cols):]
            covariance = covariance + np.triu(covariance, 1).T
        out[name] = ((n, mark), n, np.array(values[:len(cols)]), covariance)
    return out


def fit_models(rows: DataFrame, cols: Sequence[str], key: str, row_id: str, least_share: float = 0.01, first_reach: float = 2.0,
               reach: float = REACH, rounds: int = 50) -> list[CategoryModel]:
    """Models of the categories with at least ``least_share`` of the rows, by key.

    Rows with a null category count for nothing.  At first a category's typical rows lie within ``first_reach`` of its
    median; later all its rows with a squared Mahalanobis distance of at most ``reach``.  A category whose features don't vary
    independently has no model.  ``rows`` is read once a round, so pass a written table.
    """
    rows = rows.where(F.col(key).isNotNull()).withColumn("_row", F.col(row_id))
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    large = [r[key] for r in sizes.where(F.col("n") >= least_share * total).collect()] if total else []
    if not large:
        return []
    rows = rows.where(F.col(key).isin(large))
    medians = {r[0]: r[1:] for r in rows.groupBy(key).agg(*[F.median(c) for c in cols]).collect()}
    near = reduce(lambda rest, m: F.when(F.col(key) == m[0], sq_distance(cols, m[1]) <= first_reach ** 2).otherwise(rest),
                  medians.items(), F.lit(False))
    known, models = {}, {}
    for _ in range(rounds + 1):
        moments = _moments(rows.where(near), cols, key)
        marks = {name: own[0] for name, own in moments.items()}
        models = {name: CategoryModel(name, n, mean, c, np.linalg.inv(c)) for name, (_, n, mean, c) in moments.items()
                  if np.isfinite(c).all() and np.linalg.matrix_rank(c, hermitian=True) == len(cols)}
        if marks == known:
            break
        known = marks
        near = F.coalesce(distance_to_own(list(models.values()), cols, key) <= reach, F.lit(False))
    return [models[name] for name in sorted(models)]
