"""Exact silhouette on squared Euclidean distance in two passes.

For a row x and a group C with n rows, mean centre m and per-dimension
population variances v_j, the mean squared distance from x to C's rows is
D(x, C) = |x - m|^2 + sum_j v_j.  So the silhouette needs only per-group
statistics (one grouped aggregate, pre-aggregated on the map side, so a hot
group costs nothing extra) and one more pass over the rows:

    a = D(x, own) * n_own / (n_own - 1)      (s = 0 when n_own = 1)
    b = min over other groups of D(x, C)
    s = (b - a) / max(a, b)                   (0 when a = b)

The group statistics are a model with one entry per group and are written
into the plan as literals, behind the same size bound as centres.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.distance import MAX_INLINE_CENTRES, key_type, literal_rows, sq_distance
from farpoint.operators.centres import MAX_DRIVER_CENTRES


@dataclass
class GroupStats:
    label: object
    n: int
    mean: list[float]
    spread: float  # sum of per-dimension population variances


def group_statistics(df: DataFrame, cols: Sequence[str], label: str) -> list[GroupStats]:
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)]
    aggs += [F.var_pop(c).alias(f"_v{i}") for i, c in enumerate(cols)]
    rows = (df.where(F.col(label).isNotNull()).groupBy(label).agg(*aggs)
              .limit(MAX_DRIVER_CENTRES + 1).collect())
    if len(rows) > MAX_DRIVER_CENTRES:
        raise ValueError(f"silhouette over more than {MAX_DRIVER_CENTRES} groups is not supported")
    d = len(cols)
    stats = [GroupStats(r[0], int(r[1]), [float(r[2 + i]) for i in range(d)],
                        float(sum(r[2 + d + i] for i in range(d)))) for r in rows]
    stats.sort(key=lambda g: g.label)
    return stats


def _partial_terms(cols: Sequence[str], label: str, stats: list[GroupStats]) -> tuple[Column, Column, Column]:
    """(own a or null, own group size or null, struct(d, key) of the nearest other group) over ``stats``."""
    lab = F.col(label)
    if len(stats) > MAX_INLINE_CENTRES:
        return _walked_terms(cols, lab, stats)
    own_a: Column = F.lit(None).cast("double")
    own_n: Column = F.lit(None).cast("long")
    others = []
    for g in stats:
        dist = sq_distance(cols, g.mean) + F.lit(g.spread)
        a_val = dist * F.lit(g.n / (g.n - 1)) if g.n > 1 else F.lit(0.0)
        own_a = F.when(lab == F.lit(g.label), a_val).otherwise(own_a)
        own_n = F.when(lab == F.lit(g.label), F.lit(g.n)).otherwise(own_n)
        others.append(F.struct(F.when(lab == F.lit(g.label), F.lit(float("inf"))).otherwise(dist).alias("d"),
                               F.lit(g.label).alias("key")))
    return own_a, own_n, F.array_min(F.array(*others))


def _walked_terms(cols: Sequence[str], lab: Column, stats: list[GroupStats]) -> tuple[Column, Column, Column]:
    """The same terms from one literal that each row walks through, for many groups."""
    groups = literal_rows([{"label": g.label, "n": g.n, "mean": g.mean, "spread": g.spread} for g in stats],
                          f"label: {key_type([g.label for g in stats])}, n: bigint, mean: array<double>, spread: double")

    def distance(g: Column) -> Column:
        return reduce(add, [(F.col(c) - g["mean"][j]) * (F.col(c) - g["mean"][j]) for j, c in enumerate(cols)]) + g["spread"]

    own = F.filter(groups, lambda g: g["label"] == lab)
    own_a = F.transform(own, lambda g: F.when(g["n"] > 1, distance(g) * (g["n"] / (g["n"] - 1))).otherwise(0.0))
    nearest = F.array_min(F.transform(groups, lambda g: F.struct(
        F.when(g["label"] == lab, float("inf")).otherwise(distance(g)).alias("d"), g["label"].alias("key"))))
    return F.get(own_a, 0), F.get(own, 0)["n"], nearest


def _finish(scored: DataFrame) -> DataFrame:
    a, b = F.col("_a"), F.col("_b.d")
    s = (F.when(F.col("_n_own") <= 1, F.lit(0.0))
          .when(a == b, F.lit(0.0))
          .otherwise((b - a) / F.greatest(a, b)))
    return (scored.withColumn("silhouette", s)
                  .withColumn("nearest_other", F.col("_b.key"))
                  .drop("_a", "_b", "_n_own"))


def with_silhouette(df: DataFrame, cols: Sequence[str], label: str, stats: list[GroupStats] | None = None) -> DataFrame:
    """Append ``silhouette`` (per row) and ``nearest_other`` (the group giving b).

    Rows with a null label are dropped.  Fails with fewer than two groups.  The
    statistics of all groups are literals, so this is one projection.
    """
    stats = stats if stats is not None else group_statistics(df, cols, label)
    if len(stats) < 2:
        raise ValueError(f"silhouette needs at least two groups, found {len(stats)}")
    own_a, own_n, nearest = _partial_terms(cols, label, stats)
    return _finish(df.where(F.col(label).isNotNull()).withColumn("_a", own_a).withColumn("_n_own", own_n)
                     .withColumn("_b", nearest))


def silhouette_summary(df: DataFrame, cols: Sequence[str], label: str,
                       stats: list[GroupStats] | None = None) -> DataFrame:
    """One row: n_rows, n_labels, silhouette (mean over rows with a label)."""
    stats = stats if stats is not None else group_statistics(df, cols, label)
    scored = with_silhouette(df, cols, label, stats)
    return scored.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.lit(len(stats)).alias("n_labels"),
                      F.avg("silhouette").alias("silhouette"))
