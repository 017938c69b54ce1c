"""Choosing the number of clusters by silhouette.

For each k the model is fitted, the training rows are labelled by the
model's rule, and the exact squared-Euclidean silhouette and the cost are
computed in two passes (group statistics, then one aggregate).  Bisecting fits
of all k share their passes (see :mod:`farpoint.operators.bisecting`).  Fits of
k-means are independent Spark jobs over the same written rows, so they are
submitted from a small pool of driver threads and share the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators import bisecting
from farpoint.operators.clustering import (BISECTING, algorithm_name, assign, fit, labelled_centre_sq_distance,
                                           model_centres, vectorize)
from farpoint.operators.silhouette import group_statistics, with_silhouette
from farpoint.workspace import temporary_table

K_RANGE = tuple(range(3, 11))
# Session setting for how many fits of a sweep run at once.  Each running fit keeps its own
# deserialised copy of the training vectors, so memory grows with it.  Where all copies fit, 8 runs
# k = 3..10 at once.
SWEEP_PARALLELISM_CONF = "farpoint.sweep.parallelism"
DEFAULT_SWEEP_PARALLELISM = 2
SWEEP_SCHEMA = "k int, n_centers int, silhouette double, cost double"


@dataclass
class SweepPoint:
    k: int
    n_centers: int
    silhouette: float | None
    cost: float
    model: object


def score_model(df_vec: DataFrame, cols: Sequence[str], model) -> tuple[int, float | None, float]:
    """(n_centres, silhouette or None, cost) of a model on its training rows."""
    centres = model_centres(model)
    labelled = assign(df_vec, cols, model, "cluster")
    stats = group_statistics(labelled, cols, "cluster")
    if len(stats) < 2:
        cost = labelled.agg(F.sum(labelled_centre_sq_distance(cols, centres))).collect()[0][0]
        return len(centres), None, float(cost or 0.0)
    scored = with_silhouette(labelled, cols, "cluster", stats)
    row = scored.agg(F.avg("silhouette"), F.sum(labelled_centre_sq_distance(cols, centres))).collect()[0]
    return len(centres), float(row[0]), float(row[1])


def k_sweep(df_vec: DataFrame, cols: Sequence[str], algorithm: str, ks: Sequence[int] = K_RANGE,
            seed: int = 1, parallelism: int | None = None) -> list[SweepPoint]:
    """Fit and score each k; ``df_vec`` must hold the feature columns and ``features``."""
    algo = algorithm_name(algorithm)
    if algo == BISECTING:
        return bisecting_sweeps(df_vec, cols, ks, [seed])[seed]

    def one(k: int) -> SweepPoint:
        model = fit(df_vec, algo, k, seed)
        n_centers, sil, cost = score_model(df_vec, cols, model)
        return SweepPoint(k, n_centers, sil, cost, model)

    if parallelism is None:
        parallelism = int(df_vec.sparkSession.conf.get(SWEEP_PARALLELISM_CONF, str(DEFAULT_SWEEP_PARALLELISM)))
    workers = max(1, min(parallelism, len(ks)))
    if workers == 1:
        return [one(k) for k in ks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(one, ks))


def bisecting_sweeps(rows: DataFrame, cols: Sequence[str], ks: Sequence[int], seeds: Sequence[int]) -> dict[int, list[SweepPoint]]:
    """A bisecting sweep for each seed; the rows are read once for all of them in each round."""
    fits = [(k, seed) for seed in seeds for k in ks]
    sweeps = {seed: [] for seed in seeds}
    for (k, seed), own in zip(fits, bisecting.fit_table(rows, cols, fits), strict=True):
        model = bisecting.to_model(rows.sparkSession, own.tree)
        sweeps[seed].append(SweepPoint(k, len(own.tree.leaves()), own.silhouette, own.cost, model))
    return sweeps


def sweep_frame(spark: SparkSession, points: Sequence[SweepPoint]) -> DataFrame:
    return spark.createDataFrame([(p.k, p.n_centers, p.silhouette, p.cost) for p in points], SWEEP_SCHEMA)


class NoPositiveSilhouette(ValueError):
    """No k separates the rows."""


def best_k(scores: Sequence[tuple[int, float | None]]) -> tuple[int, float]:
    """Highest positive silhouette, ties to the smallest k; null and NaN never win."""
    best: tuple[int, float] | None = None
    for k, s in sorted(scores, key=lambda ks: ks[0]):
        if s is None or math.isnan(s) or s <= 0:
            continue
        if best is None or s > best[1]:
            best = (k, s)
    if best is None:
        raise NoPositiveSilhouette(f"no k has a positive silhouette: {sorted(scores)}")
    return best


def select_k_frame(sweep: DataFrame) -> DataFrame:
    """The chosen (k, silhouette) of a sweep table, as a one-row DataFrame; fails when none qualifies."""
    rows = sweep.select("k", "silhouette").collect()
    k, s = best_k([(int(r[0]), None if r[1] is None else float(r[1])) for r in rows])
    return sweep.sparkSession.createDataFrame([(k, s)], "k int, silhouette double")


@dataclass
class AutoClusterResult:
    k: int
    silhouette: float
    model: object
    sweep: list[SweepPoint]


def auto_cluster(df_vec: DataFrame, cols: Sequence[str], algorithm: str = BISECTING,
                 ks: Sequence[int] = K_RANGE, seed: int = 1, parallelism: int | None = None) -> AutoClusterResult:
    """Sweep k, keep the best; the winning model is the sweep's own fit (same rows, same seed)."""
    return best_of(k_sweep(df_vec, cols, algorithm, ks, seed, parallelism))


def best_of(points: list[SweepPoint]) -> AutoClusterResult:
    """The clustering that a sweep chooses."""
    k, s = best_k([(p.k, p.silhouette) for p in points])
    model = next(p.model for p in points if p.k == k)
    return AutoClusterResult(k, s, model, points)


@contextmanager
def training_vectors(df: DataFrame, cols: Sequence[str]) -> Iterator[DataFrame]:
    """The training rows with ``features``, written once as a table that goes when the block ends.

    The written table cuts the lineage (a lost executor re-reads files instead
    of recomputing versions and windows), every fit of a sweep reads the same
    partitions, and each MLlib fit keeps its own deserialised vectors while it
    iterates.
    """
    with temporary_table(df, "training-rows") as rows:
        yield vectorize(rows, cols)
