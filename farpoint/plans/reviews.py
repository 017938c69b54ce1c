"""Reviewing the shipped clustering: would another seed, or yearly retraining, have changed its verdicts?"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import LENGTHS, all_finite, utc_date
from farpoint.functions.distance import nearest_struct
from farpoint.operators.clustering import BISECTING, assign_by_tree, centres_frame, model_centres
from farpoint.operators.selection import (K_RANGE, AutoClusterResult, NoPositiveSilhouette, SweepPoint, best_of, bisecting_sweeps, k_sweep,
                                          training_vectors)
from farpoint.operators.versions import distinct_versions, latest_versions
from farpoint.plans.datasets import training_set
from farpoint.plans.models import agreement
from farpoint.sources.tables import read_table
from farpoint.workspace import RunFolder

SEEDS = (1, 2, 3, 4, 5)
RADIUS = 2.0
VERSION = ["record_id", "ingested_at", *LENGTHS]


def _choice(points: list[SweepPoint]) -> AutoClusterResult | None:
    try:
        return best_of(points)
    except NoPositiveSilhouette:
        return None


def cluster_stability(spark: SparkSession, data_dir: str, seeds: Sequence[int] = SEEDS) -> DataFrame:
    """Chosen k, its silhouette and the agreement of labels with the first seed's, for each seed.

    Agreement is the adjusted Rand index over all training rows.  All seeds' labels are counted in one pass.
    """
    run = RunFolder(spark, "cluster_stability")
    with training_vectors(training_set(spark, data_dir, VERSION), LENGTHS) as vectors:
        chosen = {seed: _choice(points) for seed, points in bisecting_sweeps(vectors, LENGTHS, K_RANGE, seeds).items()}
        found = [seed for seed in seeds if chosen[seed]]
        shared = {}
        if chosen[seeds[0]]:
            labelled = vectors
            for seed in found:
                labelled = assign_by_tree(labelled, chosen[seed].model, f"label_{seed}")
            pairs = F.array(*[F.struct(F.lit(seed).alias("seed"), F.col(f"label_{seed}").alias("cluster"),
                                       F.col(f"label_{seeds[0]}").cast("string").alias("species_key")) for seed in found])
            cells = run.write(labelled.select(F.inline(pairs)).groupBy("seed", "cluster", "species_key")
                              .agg(F.count(F.lit(1)).alias("n")), "label_pairs")
            shared = {seed: agreement(cells.where(F.col("seed") == seed)).first()["adjusted_rand"] for seed in found}
    rows = [(seed, best and best.k, best and best.silhouette, shared.get(seed)) for seed, best in chosen.items()]
    return run.write(spark.createDataFrame(rows, "seed int, k int, silhouette double, agreement double"), "seeds")


def retrain_backtest(spark: SparkSession, data_dir: str, radius: float = RADIUS, run: RunFolder | None = None) -> DataFrame:
    """What the shipped job would have reported each year, if retrained at its start on the rows received by then.

    One row per UTC year in which versions were scored.  ``n_changed`` counts those that last year's model
    judges otherwise.  A year without training rows, or whose rows don't separate, has no model: what depends
    on it is null.  Each year's centres are written.
    """
    run = run or RunFolder(spark, "retrain_backtest")
    year = F.year(utc_date("ingested_at"))
    versions = distinct_versions(read_table(spark, data_dir, "new_measurements", VERSION)).where(all_finite(LENGTHS))
    scored = run.write(versions.withColumn("year", year), "versions")
    years = sorted(r["year"] for r in scored.select("year").distinct().collect())  # one row a year

    sizes, k, far = {}, {}, {}
    for y in sorted({*years, *(y - 1 for y in years)}):
        start = F.lit(datetime(y, 1, 1, tzinfo=timezone.utc))
        known = latest_versions(read_table(spark, data_dir, "measurements", VERSION).where(F.col("ingested_at") < start))
        with training_vectors(known.where(all_finite(LENGTHS)), LENGTHS) as vectors:
            sizes[y] = vectors.count()
            best = _choice(k_sweep(vectors, LENGTHS, BISECTING)) if sizes[y] else None
        if best:
            centres = model_centres(best.model)
            run.write(centres_frame(spark, centres), f"centres/year={y}")
            k[y], far[y] = best.k, nearest_struct(LENGTHS, centres)["sq_distance"] > radius * radius

    none = F.lit(None).cast("boolean")
    now = F.coalesce(none, *[F.when(F.col("year") == y, far[y]) for y in years if y in far])
    before = F.coalesce(none, *[F.when(F.col("year") == y, far[y - 1]) for y in years if y - 1 in far])
    counts = (scored.select("year", now.alias("now"), before.alias("before")).groupBy("year")
              .agg(F.count(F.lit(1)).alias("n_scored"), F.sum(F.col("now").cast("long")).alias("n_anomalies"),
                   F.sum((F.col("now") != F.col("before")).cast("long")).alias("n_changed")))
    models = spark.createDataFrame([(y, sizes[y], k.get(y)) for y in years], "year int, n_train long, k int")
    return run.write(counts.join(models, "year").select("year", "n_train", "n_scored", "k", "n_anomalies", "n_changed"), "years")
