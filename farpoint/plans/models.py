"""Clustering jobs on the training measurements (four unscaled lengths).

T is written once per job as a table in the shared folder and read back
vectorised, so every fit of a sweep reads the same partitions and a lost
executor re-reads files.  Model fits are MLlib's; labels, costs and
silhouettes are literal expressions over those rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import LENGTHS, normalized_key
from farpoint.operators.clustering import (BISECTING, KMEANS, assign, assign_by_tree, assign_nearest, centres_frame,
                                           fit, model_centres, save_model)
from farpoint.operators.per_group import auto_cluster_groups
from farpoint.operators.selection import (K_RANGE, auto_cluster, best_k, k_sweep, select_k_frame, sweep_frame,
                                          training_vectors)
from farpoint.plans.datasets import training_set
from farpoint.workspace import RunFolder, temporary_table

FIT_K = 6


def _training_vectors(spark: SparkSession, data_dir: str):
    train = training_set(spark, data_dir, ["record_id", "ingested_at", "site_id", "species", *LENGTHS])
    return training_vectors(train, LENGTHS)


def _centre_sizes(spark: SparkSession, labelled: DataFrame, model) -> DataFrame:
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return (centres_frame(spark, model_centres(model)).join(sizes, "cluster", "left")
            .select("cluster", "center", F.coalesce("size", F.lit(0)).cast("long").alias("size")))


def _fit_and_describe(spark: SparkSession, data_dir: str, algorithm: str, k: int, job: str) -> DataFrame:
    run = RunFolder(spark, job)
    with _training_vectors(spark, data_dir) as vec:
        model = fit(vec, algorithm, k)
        save_model(model, run.table_path("model"))
        labelled = assign(vec, LENGTHS, model, "cluster")
        return run.write(_centre_sizes(spark, labelled, model), "centres")


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = FIT_K) -> DataFrame:
    """k-means (seed 1) on T: centres with the number of rows nearest to each; the model is saved."""
    return _fit_and_describe(spark, data_dir, KMEANS, k, "kmeans_fit")


def bisecting_fit(spark: SparkSession, data_dir: str, k: int = FIT_K) -> DataFrame:
    """Bisecting k-means (seed 1) on T: leaf centres with their sizes; the model is saved."""
    return _fit_and_describe(spark, data_dir, BISECTING, k, "bisecting_fit")


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = FIT_K, run: RunFolder | None = None) -> DataFrame:
    """Label each scoring row with the nearest centre of the saved k-means model."""
    from farpoint.plans.datasets import scoring_set
    run = run or RunFolder(spark, "kmeans_assign")
    with _training_vectors(spark, data_dir) as vec:
        model = fit(vec, KMEANS, k)
        save_model(model, run.table_path("model"))
    scored = assign_nearest(scoring_set(spark, data_dir), LENGTHS, model_centres(model), "cluster", "sq_distance")
    return scored.select("record_id", "cluster", "sq_distance")


def bisecting_assign(spark: SparkSession, data_dir: str, k: int = FIT_K, run: RunFolder | None = None) -> DataFrame:
    """Tree-descent label and nearest-leaf label of each scoring row under the saved bisecting model."""
    from farpoint.operators.clustering import vectorize
    from farpoint.plans.datasets import scoring_set
    run = run or RunFolder(spark, "bisecting_assign")
    with _training_vectors(spark, data_dir) as vec:
        model = fit(vec, BISECTING, k)
        save_model(model, run.table_path("model"))
    rows = vectorize(scoring_set(spark, data_dir, ["record_id", "ingested_at", *LENGTHS]), LENGTHS)
    tree = assign_by_tree(rows, model, "cluster")
    both = assign_nearest(tree, LENGTHS, model_centres(model), "nearest_cluster", "_sq")
    return both.select("record_id", "cluster", "nearest_cluster")


def silhouette(spark: SparkSession, data_dir: str, k: int = FIT_K) -> DataFrame:
    """Squared-Euclidean silhouette of T labelled by its k-means model (nearest centre)."""
    from farpoint.operators.silhouette import silhouette_summary
    with _training_vectors(spark, data_dir) as vec:
        model = fit(vec, KMEANS, k)
        labelled = assign(vec, LENGTHS, model, "cluster")
        row = silhouette_summary(labelled, LENGTHS, "cluster").collect()[0]
    return spark.createDataFrame([(row["n_rows"], row["n_labels"], row["silhouette"])],
                                 "n_rows long, n_clusters int, silhouette double")


def _sweep(spark: SparkSession, data_dir: str, algorithm: str, job: str) -> DataFrame:
    run = RunFolder(spark, job)
    with _training_vectors(spark, data_dir) as vec:
        points = k_sweep(vec, LENGTHS, algorithm, K_RANGE)
    return run.write(sweep_frame(spark, points), "sweep")


def k_sweep_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisecting k-means for k = 3..10 on T: centres returned, silhouette and cost per k."""
    return _sweep(spark, data_dir, BISECTING, "k_sweep_bisecting")


def k_sweep_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means for k = 3..10 on T: centres returned, silhouette and cost per k."""
    return _sweep(spark, data_dir, KMEANS, "k_sweep_kmeans")


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k with the highest positive silhouette of the bisecting sweep (ties to the smaller k)."""
    return select_k_frame(k_sweep_bisecting(spark, data_dir))


def auto_cluster_labels(spark: SparkSession, data_dir: str, algorithm: str, job: str,
                        extra: Sequence[str] = ()) -> DataFrame:
    """Labels of T under the auto-clustered model, with k and the number of centres.

    The sweep scores and the chosen model's centres are written beside the labels.
    """
    run = RunFolder(spark, job)
    with _training_vectors(spark, data_dir) as vec:
        result = auto_cluster(vec, LENGTHS, algorithm)
        run.write(sweep_frame(spark, result.sweep), "sweep")
        centres = model_centres(result.model)
        run.write(centres_frame(spark, centres), "centres")
        labelled = assign(vec, LENGTHS, result.model, "cluster")
        out = labelled.select("record_id", "cluster", F.lit(result.k).alias("k"),
                              F.lit(len(centres)).alias("n_centers"), *extra)
        return run.write(out, "labels")


def auto_cluster_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose k in 3..10 by silhouette, fit bisecting k-means and label every training row."""
    return auto_cluster_labels(spark, data_dir, BISECTING, "auto_cluster_bisecting")


def auto_cluster_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose k in 3..10 by silhouette, fit k-means and label every training row (nearest centre)."""
    return auto_cluster_labels(spark, data_dir, KMEANS, "auto_cluster_kmeans")


def _bisecting_labels_with_species(spark: SparkSession, data_dir: str) -> DataFrame:
    return auto_cluster_labels(spark, data_dir, BISECTING, "auto_cluster_bisecting",
                               extra=("species", *LENGTHS))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, feature means and ranges, and main species of each auto-clustered group."""
    return profile(_bisecting_labels_with_species(spark, data_dir))


def profile(labels: DataFrame) -> DataFrame:
    """The same of any rows with a ``cluster``, a species and the lengths."""
    labels = labels.withColumn("species_key", normalized_key("species"))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"mean_{c}") for c in LENGTHS]
    aggs += [F.min("sepal_length_cm").alias("min_sepal_length_cm"),
             F.max("sepal_length_cm").alias("max_sepal_length_cm"),
             F.min("petal_length_cm").alias("min_petal_length_cm"),
             F.max("petal_length_cm").alias("max_petal_length_cm")]
    measured = labels.groupBy("cluster").agg(*aggs)
    counts = (labels.where(F.col("species_key").isNotNull()).groupBy("cluster", "species_key")
                    .agg(F.count(F.lit(1)).alias("_c")))
    # Largest count first, then the smaller key: the minimum of (-count, key).
    top = counts.groupBy("cluster").agg(F.min(F.struct((-F.col("_c")).alias("neg"), F.col("species_key")
                                                        .alias("key"))).alias("_top"))
    return (measured.join(top, "cluster", "left")
            .select("cluster", "n", *[f"mean_{c}" for c in LENGTHS], "min_sepal_length_cm",
                    "max_sepal_length_cm", "min_petal_length_cm", "max_petal_length_cm",
                    F.col("_top.key").alias("top_species"),
                    (-F.col("_top.neg") / F.col("n")).alias("top_share")))


def species_cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per (auto-clustered label, normalised species) pair; null species is its own group."""
    labels = _bisecting_labels_with_species(spark, data_dir)
    return labels.groupBy("cluster", normalized_key("species").alias("species_key")).agg(
        F.count(F.lit(1)).alias("n"))


def agreement(crosstab: DataFrame) -> DataFrame:
    """Purity and adjusted Rand index of a (cluster, species_key, n) contingency table."""
    cells = crosstab.where(F.col("species_key").isNotNull())

    def choose2(c):
        return c * (c - 1) / 2.0

    rows = cells.groupBy("cluster").agg(F.sum("n").alias("a"), F.max("n").alias("top"))
    cols = cells.groupBy("species_key").agg(F.sum("n").alias("b"))
    total = cells.agg(F.sum("n").alias("N"), F.sum(choose2(F.col("n"))).alias("sum_nij")).collect()[0]
    row_stats = rows.agg(F.count(F.lit(1)).alias("n_clusters"), F.sum(choose2(F.col("a"))).alias("sum_a"),
                         F.sum("top").alias("sum_top")).collect()[0]
    col_stats = cols.agg(F.count(F.lit(1)).alias("n_species"), F.sum(choose2(F.col("b"))).alias("sum_b")).collect()[0]
    n = int(total["N"] or 0)
    spark = crosstab.sparkSession
    if n == 0:
        return spark.createDataFrame([(0, 0, 0, None, None)], "n_rows long, n_clusters int, n_species int, "
                                                               "purity double, adjusted_rand double")
    sum_a, sum_b, sum_nij = float(row_stats["sum_a"]), float(col_stats["sum_b"]), float(total["sum_nij"])
    expected = sum_a * sum_b / (n * (n - 1) / 2.0) if n > 1 else 0.0
    denominator = 0.5 * (sum_a + sum_b) - expected
    ari = (sum_nij - expected) / denominator if denominator != 0 else None
    purity = float(row_stats["sum_top"]) / n
    return spark.createDataFrame([(n, int(row_stats["n_clusters"]), int(col_stats["n_species"]), purity, ari)],
                                 "n_rows long, n_clusters int, n_species int, purity double, adjusted_rand double")


def cluster_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purity and adjusted Rand index between auto-clustered labels and recorded species."""
    return agreement(species_cluster_crosstab(spark, data_dir))


SITE_MIN_ROWS = 500
SAMPLE_FRACTION = 0.2


def cluster_per_site(spark: SparkSession, data_dir: str, min_rows: int = SITE_MIN_ROWS) -> DataFrame:
    """Independent bisecting auto-clustering of every site with at least ``min_rows`` training rows.

    A site where no k scores positive gets null k and silhouette.
    """
    run = RunFolder(spark, "cluster_per_site")
    train = training_set(spark, data_dir, ["record_id", "ingested_at", "site_id", *LENGTHS])
    with temporary_table(train.select("record_id", "site_id", *LENGTHS), "site-rows") as rows:
        # One number for each site that gets a model of its own.
        sizes = dict(rows.groupBy("site_id").count().where(F.col("count") >= min_rows).collect())
        found = auto_cluster_groups(rows, "site_id", "record_id", LENGTHS, sizes)
    chosen = [(site, sizes[site], best and best.k, best and best.silhouette) for site, best in found.items()]
    return run.write(spark.createDataFrame(chosen, "site_id long, n_rows long, k int, silhouette double"), "per_site")


def sampled_k_sweep(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                    algorithm: str = BISECTING, seed: int = 1) -> DataFrame:
    """Choose k on a random ``fraction`` of T, then fit once on all of T.

    One row per k: the sample's silhouette and centres; the chosen row also
    carries the full fit's number of centres and silhouette on all rows.
    """
    run = RunFolder(spark, "sampled_k_sweep")
    with _training_vectors(spark, data_dir) as vec:
        with training_vectors(vec.select(*LENGTHS).sample(fraction=fraction, seed=seed), LENGTHS) as sample:
            n_rows, n_sample = vec.count(), sample.count()
            points = k_sweep(sample, LENGTHS, algorithm, K_RANGE)
        k, _ = best_k([(p.k, p.silhouette) for p in points])
        (full,) = k_sweep(vec, LENGTHS, algorithm, [k])
        save_model(full.model, run.table_path("model"))
    rows = [(p.k, n_sample, p.n_centers, p.silhouette, p.k == k, n_rows if p.k == k else None,
             full.n_centers if p.k == k else None, full.silhouette if p.k == k else None) for p in points]
    schema = ("k int, sample_rows long, n_centers int, silhouette double, chosen boolean, full_rows long, "
              "full_n_centers int, full_silhouette double")
    return run.write(spark.createDataFrame(rows, schema), "sweep")
