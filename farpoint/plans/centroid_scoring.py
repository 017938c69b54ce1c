"""Scoring against fixed centres: the species centroids of training.

The centroids (one per normalised species spelling) are computed once by a
grouped aggregate over T, brought to the driver behind a size bound and
written into the scoring plans as literals.  Scoring S is then a narrow,
shuffle-free projection; only the per-group reports shuffle, and they
aggregate partially before the exchange so a hot site or day costs nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import LENGTHS, normalized_key, utc_date
from farpoint.functions.distance import literal_rows
from farpoint.operators.anomalies import (approx_quantiles, distance_statistics, quantile_rule, radius_rule,
                                          sigma_rule)
from farpoint.operators.centres import Centres, attach_nearest, collect_centres
from farpoint.plans.datasets import (centroid_table, latest_split, species_centres, species_centroid_table, training_set,
                                     with_species_key)
from farpoint.sources.tables import read_table
from farpoint.workspace import RunFolder, temporary_table

RADIUS = 2.0
N_SIGMA = 3.0
RADIUS_LADDER = [0.5, 1.0, 2.0, 4.0, 8.0]
QUANTILE_PROBABILITIES = [0.5, 0.9, 0.99, 0.999]


def score(df: DataFrame, centres: Centres) -> DataFrame:
    """Add sq_distance, distance and nearest_key (ties to the smaller key)."""
    return (attach_nearest(df, LENGTHS, centres, "nearest_key", "sq_distance")
            .withColumn("distance", F.sqrt("sq_distance")))


def scored_scoring_set(spark: SparkSession, data_dir: str, quarantine: RunFolder | None = None) -> DataFrame:
    """S scored against the species centroids; invalid latest versions optionally quarantined."""
    valid, invalid = latest_split(spark, data_dir, "new_measurements")
    if quarantine is not None:
        quarantine.write(invalid, "quarantine")
    return score(valid, species_centres(spark, data_dir))


def species_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the four lengths per normalised species over the training set."""
    return species_centroid_table(spark, data_dir).select("species_key", "n", *LENGTHS)


def nearest_center_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest squared distance from each scoring row to any species centroid."""
    return scored_scoring_set(spark, data_dir).select("record_id", "sq_distance", "distance", "nearest_key")


def radius_anomalies(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Scoring rows farther than ``radius`` cm from every centroid.

    Invalid latest versions go to a quarantine table; the anomalies are
    written as a table and returned from it.
    """
    run = RunFolder(spark, "radius_anomalies")
    scored = scored_scoring_set(spark, data_dir, quarantine=run)
    anomalies = radius_rule(scored, radius).select(
        "record_id", "site_id", "measured_at", *LENGTHS, "sq_distance", "distance")
    return run.write(anomalies, "anomalies")


def distance_stats(spark: SparkSession, data_dir: str, n_sigma: float = N_SIGMA) -> DataFrame:
    """n, mean and population sigma of the nearest-centroid distances, and the threshold."""
    return distance_statistics(scored_scoring_set(spark, data_dir), n_sigma)


def sigma_anomalies(spark: SparkSession, data_dir: str, n_sigma: float = N_SIGMA) -> DataFrame:
    """Scoring rows whose distance exceeds mean + n_sigma * sigma of the scoring set."""
    with temporary_table(scored_scoring_set(spark, data_dir).select("record_id", "distance"), "distances") as scored:
        anomalies = sigma_rule(scored, n_sigma).select("record_id", "distance", "threshold")
        return RunFolder(spark, "sigma_anomalies").write(anomalies, "anomalies")


def radius_sweep(spark: SparkSession, data_dir: str, radii: list[float] = RADIUS_LADDER) -> DataFrame:
    """Anomaly counts for a ladder of radii, from one pass over the scored rows."""
    scored = scored_scoring_set(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n_scored")]
    aggs += [F.count_if(F.col("sq_distance") > F.lit(r * r)).alias(f"_r{i}") for i, r in enumerate(radii)]
    counts = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(r)).alias("radius"), F.col(f"_r{i}").alias("n_anomalies"))
                     for i, r in enumerate(radii)])
    return (counts.select("n_scored", F.inline(rows))
                  .select("radius", "n_scored", "n_anomalies",
                          F.try_divide(F.col("n_anomalies"), F.col("n_scored")).alias("share")))


def _site_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites", ["site_id", "site_code", "region"])


def anomaly_counts_by_site(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Scored rows and radius anomalies per site, with the site's code and region."""
    scored = scored_scoring_set(spark, data_dir)
    per_site = scored.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("sq_distance") > F.lit(radius * radius)).alias("n_anomalies"))
    return (per_site.join(_site_dimension(spark, data_dir), "site_id", "left")
                    .select("site_id", "site_code", "region", "n_scored", "n_anomalies",
                            (F.col("n_anomalies") / F.col("n_scored")).alias("anomaly_rate")))


def anomaly_daily_counts(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Scored rows and radius anomalies per UTC day of measurement (event time)."""
    scored = scored_scoring_set(spark, data_dir)
    return scored.groupBy(utc_date("measured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("sq_distance") > F.lit(radius * radius)).alias("n_anomalies"))


def top_feature(centres: Centres, key_col: str = "nearest_key") -> "F.Column":
    """Name of the length whose squared gap to the nearest centre is largest (ties to the earlier)."""
    table = literal_rows([{"key": k, "center": vec} for k, vec in centres], "key: string, center: array<double>")
    centre = F.get(F.filter(table, lambda c: c["key"] == F.col(key_col)), 0)["center"]
    gaps = []
    for j, c in enumerate(LENGTHS):
        centre_j = F.get(centre, j)
        diff = F.col(c) - centre_j
        gaps.append(F.struct((diff * diff).alias("gap"), F.lit(-j).alias("order"), F.lit(c).alias("name")))
    return F.array_max(F.array(*gaps)).getField("name")


def anomaly_report(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Radius anomalies with site, nearest species and the length that strays most."""
    centres = species_centres(spark, data_dir)
    valid, _ = latest_split(spark, data_dir, "new_measurements")
    anomalies = radius_rule(score(valid, centres), radius)
    return (anomalies.withColumn("top_feature", top_feature(centres))
                     .join(_site_dimension(spark, data_dir), "site_id", "left")
                     .select("record_id", "site_code", "region", "species", "nearest_key", "sq_distance",
                             "top_feature"))


def training_outliers(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Training rows farther than ``radius`` from every species centroid (unit or sign slips)."""
    columns = ["record_id", "site_id", "species", *LENGTHS]
    with temporary_table(training_set(spark, data_dir).select(*columns), "training-rows") as train:
        centres = collect_centres(centroid_table(with_species_key(train)), "species_key", LENGTHS)
        outliers = radius_rule(score(train, centres), radius).select("record_id", "site_id", "sq_distance", "nearest_key")
        return RunFolder(spark, "training_outliers").write(outliers, "outliers")


def nearest_species_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each scoring row with the species of the nearest centroid, and whether it agrees."""
    scored = scored_scoring_set(spark, data_dir)
    agrees = F.coalesce(normalized_key("species") == F.col("nearest_key"), F.lit(False))
    return scored.select("record_id", "nearest_key", "sq_distance", agrees.alias("agrees"))


def within_species_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and mean squared distance of each species' rows to its own centroid."""
    rows = training_set(spark, data_dir).where(F.col("species").isNotNull())
    # The squared distances to a mean add up to n times the variances.
    spread = reduce(add, [F.var_pop(c) for c in LENGTHS])
    return (rows.groupBy(normalized_key("species").alias("species_key"))
                .agg(F.count(F.lit(1)).alias("n"), (F.count(F.lit(1)) * spread).alias("cost"))
                .withColumn("mean_sq_distance", F.col("cost") / F.col("n")))


def approx_distance_quantiles(spark: SparkSession, data_dir: str,
                              probabilities: list[float] = QUANTILE_PROBABILITIES) -> DataFrame:
    """Approximate quantiles of the nearest-centroid distance (rank error ~1e-4 * n)."""
    return approx_quantiles(scored_scoring_set(spark, data_dir), probabilities)


def quantile_threshold_anomalies(spark: SparkSession, data_dir: str, p: float = 0.99) -> DataFrame:
    """Scoring rows above the approximate 99th percentile of distance."""
    with temporary_table(scored_scoring_set(spark, data_dir).select("record_id", "distance"), "distances") as scored:
        anomalies = quantile_rule(scored, p).select("record_id", "distance", "threshold")
        return RunFolder(spark, "quantile_threshold_anomalies").write(anomalies, "anomalies")


def anomaly_rate_by_collector(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Scored rows and radius anomalies per collector (null collector is its own group).

    A collector with many anomalies often records in the wrong unit; collectors
    are heavily skewed, so the counts are pre-aggregated before the shuffle.
    """
    valid, _ = latest_split(spark, data_dir, "new_measurements",
                            ["record_id", "collector", "ingested_at", *LENGTHS])
    scored = score(valid, species_centres(spark, data_dir))
    return (scored.groupBy("collector")
                  .agg(F.count(F.lit(1)).alias("n_scored"),
                       F.count_if(F.col("sq_distance") > F.lit(radius * radius)).alias("n_anomalies"))
                  .withColumn("anomaly_rate", F.col("n_anomalies") / F.col("n_scored")))


def anomaly_persistence(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """How often a specimen flagged once is flagged again in later measurements.

    A high rate means an odd plant, a low one a slip in a single measurement.  The share over all
    specimens is kept in a side table.
    """
    run = RunFolder(spark, "anomaly_persistence")
    columns = ["record_id", "specimen_tag", "measured_at", "ingested_at", *LENGTHS]
    rows = training_set(spark, data_dir, columns).unionByName(latest_split(spark, data_dir, "new_measurements", columns)[0])
    scored = score(rows.where("specimen_tag is not null and measured_at is not null"), species_centres(spark, data_dir))
    flags = scored.select("specimen_tag", "measured_at", (F.col("sq_distance") > radius * radius).alias("flagged"))
    with temporary_table(flags, "specimen-flags") as flags:
        first = flags.where("flagged").groupBy("specimen_tag").agg(F.min("measured_at").alias("first_flagged_at"))
        later = (flags.join(first, "specimen_tag").where("measured_at > first_flagged_at")
                 .groupBy("specimen_tag", "first_flagged_at")
                 .agg(F.count(F.lit(1)).alias("n_later"), F.count_if("flagged").alias("n_later_flagged")))
        again = run.write(later.withColumn("repeat_rate", F.col("n_later_flagged") / F.col("n_later")), "specimens")
    run.write(again.agg(F.count(F.lit(1)).alias("n_specimens"),
                        F.avg((F.col("n_later_flagged") > 0).cast("int")).alias("flagged_again_share")), "share")
    return again
