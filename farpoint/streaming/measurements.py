"""Streaming jobs over arriving measurement versions.

Sources are file streams; the registered jobs point them at a table file so
the whole table arrives (as one batch).  Fixed centres (species centroids,
or a saved k-means model) are computed before the stream starts and stay
fixed.

Every job writes per micro-batch: the versions first seen in the batch (see
:func:`farpoint.streaming.common.first_seen_versions`) and what derives from
them.  Aggregates are written as per-batch deltas (counts and sums) and
summed when read, so a late row simply adds to its hour or day, a replayed
batch overwrites its own delta, and no state store has to hold old keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import LENGTHS, all_finite, utc_date, utc_hour_start
from farpoint.operators.centres import Centres, attach_nearest
from farpoint.plans.datasets import MEASUREMENT_COLUMNS, species_centres
from farpoint.streaming.common import (batch_writer, prepare_output, read_batches, run_available,
                                       start_versions, table_stream)
from farpoint.workspace import RunFolder

RADIUS = 2.0
LATE_DAYS = 7.0


def _score(df: DataFrame, centres: Centres, key_name: str = "nearest_key") -> DataFrame:
    return attach_nearest(df, LENGTHS, centres, key_name, "sq_distance")


def _valid(df: DataFrame) -> DataFrame:
    return df.where(all_finite(LENGTHS))


# -- landing the stream ------------------------------------------------------------------------------

def start_dedup(stream: DataFrame, root: str, checkpoint: str):
    """Land each record version once in ``<root>/versions`` (all columns)."""
    return start_versions(stream, {"versions": lambda new: new.select(*MEASUREMENT_COLUMNS)}, root, checkpoint)


def stream_dedup_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the measurement stream with each (record_id, ingested_at) exactly once."""
    run = RunFolder(spark, "stream_dedup_measurements")
    run_available(start_dedup(table_stream(spark, data_dir, "measurements"), run.path,
                              run.table_path("checkpoint")))
    return read_batches(spark, run.table_path("versions")).select(*MEASUREMENT_COLUMNS)


def late_versions(new: DataFrame, late_days: float = LATE_DAYS) -> DataFrame:
    lag = (F.unix_micros("ingested_at") - F.unix_micros("measured_at")) / F.lit(86_400_000_000.0)
    return (new.where(F.col("measured_at").isNotNull())
               .select("record_id", "site_id", "measured_at", "ingested_at", lag.alias("lag_days"))
               .where(F.col("lag_days") > F.lit(late_days)))


def start_late_arrivals(stream: DataFrame, root: str, checkpoint: str, late_days: float = LATE_DAYS):
    return start_versions(stream, {"late": lambda new: late_versions(new, late_days)}, root, checkpoint)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record versions ingested more than seven days after they were measured."""
    run = RunFolder(spark, "stream_late_arrivals")
    run_available(start_late_arrivals(table_stream(spark, data_dir, "measurements"), run.path,
                                      run.table_path("checkpoint")))
    return read_batches(spark, run.table_path("late")).drop("batch_id")


# -- scoring the stream ------------------------------------------------------------------------------

def start_scoring(stream: DataFrame, centres: Centres, root: str, checkpoint: str, radius: float = RADIUS,
                  key_name: str = "nearest_key", keep_all: bool = False):
    """Score each first-seen valid version; write anomalies (or all scored rows) and quarantine invalid ones."""
    def scored(new: DataFrame) -> DataFrame:
        rows = _score(_valid(new), centres, key_name)
        return rows if keep_all else rows.where(F.col("sq_distance") > F.lit(radius * radius))

    def quarantine(new: DataFrame) -> DataFrame:
        return new.where(~all_finite(LENGTHS))

    return start_versions(stream, {"scored": scored, "quarantine": quarantine}, root, checkpoint)


def stream_score_anomalies(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Arriving scoring versions beyond ``radius`` of every species centroid."""
    run = RunFolder(spark, "stream_score_anomalies")
    centres = species_centres(spark, data_dir)
    run_available(start_scoring(table_stream(spark, data_dir, "new_measurements"), centres, run.path,
                                run.table_path("checkpoint"), radius))
    return read_batches(spark, run.table_path("scored")).select(
        "record_id", "ingested_at", "site_id", "sq_distance", "nearest_key")


def stream_cluster_assign(spark: SparkSession, data_dir: str, k: int = 6, run: RunFolder | None = None) -> DataFrame:
    """Arriving scoring versions labelled by a saved k-means model's nearest centre."""
    from farpoint.operators.clustering import KMEANS, fit, load_model, model_centres, save_model
    from farpoint.operators.selection import training_vectors
    from farpoint.plans.datasets import training_set
    run = run or RunFolder(spark, "stream_cluster_assign")
    with training_vectors(training_set(spark, data_dir, ["record_id", "ingested_at", *LENGTHS]), LENGTHS) as vec:
        save_model(fit(vec, KMEANS, k), run.table_path("model"))
    centres = model_centres(load_model(run.table_path("model"), KMEANS))
    run_available(start_scoring(table_stream(spark, data_dir, "new_measurements"), centres, run.path,
                                run.table_path("checkpoint"), key_name="cluster", keep_all=True))
    return read_batches(spark, run.table_path("scored")).select(
        "record_id", "ingested_at", F.col("cluster").cast("int").alias("cluster"), "sq_distance")


# -- aggregates as per-batch deltas ------------------------------------------------------------------

def hourly_deltas(new: DataFrame, centres: Centres, radius: float = RADIUS) -> DataFrame:
    scored = _score(_valid(new).where(F.col("measured_at").isNotNull()), centres)
    return scored.groupBy(utc_hour_start("measured_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("sq_distance") > F.lit(radius * radius)).alias("n_anomalies"))


def start_hourly_counts(stream: DataFrame, centres: Centres, root: str, checkpoint: str, radius: float = RADIUS):
    return start_versions(stream, {"hourly": lambda new: hourly_deltas(new, centres, radius)}, root, checkpoint)


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current counts per hour: the sum of every batch's delta."""
    return read_batches(spark, f"{root}/hourly").groupBy("window_start").agg(
        F.sum("n_scored").alias("n_scored"), F.sum("n_anomalies").alias("n_anomalies"))


def stream_anomaly_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored versions and radius anomalies per UTC hour of measurement; late rows add to their hour."""
    run = RunFolder(spark, "stream_anomaly_counts_hourly")
    centres = species_centres(spark, data_dir)
    run_available(start_hourly_counts(table_stream(spark, data_dir, "new_measurements"), centres, run.path,
                                      run.table_path("checkpoint")))
    return hourly_counts(spark, run.path)


def site_day_deltas(new: DataFrame) -> DataFrame:
    rows = _valid(new).where(F.col("measured_at").isNotNull())
    return rows.groupBy("site_id", utc_date("measured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"sum_{c}") for c in LENGTHS])


def site_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    totals = read_batches(spark, f"{root}/site_day").groupBy("site_id", "day").agg(
        F.sum("n").alias("n"), *[F.sum(f"sum_{c}").alias(f"sum_{c}") for c in LENGTHS])
    return totals.select("site_id", "day", "n", *[(F.col(f"sum_{c}") / F.col("n")).alias(f"mean_{c}")
                                                  for c in LENGTHS])


def stream_site_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and mean lengths per site and UTC day of measurement."""
    run = RunFolder(spark, "stream_site_daily_summary")
    run_available(start_versions(table_stream(spark, data_dir, "measurements"), {"site_day": site_day_deltas},
                                 run.path, run.table_path("checkpoint")))
    return site_daily_summary(spark, run.path)


def new_species_deltas(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Per species text absent from ``known``: first arrival, its smallest record and the row count."""
    unseen = rows.where(F.col("species").isNotNull()).join(known, "species", "left_anti")
    return unseen.groupBy("species").agg(
        F.min(F.struct("ingested_at", "record_id")).alias("_first"), F.count(F.lit(1)).alias("n_rows"))


def start_new_species(stream: DataFrame, known: DataFrame, root: str, checkpoint: str):
    """Every arriving row (copies included) counts; per-batch deltas are written once per batch id."""
    spark = stream.sparkSession
    prepare_output(spark, f"{root}/species", new_species_deltas(spark.createDataFrame([], stream.schema),
                                                                 known).schema)
    return (stream.writeStream.foreachBatch(batch_writer({"species": lambda b: new_species_deltas(b, known)}, root))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def new_species_alerts(spark: SparkSession, root: str) -> DataFrame:
    merged = read_batches(spark, f"{root}/species").groupBy("species").agg(
        F.min("_first").alias("_first"), F.sum("n_rows").alias("n_rows"))
    return merged.select("species", F.col("_first.ingested_at").alias("first_ingested_at"),
                         F.col("_first.record_id").alias("first_record_id"), "n_rows")


def stream_new_species_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species spellings in the scoring stream that never occur in training."""
    run = RunFolder(spark, "stream_new_species_alert")
    known = run.write(spark.read.parquet(f"{data_dir.rstrip('/')}/measurements.parquet")
                      .where(F.col("species").isNotNull()).select("species").distinct(), "known_species")
    run_available(start_new_species(table_stream(spark, data_dir, "new_measurements"), known, run.path,
                                    run.table_path("checkpoint")))
    return new_species_alerts(spark, run.path)
