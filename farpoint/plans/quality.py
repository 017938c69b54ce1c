"""Data-quality jobs: versions, duplicates, feature validity and profiles.

Every job here is a single scan followed by at most one shuffle on the record
key (or none), with declarative aggregates that combine map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import LENGTHS, POS_INF, first_invalid_reason, is_finite
from farpoint.operators.versions import distinct_versions, latest_versions
from farpoint.plans.datasets import MEASUREMENT_COLUMNS
from farpoint.sources.tables import read_table
from farpoint.workspace import RunFolder

ASSEMBLED_COLUMNS = [*LENGTHS, "stem_count", "in_bloom"]
PROFILED_COLUMNS = [*LENGTHS, "stem_count"]
SPECTRUM_BANDS = 24


def latest_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's latest version, all columns unchanged, written as a table."""
    run = RunFolder(spark, "latest_measurements")
    rows = read_table(spark, data_dir, "measurements", MEASUREMENT_COLUMNS)
    return run.write(latest_versions(rows), "latest").select(*MEASUREMENT_COLUMNS)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived more than once, and whether a resend changed a length.

    Two rows differ in a length unless both are null, both NaN or equal; per
    record that is: min != max, or the column is null on some rows only.
    """
    rows = read_table(spark, data_dir, "measurements", ["record_id", "ingested_at", *LENGTHS])
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.countDistinct("ingested_at").alias("n_versions"),
            F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at")]
    for i, c in enumerate(LENGTHS):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count(c).alias(f"_nn{i}")]
    per_record = rows.groupBy("record_id").agg(*aggs).where(F.col("n_rows") > 1)
    differs = [F.coalesce(F.col(f"_lo{i}") != F.col(f"_hi{i}"), F.lit(False))
               | ((F.col(f"_nn{i}") > 0) & (F.col(f"_nn{i}") < F.col("n_rows")))
               for i in range(len(LENGTHS))]
    return per_record.select("record_id", "n_rows", "n_versions", "first_ingested_at", "last_ingested_at",
                             reduce(lambda a, b: a | b, differs).alias("changed"))


def feature_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of each record version's lengths; invalid versions go to a quarantine table."""
    run = RunFolder(spark, "feature_quarantine")
    versions = distinct_versions(read_table(spark, data_dir, "measurements",
                                            ["record_id", "ingested_at", *LENGTHS]))
    checked = run.write(versions.withColumn("status", first_invalid_reason(LENGTHS)), "checked")
    run.write(checked.where(F.col("status") != "valid"), "quarantine")
    return checked.select("record_id", "ingested_at", "status")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One array<double> of the six features per row; rows with a null or NaN are counted and left out."""
    run = RunFolder(spark, "assemble_features")
    rows = read_table(spark, data_dir, "measurements", ["record_id", "ingested_at", *ASSEMBLED_COLUMNS])
    values = [F.col(c).cast("double") for c in ASSEMBLED_COLUMNS]
    ok = reduce(lambda a, b: a & b, [v.isNotNull() & ~F.isnan(v) for v in values])
    flagged = rows.select("record_id", "ingested_at", F.array(*values).alias("features"), ok.alias("_ok"))
    run.write(flagged.agg(F.count_if(~F.col("_ok")).alias("n_rejected")), "rejected_count")
    return flagged.where("_ok").drop("_ok")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaN, infinities, negatives and the finite range and mean of each numeric column."""
    rows = read_table(spark, data_dir, "measurements", PROFILED_COLUMNS)
    pairs = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                    F.col(c).cast("double").alias("value"))
                                          for c in PROFILED_COLUMNS])))
    v = F.col("value")
    finite = F.when(is_finite(v), v)
    return pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(F.isnan(v)).alias("n_nan"),
        F.count_if(F.abs(v) == F.lit(POS_INF)).alias("n_infinite"),
        F.count_if(is_finite(v) & (v < 0)).alias("n_negative"),
        F.min(finite).alias("min_value"), F.max(finite).alias("max_value"), F.avg(finite).alias("mean_value"))


def spectrum_status(bands: str = "band_values", n_bands: int = SPECTRUM_BANDS) -> "F.Column":
    b = F.col(bands)
    return (F.when(b.isNull(), F.lit("null_list"))
             .when(F.size(b) != n_bands, F.lit("wrong_length"))
             .when(F.exists(b, lambda x: x.isNull()), F.lit("null_value"))
             .when(F.exists(b, lambda x: F.isnan(x)), F.lit("nan"))
             .otherwise(F.lit("valid")))


def spectra_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each reflectance scan's band vector; invalid scans go to a quarantine table."""
    run = RunFolder(spark, "spectra_validation")
    scans = read_table(spark, data_dir, "leaf_spectra", ["record_id", "scan_no", "scanned_at", "band_values"])
    checked = scans.select("record_id", "scan_no", "scanned_at", "band_values",
                           F.when(F.col("band_values").isNotNull(), F.size("band_values")).alias("n_bands"),
                           spectrum_status().alias("status"))
    checked = run.write(checked, "checked")
    run.write(checked.where(F.col("status") != "valid"), "quarantine")
    return checked.select("record_id", "scan_no", "scanned_at", "n_bands", "status")
