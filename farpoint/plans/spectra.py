"""Clustering leaf reflectance spectra (24 bands) and flagging unusual scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.anomalies import sigma_rule
from farpoint.operators.centres import attach_nearest
from farpoint.operators.clustering import KMEANS, fit, model_centres, save_model
from farpoint.operators.selection import training_vectors
from farpoint.plans.quality import SPECTRUM_BANDS, spectrum_status
from farpoint.sources.tables import read_table
from farpoint.workspace import RunFolder

SPECTRA_K = 5
N_SIGMA = 3.0
BANDS = [f"band_{i:02d}" for i in range(SPECTRUM_BANDS)]


def _valid_scans(spark: SparkSession, data_dir: str, run: RunFolder) -> DataFrame:
    scans = read_table(spark, data_dir, "leaf_spectra", ["record_id", "scan_no", "scanned_at", "band_values"])
    checked = scans.withColumn("status", spectrum_status())
    run.write(checked.groupBy("status").agg(F.count(F.lit(1)).alias("n")), "status_counts")
    return checked.where(F.col("status") == "valid").select(
        "record_id", "scan_no", "scanned_at",
        *[F.get("band_values", i).cast("double").alias(b) for i, b in enumerate(BANDS)])


def _spectra_model(spark: SparkSession, data_dir: str, run: RunFolder, k: int = SPECTRA_K):
    valid = _valid_scans(spark, data_dir, run)
    with training_vectors(valid, BANDS) as vec:
        model = fit(vec, KMEANS, k)
    save_model(model, run.table_path("model"))
    return valid, model_centres(model)


def spectra_cluster(spark: SparkSession, data_dir: str, k: int = SPECTRA_K, run: RunFolder | None = None) -> DataFrame:
    """k-means (k = 5, seed 1) on valid scans; each scan labelled by its nearest centre."""
    run = run or RunFolder(spark, "spectra_cluster")
    valid, centres = _spectra_model(spark, data_dir, run, k)
    labelled = attach_nearest(valid, BANDS, centres, "cluster", "_sq")
    return labelled.select("record_id", "scan_no", "scanned_at", F.col("cluster").cast("int").alias("cluster"))


def spectra_anomalies(spark: SparkSession, data_dir: str, n_sigma: float = N_SIGMA, run: RunFolder | None = None) -> DataFrame:
    """Valid scans whose distance to the nearest spectra centre exceeds mean + 3 sigma."""
    run = run or RunFolder(spark, "spectra_anomalies")
    valid, centres = _spectra_model(spark, data_dir, run)
    scored = (attach_nearest(valid, BANDS, centres, "_cluster", "sq_distance")
              .withColumn("distance", F.sqrt("sq_distance")))
    return sigma_rule(scored, n_sigma).select("record_id", "scan_no", "scanned_at", "distance", "threshold")
