"""Jobs over a scoring table with no rows: counts are zero, statistics null, nothing fails."""

import os
import shutil
import tempfile

import pytest

from farpoint.plans import centroid_scoring


@pytest.fixture(scope="module")
def empty_scoring_dir(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="empty-scoring-")
    for name in ("measurements", "sites"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    scoring = spark.read.parquet(os.path.join(sf0001, "new_measurements.parquet")).limit(0)
    out = os.path.join(folder, "new_measurements_parts")
    scoring.coalesce(1).write.parquet(out)
    part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(out, part), os.path.join(folder, "new_measurements.parquet"))
    return folder


def test_empty_scoring_set(spark, empty_scoring_dir):
    sweep = centroid_scoring.radius_sweep(spark, empty_scoring_dir).collect()
    assert [(r["n_scored"], r["n_anomalies"], r["share"]) for r in sweep] == [(0, 0, None)] * 5
    stats = centroid_scoring.distance_stats(spark, empty_scoring_dir).collect()[0]
    assert (stats["n"], stats["mean_distance"], stats["sigma"], stats["threshold"]) == (0, None, None, None)
    assert centroid_scoring.sigma_anomalies(spark, empty_scoring_dir).count() == 0
    assert centroid_scoring.radius_anomalies(spark, empty_scoring_dir).count() == 0
    assert centroid_scoring.anomaly_counts_by_site(spark, empty_scoring_dir).count() == 0
    assert centroid_scoring.quantile_threshold_anomalies(spark, empty_scoring_dir).count() == 0
    quantiles = centroid_scoring.approx_distance_quantiles(spark, empty_scoring_dir).collect()
    assert [(r["n"], r["q"]) for r in quantiles] == [(0, None)] * 4
