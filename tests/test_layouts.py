"""Results don't depend on how a table is stored, in what order versions arrive or how many groups there are."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farpoint.operators.estimators import AnomalyDetector
from farpoint.operators.clustering import fit, vectorize
from farpoint.plans import centroid_scoring
from farpoint.streaming.measurements import stream_dedup_measurements, stream_score_anomalies
from farpoint.streaming.models import anomaly_upsert, merge_versions

TABLES = ["measurements", "new_measurements", "sites"]


@pytest.fixture(scope="module")
def split_dir(spark, sf0001, tmp_path_factory):
    """The same tables as folders of three part files."""
    out = tmp_path_factory.mktemp("parts")
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return str(out)


@pytest.mark.parametrize("job", [stream_dedup_measurements, stream_score_anomalies, anomaly_upsert])
def test_folder_tables_stream_like_files(spark, sf0001, split_dir, job):
    whole, parts = job(spark, sf0001), job(spark, split_dir)
    assert whole.count() > 0
    assert whole.exceptAll(parts).count() == parts.exceptAll(whole).count() == 0


@pytest.fixture(scope="module")
def many_species_dir(spark, sf0001, tmp_path_factory):
    """The same measurements under 600 made-up species names."""
    out = tmp_path_factory.mktemp("species")
    for name in TABLES:
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name != "sites":
            rows = rows.withColumn("species", F.concat(F.lit("species "), F.pmod("record_id", F.lit(600)).cast("string")))
        rows.coalesce(1).write.parquet(f"{out}/{name}.parquet")
    return str(out)


@pytest.mark.parametrize("job", [
                                 centroid_scoring.within_species_cost,
                                 centroid_scoring.anomaly_report, stream_score_anomalies])
def test_hundreds_of_species(spark, many_species_dir, job):
    assert job(spark, many_species_dir).collect()


def test_late_older_versions_are_counted(spark):
    def version(day, length):
        return (1, dt.datetime(2025, 1, day), length, 1.0, 1.0, 1.0)

    schema = ("record_id long, ingested_at timestamp, sepal_length_cm double, sepal_width_cm double, "
              "petal_length_cm double, petal_width_cm double")
    batches = [spark.createDataFrame([version(*v)], schema) for v in ((3, 1.0), (1, 50.0), (3, 1.0), (2, 60.0))]
    state = None
    for batch in batches:
        state = merge_versions(state, batch, [("a", [1.0] * 4)])
    (row,) = state.collect()
    assert (row.n_versions, row.ingested_at, row.is_anomaly) == (3, dt.datetime(2025, 1, 3), False)


@pytest.mark.parametrize("bad", [None, float("nan")])
def test_detector_refuses_missing_features(spark, bad):
    rows = spark.createDataFrame([(float(i), float(i % 2)) for i in range(8)], "x double, y double")
    detector = AnomalyDetector(fit(vectorize(rows, ["x", "y"]), "kMeans", 2), ["x", "y"], radius=2.0)
    with pytest.raises(Exception, match="null or NaN"):
        detector.detect(spark.createDataFrame([(1.0, bad)], "x double, y double")).collect()
