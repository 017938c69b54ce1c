"""The DataFrame-level API: CSV loader, AutoCluster estimator and AnomalyDetector."""

import os
import tempfile

import pytest

from farpoint.operators.detect import train_and_detect
from farpoint.operators.estimators import AnomalyDetector, AutoCluster

BLOBS = [(cx + dx, cy + dy) for cx, cy in [(0, 0), (10, 0), (0, 30)] for dx, dy in [(1, 0), (-1, 0), (0, 1), (0, -1)]]


def test_auto_cluster_and_detector(spark):
    train = spark.createDataFrame([(float(x), float(y)) for x, y in BLOBS], "x double, y double").coalesce(1)
    model = AutoCluster(inputCols=["x", "y"], algorithm="kMeans").fit(train)
    assert model.k == 3
    labels = model.transform(train).select("prediction").distinct().count()
    assert labels == 3
    new = spark.createDataFrame([(0.0, 0.0), (2.5, 0.0), (5.0, 0.0)], "x double, y double")
    far = AnomalyDetector(model, ["x", "y"], radius=2.0).detect(new)
    assert sorted(r["x"] for r in far.collect()) == [2.5, 5.0]
    anomalies, bisecting = train_and_detect(train, new, ["x", "y"], "bisectingKMeans")
    assert bisecting.k == 3 and anomalies.count() == 2
    assert bisecting.transform(train).select("prediction").distinct().count() == 3


def test_detector_errors(spark):
    with pytest.raises(ValueError):
        AnomalyDetector(None, ["x"])
    with pytest.raises(TypeError):
        AnomalyDetector(object(), ["x"])


def test_categories_are_features(spark):
    # Three kinds, each at its own place: a known kind in the place of another is far only by its code.
    train = spark.createDataFrame([(k, 10.0 * i + j % 5 / 10) for i, k in enumerate("abc") for j in range(30 - i)],
                                  "kind string, x double")
    new = spark.createDataFrame([("a", 0.1), ("c", 0.1), ("new", 20.1), ("new", 0.1)], "kind string, x double")

    def far(unseen):
        found, _ = train_and_detect(train, new, ["x"], radius=1.5, ks=(3,), categories=["kind"], unseen=unseen)
        return sorted((r["kind"], r["x"]) for r in found.collect())

    assert far("skip") == [("c", 0.1)]
    assert far("keep") == [("c", 0.1), ("new", 0.1)]
