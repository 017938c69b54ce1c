"""Reviews of the shipped clustering and repairs of slips, on the small tables and on made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from farpoint.functions.columns import LENGTHS
from farpoint.plans import repairs, reviews
from farpoint.plans.datasets import training_set
from farpoint.workspace import RunFolder
from tests.compare import duck_frame


def test_seeds_are_compared_with_the_first(spark, sf0001):
    rows = {r["seed"]: r for r in reviews.cluster_stability(spark, sf0001, seeds=(1, 2)).collect()}
    assert set(rows) == {1, 2} and rows[1]["agreement"] == 1.0
    assert all(3 <= r["k"] <= 10 and 0 < r["silhouette"] <= 1 and r["agreement"] <= 1 for r in rows.values())


def test_backtest_rescored_by_brute_force(spark, sf0001):
    run = RunFolder(spark, "retrain_backtest_test")
    got = {r["year"]: r for r in reviews.retrain_backtest(spark, sf0001, run=run).collect()}
    finite = " AND ".join(f"isfinite({c})" for c in LENGTHS)
    rows = duck_frame(sf0001, f"SELECT DISTINCT record_id, year(ingested_at) AS y, ingested_at, {', '.join(LENGTHS)} "
                              f"FROM new_measurements WHERE {finite}")
    centres = spark.read.parquet(run.table_path("centres")).toPandas().groupby("year")["center"].apply(np.stack).to_dict()

    def far(x, year):
        return ((x[:, None] - centres[year][None]) ** 2).sum(axis=2).min(axis=1) > 4 if year in centres else None

    assert set(got) == set(rows["y"])
    for year, own in rows.groupby("y"):
        x = own[LENGTHS].to_numpy()
        now, before = far(x, year), far(x, year - 1)
        known = duck_frame(sf0001, f"SELECT count(*) AS n FROM (SELECT * FROM measurements WHERE year(ingested_at) < {year} "
                                   f"QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1) "
                                   f"WHERE {finite}")["n"][0]
        assert (got[year]["n_train"], got[year]["n_scored"]) == (known, len(own))
        assert got[year]["n_anomalies"] == (None if now is None else now.sum())
        assert got[year]["n_changed"] == (None if now is None or before is None else (now != before).sum())


def test_repairs_are_applied_and_the_rest_set_aside(spark, sf0001):
    run = RunFolder(spark, "slip_repair_test")
    found = repairs.slip_repair(spark, sf0001, run=run)
    fixed = run.read("repaired").where("source = 'measurements'")
    assert fixed.count() == training_set(spark, sf0001).count()
    assert run.read("unexplained").count() == found.where("feature is null").count()
    stored = F.struct(*LENGTHS).alias("stored")
    changed = (fixed.select("record_id", F.struct(*LENGTHS).alias("now"))
               .join(training_set(spark, sf0001).select("record_id", stored), "record_id").where("now != stored"))
    explained = found.where("source = 'measurements' and feature is not null")
    assert {r[0] for r in changed.select("record_id").collect()} == {r[0] for r in explained.select("record_id").collect()}


def test_one_slip_is_told_from_two(spark):
    """Made-up rows near one centre at (5, 3, 4, 1)."""
    rows = [(1, 50.0, 3.0, 4.0, 1.0), (2, 5.0, -3.0, 4.0, 1.0), (3, 50.0, -3.0, 4.0, 1.0), (4, 99.0, 99.0, 4.0, 1.0)]
    df = spark.createDataFrame(rows, "id int, " + ", ".join(f"{c} double" for c in LENGTHS))
    best = repairs.best_repair([("a", [5.0, 3.0, 4.0, 1.0])])
    got = {r["id"]: r["best"] and (r["best"]["feature"], r["best"]["value"]) for r in df.select("id", best.alias("best")).collect()}
    assert got == {1: ("sepal_length_cm", 5.0), 2: ("sepal_width_cm", 3.0), 3: None, 4: None}
