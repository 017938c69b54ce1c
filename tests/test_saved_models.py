"""Jobs that score rows against a model they fit and save: rescored here from the saved centres."""

import numpy as np

from farpoint.functions.columns import LENGTHS
from farpoint.operators.clustering import KMEANS, load_model
from farpoint.plans import customers, models, order_lines, spectra
from farpoint.plans.datasets import training_set
from farpoint.streaming import measurements, models as stream_models
from farpoint.workspace import RunFolder
from tests.compare import duck_frame

VERSIONS = (f"SELECT DISTINCT record_id, ingested_at, {', '.join(LENGTHS)} FROM new_measurements WHERE "
            + " AND ".join(f"isfinite({c})" for c in LENGTHS))


def squared_distances(x, centres):
    return ((np.asarray(x)[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(axis=2)


def written_centres(run):
    return np.stack(run.read("centres").orderBy("cluster").toPandas()["center"])


def valid_scans(folder):
    rows = duck_frame(folder, "SELECT record_id, scan_no, scanned_at, band_values FROM leaf_spectra "
                              "WHERE len(band_values) = 24 AND len(list_filter(band_values, lambda x: isfinite(x))) = 24")
    return rows, np.stack([np.asarray(v, float) for v in rows["band_values"]])


def test_scans_get_their_nearest_centre(spark, sf0001):
    run = RunFolder(spark, "spectra_cluster_test")
    got = spectra.spectra_cluster(spark, sf0001, run=run).toPandas()
    rows, x = valid_scans(sf0001)
    nearest = squared_distances(x, load_model(run.table_path("model"), KMEANS).clusterCenters()).argmin(axis=1)
    keys = ["record_id", "scan_no", "cluster"]
    assert sorted(map(tuple, got[keys].to_numpy())) == sorted(map(tuple, rows.assign(cluster=nearest)[keys].to_numpy()))


def test_unusual_scans_lie_three_sigma_out(spark, sf0001):
    run = RunFolder(spark, "spectra_anomalies_test")
    got = spectra.spectra_anomalies(spark, sf0001, run=run).toPandas()
    rows, x = valid_scans(sf0001)
    distance = np.sqrt(squared_distances(x, load_model(run.table_path("model"), KMEANS).clusterCenters()).min(axis=1))
    threshold = distance.mean() + 3 * distance.std()
    assert np.allclose(got["threshold"], threshold)
    assert sorted(zip(got["record_id"], got["scan_no"])) == sorted(
        zip(rows["record_id"][distance > threshold], rows["scan_no"][distance > threshold]))


def test_streamed_versions_get_their_nearest_centre(spark, sf0001):
    run = RunFolder(spark, "stream_cluster_assign_test")
    got = measurements.stream_cluster_assign(spark, sf0001, run=run).toPandas().sort_values(["record_id", "ingested_at"])
    rows = duck_frame(sf0001, VERSIONS + " ORDER BY record_id, ingested_at")
    distances = squared_distances(rows[LENGTHS], load_model(run.table_path("model"), KMEANS).clusterCenters())
    assert list(got["record_id"]) == list(rows["record_id"])
    assert list(got["cluster"]) == list(distances.argmin(axis=1))


def test_restarted_scoring_neither_loses_nor_repeats(spark, sf0001):
    run = RunFolder(spark, "incremental_score_test")
    got = stream_models.incremental_score_restart(spark, sf0001, run=run).toPandas()
    rows = duck_frame(sf0001, VERSIONS)
    far = squared_distances(rows[LENGTHS], written_centres(run)).min(axis=1) > 4
    assert sorted(got["record_id"]) == sorted(rows["record_id"][far])


def test_held_out_customers_beyond_every_segment(spark, sf0001):
    got = customers.customer_segment_anomalies(spark, sf0001).toPandas().sort_values("id")
    rows = duck_frame(sf0001, "SELECT o_custkey AS id, count(*) AS n_orders, avg(o_totalprice) / 1e5 AS avg_price, "
                              "max(o_totalprice) / 1e5 AS max_price, count(*) FILTER (o_orderstatus = 'F') AS n_finished "
                              "FROM orders WHERE o_custkey % 5 = 0 GROUP BY 1").set_index("id")
    assert len(got) and got["id"].is_unique and (got["sq_distance"] > 4).all()
    assert np.allclose(got[customers.BEHAVIOUR], rows.loc[got["id"], customers.BEHAVIOUR])


def test_order_lines_choose_the_best_k(spark, sf0001):
    rows = order_lines.lineitem_auto_cluster(spark, sf0001).toPandas().sort_values("k")
    assert list(rows["k"]) == list(range(3, 11)) and (rows["n_centers"] <= rows["k"]).all()
    assert list(rows["k"][rows["chosen"]]) == [rows["k"].iloc[rows["silhouette"].argmax()]]


def test_sampled_sweep_fits_all_rows_once(spark, sf0001):
    rows = models.sampled_k_sweep(spark, sf0001, fraction=0.5).toPandas().sort_values("k")
    (chosen,) = rows[rows["chosen"]].to_dict("records")
    total = training_set(spark, sf0001).count()
    assert chosen["silhouette"] == rows["silhouette"].max() and chosen["full_rows"] == total
    assert 0.4 * total < chosen["sample_rows"] < 0.6 * total
    assert rows["full_silhouette"].notna().sum() == 1 and 0 < chosen["full_silhouette"] <= 1
