"""Clustering jobs on the small tables: laws that hold whatever the seeded start gives."""

import math
import os
from itertools import combinations

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from farpoint.functions.columns import LENGTHS
from farpoint.operators.clustering import BISECTING, KMEANS, assign_by_tree, fit, load_model
from farpoint.operators.lloyd import lloyd
from farpoint.operators.per_group import auto_cluster_groups
from farpoint.operators.selection import auto_cluster, training_vectors
from farpoint.plans import lloyd as lloyd_plan
from farpoint.plans import models
from farpoint.plans.datasets import scoring_set, species_centroid_table, training_set, with_species_key
from farpoint.workspace import RunFolder


def test_kmeans_fit_laws(spark, sf0001):
    out = models.kmeans_fit(spark, sf0001).collect()
    train = training_set(spark, sf0001).count()
    assert 1 <= len(out) <= 6
    assert sum(r["size"] for r in out) == train
    assert len({tuple(r["center"]) for r in out}) == len(out)


def test_bisecting_centres_are_means_of_their_rows(spark, sf0001):
    out = models.bisecting_fit(spark, sf0001).collect()
    x = lengths_of(training_set(spark, sf0001))
    sizes = np.array([r["size"] for r in out])
    assert sizes.sum() == len(x)
    assert np.allclose(sizes @ np.array([r["center"] for r in out]), x.sum(axis=0))


def lengths_of(df):
    return df.select(*LENGTHS).toPandas().to_numpy()


def squared_distances(x, centres):
    return ((x[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(axis=2)


def test_kmeans_assign_by_brute_force(spark, sf0001):
    run = RunFolder(spark, "kmeans_assign_test")
    got = models.kmeans_assign(spark, sf0001, run=run).toPandas().set_index("record_id")
    centres = load_model(run.table_path("model"), KMEANS).clusterCenters()
    rows = scoring_set(spark, sf0001).toPandas()
    distances = squared_distances(rows[LENGTHS].to_numpy(), centres)
    assert set(got.index) == set(rows["record_id"])
    got = got.loc[rows["record_id"]]
    assert (got["cluster"].to_numpy() == distances.argmin(axis=1)).all()
    assert np.allclose(got["sq_distance"], distances.min(axis=1))


def test_bisecting_assign_by_the_saved_model(spark, sf0001):
    run = RunFolder(spark, "bisecting_assign_test")
    got = {r["record_id"]: (r["cluster"], r["nearest_cluster"])
           for r in models.bisecting_assign(spark, sf0001, run=run).collect()}
    model = load_model(run.table_path("model"), BISECTING)
    rows = scoring_set(spark, sf0001).toPandas()
    x = rows[LENGTHS].to_numpy()
    nearest = squared_distances(x, model.clusterCenters()).argmin(axis=1)
    expected = {i: (model.predict(Vectors.dense(v)), n) for i, v, n in zip(rows["record_id"], x, nearest, strict=True)}
    assert got == expected


def test_tree_label_need_not_be_the_nearest_leaf(spark, sf0001):
    wide = spark.read.parquet(f"{sf0001}/embeddings.parquet").where("size(embedding) > 0")
    cols = [f"e{i}" for i in range(wide.selectExpr("max(size(embedding))").first()[0])]
    rows = wide.select(*[F.get("embedding", F.lit(i)).cast("double").alias(c) for i, c in enumerate(cols)]).dropna()
    with training_vectors(rows, cols) as vec:
        model = fit(vec, BISECTING, 8)
        labelled = assign_by_tree(vec, model).select("cluster", *cols).toPandas()
    x, labels = labelled[cols].to_numpy(), labelled["cluster"].to_numpy()
    centres = np.array(model.clusterCenters())
    # A leaf's centre is the mean of the rows that the tree leads to it.
    assert np.allclose([x[labels == k].mean(axis=0) for k in range(len(centres))], centres, atol=1e-6)
    assert (squared_distances(x, centres).argmin(axis=1) != labels).any()


def test_lloyd_matches_numpy(spark, sf0001):
    train = training_set(spark, sf0001, ["record_id", "ingested_at", *LENGTHS])
    x = np.array([[r[c] for c in LENGTHS] for r in train.collect()])
    table = species_centroid_table(spark, sf0001)
    n = len(x)
    start = [[r[c] for c in LENGTHS] for r in table.where(F.col("n") >= 0.01 * n).orderBy("species_key").collect()]
    got = lloyd(train, LENGTHS, start)
    centres = np.array(start, dtype=float)
    labels = None
    for it in range(1, 21):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new_labels = d.argmin(axis=1)
        if labels is not None and (new_labels == labels).all():
            break
        labels = new_labels
        for k in range(len(centres)):
            if (labels == k).any():
                centres[k] = x[labels == k].mean(axis=0)
    assert got.iterations == it
    assert np.allclose(np.array(got.centres), centres, rtol=1e-9, atol=1e-9)
    assert got.sizes == [int((new_labels == k).sum()) for k in range(len(centres))]
    frame = lloyd_plan.lloyd_from_species_centroids(spark, sf0001).collect()
    assert len(frame) == len(start) and sum(r["size"] for r in frame) == n


def test_silhouette_and_sweep_laws(spark, sf0001):
    sweep = models.k_sweep_kmeans(spark, sf0001).collect()
    assert sorted(r["k"] for r in sweep) == list(range(3, 11))
    for r in sweep:
        assert r["n_centers"] <= r["k"]
        assert r["silhouette"] is None or -1 <= r["silhouette"] <= 1
    one = models.silhouette(spark, sf0001).collect()[0]
    assert -1 <= one["silhouette"] <= 1 and one["n_clusters"] >= 2


def test_auto_cluster_labels(spark, sf0001):
    rows = models.auto_cluster_kmeans(spark, sf0001).collect()
    assert len({r["record_id"] for r in rows}) == len(rows) == training_set(spark, sf0001).count()
    k = rows[0]["k"]
    assert 3 <= k <= 10 and all(0 <= r["cluster"] < r["n_centers"] <= k for r in rows)


def test_agreement_perfect(spark):
    table = spark.createDataFrame([(0, "a", 5), (1, "b", 7), (2, None, 3)], "cluster int, species_key string, n long")
    row = models.agreement(table).collect()[0]
    assert row["purity"] == 1.0 and math.isclose(row["adjusted_rand"], 1.0)


def test_agreement_by_counting_pairs(spark):
    cells = [(0, "a", 5), (0, "b", 2), (1, "b", 6), (1, "c", 1), (2, "a", 1), (2, "c", 4)]
    row = models.agreement(spark.createDataFrame(cells, "cluster int, species_key string, n long")).first()
    rows = [(c, s) for c, s, n in cells for _ in range(n)]
    pairs = list(combinations(rows, 2))
    together = sum(a[0] == b[0] and a[1] == b[1] for a, b in pairs)
    by_cluster, by_species = (sum(a[i] == b[i] for a, b in pairs) for i in (0, 1))
    chance = by_cluster * by_species / len(pairs)
    assert math.isclose(row["adjusted_rand"], (together - chance) / ((by_cluster + by_species) / 2 - chance))
    assert math.isclose(row["purity"], (5 + 6 + 4) / 19)


def test_profile_of_small_groups(spark):
    rows = [(0, "Alba", 1.0, 2.0, 3.0, 4.0), (0, " alba", 3.0, 2.0, 5.0, 4.0), (0, "rosea", 2.0, 2.0, 1.0, 4.0),
            (1, None, 9.0, 9.0, 9.0, 9.0)]
    out = {r["cluster"]: r for r in models.profile(spark.createDataFrame(
        rows, "cluster int, species string, " + ", ".join(f"{c} double" for c in LENGTHS))).collect()}
    assert (out[0]["n"], out[0]["top_species"], out[0]["mean_petal_length_cm"]) == (3, "alba", 3.0)
    assert (out[0]["min_sepal_length_cm"], out[0]["max_sepal_length_cm"]) == (1.0, 3.0)
    assert math.isclose(out[0]["top_share"], 2 / 3)
    assert (out[1]["n"], out[1]["top_species"]) == (1, None)


def test_crosstab_counts_every_row(spark, sf0001):
    cells = models.species_cluster_crosstab(spark, sf0001).toPandas()
    species = with_species_key(training_set(spark, sf0001)).groupBy("species_key").count().toPandas()
    expected = dict(zip(species["species_key"].fillna(""), species["count"], strict=True))
    assert cells.assign(key=cells["species_key"].fillna("")).groupby("key")["n"].sum().to_dict() == expected


def test_each_site_gets_its_own_clusters(spark, sf001):
    found = {r["site_id"]: r for r in models.cluster_per_site(spark, sf001).collect()}
    train = training_set(spark, sf001, ["record_id", "ingested_at", "site_id", *LENGTHS])
    sizes = {r["site_id"]: r["count"] for r in train.groupBy("site_id").count().collect()}
    assert {s: r["n_rows"] for s, r in found.items()} == {s: n for s, n in sizes.items() if n >= 500}
    for site, row in found.items():
        own = train.where(F.col("site_id") == site).coalesce(1).sortWithinPartitions("record_id")
        with training_vectors(own, LENGTHS) as vec:
            alone = auto_cluster(vec, LENGTHS, parallelism=4)
        assert row["k"] == alone.k and math.isclose(row["silhouette"], alone.silhouette, rel_tol=1e-6)


def test_site_that_does_not_separate_has_no_k(spark):
    rows = spark.createDataFrame([(s, i, 1.0 if s == 1 else float(i % 4 * 10 + i / 100)) for s in (1, 2) for i in range(40)],
                                 "site long, id long, x double")
    found = auto_cluster_groups(rows, "site", "id", ["x"], {1: 40, 2: 40}, ks=(3, 4))
    assert found[1] is None and found[2].k == 4


def test_training_copy_goes_after_the_fit(spark):
    with training_vectors(spark.range(5).selectExpr("double(id) AS x"), ["x"]) as vec:
        folder = os.path.dirname(vec.inputFiles()[0].removeprefix("file:"))
        assert vec.count() == 5 and os.path.isdir(folder)
    assert not os.path.exists(folder)


def test_select_k_takes_the_best_of_its_own_sweep(spark, sf0001, monkeypatch):
    swept = []
    sweep = models.k_sweep_bisecting
    monkeypatch.setattr(models, "k_sweep_bisecting", lambda *args: swept.append(sweep(*args)) or swept[0])
    (chosen,) = models.select_k(spark, sf0001).collect()
    scores = {r.k: r.silhouette for r in swept[0].collect()}
    assert sorted(scores) == list(range(3, 11))
    best = max(s for s in scores.values() if s is not None and s > 0)
    assert tuple(chosen) == (min(k for k, s in scores.items() if s == best), best)
