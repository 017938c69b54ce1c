"""Small hand-made inputs with known answers: encoding, silhouette, selection, anomaly rules, errors."""

import math

import pytest
from pyspark.sql import functions as F

from farpoint.functions.columns import normalized_key
from farpoint.operators.centres import attach_nearest
from farpoint.operators.clustering import algorithm_name, fit, model_centres, vectorize
from farpoint.operators.dictionary import apply_dictionaries, encode_sequentially, fit_dictionaries
from farpoint.operators.ordering import ordered_index
from farpoint.operators.selection import best_k, k_sweep
from farpoint.operators.silhouette import silhouette_summary, with_silhouette


def test_sequential_encoding_refits_on_survivors(spark):
    rows = [(1, "x", "p"), (2, "x", "p"), (3, "y", "q"), (4, None, "q"), (5, None, "q"), (6, "z", None)]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    encoded, dictionary = encode_sequentially(df, ["a", "b"])
    got = {r["id"]: (r["a_index"], r["b_index"]) for r in encoded.collect()}
    assert got == {1: (0.0, 0.0), 2: (0.0, 0.0), 3: (1.0, 1.0)}
    a = {r["label"]: r["code"] for r in dictionary.where("column_name = 'a'").collect()}
    b = {r["label"]: r["code"] for r in dictionary.where("column_name = 'b'").collect()}
    assert a == {"x": 0.0, "y": 1.0, "z": 2.0}
    assert b == {"p": 0.0, "q": 1.0}
    assert encoded.columns == ["id", "a_index", "b_index"]


def test_training_dictionary_skips_unseen(spark):
    train = spark.createDataFrame([("u",), ("u",), ("v",)], "c string")
    score = spark.createDataFrame([("v",), ("v",), ("u",), ("w",)], "c string")
    out = apply_dictionaries(score, fit_dictionaries(train, ["c"]), ["c"], drop_original=False)
    assert sorted((r["c"], r["c_index"]) for r in out.collect()) == [("u", 0.0), ("v", 1.0), ("v", 1.0)]
    refit = {r["label"]: r["code"] for r in fit_dictionaries(score, ["c"]).collect()}
    assert refit == {"v": 0.0, "u": 1.0, "w": 2.0}


def test_dictionary_ties_and_exact_text(spark):
    # Case, blanks and accents make different labels; ties go to code-point order.
    values = ["b", "a", " a", "A", "á", "a", "b", ""]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "c string")
    got = [(r["label"], r["code"], r["n"]) for r in fit_dictionaries(df, ["c"]).orderBy("code").collect()]
    assert got == [("a", 0.0, 2), ("b", 1.0, 2), ("", 2.0, 1), (" a", 3.0, 1), ("A", 4.0, 1), ("á", 5.0, 1)]


def test_ordered_index_matches_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"), (F.col("id") % 13).alias("g"))
    indexed = ordered_index(df.repartition(16), [F.col("g").asc(), F.col("v").desc()], "pos")
    got = [(r["g"], r["v"]) for r in indexed.orderBy("pos").collect()]
    assert [r["pos"] for r in indexed.orderBy("pos").collect()] == list(range(5000))
    assert got == sorted(((r["g"], r["v"]) for r in df.collect()), key=lambda t: (t[0], -t[1]))


def test_silhouette_values(spark):
    one_row_cluster = spark.createDataFrame([(0.0, 0), (2.0, 0), (10.0, 1), (12.0, 1), (30.0, 2)],
                                            "x double, label int")
    row = silhouette_summary(one_row_cluster, ["x"], "label").collect()[0]
    assert math.isclose(row["silhouette"], 0.7673730508, abs_tol=1e-9)
    negative = spark.createDataFrame([(0.0, 0), (10.0, 0), (1.0, 1), (11.0, 1)], "x double, label int")
    assert math.isclose(silhouette_summary(negative, ["x"], "label").collect()[0]["silhouette"], -0.49,
                        abs_tol=1e-9)


def test_silhouette_brute_force(spark):
    import random
    rnd = random.Random(7)
    pts = [(rnd.gauss(c, 1.5), rnd.gauss(-c, 1.0), f"g{c}") for c in (0, 3, 6) for _ in range(25)]
    pts.append((50.0, 50.0, "solo"))
    df = spark.createDataFrame(pts, "x double, y double, label string")
    got = {(r["x"], r["y"]): r["silhouette"] for r in with_silhouette(df, ["x", "y"], "label").collect()}
    for x, y, lab in pts:
        def mean_d(group, exclude_self):
            ds = [(x - a) ** 2 + (y - b) ** 2 for a, b, g in pts if g == group]
            n = len(ds) - (1 if exclude_self else 0)
            return sum(ds) / n if n else 0.0
        own = [g for g in pts if g[2] == lab]
        if len(own) == 1:
            expected = 0.0
        else:
            a = mean_d(lab, True)
            b = min(mean_d(g, False) for g in {p[2] for p in pts} if g != lab)
            expected = 0.0 if a == b else (b - a) / max(a, b)
        assert math.isclose(got[(x, y)], expected, rel_tol=1e-9, abs_tol=1e-12)


def test_silhouette_needs_two_groups(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0)], "x double, label int")
    with pytest.raises(ValueError):
        silhouette_summary(df, ["x"], "label")


def test_best_k():
    assert best_k([(3, 0.5), (4, 0.7), (5, 0.7), (6, float("nan"))]) == (4, 0.7)
    with pytest.raises(ValueError):
        best_k([(3, -0.1), (4, None), (5, float("nan"))])


def test_algorithm_names():
    assert algorithm_name("KMEANS") == "kmeans"
    assert algorithm_name("bisectingKMeans") == "bisectingkmeans"
    with pytest.raises(ValueError):
        algorithm_name("dbscan")


BLOBS = [(cx + dx, cy + dy) for cx, cy in [(0, 0), (10, 0), (0, 30)] for dx, dy in [(1, 0), (-1, 0), (0, 1), (0, -1)]]


@pytest.mark.parametrize("algorithm", ["kMeans", "bisectingKMeans"])
def test_blobs_recovered(spark, algorithm):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in BLOBS], "x double, y double").coalesce(1)
    vec = vectorize(df, ["x", "y"])
    model = fit(vec, algorithm, 3)
    centres = sorted(tuple(round(v, 9) for v in c) for _, c in model_centres(model))
    assert centres == [(0.0, 0.0), (0.0, 30.0), (10.0, 0.0)]
    points = k_sweep(vec, ["x", "y"], algorithm, [3, 4], parallelism=2)
    by_k = {p.k: p for p in points}
    assert math.isclose(by_k[3].cost, 12.0, abs_tol=1e-9)
    assert math.isclose(by_k[3].silhouette, 0.9812347073, abs_tol=1e-9)


def test_normalized_key(spark):
    df = spark.createDataFrame([("  Velora ",), ("vélora",), (None,), ("\tMINTHE\n",)], "s string")
    assert [r[0] for r in df.select(normalized_key("s")).collect()] == ["velora", "vélora", None, "minthe"]


def test_assembler_rejects_null(spark):
    df = spark.createDataFrame([(1.0, None)], "a double, b double")
    with pytest.raises(Exception):
        fit(vectorize(df, ["a", "b"]), "kMeans", 2).clusterCenters()


def test_silhouette_of_many_groups_equals_inline(spark, monkeypatch):
    import farpoint.operators.silhouette as sil
    rows = [(i, float(i % 7) + 0.1 * (i % 3), float(i % 5), f"g{i % 4}") for i in range(60)]
    df = spark.createDataFrame(rows, "id long, x double, y double, label string")
    inline = {r["id"]: (r["silhouette"], r["nearest_other"]) for r in sil.with_silhouette(df, ["x", "y"], "label")
              .collect()}
    monkeypatch.setattr(sil, "MAX_INLINE_CENTRES", 1)
    chunked = {r["id"]: (r["silhouette"], r["nearest_other"])
               for r in sil.with_silhouette(df, ["x", "y"], "label").collect()}
    assert chunked.keys() == inline.keys()
    for k in inline:
        assert math.isclose(inline[k][0], chunked[k][0], rel_tol=1e-12, abs_tol=1e-12)
        assert inline[k][1] == chunked[k][1]


def test_nearest_of_many_centres_equals_inline(spark, monkeypatch):
    import farpoint.operators.centres as cen
    centres = [(f"c{i}", [float(i), float(i % 3)]) for i in range(9)]
    df = spark.createDataFrame([(i, float(i % 11) - 1.0, float(i % 4)) for i in range(50)], "id long, x double, y double")
    inline = {r["id"]: (r["sq_distance"], r["key"]) for r in cen.attach_nearest(df, ["x", "y"], centres, "key").collect()}
    monkeypatch.setattr("farpoint.functions.distance.MAX_INLINE_CENTRES", 2)
    chunked = {r["id"]: (r["sq_distance"], r["key"])
               for r in cen.attach_nearest(df, ["x", "y"], centres, "key").collect()}
    assert chunked == inline


def test_existing_output_column_is_rejected(spark):
    df = spark.createDataFrame([("a", 1.0)], "c string, c_index double")
    with pytest.raises(ValueError):
        apply_dictionaries(df, fit_dictionaries(df, ["c"]), ["c"])
    with pytest.raises(ValueError):
        vectorize(spark.createDataFrame([(1.0, 2.0)], "features double, x double"), ["x"])


def test_unsupported_features_raise(spark):
    import datetime
    ts = spark.createDataFrame([(datetime.datetime(2024, 1, 1), 1.0)], "t timestamp, x double")
    with pytest.raises(Exception):
        vectorize(ts, ["t", "x"]).collect()
    inf = spark.createDataFrame([(float("inf"), 1.0), (1.0, 2.0), (3.0, 1.0)], "a double, b double")
    with pytest.raises(Exception):
        fit(vectorize(inf, ["a", "b"]), "kMeans", 2)
    empty = spark.createDataFrame([], "a double, b double")
    with pytest.raises(Exception):
        fit(vectorize(empty, ["a", "b"]), "kMeans", 2)


def test_scoring_plans_have_no_python(spark, sf0001):
    from farpoint.plans import centroid_scoring
    for job in (centroid_scoring.nearest_center_distance, centroid_scoring.anomaly_counts_by_site,
                centroid_scoring.training_outliers):
        job(spark, sf0001).createOrReplaceTempView("scored_plan")
        plan = spark.sql("EXPLAIN EXTENDED SELECT * FROM scored_plan").collect()[0][0]
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "Scan parquet" in plan


def test_values_that_the_dictionary_lacks(spark):
    dictionary = fit_dictionaries(spark.createDataFrame([("a",), ("a",), ("b",)], "s string"), ["s"])
    rows = spark.createDataFrame([(1, "b"), (2, "new"), (3, None)], "id int, s string")

    def codes(unseen):
        return {r["id"]: r["s_index"] for r in apply_dictionaries(rows, dictionary, ["s"], unseen=unseen).collect()}

    assert codes("skip") == {1: 1.0}
    assert codes("keep") == {1: 1.0, 2: 2.0}
    with pytest.raises(Exception, match="lacks: new"):
        codes("error")
    with pytest.raises(ValueError):
        codes("drop")


def test_shuffled_dictionaries_give_the_same_codes(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "xyz"[i % 3 and 1]) for i in range(20)], "id int, s string")
    dictionary = fit_dictionaries(rows, ["s"])
    small = sorted(apply_dictionaries(rows, dictionary, ["s"]).collect())
    monkeypatch.setattr("farpoint.operators.dictionary.BROADCAST_MAX_BYTES", 0)
    assert sorted(apply_dictionaries(rows, dictionary, ["s"]).collect()) == small
