"""The toxicity classifier on made-up words, some of which stand for insults."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farpoint.llm import jobs, quality, toxicity
from farpoint.workspace import temporary_table

INSULTS = {"en": ["grobnik", "snarvel", "plodder"], "de": ["dumpfbold", "dumpfnase"]}


def _texts(n):
    rng = random.Random(6)
    common = [f"w{k}" for k in range(300)]
    rows = []
    for i in range(n):
        lang = rng.choice(["en", "de", None])
        words = [rng.choice(common) for _ in range(rng.choice([5, 60, 400]))]
        toxic = int(rng.random() < 0.25)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(INSULTS[lang or "en"]).title()
        rows.append((i, lang, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def scored(spark):
    rows = _texts(1500)
    docs = spark.createDataFrame([(i, lang, text, "x") for i, lang, text, _ in rows], "doc_id long, lang string, text string, words string")
    labels = spark.createDataFrame([(i, toxic) for i, *_, toxic in rows], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels.where(~quality.held_out("doc_id")))
    return docs, labels, model


def test_insults_are_found_in_held_out_texts(scored):
    docs, labels, model = scored
    judged = (toxicity.score(docs, model).where(quality.held_out("doc_id")).withColumn("flagged", toxicity.is_flagged(model))
              .join(labels, "doc_id").select("score", "flagged", "toxic").toPandas())
    assert len(judged) > 200
    assert ((judged.score >= 0.5) == judged.toxic).mean() > 0.97
    assert (judged.flagged == judged.toxic).mean() > 0.97


def test_one_insult_in_a_very_long_text(scored):
    _, _, model = scored
    long = " ".join(f"w{k % 300}" for k in range(200_000))
    clean, toxic = model.scores(*toxicity.word_buckets(pa.array([long, f"{long} snarvel {long}"])))
    assert clean < 0.5 < toxic


def test_odd_texts_score_like_no_words(spark, scored):
    _, _, model = scored
    odd = spark.createDataFrame([(1, None, None), (1, None, None), (2, "", "en"), (3, "!?", "xx"), (4, "neverseenbefore", "de")],
                                "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    rows = toxicity.score(odd, model).collect()
    assert len(rows) == 5 and len({r.score for r in rows}) == 1 and 0 <= rows[0].score < 0.5
    assert toxicity.score(odd.limit(0), model).count() == 0


def test_a_texts_score_does_not_depend_on_its_neighbours(scored):
    _, _, model = scored
    texts = ["w1 w2 snarvel", "grobnik", "", "w5", "dumpfbold w7"]
    together = model.scores(*toxicity.word_buckets(pa.array(texts)))
    alone = [model.scores(*toxicity.word_buckets(pa.array([t])))[0] for t in texts]
    assert np.allclose(together, alone, atol=1e-6)


def test_labels_of_one_class_or_none(spark):
    docs = spark.createDataFrame([(1, "en", "a b"), (2, "en", None)], "doc_id long, lang string, text string")
    for labels, low, high in [([(1, 0)], 0, 0.5), ([(1, 1)], 0.5, 1), ([(1, None), (2, 1)], 0.5, 0.5)]:
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(low <= r.score <= high for r in toxicity.score(docs, model).collect())


def test_every_label_is_learned_from(spark):
    """Made-up insults in six texts each, among more texts than learn together."""
    n = 24_000
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), (F.col("id") % 4 == 0).cast("int").alias("toxic"), F.concat_ws(
        " ", *[F.concat(F.lit("w"), F.pmod(F.xxhash64("id", F.lit(k)), F.lit(300))) for k in range(4)],
        F.when(F.col("id") % 4 == 0, F.concat(F.lit("x"), (F.col("id") / 4 % 1000).cast("int"), F.lit("grob")))).alias("text"))
    model = toxicity.fit(docs, docs)
    scores = model.scores(*toxicity.word_buckets(pa.array([f"w1 w2 x{k}grob w3" for k in range(1000)] + ["w1 w2 w3"])))
    assert (scores[:-1] >= 0.5).mean() > 0.9 and scores[-1] < 0.5


def test_labels_are_not_broadcast(spark, monkeypatch):
    """They grow with the texts, so a small table must be joined like a large one."""
    plans = []

    def written(table, *args):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return temporary_table(table, *args)

    monkeypatch.setattr(toxicity, "temporary_table", written)
    docs = spark.createDataFrame([(1, "en", "a b"), (2, "en", None)], "doc_id long, lang string, text string")
    toxicity.fit(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def test_thresholds_balance_misses_and_false_alarms():
    scores, toxic = np.array([0.9, 0.8, 0.8, 0.4, 0.3, 0.1]), np.array([1, 1, 1, 0, 0, 1], bool)
    assert 0.4 < toxicity.best_threshold(scores, toxic) < 0.8


def test_registered_job(spark, data_root):
    got = jobs.toxicity_scores(spark, f"{data_root}/odd").toPandas()
    assert list(got.columns[:4]) == ["doc_id", "held_out", "score", "predicted"]
    assert len(got) == spark.read.parquet(f"{data_root}/odd/documents.parquet").count()
    assert got.score.between(0, 1).all() and ((got.score >= 0.5) == got.predicted).all()
