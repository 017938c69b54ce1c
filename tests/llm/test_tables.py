"""Exact search, page archives, source mixes and the whole pipeline."""

import gzip
import hashlib
import re
from base64 import b32encode
from glob import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farpoint.llm import archive, mixing, top_k


@pytest.mark.parametrize("shard_rows, block_rows", [(8192, 4096), (90, 7)])
def test_best_products_match_brute_force(spark, monkeypatch, shard_rows, block_rows):
    monkeypatch.setattr(top_k, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(top_k, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(8)
    vectors = {i: [float(x) for x in np.round(rng.normal(size=6), 1)] for i in range(400)}
    vectors |= {400: [1.0, None] + [0.0] * 4, 401: None, 402: [float("nan")] * 6, 403: [float("inf")] * 6, 404: [2.0]}
    rows = spark.createDataFrame([*vectors.items(), (0, vectors[0])], "vec_id long, embedding array<float>")
    got = {}
    for r in top_k.top_k(rows, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: np.floor(np.pad(np.float32(v).astype(float), (0, 6 - len(v))) * 256) for i, v in vectors.items() if i < 400 or i == 404}
    want = {}
    for q in range(0, 400, 20):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want[q] = [(n, i, -s) for n, (s, i) in enumerate(ranked, 1)]
    assert got == want


def test_vectors_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 90)
    rows = spark.range(400).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    found = top_k.top_k(rows, F.col("vec_id") % 20 == 0)
    assert len(found.collect()) == 100
    assert "BroadcastHashJoin [shard" not in found._jdf.queryExecution().executedPlan().toString()


def test_fewer_vectors_than_asked_for(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_k.top_k(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_k.top_k(rows.limit(0), F.lit(True)).count() == 0


#: Made-up pages; one payload looks like the end and start of a record.
PAGES = [(3, "http://a.example/", "<p>same</p>"), (1, "http://b.example/", "<p>same</p>"), (2, None, None), (5, "u\r\nx", ""),
         (4, "http://c.example/é", "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"), (6, "http://d.example/", "<p>same</p>")]


def test_archives_give_back_every_payload(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    archive.write_archives(pages, f"{tmp_path}/warc")
    records = archive.read_archives(spark, f"{tmp_path}/warc")
    assert records.where("payload is not null").count() == 3
    whole = {r.page: r for r in archive.restore(records).withColumn("page", archive.page_id(F.col("record_id"))).collect()}
    assert {i: bytes(r.payload).decode() for i, r in whole.items()} == {i: html or "" for i, _, html in PAGES}
    assert {i: r.refers_to for i, r in whole.items() if r.record_type == "revisit"} \
        == {3: "<urn:page:1>", 6: "<urn:page:1>", 5: "<urn:page:2>"}
    for i, r in whole.items():
        assert r.digest == b32encode(hashlib.sha1(bytes(r.payload)).digest()).decode()


def test_pages_with_negative_ids(spark, tmp_path):
    pages = spark.createDataFrame([(-7, None, "<p>same</p>"), (0, None, "<p>same</p>")], "page_id long, url string, html string")
    archive.write_archives(pages, f"{tmp_path}/warc")
    found = archive.read_archives(spark, f"{tmp_path}/warc").select(
        archive.page_id(F.col("record_id")).alias("page"), archive.page_id(F.col("refers_to")).alias("first")).collect()
    assert sorted(map(tuple, found)) == [(-7, None), (0, -7)]


def test_damaged_payloads_stop_the_reader(spark, tmp_path):
    pages = spark.createDataFrame(PAGES[:1], "page_id long, url string, html string")
    archive.write_archives(pages, f"{tmp_path}/warc")
    (tmp_path / "damaged").mkdir()
    for k, name in enumerate(glob(f"{tmp_path}/warc/part-*")):
        data = gzip.open(name).read().replace(b"same", b"some")
        (tmp_path / "damaged" / f"part-{k}.gz").write_bytes(gzip.compress(data))
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archives(spark, f"{tmp_path}/damaged").collect()


def _targets(sizes, most=3.0):
    """Weights 1, 2, 3 in turn; what passes the limit is shared again."""
    weights = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full = set()
    while True:
        rate = (sum(sizes.values()) - sum(most * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s in sizes if s not in full and rate * weights[s] > most * sizes[s]}
        if not more:
            return {s: most * sizes[s] if s in full else rate * weights[s] for s in sizes}
        full |= more


def test_sources_meet_their_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " \t".join(["wörd"] * int(n)), s) for i, (n, s) in enumerate(zip(
        rng.integers(0, 60, 900), rng.choice(["a", "b", "c", "Z", None], 900, p=[0.6, 0.2, 0.1, 0.02, 0.08]), strict=True))]
    rows += [(900, None, "a"), (901, "", "b"), (902, "word", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs).collect()
    source = {i: s for i, _, s in rows}
    sizes, taken, target = {}, {}, {}
    for r in mixed:
        s = source[r.doc_id]
        sizes[s] = sizes.get(s, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", rows[r.doc_id][1] or ""))
        taken[s] = taken.get(s, 0) + r.taken
        target[s] = r.target
        assert r.taken == r.copies * r.size <= 3 * r.size
    want = _targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= max(3, 0.01 * want[s])
    assert sorted(mixing.mix(docs.repartition(5)).collect()) == sorted(mixed)


def test_chances_follow_sizes(spark):
    """Many documents of each size are as many draws; the source gives a quarter of its words, and its longest documents for certain."""
    sizes = [10, 20, 30, 40, 50, 60, 70, 80, 90, 100] * 600 + [5000] * 5
    rows = [(k, "w " * n, "a") for k, n in enumerate(sizes)] + [(k, "w " * n, "b") for k, n in enumerate(sizes, len(sizes))]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 7)).toPandas()
    drawn = mixed[mixed.doc_id < len(sizes)]
    found = (drawn.copies > 0).groupby(drawn["size"]).mean()
    assert found[5000] == 1 and drawn.copies.max() == 1
    slope = (0.25 * sum(sizes) - 25_000) / sum(n * n for n in sizes[:6000])
    for n in range(10, 101, 10):
        assert abs(found[n] - slope * n) < 0.07


def test_small_sources_come_near_their_target(spark):
    rng = np.random.default_rng(4)
    rows = [(s * 100 + k, "w " * int(n), f"s{s:02}") for s in range(30) for k, n in enumerate(rng.integers(5, 400, 25))]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    per_source = mixed.assign(source=mixed.doc_id // 100).groupby("source").agg({"taken": "sum", "target": "first"})
    assert ((per_source.target - per_source.taken) / per_source.target).between(0, 0.02).all()


def test_mix_without_words(spark):
    empty = spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id long, text string, source string")
    assert [r.taken for r in mixing.mix(empty).collect()] == [0, 0]
    assert mixing.mix(empty.limit(0)).count() == 0


def test_pipeline_keeps_the_columns_and_clean_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = corpus_pipeline.run(spark, data_dir)
    assert mixed.columns == [*docs.columns, "copies"]
    assert 0.4 * docs.count() < mixed.count() == mixed.select("doc_id").distinct().count()


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_stages_take_no_rows_and_null_columns(spark, data_root, stage):
    data_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert stage(spark, docs.limit(0), data_dir).count() == 0
    nulls = docs.select([F.lit(None).cast(t).alias(n) for n, t in docs.dtypes]).limit(3)
    assert stage(spark, nulls, data_dir).columns[:5] == docs.columns
    stage(spark, nulls, data_dir).collect()


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_stages_keep_further_columns(spark, data_root, stage):
    data_dir = f"{data_root}/sf0.001"
    names = ["_quality", "_leader", "_leak", "_id", "_cards", "_images"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("*", *[F.col("doc_id").alias(n) for n in names])
    kept = stage(spark, docs, data_dir)
    assert kept.columns[:len(docs.columns)] == docs.columns
    rows = kept.collect()
    assert rows and all(r[n] == r.doc_id for r in rows for n in names)
