"""The corpus operations applied to the tables of a data folder, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm import archive, decontaminate, jaccard_join, licences, mixing, pseudonyms, quality, repeated_text, repeated_units, top_k, toxicity
from farpoint.sources.tables import read_table
from farpoint.workspace import RunFolder

#: Documents with a lower score are rejected.
KEEP_SCORE = 0.3

#: Repeated lines go where a run of them has this many words: about a sentence more than what repeats by chance.
PASSAGE_WORDS = 15

#: Key of the registered job.  Jobs on real data take theirs from a secret store.
DEMO_KEY = "change-me"


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licences.find_licences(read_table(spark, data_dir, "documents"))


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """The classifier learned from the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    return quality.fit(read_table(spark, data_dir, "documents"), labels.where(~quality.held_out("doc_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from learning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    scored = quality.score(docs, quality_model(spark, data_dir))
    return scored.select("doc_id", quality.held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth embedding."""
    return top_k.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the passages."""
    return decontaminate.contaminated(read_table(spark, data_dir, "documents"),
                                      read_table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates, links and copies of every document."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and describe each page's record and whole payload."""
    folder = RunFolder(spark, "page_archive").table_path("warc")
    archive.write_archives(read_table(spark, data_dir, "pages"), folder)
    whole = archive.restore(archive.read_archives(spark, folder))
    return whole.select(archive.page_id(F.col("record_id")).alias("page_id"),
                        F.octet_length("payload").cast("long").alias("payload_bytes"),
                        archive.payload_digest(F.col("payload")).alias("payload_digest"), "record_type",
                        archive.page_id(F.col("refers_to")).alias("refers_to"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms, and how many were replaced."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return pseudonyms.pseudonymise(docs, DEMO_KEY, count_column="n_replaced")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of lines that earlier ones have; lone short lines stay."""
    return repeated_units.remove_repeated_units(read_table(spark, data_dir, "documents"), least_words=PASSAGE_WORDS)


def documents_without_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that also start earlier."""
    left = repeated_text.remove_repeated_text(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes from every document."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, whether it was held out from learning, and whether its language's threshold flags it."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "lang", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    model = toxicity.fit(docs, labels.where(~quality.held_out("doc_id")))
    return toxicity.score(docs, model).select(
        "doc_id", quality.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        toxicity.is_flagged(model).alias("flagged"))
