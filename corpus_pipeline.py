"""From raw documents to a training mix, in five stages.

Each stage is a function ``(spark, docs, data_dir)`` that works on all documents its
predecessor kept.  :func:`run` writes every stage's result as a table and hands that to the
next, so lost executors repeat one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import unused_name
from farpoint.llm import decontaminate, jaccard_join, jobs, mixing, pseudonyms, quality
from farpoint.sources.tables import read_table
from farpoint.workspace import RunFolder


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null and empty texts are judged as texts without any words.  Repeated rows share one verdict.
    """
    quality_column = unused_name(docs, "_quality")
    scored = quality.score(docs, jobs.quality_model(spark, data_dir), score_column=quality_column)
    return scored.where(F.col(quality_column) >= jobs.KEEP_SCORE).drop(quality_column)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates.

    Null texts and texts without words are classes of their own and stay.  Repeated rows of an id with one text become one.
    """
    leader = unused_name(docs, "_leader")
    leaders = jaccard_join.near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias(leader))
    return docs.join(leaders, F.col("doc_id").eqNullSafe(F.col(leader)), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items.

    Null and empty texts hold none and stay.  All rows of an id go if one of them holds an item.
    """
    leak = unused_name(docs, "_leak")
    leaks = decontaminate.contaminated(docs, read_table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias(leak))
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col(leak)), "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; lengths are counted anew.

    Null and empty texts stay as they are, with a length of null and 0.  No row goes.
    """
    clean = pseudonyms.pseudonymise(docs, jobs.DEMO_KEY)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the mix, each once, with ``copies``: how often to train on it.

    Documents without words are not taken.  Null sources are one source.  An input column ``copies`` is replaced.
    """
    docs = docs.drop("copies")
    taken = unused_name(docs, "_id")
    copies = mixing.mix(docs).where("copies > 0").select(F.col("doc_id").alias(taken), "copies").dropDuplicates([taken])
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col(taken))).drop(taken)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the documents table."""
    folder = RunFolder(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = folder.write(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
