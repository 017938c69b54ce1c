"""Frequency-ranked category dictionaries and their application.

A dictionary maps each distinct non-null value of a string column to a code:
0.0 for the most frequent value, then 1.0, ... with ties broken by code-point
order of the text.  Dictionaries are tables (column_name, label, code, n), so
they can be saved, reused on scoring data and joined back; nothing about their
size is assumed.

Sequential encoding follows the loader's rule: columns are taken in order and
each dictionary is fitted on the rows that survived the earlier columns
(rows with a null in an earlier column do not count).  All dictionaries are
still computed in one pass: every row emits (column, value) only for the
columns whose predecessors are all non-null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.operators.ordering import ordered_index

#: Dictionaries of at most this many bytes are broadcast to the join; larger ones are joined by shuffle.
BROADCAST_MAX_BYTES = 64_000_000


def label_counts(df: DataFrame, columns: list[str], sequential: bool = False) -> DataFrame:
    """(column_name, label, n) over non-null values, with map-side pre-aggregation."""
    entries = []
    for i, c in enumerate(columns):
        cond: Column = F.col(c).isNotNull()
        if sequential:
            for prev in columns[:i]:
                cond = cond & F.col(prev).isNotNull()
        entries.append(F.when(cond, F.struct(F.lit(c).alias("column_name"),
                                             F.col(c).cast("string").alias("label"))))
    pairs = df.select(F.explode(F.array(*entries)).alias("_e")).where(F.col("_e").isNotNull())
    return pairs.groupBy(F.col("_e.column_name").alias("column_name"),
                         F.col("_e.label").alias("label")).agg(F.count(F.lit(1)).alias("n"))


def rank_labels(counts: DataFrame) -> DataFrame:
    """Codes from counts: n descending, then label in code-point order, from 0.0."""
    indexed = ordered_index(counts, [F.col("column_name").asc(), F.col("n").desc(), F.col("label").asc()],
                            "_pos")
    starts = indexed.groupBy("column_name").agg(F.min("_pos").alias("_start"))
    # One row per dictionary column.
    return (indexed.join(F.broadcast(starts), "column_name")
                   .select("column_name", "label", (F.col("_pos") - F.col("_start")).cast("double").alias("code"),
                           "n"))


def fit_dictionaries(df: DataFrame, columns: list[str], sequential: bool = False) -> DataFrame:
    """Dictionary table (column_name, label, code, n) for ``columns``."""
    return rank_labels(label_counts(df, columns, sequential))


def dictionary_sizes(dictionary: DataFrame) -> dict[str, tuple[int, int]]:
    """Labels and bytes of each column's dictionary."""
    size = F.sum(F.octet_length("label") + 32)
    return {r[0]: (r[1], r[2]) for r in dictionary.groupBy("column_name").agg(F.count(F.lit(1)), size).collect()}


def apply_dictionaries(df: DataFrame, dictionary: DataFrame, columns: list[str], suffix: str = "_index",
                       drop_original: bool = True, unseen: str = "skip") -> DataFrame:
    """Append ``<column><suffix>`` codes; rows whose value is null are dropped.

    A value without a code drops its row (``unseen="skip"``), fails the job (``"error"``) or gets
    the number of labels as code (``"keep"``): a row with a new category may be the anomaly sought.
    """
    if unseen not in ("skip", "error", "keep"):
        raise ValueError(f"unseen must be skip, error or keep, not {unseen!r}")
    sizes = dictionary_sizes(dictionary)
    out = df
    for c in columns:
        target = f"{c}{suffix}"
        if target in out.columns:
            raise ValueError(f"output column {target} already exists")
        labels, size = sizes.get(c, (0, 0))
        d = dictionary.where(F.col("column_name") == c).select(
            F.col("label").alias("_label"), F.col("code").alias(target))
        if size <= BROADCAST_MAX_BYTES:
            d = F.broadcast(d)
        known = out[c].cast("string") == d["_label"]
        if unseen == "skip":
            out = out.join(d, known).drop("_label")
        else:
            new = F.lit(float(labels)) if unseen == "keep" else F.raise_error(
                F.concat(F.lit(f"{c} has a value that the dictionary lacks: "), F.col(c).cast("string"))).cast("double")
            out = out.where(F.col(c).isNotNull()).join(d, known, "left").drop("_label")
            out = out.withColumn(target, F.coalesce(target, new))
        if drop_original:
            out = out.drop(c)
    return out


def encode_sequentially(df: DataFrame, columns: list[str], suffix: str = "_index") -> tuple[DataFrame, DataFrame]:
    """The loader's encoding: (encoded rows, dictionary table).

    Output columns: the columns not encoded, in their order, then the codes in
    the order of ``columns``.
    """
    dictionary = fit_dictionaries(df, columns, sequential=True)
    keep = [c for c in df.columns if c not in columns]
    survivors = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    encoded = apply_dictionaries(survivors, dictionary, columns, suffix)
    return encoded.select(*keep, *[f"{c}{suffix}" for c in columns]), dictionary


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
