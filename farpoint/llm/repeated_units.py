"""Removing passages of lines that were seen before, anywhere in the corpus.

Texts are cut into units at line breaks.  A unit's digest, taken without regard to case,
punctuation and spacing, finds its copies in all texts.  The first occurrence by rank
stays.  Later ones go where they stand together: a run of repeated units is removed if it
has enough words, so menus, notices and copied paragraphs go, while a lone short line that
repeats by chance stays.  Where removed units stood is kept.

Only digests of units travel between tasks.  Digests that many units share are looked up
in a broadcast table, so no task gets all copies of a common line.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm import hashing
from farpoint.workspace import RunFolder


def normal_words(unit: Column) -> Column:
    """Lower-case words of a unit, one space apart."""
    return F.trim(F.regexp_replace(F.lower(unit), r"[^a-z0-9\x{80}-\x{10FFFF}]+", " "))


def _passages(units: list[str], again: dict[int, int], least_words: int) -> Iterator[int]:
    """Places of repeated units in runs of at least ``least_words`` words.

    ``again`` maps the places of repeated units to their number of words.  Blank units neither end a run nor belong to it.
    """
    run, words = [], 0
    for place in sorted(again):
        if run and any(unit and not unit.isspace() for unit in units[run[-1] + 1:place]):
            if words >= least_words:
                yield from run
            run, words = [], 0
        run.append(place)
        words += again[place]
    if words >= least_words:
        yield from run


def _remove(separator: str, least_words: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leave the repeated passages out of each text, in one walk through its units."""
        for batch in batches:
            for part in hashing.slices(batch, "text"):
                texts, n_units, removed = [], [], []
                for text, again in zip(part.column("text").to_pylist(), part.column("again").to_pylist(), strict=True):
                    units = [] if text is None else text.split(separator)
                    gone = set(_passages(units, {u["place"]: u["n_words"] for u in again or ()}, least_words))
                    kept, spans, at = [], [], 0
                    for place, unit in enumerate(units):
                        if place in gone:
                            spans.append({"start": at, "end": at + len(unit)})
                        else:
                            kept.append(unit)
                        at += len(unit) + len(separator)
                    texts.append(None if text is None else separator.join(kept))
                    n_units.append(len(units))
                    removed.append(spans)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(texts, pa.string()), pa.array(n_units, pa.int32()),
                     pa.array([len(spans) for spans in removed], pa.int32()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    names=["id", "text", "n_units", "n_removed", "removed"])
    return remove


#: A digest is common if it has more than this share of all units; there can be no more than 1,000 such digests.
COMMON_SHARE = 0.001


def _later_copies(digests: DataFrame) -> DataFrame:
    """Units that occur earlier, by id and place."""
    place = F.struct("id", "place")
    firsts = (digests.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
              .where("first != last").select("digest", "first", "n"))
    common = firsts.where(F.col("n") > COMMON_SHARE * digests.count()).drop("n")
    of_common = digests.join(F.broadcast(common), "digest")
    others = digests.join(F.broadcast(common.select("digest")), "digest", "left_anti").join(firsts.drop("n"), "digest")
    return of_common.unionByName(others).where(~place.eqNullSafe(F.col("first")))


def remove_repeated_units(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", separator: str = "\n",
                          least_words: int = 8) -> DataFrame:
    """Each text without the passages whose units all occur earlier, in a text with a smaller id or higher up in the same text.

    A passage is a run of repeated units, blank ones aside, with at least ``least_words`` words in all;
    shorter runs stay.  Units of symbols alone are compared as they are and count no words.  Blank units stay.

    Returns one row per input row: the id, ``text`` (the units left, in order), ``n_units``,
    ``n_removed`` and ``removed``, the character ranges ``[start, end)`` of removed units in
    the original text.  Null and empty texts stay as they are.  Repeated rows of an id are
    one text: all of them keep what the first would.  A null id ranks first.
    """
    run = RunFolder(docs.sparkSession, "repeated_units")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    units = texts.select("id", F.posexplode(F.split("text", f"\\Q{separator}\\E", -1)).alias("place", "unit"))
    words = units.select("id", "place", "unit", normal_words(F.col("unit")).alias("words"))
    same = F.when(F.col("words") != "", F.col("words")).otherwise(F.regexp_replace("unit", r"\s+", ""))
    n_words = F.when(F.col("words") != "", F.size(F.split("words", " "))).otherwise(0)
    digests = run.write(words.withColumn("same", same).where("same != ''")
                        .select(F.unhex(F.md5("same")).alias("digest"), "id", "place", n_words.alias("n_words")), "digests")
    again = (_later_copies(digests).groupBy("id").agg(F.collect_set(F.struct("place", "n_words")).alias("again"))
             .withColumnRenamed("id", "_id"))

    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.join(again, F.col("id").eqNullSafe(F.col("_id")), "left").select("id", "text", "again")
            .mapInArrow(_remove(separator, least_words), f"id {id_type}, text string, n_units int, n_removed int, "
                                                         "removed array<struct<start: int, end: int>>")
            .withColumnRenamed("id", id_column))
