"""Removing text that was seen before, down to the byte, by column-wise suffix sorting.

A string of ``length`` bytes is repeated if it starts anywhere earlier in the corpus.  All
bytes that such strings cover are removed.

Every string is filed under its anchor, the short gram with the least hash inside it, so
equal strings meet and lie the same way around it.  Anchors that occur once are dropped
before any text moves.  The texts around the others, laid out with anchors in one column,
are sorted column by column from the right: each round puts one symbol before every text,
which keeps the sorted order and the common prefixes of neighbours up to date.  Where a
common prefix reaches ``length``, strings are equal.

Texts meet in buckets of a bounded size, dealt by anchor through Spark's shuffle files.  An
anchor too frequent for a bucket has its strings compared by digest in a grouped minimum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm import hashing
from farpoint.workspace import RunFolder

GRAM = 24
#: Places of one anchor beyond which its strings are compared by digest; a bucket holds as many on average.
BUCKET_ROWS = 60_000
_PLACE_BITS = np.uint64(28)
_CHUNK_BYTES = 1 << 20
_PAD = 0xFF  # never in UTF-8


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` values in a row."""
    size, n = 1, len(values) - width + 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size:width - size + n])


def anchors(data: np.ndarray, texts_at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: first string's start, number of strings, anchor's place, anchor's hash."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashing.range_hashes(hashing.prefix_hashes(data), at, at + GRAM)
    mask = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    least = _sliding_least((grams & ~mask) | at.astype(np.uint64), length - GRAM + 1)
    place = (least & mask).astype(np.int64)
    text = np.searchsorted(texts_at, np.arange(len(place)), side="right") - 1
    starts = np.flatnonzero(np.arange(len(place)) + length <= texts_at[text + 1])
    if not len(starts):
        return (starts,) * 3 + (np.empty(0, np.uint64),)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(place[starts]) != 0) | (np.diff(starts) != 1)]))
    first = starts[new]
    return first, np.diff(np.append(new, len(starts))), place[first], grams[place[first]]


def _chunks(part: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """``(bytes, text starts, row numbers, offset)``; a very long text comes in overlapping chunks."""
    data, texts_at = hashing.flat_bytes(part.column("text"))
    rows = np.arange(part.num_rows)
    if part.num_rows > 1 or len(data) <= 2 * _CHUNK_BYTES:
        yield data, texts_at, rows, 0
        return
    for at in range(0, len(data), _CHUNK_BYTES):
        piece = data[at:at + _CHUNK_BYTES + length - 1]
        yield piece, np.array([0, len(piece)]), rows, at


def _find_anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "text"):
                for data, texts_at, rows, offset in _chunks(part, length):
                    first, count, place, key = anchors(data, texts_at, length)
                    text = np.searchsorted(texts_at, first, side="right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(rows[text])), pa.array(key.view(np.int64)),
                         pa.array((first - texts_at[text] + offset).astype(np.int32)), pa.array((place - first).astype(np.int16)),
                         pa.array(count.astype(np.int16))], names=["id", "key", "start", "lead", "strings"])
    return find


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts around the anchors listed with each document."""
        for batch in batches:
            for part in hashing.slices(batch, "text"):
                data, texts_at = hashing.flat_bytes(part.column("text"))
                lists = part.column("runs")
                runs = lists.flatten()
                row = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
                start, strings = (runs.field(n).to_numpy().astype(np.int64) for n in ("start", "strings"))
                begin = texts_at[row] + start
                whole = data.tobytes()
                pieces = [whole[a:b] for a, b in zip(begin.tolist(), (begin + strings + length - 1).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), *[runs.field(n) for n in ("bucket", "start", "lead", "strings")],
                     pa.array(pieces, pa.binary())], names=["id", "bucket", "start", "lead", "strings", "piece"])
    return cut


def _previous_least(symbols: np.ndarray, common: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For neighbours in the new ``order`` with one symbol, the common prefix they had before it was put in front."""
    out = np.zeros(len(order), common.dtype)
    sorted_symbols = symbols[order]
    edges = np.flatnonzero(np.concatenate([[True], np.diff(sorted_symbols) != 0, [True]]))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b - a > 1 and sorted_symbols[a] != _PAD:
            at = order[a:b]
            out[a + 1:b] = np.minimum.reduceat(common[:at[-1] + 1], at[:-1] + 1) + 1
    return out


def sort_columns(columns: np.ndarray, age: np.ndarray, length: int) -> np.ndarray:
    """``[column, text]``: whether the string that starts there equals that of an older text in the same column.

    ``columns`` holds one row of symbols per column, padded where a text has none.
    """
    repeated = np.zeros(columns.shape, bool)
    order, common = np.arange(columns.shape[1]), np.zeros(columns.shape[1], np.uint16)
    for column in range(len(columns) - 1, -1, -1):
        symbols = columns[column][order]
        turn = np.argsort(symbols, kind="stable")
        common = np.minimum(_previous_least(symbols, common, turn), length)
        order = order[turn]
        if (common >= length).any():
            groups = np.flatnonzero(common < length)
            oldest = np.repeat(np.minimum.reduceat(age[order], groups), np.diff(np.append(groups, len(order))))
            repeated[column, order] = age[order] != oldest
    return repeated


def _compare(length: int):
    def compare(table: pa.Table) -> pa.Table:
        """Byte ranges repeated within a bucket."""
        table = table.combine_chunks()
        start, lead = (table[n].to_numpy().astype(np.int64) for n in ("start", "lead"))
        ids = table["id"].combine_chunks()
        number = np.where(ids.is_null().to_numpy(zero_copy_only=False), np.iinfo(np.int64).min,
                          ids.fill_null(0).to_numpy(zero_copy_only=False))
        _, age = np.unique(np.stack([number, start + lead], axis=1), axis=0, return_inverse=True)
        pieces = table["piece"].to_pylist()
        before = lead.max() - lead
        columns = np.full((len(pieces), (before + [len(p) for p in pieces]).max()), _PAD, np.uint8)
        for row, (skip, piece) in enumerate(zip(before.tolist(), pieces, strict=True)):
            columns[row, skip:skip + len(piece)] = np.frombuffer(piece, np.uint8)
        repeated = sort_columns(np.ascontiguousarray(columns.T), age.ravel(), length).T
        edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        shift = start[row] - before[row]
        return pa.table({"id": ids.take(pa.array(row)), "begin": pa.array(begin + shift), "end": pa.array(end + shift + length - 1)})
    return compare


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in hashing.slices(batch, "text"):
            out: dict[str, list] = {"n_bytes": [], "spans": [], "kept": [], "kept_sha256": []}
            for text, ranges in zip(part.column("text"), part.column("ranges"), strict=True):
                data = (text.as_py() or "").encode()
                spans: list[list[int]] = []
                for one in sorted(ranges.as_py() or [], key=lambda r: (r["begin"], r["end"])):
                    if spans and one["begin"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], one["end"])
                    else:
                        spans.append([one["begin"], one["end"]])
                edges = [0, *[x for span in spans for x in span], len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out["n_bytes"].append(len(data))
                out["spans"].append([{"begin": a, "end": b} for a, b in spans])
                out["kept"].append(kept)
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            spans_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(out["n_bytes"], pa.int64()), pa.array(out["spans"], spans_type),
                 pa.array(out["kept"], pa.binary()), pa.array(out["kept_sha256"])], names=["id", *out])


def remove_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 100,
                         bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Each text without the bytes covered by a ``length``-byte string that also starts earlier.

    Earlier is in a text with a smaller id, or further up in the same text.  Strings are
    judged on the input, not on what is left, and never cross texts.

    Returns one row per input row: the id, ``n_bytes``, ``spans`` (removed byte ranges
    ``[begin, end)``, merged), ``kept`` (the bytes left, in order; a cut may fall inside a
    character) and ``kept_sha256``.  A null text is empty.  Ids are whole numbers; a null id
    comes before all others.  Repeated rows of an id are one text.
    """
    run = RunFolder(docs.sparkSession, "repeated_text")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    places = texts.mapInArrow(_find_anchors(length), "id bigint, key bigint, start int, lead smallint, strings smallint")
    again = run.write(places.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "anchors")
    often = F.col("n") > bucket_rows
    total = again.agg(F.coalesce(F.sum(F.when(~often, F.col("n"))), F.lit(0))).first()[0]
    bucket = F.when(~often, F.pmod("key", F.lit(max(1, -(-total // bucket_rows))))).cast("int")

    runs = (places.join(again.select("key", bucket.alias("bucket")), "key")
            .groupBy("id").agg(F.collect_list(F.struct("bucket", "start", "lead", "strings")).alias("runs"))
            .withColumnRenamed("id", "_id"))
    around = run.write(texts.join(runs, F.col("id").eqNullSafe(F.col("_id"))).select("id", "text", "runs").mapInArrow(
        _cut(length), "id bigint, bucket int, start int, lead smallint, strings smallint, piece binary"), "pieces")

    ranges = "id bigint, begin bigint, end bigint"
    sorted_ranges = (around.where("bucket is not null").groupBy("bucket").applyInArrow(_compare(length), ranges))
    strings = (around.where("bucket is null").select("id", "start", "piece", F.explode(F.sequence(F.lit(0), F.col("strings") - 1)).alias("k"))
               .select("id", (F.col("start") + F.col("k")).cast("long").alias("begin"),
                       F.unhex(F.md5(F.substring("piece", F.col("k") + 1, F.lit(length)))).alias("digest")))
    oldest = strings.groupBy("digest").agg(F.min(F.struct("id", "begin")).alias("oldest"))
    digest_ranges = (strings.join(oldest, "digest").where(~F.struct("id", "begin").eqNullSafe(F.col("oldest")))
                     .select("id", "begin", (F.col("begin") + length).alias("end")))
    removed = (sorted_ranges.unionByName(digest_ranges).groupBy("id")
               .agg(F.collect_set(F.struct("begin", "end")).alias("ranges")).withColumnRenamed("id", "_id"))
    return (texts.join(removed, F.col("id").eqNullSafe(F.col("_id")), "left").select("id", "text", "ranges")
            .mapInArrow(_remove, "id bigint, n_bytes bigint, spans array<struct<begin: bigint, end: bigint>>, kept binary, "
                                 "kept_sha256 string")
            .withColumnRenamed("id", id_column))
