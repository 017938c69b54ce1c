"""Finding benchmark passages in training texts by greedy string tiling.

A passage that was copied whole, cut in pieces or reordered still shares long runs of
words with the benchmark item.  Words in a row that a text shares with an item are the
seeds.  From them the longest run common to both is marked first, then the next longest
among unmarked words, until no run of the least length is left.  The share of the item
that is marked decides.

The texts are read once and never shuffled.  Only the benchmark travels: it is split
into parts of a fixed number of bytes, and each part is broadcast for one pass over the
texts, so a benchmark of any size fits in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farpoint.llm import hashing

#: Benchmark text in one broadcast part, on average.
PART_BYTES = 16_000_000
_FILTER_BITS = 22


class Benchmark:
    """One part of the benchmark: the words of its items and the places of their seeds, ordered by hash."""

    def __init__(self, ids: list, texts: pa.Array, words: int):
        found = hashing.words(texts)
        self.ids, self.words, self.first = ids, found.hashes, found.first
        at = np.arange(max(0, len(self.words) - words + 1))
        item = np.searchsorted(self.first, at, side="right") - 1
        at = at[at + words <= self.first[item + 1]]
        seeds = run_hashes(self.words, words)[at]
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.places = seeds[order], at[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every ``length`` words in a row."""
    total = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(total)]
    return hashing.mix(total)


def tile(text_at: np.ndarray, item_at: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(length, text word, item word)`` from the seeds common to a text and an item.

    Seeds next to each other on a diagonal are one common run.  Ties go to the run that
    starts first in the text, then in the item.
    """
    order = np.lexsort((text_at, text_at - item_at))
    text_at, item_at = text_at[order], item_at[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(text_at) != 1) | (np.diff(item_at) != 1)]))
    lengths = np.diff(np.append(new, len(text_at))) + least - 1
    t, i, n = text_at[new], item_at[new], lengths
    tiles = []
    while len(n):
        best = np.lexsort((i, t, -n))[0]
        bt, bi, bn = int(t[best]), int(i[best]), int(n[best])
        tiles.append((bn, bt, bi))
        # What is left of each run before and after the words just marked.
        from_t, to_t, from_i, to_i = bt - t, bt + bn - t, bi - i, bi + bn - i
        pieces = []
        cuts = np.sort(np.stack([np.clip(x, 0, n) for x in (from_t, to_t, from_i, to_i)]), axis=0)
        for a, b in ((np.zeros_like(n), cuts[0]), (cuts[0], cuts[1]), (cuts[1], cuts[2]), (cuts[2], cuts[3]), (cuts[3], n)):
            middle = a + (b - a) // 2
            marked = (middle >= from_t) & (middle < to_t) | (middle >= from_i) & (middle < to_i)
            keep = (b - a >= least) & ~marked
            pieces.append(np.stack([t[keep] + a[keep], i[keep] + a[keep], (b - a)[keep]]))
        t, i, n = np.concatenate(pieces, axis=1)
    return tiles


def _candidates(part: Benchmark, item_at: np.ndarray, least: int, coverage: float) -> Iterator[tuple[int, slice]]:
    """Items of which all seeds together cover enough words, with their range in the ascending places ``item_at``.

    All items are judged at once, so a phrase that many share costs no more than its places.
    """
    places = np.unique(item_at)
    item = np.searchsorted(part.first, places, side="right") - 1
    new = np.flatnonzero(np.diff(item, prepend=-1))
    covered = np.minimum(np.diff(places, append=places[-1] + least), least)
    covered[np.append(new[1:], len(places)) - 1] = least  # an item's last seed counts whole
    others = item[new]
    sizes = part.first[others + 1] - part.first[others]
    for other in others[np.add.reduceat(covered, new) >= coverage * sizes]:
        yield int(other), slice(*np.searchsorted(item_at, part.first[other:other + 2]))


def _search(part: Benchmark, least: int, coverage: float):
    def search(found: hashing.Words) -> Iterator[tuple[int, int, int, list[tuple[int, int, int]]]]:
        """``(text, item, marked words, tiles)`` of every text and item that share enough."""
        runs = run_hashes(found.hashes, least)
        at = np.flatnonzero(part.maybe[runs >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(part.seeds, runs[at], side=s) for s in ("left", "right"))
        at, low, high = (x[high > low] for x in (at, low, high))
        text = np.searchsorted(found.first, at, side="right") - 1
        whole = at + least <= found.first[text + 1]
        at, low, high, text = at[whole], low[whole], high[whole], text[whole]
        for one in np.unique(text):
            mine = text == one
            counts = (high - low)[mine]
            hits = np.repeat(low[mine] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            text_at, item_at = np.repeat(at[mine], counts), part.places[hits]
            order = np.argsort(item_at, kind="stable")  # items lie one after the other
            text_at, item_at = text_at[order], item_at[order]
            for other, here in _candidates(part, item_at, least, coverage):
                size = part.first[other + 1] - part.first[other]
                tiles = tile(text_at[here], item_at[here], least)
                marked = sum(n for n, _, _ in tiles)
                if marked >= coverage * size:
                    yield one, other, marked, tiles
    return search


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text", least: int = 5,
                 coverage: float = 0.8) -> DataFrame:
    """Texts that hold at least ``coverage`` of the words of a benchmark item in tiles of ``least`` words or more.

    One row per text and item: the text's id, the item's id, ``item_words``,
    ``matched_words``, ``coverage`` and ``tiles``, the byte ranges ``[start, end)`` of the
    matches in the lower-cased UTF-8 text, longest match first.  Null and empty texts
    match nothing; an item of fewer than ``least`` words can't be told from chance and
    matches nothing.  Repeated rows of ``docs`` give repeated results, repeated items
    one each.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    item_type, id_type = items.schema["item"].dataType.simpleString(), docs.schema[id_column].dataType.simpleString()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, ceil(size / PART_BYTES))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = (f"id {id_type}, item {item_type}, item_words bigint, matched_words bigint, coverage double, "
              "tiles array<struct<start: bigint, end: bigint>>")

    wanted = to_arrow_schema(StructType.fromDDL(schema))

    def one_pass(k: int) -> DataFrame:
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).distinct().toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark(table["item"].to_pylist(), table["text"], least))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = shared.value
            search = _search(part, least, coverage)
            for batch in batches:
                for piece in hashing.slices(batch, "text"):
                    found = hashing.words(piece.column("text"))
                    ids, out = piece.column("id"), []
                    for text, item, marked, tiles in search(found):
                        words = int(part.first[item + 1] - part.first[item])
                        spans = [{"start": int(found.starts[t] - found.texts[text]),
                                  "end": int(found.ends[t + n - 1] - found.texts[text])} for n, t, _ in tiles]
                        out.append({"id": ids[int(text)].as_py(), "item": part.ids[item], "item_words": words,
                                    "matched_words": marked, "coverage": marked / words, "tiles": spans})
                    if out:
                        yield pa.RecordBatch.from_pylist(out, schema=wanted)
        return rows.where("text is not null").mapInArrow(scan, schema)

    found = reduce(DataFrame.unionByName, (one_pass(k) for k in range(parts)))
    return found.withColumnsRenamed({"id": id_column, "item": item_column})
