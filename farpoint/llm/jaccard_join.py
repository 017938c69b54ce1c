"""Near-duplicate texts: a self join on the Jaccard similarity of word n-grams.

Candidates come from fixed MinHash bands, one for each tree: texts that agree in all
minimum hashes of a band are candidates.  The band's length is the longest at which a
pair at the threshold meets in some band with the target probability.  Every candidate
family is then compared exactly.

What scales how:

* Equal texts are one node from the start, so thousands of copies cost one comparison.
* Bands give one edge per text to the smallest text with the same hashes, never all pairs.
* Exact comparison works on blocks of a family, bounded by their number of n-grams and
  of texts; a large family becomes many block pairs on many tasks.  It returns counts and a
  spanning forest, one row per text and block pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm import hashing
from farpoint.llm.components import components
from farpoint.workspace import RunFolder

#: N-grams in one block of a family: 8 MB of hashes.
BLOCK_SHINGLES = 1_000_000
#: Texts in one block: a task counts the common n-grams of all pairs from two blocks in a table of 64 MB.
BLOCK_TEXTS = 2048


def matched_depth(threshold: float, trees: int, max_depth: int, recall: float) -> int:
    """Longest prefix at which a pair at ``threshold`` still meets with probability ``recall`` in one of the trees."""
    for depth in range(max_depth, 0, -1):
        if 1 - (1 - threshold ** depth) ** trees >= recall:
            return depth
    raise ValueError(f"{trees} trees can't reach a recall of {recall} at similarity {threshold}")


def _node_hashes(found: hashing.Words) -> list[bytes | None]:
    """128 bits for each text's sequence of words; None for a text without words."""
    place = np.arange(len(found.hashes)) - np.repeat(found.first[:-1], np.diff(found.first))
    sums = []
    for salt in (0x632BE59BD9B4E019, 0x9E6D62D06F6A9A9B):
        running = np.zeros(len(found.hashes) + 1, np.uint64)
        np.cumsum(hashing.mix(found.hashes + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(salt)),
                  out=running[1:])
        sums.append(running[found.first[1:]] - running[found.first[:-1]])
    both = np.stack(sums, axis=1).astype(">u8")
    return [row.tobytes() if n else None for row, n in zip(both, np.diff(found.first), strict=True)]


def _sign(words: int, trees: int, depth: int):
    factors = np.random.default_rng(5).integers(1, 1 << 63, trees * depth, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "text"):
                found = hashing.words(part.column("text"))
                grams, first = hashing.shingles(found, words)
                full = np.flatnonzero(np.diff(first))
                keys = np.zeros((part.num_rows, trees), np.uint64)
                for k, factor in enumerate(factors if len(full) else ()):
                    tree = k // depth
                    low = np.minimum.reduceat(grams * factor, first[full])
                    keys[full, tree] = hashing.mix(keys[full, tree] + low + np.uint64(tree))
                nodes = _node_hashes(found)
                keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), trees)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(nodes, pa.binary()), pa.array(np.diff(first), pa.int64()),
                     keys.cast(pa.list_(pa.int64()))], names=["id", "node", "grams", "keys"])
    return sign


def _gram_sets(words: int):
    def gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "text"):
                found = hashing.words(part.column("text"))
                grams, first = hashing.shingles(found, words)
                same = [a == b for a, b in zip(_node_hashes(found), part.column("node").to_pylist(), strict=True)]
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                out = pa.RecordBatch.from_arrays(
                    [part.column("family"), part.column("blocks"), part.column("node"), pa.array(sets, pa.binary())],
                    names=["family", "blocks", "node", "grams"])
                yield out.filter(pa.array(same, pa.bool_()))
    return gram_sets


def _roots(linked: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each index of a symmetric boolean matrix."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            root[i], reached = i, np.array([i])
            while len(reached):
                reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
                root[reached] = i
    return root


def _compare(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        """Exact similarity within a block, or between two blocks, of one family."""
        table = table.combine_chunks()
        seen = dict(zip(table["node"].to_pylist(), zip(table["grams"].to_pylist(), table["own"].to_pylist()),
                        strict=True))  # repeated rows count once
        nodes = sorted(seen)
        sets = [np.frombuffer(seen[n][0], np.uint64) for n in nodes]
        side = np.array([seen[n][1] for n in nodes])
        sizes = np.array([len(s) for s in sets])
        grams, times = np.unique(np.concatenate(sets), return_counts=True)
        shared = grams[times > 1]
        common = np.zeros((len(nodes), len(nodes)), np.float32)
        width = max(1, (1 << 23) // len(nodes))
        for at in range(0, len(shared), width):
            part = shared[at:at + width]
            holds = np.zeros((len(nodes), len(part)), np.float32)
            for row, s in enumerate(sets):
                s = s[np.searchsorted(s, part[0]):np.searchsorted(s, part[-1], side="right")]
                place = np.searchsorted(part, s)
                holds[row, place[part[np.minimum(place, len(part) - 1)] == s]] = 1
            common += holds @ holds.T
        linked = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-3
        np.fill_diagonal(linked, False)
        if table["left"][0].as_py() != table["right"][0].as_py():
            linked &= side[:, None] != side[None, :]
        root, links = _roots(linked), linked.sum(axis=1)
        some = np.flatnonzero(links)
        return pa.table({"node": pa.array([nodes[i] for i in some], pa.binary()),
                         "root": pa.array([nodes[root[i]] for i in some], pa.binary()),
                         "links": pa.array(links[some], pa.int64())})
    return compare


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8,
                    words: int = 5, trees: int = 16, max_depth: int = 8, recall: float = 0.999) -> DataFrame:
    """The class of near-duplicates of every row.

    Two texts are linked if the Jaccard similarity of their sets of ``words`` words in
    a row is at least ``threshold``; classes are the connected groups of linked or equal
    texts.  Texts are equal if they have the same words in the same order, without
    regard to case and punctuation; a text of fewer than ``words`` words is linked to
    equal texts only.

    Returns one row per input row: the id, ``class_id`` (smallest id of the class),
    ``n_links`` (different texts linked to this one) and ``n_copies`` (rows of this very
    text).  A null text, or one without words, is a class of its own.  Repeated rows are
    copies; null ids are kept, and name a class only if it has no other id.
    """
    run = RunFolder(docs.sparkSession, "near_duplicates")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    depth = matched_depth(threshold, trees, max_depth, recall)
    signed = run.write(rows.mapInArrow(_sign(words, trees, depth),
                                       f"id {id_type}, node binary, grams bigint, keys array<bigint>"), "signed")

    texts = run.write(signed.where("node is not null").groupBy("node")
                      .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n_copies"),
                           F.first("grams").alias("grams"), F.first("keys").alias("keys")), "texts")
    under = texts.select("node", F.explode("keys").alias("key"))
    tops = under.groupBy("key").agg(F.min("node").alias("top"), F.max("node").alias("last")).where("top != last")
    edges = under.join(tops.select("key", "top"), "key").select(F.col("node").alias("a"), F.col("top").alias("b"))
    families = run.write(components(edges, run, "families").join(texts.select("node", "id", "grams"), "node"), "families")
    blocks = families.groupBy("root").agg(F.ceil(F.greatest(
        F.sum("grams") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_TEXTS)).cast("int").alias("blocks"))
    members = (families.join(blocks, "root")
               .select(F.col("root").alias("family"), "blocks", "node", F.col("id").alias("member")))

    sets = (rows.join(members, F.col("id").eqNullSafe(F.col("member"))).select("family", "blocks", "node", "text")
            .mapInArrow(_gram_sets(words), "family binary, blocks int, node binary, grams binary"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (sets.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("family", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"),
                     "own", "node", "grams"))
    links = run.write(dealt.groupBy("family", "left", "right")
                      .applyInArrow(_compare(threshold), "node binary, root binary, links bigint"), "links")

    classes = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")), run, "classes")
    found = (texts.select("node", "id", "n_copies").join(classes, "node", "left")
             .join(links.groupBy("node").agg(F.sum("links").alias("n_links")), "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    names = found.groupBy("root").agg(F.min("id").alias("class_id"))
    named = found.join(names, "root").select("node", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                             "n_copies")
    return (signed.select("id", "node").join(named, "node", "left")
            .select(F.col("id").alias(id_column),
                    F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies")))
