"""Exact search for the largest inner products, by ball trees on shards of the vectors.

Vectors are dealt into shards of bounded size.  A shard builds a ball tree: each node has
a centre and a radius, which bound the inner product of a query with all vectors below.
Nodes are visited from the highest bound down, and a node whose bound is under the query's
current k-th score is left out with all its vectors.

The current k-th score is shared: every query is first answered by one shard, and the
score found there goes with the query to all other shards, where it prunes from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.workspace import RunFolder

#: Vectors in a shard and queries in a block: a few MB each at usual widths.
SHARD_ROWS = 8192
BLOCK_ROWS = 4096
LEAF_ROWS = 64


class BallTree:
    """Vectors split in halves along their widest coordinate, down to leaves; nodes of one level lie in a row."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        parts = [np.arange(len(ids))]
        self.levels = []
        while True:
            centres = np.stack([vectors[p].mean(axis=0) for p in parts])
            radii = np.array([np.sqrt(((vectors[p] - c) ** 2).sum(axis=1).max()) for p, c in zip(parts, centres, strict=True)])
            self.levels.append((centres, radii))
            if max(map(len, parts)) <= LEAF_ROWS:
                break
            parts = [half for p in parts for half in self._halves(p, vectors)]
        self.leaves = [(ids[p], vectors[p]) for p in parts]

    @staticmethod
    def _halves(part: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        widest = np.ptp(vectors[part], axis=0).argmax()
        order = part[np.argpartition(vectors[part, widest], len(part) // 2)]
        return order[:len(part) // 2], order[len(part) // 2:]

    def bounds(self, queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """Upper bound of every query's product in every leaf; -inf where a node above is under the floor."""
        norms = np.sqrt((queries ** 2).sum(axis=1))[:, None]
        bound = None
        for centres, radii in self.levels:
            own = queries @ centres.T + norms * radii
            own += 1e-9 * (np.abs(own) + norms * (radii + 1))  # rounding never hides a vector
            if bound is not None:
                own = np.minimum(own, np.repeat(bound, 2, axis=1))
            bound = np.where(own >= floor[:, None], own, -np.inf)
        return bound


def search(tree: BallTree, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best ``(score, id)`` in the tree for each query, best first, ties to the smaller id; scores under
    ``floor`` may be missing, and missing places hold -inf."""
    scores = np.full((len(ids), k), -np.inf)
    found = np.full((len(ids), k), np.iinfo(np.int64).max)
    floor = floor.copy()
    bounds = tree.bounds(queries, floor)
    for leaf in np.argsort(-bounds.max(axis=0), kind="stable"):
        rows = np.flatnonzero((bounds[:, leaf] >= floor) & (bounds[:, leaf] > -np.inf))
        if not len(rows):
            continue
        leaf_ids, vectors = tree.leaves[leaf]
        new = queries[rows] @ vectors.T
        new[ids[rows][:, None] == leaf_ids[None, :]] = -np.inf
        both = np.concatenate([scores[rows], new], axis=1)
        names = np.concatenate([found[rows], np.broadcast_to(leaf_ids, new.shape)], axis=1)
        order = np.lexsort((names, -both), axis=1)[:, :k]
        scores[rows] = np.take_along_axis(both, order, axis=1)
        found[rows] = np.take_along_axis(names, order, axis=1)
        floor[rows] = np.maximum(floor[rows], scores[rows, -1])
    return scores, found


def _pack(rows: DataFrame, group: str) -> DataFrame:
    """One row per group: its ids and vectors as lists, in the order of ids."""
    return (rows.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("id", "vector", "floor"))).alias("rows"))
            .select(group, F.col("rows.id").alias("ids"), F.col("rows.vector").alias("vectors"), F.col("rows.floor").alias("floors")))


def _matrix(vectors: pa.ListScalar) -> np.ndarray:
    lists = vectors.values
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), lengths.max(initial=1)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _answer(k: int):
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search each row's shard for each row's queries; a tree serves all blocks that follow each other."""
        shard, tree, width = None, None, 0
        for batch in batches:
            for row in range(batch.num_rows):
                queries = _matrix(batch["vectors"][row])
                if (batch["shard"][row].as_py(), max(width, queries.shape[1])) != (shard, width):
                    vectors = _matrix(batch["shard_vectors"][row])
                    shard, width = batch["shard"][row].as_py(), max(vectors.shape[1], queries.shape[1])
                    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
                    tree = BallTree(batch["shard_ids"][row].values.to_numpy(), vectors)
                queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
                ids = batch["ids"][row].values.to_numpy()
                scores, found = search(tree, ids, queries, batch["floors"][row].values.to_numpy(), k)
                real = scores > -np.inf
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, real.sum(axis=1))), pa.array(found[real]), pa.array(scores[real].astype(np.int64))],
                    names=["query_id", "vec_id", "score"])
    return answer


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null or holds a null, NaN or infinity."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
          vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` largest integer inner products of every query with all other vectors.

    Components become ``floor(scale * x)``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id, and a query with fewer than ``k``
    other vectors gets all of them.  Results are exact while scores stay below 2**53.

    Vectors that are null or hold a null, NaN or infinite component take no part, and
    neither do null ids.  A shorter vector counts as ending in zeros.  Repeated rows of an
    id count once.
    """
    run = RunFolder(vectors.sparkSession, "top_k")
    rows = run.write(vectors.select(F.col(id_column).cast("long").alias("id"), quantised(F.col(vector_column), scale).alias("vector"),
                                    is_query.alias("query")).where("id is not null and vector is not null")
                     .dropDuplicates(["id"]), "vectors")
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("query")).first()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-n_queries // BLOCK_ROWS))
    lowest = F.lit(float("-inf"))
    dealt = rows.withColumn("floor", lowest).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    packed = run.write(_pack(dealt, "shard").select("shard", F.col("ids").alias("shard_ids"), F.col("vectors").alias("shard_vectors")),
                       "shards")
    queries = rows.where("query").select("id", "vector", F.pmod(F.xxhash64("id", F.lit(7)), F.lit(blocks)).cast("int").alias("block"))

    schema = "query_id bigint, vec_id bigint, score bigint"
    home = F.pmod(F.col("block"), F.lit(shards))
    # Both joins are told to merge: blocks repeated for every shard, and packed vectors, are far larger than Spark's
    # estimate of them, and a broadcast would bring them to the driver whole.
    packed = packed.hint("merge")
    first = _pack(queries.withColumn("floor", lowest), "block").withColumn("shard", home).join(packed, "shard")
    first = run.write(_ranked(first.mapInArrow(_answer(k), schema), k), "first")

    reached = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
    blocks_again = _pack(queries.join(reached, "id", "left").withColumn("floor", F.coalesce("floor", lowest)), "block")
    # Every block meets every other shard: a row per block and shard, not per query and vector.
    pairs = (blocks_again.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != home)
             .join(packed, "shard"))
    found = first.drop("rank").unionByName(pairs.mapInArrow(_answer(k), schema))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
