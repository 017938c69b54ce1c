"""Mining hard negatives with packed R-trees.

For an anchor, a positive is one of its best matches of the same label.  A hard negative is
a match of another label whose score lies in a window set by the positive's: close enough
to teach something, not so close that it is likely mislabelled.

Vectors are dealt into shards of bounded size.  In a shard they are sorted and cut into
tiles, one coordinate after the other, and each tile's bounding box gives an interval for
the inner product of any anchor with the vectors inside.  Boxes wait in a queue, best first,
for a block of anchors at once; an anchor leaves out the boxes that lie outside its window
or strictly below its current k-th score.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.top_k import quantised
from farpoint.workspace import RunFolder

#: Vectors in a shard, searches in a block, vectors in a leaf, boxes below a box.
SHARD_ROWS = 8192
BLOCK_ROWS = 2048
LEAF_ROWS = 128
FAN_OUT = 8


def _tiles(vectors: np.ndarray, rows: np.ndarray, coordinates: list[int]) -> list[np.ndarray]:
    """Sort ``rows`` along a coordinate, cut them into slabs and tile each slab along the coordinates that follow."""
    pages = -(-len(rows) // LEAF_ROWS)
    if pages == 1:
        return [rows]
    slabs = round(pages ** (1 / len(coordinates)) + 0.499)  # the last coordinate cuts down to single leaves
    order = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
    size = -(-pages // slabs) * LEAF_ROWS
    parts = [order[at:at + size] for at in range(0, len(order), size)]
    return [tile for part in parts for tile in (_tiles(vectors, part, coordinates[1:]) if len(coordinates) > 1 else [part])]


class PackedTree:
    """Bounding boxes over tiles of the vectors; a level's boxes lie in a row, and ``FAN_OUT`` of them share one above."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        pages = -(-len(ids) // LEAF_ROWS)
        widest = np.argsort(-np.ptp(vectors, axis=0), kind="stable")[:max(1, int(np.log2(pages)))]
        tiles = _tiles(vectors, np.arange(len(ids)), widest.tolist())
        self.leaves = [(ids[t], labels[t], vectors[t]) for t in tiles]
        low, high = np.stack([vectors[t].min(axis=0) for t in tiles]), np.stack([vectors[t].max(axis=0) for t in tiles])
        self.levels = [(low, high)]
        while len(low) > 1:
            edges = np.arange(0, len(low), FAN_OUT)
            low, high = np.minimum.reduceat(low, edges), np.maximum.reduceat(high, edges)
            self.levels.append((low, high))

    def intervals(self, level: int, boxes: slice, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of every anchor with the vectors in every box."""
        low, high = (side[boxes].T for side in self.levels[level])
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ low + down @ high, up @ high + down @ low


class Best:
    """The ``k`` best ``(score, id)`` of every search so far; ties go to the smaller id."""

    def __init__(self, searches: int, k: int):
        self.scores = np.full((searches, k), -np.inf)
        self.ids = np.full((searches, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        known = np.unique(rows)
        rows = np.concatenate([rows, np.repeat(known, k)])
        scores, ids = np.concatenate([scores, self.scores[known].ravel()]), np.concatenate([ids, self.ids[known].ravel()])
        order = np.lexsort((ids, -scores, rows))
        rows = rows[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = rank < k
        self.scores[rows[kept], rank[kept]] = scores[order][kept]
        self.ids[rows[kept], rank[kept]] = ids[order][kept]


def search(tree: PackedTree, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray,
           same_label: bool, k: int) -> Best:
    """For each anchor, the ``k`` best vectors but its own with a score in ``[low, high]``, of its label or of others."""
    best, ticket = Best(len(ids), k), count()
    top = len(tree.levels) - 1
    everything = np.arange(len(ids))
    queue = [(0.0, next(ticket), top, 0, everything, np.full(len(ids), np.inf))]
    while queue:
        _, _, level, box, rows, bound = heapq.heappop(queue)
        rows = rows[bound >= best.scores[rows, -1]]
        if not len(rows):
            continue
        if level:
            inside = slice(box * FAN_OUT, min((box + 1) * FAN_OUT, len(tree.levels[level - 1][0])))
            least, most = tree.intervals(level - 1, inside, anchors[rows])
            alive = (most >= np.maximum(best.scores[rows, -1], low[rows])[:, None]) & (least <= high[rows][:, None])
            for child in np.flatnonzero(alive.any(axis=0)):
                mine = alive[:, child]
                heapq.heappush(queue, (-most[mine, child].max(), next(ticket), level - 1, inside.start + int(child), rows[mine],
                                       most[mine, child]))
            continue
        leaf_ids, leaf_labels, vectors = tree.leaves[box]
        scores = anchors[rows] @ vectors.T
        fits = (scores >= np.maximum(best.scores[rows, -1], low[rows])[:, None]) & (scores <= high[rows][:, None])
        fits &= (labels[rows][:, None] == leaf_labels) == same_label
        fits &= ids[rows][:, None] != leaf_ids
        row, at = np.nonzero(fits)
        if len(row):
            best.add(rows[row], scores[row, at], leaf_ids[at])
    return best


def _lists(rows: DataFrame, group: str, fields: list[str]) -> DataFrame:
    """One row for each group of bounded size, with a list for each field."""
    packed = rows.groupBy(group).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("rows"))
    return packed.select(group, *[F.col(f"rows.{f}").alias(f) for f in fields])


def _answer(width: int, same_label: bool, k: int):
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search each row's shard for each row's anchors; a tree serves all blocks that follow each other."""
        shard, tree = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                def values(name, row=row, batch=batch):
                    return batch[name][row].values

                if batch["shard"][row].as_py() != shard:
                    shard = batch["shard"][row].as_py()
                    tree = PackedTree(values("id").to_numpy(), values("label").to_numpy(), values("vector").flatten().to_numpy().reshape(-1, width))
                anchors, positives = values("anchor_id").to_numpy(), values("positive_id").to_numpy()
                best = search(tree, anchors, values("anchor_label").to_numpy(), values("anchor").flatten().to_numpy().reshape(-1, width),
                              values("low").to_numpy(), values("high").to_numpy(), same_label, k)
                real = best.scores > -np.inf
                times = real.sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(anchors, times)), pa.array(np.repeat(positives, times)), pa.array(best.ids[real]),
                     pa.array(best.scores[real].astype(np.int64))], names=["anchor_id", "positive_id", "vec_id", "score"])
    return answer


def _searched(searches: DataFrame, shards: DataFrame, n_shards: int, width: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best of all shards for every search.  A block of searches meets every shard: a row for each such pair."""
    blocks = max(1, -(-searches.count() // BLOCK_ROWS))
    dealt = searches.withColumn("block", F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(blocks)))
    packed = _lists(dealt, "block", ["anchor_id", "positive_id", "anchor_label", "anchor", "low", "high"])
    pairs = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))).join(shards, "shard")
    found = pairs.mapInArrow(_answer(width, same_label, k), "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", scale: int = 256) -> DataFrame:
    """The best ``negatives`` matches of another label for each anchor and each of its best ``positives`` of its own label.

    Scores are integer inner products of components ``floor(scale * x)``, exact below 2**53.  A negative's score is at least
    ``least_percent`` and at most ``most_percent`` of the positive's.  Higher scores come first, ties by smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    Anchors without positives, and positives without negatives in their window, have no rows.  Rows with a null id or
    label, a null vector, or a component that is null, NaN or infinite take no part.  A shorter vector counts as ending in
    zeros.  Repeated rows of an id count once, as the one with the smallest label, then vector.
    """
    run = RunFolder(vectors.sparkSession, "hard_negatives")
    usable = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                             quantised(F.col(vector_column), scale).alias("vector"), is_anchor.alias("is_anchor"))
              .where("id is not null and label is not null and vector is not null"))
    rows = run.write(usable.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"), "vectors")
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width, n_shards = max(1, width or 0), max(1, -(-n // SHARD_ROWS))
    padded = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    dealt = padded.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int"))
    shards = run.write(_lists(dealt, "shard", ["id", "label", "vector"]), "shards")

    anchors = padded.where("is_anchor").select(F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor"))
    every = anchors.select("*", F.lit(0).cast("long").alias("positive_id"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    same = run.write(_searched(every, shards, n_shards, width, True, positives)
                     .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    window = (anchors.join(same, "anchor_id")
              .withColumn("low", (-F.floor(-score * least_percent / 100)).cast("double"))
              .withColumn("high", F.floor(score * most_percent / 100).cast("double")).drop("positive_score").where("low <= high"))
    other = _searched(window, shards, n_shards, width, False, negatives)
    return (other.join(same, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
