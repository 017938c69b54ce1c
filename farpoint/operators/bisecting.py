"""Bisecting k-means for many numbers of clusters and seeds in one sweep over the rows.

A fit halves its largest clusters level by level, and moves the centres of each pair of
halves until they rest.  A round of that needs only the count, mean and spread of every half.
Fits of different k begin with the same halves, so all fits go on side by side: each round
is one pass over the rows, which answers every fit and counts shared halves once.  Rows are
read from their table in batches and nothing is kept of them between passes, so memory
doesn't grow with their number.

For these passes a table's rows are written once more, in blocks of neighbours with the
size, mean, spread and range of each.  A block that lies in one half as a whole is counted by
these figures; only blocks on the border between two halves are gone through row by row.

Start centres, the order of splits and the number of rounds are those of MLlib's
``BisectingKMeans``, and a finished tree becomes an MLlib model.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import BisectingKMeansModel
from pyspark.sql import DataFrame, SparkSession

from farpoint.workspace import temporary_table

MAX_ITER = 20
MAX_LEVEL = 63
#: A cluster is divided if its rows' mean squared distance to the centre is above this.
LEAST_SPREAD = 2.0 ** -52

#: Rows in memory are gone through in slices that fit a processor's cache.
SLICE_ROWS = 10_000

#: Where rows lie in a tree of halves: (the halved part, the centres of its halves, which half); None is all rows.
Part = tuple | None


@dataclass
class Summary:
    """Rows of a part: their number, mean, and summed squared distance to the mean."""

    n: int
    mean: tuple[float, ...]
    cost: float


@dataclass
class Node:
    """A cluster; ``index`` is 1 for all rows, and a cluster's halves have twice its index and one more."""

    index: int
    part: Part
    summary: Summary
    children: list["Node"] = field(default_factory=list)

    def leaves(self) -> list["Node"]:
        return [leaf for child in self.children for leaf in child.leaves()] or [self]


@dataclass
class Fit:
    """A tree with the silhouette (None for fewer than two clusters) and cost of the rows it labels."""

    tree: Node
    silhouette: float | None
    cost: float


#: Rows of a block, and rows that are put into blocks together.
BLOCK_ROWS = 64
ORDERED_ROWS = BLOCK_ROWS << 12
#: Blocks that a pass goes through at once.
SLICE_BLOCKS = 1024


def _block_type(width: int) -> np.dtype:
    """A block of rows with ``width`` columns; places from ``n`` on are empty."""
    return np.dtype([("n", "f8"), ("cost", "f8"), *((name, "f8", (width,)) for name in ("mean", "low", "high")),
                     ("rows", "f8", (BLOCK_ROWS, width))])


def in_blocks(rows: np.ndarray) -> np.ndarray:
    """Rows in blocks of neighbours: they are halved at the median of their most spread column until each part is a block."""
    width, found = rows.shape[1], []
    while len(rows):
        n = min(len(rows), BLOCK_ROWS << max(len(rows) // BLOCK_ROWS, 1).bit_length() - 1)
        parts, rows = rows[None, :n], rows[n:]
        while parts.shape[1] > BLOCK_ROWS:
            half = parts.shape[1] // 2
            spread = parts.var(axis=1).argmax(axis=1)
            order = np.take_along_axis(parts, spread[:, None, None], axis=2)[:, :, 0].argpartition(half, axis=1)
            parts = np.take_along_axis(parts, order[:, :, None], axis=1).reshape(-1, half, width)
        own = np.zeros(len(parts), _block_type(width))
        own["n"], own["mean"], own["low"], own["high"] = parts.shape[1], parts.mean(axis=1), parts.min(axis=1), parts.max(axis=1)
        own["cost"] = ((parts - own["mean"][:, None]) ** 2).sum(axis=(1, 2))
        own["rows"][:, :parts.shape[1]] = parts
        found.append(own)
    return np.concatenate(found)


class _Batch:
    """A batch of blocks or of single rows by part: the blocks that lie in it as a whole, and its other rows.

    Each part is cut out once.
    """

    def __init__(self, batch: np.ndarray):
        if batch.dtype.names:
            self.width = batch["mean"].shape[1]
            single = np.empty((0, self.width))
        else:
            self.width, single = batch.shape[1], batch
            batch = np.empty(0, _block_type(self.width))
        self.blocks = batch
        self.n, self.cost, self.mean = (np.ascontiguousarray(batch[name]) for name in ("n", "cost", "mean"))
        self.middle, self.reach = (batch["high"] + batch["low"]) / 2, (batch["high"] - batch["low"]) / 2
        self.parts = {None: (np.arange(len(batch)), single)}

    def _rows_of(self, blocks: np.ndarray) -> np.ndarray:
        rows, n = self.blocks["rows"][blocks], self.n[blocks]
        return rows.reshape(-1, self.width) if (n == BLOCK_ROWS).all() else rows[np.arange(BLOCK_ROWS) < n[:, None]]

    def _cut(self, part: Part) -> tuple[np.ndarray, np.ndarray]:
        if part not in self.parts:
            parent, centres, _ = part
            whole, single = self._cut(parent)
            if len(centres) == 1:
                self.parts[part] = whole, single
            else:
                left, right = map(np.array, centres)
                across, border = right - left, (left + right) @ (right - left) / 2
                middle = self.middle[whole] @ across
                # Blocks that touch the border but for rounding are looked into.
                reach = self.reach[whole] @ abs(across) + 1e-12 * (abs(self.middle[whole]) @ abs(across) + abs(border))
                first, last = middle + reach < border, middle - reach > border
                single = np.concatenate([single, self._rows_of(whole[~(first | last)])])
                second = single @ across > border
                self.parts[parent, centres, 0] = whole[first], single[~second]
                self.parts[parent, centres, 1] = whole[last], single[second]
        return self.parts[part]

    def rows(self, part: Part) -> np.ndarray:
        whole, single = self._cut(part)
        return np.concatenate([single, self._rows_of(whole)])

    def summary(self, part: Part) -> tuple[float, ...] | None:
        """(n, cost, mean...), or None for a part without rows."""
        whole, single = self._cut(part)
        sizes, means = self.n[whole], self.mean[whole]
        n = sizes.sum() + len(single)
        if not n:
            return None
        mean = (sizes @ means + np.ones(len(single)) @ single) / n
        away = (single - mean).ravel()
        return n, self.cost[whole].sum() + sizes @ ((means - mean) ** 2).sum(axis=1) + away @ away, *mean


def _summaries(batches: Iterable[np.ndarray], parts: Sequence[Part]) -> np.ndarray:
    """A row (n, cost, mean...) for each part."""
    total = None
    for rows in batches:
        batch = _Batch(rows)
        own = np.array([batch.summary(part) or (0,) * (batch.width + 2) for part in parts])
        total = own if total is None else _merged(total, own)
    return np.zeros((len(parts), 2)) if total is None else total


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if a.shape[1] == 2 or b.shape[1] == 2:  # one of them saw no rows
        return b if a.shape[1] == 2 else a
    n = a[:, 0] + b[:, 0]
    share, apart = b[:, 0] / np.maximum(n, 1), b[:, 2:] - a[:, 2:]
    cost = a[:, 1] + b[:, 1] + (apart ** 2).sum(axis=1) * a[:, 0] * share
    return np.column_stack([n, cost, a[:, 2:] + apart * share[:, None]])


def _silhouette_sums(batches: Iterable[np.ndarray], clusterings: Sequence[list[tuple[Part, Summary]]]) -> np.ndarray:
    """The summed silhouette of all rows under each clustering, given as its clusters."""
    sums = np.zeros(len(clusterings))
    for rows in batches:
        batch = _Batch(rows)
        for i, clusters in enumerate(clusterings):
            means = np.array([own.mean for _, own in clusters])
            spreads = np.array([own.cost / own.n for _, own in clusters])
            for j, (part, own) in enumerate(clusters):
                away, others = batch.rows(part) - means[j], means - means[j]
                if own.n == 1 or not len(away):
                    continue
                apart = (away ** 2).sum(axis=1)[:, None] - 2 * away @ others.T + (others ** 2).sum(axis=1) + spreads
                inner = apart[:, j] * (own.n / (own.n - 1))
                apart[:, j] = np.inf
                outer = apart.min(axis=1)
                larger = np.maximum(inner, outer)
                sums[i] += ((outer - inner) / np.where(larger > 0, larger, 1)).sum()
    return sums


class _Draws:
    """The numbers in [0, 1) of ``java.util.Random``, which MLlib draws start centres from."""

    def __init__(self, seed: int):
        self.state = (seed ^ 0x5DEECE66D) & (1 << 48) - 1

    def _bits(self, n: int) -> int:
        self.state = (self.state * 0x5DEECE66D + 11) & (1 << 48) - 1
        return self.state >> 48 - n

    def next(self) -> float:
        return ((self._bits(26) << 27) + self._bits(27)) * 2.0 ** -53


def _turn(index: int, shares: int) -> tuple[int, int]:
    """When MLlib draws for a cluster: it meets clusters as a shuffle over the table's shares brings them, by hashed index."""
    word = (1 << 32) - 1
    h = index * 0xCC9E2D51 & word
    h = ((h << 15 | h >> 17) & word) * 0x1B873593 & word
    h = ((h << 13 | h >> 19) & word) * 5 + 0xE6546B64 & word ^ 4
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        h = (h ^ h >> shift) * factor & word
    return index % shares, h % 64


def _grow(k: int, seed: int, max_iter: int) -> Generator[list[Part], tuple[dict[Part, Summary], int], Node]:
    """Grow one tree: yields the parts that it needs to know about, and is sent their summaries and the number of shares."""
    draws = _Draws(seed)
    known, shares = yield [None]
    root = Node(1, None, known[None])
    if not root.summary.n or not all(map(math.isfinite, root.summary.mean)):
        raise ValueError("clustering needs rows whose features are neither null, NaN nor infinite")
    active, needed = [root], k - 1
    for _ in range(MAX_LEVEL - 1):
        divided = [node for node in active if node.summary.cost > LEAST_SPREAD * node.summary.n]
        if len(divided) > needed:
            divided = sorted(divided, key=lambda node: -node.summary.n)[:needed]
        if not divided:
            break
        halves = {}
        for node in divided:
            centre = np.array(node.summary.mean)
            step = 1e-4 * np.linalg.norm(centre) * np.array([draws.next() for _ in centre])
            halves[node.part] = tuple((centre - step).tolist()), tuple((centre + step).tolist())
        found, moving, sides = {}, list(halves), dict.fromkeys(halves, (0, 1))
        for _ in range(max_iter):
            asked = {part: [(part, halves[part], i) for i in range(len(halves[part]))] for part in moving}
            known, _ = yield [half for own in asked.values() for half in own]
            for part, own in asked.items():
                found[part] = [(side, known[half]) for side, half in zip(sides[part], own, strict=True) if known[half].n]
                sides[part] = [side for side, _ in found[part]]
            moved = {part: tuple(s.mean for _, s in found[part]) for part in moving}
            moving = [part for part in moving if moved[part] != halves[part]]
            halves.update(moved)
            if not moving:
                break
        active = []
        for node in divided:
            node.children = [Node(2 * node.index + side, (node.part, halves[node.part], i), s)
                             for i, (side, s) in enumerate(found[node.part])]
            active += node.children
        active.sort(key=lambda node: _turn(node.index, shares))
        needed -= len(divided)
        if not needed:
            break
    return root


def grow(measure: Callable, fits: Sequence[tuple[int, int]], max_iter: int = MAX_ITER, n_shares: int | None = None) -> list[Fit]:
    """A tree for each ``(k, seed)``.  ``measure(function, argument)`` gives a function's results on shares of the rows.

    ``n_shares`` is the number of shares that the rows' table has, if they are measured in others.
    """
    def summaries(parts: list[Part]) -> tuple[dict[Part, Summary], int]:
        shares = measure(_summaries, parts)
        return {part: Summary(int(row[0]), tuple(row[2:].tolist()), float(row[1]))
                for part, row in zip(parts, reduce(_merged, shares), strict=True)}, n_shares or len(shares)

    growing, trees = {}, {}
    for i, (k, seed) in enumerate(fits):
        own = _grow(k, seed, max_iter)
        growing[i] = own, next(own)
    while growing:
        known = summaries(list(dict.fromkeys(part for _, asked in growing.values() for part in asked)))
        for i, (own, _) in list(growing.items()):
            try:
                growing[i] = own, own.send(known)
            except StopIteration as end:
                trees[i] = end.value
                del growing[i]

    leaves = [trees[i].leaves() for i in range(len(fits))]
    labelled, _ = summaries(list(dict.fromkeys(leaf.part for own in leaves for leaf in own)))
    clusterings = [[(leaf.part, labelled[leaf.part]) for leaf in own if labelled[leaf.part].n] for own in leaves]
    sums = sum(measure(_silhouette_sums, clusterings))
    out = []
    for i, own in enumerate(leaves):
        cost = sum(s.cost + s.n * math.dist(s.mean, leaf.summary.mean) ** 2
                   for leaf, s in ((leaf, labelled[leaf.part]) for leaf in own) if s.n)
        n = trees[i].summary.n
        out.append(Fit(trees[i], float(sums[i] / n) if len(clusterings[i]) > 1 else None, cost))
    return out


def matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([np.asarray(column, dtype=float) for column in rows.columns])


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows as blocks, each a value of its own; a few MB of rows are put in order at once."""
    def written(rows: list[np.ndarray]) -> pa.RecordBatch:
        blocks = in_blocks(np.concatenate(rows))
        ends = np.arange(len(blocks) + 1, dtype=np.int32) * blocks.itemsize
        return pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(blocks), [None, pa.py_buffer(ends), pa.py_buffer(blocks)])],
                                          names=["block"])

    waiting, n = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(matrix(batch))
            n += batch.num_rows
        if n >= ORDERED_ROWS:
            yield written(waiting)
            waiting, n = [], 0
    if waiting:
        yield written(waiting)


def fit_table(rows: DataFrame, cols: Sequence[str], fits: Sequence[tuple[int, int]], max_iter: int = MAX_ITER) -> list[Fit]:
    """Trees on ``cols`` of a written table.  Its rows are written in blocks, which are read once for each round."""
    table, kind = rows.select(*cols), _block_type(len(cols))

    with temporary_table(table.mapInArrow(_blocks_of, "block binary"), "row-blocks") as blocks:
        def measure(function: Callable, argument: object) -> list[np.ndarray]:
            def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                read = (np.frombuffer(batch["block"].buffers()[2], kind, batch.num_rows) for batch in batches if batch.num_rows)
                found = function((own[at:at + SLICE_BLOCKS] for own in read for at in range(0, len(own), SLICE_BLOCKS)), argument)
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(found)])], names=["found"])

            return [pickle.loads(row.found) for row in blocks.mapInArrow(share, "found binary").collect()]  # a few numbers a task

        return grow(measure, fits, max_iter, table.rdd.getNumPartitions())


def fit_rows(rows: np.ndarray, fits: Sequence[tuple[int, int]], max_iter: int = MAX_ITER) -> list[Fit]:
    """The same on rows in memory."""
    slices = [rows[at:at + SLICE_ROWS] for at in range(0, len(rows), SLICE_ROWS)]
    return grow(lambda function, argument: [function(slices, argument)], fits, max_iter)


def to_model(spark: SparkSession, tree: Node) -> BisectingKMeansModel:
    """The MLlib model of a tree: it labels, saves and loads like any other."""
    clustering, leaf, inner = spark._jvm.org.apache.spark.mllib.clustering, iter(range(1 << 31)), iter(range(-1, -1 << 31, -1))

    def node(own: Node) -> object:
        index = next(inner if own.children else leaf)
        children = spark.sparkContext._gateway.new_array(clustering.ClusteringTreeNode, len(own.children))
        for i, child in enumerate(own.children):
            children[i] = node(child)
        centre = spark._jvm.org.apache.spark.mllib.linalg.Vectors.dense(own.summary.mean[0], spark._jvm.PythonUtils.toSeq(list(own.summary.mean[1:])))
        height = max((math.dist(own.summary.mean, child.summary.mean) for child in own.children), default=0.0)
        return clustering.ClusteringTreeNode(index, own.summary.n, clustering.VectorWithNorm(centre), own.summary.cost, height, children)

    cost = float(sum(leaf.summary.cost for leaf in tree.leaves()))
    fitted = clustering.BisectingKMeansModel(node(tree), "euclidean", cost)
    return BisectingKMeansModel(spark._jvm.org.apache.spark.ml.clustering.BisectingKMeansModel("bisecting-k-means", fitted))
