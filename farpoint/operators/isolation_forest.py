"""Isolation forests: how few random cuts part a row from the others.

A forest holds a fixed number of small trees, each grown on a few hundred rows drawn at
random, so only that many rows are gathered however large the table is.  Trees grow side by
side in their own tasks.  The grown forest is a table of nodes; scoring reads it as one
small model and walks every row down all trees without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

FOREST_SCHEMA = "tree int, node int, feature int, cut double, path double, n_rows int"


def expected_path(n: int) -> float:
    """Mean depth at which a random search tree of ``n`` rows gives up a row that it doesn't hold."""
    return 2 * sum(1 / i for i in range(1, n)) - 2 * (n - 1) / n


def draw_rows(rows: DataFrame, cols: Sequence[str], key: str, trees: int, tree_rows: int, seed: int) -> DataFrame:
    """``tree`` and the features of the rows drawn for each tree, without repeats within a tree.

    Rows are put in a random order by a hash of ``key``, and each tree takes the next ``tree_rows`` of them; a table too
    small for all trees is shuffled anew as often as needed.  Only rows near the front of an order are ever sorted.
    """
    n = rows.count()
    if n < 2:
        raise ValueError("an isolation forest needs at least two rows")
    in_order = min(trees, max(1, n // tree_rows))
    orders = -(-trees // in_order)
    wanted = in_order * tree_rows
    share = min(1.0, (wanted + 10 * np.sqrt(wanted)) / n)  # ten deviations above what is needed
    chance = F.xxhash64(F.col(key), F.col("order"), F.lit(seed))
    front = (rows.select(key, *cols).withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))))
             .withColumn("chance", chance).where(F.pmod("chance", F.lit(1_000_000_000)) < int(share * 1_000_000_000)))
    place = F.row_number().over(Window.partitionBy("order").orderBy(F.pmod("chance", F.lit(1_000_000_000)), "chance", key)) - 1
    tree = F.col("order") * in_order + F.floor(F.col("place") / tree_rows).cast("int")
    return (front.withColumn("place", place).where(F.col("place") < wanted).withColumn("tree", tree).where(F.col("tree") < trees)
            .select("tree", *cols))


def grow_tree(values: np.ndarray, depth: int, random: np.random.Generator) -> Iterator[tuple[int, int, float, float, int]]:
    """Nodes ``(node, feature, cut, path, n_rows)``; the children of node i are 2i + 1 (below the cut) and 2i + 2.

    A leaf has feature -1 and the length of the path to the rows that end in it.
    """
    waiting = [(0, 0, values)]
    while waiting:
        node, level, own = waiting.pop()
        varied = np.flatnonzero(own.min(axis=0) < own.max(axis=0))
        if level == depth or not len(varied):
            yield node, -1, 0.0, level + expected_path(len(own)), len(own)
            continue
        feature = int(random.choice(varied))
        low, high = own[:, feature].min(), own[:, feature].max()
        cut = max(random.uniform(low, high), np.nextafter(low, high))  # both sides keep rows
        yield node, feature, float(cut), 0.0, len(own)
        below = own[:, feature] < cut
        waiting += [(2 * node + 1, level + 1, own[below]), (2 * node + 2, level + 1, own[~below])]


def grow_forest(rows: DataFrame, cols: Sequence[str], key: str, trees: int = 300, tree_rows: int = 256, depth: int = 8,
                seed: int = 1) -> DataFrame:
    """The forest as a table of nodes.  ``rows`` must hold finite features; reruns grow the same forest."""
    cols = list(cols)

    def grow(group: tuple, drawn: pd.DataFrame) -> pd.DataFrame:
        tree = int(group[0])
        values = drawn[cols].sort_values(cols).to_numpy(float)  # not by arrival
        nodes = grow_tree(values, depth, np.random.default_rng([seed, tree]))
        out = pd.DataFrame(nodes, columns=["node", "feature", "cut", "path", "n_rows"])
        out.insert(0, "tree", tree)
        return out

    return draw_rows(rows, cols, key, trees, tree_rows, seed).groupBy("tree").applyInPandas(grow, FOREST_SCHEMA)


class Forest:
    """A forest in arrays: one row of nodes for each tree."""

    def __init__(self, nodes: pd.DataFrame):
        trees, size = nodes.tree.nunique(), int(nodes.node.max()) + 1
        row = np.unique(nodes.tree, return_inverse=True)[1]
        self.feature, self.cut, self.path = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
        for own in ("feature", "cut", "path"):
            getattr(self, own)[row, nodes.node] = nodes[own]
        self.depth = int(np.log2(size + 1))
        self.usual = expected_path(int(nodes.n_rows[nodes.node == 0].max()))

    def scores(self, values: np.ndarray) -> np.ndarray:
        total = np.zeros(len(values))
        for feature, cut, path in zip(self.feature, self.cut, self.path, strict=True):
            at = np.zeros(len(values), int)
            for _ in range(self.depth):
                split = feature[at]
                down = 2 * at + 1 + (values[np.arange(len(values)), split] >= cut[at])
                at = np.where(split < 0, at, down)
            total += path[at]
        return 2 ** (-total / len(self.path) / self.usual)


def score(rows: DataFrame, forest: DataFrame, cols: Sequence[str], score_column: str = "score") -> DataFrame:
    """Append the score, between 0 and 1: near 1 for rows that few cuts part from the rest, about 0.5 or less for usual ones."""
    shared = rows.sparkSession.sparkContext.broadcast(Forest(forest.toPandas()))  # a fixed number of small trees
    names, cols = rows.columns, list(cols)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(float) for c in cols], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores(values))], names=[*names, score_column])

    return rows.mapInArrow(walk, StructType([*rows.schema, StructField(score_column, DoubleType())]))
