"""Auto-clustering every group of rows on its own.

A group of bounded size is clustered by one task, many groups side by side.  A larger
group is clustered like a table of its own, by all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.operators import bisecting
from farpoint.operators.selection import K_RANGE, NoPositiveSilhouette, best_k
from farpoint.workspace import temporary_table

#: Rows of a group that one task clusters; they take some tens of MB.
ROWS_PER_TASK = 500_000


@dataclass
class GroupClusters:
    """The chosen k of a group, its silhouette and the centres."""

    k: int
    silhouette: float
    centres: list[list[float]]


def _chosen(fits: list[bisecting.Fit], ks: Sequence[int]) -> GroupClusters | None:
    try:
        k, silhouette = best_k([(k, own.silhouette) for k, own in zip(ks, fits, strict=True)])
    except NoPositiveSilhouette:
        return None
    return GroupClusters(k, silhouette, [list(leaf.summary.mean) for leaf in fits[list(ks).index(k)].tree.leaves()])


def auto_cluster_groups(rows: DataFrame, group: str, key: str, cols: Sequence[str], sizes: dict[object, int],
                        ks: Sequence[int] = K_RANGE, seed: int = 1, parallelism: int = 8,
                        rows_per_task: int = ROWS_PER_TASK) -> dict[object, GroupClusters | None]:
    """The bisecting auto-clustering of each group named in ``sizes`` (group to number of rows); None if no k scores positive.

    ``parallelism`` groups of more than ``rows_per_task`` rows are clustered at once, from a table that is
    partitioned by group.  What returns to the driver is one choice a group.
    """
    spark, fits = rows.sparkSession, [(k, seed) for k in ks]
    kind = rows.schema[group].dataType.simpleString()
    named = spark.createDataFrame([(g, n > rows_per_task) for g, n in sizes.items()], f"{group} {kind}, _large boolean")
    own = rows.select(group, key, *cols).join(named, group)

    def cluster(table: pa.Table) -> pa.Table:
        best = _chosen(bisecting.fit_rows(bisecting.matrix(table.sort_by(key).select(list(cols))), fits), ks)
        return pa.table({group: table[group][:1], "k": pa.array([best and best.k], pa.int32()),
                         "silhouette": pa.array([best and best.silhouette], pa.float64()),
                         "centres": pa.array([best and best.centres], pa.list_(pa.list_(pa.float64())))})

    small = (own.where("not _large").drop("_large").groupBy(group)
             .applyInArrow(cluster, f"{group} {kind}, k int, silhouette double, centres array<array<double>>").collect())
    found = {r[group]: None if r["k"] is None else GroupClusters(r["k"], r["silhouette"], r["centres"]) for r in small}

    large = sorted((g for g, n in sizes.items() if n > rows_per_task), key=lambda g: (-sizes[g], g))
    if large:
        with temporary_table(own.where("_large").drop("_large"), "group-rows", [group]) as table:
            def one(name: object) -> GroupClusters | None:
                return _chosen(bisecting.fit_table(table.where(F.col(group) == F.lit(name)), cols, fits), ks)

            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                found |= zip(large, pool.map(one, large), strict=True)
    return found
