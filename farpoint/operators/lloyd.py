"""Lloyd's k-means iterations from given starting centres.

Each iteration is one aggregate over the persisted rows: every row is
labelled by the nearest current centre (and by the previous centres, to count
changed assignments), and the grouped means become the next centres.  Only k
centres travel to the driver per iteration, so the plan never grows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.distance import nearest_struct


@dataclass
class LloydResult:
    centres: list[list[float]]
    sizes: list[int]
    iterations: int


def lloyd(rows: DataFrame, cols: Sequence[str], start: Sequence[Sequence[float]], max_iter: int = 20) -> LloydResult:
    """Iterate until no assignment changes (or ``max_iter``); empty clusters keep their centre."""
    centres = [[float(x) for x in c] for c in start]
    previous: list[list[float]] | None = None
    sizes = [0] * len(centres)
    iterations = 0
    for it in range(1, max_iter + 1):
        current = nearest_struct(cols, list(enumerate(centres))).getField("key")
        changed = (F.lit(True) if previous is None
                   else nearest_struct(cols, list(enumerate(previous))).getField("key") != current)
        stats = (rows.select(current.alias("_c"), changed.alias("_changed"), *cols)
                     .groupBy("_c").agg(F.count(F.lit(1)).alias("_n"),
                                        F.count_if("_changed").alias("_moved"),
                                        *[F.avg(c).alias(f"_m{j}") for j, c in enumerate(cols)])
                     .collect())
        iterations = it
        moved = sum(int(r["_moved"]) for r in stats)
        sizes = [0] * len(centres)
        new = [list(c) for c in centres]
        for r in stats:
            sizes[r["_c"]] = int(r["_n"])
            new[r["_c"]] = [float(r[f"_m{j}"]) for j in range(len(cols))]
        if previous is not None and moved == 0:
            break
        previous, centres = centres, new
    return LloydResult(centres, sizes, iterations)
