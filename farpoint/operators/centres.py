"""Centres as driver-side parameters, and nearest-centre scoring.

A set of centres is a model: k cluster centres or one centroid per category.
It is collected behind an explicit size bound and written into the plan as
literals, so rows are scored in one pass without a join or a shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.distance import nearest_struct

MAX_DRIVER_CENTRES = 100_000

Centres = list[tuple[object, list[float]]]


def collect_centres(centres_df: DataFrame, key: str, vector: str | Sequence[str]) -> Centres:
    """Bring a centres table to the driver as [(key, [coords...])], sorted by key.

    ``vector`` is either an array<double> column or a list of scalar columns.
    Raises when the table exceeds ``MAX_DRIVER_CENTRES`` rows.
    """
    cols = [vector] if isinstance(vector, str) else list(vector)
    rows = centres_df.select(key, *cols).limit(MAX_DRIVER_CENTRES + 1).collect()
    if len(rows) > MAX_DRIVER_CENTRES:
        raise ValueError(f"more than {MAX_DRIVER_CENTRES} centres; reduce the set first")
    if isinstance(vector, str):
        out = [(r[0], [float(v) for v in r[1]]) for r in rows]
    else:
        out = [(r[0], [float(v) for v in r[1:]]) for r in rows]
    out.sort(key=lambda kv: (kv[0] is None, kv[0]))
    return out


def centres_from_vectors(vectors: Sequence[Sequence[float]]) -> Centres:
    """Centres with ids 0..k-1, e.g. from ``model.clusterCenters()``."""
    return [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]


def attach_nearest(df: DataFrame, cols: Sequence[str], centres: Centres,
                   key_name: str = "nearest_key", dist_name: str = "sq_distance") -> DataFrame:
    """Add the smallest squared distance to any centre and that centre's key.  Ties go to the smaller key."""
    return (df.withColumn("_nearest", nearest_struct(cols, centres))
              .withColumn(dist_name, F.col("_nearest.sq_distance"))
              .withColumn(key_name, F.col("_nearest.key"))
              .drop("_nearest"))
