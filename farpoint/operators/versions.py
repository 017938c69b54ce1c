"""Record versions: the same record can arrive several times.

Rows that agree on (record_id, ingested_at) are exact copies; a later
``ingested_at`` is a corrected resend.  Picking the latest version is a
per-key top-1, which Spark plans as a shuffle on the key with a partial
per-partition limit ahead of it, so copies are thinned before they move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.columns import LENGTHS, all_finite


def latest_versions(df: DataFrame, key: str = "record_id", order: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (copies collapse)."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)) \
             .where(F.col("_version_rank") == 1).drop("_version_rank")


def distinct_versions(df: DataFrame, key: str = "record_id", order: str = "ingested_at") -> DataFrame:
    """One row per (key, order); exact copies count once."""
    return df.dropDuplicates([key, order])


def split_valid(df: DataFrame, features: list[str] = LENGTHS) -> tuple[DataFrame, DataFrame]:
    """(rows whose features are all finite, the rest for quarantine)."""
    ok = all_finite(features)
    return df.where(ok), df.where(~ok)
