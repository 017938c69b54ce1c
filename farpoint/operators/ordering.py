"""A dense 0-based position in a total order, computed without one-task windows.

``row_number()`` over an unpartitioned window sends every row to one task.
Here the rows are range-partitioned and sorted by Spark, each row takes its
position inside its partition, and a small table of partition sizes (one row
per partition) turns that into a global position.  The sorted frame is
checkpointed first so that both passes see the same partitioning even when an
executor is lost and tasks are recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.workspace import shared_dir


def ordered_index(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Append ``name``: 0-based position of each row in ``order`` (ties broken by ``order`` only)."""
    shared_dir(df.sparkSession)
    ranked = (df.orderBy(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    ranked = ranked.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sort: bounded by the shuffle partition count.
    return (ranked.join(F.broadcast(offsets), "_part")
                  .withColumn(name, F.col("_offset") + F.col("_local"))
                  .drop("_part", "_mono", "_local", "_offset"))
