"""Shared folders for job outputs, quarantine tables, models and checkpoints.

Jobs write their side tables (quarantined rows, dictionaries, sweep scores,
saved models) and cut long lineages under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
that every executor can reach, so the library never invents one there; only a
``local[...]`` master without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on local masters when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farpoint-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at shared storage that every "
        "executor can reach before running farpoint jobs")


class RunFolder:
    """A fresh folder for one run of one job, below the shared folder."""

    def __init__(self, spark: SparkSession, job: str, path: str | None = None):
        self.spark = spark
        self.job = job
        self.path = (path or f"{shared_dir(spark)}/farpoint/{job}/{uuid.uuid4().hex}").rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
        """Write ``df`` as a Parquet table and return a reader of what was written."""
        path = self.table_path(name)
        df.write.mode(mode).parquet(path)
        return self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))


@contextmanager
def temporary_table(df: DataFrame, job: str, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """``df`` written once to a new folder and read back; the folder goes when the block ends.

    Nothing lazy that reads the table may leave the block.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/farpoint/{job}/{uuid.uuid4().hex}"
    try:
        df.write.partitionBy(*partition_by).parquet(path)
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
