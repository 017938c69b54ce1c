"""Lloyd's k-means on T started from the large species centroids."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import LENGTHS
from farpoint.operators.lloyd import lloyd
from farpoint.plans.datasets import centroid_table, training_set, with_species_key

MIN_SHARE = 0.01
MAX_ITER = 20


def lloyd_from_species_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from species centroids holding at least 1% of T (by key order); iterate to a fixed point."""
    train = training_set(spark, data_dir, ["record_id", "ingested_at", "species", *LENGTHS]).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        n_train = train.count()
        starts = (centroid_table(with_species_key(train))
                  .where(F.col("n") >= F.lit(MIN_SHARE * n_train)).orderBy("species_key").collect())
        result = lloyd(train, LENGTHS, [[r[c] for c in LENGTHS] for r in starts], MAX_ITER)
    finally:
        train.unpersist()
    rows = [(i, *c, result.sizes[i], result.iterations) for i, c in enumerate(result.centres)]
    schema = ("cluster int, " + ", ".join(f"{c} double" for c in LENGTHS) + ", size long, iterations int")
    return spark.createDataFrame(rows, schema)
