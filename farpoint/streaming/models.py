"""Streaming jobs that use or update cluster models: saved-model scoring, keyed anomaly upserts,
and centres that drift with the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import LENGTHS, all_finite
from farpoint.functions.distance import nearest_struct
from farpoint.operators.centres import Centres, collect_centres
from farpoint.operators.clustering import BISECTING
from farpoint.plans.datasets import species_centroid_table
from farpoint.plans.jobs import learn_centres
from farpoint.streaming.common import (SEEN_SCHEMA, first_seen_versions, prepare_output, read_batches, run_available,
                                       table_stream)
from farpoint.streaming.measurements import start_scoring
from farpoint.workspace import RunFolder

RADIUS = 2.0
DECAY = 0.5


def saved_centres(spark: SparkSession, path: str) -> Centres:
    """Centres saved as a (cluster, center) table."""
    return collect_centres(spark.read.parquet(path), "cluster", "center")


def incremental_score_restart(spark: SparkSession, data_dir: str, radius: float = RADIUS,
                              run: RunFolder | None = None) -> DataFrame:
    """Train once (auto-clustered bisecting k-means), save the centres, then score arriving versions.

    Progress lives in the stream checkpoint, so a stopped job resumes where it
    was; anomalies are appended exactly once per version.
    """
    run = run or RunFolder(spark, "incremental_score_restart")
    learn_centres(spark, data_dir, BISECTING, run)
    centres = saved_centres(spark, run.table_path("centres"))
    run_available(start_scoring(table_stream(spark, data_dir, "new_measurements"), centres, run.path,
                                run.table_path("checkpoint"), radius, key_name="_cluster"))
    return read_batches(spark, run.table_path("scored")).select("record_id", "ingested_at", "sq_distance")


# -- keyed anomaly table --------------------------------------------------------------------------------

def merge_versions(state: DataFrame | None, batch: DataFrame, centres: Centres, radius: float = RADIUS) -> DataFrame:
    """Merge a batch of record versions into the keyed table (record_id -> latest version's flag).

    The newest version of each record decides its row: anomaly (valid and beyond
    the radius) or not.  ``n_versions`` counts all versions, in whatever order they come.
    """
    valid = all_finite(LENGTHS)
    versions = (batch.dropDuplicates(["record_id", "ingested_at"])
                     .withColumn("_valid", valid)
                     .withColumn("_near", F.when(valid, nearest_struct(LENGTHS, centres))))
    versions = versions.select("record_id", "ingested_at", F.col("_near.sq_distance").alias("sq_distance"),
                               (F.col("_valid") & (F.col("_near.sq_distance") > F.lit(radius * radius)))
                               .alias("is_anomaly"))
    latest = F.struct("ingested_at", "sq_distance", "is_anomaly")
    merged = versions.groupBy("record_id").agg(F.max(latest).alias("_v"), F.collect_set("ingested_at").alias("seen"))
    if state is not None:
        # A record's few version times are kept, so a late older version counts once and changes nothing else.
        stored = state.select("record_id", latest.alias("_v"), "seen")
        merged = (stored.unionByName(merged).groupBy("record_id")
                  .agg(F.max("_v").alias("_v"), F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen")))
    return merged.select("record_id", "_v.*", F.size("seen").cast("long").alias("n_versions"), "seen")


def start_upsert(stream: DataFrame, centres: Centres, root: str, checkpoint: str, radius: float = RADIUS):
    """Each micro-batch writes the next version of the keyed table to ``<root>/state/v=<batch_id>``."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = None
        if batch_id > 0:
            state = spark.read.parquet(f"{root}/state/v={batch_id - 1}")
        merge_versions(state, batch, centres, radius).write.mode("overwrite").parquet(f"{root}/state/v={batch_id}")

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_anomalies(spark: SparkSession, root: str, last_batch: int) -> DataFrame:
    state = spark.read.parquet(f"{root}/state/v={last_batch}")
    return state.where("is_anomaly").select("record_id", "ingested_at", "sq_distance", "n_versions")


def anomaly_upsert(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Keyed anomaly table kept current as new record versions arrive (insert, update, delete)."""
    from farpoint.plans.datasets import species_centres
    run = RunFolder(spark, "anomaly_upsert")
    centres = species_centres(spark, data_dir)
    query = run_available(start_upsert(table_stream(spark, data_dir, "new_measurements"), centres, run.path,
                                       run.table_path("checkpoint"), radius))
    last = query.lastProgress["batchId"] if query.lastProgress else 0
    return current_anomalies(spark, run.path, int(last))


# -- drifting centres -------------------------------------------------------------------------------------

CENTRES_SCHEMA = "cluster int, center array<double>, weight double"


def moved_centres(batch: DataFrame, centres: list[tuple[int, list[float], float]],
                  decay: float = DECAY) -> list[tuple[int, list[float], float]]:
    """Centres after a batch: ``c' = (a*w*c + sum x) / (a*w + m)`` and ``w' = a*w + m`` with ``a = decay``.

    ``m`` rows of the batch, which add up to ``sum x``, are nearest to the centre.
    """
    label = nearest_struct(LENGTHS, [(k, c) for k, c, _ in centres]).getField("key")
    sums = (batch.where(all_finite(LENGTHS)).select(label.alias("_c"), *LENGTHS).groupBy("_c")
            .agg(F.count(F.lit(1)).alias("_m"), *[F.sum(c).alias(c) for c in LENGTHS]).collect())
    near = {r["_c"]: r for r in sums}
    moved = []
    for k, centre, weight in centres:
        faded = decay * weight
        if k in near:
            m = near[k]["_m"]
            centre = [(faded * x + near[k][c]) / (faded + m) for x, c in zip(centre, LENGTHS, strict=True)]
            faded += m
        moved.append((k, centre, float(faded)))
    return moved


def start_kmeans_update(stream: DataFrame, initial: list[tuple[int, list[float], float]], root: str, checkpoint: str,
                        decay: float = DECAY):
    """Move centres with each batch of record versions, each version counted once.

    ``initial`` holds (id, centre, weight in rows).  Each batch writes its centres to
    ``<root>/centres/v=<batch_id>``; the next batch (also after a restart) starts from the previous version.
    """
    spark = stream.sparkSession
    prepare_output(spark, f"{root}/seen", SEEN_SCHEMA)
    spark.createDataFrame(initial, CENTRES_SCHEMA).write.mode("overwrite").parquet(f"{root}/centres/v=-1")

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = spark.read.parquet(f"{root}/centres/v={batch_id - 1}").orderBy("cluster").collect()
        new = first_seen_versions(batch, root, batch_id).persist()
        try:
            new.select("record_id", "ingested_at").write.mode("overwrite").parquet(f"{root}/seen/batch_id={batch_id}")
            moved = moved_centres(new, [tuple(r) for r in previous], decay)
        finally:
            new.unpersist()
        spark.createDataFrame(moved, CENTRES_SCHEMA).write.mode("overwrite").parquet(f"{root}/centres/v={batch_id}")

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def streaming_kmeans_update(spark: SparkSession, data_dir: str, stream: DataFrame, decay: float = DECAY,
                            start_weight: float = 100.0) -> DataFrame:
    """Centres that follow a stream of measurements, from the large species centroids of ``data_dir`` on.

    A centre starts as if it stood for ``start_weight`` rows, and each batch counts ``decay`` times as much
    as the next.  One row per batch and centre, so the drift can be followed; batch -1 is the start.
    """
    run = RunFolder(spark, "streaming_kmeans_update")
    table = run.write(species_centroid_table(spark, data_dir), "species")
    total = table.agg(F.sum("n")).first()[0] or 0
    start = collect_centres(table.where(F.col("n") >= 0.01 * total), "species_key", LENGTHS)
    initial = [(i, centre, start_weight) for i, (_, centre) in enumerate(start)]
    run_available(start_kmeans_update(stream, initial, run.path, run.table_path("checkpoint"), decay))
    return spark.read.parquet(f"{run.path}/centres").select(
        F.col("v").cast("long").alias("batch_id"), "cluster", *[F.col("center")[j].alias(c) for j, c in enumerate(LENGTHS)],
        "weight")
