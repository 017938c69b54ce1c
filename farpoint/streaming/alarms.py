"""Watch measuring instruments as their measurements arrive.

Each micro-batch moves every instrument's state on and appends the alarms that this raises, under
the batch's own folder, so a batch that is replayed after a failure writes the same rows again.
Measurements of the newest instant wait for the next batch, which may bring more of that instant:
how arrivals are dealt to batches then makes no difference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import LENGTHS, all_finite, normalized_key
from farpoint.operators import arrival_alarms
from farpoint.operators.arrival_alarms import SLICE_ROWS
from farpoint.operators.species_models import CategoryModel, shift_of_typical
from farpoint.plans.odd_specimens import save_species_models
from farpoint.streaming.common import SEEN_SCHEMA, first_seen_versions, prepare_output, run_available, table_stream
from farpoint.workspace import RunFolder

INSTRUMENT = ["site_id", "instrument"]
_KEYS = "site_id long, instrument string"
_WAITING = f"{_KEYS}, at long, row_id long, value double"


def arrivals(versions: DataFrame, models: Sequence[CategoryModel]) -> DataFrame:
    """Measurements as arrivals of their instrument; those typical of their species say how far they are off."""
    shift = shift_of_typical(models, LENGTHS, "species_key")
    return (versions.withColumn("species_key", normalized_key("species"))
            .select(*INSTRUMENT, F.unix_micros("ingested_at").alias("at"), F.col("record_id").alias("row_id"),
                    F.when(all_finite(LENGTHS), shift).alias("value")))


def start_alarms(stream: DataFrame, models: Sequence[CategoryModel], root: str, checkpoint: str, slice_rows: int = SLICE_ROWS):
    """Append alarms to ``<root>/alarms``, each once.

    Batches are expected in the order of ``ingested_at``.  A version that comes after later ones still counts for drift, when it comes.
    """
    spark = stream.sparkSession
    for name, schema in [("seen", SEEN_SCHEMA), ("alarms", f"{_KEYS}, kind string, raised_at long"), ("waiting", _WAITING),
                         ("states", f"{_KEYS}, last_at long, up double, down double")]:
        prepare_output(spark, f"{root}/{name}", schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")

        def before(name: str) -> DataFrame:
            return spark.read.parquet(f"{root}/{name}/batch_id={batch_id - 1}")

        steps = RunFolder(spark, "alarms", f"{root}/steps/batch_id={batch_id}")
        new = steps.write(first_seen_versions(batch.select("record_id", "ingested_at", *INSTRUMENT, "species", *LENGTHS), root, batch_id), "new")
        write(new.select("record_id", "ingested_at"), "seen")
        rows = arrivals(new, models).unionByName(before("waiting"))
        now = rows.agg(F.max("at")).first()[0]
        if now is None:
            write(before("waiting"), "waiting")
            write(before("states"), "states")
            return
        outcomes = arrival_alarms.advance(rows.where(F.col("at") < now), before("states"), INSTRUMENT, steps, slice_rows)
        silent, states = arrival_alarms.fallen_silent(arrival_alarms.last_states(outcomes, INSTRUMENT), now)
        write(arrival_alarms.raised(outcomes, INSTRUMENT).unionByName(silent), "alarms")
        write(rows.where(F.col("at") == now), "waiting")
        write(states, "states")

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_alarms(spark: SparkSession, root: str, run: RunFolder) -> DataFrame:
    """All alarms up to the newest arrival: those appended, and those of the measurements that still wait."""
    waiting = spark.read.parquet(f"{root}/waiting")
    last = waiting.agg(F.max("batch_id")).first()[0]
    alarms = spark.read.parquet(f"{root}/alarms").drop("batch_id")
    if last is not None:
        states = spark.read.parquet(f"{root}/states/batch_id={last}")
        newest = arrival_alarms.advance(waiting.where(F.col("batch_id") == last).drop("batch_id"), states, INSTRUMENT, run)
        alarms = alarms.unionByName(arrival_alarms.raised(newest, INSTRUMENT))
    return alarms.withColumn("raised_at", F.timestamp_micros("raised_at"))


def stream_instrument_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments whose new measurements drift off their species' usual lengths (``high``, ``low``), or stop coming (``silent``).

    The species' models are learned and saved before the stream starts.
    """
    run = RunFolder(spark, "stream_instrument_alarms")
    models = save_species_models(spark, data_dir, run)
    run_available(start_alarms(table_stream(spark, data_dir, "new_measurements"), models, run.path, run.table_path("checkpoint")))
    return current_alarms(spark, run.path, RunFolder(spark, "newest_alarms"))
