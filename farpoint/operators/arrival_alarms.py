"""Alarms over arrivals in time order: a source drifts off its usual values, or falls silent.

Drift is found by two running sums, one for each direction, which forget small deviations and
restart after an alarm.  What a source's past means for its next arrival is one small state.

A source with very many arrivals is cut into slices of time that are walked through at once, each
as if nothing had come before it.  Slices whose predecessor ended in another state are then walked
again from that state.  As the sums keep falling back to zero, this settles after a pass or two,
and the alarms are those of one walk from the first arrival to the last.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farpoint.workspace import RunFolder

#: Deviations up to this size, in standard deviations, count as usual.
SLACK = 0.5

#: A running sum above this raises an alarm.
LIMIT = 4.0

#: A source is silent after more than this time, in microseconds.
QUIET = 60 * 86_400_000_000

#: Arrivals of one source that are walked through in one piece.
SLICE_ROWS = 1_000_000

#: What a source's past means for its next arrival.
STATE = ["last_at", "up", "down"]

_OUTCOME = ("began struct<last_at: long, up: double, down: double>, last_at long, up double, down double, "
            "alarms array<struct<kind: string, raised_at: long>>")


def _walk(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row for each slice: its key, the state it began and ended with, and its alarms."""
    piece, began, last, up, down, alarms = None, None, None, 0.0, 0.0, []
    done: list[tuple] = []

    def close() -> None:
        if piece is not None:
            done.append((*piece, began, last, up, down, alarms))

    def flush() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for batch in batches:
        for *key, at, value, last_at, was_up, was_down in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != piece:
                close()
                piece, began, last, up, down, alarms = key, None, None, 0.0, 0.0, []
            if at is None:  # the state to begin with comes first
                last, up, down = last_at, was_up, was_down
                began = {"last_at": last, "up": up, "down": down}
                continue
            if last is not None and at - last > QUIET:
                alarms.append({"kind": "silent", "raised_at": last + QUIET})
            last = at if last is None else max(last, at)
            if value is None:
                continue
            up, down = max(0.0, up + value - SLACK), max(0.0, down - value - SLACK)
            if max(up, down) > LIMIT:
                alarms.append({"kind": "high" if up > LIMIT else "low", "raised_at": at})
                up = down = 0.0
        if len(done) >= 1000:
            yield flush()
            done.clear()
    close()
    yield flush()


def _walked(rows: DataFrame, starts: DataFrame, piece: Sequence[str]) -> DataFrame:
    """The outcome of every slice of ``rows``, begun with its state in ``starts`` or with none."""
    both = rows.unionByName(starts, allowMissingColumns=True)
    ordered = (both.repartition(*piece).sortWithinPartitions(*piece, F.asc_nulls_first("at"), "row_id")
               .select(*piece, "at", "value", *STATE))
    schema = StructType([*ordered.select(*piece).schema, *StructType.fromDDL(_OUTCOME)])
    arrow = to_arrow_schema(schema)
    return ordered.mapInArrow(lambda batches: _walk(batches, arrow), schema)


def _with_slice(rows: DataFrame, keys: Sequence[str], slice_rows: int) -> DataFrame:
    """Number the slices of each source in time order.  Only sources with over ``slice_rows`` arrivals have several."""
    span = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("at").alias("_from"), F.max("at").alias("_to"))
    large = F.broadcast(span.where(F.col("_n") > slice_rows))  # no more than one in slice_rows rows
    part = (F.col("at") - F.col("_from")) / (F.col("_to") - F.col("_from") + 1) * F.ceil(F.col("_n") / slice_rows)
    return (rows.join(large, list(keys), "left").withColumn("slice", F.coalesce(F.floor(part), F.lit(0)).cast("long"))
            .drop("_n", "_from", "_to"))


def advance(rows: DataFrame, state: DataFrame, keys: Sequence[str], run: RunFolder, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Walk each source from its ``state`` through its new ``rows``; ``(keys, slice, began, last_at, up, down, alarms)``.

    ``rows`` has the keys, ``at`` (microseconds), ``row_id`` for the order of rows with one ``at``, and ``value``, the
    deviation in standard deviations.  A null value counts as an arrival only.  ``state`` has the keys and :data:`STATE`; a
    source without one begins afresh, and one without rows keeps its state.  A source's state afterwards is that of its last slice.
    """
    piece = [*keys, "slice"]
    rows = run.write(_with_slice(rows, keys, slice_rows), "rows")
    known = run.write(_walked(rows, state.select(*keys, *STATE).withColumn("slice", F.lit(0).cast("long")), piece), "walk-0")
    in_order = Window.partitionBy(*keys).orderBy("slice")
    step = 0
    while True:
        before = F.lag(F.struct(*STATE)).over(in_order)
        stale = (known.select(*piece, "began", before.alias("before"))
                 .where(F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.col("began"))).select(*piece, "before.*"))
        step += 1
        stale = run.write(stale, f"stale-{step}")
        if stale.isEmpty():
            return known
        again = _walked(rows.join(stale.select(*piece), piece, "left_semi"), stale, piece)
        known = run.write(known.join(stale.select(*piece), piece, "left_anti").unionByName(again), f"walk-{step}")


def last_states(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each source's state after its last slice."""
    return outcomes.groupBy(*keys).agg(F.max_by(F.struct(*STATE), "slice").alias("_s")).select(*keys, "_s.*")


def raised(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per alarm: ``(keys, kind, raised_at)``."""
    return outcomes.select(*keys, F.inline("alarms"))


def fallen_silent(states: DataFrame, now: int) -> tuple[DataFrame, DataFrame]:
    """Alarms of the sources that are silent at ``now``, and all states, in which these alarms count as given."""
    silent = F.coalesce(F.col("last_at") + QUIET < now, F.lit(False))
    keys = [c for c in states.columns if c not in STATE]
    alarms = states.where(silent).select(*keys, F.lit("silent").alias("kind"), (F.col("last_at") + QUIET).alias("raised_at"))
    return alarms, states.withColumn("last_at", F.when(~silent, F.col("last_at")))
