"""Instrument alarms against one plain walk through all arrivals, however they are cut into slices and batches."""

import math
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farpoint.functions.columns import LENGTHS
from farpoint.operators import arrival_alarms
from farpoint.streaming import alarms
from farpoint.workspace import RunFolder

DAY = 86_400_000_000


def plain_alarms(rows, now):
    """``rows``: (key, at, row_id, value) of distinct arrivals."""
    last, sums, out = {}, defaultdict(lambda: [0.0, 0.0]), []
    for key, at, _, value in sorted(rows, key=lambda r: r[1:3]):
        if key in last and at - last[key] > 60 * DAY:
            out.append((key, "silent", last[key] + 60 * DAY))
        last[key] = at
        if value is not None:
            up, down = sums[key]
            sums[key] = [max(0, up + value - 0.5), max(0, down - value - 0.5)]
            for kind, total in zip(["high", "low"], list(sums[key]), strict=True):
                if total > 4:
                    out.append((key, kind, at))
                    sums[key] = [0.0, 0.0]
    out += [(key, "silent", at + 60 * DAY) for key, at in last.items() if now - at > 60 * DAY]
    return sorted(out)


@pytest.mark.parametrize("slice_rows", [7, 100, 10_000])
def test_slices_change_nothing(spark, slice_rows):
    rng = random.Random(5)
    rows = [(rng.choice("aaaab"), rng.randrange(700) * DAY, i, rng.choice([None, rng.gauss(0.2, 1.2)])) for i in range(900)]
    rows += [("rare", 0, 1000, 5.0), ("rare", 60 * DAY, 1001, None), ("rare", 121 * DAY, 1002, -9.0)]
    table = spark.createDataFrame(rows, "source string, at long, row_id long, value double")
    none = spark.createDataFrame([], "source string, last_at long, up double, down double")
    found = arrival_alarms.advance(table, none, ["source"], RunFolder(spark, "slices"), slice_rows)
    assert found.where("slice > 0").isEmpty() == (slice_rows > 900)
    now = max(r[1] for r in rows)
    silent, states = arrival_alarms.fallen_silent(arrival_alarms.last_states(found, ["source"]), now)
    got = sorted(map(tuple, arrival_alarms.raised(found, ["source"]).unionByName(silent).collect()))
    assert got == plain_alarms(rows, now)
    assert {"high", "low", "silent"} == {kind for _, kind, _ in got}
    assert arrival_alarms.fallen_silent(states, now + DAY)[0].where("source = 'rare'").isEmpty()  # told once only


def _expected(spark, data_dir, models):
    """Alarms of a folder's new measurements, from values worked out row by row."""
    by_key = {m.key: m for m in models}
    columns = ["record_id", F.unix_micros("ingested_at").alias("at"), "site_id", "instrument", "species", *LENGTHS]
    rows = {}
    for r in spark.read.parquet(f"{data_dir}/new_measurements.parquet").select(*columns).collect():
        x, model, value = [r[c] for c in LENGTHS], by_key.get((r.species or "").strip().lower()), None
        if model and all(v is not None and math.isfinite(v) for v in x):
            off = x - model.mean
            if off @ model.inverse @ off <= 18.47:
                value = off.sum() / math.sqrt(model.covariance.sum())
        rows[r.record_id, r["at"]] = ((r.site_id, r.instrument), r["at"], r.record_id, value)
    return plain_alarms(rows.values(), max(at for _, at in rows))


def _rows(found):
    return sorted(((r.site_id, r.instrument), r.kind, r["at"]) for r in found.withColumn("at", F.unix_micros("raised_at")).collect())
