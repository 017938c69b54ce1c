"""Hard negatives against a comparison with all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.llm import hard_negatives


def _expected(rows, anchors, positives=5, negatives=10):
    whole = {i: (label, np.floor(np.float32(v).astype(float) * 256)) for i, label, v in rows}
    out = []
    for a in anchors:
        label, anchor = whole[a]
        ranked = sorted((-int(anchor @ v), i, own == label) for i, (own, v) in whole.items() if i != a)
        for score, positive, _ in [r for r in ranked if r[2]][:positives]:
            fit = [(i, -s) for s, i, same in ranked if not same and 30 * -score <= 100 * -s <= 90 * -score][:negatives]
            out += [(a, positive, n, i, -score, s) for n, (i, s) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(8192, 2048, 128, 8), (150, 9, 5, 3)])
def test_negatives_match_all_pairs(spark, monkeypatch, sizes):
    for name, size in zip(["SHARD_ROWS", "BLOCK_ROWS", "LEAF_ROWS", "FAN_OUT"], sizes, strict=True):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(12)
    rows = [(i, int(rng.integers(3)), [float(x) for x in np.round(rng.normal(size=4), 1)]) for i in range(500)]
    rows += [(500 + i, 7, [0.0] * 4) for i in range(5)] + [(505, 8, [1.0] * 4)]  # many ties; a label of one row
    odd = [(600, None, [1.0] * 4), (700, 1, None), (800, 1, [1.0, None, 0.0, 0.0]), (900, 1, [float("nan")] * 4),
           (1000, 1, [float("inf")] * 4), (None, 1, [1.0] * 4)]
    table = spark.createDataFrame(rows + odd + rows[:30], "vec_id long, label int, embedding array<float>").withColumn("anchor", F.lit("x"))
    got = hard_negatives.hard_negatives(table.repartition(4), F.col("vec_id") % 25 == 0)
    want = _expected(rows, [i for i, *_ in rows if i % 25 == 0])
    assert sorted(map(tuple, got.collect())) == want and len(want) > 200


def test_short_vectors_end_in_zeros(spark):
    table = spark.createDataFrame([(0, 0, [1.0]), (1, 0, [1.0, 5.0]), (2, 1, [0.5, 9.0])], "vec_id long, label int, embedding array<double>")
    assert [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 256 ** 2, 256 * 128)]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0
