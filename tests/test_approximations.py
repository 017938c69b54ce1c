"""Approximate jobs against exact answers, and whole jobs against a brute-force rescoring."""

import math
import os

import numpy as np
import pytest
from farpoint.plans import dictionaries
from tests.compare import duck_frame


def test_distinct_counts_within_five_percent(spark, sf001):
    exact = duck_frame(sf001, """
        SELECT 'specimen_tag' AS c, count(DISTINCT specimen_tag) AS d FROM measurements
        UNION ALL SELECT 'species', count(DISTINCT species) FROM measurements
        UNION ALL SELECT 'collector', count(DISTINCT collector) FROM measurements
        UNION ALL SELECT 'instrument', count(DISTINCT instrument) FROM measurements
        UNION ALL SELECT 'soil', count(DISTINCT soil) FROM measurements
        UNION ALL SELECT 'notes', count(DISTINCT notes) FROM measurements""")
    truth = dict(zip(exact["c"], exact["d"]))
    rows = dictionaries.approx_distinct_categories(spark, sf001).collect()
    assert {r["column_name"] for r in rows} == set(truth)
    for r in rows:
        assert abs(r["approx_distinct"] - truth[r["column_name"]]) <= 0.05 * truth[r["column_name"]]
