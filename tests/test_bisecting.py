"""Bisecting fits that share their passes, against MLlib's single fits and on made-up rows."""

import math

import numpy as np
import pytest

from farpoint.functions.columns import LENGTHS
from farpoint.operators import bisecting
from farpoint.operators.clustering import BISECTING, fit, load_model, model_centres, save_model
from farpoint.operators.per_group import auto_cluster_groups
from farpoint.operators.selection import bisecting_sweeps, score_model, training_vectors
from farpoint.plans.datasets import training_set


def test_sweep_equals_single_fits(spark, sf0001, tmp_path):
    with training_vectors(training_set(spark, sf0001), LENGTHS) as vec:
        sweeps = bisecting_sweeps(vec, LENGTHS, (3, 5), (1, 2))
        for seed, k in ((1, 5), (2, 3)):
            point = next(p for p in sweeps[seed] if p.k == k)
            alone = fit(vec, BISECTING, k, seed)
            centres = np.array([c for _, c in model_centres(alone)])
            assert np.allclose([c for _, c in model_centres(point.model)], centres)
            assert np.allclose((point.n_centers, point.silhouette, point.cost), score_model(vec, LENGTHS, alone))
            saved = load_model(save_model(point.model, str(tmp_path / f"{seed}")), BISECTING)
            assert np.allclose(saved.clusterCenters(), centres)


def test_fits_share_their_passes():
    rows = np.random.default_rng(5).normal(size=(400, 3))
    passes = []

    def measure(function, argument):
        passes.append(function)
        return [function([rows[:150], rows[150:]], argument)]

    longest = 0
    for k in range(3, 11):
        passes.clear()
        bisecting.grow(measure, [(k, 1)])
        longest = max(longest, len(passes))
    passes.clear()
    bisecting.grow(measure, [(k, 1) for k in range(3, 11)])
    assert len(passes) == longest


@pytest.mark.parametrize("n", [1, 63, 64, 65, 5000])
def test_blocks_hold_all_rows_and_count_like_them(n):
    rows = np.random.default_rng(3).normal(size=(n, 4)).round(1)
    blocks = bisecting.in_blocks(rows)
    held = np.concatenate([own["rows"][:int(own["n"])] for own in blocks])
    assert sorted(held.tolist()) == sorted(rows.tolist())

    def measure(batch):
        return lambda function, argument: [function([batch], argument)]

    fits = [(k, 1) for k in (2, 5, 8)]
    for alone, own in zip(bisecting.grow(measure(rows), fits), bisecting.grow(measure(blocks), fits), strict=True):
        assert [leaf.summary.n for leaf in alone.tree.leaves()] == [leaf.summary.n for leaf in own.tree.leaves()]
        assert np.allclose([leaf.summary.mean for leaf in alone.tree.leaves()], [leaf.summary.mean for leaf in own.tree.leaves()])
        assert math.isclose(alone.cost, own.cost, abs_tol=1e-9)
        assert alone.silhouette is own.silhouette or math.isclose(alone.silhouette, own.silhouette)


def test_only_blocks_on_a_border_are_gone_through():
    rows = np.concatenate([np.random.default_rng(i).normal(10 * i, 1, size=(1024, 2)) for i in range(2)])
    blocks = bisecting.in_blocks(rows)
    blocks["rows"] = math.nan
    halves = tuple((10.0 * i, 10.0 * i) for i in range(2))
    found = bisecting._summaries([blocks], [(None, halves, 0), (None, halves, 1)])
    assert found[:, 0].tolist() == [1024, 1024] and np.allclose(found[:, 2:], [rows[:1024].mean(axis=0), rows[1024:].mean(axis=0)])


def test_equal_rows_are_not_divided():
    (own,) = bisecting.fit_rows(np.repeat([[0.1, 0.7], [5.3, 0.2]], 30, axis=0), [(6, 1)])
    assert len(own.tree.leaves()) == 2 and math.isclose(own.silhouette, 1) and math.isclose(own.cost, 0, abs_tol=1e-12)


@pytest.mark.parametrize("bad", [[], [[1.0], [math.nan]]])
def test_unusable_rows_are_refused(bad):
    with pytest.raises(ValueError, match="neither null, NaN nor infinite"):
        bisecting.fit_rows(np.array(bad).reshape(-1, 1), [(3, 1)])


def test_large_groups_are_clustered_like_small_ones(spark):
    rows = spark.createDataFrame([(s, i, float(i % (s + 3) * 10 + i / 100)) for s in (1, 2) for i in range(60)],
                                 "site long, id long, x double").coalesce(1)
    small, large = (auto_cluster_groups(rows, "site", "id", ["x"], {1: 60, 2: 60}, rows_per_task=n) for n in (60, 59))
    assert set(small) == set(large) == {1, 2} and small[1].k == 4
    for site, own in small.items():
        assert own.k == large[site].k and math.isclose(own.silhouette, large[site].silhouette)
        assert np.allclose(own.centres, large[site].centres)
