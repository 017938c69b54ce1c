"""Isolation forests, species models and mergeable quantiles against plain versions."""

import numpy as np
import pytest

from farpoint.functions.columns import LENGTHS
from farpoint.operators import isolation_forest, species_models
from farpoint.plans import seasons
from farpoint.plans.centroid_scoring import scored_scoring_set
from farpoint.workspace import RunFolder

REACH = 18.47


def test_rows_are_drawn_without_repeats(spark):
    rows = spark.range(1000).selectExpr("id", "cast(id as double) as x")
    for trees, size in [(7, 100), (30, 100), (3, 5000)]:
        drawn = isolation_forest.draw_rows(rows, ["x"], "id", trees, size, seed=4).toPandas()
        groups = drawn.groupby("tree").x
        assert sorted(groups.groups) == list(range(trees))
        assert (groups.nunique() == min(size, 1000)).all() and (groups.size() == min(size, 1000)).all()


def test_paths_match_a_walk_through_the_nodes(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(size=(400, 2)), 1)
    rows = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(values)], "id long, a double, b double")
    forest = isolation_forest.grow_forest(rows, ["a", "b"], "id", trees=9, tree_rows=64, depth=5)
    nodes = {(r.tree, r.node): r for r in forest.collect()}
    assert forest.where("node = 0 and n_rows = 64").count() == 9

    def path(tree, x, node=0):
        own = nodes[tree, node]
        return own.path if own.feature < 0 else path(tree, x, 2 * node + (1 if x[own.feature] < own.cut else 2))

    usual = 2 * sum(1 / i for i in range(1, 64)) - 2 * 63 / 64
    for r in isolation_forest.score(rows, forest, ["a", "b"]).collect():
        assert r.score == pytest.approx(2 ** (-np.mean([path(t, values[r.id]) for t in range(9)]) / usual))


def test_a_forest_needs_rows(spark):
    with pytest.raises(ValueError, match="at least two rows"):
        isolation_forest.grow_forest(spark.createDataFrame([(1, 2.0)], "id long, x double"), ["x"], "id")


def _plain_models(train):
    models = {}
    for key, rows in train.groupby("species_key"):
        if len(rows) < 0.01 * train.species_key.notna().sum():
            continue
        x = rows[LENGTHS].to_numpy()
        typical = ((x - np.median(x, axis=0)) ** 2).sum(axis=1) <= 4
        for _ in range(50):
            mean, inverse = x[typical].mean(axis=0), np.linalg.inv(np.cov(x[typical].T))
            now = np.einsum("ij,jk,ik->i", x - mean, inverse, x - mean) <= REACH
            if (now == typical).all():
                break
            typical = now
        models[key] = (mean, inverse)
    return models


def test_categories_without_a_model(spark):
    """Invented rows: one category varies along a line, one has a single row, one is fine."""
    rng = np.random.default_rng(1)
    rows = [("line", x, 2 * x) for x in rng.normal(size=50).tolist()] + [("one", 1.0, 1.0)] + [(None, 0.0, 0.0)] * 40
    rows += [("fine", *v) for v in rng.normal(size=(50, 2)).tolist()]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, key string, a double, b double")
    assert [m.key for m in species_models.fit_models(table, ["a", "b"], "key", "id", least_share=0.001)] == ["fine"]
    assert species_models.fit_models(table.limit(0), ["a", "b"], "key", "id") == []


def test_quantiles_have_the_right_ranks_and_add_up(spark, sf001):
    run = RunFolder(spark, "test_site_distance_quantiles")
    got = seasons.site_distance_quantiles(spark, sf001, run).toPandas()
    rows = scored_scoring_set(spark, sf001).where("measured_at is not null").select("site_id", "measured_at", "distance").toPandas()
    for period, code in {"day": "D", "month": "M", "year": "Y"}.items():
        own = got[got.period == period].set_index(["site_id", "period_start"])
        groups = rows.groupby(["site_id", rows.measured_at.dt.to_period(code).dt.start_time.dt.date]).distance
        assert len(own) == groups.ngroups and own.n.sum() == len(rows)
        for key, distances in groups:
            ranked, row = np.sort(distances.to_numpy()), own.loc[key]
            assert row.n == len(ranked) and row.p50 <= row.p90 <= row.p99
            for p, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
                first, last = np.searchsorted(ranked, value, "left") + 1, np.searchsorted(ranked, value, "right")
                assert first <= last  # a distance of the group
                assert first <= p * len(ranked) + 0.01 * len(ranked) + 1 and last >= p * len(ranked) - 0.01 * len(ranked) - 1
    assert run.read("days").count() == (got.period == "day").sum()
