"""Many colourings at once: colour bits, blocks of colourings, and colourings that are missing."""

from __future__ import annotations

import random
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F
from trikit.functions.coloring import Coloring, colorings_frame
from trikit.operators import coloring, estimate, triangles
from trikit.plans import catalog, text_runs


def _params(number, seed=1):
    rng = random.Random(seed)
    return [(rng.randint(1, 8190), rng.randint(0, 8190)) for _ in range(number)]


@pytest.mark.parametrize("block", [8192, 30])
def test_counts_match_brute_force_for_every_colouring(spark, monkeypatch, block):
    monkeypatch.setattr(estimate, "BLOCK_TRIALS", block)
    rng, params = random.Random(2), _params(70)
    vertices = [-(2**63), 2**63 - 1, -1, 0, 8191, 8192, *range(10, 22)]
    edges = {(g, *pair) for g in (1, 2) for pair in combinations(vertices, 2) if rng.random() < 0.6}
    colorings = colorings_frame(spark, params).withColumn("trial", F.col("trial") * 3)
    rows = estimate.mono_counts_by_trial(spark.createDataFrame(list(edges), "g INT, src BIGINT, dst BIGINT"), colorings, [1, 2, 5], "g").collect()
    assert len(rows) == 2 * len(params)
    for row in rows:
        triangles = [t for t in combinations(vertices, 3) if all((row["g"], *pair) in edges for pair in combinations(t, 2))]
        assert row["triangles"] == row["mono_1"] == len(triangles) > 0
        for count in (2, 5):
            color = Coloring(*params[row["trial"] // 3], count).color_int
            assert row[f"mono_{count}"] == sum(len({color(x) for x in t}) == 1 for t in triangles)


@pytest.fixture()
def stored(monkeypatch):
    """The out-lists that were stored, with all their rows."""
    found, store = [], triangles.materialize
    monkeypatch.setattr(triangles, "materialize", lambda df: found.append(store(df)) or found[-1])
    return found


def _dense(spark):
    """Two graphs on 14 vertices, their triangles, and 20 colourings."""
    rng, params = random.Random(3), _params(20)
    edges = sorted({(g, *pair) for g in (1, 2) for pair in combinations(range(14), 2) if rng.random() < 0.7})
    closed = [(g, *t) for g in (1, 2) for t in combinations(range(14), 3) if all((g, *pair) in edges for pair in combinations(t, 2))]
    return spark.createDataFrame([*edges, (3, 5, 5)], "g INT, src BIGINT, dst BIGINT"), closed, params


def test_colourings_share_the_stored_lists(spark, stored):
    edges, closed, params = _dense(spark)
    rows = coloring.triangles_by_color_all_trials(edges, colorings_frame(spark, params), 3, "g").collect()
    assert len(stored) == 1 and stored[0].count() <= 2 * 14
    colors = [Coloring(*p, 3).color_int for p in params]
    found = {(r["g"], r["trial"], r["color"]): r["triangles"] for r in rows}
    ends = [(r["g"], r["src"], r["dst"]) for r in edges.collect()]
    assert found == {
        (g, t, color(u)): sum(h == g and {color(x) for x in xyz} == {color(u)} for h, *xyz in closed)
        for t, color in enumerate(colors) for g, u, v in ends if color(u) == color(v)
    }


def test_repeated_estimates_gather_edges_once(spark, stored):
    edges, closed, params = _dense(spark)
    rows = estimate.approx_trials(edges, colorings_frame(spark, params), 3, "g").collect()
    assert len(stored) == 1 and stored[0].count() <= 2 * 14
    assert {(r["g"], r["trial"]): r["estimate"] for r in rows} == {
        (g, t): 9 * sum(h == g and len({Coloring(*p, 3).color_int(x) for x in xyz}) == 1 for h, *xyz in closed)
        for t, p in enumerate(params) for g in (1, 2, 3)
    }


def test_median_estimate_gathers_edges_once(spark, stored):
    edges, closed, params = _dense(spark)
    rows = estimate.median_triangle_estimate(edges, colorings_frame(spark, params), 3, "g").collect()
    assert len(stored) == 1 and stored[0].count() <= 2 * 14
    each = lambda g: [9 * sum(h == g and len({Coloring(*p, 3).color_int(x) for x in xyz}) == 1 for h, *xyz in closed) for p in params]
    assert {r["g"]: r["estimate"] for r in rows} == {g: median(each(g)) for g in (1, 2, 3)}


def test_fresh_colourings_gather_edges_once(spark, stored, tmp_path):
    edges, closed, _ = _dense(spark)
    edges.selectExpr("bigint(g) AS graph_id", "src", "dst").write.parquet(str(tmp_path / "graph_edges.parquet"))
    rows = catalog.approx_triangle_count_unseeded(spark, str(tmp_path), num_colors=1, repetitions=20).collect()
    assert len(stored) == 1 and stored[0].count() <= 2 * 14
    assert {r["graph_id"]: r["estimate"] for r in rows} == {g: sum(t[0] == g for t in closed) for g in (1, 2, 3)}


def test_round_trip_of_an_empty_edge_table(spark, tmp_path):
    schema = "graph_id BIGINT, src BIGINT, dst BIGINT"
    spark.createDataFrame([(1, None, 2)], schema).write.parquet(str(tmp_path / "graph_edges.parquet"))
    loaded = text_runs.edge_file_round_trip(spark, str(tmp_path))
    assert loaded.columns == ["graph_id", "src", "dst"] and loaded.collect() == []
