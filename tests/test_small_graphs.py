"""Small graphs with known answers, counted one at a time and all at once under keys."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from trikit import (
    Coloring,
    approx_trials,
    color_vertices,
    colorings_frame,
    edge_count,
    estimate_error,
    median_triangle_estimate,
    simple_edges,
    triangle_count,
)
from trikit.functions.coloring import draw_colorings

TRIALS = [(1237, 4321), (5003, 77), (7919, 2024), (311, 6007), (2719, 3141)]
MAX, MIN = 2**63 - 1, -(2**63)


def _pairs(vs):
    return list(combinations(vs, 2))


WHEEL = [(0, i) for i in range(1, 1001)] + [(i, i % 1000 + 1) for i in range(1, 1001)]

# name: (edges, raw rows, simple edges, triangles, estimates of trials 0-4)
GRAPHS = {
    "empty": ([], 0, 0, 0, [0, 0, 0, 0, 0]),
    "loops": ([(1, 1), (2, 2)], 2, 0, 0, [0, 0, 0, 0, 0]),
    "triangle": ([(1, 2), (2, 3), (1, 3)], 3, 3, 1, [0, 0, 16, 0, 0]),
    "messy": ([(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3)], 6, 3, 1, [0, 0, 16, 0, 0]),
    "square": ([(1, 2), (2, 3), (3, 4), (4, 1)], 4, 4, 0, [0, 0, 0, 0, 0]),
    "diamond": ([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)], 5, 5, 2, [0, 0, 32, 0, 0]),
    "k5": (_pairs(range(5)), 10, 10, 10, [0, 0, 160, 0, 0]),
    "k10": (_pairs(range(10)), 45, 45, 120, [32, 32, 896, 32, 64]),
    "negative": (_pairs([-5, -1, 3]), 3, 3, 1, [0, 0, 16, 16, 0]),
    "congruent": (_pairs([0, 8191, 16382]), 3, 3, 1, [16, 16, 16, 16, 16]),
    "extreme": (_pairs([MIN, 0, MAX]), 3, 3, 1, [0, 0, 16, 0, 16]),
    "wheel": (WHEEL, 2000, 2000, 1000, [0, 2416, 3824, 208, 1280]),
}


def _edges(spark, rows):
    return spark.createDataFrame(rows, "src BIGINT, dst BIGINT")


def _keyed(spark):
    rows = [(name, s, d) for name, (edges, *_rest) in GRAPHS.items() for s, d in edges]
    return spark.createDataFrame(rows, "name STRING, src BIGINT, dst BIGINT")


@pytest.mark.parametrize("name", list(GRAPHS))
def test_counts_one_graph(spark, name):
    edges_rows, raw, simple, tri, _ = GRAPHS[name]
    edges = _edges(spark, edges_rows)
    assert edge_count(edges).first()["num_edges"] == raw
    assert simple_edges(edges).count() == simple
    assert triangle_count(edges).first()["triangles"] == tri


def test_estimates_one_graph_each(spark):
    colorings = colorings_frame(spark, TRIALS)
    for name in ("empty", "triangle", "k10", "negative", "extreme", "wheel"):
        edges_rows, _, _, _, expected = GRAPHS[name]
        edges = _edges(spark, edges_rows)
        got = {r["trial"]: r["estimate"] for r in approx_trials(edges, colorings, 4).collect()}
        assert [got[t] for t in range(5)] == expected, name
        med = median_triangle_estimate(edges, colorings, 4).first()["estimate"]
        assert med == float(sorted(expected)[2]), name


def test_all_graphs_under_keys(spark):
    edges = _keyed(spark)
    keys = spark.createDataFrame([(n,) for n in GRAPHS], "name STRING")
    tri = {r["name"]: r["triangles"] for r in triangle_count(edges, "name", key_table=keys).collect()}
    assert tri == {n: g[3] for n, g in GRAPHS.items()}
    raw = {r["name"]: r["num_edges"] for r in edge_count(edges, "name", key_table=keys).collect()}
    assert raw == {n: g[1] for n, g in GRAPHS.items()}
    colorings = colorings_frame(spark, TRIALS)
    for plan in ("sparsify", "count_once"):
        est = approx_trials(edges, colorings, 4, "name", key_table=keys, plan=plan).collect()
        got = {(r["name"], r["trial"]): r["estimate"] for r in est}
        assert got == {(n, t): g[4][t] for n, g in GRAPHS.items() for t in range(5)}, plan


def test_two_estimate_plans_agree(spark):
    """Sparsify-then-count and count-then-colour give the same medians and spreads."""
    edges = _keyed(spark)
    colorings = colorings_frame(spark, TRIALS)
    err = {r["name"]: r for r in estimate_error(edges, colorings, 4, "name").collect()}
    for name, g in GRAPHS.items():
        if name == "empty":
            continue
        row = err[name]
        assert row["exact"] == g[3]
        assert row["median_estimate"] == float(sorted(g[4])[2])
        assert row["min_estimate"] == min(g[4]) and row["max_estimate"] == max(g[4])


def test_median_of_even_trials_interpolates(spark):
    edges = _edges(spark, _pairs(range(10)))
    four = colorings_frame(spark, TRIALS[:4])
    assert median_triangle_estimate(edges, four, 4).first()["estimate"] == (32 + 32) / 2


def test_colour_vector(spark):
    c = Coloring(1237, 4321, 4)
    ids = [0, 1, 2, 3, 4, -1, -5, 8191, MAX, MIN]
    expected = [1, 2, 3, 0, 2, 0, 3, 1, 1, 0]
    assert [c.color_int(x) for x in ids] == expected
    edges = _edges(spark, [(x, x) for x in ids])
    got = {r["vertex"]: r["color"] for r in color_vertices(edges, 1237, 4321, 4).collect()}
    assert [got[x] for x in ids] == expected


def test_single_colour_is_exact(spark):
    edges = _edges(spark, GRAPHS["wheel"][0] + GRAPHS["k10"][0])
    colorings = colorings_frame(spark, TRIALS)
    tri = triangle_count(edges).first()["triangles"]
    assert {r["estimate"] for r in approx_trials(edges, colorings, 1).collect()} == {tri}


def test_null_endpoints_count_as_rows_only(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (None, 3), (1, None)], "src BIGINT, dst BIGINT")
    assert edge_count(edges).first()["num_edges"] == 5
    assert triangle_count(edges).first()["triangles"] == 1
    assert simple_edges(edges).where(F.col("u").isNull() | F.col("v").isNull()).count() == 0


def test_exact_count_is_the_same_under_every_colouring(spark):
    from trikit import exact_triangle_count

    edges = _keyed(spark)
    plain = {r["name"]: r["triangles"] for r in exact_triangle_count(edges, keys="name").collect()}
    for a, b in TRIALS[:3]:
        split = {r["name"]: r["triangles"] for r in exact_triangle_count(edges, a, b, 4, "name").collect()}
        assert split == plain
    assert plain == {n: g[3] for n, g in GRAPHS.items() if g[0]}
    assert exact_triangle_count(_edges(spark, []), 1, 0, 3).first()["triangles"] == 0


def test_thousands_of_colorings(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4)], "src long, dst long")
    colorings = draw_colorings(spark, 5000, seed=3)
    rows = approx_trials(edges, colorings, 2).collect()
    color = lambda r, x: (r["a"] * x + r["b"]) % 8191 % 2
    assert len(rows) == 5000
    assert all(r["estimate"] == (4 if len({color(r, x) for x in (1, 2, 3)}) == 1 else 0) for r in rows)
