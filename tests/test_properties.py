"""Property tests against a brute-force count over vertex triples.

Each test draws many small random graphs, keys them into one edge table and checks them all
in one Spark plan, so the properties are tried on many shapes at the cost of a few jobs.
"""

from __future__ import annotations

import random
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trikit import (
    approx_trials,
    color_triple_edges,
    colorings_frame,
    list_triangles,
    monochromatic_edges,
    triangle_count,
    triangles_by_color,
    triangles_by_color_triple,
)
from trikit.functions.coloring import Coloring

# Vertex ids mix small values, negatives, ids congruent modulo 8191 and 64-bit extremes.
IDS = st.sampled_from([0, 1, 2, 3, 4, 5, 6, 7, -1, -5, 8191, 16382, -8191, 2**63 - 1, -(2**63)])
EDGE = st.tuples(IDS, IDS)
GRAPH = st.lists(EDGE, max_size=25)
GRAPHS = st.lists(GRAPH, min_size=1, max_size=12)
COLORING = st.tuples(st.integers(1, 8190), st.integers(0, 8190), st.integers(1, 5))


def brute_triangles(edges):
    simple = {frozenset(e) for e in edges if e[0] != e[1]}
    vs = sorted({v for e in simple for v in e})
    return [t for t in combinations(vs, 3) if all(frozenset(p) in simple for p in combinations(t, 2))]


def keyed(spark, graphs):
    rows = [(g, s, d) for g, edges in enumerate(graphs) for s, d in edges]
    return spark.createDataFrame(rows, "g INT, src BIGINT, dst BIGINT")


@settings(max_examples=6, deadline=None)
@given(GRAPHS)
def test_count_and_listing_match_brute_force(spark, graphs):
    edges = keyed(spark, graphs)
    got = {r["g"]: r["triangles"] for r in triangle_count(edges, "g").collect()}
    listed = {}
    for r in list_triangles(edges, "g").collect():
        listed.setdefault(r["g"], []).append((r["x"], r["y"], r["z"]))
    for g, e in enumerate(graphs):
        truth = brute_triangles(e)
        if e:
            assert got[g] == len(truth)
        assert sorted(listed.get(g, [])) == truth


@settings(max_examples=4, deadline=None)
@given(GRAPHS)
def test_count_ignores_relabelling_reversal_and_repeats(spark, graphs):
    rng = random.Random(7)
    changed = []
    for e in graphs:
        shift = rng.randint(-1000, 1000)
        moved = [(d + shift if abs(d) < 2**40 else d, s + shift if abs(s) < 2**40 else s) for s, d in e]
        changed.append(moved + moved[: len(moved) // 2])
    before = {r["g"]: r["triangles"] for r in triangle_count(keyed(spark, graphs), "g").collect()}
    after = {r["g"]: r["triangles"] for r in triangle_count(keyed(spark, changed), "g").collect()}
    assert before == after


@settings(max_examples=5, deadline=None)
@given(GRAPHS, COLORING)
def test_colour_breakdowns(spark, graphs, coloring):
    a, b, c = coloring
    col = Coloring(a, b, c)
    edges = keyed(spark, graphs)

    by_triple = {}
    for r in triangles_by_color_triple(edges, a, b, c, "g").collect():
        by_triple[(r["g"], r["c1"], r["c2"], r["c3"])] = r["triangles"]
    by_color = {(r["g"], r["color"]): r["triangles"] for r in triangles_by_color(edges, a, b, c, "g").collect()}
    for g, e in enumerate(graphs):
        truth = brute_triangles(e)
        expect = {}
        for t in truth:
            key = (g, *sorted(col.color_int(x) for x in t))
            expect[key] = expect.get(key, 0) + 1
        mine = {k: v for k, v in by_triple.items() if k[0] == g}
        assert {k: v for k, v in mine.items() if v} == expect
        assert sum(mine.values()) == len(truth)
        # The keys are exactly the triples some non-null row is replicated into.
        keys = {(g, *sorted((col.color_int(s), col.color_int(d), i))) for s, d in e for i in range(c)}
        assert set(mine) == keys
        # Same-colour triangles equal the (c, c, c) entries, and classes follow the rows.
        classes = {col.color_int(s) for s, d in e if col.color_int(s) == col.color_int(d)}
        assert {k[1] for k in by_color if k[0] == g} == classes
        for k in classes:
            assert by_color[(g, k)] == expect.get((g, k, k, k), 0)


@settings(max_examples=4, deadline=None)
@given(GRAPHS, COLORING)
def test_row_expansions(spark, graphs, coloring):
    a, b, c = coloring
    col = Coloring(a, b, c)
    edges = keyed(spark, graphs)
    n_rows = sum(len(e) for e in graphs)
    assert color_triple_edges(edges, a, b, c, "g").count() == c * n_rows
    mono = monochromatic_edges(edges, a, b, c, "g")
    expect = sorted((g, col.color_int(s), s, d) for g, e in enumerate(graphs) for s, d in e if col.color_int(s) == col.color_int(d))
    assert sorted(tuple(r) for r in mono.select("g", "color", "src", "dst").collect()) == expect


@settings(max_examples=3, deadline=None)
@given(GRAPHS, st.lists(st.tuples(st.integers(1, 8190), st.integers(0, 8190)), min_size=1, max_size=4))
def test_estimates_match_definition(spark, graphs, params):
    colorings = colorings_frame(spark, params)
    edges = keyed(spark, graphs)
    got = {(r["g"], r["trial"]): r["estimate"] for r in approx_trials(edges, colorings, 3, "g").collect()}
    for g, e in enumerate(graphs):
        if not e:
            continue
        truth = brute_triangles(e)
        for t, (a, b) in enumerate(params):
            col = Coloring(a, b, 3)
            mono = sum(1 for tri in truth if len({col.color_int(x) for x in tri}) == 1)
            assert got[(g, t)] == 9 * mono


def test_one_colour_estimate_is_exact(spark):
    rng = random.Random(11)
    graphs = [[(rng.randint(0, 12), rng.randint(0, 12)) for _ in range(40)] for _ in range(6)]
    edges = keyed(spark, graphs)
    colorings = colorings_frame(spark, [(1, 0), (77, 3)])
    est = approx_trials(edges, colorings, 1, "g").groupBy("g").agg(F.collect_set("estimate").alias("e"))
    got = {r["g"]: r["e"] for r in est.collect()}
    for g, e in enumerate(graphs):
        assert got[g] == [len(brute_triangles(e))]
