"""Missing links against counting every pair, and random triangles against shuffled graphs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from trikit.operators.chance import expected_triangles, triangle_significance

SCHEMA = "g INT, src BIGINT, dst BIGINT"


def _near(edges):
    near = {}
    for u, v in edges:
        near.setdefault(u, set()).add(v)
        near.setdefault(v, set()).add(u)
    return near


def _suggestions(edges, top):
    near = _near(edges)
    for v in near:
        shared = Counter(w for via in near[v] for w in near[via] if w != v and w not in near[v])
        for rank, (w, closes) in enumerate(sorted(shared.items(), key=lambda item: (-item[1], item[0]))[:top], 1):
            yield v, rank, w, closes


def _graphs():
    """Graphs with none to many hubs, some of which share their neighbours."""
    rng = random.Random(6)
    graphs = {0: {(0, v) for v in range(1, 60)}, 1: {(hub, v) for hub in (0, 1, 2) for v in range(3, 70) if hub < 2 or v % 2}}
    for g in range(2, 9):
        hubs = g - 2
        graphs[g] = {(u, v) for u, v in combinations(range(60), 2) if rng.random() < (0.6 if u < hubs else 0.04)}
    return graphs


def _shuffled_triangles(edges, rng, samples=40):
    """Mean triangles after exchanging the ends of random pairs of edges many times."""
    edges, near, found = sorted(edges), _near(edges), []
    for sample in range(samples + 10):
        for _ in range(3 * len(edges)):
            i, j = rng.randrange(len(edges)), rng.randrange(len(edges))
            (a, b), (c, d) = edges[i], edges[j] if rng.random() < 0.5 else edges[j][::-1]
            if len({a, b, c, d}) == 4 and d not in near[a] and b not in near[c]:
                for x, y in ((a, b), (c, d)):
                    near[x].remove(y), near[y].remove(x)
                for x, y in ((a, d), (c, b)):
                    near[x].add(y), near[y].add(x)
                edges[i], edges[j] = (a, d), (c, b)
        if sample >= 10:
            found.append(sum(len(near[u] & near[v]) for u, v in edges) / 3)
    return np.mean(found)


@pytest.mark.parametrize(("size", "hubs", "share"), [(40, 3, 0.3), (120, 1, 0.05), (150, 4, 0.03), (30, 2, 0.7)])
def test_random_triangles_match_shuffled_graphs(size, hubs, share):
    rng = random.Random(size)
    edges = {(u, v) for u, v in combinations(range(size), 2) if rng.random() < (0.8 if u < hubs else share)}
    degree, count = np.unique([len(near) for near in _near(edges).values()], return_counts=True)
    assert expected_triangles(degree.astype(float), count.astype(float)) == pytest.approx(_shuffled_triangles(edges, rng), rel=0.03, abs=3)


def test_degrees_that_allow_one_graph_only(spark):
    full, star = list(combinations(range(45), 2)), [(0, v) for v in range(1, 300)]
    rows = [(1, *e) for e in full] + [(2, *e) for e in star] + [(3, 4, 4), (3, None, 1)]
    got = {r["g"]: r for r in triangle_significance(spark.createDataFrame(rows, SCHEMA), "g").collect()}
    assert got[1]["triangles"] == 14190 and got[1]["random_triangles"] == pytest.approx(14190, rel=0.01)
    assert tuple(got[2])[1:] == (0, pytest.approx(0, abs=1)) and tuple(got[3])[1:] == (0, 0.0)
    [one] = triangle_significance(spark.createDataFrame(full, "src BIGINT, dst BIGINT")).collect()
    assert one["triangles"] == 14190 and one["random_triangles"] == pytest.approx(14190, rel=0.01)
    [none] = triangle_significance(spark.createDataFrame([], "src BIGINT, dst BIGINT")).collect()
    assert tuple(none) == (0, 0.0)
