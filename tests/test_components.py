"""Connected components against plain Python, and the size that stored tables report in loops."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from trikit.functions import lineage
from trikit.operators import components


def _parts(links):
    part = {node: {node} for link in links for node in link}
    for a, b in links:
        if part[a] is not part[b]:
            part[a] |= part[b]
            for node in part[b]:
                part[node] = part[a]
    return {frozenset(nodes) for nodes in part.values()}


def test_components_match_plain_python_and_shrink_in_every_round(spark, monkeypatch):
    rng, stored = random.Random(3), []

    def counting(df):
        kept = lineage.materialize_round(df)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(components, "materialize_round", counting)
    links = [(i, i + 1) for i in range(400)] + [(1000, 1001 + i) for i in range(300)] + [(5000, 5000)]
    links += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)]
    found = {}
    for node, root in components.connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect():
        found.setdefault(root, set()).add(node)
    assert {frozenset(nodes) for nodes in found.values()} == _parts(links)
    assert sum(stored) < 15 * len(links)


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a BIGINT, b BIGINT")).count() == 0


def test_size_of_a_table_joined_in_every_round_stays_small(spark):
    rows = lineage.materialize_round(spark.range(100))
    for _ in range(6):
        rows = lineage.materialize_round(rows.join(rows.withColumnRenamed("id", "other"), rows["id"] == F.col("other")).select("id"))
    assert rows.count() == 100
    assert int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1_000_000
