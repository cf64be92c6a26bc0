"""Physical-plan checks: no Python evaluation, no cartesian products, pruned scans, split hubs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from trikit.operators import triangles as tri_ops
from trikit.operators.edges import simple_edges
from trikit.plans import catalog, text_runs

JOBS = [
    catalog.triangle_count,
    catalog.list_triangles,
    catalog.triangles_by_color,
    catalog.triangles_by_color_triple,
    catalog.approx_trials,
    catalog.estimate_error,
    catalog.triangle_report,
    catalog.sparsification_ratio,
    text_runs.edge_dataset_validation,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_nodes(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_edge_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(catalog.triangle_count(spark, sf_small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "graph_edges" in line]
    assert scans
    for line in scans:
        assert "loaded_at" not in line


def test_colour_filter_runs_before_the_first_shuffle(spark, sf_small):
    """The same-colour filter sits between the scan and the exchange above it."""
    lines = _plan(catalog.monochromatic_edges(spark, sf_small).groupBy("graph_id", "src").count()).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("Filter" in line and "8191" in line for line in lines[exchange:])
    assert not any("Filter" in line and "8191" in line for line in lines[:exchange])


def test_ratio_shuffles_only_totals(spark, sf_small):
    plan = _plan(catalog.sparsification_ratio(spark, sf_small))
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "src" not in line and "dst" not in line


def test_wedges_are_not_sorted(spark, sf_small):
    """Wedges outgrow the edges, so they stream past the out-lists instead of filling a task's memory."""
    lines = _plan(catalog.list_triangles(spark, sf_small)).splitlines()
    assert any("ShuffledHashJoin" in line for line in lines)
    assert not any("Sort" in line for line in lines)


def test_edges_of_a_hub_are_split(spark):
    """A star's edges all meet at one vertex, yet no task joins them all with its degree."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        star = spark.range(1, 200_001, numPartitions=8).select(F.lit(0).cast("bigint").alias("src"), F.col("id").alias("dst"))
        simple = simple_edges(star)
        joined = tri_ops.with_degree(simple, tri_ops.degrees(simple, []), [], "u", "d")
        # Reading ``v`` keeps the column in the shuffle.
        rows = joined.groupBy(F.spark_partition_id(), "d").agg(F.count("*").alias("n"), F.max("v")).collect()
        assert sum(r["n"] for r in rows) == 200_000 and {r["d"] for r in rows} == {200_000}
        assert max(r["n"] for r in rows) < 100_000
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
