"""Dense graphs: out-lists are sent once per block of vertices, and every triangle is still found."""

from __future__ import annotations

from pyspark.sql import functions as F

from trikit.operators import triangles as tri_ops
from trikit.operators.edges import simple_edges


def _complete(spark, first: int, size: int, name: str):
    src, dst = (spark.range(first, first + size).withColumnRenamed("id", end) for end in ("src", "dst"))
    return src.crossJoin(dst).select(F.lit(name).alias("name"), "src", "dst")


def test_complete_graph_sends_each_list_a_few_times(spark):
    edges = _complete(spark, -100, 300, "over zero")
    adj = tri_ops.oriented_adjacency(simple_edges(edges, "name"), "name")
    assert tri_ops._blocks_pay(adj)
    # The ids lie in two blocks. Sent per edge, there would be 44,551 lists.
    assert tri_ops._sent_to_blocks(adj, ["name"]).count() <= 2 * 300


def test_counts_of_dense_graphs_with_equal_ids(spark):
    star = spark.range(1, 50).select(F.lit("star").alias("name"), F.lit(0).cast("bigint").alias("src"), F.col("id").alias("dst"))
    edges = _complete(spark, -100, 300, "over zero").union(_complete(spark, 0, 40, "small")).union(star)
    found = {r["name"]: r["triangles"] for r in tri_ops.triangle_count(edges, "name").collect()}
    assert found == {"over zero": 300 * 299 * 298 // 6, "small": 40 * 39 * 38 // 6, "star": 0}


def test_scattered_neighbours_are_not_sent_by_blocks(spark):
    edges = _complete(spark, 0, 20, "apart").select("name", F.col("src") * 100_000 - 5, F.col("dst") * 100_000 - 5).toDF("name", "src", "dst")
    adj = tri_ops.oriented_adjacency(simple_edges(edges, "name"), "name")
    assert not tri_ops._blocks_pay(adj)
    closed = tri_ops._closed_in_blocks(adj, ["name"])
    assert tri_ops.count_closed(closed, ["name"]).first()["triangles"] == 20 * 19 * 18 // 6
