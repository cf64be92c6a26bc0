"""Connected components of a graph of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trikit.functions.lineage import materialize


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links(a, b)``; the root is the smallest node it reaches.

    Each round points all larger neighbours of a node to its smallest one, then all smaller
    neighbours as well, which keeps the graph connected and turns it into stars. A node's
    neighbours are never gathered: its smallest one is an aggregate that is joined back.
    """
    edge = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = materialize(links.filter("a <> b").select(*edge).distinct())
    if edges.isEmpty():
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    mark = _fingerprint(edges)
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = materialize(both.groupBy("a").agg(F.min(F.least("a", "b")).alias("root")))
        larger = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        large = larger.join(smallest, larger["node"] == smallest["a"]).select(F.col("other").alias("a"), F.col("root").alias("b")).distinct()
        # After that every node has few smaller neighbours, at most one per star it was in.
        root = F.min("b").over(Window.partitionBy("a"))
        small = large.withColumn("root", root)
        pointed = small.select("a", F.col("root").alias("b")).union(small.select(F.col("b").alias("a"), F.col("root").alias("b")))
        new = materialize(pointed.filter("a <> b").distinct())
        before, mark = mark, _fingerprint(new)
        if mark == before:
            roots = new.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
        edges = new
