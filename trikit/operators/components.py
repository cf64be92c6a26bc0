"""Connected components of links between numbered nodes."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trikit.functions.lineage import materialize_round


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links(a, b)``; nodes of one component have the same root.

    ``a`` and ``b`` are ``bigint``. In each round every node moves to the first of itself and its
    neighbours, in an order that is drawn anew. Links then join the nodes moved to, and links
    within one of them are dropped. So each round leaves a share of the nodes and links, and all
    rounds together handle little more than the first. The moves are followed at the end. The
    neighbours of a node are never gathered.
    """
    apart = lambda rows: materialize_round(rows.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    nodes = materialize_round(links.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    links, rounds = apart(links), []
    while not links.isEmpty():
        mask = F.lit(random.getrandbits(63)).cast("bigint")
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(F.col("b").bitwiseXOR(mask)).alias("first"))
        moves = materialize_round(first.select("node", F.least("first", F.col("node").bitwiseXOR(mask)).bitwiseXOR(mask).alias("root")))
        rounds.append(moves)
        for end in ("a", "b"):
            links = links.join(moves.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        links = apart(links)
    last = None
    for moves in reversed(rounds):
        if last is not None:
            later = last.select(F.col("node").alias("root"), F.col("root").alias("last"))
            moves = materialize_round(moves.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")))
        last = moves
    return nodes.withColumn("root", F.col("node")) if last is None else nodes.join(last, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
