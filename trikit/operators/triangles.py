"""Exact triangle counting and listing on the simple undirected graph.

One core serves every count. Each simple edge is pointed from its lower to its higher
endpoint in the order ``(degree, id)``; every vertex then collects its out-neighbours, sorted
by that order. A triangle ``s -> t -> w`` with ``s -> w`` is found exactly once, at the edge
``s -> t``, as an element ``w`` shared by the out-list of ``s`` (after ``t``) and the
out-list of ``t``.

Why this shape holds at scale:

* No out-list exceeds ``sqrt(2m)`` entries for ``m`` simple edges: a vertex with out-degree
  ``k`` has ``k`` neighbours of degree at least ``k``, so ``k * k <= 2m``. A hub with a third
  of all edges is last in the order, so its out-list is empty and its edges are spread as
  in-edges over the out-lists of its many neighbours. Nothing collects a hub's neighbourhood.
* The work is the classic ``O(m^1.5)`` bound of degree-ordered triangle listing, and only
  the suffixes of the out-lists travel through the shuffle; rows with an empty suffix are
  dropped before it.
* Degrees are a partial aggregate. In the degree joins and the closing join both sides come
  straight from a shuffle, so adaptive execution splits a vertex that carries many rows.
* Everything is built from Spark expressions (``collect_list``, ``posexplode``, ``slice``,
  ``array_intersect``), so no Python runs per row.

Every function takes key columns (``keys``) naming independent graphs; keys travel through
every join and grouping, so equal vertex ids in different graphs never meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trikit.functions.coloring import color_of, sorted_triple
from trikit.functions.lineage import materialize
from trikit.operators.edges import _keys, fill_keys, simple_edges

#: Vertices whose ids differ only in so many low bits form a block.
BLOCK_BITS = 9


def _simple(edges: DataFrame, keys: list[str], is_simple: bool) -> DataFrame:
    if is_simple:
        return edges.select(*keys, "u", "v")
    return simple_edges(edges, keys)


def degrees(simple: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, x, d)``: the number of simple edges at every vertex."""
    ends = simple.select(*keys, F.explode(F.array("u", "v")).alias("x"))
    return ends.groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("d"))


def with_degree(edges: DataFrame, deg: DataFrame, keys: list[str], end: str, name: str) -> DataFrame:
    """``edges`` with the degree of the vertex in column ``end`` as column ``name``.

    Adaptive execution splits a hub's edges over many tasks only where both sides of a join
    come straight from a shuffle. Degrees are already grouped by vertex, so Spark would join
    them in place; the hash as a further join column gives them a shuffle of their own.
    """
    own = deg.select(*keys, F.col("x").alias(end), F.hash("x").alias("_hash"), F.col("d").alias(name))
    return edges.withColumn("_hash", F.hash(end)).join(own, [*keys, end, "_hash"]).drop("_hash")


def oriented_adjacency(simple: DataFrame, keys: Sequence[str] | str | None = None) -> DataFrame:
    """``(*keys, s, out)``: each vertex with its out-neighbours in ascending ``(degree, id)``.

    ``simple`` holds ``(*keys, u, v)`` with each undirected pair once. Vertices without
    out-neighbours get no row. The result is materialized in the checkpoint folder (see
    :mod:`trikit.functions.lineage`), so building it runs one job.
    """
    keys = _keys(keys)
    deg = degrees(simple, keys)
    e = with_degree(with_degree(simple, deg, keys, "u", "du"), deg, keys, "v", "dv")
    u, v, du_, dv_ = F.col("u"), F.col("v"), F.col("du"), F.col("dv")
    forward = (du_ < dv_) | ((du_ == dv_) & (u < v))
    oriented = e.select(
        *keys,
        F.when(forward, u).otherwise(v).alias("s"),
        F.when(forward, F.struct(dv_.alias("d"), v.alias("id")))
        .otherwise(F.struct(du_.alias("d"), u.alias("id")))
        .alias("t"),
    )
    adj = (
        oriented.groupBy(*keys, "s")
        .agg(F.array_sort(F.collect_list("t")).alias("out"))
        .select(*keys, "s", F.transform("out", lambda r: r["id"]).alias("out"))
    )
    # The wedge step reads the adjacency twice; writing it once keeps both reads from
    # repeating the scan, the deduplication and the degree joins of the raw edges.
    return materialize(adj)


def _closed_wedges(adj: DataFrame, keys: list[str], with_source: bool) -> DataFrame:
    """``(*keys, [s,] t, common)``: per oriented edge ``s -> t``, the third vertices closing it.

    Edges that close no triangle have no row. The intersection leaves through a one-element
    generator, so the filter on its size reads it; pushed into the join, the filter would
    compute it a second time.
    """
    pos_t = adj.select(*keys, "s", "out", F.posexplode("out").alias("pos", "t"))
    rest = F.slice("out", F.col("pos") + 2, F.size("out"))
    wedges = pos_t.select(*keys, *(["s"] if with_source else []), "t", rest.alias("rest")).where(
        F.size("rest") > 0
    )
    # Each vertex has one out-list, so these are the side to hold in memory; the wedges stream past.
    nb = adj.select(*keys, F.col("s").alias("t"), F.col("out").alias("nb")).hint("shuffle_hash")
    closed = wedges.join(nb, [*keys, "t"]).select(
        *keys,
        *(["s"] if with_source else []),
        "t",
        F.explode(F.array(F.array_intersect("rest", "nb"))).alias("common"),
    )
    return closed.where(F.size("common") > 0)


def _block(vertex):
    return F.shiftright(vertex, BLOCK_BITS)


def _blocks_pay(adj: DataFrame) -> bool:
    """Whether sending out-lists once per block moves less than a quarter of what sending them per edge does."""
    size = F.size("out").cast("double")
    blocks = F.size(F.array_distinct(F.transform("out", _block)))
    per_edge, per_block = adj.agg(F.sum(size * size), F.sum(size * blocks)).first()
    return per_edge is not None and 4 * per_block < per_edge


def _sent_to_blocks(adj: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, block, ts, rest)``: each out-list once for every block that holds neighbours ``ts`` of it.

    ``rest`` begins after the first of these. The last neighbour has none after it, so no
    triangle starts with the edge to it.
    """
    starts = adj.where(F.size("out") > 1).select(*keys, "out", F.slice("out", 1, F.size("out") - 1).alias("starts"))
    each = starts.select("*", F.explode(F.array_distinct(F.transform("starts", _block))).alias("block"))
    # The neighbours leave through a one-element generator, so that they are looked up once.
    here = F.filter("starts", lambda t: _block(t) == F.col("block"))
    found = each.select(*keys, "block", "out", F.explode(F.array(here)).alias("ts"))
    after = F.array_position("out", F.col("ts")[0]).cast("int") + 1
    return found.select(*keys, "block", "ts", F.slice("out", after, F.size("out")).alias("rest"))


def _closed_in_blocks(adj: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`_closed_wedges` without sources, for graphs in which neighbours share blocks.

    The out-lists of a block are kept together and meet every list that is sent to it. In a dense
    graph this sends a list a few times instead of once for each of its many neighbours.
    """
    lists = adj.groupBy(*keys, _block("s").alias("block")).agg(F.map_from_entries(F.collect_list(F.struct("s", "out"))).alias("lists"))
    # As in with_degree, the hash gives the blocks a shuffle of their own, so the lists sent to one can be split.
    sent, lists = (side.withColumn("_hash", F.hash("block")) for side in (_sent_to_blocks(adj, keys), lists))
    edges = sent.join(lists, [*keys, "block", "_hash"]).select(*keys, "rest", "lists", F.explode("ts").alias("t"))
    shared = F.array_intersect("rest", F.try_element_at("lists", F.col("t")))
    return edges.select(*keys, "t", F.explode(F.array(shared)).alias("common")).where(F.size("common") > 0)


def count_closed(closed: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, triangles)`` from closed wedges; keys without any have no row."""
    return closed.groupBy(*keys).agg(F.sum(F.size("common")).cast("bigint").alias("triangles"))


def list_triangles(
    edges: DataFrame,
    keys: Sequence[str] | str | None = None,
    is_simple: bool = False,
) -> DataFrame:
    """``(*keys, x, y, z)``: every triangle once, as its vertex ids with ``x < y < z``.

    ``edges`` is a raw edge table ``(*keys, src, dst)``, or ``(*keys, u, v)`` simple edges
    with ``is_simple=True``. Repeats, direction and loops add no rows.
    """
    keys = _keys(keys)
    adj = oriented_adjacency(_simple(edges, keys, is_simple), keys)
    tri = (
        _closed_wedges(adj, keys, with_source=True)
        .select(*keys, "s", "t", F.explode("common").alias("w"))
        .select(*keys, F.array_sort(F.array("s", "t", "w")).alias("xyz"))
    )
    return tri.select(*keys, *[F.col("xyz")[i].alias(n) for i, n in enumerate("xyz")])


def triangle_count(
    edges: DataFrame,
    keys: Sequence[str] | str | None = None,
    key_table: DataFrame | None = None,
    is_simple: bool = False,
) -> DataFrame:
    """``(*keys, triangles)``: the exact number of distinct triangles per key.

    Every key of ``key_table`` (default: the keys present in ``edges``) gets a row, 0 when
    its graph has no triangle or no simple edge at all. With no keys the result is one row
    over the whole table, 0 for an empty one.
    """
    keys = _keys(keys)
    adj = oriented_adjacency(_simple(edges, keys, is_simple), keys)
    closed = _closed_in_blocks(adj, keys) if _blocks_pay(adj) else _closed_wedges(adj, keys, with_source=False)
    counts = count_closed(closed, keys)
    if not keys:
        return counts.select(F.coalesce(F.col("triangles"), F.lit(0).cast("bigint")).alias("triangles"))
    if key_table is None:
        key_table = edges.select(*keys)
    return fill_keys(counts, key_table, keys, ["triangles"])


def triangles_by_color_triple_from_list(
    triangles: DataFrame,
    keys: Sequence[str] | str | None,
    a,
    b,
    num_colors,
) -> DataFrame:
    """``(*keys, c1, c2, c3, triangles)`` from a triangle list, by sorted vertex colours.

    The colours are computed inline from the ids, so the breakdown costs one map-side
    partial aggregate over the listed triangles and no extra shuffle of them.
    """
    keys = _keys(keys)
    c1, c2, c3 = sorted_triple(*[color_of(F.col(c), a, b, num_colors) for c in ("x", "y", "z")])
    return (
        triangles.groupBy(*keys, c1.alias("c1"), c2.alias("c2"), c3.alias("c3"))
        .agg(F.count(F.lit(1)).alias("triangles"))
    )


def color_triple_keys(edges: DataFrame, keys: Sequence[str] | str | None, a, b, num_colors: int) -> DataFrame:
    """``(*keys, c1, c2, c3)``: the colour triples that some edge row is replicated into.

    A row with ends coloured ``p`` and ``q`` goes to ``sorted(p, q, i)`` for every colour
    ``i``. Only the distinct colour pairs are expanded, after a partial aggregate, so the
    expansion costs ``C`` rows per distinct pair rather than per edge row.
    """
    keys = _keys(keys)
    pairs = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select(*keys, color_of(F.col("src"), a, b, num_colors).alias("p"), color_of(F.col("dst"), a, b, num_colors).alias("q"))
        .distinct()
    )
    c1, c2, c3 = sorted_triple(F.col("p"), F.col("q"), F.col("i"))
    return (
        pairs.select(*keys, "p", "q", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_colors - 1).cast("bigint"))).alias("i"))
        .select(*keys, c1.alias("c1"), c2.alias("c2"), c3.alias("c3"))
        .distinct()
    )


def triangles_by_color_triple(
    edges: DataFrame,
    a,
    b,
    num_colors: int,
    keys: Sequence[str] | str | None = None,
) -> DataFrame:
    """``(*keys, c1, c2, c3, triangles)``: triangles by the sorted colours of their vertices.

    Each triangle counts in exactly one triple, so per key the values sum to the exact
    count and the count never depends on the colouring. Keys are every triple that some edge
    row is replicated into (``sorted(h(src), h(dst), i)`` for each colour ``i``), with 0 when
    no triangle has those colours. Replicating edges into triple groups and counting each
    group separately would give the same numbers at ``C`` times the shuffle volume; listing
    the triangles once and colouring them inline needs no replication.
    """
    keys = _keys(keys)
    tri = list_triangles(edges, keys)
    counts = triangles_by_color_triple_from_list(tri, keys, a, b, num_colors)
    triple_keys = color_triple_keys(edges, keys, a, b, num_colors)
    cols = [*keys, "c1", "c2", "c3"]
    return fill_keys(counts, triple_keys, cols, ["triangles"])


def exact_triangle_count(
    edges: DataFrame,
    a=None,
    b=None,
    num_colors: int | None = None,
    keys: Sequence[str] | str | None = None,
) -> DataFrame:
    """``(*keys, triangles)``: the exact count, optionally as the sum of a colour split.

    Without a colouring this is :func:`triangle_count`. With one (``a``, ``b`` and
    ``num_colors``) it sums :func:`triangles_by_color_triple`, which gives the same number
    for every colouring because each triangle falls in exactly one sorted colour triple; a
    key with rows but no triangle gets 0.
    """
    keys = _keys(keys)
    if a is None and b is None and num_colors is None:
        return triangle_count(edges, keys)
    if a is None or b is None or num_colors is None:
        raise ValueError("give a, b and num_colors together, or none of them")
    split = triangles_by_color_triple(edges, a, b, num_colors, keys)
    total = split.groupBy(*keys).agg(F.sum("triangles").cast("bigint").alias("triangles"))
    if not keys:
        return total.select(F.coalesce("triangles", F.lit(0).cast("bigint")).alias("triangles"))
    return fill_keys(total, edges.select(*keys), keys, ["triangles"])
