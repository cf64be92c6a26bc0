"""Colour-based operators: vertex colours, colour-sparsified edges and colour-group loads.

A colouring is given either as fixed ``(a, b)`` values (ints or scalar columns) with a colour
count, or as a colourings table ``(trial, a, b)`` that is applied to every row at once with
:func:`trikit.functions.coloring.with_colorings`. All colours are column expressions; no
lookup table of vertex colours is ever built or broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trikit.functions.coloring import color_of, sorted_triple, with_colorings
from trikit.operators.edges import _keys, fill_keys, simple_edges, vertices
from trikit.operators.triangles import _closed_wedges, count_closed, oriented_adjacency, triangle_count


def _non_null(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def color_vertices(edges: DataFrame, a, b, num_colors, keys: Sequence[str] | str | None = None) -> DataFrame:
    """``(*keys, vertex, color)``: every distinct non-null endpoint with its colour."""
    keys = _keys(keys)
    return vertices(edges, keys).select(*keys, "vertex", color_of(F.col("vertex"), a, b, num_colors).alias("color"))


def monochromatic_edges(edges: DataFrame, a, b, num_colors, keys: Sequence[str] | str | None = None) -> DataFrame:
    """``(*keys, color, src, dst)``: raw rows whose two ends share a colour, as a bag.

    This is the sparsification step of the estimator: about one row in ``C`` survives.
    Repeats stay repeated, direction is kept and self-loops always qualify. It is a narrow
    filter, so it runs in the scan's stage before any shuffle.
    """
    keys = _keys(keys)
    cs = color_of(F.col("src"), a, b, num_colors)
    cd = color_of(F.col("dst"), a, b, num_colors)
    return (
        _non_null(edges)
        .select(*keys, cs.alias("color"), cd.alias("_cd"), "src", "dst")
        .where(F.col("color") == F.col("_cd"))
        .select(*keys, "color", "src", "dst")
    )


def color_triple_edges(edges: DataFrame, a, b, num_colors: int, keys: Sequence[str] | str | None = None) -> DataFrame:
    """``(*keys, c1, c2, c3, src, dst)``: each non-null row once per colour ``i``.

    The row goes to the sorted triple of ``h(src)``, ``h(dst)`` and ``i``, so the output
    holds exactly ``C`` times the non-null rows. This is the input partitioning of the
    colour-split exact count; the counting operators here never materialise it (see
    :func:`trikit.operators.triangles.triangles_by_color_triple`).
    """
    keys = _keys(keys)
    c1, c2, c3 = sorted_triple(F.col("_cs"), F.col("_cd"), F.col("_i"))
    return (
        _non_null(edges)
        .select(
            *keys,
            "src",
            "dst",
            color_of(F.col("src"), a, b, num_colors).alias("_cs"),
            color_of(F.col("dst"), a, b, num_colors).alias("_cd"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_colors - 1).cast("bigint"))).alias("_i"),
        )
        .select(*keys, c1.alias("c1"), c2.alias("c2"), c3.alias("c3"), "src", "dst")
    )


def _mono_pairs(edges: DataFrame, keys: list[str], a, b, num_colors) -> DataFrame:
    """``(*keys, color, u, v)``: distinct same-colour pairs, self-loops kept as ``u = v``."""
    s, d = F.col("src"), F.col("dst")
    return (
        monochromatic_edges(edges, a, b, num_colors, keys)
        .select(*keys, "color", F.least(s, d).alias("u"), F.greatest(s, d).alias("v"))
        .distinct()
    )


def triangles_by_color(edges: DataFrame, a, b, num_colors, keys: Sequence[str] | str | None = None) -> DataFrame:
    """``(*keys, color, triangles)``: triangles whose three vertices all have ``color``.

    These are the per-class partial counts of the colour-sparsified estimator. A class with
    at least one same-colour row (self-loops and repeats included) gets a row, 0 when it
    holds no triangle. The same-colour pairs are deduplicated once; both the class keys and
    the simple edges of each class come from that one table, and the triangle core runs on
    the sparsified classes with the colour as an extra key.
    """
    keys = _keys(keys)
    pairs = _mono_pairs(edges, keys, a, b, num_colors)
    simple = pairs.where(F.col("u") != F.col("v"))
    return triangle_count(simple, [*keys, "color"], key_table=pairs, is_simple=True)


def _color_classes(edges: DataFrame, colorings: DataFrame, num_colors, keys: list[str]) -> DataFrame:
    """``(*keys, trial, color)``: the colour classes that hold a row under each colouring.

    Rows are coloured where they are read; only the distinct classes are shuffled.
    """
    color = lambda end: color_of(F.col(end), F.col("a"), F.col("b"), num_colors)
    rows = with_colorings(_non_null(edges).select(*keys, "src", "dst"), colorings)
    return rows.select(*keys, "trial", color("src").alias("color"), color("dst").alias("_cd")).where("color = _cd").drop("_cd").distinct()


def triangles_by_color_all_trials(
    edges: DataFrame, colorings: DataFrame, num_colors: int, keys: Sequence[str] | str | None = None, empty_classes: bool = True
) -> DataFrame:
    """``(*keys, trial, color, triangles)``: :func:`triangles_by_color` for every colouring.

    All colourings run in one plan. The edges are pointed and gathered to out-lists once, by the
    degrees in the whole graph; any such order finds every triangle of a colour class once. Each
    list is then cut to the neighbours of its vertex's colour, per colouring and where it is
    stored. So no colouring shuffles edges of its own, only the wedges inside its classes.
    Without ``empty_classes`` only classes with a triangle have a row.
    """
    keys = _keys(keys)
    adj = with_colorings(oriented_adjacency(simple_edges(edges, keys), keys), colorings)
    color = lambda x: color_of(x, F.col("a"), F.col("b"), num_colors)
    own = adj.select(*keys, "trial", "a", "b", "s", "out", color(F.col("s")).alias("color"))
    same = F.filter("out", lambda x: color(x) == F.col("color"))
    classes = [*keys, "trial", "color"]
    # The list leaves through a one-element generator, so that the filter on its size reads it.
    own = own.select(*classes, "s", F.explode(F.array(same)).alias("out")).where(F.size("out") > 0)
    counts = count_closed(_closed_wedges(own, classes, with_source=False), classes)
    return fill_keys(counts, _color_classes(edges, colorings, num_colors, keys), classes, ["triangles"]) if empty_classes else counts


def color_class_load(edges: DataFrame, a, b, num_colors, keys: Sequence[str] | str | None = None) -> DataFrame:
    """``(*keys, color, vertices, mono_rows, mono_simple_edges)`` per colour class.

    Shows how evenly a colouring splits each graph: its vertices of each colour, its
    same-colour rows (repeats and loops counted) and the distinct same-colour pairs with
    different ends. Classes with at least one vertex get a row.
    """
    keys = _keys(keys)
    vx = (
        color_vertices(edges, a, b, num_colors, keys)
        .groupBy(*keys, "color")
        .agg(F.count(F.lit(1)).alias("vertices"))
    )
    rows = (
        monochromatic_edges(edges, a, b, num_colors, keys)
        .groupBy(*keys, "color")
        .agg(F.count(F.lit(1)).alias("mono_rows"))
    )
    simple = (
        _mono_pairs(edges, keys, a, b, num_colors)
        .where(F.col("u") != F.col("v"))
        .groupBy(*keys, "color")
        .agg(F.count(F.lit(1)).alias("mono_simple_edges"))
    )
    out = vx.join(rows, [*keys, "color"], "left").join(simple, [*keys, "color"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *keys,
        "color",
        "vertices",
        F.coalesce("mono_rows", zero).alias("mono_rows"),
        F.coalesce("mono_simple_edges", zero).alias("mono_simple_edges"),
    )


def triple_group_load(edges: DataFrame, a, b, num_colors: int, keys: Sequence[str] | str | None = None) -> DataFrame:
    """``(*keys, c1, c2, c3, rows, simple_edges)``: size of every colour-triple group.

    ``rows`` counts the replicated rows each group receives (repeats and loops counted);
    ``simple_edges`` the distinct pairs with different ends among them. Instead of
    replicating every row ``C`` times, rows are first reduced to counts per distinct pair
    (a partial aggregate); only those counts are expanded to the triples, and a pair lands in
    a triple at most once per ``i``, so the pair's group count is exact.
    """
    keys = _keys(keys)
    s, d = F.col("src"), F.col("dst")
    per_pair = (
        _non_null(edges)
        .groupBy(*keys, F.least(s, d).alias("u"), F.greatest(s, d).alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    c1, c2, c3 = sorted_triple(F.col("_cu"), F.col("_cv"), F.col("_i"))
    expanded = per_pair.select(
        *keys,
        "u",
        "v",
        "n",
        color_of(F.col("u"), a, b, num_colors).alias("_cu"),
        color_of(F.col("v"), a, b, num_colors).alias("_cv"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_colors - 1).cast("bigint"))).alias("_i"),
    ).select(*keys, c1.alias("c1"), c2.alias("c2"), c3.alias("c3"), "u", "v", "n")
    return expanded.groupBy(*keys, "c1", "c2", "c3").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.when(F.col("u") != F.col("v"), 1)).alias("simple_edges"),
    )


def sparsification_ratio(
    edges: DataFrame, colorings: DataFrame, num_colors: int, keys: Sequence[str] | str | None = None
) -> DataFrame:
    """``(*keys, trial, rows_in, rows_kept, ratio)``: share of rows kept by each colouring.

    ``rows_in`` counts rows with both ends non-null; ``rows_kept`` those whose ends share a
    colour. Self-loops always survive, so loop-rich graphs keep more than ``1 / C``. Rows are
    coloured and counted where they are read; only one small row per key and trial is shuffled.
    """
    keys = _keys(keys)
    s, d = F.col("src"), F.col("dst")
    rep = with_colorings(_non_null(edges), colorings)
    same = color_of(s, F.col("a"), F.col("b"), num_colors) == color_of(d, F.col("a"), F.col("b"), num_colors)
    out = rep.groupBy(*keys, "trial").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(same, 1)).alias("rows_kept"),
    )
    return out.select(
        *keys,
        "trial",
        "rows_in",
        "rows_kept",
        F.when(F.col("rows_in") > 0, F.col("rows_kept") / F.col("rows_in")).cast("double").alias("ratio"),
    )


__all__ = [
    "color_vertices",
    "monochromatic_edges",
    "color_triple_edges",
    "triangles_by_color",
    "triangles_by_color_all_trials",
    "color_class_load",
    "triple_group_load",
    "sparsification_ratio",
    "fill_keys",
]
