"""Edge-table operators: raw counts, the simple undirected graph, vertices and dirt.

An edge table is any DataFrame with endpoint columns (``src`` and ``dst`` by default) plus
optional key columns that name the graph each row belongs to. Rows of different keys never
mix: every operator groups and joins on the keys as well as on the vertices.

The raw table is a bag: repeats, both directions, self-loops and rows with a null endpoint
may all occur. Triangles are defined on the simple graph, so every counting operator starts
from :func:`simple_edges`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys: Sequence[str] | str | None) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def fill_keys(result: DataFrame, key_table: DataFrame, keys: Sequence[str], zero_cols: Sequence[str]) -> DataFrame:
    """Left-join ``result`` onto every key of ``key_table`` and turn missing counts into 0.

    Aggregates over an empty group give no row and SQL sums give null, whereas a graph with
    no triangle has the answer 0. The key table is deduplicated first so the join cannot
    multiply rows.
    """
    keys = list(keys)
    if not keys:
        return result.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in zero_cols else F.col(c)
                               for c in result.columns])
    ks = key_table.select(*keys).distinct()
    out = ks.join(result, keys, "left")
    return out.select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(0).cast(result.schema[c].dataType)).alias(c) if c in zero_cols else F.col(c)
          for c in result.columns if c not in keys],
    )


def edge_count(edges: DataFrame, keys: Sequence[str] | str | None = None, key_table: DataFrame | None = None) -> DataFrame:
    """``(*keys, num_edges)``: raw rows per key before any cleaning.

    Every row counts, including repeats, reversals, self-loops and rows with null endpoints.
    With ``key_table`` every key listed there gets a row, 0 when it has no edge rows; with no
    keys the result is one row over the whole table, 0 when it is empty. The count is a
    partial-then-final aggregate, so a key holding most rows is combined map-side.
    """
    keys = _keys(keys)
    counts = edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("num_edges"))
    if key_table is not None and keys:
        return fill_keys(counts, key_table, keys, ["num_edges"])
    return counts


def simple_edges(
    edges: DataFrame,
    keys: Sequence[str] | str | None = None,
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """``(*keys, u, v)``: the simple undirected graph of each key, with ``u < v``.

    Rows with a null end are dropped, then self-loops (the ``src != dst`` test comes before
    ``least``/``greatest``, which would otherwise skip nulls), then direction is removed and
    repeats merge. The distinct is keyed on the whole pair, so a hub vertex's edges spread
    over all reducers instead of landing on one.
    """
    keys = _keys(keys)
    s, d = F.col(src), F.col(dst)
    return (
        edges.where(s.isNotNull() & d.isNotNull() & (s != d))
        .select(*keys, F.least(s, d).alias("u"), F.greatest(s, d).alias("v"))
        .distinct()
    )


def vertices(edges: DataFrame, keys: Sequence[str] | str | None = None, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(*keys, vertex)``: distinct non-null endpoints, loops and half-null rows included."""
    keys = _keys(keys)
    return (
        edges.select(*keys, F.explode(F.array(F.col(src), F.col(dst))).alias("vertex"))
        .where(F.col("vertex").isNotNull())
        .distinct()
    )


def graph_dirt_summary(edges: DataFrame, keys: Sequence[str] | str | None = None) -> DataFrame:
    """How far each key's raw rows are from a simple graph.

    Columns: ``raw_rows``, ``null_rows`` (an end is null), ``loop_rows`` (equal non-null
    ends), ``simple_edges``, ``redundant_rows`` (repeats and reversals, the rest) and
    ``vertices``. The row counts are one partial aggregate; the two distinct counts come
    from the keyed distinct tables, never from ``countDistinct`` over a hot key.
    """
    keys = _keys(keys)
    s, d = F.col("src"), F.col("dst")
    rows = edges.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(s.isNull() | d.isNull(), 1)).alias("null_rows"),
        F.count(F.when(s.isNotNull() & d.isNotNull() & (s == d), 1)).alias("loop_rows"),
    )
    se = simple_edges(edges, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("simple_edges"))
    vx = vertices(edges, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("vertices"))
    if keys:
        out = rows.join(se, keys, "left").join(vx, keys, "left")
    else:
        out = rows.select("*", se.scalar().alias("simple_edges"), vx.scalar().alias("vertices"))
    se_col = F.coalesce(F.col("simple_edges"), F.lit(0).cast("bigint"))
    return out.select(
        *keys,
        "raw_rows",
        "null_rows",
        "loop_rows",
        se_col.alias("simple_edges"),
        (F.col("raw_rows") - F.col("null_rows") - F.col("loop_rows") - se_col).alias("redundant_rows"),
        F.coalesce(F.col("vertices"), F.lit(0).cast("bigint")).alias("vertices"),
    )
