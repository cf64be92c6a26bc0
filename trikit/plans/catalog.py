"""Jobs over the graph catalogue: ``graph_edges``, ``graphs`` and ``colorings``.

Each job takes a Spark session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected. Every graph is one key (``graph_id``), so a single plan
counts all graphs at once and the graphs share every shuffle. Stored colourings are used by
trial number; the fixed-trial jobs use trial 0 and ``C = 4`` unless told otherwise.

Each ``*_SQL`` constant states in DuckDB SQL what the job of the same name returns, over
views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trikit.functions.coloring import draw_colorings, first_colorings, stored_coloring, with_colorings
from trikit.operators import coloring as col_ops
from trikit.operators import edges as edge_ops
from trikit.operators import estimate as est_ops
from trikit.operators import triangles as tri_ops
from trikit.operators.report import graph_triangle_summary as _summary
from trikit.sources import tables

KEY = ["graph_id"]
NUM_COLORS = 4
TRIAL = 0
REPETITIONS = 16
SWEEP_COLORS = (1, 2, 3, 4, 8, 16)


def _sql_h(x: str, a: str, b: str, c: str = "4") -> str:
    """The colouring hash in DuckDB SQL, with the non-negative remainder."""
    return f"(({a} * ((({x}) % 8191 + 8191) % 8191) + {b}) % 8191) % {c}"


_SIMPLE = """simple AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
)"""

_TRI = """tri AS (
  SELECT p.graph_id, p.u AS x, p.v AS y, q.v AS z
  FROM simple p
  JOIN simple q ON q.graph_id = p.graph_id AND q.u = p.v
  JOIN simple r ON r.graph_id = p.graph_id AND r.u = p.u AND r.v = q.v
)"""

_T0 = "t0 AS (SELECT a, b FROM colorings WHERE trial = 0)"


def edge_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw edge rows of every catalogued graph before cleaning; 0 for a graph with no rows."""
    return edge_ops.edge_count(tables.graph_edges(spark, tables_dir), KEY, key_table=tables.graphs(spark, tables_dir))


EDGE_COUNT_SQL = """
SELECT g.graph_id, CAST(count(e.graph_id) AS BIGINT) AS num_edges
FROM graphs g LEFT JOIN graph_edges e ON e.graph_id = g.graph_id
GROUP BY g.graph_id
"""


def simple_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each graph's simple undirected graph: ``u < v``, repeats and direction merged."""
    return edge_ops.simple_edges(tables.graph_edges(spark, tables_dir), KEY)


SIMPLE_EDGES_SQL = f"WITH {_SIMPLE} SELECT graph_id, u, v FROM simple"


def graph_dirt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, loop and redundant rows, simple edges and vertices of every graph."""
    return edge_ops.graph_dirt_summary(tables.graph_edges(spark, tables_dir), KEY)


GRAPH_DIRT_SUMMARY_SQL = f"""
WITH {_SIMPLE},
rows AS (
  SELECT graph_id, count(*) AS raw_rows,
         count(*) FILTER (WHERE src IS NULL OR dst IS NULL) AS null_rows,
         count(*) FILTER (WHERE src = dst) AS loop_rows
  FROM graph_edges GROUP BY graph_id
),
se AS (SELECT graph_id, count(*) AS n FROM simple GROUP BY graph_id),
vx AS (
  SELECT graph_id, count(DISTINCT x) AS n FROM (
    SELECT graph_id, src AS x FROM graph_edges UNION ALL SELECT graph_id, dst FROM graph_edges
  ) WHERE x IS NOT NULL GROUP BY graph_id
)
SELECT r.graph_id, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(null_rows AS BIGINT) AS null_rows,
       CAST(loop_rows AS BIGINT) AS loop_rows, CAST(coalesce(se.n, 0) AS BIGINT) AS simple_edges,
       CAST(raw_rows - null_rows - loop_rows - coalesce(se.n, 0) AS BIGINT) AS redundant_rows,
       CAST(coalesce(vx.n, 0) AS BIGINT) AS vertices
FROM rows r LEFT JOIN se USING (graph_id) LEFT JOIN vx USING (graph_id)
"""


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact triangles of every graph present in ``graph_edges``; 0 when it has none."""
    return tri_ops.triangle_count(tables.graph_edges(spark, tables_dir), KEY)


TRIANGLE_COUNT_SQL = f"""
WITH {_SIMPLE}, {_TRI},
n AS (SELECT graph_id, count(*) AS c FROM tri GROUP BY graph_id)
SELECT g.graph_id, CAST(coalesce(n.c, 0) AS BIGINT) AS triangles
FROM (SELECT DISTINCT graph_id FROM graph_edges) g LEFT JOIN n USING (graph_id)
"""


def list_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every triangle of every graph once, as ``x < y < z``."""
    return tri_ops.list_triangles(tables.graph_edges(spark, tables_dir), KEY)


LIST_TRIANGLES_SQL = f"WITH {_SIMPLE}, {_TRI} SELECT graph_id, x, y, z FROM tri"


def _trial_params(spark: SparkSession, tables_dir: str, trial: int):
    return stored_coloring(tables.colorings(spark, tables_dir), trial)


def color_vertices(spark: SparkSession, tables_dir: str, num_colors: int = NUM_COLORS, trial: int = TRIAL) -> DataFrame:
    """Every vertex of every graph with its colour under one stored colouring."""
    a, b = _trial_params(spark, tables_dir, trial)
    return col_ops.color_vertices(tables.graph_edges(spark, tables_dir), a, b, num_colors, KEY).select(
        "graph_id", "vertex", "color"
    )


COLOR_VERTICES_SQL = f"""
WITH {_T0},
vx AS (
  SELECT DISTINCT graph_id, x AS vertex FROM (
    SELECT graph_id, src AS x FROM graph_edges UNION ALL SELECT graph_id, dst FROM graph_edges
  ) WHERE x IS NOT NULL
)
SELECT graph_id, vertex, CAST({_sql_h('vertex', 't0.a', 't0.b')} AS BIGINT) AS color FROM vx, t0
"""


def monochromatic_edges(spark: SparkSession, tables_dir: str, num_colors: int = NUM_COLORS, trial: int = TRIAL) -> DataFrame:
    """Raw rows whose two ends share a colour, keyed by that colour; a bag."""
    a, b = _trial_params(spark, tables_dir, trial)
    return col_ops.monochromatic_edges(tables.graph_edges(spark, tables_dir), a, b, num_colors, KEY)


MONOCHROMATIC_EDGES_SQL = f"""
WITH {_T0}
SELECT graph_id, CAST({_sql_h('src', 't0.a', 't0.b')} AS BIGINT) AS color, src, dst
FROM graph_edges, t0
WHERE src IS NOT NULL AND dst IS NOT NULL
  AND {_sql_h('src', 't0.a', 't0.b')} = {_sql_h('dst', 't0.a', 't0.b')}
"""


def color_triple_edges(spark: SparkSession, tables_dir: str, num_colors: int = NUM_COLORS, trial: int = TRIAL) -> DataFrame:
    """Each non-null row replicated into its ``C`` colour-triple groups."""
    a, b = _trial_params(spark, tables_dir, trial)
    return col_ops.color_triple_edges(tables.graph_edges(spark, tables_dir), a, b, num_colors, KEY)


COLOR_TRIPLE_EDGES_SQL = f"""
WITH {_T0},
c AS (
  SELECT graph_id, src, dst, {_sql_h('src', 't0.a', 't0.b')} AS p, {_sql_h('dst', 't0.a', 't0.b')} AS q
  FROM graph_edges, t0 WHERE src IS NOT NULL AND dst IS NOT NULL
),
x AS (SELECT graph_id, src, dst, list_sort([p, q, i]) AS t FROM c, range(0, 4) r(i))
SELECT graph_id, CAST(t[1] AS BIGINT) AS c1, CAST(t[2] AS BIGINT) AS c2, CAST(t[3] AS BIGINT) AS c3, src, dst FROM x
"""


def color_class_load(spark: SparkSession, tables_dir: str, num_colors: int = NUM_COLORS, trial: int = TRIAL) -> DataFrame:
    """Vertices, same-colour rows and same-colour simple edges per graph and colour."""
    a, b = _trial_params(spark, tables_dir, trial)
    return col_ops.color_class_load(tables.graph_edges(spark, tables_dir), a, b, num_colors, KEY)


COLOR_CLASS_LOAD_SQL = f"""
WITH {_T0},
vx AS (
  SELECT graph_id, {_sql_h('x', 't0.a', 't0.b')} AS color, count(DISTINCT x) AS vertices
  FROM (SELECT graph_id, src AS x FROM graph_edges UNION ALL SELECT graph_id, dst FROM graph_edges), t0
  WHERE x IS NOT NULL GROUP BY ALL
),
mono AS (
  SELECT graph_id, {_sql_h('src', 't0.a', 't0.b')} AS color, src, dst FROM graph_edges, t0
  WHERE src IS NOT NULL AND dst IS NOT NULL AND {_sql_h('src', 't0.a', 't0.b')} = {_sql_h('dst', 't0.a', 't0.b')}
),
mr AS (SELECT graph_id, color, count(*) AS n FROM mono GROUP BY ALL),
ms AS (
  SELECT graph_id, color, count(DISTINCT (least(src, dst), greatest(src, dst))) AS n
  FROM mono WHERE src <> dst GROUP BY ALL
)
SELECT vx.graph_id, CAST(vx.color AS BIGINT) AS color, CAST(vertices AS BIGINT) AS vertices,
       CAST(coalesce(mr.n, 0) AS BIGINT) AS mono_rows, CAST(coalesce(ms.n, 0) AS BIGINT) AS mono_simple_edges
FROM vx LEFT JOIN mr USING (graph_id, color) LEFT JOIN ms USING (graph_id, color)
"""


def triple_group_load(spark: SparkSession, tables_dir: str, num_colors: int = NUM_COLORS, trial: int = TRIAL) -> DataFrame:
    """Rows and distinct simple edges each colour-triple group of the exact count receives."""
    a, b = _trial_params(spark, tables_dir, trial)
    return col_ops.triple_group_load(tables.graph_edges(spark, tables_dir), a, b, num_colors, KEY)


TRIPLE_GROUP_LOAD_SQL = f"""
WITH {_T0},
c AS (
  SELECT graph_id, src, dst, {_sql_h('src', 't0.a', 't0.b')} AS p, {_sql_h('dst', 't0.a', 't0.b')} AS q
  FROM graph_edges, t0 WHERE src IS NOT NULL AND dst IS NOT NULL
),
x AS (SELECT graph_id, src, dst, list_sort([p, q, i]) AS t FROM c, range(0, 4) r(i))
SELECT graph_id, CAST(t[1] AS BIGINT) AS c1, CAST(t[2] AS BIGINT) AS c2, CAST(t[3] AS BIGINT) AS c3,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (least(src, dst), greatest(src, dst))) FILTER (WHERE src <> dst) AS BIGINT) AS simple_edges
FROM x GROUP BY ALL
"""


def sparsification_ratio(spark: SparkSession, tables_dir: str, num_colors: int = NUM_COLORS) -> DataFrame:
    """Rows in and rows kept by the same-colour filter, per graph and stored colouring."""
    edges = tables.graph_edges(spark, tables_dir)
    colorings = tables.colorings(spark, tables_dir)
    out = col_ops.sparsification_ratio(edges, colorings, num_colors, KEY)
    all_keys = with_colorings(edges.select(*KEY).distinct(), colorings).select(*KEY, "trial")
    return edge_ops.fill_keys(out, all_keys, [*KEY, "trial"], ["rows_in", "rows_kept"])


SPARSIFICATION_RATIO_SQL = f"""
SELECT e.graph_id, c.trial,
       CAST(count(e.src) FILTER (WHERE e.dst IS NOT NULL) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE e.src IS NOT NULL AND e.dst IS NOT NULL
            AND {_sql_h('e.src', 'c.a', 'c.b')} = {_sql_h('e.dst', 'c.a', 'c.b')}) AS BIGINT) AS rows_kept,
       CAST(rows_kept AS DOUBLE) / nullif(rows_in, 0) AS ratio
FROM graph_edges e, colorings c GROUP BY e.graph_id, c.trial
"""


def triangles_by_color(spark: SparkSession, tables_dir: str, num_colors: int = NUM_COLORS, trial: int = TRIAL) -> DataFrame:
    """Triangles inside each colour class of one stored colouring; zeros included."""
    a, b = _trial_params(spark, tables_dir, trial)
    return col_ops.triangles_by_color(tables.graph_edges(spark, tables_dir), a, b, num_colors, KEY)


TRIANGLES_BY_COLOR_SQL = f"""
WITH {_SIMPLE}, {_TRI}, {_T0},
keys AS (
  SELECT DISTINCT graph_id, {_sql_h('src', 't0.a', 't0.b')} AS color FROM graph_edges, t0
  WHERE src IS NOT NULL AND dst IS NOT NULL AND {_sql_h('src', 't0.a', 't0.b')} = {_sql_h('dst', 't0.a', 't0.b')}
),
n AS (
  SELECT graph_id, {_sql_h('x', 't0.a', 't0.b')} AS color, count(*) AS c FROM tri, t0
  WHERE {_sql_h('x', 't0.a', 't0.b')} = {_sql_h('y', 't0.a', 't0.b')}
    AND {_sql_h('y', 't0.a', 't0.b')} = {_sql_h('z', 't0.a', 't0.b')}
  GROUP BY ALL
)
SELECT graph_id, CAST(color AS BIGINT) AS color, CAST(coalesce(n.c, 0) AS BIGINT) AS triangles
FROM keys LEFT JOIN n USING (graph_id, color)
"""


def triangles_by_color_all_trials(spark: SparkSession, tables_dir: str, num_colors: int = NUM_COLORS) -> DataFrame:
    """Per-colour-class triangle counts under every stored colouring at once."""
    edges = tables.graph_edges(spark, tables_dir)
    return col_ops.triangles_by_color_all_trials(edges, tables.colorings(spark, tables_dir), num_colors, KEY)


TRIANGLES_BY_COLOR_ALL_TRIALS_SQL = f"""
WITH {_SIMPLE}, {_TRI},
keys AS (
  SELECT DISTINCT graph_id, c.trial, {_sql_h('src', 'c.a', 'c.b')} AS color FROM graph_edges, colorings c
  WHERE src IS NOT NULL AND dst IS NOT NULL AND {_sql_h('src', 'c.a', 'c.b')} = {_sql_h('dst', 'c.a', 'c.b')}
),
n AS (
  SELECT graph_id, c.trial, {_sql_h('x', 'c.a', 'c.b')} AS color, count(*) AS k FROM tri, colorings c
  WHERE {_sql_h('x', 'c.a', 'c.b')} = {_sql_h('y', 'c.a', 'c.b')}
    AND {_sql_h('y', 'c.a', 'c.b')} = {_sql_h('z', 'c.a', 'c.b')}
  GROUP BY ALL
)
SELECT graph_id, trial, CAST(color AS BIGINT) AS color, CAST(coalesce(n.k, 0) AS BIGINT) AS triangles
FROM keys LEFT JOIN n USING (graph_id, trial, color)
"""


def triangles_by_color_triple(spark: SparkSession, tables_dir: str, num_colors: int = NUM_COLORS, trial: int = TRIAL) -> DataFrame:
    """Each graph's exact count broken down by the sorted colours of its triangles."""
    a, b = _trial_params(spark, tables_dir, trial)
    return tri_ops.triangles_by_color_triple(tables.graph_edges(spark, tables_dir), a, b, num_colors, KEY)


TRIANGLES_BY_COLOR_TRIPLE_SQL = f"""
WITH {_SIMPLE}, {_TRI}, {_T0},
c AS (
  SELECT DISTINCT graph_id, {_sql_h('src', 't0.a', 't0.b')} AS p, {_sql_h('dst', 't0.a', 't0.b')} AS q
  FROM graph_edges, t0 WHERE src IS NOT NULL AND dst IS NOT NULL
),
keys AS (SELECT DISTINCT graph_id, list_sort([p, q, i]) AS t FROM c, range(0, 4) r(i)),
n AS (
  SELECT graph_id, list_sort([{_sql_h('x', 't0.a', 't0.b')}, {_sql_h('y', 't0.a', 't0.b')}, {_sql_h('z', 't0.a', 't0.b')}]) AS t,
         count(*) AS k
  FROM tri, t0 GROUP BY ALL
)
SELECT graph_id, CAST(t[1] AS BIGINT) AS c1, CAST(t[2] AS BIGINT) AS c2, CAST(t[3] AS BIGINT) AS c3,
       CAST(coalesce(n.k, 0) AS BIGINT) AS triangles
FROM keys LEFT JOIN n USING (graph_id, t)
"""


def exact_triangle_count_by_trial(spark: SparkSession, tables_dir: str, num_colors: int = NUM_COLORS) -> DataFrame:
    """The colour-split exact count under every stored colouring; equal across trials.

    Triangles are listed once; under each colouring every triangle falls in exactly one
    sorted colour triple, the per-triple counts are summed, and a graph with no triangle
    gets 0 for every trial.
    """
    edges = tables.graph_edges(spark, tables_dir)
    colorings = tables.colorings(spark, tables_dir)
    tri = tri_ops.list_triangles(edges, KEY)
    per_triple = tri_ops.triangles_by_color_triple_from_list(
        with_colorings(tri, colorings), [*KEY, "trial"], F.col("a"), F.col("b"), num_colors
    )
    sums = per_triple.groupBy(*KEY, "trial").agg(F.sum("triangles").cast("bigint").alias("triangles"))
    all_keys = with_colorings(edges.select(*KEY).distinct(), colorings).select(*KEY, "trial")
    return edge_ops.fill_keys(sums, all_keys, [*KEY, "trial"], ["triangles"])


EXACT_TRIANGLE_COUNT_BY_TRIAL_SQL = f"""
WITH {_SIMPLE}, {_TRI},
n AS (SELECT graph_id, count(*) AS c FROM tri GROUP BY graph_id)
SELECT g.graph_id, c.trial, CAST(coalesce(n.c, 0) AS BIGINT) AS triangles
FROM (SELECT DISTINCT graph_id FROM graph_edges) g CROSS JOIN colorings c LEFT JOIN n USING (graph_id)
"""


def approx_triangle_count(spark: SparkSession, tables_dir: str, num_colors: int = NUM_COLORS, trial: int = TRIAL) -> DataFrame:
    """One colour-sparsified estimate per graph under one stored colouring."""
    a, b = _trial_params(spark, tables_dir, trial)
    return est_ops.approx_triangle_count(tables.graph_edges(spark, tables_dir), a, b, num_colors, KEY)


_MONO_T0 = f"""
  {_sql_h('x', 't0.a', 't0.b')} = {_sql_h('y', 't0.a', 't0.b')}
  AND {_sql_h('y', 't0.a', 't0.b')} = {_sql_h('z', 't0.a', 't0.b')}"""

APPROX_TRIANGLE_COUNT_SQL = f"""
WITH {_SIMPLE}, {_TRI}, {_T0},
n AS (SELECT graph_id, count(*) AS c FROM tri, t0 WHERE {_MONO_T0} GROUP BY graph_id)
SELECT g.graph_id, CAST(16 * coalesce(n.c, 0) AS BIGINT) AS estimate
FROM (SELECT DISTINCT graph_id FROM graph_edges) g LEFT JOIN n USING (graph_id)
"""

_TRIALS = f"""trials AS (
  SELECT g.graph_id, c.trial, c.a, c.b, CAST(16 * coalesce(n.k, 0) AS BIGINT) AS estimate
  FROM (SELECT DISTINCT graph_id FROM graph_edges) g CROSS JOIN colorings c
  LEFT JOIN (
    SELECT graph_id, c.trial, count(*) AS k FROM tri, colorings c
    WHERE {_sql_h('x', 'c.a', 'c.b')} = {_sql_h('y', 'c.a', 'c.b')}
      AND {_sql_h('y', 'c.a', 'c.b')} = {_sql_h('z', 'c.a', 'c.b')}
    GROUP BY ALL
  ) n ON n.graph_id = g.graph_id AND n.trial = c.trial
)"""


def approx_trials(spark: SparkSession, tables_dir: str, num_colors: int = NUM_COLORS) -> DataFrame:
    """One colour-sparsified estimate per graph and stored colouring, zeros included."""
    edges = tables.graph_edges(spark, tables_dir)
    return est_ops.approx_trials(edges, tables.colorings(spark, tables_dir), num_colors, KEY)


APPROX_TRIALS_SQL = f"WITH {_SIMPLE}, {_TRI}, {_TRIALS} SELECT graph_id, trial, a, b, estimate FROM trials"


def median_triangle_estimate(spark: SparkSession, tables_dir: str, num_colors: int = NUM_COLORS) -> DataFrame:
    """The reported approximate answer: median estimate over all stored colourings."""
    edges = tables.graph_edges(spark, tables_dir)
    return est_ops.median_triangle_estimate(edges, tables.colorings(spark, tables_dir), num_colors, KEY)


MEDIAN_TRIANGLE_ESTIMATE_SQL = f"""
WITH {_SIMPLE}, {_TRI}, {_TRIALS}
SELECT graph_id, CAST(median(estimate) AS DOUBLE) AS estimate FROM trials GROUP BY graph_id
"""


def estimate_error(spark: SparkSession, tables_dir: str, num_colors: int = NUM_COLORS) -> DataFrame:
    """How far the median estimate lands from the exact count, with the trials' spread."""
    edges = tables.graph_edges(spark, tables_dir)
    return est_ops.estimate_error(edges, tables.colorings(spark, tables_dir), num_colors, KEY)


ESTIMATE_ERROR_SQL = f"""
WITH {_SIMPLE}, {_TRI}, {_TRIALS},
n AS (SELECT graph_id, count(*) AS c FROM tri GROUP BY graph_id),
m AS (
  SELECT graph_id, CAST(median(estimate) AS DOUBLE) AS median_estimate,
         min(estimate) AS min_estimate, max(estimate) AS max_estimate
  FROM trials GROUP BY graph_id
)
SELECT m.graph_id, CAST(coalesce(n.c, 0) AS BIGINT) AS exact, median_estimate, min_estimate, max_estimate,
       CASE WHEN coalesce(n.c, 0) > 0 THEN abs(median_estimate - n.c) / n.c END AS rel_error
FROM m LEFT JOIN n USING (graph_id)
"""


def estimate_sweep(spark: SparkSession, tables_dir: str, color_counts=SWEEP_COLORS) -> DataFrame:
    """Median estimate of every graph for several colour counts, to choose ``C``."""
    edges = tables.graph_edges(spark, tables_dir)
    return est_ops.estimate_sweep(edges, tables.colorings(spark, tables_dir), list(color_counts), KEY)


ESTIMATE_SWEEP_SQL = f"""
WITH {_SIMPLE}, {_TRI},
cc(num_colors) AS (VALUES (1), (2), (3), (4), (8), (16)),
n AS (
  SELECT graph_id, c.trial, cc.num_colors, count(*) AS k FROM tri, colorings c, cc
  WHERE {_sql_h('x', 'c.a', 'c.b', 'cc.num_colors')} = {_sql_h('y', 'c.a', 'c.b', 'cc.num_colors')}
    AND {_sql_h('y', 'c.a', 'c.b', 'cc.num_colors')} = {_sql_h('z', 'c.a', 'c.b', 'cc.num_colors')}
  GROUP BY ALL
),
e AS (
  SELECT g.graph_id, c.trial, cc.num_colors,
         CAST(cc.num_colors * cc.num_colors * coalesce(n.k, 0) AS BIGINT) AS estimate
  FROM (SELECT DISTINCT graph_id FROM graph_edges) g CROSS JOIN colorings c CROSS JOIN cc
  LEFT JOIN n ON n.graph_id = g.graph_id AND n.trial = c.trial AND n.num_colors = cc.num_colors
)
SELECT graph_id, CAST(num_colors AS INTEGER) AS num_colors, CAST(median(estimate) AS DOUBLE) AS median_estimate
FROM e GROUP BY ALL
"""


def approx_triangle_count_unseeded(
    spark: SparkSession,
    tables_dir: str,
    num_colors: int = NUM_COLORS,
    repetitions: int = REPETITIONS,
    seed: int | None = None,
) -> DataFrame:
    """The approximate mode with freshly drawn hash parameters for each repetition.

    Without a seed every call draws new ``(a, b)`` pairs, so the median estimate varies from
    run to run, as repeated runs of the approximate mode do. Columns: ``graph_id``,
    ``num_colors``, ``repetitions``, ``estimate`` (the median).
    """
    edges = tables.graph_edges(spark, tables_dir)
    drawn = draw_colorings(spark, repetitions, seed)
    med = est_ops.median_triangle_estimate(edges, drawn, num_colors, KEY)
    return med.select(
        "graph_id",
        F.lit(num_colors).cast("int").alias("num_colors"),
        F.lit(repetitions).cast("int").alias("repetitions"),
        "estimate",
    )


def triangle_report(
    spark: SparkSession, tables_dir: str, num_colors: int = NUM_COLORS, repetitions: int = REPETITIONS
) -> DataFrame:
    """Two report rows per catalogued graph, ``exact`` and ``approx``, in one schema.

    ``num_edges`` is the raw row count; ``triangles`` is the exact count, or the median over
    trials ``0 .. repetitions-1`` of the colour-sparsified estimate. Both answers come from one
    pass of the triangle core (see :func:`trikit.operators.estimate.mono_counts_by_trial`);
    a graph with no rows reports 0 edges and 0 triangles in both modes.
    """
    if repetitions < 1:
        raise ValueError("repetitions must be >= 1")
    edges = tables.graph_edges(spark, tables_dir)
    catalog = tables.graphs(spark, tables_dir)
    colorings = first_colorings(tables.colorings(spark, tables_dir), repetitions)
    counts = est_ops.mono_counts_by_trial(edges, colorings, [num_colors], KEY)
    scale = F.lit(num_colors).cast("bigint") * F.lit(num_colors).cast("bigint")
    # A graph with at least one triangle has a row for every trial (zero estimates
    # included); a graph without triangles has none and reports 0.
    per_graph = counts.groupBy(*KEY).agg(
        F.max("triangles").cast("double").alias("exact"),
        F.median(F.col(f"mono_{num_colors}") * scale).cast("double").alias("median"),
    )
    n_edges = edge_ops.edge_count(edges, KEY, key_table=catalog)
    base = catalog.join(n_edges, KEY, "left").join(per_graph, KEY, "left")
    out = base.select(
        "graph_id",
        F.col("name").alias("dataset"),
        F.coalesce("num_edges", F.lit(0).cast("bigint")).alias("num_edges"),
        F.coalesce("exact", F.lit(0.0)).alias("exact"),
        F.coalesce("median", F.lit(0.0)).alias("median"),
    )
    return out.select(
        "graph_id",
        F.explode(F.array(F.lit("exact"), F.lit("approx"))).alias("method"),
        "dataset",
        "num_edges",
        F.lit(num_colors).cast("int").alias("num_colors"),
        F.lit(repetitions).cast("int").alias("repetitions"),
        "exact",
        "median",
    ).select(
        "graph_id", "method", "dataset", "num_edges", "num_colors", "repetitions",
        F.when(F.col("method") == "exact", F.col("exact")).otherwise(F.col("median")).alias("triangles"),
    )


TRIANGLE_REPORT_SQL = f"""
WITH {_SIMPLE}, {_TRI}, {_TRIALS},
n AS (SELECT graph_id, count(*) AS c FROM tri GROUP BY graph_id),
m AS (SELECT graph_id, median(estimate) AS med FROM trials GROUP BY graph_id),
e AS (SELECT graph_id, count(*) AS k FROM graph_edges GROUP BY graph_id)
SELECT g.graph_id, x.method, g.name AS dataset, CAST(coalesce(e.k, 0) AS BIGINT) AS num_edges,
       4 AS num_colors, 16 AS repetitions,
       CAST(CASE WHEN x.method = 'exact' THEN coalesce(n.c, 0) ELSE coalesce(m.med, 0) END AS DOUBLE) AS triangles
FROM graphs g CROSS JOIN (VALUES ('exact'), ('approx')) x(method)
LEFT JOIN e USING (graph_id) LEFT JOIN n USING (graph_id) LEFT JOIN m USING (graph_id)
"""


def graph_triangle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, simple edges and exact triangles of every catalogued graph, 0 when empty."""
    edges = tables.graph_edges(spark, tables_dir)
    out = _summary(edges, KEY)
    return edge_ops.fill_keys(out, tables.graphs(spark, tables_dir), KEY, ["raw_edges", "simple_edges", "triangles"])


GRAPH_TRIANGLE_SUMMARY_SQL = f"""
WITH {_SIMPLE}, {_TRI},
r AS (SELECT graph_id, count(*) AS k FROM graph_edges GROUP BY graph_id),
s AS (SELECT graph_id, count(*) AS k FROM simple GROUP BY graph_id),
n AS (SELECT graph_id, count(*) AS k FROM tri GROUP BY graph_id)
SELECT g.graph_id, CAST(coalesce(r.k, 0) AS BIGINT) AS raw_edges, CAST(coalesce(s.k, 0) AS BIGINT) AS simple_edges,
       CAST(coalesce(n.k, 0) AS BIGINT) AS triangles
FROM graphs g LEFT JOIN r USING (graph_id) LEFT JOIN s USING (graph_id) LEFT JOIN n USING (graph_id)
"""
