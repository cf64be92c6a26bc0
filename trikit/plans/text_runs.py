"""Jobs over the landing folder of edge-list text (the ``edge_lines`` table).

The command-line runs count triangles of text datasets: ``C`` colours, ``R`` repetitions and
the method ``F`` (0 approximate, 1 exact). Parameters are validated before anything is read;
every dataset is validated line by line and one with any bad line produces no report row.
All datasets are counted in one plan, keyed by ``dataset``. The per-dataset verdicts are
a small table computed once and stored, so the rejection of bad datasets and the raw line
counts both read it instead of parsing the lines again.

Each ``*_SQL`` constant states in DuckDB SQL what the job of the same name returns, over
views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trikit.functions.coloring import check_num_colors, first_colorings
from trikit.functions.lineage import materialize
from trikit.operators import estimate as est_ops
from trikit.operators import triangles as tri_ops
from trikit.operators.edges import fill_keys
from trikit.sources import edge_text, tables
from trikit.sources.published import job_dir, new_version, publish

NUM_COLORS = 4
REPETITIONS = 16
KEY = ["dataset"]


def check_run_params(num_colors: int, repetitions: int, method: int | None = None) -> None:
    """Reject parameters the command line rejects: ``C >= 1``, ``R >= 1``, ``F`` in {0, 1}."""
    check_num_colors(num_colors)
    if isinstance(repetitions, bool) or not isinstance(repetitions, int) or repetitions < 1:
        raise ValueError(f"repetitions must be an integer >= 1, got {repetitions!r}")
    if method is not None and method not in (0, 1):
        raise ValueError(f"method must be 0 (approximate) or 1 (exact), got {method!r}")


def _report(counts: DataFrame, answer: DataFrame, num_colors: int, repetitions: int, method: str) -> DataFrame:
    """The report schema: ``dataset, num_edges, num_colors, repetitions, method, triangles``."""
    out = fill_keys(answer, counts, KEY, [answer.columns[-1]])
    joined = counts.join(out, KEY, "left")
    return joined.select(
        "dataset",
        "num_edges",
        F.lit(num_colors).cast("int").alias("num_colors"),
        F.lit(repetitions).cast("int").alias("repetitions"),
        F.lit(method).alias("method"),
        F.coalesce(F.col(answer.columns[-1]).cast("double"), F.lit(0.0)).alias("triangles"),
    )


def exact_text_report(
    lines: DataFrame, num_colors: int = NUM_COLORS, repetitions: int = REPETITIONS, swap: bool = False, verdicts: DataFrame | None = None
) -> DataFrame:
    """Exact report row per accepted dataset; ``swap`` reads each line ``u,v`` as ``(v, u)``.

    The exact count does not depend on the colouring, so it is computed once however many
    repetitions the run asks for. ``verdicts`` may pass a stored ``dataset_validation``.
    """
    check_run_params(num_colors, repetitions, 1)
    verdicts = verdicts or materialize(edge_text.dataset_validation(lines))
    edges = edge_text.accepted_lines(lines, verdicts)
    if swap:
        edges = edges.select("dataset", F.col("dst").alias("src"), F.col("src").alias("dst"))
    counts = edge_text.line_counts(lines, verdicts)
    tri = tri_ops.triangle_count(edges, KEY, key_table=counts)
    return _report(counts, tri, num_colors, repetitions, "exact")


def approx_text_report(
    lines: DataFrame, colorings: DataFrame, num_colors: int = NUM_COLORS, repetitions: int = REPETITIONS, verdicts: DataFrame | None = None
) -> DataFrame:
    """Approximate report row per accepted dataset: the median of trials ``0 .. R-1``."""
    check_run_params(num_colors, repetitions, 0)
    used = first_colorings(colorings, repetitions)
    verdicts = verdicts or materialize(edge_text.dataset_validation(lines))
    edges = edge_text.accepted_lines(lines, verdicts)
    counts = edge_text.line_counts(lines, verdicts)
    med = est_ops.median_triangle_estimate(edges, used, num_colors, KEY, key_table=counts)
    return _report(counts, med, num_colors, repetitions, "approx")


def _run(spark: SparkSession, tables_dir: str, job: str, report: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The published report of ``report(lines, verdicts)``; failed datasets are published as ``failed`` beside it."""
    lines = tables.edge_lines(spark, tables_dir)
    folder = job_dir(spark, job, tables_dir)
    verdicts = materialize(edge_text.dataset_validation(lines))
    publish(verdicts.where(~F.col("accepted")), f"{folder}/failed")
    return publish(report(lines, verdicts), f"{folder}/reports")


def exact_triangle_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact-mode run (``C = 4, R = 16, F = 1``) over every text dataset."""
    return _run(spark, tables_dir, "exact_triangle_run", lambda lines, verdicts: exact_text_report(lines, verdicts=verdicts))


def approx_triangle_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The approximate-mode run (``C = 4, R = 16, F = 0``) over every text dataset."""
    stored = tables.colorings(spark, tables_dir)
    return _run(spark, tables_dir, "approx_triangle_run", lambda lines, verdicts: approx_text_report(lines, stored, verdicts=verdicts))


def variant_exact_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact run with endpoints read in swapped order; equal to the exact run."""
    return _run(spark, tables_dir, "variant_exact_run", lambda lines, verdicts: exact_text_report(lines, swap=True, verdicts=verdicts))


def edge_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every graph written as edge-list text, one folder per graph, and loaded from those files."""
    path = new_version(job_dir(spark, "edge_file_round_trip", tables_dir))
    edge_text.write_edges(tables.graph_edges(spark, tables_dir), path, "graph_id")
    return edge_text.read_edges(spark, path, "graph_id").withColumn("graph_id", F.col("graph_id").cast("bigint"))


EDGE_FILE_ROUND_TRIP_SQL = "SELECT graph_id, src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL"


def text_simple_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The simple undirected graph of every accepted text dataset."""
    return edge_text.text_simple_edges(tables.edge_lines(spark, tables_dir))


def edge_dataset_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines, bad lines, first bad line and verdict of every text dataset."""
    return edge_text.dataset_validation(tables.edge_lines(spark, tables_dir))


def edge_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed line with its path and line number, exactly as stored."""
    return edge_text.quarantine(tables.edge_lines(spark, tables_dir))


def load_edge_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed edge table of every accepted text dataset, as written.

    Bad lines and rejected datasets are written beside it.
    """
    return edge_text.ingest_edge_lines(tables.edge_lines(spark, tables_dir), job_dir(spark, "load_edge_files", tables_dir))["edges"]


# A line is good when it matches this pattern and both values fit in 64 bits.
_GOOD = r"^[ \t\r]*([+-]?[0-9]+)[ \t\r]*,[ \t\r]*([+-]?[0-9]+)[ \t\r]*$"

_PARSED = f"""parsed AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dataset, path, line_no, line,
         CASE WHEN regexp_full_match(line, '{_GOOD}')
              THEN TRY_CAST(regexp_extract(line, '{_GOOD}', 1) AS BIGINT) END AS src,
         CASE WHEN regexp_full_match(line, '{_GOOD}')
              THEN TRY_CAST(regexp_extract(line, '{_GOOD}', 2) AS BIGINT) END AS dst
  FROM edge_lines
), flagged AS (
  SELECT *, (src IS NOT NULL AND dst IS NOT NULL) AS ok FROM parsed
), accepted AS (
  SELECT * FROM flagged WHERE dataset NOT IN (SELECT dataset FROM flagged WHERE NOT ok)
)"""

EDGE_LINE_QUARANTINE_SQL = f"WITH {_PARSED} SELECT path, line_no, line FROM flagged WHERE NOT ok"

EDGE_DATASET_VALIDATION_SQL = f"""
WITH {_PARSED},
firsts AS (
  SELECT dataset, path AS first_bad_path, line_no AS first_bad_line_no FROM (
    SELECT dataset, path, line_no, row_number() OVER (PARTITION BY dataset ORDER BY path, line_no) AS rn
    FROM flagged WHERE NOT ok
  ) WHERE rn = 1
)
SELECT f.dataset, CAST(count(DISTINCT path) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS bad_lines,
       any_value(first_bad_path) AS first_bad_path, CAST(any_value(first_bad_line_no) AS BIGINT) AS first_bad_line_no,
       count(*) FILTER (WHERE NOT ok) = 0 AS accepted
FROM flagged f LEFT JOIN firsts USING (dataset) GROUP BY f.dataset
"""

LOAD_EDGE_FILES_SQL = f"WITH {_PARSED} SELECT dataset, path, line_no, src, dst FROM accepted"

TEXT_SIMPLE_EDGES_SQL = f"""
WITH {_PARSED}
SELECT DISTINCT dataset, least(src, dst) AS u, greatest(src, dst) AS v FROM accepted WHERE src <> dst
"""

_TEXT_TRI = f"""{_PARSED},
simple AS (
  SELECT DISTINCT dataset, least(src, dst) AS u, greatest(src, dst) AS v FROM accepted WHERE src <> dst
), tri AS (
  SELECT p.dataset, p.u AS x, p.v AS y, q.v AS z
  FROM simple p
  JOIN simple q ON q.dataset = p.dataset AND q.u = p.v
  JOIN simple r ON r.dataset = p.dataset AND r.u = p.u AND r.v = q.v
), counts AS (SELECT dataset, count(*) AS num_edges FROM accepted GROUP BY dataset)"""

EXACT_TRIANGLE_RUN_SQL = f"""
WITH {_TEXT_TRI},
n AS (SELECT dataset, count(*) AS k FROM tri GROUP BY dataset)
SELECT dataset, CAST(num_edges AS BIGINT) AS num_edges, 4 AS num_colors, 16 AS repetitions,
       'exact' AS method, CAST(coalesce(n.k, 0) AS DOUBLE) AS triangles
FROM counts LEFT JOIN n USING (dataset)
"""

VARIANT_EXACT_RUN_SQL = EXACT_TRIANGLE_RUN_SQL

APPROX_TRIANGLE_RUN_SQL = f"""
WITH {_TEXT_TRI},
t AS (SELECT * FROM colorings WHERE trial < 16),
h AS (
  SELECT dataset, t.trial,
         count(*) FILTER (WHERE
           ((a * ((x % 8191 + 8191) % 8191) + b) % 8191) % 4 = ((a * ((y % 8191 + 8191) % 8191) + b) % 8191) % 4
           AND ((a * ((y % 8191 + 8191) % 8191) + b) % 8191) % 4 = ((a * ((z % 8191 + 8191) % 8191) + b) % 8191) % 4
         ) AS k
  FROM tri, t GROUP BY ALL
), e AS (
  SELECT c.dataset, t.trial, 16 * coalesce(h.k, 0) AS estimate
  FROM counts c CROSS JOIN t LEFT JOIN h ON h.dataset = c.dataset AND h.trial = t.trial
)
SELECT c.dataset, CAST(num_edges AS BIGINT) AS num_edges, 4 AS num_colors, 16 AS repetitions,
       'approx' AS method, CAST(median(estimate) AS DOUBLE) AS triangles
FROM counts c JOIN e USING (dataset) GROUP BY c.dataset, num_edges
"""
