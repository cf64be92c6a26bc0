"""Readers for the graph catalogue tables kept as Parquet in one folder.

``graphs``
    One row per registered graph: ``graph_id``, ``name``, ``kind``, ``source_path``,
    ``registered_at``, ``note``.
``graph_edges``
    Typed edge rows as loaded: ``graph_id``, ``src``, ``dst``, ``loaded_at``. A bag: nulls,
    repeats, reversals and self-loops occur.
``colorings``
    Stored hash parameters ``trial``, ``a``, ``b`` for repeatable colourings.
``edge_lines``
    Raw lines of edge-list text files: ``path``, ``line_no``, ``line``.
``run_requests``
    Submitted counting runs: ``request_id``, ``submitted_at``, ``args`` (raw arguments).

Readers select only the columns a job needs, so Parquet column pruning applies and the
filters written after them are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(graph_id, src, dst)`` rows of every graph, as loaded."""
    return read_table(spark, tables_dir, "graph_edges", "graph_id", "src", "dst")


def graphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graphs", "graph_id", "name")


def colorings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "colorings", "trial", "a", "b").select(
        F.col("trial").cast("int").alias("trial"), F.col("a").cast("bigint").alias("a"), F.col("b").cast("bigint").alias("b")
    )


def edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_lines", "path", "line_no", "line")


def run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_requests", "request_id", "submitted_at", "args")
