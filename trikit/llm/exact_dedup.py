"""Exact deduplication by a tree merge of sorted digest runs.

Every input partition first reduces its documents to a run: one row per distinct text, sorted
by digest, with the smallest identifier and the number of copies. Runs then merge in rounds,
``2 ** ROUND_BITS`` neighbours at a time, until one run is left. Rows merge only where the
SHA-256 of the texts agrees beside the short digest they are sorted by. A text that fills a
third of the corpus therefore costs one row per run in each round, never one task with all
its copies; each run is itself spread over tasks by digest.

The answer goes back the same way: to the first runs, then to the documents of each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trikit.functions.lineage import materialize
from trikit.llm.columns import SPACE_CLASS, free_name, whole_text
from trikit.llm.storage import numbered
from trikit.sources.tables import read_table

#: Eight runs merge into one in every round.
ROUND_BITS = 3

#: Runs of white space other than one plain space; replacing these normalises a text.
_UNEVEN_SPACE = rf"[\x09-\x0D]{SPACE_CLASS}*+|\x20{SPACE_CLASS}++"

_KEY = ["digest", "sha"]


def _merged(runs: DataFrame, run) -> DataFrame:
    return runs.groupBy(run.alias("run"), *_KEY).agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``row_id, doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after each run of white space becomes one space.
    Of equal texts the row with the smallest identifier stays; a null identifier ranks last,
    and of rows that also share the identifier exactly one stays.
    """
    return _duplicates(docs, F.monotonically_increasing_id(), id_column, text_column)


def _duplicates(docs: DataFrame, row_id: Column, id_column: str, text_column: str) -> DataFrame:
    """The answer of :func:`exact_duplicates` for rows numbered by ``row_id``, whose high bits are their run."""
    text = F.regexp_replace(whole_text(text_column), _UNEVEN_SPACE, " ")
    rows = materialize(
        docs.select(row_id.alias("row_id"), F.col(id_column).alias("doc_id"), text.alias("text")).select(
            "row_id", "doc_id", F.xxhash64("text").alias("digest"), F.unhex(F.sha2("text", 256)).alias("sha")
        )
    )
    run = F.shiftright("row_id", 33)
    identifier = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_id")
    first_runs = _merged(rows.select(run.alias("run"), *_KEY, identifier.alias("first"), F.lit(1).cast("long").alias("copies")), F.col("run"))
    last_run = rows.agg(F.max(run)).first()[0] or 0
    merged = first_runs
    while last_run > 0:
        merged = _merged(merged, F.shiftright("run", ROUND_BITS))
        last_run >>= ROUND_BITS
    answers = first_runs.select("run", *_KEY).join(merged.select(*_KEY, "first", "copies"), _KEY)
    return rows.withColumn("run", run).join(answers, ["run", *_KEY]).select(
        "row_id",
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row_id") == F.col("first.row_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    row = free_name(docs, "row_id")
    rows = numbered(docs, row)
    kept = _duplicates(rows, F.col(row), id_column, text_column).filter("kept").select(F.col("row_id").alias(row))
    return rows.join(kept, row, "left_semi").drop(row)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stands for its text, and its number of copies."""
    return exact_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text")).drop("row_id")
