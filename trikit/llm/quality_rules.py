"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one long
whose bit *i* is set where rule *i* fails. A policy is a named set of rules, that is, a mask:
applying a policy, or asking what each of its rules contributes, needs only the stored bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trikit.llm.columns import SPACE, computed_once, occurrences, whole_text, words
from trikit.sources.tables import read_table

#: Words in a window that counts as repeated when it occurs twice in a text.
WINDOW = 8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition over the measurements, true where a document fails."""

    name: str
    fails: str


#: The position of a rule is its bit, so new rules go to the end and none is removed.
RULES = [
    Rule("few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 20 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
]

#: Versions of the policy, oldest first; a version is never changed, only followed by another.
POLICIES = {
    "v1": ["few_words", "repeated_passages"],
    "v2": ["few_words", "repeated_passages", "short_words", "long_words", "many_symbols", "repeated_lines"],
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule.name in POLICIES[policy])


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the measurements of each text, as longs.

    ``n_lines`` counts lines with a word and ``n_dup_lines`` those equal to an earlier line.
    ``n_repeat_words`` counts the words inside windows of eight words that occur at least
    twice in the text. Windows are compared by a 64-bit hash of their words' hashes.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0)
    split = computed_once(texts, words=words(F.col("text")), lines=lines)
    hashed = computed_once(
        split.select(
            "doc_id",
            F.size("words").alias("n_words"),
            F.length(F.array_join("words", "")).alias("word_chars"),
            occurrences(F.col("text"), "#*$%&|<>").alias("n_symbols"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            "words",
        ),
        hashes=F.transform("words", lambda word: F.xxhash64(word)),
    ).drop("words")
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), F.col("n_words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = computed_once(hashed, windows=F.transform(starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))).drop("hashes")
    # Only texts with a repeated window pay for sorting their windows.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    ordered = computed_once(windows, ordered=F.when(repeats, placed)).drop("windows")
    same = lambda x, i: F.coalesce(F.get("ordered", i)["window"] == x["window"], F.lit(False))
    again = F.filter("ordered", lambda x, i: same(x, i - 1) | same(x, i + 1))
    found = computed_once(ordered, found=F.array_sort(F.transform(again, lambda x: x["at"]))).drop("ordered")
    covered = _sum(F.transform("found", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("found", i + 1) - at, F.lit(WINDOW)))))
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).select("doc_id", *[F.col(m).cast("long").alias(m) for m in MEASURES])


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The measurements of every document and ``failed``, the bits of the rules it fails."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << bit)).otherwise(0).cast("long") for bit, rule in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, id_column, text_column).withColumn("failed", failed)


def passes(policy: str, failed: str | Column = "failed") -> Column:
    """Whether a document with these failure bits stays under ``policy``."""
    column = F.col(failed) if isinstance(failed, str) else failed
    return column.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that would return without it.

    The ledger shrinks to one row per distinct set of failures before anything else happens,
    so a policy can be studied again and again without reading a text.
    """
    mask = policy_mask(policy)
    sets = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask).cast("long")).alias("failed")).count()
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit")) for bit, r in enumerate(RULES) if mask >> bit & 1])
    has = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return (
        sets.select("*", F.inline(rules))
        .groupBy("rule", "bit")
        .agg(
            F.sum(F.when(has, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("failing_only_this"),
        )
    )


def keep_good_documents(docs: DataFrame, policy: str = "v2", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with all their columns.

    Every row is decided by its own text, whatever identifier it has.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    return rule_ledger(rows, "row", "text").filter(passes(policy)).select("doc_id.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the first and the newest policy."""
    ledger = rule_ledger(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("v1")).alias("base_failed"),
        passes("v2").alias("kept"),
        "n_lines",
        "failed",
    )
