"""Licences that texts mention, found by ordered signature rules.

Every text is reduced to lower-case words. A rule is only tried where its keyword occurs, so a
text without any costs little more than the search for keywords. A detection that lies inside
another of the same or a higher priority is dropped: ``general public licence`` says nothing
once a whole notice around it has been found. Mere mentions must not even touch a surer one.
Rules of the kind ``exact`` are always reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trikit.llm.batches import slices
from trikit.llm.license_rules import RULES
from trikit.sources.tables import read_table

#: Kinds of rules with how sure they are, by falling priority.
EXACT, MENTION = "exact", "mention"
CONFIDENCE = {EXACT: 1.0, "text": 1.0, "notice": 0.95, "name": 0.8, MENTION: 0.4}

_DETECTIONS = "array<struct<start:long,end:long,label:string,kind:string>>"

#: Lower-case letters, digits and all bytes of other characters stay; the rest separates words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


class Rule(NamedTuple):
    """A pattern over words in UTF-8; ``order`` is its place in the list."""

    order: int
    label: str
    kind: str
    pattern: re.Pattern


class Detection(NamedTuple):
    """A licence in the words from ``start`` to ``end``, exclusive."""

    start: int
    end: int
    label: str
    kind: str


def parse_rules(text: str = RULES) -> dict[bytes, list[Rule]]:
    """Rules by the keyword that they need, from ``label: kind: pattern`` lines below ``[keyword]``."""
    rules: dict[bytes, list[Rule]] = {}
    own: list[Rule] = []
    for order, line in enumerate(filter(None, map(str.strip, text.split("\n")))):
        if line.startswith("["):
            own = rules.setdefault(line.strip("[]").encode(), [])
            continue
        label, kind, pattern = line.split(": ", 2)
        if kind not in CONFIDENCE:
            raise ValueError(f"unknown kind of rule: {line}")
        own.append(Rule(order, label, kind, re.compile(rb"(?<![^ ])(?:" + pattern.encode() + rb")(?![^ ])")))
    return rules


def plain_words(text: bytes) -> bytes:
    """The words of a text in UTF-8, in lower case and with one space between them."""
    return b" ".join(text.translate(_WORD_BYTES).split())


def detect(words: bytes, rules: dict[bytes, list[Rule]]) -> list[Detection]:
    """What the rules find in the result of :func:`plain_words`, by place, after suppression."""
    tried = [rule for keyword, own in rules.items() if keyword in words for rule in own]
    found = [(m.start(), m.end(), rule) for rule in tried for m in rule.pattern.finditer(words)]
    result, at, word = [], 0, 0
    for start, end, rule in _resolved(found):
        word += words.count(b" ", at, start)
        at = start
        result.append(Detection(word, word + words.count(b" ", start, end) + 1, rule.label, rule.kind))
    return result


def _resolved(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """The spans that stay: those of surer kinds first, and of equal spans the one of the first rule."""
    kept: list[tuple[int, int, Rule]] = []
    for kind in CONFIDENCE:
        starts, reach, last = [start for start, *_ in kept], [-1], -1
        for _, end, _ in kept:
            reach.append(max(reach[-1], end))  # how far the first spans go
        own = []
        for start, end, rule in sorted((s for s in found if s[2].kind == kind), key=lambda s: (s[0], -s[1], s[2].order)):
            if kind == MENTION:
                hidden = reach[bisect_left(starts, end)] > start
            else:
                hidden = reach[bisect_right(starts, start)] >= end
            if kind == EXACT or not (hidden or end <= last):
                own.append((start, end, rule))
                last = max(last, end)
        kept = sorted(kept + own, key=lambda s: (s[0], s[1], s[2].order))
    return kept


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: str = RULES) -> DataFrame:
    """``doc_id, n_words, detections`` of every row: what was found, by place.

    Words are runs of letters, digits and characters beyond ASCII, numbered from 0. A null or
    empty text has none. Rows that share an identifier stay separate rows.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    parsed = parse_rules(rules)
    fields = [("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("kind", pa.string())]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            numbers, detections = [], []
            for text in batch.column(1).cast(pa.binary()):
                words = plain_words(text.as_py() or b"")
                numbers.append(words.count(b" ") + 1 if words else 0)
                detections.append([found._asdict() for found in detect(words, parsed)])
            columns = [batch.column(0), pa.array(numbers, pa.int64()), pa.array(detections, pa.list_(pa.struct(fields)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "detections"])

    return source.mapInArrow(scan, f"doc_id {kind}, n_words long, detections {_DETECTIONS}")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences of every document, with how sure the surest detection is.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the exact phrases alone.
    """
    found = find_licenses(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    exact = F.filter("detections", lambda d: d["kind"] == EXACT)
    labels = lambda detections: F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")
    sure = F.create_map(*[F.lit(value) for pair in CONFIDENCE.items() for value in pair])
    score = F.array_max(F.transform("detections", lambda d: F.element_at(sure, d["kind"])))
    starts = F.transform(exact, lambda d: d["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("detections")).alias("labels"),
        F.coalesce(score, F.lit(0.0)).alias("score"),
    )
