"""Conversation repair, hard negatives and licence detection on made-up rows, against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from trikit.llm import conversations, hard_negatives, licenses

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest_edits(turns):
    """Cost and first audit in the alphabet, over every way to edit ``(role, fault)`` turns."""
    ways = {"": (0, "")}

    def with_inserts(ways):
        for _ in range(3):
            for state, (cost, audit) in list(ways.items()):
                after = "a" if state == "u" else "u"
                ways[after] = min(ways.get(after, (9**9, "")), (cost + 3, audit + "I"))
        return ways

    ways = with_inserts(ways)
    for role, fault in turns:
        found = []
        for state, (cost, audit) in ways.items():
            found.append((state, cost + 4, audit + "D"))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                found.append(("a" if state == "u" else "u", cost + 3 + more, audit + "R"))
                if role[:1] and role[:1] in FOLLOWS[state]:
                    found.append((role[:1], cost + more, audit + "K"))
        ways = with_inserts({state: min((c, a) for s, c, a in found if s == state) for state in {s for s, *_ in found}})
    return min(way for state, way in ways.items() if state in ("", "a"))


def test_repairs_are_the_cheapest():
    draw = random.Random(1)  # made-up turns
    for _ in range(3000):
        turns = [(draw.choice(["system", "user", "assistant", "user", "assistant", " ", ""]), draw.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(draw.randint(0, 9))]
        search, edits = conversations.Repair(), []
        for turn in turns:
            edits += search.add(turn, *turn)
        edits += search.finish()
        assert (search.cost, "".join(edit for edit, _ in edits)) == cheapest_edits(turns)
        assert [row for edit, row in edits if edit != "I"] == turns


def test_settled_edits_leave_memory():
    def size(edit):
        return 1 + sum(size(after) for after in edit.after)

    draw, search, final = random.Random(2), conversations.Repair(), 0
    for number in range(20000):
        final += len(search.add((number,), draw.choice(["system", "user", "assistant"]), None))
        assert number % 500 or size(search.root) < 50
    assert final > 19000


def test_conversation_reports_match_their_turns(spark):
    draw = random.Random(3)  # made-up turns with nulls, ties and repeats
    texts = ["Hello.", "Yes!", "and then", " \n", None, "", "é?"]
    rows = [(draw.choice([None, 1, 2, 3, 4, 5, 6]), draw.choice([None, 0, 1, 2, 3, 5, 9]), draw.choice(["system", "user", "assistant", None]), draw.choice(texts), 1) for _ in range(80)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, seen int").repartition(3)
    report = {r["conv_id"]: r for r in conversations.repair_report(turns).collect()}
    edits = {}
    for row in conversations.repair_conversations(turns).collect():
        edits.setdefault(row["conv_id"], []).append(row)
    assert set(report) == set(edits) == {r[0] for r in rows}
    for conversation, got in report.items():
        own = sorted((t is not None, t or 0, r or " ", " " if x is None else x) for c, t, r, x, _ in rows if c == conversation)
        numbers = {t for known, t, *_ in own if known}
        before, faults = set(), []
        for *_, role, text in own:
            end = text.strip()[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in before else "truncated" if end not in ".!?" else None)
            before.add((role, text))
        assert got["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got["illegal"] == sum(a[2][0] + b[2][0] not in ("su", "ua", "au") for a, b in zip(own, own[1:], strict=False))
        assert (got["cost"], got["audit"]) == cheapest_edits([(turn[2], fault) for turn, fault in zip(own, faults, strict=True)])
        stay = [r for r in edits[conversation] if r["edit"] != "D"]
        assert re.fullmatch("(s?(ua)+)?", "".join(r["role"][0] for r in stay))
        assert got["repaired_sha256"] == hashlib.sha256("\n".join(f"{r['role']}:{r['text']}" for r in stay).encode()).hexdigest()
    assert conversations.repair_report(turns.limit(0)).collect() == []


def negatives_by_brute_force(rows, anchors):
    usable = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows if None not in (i, label, v) and None not in v and np.isfinite(v).all()}
    found = set()
    for anchor in filter(anchors, usable):
        scored = sorted((-int(usable[anchor][1] @ vector), i, label) for i, (label, vector) in usable.items() if i != anchor)
        own = usable[anchor][0]
        for minus, positive, _ in [s for s in scored if s[2] == own][:5]:
            fitting = [s for s in scored if s[2] != own and 50 * -minus <= 100 * -s[0] <= 95 * -minus][:3]
            found |= {(anchor, positive, rank + 1, i, -minus, -score) for rank, (score, i, _) in enumerate(fitting)}
    return found


@pytest.mark.parametrize("tile", [1 << 13, 60])
def test_hard_negatives_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile)
    monkeypatch.setattr(hard_negatives, "BLOCK_SEARCHES", tile)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 20))
    rows = [(i, int(draw.integers(0, 4)), (centres[i % 6] * draw.choice([0, 0.2, 1]) + draw.normal(size=20) * 0.6).tolist()) for i in range(300)]
    rows += [(300 + i, 1, rows[i][2]) for i in range(0, 60, 7)]  # ties
    rows += [(400, None, rows[0][2]), (405, 1, None), (410, 2, [None] * 20), (415, 2, [float("nan")] * 20), (420, 3, [float("inf")] * 20), (None, 1, rows[1][2]), (425, 9, [0.0] * 20)]
    vectors = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, label int, embedding array<double>, score int").repartition(3)
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in got.collect()} == negatives_by_brute_force(rows, lambda i: i % 5 == 0)
    if tile > 60:
        assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).collect() == []


def test_the_index_leaves_out_what_cannot_count():
    draw = np.random.default_rng(5)
    vectors, queries = np.floor(draw.normal(size=(200, 40)) * 100), np.floor(draw.normal(size=(30, 40)) * 100)
    scores = queries @ vectors.T
    for least in (-np.inf, 0.0, 2e5, 4e5):
        index = hard_negatives.ThresholdIndex(vectors, least, float(np.linalg.norm(queries, axis=1).max()))
        query, row, score = index.pairs(queries, np.full(30, least))
        assert {(q, r): s for q, r, s in zip(query, row, score, strict=True)} == {(q, r): scores[q, r] for q, r in zip(*np.nonzero(scores >= least), strict=True)}
    assert index.left_out.min() > 0


# Made-up notices and what they should be taken for.
NOTICES = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License, Version 2.0 (the \"License\")": {"apache-2"},
    "under CC BY-NC-SA 4.0": {"cc-by-nc", "cc-by-nc-sa"},
    "GNU Lesser General Public License, version 2.1": {"lgpl-2.1"},
    "the GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version": {"gpl-3+"},
    "Redistribution and use in source and binary forms, with or without modification, are permitted": {"bsd-2"},
    "distributed under the Foo Bar licence": {"other"},
    "He passed the commit licence test by numbers.": set(),
    "": set(),
}


@pytest.mark.parametrize("text", NOTICES)
def test_notices_get_their_labels(text):
    assert {d.label for d in licenses.detect(licenses.plain_words(text.encode()), licenses.parse_rules())} == NOTICES[text]


def test_overlapping_detections_are_resolved_like_brute_force():
    rules = [licenses.Rule(i, "x", kind, re.compile(b"")) for i, kind in enumerate([*licenses.CONFIDENCE] * 2)]
    rank = list(licenses.CONFIDENCE).index
    draw = random.Random(6)
    for _ in range(2000):
        found = list({(start, start + draw.randint(1, 8), draw.choice(rules)) for start in (draw.randint(0, 15) for _ in range(draw.randint(0, 7)))})
        stay = []
        for start, end, rule in sorted(found, key=lambda s: (rank(s[2].kind), s[0], -s[1], s[2].order)):
            surer = [s for s in stay if rank(s[2].kind) < rank(rule.kind)]
            inside = any(s[0] <= start and end <= s[1] for s in stay)
            touches = rule.kind == licenses.MENTION and any(s[0] < end and start < s[1] for s in surer)
            if rule.kind == licenses.EXACT or not (inside or touches):
                stay.append((start, end, rule))
        assert sorted(licenses._resolved(found)) == sorted(stay)


def test_exact_phrases_match_brute_force(spark, tmp_path):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    draw = random.Random(7)
    parts = ["under the", "MIT", "License", "mit license", "Apache", "version", "2", "2.0", "cc by", "-", "NC", "é", "É", "\x00", "_", "\n", "中", "x"]
    texts = [draw.choice([" ", "-", ""]).join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(500)] + [None, "", "cc by nc " * 20000]
    rows = [(i if i else None, text, 1) for i, text in enumerate(texts)]
    os.makedirs(tmp_path / "t")
    spark.createDataFrame(rows, "doc_id long, text string, n_words int").write.parquet(str(tmp_path / "t" / "documents.parquet"))
    lower = {code: code + 32 for code in range(65, 91)}
    got = {r["doc_id"]: r for r in licenses.document_licenses(spark, str(tmp_path / "t")).collect()}
    assert len(got) == len(rows)
    for identifier, text, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        row = got[identifier]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        labels = {label for _, label in places}
        assert row["base_labels"] == ",".join(sorted(labels)) and labels <= set(row["labels"].split(",")) | {""}
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])
