"""What the document queries return, against plain Python over the same texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from trikit.llm import exact_dedup, private_data, quality_rules, secret_scan

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
WORD = r"[^\x20\x09-\x0D]+"

# Made-up fragments that join to addresses, numbers, secrets and near misses of them.
PARTS = ["a", "b.", "@", "x-y", ".com", "+1", " ", " ", "-", "4111111111111111", "1.2.3.4", "256", "00", "555", "é", "\U0001f44d", "\n", "\t"]
PARTS += ["password", "API_key", "apikey", "Token", "secret", "=", ":", '"', "'", "hunter2", "AKIA", "ABCDEFGH12345678", "deadbeef01", "c0ffee" * 3, "ſecret"]


def _luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def _digits(match):
    return re.sub("[^0-9]", "", match.group())


PRIVATE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.group().split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m)) <= 15),
}
SECRETS = {
    "assign": (r"(?ia:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m.group(2)) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m.group()) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m.group()) >= 24),
}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(12)
    found = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 30))) for _ in range(500)]
    lines = [" ".join(draw.choice("one two three four # é".split()) for _ in range(draw.randint(0, 9))) for _ in range(12)]
    found += ["\n".join(draw.choice(lines) for _ in range(draw.randint(1, 14))) for _ in range(150)]
    found += [None, "", " \n", *found[:40], *[(t or "").replace(" ", "\t \n") for t in found[500:540]]]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = [(i, text, "en", "a", 1) for i, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.mark.parametrize(("query", "kinds"), [(private_data.document_private_data, PRIVATE), (secret_scan.document_secrets, SECRETS)])
def test_exact_spans_are_counted_digested_and_listed(spark, tables, texts, query, kinds):
    rows = {r["doc_id"]: r for r in query(spark, tables).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        spans = sorted((m.start(), list(kinds).index(kind), m.end(), kind) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text or "") if valid(m))
        exact = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert rows[i]["base_sha256"] == hashlib.sha256(",".join(exact).encode()).hexdigest(), text
        count = Counter(kind for *_, kind in spans)
        assert [rows[i][f"n_{kind}"] for kind in kinds] == [count[kind] for kind in kinds]
        listed = [span for span in rows[i]["spans"].split(",") if span]
        assert not Counter(exact) - Counter(listed)
        assert [int(span.split(":")[1]) for span in listed] == sorted(int(span.split(":")[1]) for span in listed)


def test_quality_counts_and_first_policy(spark, tables, texts):
    for row in quality_rules.document_quality(spark, tables).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(WORD, text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = {window for window, n in Counter(windows).items() if n > 1}
        repeated = len({i + k for i, window in enumerate(windows) if window in often for k in range(8)})
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert row["base_failed"] == (len(words) < 20 or 100 * repeated > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_copies_name_the_smallest_identifier(spark, tables, texts):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text in texts.items()}
    groups = {}
    for i, text in normal.items():
        groups.setdefault(text, []).append(i)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in exact_dedup.document_copies(spark, tables).collect()}
    assert got == {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in normal.items()}


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
