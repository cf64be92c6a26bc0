"""Document operators on small made-up tables, against brute force and on odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trikit.llm import (
    components,
    exact_dedup,
    line_templates,
    mixing,
    near_duplicates,
    packing,
    preferences,
    private_data,
    quality_rules,
    secret_scan,
    token_counts,
)

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
DOCUMENT_OPERATORS = {
    "quality": quality_rules.rule_ledger,
    "exact": exact_dedup.exact_duplicates,
    "near": near_duplicates.near_duplicates,
    "private": private_data.private_spans,
    "secrets": secret_scan.find_secrets,
    "tokens": lambda docs: token_counts.token_counts(docs, VOCABULARY),
    "pack": lambda docs: packing.pack_documents(docs, VOCABULARY),
    "lines": line_templates.drop_recurring_lines,
    "mix": lambda docs: mixing.mixed(docs, mixing.default_dimensions(docs)),
}
FILTERS = [quality_rules.keep_good_documents, exact_dedup.drop_exact_duplicates, near_duplicates.drop_near_duplicates, mixing.sample_to_targets]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Writes rows as a stored table and reads them back."""

    def write(rows, schema=SCHEMA):
        path = str(tmp_path_factory.mktemp("docs") / "t.parquet")
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
        return spark.read.parquet(path)

    return write


@pytest.fixture(scope="module")
def odd(store):
    """Made-up rows with nulls, empty, blank and long texts, repeats and ties."""
    prose = " ".join(f"word{i % 97} and{i % 89}" for i in range(60))
    rows = [(1, prose, "en", "a", 1), (1, prose, "en", "a", 1), (2, prose + "  ", None, "a", 1), (None, prose, "en", None, None), (None, None, None, None, None)]
    rows += [(3, "", "en", "b", 0), (4, " \n\t ", "en", "b", 0), (5, "one two", "de", "b", 7), (6, "lone " * 30000, "de", "b", 7), (7, "x" * 100000, "fr", "c", 9)]
    return store([*rows, (8, "mail me at a.b@c.org\nor +1 (555) 555-0100 \U0001f44d", "fr", "c", 9)])


@pytest.mark.parametrize("name", DOCUMENT_OPERATORS)
def test_odd_rows_and_empty_tables(store, odd, name):
    operator = DOCUMENT_OPERATORS[name]
    rows = operator(odd).collect()
    documents = {1, 2, 3, 4, 5, 6, 7, 8, None}
    assert {r["doc_id"] for r in rows} == documents
    assert len(rows) >= 11 if name == "pack" else len(rows) == 11
    assert operator(store([])).collect() == []


@pytest.mark.parametrize("keep", FILTERS)
def test_filters_keep_columns_and_clashing_names(store, odd, keep):
    clashing = odd.withColumns({name: F.lit(1) for name in ("row_id", "mix", "ledger_id", "digest", "kept", "rate", "tokens")})
    kept = keep(clashing)
    assert kept.columns == clashing.columns
    assert kept.count() <= 11
    assert keep(store([])).count() == 0


def test_measurements_match_brute_force(store):
    draw = random.Random(1)
    texts = ["".join(draw.choice(["a", "b", "c", "#", "é", " ", " ", "\n", "\t", "a b c\n"]) for _ in range(draw.randint(0, 120))) for _ in range(300)]
    got = {r["doc_id"]: r for r in quality_rules.measure(store([(i, t, "en", "a", 1) for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"]) == (len(words), sum(map(len, words)), text.count("#"))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))


def test_ablation_counts_what_each_rule_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (16,)], "failed long")
    got = {r["rule"]: (r["failing"], r["failing_only_this"]) for r in quality_rules.ablation(ledger, "v1").collect()}
    assert got == {"few_words": (3, 2), "repeated_passages": (1, 0)}


def test_smallest_identifier_of_equal_texts_stays(store):
    draw = random.Random(2)
    texts = {i: draw.choice(["a b", "a  b", "a\nb", "ab", " a b", ""]) for i in range(200)}
    rows = exact_dedup.exact_duplicates(store([(i, t, "en", "a", 1) for i, t in texts.items()])).collect()
    for row in rows:
        plain = re.sub(r"[\x20\x09-\x0D]+", " ", texts[row["doc_id"]])
        same = [i for i, t in texts.items() if re.sub(r"[\x20\x09-\x0D]+", " ", t) == plain]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (min(same), len(same), row["doc_id"] == min(same))
        assert row["text_sha256"] == hashlib.sha256(plain.encode()).hexdigest()


def test_near_duplicates_match_brute_force(store, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 10)  # several blocks in the large bucket
    draw = random.Random(3)
    texts = []
    for _ in range(12):
        base = [f"w{draw.randint(0, 5000)}" for _ in range(draw.choice([4, 60, 150]))]
        for _ in range(draw.choice([1, 3, 30])):
            copy = base.copy()
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = f"v{draw.randint(0, 5000)}"
            texts.append(" ".join(copy))
    sets = [frozenset(zip(*(t.split()[k:] for k in range(5)), strict=False)) or frozenset([tuple(t.split())]) for t in texts]
    linked = [(a, b) for a, b in combinations(range(len(sets)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(store([(i, t, "en", "a", 1) for i, t in enumerate(texts)]), recall=0.99999, similarity=0.8).collect()}
    assert all(got[a]["class_id"] == got[b]["class_id"] for a, b in linked)
    for i, own in enumerate(sets):
        others = {sets[a if b == i else b] for a, b in linked if i in (a, b)} - {own}
        assert got[i]["n_links"] == len(others)
    assert sum(r["kept"] for r in got.values()) == len({r["class_id"] for r in got.values()})


def test_bands_reach_the_recall():
    for similarity, recall in ((0.8, 0.999), (0.5, 0.9), (0.9, 0.99)):
        bands, rows = near_duplicates.bands_for(similarity, recall)
        assert 1 - (1 - similarity**rows) ** bands >= recall and bands * rows <= near_duplicates.MAX_HASHES


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_exact_private_spans_match_plain_patterns(store):
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    valid = [
        lambda m: True,
        lambda m: all(int(part) <= 255 for part in m.split(".")),
        lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m)),
        lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15,
    ]
    draw = random.Random(4)  # made-up fragments of personal data
    parts = ["a", "b.", "@", "x-y", ".com", "+1", " ", "-", "(", "4111111111111111", "1.2.3.4", "256", ".", "00", "555", "é", "\U0001f44d", "\n"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 25))) for _ in range(800)]
    got = {r["doc_id"]: r["exact"] for r in private_data.private_spans(store([(i, t, "en", "a", 1) for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end()) for k, pattern in enumerate(patterns) for m in re.finditer(pattern, text) if valid[k](m.group()))
        assert [(s["at"], s["kind"], s["to"]) for s in got[i]] == spans


def test_a_text_full_of_numbers_takes_seconds(store):
    draw = random.Random(14)  # made-up numbers, with a made-up address at each end
    text = "a@b.org " + " x ".join(str(draw.randint(10, 99)) for _ in range(200_000)) + " c@d.org"
    start = time.monotonic()
    (row,) = private_data.private_spans(store([(1, text, "en", "a", 1)])).collect()
    assert time.monotonic() - start < 60
    assert [(s["at"], s["to"]) for s in row["exact"]] == [(0, 7), (len(text) - 7, len(text))]


def test_votes_separate_reliable_from_unreliable(spark):
    # Made-up votes: two labelers agree, the third one votes at random.
    rows = [(2, 2, 2, 40), (2, 2, 1, 40), (1, 1, 2, 60), (1, 1, 1, 60), (2, 1, 1, 2), (1, 2, 2, 2)]
    found = private_data.vote_likelihoods(spark.createDataFrame(rows, "format int, gazetteer int, context int, n long")).collect()
    likelihood = {(r["format"], r["gazetteer"], r["context"]): r["likelihood"] for r in found}
    assert min(likelihood[2, 2, 2], likelihood[2, 2, 1]) > 0.9 and max(likelihood[1, 1, 1], likelihood[1, 1, 2]) < 0.1


def test_tagger_finds_held_out_secrets(store):
    draw = random.Random(5)  # made-up secrets in made-up prose
    word = lambda: draw.choice(["the", "river", "said", "Monday", "and", "green", "house,", "walks."])
    secret = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))

    def text(label):
        words = [word() for _ in range(60)]
        words[30] = {"hex": secret(40), "assign": f"password={secret(18)}", "plain": "a.b42@mail8.example.com", "new": f"credential {secret(20).upper()}"}[label]
        return " ".join(words)

    docs = store([(i, text(draw.choice(["hex", "assign", "plain"])), "en", "a", 1) for i in range(600)])
    tagger = secret_scan.train_tagger(docs)
    unseen = [text("new") for _ in range(50)]
    assert sum(any(t[a:b] == t.split("credential ")[1].split(" ")[0] for a, b in tagger.spans(t)) for t in unseen) >= 40
    assert not any(tagger.spans(text("plain")) for _ in range(50))


def test_token_counts_and_ids_match_the_tokenizer():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from trikit.llm.batches import split_words, sums

    tokenizer, table = Tokenizer.from_file(VOCABULARY), token_counts.merge_table(VOCABULARY)
    draw = random.Random(6)
    parts = ["a", "e", "s", "'s", "É", "é", " ", "\n", "\x85", "\xa0", "\x1c", "\x00", "9", "中", "ß", "İ", "Σ", "<|endoftext|>", "<|ENDOFTEXT|>", "tion", "!!", "\U0001f44d", "|"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(1500)] + ["", None, "a" * 1000, "ab" * 3000]
    codes, bounds, words = split_words(pa.array(texts, pa.string()))
    ids = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert sums(table.word_counts(words)[codes], bounds).tolist() == [len(x) for x in ids]
    found, places = packing.word_encoder(VOCABULARY).encode(words.to_pylist())
    for row, expected in enumerate(ids):
        assert [int(x) for c in codes[bounds[row] : bounds[row + 1]] for x in found[places[c] : places[c + 1]]] == expected


def _best(items, capacity):
    best = [len(items)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(items):
            best[0] = len(rooms)
            return
        for k, room in enumerate(rooms):
            if room >= items[i] and room not in rooms[:k]:
                place(i + 1, [*rooms[:k], room - items[i], *rooms[k + 1 :]])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best[0]


def test_dominating_sets_keep_a_best_packing():
    draw = random.Random(7)
    for _ in range(400):
        capacity = draw.choice([10, 17, 30])
        items = sorted((draw.randint(1, capacity) for _ in range(draw.randint(0, 8))), reverse=True)
        counts = np.bincount(np.array(items, int), minlength=capacity + 1)
        fixed = sum(times for *_, times in packing.dominating_sets(counts))
        rest = [n for n in range(capacity, 0, -1) for _ in range(counts[n])]
        assert fixed + _best(rest, capacity) == _best(items, capacity)


def test_packed_pieces_fill_sequences_without_gaps(store):
    draw = random.Random(8)
    docs = store([(i, "word " * min(20000, int(draw.lognormvariate(5, 1.5))), "en", "a", 1) for i in range(400)])
    rows = packing.pack_documents(docs, VOCABULARY).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert len(sequences) <= sum(r["length"] for r in rows) / packing.CAPACITY * 1.02 + 1


def test_plans_stay_small_however_many_pieces_there_are():
    counts = np.zeros(packing.CAPACITY + 1, np.int64)
    counts[[3000, 1000, 1]] = 10**7, 10**7, 5
    plan = packing.plan_packing(counts)
    assert len(plan) <= 6
    for length in (3000, 1000, 1):
        runs = sorted((p.first_rank, p.count) for p in plan if p.length == length)
        assert sum(count for _, count in runs) == counts[length] and all(a + n == b for (a, n), (b, _) in zip(runs, runs[1:], strict=False))


def test_raked_weights_meet_all_targets(spark):
    draw = random.Random(9)
    cells = spark.createDataFrame([(a, b, draw.randint(1, 1000)) for a in "xyz" for b in "pq"], "a string, b string, tokens long")
    share = lambda pairs: spark.createDataFrame(pairs, "value string, share double")
    rows = mixing.rake(cells, {"a": share([("x", 0.5), ("y", 0.3), ("z", 0.2)]), "b": share([("p", 0.9), ("q", 0.1)])}).collect()
    total = lambda **key: sum(r["weight"] for r in rows if all(r[k] == v for k, v in key.items()))
    assert [total(a="x"), total(a="z"), total(b="p")] == pytest.approx([0.5, 0.2, 0.9], abs=1e-3)


def test_contradictory_targets_are_reported(spark):
    cells = spark.createDataFrame([("x", "p", 10), ("y", "q", 10)], "a string, b string, tokens long")
    share = lambda pairs: spark.createDataFrame(pairs, "value string, share double")
    with pytest.warns(UserWarning, match="miss their targets by up to 0.[23456]"):
        mixing.rake(cells, {"a": share([("x", 0.9), ("y", 0.1)]), "b": share([("p", 0.5), ("q", 0.5)])})


def test_salted_and_broadcast_rates_agree(odd, monkeypatch):
    rates = lambda: sorted((str(r["doc_id"]), r["mix"]["rate"]) for r in mixing.mixed(odd, mixing.default_dimensions(odd)).collect())
    small = rates()
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    assert rates() == small


def test_shared_turns_are_rendered_once(spark):
    # Made-up chat turns.
    rows = [(1, None, 0, "user", "hi"), (1, "chosen", 1, "assistant", "yes"), (1, "rejected", 1, "assistant", "no"), (1, "rejected", 2, "user", None)]
    rows += [(2, "chosen", 0, "assistant", "only"), (None, None, 0, None, None)]
    got = {r["pair_id"]: r for r in preferences.format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")).collect()}
    assert got[1]["prompt"] == "<|user|>\nhi<|end|>\n" and got[1]["chosen"] == "<|assistant|>\nyes<|end|>\n"
    (span,) = got[1]["rejected_mask"]
    assert got[1]["rejected"][span["start"] : span["end"]] == "no<|end|>\n"
    assert (got[2]["prompt"], got[2]["rejected"]) == ("", "") and got[None]["chosen"] == ""


def test_lines_with_variable_fields_share_a_template(store):
    draw = random.Random(10)
    own = lambda: " ".join(f"w{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}" for _ in range(12))
    rows = [(i, f"{own()}\nthis page was last changed by {own().split()[0]} in May\n{own()}", "en", "a", 1) for i in range(20)]
    got = line_templates.drop_recurring_lines(store(rows)).collect()
    for row in got:
        lines = rows[row["doc_id"]][1].split("\n")
        assert row["text"] == f"{lines[0]}\n{lines[2]}" and row["dropped_lines"] == 1


def test_lines_go_from_the_right_texts_however_files_are_split(spark, store):
    notice = " ".join(f"notice{chr(97 + i)}" for i in range(25))
    docs = store([(i, f"own{i} line\n{notice}\n\nend{i}" if i % 3 else f"only{i}", "en", "a", 1) for i in range(200)])
    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    try:
        cleared = line_templates.drop_recurring_lines(docs)
        spark.conf.set(split, "1000")
        got = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in cleared.collect()}
    finally:
        spark.conf.set(split, before)
    assert got == {i: (f"own{i} line\n\nend{i}", 1) if i % 3 else (f"only{i}", 0) for i in range(200)}


def test_long_texts_with_many_shared_lines_take_seconds(store):
    lines = [" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}{k}x" for k in "abcdefgh" * 3) for i in range(15_000)]
    start = time.monotonic()
    got = line_templates.drop_recurring_lines(store([(i, f"own{i}\n" + "\n".join(lines), "en", "a", 1) for i in range(3)])).collect()
    assert time.monotonic() - start < 60
    assert sorted((r["text"], r["dropped_lines"]) for r in got) == [(f"own{i}", 15_000) for i in range(3)]


@pytest.mark.parametrize("keep", [exact_dedup.drop_exact_duplicates, near_duplicates.drop_near_duplicates])
def test_dropped_copies_do_not_depend_on_file_splits(spark, store, keep):
    draw = random.Random(11)
    texts = [" ".join(f"w{draw.randint(0, 9999)}" for _ in range(30)) for _ in range(60)]
    docs = store([(i, texts[i % 60], "en", "a", 1) for i in range(180)])
    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    try:
        kept = keep(docs)
        # The input is split differently from here on, as after the loss of an executor.
        spark.conf.set(split, "1000")
        rows = kept.collect()
    finally:
        spark.conf.set(split, before)
    assert sorted(r["text"] for r in rows) == sorted(texts)


def test_very_long_near_copies_are_linked_once(store):
    rows = []
    for pair in range(6):
        words = [f"p{pair}w{i}" for i in range(60000)]
        rows += [(2 * pair, " ".join(words), "en", "a", 1), (2 * pair + 1, " ".join([*words[:-1], "end"]), "en", "a", 1)]
    got = near_duplicates.near_duplicates(store(rows)).collect()
    assert [r["n_links"] for r in got] == [1] * 12


def test_rows_are_judged_by_their_own_text(store):
    good = " ".join(f"word{i}" for i in range(40))
    kept = quality_rules.keep_good_documents(store([(i, text, "en", "a", 1) for i in (None, 1) for text in (good, "too short")])).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == [("1", good), ("None", good)]


def test_a_rare_cell_does_not_thin_the_rest(store):
    text = "word " * 200
    rows = [(i, text, "en" if i % 3 else "de", "a" if i % 5 else "b", 1) for i in range(600)]
    mix = [r["mix"] for r in mixing.mixed(store([*rows, (600, "tiny", "xx", "new", 1)]), {"lang": F.col("lang"), "source": F.col("source")}).collect()]
    assert sum(m["rate"] * m["tokens"] for m in mix) == pytest.approx(mixing.KEEP * sum(m["tokens"] for m in mix), rel=0.01)
    assert [m["rate"] for m in mix if m["lang"] == "xx"] == [1.0]


def test_token_weights_follow_the_tokenizer(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    weights = docs.select("doc_id", "lang", mixing.token_weight(F.coalesce("text", F.lit("")), F.col("lang")).alias("weight"))
    counted = weights.join(token_counts.token_counts(docs, VOCABULARY).select("doc_id", "n_tokens"), "doc_id")
    for row in counted.groupBy("lang").agg((F.sum("n_tokens") / F.sum("weight")).alias("ratio")).collect():
        assert row["ratio"] == pytest.approx(1, abs=0.05)


def test_long_lines_go_from_the_second_text_on(store):
    long = " ".join(f"notice{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(50))
    rows = [(i, f"{'abcd'[i]} own\n{long}\nsee you soon", "en", "a", 1) for i in range(3)]
    got = line_templates.drop_recurring_lines(store(rows)).collect()
    assert sorted(r["text"] for r in got) == ["a own\nsee you soon", "b own\nsee you soon", "c own\nsee you soon"]


def test_lines_stay_without_a_template_of_several_texts(store):
    variants = "\n".join(f"the red house is {w}" for w in ("old", "new", "big", "low", "dry"))
    rows = [(0, variants, "en", "a", 1), (1, "the red house is far", "en", "a", 1)]
    rows += [(2 + i, f"it was a {w}", "en", "a", 1) for i, w in enumerate(("river", "garden", "tower", "window", "valley", "letter"))]
    rows += [(8 + i, f"the red house {w} {w}", "en", "a", 1) for i, w in enumerate(("burns", "stands", "sleeps"))]
    got = line_templates.drop_recurring_lines(store(rows)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {r[0]: r[1] for r in rows}


def test_secrets_of_letters_only_are_found(store):
    draw = random.Random(12)  # made-up secrets in made-up prose
    prose = lambda: " ".join(draw.choice(["the", "river", "said", "Monday", "and", "green", "house,", "walks."]) for _ in range(30))
    letters = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randint(10, 22)))
    docs = store([(i, f'{prose()} password="{letters()}" {prose()}', "en", "a", 1) for i in range(300)])
    text = f'{prose()} passphrase="correcthorsebattery" {prose()}'
    assert [text[a:b] for a, b in secret_scan.train_tagger(docs).spans(text)] == ["correcthorsebattery"]


def test_blocks_decode_like_one_chain():
    draw = np.random.default_rng(13)
    tagger = secret_scan.SecretTagger(draw.normal(size=(secret_scan.N_FEATURES, 3)), draw.normal(size=(3, 3)))
    features = draw.integers(0, secret_scan.N_FEATURES, (700, 9))
    own, best, came = tagger.weights[features].sum(axis=1), np.array([0, -1e9, -1e9]), []
    for score in own:
        paths = best[:, None] + tagger.moves
        came.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + score
    tags = [int((best + tagger.moves[:, secret_scan.OUTSIDE]).argmax())]
    for step in came[:0:-1]:
        tags.append(int(step[tags[-1]]))
    assert tagger.tags(features).tolist() == tags[::-1]
