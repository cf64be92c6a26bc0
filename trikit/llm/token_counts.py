"""Token counts by byte-pair merging of many words at once in numpy.

The distinct words of a batch are cut into pre-tokens, whose bytes form one ragged array of
symbols. In each step every pre-token merges its pair of lowest rank, all pre-tokens at the
same time; those without a pair left drop out. A text's count is the number of symbols that
survive in its words, so no token is ever built. The counts equal those of the tokenizer the
vocabulary file belongs to.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import unicodedata
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trikit.llm.batches import slices, split_words, sums
from trikit.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"

#: Texts with more tokens than this are marked as over the limit.
TOKEN_LIMIT = 2048

#: Unicode white space as the tokenizer's expression engine defines it.
_SPACE = "\t-\r \x85\xa0  -     　"

#: Between words, and in place of a special token; neither occurs inside a word.
_NEXT, _SPECIAL = "\n", "\r"

_PRE_TOKEN = regex.compile(rf"{_NEXT}|{_SPECIAL}|'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")

_NO_RANK = np.iinfo(np.int64).max


def _byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeTable:
    """The merges of a byte-level vocabulary with a suffix at the end of each pre-token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model, suffix = stored["model"], stored["model"]["end_of_word_suffix"] or ""
        ids = model["vocab"]
        self.special = [t["content"] for t in stored["added_tokens"] if t["special"]]
        characters = _byte_characters()
        self.inner = np.array([ids[c] for c in characters])
        self.last = np.array([ids[c + suffix] for c in characters])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([ids[pair[side]] for pair in pairs]) for side in (0, 1))
        merged = np.array([ids[a + b] for a, b in pairs])
        rank = np.arange(len(pairs))
        order = np.argsort(left << 32 | right)
        self.keys, self.ranks, self.merged = (left << 32 | right)[order], rank[order], merged
        # A merge may be applied to all its places at once unless its result can take part
        # in a merge of lower rank, which would then come first.
        earliest = np.full(max(ids.values()) + 1, _NO_RANK)
        np.minimum.at(earliest, left, rank)
        np.minimum.at(earliest, right, rank)
        self.at_once = earliest[merged] > rank

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_RANK)

    def symbol_counts(self, tokens: pa.Array) -> np.ndarray:
        """How many symbols are left of each string after all merges."""
        length = pc.binary_length(tokens).to_numpy().astype(np.int64)
        counts = length.copy()
        data = np.frombuffer(b"".join(tokens.cast(pa.binary()).to_pylist()), np.uint8)
        ends = np.cumsum(length)
        symbols = self.inner[data]
        symbols[ends[length > 0] - 1] = self.last[data[ends[length > 0] - 1]]
        owner = np.repeat(np.arange(len(length)), length)
        ranks = np.full(len(symbols), _NO_RANK)  # of each symbol with the next one of its string
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inside] = self.rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            active = np.repeat(lowest < _NO_RANK, sizes)
            symbols, owner, ranks = symbols[active], owner[active], ranks[active]
            if not len(symbols):
                break
            lowest, sizes = lowest[lowest < _NO_RANK], sizes[lowest < _NO_RANK]
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            first = np.concatenate(([True], owner[at[1:]] != owner[at[:-1]]))
            # Of overlapping places, as in a run of one symbol, every second one merges.
            run = np.concatenate(([True], np.diff(at) != 1))
            into_run = at - at[np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))]
            at = at[(into_run % 2 == 0) & (first | self.at_once[ranks[at]])]
            symbols[at] = self.merged[ranks[at]]
            np.subtract.at(counts, owner[at], 1)
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            moved = np.cumsum(stays) - 1
            symbols, owner, ranks = symbols[stays], owner[stays], ranks[stays]
            near = np.zeros(len(symbols) + 1, bool)  # the last place is for the symbol before the first
            near[moved[at]] = near[moved[at] - 1] = True
            changed = np.flatnonzero(near[:-1])
            ranks[changed] = _NO_RANK
            changed = changed[changed < len(symbols) - 1]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        return counts

    def word_counts(self, words: pa.Array) -> np.ndarray:
        """Tokens of each word; a special token inside a word counts as one."""
        if not len(words):
            return np.zeros(0, np.int64)
        text = _NEXT.join(words.to_pylist()) + _NEXT
        for special in self.special:
            text = text.replace(special, _SPECIAL)
        # Letters change case one by one, so a capital sigma never becomes a final one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        coded = pa.array(_PRE_TOKEN.findall(text)).dictionary_encode()
        counts, codes = self.symbol_counts(coded.dictionary), coded.indices.to_numpy()
        counts[pc.equal(coded.dictionary, _SPECIAL).to_numpy(zero_copy_only=False)] = 1
        ends = np.flatnonzero(codes == pc.index(coded.dictionary, _NEXT).as_py())
        counts = counts[codes]
        counts[ends] = 0
        return sums(counts, np.concatenate(([0], ends + 1)))


@lru_cache(maxsize=2)
def merge_table(path: str) -> MergeTable:
    return MergeTable(path)


def token_counts(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row; a null text has no tokens.

    The vocabulary file must be readable at the same path on every worker and belong to a
    tokenizer that drops white space.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(vocabulary_path)
        for batch in slices(batches):
            codes, bounds, words = split_words(batch.column(1))
            tokens = sums(table.word_counts(words)[codes], bounds)
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    return source.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, under the vocabulary in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_counts(read_table(spark, tables_dir, "documents", "doc_id", "text"), path)
