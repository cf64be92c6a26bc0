"""Secrets in texts, tagged by a linear-chain conditional random field.

Three kinds of secrets have exact patterns and are always reported. They also label the
windows of tokens that a conditional random field is trained on: it learns from the shape of
a token, its neighbours and the text around it whether a token begins a secret, continues one
or lies outside. Applied to all texts, it finds secrets that no pattern describes.

Every token of every text is decoded by Viterbi. That a token mixes letters and digits, or is
assigned to a word for secrets, counts for it but is not required.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trikit.llm.batches import slices, split_words
from trikit.sources.tables import read_table

_SECRET_WORD = "password|passwd|secret|token|api_?key"

#: Pattern, group and least length of the exact kinds.
EXACT = {
    "assign": (re.compile(rf"""({_SECRET_WORD})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
TAGGED = "secret"

#: Documents drawn for training, about, and the most windows taken from them.
TRAINING_DOCUMENTS = 20_000
TRAINING_WINDOWS = 6_000

#: Tokens on each side of a window's middle.
REACH = 8

#: Tokens decoded together, about, and in one block of them.
CHAIN_TOKENS = 200_000
BLOCK = 128

OUTSIDE, BEGIN, INSIDE = range(3)

_TOKEN = re.compile(r"""[A-Za-z0-9+/_.\-]+|[:="']|[^\sA-Za-z0-9+/_.\-:="']+""")
_KEYWORD = re.compile(rf"(?:{_SECRET_WORD}|credential|passphrase|auth|private)", re.ASCII | re.IGNORECASE)
_LETTER, _DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")

#: Shapes by number; the last is for the place before a text and after it.
_SHAPES = ["[a-z]+", "[A-Z][a-z]+", "[A-Z]+", "[0-9]+", "[0-9a-f]+", "[A-Z0-9]+", "[A-Za-z0-9]+", r"[A-Za-z0-9]*+[.\-_][A-Za-z0-9_.\-]*+", "[A-Za-z0-9+/_.-]+", "[:=]", "[\"']", ".+"]
_SHAPE = re.compile("|".join(f"({shape})" for shape in _SHAPES), re.DOTALL)
_LENGTHS = [4, 8, 16, 24, 36]
_N_SHAPES, _N_LENGTHS = len(_SHAPES) + 1, len(_LENGTHS) + 1
_MARKS = [_SHAPES.index("[:=]"), _SHAPES.index("[\"']")]

#: First feature number of each group: own shape by length, neighbours' shapes, nearby word for
#: secrets, kind of text, whether letters and digits mix, by length, and whether it is assigned
#: to a word for secrets.
_OWN = 0
_NEIGHBOURS = _OWN + _N_SHAPES * _N_LENGTHS
_KEYWORD_NEAR = _NEIGHBOURS + 4 * _N_SHAPES
_TEXT = _KEYWORD_NEAR + 2
_MIXED = _TEXT + 3
_ASSIGNED = _MIXED + 2 * _N_LENGTHS
N_FEATURES = _ASSIGNED + 2


def _long_token_class(token: str) -> int:
    """Shape, length class, whether it is a word for secrets and whether it mixes letters and digits, as bits."""
    match = _SHAPE.fullmatch(token)
    shape = match.lastindex - 1 if match else len(_SHAPES) - 1
    mixed = len(token) >= 8 and bool(_LETTER.search(token)) and bool(_DIGIT.search(token))
    return shape | bisect_right(_LENGTHS, len(token)) << 4 | bool(_KEYWORD.search(token)) << 7 | mixed << 8


#: Only short tokens are remembered.
_token_class = lru_cache(maxsize=200_000)(_long_token_class)


def _token_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """``features, likely`` of a text's tokens; ``likely`` marks those that look like part of a secret."""
    classes = np.array([_token_class(t) if len(t) <= 200 else _long_token_class(t) for t in _TOKEN.findall(text)], np.int64)
    shape, size, keyword, mixed = classes & 15, classes >> 4 & 7, classes >> 7 & 1, classes >> 8
    around = np.full(len(shape) + 4, len(_SHAPES))
    around[2:-2] = shape
    near = np.zeros(len(shape), np.int64)  # one of the four tokens before is a word for secrets
    for steps in (1, 2, 3, 4):
        near[steps:] |= keyword[:-steps]
    mark = (around == _MARKS[0]) | (around == _MARKS[1])
    assigned = mark[1:-3] & (near > 0) & (size > 0) & ~mark[2:-2]
    features = np.empty((len(shape), 9), np.int32)
    features[:, 0] = _OWN + shape * _N_LENGTHS + size
    for k, i in enumerate((0, 1, 3, 4)):
        features[:, 1 + k] = around[i : i + len(shape)] + _NEIGHBOURS + k * _N_SHAPES
    features[:, 5] = _KEYWORD_NEAR + near
    features[:, 6] = _TEXT + (0 if mixed.sum() * 100 <= len(shape) else 1 if mixed.sum() * 10 <= len(shape) else 2)
    features[:, 7] = _MIXED + mixed * _N_LENGTHS + size
    features[:, 8] = _ASSIGNED + assigned
    return features, (mixed > 0) | assigned


def _places(text: str) -> np.ndarray:
    """Start and end of each token."""
    return np.array([m.span() for m in _TOKEN.finditer(text)], np.int64).reshape(-1, 2)


def exact_spans(text: str) -> list[tuple[int, int, str, int, int]]:
    """``start, order, kind, end`` and the start of the secret itself, by start and kind."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(EXACT.items()):
        found += [(m.start(), order, kind, m.end(), m.start(group)) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def training_windows(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``features, tags`` around each likely token, tagged by the exact patterns."""
    spans, (features, likely) = _places(text), _token_features(text)
    tags = np.zeros(len(spans), np.int64)
    for _, _, _, end, start in exact_spans(text):
        inside = np.flatnonzero((spans[:, 1] > start) & (spans[:, 0] < end))
        tags[inside] = INSIDE
        tags[inside[:1]] = BEGIN
    for middle in np.flatnonzero(likely):
        if REACH <= middle < len(spans) - REACH:
            window = slice(middle - REACH, middle + REACH + 1)
            yield features[window], tags[window]


class SecretTagger:
    """A conditional random field over the tags outside, begin and inside."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    @classmethod
    def train(cls, features: np.ndarray, tags: np.ndarray, rounds: int = 60, rate: float = 0.3, decay: float = 1e-4) -> SecretTagger:
        """Fits to windows of one length: ``features[window, token, group]`` and ``tags[window, token]``."""
        weights, moves = np.zeros((N_FEATURES, 3)), np.zeros((3, 3))
        n, length = tags.shape
        steps = [np.zeros_like(weights), np.zeros_like(moves)]
        sizes = [np.zeros_like(weights), np.zeros_like(moves)]
        barred = np.zeros((3, 3))
        barred[OUTSIDE, INSIDE] = -1e4  # a secret starts with its begin tag
        truth = np.eye(3)[tags]
        seen = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
        for round_number in range(1, rounds + 1):
            own = weights[features].sum(axis=2)
            step = np.exp(moves + barred)
            own = np.exp(own - own.max(axis=2, keepdims=True))
            forward, backward = np.empty_like(own), np.ones_like(own)
            forward[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
            for t in range(1, length):
                ahead = (forward[:, t - 1] @ step) * own[:, t]
                forward[:, t] = ahead / ahead.sum(axis=1, keepdims=True)
            for t in range(length - 2, -1, -1):
                back = (backward[:, t + 1] * own[:, t + 1]) @ step.T
                backward[:, t] = back / back.sum(axis=1, keepdims=True)
            likely = forward * backward
            likely /= likely.sum(axis=2, keepdims=True)
            pairs = np.einsum("nti,ij,ntj->ntij", forward[:, :-1], step, own[:, 1:] * backward[:, 1:])
            pairs /= pairs.sum(axis=(2, 3), keepdims=True)
            error = (truth - likely).reshape(-1, 3)
            flat = features.reshape(-1, features.shape[2])
            gradient = np.stack([sum(np.bincount(flat[:, g], error[:, tag], N_FEATURES) for g in range(flat.shape[1])) for tag in range(3)], axis=1)
            gradients = [gradient / n - decay * weights, (seen - pairs.sum(axis=(0, 1))) / n - decay * moves]
            for value, change, mean, square in zip((weights, moves), gradients, steps, sizes, strict=True):
                mean += 0.1 * (change - mean)
                square += 0.01 * (change**2 - square)
                value += rate * (mean / (1 - 0.9**round_number)) / (np.sqrt(square / (1 - 0.99**round_number)) + 1e-8)
        return cls(weights, moves + barred)

    def tags(self, features: np.ndarray) -> np.ndarray:
        """The best tags of a chain of tokens by Viterbi; a feature of -1 marks a place between texts.

        The chain is cut into blocks that are decoded side by side, once for each tag that the
        token before a block can have. Joining the blocks then settles which of these it has.
        """
        count = -(-(len(features) + 1) // BLOCK)
        own = np.zeros((count * BLOCK, 3))
        for column in features.T:
            own[: len(features)] += self.weights[column]
        own[len(features) :] = own[: len(features)][features[:, 0] < 0] = [0, -1e9, -1e9]
        own = own.reshape(count, BLOCK, 1, 3)
        best, came = self.moves + own[:, 0], np.zeros((BLOCK, count, 3, 3), np.int8)
        for t in range(1, BLOCK):
            outside, begin, inside = (best[:, :, tag, None] + self.moves[tag] for tag in (OUTSIDE, BEGIN, INSIDE))
            first = np.maximum(outside, begin)
            came[t] = np.where(inside > first, INSIDE, begin > outside)
            best = np.maximum(first, inside) + own[:, t]
        score, entered = np.array([0, -1e9, -1e9]), np.zeros((count, 3), np.int64)
        for block in range(count):
            paths = score[:, None] + best[block]
            entered[block], score = paths.argmax(axis=0), paths.max(axis=0)
            score = score - score.max()
        last, before, tag = np.zeros(count, np.int64), np.zeros(count, np.int64), OUTSIDE
        for block in range(count - 1, -1, -1):
            last[block] = tag
            before[block] = tag = entered[block, tag]
        tags, blocks = np.zeros((count, BLOCK), np.int64), np.arange(count)
        for t in range(BLOCK - 1, -1, -1):
            tags[:, t] = last
            last = came[t, blocks, before, last]
        return tags.ravel()[: len(features)]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """``start, end`` of the secrets that the tags describe."""
        return self.all_spans([text])[0]

    def all_spans(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """The spans of each text; short texts are decoded together."""
        found, waiting, tokens = [], [], 0
        for at, text in enumerate(texts):
            waiting.append(_token_features(text)[0])
            tokens += len(waiting[-1])
            if tokens >= CHAIN_TOKENS or at == len(texts) - 1:
                between = np.full((1, waiting[0].shape[1]), -1, np.int32)
                tags = self.tags(np.concatenate([part for features in waiting for part in (features, between)]))
                start = 0
                for own, features in zip(texts[len(found) : at + 1], waiting, strict=True):
                    found.append(self._joined(own, tags[start : start + len(features)]))
                    start += len(features) + 1
                waiting, tokens = [], 0
        return found

    @staticmethod
    def _joined(text: str, tags: np.ndarray) -> list[tuple[int, int]]:
        if not tags.any():
            return []
        places, found = _places(text), []
        for i in np.flatnonzero(tags):
            if tags[i] == INSIDE:
                found[-1] = (found[-1][0], int(places[i, 1]))
            else:
                found.append((int(places[i, 0]), int(places[i, 1])))
        return found


def _suspects(texts: pa.Array) -> np.ndarray:
    """Which texts can hold an exact kind: those with a long word with a digit, or a word for secrets."""
    codes, bounds, words = split_words(texts)
    if not len(codes):
        return np.zeros(len(texts), bool)
    long = pc.greater_equal(pc.binary_length(words), 8)
    matters = pc.or_(pc.and_(long, pc.match_substring_regex(words, "[0-9]|[0-9a-f]{24}|AKIA")), pc.match_substring_regex(words, _KEYWORD.pattern, ignore_case=True))
    matters = pc.or_(matters, pc.match_substring_regex(words, "[0-9a-f]{24}")).to_numpy(zero_copy_only=False)
    return np.diff(np.concatenate(([0], np.cumsum(matters[codes])))[bounds]) > 0


def train_tagger(docs: DataFrame, text_column: str = "text") -> SecretTagger | None:
    """A tagger trained on windows from a sample of ``docs``; none if the sample has no secret.

    The sample has about ``TRAINING_DOCUMENTS`` documents, or all of a smaller table, and gives
    at most ``TRAINING_WINDOWS`` windows. Only feature numbers and tags reach the driver.
    """
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    total = docs.count()
    sample = texts if total <= TRAINING_DOCUMENTS else texts.sample(TRAINING_DOCUMENTS / total, 5)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            texts = batch.column(0).filter(pa.array(_suspects(batch.column(0))))
            found = [(f.ravel().tolist(), t.tolist()) for text in texts.to_pylist() for f, t in training_windows(text)]
            if found:
                features, tags = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(features, pa.list_(pa.int32())), pa.array(tags, pa.list_(pa.int32()))], ["features", "tags"])

    found = sample.mapInArrow(windows, "features array<int>, tags array<int>").limit(TRAINING_WINDOWS).toArrow()
    if not len(found):
        return None
    tags = np.array(found["tags"].to_pylist(), np.int64)
    if not tags.any():
        return None
    return SecretTagger.train(np.array(found["features"].to_pylist(), np.int64).reshape(*tags.shape, -1), tags)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, kinds, starts, ends`` of every row: the secrets of its text by place.

    Exact kinds come first at a place; spans of the kind ``secret`` come from the tagger and
    never overlap exact ones. A null text has none.
    """
    tagger = train_tagger(docs, text_column)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, texts = [], pc.fill_null(batch.column(1), "").to_pylist()
            tagged = tagger.all_spans(texts) if tagger else [[]] * len(texts)
            for text, suspect, spans in zip(texts, _suspects(batch.column(1)), tagged, strict=True):
                exact = exact_spans(text) if suspect else []
                own = [(start, len(EXACT), TAGGED, end) for start, end in spans if all(end <= a or b <= start for a, _, _, b, _ in exact)]
                rows.append(sorted([*(span[:4] for span in exact), *own]))
            columns = [pa.array([[span[k] for span in row] for row in rows], pa.list_(kind)) for k, kind in ((2, pa.string()), (0, pa.int32()), (3, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "kinds", "starts", "ends"])

    return source.mapInArrow(scan, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, kinds array<string>, starts array<int>, ends array<int>")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the exact kinds in every document, a digest of their places, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    spans = F.transform(F.arrays_zip("kinds", "starts", "ends"), lambda s: F.struct(s["kinds"].alias("kind"), F.concat_ws(":", s["kinds"], s["starts"], s["ends"]).alias("place")))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: s["place"]), ",")
    count = lambda kind: (F.size("kinds") - F.size(F.array_remove("kinds", kind))).cast("long").alias(f"n_{kind}")
    exact = F.filter(spans, lambda s: s["kind"] != TAGGED)
    return found.select("doc_id", *[count(kind) for kind in EXACT], F.sha2(joined(exact), 256).alias("base_sha256"), joined(spans).alias("spans"))
