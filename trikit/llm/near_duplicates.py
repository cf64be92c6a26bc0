"""Near-duplicate join on word n-grams by MinHash banding.

Texts with the same set of n-grams form one class, and only one member of a class goes on.
Its MinHash signature is cut into bands, whose number and length follow from the similarity
and the recall asked for. Classes that agree on a band meet in a bucket, where their full
n-gram sets are compared. A large bucket is cut into blocks that meet pairwise, so no task
holds more than two blocks, and what leaves a block is one row per class: its number of
links and the smallest class it reaches. Pairs are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trikit.functions.lineage import materialize
from trikit.llm.batches import slices, split_words
from trikit.llm.columns import free_name
from trikit.llm.components import connected_components
from trikit.llm.storage import numbered
from trikit.sources.tables import read_table

N_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 128

#: n-grams and classes in one block of a bucket, about; a single text may have more.
BLOCK_NGRAMS = 100_000
BLOCK_CLASSES = 1000

#: Documents of one class are brought together in this many parts first.
SALTS = 64

_PRIME = np.uint64(0x9E3779B97F4A7C15)


def bands_for(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """``bands, rows``: the longest bands with which a pair of this similarity meets with probability ``recall``."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows))))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("more hashes are needed for this similarity and recall")
    return best


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def ngram_sets(texts: pa.Array, n: int = N_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's runs of ``n`` words.

    A text with fewer words has one n-gram, all of them, and a text without words has none.
    """
    codes, bounds, vocabulary = split_words(texts)
    words = pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False)[codes] if len(codes) else np.zeros(0, np.uint64)
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        grams = grams * _PRIME + words[k : k + len(grams)]
    grams = _mixed(grams)
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        if stop - start >= n:
            yield np.unique(grams[start : stop - n + 1])
        elif stop > start:
            short = np.array([stop - start], np.uint64)
            for word in words[start:stop]:
                short = _mixed(short * _PRIME + word)
            yield short
        else:
            yield np.zeros(0, np.uint64)


class Signer:
    """MinHash signatures cut into bands, each hashed to a long."""

    def __init__(self, bands: int, rows: int, seed: int = 11):
        random = np.random.default_rng(seed)
        self.factor = (random.integers(0, 1 << 31, (bands * rows, 1)) * 2 + 1).astype(np.uint32)
        self.shift = random.integers(0, 1 << 32, (bands * rows, 1)).astype(np.uint32)
        self.shape = bands, rows

    def bands(self, grams: np.ndarray) -> np.ndarray:
        low = (grams >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factor), np.iinfo(np.uint32).max, np.uint32)
        for at in range(0, len(low), 2048):
            hashed = self.factor * low[at : at + 2048]
            hashed += self.shift
            np.minimum(least, hashed.min(axis=1), out=least)
        band = np.arange(1, self.shape[0] + 1, dtype=np.uint64)
        for row in least.reshape(self.shape).T.astype(np.uint64):
            band = _mixed(band * _PRIME + row)
        return band.view(np.int64)


def _signed(docs: DataFrame, row: str, id_column: str, text_column: str, signer: Signer, n: int) -> DataFrame:
    """``row_id, doc_id, size, set_a, set_b, bands`` of each row; equal sets have equal ``set_a, set_b``."""
    source = docs.select(F.col(row).alias("row_id"), F.col(text_column).cast("string").alias("text"), F.col(id_column).alias("doc_id"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            size, first, second, bands = [], [], [], []
            for grams in ngram_sets(batch.column(1), n):
                size.append(len(grams))
                first.append(int(np.bitwise_xor.reduce(grams).view(np.int64)))
                second.append(int(_mixed(grams ^ _PRIME).sum(dtype=np.uint64).view(np.int64)))
                bands.append(signer.bands(grams) if len(grams) else None)
            columns = [batch.column(0), batch.column(2), pa.array(size, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(bands, pa.list_(pa.int64()))], ["row_id", "doc_id", "size", "set_a", "set_b", "bands"])

    return source.mapInArrow(sign, f"row_id long, doc_id {kind}, size long, set_a long, set_b long, bands array<long>")


def _classes(signed: DataFrame) -> DataFrame:
    """Adds ``first``: row and identifier of the first row with the same set of n-grams.

    A row without n-grams is its own first one.
    """
    key = ["size", "set_a", "set_b"]
    own = F.struct("row_id", "doc_id")
    rows = signed.withColumn("salt", F.pmod(F.xxhash64("row_id"), F.lit(SALTS)))
    parts = rows.filter("size > 0").groupBy("salt", *key).agg(F.min(own).alias("first"))
    answers = parts.select("salt", *key).join(parts.groupBy(*key).agg(F.min("first").alias("first")), key)
    return rows.join(answers, ["salt", *key], "left").select("row_id", "doc_id", "size", "bands", F.coalesce("first", own).alias("first"))


def _meetings(members: DataFrame) -> DataFrame:
    """``row_id, meetings``: where each class meets others, as ``bucket, low, high, block``.

    A bucket with the same classes as another one is left out. The blocks of a bucket meet in
    pairs ``low <= high``; ``block`` is the one that the class belongs to.
    """
    placed = members.select("row_id", "size", F.posexplode("bands").alias("band", "hash"))
    buckets = placed.groupBy("band", "hash").agg(
        F.count("*").alias("n"), F.min("row_id").alias("least"), F.bit_xor(F.xxhash64("row_id")).alias("all"), F.sum("size").alias("ngrams")
    )
    buckets = buckets.filter("n > 1").groupBy("n", "least", "all", "ngrams").agg(F.min_by("hash", "band").alias("hash"), F.min("band").alias("band"))
    buckets = materialize(buckets.select("band", "hash", F.ceil(F.greatest(F.col("ngrams") / BLOCK_NGRAMS, F.col("n") / BLOCK_CLASSES)).cast("int").alias("blocks")))
    here = placed.join(buckets, ["band", "hash"])
    block = F.pmod(F.xxhash64("row_id"), "blocks").cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.xxhash64("band", "hash").alias("bucket"), F.least("block", other).alias("low"), F.greatest("block", other).alias("high"), F.col("block").alias("block"), F.col("band").alias("band")),
    )
    return here.withColumn("block", block).select("row_id", F.explode(pairs).alias("meeting")).groupBy("row_id").agg(F.collect_list("meeting").alias("meetings"))


def _linked(sizes: np.ndarray, grams: np.ndarray, blocks: np.ndarray, within: bool, bands: np.ndarray, band: int, similarity: float) -> np.ndarray:
    """Which texts are similar: all pairs ``within`` a block that meets itself, else pairs of different blocks.

    Pairs that agree on an earlier band are left to the bucket of that band.
    """
    values, column, times = np.unique(grams, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    shared = times[column] > 1
    number = np.cumsum(times > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(64, (4 << 20) // len(sizes))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        inside = slice(*np.searchsorted(column, (start, start + width)))
        present = np.zeros((len(sizes), min(width, int(column[-1]) + 1 - start)), np.float32)
        present[owner[inside], column[inside] - start] = 1
        common += present @ present.T
    similar = common >= similarity * (sizes[:, None] + sizes[None, :] - common.astype(np.float64)) - 1e-9
    np.fill_diagonal(similar, False)
    if not within:
        similar &= blocks[:, None] != blocks[None, :]
    for earlier in range(band):
        similar &= bands[:, None, earlier] != bands[None, :, earlier]
    return similar


def _reached(similar: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches over the links."""
    reached = rows.copy()
    a, b = np.nonzero(similar)
    while len(a):
        before = reached.copy()
        np.minimum.at(reached, a, before[b])
        if (before == reached).all():
            break
    return reached


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY, recall: float = RECALL, n: int = N_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``row_id, doc_id, class_id, n_links, kept``.

    Two texts are linked if the Jaccard similarity of their word n-grams is at least
    ``similarity``. Texts that reach each other over links are one class, whose first row in
    the table gives ``class_id`` and is the one marked ``kept``. ``n_links`` counts the other
    sets of n-grams that a text is linked to, so copies count once. A null or empty text is
    alone.
    """
    row = free_name(docs, "row_id")
    rows = numbered(docs.select(*{id_column: 0, text_column: 0}), row)
    return _duplicates(rows, row, id_column, text_column, similarity, recall, n)


def _duplicates(docs: DataFrame, row: str, id_column: str, text_column: str, similarity: float = SIMILARITY, recall: float = RECALL, n: int = N_WORDS) -> DataFrame:
    """The answer of :func:`near_duplicates` for rows with stored numbers in column ``row``."""
    signer = Signer(*bands_for(similarity, recall))
    signed = materialize(_signed(docs, row, id_column, text_column, signer, n))
    rows = materialize(_classes(signed))
    members = rows.filter("size > 0 AND row_id = first.row_id").select("row_id", "size", "bands")
    texts = docs.select(F.col(row).alias("row_id"), F.col(text_column).cast("string").alias("text"))
    meeting = texts.join(_meetings(members), "row_id")

    def with_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, bands = [], []
            for one in ngram_sets(batch.column(1), n):
                grams.append(one.tobytes())
                bands.append(signer.bands(one).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.binary()), pa.array(bands, pa.binary()), batch.column(2)], ["row_id", "grams", "bands", "meetings"])

    kind = meeting.schema["meetings"].dataType.simpleString()
    met = meeting.mapInArrow(with_ngrams, f"row_id long, grams binary, bands binary, meetings {kind}").select("row_id", "grams", "bands", F.inline("meetings"))
    order = ["bucket", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, order):
            row = np.array(group["row_id"], np.int64)
            grams = [np.frombuffer(x, np.uint64) for x in group["grams"]]
            bands = np.stack([np.frombuffer(x, np.int64) for x in group["bands"]])
            sizes = np.array([len(x) for x in grams])
            similar = _linked(sizes, np.concatenate(grams), np.array(group["block"]), group["low"][0] == group["high"][0], bands, group["band"][0], similarity)
            links = similar.sum(axis=1)
            some = links > 0
            if some.any():
                yield pa.RecordBatch.from_arrays([pa.array(row[some]), pa.array(links[some].astype(np.int64)), pa.array(_reached(similar, row)[some])], ["row_id", "links", "reached"])

    found = materialize(met.repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "row_id long, links long, reached long"))
    roots = connected_components(found.select(F.col("row_id").alias("a"), F.col("reached").alias("b")))
    links = found.groupBy("row_id").agg(F.sum("links").alias("n_links"))
    roots = roots.join(links, roots["node"] == links["row_id"], "left").select("node", "root", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    names = rows.select(F.col("row_id").alias("root"), F.col("doc_id").alias("class_id"))
    named = materialize(materialize(roots).join(names, "root"))
    return rows.join(named, rows["first.row_id"] == named["node"], "left").select(
        "row_id",
        "doc_id",
        F.when(F.col("root").isNull(), F.col("first.doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        (F.col("row_id") == F.coalesce("root", "first.row_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates, with all its columns."""
    row = free_name(docs, "row_id")
    rows = numbered(docs, row)
    kept = _duplicates(rows, row, id_column, text_column).filter("kept").select(F.col("row_id").alias(row))
    return rows.join(kept, row, "left_semi").drop(row)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates and its number of links."""
    return near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text")).drop("row_id")


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, list]]:
    """The rows of each run of equal ``keys``, also where a run spans batches."""
    current, group = None, None
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
        for values in zip(*columns.values(), strict=True):
            row = dict(zip(columns, values, strict=True))
            key = [row[k] for k in keys]
            if key != current:
                if group:
                    yield group
                current, group = key, {name: [] for name in columns}
            for name, value in row.items():
                group[name].append(value)
    if group:
        yield group
