"""Packing documents into training sequences.

Documents become pieces of at most one sequence. How to pack them depends only on how many
pieces there are of each length, a table that no corpus can make longer than one sequence.
On that table, dominance reduction first fixes small sets of lengths that are at least as
good as any other set around the same piece: such sets belong to some best packing. What
remains is packed by best fit, longest first. The result is a short list of placements for
runs of equal pieces; each piece finds its own by its number among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trikit.functions.lineage import materialize
from trikit.llm.batches import slices, split_words
from trikit.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 4096

#: The id that ends each document.
END_ID = 1

#: Pieces of one length are numbered in this many parts, so that no part is large.
PARTS = 1024

#: Between words while they are encoded together; words that contain it are encoded alone.
_MARK = "|"


class Placement(NamedTuple):
    """Where ``count`` pieces of one length go, ``first_rank`` being the number of the first.

    ``each`` of them stand one after another in every sequence from ``sequence`` on, the first
    at ``offset``.
    """

    length: int
    first_rank: int
    count: int
    sequence: int
    each: int
    offset: int


def dominating_sets(counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Takes sets that dominate all others out of ``counts`` and yields ``(length, partner, times)``.

    ``counts[n]`` is the number of pieces of length ``n``, up to the capacity. A piece and its
    partner dominate if whatever else could join the piece, taken together, is no longer than
    the partner. That is so if both fill the sequence, or if the partner is the longest that
    fits and no two other pieces, or no three with any two being shorter than it, fit as well.
    It stays so while equal pieces and partners are taken out, since fewer can join then. The
    partner 0 means that nothing fits beside the piece.
    """
    capacity = len(counts) - 1
    changed = True
    while changed:
        changed = False
        for length in range(capacity, 0, -1):
            while counts[length]:
                room = capacity - length
                counts[length] -= 1  # a piece is not its own partner
                fitting = np.flatnonzero(counts[1 : room + 1]) + 1
                counts[length] += 1
                if not len(fitting):
                    partner, times = 0, counts[length] if 2 * length > capacity else 1
                else:
                    partner = int(fitting[-1])
                    if partner != room and not _covers(partner, room, fitting, counts, length):
                        break
                    times = counts[length] // 2 if partner == length else min(counts[length], counts[partner])
                counts[length] -= times
                if partner:
                    counts[partner] -= times
                changed = True
                yield length, partner, int(times)


def _covers(partner: int, room: int, fitting: np.ndarray, counts: np.ndarray, length: int) -> bool:
    """Whether no two or more pieces that fit into ``room`` together exceed ``partner``."""
    smallest = np.repeat(fitting[:3], np.minimum(counts[fitting[:3]] - (fitting[:3] == length), 3))[:3]
    if len(smallest) < 2 or smallest[:2].sum() > room:
        return True
    if len(smallest) == 3 and smallest.sum() <= room:
        return False
    pair = np.searchsorted(fitting, room - fitting, "right") - 1
    own = np.arange(len(fitting))
    single = (pair == own) & (counts[fitting] - (fitting == length) < 2)
    pair = np.where(single, pair - 1, pair)
    return int((fitting + fitting[pair])[pair >= 0].max(initial=0)) <= partner


def plan_packing(counts: np.ndarray) -> list[Placement]:
    """Placements for all pieces, given how many there are of each length up to the capacity.

    The plan has at most a few entries per length and kind of sequence, however many pieces
    there are.
    """
    capacity, counts = len(counts) - 1, counts.astype(np.int64).copy()
    used, placed, sequences = np.zeros(capacity + 1, np.int64), [], 0

    def place(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        placed.append(Placement(length, int(used[length]), int(count), int(sequence), int(each), int(offset)))
        used[length] += count

    for length, partner, times in dominating_sets(counts):
        place(length, times, sequences, 1, 0)
        if partner:
            place(partner, times, sequences, 1, length)
        sequences += times
    open_runs: dict[int, list[tuple[int, int]]] = {}  # by room left: first sequence and number of sequences
    rooms: list[int] = []

    def leave(room: int, first: int, number: int) -> None:
        if number and room:
            if room not in open_runs:
                open_runs[room] = []
                insort(rooms, room)
            open_runs[room].append((first, number))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], rooms[at]
            else:
                room, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = min(room // length, left)
            full = min(number, left // each)
            place(length, full * each, first, each, capacity - room)
            leave(room - each * length, first, full)
            left -= full * each
            if full < number:
                some = min(left, each)
                if some:
                    place(length, some, first + full, some, capacity - room)
                    left -= some
                    leave(room - some * length, first + full, 1)
                    full += 1
                leave(room, first + full, number - full)
    return placed


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; each has a ``length`` from 1 to ``capacity``.

    ``pieces`` must be stored, since it is read more than once and must keep its order of rows.
    """
    # Numbers deal out rows that are equal in all columns as well.
    part = F.pmod(F.xxhash64("_row"), F.lit(PARTS)).cast("int")
    numbered = pieces.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", part)
    sizes = materialize(numbered.groupBy("length", "_part").agg(F.count("*").alias("_n")))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("_n")).collect():  # at most one row per length
        counts[length] = n
    plan = plan_packing(counts) or [Placement(0, 0, 0, 0, 1, 0)]
    spark = pieces.sparkSession
    columns = {name: np.array(values, np.int64) for name, values in zip(Placement._fields, zip(*plan, strict=True), strict=True)}
    placements = spark.createDataFrame(pa.table({f"_{name}": pa.array(values) for name, values in columns.items()}))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("length", "_part", before.alias("_before"))
    in_part = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    ranked = numbered.withColumn("_in_part", in_part).join(starts, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_in_part"))
    fits = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first_rank")) & (F.col("_rank") < F.col("_first_rank") + F.col("_count"))
    nth = F.col("_rank") - F.col("_first_rank")
    return ranked.join(F.broadcast(placements), fits).select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).cast("long").alias("offset"),
    )


class WordEncoder:
    """Token ids of words by the ``tokenizers`` library, for vocabularies that drop white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self.tokenizer.encode(_MARK, add_special_tokens=False).ids

    def encode(self, words: list[str], together: int = 1000) -> tuple[np.ndarray, np.ndarray]:
        """``ids, bounds``: word *i* has ``ids[bounds[i]:bounds[i + 1]]``."""
        alone = [i for i, word in enumerate(words) if _MARK in word]
        joined = words.copy()
        for i in alone:
            joined[i] = ""
        texts = [f" {_MARK} ".join(joined[i : i + together]) + f" {_MARK}" for i in range(0, len(joined), together)]
        # One text at a time, since an encoding takes far more memory than its ids.
        found = [np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64) for text in texts]
        ids = np.concatenate(found) if found else np.zeros(0, np.int64)
        marks = np.flatnonzero(ids == self.mark)
        bounds = np.concatenate(([0], marks + 1 - np.arange(1, len(marks) + 1)))
        ids = np.delete(ids, marks)
        if alone:
            own = [np.array(e.ids, np.int64) for e in self.tokenizer.encode_batch_fast([words[i] for i in alone], add_special_tokens=False)]
            ids = np.insert(ids, np.repeat(bounds[alone], [len(x) for x in own]), np.concatenate(own))
            longer = np.zeros(len(words), np.int64)
            longer[alone] = [len(x) for x in own]
            bounds = bounds + np.concatenate(([0], np.cumsum(longer)))
        return ids, bounds


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: documents as token ids, cut where they exceed ``capacity``.

    Every document ends with ``END_ID``, so an empty or null text is one piece of length 1.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary_path)
        for batch in slices(batches):
            codes, bounds, vocabulary = split_words(batch.column(1))
            ids, word_bounds = encoder.encode(vocabulary.to_pylist())
            ids, sizes = ids.astype("<u4"), np.diff(word_bounds)
            rows = []
            for row in range(len(batch)):
                own = codes[bounds[row] : bounds[row + 1]]
                size = sizes[own]
                ends = np.cumsum(size)
                total = int(ends[-1]) if len(own) else 0
                document = np.full(total + 1, END_ID, "<u4")
                document[:-1] = ids[np.repeat(word_bounds[own] - ends + size, size) + np.arange(total)]
                for piece, start in enumerate(range(0, total + 1, capacity)):
                    part = document[start : start + capacity]
                    rows.append((row, piece, start, len(part), zlib.crc32(part.data)))
            row, piece, start, length, crc = (np.array(values, np.int64) for values in zip(*rows, strict=True))
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return source.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """The pieces of all documents and their places in as few sequences as found."""
    return pack(materialize(token_pieces(docs, vocabulary_path)))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed under the vocabulary in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), path)
