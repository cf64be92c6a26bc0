"""Words of Arrow batches as numpy arrays, for operators that run in Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of at most this many bytes, or one text where it is longer.
SLICE_BYTES = 24 << 20


def slices(batches: Iterator[pa.RecordBatch], text: int = 1) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts in column ``text`` of each fit into ``SLICE_BYTES``."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size)
        start = 0
        while start < len(batch):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``codes, bounds, vocabulary``: the words of text *i* are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.

    Words are runs of characters other than white space. The vocabulary holds each once.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
    codes, vocabulary, bounds = coded.indices.to_numpy(), coded.dictionary, bounds - bounds[0]
    blank = pc.index(vocabulary, pa.scalar("", vocabulary.type)).as_py()
    if blank >= 0:
        word = codes != blank
        bounds = np.concatenate(([0], np.cumsum(word)))[bounds]
        codes = codes[word]
    return codes, bounds, vocabulary


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring bounds."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds])
