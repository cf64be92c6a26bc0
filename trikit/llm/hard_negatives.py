"""Hard negatives for contrastive training, by threshold joins over a pruned inverted index.

For an anchor and a positive, hard negatives are rows of another label that score nearly as
high as the positive, but not so high that they are likely positives with a wrong label. Every
search is a window of scores from which the highest few are wanted. It starts with a threshold
near the top of the window, which is lowered until the window holds enough rows or ends, so
only rows that score about as high as the wanted ones ever leave a task.

Rows and anchors are dealt into tiles and blocks of bounded size, and every anchor block meets
every tile once in a round. A tile indexes its vectors by dimension, leaving out leading
dimensions where their norm alone cannot lift a score to the threshold. Scores are summed up
from the index, given up where the norms of what was left out cannot make up the rest, and
completed otherwise. Scores are inner products of whole numbers and therefore exact.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trikit.functions.lineage import materialize

#: Most rows of a tile and most searches of a block, about.
TILE_ROWS = 8192
BLOCK_SEARCHES = 4096

#: Thresholds of the rounds as shares of the top of a window; the last round has none.
THRESHOLDS = (0.8, 0.6, 0.45, 0.35, 0.27, 0.2, 0.1)

#: The index leaves out dimensions in groups of so many.
GROUP = 8

_FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


class ThresholdIndex:
    """The vectors of a tile by dimension, without what cannot reach ``least`` for queries of norm ``longest``."""

    def __init__(self, vectors: np.ndarray, least: float, longest: float):
        # Weak dimensions come first, so that many of them can be left out.
        self.order = np.argsort((vectors**2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.ends = np.append(np.arange(0, vectors.shape[1], GROUP), vectors.shape[1])
        squares = np.concatenate([np.zeros((len(vectors), 1)), np.cumsum(self.vectors**2, axis=1)], axis=1)[:, self.ends]
        self.left_out = np.maximum((np.sqrt(squares) * longest < least).sum(axis=1) - 1, 0)
        self.norms = np.sqrt(squares[np.arange(len(vectors)), self.left_out])
        inside = np.arange(vectors.shape[1]) >= self.ends[self.left_out][:, None]
        self.postings = np.where(inside, self.vectors, 0.0).T

    def pairs(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``query, row, score`` of all pairs that score at least ``least[query]``."""
        queries = queries[:, self.order]
        squares = np.concatenate([np.zeros((len(queries), 1)), np.cumsum(queries**2, axis=1)], axis=1)[:, self.ends]
        scores = queries @ self.postings
        reach = scores + np.sqrt(squares)[:, self.left_out] * self.norms
        query, row = np.nonzero(reach >= least[:, None] - 0.5)  # scores are whole numbers
        score = scores[query, row]
        for group in range(int(self.left_out.max(initial=0))):
            open_pairs = np.flatnonzero(self.left_out[row] > group)
            part = slice(self.ends[group], self.ends[group + 1])
            score[open_pairs] += np.einsum("ij,ij->i", queries[query[open_pairs], part], self.vectors[row[open_pairs], part])
        enough = score >= least[query]
        return query[enough], row[enough], score[enough]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), int(sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _tile_search(same_label: bool, wanted: int):
    """Finds the highest ``wanted`` rows of one tile for each search of one block."""

    def search(searches: pa.Table, rows: pa.Table) -> pa.Table:
        kinds = [(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "found_id", "score")]
        if not searches.num_rows or not rows.num_rows:
            return pa.schema(kinds).empty_table()
        vectors, wanted_vectors = _matrix(rows["vector"]), _matrix(searches["vector"])
        width = max(vectors.shape[1], wanted_vectors.shape[1])
        vectors, wanted_vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, wanted_vectors))
        column = lambda table, name: table[name].to_numpy()
        low, high = np.maximum(column(searches, "low"), column(searches, "threshold")), column(searches, "high")
        anchors, first, anchor = np.unique(column(searches, "anchor_id"), return_index=True, return_inverse=True)
        queries, labels = wanted_vectors[first], column(searches, "label")[first]
        least = np.full(len(anchors), np.inf)
        np.minimum.at(least, anchor, low)
        index = ThresholdIndex(vectors, least.min(), float(np.sqrt((queries**2).sum(axis=1)).max()))
        query, row, score = index.pairs(queries, least)
        ids = column(rows, "vec_id")
        fits = (labels[query] == column(rows, "label")[row]) == same_label
        fits &= anchors[query] != ids[row]
        query, row, score = query[fits], row[fits], score[fits]
        order = np.lexsort((ids[row], -score, query))
        row, falling = row[order], -score[order]
        bounds = np.searchsorted(query[order], np.arange(len(anchors) + 1))
        taken, places = [], []
        for number, own in enumerate(anchor):
            start, end = bounds[own], bounds[own + 1]
            if start < end:
                begin, stop = start + np.searchsorted(falling[start:end], -high[number], "left"), start + np.searchsorted(falling[start:end], -low[number], "right")
                own_places = np.arange(begin, min(stop, begin + wanted))
                taken.append(np.full(len(own_places), number))
                places.append(own_places)
        taken, places = (np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (taken, places))
        columns = [searches[name].take(pa.array(taken)) for name in ("anchor_id", "positive_id", "positive_score")]
        return pa.table([*columns, pa.array(ids[row[places]]), pa.array((-falling[places]).astype(np.int64))], schema=pa.schema(kinds))

    return search


def _highest(rows: DataFrame, wanted: int) -> DataFrame:
    """The ``wanted`` highest scores of each search with their ``rank``, ties by identifier."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted)


def fill_windows(searches: DataFrame, rows: DataFrame, tiles: int, same_label: bool, wanted: int) -> DataFrame:
    """The highest ``wanted`` rows from ``low`` to ``high`` for every search, with their ``rank``.

    ``searches`` has ``anchor_id, positive_id, positive_score, label, vector, low, high``, and
    ``rows`` has ``vec_id, label, vector`` and is dealt into ``tiles``.
    """
    key = ["anchor_id", "positive_id"]
    spread = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    done = []
    for share in (*THRESHOLDS, None):
        left = searches.count()
        if not left:
            break
        blocks = -(-left // BLOCK_SEARCHES)
        threshold = F.col("low").cast("double") if share is None else F.col("high") * F.lit(share)
        now = searches.withColumn("threshold", threshold)
        dealt = now.withColumn("block", spread("anchor_id", blocks)).withColumn("tile", every(tiles)).groupBy("tile", "block")
        met = rows.withColumn("tile", spread("vec_id", tiles)).withColumn("block", every(blocks)).groupBy("tile", "block")
        found = materialize(_highest(dealt.cogroup(met).applyInArrow(_tile_search(same_label, wanted), _FOUND), wanted))
        full = found.filter(F.col("rank") == wanted).select(*key)
        ended = now.filter(F.col("threshold") <= F.col("low")).select(*key)
        settled = materialize(full.union(ended).distinct())
        done.append(found.join(settled, key, "left_semi"))
        searches = materialize(searches.join(settled, key, "left_anti"))
    return reduce(DataFrame.unionByName, done) if done else searches.sparkSession.createDataFrame([], f"{_FOUND}, rank int")


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``, and ``anchors`` tells which rows are anchors.
    Components are multiplied by ``scale`` and rounded down. The positives of an anchor are the
    rows of its label with the highest scores, and the negatives of each are the highest of
    other labels from ``low`` to ``high`` percent of its score. Ties go to the smaller identifier.

    Rows without an identifier, a label or a vector, or with a component that is null or not
    finite, take no part. Of rows that share an identifier only the smallest one does. Shorter
    vectors are filled up with zeros. Scores must stay below 2^53. Further columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    whole = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", usable))
    row = F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"), anchors.alias("anchor"))
    rows = materialize(whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    number, longest = rows.agg(F.count("*"), F.max(norm)).first()
    tiles = max(1, -(-number // TILE_ROWS))
    most = (F.ceil(norm * F.lit(longest or 0.0)) + 1).cast("long")
    none = F.lit(0).cast("long")
    starts = rows.filter("anchor").select(
        F.col("vec_id").alias("anchor_id"), none.alias("positive_id"), none.alias("positive_score"), "label", "vector", (-most).alias("low"), most.alias("high")
    )
    near = fill_windows(starts, rows, tiles, same_label=True, wanted=positives)
    pairs = near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Rounded inwards, so that whole scores inside the window are exactly those that fit.
    percent = lambda share: F.expr(f"(positive_score * {share} - pmod(positive_score * {share}, 100)) div 100")
    window = {"low": -F.expr(f"(-positive_score * {low} - pmod(-positive_score * {low}, 100)) div 100"), "high": percent(high)}
    searches = pairs.join(starts.select("anchor_id", "label", "vector"), "anchor_id").withColumns(window).filter("low <= high")
    return fill_windows(materialize(searches), rows, tiles, same_label=False, wanted=negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
