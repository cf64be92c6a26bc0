"""How many triangles chance would give a graph whose vertices keep their degrees."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from trikit.functions.lineage import materialize
from trikit.operators.edges import _keys, fill_keys, simple_edges
from trikit.operators.triangles import degrees, triangle_count

#: Degrees up to this one are classes of their own; larger ones are classed by steps of 10 %.
#: Even a degree of a billion therefore leaves about 200 classes in a graph.
SINGLE_DEGREES = 32
STEPS = 10

ROUNDS = 300
TOLERANCE = 1e-4


def _hits(odds: np.ndarray, count: np.ndarray, most: int) -> np.ndarray:
    """Per class, the probabilities that 0 to ``most`` of its ``count`` vertices are joined at these ``odds``."""
    found = np.empty((len(odds), most + 1))
    found[:, 0] = np.exp(-count * np.log1p(odds))
    for k in range(most):
        found[:, k + 1] = found[:, k] * np.maximum(count - k, 0) / (k + 1) * odds
    return found


def _neighbours(odds: np.ndarray, count: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """What a vertex with exactly ``degree`` neighbours tells about each class.

    The first result is the factor on the odds of one more edge to a vertex of the class. The
    second says, per pair of classes, how much likelier the vertex has both neighbours than if
    the two were independent.
    """
    cut = lambda a, b: np.convolve(a, b)[: degree + 1]
    none = np.eye(1, degree + 1)[0]
    whole = _hits(odds, count, degree)
    before, after = [none], [none]
    for j in range(len(odds)):
        before.append(cut(before[-1], whole[j]))
        after.append(cut(after[-1], whole[-1 - j]))
    rest = [cut(before[j], after[len(odds) - 1 - j]) for j in range(len(odds))]
    without = lambda k, total: np.array([r[: total + 1] @ h[total::-1] for r, h in zip(rest, _hits(odds, np.maximum(count - k, 0), degree), strict=True)])
    one_less = without(1, degree - 1)
    factor = one_less / np.maximum(without(1, degree), 1e-12 * one_less + 1e-300)
    p, total = odds / (1 + odds), max(before[-1][degree], 1e-300)
    single = p * one_less / total
    # Both inclusion probabilities of two vertices with different odds give that of the pair.
    gap = odds[:, None] - odds
    close = np.abs(gap) <= 1e-6 * (odds[:, None] + odds)
    both = (odds[:, None] * single - (odds[:, None] * single).T) / np.where(close, 1.0, gap)
    same = p**2 * without(2, degree - 2) / total if degree > 1 else np.zeros(len(odds))
    both = np.where(close, same[:, None], both) if degree > 1 else np.zeros_like(gap)
    return factor, np.clip(both / np.maximum(np.outer(single, single), 1e-300), 0.0, None)


def expected_triangles(degree: np.ndarray, count: np.ndarray) -> float:
    """The mean number of triangles in random simple graphs with ``count`` vertices of each ``degree``.

    Both ends of a possible edge have a say in its odds: each asks how likely it reaches its
    exact degree with the edge and without it, given the odds of its other edges. These messages
    are passed until they agree. Classes of many edges vary little, so they ask only for the
    right mean.
    """
    size, low = len(degree), degree <= SINGLE_DEGREES
    message = np.repeat((degree / np.sqrt(max(degree @ count, 1.0)))[:, None], size, axis=1)
    others = count - np.eye(size)
    together = np.empty((size, size, size))
    for _ in range(ROUNDS):
        new = np.empty_like(message)
        for i in range(size):
            if low[i]:
                # A common factor on all odds changes no answer; this one brings their sum near the degree.
                odds = message[i] * message[:, i]
                scale = message[i].min() * degree[i] / max(others[i] @ (odds / (1 + odds)), 1e-300)
                factor, together[i] = _neighbours(message[:, i] * scale, others[i], int(degree[i]))
                new[i] = factor * scale
            else:
                p = message[i] * message[:, i] / (1 + message[i] * message[:, i])
                new[i] = message[i] * degree[i] / (others[i] @ p)
                together[i] = 1 - np.outer(1 - p, 1 - p) / max(others[i] @ (p * (1 - p)), 1.0)
        new = np.clip(new, 1e-12, 1e12)
        moved, message = np.max(np.abs(np.log(new / message))), np.sqrt(new * message)
        if moved < TOLERANCE:
            break
    odds = message * message.T
    p = odds / (1 + odds)
    one = np.eye(size)
    triples = count[:, None, None] * others[:, :, None] * np.maximum(count - one[:, None, :] - one[None, :, :], 0)
    joined = p[:, :, None] * p[:, None, :] * p[None, :, :]
    return float((np.maximum(triples, 0) * joined * together * together.transpose(1, 0, 2) * together.transpose(1, 2, 0)).sum() / 6)


def triangle_significance(edges: DataFrame, keys: Sequence[str] | str | None = None) -> DataFrame:
    """``(*keys, triangles, random_triangles)``: the exact count beside the one that chance would give.

    ``random_triangles`` is the mean over all simple graphs in which every vertex keeps its
    degree, from :func:`expected_triangles`. It depends on degrees alone, so only the number of
    vertices per class of degrees, a bounded table, meets in one task per graph. Both are 0 for a
    key without simple edges.
    """
    keys = _keys(keys)
    simple = materialize(simple_edges(edges, keys))
    d = F.col("d")
    level = F.when(d <= SINGLE_DEGREES, d).otherwise(SINGLE_DEGREES + F.floor(F.log(d / SINGLE_DEGREES) * STEPS) + 1)
    classes = degrees(simple, keys).groupBy(*keys, level.alias("level")).agg(F.avg("d").alias("degree"), F.count("*").cast("double").alias("vertices"))

    def by_chance(graph: pd.DataFrame) -> pd.DataFrame:
        return graph[keys].head(1).assign(random_triangles=expected_triangles(graph["degree"].to_numpy(), graph["vertices"].to_numpy()))

    schema = StructType([*[simple.schema[k] for k in keys], StructField("random_triangles", DoubleType())])
    chance = classes.groupBy(*keys).applyInPandas(by_chance, schema)
    exact = triangle_count(simple, keys, is_simple=True)
    if not keys:
        return exact.select("triangles", F.coalesce(chance.scalar(), F.lit(0.0)).alias("random_triangles"))
    return fill_keys(exact.join(chance, keys), edges, keys, ["triangles", "random_triangles"])
