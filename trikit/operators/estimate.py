"""Colour-sparsified triangle estimates, their repetitions, medians and accuracy.

One estimate under a colouring with ``C`` colours is ``C**2`` times the number of triangles
whose three vertices share a colour. It is exact for ``C = 1`` and a multiple of ``C**2``.
The hash is only pairwise independent, so the estimator is biased on graphs whose triangles
join ids congruent modulo 8191 (they always share a colour); the operators keep the defined
value and make no unbiasedness claim.

Two plans compute the same values:

* **Sparsify, then count** (:func:`approx_triangle_count`, :func:`approx_trials`): keep only
  same-colour edges and count triangles inside each colour class. This is the estimator's own
  method and the cheap one when the exact count is out of reach: each trial handles about
  ``1 / C`` of the edges. One colouring filters the edges before the first shuffle; many share
  one set of out-lists and cut these.
* **Count once, colour the triangles** (:func:`estimate_error`, :func:`estimate_sweep`):
  when the exact count is wanted anyway, every triangle is checked under 64 colourings at a
  time in one map-side aggregate. Each colouring then costs a fraction of an operation per
  triangle and colour bit instead of another pass of the triangle core.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trikit.functions.color_bits import WORD, bits_needed, color_bits, residue, same_color
from trikit.functions.coloring import P, check_num_colors, color_of, coloring_params, with_colorings
from trikit.functions.lineage import materialize
from trikit.operators.coloring import triangles_by_color, triangles_by_color_all_trials
from trikit.operators.edges import _keys, fill_keys, simple_edges
from trikit.operators.triangles import _closed_wedges, oriented_adjacency


#: Colourings checked in one pass over the triangles. Their colour bits take about 16 MB for four colours.
BLOCK_TRIALS = 8192


def _scale(num_colors) -> Column:
    c = num_colors if isinstance(num_colors, Column) else F.lit(num_colors).cast("bigint")
    return c * c


def approx_triangle_count(
    edges: DataFrame,
    a,
    b,
    num_colors: int,
    keys: Sequence[str] | str | None = None,
    key_table: DataFrame | None = None,
) -> DataFrame:
    """``(*keys, estimate)``: one colour-sparsified estimate per key, 0 when none survive."""
    check_num_colors(num_colors)
    keys = _keys(keys)
    per_class = triangles_by_color(edges, a, b, num_colors, keys)
    est = per_class.groupBy(*keys).agg((F.sum("triangles") * _scale(num_colors)).cast("bigint").alias("estimate"))
    if not keys:
        return est.select(F.coalesce("estimate", F.lit(0).cast("bigint")).alias("estimate"))
    return fill_keys(est, key_table if key_table is not None else edges.select(*keys), keys, ["estimate"])


def approx_trials(
    edges: DataFrame,
    colorings: DataFrame,
    num_colors: int,
    keys: Sequence[str] | str | None = None,
    key_table: DataFrame | None = None,
    plan: str = "sparsify",
) -> DataFrame:
    """``(*keys, trial, a, b, estimate)``: one estimate per key and stored colouring.

    Every colouring of the table runs in the same plan with the trial as a key; trials never
    share state because each row carries its own ``a`` and ``b``. A trial that finds no
    same-colour triangle still gets its row with estimate 0.

    Two plans give identical numbers. The default, ``'sparsify'``, gathers the edges to out-lists once,
    cuts these to same-colour neighbours per trial and counts inside each colour class: about
    ``T / C**2`` times the wedges are closed. ``'count_once'`` runs the
    core once and colours each closed wedge under every trial in a map-side aggregate, which
    pays off for very many trials.
    """
    check_num_colors(num_colors)
    keys = _keys(keys)
    if plan == "count_once":
        counts = _fill_trials(mono_counts_by_trial(edges, colorings, [num_colors], keys), edges, colorings, keys, key_table)
        est = counts.select(*keys, "trial", (F.col(f"mono_{num_colors}") * _scale(num_colors)).cast("bigint").alias("estimate"))
    elif plan == "sparsify":
        per_class = triangles_by_color_all_trials(edges, colorings, num_colors, keys, empty_classes=False)
        est = per_class.groupBy(*keys, "trial").agg(
            (F.sum("triangles") * _scale(num_colors)).cast("bigint").alias("estimate")
        )
    else:
        raise ValueError(f"plan must be 'sparsify' or 'count_once', got {plan!r}")
    if keys:
        base = key_table if key_table is not None else edges
        all_keys = with_colorings(base.select(*keys).distinct(), colorings)
    else:
        all_keys = colorings.select("trial", "a", "b")
    out = all_keys.join(est, [*keys, "trial"], "left")
    return out.select(
        *keys, "trial", "a", "b", F.coalesce("estimate", F.lit(0).cast("bigint")).alias("estimate")
    )


def median_triangle_estimate(
    edges: DataFrame,
    colorings: DataFrame,
    num_colors: int,
    keys: Sequence[str] | str | None = None,
    key_table: DataFrame | None = None,
    plan: str = "sparsify",
) -> DataFrame:
    """``(*keys, estimate)``: the median over all colourings, zero estimates included.

    Spark's ``median`` is exact and interpolates, so an even number of trials gives the mean
    of the two middle values (``percentile_approx`` would not).
    """
    keys = _keys(keys)
    trials = approx_trials(edges, colorings, num_colors, keys, key_table, plan)
    return trials.groupBy(*keys).agg(F.median("estimate").cast("double").alias("estimate"))


def _residue(x: Column, a: Column, b: Column) -> Column:
    return F.pmod(a * F.pmod(x, F.lit(P).cast("bigint")) + b, F.lit(P).cast("bigint"))


def mono_counts_by_trial(
    edges: DataFrame,
    colorings: DataFrame,
    color_counts: Sequence[int],
    keys: Sequence[str] | str | None = None,
    is_simple: bool = False,
) -> DataFrame:
    """``(*keys, trial, triangles, mono_<C>...)``: exact and same-colour counts per colouring.

    The triangle core runs once. Each triangle is then checked under 64 colourings at a time
    (see :mod:`trikit.functions.color_bits`), and the sums are a partial aggregate, so nothing
    but one small row per key and 64 colourings is shuffled. ``triangles`` is the exact count,
    the same for every trial.
    """
    keys = _keys(keys)
    for c in color_counts:
        check_num_colors(c)
    simple = edges.select(*keys, "u", "v") if is_simple else simple_edges(edges, keys)
    closed = _closed_wedges(oriented_adjacency(simple, keys), keys, with_source=True).hint("rebalance")
    number = colorings.count()
    if number > BLOCK_TRIALS:
        closed = materialize(closed)
    blocks = [_mono_counts(closed, colorings, start, min(BLOCK_TRIALS, number - start), color_counts, keys) for start in range(0, max(number, 1), BLOCK_TRIALS)]
    return reduce(DataFrame.unionByName, blocks)


def _mono_counts(closed: DataFrame, colorings: DataFrame, start: int, number: int, color_counts: Sequence[int], keys: list[str]) -> DataFrame:
    """:func:`mono_counts_by_trial` for ``number`` colourings from the one at ``start``."""
    trials = F.slice(coloring_params(colorings), start + 1, max(number, 1))
    counts, bits = len(color_counts), bits_needed(color_counts)
    table = color_bits(closed.sparkSession, trials, color_counts)
    rows = closed.select(*keys, "s", "t", F.explode("common").alias("w"))
    for end in ("s", "t", "w"):
        # One row for each of 8191 residues, with at most BLOCK_TRIALS colours.
        own = table.select(F.col("residue").alias(f"_{end}"), F.col("bits").alias(f"{end}_bits"))
        rows = rows.withColumn(f"_{end}", residue(F.col(end))).join(F.broadcast(own), f"_{end}").drop(f"_{end}", end)
    slots = -(-number // WORD) * counts
    each_slot = F.sequence(F.lit(0), F.lit(slots - 1)) if slots else F.array().cast("array<int>")
    checked = rows.select("*", F.explode(each_slot).alias("slot"))
    same = same_color([F.col("s_bits"), F.col("t_bits"), F.col("w_bits")], F.col("slot"), bits)
    checked = checked.select(*keys, "slot", same.alias("same"))
    in_word = range(min(WORD, number))
    sums = checked.groupBy(*keys, "slot").agg(F.count("*").alias("triangles"), *[F.sum(F.expr(f"shiftright(same, {i}) & 1L")).alias(f"_{i}") for i in in_word])
    each = F.array(*[F.struct(F.lit(i).alias("at"), F.col(f"_{i}").alias("mono")) for i in in_word]) if number else F.array().cast("array<struct<at:int,mono:bigint>>")
    found = sums.select(*keys, "triangles", (F.col("slot") % counts).alias("count"), F.expr(f"int(slot div {counts}) * {WORD}").alias("first"), F.inline(each))
    numbered = closed.sparkSession.range(1).select(F.posexplode(trials).alias("place", "coloring")).select("place", "coloring.trial")
    found = found.withColumn("place", F.col("first") + F.col("at")).join(numbered, "place")
    mono = [F.max(F.when(F.col("count") == i, F.col("mono"))).alias(f"mono_{c}") for i, c in enumerate(color_counts)]
    return found.groupBy(*keys, "trial").agg(F.max("triangles").alias("triangles"), *mono)


def mono_counts_from_wedges(closed: DataFrame, configs: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """``(*keys, num_colors, trial, mono)``: same-colour triangles under per-key colourings.

    ``closed`` holds closed wedges ``(*keys, s, t, common)``. ``configs`` holds
    ``(*keys, num_colors, trial, a, b)``: the colourings each key is to be evaluated under, so
    different graphs may use different colour counts and numbers of trials in one plan. Every
    configuration gets a row, 0 when no triangle has one colour.
    """
    keys = _keys(keys)
    cfg = configs.select(*keys, F.col("num_colors").cast("bigint").alias("num_colors"), "trial", "a", "b")
    rep = closed.join(cfg, list(keys))
    a, b, c = F.col("a"), F.col("b"), F.col("num_colors")
    rs, rt = _residue(F.col("s"), a, b), _residue(F.col("t"), a, b)
    rep = rep.select(*keys, "num_colors", "trial", "common", (rs % c).alias("cs"), (rt % c).alias("ct"), "a", "b")
    mono = F.when(
        F.col("cs") == F.col("ct"),
        F.size(F.filter("common", lambda w: (_residue(w, a, b) % c) == F.col("cs"))),
    ).otherwise(0)
    counts = rep.groupBy(*keys, "num_colors", "trial").agg(F.sum(mono).cast("bigint").alias("mono"))
    return fill_keys(counts, cfg, [*keys, "num_colors", "trial"], ["mono"])


def _fill_trials(counts: DataFrame, edges: DataFrame, colorings: DataFrame, keys: list[str], key_table) -> DataFrame:
    if keys:
        base = key_table if key_table is not None else edges
        all_keys = with_colorings(base.select(*keys).distinct(), colorings).select(*keys, "trial")
    else:
        all_keys = colorings.select("trial")
    value_cols = [c for c in counts.columns if c not in (*keys, "trial")]
    return fill_keys(counts, all_keys, [*keys, "trial"], value_cols)


def trial_estimates(
    edges: DataFrame,
    colorings: DataFrame,
    num_colors: int,
    keys: Sequence[str] | str | None = None,
    key_table: DataFrame | None = None,
) -> DataFrame:
    """``(*keys, trial, exact, estimate)``: each trial's estimate beside the exact count, from one listing."""
    check_num_colors(num_colors)
    keys = _keys(keys)
    counts = _fill_trials(mono_counts_by_trial(edges, colorings, [num_colors], keys), edges, colorings, keys, key_table)
    estimate = (F.col(f"mono_{num_colors}") * _scale(num_colors)).cast("bigint").alias("estimate")
    return counts.select(*keys, "trial", F.col("triangles").alias("exact"), estimate)


def estimate_error(
    edges: DataFrame,
    colorings: DataFrame,
    num_colors: int,
    keys: Sequence[str] | str | None = None,
    key_table: DataFrame | None = None,
) -> DataFrame:
    """``(*keys, exact, median_estimate, min_estimate, max_estimate, rel_error)``.

    ``rel_error = |median - exact| / exact``, null when the graph has no triangle.
    """
    keys = _keys(keys)
    out = trial_estimates(edges, colorings, num_colors, keys, key_table).groupBy(*keys).agg(
        F.max("exact").alias("exact"),
        F.median("estimate").cast("double").alias("median_estimate"),
        F.min("estimate").alias("min_estimate"),
        F.max("estimate").alias("max_estimate"),
    )
    return out.select(
        *keys,
        "exact",
        "median_estimate",
        "min_estimate",
        "max_estimate",
        F.when(F.col("exact") > 0, F.abs(F.col("median_estimate") - F.col("exact")) / F.col("exact"))
        .cast("double")
        .alias("rel_error"),
    )


def estimate_sweep(
    edges: DataFrame,
    colorings: DataFrame,
    color_counts: Sequence[int],
    keys: Sequence[str] | str | None = None,
    key_table: DataFrame | None = None,
) -> DataFrame:
    """``(*keys, num_colors, median_estimate)`` for several colour counts at once.

    Helps choose ``C`` by accuracy; with ``C = 1`` every vertex has colour 0 and the median
    is the exact count.
    """
    keys = _keys(keys)
    counts = _fill_trials(mono_counts_by_trial(edges, colorings, color_counts, keys), edges, colorings, keys, key_table)
    stacked = counts.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("num_colors"), (F.col(f"mono_{c}") * _scale(c)).cast("bigint").alias("estimate"))
            for c in color_counts
        ])).alias("e"),
    )
    return stacked.groupBy(*keys, F.col("e.num_colors").alias("num_colors")).agg(
        F.median("e.estimate").cast("double").alias("median_estimate")
    )


def estimate_error_by_colors(
    edges: DataFrame,
    colorings: DataFrame,
    color_counts: Sequence[int],
    keys: Sequence[str] | str | None = None,
    key_table: DataFrame | None = None,
) -> DataFrame:
    """``(*keys, num_colors, exact, median_estimate, rel_error)`` for several colour counts.

    One pass of the triangle core gives the exact count and, per colouring and colour count,
    the monochromatic triangles; ``rel_error = |median - exact| / exact`` is null when the
    graph has no triangle and 0 for ``C = 1``.
    """
    keys = _keys(keys)
    counts = _fill_trials(mono_counts_by_trial(edges, colorings, color_counts, keys), edges, colorings, keys, key_table)
    stacked = counts.select(
        *keys,
        "triangles",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("num_colors"), (F.col(f"mono_{c}") * _scale(c)).cast("bigint").alias("estimate"))
            for c in color_counts
        ])).alias("e"),
    )
    out = stacked.groupBy(*keys, F.col("e.num_colors").alias("num_colors")).agg(
        F.max("triangles").cast("bigint").alias("exact"),
        F.median("e.estimate").cast("double").alias("median_estimate"),
    )
    return out.select(
        *keys,
        "num_colors",
        "exact",
        "median_estimate",
        F.when(F.col("exact") > 0, F.abs(F.col("median_estimate") - F.col("exact")) / F.col("exact"))
        .cast("double")
        .alias("rel_error"),
    )


__all__ = [
    "estimate_error_by_colors",
    "approx_triangle_count",
    "approx_trials",
    "median_triangle_estimate",
    "mono_counts_by_trial",
    "mono_counts_from_wedges",
    "estimate_error",
    "estimate_sweep",
    "color_of",
]
