"""Vertex colouring by a modular hash.

A colouring assigns vertex ``x`` the colour ``((a * x + b) mod p) mod C`` with the prime
``p = 8191``, ``1 <= a <= p - 1`` and ``0 <= b <= p - 1``. The remainders are the
non-negative ones and the arithmetic is exact, so negative ids and both 64-bit extremes get
a defined colour. The expression reduces ``x`` modulo ``p`` first: ``a * (x mod p)`` stays
below ``p**2`` and can never overflow a 64-bit long, whatever ``x`` is.

The hash is only pairwise independent: ids congruent modulo ``p`` always share a colour, so
colour-sparsified triangle estimates are biased on graphs whose triangles have such ids.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Prime modulus of the colouring hash; a is drawn from [1, P - 1] and b from [0, P - 1].
P = 8191


@dataclass(frozen=True)
class Coloring:
    """One draw of the colouring hash: multiplier ``a``, offset ``b`` and ``num_colors``."""

    a: int
    b: int
    num_colors: int

    def __post_init__(self) -> None:
        if not 1 <= self.a <= P - 1:
            raise ValueError(f"a must lie in [1, {P - 1}], got {self.a}")
        if not 0 <= self.b <= P - 1:
            raise ValueError(f"b must lie in [0, {P - 1}], got {self.b}")
        check_num_colors(self.num_colors)

    def color(self, x: Column) -> Column:
        return color_of(x, self.a, self.b, self.num_colors)

    def color_int(self, x: int) -> int:
        """The same hash in plain Python, for checks and small lookups."""
        return ((self.a * x + self.b) % P) % self.num_colors


def check_num_colors(num_colors: int) -> None:
    if isinstance(num_colors, bool) or not isinstance(num_colors, int) or num_colors < 1:
        raise ValueError(f"the number of colours must be an integer >= 1, got {num_colors!r}")


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v).cast("bigint")


def color_of(x, a, b, num_colors) -> Column:
    """Column expression ``((a * x + b) mod 8191) mod num_colors`` with exact integer arithmetic.

    ``x``, ``a``, ``b`` and ``num_colors`` may each be a Column or a Python int, so one
    expression serves a fixed colouring and colourings that vary per row.
    """
    x = x if isinstance(x, Column) else F.col(x)
    reduced = F.pmod(x.cast("bigint"), F.lit(P).cast("bigint"))
    return F.pmod(_as_col(a) * reduced + _as_col(b), F.lit(P).cast("bigint")) % _as_col(num_colors)


def sorted_triple(p: Column, q: Column, r: Column) -> tuple[Column, Column, Column]:
    """Three colours in ascending order, without a higher-order function.

    Colours are small non-negative numbers, so the middle one is the sum minus the extremes.
    """
    lo, hi = F.least(p, q, r), F.greatest(p, q, r)
    return lo, p + q + r - lo - hi, hi


def draw_coloring(num_colors: int, rng: random.Random) -> Coloring:
    """Draw fresh hash parameters, ``a`` in ``[1, 8190]`` and ``b`` in ``[0, 8190]``."""
    return Coloring(rng.randint(1, P - 1), rng.randint(0, P - 1), num_colors)


def draw_colorings(spark: SparkSession, repetitions: int, seed: int | None = None) -> DataFrame:
    """A ``(trial, a, b)`` table of ``repetitions`` freshly drawn colourings.

    With ``seed=None`` every call draws different parameters, which is what an unseeded
    approximate run does; pass a seed to make the draw reproducible. The parameters are drawn
    once here, never with ``rand()`` inside the plan, so a vertex keeps its colour on every
    row and on every task retry.
    """
    if repetitions < 1:
        raise ValueError(f"repetitions must be at least 1, got {repetitions}")
    rng = random.Random(seed)
    rows = []
    for t in range(repetitions):
        c = draw_coloring(1, rng)
        rows.append((t, c.a, c.b))
    return spark.createDataFrame(rows, "trial INT, a BIGINT, b BIGINT")


def colorings_frame(spark: SparkSession, params: list[tuple[int, int]]) -> DataFrame:
    """A ``(trial, a, b)`` table from explicit ``(a, b)`` pairs, numbered from trial 0."""
    for a, b in params:
        Coloring(a, b, 1)
    rows = [(t, int(a), int(b)) for t, (a, b) in enumerate(params)]
    return spark.createDataFrame(rows, "trial INT, a BIGINT, b BIGINT")


def first_colorings(colorings: DataFrame, repetitions: int) -> DataFrame:
    """Trials ``0 .. repetitions - 1`` of a colourings table; an error if it holds fewer."""
    used = colorings.where(F.col("trial").between(0, repetitions - 1))
    found = used.select("trial").distinct().count()
    if found < repetitions:
        raise ValueError(f"{repetitions} repetitions need as many colourings, but only {found} are stored")
    return used


def coloring_params(colorings: DataFrame) -> Column:
    """The whole colourings table as one array column of ``struct(trial, a, b)``.

    The table is evaluated once as a scalar subquery and shipped to the tasks with the plan,
    so applying every colouring to an edge table is a row expansion (``explode``) inside one
    codegen stage rather than a join. The table is a parameter list of a few bytes per
    repetition, of any length.
    """
    return colorings.select(
        F.array_sort(F.collect_list(F.struct(
            F.col("trial").cast("int").alias("trial"),
            F.col("a").cast("bigint").alias("a"),
            F.col("b").cast("bigint").alias("b"),
        )))
    ).scalar()


def with_colorings(df: DataFrame, colorings: DataFrame) -> DataFrame:
    """Repeat each row of ``df`` once per colouring, adding ``trial``, ``a`` and ``b``."""
    return (
        df.select("*", F.explode(coloring_params(colorings)).alias("_p"))
        .select(*[F.col(c) for c in df.columns], "_p.trial", "_p.a", "_p.b")
    )


def stored_coloring(colorings: DataFrame, trial: int) -> tuple[Column, Column]:
    """The ``(a, b)`` columns of one stored colouring trial, as scalar subqueries.

    ``trial`` is unique in a colourings table, so each subquery yields one value; a trial
    that is missing fails the query rather than colouring every vertex null.
    """
    row = colorings.where(F.col("trial") == F.lit(trial))
    missing = F.raise_error(F.lit(f"colouring trial {trial} is not in the colourings table"))
    a = row.select(F.col("a").cast("bigint")).scalar()
    b = row.select(F.col("b").cast("bigint")).scalar()
    return F.coalesce(a, missing.cast("bigint")), F.coalesce(b, missing.cast("bigint"))
