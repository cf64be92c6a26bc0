"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted once into cells, one per combination of the mixing dimensions. The
cells' token weights are then raked: scaled to the target share of each value of one
dimension after another, until all marginals hold together. Each cell's final weight gives
its documents one sampling probability. A cell too small for its weight is kept whole and
never thins out the others.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trikit.functions.lineage import materialize
from trikit.llm.columns import free_name, whole_text
from trikit.sources.tables import read_table

#: Topics by words that give them away, the first that fits; the rest is prose.
TOPICS = {"licence": "(?i)licen[sc]e|all rights reserved", "table": r"\|[^|\n]*\|", "contact": r"@[A-Za-z0-9-]+\.|\+[0-9]"}

DIMENSIONS = ["source", "lang", "topic"]

#: A piece of a text for the token weight, and the tokens of a piece in the vocabulary used for
#: packing, by language.
PIECE = r"\p{L}{1,3}+|\p{N}|[^\s\p{L}\p{N}]++"
PIECE_TOKENS = {"en": 1.02, "de": 1.13, "es": 1.24, "fr": 1.20}
OTHER_TOKENS = 1.15

#: Shares are raised to this power by default, which lifts rare values and lowers common ones.
TEMPER = 0.9

#: Share of all tokens that a sample keeps by default. More keeps more documents, less leaves
#: more room to lift rare values.
KEEP = 0.8

#: Raking ends when no marginal is off by more than this share, or after so many rounds.
TOLERANCE = 1e-4
MAX_ROUNDS = 60
ROUNDS_PER_JOB = 3

#: Cells are broadcast up to this size; beyond it, documents are joined on salted cells.
BROADCAST_BYTES = 4 << 20
SALTS = 64


def topic_of(text: Column) -> Column:
    """The first topic of ``TOPICS`` whose pattern occurs in the text, else ``prose``."""
    return F.coalesce(*[F.when(text.rlike(pattern), F.lit(name)) for name, pattern in TOPICS.items()], F.lit("prose"))


def token_weight(text: Column, lang: Column | None = None) -> Column:
    """About the number of tokens of a text in a language, at least one.

    Like a tokenizer, it cuts a text into pieces of words, digits and runs of other characters.
    """
    known = F.coalesce(*[F.when(lang == name, F.lit(tokens)) for name, tokens in PIECE_TOKENS.items()], F.lit(OTHER_TOKENS)) if lang is not None else F.lit(OTHER_TOKENS)
    return F.greatest(F.lit(1), F.round(F.regexp_count(text, F.lit(PIECE)) * known)).cast("long")


def tempered_targets(cells: DataFrame, dimension: str, power: float = TEMPER) -> DataFrame:
    """``value, share``: each value's share of all tokens raised to ``power`` and scaled to sum to 1."""
    raised = cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised"))
    total = raised.agg(F.sum("raised").alias("total"))
    return raised.join(F.broadcast(total)).select("value", (F.col("raised") / F.col("total")).alias("share"))


def _attainable(room: DataFrame, target: DataFrame, name: str) -> DataFrame:
    """``target`` with the shares that values can reach: those short of tokens give all, the others make up for them."""
    most = room.groupBy(F.col(name).alias("_value")).agg(F.sum("_most").alias("_most"))
    values = materialize(target.join(most, target["value"].eqNullSafe(most["_value"])).select("value", "share", "_most"))
    scale, last = 0.0, None
    while scale != last:
        full = F.col("share") * scale >= F.col("_most")
        held, free = values.agg(F.sum(F.when(full, F.col("_most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("share")))).first()
        last, scale = scale, max(scale, (1 - held) / free) if free else scale
    return values.select("value", F.when(full, F.col("_most")).otherwise(F.col("share") * scale).alias("share"))


def _scaled(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` with ``_wish`` scaled so that the weights of each value of ``name`` sum to its target.

    A cell's weight is its wish, or all it has where that is less. The cells of a value fill up
    in the order of ``_full``, the factor at which a cell has no more to give.
    """
    value = Window.partitionBy(name)
    filled = value.orderBy("_full").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = F.col(f"_{name}")
    frame = frame.withColumn("_full", F.when(F.col("_wish") > 0, F.col("_most") / F.col("_wish")))
    most = F.when(F.col("_full").isNotNull(), F.col("_most")).otherwise(0.0)
    reached = F.sum(most).over(filled) + F.col("_full") * (F.sum("_wish").over(value) - F.sum("_wish").over(filled))
    frame = frame.withColumn("_held", F.coalesce(reached <= wanted * (1 + 1e-9), F.lit(False)))
    held = F.sum(F.when(F.col("_held"), F.col("_most")).otherwise(0.0)).over(value)
    free = F.sum(F.when(F.col("_held"), 0.0).otherwise(F.col("_wish"))).over(value)
    least = F.coalesce(F.max(F.when(F.col("_held"), F.col("_full"))).over(value), F.lit(0.0))
    factor = F.when(free > 0, F.greatest((wanted - held) / F.when(free > 0, free), least)).otherwise(F.greatest(F.lit(1.0), least))
    return frame.withColumn("_factor", factor).withColumn("_wish", F.col("_wish") * F.col("_factor")).drop("_full", "_held", "_factor")


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float = 0.0) -> DataFrame:
    """``cells`` with ``weight``: shares of a sample that meet the targets of every dimension.

    ``cells`` has one row per combination with its ``tokens``; each target has ``value`` and
    ``share``. A value without a target gets no weight. Where cells are missing so that the
    targets contradict each other, the last rounds decide, and a warning says by how much the
    targets are missed.

    If the sample is to ``keep`` a share of all tokens, no cell can give more than it has. A
    cell that is too small stays whole, and the others are raked to fill the gap.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    most = F.col("tokens") / F.lit(keep * total) if keep else F.lit(float("inf"))
    frame = cells.withColumns({"_wish": F.col("tokens") / F.lit(float(total)), "_most": most})
    for name, target in targets.items():
        wanted = (_attainable(frame, target, name) if keep else target).select(F.col("value").alias("_value"), F.col("share").alias(f"_{name}"))
        frame = frame.join(wanted, frame[name].eqNullSafe(wanted["_value"]), "left").drop("_value").fillna(0.0, [f"_{name}"])
    weight = F.least("_wish", "_most")
    for _ in range(0, MAX_ROUNDS, ROUNDS_PER_JOB):
        for name in [*targets] * ROUNDS_PER_JOB:
            frame = _scaled(frame, name)
        frame = materialize(frame)
        sums = [frame.filter("_wish > 0").groupBy(name).agg(F.abs(F.sum(weight) - F.first(f"_{name}")).alias("error")).select("error") for name in targets]
        missed = reduce(DataFrame.unionAll, sums).agg(F.max("error")).first()[0] or 0.0
        if missed <= TOLERANCE:
            break
    else:
        warnings.warn(f"the shares of the sample miss their targets by up to {missed:.4f}", stacklevel=2)
    return frame.withColumn("weight", weight).drop("_wish", "_most", *[f"_{name}" for name in targets])


def sampling_rates(weights: DataFrame, keep: float = KEEP) -> DataFrame:
    """Adds ``rate``: the probability of each document of a cell in a sample that keeps this share of all tokens."""
    total = weights.agg((F.sum("tokens") * F.lit(keep)).alias("kept"))
    rate = F.least(F.lit(1.0), F.col("weight") * F.col("kept") / F.col("tokens"))
    return weights.join(F.broadcast(total)).withColumn("rate", rate).drop("kept")


def mixed(docs: DataFrame, dimensions: dict[str, Column], text_column: str = "text", id_column: str = "doc_id", targets: dict[str, DataFrame] | None = None, keep: float = KEEP, seed: int = 17) -> DataFrame:
    """``docs`` with one struct column ``mix``: the dimensions, ``tokens``, ``rate`` and ``sampled``.

    ``dimensions`` maps the names of the mixing dimensions to expressions over ``docs``; null
    is a value like any other. ``targets`` gives their target shares, tempered shares by
    default, and ``keep`` the share of all tokens to sample. A dimension named ``lang`` also
    refines the token weights. A document is drawn by a hash of its identifier, so a rerun draws the same ones
    and rows that share an identifier and a cell share their fate.
    """
    tokens = token_weight(whole_text(text_column), dimensions.get("lang"))
    mix = free_name(docs, "mix")
    keyed = docs.withColumn(mix, F.struct(*[value.cast("string").alias(name) for name, value in dimensions.items()], tokens.alias("tokens")))
    cells = materialize(keyed.groupBy(*[F.col(f"{mix}.{name}").alias(name) for name in dimensions]).agg(F.sum(f"{mix}.tokens").alias("tokens")))
    goals = {name: (targets or {}).get(name, tempered_targets(cells, name)) for name in dimensions}
    rates = materialize(sampling_rates(rake(cells, goals, keep), keep))
    size = rates.agg(F.sum(F.lit(64) + sum((F.coalesce(F.octet_length(name), F.lit(0)) for name in dimensions), F.lit(0)))).first()[0] or 0
    salts = 1 if size <= BROADCAST_BYTES else SALTS
    found = free_name(keyed, "found")
    cell = F.struct(*[F.col(name) for name in dimensions]).alias("cell")
    salted = rates.select(cell, "rate", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    rates = salted.select(F.struct(F.xxhash64("cell").alias("hash"), "salt", "cell", "rate").alias(found))
    rates = F.broadcast(rates) if salts == 1 else rates
    own = F.struct(*[F.col(f"{mix}.{name}").alias(name) for name in dimensions])
    salt = F.pmod(F.xxhash64(id_column), F.lit(salts)).cast("int")
    on = (F.xxhash64(own) == F.col(f"{found}.hash")) & (salt == F.col(f"{found}.salt")) & own.eqNullSafe(F.col(f"{found}.cell"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    rate = F.col(f"{found}.rate")
    return keyed.join(rates, on).withColumn(mix, F.struct(f"{mix}.*", rate.alias("rate"), (draw < rate).alias("sampled"))).drop(found)


def default_dimensions(docs: DataFrame) -> dict[str, Column]:
    """Source, language and topic of a table of documents."""
    return {"source": docs["source"], "lang": docs["lang"], "topic": topic_of(whole_text(docs["text"]))}


def sample_to_targets(docs: DataFrame) -> DataFrame:
    """The sampled rows of ``docs``, with all their columns."""
    mix = free_name(docs, "mix")
    return mixed(docs, default_dimensions(docs)).filter(f"{mix}.sampled").drop(mix)


def mixture_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its cell, its sampling rate and whether it is drawn."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "source", "lang")
    return mixed(docs, default_dimensions(docs)).select("doc_id", "mix.*")
