"""Chat formatting of preference pairs.

A pair holds a chosen and a rejected conversation that start alike. The longest common prefix
of their turns is rendered once, as the prompt. What follows is rendered per side, with a
mask that marks the characters a model is trained on: the text of the assistant's turns and
the end mark after it, not the role headers and not the turns of others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trikit.llm.columns import computed_once, whole_text

HEADER = "<|{role}|>\n"
END = "<|end|>\n"
TRAINED_ROLE = "assistant"


def _header(role: Column) -> Column:
    before, after = HEADER.split("{role}")
    return F.concat(F.lit(before), role, F.lit(after))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t["role"]), t["text"], F.lit(END))), "")


def _mask(turns: Column) -> Column:
    """``start, end`` of the trained characters in the rendered turns, end exclusive."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_header(turn["role"]))
        end = start + F.length(turn["text"]) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, empty, add, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: prompt, completions and their masks.

    ``turns`` has ``pair_id, side, turn, role, text``, where ``side`` is ``chosen``,
    ``rejected``, or null for a turn that both sides share. A null role or text is empty, and
    a null ``pair_id`` is a pair of its own. Turns follow ``turn``, with ties and repeated rows
    ordered by role and text. If one side is missing or goes no further than the prefix, its
    completion is empty. A rendered pair is one row, so a pair must fit in one.
    """
    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), whole_text("text").alias("text"))
    side = lambda name: F.sort_array(F.collect_list(F.when(F.coalesce(F.col("side"), F.lit(name)) == name, turn))).alias(name)
    pairs = turns.groupBy("pair_id").agg(side("chosen"), side("rejected"))
    alike = lambda a, b: (a["role"] == b["role"]) & (a["text"] == b["text"])
    differs = F.filter(F.sequence(F.lit(0), F.size("chosen")), lambda i: ~F.coalesce(alike(F.get("chosen", i), F.get("rejected", i)), F.lit(False)))
    shared = computed_once(pairs, shared=F.array_min(differs))
    rest = lambda name: F.slice(name, F.col("shared") + 1, F.size(name)).alias(name)
    parts = shared.select("pair_id", "shared", F.slice("chosen", F.lit(1), F.col("shared")).alias("prompt"), rest("chosen"), rest("rejected"))
    return parts.select(
        "pair_id",
        F.col("shared").alias("prompt_turns"),
        _rendered(F.col("prompt")).alias("prompt"),
        _rendered(F.col("chosen")).alias("chosen"),
        _mask(F.col("chosen")).alias("chosen_mask"),
        _rendered(F.col("rejected")).alias("rejected"),
        _mask(F.col("rejected")).alias("rejected_mask"),
    )
