"""Column helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: the space and the control characters tab to carriage return.
SPACE = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"


def whole_text(column: str | Column = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("string")


def words(text: Column) -> Column:
    """Maximal runs of characters other than white space, in order.

    Plain replacement and splitting at one character avoid a regular expression.
    """
    for space in SPACE[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def occurrences(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among these ASCII ``characters``."""
    counts = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters]
    return sum(counts[1:], counts[0])


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns that later expressions read but never recompute.

    The optimizer copies a plain projection into every expression that refers to it, and a
    lambda function evaluates such a copy for each array element. A one-row generator keeps
    the values in the row instead.
    """
    packed = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
