"""Line deduplication by log templates.

Lines are sorted into a tree of fixed depth: first by their number of words, then by their
leading words. Words with a digit count as variable from the start. Inside a leaf, a word is
constant where enough lines have it in the same place, and variable otherwise. A line with
its variable words masked is its template. Templates that recur across different texts are
boilerplate, and their lines are dropped from every document.

Most leaves hold lines of few texts and are settled by counting leaf hashes alone. All counts
are combined before they are shuffled, so a line that a third of the corpus shares is a few
rows. Nothing depends on the order of lines, unlike in a parser that reads a stream. Leaves,
lines and hits grow with the corpus, so they are always shuffled and never sent to all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trikit.functions.lineage import materialize
from trikit.llm.columns import computed_once, free_name, whole_text, words
from trikit.llm.storage import stored
from trikit.sources.tables import read_table

#: Levels of the tree below the number of words.
LEADING_WORDS = 3

#: A template is boilerplate when so many different texts have it.
MIN_TEXTS = 5

#: Lines of so many words do not recur by chance, so fewer texts are enough for them.
LONG_LINE = 20
MIN_LONG_TEXTS = 2

#: Words of a template that must be constant, in percent, also without the leading words.
MIN_CONSTANT = 60

#: Size of the sketches that count different texts; they are exact for up to about 90 texts.
SKETCH_BITS = 10

VARIABLE = "<*>"


def _masked(line: Column) -> Column:
    mask = lambda word: F.when(word.rlike("[0-9]"), F.lit(VARIABLE)).otherwise(word)
    return F.when(line.rlike("[0-9]"), F.transform(words(line), mask)).otherwise(words(line))


def _lines(docs: DataFrame, text_column: str) -> DataFrame:
    """``text_hash, at, text``: every line of a text with its place."""
    # The hash comes first, since Spark would otherwise compute it again for every line.
    texts = docs.select(whole_text(text_column).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    return texts.select("text_hash", F.posexplode(F.split("text", "\n")).alias("at", "text"))


def _placed(lines: DataFrame) -> DataFrame:
    """Adds ``words``, ``leaf`` and ``line``: the masked words, and hashes of their path and of all of them."""
    masked = computed_once(lines, words=_masked(F.col("text"))).filter(F.size("words") > 0)
    path = [F.get("words", F.lit(i)) for i in range(LEADING_WORDS)]
    return masked.withColumns({"leaf": F.xxhash64(F.size("words"), *path), "line": F.xxhash64("words")})


def _fewest(min_texts: int) -> Column:
    """In how many texts a line with these ``words`` must recur at least."""
    return F.when(F.size("words") >= LONG_LINE, F.least(F.lit(MIN_LONG_TEXTS), F.lit(min_texts))).otherwise(min_texts)


def crowded_lines(lines: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """``text_hash, at, text, leaf, line`` of the lines in leaves with enough different texts.

    No other line can recur. Leaves are counted by hashes alone.
    """
    placed = _placed(lines)
    per_leaf = placed.select("leaf", _fewest(min_texts).alias("fewest"), "text_hash").distinct().groupBy("leaf", "fewest").count()
    leaves = stored(per_leaf.filter(F.col("count") >= F.col("fewest")).select("leaf").distinct())
    return stored(placed.select("text_hash", "at", "text", "leaf", "line").join(leaves.hint("merge"), "leaf"))


def _distinct_lines(crowded: DataFrame) -> DataFrame:
    """``leaf, line, texts, sketch, words``: every different line once, with the texts that hold it.

    Texts are counted by hashes, so the words of a line travel once and not once per text.
    """
    places = crowded.select("leaf", "line", "text_hash").distinct()
    counted = places.groupBy("leaf", "line").agg(F.count("*").alias("texts"), F.hll_sketch_agg("text_hash", SKETCH_BITS).alias("sketch"))
    texts = crowded.groupBy("leaf", "line").agg(F.first("text").alias("text"))
    return stored(counted.join(texts.hint("merge"), ["leaf", "line"]).withColumn("words", _masked(F.col("text"))).drop("text"))


def recurring_lines(crowded: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """``leaf, line`` of the lines whose template recurs in enough different texts.

    That is ``min_texts``, or ``MIN_LONG_TEXTS`` for long lines. Long lines are masked for both
    numbers, so a word that only a few of them share can count as constant or as variable.
    """
    distinct = _distinct_lines(crowded)
    fixed = F.filter("words", lambda w: w != VARIABLE)
    # All lines of a leaf share the leading words, and a number says nothing against a template.
    own = F.filter(F.slice("words", LEADING_WORDS + 1, F.greatest(F.size("words"), F.lit(1))), lambda w: w != VARIABLE)
    sized = distinct.withColumns({"fewest": _fewest(min_texts), "size": F.size("words"), "own_size": F.size(own)})
    # A line that recurs often enough as it is has only constant words under both numbers of
    # texts, so no word of it needs to be looked up.
    sized = sized.withColumn("recurs", (F.col("texts") >= min_texts) & (100 * F.size(fixed) >= MIN_CONSTANT * F.col("size")))
    repeated = sized.filter("recurs").select("leaf", "line")

    placed = sized.select("leaf", "line", "texts", "fewest", "recurs", F.posexplode("words").alias("at", "word")).filter(F.col("word") != VARIABLE)
    placed = placed.withColumn("key", F.xxhash64("leaf", "at", "word"))
    shared = placed.groupBy("key").agg(F.sum("texts").alias("n"), F.max("fewest").alias("fewest"), F.min("recurs").alias("recurs"))
    # Words that only such lines have are of no use to others.
    shared = materialize(shared.filter((F.col("n") >= F.col("fewest")) & ~F.col("recurs")).select("key", "n"))
    # A word is known by the hash of its leaf, place and letters, and those that no other line has stay behind.
    word = F.struct("key", "n", "own")
    found = placed.filter("NOT recurs").select("line", (F.col("at") >= LEADING_WORDS).alias("own"), "key").join(shared.hint("merge"), "key")
    found = found.groupBy("line").agg(F.array_sort(F.collect_list(word)).alias("found"))
    kept = sized.filter("NOT recurs").select("leaf", "line", "fewest", "size", "own_size", "sketch").join(found.hint("merge"), "line")
    kept = kept.select("*", F.explode(F.array_distinct(F.array("fewest", F.lit(min_texts)))).alias("needed"))
    kept = kept.withColumn("constant", F.filter("found", lambda w: w["n"] >= F.col("needed")))
    enough = lambda words, size: 100 * F.size(words) >= MIN_CONSTANT * F.col(size)
    masked = kept.filter(enough(F.col("constant"), "size") & enough(F.filter("constant", lambda w: w["own"]), "own_size"))
    templates = materialize(masked.select("leaf", "line", "needed", "sketch", F.xxhash64(F.col("constant.key")).alias("template")))
    # One text can hold several lines of a template, so their texts are united, not added up.
    texts = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    common = templates.groupBy("leaf", "needed", "template").agg(texts.alias("n"))
    common = common.filter(F.col("n") >= F.col("needed")).drop("n")
    varied = templates.join(common, ["leaf", "needed", "template"]).select("leaf", "line").distinct()
    return repeated.unionByName(varied)


def drop_recurring_lines(docs: DataFrame, text_column: str = "text", min_texts: int = MIN_TEXTS) -> DataFrame:
    """``docs`` with its text cleared of recurring lines, and ``dropped_lines``, their number.

    A column of that name in ``docs`` is replaced. Blank lines stay, an empty text stays empty
    and a null text null. Exact copies of a text count as one text and lose the same lines. A
    text is known by its hash, so it does not matter how ``docs`` is split when it is read again.
    """
    crowded = crowded_lines(_lines(docs, text_column), min_texts)
    boilerplate = stored(recurring_lines(crowded, min_texts))
    found = crowded.select("text_hash", "at", "leaf", "line").join(boilerplate.hint("merge"), ["leaf", "line"]).select("text_hash", "at").distinct()
    text_hash, dropped, all_lines = (free_name(docs, name) for name in ("text_hash", "dropped", "all_lines"))
    hits = stored(found.groupBy(F.col("text_hash").alias(text_hash)).agg(F.collect_list("at").alias(dropped)))
    joined = docs.withColumn(text_hash, F.xxhash64(whole_text(text_column))).join(hits.hint("merge"), text_hash, "left")
    split = computed_once(joined, **{all_lines: F.when(F.col(dropped).isNotNull(), F.split(text_column, "\n"))})
    stay = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col(dropped))
    text = F.array_join(F.transform(stay, lambda at: F.get(all_lines, at)), "\n")
    columns = [F.coalesce(text, F.col(text_column)).alias(c) if c == text_column else F.col(c) for c in docs.columns if c.lower() != "dropped_lines"]
    return split.select(*columns, F.when(F.col(dropped).isNull(), 0).otherwise(F.size(dropped)).cast("long").alias("dropped_lines"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents", "doc_id", "text"))
