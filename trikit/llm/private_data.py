"""Personal data in texts, found by weak supervision.

Four kinds of spans have exact definitions and are always reported. Looser patterns propose
more candidates. Three labelers vote on every span: its format, a gazetteer and the words
before it, each for, against or not at all. Expectation-maximisation estimates from the votes
alone how reliable each labeler is and how likely each combination of votes means personal
data. A logistic regression trained on these likelihoods then decides about the candidates.
Only counts of vote combinations leave the tasks, never a text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trikit.functions.lineage import materialize
from trikit.llm.columns import computed_once, whole_text
from trikit.sources.tables import read_table


@dataclass(frozen=True)
class Kind:
    """A kind of span. Its pattern is only searched in texts that match ``cue``.

    Patterns never give back what a repetition has taken, so that long runs of characters
    cost linear time. A match may only start inside such a run where the last match ended.
    """

    name: str
    cue: str
    pattern: str


EXACT = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Kind("card", "[0-9]{2}|[0-9][ -][0-9]", r"[0-9](?:[\x20-]?+[0-9])++"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
]

CANDIDATES = [
    Kind("spelled_email", r"(?i)\bat\b", r"(?i)(?<![A-Z0-9._%+-])[A-Z0-9._%+-]{1,64}+ [\[(]?at[\])]? [A-Z0-9-]{1,63}+ [\[(]?dot[\])]? [A-Z]{2,12}"),
    Kind("local_phone", "[0-9]{3}", r"(?<![0-9+.-])(?:\(?[0-9]{3,4}\)?[ .-])?[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
    Kind("national_id", "-[0-9]{2}-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    Kind("name", r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\b", r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\b\.? \p{Lu}\p{L}{1,30}+(?: \p{Lu}\p{L}{1,30}+)?"),
    Kind("handle", "@", r"(?<![\w.@])@[A-Za-z0-9_]{3,30}+(?![\w@]|\.\w)"),
]

KINDS = [kind.name for kind in EXACT + CANDIDATES]

#: Matches whose spans are gathered together.
CHUNK = 400

#: Characters before a span that the context labeler reads.
CONTEXT = 40

#: Words that speak for and against personal data when they stand before a span.
CONTEXT_FOR = r"(?i)\b(?:call|phone|tel|mobile|fax|contact|e-?mail|write|reach|card|visa|account|address|born|ssn|name|signed|dear)\b"
CONTEXT_AGAINST = r"(?i)\b(?:version|release|isbn|issn|page|chapter|section|figure|table|order|item|total|rfc|port)\b"

#: Endings and names that speak for personal data, and values reserved for other uses.
KNOWN_FOR = r"(?i)[@.](?:com|org|net|edu|gov|de|fr|es|uk|info)$|\b(?:anna|james|john|maria|marie|mary|michael|pierre|thomas|jose|juan|peter|paul)\b|^\+(?:1|33|34|44|49)\b"
KNOWN_AGAINST = r"(?i)^(?:127|10|0|192\.168)\.|\b(?:support|info|admin|noreply|webmaster)\b|^([0-9])[ .-]?(?:\1[ .-]?)+$|123-?4567"

LABELERS = ["format", "gazetteer", "context"]

#: Expectation-maximisation ends when the share of personal data moves by less than this.
TOLERANCE = 1e-4
MAX_ROUNDS = 30


def _valid(kind: str, surface: Column) -> Column:
    digits = F.regexp_replace(surface, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return surface.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _found(text: Column, kind: Kind) -> Column:
    """``at`` (first character, from 0), ``to`` (exclusive), ``kind`` (its number) and ``surface`` of each match."""
    number = KINDS.index(kind.name)
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("surface"))
    none = F.array().cast("array<struct<at:int,kind:int,to:int,surface:string>>")

    def add(state: Column, piece: Column) -> Column:
        at = state["at"] + F.length(piece["gap"])
        to = at + F.coalesce(F.length(piece["surface"]), F.lit(0))
        span = F.struct(at.alias("at"), F.lit(number).alias("kind"), to.alias("to"), piece["surface"].alias("surface"))
        found = piece["surface"].isNotNull() & _valid(kind.name, piece["surface"])
        return F.struct(to.alias("at"), F.when(found, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def add_chunk(state: Column, chunk: Column) -> Column:
        start = F.struct(state["at"].alias("at"), none.alias("spans"))
        return F.aggregate(chunk, start, add, lambda own: F.struct(own["at"].alias("at"), F.concat(state["spans"], own["spans"]).alias("spans")))

    def spans(pieces: Column) -> Column:
        # Every addition copies the spans before it, so they are gathered in chunks first.
        chunks = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(CHUNK)), lambda first: F.slice(pieces, first, F.lit(CHUNK)))
        return F.aggregate(chunks, F.struct(F.lit(0).alias("at"), none.alias("spans")), add_chunk, lambda state: state["spans"])

    # As the element of an array, the pieces are computed once for all their uses.
    return F.when(text.rlike(kind.cue), F.transform(F.array(pieces), spans)[0]).otherwise(none)


def _vote(yes: Column, no: Column) -> Column:
    """2 for, 1 against, 0 for no vote."""
    return F.when(no, 1).when(yes, 2).otherwise(0)


def _votes(text: Column, span: Column) -> Column:
    before = F.substring(text, F.greatest(span["at"] - CONTEXT + 1, F.lit(1)), F.least(span["at"], F.lit(CONTEXT)))
    surface, exact = span["surface"], span["kind"] < len(EXACT)
    votes = {
        "format": _vote(exact | surface.rlike(r"^\(|@|^\p{L}+\. "), surface.rlike(r"^(?:19|20)[0-9]{2}[ .-](?:19|20)?[0-9]{2}$|^000")),
        "gazetteer": _vote(surface.rlike(KNOWN_FOR), surface.rlike(KNOWN_AGAINST)),
        "context": _vote(before.rlike(CONTEXT_FOR), before.rlike(CONTEXT_AGAINST)),
    }
    return F.struct(span["at"].alias("at"), span["kind"].alias("kind"), span["to"].alias("to"), *[votes[name].alias(name) for name in LABELERS])


def vote_likelihoods(patterns: DataFrame) -> DataFrame:
    """``patterns`` with ``likelihood``, the estimated probability that its spans are personal data.

    ``patterns`` has the votes of the labelers and ``n``, the number of spans with them. Each
    labeler is taken to vote independently, with its own rates for the two classes.
    """
    count = lambda name, vote: F.when(F.col(name) == vote, 1).otherwise(0)
    score = sum((count(name, 2) - count(name, 1) for name in LABELERS), F.lit(0))
    likelihood, share = 1 / (1 + F.exp(-score.cast("double") - 0.5)), None
    for _ in range(MAX_ROUNDS):
        yes, no = likelihood * F.col("n"), (1 - likelihood) * F.col("n")
        sums = {"yes": F.sum(yes), "no": F.sum(no)}
        for name in LABELERS:
            for vote in range(3):
                sums |= {f"{name}_{vote}_{side}": F.sum(F.when(F.col(name) == vote, part).otherwise(0.0)) for side, part in (("yes", yes), ("no", no))}
        found = patterns.agg(*[value.alias(name) for name, value in sums.items()]).first()
        total = (found["yes"] or 0.0) + (found["no"] or 0.0)
        if not total:
            break
        rate = lambda name, vote, side: (found[f"{name}_{vote}_{side}"] + 1) / (found[side] + 3)
        odds = F.lit((found["yes"] + 1) / (found["no"] + 1))
        for name in LABELERS:
            odds = odds * F.element_at(F.array(*[F.lit(rate(name, vote, "yes") / rate(name, vote, "no")) for vote in range(3)]), F.col(name) + 1)
        likelihood, before, share = odds / (1 + odds), share, found["yes"] / total
        if before is not None and abs(before - share) < TOLERANCE:
            break
    return patterns.withColumn("likelihood", likelihood)


def _features(span=F.col) -> dict[str, Column]:
    """Indicators of the kind and the votes of a span."""
    found = {f"kind_{number}": span("kind") == number for number in range(len(KINDS))}
    return found | {f"{name}_{vote}": span(name) == vote for name in LABELERS for vote in (1, 2)}


def train_span_classifier(spans: DataFrame) -> dict[str, float]:
    """Weights of a logistic regression over the features of a span, and its ``intercept``.

    ``spans`` has one row per span with ``kind`` and the votes. No spans give no weights.
    """
    patterns = materialize(spans.groupBy("kind", *LABELERS).agg(F.count("*").alias("n")))
    if patterns.isEmpty():
        return {"intercept": 0.0}
    features = _features()
    side = lambda label, share: F.struct(F.lit(label).alias("label"), (F.col("n") * share).alias("weight"))
    labels = F.array(side(1.0, F.col("likelihood")), side(0.0, 1 - F.col("likelihood")))
    rows = vote_likelihoods(patterns).select(*[value.cast("double").alias(name) for name, value in features.items()], F.inline(labels))
    rows = materialize(VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).select("features", "label", "weight"))
    model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30, standardization=False).fit(rows)
    return dict(zip(features, map(float, model.coefficients), strict=True)) | {"intercept": float(model.intercept)}


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["at"] < span["to"]) & (span["at"] < other["to"]))


def private_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, exact, added`` of every row: arrays of ``at, kind, to`` ordered by place.

    ``kind`` numbers ``KINDS``. Added spans never overlap exact ones.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    found = computed_once(texts, **{kind.name: _found(F.col("text"), kind) for kind in EXACT + CANDIDATES})
    together = lambda kinds: F.array_sort(F.concat(*[F.col(kind.name) for kind in kinds]))
    split = found.select("doc_id", "text", together(EXACT).alias("exact"), together(CANDIDATES).alias("others"))
    voted = materialize(split.select("doc_id", *[F.transform(name, lambda span: _votes(F.col("text"), span)).alias(name) for name in ("exact", "others")]))
    weights = train_span_classifier(voted.select(F.inline(F.concat("exact", "others"))))
    score = lambda span: reduce(
        Column.__add__, [F.when(value, F.lit(weights.get(name, 0.0))).otherwise(0.0) for name, value in _features(lambda name: span[name]).items()], F.lit(weights["intercept"])
    )
    added = F.filter("others", lambda span: (score(span) > 0) & ~_overlaps(span, F.col("exact")))
    place = lambda spans: F.transform(spans, lambda s: F.struct(s["at"].alias("at"), s["kind"].alias("kind"), s["to"].alias("to")))
    return voted.select("doc_id", place(F.col("exact")).alias("exact"), place(added).alias("added"))


def spans_text(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of each span, by start and then by kind, joined with commas."""
    name = lambda span: F.element_at(F.array(*[F.lit(kind) for kind in kinds]), span["kind"] + 1)
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", name(s), s["at"], s["to"])), ",")


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the exact kinds in every document, a digest of their places, and all spans."""
    found = private_spans(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    counts = [F.size(F.array_remove(F.transform("exact", lambda s: F.when(s["kind"] == number, 1).otherwise(0)), 0)).cast("long").alias(f"n_{kind.name}") for number, kind in enumerate(EXACT)]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("exact"), KINDS), 256).alias("base_sha256"), spans_text(F.concat("exact", "added"), KINDS).alias("spans"))
