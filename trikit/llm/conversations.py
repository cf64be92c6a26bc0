"""Repairing the structure of conversations by a Viterbi search that forgets settled edits.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user
turn and an assistant turn. Each turn may be kept, given another role or deleted, and empty
turns may be inserted; the cheapest edits win. The search reads a conversation once, in order,
and holds the best edits for each role that the repaired conversation could end in so far.

These survivors share their past in a tree of backpointers. Every edit in it counts what
points to it. As soon as all survivors descend from one edit, everything up to there is final
and leaves the tree, so only unsettled edits are held, however long a conversation is. Where
two ways cost the same, their edits since they parted are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trikit.llm.columns import SPACE

#: What an edit costs. Turns that break off in the middle of a sentence cost more if they stay.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: The initial of the last role of the repaired conversation, and which initials may follow it.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
FOLLOWS = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Edits handed to Spark at once.
BATCH = 5000

_TURN = "edit string, fault string, turn long, role string, text string"


class _Edit:
    """An edit, the one before it, those after it, and how many edits and survivors point to it."""

    __slots__ = ("after", "before", "depth", "kind", "refs", "row")

    def __init__(self, before: _Edit | None, kind: str, row: tuple | None):
        self.before, self.kind, self.row = before, kind, row
        self.after, self.refs = [], 0
        self.depth = before.depth + 1 if before else 0
        if before:
            before.after.append(self)
            before.refs += 1


def _comes_first(one: tuple, other: tuple) -> bool:
    """Whether way ``one`` costs less than ``other``, or as much and is first in the alphabet."""
    if one[0] != other[0]:
        return one[0] < other[0]
    (_, a, left), (_, b, right) = one, other
    left, right = [left], [right]
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.kind)
            a = a.before
        else:
            right.append(b.kind)
            b = b.before
    return "".join(reversed(left)) < "".join(reversed(right))


class Repair:
    """The search over one conversation: ``add`` its turns in order, then ``finish``.

    Both return the edits that have become final, as pairs of the edit and the turn that was
    added, ``None`` for an inserted one.
    """

    def __init__(self):
        self.root = _Edit(None, "", None)
        self.cost = 0
        self.survivors: dict[str, tuple[int, _Edit]] = {}
        self._survive({START: (0, self.root, "")}, None)

    def _survive(self, ways: dict[str, tuple[int, _Edit, str]], row: tuple | None) -> None:
        """Makes ``ways`` the survivors: cost, last edit in the tree and the edits after it, by last role."""

        def offer(state: str, way: tuple) -> None:
            if state not in ways or _comes_first(way, ways[state]):
                ways[state] = way

        for state in (START, SYSTEM, ASSISTANT, USER):  # a user turn may be inserted first, then its answer
            if state in ways:
                cost, last, edits = ways[state]
                offer(ASSISTANT if state == USER else USER, (cost + COSTS[INSERT], last, edits + INSERT))
        # Whatever follows these could follow an answer as well, a late system turn being deleted.
        answered = ways[ASSISTANT][0]
        ways = {s: w for s, w in ways.items() if s in ROLES or w[0] <= answered + (COSTS[DELETE] if s == START else 0)}
        old, made = self.survivors, {}
        self.survivors = {}
        for state, (cost, last, edits) in ways.items():
            for end in range(1, len(edits) + 1):
                key = (id(last), edits[end - 1])
                if key not in made:
                    made[key] = _Edit(last, edits[end - 1], row if end == 1 and row else None)
                last = made[key]
            last.refs += 1
            self.survivors[state] = cost, last
        for _, last in old.values():
            last.refs -= 1
            while not last.refs and last.before:
                last.before.after.remove(last)
                last.before.refs -= 1
                last = last.before

    def _settled(self) -> Iterator[tuple[str, tuple | None]]:
        while self.root.refs == 1 and self.root.after:
            self.root = self.root.after[0]
            self.root.before = None
            yield self.root.kind, self.root.row

    def add(self, row: tuple, role: str, fault: str | None) -> list[tuple[str, tuple | None]]:
        """Adds a turn with this ``role`` and ``fault``; ``row`` is what its edit returns."""
        ways: dict[str, tuple] = {}
        stays = fault not in (BLANK, DUPLICATE)
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (cost, last) in self.survivors.items():
            offers = [(state, COSTS[DELETE], DELETE)]
            if stays:
                offers.append((ASSISTANT if state == USER else USER, COSTS[REROLE] + extra, REROLE))
                if role[:1] and role[:1] in FOLLOWS[state]:
                    offers.append((role[:1], COSTS[KEEP] + extra, KEEP))
            for to, more, edit in offers:
                way = (cost + more, last, edit)
                if to not in ways or _comes_first(way, ways[to]):
                    ways[to] = way
        self._survive(ways, row)
        return list(self._settled())

    def finish(self) -> list[tuple[str, tuple | None]]:
        """The remaining edits; ``cost`` is then the cost of all."""
        ends = [(cost, last, "") for state, (cost, last) in self.survivors.items() if state in (START, ASSISTANT)]
        best = ends[0]
        for way in ends[1:]:
            if _comes_first(way, best):
                best = way
        self.cost, last, _ = best
        edits = []
        while last is not self.root:
            edits.append((last.kind, last.row))
            last = last.before
        return edits[::-1]


class _Conversation:
    """Repairs one conversation and counts what was wrong with it."""

    def __init__(self, conversation: object):
        self.conversation, self.search, self.state = conversation, Repair(), START
        self.counts = dict.fromkeys(("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal"), 0)
        self.last_role = self.last_turn = None

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> Iterator[tuple]:
        end = text.rstrip(SPACE)[-1:]
        fault = BLANK if not end else DUPLICATE if seen else TRUNCATED if end not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        if self.last_role is not None and self.last_role + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        if turn is not None and self.last_turn is not None and turn > self.last_turn:
            self.counts["gaps"] += turn - self.last_turn - 1
        self.last_role, self.last_turn = role[:1], turn
        return self._turns(self.search.add((fault, turn, role, text), role, fault))

    def finish(self) -> Iterator[tuple]:
        return self._turns(self.search.finish())

    def _turns(self, edits: list[tuple[str, tuple | None]]) -> Iterator[tuple]:
        """``edit, fault, turn, role, text`` of final edits, with the new roles."""
        for edit, row in edits:
            fault, turn, role, text = row or (None, None, "", "")
            if edit in (REROLE, INSERT):
                self.state = ASSISTANT if self.state == USER else USER
                role = ROLES[self.state]
            elif edit == KEEP:
                self.state = role[:1]
            yield edit, fault, turn, role, text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, Iterator[tuple], bool]]:
    """Each conversation with its next final turns, and whether these are the last."""
    now = None
    for batch in batches:
        for conversation, turn, role, text, seen in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if now is None or conversation != now.conversation:
                if now is not None:
                    yield now, now.finish(), True
                now = _Conversation(conversation)
            yield now, now.add(turn, role, text, seen), False
    if now is not None:
        yield now, now.finish(), True


def _in_order(turns: DataFrame) -> DataFrame:
    """Every conversation in one partition and in order, with ``seen`` where role and text came before."""
    plain = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), plain("role"), plain("text")).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    return rows.withColumn("seen", earlier > 1).sortWithinPartitions("conv_id", "turn", "role", "text", "seen")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _mapped(turns: DataFrame, columns: str, rows_of: Callable[[_Conversation, Iterator[tuple], bool], Iterator[tuple]]) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    kind = turns.schema["conv_id"].dataType
    types = StructType().add("conv_id", kind)
    for field in StructType.fromDDL(columns):
        types = types.add(field)
    schema = to_arrow_schema(types)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for conversation, found, last in _conversations(batches):
            rows.extend((conversation.conversation, *row) for row in rows_of(conversation, found, last))
            if len(rows) >= BATCH:
                yield _batch(rows, schema)
                rows = []
        if rows:
            yield _batch(rows, schema)

    return _in_order(turns).mapInArrow(repair, types)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, edit, fault, turn, role, text``: the cheapest edits of every conversation, in order.

    ``turns`` has ``conv_id, turn, role, text``. Turns follow ``turn``, nulls first, with ties
    ordered by role and text. A null role or text is one space, and a null ``conv_id`` is a
    conversation of its own. Turns that are blank or repeat an earlier role and text must go.
    Deleted turns are rows too, with ``edit`` ``D``. Further columns are ignored.
    """
    return _mapped(turns, _TURN, lambda conversation, found, last: found)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, and its repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns
    with that fault, and ``illegal`` neighbours whose roles cannot follow each other. ``cost`` and
    ``audit`` are the cost and the initials of the edits of :func:`repair_conversations`, and
    ``repaired_sha256`` hashes the repaired turns as lines of ``role:text``.
    """

    def report(conversation: _Conversation, found: Iterator[tuple], last: bool) -> Iterator[tuple]:
        if not hasattr(conversation, "digest"):
            conversation.digest, conversation.audit, conversation.started = hashlib.sha256(), [], False
        for edit, _, _, role, text in found:
            conversation.audit.append(edit)
            if edit != DELETE:
                conversation.digest.update(f"{chr(10) if conversation.started else ''}{role}:{text}".encode())
                conversation.started = True
        if last:
            yield *conversation.counts.values(), conversation.search.cost, "".join(conversation.audit), conversation.digest.hexdigest()

    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _mapped(turns, columns, report)
