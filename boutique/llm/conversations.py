"""Repair the structure of chat conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn.
Blank turns and repeats have to go; other turns may be kept (K), given the role that fits (R) or
deleted (D), and empty turns may be inserted (I).  Iterative-deepening A* finds the edits: a
depth-first search that tries edits in ASCII order under a rising cost bound, with a table of the
states that have failed, so the first accepted path is the cheapest one and comes first in ASCII order.

A conversation streams through one task in the order of its turns and is searched a few turns at a
time.  For every role that the last turn may have, the cheapest edits so far are carried along; they
soon agree on all earlier turns, which are then given out.  Memory is thus bounded for a conversation
of any length.  One task reads a whole conversation because a digest of it can only be fed in order.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = frozenset(".!?")
MUST_GO = frozenset({"blank", "duplicate"})
LEGAL_NEIGHBOURS = frozenset({"su", "ua", "au"})
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

# What a repaired conversation may end with so far, and the role that follows if a turn has to fit.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = "", "s", "u", "a"
_FITTING = {_NOTHING: "user", _SYSTEM: "user", _USER: "assistant", _ASSISTANT: "user"}
_FOLLOWS = {"s": (_NOTHING,), "u": (_NOTHING, _SYSTEM, _ASSISTANT), "a": (_USER,)}
_COMPLETE = (_NOTHING, _ASSISTANT)

# Turns that are searched at once, and turns held at most before they are.
_SEARCHED, _HELD = 12, 1000
# From any end of the turns so far, the rest can be repaired for at most this much more than from another.
_DETOUR = 5

_REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()),
                       ("role", pa.string()), ("text", pa.string())])
_FINDINGS = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in
                                                  ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                       ("audit", pa.string()), ("repaired_sha256", pa.string())])


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """What becomes of a turn; a deleted one has no role and text."""

    kind: str
    cost: int
    role: str | None = None
    text: str | None = None


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: tuple[tuple[str, bool], ...], before: str, ends: tuple[str, ...], last: bool) -> tuple[int, str, str] | None:
    """Cost, edits and reached end for turns, given as role initial and whether the text breaks off.

    `before` is the initial of the role before them.  Turns may be inserted after them only if they
    are the `last`.  None if no end is reachable.
    """
    # Every turn that breaks off costs something, kept or not.
    least = [sum(broken for _, broken in turns[i:]) * TRUNCATED for i in range(len(turns) + 1)]
    failed: dict[tuple[int, str], int] = {}

    def search(at: int, state: str, budget: int) -> tuple[str, str] | None:
        if at == len(turns) and state in ends:
            return "", state
        if failed.get((at, state), -1) >= budget:
            return None
        fitting = _FITTING[state][0]
        moves = []
        if at < len(turns):
            initial, broken = turns[at]
            moves.append(("D", DELETE, at + 1, state))
        if at < len(turns) or last:
            moves.append(("I", INSERT, at, fitting))
        if at < len(turns):
            if state in _FOLLOWS.get(initial, ()):
                moves.append(("K", broken * TRUNCATED, at + 1, initial))
            moves.append(("R", REROLE + broken * TRUNCATED, at + 1, fitting))
        for edit, cost, next_at, next_state in moves:
            if cost + least[next_at] <= budget:
                rest = search(next_at, next_state, budget - cost)
                if rest is not None:
                    return edit + rest[0], rest[1]
        failed[at, state] = budget
        return None

    for bound in range(least[0], DELETE * len(turns) + 2 * INSERT + 1):
        found = search(0, before, bound)
        if found is not None:
            return bound, *found
    return None


def _applied(turns: list[Turn], edits: str, before: str) -> Iterator[Edit]:
    """The edits in full, deletions of blank and repeated turns included."""
    state, kinds = before, iter(edits)
    for turn in turns:
        kind = "D" if turn.fault in MUST_GO else next(kinds)
        while kind == "I":
            yield Edit(kind, INSERT, _FITTING[state], "")
            state, kind = _FITTING[state][0], next(kinds)
        if kind == "D":
            yield Edit(kind, DELETE)
            continue
        role = turn.role if kind == "K" else _FITTING[state]
        state = role[0]
        yield Edit(kind, REROLE * (kind == "R") + TRUNCATED * (turn.fault == "truncated"), role, turn.text)
    for kind in kinds:
        yield Edit(kind, INSERT, _FITTING[state], "")
        state = _FITTING[state][0]


def _blocks(turns: Iterable[Turn]) -> Iterator[tuple[list[Turn], bool]]:
    """Turns to search at once, and whether they are the conversation's last."""
    block, searched = [], 0
    for turn in turns:
        if searched == _SEARCHED or len(block) == _HELD:
            yield block, False
            block, searched = [], 0
        if turn.fault in MUST_GO:
            turn = turn._replace(text="")
        else:
            searched += 1
        block.append(turn)
    yield block, True


def edited(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits of a conversation, in order."""
    settled = _NOTHING
    waiting: list[list[Turn]] = []
    # Cost and (edits, reached end) per waiting block, for each end of the turns so far.
    paths: dict[str, tuple[int, tuple[tuple[str, str], ...]]] = {_NOTHING: (0, ())}
    for block, last in _blocks(turns):
        waiting.append(block)
        searched = tuple((turn.role[:1] if turn.role[:1] in _FOLLOWS else "?", turn.fault == "truncated")
                         for turn in block if turn.fault not in MUST_GO)
        extended: dict[str, tuple[int, tuple[tuple[str, str], ...]]] = {}
        for state, (cost, steps) in paths.items():
            # Once there is a user or assistant turn, the turns can't end with anything else.
            reachable = _FITTING if state in (_NOTHING, _SYSTEM) else (_USER, _ASSISTANT)
            for ends in [_COMPLETE] if last else [(end,) for end in reachable]:
                found = cheapest_edits(searched, state, ends, last)
                if found is not None:
                    path = cost + found[0], (*steps, found[1:])
                    extended[ends[0]] = min(path, extended.get(ends[0], path))
        cheapest = min(cost for cost, _ in extended.values())
        paths = {state: path for state, path in extended.items() if path[0] <= cheapest + _DETOUR}
        while waiting and len({steps[0] for _, steps in paths.values()}) == 1:
            edits, end = next(iter(paths.values()))[1][0]
            yield from _applied(waiting.pop(0), edits, settled)
            settled = end
            paths = {state: (cost, steps[1:]) for state, (cost, steps) in paths.items()}


class Findings:
    """What is wrong with a conversation, noted while its turns pass."""

    def __init__(self) -> None:
        self.faults: Counter[str | None] = Counter()
        self.illegal = self.distinct = 0
        self.first: int | None = None
        self.latest: int | None = None
        self._initial: str | None = None

    def noting(self, turns: Iterable[Turn]) -> Iterator[Turn]:
        for turn in turns:
            self.faults[turn.fault] += 1
            initial = turn.role[:1]
            self.illegal += self._initial is not None and self._initial + initial not in LEGAL_NEIGHBOURS
            self._initial = initial
            if turn.turn is not None and turn.turn != self.latest:
                self.first = turn.turn if self.first is None else self.first
                self.latest = turn.turn
                self.distinct += 1
            yield turn

    def gaps(self) -> int:
        return 0 if self.first is None else self.latest - self.first + 1 - self.distinct


def _fault(text: str, repeated: bool) -> str | None:
    written = text.rstrip(SPACE)
    if not written:
        return "blank"
    if repeated:
        return "duplicate"
    return None if written[-1] in SENTENCE_ENDS else "truncated"


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[Turn]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (Turn(turn, role, text, _fault(text, repeated)) for _, turn, role, text, repeated in turns)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, 5000):
        columns = zip(*part, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, schema.types, strict=True)], schema=schema)


def _in_order(conversations: DataFrame) -> DataFrame:
    """Whole conversations in one partition each, by turn, with a mark on turns that repeat an earlier one."""
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                 F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                                 F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = turns.withColumn("repeated", F.row_number().over(same) > 1)
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The turns of all conversations after the cheapest edits that give them a sound structure.

    Takes `conv_id`, `turn`, `role` and `text`; other columns are ignored.  Turns are taken by number,
    those without one first, and those that share one by role and text.  A missing role fits nowhere,
    a missing text is blank, and turns without a conversation id form one conversation.  A repeated
    row is a repeat like any other.  Returns `conv_id`, `position` (from 0), `edit` (K, R or I), `role` and
    `text`; a conversation of which nothing is left has no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, position, edit.kind, edit.role, edit.text)
                for conv_id, turns in _conversations(batches)
                for position, edit in enumerate(edit for edit in edited(turns) if edit.kind != "D"))
        yield from _batches(rows, _REPAIRED)

    return _in_order(conversations).mapInArrow(run, from_arrow_schema(_REPAIRED))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the edits that `repair_conversations` makes.

    Takes the same columns and reads them the same way.  Returns per `conv_id`: `gaps` (turn numbers
    missing between the first and the last), `blank`, `duplicate` and `truncated` (turns by their first
    fault), `illegal` (neighbouring roles that mustn't follow each other), `cost` and `audit` (the edits) and
    `repaired_sha256`, a digest of the repaired turns as lines of `role:text`.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in _conversations(batches):
            findings, digest, audit, cost, between = Findings(), hashlib.sha256(), [], 0, ""
            for edit in edited(findings.noting(turns)):
                audit.append(edit.kind)
                cost += edit.cost
                if edit.kind != "D":
                    digest.update(f"{between}{edit.role}:{edit.text}".encode())
                    between = "\n"
            faults = findings.faults
            yield (conv_id, findings.gaps(), faults["blank"], faults["duplicate"], faults["truncated"],
                   findings.illegal, cost, "".join(audit), digest.hexdigest())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(rows(batches), _FINDINGS)

    return _in_order(conversations).mapInArrow(run, from_arrow_schema(_FINDINGS))
