"""Repairs chat logs: finds faulty turns and the cheapest edits that make each conversation well formed.

A conversation is well formed when the roles' initials read ``(s?(ua)+)?``: an
optional system turn, then user and assistant in turn. Edits keep a turn (K, no
cost), give it the role that fits (R, 1), delete it (D, 2) or insert an empty one
(I, 5). Blank and repeated turns must go; a truncated turn that stays costs 5 more.

The edits are found by iterative deepening: a depth-first search tries them in
alphabetical order within a cost bound, and the bound rises until a path ends
well. That path is the cheapest, and of equal ones the first in the alphabet. A
table keeps what each failed state lacked, so none is searched twice in vain.

Turns are dealt out in order, so one conversation may spread over many tasks. A
conversation that lies inside a task is finished there. The others are cut into
pieces; each piece is searched for every role it may start and end with, a small
table per piece picks the best way through all of them, and the texts then
stream past once more.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import batches, stored, unpacked

SPACE = "\x20\x09-\x0D"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Where a repaired conversation stands: no turn yet, after system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: The turn that comes next, and the inserts that complete a conversation from there.
NEXT = (USER, USER, ASSISTANT, USER)
MISSING = (0, 2, 1, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL = {"su", "ua", "au"}
#: Turns searched together; a search goes about twice as deep.
PIECE = 64


class Turn(NamedTuple):
    """Equal turns at one place of a conversation; ``seen`` if the same role and text came before."""

    number: int | None
    role: str
    text: str
    copies: int
    seen: bool

    def blank(self) -> bool:
        return not re.search(f"[^{SPACE}]", self.text)

    def truncated(self) -> bool:
        return not re.search(f"[.!?][{SPACE}]*\\Z", self.text)


def _units(turns: list[Turn]) -> list[tuple[str | None, int, int]]:
    """What the search decides on: the initial (None: must go), how many turns, and the cost of staying."""
    units: list[tuple[str | None, int, int]] = []
    for turn in turns:
        stays = not (turn.seen or turn.blank())
        if stays:
            units.append((turn.role[:1], 1, TRUNCATED if turn.truncated() else 0))
        if turn.copies > stays:
            units.append((None, turn.copies - stays, 0))
    return units


def cheapest_edits(turns: list[Turn], start: int = START, ends: tuple[int, ...] = ENDS,
                   complete: bool = True) -> tuple[int, str] | None:
    """The least cost that leads from ``start`` to one of ``ends``, and the edits' initials.

    Without ``complete``, nothing is inserted after the last turn. None if no edits lead there.
    """
    units = _units(turns)
    if not any(end in (start, USER, ASSISTANT) or (start, end) == (START, SYSTEM) and any(
            initial == "s" for initial, _, _ in units) for end in ends):
        return None  # nothing leads back to the beginning
    rest = [0]
    for initial, count, stay in reversed(units):
        rest.append(rest[-1] + (DELETE * count if initial is None else min(DELETE, stay)))
    rest.reverse()
    lacking: dict[tuple[int, int], float] = {}

    def moves(at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        more = at < len(units)
        if more:
            initial, count, stay = units[at]
            yield "D" * count, DELETE * count, at + 1, state
        if more or complete:
            yield "I", INSERT, at, NEXT[state]
        if more and initial is not None:
            if (state, initial) in KEPT:
                yield "K", KEEP + stay, at + 1, KEPT[state, initial]
            yield "R", REROLE + stay, at + 1, NEXT[state]

    def search(at: int, state: int, left: float) -> str | None:
        if lacking.get((at, state), rest[at]) > left:
            return None
        if at == len(units) and state in ends:
            return ""
        least = math.inf
        for edit, cost, to, then in moves(at, state):
            found = search(to, then, left - cost) if cost <= left else None
            if found is not None:
                return edit + found
            least = min(least, cost + lacking.get((to, then), rest[to]))
        lacking[at, state] = least
        return None

    bound: float = rest[0]
    while (found := search(0, start, bound)) is None:
        bound = lacking[0, start]
    return int(bound), found


class Report:
    """What is known of one conversation after the turns added so far, in order."""

    def __init__(self) -> None:
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = self.numbers = 0
        self.first: int | None = None
        self.last: int | None = None
        self.initial: str | None = None
        self.state, self.audit, self.repaired = START, [], hashlib.sha256()
        self.empty = True

    def add(self, turns: list[Turn], cost: int, edits: str) -> None:
        self.cost += cost
        self.audit.append(edits)
        for turn in turns:
            self._count(turn)
        rows = (turn for turn in turns for _ in range(turn.copies))
        for edit in edits:
            turn = None if edit == "I" else next(rows)
            if edit == "D":
                continue
            self.state = KEPT[self.state, turn.role[:1]] if edit == "K" else NEXT[self.state]
            role = turn.role if edit == "K" else ROLES[self.state]
            line = f"{role}:{turn.text if turn else ''}"
            self.repaired.update((line if self.empty else "\n" + line).encode())
            self.empty = False

    def _count(self, turn: Turn) -> None:
        if turn.blank():
            self.blank += turn.copies
        else:
            self.duplicate += turn.copies - (not turn.seen)
            self.truncated += not turn.seen and turn.truncated()
        initial = turn.role[:1]
        self.illegal += turn.copies - 1 + (self.initial is not None and self.initial + initial not in LEGAL)
        self.initial = initial
        if turn.number is not None:
            self.numbers += turn.number != self.last
            self.first = turn.number if self.first is None else self.first
            self.last = turn.number

    def values(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost,
                "".join(self.audit), self.repaired.hexdigest())


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_RESULT = [("conv_id", pa.int64()), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string()),
           ("repaired_sha256", pa.string())]
_TURN = pa.struct([("number", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("copies", pa.int64()),
                   ("seen", pa.bool_())])
_FOUND = [*_RESULT, ("place", pa.int64()), ("turns", pa.list_(_TURN)), ("ways", pa.list_(pa.int64()))]
_RESULT_TYPE = f"conv_id long, {', '.join(f'{name} long' for name in COUNTS)}, audit string, repaired_sha256 string"
_FOUND_TYPE = (f"{_RESULT_TYPE}, place long, turns array<struct<number:long,role:string,text:string,"
               "copies:long,seen:boolean>>, ways array<long>")


def _ways(turns: list[Turn]) -> list[int]:
    """For each state before and after the turns: the least cost (-1: impossible), then its place in the alphabet."""
    out: list[int] = []
    for start in range(4):
        found = [cheapest_edits(turns, start, (end,), complete=False) for end in range(4)]
        order = sorted(way[1] for way in found if way)
        out += [x for way in found for x in ((way[0], order.index(way[1])) if way else (-1, 0))]
    return out


def _finish_or_cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of the conversations that lie inside this task, and pieces of all others."""

    place = TaskContext.get().partitionId() << 32

    def piece(turns: list[Turn]) -> tuple:
        nonlocal place
        place += 1
        return *(None,) * (len(_RESULT) - 1), place, [turn._asdict() for turn in turns], _ways(turns)

    def finished(turns: list[Turn]) -> tuple:
        report = Report()
        report.add(turns, *cheapest_edits(turns))
        return *report.values(), None, None, None

    def rows() -> Iterator[tuple]:
        last: tuple[int | None, list[Turn]] | None = None
        spread = True  # the task's first conversation may have begun in the one before
        for conv, lines in groupby(unpacked(parts), itemgetter(0)):
            if last:
                yield last[0], *finished(last[1])
                last = None
            turns: list[Turn] = []
            for line in lines:
                if len(turns) == PIECE:
                    yield conv, *piece(turns)
                    spread, turns = True, []
                turns.append(Turn(*line[1:]))
            if spread:
                yield conv, *piece(turns)
                spread = False
            else:
                last = conv, turns
        if last:  # it may go on in the next task
            yield last[0], *piece(last[1])

    return batches(rows(), pa.schema(_FOUND), 256)


def _choose(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """place, and the states before and after it on the best way, from pieces in backward order."""

    def rows() -> Iterator[tuple]:
        for _, pieces in groupby(unpacked(parts), itemgetter(0)):
            costs: list[float] = [INSERT * n for n in MISSING]
            places, choices = [], bytearray()
            for _, place, ways in pieces:
                options = [min((ways[8 * start + 2 * end] + costs[end], ways[8 * start + 2 * end + 1], end)
                               for end in range(4) if ways[8 * start + 2 * end] >= 0) for start in range(4)]
                costs = [cost for cost, _, _ in options]
                choices += bytes(end for _, _, end in options)
                places.append(place)
            state = START
            for i in range(len(places) - 1, -1, -1):
                end = choices[4 * i + state]
                yield places[i], state, end
                state = end

    return batches(rows(), pa.schema([("place", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))


def _join_pieces(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of conversations from their pieces in order, of which one is held at a time."""

    def rows() -> Iterator[tuple]:
        for conv, pieces in groupby(unpacked(parts, 1), itemgetter(0)):
            report = Report()
            for _, _, start, end, turns in pieces:
                turns = [Turn(**turn) for turn in turns]
                report.add(turns, *cheapest_edits(turns, start, (end,), complete=False))
            missing = MISSING[report.state]
            report.add([], INSERT * missing, "I" * missing)
            yield conv, *report.values()

    return batches(rows(), pa.schema(_RESULT))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation in ``turns`` (conv_id, turn, role, text): faults, edits and their result.

    Turns are taken by number, those without one first, equal numbers by role and
    text. A null role or text counts as one space. gaps are numbers missing
    between the least and the largest. Each turn's first fault counts: blank,
    duplicate (role and text came before), truncated (no final ``.!?``). illegal
    counts neighbours whose roles can't follow each other. cost and audit are the
    cheapest edits, repaired_sha256 the hash of their result as ``role:text`` lines.
    Conversations in ``conversations`` (conv_id) without turns get zeros and empty
    texts. A null conv_id is a conversation of its own. A role that begins with none of
    the three initials can't stay as it is. Other columns are ignored.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("number"),
                        *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
    same = F.sha2(F.concat_ws("\0", F.length("role").cast("string"), "role", "text"), 256)
    keys = ["conv_id", "number", "role", "text"]
    lines = rows.groupBy(*keys).agg(F.count("*").alias("copies")).withColumn("same", same)
    again = (rows.select("conv_id", "number", same.alias("same")).groupBy("conv_id", "same")
             .agg(F.min(F.struct("number")).alias("first"), F.count("*").alias("n")).where("n > 1")
             .select(F.col("conv_id").alias("in_conv"), F.col("same").alias("as"), "first"))
    marked = lines.join(again, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("same") == F.col("as")), "left")
    seen = F.col("first").isNotNull() & ~F.col("first.number").eqNullSafe(F.col("number"))
    found = stored(marked.select(*keys, "copies", seen.alias("seen"))
                   .repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .mapInArrow(_finish_or_cut, _FOUND_TYPE), "conversation_repair")
    pieces = found.where("place is not null")
    chosen = (pieces.select("conv_id", "place", "ways").repartition("conv_id")
              .sortWithinPartitions("conv_id", F.desc("place")).mapInArrow(_choose, "place long, start int, end int"))
    joined = (pieces.select("conv_id", "place", "turns").join(chosen, "place")
              .select("conv_id", "place", "start", "end", "turns").repartition("conv_id")
              .sortWithinPartitions("conv_id", "place").mapInArrow(_join_pieces, _RESULT_TYPE))
    names = [name for name, _ in _RESULT]
    results = found.where("place is null").select(names).union(joined)
    if conversations is None:
        return results
    every = conversations.select(F.col("conv_id").cast("long").alias("every")).distinct()
    return every.join(results, F.col("every").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("every").alias("conv_id"), *[F.coalesce(name, F.lit(0)).alias(name) for name in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
