"""Repair of broken conversations with as few changes as possible.

A sound conversation is empty, or has pairs of a user's and an assistant's turn, perhaps after one system
turn. Turns are kept, given another role or deleted, and empty turns are put in. Conversations stream
through the workers in order of their turns, last turn first. What the rest of a conversation costs depends
only on the kind of the turn before it, so four costs are carried along, and four letters a turn tell
afterwards which change was cheapest. Giant conversations keep those letters and their turns on disk.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters of a conversation's turns that a worker holds in memory.
CHARS_IN_MEMORY = 32_000_000

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

# Kinds of turn that a repaired turn can follow: none, a system's, a user's, an assistant's. For each, the
# role that may be made to follow, with the kind that it is itself.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
IMPOSSIBLE = 1_000

TURN_SCHEMA = "conv_id long, turn long, role string, text string, fault string, edit string, new_role string"
_INPUT = ["conv_id", "turn", "role", "text", "fault"]


def _with_insertions(costs: list[int]) -> list[int]:
    """Costs after each kind of turn if empty turns may be put in first."""
    for _ in range(2):
        costs = [min(cost, INSERT_COST + costs[FOLLOWING[kind][1]]) for kind, cost in enumerate(costs)]
    return costs


#: What it costs to end after each kind of turn.
END_COSTS = tuple(_with_insertions([0, IMPOSSIBLE, IMPOSSIBLE, 0]))


def _kept_as(kind: int, initial: str) -> int | None:
    """The kind of a turn whose role stays, or None if it may not follow a turn of ``kind``."""
    if kind == START and initial == "s":
        return SYSTEM
    role, following = FOLLOWING[kind]
    return following if role[0] == initial else None


def _step(costs: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], str]:
    """Costs from a turn on, by the kind before it, given those after it; and the edit to choose for each
    kind. Of equally cheap ones the first in the alphabet is chosen, which gives the first of all
    cheapest sequences of edits."""
    extra = TRUNCATED_COST if fault == "truncated" else 0
    options = []
    for kind in range(4):
        edits = {DELETE: DELETE_COST + costs[kind]}
        if fault not in ("blank", "duplicate"):
            edits[REROLE] = REROLE_COST + extra + costs[FOLLOWING[kind][1]]
            kept = _kept_as(kind, initial)
            if kept is not None:
                edits[KEEP] = extra + costs[kept]
        options.append(edits)
    best = _with_insertions([min(edits.values()) for edits in options])
    for kind, edits in enumerate(options):
        edits[INSERT] = INSERT_COST + best[FOLLOWING[kind][1]]
    return tuple(best), "".join(min(e for e in edits if edits[e] == cost) for edits, cost in zip(options, best))


class _Steps(dict):
    """Results of ``_step`` by the differences of the four costs, of which there are only a few."""

    def __missing__(self, key):
        costs, initial, fault = key
        best, edits = _step(costs, initial, fault)
        lowest = min(best)
        value = self[key] = (tuple(cost - lowest for cost in best), edits)
        return value


class _Stack:
    """Blocks that come back last one first; all but the latest go to a file of the running task once they
    are large. A task that is run again starts without them."""

    def __init__(self):
        self._file, self._places, self._blocks, self._chars = None, [], [], 0

    def push(self, block: list[tuple], chars: int) -> None:
        self._blocks.append(block)
        self._chars += chars
        if self._chars > CHARS_IN_MEMORY:
            self._file = self._file or tempfile.TemporaryFile()
            for held in self._blocks:
                self._places.append(self._file.seek(0, 2))
                pickle.dump(held, self._file)
            self._blocks, self._chars = [], 0

    def pop_all(self) -> Iterator[list[tuple]]:
        yield from reversed(self._blocks)
        for place in reversed(self._places):
            self._file.seek(place)
            yield pickle.load(self._file)


def _edited(conv_id: int | None, stack: _Stack) -> Iterator[tuple]:
    """The turns of one conversation from its first on, each with its edit."""
    kind = START

    def inserted() -> tuple:
        return conv_id, None, None, "", None, INSERT, FOLLOWING[kind][0]

    for block in stack.pop_all():
        for row, edits in reversed(block):
            while edits[kind] == INSERT:
                yield inserted()
                kind = FOLLOWING[kind][1]
            edit, role = edits[kind], None
            if edit == KEEP:
                role, kind = row[2], _kept_as(kind, (row[2] or "")[:1])
            elif edit == REROLE:
                role, kind = FOLLOWING[kind]
            yield *row, edit, role
    while kind in (SYSTEM, USER):
        yield inserted()
        kind = FOLLOWING[kind][1]


def _repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edit conversations whose turns come last one first, in blocks that may part them anywhere."""
    steps = _Steps()
    current, costs, stack = None, END_COSTS, None
    done: list[tuple] = []
    chars = 0

    def frame() -> pd.DataFrame:
        columns = [*_INPUT, "edit", "new_role"]
        return pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64", "turn": "Int64"})

    def close() -> Iterator[pd.DataFrame]:
        nonlocal done, chars
        for row in _edited(current, stack):
            done.append(row)
            chars += len(row[3] or "")
            if len(done) >= 10_000 or chars > CHARS_IN_MEMORY:
                yield frame()
                done, chars = [], 0

    for data in frames:
        columns = [data[name].astype(object).where(data[name].notna(), None) for name in _INPUT]
        for conv_id, rows in groupby(zip(*columns), itemgetter(0)):
            if stack is None or conv_id != current:
                if stack is not None:
                    yield from close()
                current, costs, stack = conv_id, END_COSTS, _Stack()
            block = []
            for row in rows:
                costs, edits = steps[costs, (row[2] or "")[:1], row[4]]
                block.append((row, edits))
            stack.push(block, sum(len(row[3] or "") + 50 for row, _ in block))
    if stack is not None:
        yield from close()
        yield frame()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order with the cheapest edits that make it sound: conv_id, turn, role,
    text, fault, edit and new_role.

    A turn's ``fault`` is the first that holds: blank (nothing but ASCII white space), duplicate (role and
    text stood earlier in the conversation) or truncated (the last character isn't one of ``.!?``). Edits
    are K (keep, free), R (another role, 1), D (delete, 2; a must for blank and duplicate turns) and I (an
    empty turn put in, 5); truncated turns that stay cost 5 more. Of equally cheap sequences of edits, the
    first in the alphabet is chosen. Deleted turns have no new_role, inserted ones no turn, role or fault.

    Turns of equal number, or without one, which come first, are ordered by role and text. Null texts are
    blank and a null role is none of the three. Rows without a conv_id form one conversation. Other columns
    are ignored. Each conversation goes to one task, which streams it.
    """
    chosen = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")
    )
    last = F.right(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    # Both sorts and the repeats need a conversation's rows together, so the rows are shuffled once.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(F.col("text").isNull() | (last == ""), "blank")
        .when(F.col("occurrence") > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    counted = chosen.repartition("conv_id").withColumn("occurrence", F.row_number().over(same))
    ordered = counted.withColumn("fault", fault).sortWithinPartitions(
        "conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("occurrence")
    )
    return ordered.drop("occurrence").mapInPandas(_repair, TURN_SCHEMA)


class _Report:
    """Counts of one conversation, taken from its edited turns in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.numbers: list[int] = []
        self.distinct = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.before = None
        self.audit: list[str] = []
        self.repaired = hashlib.sha256()
        self.parted = b""

    def add(self, turn, role, text, fault, edit, new_role) -> None:
        self.audit.append(edit)
        self.cost += {DELETE: DELETE_COST, INSERT: INSERT_COST, KEEP: 0, REROLE: REROLE_COST}[edit]
        if edit != INSERT:
            if turn is not None and (not self.numbers or turn != self.numbers[-1]):
                self.numbers = [*self.numbers[:1], turn]
                self.distinct += 1
            initial = (role or "")[:1]
            if self.before is not None and self.before + initial not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = initial
            if fault is not None:
                self.faults[fault] += 1
        if edit != DELETE:
            self.cost += TRUNCATED_COST * (fault == "truncated")
            self.repaired.update(self.parted + f"{new_role}:{text}".encode())
            self.parted = b"\n"

    def row(self) -> tuple:
        gaps = self.numbers[-1] - self.numbers[0] + 1 - self.distinct if self.numbers else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.repaired.hexdigest()


REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def _reports(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in REPORT_SCHEMA.split(", ")]
    report = None
    for data in frames:
        done = []
        columns = [data[name].astype(object).where(data[name].notna(), None) for name in data.columns]
        for conv_id, *turn in zip(*columns):
            if report is None or conv_id != report.conv_id:
                if report is not None:
                    done.append(report.row())
                report = _Report(conv_id)
            report.add(*turn)
        yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
    if report is not None:
        yield pd.DataFrame([report.row()], columns=names).astype({"conv_id": "Int64"})


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers (gaps), turns by fault, neighbours whose roles may not
    follow each other (illegal), the cost of the repair, its edits in order (audit) and a digest of the
    repaired turns, written as ``role:text`` on lines of their own. Null turn numbers don't count for gaps."""
    return repair_conversations(turns).mapInPandas(_reports, REPORT_SCHEMA)
