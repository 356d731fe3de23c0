"""Conversations brought into the order system?, (user, assistant)+ by the cheapest edits.

A turn is faulty if it is blank, if its role and text came earlier in the
conversation, or if it is truncated: its last character other than ASCII white
space does not end a sentence.  The first of these that holds counts.  Blank
and repeated turns are deleted; others are kept (K), get the role user or
assistant (R), or are deleted (D), and empty turns may be inserted (I).  Of
equally cheap repairs the one whose letters come first in ASCII order is made.

The turns of a conversation pass one by one through a Viterbi search over what
the repaired conversation ends with.  Each of these states has one survivor,
the best edits that lead to it, and survivors share the edits they have in
common in a tree of backpointers.  A survivor too dear to win is dropped, an
edit that no survivor refers to goes, and as soon as all survivors descend from
one edit, it is final and leaves the tree.  So memory is held only for turns
whose edits are still open, not for the conversation.  Ties are decided by the
whole open edits of both survivors; their order is carried along, because no
survivor's edits up to a turn continue another's.

Turns are taken by turn number, missing ones first, then by role and text.  A
missing role or text is one space.  A conversation without a number is one of
its own, a table without rows gives none, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\x0b\f\r"
# Costs of an edit; TRUNCATED is added for a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# What a repaired conversation may end with, and the initials that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
FINAL = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Any survivor can take over another's later edits at this cost: insert an assistant turn, delete a system turn.
SPREAD = INSERT + DELETE


class Edit:
    """An edit in the tree of backpointers; what refers to it keeps it there: later edits and survivors."""

    __slots__ = ("before", "kind", "later", "role", "survivors", "turn")

    def __init__(self, before: Edit | None, kind: str, role: str, turn: tuple | None):
        self.before, self.kind, self.role, self.turn = before, kind, role, turn
        self.later: list[Edit] = []
        self.survivors = 0
        if before is not None:
            before.later.append(self)


def _inserts(state: int) -> Iterator[tuple[int, list[int]]]:
    """The states reached by inserting no, one or two turns, and the states on the way."""
    path: list[int] = []
    for _ in range(3):
        yield state, list(path)
        state = FOLLOWS[state]["a" if state == USER else "u"]
        path.append(state)


INSERTS = {state: list(_inserts(state)) for state in FOLLOWS}


class Repair:
    """The search over one conversation; ``add`` and ``finish`` return the edits that became final."""

    def __init__(self):
        self.root = Edit(None, "", "", None)
        self.root.survivors = 1
        # By state: cost, place among the survivors in the order of their letters, and last edit.
        self.best: dict[int, tuple[int, int, Edit]] = {START: (0, 0, self.root)}
        self.cost = 0

    def add(self, role: str, text: str, fault: str | None, turn: object = None) -> list[Edit]:
        """Take the next turn."""
        made: dict[int, tuple] = {}

        def offer(state: int, cost: int, place: int, letters: str, *how: object) -> None:
            if state not in made or (cost, place, letters) < made[state][:3]:
                made[state] = (cost, place, letters, *how)

        stays = TRUNCATED * (fault == "truncated")
        for start, (cost, place, last) in self.best.items():
            for state, path in INSERTS[start]:
                before = cost + INSERT * len(path)
                letters = "I" * len(path)
                offer(state, before + DELETE, place, letters + "D", last, path, "")
                if fault in ("blank", "duplicate"):
                    continue
                for initial, after in FOLLOWS[state].items():
                    if role[:1] == initial:
                        offer(after, before + stays, place, letters + "K", last, path, role)
                    if after in ROLES:
                        offer(after, before + REROLE + stays, place, letters + "R", last, path, ROLES[after])
        least = min(cost for cost, *_ in made.values())
        made = {state: way for state, way in made.items() if way[0] <= least + SPREAD}
        places = {way[1:3]: place for place, way in enumerate(sorted(made.values(), key=lambda way: way[1:3]))}
        best = {}
        for state, (cost, place, letters, last, path, new_role) in made.items():
            for inserted in path:
                last = Edit(last, "I", ROLES[inserted], None)
            best[state] = (cost, places[place, letters], Edit(last, letters[-1], new_role, (role, text, turn)))
        return self._survive(best)

    def finish(self) -> list[Edit]:
        """End the conversation; ``cost`` is then that of all its edits."""
        ends = [(cost + INSERT * len(path), place, path, last) for start, (cost, place, last) in self.best.items()
                for state, path in INSERTS[start] if state in FINAL]
        self.cost, _, path, last = min(ends, key=lambda end: (end[0], end[1], len(end[2])))
        for inserted in path:
            last = Edit(last, "I", ROLES[inserted], None)
        return self._survive({START: (self.cost, 0, last)})

    def _survive(self, best: dict[int, tuple[int, int, Edit]]) -> list[Edit]:
        for _, _, last in best.values():
            last.survivors += 1
        for _, _, last in self.best.values():
            last.survivors -= 1
            while last is not self.root and not last.survivors and not last.later:
                last.before.later.remove(last)
                last = last.before
        self.best = best
        final = []
        while len(self.root.later) == 1 and not self.root.survivors:
            self.root = self.root.later[0]
            self.root.before = None
            final.append(self.root)
        return final


def ordered_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(conversation, turn, role, text, fault)``, every conversation whole and in order within a partition."""
    given = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        given(role).alias("role"), given(text).alias("text")).repartition("conversation")
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault: Column = (F.when(trimmed == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
                     .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    is_copy = F.coalesce(F.col("fault") == "duplicate", F.lit(False))
    return rows.withColumn("fault", fault).sortWithinPartitions("conversation", F.col("turn").asc_nulls_first(), "role", "text", is_copy)


def _in_conversations(batches: Iterator[pa.RecordBatch], begin: Callable[[object], object], take: Callable[[object, tuple], None],
                      end: Callable[[object], None]) -> Iterator[None]:
    """Take rows one by one, with a state for each conversation; yields after every batch."""
    state, here = None, None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if state is None or row[0] != here:
                if state is not None:
                    end(state)
                here = row[0]
                state = begin(here)
            take(state, row[1:])
        yield
    if state is not None:
        end(state)
        yield


def repaired_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(conversation, step, edit, turn, role, text)``: every edit in order, with the turn as it is afterwards.

    A deleted turn keeps its role and text, for review; an inserted one has no number and an empty text.
    """
    ordered = ordered_turns(turns, conversation, turn, role, text)
    schema = T.StructType([T.StructField(conversation, turns.schema[conversation].dataType), T.StructField("step", T.LongType()),
                           T.StructField("edit", T.StringType()), T.StructField("turn", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    arrow = to_arrow([field.dataType for field in schema.fields], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[tuple] = []

        def keep(state: list, edits: list[Edit]) -> None:
            for edit in edits:
                state[2] += 1
                old_role, old_text, number = edit.turn or ("", "", None)
                made.append((state[0], state[2], edit.kind, number, edit.role or old_role, old_text))

        begin = lambda own: [own, Repair(), 0]
        take = lambda state, row: keep(state, state[1].add(row[1], row[2], row[3], row[0]))
        for _ in _in_conversations(batches, begin, take, lambda state: keep(state, state[1].finish())):
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in made], schema=arrow)
            made.clear()

    return ordered.mapInArrow(run, schema)


def to_arrow(types: list[T.DataType], names: list[str]) -> pa.Schema:
    """The Arrow schema of columns of numbers and texts."""
    known = {T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.StringType(): pa.string()}
    return pa.schema([(name, known[kind]) for name, kind in zip(names, types, strict=True)])


class Summary:
    """What is known of a conversation so far."""

    def __init__(self, own: object):
        self.own, self.repair, self.digest, self.audit = own, Repair(), hashlib.sha256(), []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.role = None
        self.numbers = self.illegal = 0
        self.is_empty = True

    def take(self, row: tuple) -> None:
        turn, role, text, fault = row
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        if self.role is not None:
            self.illegal += self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        if fault:
            self.faults[fault] += 1
        self.keep(self.repair.add(role, text, fault))

    def keep(self, edits: list[Edit]) -> None:
        for edit in edits:
            self.audit.append(edit.kind)
            if edit.kind != "D":
                self.digest.update(f"{'' if self.is_empty else chr(10)}{edit.role}:{edit.turn[1] if edit.turn else ''}".encode())
                self.is_empty = False

    def row(self) -> tuple:
        self.keep(self.repair.finish())
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.own, gaps, *self.faults.values(), self.illegal, self.repair.cost, "".join(self.audit), self.digest.hexdigest())


def repair_report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, and the repair.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` the faulty turns, ``illegal``
    the neighbours in a wrong order, all before the repair.  ``cost`` is that
    of the edits, ``audit`` their letters, and ``repaired_sha256`` the digest
    of the repaired turns, ``role:text`` joined by line breaks.
    """
    ordered = ordered_turns(turns, conversation, turn, role, text)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([T.StructField(conversation, turns.schema[conversation].dataType), *(T.StructField(name, T.LongType()) for name in counts),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    arrow = to_arrow([field.dataType for field in schema.fields], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[tuple] = []
        for _ in _in_conversations(batches, Summary, Summary.take, lambda summary: made.append(summary.row())):
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in made], schema=arrow)
            made.clear()

    return ordered.mapInArrow(run, schema)
