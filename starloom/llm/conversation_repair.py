"""Repairing the turn structure of conversations at least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or nothing at all.  Turns may be kept, given another role,
deleted, and empty turns inserted; of the cheapest repairs the one whose edits
come first in ASCII order is taken.

The search is a Viterbi pass with one survivor per state.  Survivors share a
tree of back pointers with reference counts: once all of them descend from the
same edit, that edit is final, is written out and leaves memory.  Survivors that
can't win any more are dropped, so the undecided part stays short however long
a conversation is.  Ties are settled by the order of the whole undecided parts.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import text_or_empty

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: States by what was read last, and the state each initial leads to.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: What a repair from the first state costs at most above one from the second, whatever follows.
DETOUR = {
    (ASSISTANT, NOTHING): 3, (USER, NOTHING): 5, (SYSTEM, NOTHING): 4,
    (ASSISTANT, SYSTEM): 0, (USER, SYSTEM): 2, (NOTHING, SYSTEM): 0,
    (ASSISTANT, USER): 2, (NOTHING, USER): 2, (SYSTEM, USER): 2,
    (USER, ASSISTANT): 2, (NOTHING, ASSISTANT): 0, (SYSTEM, ASSISTANT): 4,
}

WHITE_SPACE = " \t\n\v\f\r"
BATCH = 4096


class _Step:
    """An edit, the one before it, and how many steps and survivors build on it."""

    __slots__ = ("before", "edit", "role", "turn", "uses")

    def __init__(self, before: _Step | None, edit: str, turn: tuple | None, role: str | None) -> None:
        self.before, self.edit, self.turn, self.role, self.uses = before, edit, turn, role, 0
        if before:
            before.uses += 1


def _drop(step: _Step) -> None:
    """Free a step nobody builds on, and those before it that this leaves unused."""
    while step.uses == 0 and step.before:
        step, before = step.before, step.before
        before.uses -= 1


def _ranked(survivors: dict[int, Survivor]) -> dict[int, Survivor]:
    """Renew the places of the survivors' edits in ASCII order.

    A place is a rank and the letters since; edits that continue another
    survivor's share its rank.  So places compare like the whole undecided
    parts, however long these are.
    """
    rank, base, out = 0, None, {}
    for state, (cost, place, step) in sorted(survivors.items(), key=lambda x: x[1][1]):
        if base is None or place[0] != base[0] or not place[1].startswith(base[1]):
            rank, base = rank + 1, place
        out[state] = (cost, (rank, place[1][len(base[1]) :]), step)
    return out


#: Cost, place among the survivors and last edit.
Survivor = tuple[int, tuple[int, str], _Step]


class Repair:
    """Reads the turns of one conversation in order and hands back final edits as ``(edit, turn, role)``."""

    def __init__(self) -> None:
        self.root = _Step(None, "", None, None)
        self.root.uses = 1
        self.best = self._with_inserts({NOTHING: (0, (0, ""), self.root)})
        self.undecided = self.since = 0

    @staticmethod
    def _offer(into: dict[int, Survivor], state: int, cost: int, made_of: Survivor, edit: str, turn: tuple | None, role: str | None) -> None:
        _, (rank, letters), before = made_of
        place, held = (rank, letters + edit), into.get(state)
        if held and (held[0], held[1]) <= (cost, place):
            return
        step = _Step(before, edit, turn, role)
        step.uses = 1
        into[state] = (cost, place, step)
        if held:
            held[2].uses -= 1
            _drop(held[2])

    def _with_inserts(self, found: dict[int, Survivor]) -> dict[int, Survivor]:
        """Add what one inserted turn, or two, make of the survivors, and drop those that can't win any more."""
        for state, initial in ((NOTHING, "u"), (SYSTEM, "u"), (ASSISTANT, "u"), (USER, "a")):
            if state in found:
                self._offer(found, NEXT[state][initial], found[state][0] + COST[INSERT], found[state], INSERT, None, ROLES[initial])
        for state, (cost, _, step) in [*found.items()]:
            if any(other != state and found[other][0] + DETOUR[other, state] < cost for other in found):
                del found[state]
                step.uses -= 1
                _drop(step)
        return _ranked(found)

    def read(self, turn: tuple, initial: str, fault: str | None) -> Iterator[tuple]:
        found: dict[int, Survivor] = {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, survivor in self.best.items():
            cost = survivor[0]
            self._offer(found, state, cost + COST[DELETE], survivor, DELETE, turn, None)
            if fault in (BLANK, DUPLICATE):
                continue
            for first, after in NEXT[state].items():
                if initial == first:
                    self._offer(found, after, cost + extra, survivor, KEEP, turn, None)
                elif first in ROLES:
                    self._offer(found, after, cost + COST[REROLE] + extra, survivor, REROLE, turn, ROLES[first])
        found = self._with_inserts(found)
        for _, _, step in self.best.values():
            step.uses -= 1
            _drop(step)
        self.best = found
        self.since += 1
        # Looking as seldom as the undecided part is long keeps the work per turn constant.
        if self.root.uses == 1 and self.since >= self.undecided:
            yield from self._settled()

    def _path(self, step: _Step) -> list[_Step]:
        """Steps after the root up to ``step``, last one first."""
        path = []
        while step is not self.root:
            path.append(step)
            step = step.before
        return path

    def _settled(self) -> Iterator[tuple]:
        """Edits that all survivors share."""
        path = self._path(next(iter(self.best.values()))[2])
        while path and self.root.uses == 1:
            step = path.pop()
            yield step.edit, step.turn, step.role
            step.before, self.root = None, step
        self.undecided, self.since = len(path), 0

    def close(self) -> Iterator[tuple]:
        """The remaining edits, once all turns are read."""
        ends = [self.best[x] for x in (NOTHING, ASSISTANT) if x in self.best]
        for step in reversed(self._path(min(ends, key=lambda x: x[:2])[2])):
            yield step.edit, step.turn, step.role


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits that repair each conversation, one row each, in order.

    Columns: ``conv_id``, ``step`` (from 0), ``edit`` (K, R, D or I), ``fault``
    (blank, duplicate, truncated or NULL), ``turn``, ``old_role``, ``role`` and
    ``text``; an inserted turn has no turn number and no old role.  The rows of a
    conversation follow each other in one partition.

    Turns are taken by number, missing numbers first; turns with the same number
    by role and text.  A turn is blank without a visible character, a duplicate
    if role and text occurred before, truncated if its last visible character
    isn't one of ``.!?``.  NULL roles and texts count as empty, and the turns
    whose conversation is NULL form one conversation.  Other columns are not
    read; an empty table gives an empty result.
    """
    rows = turns.select(F.col(key).alias("conv_id"), F.col(turn).alias("turn"), text_or_empty(role).alias("role"), text_or_empty(text).alias("text"))
    order = [F.col(x).asc_nulls_first() for x in ("conv_id", "turn", "role", "text")]
    # One exchange: equal turns of a conversation lie in its partition, so numbering them only sorts.
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")))
    seen = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(seen == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.right(seen, F.lit(1)).isin(*".!?"), TRUNCATED)
    rows = rows.withColumn("fault", fault).sortWithinPartitions(*order, "copy").drop("copy")
    id_type, turn_type = (rows.schema[x].dataType.simpleString() for x in ("conv_id", "turn"))
    schema = f"conv_id {id_type}, step long, edit string, fault string, turn {turn_type}, old_role string, role string, text string"

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = (x for batch in batches for x in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for conv_id, mine in itertools.groupby(records, key=lambda x: x[0]):
            search, step = Repair(), itertools.count()
            settled = itertools.chain.from_iterable(search.read(x, x[2][:1], x[4]) for x in mine)
            for edit, old, new in itertools.chain(settled, search.close()):
                _, number, before, body, fault = old or (None, None, None, "", None)
                yield conv_id, next(step), edit, fault, number, before, new or before, body

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.field(x).type for x in ("conv_id", "turn")]
        kinds = [types[0], pa.int64(), pa.string(), pa.string(), types[1], pa.string(), pa.string(), pa.string()]
        names = ["conv_id", "step", "edit", "fault", "turn", "old_role", "role", "text"]
        for part in itertools.batched(edits(itertools.chain([first], batches)), BATCH):
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*part, strict=True), kinds, strict=True)], names)

    return rows.select("conv_id", "turn", "role", "text", "fault").mapInArrow(run, schema)


class _Report:
    """What one conversation's edits add up to, in memory that doesn't grow with its texts."""

    NAMES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def __init__(self) -> None:
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first = self.last = self.role = None
        self.numbers = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest, self.joint = hashlib.sha256(), ""

    def add(self, edit: str, fault: str | None, turn: int | None, old_role: str | None, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += COST[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.numbers = turn, self.numbers + 1
            self.illegal += self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role
        if edit != DELETE:
            self.digest.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its cheapest repair, and a checksum of the result.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the faulty turns, ``illegal`` the neighbours whose roles may
    not follow each other, all before the repair.  ``repaired_sha256`` is taken
    over the repaired turns as lines ``role:text``.  See ``repair`` for the rules.
    """
    edits = repair(turns, key, turn, role, text)
    schema = f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, " + ", ".join(f"{x} long" for x in _Report.NAMES) + ", audit string, repaired_sha256 string"

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = (x for batch in batches for x in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for conv_id, mine in itertools.groupby(records, key=lambda x: x[0]):
            report = _Report()
            for x in mine:
                report.add(*x[1:])
            yield conv_id, *report.row()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = [first.schema.field("conv_id").type, *[pa.int64()] * len(_Report.NAMES), pa.string(), pa.string()]
        names = ["conv_id", *_Report.NAMES, "audit", "repaired_sha256"]
        for part in itertools.batched(summed(itertools.chain([first], batches)), BATCH):
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*part, strict=True), kinds, strict=True)], names)

    # The edits of a conversation arrive one after the other, as no exchange lies between the two steps.
    return edits.select("conv_id", "edit", "fault", "turn", "old_role", "role", "text").mapInArrow(run, schema)
