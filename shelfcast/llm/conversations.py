"""Repair the structure of conversations with the cheapest edits.

A repaired conversation has an optional system turn, then user and assistant
turns in pairs; or it is empty.  The turns stream in order through a search that
keeps, for each point of that pattern, the cheapest edits so far.  Edit lists
are linked from their ends, so lists that begin alike share that part.  Lists
of equal cost are compared where they first differ, which jumps over ever
shorter stretches of both find by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
INSERT, REROLE, DELETE, CUT_OFF = 2, 2, 3, 1
NEW_ROLES = ("user", "assistant")

#: Points of the pattern, and the next one by a turn's first letter.
START, SYSTEM, ASKED, ANSWERED = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
PAIRS = {"su", "ua", "au"}

#: After how many turns the edits that all lists share are handed on.
SETTLE = 4096
BASE, PRIME = 257, (1 << 61) - 1

FIELDS = "conv_id {kind}, step long, edit string, cost long, role string, text string, turn {turn}, fault string, misplaced boolean"


class Edit:
    """The last edit of a list; ``up[k]`` is the edit 2**k places before it."""

    __slots__ = ("letter", "cost", "turn", "depth", "digest", "up")

    def __init__(self, letter: str, cost: int, turn: tuple, before: Edit | None):
        self.letter, self.cost, self.turn = letter, cost, turn
        self.depth = before.depth + 1 if before else 0
        self.digest = (before.digest * BASE + ord(letter)) % PRIME if before else 0
        self.up: list[Edit] = []
        self.link(before)

    def link(self, before: Edit | None) -> None:
        self.up = up = [before] if before else []
        while up and len(up) <= len(up[-1].up):
            up.append(up[-1].up[len(up) - 1])

    def at(self, depth: int) -> Edit:
        edit = self
        while edit.depth > depth:
            edit = edit.up[(edit.depth - depth).bit_length() - 1]
        return edit

    def path(self, after: Edit | None = None) -> list[Edit]:
        """The edits from the first, or the one behind ``after``, to this one."""
        edits, edit = [], self
        while edit is not after and edit.up:
            edits.append(edit)
            edit = edit.up[0]
        return edits[::-1]

    def same_list(self, other: Edit) -> bool:
        """Equal hashes are checked letter by letter, unless both are the same edit."""
        return self is other or self.digest == other.digest and [e.letter for e in self.path()] == [e.letter for e in other.path()]


def first_difference(a: Edit, b: Edit) -> tuple[Edit, Edit]:
    """The first edits in which two lists differ; the last common ones if one list begins the other."""
    depth = min(a.depth, b.depth)
    a, b = a.at(depth), b.at(depth)
    if a.same_list(b):
        return a, b
    for k in reversed(range(len(a.up))):
        if k < len(a.up) and not a.up[k].same_list(b.up[k]):
            a, b = a.up[k], b.up[k]
    return a, b


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether a list of edits, read as letters, sorts before another of the same cost."""
    x, y = first_difference(a, b)
    return (x.letter, a.depth) < (y.letter, b.depth) if x.letter == y.letter else x.letter < y.letter


class Repair:
    """The cheapest edits of one conversation, fed turn by turn."""

    def __init__(self):
        self.lists: dict[int, tuple[int, Edit]] = {START: (0, Edit("", 0, (), None))}
        self.insert(self.lists)

    def offer(self, lists: dict, state: int, total: int, letter: str, cost: int, turn: tuple, before: Edit) -> None:
        if state in lists and lists[state][0] < total + cost:
            return
        edit = Edit(letter, cost, turn, before)
        if state not in lists or total + cost < lists[state][0] or comes_first(edit, lists[state][1]):
            lists[state] = total + cost, edit

    def insert(self, lists: dict) -> None:
        for at in (START, SYSTEM, ANSWERED, ASKED):
            if at in lists:
                total, before = lists[at]
                role = NEW_ROLES[at == ASKED]
                self.offer(lists, NEXT[at, role[0]], total, "I", INSERT, (role, "", None, None, None), before)

    def feed(self, role: str, text: str, turn, fault: str | None, misplaced: bool) -> None:
        lists: dict = {}
        rest = turn, fault, misplaced
        extra = CUT_OFF if fault == "truncated" else 0
        for at, (total, before) in self.lists.items():
            self.offer(lists, at, total, "D", DELETE, (role, text, *rest), before)
            if fault in ("blank", "duplicate"):
                continue
            if (at, role[:1]) in NEXT:
                self.offer(lists, NEXT[at, role[:1]], total, "K", extra, (role, text, *rest), before)
            for new in NEW_ROLES:
                if (at, new[0]) in NEXT:
                    self.offer(lists, NEXT[at, new[0]], total, "R", REROLE + extra, (new, text, *rest), before)
        self.insert(lists)
        self.lists = lists

    def settle(self) -> list[Edit]:
        """Hand on and forget the edits with which all lists begin."""

        def common(a: Edit, b: Edit) -> Edit:
            a, b = first_difference(a, b)
            return a if a is b else a.up[0]

        ends = [edit for _, edit in self.lists.values()]
        shared = reduce(common, ends)
        done = shared.path()
        rest = {id(e): e for end in ends for e in end.path(shared)}
        shared.up = []
        for edit in sorted(rest.values(), key=lambda e: e.depth):
            edit.link(edit.up[0])
        return done

    def finish(self) -> list[Edit]:
        ends = [self.lists[at] for at in (START, ANSWERED) if at in self.lists]
        return reduce(lambda a, b: b if b[0] < a[0] or b[0] == a[0] and comes_first(b[1], a[1]) else a, ends)[1].path()


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault) with each turn's first fault: blank, duplicate, truncated or null."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    shown = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(shown == "", "blank").when(earlier, "duplicate").when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "truncated")
    return rows.withColumn("fault", fault)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair each conversation of (conv_id, turn, role, text), one row for each.

    ``edit`` is K for a turn that stays, R for one with a new role, D for one
    that goes and I for an empty turn put in; ``role`` and ``text`` are those
    after the edit.  ``turn``, ``fault`` and ``misplaced`` (its role can't
    follow that of the turn before it) tell of the original turn.  Of equally
    cheap edits the first in ASCII order are taken.

    Turns go by number, null first, then by role and text.  A null role or text
    counts as one space.  Repeated rows are duplicates.  Rows with a null
    conv_id form one conversation.  Other columns are ignored, and an empty
    table gives an empty result.  A conversation is read in order by one task,
    which holds only the edits not yet settled.
    """
    ordered = with_faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind, number = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        conv, repair, last, step, fed, types = None, None, None, 0, 0, None

        def hand_on(edits: list[Edit]) -> None:
            nonlocal step
            for edit in edits:
                out.append((conv, step, edit.letter, edit.cost, *edit.turn))
                step += 1

        def packed() -> pa.RecordBatch:
            names = ["conv_id", "step", "edit", "cost", "role", "text", "turn", "fault", "misplaced"]
            kinds = [types[0], pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), types[1], pa.string(), pa.bool_()]
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
            out.clear()
            return batch

        for batch in batches:
            types = batch.schema.field("conv_id").type, batch.schema.field("turn").type
            for own, turn, role, text, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
                if repair is None or own != conv:
                    if repair:
                        hand_on(repair.finish())
                    conv, repair, last, step, fed = own, Repair(), None, 0, 0
                repair.feed(role, text, turn, fault, last is not None and last[:1] + role[:1] not in PAIRS)
                last, fed = role, fed + 1
                if fed % SETTLE == 0:
                    hand_on(repair.settle())
            if out:
                yield packed()
        if repair:
            hand_on(repair.finish())
            if out:
                yield packed()

    return ordered.mapInArrow(repaired, FIELDS.format(kind=kind, turn=number))


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_turns``: what was wrong, what the repair costs, and the turns it leaves.

    ``gaps`` is how many turn numbers are missing between the least and the largest."""
    step = F.struct("step", "edit", "role", "text")
    return (
        edits.groupBy("conv_id")
        .agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
            *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
            F.count_if("misplaced").alias("illegal"),
            F.sum("cost").alias("cost"),
            F.array_sort(F.collect_list(step)).alias("steps"),
        )
        .withColumn("audit", F.array_join(F.transform("steps", lambda s: s.edit), ""))
        .withColumn("repaired", F.transform(F.filter("steps", lambda s: s.edit != "D"), lambda s: F.struct(s.role.alias("role"), s.text.alias("text"))))
        .drop("steps")
    )
