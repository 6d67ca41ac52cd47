"""Repairing the order of roles in conversations with the fewest edits.

A sound conversation has an optional system turn and then user and assistant in turn. Each turn is
kept (cost 0), given the role of user or assistant (1) or deleted (2), and empty turns of user or
assistant can be inserted (5). Blank and repeated turns must go; a turn that breaks off costs 5
more unless it is deleted. Among equally cheap ways the one whose edits, written as D, I, K and R,
come first in ASCII order is taken.

The turns of a conversation stream through a Viterbi search with one survivor for each role that
the last turn can have. The survivors' edits form a tree. Branches that no survivor builds on are
dropped, and edits are written as soon as all survivors share them, so memory holds only the turns
whose edits still depend on later ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BLANKS = " \t\n\x0b\f\r"
RENAME, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
# Initials that may follow the last turn's initial; "" is the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
# What it costs at most to end as well from the first state as from the second. A survivor that is
# dearer than another by more than this can't win any more, not even by a tie.
DETOURS = {
    ("", "s"): 0, ("", "a"): 0, ("", "u"): INSERT, ("a", "s"): 0, ("a", ""): DELETE, ("a", "u"): INSERT,
    ("u", "s"): INSERT, ("u", "a"): INSERT, ("u", ""): INSERT + DELETE,
}
BATCH_CHARS = 4 << 20


@cache
def _moves(state: str, initial: str, fault: str | None) -> list[tuple[str, int, str]]:
    """New state, cost and edits of every way to treat a turn.

    At most one turn is inserted before it, and none before a deleted one: two in a row are never
    cheapest, and an insertion after the deletion comes first in ASCII order.
    """
    moves = [(state, DELETE, "D")]
    if fault in ("blank", "duplicate"):
        return moves
    added = FOLLOWERS[state][-1]
    for before, last, cost in (("", state, 0), ("I", added, INSERT)):
        cost += BROKEN_OFF if fault == "truncated" else 0
        for letter in FOLLOWERS[last]:
            if letter == initial:
                moves.append((letter, cost, before + "K"))
            elif letter in ROLES:
                moves.append((letter, cost + RENAME, before + "R"))
    return moves


class _Edit:
    """The edits at one turn on a survivor's way, with the edits of the next turn that build on them."""

    __slots__ = ("code", "follow", "previous", "state", "turn")

    def __init__(self, previous: _Edit | None, code: str, state: str, turn: tuple | None):
        self.previous, self.code, self.state, self.turn, self.follow = previous, code, state, turn, {}


def least_edits(turns: Iterator[tuple[str, str | None, tuple]]) -> Iterator[tuple[str, str, tuple | None]]:
    """Take (initial, fault, turn) in order; yield (edits, last initial after them, turn) once they are settled.

    ``paths`` keeps the survivors in the ASCII order of all their edits. No edits of one turn begin
    with other edits of it, so the order of two ways never changes once they differ.
    """
    root = _Edit(None, "", "", None)
    paths = {"": (0, root)}
    for initial, fault, turn in turns:
        best: dict[str, tuple] = {}
        for place, (state, (cost, _)) in enumerate(paths.items()):
            for to, more, code in _moves(state, initial, fault):
                best[to] = min(best.get(to, (cost + more, place, code)), (cost + more, place, code))
        last = list(paths.values())
        alive = [to for to in best if not any(best[s][0] + DETOURS.get((s, to), 1 << 60) < best[to][0] for s in best)]
        paths = {}
        for to in sorted(alive, key=lambda to: best[to][1:]):
            cost, place, code = best[to]
            before = last[place][1]
            paths[to] = cost, before.follow.setdefault(code, _Edit(before, code, to, turn))
        for _, edit in last:
            while not edit.follow and edit.previous:
                edit.previous.follow.pop(edit.code)
                edit = edit.previous
        while len(root.follow) == 1:
            (root,) = root.follow.values()
            root.previous = None
            yield root.code, root.state, root.turn
    ends = [(cost + (INSERT if state == "u" else 0), place, state) for place, (state, (cost, _)) in enumerate(paths.items()) if state != "s"]
    _, _, state = min(ends)
    way, edit = [], paths[state][1]
    while edit is not root:
        way.append((edit.code, edit.state, edit.turn))
        edit = edit.previous
    yield from reversed(way)
    if state == "u":
        yield "I", "a", None


def _initial(role: str) -> str:
    return role[:1] if role[:1] in ("s", "u", "a") else "?"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded size; ``text`` is the place of the column that can be long."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 256 + len(row[text] or "")
        if chars > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def _edited(conv_id: object, turns: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of ``repair_turns`` for one conversation."""
    for code, state, turn in least_edits((_initial(t[2]), t[4], t) for t in turns):
        if code[0] == "I":
            added = state if len(code) == 1 else {"u": "a", "a": "u"}[state]
            yield conv_id, "I", None, None, ROLES[added], "", None, INSERT
        if turn:
            _, number, was, text, fault = turn
            cost = {"K": 0, "R": RENAME, "D": DELETE}[code[-1]] + (BROKEN_OFF if fault == "truncated" and code[-1] != "D" else 0)
            yield conv_id, code[-1], number, was, ROLES[state] if code[-1] == "R" else was, text, fault, cost


def turn_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and fault (blank, duplicate, truncated or null), all turns of a conversation in one partition, in order."""
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.select("conv_id", "turn", empty("role"), empty("text")).repartition("conv_id")
    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    fault: Column = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    return rows.withColumn("copy", copies).withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", "copy").drop("copy")


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation, as one row for each turn and each insertion, in order within partitions.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Turns are put in order of
    turn, nulls first, then role and text. A null role or text is empty, and rows without a conv_id
    form one conversation. A turn is blank without any character but ASCII white space, a duplicate
    if an earlier one has its role and text, and truncated if its last character is none of ``.!?``.
    Roles count by their first letter. Returned are conv_id, edit (K, R, D or I), turn, the role before
    (``was``) and after the edit, text, fault and cost. What is not deleted is the repaired conversation.

    A conversation is one sequence of decisions, so one task reads it, as a stream from a sorted partition.
    """
    kind = {f.name: f for f in turns.schema}
    text = lambda name: StructField(name, StringType())
    schema = StructType(
        [
            StructField("conv_id", kind["conv_id"].dataType), text("edit"), StructField("turn", kind["turn"].dataType),
            text("was"), text("role"), text("text"), text("fault"), StructField("cost", LongType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.types[0], pa.string(), first.schema.types[1], *[pa.string()] * 4, pa.int64()]
        whole = (row for part in ([first], batches) for row in _rows(part))
        edited = (row for conv, group in groupby(whole, key=lambda row: row[0]) for row in _edited(conv, group))
        yield from _batches(edited, pa.schema(list(zip(schema.names, types, strict=True))), text=5)

    return turn_faults(turns).mapInArrow(run, schema)


def _report(conv_id: object, edits: Iterator[tuple]) -> tuple:
    """One row of ``repair_report``."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    numbers, least, most, before, previous = 0, None, None, None, None
    illegal, total, audit, digest, started = 0, 0, [], hashlib.sha256(), False
    for _, edit, turn, was, role, text, fault, cost in edits:
        audit.append(edit)
        total += cost
        if edit != "D":
            digest.update(f"{chr(10) if started else ''}{role}:{text}".encode())
            started = True
        if edit == "I":
            continue
        if fault:
            faults[fault] += 1
        if previous is not None and previous + was[:1] not in ("su", "ua", "au"):
            illegal += 1
        previous = was[:1]
        if turn is not None and turn != before:
            least, most, numbers, before = turn if least is None else least, turn, numbers + 1, turn
    gaps = 0 if least is None else most - least + 1 - numbers
    return conv_id, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, the edits that repair it, and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each other;
    ``audit`` has one letter for each edit. The digest is of ``role:text``, joined by newlines.
    """
    edits = repair_turns(turns)
    count = lambda name: StructField(name, LongType())
    schema = StructType(
        [edits.schema["conv_id"], *map(count, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
         StructField("audit", StringType()), StructField("repaired_sha256", StringType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.types[0], *[pa.int64()] * 6, pa.string(), pa.string()]
        whole = (row for part in ([first], batches) for row in _rows(part))
        reports = (_report(conv, group) for conv, group in groupby(whole, key=lambda row: row[0]))
        yield from _batches(reports, pa.schema(list(zip(schema.names, types, strict=True))), text=7)

    return edits.mapInArrow(run, schema)
