"""Conversation repair against an exhaustive search over all edits. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from arledger.llm.conversation_repair import BLANKS, least_edits, repair_report, repair_turns

TURNS = "conv_id bigint, turn bigint, role string, text string, fault int, cost string"


def faults(rows):
    """The fault of each (role, text)."""
    out = []
    for i, (role, text) in enumerate(rows):
        end = text.strip(BLANKS)
        out.append("blank" if not end else "duplicate" if (role, text) in rows[:i] else "truncated" if end[-1] not in ".!?" else None)
    return out


def cheapest(rows):
    """Cost, audit and repaired turns by trying every edit, with up to two insertions in each gap."""
    inserts = [[(5, "I", r) for r in rs] for n in range(3) for rs in itertools.product(("user", "assistant"), repeat=n)]
    gaps = [[[(c, e, (r, "")) for c, e, r in ways] for ways in inserts]] * (len(rows) + 1)
    choices = [gaps[0]]
    for (role, text), fault in zip(rows, faults(rows), strict=True):
        ways = [[(2, "D", None)]]
        if fault not in ("blank", "duplicate"):
            more = 5 if fault else 0
            ways += [[(more, "K", (role, text))], *[[(more + 1, "R", (r, text))] for r in ("user", "assistant")]]
        choices += [ways, gaps[0]]
    best = None
    for way in itertools.product(*choices):
        steps = [s for part in way for s in part]
        result = [s[2] for s in steps if s[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in result)):
            found = (sum(s[0] for s in steps), "".join(s[1] for s in steps), result)
            best = min(best or found, found)
    return best


def test_against_every_edit(spark):
    rng = random.Random(5)
    role = lambda: rng.choice(["user", "assistant", "user", "assistant", "system", "", "tool"])
    text = lambda: rng.choice(["Yes.", "No!", "well", " \t", "", "Why?\n", "é"])
    chats = {i: [(role(), text()) for _ in range(rng.randint(1, 3))] for i in range(120)}
    rows = [(i, t, r, x, 1, "a") for i, turns in chats.items() for t, (r, x) in enumerate(turns)]
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, TURNS).repartition(5)).collect()}
    assert len(got) == len(chats)
    for i, turns in chats.items():
        cost, audit, result = cheapest(turns)
        assert (got[i].cost, got[i].audit) == (cost, audit), turns
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()
        found = faults(turns)
        assert (got[i].blank, got[i].duplicate, got[i].truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))


def test_long_conversations_settle_early():
    roles = "ua" * 20_000 + "sua" * 5_000 + "aa"
    read, waiting, audit = itertools.count(1), 0, []
    turns = ((r, None, next(read)) for r in roles)
    for code, _, turn in least_edits(turns):
        audit.append(code)
        waiting = max(waiting, int(repr(read)[6:-1]) - turn if turn else 0)
    assert "".join(audit[:40_000]) == "K" * 40_000 and waiting < 10


def test_odd_turns(spark):
    rows = [
        (1, 3, "assistant", "Late.", None, None), (1, None, "user", "First?", None, None), (1, 3, "assistant", "Late.", None, None),
        (None, None, None, None, None, None), (None, 4, "user", "x" * 300_000 + ".", None, None), (2, 5, "user", "Alone.", None, None),
    ]
    report = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert (report[1].audit, report[1].duplicate, report[1].gaps, report[1].illegal) == ("KKD", 1, 0, 1)
    assert (report[None].audit, report[2].audit) == ("DD", "D")
    edits = repair_turns(spark.createDataFrame(rows, TURNS)).filter("conv_id = 1 and edit != 'D'").collect()
    assert [(e.turn, e.was, e.role, e.text, e.cost) for e in edits] == [(None, "user", "user", "First?", 0), (3, "assistant", "assistant", "Late.", 0)]
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
