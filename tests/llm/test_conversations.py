"""Conversation repair against all ways to edit short conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from visitlog.llm import conversation_repair as repair

#: Made-up turns, sound and damaged ones.
ROLES = ["user", "assistant", "system", "tool", None]
TEXTS = ["Yes.", "No!", "cut off", " \t", "", None, "Why? \n"]
SCHEMA = "conv_id long, turn long, role string, text string, place string, code string, n string"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        words = text.strip(" \t\n\x0b\f\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest_edits(turns):
    """Cost, edits and result, found by trying every edit of every turn and insertions of up to two turns anywhere."""
    added = [("", [])] + [("I" * len(x), [(role, "") for role in x]) for x in (["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"])]
    choices = [added]
    for (role, text), fault in zip(turns, faults(turns)):
        stay = 5 if fault == "truncated" else 0
        edits = [("D", [], 2)]
        if fault not in ("blank", "duplicate"):
            edits += [("K", [(role, text)], stay), ("R", [("user", text)], stay + 1), ("R", [("assistant", text)], stay + 1)]
        choices += [edits, added]
    best = None
    for way in itertools.product(*choices):
        letters, result = "".join(x[0] for x in way), [turn for x in way for turn in x[1]]
        cost = 5 * letters.count("I") + sum(x[2] for x in way if len(x) == 3)
        if (best is None or (cost, letters) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in result)):
            best = (cost, letters, result)
    return best


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    found = {i: [(rng.choice([None, 0, 1, 2, 5]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 3))] for i in range(60)}
    return found | {60: [(1, "user", "Hi."), (2, "user", "Hi."), (4, "assistant", "Hello.")]}


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(i, *turn, "p", "c", "n") for i, turns in conversations.items() for turn in turns]
    mended = repair.repair_conversations(spark.createDataFrame([*rows, (None, 1, "user", "Hi.", "p", "c", "n")], SCHEMA))
    report = {r.conv_id: r for r in mended.report.collect()}
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(mended.turns).collect()}
    assert set(report) == set(conversations)
    for i, turns in conversations.items():
        filled = sorted((t is not None, t or 0, " " if role is None else role, " " if text is None else text) for t, role, text in turns)
        turns, numbers = [x[2:] for x in filled], [x[1] for x in filled if x[0]]
        cost, edits, result = cheapest_edits(turns)
        kinds, r = faults(turns), report[i]
        assert (r.cost, r.audit) == (cost, edits)
        assert [r.blank, r.duplicate, r.truncated] == [kinds.count(x) for x in repair.FAULTS]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert digests.get(i) == (hashlib.sha256("\n".join(map(":".join, result)).encode()).hexdigest() if result else None)


def test_a_long_conversation_is_parsed_in_runs(spark, monkeypatch):
    monkeypatch.setattr(repair, "RUN_BITS", 3)
    turns = [("user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(301)]
    turns[100] = ("assistant", "Turn 100.")
    turns[200] = ("user", "")
    mended = repair.repair_conversations(spark.createDataFrame([(7, k, *turn) for k, turn in enumerate(turns)], "conv_id int, turn int, role string, text string"))
    (row,) = mended.report.collect()
    # One role is wrong; the blank turn and its answer go, and so does the last, unanswered one.
    assert (row.cost, row.audit) == (1 + 3 * 2, "K" * 100 + "R" + "K" * 98 + "D" * 2 + "K" * 99 + "D")
    left = mended.turns.orderBy("place", "step").collect()
    assert re.fullmatch("(ua)+", "".join(r.role[0] for r in left)) and all(r.text for r in left)


def test_no_turns(spark):
    mended = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert mended.report.count() == 0 and repair.conversation_digests(mended.turns).count() == 0
