"""Cheapest repairs against a search through all edits.  All chat turns are made up."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from contrail.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place int"
ADDED = ["", "u", "a", "ua", "au"]


def faults(turns):
    """The first fault of each turn, by the rules one by one."""
    found = []
    for i, (role, text) in enumerate(turns):
        solid = re.findall("[^\x20\x09-\x0d]", text)
        if not solid:
            found.append("blank")
        elif (role, text) in turns[:i]:
            found.append("duplicate")
        else:
            found.append(None if solid[-1] in ".!?" else "truncated")
    return found


def all_repairs(turns):
    """(cost, audit, repaired turns) of the best of all edits, with roles chosen freely and checked at the end."""
    ways = []
    for role, fault in zip([r for r, _ in turns], faults(turns), strict=True):
        own = [("D", "", 3)]
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            own += [("K", role[:1] or "?", extra), ("R", "u", 2 + extra), ("R", "a", 2 + extra)]
        ways.append([("I" * len(a) + e, a + i, 2 * len(a) + c) for a in ADDED for e, i, c in own])
    ways.append([("I" * len(a), a, 2 * len(a)) for a in ADDED])
    best = None
    for way in itertools.product(*ways):
        if re.fullmatch("(s?(ua)+)?", "".join(w[1] for w in way)):
            found = (sum(w[2] for w in way), "".join(w[0] for w in way))
            best = min(best or found, found)
    return best


def applied(turns, audit):
    """The repaired turns, found by giving each turn the only role that may stand there."""
    rows, turns = [], list(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else turns.pop(0)
        if edit != "D":
            after_user = rows and rows[-1][0].startswith("u")
            rows.append((role if edit == "K" else "assistant" if after_user else "user", text))
    return rows


def made_up_turns(rng, longest):
    roles = ["user", "assistant", "system", "user", "assistant", "tool", ""]
    return [(rng.choice(roles), rng.choice(["Yes.", "No!", "cut off", " \n", "", "Why? \t", "ok.\x1c"])) for _ in range(rng.randint(1, longest))]


def codes(turns):
    return bytes(turn_repair.turn_code(role[:1], fault) for (role, _), fault in zip(turns, faults(turns), strict=True))


def test_edits_are_the_cheapest_and_first_by_spelling():
    rng = random.Random(5)
    for _ in range(150):
        turns = made_up_turns(rng, 3)
        assert turn_repair.cheapest_edits(codes(turns)) == all_repairs(turns)


def test_long_conversations_are_solved_like_one_row_after_the_other():
    """Keeping whole audits for each state gives the same result as meeting in the middle."""
    rng = random.Random(8)
    for length in (10, 33, 500):
        row = bytes(rng.randint(1, 12) for _ in range(length))
        best = {0: (0, "")}
        for code in row + b"\0":
            ways = [(b, (best[a][0] + c, best[a][1] + e)) for a, b, c, e in turn_repair.STEPS[code] if a in best]
            best = {b: min(w for s, w in ways if s == b) for b, _ in ways}
        assert turn_repair.cheapest_edits(row) == min(best.values())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(11)
    found = {conv: made_up_turns(rng, 3) for conv in range(60)}
    return found | {100: [("user", f"Question {i}?") for i in range(300)], 101: [("user", "word " * 300_000)]}


def test_whole_tables(spark, conversations):
    rows = [(conv, 2 * i, role, text, "x", 7) for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 1, None, None, None, None), (200, None, "user", "Hi.", "", 0), (200, None, "assistant", "Hi.", "", 0)]
    random.Random(1).shuffle(rows)
    repairs, turns = turn_repair.repaired(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: r for r in repairs.collect()}
    assert set(found) == {*conversations, None, 200}
    repaired = {}
    for r in turns.orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv, own in conversations.items():
        r, flaws = found[conv], faults(own)
        if len(own) <= 3:
            assert (r.cost, r.audit) == all_repairs(own)
        assert (r.blank, r.duplicate, r.truncated) == tuple(flaws.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.gaps == len(own) - 1
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(own))
        assert repaired.get(conv, []) == applied(own, r.audit)
    assert (found[None].blank, found[None].gaps, found[None].audit) == (1, 0, "D") and None not in repaired
    # Without turn numbers the assistant comes first.
    assert (found[200].gaps, found[200].audit) == (0, "IKKI")
    assert repaired[200] == [("user", ""), ("assistant", "Hi."), ("user", "Hi."), ("assistant", "")]


def test_no_turns_need_no_repair(spark):
    repairs, turns = turn_repair.repaired(spark.createDataFrame([], SCHEMA))
    assert repairs.count() == turns.count() == 0
