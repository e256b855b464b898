import random
import re

import pytest

from shelfcast.llm import conversations
from shelfcast.llm.conversations import Edit, Repair, comes_first, repair_report, repair_turns

PATTERN = re.compile("(s?(ua)+)?")


def plain_repair(turns, inserts=3):
    """Try every list of edits: (role, fault) turns to (cost, audit)."""
    found = []

    def go(i, cost, audit, roles, left):
        if i == len(turns) and PATTERN.fullmatch(roles):
            found.append((cost, audit))
        if left:
            for new in "ua":
                go(i, cost + 2, audit + "I", roles + new, left - 1)
        if i < len(turns):
            role, fault = turns[i]
            go(i + 1, cost + 3, audit + "D", roles, left)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                go(i + 1, cost + extra, audit + "K", roles + (role[:1] or "-"), left)
                for new in "ua":
                    go(i + 1, cost + 2 + extra, audit + "R", roles + new, left)

    go(0, 0, "", "", inserts)
    return min(found)


def test_repairs_are_the_cheapest_and_first():
    chance = random.Random(1)
    for n in [0, 1, 2, 3, 4, 5] * 12:
        turns = [(chance.choice(["user", "assistant", "system", " ", ""]), chance.choice([None, None, "blank", "duplicate", "truncated"])) for _ in range(n)]
        repair, edits = Repair(), []
        for i, (role, fault) in enumerate(turns):
            repair.feed(role, "text", i, fault, False)
            edits += repair.settle() if chance.random() < 0.3 else []
        edits += repair.finish()
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits)) == plain_repair(turns)


@pytest.mark.parametrize("prime", [conversations.PRIME, 1])
def test_lists_compare_as_strings_even_if_hashes_collide(monkeypatch, prime):
    monkeypatch.setattr(conversations, "PRIME", prime)
    chance = random.Random(3)

    def linked(letters):
        edit = Edit("", 0, (), None)
        for letter in letters:
            edit = Edit(letter, 0, (), edit)
        return edit

    for _ in range(300):
        a, b = ("".join(chance.choices("DK", k=chance.randrange(12))) for _ in range(2))
        assert comes_first(linked(a), linked(b)) == (a < b)


def test_report_of_odd_conversations(spark):
    # Made-up chat turns with faults.
    rows = [
        (1, 0, "user", "Hi."),
        (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "Why?"),
        (2, 1, "user", "Why?"),
        (2, 4, "assistant", "Because"),
        (2, 5, "user", "\n"),
        (3, None, None, None),
        (3, None, "user", "Well."),
        (None, 7, "system", "Be kind. \t"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    found = {r.conv_id: r for r in repair_report(repair_turns(turns)).collect()}
    shape = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert {k: shape(r) for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 1, 1, 1, 1, 7, "KDKD"),
        3: (0, 1, 0, 0, 1, 5, "DKI"),
        None: (0, 0, 0, 0, 0, 3, "D"),
    }
    assert [tuple(t) for t in found[2].repaired] == [("user", "Why?"), ("assistant", "Because")]
    assert repair_turns(turns.limit(0)).count() == 0


def test_long_conversations_settle(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SETTLE", 7)
    # A made-up conversation far longer than what is held at a time.
    turns = spark.range(1000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    row = repair_report(repair_turns(turns)).first()
    assert (row.cost, row.audit, len(row.repaired)) == (0, "K" * 1000, 1000)
