"""Repair of conversations, against a table of all edits.  All messages are made up."""

import random

import pytest

from tidewell.llm import conversations as cv


def cheapest(rows):
    """Cheapest cost and first audit for each standing, row by row."""
    ways = {cv.START: (0, "")}

    def offer(table, standing, way):
        table[standing] = min(table.get(standing, way), way)

    for row in [*rows, None]:
        for _ in range(3):
            for standing, (cost, audit) in list(ways.items()):
                offer(ways, cv.NEXT[standing], (cost + cv.INSERT, audit + "I"))
        if row is None:
            return min(way for standing, way in ways.items() if standing in (cv.START, cv.ASSISTANT))
        (initial, fault), after = row, {}
        for standing, (cost, audit) in ways.items():
            offer(after, standing, (cost + cv.DELETE, audit + "D"))
            if fault in ("blank", "duplicate"):
                continue
            cost, role = cost + cv.TRUNCATED * (fault == "truncated"), cv.NEXT[standing]
            offer(after, role, (cost + cv.REROLE, audit + "R"))
            if initial == cv.ROLES[role][0]:
                offer(after, role, (cost, audit + "K"))
            if initial == "s" and standing == cv.START:
                offer(after, cv.SYSTEM, (cost, audit + "K"))
        ways = after


@pytest.mark.parametrize("most", [3, 8, 40, 150])
def test_edits_are_the_cheapest(most):
    rng = random.Random(most)
    for _ in range(4000 // most):
        roles = rng.choice(["suax", "ua", "u", "sua"])
        rows = [(rng.choice(roles), rng.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(rng.randint(0, most))]
        assert cv.cheapest_edits(rows) == cheapest(rows)


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."),
        (1, None, "system", "Be kind."),
        (1, 3, "assistant", "Good day."),
        (2, 0, None, None),
        (3, 0, "user", "Why?"),
        (3, 0, "user", "Why?"),
        (None, 5, "tool", "Done."),
    ]
    messages = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, rows string")
    found = {r.conv_id: r for r in cv.repair_conversations(messages).collect()}
    assert found[1].audit == "KKK" and found[1].gaps == 2
    assert [m.role for m in found[1].repaired] == ["system", "user", "assistant"]
    assert (found[2].audit, found[2].cost, found[2].blank, found[2].repaired) == ("D", 4, 1, [])
    assert (found[3].audit, found[3].duplicate, found[3].illegal) == ("KDI", 1, 1)
    assert found[None].audit == "D"
    assert cv.repair_conversations(messages.limit(0)).collect() == []
