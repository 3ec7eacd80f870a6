"""Conversations put back into order at the least cost.

A conversation may open with the system and is then taken in turns by the user and the assistant,
who has the last word.  Messages that break this are kept, given another role or deleted, and
missing ones are put in; every edit but keeping has a price.  The cheapest edits are found depth
first, with whatever cannot beat the best solution so far cut off.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Where a conversation stands: at its start, after the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Who comes next, by where the conversation stands; at the start the system may come instead.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: Rows searched together.  Of a longer conversation, only the cheapest ways to stand at the end of
#: one stretch are carried on to the next.
STRETCH = 32
#: Wherever a conversation stands, this buys any other standing that is of use later on.
SWITCH = 10

REPAIRED = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role:string,text:string>>"
)


def faults(messages: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    seen, found = set(), []
    for message in messages:
        text = message[1].rstrip(BLANKS)
        if not text:
            found.append("blank")
        elif message in seen:
            found.append("duplicate")
        else:
            found.append("" if text[-1] in ".!?" else "truncated")
        seen.add(message)
    return found


def _search(rows: list[tuple[str, str]], starts: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest (cost, audit) for each standing after ``rows`` of (role's initial, fault)."""
    least = [0]  # what the rows from here on cost in any case
    for _, fault in reversed(rows):
        least.append(least[-1] + {"": 0, "truncated": min(TRUNCATED, DELETE)}.get(fault, DELETE))
    least.reverse()
    reached: list[dict[int, tuple[int, str]]] = [{} for _ in least]
    stack = [(0, standing, *way) for standing, way in starts.items()]
    best = None
    while stack:
        at, standing, cost, audit = stack.pop()
        known = reached[at].get(standing)
        if known and known <= (cost, audit):
            continue  # another way to the same place is no worse
        if best and (((cost + least[at], audit) > best) if last else (cost + least[at] > best[0] + SWITCH)):
            continue
        reached[at][standing] = cost, audit
        if at == len(rows) and (not last or standing in (START, ASSISTANT)):
            best = min(best or (cost, audit), (cost, audit))
        role = NEXT[standing]
        steps = [(at, role, cost + INSERT, audit + "I")]
        if at < len(rows):
            initial, fault = rows[at]
            steps.append((at + 1, standing, cost + DELETE, audit + "D"))
            if fault in ("", "truncated"):
                extra = TRUNCATED if fault else 0
                steps.append((at + 1, role, cost + REROLE + extra, audit + "R"))
                if initial == ROLES[role][0]:
                    steps.append((at + 1, role, cost + extra, audit + "K"))
                elif initial == "s" and standing == START:
                    steps.append((at + 1, SYSTEM, cost + extra, audit + "K"))
        steps.sort(key=lambda step: (step[2] + least[step[0]], -step[0]), reverse=True)
        stack += steps  # the most promising one is taken up first
    return reached[-1]


def cheapest_edits(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit of the best edits for rows of (role's initial, fault).

    The audit has a letter for each edit, in order: K for keep, R for another role, D for delete, I
    for insert.  Of equally cheap ones the first in alphabetical order is taken.
    """
    ways = {START: (0, "")}
    for at in range(0, max(1, len(rows)), STRETCH):
        ways = _search(rows[at : at + STRETCH], ways, last=at + STRETCH >= len(rows))
    return min(way for standing, way in ways.items() if standing in (START, ASSISTANT))


def apply_edits(messages: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The messages after the edits of an audit."""
    left, standing, edited = iter(messages), START, []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        standing = SYSTEM if edit == "K" and role[:1] == "s" else NEXT[standing]
        edited.append((role if edit == "K" else ROLES[standing], text))
    return edited


def repair_conversation(turns: list[int | None], messages: list[tuple[str, str]]) -> dict:
    """What is wrong with a conversation, the cheapest edits, and the messages after them."""
    known = [turn for turn in turns if turn is not None]
    found = faults(messages)
    initials = [role[:1] for role, _ in messages]
    cost, audit = cheapest_edits(list(zip(initials, found, strict=True)))
    return {
        "gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(messages, audit)],
    }


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Repair every conversation of ``messages(conv_id, turn, role, text)``: :data:`REPAIRED`.

    Messages stand in order of their turn, those without one first, and by role and text where
    turns repeat.  A NULL role or text counts as one space, so such a text is blank.  Blank and
    repeated messages are always deleted; keeping one that ends in the middle of a sentence costs as
    much as inserting one.  Messages without a conv_id form one conversation.  A conversation is
    repaired as a whole, and so must fit in a task.
    """
    message = F.struct("turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    whole = messages.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(message)).alias("rows"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for conv_id, rows in zip(batch["conv_id"].to_pylist(), batch["rows"].to_pylist(), strict=True):
                texts = [(row["role"], row["text"]) for row in rows]
                found.append({"conv_id": conv_id, **repair_conversation([row["turn"] for row in rows], texts)})
            yield pa.RecordBatch.from_pylist(found, _REPAIRED_ARROW)

    return whole.mapInArrow(repair, REPAIRED)


_MESSAGE = pa.struct([("role", pa.string()), ("text", pa.string())])
_COUNTS = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPAIRED_ARROW = pa.schema([*((name, pa.int64()) for name in _COUNTS), ("audit", pa.string()), ("repaired", pa.list_(_MESSAGE))])
