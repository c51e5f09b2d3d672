"""Conversation repair against trying all edits. All turns are made up for these tests."""

import functools
import random
import re

import pytest

from logrange.llm import conversations

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def slow_repair(turns):
    """``turns``: (turn, role, text) in order. Returns the report without its id, and the repaired lines."""
    kinds, seen = [], set()
    for _, role, text in turns:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else ""
        seen.add((role, text))
        kinds.append(fault)

    @functools.cache
    def cheapest(i, before, inserted):
        ways = []
        if i == len(turns):
            if before in ("", "a"):
                ways.append((0, "", ()))
        else:
            role, text = turns[i][1:]
            cost, audit, lines = cheapest(i + 1, before, 0)
            ways.append((cost + 4, "D" + audit, lines))
            if kinds[i] in ("", "truncated"):
                extra = 3 * (kinds[i] == "truncated")
                if role[:1] == AFTER[before] or (role[:1], before) == ("s", ""):
                    cost, audit, lines = cheapest(i + 1, role[0], 0)
                    ways.append((cost + extra, "K" + audit, (f"{role}:{text}", *lines)))
                cost, audit, lines = cheapest(i + 1, AFTER[before], 0)
                ways.append((cost + 3 + extra, "R" + audit, (f"{NAMES[AFTER[before]]}:{text}", *lines)))
        if inserted < 3:
            cost, audit, lines = cheapest(i, AFTER[before], inserted + 1)
            ways.append((cost + 3, "I" + audit, (f"{NAMES[AFTER[before]]}:", *lines)))
        return min(ways, default=(1 << 30, "", ()))

    numbers = {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    roles = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
    cost, audit, lines = cheapest(0, "", 0)
    return (gaps, *map(kinds.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), list(lines)


def order(row):
    turn, role, text = row
    return (turn is not None, turn or 0, role, text)


@pytest.mark.parametrize("size", [conversations.BLOCK_TURNS, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, size):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", size)
    r = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t", "One.\n", "Two.", "Three.", "four", None]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None]
    rows = [
        (c or None, r.choice([None, *range(12)]), r.choice(roles), r.choice(texts), "x")
        for c in range(60) for _ in range(r.randrange(1, 14))
    ]
    rows += [(99, 5, "user", "Copied.", "x")] * 40
    found, turns = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row_id string"))
    lines = {}
    for x in sorted(turns.collect(), key=lambda x: x["position"]):
        lines.setdefault(x["conv_id"], []).append(f"{x['role']}:{x['text']}")
    by_id = {}
    for c, turn, role, text, _ in rows:
        by_id.setdefault(c, []).append((turn, " " if role is None else role, " " if text is None else text))
    found = {x["conv_id"]: tuple(x)[1:] for x in found.collect()}
    assert found.keys() == by_id.keys()
    for c, conversation in by_id.items():
        report, repaired = slow_repair(sorted(conversation, key=order))
        assert (found[c], lines.get(c, [])) == (report, repaired)


def test_no_rows(spark):
    report, turns = conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == turns.count() == 0
