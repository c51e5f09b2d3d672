"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, or nothing at all. Turns may be kept, given another role, deleted, or
inserted without text; each edit has a cost, and of the cheapest repairs the one whose
*audit* (the edits' initials in order) is least by ASCII is taken.

Turns stand in blocks, so a conversation of any length is spread over many tasks. For each
block, dynamic programming gives the cheapest cost between any two roles that the repaired
turns before it and in it may end with. The cheapest edits form paths over nodes (turn, role before it). Their
audits are compared by prefix doubling: ranks for audits of 1, 2, 4, ... letters come from
pairs of ranks, and pointers leap as far. The ranks of a block's paths then decide
between conversations' routes of equal cost, and the doubled pointers lead along the
chosen path.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrange.llm.frames import written
from logrange.operators.sequence import with_order_ids

#: Turns of a conversation that are repaired together.
BLOCK_TURNS = 4096
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What the repaired turns so far end with: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: What comes next in a sound conversation, after each of these.
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: Inserted turns that a sound conversation still needs at its end, after each of these.
CLOSING = np.array([0, 2, 1, 0])
#: Edits in ASCII order; a path's end has no letter.
LETTERS = np.array(["", "D", "I", "K", "R"])
NEVER = 1 << 40
#: Short blocks are alike again and again, so their paths are remembered.
SHORT, REMEMBERED = 24, 20_000
SPACE = " \t\n\x0b\x0c\r"


class Paths:
    """The cheapest edits of a block, from each role before it to each role at its end.

    ``turns`` has one letter a turn: the role's initial (``x`` for unknown roles), upper
    case if its text is cut off, or ``d`` if it must be deleted.
    """

    def __init__(self, turns: str):
        n = len(turns)
        initial = np.array(["xsua".index(t) if t in "xsua" else 0 for t in turns.lower()], np.int64)
        must_go = np.array([t == "d" for t in turns], bool)
        penalty = np.array([TRUNCATED if t.isupper() else 0 for t in turns], np.int64)
        before = np.arange(4)
        # Costs of the edits D, I, K, R of each turn after each role, and what the repair ends with then.
        fits = (initial[:, None] == NEXT) | (initial[:, None] == SYSTEM) & (before == NOTHING)
        keep = np.where(fits & ~must_go[:, None], penalty[:, None], NEVER)
        rerole = np.where(must_go, NEVER, REROLE + penalty)[:, None].repeat(4, 1)
        cost = np.stack([np.full((n, 4), DELETE), np.full((n, 4), INSERT), keep, rerole])
        then = np.stack([np.broadcast_to(x, (n, 4)) for x in (before, NEXT, np.maximum(initial, 1)[:, None], NEXT)])
        onward = np.full((n + 1, 4, 4), NEVER)  # the cost from (turn, role before it) to each role at the end
        onward[n] = np.where(np.eye(4, dtype=bool), 0, NEVER)
        for i in range(n - 1, -1, -1):
            after = onward[i + 1]
            used = np.minimum(np.minimum(DELETE + after, keep[i][:, None] + after[then[2, i]]), rerole[i][:, None] + after[NEXT])
            onward[i] = np.minimum(np.minimum(used, INSERT + used[NEXT]), 2 * INSERT + used[NEXT[NEXT]])
        self.cost = onward[0]
        self._rank(n, cost, then, onward)

    def _rank(self, n: int, cost: np.ndarray, then: np.ndarray, onward: np.ndarray) -> None:
        # Nodes are (turn, role before, role at the end), the last row being ends.
        nodes = np.arange((n + 1) * 16).reshape(n + 1, 4, 4)
        self.letter, target = np.zeros((n + 1, 4, 4), np.int64), nodes.copy()
        rows = np.arange(n)[:, None]
        # Letters of a node's edits differ, so the least one decides; it is set last.
        for letter in (4, 3, 2, 1):
            stays = letter == 2  # an inserted turn uses up none
            goal = rows + (not stays), then[letter - 1]
            cheapest = (onward[:n] < NEVER) & (cost[letter - 1][:, :, None] + onward[goal] == onward[:n])
            self.letter[:n][cheapest] = letter
            target[:n][cheapest] = nodes[goal][cheapest]
        self.letter, target = self.letter.ravel(), target.ravel()
        rank, self.leaps = self.letter, [target]
        while True:  # the ranks of audits twice as long, and pointers that leap twice as far
            rank = np.unique(rank * len(rank) * 2 + rank[target], return_inverse=True)[1]
            further = target[target]
            if (further == target).all():
                break
            self.leaps.append(further)
            target = further
        self.rank = rank[:16].reshape(4, 4)

    def audit(self, before: int, end: int) -> str:
        """The edits of the least path, one letter each."""
        steps = np.arange(1 << len(self.leaps))
        node = np.full(len(steps), before * 4 + end)
        for bit, leap in enumerate(self.leaps):
            node = np.where(steps >> bit & 1, leap[node], node)
        return "".join(LETTERS[self.letter[node]])


_remembered = functools.lru_cache(REMEMBERED)(Paths)


def paths(turns: str) -> Paths:
    return _remembered(turns) if len(turns) <= SHORT else Paths(turns)


def route(costs: list[list[int]], ranks: list[list[int]]) -> tuple[int, list[int]]:
    """The cheapest cost over all blocks, and the role that the repair ends with after each one.

    Of equally cheap routes the one with the least ranks, from the first block on, is taken.
    """
    costs = [np.array(c, np.int64).reshape(4, 4) for c in costs]
    onward = [INSERT * CLOSING]
    for cost in reversed(costs):
        onward.append((cost + onward[-1]).min(1))
    role, ends = NOTHING, []
    for cost, rank, after in zip(costs, ranks, onward[-2::-1], strict=True):
        total = cost[role] + after
        role = min(np.flatnonzero(total == total.min()).tolist(), key=lambda end: rank[role * 4 + end])
        ends.append(role)
    return int(onward[-1][NOTHING]), ends


def after_repair(turns: str, before: int, audit: str) -> list[tuple[int, str | None]]:
    """The turns of a repaired block: number in the block (-1: inserted) and new role, if any."""
    repaired, number, role = [], 0, before
    for edit in audit:
        if edit in "IR":
            role = NEXT[role]
            repaired.append((number if edit == "R" else -1, "user" if role == USER else "assistant"))
        elif edit == "K":
            role = "xsua".index(turns[number].lower())
            repaired.append((number, None))
        number += edit != "I"
    return repaired


def _batch(schema: str, rows: list[dict]) -> pa.RecordBatch:
    """Rows as Arrow data; ``schema`` names the Arrow type of each column."""
    types = {"long": pa.int64(), "string": pa.string(), "longs": pa.list_(pa.int64())}
    types["turns"] = pa.list_(pa.struct([("number", pa.int64()), ("role", pa.string())]))
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, types[kind]) for name, kind in map(str.split, schema.split(","))]))


def _measure(batches):
    """The costs and ranks of each block's paths."""
    for batch in batches:
        rows = []
        for x in batch.to_pylist():
            found = paths(x["turns"])
            legal = sum(a + b in ("su", "ua", "au") for a, b in zip(x["roles"], x["roles"][1:], strict=False))
            rows.append({"first_id": x["first_id"], "costs": found.cost.ravel(), "ranks": found.rank.ravel(), "legal": legal})
        yield _batch("first_id long,costs longs,ranks longs,legal long", rows)


def _choose(batches):
    """For each block of a conversation, what the repair ends with before and after it."""
    for batch in batches:
        rows = []
        for x in batch.to_pylist():
            blocks = x["blocks"]
            cost, ends = route([b["costs"] for b in blocks], [b["ranks"] for b in blocks])
            for block, before, end in zip(blocks, [NOTHING, *ends], ends, strict=False):
                rows.append({"first_id": block["first_id"], "before": before, "end": end, "closing": 0, "cost": 0})
            rows[-1] |= {"closing": int(CLOSING[ends[-1]]), "cost": cost}
        yield _batch("first_id long,before long,end long,closing long,cost long", rows)


def _edit(batches):
    """The audit and the repaired turns of each block."""
    for batch in batches:
        rows = []
        for x in batch.to_pylist():
            audit = paths(x["turns"]).audit(x["before"], x["end"])
            turns = after_repair(x["turns"], x["before"], audit)
            turns += [(-1, role) for role in ("user", "assistant")[2 - x["closing"] :]]
            if max(x["copies"]) > 1:  # further copies of a turn are deleted right after it
                copies = iter(x["copies"])
                audit = "".join(edit if edit == "I" else edit + "D" * (next(copies) - 1) for edit in audit)
            turns = [{"number": number, "role": role} for number, role in turns]
            rows.append({"first_id": x["first_id"], "audit": audit + "I" * x["closing"], "turns": turns})
        yield _batch("first_id long,audit string,turns turns", rows)


def repair_conversations(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find faults in conversations and repair them: a report, and the repaired turns.

    ``df`` has ``conv_id``, ``turn``, ``role`` and ``text``; more columns are not used. Turns
    follow each other by number (null first), then role and text. A null role or text
    reads as one blank, and a null id is a conversation of its own. The first fault of a
    turn counts: *blank*; *duplicate* of an earlier turn's role and text; *truncated*, not
    ending in ``.``, ``!`` or ``?``. Blank turns and duplicates are deleted, truncated turns
    cost extra unless they are.

    The report has a row for each conversation: ``conv_id``, ``gaps`` in the numbers, the
    faults, ``illegal`` neighbouring roles, the ``cost`` and the ``audit``. The repaired turns
    have ``conv_id``, ``position`` (rising, with leaps), ``role`` and ``text``. An empty table
    gives two empty ones.
    """
    blank = F.lit(" ")
    rows = df.select(F.struct("conv_id").alias("conv"), "turn", *(F.coalesce(c, blank).alias(c) for c in ("role", "text")))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    rows = with_order_ids(rows, ["conv", "turn", "role", "text"])
    firsts = rows.groupBy("conv", "role", "text").agg(F.min("row_id").alias("row_id")).select("row_id", F.lit(True).alias("is_first"))

    ending = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    cut = ~F.substring(ending, -1, 1).isin(".", "!", "?")
    marked = rows.select("conv", "turn", "row_id", "copies", known.alias("role"), (ending == "").alias("blank"), cut.alias("cut"))
    marked = marked.join(firsts, "row_id", "left")
    sound = ~F.col("blank") & F.col("is_first").isNotNull()
    kind = F.when(~sound, "d").when(F.col("cut"), F.upper("role")).otherwise(F.col("role"))
    marked = written(marked.withColumns({"sound": sound, "kind": kind}), "turns")

    def listed(name):
        return F.transform("rows", lambda x: x[name])

    in_order = F.sort_array(F.collect_list(F.struct("row_id", "kind", "role", "copies")))
    blocks = marked.groupBy("conv", F.expr(f"row_id div {BLOCK_TURNS}").alias("block")).agg(in_order.alias("rows"))
    blocks = written(
        blocks.select(
            "conv", F.col("rows")[0]["row_id"].alias("first_id"), listed("copies").alias("copies"),
            F.array_join(listed("kind"), "").alias("turns"), F.array_join(listed("role"), "").alias("roles"),
        ),
        "blocks",
    )
    measured = blocks.select("first_id", "turns", "roles").mapInArrow(
        _measure, "first_id long, costs array<long>, ranks array<long>, legal long"
    )
    edges = blocks.select("conv", "first_id", F.left("roles", F.lit(1)).alias("first"), F.right("roles", F.lit(1)).alias("last"))
    chains = edges.join(measured, "first_id").groupBy("conv")
    chains = written(chains.agg(F.sort_array(F.collect_list(F.struct("first_id", "first", "last", "costs", "ranks", "legal"))).alias("blocks")), "chains")
    chosen = chains.select("blocks").mapInArrow(_choose, "first_id long, before long, end long, closing long, cost long")
    chosen = written(chosen, "routes")
    edited = blocks.join(chosen, "first_id").select("first_id", "turns", "copies", "before", "end", "closing")
    edited = written(edited.mapInArrow(_edit, "first_id long, audit string, turns array<struct<number:long,role:string>>"), "edits")

    copies = F.col("copies")
    faults = marked.groupBy("conv").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        F.sum(F.when(F.col("blank"), copies).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(copies - F.col("sound").cast("int"))).alias("duplicate"),
        F.sum((F.col("sound") & F.col("cut")).cast("long")).alias("truncated"),
        F.sum("copies").alias("n_turns"),
        F.sum((copies - 1) * DELETE).alias("copies_cost"),
    )
    between = F.zip_with(
        "blocks", F.slice("blocks", 2, F.size("blocks")),
        lambda a, b: F.concat(a["last"], b["first"]).isin("su", "ua", "au"),
    )
    legal = F.aggregate("blocks", F.lit(0).cast("long"), lambda n, b: n + b["legal"]) + F.size(F.filter(between, lambda x: x))
    audits = edges.select("conv", "first_id").join(edited.select("first_id", "audit"), "first_id").join(chosen.select("first_id", "cost"), "first_id")
    audits = audits.groupBy("conv").agg(
        F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("first_id", "audit"))), lambda x: x["audit"]), "").alias("audit"),
    )
    report = faults.join(chains.select("conv", legal.alias("legal")), "conv").join(audits, "conv").select(
        "conv.conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        (F.col("n_turns") - 1 - F.col("legal")).alias("illegal"), (F.col("cost") + F.col("copies_cost")).alias("cost"), "audit",
    )

    turns = edges.select("conv", "first_id").join(edited, "first_id").select("conv", "first_id", F.posexplode("turns").alias("place", "turn"))
    position = F.col("first_id") * 4 + F.col("place")
    inserted = turns.where("turn.number < 0").select("conv.conv_id", position.alias("position"), "turn.role", F.lit("").alias("text"))
    kept = turns.where("turn.number >= 0").select((F.col("first_id") + F.col("turn.number")).alias("row_id"), position.alias("position"), F.col("turn.role").alias("new_role"))
    kept = kept.join(rows, "row_id").select("conv.conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text")
    return report, kept.union(inserted)
