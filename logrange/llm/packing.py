"""Packing documents into training sequences of a fixed number of tokens.

Best-two-fit: each sequence is filled with the longest pieces that still fit. If a gap
remains, its smallest piece makes room for two unpacked pieces that together fill the
enlarged gap better.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrange.llm.frames import written

#: Pieces packed together in one task. Each such group leaves at most one sequence half empty.
GROUP_PIECES = 4096


def cut_documents(df: DataFrame, tokens: str = "tokens", capacity: int = 1024) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens: one row per piece.

    ``tokens`` holds packed 32-bit ids. Only documents over ``capacity`` are cut; the
    first piece takes the remainder, so all others are full. Adds ``piece``, ``start``
    and ``length``, and reduces ``tokens`` to the piece's. A document without tokens,
    or null, has one piece of length 0.
    """
    data = F.coalesce(F.col(f"`{tokens}`"), F.lit(b""))
    n = (F.length(data) / 4).cast("long")
    first = F.when(n == 0, 0).otherwise((n - 1) % capacity + 1)
    rest = F.when(n > first, F.sequence(first, n - 1, F.lit(capacity).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    start, end = F.col("start"), F.when(F.col("piece") == 0, F.col("_first")).otherwise(F.col("start") + capacity)
    kept = [c for c in df.columns if c not in ("piece", "start", "length", "_first")]
    return (
        df.select(*kept, first.alias("_first"), F.posexplode(F.concat(F.array(F.lit(0).cast("long")), rest)).alias("piece", "start"))
        .withColumn("length", end - start)
        .withColumn(tokens, data.substr((start * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")))
        .drop("_first")
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the place in it of each piece."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)  # unpacked pieces by length
    next_of = np.concatenate([[0], np.cumsum(left)])[:-1]  # the next such piece in `order`
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left[0] = 0  # pieces without tokens stay at the start of the first sequence
    present = sum(1 << int(n) for n in np.flatnonzero(left))  # bit n: a piece of length n is left
    number = 0

    def take(length: int) -> int:
        nonlocal present
        left[length] -= 1
        if not left[length]:
            present ^= 1 << length
        return length

    while present:
        chosen, gap = [], capacity
        while fitting := present & ((2 << gap) - 1):
            chosen.append(take(fitting.bit_length() - 1))
            gap -= chosen[-1]
        if gap and present and (pair := _better_pair(left, chosen[-1], gap + chosen[-1])):
            smallest = chosen.pop()
            chosen += [take(pair[0]), take(pair[1])]
            left[smallest] += 1
            present |= 1 << smallest
        at = 0
        for length in chosen:
            # Pieces of one length are alike: each takes the next of its length.
            piece = order[next_of[length]]
            next_of[length] += 1
            sequence[piece], offset[piece] = number, at
            at += length
        number += 1
    return sequence, offset


def _better_pair(left: np.ndarray, smallest: int, gap: int) -> tuple[int, int] | None:
    """The two lengths with the largest sum over ``smallest`` that fit the gap, if any."""
    lengths = np.flatnonzero(left[:gap])
    if not len(lengths):
        return None
    # The longest partner of each that still fits; itself only if there are two.
    at = np.searchsorted(lengths, np.minimum(gap - lengths, lengths), side="right") - 1
    at -= (at >= 0) & (lengths[at] == lengths) & (left[lengths] < 2)
    total = np.where(at >= 0, lengths + lengths[at], 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(lengths[at[best]])) if total[best] > smallest else None


def pack_pieces(df: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """Place pieces in sequences: adds ``sequence_id`` and ``offset`` to every row.

    All other columns stay. Pieces are dealt evenly into groups whatever their values,
    and each group is packed by itself; sequence ids are unique but not consecutive.
    Null lengths count as 0; lengths over ``capacity`` are refused.
    """
    df = written(df.drop("sequence_id", "offset"), "pieces")
    groups = max(1, round(df.count() / GROUP_PIECES))
    names = df.columns
    schema = T.StructType([*df.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sizes = rows.column(length).fill_null(0).to_numpy().astype(np.int64)
        if len(sizes) and sizes.max() > capacity:
            raise ValueError(f"a piece of {sizes.max()} tokens is longer than a sequence of {capacity}")
        sequence, offset = best_two_fit(sizes, capacity)
        rows = rows.select(names).append_column("sequence_id", pa.array(sequence + (group[0].as_py() << 32)))
        return rows.append_column("offset", pa.array(offset))

    # The stored rows are read in a fixed order, so their numbers stay when a task runs again.
    dealt = df.withColumn("_group", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("_group").applyInArrow(pack, schema)
