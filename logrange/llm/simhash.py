"""Near-duplicate groups by SimHash and ball hashing.

Two fingerprints at most ``radius`` bits apart have a value halfway: one that either
reaches by flipping at most half as many bits. So every distinct fingerprint stands for
all its variants within half the radius, and those with a variant in common are linked.

Variants are dealt to buckets by parities of their bits. Which of a fingerprint's
variants fall into a bucket follows from the parities that differ, so only one row per
fingerprint and reachable bucket is shuffled, and its variants are written out where
they meet. Flips spread evenly over parities, even among close fingerprints.
"""

from __future__ import annotations

import functools
import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrange.llm.components import connected_components
from logrange.llm.frames import add_columns, texts_of, written

BITS = 64
#: Variants that meet in one bucket, on average.
BUCKET_VARIANTS = 1 << 21
_SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles: each bit by majority of the XXH64 hashes.

    ASCII letters count as lower case. A text with fewer words is one shingle; one
    without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.array([xxhash.xxh64_intdigest(p, _SEED) for p in map(b" ".join, parts)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(df: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """Add ``fingerprint`` (a signed 64-bit number) to every row; null reads as empty."""
    return add_columns(
        df, text, "fingerprint long",
        lambda: lambda column: [pa.array([fingerprint(t, shingle) for t in texts_of(column)], pa.int64())],
    )


@functools.lru_cache(maxsize=4)
def flips(radius: int, parities: int) -> dict[int, np.ndarray]:
    """All sets of at most ``radius / 2`` flipped bits, by the parities that they change."""
    found: dict[int, list[int]] = {}
    for n in range(radius // 2 + 1):
        for bits in itertools.combinations(range(BITS), n):
            change = functools.reduce(lambda x, b: x ^ (1 << b % parities if parities else 0), bits, 0)
            found.setdefault(change, []).append(sum(1 << b for b in bits))
    return {change: np.array(masks, np.uint64) for change, masks in found.items()}


def linked_in_bucket(values: np.ndarray, changes: np.ndarray, radius: int, parities: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a variant in one bucket.

    Each linked value comes once, with the smallest value it is connected to here.
    """
    order = np.argsort(values)
    values, changes = values[order], changes[order]
    variants, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
    for change, masks in flips(radius, parities).items():
        at = np.flatnonzero(changes == change).astype(np.int32)
        variants.append((values[at, None].view(np.uint64) ^ masks).ravel())
        owners.append(np.repeat(at, len(masks)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variants)
    variants, owners = variants[order], owners[order]
    same = np.flatnonzero(variants[1:] == variants[:-1])
    pairs = np.unique(np.sort(np.stack([owners[same], owners[same + 1]], 1), axis=1), axis=0)
    a, b = pairs[:, 0], pairs[:, 1]
    close = np.bitwise_count(values[a].view(np.uint64) ^ values[b].view(np.uint64)) <= radius
    a, b, roots = a[close], b[close], np.arange(len(values))
    while True:
        low = np.minimum(roots[a], roots[b])
        before = roots.copy()
        np.minimum.at(roots, a, low)
        np.minimum.at(roots, b, low)
        roots = roots[roots]
        if (roots == before).all():
            break
    linked = np.flatnonzero(roots != np.arange(len(values)))
    return values[linked], values[roots[linked]]


def close_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``radius`` bits apart.

    ``distinct`` has one column of distinct 64-bit values. Not every close pair is
    listed, but any two are connected through listed ones.
    """
    if radius % 2 or radius < 0:
        raise ValueError("the radius must be an even number of bits")
    value = F.col(distinct.columns[0])
    total = distinct.count() * sum(math.comb(BITS, n) for n in range(radius // 2 + 1))
    parities = max(0, min(24, math.ceil(math.log2(max(1, total) / BUCKET_VARIANTS))))
    bucket = F.lit(0)
    for i in range(parities):
        mask = sum(1 << b for b in range(i, BITS, parities))
        odd = F.bit_count(value.bitwiseAND(F.lit(mask - (mask >> 63 << 64)))) % 2
        bucket = bucket + F.shiftleft(odd, i)
    changes = F.explode(F.array(*(F.lit(c) for c in flips(radius, parities))))
    dealt = distinct.select(value.alias("value"), bucket.cast("int").alias("home"), changes.alias("change"))
    dealt = dealt.select("value", "change", F.col("home").bitwiseXOR(F.col("change")).alias("bucket"))

    def link(rows: pa.Table) -> pa.Table:
        a, b = linked_in_bucket(rows["value"].to_numpy(), rows["change"].to_numpy(), radius, parities)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("bucket").applyInArrow(link, "a long, b long")


def near_duplicate_groups(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """The near-duplicate group of every document: (``doc_id``, ``fingerprint``, ``component_id``).

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and a
    group is everything that links reach. ``component_id`` is its smallest id; null ids
    belong to a group but do not name it. Texts without words are copies of each other.
    """
    marked = with_fingerprints(df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle)
    marked = written(marked.select("doc_id", "fingerprint"), "fingerprints")
    grouped = _grouped_fingerprints(marked, F.min("doc_id"), radius)
    names = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(grouped.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _grouped_fingerprints(marked: DataFrame, least: Column, radius: int) -> DataFrame:
    """(``fingerprint``, ``least``, ``root``) of the distinct fingerprints: the aggregate ``least``
    over the rows of each, and the value that all fingerprints of its group share."""
    distinct = written(marked.groupBy("fingerprint").agg(least.alias("least")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), radius))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    return written(grouped.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "groups")


def keep_one_of_each_group(df: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Documents without near-duplicates: of each group one row with the smallest ``doc_id`` stays.

    An id that repeats with texts of different groups stays once for each group. Documents
    with a null id always stay, as no group can name them. An empty table stays empty.
    """
    named, unnamed = df.where("doc_id IS NOT NULL"), df.where("doc_id IS NULL")
    place = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))  # tells texts of one id apart
    marked = with_fingerprints(named.select("text", place.alias("place")), "text", shingle)
    marked = written(marked.select("place", "fingerprint"), "fingerprints")
    grouped = _grouped_fingerprints(marked, F.min("place"), radius)
    first = grouped.groupBy("root").agg(F.min("least").alias("_first")).select("_first").distinct()
    kept = named.select(F.struct(*named.columns).alias("_row"), place.alias("_place"))
    kept = kept.join(first, kept["_place"] == first["_first"], "left_semi").dropDuplicates(["_place"])
    return kept.select("_row.*").union(unnamed)
