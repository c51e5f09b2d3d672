"""Exact top-k search by inner product with two cover trees.

Data vectors are searched in blocks. Each block gets a cover tree (a node's centre
covers all vectors below it within a radius, and radii shrink downwards), as do the
queries. For a pair of nodes, centres and radii bound every inner product between them.
If that bound is below the worst k-th score of the node's queries, the pair is skipped;
pairs of leaves are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a leaf, in a data block, and queries searched for in one pass.
LEAF, BLOCK, QUERIES = 256, 16_384, 4_096
#: A child's radius is at most this part of its parent's.
SHRINK = 0.7


class Node:
    """A centre, the radius around it, and children or (in a leaf) row numbers."""

    __slots__ = ("centre", "radius", "length", "rows", "children")

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, centre: np.ndarray):
        self.centre, self.rows, self.children = centre, rows, []
        self.length = float(np.linalg.norm(centre))
        away = np.linalg.norm(vectors[rows] - centre, axis=1)
        self.radius = float(away.max(initial=0.0))
        if len(rows) <= LEAF or not self.radius:
            return
        groups, left, away = [], rows, away
        while len(left):
            # The vector farthest from the centres so far covers all that are close to it.
            chosen = vectors[left[int(away.argmax())]]
            apart = np.linalg.norm(vectors[left] - chosen, axis=1)
            near = apart <= SHRINK * self.radius
            groups.append((left[near], chosen))
            left, away = left[~near], np.minimum(away, apart)[~near]
            if len(groups) > len(rows) // LEAF + 8:  # nothing clusters at this scale
                return
        self.children = [Node(vectors, group, chosen) for group, chosen in groups]


class TopK:
    """The best ``k`` scores of each query so far, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.ids, self.k = queries, ids, k
        self.tree = Node(queries, np.arange(len(ids)), queries.mean(0)) if len(ids) else None
        self.best: list[list[tuple[int, int]]] = [[] for _ in ids]
        self.worst = np.full(len(ids), -np.inf)

    def search(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Take a block of data vectors into account."""
        if self.tree is None or not len(ids):
            return
        data = Node(vectors, np.arange(len(ids)), vectors.mean(0))
        waiting = [(np.inf, self.tree, data)]
        while waiting:
            bound, q, d = waiting.pop()
            if bound < self.worst[q.rows].min():
                continue
            if not q.children and not d.children:
                self._multiply(q.rows, vectors, ids, d.rows)
                continue
            split_data = d.children and (not q.children or d.radius >= q.radius)
            pairs = [(q, x) for x in d.children] if split_data else [(x, d) for x in q.children]
            # The most promising pair is searched first: it raises the k-th scores.
            waiting += sorted(((self._bound(a, b), a, b) for a, b in pairs), key=lambda x: x[0])

    @staticmethod
    def _bound(q: Node, d: Node) -> float:
        """No inner product below the two nodes is larger; a little slack covers rounding."""
        centres = float(q.centre @ d.centre)
        most = centres + q.radius * d.length + d.radius * q.length + q.radius * d.radius
        return most + 1e-9 * (abs(most) + (q.length + q.radius) * (d.length + d.radius)) + 1e-6

    def _multiply(self, rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray, data: np.ndarray) -> None:
        scores = inner_products(self.queries[rows], vectors[data])
        scores[self.ids[rows][:, None] == ids[data]] = -np.inf  # a query is no candidate of its own
        # Equal scores may still win by a smaller id.
        for i in np.flatnonzero((scores >= self.worst[rows, None]).any(1)):
            found, query = scores[i], rows[i]
            if len(data) > self.k:
                kth = np.partition(found, len(data) - self.k)[len(data) - self.k]
                at = np.flatnonzero((found >= max(kth, self.worst[query])) & (found > -np.inf))
                at = at[np.lexsort((ids[data[at]], -found[at]))][: self.k]
            else:
                at = np.flatnonzero(found > -np.inf)
            new = [(-int(found[j]), int(ids[data[j]])) for j in at]
            self.best[query] = sorted(self.best[query] + new)[: self.k]
            if len(self.best[query]) == self.k:
                self.worst[query] = -self.best[query][-1][0]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of whole-numbered rows, exact."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return a @ b.T
    exact = np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T
    return exact.reshape(len(a), len(b)).astype(object)


def whole_vectors(column: pa.Array, scale: float, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of every usable vector, and which rows are usable.

    Null vectors, and those with null or non-finite components, are not, nor those of
    another length than ``width`` (by default the commonest).
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes nan
    if width is None:
        width = int(np.bincount(sizes[sizes > 0]).argmax()) if (sizes > 0).any() else 0
    rows = np.flatnonzero((sizes == width) & (sizes > 0))
    starts = np.cumsum(sizes) - sizes
    vectors = flat[starts[rows, None] + np.arange(width)]
    finite = np.isfinite(vectors).all(1)
    return np.floor(scale * vectors[finite]), rows[finite]


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int = 10, scale: float = 1024.0, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` data vectors with the largest inner product for every query.

    Components are made whole first: ``floor(scale * x)``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to the smaller id, and
    rows with the query's own id are left out. Null ids and unusable vectors take no
    part. Queries are broadcast in passes of about ``QUERIES``, whatever their number,
    and each pass reads the data once.
    """
    queries, data = (x.where(F.col(vec_id).isNotNull()).select(vec_id, vector) for x in (queries, data))
    passes = max(1, -(-queries.count() // QUERIES))
    spark = data.sparkSession
    found = []
    for number in range(passes):
        part = queries.where(F.pmod(F.xxhash64(vec_id), F.lit(passes)) == number).toArrow().combine_chunks()
        column = part[vector].combine_chunks() if part.num_rows else pa.array([], part.schema.field(vector).type)
        vectors, rows = whole_vectors(column, scale)
        shipped = spark.sparkContext.broadcast((vectors, part[vec_id].to_numpy()[rows]))
        found.append(data.mapInArrow(_searcher(shipped, k, scale), "query_id long, vec_id long, score long"))
    candidates = found[0]
    for more in found[1:]:
        candidates = candidates.union(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _searcher(shipped, k: int, scale: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, query_ids = shipped.value
        top = TopK(queries, query_ids, k)
        for batch in batches:
            vectors, rows = whole_vectors(batch.column(1), scale, queries.shape[1])
            ids = batch.column(0).to_numpy()[rows]
            for i in range(0, len(ids), BLOCK):
                top.search(vectors[i : i + BLOCK], ids[i : i + BLOCK])
        rows = [(int(q), i, -s) for q, best in zip(query_ids, top.best, strict=True) for s, i in best]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return search
