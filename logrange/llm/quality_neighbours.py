"""Quality by nearest-neighbour voting in a latent-semantic space.

A text becomes a vector of byte-trigram weights, to which one term for words repeated
in a row is added. A singular value decomposition of labelled texts gives the latent
axes. Every document is then compared with all labelled vectors, block by block, and
its most similar neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logrange.llm.frames import add_columns, texts_of
from logrange.llm.learning import labelled_sample

#: Hashed trigram terms, latent axes, neighbours that vote, and documents compared at a time.
TERMS, AXES, NEIGHBOURS, BLOCK = 2048, 64, 11, 512
#: Weight of the repetition term beside all trigrams together.
REPETITION = 3.0


def term_weights(text: str) -> np.ndarray:
    """Log frequencies of hashed byte trigrams per 2000 bytes, and repetition last."""
    terms = np.zeros(TERMS + 1, np.float32)
    codes = np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(codes) > 2:
        hashed = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * 40503 >> 7 & TERMS - 1
        terms[:-1] = np.log1p(np.bincount(hashed, minlength=TERMS) * (2000 / len(codes)))
        words = text.split()
        repeated = sum(map(operator.eq, words, words[1:])) / max(1, len(words) - 1)
        terms[-1] = repeated * np.linalg.norm(terms)
    return terms


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class NeighbourModel:
    """Labelled vectors and the axes that documents are projected on."""

    def __init__(self, texts: Iterable[str], labels: Iterable[int], seed: int = 0):
        terms = np.array([term_weights(t) for t in texts], np.float32).reshape(-1, TERMS + 1)
        self.labels = np.array(list(labels), np.float32)
        self.rarity = np.log(max(1, len(terms)) / (1 + (terms > 0).sum(0))).astype(np.float32) + 1
        self.rarity[-1] = REPETITION
        weighted = unit_rows(terms * self.rarity)
        # Randomised subspace iteration: a few products with the matrix find its main axes.
        span = np.random.default_rng(seed).normal(size=(TERMS + 1, AXES + 8)).astype(np.float32)
        for _ in range(5):
            span, _ = np.linalg.qr(weighted.T @ (weighted @ span))
        _, _, turn = np.linalg.svd(weighted @ span, full_matrices=False)
        self.axes = (span @ turn.T)[:, :AXES]
        self.vectors = unit_rows(weighted @ self.axes)

    def scores(self, texts: list[str]) -> np.ndarray:
        """The share of label 1 in the similarity-weighted vote for each text."""
        blocks = [self._votes(texts[i : i + BLOCK]) for i in range(0, len(texts), BLOCK)]
        return np.concatenate([np.zeros(0), *blocks])

    def _votes(self, texts: list[str]) -> np.ndarray:
        k = min(NEIGHBOURS, len(self.labels))
        if not k:
            return np.full(len(texts), 0.5)
        terms = np.array([term_weights(t) for t in texts])
        cosines = unit_rows(unit_rows(terms * self.rarity) @ self.axes) @ self.vectors.T
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-3).astype(np.float64) ** 4
        return np.clip((weights * self.labels[nearest]).sum(1) / weights.sum(1), 0, 1)


def fit_quality(labelled: DataFrame, text: str, quality: str, max_documents: int = 1500) -> NeighbourModel:
    """Build the labelled vectors from at most ``max_documents`` texts of each class.

    ``labelled`` holds training rows only. The model's size, and so what is broadcast,
    depends on ``max_documents`` alone.
    """
    sample = labelled_sample(labelled, text, quality, max_documents)
    return NeighbourModel([t for t, _ in sample], [y for _, y in sample])


def score_quality(df: DataFrame, model: NeighbourModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) to every row, from its whole text.

    A null text scores as an empty one, which is equally far from all labelled texts.
    """
    shipped = df.sparkSession.sparkContext.broadcast(model)

    def make():
        return lambda column: [pa.array(shipped.value.scores(texts_of(column)), pa.float64())]

    return add_columns(df, text, "score double", make, keep_text)
