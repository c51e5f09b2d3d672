"""Small models fitted on the driver from bounded samples of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest text that enters training whole; a longer one is represented by its hash order alone.
MAX_TRAINING_BYTES = 50_000


def labelled_sample(labelled: DataFrame, text: str, label: str, per_class: int) -> list[tuple[str, int]]:
    """At most ``per_class`` texts of label 1 and of label 0, as (text, label).

    The choice is by text hash: it does not depend on row order or partitioning, and
    copies of a text are taken once. Texts over ``MAX_TRAINING_BYTES`` are not used for
    training, which bounds what comes to the driver.
    """
    y, x = F.col(label).cast("int"), F.col(text)
    rows = labelled.where(x.isNotNull() & y.isin(0, 1) & (F.length(x.cast("binary")) <= MAX_TRAINING_BYTES))
    rows = rows.select(x.alias("text"), y.alias("label")).withColumn("hash", F.xxhash64("text"))
    taken = [
        rows.where(F.col("label") == value).dropDuplicates(["hash"]).orderBy("hash").limit(per_class).select("text", "label")
        for value in (1, 0)
    ]
    return [(r["text"], r["label"]) for part in taken for r in part.collect()]


def labelled_texts(
    docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, keep: Column, per_class: int = 3000
) -> DataFrame:
    """The texts (``text``, ``label``) of at most ``per_class`` labelled documents of each class.

    ``keep`` is a condition on the id. Documents are chosen by a hash of their id among
    the labels alone, so only the chosen ids, a bounded number, meet the texts.
    """
    usable = labels.where(keep).select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label"))
    chosen = [usable.where(F.col("label") == y).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for y in (1, 0)]
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen[0].union(chosen[1])), "_id").select("text", "label")


class LogisticModel:
    """Logistic regression with an intercept and a ridge penalty."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    @classmethod
    def fit(cls, rows: np.ndarray, positive: np.ndarray, ridge: float = 1.0, steps: int = 25) -> LogisticModel:
        """Newton's method; without rows the model says one half."""
        x = np.hstack([rows, np.ones((len(rows), 1))])
        weights = np.zeros(x.shape[1])
        for _ in range(steps):
            p = cls(weights).probability(rows)
            slope = x.T @ (p - positive) + ridge * weights
            curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
            weights = weights - np.linalg.solve(curvature, slope)
        return cls(weights)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights[:-1] + self.weights[-1], -500, 500)))


