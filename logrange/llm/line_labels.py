"""Quality rules with line sequence labelling.

Each line of a document is content or boilerplate. A linear-chain conditional random
field judges a line by its look and by its neighbours; the Viterbi path gives the
labels, and the share of characters in content lines decides whether a document
stays. Plain counts (words, symbols, repeated lines and word sequences) come with it,
and two of them reject a document whatever its lines look like.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrange.llm.frames import add_columns, texts_of
from logrange.llm.learning import labelled_sample

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
#: Words in a window when looking for repeated sequences.
WINDOW = 8
#: A document stays if at least this share of its characters is in content lines.
CONTENT_SHARE = 0.5
FEATURES = 8
#: Training documents are cut into stretches of so many lines.
STRETCH = 30


def line_features(line: str, seen_before: bool) -> list[float]:
    """How a line looks, each figure from 0 to 1."""
    words = line.split()
    n, size = len(words) or 1, len(line) or 1
    return [
        1.0,
        min(1.0, 4 * sum(map(line.count, SYMBOLS)) / size),
        sum(map(str.isupper, words)) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        min(1.0, 4 * sum(map(line.count, "0123456789")) / size),
        min(1.0, n / 20),
        float(line.rstrip().endswith((".", "!", "?", ":", ";"))),
        float(seen_before),
    ]


def document_features(lines: list[str]) -> np.ndarray:
    """The features of all lines with a word."""
    seen: set[str] = set()
    rows = []
    for line in lines:
        rows.append(line_features(line, line in seen))
        seen.add(line)
    return np.array(rows).reshape(-1, FEATURES)


class LineField:
    """A two-state conditional random field: state 1 is content, 0 boilerplate."""

    def __init__(self, emission: np.ndarray, transition: np.ndarray):
        self.emission, self.transition = emission, transition

    @classmethod
    def fit(cls, documents: list[np.ndarray], labels: list[int], steps: int = 60, rate: float = 0.5) -> LineField:
        """Raise the likelihood of documents whose lines all bear the document's label."""
        field = cls(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
        longest = max(map(len, documents))
        rows = np.zeros((len(documents), longest, FEATURES))
        for i, d in enumerate(documents):
            rows[i, : len(d)] = d
        sizes, truth = np.array([len(d) for d in documents]), np.eye(2)[np.array(labels)]
        inside = (np.arange(longest) < sizes[:, None])[..., None]
        moments = [np.zeros((2, *x.shape)) for x in (field.emission, field.transition)]
        for step in range(1, steps + 1):
            single, pair = field._expected(rows, sizes)
            wanted = np.einsum("dtf,ds->fs", rows, truth), np.diag((truth * (sizes - 1)[:, None]).sum(0))
            found = np.einsum("dtf,dts->fs", rows, single * inside), pair
            for x, w, f, m in zip((field.emission, field.transition), wanted, found, moments, strict=True):
                slope = (w - f) / sizes.sum() - 1e-3 * x
                m[0], m[1] = 0.9 * m[0] + 0.1 * slope, 0.99 * m[1] + 0.01 * slope**2
                x += rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
        return field

    def _expected(self, rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each line's state, and the expected count of state pairs."""
        scores = np.exp(np.clip(rows @ self.emission, -30, 30))
        moves, (n, longest, _) = np.exp(self.transition), scores.shape
        ahead, back = np.empty_like(scores), np.ones_like(scores)
        ahead[:, 0] = scores[:, 0] / scores[:, 0].sum(1, keepdims=True)
        for t in range(1, longest):
            ahead[:, t] = ahead[:, t - 1] @ moves * scores[:, t]
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(longest - 2, -1, -1):
            follows = (t + 1 < sizes)[:, None]
            later = scores[:, t + 1] * back[:, t + 1]
            joint = ahead[:, t, :, None] * moves * later[:, None]
            pairs += (joint / joint.sum((1, 2), keepdims=True) * follows[..., None]).sum(0)
            value = later @ moves.T
            back[:, t] = np.where(follows, value / value.sum(1, keepdims=True), 1.0)
        single = ahead * back
        return single / single.sum(2, keepdims=True), pairs

    def content(self, features: np.ndarray) -> np.ndarray:
        """Which lines the best path through a document marks as content."""
        (stay0, to1), (to0, stay1) = self.transition.tolist()
        best, came = (0.0, 0.0), []
        for a, b in (features @ self.emission).tolist():
            from0, from1 = best
            first = from1 + to0 > from0 + stay0, from1 + stay1 >= from0 + to1
            best = max(from0 + stay0, from1 + to0) + a, max(from0 + to1, from1 + stay1) + b
            came.append(first)
        marks, state = np.zeros(len(came), bool), best[1] >= best[0]
        for i in range(len(came) - 1, -1, -1):
            marks[i] = state
            state = came[i][state]
        return marks


def repeated_words(words: list[str] | list[bytes]) -> int:
    """How many words lie in a window of ``WINDOW`` words that occurs more than once."""
    windows = len(words) - WINDOW + 1
    if windows < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(windows, np.uint64)
    for i in range(WINDOW):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + (codes[i : i + windows] ^ codes[i : i + windows] >> np.uint64(29))
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    edges = np.zeros(len(words) + 1, np.int64)
    twice = np.zeros(windows, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges[:windows] += twice
    edges[WINDOW : WINDOW + windows] -= twice
    return int((np.cumsum(edges) > 0).sum())


def fit_line_field(labelled: DataFrame, text: str, quality: str, max_documents: int = 300) -> LineField:
    """Train on at most ``max_documents`` texts of each class of a document-level label.

    Good documents teach what content lines look like, bad ones boilerplate lines.
    Without documents of both classes every line counts as content.
    """
    sample = labelled_sample(labelled, text, quality, max_documents)
    stretches = [
        (rows[i : i + STRETCH], label)
        for text, label in sample
        for rows in [document_features(_lines(text))]
        for i in range(0, len(rows), STRETCH)
    ]
    if len({label for _, label in stretches}) < 2:
        return LineField(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
    return LineField.fit([rows for rows, _ in stretches], [label for _, label in stretches])


def _lines(text: str) -> list[str]:
    """The lines that hold a word."""
    return [line for line in text.split("\n") if line.strip(BLANKS)]


def judge_lines(df: DataFrame, field: LineField, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add counts and the verdict to every row, from its whole text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words`` (words in repeated 8-word sequences),
    ``content_share``, ``base_failed`` (under 20 words, or over 30 % of words repeated)
    and ``kept``. Null and empty texts have no words, so they fail.
    """
    shipped = df.sparkSession.sparkContext.broadcast(field)

    def judge(text: str) -> tuple:
        words = text.encode("utf-8", "replace").split()
        lines = _lines(text)
        marks = shipped.value.content(document_features(lines))
        sizes = np.array([len(x) for x in lines], np.int64)
        return (
            len(words),
            len(text) - sum(map(text.count, BLANKS)),
            sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(words),
            float(sizes[marks].sum() / max(1, sizes.sum())),
        )

    def columns(column: pa.Array) -> Iterable[pa.Array]:
        rows = [judge(t) for t in texts_of(column)]
        kinds = [pa.int64()] * 5 + [pa.float64()]
        return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]

    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double"
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = add_columns(df, text, fields, lambda: columns, keep_text).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= CONTENT_SHARE))
