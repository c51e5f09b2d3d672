"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one that adds passages
typical of toxic documents. A window (one word with its blanks) that is much shorter
under the toxic dictionary than under the ordinary one resembles toxic text. How much
each pair of window lengths says is calibrated on labelled documents, so thresholds
are learnt, not set by hand.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrange.llm.frames import add_columns, texts_of
from logrange.llm.learning import LogisticModel, labelled_sample

#: Ends each window and dictionary entry, so that a known word with its end is one match.
MARK = b" " + bytes(8)
#: Bytes of ordinary and of toxic passages in the dictionaries.
ORDINARY_BYTES, TOXIC_BYTES = 30_000, 60_000
#: How sure (as a likelihood ratio statistic) a passage must be typical of toxic text.
TYPICAL = 16.0
#: Remembered windows per task.
MAX_KNOWN = 600_000

Cell = tuple[int, int]


def windows(text: str) -> set[bytes]:
    """The distinct windows of a text: its words in UTF-8."""
    return set(text.encode("utf-8", "replace").split())


class ToxicityModel:
    """Dictionaries, length calibration and the weights of a document's windows."""

    def __init__(self, toxic: Iterable[str], ordinary: Iterable[str]):
        toxic, ordinary = [windows(t) for t in toxic], [windows(t) for t in ordinary]
        in_toxic, in_ordinary = (Counter(w for ws in docs for w in ws) for docs in (toxic, ordinary))
        n_toxic, n_ordinary = max(1, len(toxic)), max(1, len(ordinary))

        def evidence(word: bytes) -> float:
            a, b = in_toxic[word], in_ordinary[word]
            if a / n_toxic <= 10 * b / n_ordinary:
                return 0.0
            expected = (a + b) / (n_toxic + n_ordinary)
            return 2 * sum(n * math.log(n / (size * expected)) for n, size in ((a, n_toxic), (b, n_ordinary)) if n)

        typical = {w: e for w, n in in_toxic.items() if n >= 4 and (e := evidence(w)) > TYPICAL}
        # What stands last in a dictionary is the cheapest to refer to, so both end alike.
        self.ordinary = _dictionary(in_ordinary, ORDINARY_BYTES)
        self.toxic = _dictionary(typical, TOXIC_BYTES) + self.ordinary
        measure = self.measure()
        cells = [Counter(map(measure, ws)) for ws in toxic + ordinary]
        known = Counter(c for found in cells for c in found)
        self.columns = {c: i for i, c in enumerate(sorted(c for c, n in known.items() if n >= 5))}
        rows = np.array([self.features(found) for found in cells]).reshape(len(cells), len(self.columns) + 1)
        self.weights = LogisticModel.fit(rows, np.arange(len(rows)) < len(toxic))

    def measure(self) -> Callable[[bytes], Cell]:
        """A function from a window to its gain and its length under the toxic dictionary."""
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)
        known: dict[bytes, Cell] = {}

        def lengths(word: bytes) -> Cell:
            cell = known.get(word)
            if cell is None:
                window = b" " + word + MARK
                length = len(toxic(window))
                cell = len(ordinary(window)) - length, length
                if len(known) > MAX_KNOWN:
                    known.clear()
                known[word] = cell
            return cell

        return lengths

    def features(self, cells: Counter[Cell]) -> np.ndarray:
        """The log counts of a document's windows by calibrated pair of lengths, and of all."""
        row = np.zeros(len(self.columns) + 1)
        for cell, n in cells.items():
            if (i := self.columns.get(cell)) is not None:
                row[i] = math.log1p(n)
        row[-1] = math.log1p(cells.total())
        return row


def _dictionary(words: dict[bytes, float], size: int) -> bytes:
    """The words of most weight in ``size`` bytes, the weightiest last."""
    best, used = [], 0
    for word in sorted(words, key=lambda w: (-words[w], w)):
        used += len(word) + len(MARK) + 1
        if used > size:
            break
        best.append(b" " + word + MARK)
    return b"".join(reversed(best)) or MARK


def _compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        13, dict_size=ORDINARY_BYTES + TOXIC_BYTES, source_size=64, min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0,
    )
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress


def fit_toxicity(labelled: DataFrame, text: str, toxic: str, max_documents: int = 3000) -> ToxicityModel:
    """Train on labelled documents: at most ``max_documents`` of each class are read.

    ``labelled`` holds training rows only; rows with a null text or label are left out.
    """
    sample = labelled_sample(labelled, text, toxic, max_documents)
    return ToxicityModel([t for t, y in sample if y], [t for t, y in sample if not y])


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to every row, from its whole text.

    Null and empty texts get the score of a text without windows.
    """
    shipped = df.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shipped.value
        measure = model.measure()

        def scores(column: pa.Array) -> list[pa.Array]:
            rows = [model.features(Counter(map(measure, windows(t)))) for t in texts_of(column)]
            return [pa.array(model.weights.probability(np.array(rows).reshape(len(column), -1)), pa.float64())]

        return scores

    return add_columns(df, text, "score double", make, keep_text).withColumn("score", F.coalesce("score", F.lit(0.0)))
