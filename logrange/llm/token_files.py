"""Token files: ids in length-limited canonical Huffman code.

Frequent ids get short codes, from counts over the whole corpus. A token file is a
folder with two Parquet tables:

* ``codes`` -- the code length of each id; canonical codes follow from the lengths.
* ``blocks`` -- runs of documents in ascending id order. A block holds its documents'
  ids and token counts, the code bits, and checkpoints: the bit where each document
  starts and where each further ``STEP`` tokens of it start. A reader decodes all
  stretches between checkpoints side by side, and any block without the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrange.llm.frames import slices

#: Longest code in bits; also the width of the decoding table.
LIMIT = 18
#: Tokens between two checkpoints of a document.
STEP = 128
#: A block is closed once it holds this many tokens.
BLOCK_TOKENS = 1 << 18


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """The lengths, at most ``limit``, of the best prefix code for positive counts.

    Package-merge: at each level, neighbouring items of the sorted list are paired
    into packages and merged with the single symbols again. How many symbols stand
    among the cheapest items of each level tells how long their codes are.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols do not fit codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    single = counts[order].astype(np.float64)
    packages, levels = np.empty(0), []
    for _ in range(limit):
        items = np.concatenate([single, packages])
        rank = np.argsort(items, kind="stable")
        levels.append(np.cumsum(rank < n))
        items = items[rank][: len(items) // 2 * 2]
        packages = items[::2] + items[1::2]
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for singles in reversed(levels):
        if not taken:
            break
        symbols = singles[taken - 1]
        lengths[order[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


class Code:
    """Canonical codes of token ids: shorter codes first, ids ascending within a length."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        width = 1 << LIMIT
        starts = np.cumsum(np.concatenate([[0], width >> lengths]))[:-1]
        self.length = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.code = np.zeros_like(self.length)
        self.length[ids], self.code[ids] = lengths, starts >> (LIMIT - lengths)
        self.symbol_at = np.zeros(width, np.uint32)
        self.length_at = np.ones(width, np.uint8)
        filled = np.repeat(np.arange(len(ids)), width >> lengths)
        self.symbol_at[: len(filled)], self.length_at[: len(filled)] = ids[filled], lengths[filled]

    def encode(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code some documents' tokens, each document from a new 32-bit word on.

        Returns the words, the first word of each document (and the end), and the bit
        at which each token starts.
        """
        lengths = self.length[tokens]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        first = np.concatenate([[0], np.cumsum(sizes)])
        words = (ends[first[1:]] - ends[first[:-1]] + 31) >> 5
        word_starts = np.concatenate([[0], np.cumsum(words)])
        at = ends[:-1] + np.repeat((word_starts[:-1] << 5) - ends[first[:-1]], sizes)
        bits = (self.code[tokens] << (64 - lengths - (at & 31)).astype(np.int64)).view(np.uint64)
        # Codes do not overlap, so adding up the halves of a word sets each bit once.
        out = np.bincount(at >> 5, bits >> np.uint64(32), word_starts[-1] + 1)
        out[1:] += np.bincount(at >> 5, bits & np.uint64(0xFFFFFFFF), word_starts[-1])[: word_starts[-1]]
        return out[:-1].astype(np.uint32), word_starts, at

    def decode(self, words: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The tokens of stretches that start at given bits and hold ``sizes`` tokens each."""
        wide = np.concatenate([words, np.zeros(2, np.uint32)]).astype(np.uint64)
        wide = wide[:-1] << np.uint64(32) | wide[1:]
        longest_first = np.argsort(-sizes, kind="stable")
        at, left = at[longest_first].astype(np.int64), sizes[longest_first]
        target = (np.cumsum(sizes) - sizes)[longest_first]
        tokens = np.empty(int(sizes.sum()), np.uint32)
        for i in range(int(sizes.max(initial=0))):
            running = int(np.searchsorted(-left, -i))  # stretches with more than i tokens
            at, target = at[:running], target[:running]
            seen = wide[at >> 5] >> (64 - LIMIT - (at & 31)).astype(np.uint64) & np.uint64((1 << LIMIT) - 1)
            tokens[target + i] = self.symbol_at[seen]
            at = at + self.length_at[seen]
        return tokens


def token_counts(df: DataFrame, tokens: str, width: int = 4) -> DataFrame:
    """How often each token id occurs: one row per id, summed within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in slices(batches):
            found = np.bincount(_ids(batch.column(0).to_pylist(), width))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[: len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"token": pa.array(ids, pa.int64()), "n": pa.array(total[ids], pa.int64())})

    return df.select(tokens).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_token_file(df: DataFrame, path: str, doc_id: str = "doc_id", tokens: str = "tokens", width: int = 4) -> None:
    """Write documents' packed token ids as a token file in ascending ``doc_id`` order.

    ``tokens`` holds little-endian unsigned ids of ``width`` bytes; null counts as no tokens. Rows
    with a null id come first, rows with equal ids are ordered by their tokens. ``df``
    is read twice (counts, then codes), so pass a stored table. Only the counts, one
    row per vocabulary entry, come to the driver.
    """
    spark = df.sparkSession
    counts = token_counts(df, tokens, width).orderBy("token").toPandas()
    ids, lengths = counts["token"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    codes = pa.table({"token": pa.array(ids, pa.int64()), "bits": pa.array(lengths, pa.int64())})
    spark.createDataFrame(codes).coalesce(1).write.parquet(f"{path}/codes")
    shipped = spark.sparkContext.broadcast((ids, lengths))
    kind = df.schema[doc_id].dataType
    blocks = T.StructType().add("part", T.IntegerType()).add("before", "long").add("n_tokens", "long")
    blocks = blocks.add("ids", T.ArrayType(kind)).add("sizes", T.ArrayType(T.LongType()))
    blocks = blocks.add("marks", T.ArrayType(T.LongType())).add("bits", "binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, before = Code(*shipped.value), TaskContext.get().partitionId(), 0
        held: list[pa.RecordBatch] = []
        waiting = 0
        for batch in slices(batches):
            held.append(batch)
            waiting += batch.column(1).nbytes // width
            if waiting >= BLOCK_TOKENS:
                block = _block(code, pa.Table.from_batches(held), part, before, width)
                before, held, waiting = before + block["n_tokens"][0].as_py(), [], 0
                yield block
        if held:
            yield _block(code, pa.Table.from_batches(held), part, before, width)

    (
        df.select(F.col(doc_id).alias("id"), F.col(tokens).alias("tokens"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "tokens")
        .mapInArrow(encode, blocks)
        .write.parquet(f"{path}/blocks")
    )


def _block(code: Code, rows: pa.Table, part: int, before: int, width: int) -> pa.RecordBatch:
    """One row that holds some documents' codes."""
    packed = rows["tokens"].to_pylist()
    sizes = np.array([len(x or b"") // width for x in packed], np.int64)
    words, _, at = code.encode(_ids(packed, width), sizes)
    # Every STEP-th token of each document is a checkpoint.
    within = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ids = rows["id"].combine_chunks()
    columns = {
        "part": pa.array([part], pa.int32()),
        "before": pa.array([before], pa.int64()),
        "n_tokens": pa.array([len(at)], pa.int64()),
        "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
        "sizes": pa.ListArray.from_arrays([0, len(sizes)], pa.array(sizes)),
    }
    marks = at[within % STEP == 0]
    columns["marks"] = pa.ListArray.from_arrays([0, len(marks)], pa.array(marks, pa.int64()))
    return pa.RecordBatch.from_pydict(columns | {"bits": pa.array([words.tobytes()], pa.binary())})


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a token file: ``doc_id``, ``start`` (tokens of all documents before), ``tokens``."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per written partition: where each starts in the whole file.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = dict(zip((p["part"] for p in parts), np.cumsum([0, *(p["n"] for p in parts)]).tolist(), strict=False))
    shipped = spark.sparkContext.broadcast((codes["token"].to_numpy(), codes["bits"].to_numpy(), starts))
    kind = blocks.schema["ids"].dataType.elementType
    result = T.StructType().add("doc_id", kind).add("start", "long").add("tokens", "binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, starts = shipped.value
        code = Code(ids, lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                part, before, _, doc_ids, sizes, marks, bits = (c[i] for c in batch.columns)
                sizes = np.array(sizes.as_py(), np.int64)
                per_document = (sizes + STEP - 1) // STEP
                stretches = np.full(int(per_document.sum()), STEP)
                last = np.cumsum(per_document)[sizes > 0] - 1
                stretches[last] = (sizes[sizes > 0] - 1) % STEP + 1
                words = np.frombuffer(bits.as_py(), np.uint32)
                data = code.decode(words, marks.values.to_numpy(), stretches).tobytes()
                ends = np.concatenate([[0], np.cumsum(sizes)])
                texts = [data[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.values,
                        pa.array(ends[:-1] + before.as_py() + starts[part.as_py()], pa.int64()),
                        pa.array(texts, pa.binary()),
                    ],
                    names=["doc_id", "start", "tokens"],
                )

    return blocks.select("part", "before", "n_tokens", "ids", "sizes", "marks", "bits").mapInArrow(decode, result)


def _ids(packed: list[bytes | None], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(x or b"" for x in packed), f"<u{width}")
