"""Aligning the tokens that two tokenizers cut one text into.

Wherever a token of both kinds ends at the same byte, a *group* closes: the smallest runs
of tokens that stand for the same bytes. Tokens whose bytes overlap are *linked*.

A stretch of a text gives a fragment: an open head up to its first common end, closed
groups, and an open tail after the last one. Joining fragments closes what lies between
them and is associative, so a very long text is cut into byte ranges that different tasks
encode and align, and the fragments are joined level by level in a tree. A word belongs to
the range that it begins in; as the two tokenizers know different words, the two kinds of
tokens of a range begin and end at different bytes.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logrange.llm.frames import add_columns, slices, texts_of, written
from logrange.llm.memo import RecentMemo
from logrange.llm.tokens import TextEncoder, byte_letters

#: Aligned words that one Python worker remembers in each of two generations.
KNOWN_WORDS = 80_000
#: Stands between words while a text is cut; texts that hold it are aligned whole.
CUT = "\ue000"
#: Characters of a byte range; a longer text is cut into several.
RANGE = 1 << 16
#: Fragments joined by one task at each level of the tree.
FAN_IN = 16
#: Linked id pairs whose counts are broadcast: the most frequent ones, at 17 bytes each.
COMMON_PAIRS = 1 << 20
#: Where a word certainly begins for byte-level vocabularies, and for those with word-start pieces.
FIRST_BORDER = re.compile(r"(?<=[0-9A-Za-z])(?=[!-/:-@\[-`{-~])|(?<=\S)(?= \S)")
SECOND_BORDER = re.compile("(?<=[^ ▁])(?= )")

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,n:int>>"


@dataclass
class Open:
    """Neighbouring tokens of both kinds, and the byte that each kind begins at."""

    a: np.ndarray
    b: np.ndarray
    a_start: int = 0
    b_start: int = 0

    def __add__(self, other: Open) -> Open:
        return Open(
            np.concatenate([self.a, other.a]), np.concatenate([self.b, other.b]),
            self.a_start if len(self.a) else other.a_start, self.b_start if len(self.b) else other.b_start,
        )

    def cut(self, a: int, b: int, end: int) -> tuple[Open, Open]:
        """The first ``a`` and ``b`` tokens, which both end at byte ``end``, and the others."""
        return Open(self.a[:a], self.b[:b], self.a_start, self.b_start), Open(self.a[a:], self.b[b:], end, end)


NO_TOKENS = Open(np.empty(0, np.int64), np.empty(0, np.int64))


@dataclass
class Closed:
    """Finished groups: their text form, sizes, and links as ``a << 32 | b`` with their numbers."""

    groups: list[str] = field(default_factory=list)
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(3, np.int64))
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def __add__(self, other: Closed) -> Closed:
        pairs, at = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        times = np.bincount(at, np.concatenate([self.times, other.times]), len(pairs)).astype(np.int64)
        return Closed(self.groups + other.groups, self.sizes + other.sizes, pairs, times)


@dataclass
class Fragment:
    """What a stretch of a text adds: ``closed`` is None while no end is in common."""

    head: Open
    closed: Closed | None = None
    tail: Open = field(default_factory=lambda: NO_TOKENS)


class Aligner:
    """Encodes stretches of text with both tokenizers and joins their fragments.

    ``first`` is the JSON of a byte-level vocabulary, ``second`` the content of a
    `sentencepiece` model whose pieces mark the beginning of words.
    """

    def __init__(self, first: str, second: bytes):
        self.first = TextEncoder(first)
        self.first.tokenizer.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=second)
        letters = {c: b for b, c in byte_letters().items()}
        vocabulary = self.first.tokenizer.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(letters[c] for c in token if c in letters)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("the second vocabulary has pieces that reach over the beginning of a word")
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.length_a, self.length_b = (np.array([*map(len, x)], np.int64) for x in (self.bytes_a, self.bytes_b))
        # Every token's text, followed by the sign after it: inside a group, and at the end of its side.
        self.texts = [f"{i}{sign}" for i in range(len(self.bytes_a)) for sign in ",|"]
        self.texts += [f"{i}{sign}" for i in range(len(self.bytes_b)) for sign in ",;"]
        self.words = RecentMemo(KNOWN_WORDS)

    def encode(self, a: str, b: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of two stretches; None if the tokens do not spell them.

        ``b`` is empty or begins with a blank, which the second tokenizer adds by itself.
        """
        ids_a = np.frombuffer(self.first(a), "<u4").astype(np.int64)
        ids_b = self.second.encode(b[1:], num_threads=1) if b else []
        if b"".join(map(self.bytes_b.__getitem__, ids_b)) != b.encode():
            return None
        if b"".join(map(self.bytes_a.__getitem__, ids_a.tolist())) != a.encode():
            return None
        return ids_a, np.array(ids_b, np.int64)

    def align(self, tokens: Open, begins: bool) -> Fragment:
        """Close all groups in a row of tokens. ``begins``: a group begins with the first ones."""
        ends_a = tokens.a_start + np.cumsum(self.length_a[tokens.a])
        ends_b = tokens.b_start + np.cumsum(self.length_b[tokens.b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        if not len(common):
            return Fragment(NO_TOKENS, Closed(), tokens) if begins else Fragment(tokens)
        head = NO_TOKENS
        if not begins:
            a, b = np.searchsorted(ends_a, common[0]) + 1, np.searchsorted(ends_b, common[0]) + 1
            head, tokens = tokens.cut(a, b, int(common[0]))
            ends_a, ends_b, common = ends_a[a:], ends_b[b:], common[1:]
        if not len(common):
            return Fragment(head, Closed(), tokens)
        a, b = np.searchsorted(ends_a, common[-1]) + 1, np.searchsorted(ends_b, common[-1]) + 1
        inside, tail = tokens.cut(a, b, int(common[-1]))
        return Fragment(head, self._close(inside, ends_a[:a], ends_b[:b], common), tail)

    def _close(self, tokens: Open, ends_a: np.ndarray, ends_b: np.ndarray, common: np.ndarray) -> Closed:
        _, pairs, texts = self._links(tokens, ends_a, ends_b, common)
        pairs, times = np.unique(pairs, return_counts=True)
        return Closed(["".join(texts)], np.array([len(ends_a), len(ends_b), len(common)]), pairs, times)

    def _links(self, tokens: Open, ends_a: np.ndarray, ends_b: np.ndarray, common: np.ndarray) -> tuple:
        """Where links end, their pairs of ids, and all tokens' texts in the order of groups."""
        # A link for every byte where a token ends: the two tokens that hold the byte.
        ends = np.union1d(ends_a, ends_b)
        pairs = tokens.a[np.searchsorted(ends_a, ends)] << 32 | tokens.b[np.searchsorted(ends_b, ends)]
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        last_a, last_b = common[group_a] == ends_a, common[group_b] == ends_b
        texts = np.empty(len(ends_a) + len(ends_b), np.int64)
        # The first tokenizer's tokens of a group stand before the second one's.
        texts[np.arange(len(ends_a)) + np.searchsorted(group_b, group_a)] = 2 * tokens.a + last_a
        texts[np.arange(len(ends_b)) + np.searchsorted(group_a, group_b, "right")] = 2 * (len(self.bytes_a) + tokens.b) + last_b
        return ends, pairs, list(map(self.texts.__getitem__, texts.tolist()))

    def rows(self, texts: list[str]) -> list[tuple]:
        """The columns ``ALIGNED`` for whole texts.

        Both tokenizers begin a word at a single blank. So what stands between such blanks
        is a fragment with nothing open, which is remembered.
        """
        cut = [_single_words(" " + x) if x else [] for x in texts]
        found = self.words.learn(set().union(*cut), self._align_words).__getitem__
        return [self._joined(list(map(found, words))) if words else self._whole(x) for words, x in zip(cut, texts, strict=True)]

    def _whole(self, text: str) -> tuple:
        tokens = self.encode(" " + text, " " + text) if text else None
        return self.row(tokens and self.align(Open(*tokens), begins=True))

    def _joined(self, words: list[tuple | None]) -> tuple:
        if None in words:
            return self.row(None)
        groups, pairs, numbers = zip(*words, strict=True)
        groups, pairs, n_a = "".join(groups), np.frombuffer(b"".join(pairs), np.int64), sum(numbers)
        n_groups, n_links = groups.count("|"), len(pairs)
        return n_a, n_links + n_groups - n_a, n_groups, n_links, groups[:-1], *np.unique(pairs, return_counts=True)

    def _align_words(self, words: list[str]) -> list[tuple | None]:
        """For words that begin with a blank: groups as text, pairs of linked ids, and ``n_a``."""
        plain = [i for i, x in enumerate(words) if x.isascii()]
        others = [i for i, x in enumerate(words) if not x.isascii()]
        aligned = [None] * len(words)
        for chosen in filter(None, (plain, others)):
            for i, found in zip(chosen, self._align_row([words[i] for i in chosen]), strict=True):
                aligned[i] = found
        return aligned

    def _align_row(self, words: list[str]) -> list[tuple | None]:
        """Words may stand in a row to be encoded at once. If tokens do not spell the row,
        halves of it are tried, down to the words at fault."""
        row = "".join(words)
        tokens = self.encode(row, row)
        if tokens is None:
            half = len(words) // 2
            return self._align_row(words[:half]) + self._align_row(words[half:]) if half else [None]
        a, b = tokens
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        ends, pairs, texts = self._links(Open(a, b), ends_a, ends_b, np.intersect1d(ends_a, ends_b, assume_unique=True))
        word_ends = np.cumsum([len(x) if x.isascii() else len(x.encode()) for x in words])
        last_a, last_b, last_link = (np.searchsorted(x, word_ends) + 1 for x in (ends_a, ends_b, ends))
        packed, aligned, text, link = pairs.tobytes(), [], 0, 0
        for next_text, next_link, n_a in zip((last_a + last_b).tolist(), last_link.tolist(), np.diff(last_a, prepend=0).tolist(), strict=True):
            aligned.append(("".join(texts[text:next_text]), packed[8 * link : 8 * next_link], n_a))
            text, link = next_text, next_link
        return aligned

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring stretches."""
        begins = left.closed is not None
        between = self.align((left.tail if begins else left.head) + right.head, begins)
        closed = [x.closed for x in (left, between, right) if x.closed is not None]
        if not closed:
            return between
        return Fragment(
            left.head if begins else between.head,
            functools.reduce(Closed.__add__, closed),
            right.tail if right.closed is not None else between.tail,
        )

    def row(self, whole: Fragment | None) -> tuple:
        """The columns ``ALIGNED`` for a whole text; one that tokens do not spell has none."""
        if whole is None or whole.closed is None or len(whole.head.a) or len(whole.tail.a) or len(whole.tail.b):
            return 0, 0, 0, 0, "", NO_TOKENS.a, NO_TOKENS.a
        n_a, n_b, n_groups = whole.closed.sizes.tolist()
        return n_a, n_b, n_groups, n_a + n_b - n_groups, "".join(whole.closed.groups)[:-1], whole.closed.pairs, whole.closed.times


def _single_words(text: str) -> list[str]:
    """The words of a text with the blank before each; none if a blank has no word after it."""
    return [] if "  " in text or text.endswith(" ") or CUT in text else text.replace(" ", CUT + " ").split(CUT)[1:]


@functools.lru_cache(maxsize=2)
def _aligner(first: str, second: bytes) -> Aligner:
    return Aligner(first, second)


def _columns(rows: list[tuple]) -> list[pa.Array]:
    """Rows of ``Aligner.row`` as Arrow columns."""
    *numbers, groups, pairs, times = zip(*rows, strict=True) if rows else [()] * 7
    joined, n = np.concatenate([NO_TOKENS.a, *pairs]), np.concatenate([NO_TOKENS.a, *times])
    links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (joined >> 32, joined & 0xFFFFFFFF, n)], ["a", "b", "n"])
    ends = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
    return [*(pa.array(x, pa.int64()) for x in numbers), pa.array(groups, pa.string()), pa.ListArray.from_arrays(ends, links)]


def align_tokens(df: DataFrame, text: str, first: str, second: bytes, keep_text: bool = True) -> DataFrame:
    """Add how the tokens of a text by two tokenizers correspond.

    The texts are encoded with a blank before them and without special tokens. New columns
    (those of ``df`` with these names are replaced): the numbers of tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``; ``groups`` as text, ``a1,a2|b1;a3|b2,b3``; and
    ``links``, how often each pair of ids is linked. Null and empty texts, and those that
    one tokenizer's tokens do not spell, have no tokens: zeros and empty values. Repeated
    rows all stay, and an empty table gives an empty one.
    """
    shipped = df.sparkSession.sparkContext.broadcast((first, second))

    def make():
        aligner = _aligner(*shipped.value)
        return lambda column: _columns(aligner.rows(texts_of(column)))

    long = F.coalesce(F.length(text) > RANGE, F.lit(False))
    short = add_columns(df.where(~long), text, ALIGNED, make, keep_text)
    return short.unionByName(_align_long(df.where(long), text, shipped).select(*short.columns))


def _ranges(text: str) -> Iterator[tuple[int, int, str, int, str]]:
    """The byte ranges of a text: number, and for both kinds of words the first byte and the text."""
    starts = range(RANGE, len(text), RANGE)
    cuts = [
        [0, *((m.start() if (m := border.search(text, at)) else len(text)) for at in starts), len(text)]
        for border in (FIRST_BORDER, SECOND_BORDER)
    ]
    a_start = b_start = 0
    for part in range(len(starts) + 1):
        a, b = (text[c[part] : c[part + 1]] for c in cuts)
        yield part, a_start, a, b_start, b
        a_start += len(a.encode())
        b_start += len(b.encode())


OPEN = "struct<a:array<bigint>,b:array<bigint>,a_start:bigint,b_start:bigint>"
FRAGMENT = (
    f"key string, part long, spelled boolean, head {OPEN}, tail {OPEN}, ended boolean, "
    "groups string, sizes array<bigint>, pairs array<bigint>, times array<bigint>"
)


def _packed(key: str, part: int, x: Fragment | None) -> dict:
    """A fragment as a row; None stands for a stretch that its tokens do not spell."""
    x, spelled = x or Fragment(NO_TOKENS), x is not None
    closed = x.closed or Closed()
    row = {"key": key, "part": part, "spelled": spelled, "ended": x.closed is not None, "groups": "".join(closed.groups)}
    return row | {"head": vars(x.head), "tail": vars(x.tail), "sizes": closed.sizes, "pairs": closed.pairs, "times": closed.times}


def _unpacked(row: dict) -> Fragment | None:
    def numbers(x):
        return np.array(x, np.int64)

    if not row["spelled"]:
        return None
    head, tail = (Open(numbers(x["a"]), numbers(x["b"]), x["a_start"], x["b_start"]) for x in (row["head"], row["tail"]))
    closed = Closed([row["groups"]], *(numbers(row[c]) for c in ("sizes", "pairs", "times")))
    return Fragment(head, closed if row["ended"] else None, tail)


def _align_long(df: DataFrame, text: str, shipped) -> DataFrame:
    """``align_tokens`` for texts of more than one byte range; equal texts are aligned once."""
    keyed = df.withColumn("_key", F.sha2(text, 256))
    schema = df.sparkSession.createDataFrame([], FRAGMENT).schema
    arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema])

    def cut(batches):
        for batch in batches:
            for key, x in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for part in _ranges(" " + x):
                    columns = [[v] for v in (key, *part)]
                    yield pa.RecordBatch.from_pydict(dict(zip(("key", "part", "a_start", "a", "b_start", "b"), columns, strict=True)))

    def align(batches):
        aligner = _aligner(*shipped.value)
        for batch in batches:
            for x in batch.to_pylist():
                tokens = aligner.encode(x["a"], x["b"])
                found = tokens and aligner.align(Open(*tokens, x["a_start"], x["b_start"]), begins=x["part"] == 0)
                yield pa.RecordBatch.from_pylist([_packed(x["key"], x["part"], found)], arrow)

    def join(rows: pa.Table) -> pa.Table:
        aligner = _aligner(*shipped.value)
        rows = sorted(rows.to_pylist(), key=lambda x: x["part"])
        found = [_unpacked(x) for x in rows]
        joined = functools.reduce(aligner.join, found) if None not in found else None
        return pa.Table.from_pylist([_packed(rows[0]["key"], rows[0]["part"] // FAN_IN, joined)], arrow)

    def finish(batches):
        aligner = _aligner(*shipped.value)
        names = [c.split()[0] for c in ALIGNED.split(", ")]
        for batch in batches:
            found = _columns([aligner.row(_unpacked(x)) for x in batch.to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["key"], *found], names=["_key", *names])

    texts = keyed.select("_key", F.col(text).alias("_text")).dropDuplicates(["_key"])
    ranges = texts.mapInArrow(cut, "key string, part long, a_start long, a string, b_start long, b string")
    fragments = written(ranges.repartition("key", "part").mapInArrow(align, schema), "fragments")
    last = fragments.agg(F.max("part")).first()[0] or 0
    while last:
        fragments = fragments.groupBy("key", F.expr(f"part div {FAN_IN}")).applyInArrow(join, schema)
        last //= FAN_IN
    aligned = fragments.mapInArrow(finish, f"_key string, {ALIGNED}")
    new = [c for c in aligned.columns if c != "_key"]
    return keyed.drop(*new).join(aligned, "_key").drop("_key")


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def link_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows each pair of ids is linked: (``a``, ``b``, ``rows``, ``best``).

    ``best``: no other pair with the same ``a`` is linked in more rows.
    """
    pairs = aligned.select(F.explode("links").alias("x")).select("x.a", "x.b")
    counts = written(pairs.groupBy("a", "b").agg(F.count("*").alias("rows")), "link-counts")
    most = counts.groupBy("a").agg(F.max("rows").alias("most"))
    return counts.join(most, "a").select("a", "b", "rows", (F.col("rows") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Add ``n_best``, the links whose pair is the commonest of its ``a``, and ``count_sum``.

    ``count_sum`` adds up, over all links of a row, in how many rows their pair is linked.
    The counts of the most frequent pairs (at most ``common_pairs``) are broadcast; links
    of other pairs are joined with theirs by a shuffle. ``links`` is left out.
    """
    spark = aligned.sparkSession
    rows = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = written(link_counts(rows), "best-links")
    # Whole classes of frequency, the highest first, as long as they fit.
    classes = counts.groupBy(F.floor(F.log2("rows")).alias("size")).count().orderBy(F.desc("size")).collect()
    taken = np.cumsum([0, *(x["count"] for x in classes)])
    fitting = int(np.searchsorted(taken, common_pairs, "right")) - 1
    least = 1 << classes[fitting - 1]["size"] if fitting else 1 << 62
    common = counts.where(F.col("rows") >= least).toArrow()
    pairs = common["a"].to_numpy().astype(np.int64) << 32 | common["b"].to_numpy()
    order = np.argsort(pairs)
    found = [x[order] for x in (pairs, common["rows"].to_numpy(), common["best"].to_numpy())]
    shipped = spark.sparkContext.broadcast(found)

    def look_up(batches):
        pairs, numbers, best = shipped.value
        for batch in slices(batches):
            links = batch["links"]
            a, b, n = (links.flatten().field(c).to_numpy().astype(np.int64) for c in "abn")
            row = np.repeat(np.arange(len(links)), links.value_lengths().to_numpy(zero_copy_only=False))
            at = np.minimum(np.searchsorted(pairs, a << 32 | b), max(0, len(pairs) - 1))
            known = pairs[at] == (a << 32 | b) if len(pairs) else np.zeros(len(a), bool)
            at, n_known, row_known = at[known], n[known], row[known]
            count_sum, n_best = np.zeros(len(links), np.int64), np.zeros(len(links), np.int64)
            np.add.at(count_sum, row_known, n_known * numbers[at])
            np.add.at(n_best, row_known, n_known * best[at])
            others = pa.StructArray.from_arrays([pa.array(x[~known].astype(np.int32)) for x in (a, b, n)], ["a", "b", "n"])
            ends = np.append(0, np.cumsum(np.bincount(row[~known], minlength=len(links)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["_row"], pa.array(n_best), pa.array(count_sum), pa.ListArray.from_arrays(ends, others)],
                names=["_row", "n_best", "count_sum", "links"],
            )

    looked_up = rows.select("_row", "links").mapInArrow(
        look_up, "_row long, n_best long, count_sum long, links array<struct<a:int,b:int,n:int>>"
    )
    rare = looked_up.select("_row", F.explode("links").alias("x")).select("_row", "x.a", "x.b", "x.n")
    rare = rare.join(counts.where(F.col("rows") < least), ["a", "b"])
    rare = rare.select("_row", F.when(F.col("best"), F.col("n")).otherwise(0).alias("n_best"), (F.col("n") * F.col("rows")).alias("count_sum"))
    sums = looked_up.select("_row", "n_best", "count_sum").union(rare).groupBy("_row")
    sums = sums.agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("links", "n_best", "count_sum").join(sums, "_row").drop("_row")
