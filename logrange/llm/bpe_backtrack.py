"""Byte-level byte-pair encoding by backtracking over longest matches, and decoding.

Merging leaves the border between two neighbouring tokens alone or it does not, whatever
stands around them. A row of tokens that spells a word, with every border left alone, is
therefore the encoding of the word, and the only one. It is found from left to right: take
the longest token that the text goes on with and whose border to the token before it
stays, else a shorter one, else give the last token up. Places that no encoding can go on
from are remembered, so each place is given up at most once and the time is linear.

Words are bytes, read as Latin-1 letters for the automaton that finds the longest tokens.
"""

from __future__ import annotations

import base64
import functools

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from logrange.llm.frames import add_columns, texts_of
from logrange.llm.memo import RecentMemo
from logrange.llm.tokens import BYTE_LEVEL_WORDS, LATIN_END, packed

#: Text pieces, and words in them, that one Python worker remembers in each of two generations.
KNOWN_PIECES = 320_000
#: Stands between pieces while a text is cut; texts that hold it are cut by the pattern.
CUT = "\ue000"
#: What no token's id is.
NOTHING = -1
#: Later than any merge.
NEVER = 1 << 62


def read_ranks(lines: str) -> dict[bytes, int]:
    """The bytes of each token and its rank, from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())}


class Borders(dict):
    """Whether merging leaves the border between two tokens alone, by ``left << 32 | right``.

    ``parts`` has the parts that each usable token is merged from last.
    """

    def __init__(self, ranks: dict[bytes, int], parts: dict[bytes, list[bytes]]):
        super().__init__()
        self.ranks = ranks
        # What stands at a token's first (last) place while it grows by merging.
        self.first_grows = {ranks[token]: self._growth(token, parts, 0) for token in parts}
        self.last_grows = {ranks[token]: self._growth(token, parts, -1) for token in parts}

    def _growth(self, token: bytes, parts: dict[bytes, list[bytes]], side: int) -> list[tuple[bytes, int]]:
        """From the single byte at one side of a token up to the token: each with the rank that ends it."""
        growth, ends = [(token, NEVER)], self.ranks[token]
        while len(token) > 1:
            token = parts[token][side]
            growth.append((token, ends))
            ends = self.ranks[token]
        return growth[::-1]

    def __missing__(self, pair: int) -> bool:
        stays = self[pair] = self._stays(self.last_grows[pair >> 32], self.first_grows[pair & 0xFFFFFFFF])
        return stays

    def _stays(self, lefts: list[tuple[bytes, int]], rights: list[tuple[bytes, int]]) -> bool:
        i = j = 0
        while True:
            (left, left_ends), (right, right_ends) = lefts[i], rights[j]
            # Of equal merges the one further left comes first.
            across = self.ranks.get(left + right, NEVER)
            if across < left_ends and across <= right_ends and across != NEVER:
                return False
            if left_ends == right_ends == NEVER:
                return True
            if left_ends <= right_ends:
                i += 1
            else:
                j += 1


class BacktrackEncoder:
    """Encodes single words, given as bytes. The vocabulary holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # A token that merging never yields can only stand for a whole word.
        usable = {token: parts for token in ranks if len(parts := self._last_parts(token)) <= 2}
        self.length, self.shorter = ([NOTHING] * (max(ranks.values()) + 1) for _ in range(2))
        for token in usable:
            self.length[ranks[token]] = len(token)
            shorter = (token[:n] for n in range(len(token) - 1, 0, -1))
            self.shorter[ranks[token]] = next((ranks[x] for x in shorter if x in usable), NOTHING)
        self.borders = Borders(ranks, usable)
        self.automaton = ahocorasick.Automaton()
        for token in usable:
            self.automaton.add_word(token.decode("latin-1"), ranks[token])
        self.automaton.make_automaton()

    def _last_parts(self, token: bytes) -> list[bytes]:
        """The parts that merging, lowest rank first, joins last to get a token."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] == NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def encode(self, word: bytes) -> list[int]:
        """The ids of a word."""
        if word in self.ranks:
            return [self.ranks[word]]
        letters, stays = word.decode("latin-1"), self.borders
        path, last = [], 0
        for _, token in self.automaton.iter_long(letters):
            if path and not stays[last << 32 | token]:
                return self._backtrack(letters, path, token)
            path.append(token)
            last = token
        return path

    def _backtrack(self, letters: str, path: list[int], token: int) -> list[int]:
        """Go on from the tokens in ``path``, whose borders all stay; ``token`` is the longest after them."""
        length, shorter, stays, matches = self.length, self.shorter, self.borders, self.automaton.iter_long
        at, end, dead = sum(map(length.__getitem__, path)), len(letters), set()
        while True:
            while token != NOTHING and (at + length[token] in dead or path and not stays[path[-1] << 32 | token]):
                token = shorter[token]
            if token == NOTHING:
                dead.add(at)
                token = path.pop()
                at -= length[token]
            else:
                path.append(token)
                at += length[token]
                if at == end:
                    return path
                token = next(matches(letters, at))[1]


class TextCutter:
    """Cuts texts into words exactly as `tiktoken` does with the same pattern.

    The two expression engines know different Unicode versions. Characters that they put
    into different classes are swapped for a plain one of the right class while cutting.
    """

    CLASSES = {r"\p{L}": "x", r"\p{N}": "1", r"\s": "\t"}

    def __init__(self, pattern: str = BYTE_LEVEL_WORDS):
        self.words = regex.compile(pattern)

    @functools.cached_property
    def plain(self) -> dict[int, str]:
        """A character of the same class for each one that the engines disagree on."""
        every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
        single = {bytes([b]): b for b in range(256)}
        plain: dict[int, str] = {}
        for kind, sample in self.CLASSES.items():
            engine = tiktoken.Encoding("class", pat_str=kind, mergeable_ranks=single, special_tokens={})
            theirs, ours = set(bytes(engine.encode_ordinary(every)).decode()), set(regex.findall(kind, every))
            plain |= {ord(c): "!" for c in ours - theirs if ord(c) not in plain} | {ord(c): sample for c in theirs - ours}
        return plain

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or max(text) < LATIN_END:
            return self.words.findall(text)
        return [text[slice(*m.span())] for m in self.words.finditer(text.translate(self.plain))]


class PieceEncoder:
    """Encodes texts, remembering the ids of pieces that begin with a blank.

    A word takes at most one blank before it along. So a text may be cut before single
    blanks without cutting a word; texts with blanks in a row are cut into words instead.
    """

    def __init__(self, lines: str, pattern: str):
        self.word = BacktrackEncoder(read_ranks(lines))
        self.cut = TextCutter(pattern)
        self.pieces, self.words = RecentMemo(KNOWN_PIECES), RecentMemo(KNOWN_PIECES)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        parts = [
            self.cut(text) if "  " in text or CUT in text else text.replace(" ", CUT + " ").split(CUT) for text in texts
        ]
        ids_of = self.pieces.learn(set().union(*parts), self._encode).__getitem__
        return [b"".join(map(ids_of, x)) for x in parts]

    def _encode(self, pieces: list[str]) -> list[bytes]:
        # Letters alone are one word, with the blank before them.
        words = [(x,) if x.isascii() and x[1:].isalpha() and x[0] == " " else self.cut(x) for x in pieces]
        ids_of = self.words.learn(set().union(*words), self._encode_words).__getitem__
        return [ids_of(x[0]) if len(x) == 1 else b"".join(map(ids_of, x)) for x in words]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [packed(self.word.encode(word.encode())) for word in words]


@functools.lru_cache(maxsize=2)
def _encoder(lines: str, pattern: str) -> PieceEncoder:
    return PieceEncoder(lines, pattern)


def encode_by_ranks(
    df: DataFrame, text: str, ranks: str, name: str = "tokens", pattern: str = BYTE_LEVEL_WORDS, keep_text: bool = True
) -> DataFrame:
    """Add the token ids of a text column as packed little-endian unsigned 32-bit integers.

    ``ranks`` holds the lines of a rank file (token bytes in base64, rank), and
    ``pattern`` cuts texts into the words that are encoded separately. The ids are those
    of `tiktoken` without special tokens. Null and empty texts have no ids (empty bytes);
    repeated rows all stay, and an empty table gives an empty one. A column of ``df`` that
    is named ``name`` is replaced.
    """
    shipped = df.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encode = _encoder(shipped.value, pattern)
        return lambda column: [pa.array(encode(texts_of(column)), pa.binary())]

    return add_columns(df, text, f"`{name}` binary", make, keep_text)


def decode_by_ranks(df: DataFrame, tokens: str, ranks: str, name: str = "bytes", keep_tokens: bool = True) -> DataFrame:
    """Add the bytes that packed token ids stand for; null gives empty bytes.

    An id that the rank file lacks is an error.
    """
    shipped = df.sparkSession.sparkContext.broadcast(ranks)

    def make():
        token_bytes = {rank: token for token, rank in read_ranks(shipped.value).items()}.__getitem__

        def decode(column: pa.Array) -> list[pa.Array]:
            ids = (np.frombuffer(x or b"", "<u4").tolist() for x in column.to_pylist())
            return [pa.array([b"".join(map(token_bytes, x)) for x in ids], pa.binary())]

        return decode

    return add_columns(df, tokens, f"`{name}` binary", make, keep_tokens)
