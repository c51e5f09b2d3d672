"""Byte-pair encoding over a trie of distinct words, and decoding.

Any prefix of a word has one encoding, and that encoding is settled by its last
token: the token ``t`` for which the encoding of what comes before it, followed by
``t``, is left alone by the merge rules. So one *last token* per trie node is enough
to know the encoding of every prefix, and words that share a prefix share the work.

The trie of a batch's new words is held as their sorted list. In that order a word
has the path to its branching point in common with the word before it, so walking the
list with one stack of last tokens visits the trie depth first.
"""

from __future__ import annotations

import collections
import functools
import gc
import json
import os
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from logrange.llm.frames import add_columns, texts_of
from logrange.llm.memo import RecentMemo
from logrange.llm.tokens import BEYOND_LATIN, BYTE_LEVEL_WORDS, byte_letters, packed, plain_tokenizer

#: Pieces that a Python worker remembers in each of two generations.
MAX_PIECES = 320_000
#: Remembered token pairs and endings per Python worker; beyond it this memory starts anew.
MAX_KNOWN = 400_000
#: An id that no token has.
NO_TOKEN = 2**32 - 1


class WordTrie:
    """Encodes sets of words with one depth-first walk over their shared prefixes.

    Words are in the letters of a byte-level vocabulary, one letter a byte.
    """

    def __init__(self, vocabulary: str):
        self.model = plain_tokenizer(vocabulary).model
        texts = json.loads(vocabulary)["model"]["vocab"]
        self.text_of = {i: t for t, i in texts.items()}
        # A token that merging never yields for its own text cannot end an encoding.
        self.ids = {t: i for t, i in texts.items() if self._merged(t) == [i]}
        self.beginnings = {t[:end] for t in self.ids for end in range(len(t) + 1)}
        self.endings: dict[str, tuple[str, tuple[tuple[int, int, dict[int, bool]], ...]]] = {}
        # For each token, which tokens before it merging leaves apart from it.
        self.stays: dict[int, dict[int, bool]] = {i: {} for i in self.ids.values()}
        self.n_pairs = 0

    def _merged(self, text: str) -> list[int]:
        return [t.id for t in self.model.tokenize(text)]

    def _side_by_side(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two neighbouring tokens alone.

        ``left`` is -1 where ``right`` begins the word.
        """
        stays = left < 0 or self._merged(self.text_of[left] + self.text_of[right]) == [left, right]
        self.stays[right][left] = stays
        self.n_pairs += 1
        return stays

    def _ending(self, text: str) -> tuple[str, tuple[tuple[int, int, dict[int, bool]], ...]]:
        """The longest end of ``text`` that a token begins with, and the tokens that ``text``
        ends with, longest first, each with its length and known neighbours."""
        tail = next(text[i:] for i in range(len(text) + 1) if text[i:] in self.beginnings)
        found = [(self.ids[tail[i:]], len(tail) - i) for i in range(len(tail)) if tail[i:] in self.ids]
        tokens = tuple((token, length, self.stays[token]) for token, length in found)
        if not tokens:
            raise ValueError(f"the vocabulary has no token for {text[-1]!r}")
        self.endings[text] = tail, tokens
        return tail, tokens

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each of some distinct words."""
        if self.n_pairs > MAX_KNOWN:
            self.n_pairs = 0
            for neighbours in self.stays.values():
                neighbours.clear()
        if len(self.endings) > MAX_KNOWN:
            self.endings.clear()
        endings = self.endings
        encoded: dict[str, list[int]] = {}
        # For each depth of the path: the last token, and the end that a longer token may begin with.
        last, tails = [-1], [""]
        before = ""
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1 :], tails[shared + 1 :]
            tail = tails[-1]
            for letter in word[shared:]:
                text = tail + letter
                tail, tokens = endings.get(text) or self._ending(text)
                for token, length, stays in tokens:
                    left = last[-length]
                    fits = stays.get(left)
                    if fits or fits is None and self._side_by_side(left, token):
                        break
                last.append(token)
                tails.append(tail)
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end -= len(self.text_of[last[end]])
            encoded[word] = ids[::-1]
            before = word
        return [encoded[w] for w in words]


class PieceEncoder:
    """Encodes texts, remembering the ids of blank-separated pieces.

    A blank belongs to the word after it, so cutting before single blanks changes no
    word. Texts where that is not certain are cut into words by the library; the trie
    encodes these words too. A word is remembered as the piece that it would be: by the
    text after its blank, or with a blank before it if it has none of its own.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cutter = _word_cutter(spec)
        self.words_of = regex.compile(BYTE_LEVEL_WORDS).findall
        self.letters = str.maketrans({chr(b): c for b, c in byte_letters().items()})
        self.trie = WordTrie(vocabulary)
        gc.freeze()  # collections need not walk the vocabulary
        self.pieces = RecentMemo(MAX_PIECES)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        cut = [None if self._uncertain(text) else text.split(" ") for text in texts]
        for pieces in filter(None, cut):  # a first piece has no blank before it
            pieces[0] = " " + pieces[0]
        ids_of = self.pieces.learn(set().union(*filter(None, cut)), self._encode_pieces).__getitem__
        found = [None if pieces is None else b"".join(map(ids_of, pieces)) for pieces in cut]
        others = iter(self._encode_cut([text for text, pieces in zip(texts, cut, strict=True) if pieces is None]))
        return [next(others) if ids is None else ids for ids in found]

    def _encode_cut(self, texts: list[str]) -> list[bytes]:
        """The packed ids of texts that the library cuts into words and special tokens."""
        cut = []
        for text in texts:
            found = self.cutter.encode(text, add_special_tokens=False)
            # A special token stands as its packed id, a word as its piece.
            cut.append([packed([i]) if i != NO_TOKEN else _piece(text[a:b]) for i, (a, b) in zip(found.ids, found.offsets, strict=True)])
        known = self.pieces.add({x for parts in cut for x in parts if isinstance(x, str)}, self._encode_words)
        return [b"".join(x if isinstance(x, bytes) else known[x] for x in parts) for parts in cut]

    def _encode_pieces(self, keys: list[str]) -> list[bytes]:
        # Letters alone are one word, with the blank before them.
        cut = [[x] if x.isalpha() else [*map(_piece, self.words_of(_text(x)))] for x in keys]
        new = {words[0] for key, words in zip(keys, cut, strict=True) if words == [key]}
        whole = dict(zip(new, self._encode_words(new), strict=True))
        known = self.pieces.add({w for words in cut for w in words} - new, self._encode_words)
        return [whole[x] if x in whole else b"".join([whole[w] if w in whole else known[w] for w in words]) for x, words in zip(keys, cut, strict=True)]

    def _encode_words(self, pieces: Collection[str]) -> list[bytes]:
        """The packed ids of distinct pieces that are one word each."""
        return [*map(packed, self.trie.encode([self._in_letters(_text(x)) for x in pieces]))]

    def _in_letters(self, word: str) -> str:
        if word.isascii() and word.isprintable():  # of these only the blank has another letter
            return word.replace(" ", self.letters[32])
        return word.encode().decode("latin-1").translate(self.letters)

    def _uncertain(self, text: str) -> bool:
        return not text.isascii() and bool(BEYOND_LATIN(text)) or "  " in text or text.endswith(" ") or any(x in text for x in self.special)


def _text(piece: str) -> str:
    """What a remembered piece stands for in a text."""
    return piece[1:] if piece[:1] == " " else " " + piece


def _piece(word: str) -> str:
    """The piece that stands for a word; of several blanks none is taken off."""
    return word[1:] if word[:1] == " " != word[1:2] else " " + word


def _word_cutter(spec: dict) -> Tokenizer:
    """The library's tokenizer without merging: each word is one ``NO_TOKEN``, special tokens keep their ids."""
    known = {t["content"]: t["id"] for t in spec["added_tokens"]}
    model = {"type": "WordLevel", "vocab": known | {"": NO_TOKEN}, "unk_token": ""}
    # Post-processing would take the blanks out of the words' places.
    return plain_tokenizer(json.dumps(spec | {"model": model, "post_processor": None}))


@functools.lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> PieceEncoder:
    return PieceEncoder(vocabulary)


def encode_texts(df: DataFrame, text: str, vocabulary: str, name: str = "ids", keep_text: bool = True) -> DataFrame:
    """Add the token ids of a text column as ``array<int>``.

    ``vocabulary`` is the JSON of a byte-level BPE tokenizer. The ids are those of the
    `tokenizers` library without added start or end tokens. Null and empty texts give
    an empty array.
    """
    shipped = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        encode = _encoder(shipped.value)

        def ids(column: pa.Array) -> list[pa.Array]:
            found = encode(texts_of(column))
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int64).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<i4"))]

        return ids

    return add_columns(df, text, f"`{name}` array<int>", make, keep_text)


def decode_ids(df: DataFrame, ids: str, vocabulary: str, name: str = "text") -> DataFrame:
    """Add the text that a column of token ids stands for, special tokens included.

    Bytes that are not UTF-8 become replacement characters; null gives an empty text.
    """
    shipped = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        spec = json.loads(shipped.value)
        letters = {c: b for b, c in byte_letters().items()}
        table = collections.defaultdict(bytes)  # unknown ids stand for nothing
        table |= {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        table |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}

        def texts(column: pa.Array) -> list[pa.Array]:
            flat = column.flatten().to_numpy(zero_copy_only=False).tolist()
            ends = np.cumsum([0, *column.value_lengths().fill_null(0).to_pylist()]).tolist()
            bytes_of = table.__getitem__
            joined = [b"".join(map(bytes_of, flat[a:b])) for a, b in zip(ends, ends[1:], strict=False)]
            return [pa.array([x.decode("utf-8", "replace") for x in joined], pa.string())]

        return texts

    return add_columns(df, ids, f"`{name}` string", make)
