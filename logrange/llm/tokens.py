"""Token ids of whole texts, exactly as the `tokenizers` library gives them."""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import unicodedata

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from logrange.llm.frames import add_columns, texts_of

#: Beyond Latin letters, regular expression engines may differ in their Unicode version.
LATIN_END = "\u0370"
BEYOND_LATIN = re.compile(f"[{LATIN_END}-\U0010ffff]").search
#: How byte-level vocabularies cut a text into words before merging.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The JSON of a `tokenizers` file, read on the driver and shipped to the tasks.

    ``name`` is a file in ``folder``, which defaults to the environment's TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def read_model(name: str, folder: str | None = None) -> bytes:
    """The content of a `sentencepiece` model file, found like ``read_vocabulary``'s."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def plain_tokenizer(vocabulary: str) -> Tokenizer:
    """A tokenizer from its JSON, without truncation and padding."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_ranks(vocabulary: dict[str, int], end: bytes = b"") -> dict[bytes, int]:
    """The bytes of each token by id; ``end`` stands for the end-of-word sign ``</w>``."""
    byte_of = {c: b for b, c in byte_letters().items()}
    return {
        bytes(byte_of[c] for c in t.removesuffix("</w>")) + (end if t.endswith("</w>") else b""): i
        for t, i in vocabulary.items()
        if t.isprintable() and all(c in byte_of for c in t.removesuffix("</w>"))
    }


class TextEncoder:
    """Encodes texts with `tiktoken`'s merging, which takes less than half of the library's time.

    Both merge the same vocabulary in the same order. Texts that the two might cut
    into words differently (see ``_usual``) are left to the library.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.tokenizer = plain_tokenizer(vocabulary)
        special = [t["content"] for t in spec["added_tokens"]]
        texts = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.word_ends = spec["pre_tokenizer"]["type"] != "ByteLevel"
        self.unusual = [*special, "\0", "'"] if self.word_ends else special
        pattern, end = (r"[^\x00]+\x00", b"\0") if self.word_ends else (BYTE_LEVEL_WORDS, b"")
        self.fast = tiktoken.Encoding("fast", pat_str=pattern, mergeable_ranks=byte_ranks(texts, end), special_tokens={})
        kinds = [(r"\s", 0), (r"\p{L}", 1), (r"\p{N}", 2)]
        self.kind = np.array([next((k for p, k in kinds if regex.match(p, chr(c))), 3) for c in range(ord(LATIN_END))])

    def __call__(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if not self._usual(text):
            return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return self.fast.encode_to_numpy(self._ended(text) if self.word_ends else text).astype("<u4").tobytes()

    def _usual(self, text: str) -> bool:
        """Only Latin letters and plain signs, and nothing that is cut by a rule of its own."""
        if not text.isascii() and (BEYOND_LATIN(text) or self.word_ends and BEYOND_LATIN(_normal(text))):
            return False
        return not any(x in text for x in self.unusual)

    def _ended(self, text: str) -> str:
        """The lower-case words of a text, each followed by a zero: letters, signs, or one digit."""
        text = _normal(text)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kind = self.kind[codes]
        last = (kind != np.append(kind[1:], 0)) | (kind == 2)
        inside = kind > 0
        # Each character takes one place, the last of a word a second one, which stays zero.
        places = np.cumsum(inside.astype(int) + (last & inside))
        ended = np.zeros(int(places[-1]) if len(places) else 0, np.uint32)
        ended[(places - 1 - last)[inside]] = codes[inside]
        return ended.tobytes().decode("utf-32-le")


def narrowed(ids: bytes, width: int) -> bytes:
    """Packed 32-bit ids as integers of ``width`` bytes."""
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()


def _normal(text: str) -> str:
    return unicodedata.normalize("NFC", text).lower()


@functools.lru_cache(maxsize=4)
def _encoder(vocabulary: str) -> TextEncoder:
    return TextEncoder(vocabulary)


def with_token_bytes(
    df: DataFrame, text: str, vocabulary: str, name: str = "tokens", keep_text: bool = True, width: int = 4
) -> DataFrame:
    """Add the token ids of a text column as packed little-endian unsigned 32-bit integers.

    Four bytes a token: ``length(tokens) / 4`` counts them, ``substring`` cuts them.
    A null text has no tokens (empty bytes). With ``width`` 2 an id takes two bytes,
    enough for vocabularies below 65,536 entries.
    """
    shipped = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        encode = _encoder(shipped.value)
        return lambda column: [pa.array([narrowed(encode(t), width) for t in texts_of(column)], pa.binary())]

    return add_columns(df, text, f"`{name}` binary", make, keep_text)
