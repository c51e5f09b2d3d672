"""Column functions on key and value bytes. All run JVM-side inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def byte_length(c: str | Column) -> Column:
    """Byte length of a binary column; null counts 0, as does empty."""
    return F.coalesce(F.octet_length(_col(c)).cast("long"), F.lit(0).cast("long"))


def record_bytes(key: str | Column = "key", value: str | Column = "value") -> Column:
    """Bytes of key plus value, nulls as 0. Wire overhead is ignored."""
    return byte_length(key) + byte_length(value)


def utf8_text(c: str | Column) -> Column:
    """Bytes read as UTF-8 text; each invalid sequence becomes U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c: str | Column) -> Column:
    """True when the bytes are valid UTF-8; null for null."""
    return F.is_valid_utf8(_col(c).cast("string"))


def text_bytes(c: str | Column) -> Column:
    """UTF-8 bytes of a text column; null stays null, '' gives empty bytes."""
    return F.encode(_col(c), "UTF-8")


def digest(c: str | Column) -> Column:
    """A 256-bit digest of bytes, for comparing large payloads without carrying them."""
    return F.unhex(F.sha2(_col(c), 256))
