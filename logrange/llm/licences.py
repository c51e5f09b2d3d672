"""Licence scans with ordered signature rules.

``licences.txt`` holds the rules by hand: a label, a keyword and a regular expression
over a text's lower-case words. A rule runs only on texts with its keyword. Where
detections overlap, earlier rules win: a detection inside a stretch of words that an
earlier rule has claimed is dropped. A few base phrases are always reported, with the
places where they stand.
"""

from __future__ import annotations

import itertools
import re
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame

from logrange.llm.frames import add_columns, texts_of

#: Phrases that are reported wherever they stand, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: How sure a text is licensed, by what was found.
NAMED, NOTICE = 1.0, 0.5
NOTICES = ("reserved", "copyright-notice", "permission-required", "proprietary")
#: Maps each byte to itself in words (digits, lower-case letters, non-ASCII), else to a blank.
WORD_BYTES = bytes(b if chr(b).isdigit() and b < 128 or chr(b).islower() and b < 128 or b > 127 else 32 for b in bytes(range(256)).lower())


def expand(line: str) -> list[tuple[str, str, str]]:
    """The rules of one line: ``{1.0,2.0}`` gives a rule for each of its values.

    A list that comes twice (in label and pattern) takes the same value in both. In
    patterns the parts of a version are words of their own: 2.0 reads "2 0".
    """
    label, keyword, pattern = (part.strip() for part in line.split(" | "))
    lists = list(dict.fromkeys(x for x in re.findall(r"\{([^{}]+)\}", label)))
    rules = []
    for values in itertools.product(*(x.split(",") for x in lists)):
        name, text = label, pattern
        for written, value in zip(lists, values, strict=True):
            name, text = name.replace(f"{{{written}}}", value), text.replace(f"{{{written}}}", value.replace(".", " "))
        rules.append((name, keyword, text))
    return rules


def signature_rules() -> list[tuple[str, str, re.Pattern[str]]]:
    """All rules in order of priority: label, keyword, compiled pattern."""
    lines = files("logrange.llm").joinpath("licences.txt").read_text("utf-8").splitlines()
    rules = [rule for line in lines if line and line[0] != "#" for rule in expand(line)]
    return [(label, keyword, re.compile(rf" (?:{pattern})(?= )")) for label, keyword, pattern in rules]


def words_of(text: str) -> str:
    """The words of a text in lower case, with one blank around each."""
    words = text.encode("utf-8", "replace").translate(WORD_BYTES).split(b" ")
    return f" {b' '.join(filter(None, words)).decode('utf-8', 'replace')} "


class LicenceScanner:
    """Finds licence statements in texts."""

    def __init__(self):
        self.by_keyword: dict[str, list[tuple[int, str, re.Pattern[str]]]] = {}
        for rank, (label, keyword, pattern) in enumerate(signature_rules()):
            self.by_keyword.setdefault(keyword, []).append((rank, label, pattern))

    def detections(self, words: str) -> list[tuple[int, int, str]]:
        """Start, end and label of each detection that no earlier rule's contains."""
        rules = sorted((rule for key, rules in self.by_keyword.items() if key in words for rule in rules), key=lambda r: r[0])
        kept: list[tuple[int, int, str]] = []
        for _, label, pattern in rules:
            for found in pattern.finditer(words):
                start, end = found.span()
                if not any(a <= start and end <= b for a, b, _ in kept):
                    kept.append((start, end, label))
        return sorted(kept)

    def __call__(self, text: str) -> dict:
        words = words_of(text)
        places = []
        for phrase, label in BASE_PHRASES.items():
            at = words.find(f" {phrase} ")
            while at >= 0:
                places.append((at, label))
                at = words.find(f" {phrase} ", at + 1)
        found = self.detections(words)
        base, labels = {label for _, label in places}, {label for _, label in places} | {label for *_, label in found}
        starts = [words.count(" ", 0, at) for at in (min(places)[0], max(places)[0])] if places else [None, None]
        return {
            "n_words": words.count(" ") - 1 if len(words) > 2 else 0,
            "n_base": len(places),
            "first_word": starts[0],
            "last_word": starts[1],
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)),
            "score": (NAMED if labels - set(NOTICES) else NOTICE) if labels else 0.0,
            "detections": [{"label": x, "first": words.count(" ", 0, a), "words": words.count(" ", a, b)} for a, b, x in found],
        }


def scan_licences(df: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add what a licence scan finds in each row's whole text.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for the
    base phrases (word numbers from 0, null without a place); ``labels`` with those of
    all rules; ``score`` (1 for a named licence, 0.5 for mere notices, 0 for nothing);
    and ``detections`` (label, first word, number of words). Labels are distinct,
    sorted and comma-joined. Null reads as an empty text.
    """
    fields = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, detections array<struct<label: string, first: long, words: long>>"
    )
    places = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("words", pa.int64())]))
    kinds = dict(n_words=pa.int64(), n_base=pa.int64(), first_word=pa.int64(), last_word=pa.int64())
    kinds |= dict(base_labels=pa.string(), labels=pa.string(), score=pa.float64(), detections=places)

    def make():
        scan = LicenceScanner()

        def columns(column: pa.Array) -> list[pa.Array]:
            rows = [scan(t) for t in texts_of(column)]
            return [pa.array([r[name] for r in rows], kind) for name, kind in kinds.items()]

        return columns

    return add_columns(df, text, fields, make, keep_text)
