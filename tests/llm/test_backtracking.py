"""Encoding by backtracking against `tiktoken`, and decoding as a round trip."""

import random

import pytest
import tiktoken

from logrange.llm import bpe_backtrack
from logrange.llm.memo import RecentMemo
from logrange.llm.tokens import BYTE_LEVEL_WORDS, packed, read_vocabulary

LINES = read_vocabulary("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    ranks = bpe_backtrack.read_ranks(LINES)
    return tiktoken.Encoding("library", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str | None]:
    r = random.Random(1)
    letters = ["ab ", "aab'st  \n", "é日本 语😀 　x\t", "".join(map(chr, range(0x32870, 0x32890))) + "a1 ", " \0"]
    tokens = list(bpe_backtrack.read_ranks(LINES))
    texts = ["".join(r.choices(r.choice(letters), k=r.randrange(40))) for _ in range(400)]
    texts += [b"".join(r.choices(tokens, k=r.randrange(1, 9))).decode("utf-8", "ignore") for _ in range(2000)]
    return [*texts, None, "", " ", "a" * 50_000, "don't we'll I'M", "ends with blanks  ", "a<|endoftext|>b"]


def test_ids_and_bytes(spark, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    encoded = bpe_backtrack.encode_by_ranks(docs, "text", LINES)
    rows = bpe_backtrack.decode_by_ranks(encoded, "tokens", LINES).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["text"] == texts[row["doc_id"]]
        assert row["tokens"] == packed(library.encode_ordinary(row["text"] or ""))
        assert row["bytes"] == (row["text"] or "").encode()


def test_a_token_that_merging_never_yields_stands_only_for_a_whole_word():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258, b"xbcd": 259}
    library = tiktoken.Encoding("small", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
    encode = bpe_backtrack.BacktrackEncoder(ranks).encode
    for word in ["abc", "xbcd", "xbcdx", "axbcd", "abcbc", "bcab", "aabbcc", "abab"]:
        assert encode(word.encode()) == library.encode_ordinary(word)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe_backtrack.decode_by_ranks(bpe_backtrack.encode_by_ranks(docs, "text", LINES), "tokens", LINES).count() == 0


def test_memo_keeps_what_is_used():
    memo, asked = RecentMemo(2), []

    def double(keys):
        asked.extend(keys)
        return [2 * k for k in keys]

    for keys in ({1, 2, 3}, {1, 4, 5}, {1, 6, 7}, {1, 2}):
        known = memo.learn(keys, double)
        assert all(known[k] == 2 * k for k in keys)
    assert asked.count(1) == 1 and asked.count(2) == 2
