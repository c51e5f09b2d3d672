"""Token alignment against a slow comparison of token places, and its counts against counting."""

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from logrange.llm import token_alignment
from logrange.llm.tokens import byte_letters, plain_tokenizer, read_model, read_vocabulary

FIRST, SECOND = read_vocabulary("byte_bpe_50k.json"), read_model("piece_bpe_32k.model")
r = random.Random(3)
WORDS = ["tokenise", "internal", "don't", "a,b;c", "(x)", "3.14", "Straße", "naïve", "日本語", "\n\n", "", "snake_case_name", "'s", "x'll,y"]
TEXTS = ["Plain words.", "ends with a blank ", "line\n after line\n", "mixed ▁ and plain", "", None, " ", "  two  blanks ", "a<|endoftext|>b <s>", "has ▁ inside", "\x00 zero", "é é ﬁ"]
TEXTS += [" ".join(r.choices(WORDS, k=r.randrange(1, 60))) for _ in range(30)]
TEXTS += ["".join(r.choices(WORDS, k=40)) for _ in range(10)] + ["x" * 700, TEXTS[20], TEXTS[20]]


def spans(tokens):
    at, found = 0, []
    for i, x in tokens:
        found.append((i, at, at + len(x)))
        at += len(x)
    return found


def slow_alignment(library, pieces, text):
    """Groups as text and the list of linked id pairs, by comparing all places."""
    letters = {c: b for b, c in byte_letters().items()}
    a = [(e, bytes(letters[c] for c in library.id_to_token(e))) for e in library.encode(" " + (text or ""), add_special_tokens=False).ids]
    names = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text or "")]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i, p in names]
    whole = (" " + (text or "")).encode()
    if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return "", [], 0, 0
    a, b = spans(a), spans(b)
    ends = sorted({x[2] for x in a} & {x[2] for x in b})
    groups = [
        "|".join(",".join(str(i) for i, _, end in side if start < end <= stop) for side in (a, b))
        for start, stop in zip([0, *ends], ends, strict=False)
    ]
    return ";".join(groups), [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e], len(a), len(b)


@pytest.fixture(scope="module")
def expected():
    library = plain_tokenizer(FIRST)
    library.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_proto=SECOND)
    return [slow_alignment(library, pieces, t) for t in TEXTS]


@pytest.mark.parametrize("size", [token_alignment.RANGE, 50, 7])
def test_alignment_in_byte_ranges(spark, monkeypatch, expected, size):
    monkeypatch.setattr(token_alignment, "RANGE", size)
    monkeypatch.setattr(token_alignment, "FAN_IN", 3)
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    found = {x["doc_id"]: x for x in token_alignment.align_tokens(docs, "text", FIRST, SECOND).collect()}
    assert len(found) == len(TEXTS)
    for i, (groups, links, n_a, n_b) in enumerate(expected):
        x = found[i]
        assert x["text"] == TEXTS[i] and x["groups"] == groups
        assert (x["n_a"], x["n_b"], x["n_links"]) == (n_a, n_b, len(links))
        assert x["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert {(y["a"], y["b"]): y["n"] for y in x["links"]} == Counter(links)


@pytest.mark.parametrize("common", [1 << 20, 20, 0])
def test_link_counts(spark, expected, common):
    rows = [(None if i == 9 else i, [(a, b, n) for (a, b), n in Counter(links).items()]) for i, (_, links, *_) in enumerate(expected)]
    aligned = spark.createDataFrame(rows, "doc_id long, links array<struct<a int, b int, n int>>")
    found = {x["doc_id"]: (x["n_best"], x["count_sum"]) for x in token_alignment.with_link_counts(aligned, common).collect()}
    counts = Counter(pair for _, links, *_ in expected for pair in set(links))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    for (i, _), (_, links, *_) in zip(rows, expected, strict=True):
        assert found[i] == (sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links))


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.align_tokens(docs, "text", FIRST, SECOND)
    assert token_alignment.with_link_counts(aligned).count() == 0
