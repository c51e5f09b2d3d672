"""Token ids against the `tokenizers` library, and files and packing as round trips."""

import random

import numpy as np
import pytest

from logrange.llm import bpe_trie, packing, token_files
from logrange.llm.tokens import packed, plain_tokenizer, read_vocabulary, with_token_bytes

TEXTS = [
    "Plain words, then more words.", "", None, " leading and trailing ", "two  blanks\n\n new\tlines \n", "don't we'll I'M",
    "numbers 12345 and 3.14", "Ünïcödé Straße İstanbul", "ΟΔΟΣ Привет 日本語 🙂", "a<|endoftext|>b", "\x00 zero", "é ﬁ ½", "x" * 3000,
] + [" ".join(random.Random(i).choices(["the", "tokens", "tokenise", "in", "into", "internal"], k=30)) for i in range(20)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, tokens string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_the_librarys(docs, name):
    library = plain_tokenizer(read_vocabulary(name))
    for row in with_token_bytes(docs, "text", read_vocabulary(name)).collect():
        assert row["tokens"] == packed(library.encode(row["text"] or "", add_special_tokens=False).ids)


def test_trie_encodes_like_the_library_and_decodes_back(docs):
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    library = plain_tokenizer(vocabulary)
    encoded = bpe_trie.encode_texts(docs, "text", vocabulary)
    decoded = bpe_trie.decode_ids(encoded.withColumnRenamed("text", "before"), "ids", vocabulary)
    for row in decoded.collect():
        assert row["ids"] == library.encode(row["before"] or "", add_special_tokens=False).ids
        assert row["text"] == library.decode(row["ids"], skip_special_tokens=False) == (row["before"] or "")


def test_ids_stay_right_while_pieces_are_forgotten(monkeypatch):
    monkeypatch.setattr(bpe_trie, "MAX_PIECES", 20)
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    library = plain_tokenizer(vocabulary)
    encode = bpe_trie.PieceEncoder(vocabulary)
    texts = [t or "" for t in TEXTS] + ["it's (it's) its", " 's", "'s", "\n\n", "a \n b", "   ", " ", "x   y", "( ) , , ."]
    for start in range(len(texts)):
        batch = texts[start : start + 3] + texts[:2]
        assert encode(batch) == [packed(library.encode(t, add_special_tokens=False).ids) for t in batch]


def test_every_word_goes_through_the_trie(monkeypatch):
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    library = plain_tokenizer(vocabulary)
    encode = bpe_trie.PieceEncoder(vocabulary)
    seen, trie = [], encode.trie.encode
    monkeypatch.setattr(encode.trie, "encode", lambda words: seen.extend(words) or trie(words))
    special = next(iter(encode.special))
    texts = {
        "“curly” quotes — here": "Ġquotes", "two  blanks": "Ġblanks", "ends with one ": "ends", f"before{special} after": "Ġafter",
        "Привет всем": None, "日本語 🙂 e\u0301": None, "\u2003wide\u00a0 blanks\u3000\n\n x": "wide", special * 2: None,
    }
    for text, word in texts.items():
        seen.clear()
        assert encode([text]) == [packed(library.encode(text, add_special_tokens=False).ids)]
        assert word in seen if word else seen or text == special * 2


def test_code_lengths_are_limited_and_complete():
    counts = np.array([1, 1, 2, 4, 8, 16, 32, 64, 10**6])
    for limit in (4, 5, 8):
        lengths = token_files.code_lengths(counts, limit)
        assert lengths.max() <= limit and (0.5**lengths).sum() == 1
    assert token_files.code_lengths(counts, 8).tolist() == [8, 8, 7, 6, 5, 4, 3, 2, 1]
    with pytest.raises(ValueError):
        token_files.code_lengths(counts, 3)


def test_token_file_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    r = random.Random(5)
    rows = [(i, packed([min(40_000, int(r.expovariate(0.01))) for _ in range(r.choice([0, 1, 127, 128, 129, 700]))])) for i in range(60)]
    rows += [(70, None), (71, b"")]
    token_files.write_token_file(spark.createDataFrame(r.sample(rows, len(rows)), "doc_id long, tokens binary"), f"{scratch}/file")
    found = {x["doc_id"]: x for x in token_files.read_token_file(spark, f"{scratch}/file").collect()}
    start = 0
    for doc_id, tokens in rows:
        assert found[doc_id]["tokens"] == (tokens or b"") and found[doc_id]["start"] == start
        start += len(tokens or b"") // 4


def test_empty_token_file(spark, scratch):
    token_files.write_token_file(spark.createDataFrame([], "doc_id long, tokens binary"), f"{scratch}/file")
    assert token_files.read_token_file(spark, f"{scratch}/file").count() == 0


def test_pieces_fill_sequences_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    r = random.Random(6)
    sizes = [r.randint(1, 50) for _ in range(400)]  # small enough for the total to bound the sequences
    sizes += [0, 100, 101, 350]
    docs = spark.createDataFrame([(i, packed(range(n)), 3) for i, n in enumerate(sizes)] + [(999, None, 3)], "doc_id long, tokens binary, offset int")
    rows = packing.pack_pieces(packing.cut_documents(docs, capacity=100), capacity=100).collect()
    documents, sequences = {}, {}
    for x in sorted(rows, key=lambda x: (x["doc_id"], x["piece"])):
        documents[x["doc_id"]] = documents.get(x["doc_id"], b"") + bytes(x["tokens"])
        assert len(x["tokens"]) == 4 * x["length"] and (x["piece"] == 0 or x["length"] == 100)
        sequences.setdefault(x["sequence_id"], []).append((x["offset"], x["length"]))
    assert documents == {i: packed(range(n)) for i, n in enumerate(sizes)} | {999: b""}
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 100
    assert len(sequences) <= sum(sizes) / 100 + 8


def test_two_pieces_replace_a_small_one_where_they_fit_better():
    lengths = np.array([6, 3, 2, 2])
    sequence, _ = packing.best_two_fit(lengths, 10)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]
