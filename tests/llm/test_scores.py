"""Learnt filters on small texts that are made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from logrange.llm import licences, line_labels, quality_neighbours, toxicity
from logrange.llm.learning import labelled_sample

WORDS = "river stone window market garden letter morning table winter harbour silver music".split()
INSULTS = "blockhead numbskull"  # stand in for toxic words


def plain(seed: int, words: int = 60) -> str:
    r = random.Random(seed)
    return ". ".join(" ".join(r.choice(WORDS) + r.choice(["", "s", "ed"]) for _ in range(10)) for _ in range(words // 10)) + "."


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Null id and text, empty, blank, repeated and very long texts, and clashing columns."""
    texts = [(1, plain(1)), (1, plain(1)), (None, plain(2)), (3, None), (4, ""), (5, " \n\t"), (6, plain(3, 50_000))]
    return spark.createDataFrame([(i, t, -1.0, 7) for i, t in texts], "doc_id long, text string, score double, n_words int")


def test_toxic_texts_score_high_and_plain_ones_low(spark, odd_rows):
    toxic = [plain(i).replace("river", INSULTS.split()[i % 2]) + " you " + INSULTS for i in range(200)]
    model = toxicity.ToxicityModel(toxic[:150], [plain(i) for i in range(1000, 1400)])
    held = [(i, t) for i, t in enumerate(toxic[150:])] + [(100 + i, plain(5000 + i)) for i in range(50)]
    scored = toxicity.score_toxicity(spark.createDataFrame(held, "doc_id long, text string"), model).toPandas()
    right = (scored.score >= 0.5) == (scored.doc_id < 100)
    assert right.mean() > 0.95
    odd = toxicity.score_toxicity(odd_rows, model).toPandas()
    assert len(odd) == 7 and odd.score.between(0, 0.5).all() and odd.columns.tolist().count("score") == 1


def test_neighbours_tell_repeated_words_from_prose(spark, odd_rows):
    junk = [" ".join(w for w in random.Random(i).choices(WORDS, k=5) for _ in range(12)) for i in range(150)]
    model = quality_neighbours.NeighbourModel([plain(i) for i in range(100)] + junk[:100], [1] * 100 + [0] * 100)
    assert (model.scores([plain(i) for i in range(500, 550)]) > 0.5).mean() > 0.95
    assert (model.scores(junk[100:]) < 0.5).mean() > 0.95
    odd = quality_neighbours.score_quality(odd_rows, model).toPandas()
    assert len(odd) == 7 and odd.score.between(0, 1).all()


def test_models_without_training_rows_still_score(spark):
    empty = spark.createDataFrame([], "text string, label int")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(empty, "text", "label")).first()["score"] <= 0.5
    assert quality_neighbours.score_quality(docs, quality_neighbours.fit_quality(empty, "text", "label")).first()["score"] == 0.5
    assert line_labels.judge_lines(docs, line_labels.fit_line_field(empty, "text", "label")).first()["n_words"] == 2
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit_toxicity(empty, "text", "label")).count() == 0


def test_training_sample_is_bounded_and_skips_unusable_rows(spark):
    rows = [(f"text {i}", i % 2) for i in range(50)] + [("text 1", 1), (None, 1), ("x", None), ("y", 7)]
    sample = labelled_sample(spark.createDataFrame(rows, "text string, label int"), "text", "label", 10)
    assert sorted(y for _, y in sample) == [0] * 10 + [1] * 10 and len(set(sample)) == 20


def repeated_by_pairs(words: list[str]) -> int:
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    return len({i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)})


def test_line_counts_match_a_plain_count(spark, odd_rows):
    r = random.Random(4)
    texts = ["\n".join(" ".join(r.choices("abc#", k=r.randint(0, 9))) for _ in range(12)) for _ in range(30)]
    field = line_labels.LineField.fit([line_labels.document_features(t.split("\n")) for t in texts], [i % 2 for i in range(30)], steps=3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in line_labels.judge_lines(docs, field).collect():
        lines = [x for x in row["text"].split("\n") if x.split()]
        words = row["text"].split()
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == row["text"].count("#") and row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == repeated_by_pairs(words)
    odd = line_labels.judge_lines(odd_rows, field).toPandas()
    assert len(odd) == 7 and (~odd[odd.n_words < 20].kept).all()


def test_best_path_marks_runs_of_symbol_lines(spark):
    good, bad = [plain(i).replace(". ", ".\n") for i in range(60)], ["\n".join(["## || $$ %% menu"] * 6)] * 60
    rows = [(t, 1) for t in good] + [(f"{t}\n# {i}", 0) for i, t in enumerate(bad)]
    field = line_labels.fit_line_field(spark.createDataFrame(rows, "text string, label int"), "text", "label")
    mixed = good[0].split("\n")[:3] + bad[0].split("\n")[:3]
    assert field.content(line_labels.document_features(mixed)).tolist() == [True] * 3 + [False] * 3


def test_licence_rules_and_base_phrases(spark, odd_rows):
    cases = {
        "Licensed under CC BY-NC 4.0.": ("cc-by", "cc-by,cc-by-nc-4.0", 2, 2, 1),
        "cc by cc by; All rights reserved": ("cc-by,reserved", "cc-by,reserved", 0, 4, 3),
        "GNU Lesser General Public License version 3": ("gpl", "gpl,lgpl-3", 2, 2, 1),
        "the MIT License": ("", "mit", None, None, 0),
        "Licensed under Ms-PL": ("", "ms-pl", None, None, 0),
        "Ms-RL applies": ("", "ms-rl", None, None, 0),
        "no statement": ("", "", None, None, 0),
    }
    docs = spark.createDataFrame([(t,) for t in cases], "text string")
    for row in licences.scan_licences(docs).collect():
        found = tuple(row[c] for c in ("base_labels", "labels", "first_word", "last_word", "n_base"))
        assert found == cases[row["text"]]
    assert len(licences.signature_rules()) > 200
    odd = licences.scan_licences(odd_rows)
    assert odd.where(F.col("text").isNull()).first()["n_words"] == 0 and odd.count() == 7
