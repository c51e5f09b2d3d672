"""Line and near-duplicate removal, components and vector search against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logrange.llm import cover_tree, line_dedup, simhash
from logrange.llm.components import connected_components

NOTICE = "All pages of this network carry this line."
OWN = "These are the words of one page and of no other page"


def test_lines_on_many_sites_go_and_others_stay(spark):
    rows = [(i, f"{OWN} {i}\nmore own words {i}\n{NOTICE}", f"site{i % 12}") for i in range(24)]
    rows += [(100 + i, f"own text {i}\non one site only\nthat is all {i}", "site1") for i in range(20)]
    rows += [(200 + i, f"the same copied page\n{NOTICE}", f"site{i}") for i in range(12)]
    rows += [(300, None, "site1"), (301, "", "site2"), (302, f"a\nb and c and d and e and more\n\n{NOTICE}", None), (None, "x\ny", "site3")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, removed_lines int")
    found = {r["doc_id"]: r for r in line_dedup.remove_spread_lines(docs, min_sites=10).collect()}
    assert len(found) == len(rows)
    assert found[3]["text"] == f"{OWN} 3\nmore own words 3" and found[3]["removed_lines"] == 1
    assert found[100]["text"] == rows[24][1]
    assert found[200]["text"] == rows[44][1]  # a copied page is for document-level removal
    assert found[300]["text"] is None and found[301]["text"] == ""


def test_shared_lines_go_however_much_of_a_text_they_are(spark):
    slogan = "A second line that every site of the network shows below its pages."
    rows = [(i, f"{NOTICE}\nown {i}\n{slogan}", f"site{i}") for i in range(12)]
    rows += [(100, f"{NOTICE}\n{slogan}", "site1"), (101, NOTICE, "site2")]  # shared lines only, but no copied pages
    rows += [(200 + i, f"{slogan}\n{NOTICE}", f"site{i % 10}") for i in range(11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.remove_spread_lines(docs, min_sites=10).collect()}
    assert [found[i] for i in range(12)] == [(f"own {i}", 2) for i in range(12)]
    assert found[100] == ("", 2) and found[101] == ("", 1)
    assert all(found[200 + i] == (f"{slogan}\n{NOTICE}", 0) for i in range(11))


@pytest.mark.parametrize("sites", [9, 10, 11])
def test_counts_near_the_threshold_are_exact(spark, sites):
    docs = spark.createDataFrame([(f"{NOTICE}\n{i}", f"s{i % sites}") for i in range(40)], "text string, source string")
    assert line_dedup.spread_lines(docs, 10).count() == (sites >= 10)


def brute_components(n: int, links: list[tuple[int, int]]) -> list[int]:
    roots = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(roots[a], roots[b])
            changed |= roots[a] != low or roots[b] != low
            roots[a] = roots[b] = low
    return roots


def test_components_of_chains_stars_and_noise(spark):
    r = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 80)] + [(r.randrange(80, 200), r.randrange(80, 200)) for _ in range(60)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert [found.get(i, i) for i in range(200)] == brute_components(200, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("bucket_variants", [1 << 21, 1 << 14])
def test_near_duplicate_groups_match_all_pairs(spark, monkeypatch, bucket_variants):
    monkeypatch.setattr(simhash, "BUCKET_VARIANTS", bucket_variants)
    r = random.Random(2)
    texts = []
    for _ in range(25):
        words = [f"w{r.randrange(10**6)}" for _ in range(120)]
        texts += [" ".join(words), " ".join(words).upper(), " ".join(words[:-1] + ["end"]), " ".join(["start"] + words[1:])]
    texts += [None, "", " \n", "one two"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {x["doc_id"]: x for x in simhash.near_duplicate_groups(docs).collect()}
    prints = np.array([found[i]["fingerprint"] for i in range(len(texts))]).view(np.uint64)
    close = np.argwhere(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    assert [found[i]["component_id"] for i in range(len(texts))] == brute_components(len(texts), close.tolist())
    assert found[100]["component_id"] == found[101]["component_id"] == 100


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "same text here now"), (3, "same text here now"), (3, "same text here now"), (8, "something else entirely here"), (None, "same text here now")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(str(x["doc_id"]) for x in kept.collect()) == ["3", "8", "None"]


def test_texts_under_one_id_are_kept_apart(spark):
    one, two, three = "first text of four words", "second text says other things", "third text is alone here"
    rows = [(5, one, 1), (5, two, 2), (3, two, 3), (5, three, 4), (5, three, 5), (7, None, 6), (9, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((x["doc_id"], x["text"] or "") for x in kept.collect()) == [(3, two), (5, one), (5, three), (7, "")]
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0


@pytest.mark.parametrize("small", [False, True])
def test_search_matches_all_products(spark, monkeypatch, small):
    if small:  # several blocks and passes
        monkeypatch.setattr(cover_tree, "QUERIES", 7)
    r = np.random.default_rng(3)
    centres = r.normal(size=(6, 8))
    vectors = (centres[r.integers(0, 6, 900)] + 0.05 * r.normal(size=(900, 8))).astype(np.float32)
    vectors[100:400] = vectors[100]  # one vector many times: ties go to the smaller id
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [None] * 8, 1), (1002, [float("nan")] * 8, 1), (1003, [float("inf")] * 8, 1), (None, [1.0] * 8, 1)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").repartition(3)
    found = cover_tree.top_inner_products(data.where("vec_id % 50 = 0"), data, k=10)
    whole = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64)
    for query in range(0, 900, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:10]
        got = found.where(F.col("query_id") == query).orderBy("rank").collect()
        assert [(x["vec_id"], x["score"]) for x in got] == [(i, scores[i]) for i in best]
        if small:
            break
    assert cover_tree.top_inner_products(data.limit(0), data).count() == 0


def test_vectors_of_another_length_do_not_hide_others(spark):
    rows = [(0, [1.0, 2.0])] + [(i, [1.0, float(i)]) for i in range(1, 4)] + [(i, [1.0]) for i in range(10, 20)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = cover_tree.top_inner_products(data.where("vec_id = 0"), data, k=10, scale=1.0)
    assert [(x["vec_id"], x["score"]) for x in found.orderBy("rank").collect()] == [(3, 7), (2, 5), (1, 3)]
