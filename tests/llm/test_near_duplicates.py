import re
from math import comb

import numpy as np
import pytest

import corpus_pipeline
from rinkframe.llm import near_duplicates as N
from rinkframe.llm.components import connected_components
from tests.llm.corpus import documents, odd_texts, prose


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def brute_force(texts, width, percent):
    sets = [shingles(text, width) for text in texts]
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def changed(text, places):
    words = text.split()
    for place in places:
        words[place] = f"new{place}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_match_a_comparison_of_all_pairs(spark, width, percent):
    base = prose(7, 200)
    copies = [changed(base, range(k, k + edits * 9, 9)) for k, edits in enumerate([1, 2, 3, 4, 5, 6, 8, 12])]
    texts = [*odd_texts(), base, base.upper(), *copies, *copies[:3], prose(8), prose(9, 4), prose(9, 4), "a", "one two"]
    found = N.near_duplicates(documents(spark, texts), width, percent).collect()
    assert sorted(tuple(r) for r in found) == brute_force(texts, width, percent)


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_DOCS", 20)
    base = prose(3, 150)
    texts = [changed(base, [i]) for i in range(90)] + [prose(i) for i in range(100, 110)]
    found = {r.doc_id: r.component_id for r in N.near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: 0 if i < 90 else i for i in range(100)}


def test_rows_without_an_id_and_empty_tables(spark):
    docs = documents(spark, [prose(1), prose(1)])
    nameless = spark.createDataFrame([(None, prose(1), "", "", "")], docs.schema)
    found = N.near_duplicates(docs.unionByName(nameless)).collect()
    assert sorted((r.doc_id is None, r.component_id, r.kept) for r in found) == [(False, 0, False), (False, 0, True), (True, None, True)]
    assert N.near_duplicates(docs.limit(0)).count() == 0


def test_pipeline_keeps_one_row_of_each_group_also_without_unique_ids(spark, scratch):
    one, two, three, four = (prose(i) for i in range(4))
    rows = [(1, one), (1, one), (2, two), (3, two), (3, three), (None, four), (None, four), (None, changed(one, [5])), (0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()
    assert {tuple(r) for r in kept} == {(1, one), (2, two), (3, three), (None, four), (0, "")} and len(kept) == 5


@pytest.mark.parametrize(("similarity", "most"), [(0.8, 3e-6), (0.85, 3e-8)])
def test_bands_hardly_miss_a_pair(similarity, most):
    missed = 0
    for equal in range(N.REGISTERS + 1):
        chance = comb(N.REGISTERS, equal) * similarity**equal * (1 - similarity) ** (N.REGISTERS - equal)
        missed += chance * (1 - comb(equal, N.BAND_ROWS) / comb(N.REGISTERS, N.BAND_ROWS)) ** N.BANDS
    assert missed < most


def test_estimates_follow_the_true_similarity():
    values = np.random.default_rng(1).integers(0, 2**63, 3000, dtype=np.uint64)
    sets = [np.unique(values[:2000]), np.unique(values[200:2000]), np.unique(values[2000:])]
    estimate = N.estimated_similarity(np.stack([N.registers(s) for s in sets]), np.array([len(s) for s in sets]))
    assert abs(estimate[0, 1] - 0.9) < 0.12 and abs(estimate[0, 2]) < 0.05
    assert N.shared_counts(sets)[0].tolist() == [2000, 1800, 0]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(1, 41)}, 101: 100}
