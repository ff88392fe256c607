"""Vector search, quality rules, shards, archives and license scans against plain Python."""

import base64
import hashlib
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkframe.llm import license_scan, quality_rules, sharding, vector_search, warc_bundles as W
from tests.llm.corpus import documents, odd_texts, prose


@pytest.fixture()
def folder():
    return f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/out"


def test_vector_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 40)
    random = np.random.default_rng(3)
    vectors = {i: [float(x) for x in v] for i, v in enumerate(random.normal(size=(150, 8)))}
    vectors |= {i: vectors[0] for i in range(200, 230)}  # a large group of equal vectors
    vectors |= {300: [0.0] * 8, 301: [1e6] * 8, 302: [1.0, 2.0], 303: [2.0, 1.0]}
    vectors |= {310: [9e6, 0.0, -9e6, 1.0] * 2, 311: [3e9] + [0.0] * 7, 315: [-4e12] * 8}  # too large for 32 or 64 bits
    odd = [(400, None), (401, [1.0, None] * 4), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (None, [1.0] * 8)]
    rows = [(i, v, 0) for i, v in [*vectors.items(), *odd, (5, vectors[5])]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items()}
    expected = set()
    for i in (j for j in whole if j % 5 == 0):
        others = [(-sum(a * b for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i and len(v) == len(whole[i])]
        expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(sorted(others)[:5], 1)}
    found = vector_search.top_matches(table, F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == expected
    assert vector_search.top_matches(table.limit(0), F.lit(True)).count() == 0


def test_one_id_with_two_vectors_is_found_by_both(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [3.0, 0.0]), (3, [0.0, 2.0]), (4, [1e300, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_matches(table, F.col("vec_id").isin(1, 3), k=2, scale=1.0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, int(r.score)) for r in found) == [
        (1, 1, 3, 2), (1, 1, 4, 10**30), (1, 2, 2, 0), (1, 2, 2, 3), (3, 1, 1, 2), (3, 2, 2, 0),
    ]


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    symbols = len(re.findall(quality_rules.SYMBOLS, text))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_plain_python(spark):
    texts = [*odd_texts(), prose(1), prose(1), "a b c a b c a b c", "# x | y\n# x | y\n\n \r\n#", "a a a a"]
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    found = quality_rules.judged(documents(spark, texts)).collect()
    assert {r.doc_id: tuple(r[n] for n in names) for r in found} == {i: measures(t) for i, t in enumerate(texts)}


def test_quality_rules_name_what_fails(spark):
    sentence = " ".join(f"word{i} of the" for i in range(30))
    texts = [sentence, "too short", "spam " * 90, sentence + " ###" * 40]
    found = {r.doc_id: (r.base_failed, r.kept, r.failed) for r in quality_rules.judged(documents(spark, texts)).collect()}
    assert found[0] == (False, True, []) and found[1][2][0] == "too few words"
    assert found[2][:2] == (True, False) and "symbols" in found[3][2] and not found[3][1]
    assert quality_rules.judged(documents(spark, texts).limit(0)).count() == 0


def test_shards_hold_every_row_once(spark, folder):
    texts = [*odd_texts(), *[prose(i % 7) for i in range(190)]]
    docs = documents(spark, texts).unionByName(documents(spark, ["again", "again"]).withColumn("doc_id", F.lit(None).cast("long")))
    shards = sharding.write_shuffled_shards(docs, folder, shards=4, bucket_bytes=20_000)
    assert shards.select("row.*").exceptAll(docs).isEmpty() and docs.exceptAll(shards.select("row.*")).isEmpty()
    slots = {}
    for r in shards.select("shard", "slot").collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.write_shuffled_shards(docs, folder + "2", shards=4, bucket_bytes=20_000)
    assert again.exceptAll(shards).isEmpty()
    assert sharding.write_shuffled_shards(docs.limit(0), folder + "3").count() == 0


def test_archives_return_every_page(spark, folder):
    html = ["<p>one</p>", "<p>one</p>", "", None, "<p>é\r\n\r\nWARC/1.1</p>", "<p>one</p>", "x" * 600_000]
    pages = [(i, f"http://e.org/{i}?q=a b\r\nX: y", text, "clash") for i, text in enumerate(html)] + [(None, None, "<p>one</p>", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest string")
    index = W.write_archives(table, folder, date="2025-01-01T00:00:00Z")
    found = {r.page_id: r for r in W.read_archives(index, folder).collect()}
    payloads = {i: (text or "").encode() for i, _, text, _ in pages}
    assert {i: r.payload_bytes for i, r in found.items()} == {i: len(p) for i, p in payloads.items()}
    assert all(r.payload_digest == base64.b32encode(hashlib.sha1(payloads[i]).digest()).decode() for i, r in found.items())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {0: 5, 1: 5, 2: 3}
    assert all(r.payload == payloads[i] for i, r in found.items() if r.record_type == "response")
    one = W.read_archives(index.where("page_id = 4"), folder).collect()
    assert [r.page_id for r in one] == [4]
    assert W.read_archives(W.write_archives(table.limit(0), folder, date="2025-01-01T00:00:00Z"), folder).count() == 0


def test_addresses_of_stores_are_translated():
    assert W.arrow_uri("s3a://b/x") == "s3://b/x" and W.arrow_uri("file:/tmp/x") == "file:///tmp/x"
    assert W.arrow_uri("wasbs://c@acc.blob.core.windows.net/x") == "abfss://c@acc.dfs.core.windows.net/x"


def test_license_notices_are_confirmed_by_wording(spark):
    texts = [
        *odd_texts(), "Some text.\nLicensed under the Apache License, Version 2.0.\nMore", "and | x\nReleased under the MIT License.",
        "Licensed under the Apache License, Version 1.1.", "A license to cook. All rights reserved.", next(t for _, t, _ in license_scan.TEMPLATES if t.startswith("Permission")),
    ]
    found = {r.doc_id: [(n.license, n.differences) for n in r.notices] for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    first = len(odd_texts())
    assert all(found[i] == [] for i in range(first))
    assert [found[first + i] for i in range(5)] == [
        [("Apache-2.0", [])], [("MIT", [])], [], [("all-rights-reserved", [])], [("MIT", [])],
    ]
    assert license_scan.wording_differences("Released under an MIT License", "Released under the MIT License.") == ["-the", "+an"]


def test_every_known_notice_is_found_among_other_sentences(spark):
    texts = [f"Some text before it. {wording} More text." for _, wording, _ in license_scan.TEMPLATES]
    found = {r.doc_id: [(n.license, n.differences) for n in r.notices] for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert found == {i: [(name, [])] for i, (name, _, _) in enumerate(license_scan.TEMPLATES)}


def test_notices_name_the_right_license_or_none(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    commons = "This work is licensed under a Creative Commons {} 4.0 International License."
    opening = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    clause = "3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    expected = {
        commons.format("Attribution-NonCommercial"): ["CC-BY-NC-4.0"],
        commons.format("Attribution-NoDerivatives"): ["CC-BY-ND-4.0"],
        commons.format("Attribution-ShareAlike"): ["CC-BY-SA-4.0"],
        commons.format("Attribution"): ["CC-BY-4.0"],
        commons.format("Attribution-SomethingElse"): [],
        gnu.format("GNU Affero General Public License", 3): ["AGPL-3.0"],
        gnu.format("GNU Lesser General Public License", 3): ["LGPL-3.0"],
        gnu.format("GNU Lesser General Public License", 2.1): ["LGPL-2.1"],
        gnu.format("GNU General Public License", 2): ["GPL-2.0"],
        gnu.format("GNU Somewhat General Public License", 2): [],
        "This file is not licensed under the Apache License, Version 2.0.": [],
        "It was never released under the MIT License.": [],
        f"{opening}\n\n1. Keep this notice.": ["BSD-2-Clause"],
        f"{opening}\n\n{clause}": ["BSD-3-Clause", "BSD-3-Clause"],
        "A driving license is required. Some rights reserved seats.": [],
    }
    rows = license_scan.scan_licenses(documents(spark, list(expected))).collect()
    assert {list(expected)[r.doc_id]: [n.license for n in r.notices] for r in rows} == expected


def test_a_short_notice_is_found_at_the_end_of_a_long_footer(spark):
    footer = (
        "Contact the office to obtain a copy of the documentation and any other files | Persons who work for the public "
        "may use the source of this program and the terms that are subject to change without notice | Merge or modify "
        "the following form under the conditions of the international edition | "
    )
    found = license_scan.scan_licenses(documents(spark, [footer * 3 + "All rights reserved."])).first()
    assert [n.license for n in found.notices] == ["all-rights-reserved"]


def test_text_sizes_and_checksums(spark):
    row = documents(spark, ["é"]).select(sharding.text_bytes(F.col("text")), F.crc32(F.col("text").cast("binary"))).first()
    assert tuple(row) == (3, zlib.crc32("é".encode()))
