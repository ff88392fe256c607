"""Collocations against plain counting."""

import re
from collections import Counter

import numpy as np
import pytest

from rinkframe.llm import collocations as C
from tests.llm.corpus import odd_texts

ROWS = "text string, lang string, phrase string, n string"


def counted(rows, longest, least, most, covered=50):
    """What ``collocations`` must return, by counting every phrase of every text."""
    found, by_lang = set(), {}
    for text, lang in rows:
        by_lang.setdefault(lang or "und", []).append(text or "")
    for lang, texts in by_lang.items():
        times = Counter()
        for text in texts:
            text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text)
            for piece in re.split("[.,;:!?\x0a-\x0d]", text):
                words = re.findall("[^\x20\x09]+", piece)
                times.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        known = {p: a for p, a in times.items() if len(p) > 1 and a >= least}
        inside = {
            p[i : i + k] for p, a in known.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= covered * times[p[i : i + k]]
        }
        ranked = []
        for p in known.keys() - inside:
            score, k = min((10**6 * times[p] ** 2 // (times[p[:k]] * times[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -times[p], " ".join(p).encode(), times[p[:k]], times[p[k:]]))
        n = sum(c for p, c in times.items() if len(p) == 1)
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return found


def texts(seed, rows=400):
    """Made-up texts over few words, frequent ones first, with all kinds of breaks."""
    random = np.random.default_rng(seed)
    words = ["the", "The", "of", "é", "ÉÉ", "new", "york", "city", "\x00", "a-b", *[f"w{i}" for i in range(40)]]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "! ", " ; "]
    for row in range(rows):
        picked = np.minimum(random.zipf(1.4, random.integers(0, 40)), len(words)) - 1
        text = "".join(words[i] + ends[random.integers(len(ends))] for i in picked)
        yield text + "new york city " * (row % 3), ["en", "de", None][row % 3 if row % 7 else 0]


@pytest.mark.parametrize("longest, least", [(2, 10), (3, 10), (4, 3)])
def test_phrases_equal_plain_counting(spark, monkeypatch, longest, least):
    monkeypatch.setattr(C, "BLOCK_WORDS", 1500)
    monkeypatch.setattr(C, "TEXT_BYTES", 500)
    rows = [*texts(longest), *[(text, "en") for text in odd_texts()], ("a b " * 5000, "en"), (None, None)]
    docs = spark.createDataFrame([(text, lang, "x", "y") for text, lang in rows], ROWS)
    found = {tuple(r) for r in C.collocations(docs, longest, least, most=60).collect()}
    assert found == counted(rows, longest, least, 60) and len(found) > 60


def test_no_texts_give_no_phrases(spark):
    assert C.collocations(spark.createDataFrame([(None, "en", "", "")], ROWS)).count() == 0
    assert C.collocations(spark.createDataFrame([], ROWS)).count() == 0


def test_a_table_with_every_mark_set_loses_no_phrase():
    words = [C.BREAK, b"a", b"b", b"c"]
    found = np.array([1, 2, 3, 0, 1, 2, 3, 1, 2, 0, 2, 3])
    every = np.full(C.MARK_BITS // 8, 255, np.uint8)
    (size, phrases, times), = C.phrase_counts(found, words, "en", 3, every)
    assert size == 3 and dict(zip(phrases, times.tolist())) == {b"a b c": 2, b"b c a": 1, b"c a b": 1}


def test_pairs_are_counted_alike_in_full_and_in_sparse_tiles():
    random = np.random.default_rng(5)
    left, right = np.minimum(random.zipf(1.2, (2, 300_000)), 3000) - 1
    pairs, times = C.pair_counts(left, right, 3000)
    assert dict(zip(pairs.tolist(), times.tolist())) == Counter((left * 3000 + right).tolist())
    assert len(C.pair_counts(left[:0], right[:0], 1)[0]) == 0
