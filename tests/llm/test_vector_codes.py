"""Vector codes against the plain algorithm in Python's whole numbers."""

import hashlib

import numpy as np
import pytest

from rinkframe.llm import vector_codes as V

ROWS = "vec_id long, embedding array<double>, label int, code string"


def plain(vectors, entries, rounds=4, parts=4):
    """(code, error) by id and the codebooks' hash, comparing every part with every entry."""
    whole = {i: [int(x * 1024 // 1) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = {}
            for i in cut:
                held.setdefault(nearest(cut[i][p], book)[1], []).append(cut[i][p])
            for k, members in held.items():
                book[k] = tuple(sum(column) // len(members) for column in zip(*members))
    found = {i: [nearest(part, book) for part, book in zip(cut[i], books)] for i in cut}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    result = {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}
    return result, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("size", [1.0, 1e4, 1e12])
def test_codes_equal_the_plain_algorithm(spark, monkeypatch, size):
    monkeypatch.setattr(V, "BLOCK_NUMBERS", 500)
    random = np.random.default_rng(8)
    centres = random.normal(size=(6, 8))
    vectors = {i: (centres[i % 6] + random.normal(size=8) / 9).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 340)}  # equal vectors
    vectors |= {i: [x * size for x in vectors[i]] for i in range(5, 300, 50)}
    odd = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [float("-inf")] * 8), (None, [1.0] * 8)]
    rows = [(i, v, i % 3, "clash") for i, v in vectors.items()] + [(i, v, None, "") for i, v in odd]
    found = V.compressed_vectors(spark.createDataFrame(rows, ROWS), entries=20).collect()
    codes, digest = plain(vectors, 20)
    assert {r.vec_id: (r.code, r.error) for r in found} == {i: (c, e if e < 2**63 else None) for i, (c, e) in codes.items()}
    assert {r.codebooks_sha256 for r in found} == {digest} and len(found) == len(vectors)


def test_whole_nodes_are_assigned_by_their_sums():
    rows = np.floor(np.random.default_rng(1).normal(size=(400, 3)) * 50)
    rows[200:] += 10_000
    book = np.array([[0.0] * 3, [10_000.0] * 3, [10_000.0] * 3])
    tree = V.Tree.over(rows, 16)
    assert len(list(V.decided(tree, V.Tree.over(book[:2], 1)))) == 2
    totals = V.entry_totals(tree, book)
    assert totals[:, -1].tolist() == [200, 200, 0] and totals[1, :-1].tolist() == rows[200:].sum(axis=0).tolist()


def test_vectors_of_unequal_lengths_and_sizes(spark):
    rows = [(1, [1e300, 1.0, 2.0], 1, ""), (2, [1.0, 1.0, 2.0, 4.0, 5.0], 1, ""), (3, [], None, ""), (3, [], None, "")]
    found = V.compressed_vectors(spark.createDataFrame(rows, ROWS), entries=2).collect()
    assert sorted(r.vec_id for r in found) == [1, 2, 3, 3]
    assert V.compressed_vectors(spark.createDataFrame([], ROWS)).count() == 0
