"""Compresses vectors to one codebook index per part, with codebooks fitted by a dual-tree Lloyd algorithm.

A vector is cut into equal parts, and each part is replaced by the nearest entry of that
part's codebook.  Fitting repeats two steps: assign every part to its nearest entry, then
move each entry to the mean of its parts.

Parts lie in k-d trees of some thousand each, built once, and the entries in another one.
Distance bounds between the boxes of two nodes rule out entries for all parts of a node
together.  If one entry is left, the node's stored sum goes to it as a whole; where
several are left at the bottom of the tree, exact distances decide.  All arithmetic is on
whole numbers, so results do not depend on how Spark deals out the rows.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.sources.store import write_scratch

BLOCK_NUMBERS = 2**18  # components in the trees of one block
LEAF = 32
DIGIT = 32  # bits in which sums of any size travel between tasks


def whole_number(value: float, scale: int) -> int:
    """``scale * value`` as a double, rounded down; exact where a double has no room for the product."""
    product = value * scale
    return int(np.floor(product)) if np.isfinite(product) else int(value) * scale


def whole_numbers(vectors: list[np.ndarray], scale: int, width: int) -> np.ndarray:
    """One row per vector, followed by zeros up to ``width``.  Numbers too large for exact doubles become Python's."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    if exact_in_doubles(float(abs(rows).max(initial=0)) * scale, width):
        return np.floor(rows * scale)
    return np.array([[whole_number(x, scale) for x in row] for row in rows.tolist()], dtype=object).reshape(rows.shape)


def exact_in_doubles(largest: float | int, width: int) -> bool:
    """Whether squared distances between such numbers, and sums over a block, are exact in double precision."""
    return largest + 1 < (2**50 / width) ** 0.5


@dataclass
class Tree:
    """A k-d tree over rows of whole numbers.  Node 0 is the root; a node's first child follows it."""

    rows: np.ndarray  # in the order of the tree
    order: np.ndarray  # their places in the given array
    span: np.ndarray  # first row of each node and the one after its last
    second: np.ndarray  # each node's second child, 0 for a leaf
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray

    @classmethod
    def over(cls, rows: np.ndarray, leaf: int) -> Tree:
        order, spans, second = np.arange(len(rows)), [], []
        waiting = [(0, len(rows), None)]
        while waiting:
            start, end, parent = waiting.pop()
            if parent is not None:
                second[parent] = len(spans)
            spans.append((start, end))
            second.append(0)
            if end - start > leaf:
                held = rows[order[start:end]]
                widest = int((held.max(axis=0) - held.min(axis=0)).argmax())
                order[start:end] = order[start:end][np.argsort(held[:, widest], kind="stable")]
                middle = (start + end) // 2
                waiting += [(middle, end, len(spans) - 1), (start, middle, None)]
        ordered = rows[order]
        low, high, total = (
            np.stack([part(ordered[start:end], axis=0) for start, end in spans]) for part in (np.min, np.max, np.sum)
        )
        return cls(ordered, order, np.array(spans), np.array(second), low, high, total)

    def in_python_numbers(self) -> Tree:
        given = {name: _python_numbers(getattr(self, name)) for name in ("rows", "low", "high", "total")}
        return Tree(order=self.order, span=self.span, second=self.second, **given)


def _python_numbers(values: np.ndarray) -> np.ndarray:
    return np.array([int(x) for x in values.ravel()], dtype=object).reshape(values.shape)


def comparable(parts: Tree, entries: Tree) -> tuple[Tree, Tree]:
    """Both trees in doubles, or both in Python's numbers."""
    if parts.rows.dtype == entries.rows.dtype:
        return parts, entries
    return tuple(tree if tree.rows.dtype == object else tree.in_python_numbers() for tree in (parts, entries))


def possible(parts: Tree, node: int, entries: Tree, candidates: np.ndarray) -> np.ndarray:
    """The entry nodes that can hold the nearest entry of any part in ``node``.

    A node goes if its nearest corner is farther off than another node's farthest one.
    """
    below, above = entries.low[candidates] - parts.high[node], parts.low[node] - entries.high[candidates]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=1)
    farthest = (np.maximum(-below, -above) ** 2).sum(axis=1)
    return candidates[nearest <= farthest.min()]


def decided(parts: Tree, entries: Tree) -> Iterator[tuple[int, np.ndarray]]:
    """Nodes that cover all parts once, each with the entries (at least one) left for it, in ascending order."""
    waiting = [(0, np.array([0]))]
    while waiting:
        node, candidates = waiting.pop()
        while True:
            candidates = possible(parts, node, entries, candidates)
            inner = candidates[entries.second[candidates] > 0]
            if not len(inner):
                break
            candidates = np.concatenate([candidates[entries.second[candidates] == 0], inner + 1, entries.second[inner]])
            if parts.second[node]:
                break
        if parts.second[node] and (len(candidates) > 1 or entries.second[candidates[0]]):
            waiting += [(node + 1, candidates), (int(parts.second[node]), candidates)]
        else:
            yield node, np.sort(entries.order[entries.span[candidates, 0]])


def distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * (rows @ entries.T) + (entries**2).sum(axis=1)


def entry_totals(parts: Tree, book: np.ndarray) -> np.ndarray:
    """For every entry, the sum of the parts nearest to it and, in a last column, their number."""
    parts, entries = comparable(parts, Tree.over(book, 1))
    book = book if book.dtype == parts.rows.dtype else _python_numbers(book)
    totals = np.zeros((len(book), book.shape[1] + 1), parts.rows.dtype)
    for node, left in decided(parts, entries):
        start, end = parts.span[node]
        if len(left) == 1:
            totals[left[0], :-1] += parts.total[node]
            totals[left[0], -1] += int(end - start)
        else:
            rows = parts.rows[start:end]
            nearest = left[distances(rows, book[left]).argmin(axis=1)]
            np.add.at(totals[:, :-1], nearest, rows)
            np.add.at(totals[:, -1], nearest, 1)
    return totals


def codes(parts: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, ties to the lower index, and the squared distance; in the given order."""
    parts, entries = comparable(parts, Tree.over(book, 1))
    book = book if book.dtype == parts.rows.dtype else _python_numbers(book)
    code, error = np.zeros(len(parts.rows), np.int64), np.zeros(len(parts.rows), parts.rows.dtype)
    for node, left in decided(parts, entries):
        start, end = parts.span[node]
        away = distances(parts.rows[start:end], book[left])
        best = away.argmin(axis=1)
        places = parts.order[start:end]
        code[places], error[places] = left[best], away[np.arange(end - start), best]
    return code, error


def compressed_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """Codes of all rows of ``vectors`` (vec_id, embedding, label; other columns are ignored).

    Components are multiplied by ``scale`` and rounded down.  The codebooks start as the
    parts of the vectors with the ``entries`` (at most 256) smallest vec_ids; of several
    vectors with one id, the smallest counts.  Each of ``rounds`` rounds moves every entry
    that has parts to their mean, rounded down.  Returns vec_id, label (as text), code (two
    hex digits for each part), error (squared distance between the vector and its entries; NULL
    if too large for a long) and codebooks_sha256 (of all entries' components, joined by commas).

    Rows without a vec_id, a vector or with a component that is NULL or not finite are left
    out, and repeated rows are coded each.  A vector that is shorter than the longest one, or
    whose length the parts do not divide, counts as followed by zeros.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    ).where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(-(-longest // parts), 1)

    def cut(rows: np.ndarray) -> list[np.ndarray]:
        return [rows[:, i * width : (i + 1) * width] for i in range(parts)]

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(BLOCK_NUMBERS // (width * parts), LEAF)
        for batch in batches:
            for start in range(0, len(batch), step):
                block = batch.iloc[start : start + step]
                trees = [Tree.over(part, LEAF) for part in cut(whole_numbers(list(block["embedding"]), scale, width * parts))]
                yield pd.DataFrame({
                    "vec_ids": [block["vec_id"].to_numpy()], "labels": [block["label"].to_numpy()], "trees": [pickle.dumps(trees)],
                })

    blocks = write_scratch(kept.mapInPandas(build, "vec_ids array<long>, labels array<string>, trees binary"))
    first = [r[0] for r in kept.select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    # at most ``entries`` rows
    given = kept.where(F.col("vec_id").isin(first)).groupBy("vec_id").agg(F.min("embedding").alias("vector")).orderBy("vec_id")
    books = cut(whole_numbers([np.array(r["vector"]) for r in given.collect()], scale, width * parts))
    for _ in range(rounds if first else 0):
        books = _moved(books, blocks)
    text = ",".join(str(int(x)) for book in books for x in book.ravel())
    digest = hashlib.sha256(text.encode()).hexdigest()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, labels, trees in zip(batch["vec_ids"], batch["labels"], batch["trees"]):
                found = [codes(tree, book) for tree, book in zip(pickle.loads(trees), books)]
                errors = [sum(map(int, distance)) for distance in zip(*[error for _, error in found])]
                yield pd.DataFrame({
                    "vec_id": ids, "label": labels,
                    "code": ["".join(f"{c:02x}" for c in row) for row in zip(*[code for code, _ in found])],
                    "error": pd.array([e if e < 2**63 else None for e in errors], "Int64"),
                })

    coded = blocks.mapInPandas(encode, "vec_id long, label string, code string, error long")
    return coded.withColumn("codebooks_sha256", F.lit(digest))


def _moved(books: list[np.ndarray], blocks: DataFrame) -> list[np.ndarray]:
    """The codebooks after one round."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(books), len(books[0]), books[0].shape[1] + 1), dtype=object)
        for batch in batches:
            for trees in batch["trees"]:
                for total, tree, book in zip(totals, pickle.loads(trees), books):
                    total += _python_numbers(entry_totals(tree, book))
        rest, digit = totals.ravel(), 0
        while (places := np.flatnonzero(rest)).size:
            last = max(abs(x) for x in rest[places]) < 2**DIGIT
            values = rest[places] if last else rest[places] % 2**DIGIT
            yield pd.DataFrame({"place": places, "digit": digit, "value": values.astype(np.int64)})
            if last:
                break
            rest, digit = rest // 2**DIGIT, digit + 1

    sums = blocks.select("trees").mapInPandas(add_up, "place long, digit int, value long")
    totals = np.zeros(len(books) * len(books[0]) * (books[0].shape[1] + 1), dtype=object)
    # a few rows for every component of the codebooks
    for row in sums.groupBy("place", "digit").agg(F.sum("value").alias("value")).collect():
        totals[row["place"]] += row["value"] << DIGIT * row["digit"]
    totals = totals.reshape(len(books), len(books[0]), -1)
    moved = []
    for book, total in zip(books, totals):
        used = total[:, -1] > 0
        means = _python_numbers(book)
        means[used] = total[used, :-1] // total[used, -1:]
        small = exact_in_doubles(max(map(abs, means.ravel())), len(books) * book.shape[1])
        moved.append(means.astype(np.float64) if small else means)
    return moved
