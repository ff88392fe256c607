"""Groups of near-duplicate documents, found by HyperMinHash and confirmed on whole shingle sets.

A document's sketch keeps, for each of 96 hash functions, the smallest hash over its
shingles as a 16-bit floating-point number: the count of leading zeros and ten bits of
mantissa.  (Hash functions in place of one function's buckets fill every register of a
short text too.)  Documents with equal shingle sets are merged first, so that copies
cost one row.  Bands of five registers then bring likely partners together: a pair at
the threshold of 0.8 is missed with a chance of about 2 in a million, and at 0.85 of 2 in
100 million.  Documents joined by bands form families; inside a family the Jaccard
similarity is estimated from the registers, corrected for chance collisions, and pairs
that may reach the threshold are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.llm.components import connected_components
from rinkframe.llm.words import mixed, shingle_hashes
from rinkframe.sources.store import write_scratch

REGISTERS, BANDS, BAND_ROWS, MANTISSA_BITS = 96, 60, 5, 10
# A family is compared in blocks of about so many documents and shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 700, 1_500_000

_random = np.random.default_rng(20240)
_FACTORS = _random.integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FLIPS = _random.integers(0, 2**63, REGISTERS, dtype=np.uint64)
_BAND_REGISTERS = np.stack([_random.choice(REGISTERS, BAND_ROWS, replace=False) for _ in range(BANDS)])


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set of 64-bit hashes: leading zeros and mantissa of each function's minimum."""
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 512):
        hashed = (shingles[start : start + 512, None] ^ _FLIPS) * _FACTORS
        np.minimum(lowest, hashed.min(axis=0), out=lowest)
    mantissa, exponent = np.frexp(lowest.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63)
    return (zeros * 2**MANTISSA_BITS + ((mantissa - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(np.int64)).astype(np.uint16)


def estimated_similarity(sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of every pair of rows, less the share of registers that agree by chance."""
    equal = np.empty((len(sketches), len(sketches)), np.float32)
    for start in range(0, len(sketches), 32):
        equal[start : start + 32] = (sketches[start : start + 32, None] == sketches).mean(axis=2)
    edges = 1 - 0.5 ** np.arange(65)
    reach = edges ** np.maximum(sizes, 1)[:, None]  # chance that a minimum has at most so many leading zeros
    zeros = np.diff(reach, axis=1)
    chance = (zeros @ zeros.T) / 2**MANTISSA_BITS
    return (equal - chance) / (1 - chance)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every pair of sets of distinct values."""
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times[place] > 1
    columns, owner = (np.cumsum(times > 1) - 1)[place[common]], owner[common]
    order = np.argsort(columns, kind="stable")
    columns, owner = columns[order], owner[order]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int((times > 1).sum()), 1024):
        low, high = np.searchsorted(columns, [start, start + 1024])
        held = np.zeros((len(sets), 1024), np.float32)
        held[owner[low:high], columns[low:high] - start] = 1
        counts += held @ held.T
    np.fill_diagonal(counts, [len(s) for s in sets])
    return counts


def linked_groups(sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """(first member, member) for the groups that pairs of at least ``percent`` similarity tie together."""
    sizes = np.array([len(s) for s in sets])
    share = percent / 100
    margin = 6 * np.sqrt(max(share * (1 - share), 0.01) / REGISTERS)
    likely = estimated_similarity(sketches, sizes) >= share - margin
    np.fill_diagonal(likely, False)
    rows = np.flatnonzero(likely.any(axis=1))
    if not len(rows):
        return
    both = shared_counts([sets[i] for i in rows])
    linked = 100 * both >= percent * (sizes[rows][:, None] + sizes[rows] - both)
    fresh = np.ones(len(rows), bool)
    for first in range(len(rows)):
        if fresh[first]:
            fresh[first], edge = False, np.array([first])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & fresh)
                fresh[edge] = False
                yield from ((int(rows[first]), int(rows[i])) for i in edge)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Puts each document into the group of its near copies.

    Two documents are linked if the sets of their ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  Returns, per row of ``docs``
    (``doc_id`` long, ``text``; other columns are ignored): doc_id, n_shingles (size
    of the set), component_id (smallest doc_id that links lead to, itself included)
    and kept (whether doc_id is that one).  A document without words is linked with
    nothing.  Rows that repeat a doc_id count as one document each and share its
    group.  A row without doc_id is kept, with a NULL component_id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_hashes(text, words)
                key = np.array([shingles.sum(), mixed(shingles).sum(), len(shingles)], np.uint64)
                found.append((doc_id, len(shingles), key.tobytes(), registers(shingles).tobytes()))
            yield pd.DataFrame(found, columns=["doc_id", "n_shingles", "set_key", "sketch"]).astype({"doc_id": "Int64"})

    sketches = write_scratch(texts.mapInPandas(sketch, "doc_id long, n_shingles long, set_key binary, sketch binary"))
    classes = write_scratch(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch"))
    )
    families = _families(classes)
    links = _links(texts, classes, families, words, percent)
    groups = connected_components(links)
    first = classes.select("set_key", F.col("doc_id").alias("first")).join(
        groups.withColumnRenamed("node", "first"), "first", "left"
    )
    placed = sketches.join(first, "set_key", "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    )
    return placed.select(
        "doc_id", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def _families(classes: DataFrame) -> DataFrame:
    """(doc_id, family): documents that bands tie together, directly or over others."""

    def band(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                held = np.frombuffer(b"".join(batch["sketch"]), np.uint16).reshape(-1, REGISTERS).astype(np.uint64)
                keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(held), 1))
                for row in range(BAND_ROWS):
                    keys = mixed(keys * np.uint64(2**16) + held[:, _BAND_REGISTERS[:, row]])
                yield pd.DataFrame({"band": keys.ravel().view(np.int64), "doc_id": np.repeat(batch["doc_id"], BANDS)})

    bands = classes.select("doc_id", "sketch").mapInPandas(band, "band long, doc_id long")
    leaders = bands.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    ties = bands.join(leaders.where("leader < last").drop("last"), "band").where("doc_id > leader")
    return connected_components(ties.select("doc_id", "leader").distinct()).select(
        F.col("node").alias("doc_id"), F.col("component").alias("family")
    )


def _links(texts: DataFrame, classes: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links that hold each group together, without listing all its pairs.

    A large family is dealt into blocks, and each task compares two of them, so that
    no task holds more than a bounded number of texts.
    """
    members = families.unionByName(families.select(F.col("family").alias("doc_id"), "family").distinct())
    members = members.join(classes.drop("set_key"), "doc_id")
    blocks = members.groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    dealt = (
        members.join(blocks, "family")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where("blocks = 1 or own != other")
        .select("doc_id", "family", "sketch", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_hashes(text, words) for text in group["text"]]
        held = np.frombuffer(b"".join(group["sketch"]), np.uint16).reshape(-1, REGISTERS)
        ids = group["doc_id"].to_numpy()
        found = [(ids[a], ids[b]) for a, b in linked_groups(sets, held, percent)]
        return pd.DataFrame(found, columns=["doc_id", "linked"], dtype="int64")

    return dealt.join(texts, "doc_id").groupBy("family", "low", "high").applyInPandas(compare, "doc_id long, linked long")
