"""Mines phrases whose words occur together more often than their parts suggest.

Each task numbers the words of its texts by frequency, so that pairs of frequent words
have small numbers on both sides.  The square of all pairs is cut into tiles.  Tiles that
fill up are counted by direct address in a dense array; pairs in sparse tiles are sorted
and counted as coordinates.  Longer phrases repeat the same step: pairs that are frequent
in the whole corpus are numbered anew, and two neighbours that share a word make a phrase
of three.  Counts of tasks are then added up by phrase.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.llm.words import mixed
from rinkframe.sources.store import write_scratch

TILE = 256  # words on each side of a tile
BLOCK_WORDS = 2**20  # words that a task counts at a time
TEXT_BYTES = 2**20  # bytes that are split at a time, and rows that are passed on
BREAK = b"."
_BREAKS = bytes.maketrans(b",;:!?\n\v\f\r", BREAK * 9)
COUNTS = "lang string, words int, phrase binary, n long"
# Frequent phrases are marked in a table of fixed size.  A mark set by another phrase costs time, but changes no result.
MARK_BITS, CHUNK_BITS = 2**26, 2**19
SHARES = 256  # parts of a language's phrases that are ranked by themselves first


class Numbers(dict):
    """Numbers words in the order in which they are first seen; ``BREAK`` is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def split_words(text: bytes) -> list[bytes]:
    """Words with A-Z lower-cased, and a ``BREAK`` wherever no phrase goes on."""
    return text.lower().translate(_BREAKS).replace(BREAK, b" . ").split()


def pair_counts(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, as ``left * size + right``, and their counts; numbers below ``size`` go by frequency."""
    # Only the most frequent words can fill a tile.
    side = int(np.flatnonzero(np.bincount(left // TILE) * 2 >= TILE**2).max(initial=-1)) + 1
    near = (left < side * TILE) & (right < side * TILE)
    tile = left[near] // TILE * side + right[near] // TILE
    full = np.bincount(tile, minlength=side**2) * 2 >= TILE**2
    dense, tile = near, tile[full[tile]]
    dense[near] = full[left[near] // TILE * side + right[near] // TILE]
    counts = np.bincount((np.cumsum(full) - 1)[tile] * TILE**2 + left[dense] % TILE * TILE + right[dense] % TILE)
    used = np.flatnonzero(counts)
    block, cell = np.flatnonzero(full)[used // TILE**2], used % TILE**2
    pairs = (block // max(side, 1) * TILE + cell // TILE) * size + block % max(side, 1) * TILE + cell % TILE
    sparse, sparse_counts = np.unique(left[~dense] * size + right[~dense], return_counts=True)
    return np.concatenate([pairs, sparse]), np.concatenate([counts[used], sparse_counts])


def word_hashes(words: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(words, categorize=False)


def longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that go on by one more word."""
    return mixed(mixed(hashes) + words)


def mark_bits(hashes: np.ndarray, lang: str) -> np.ndarray:
    """The bit that stands for each phrase of a language."""
    return (mixed(hashes ^ word_hashes(np.array([lang], dtype=object))) % np.uint64(MARK_BITS)).astype(np.int64)


def phrase_counts(
    found: np.ndarray, words: list[bytes], lang: str, length: int, frequent: np.ndarray | None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of words, phrases, counts) of the phrases of ``length`` words in one language's texts.

    ``found`` has the number of every word, and 0 for a break.  Pairs come with single
    words and with the empty phrase, which counts all words.  For longer phrases,
    ``frequent`` has the marks of all frequent ones that are shorter.
    """
    times = np.bincount(found, minlength=len(words))
    times[0] = 0
    order = np.argsort(-times, kind="stable")[: np.count_nonzero(times)]
    number = np.full(len(words), -1)
    number[order] = np.arange(len(order))
    names = np.empty(len(order), dtype=object)
    names[:] = [words[i] for i in order]
    if length == 2:
        yield 0, np.array([b""], dtype=object), times.sum(keepdims=True)
        yield 1, names, times[order]
    here = number[found]  # the phrase that begins at each place
    phrases, last = names, np.arange(len(names))  # each phrase and its last word
    word_hash = word_hashes(names)
    hashes = word_hash
    for size in range(2, length + 1):
        places = np.flatnonzero((here[:-1] >= 0) & (here[1:] >= 0))
        if size < length:
            bits = mark_bits(longer(hashes[here[places]], word_hash[last[here[places + 1]]]), lang)
            places = places[frequent[bits // 8] >> (bits % 8).astype(np.uint8) & 1 > 0]
        left, right = here[places], here[places + 1]
        pairs, times = pair_counts(left, right, len(phrases))
        if size == length:
            for start in range(0, len(pairs), TEXT_BYTES // 8):
                first, second = np.divmod(pairs[start : start + TEXT_BYTES // 8], len(phrases))
                yield size, phrases[first] + b" " + names[last[second]], times[start : start + TEXT_BYTES // 8]
            return
        # Frequent phrases get numbers by frequency, and each place that of the phrase that begins there.
        by_pair = np.argsort(pairs)
        rank = np.empty(len(pairs), np.int64)
        by_count = np.argsort(-times, kind="stable")
        rank[by_count] = np.arange(len(pairs))
        here = np.full(len(here), -1)
        here[places] = rank[by_pair[np.searchsorted(pairs, left * len(phrases) + right, sorter=by_pair)]]
        first, second = np.divmod(pairs[by_count], max(len(phrases), 1))
        hashes, last = longer(hashes[first], word_hash[last[second]]), last[second]
        phrases = phrases[first] + b" " + names[last]


def _counted(texts: DataFrame, length: int, frequent: np.ndarray | None) -> DataFrame:
    """(lang, words, phrase, n) over all texts; see ``phrase_counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = Numbers({BREAK: 0}), {}, 0

        def counts() -> Iterator[pa.RecordBatch]:
            words = list(numbers)
            for lang, parts in held.items():
                for size_found, phrases, times in phrase_counts(np.concatenate(parts), words, lang, length, frequent):
                    yield pa.record_batch({
                        "lang": pa.repeat(lang, len(times)), "words": pa.repeat(pa.scalar(size_found, pa.int32()), len(times)),
                        "phrase": pa.array(phrases, pa.binary()), "n": times,
                    })

        for batch in batches:
            for lang, text in _joined(batch):
                words = split_words(text)
                held.setdefault(lang, []).append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size >= BLOCK_WORDS:
                    yield from counts()
                    numbers, held, size = Numbers({BREAK: 0}), {}, 0
        yield from counts()

    counts = texts.select("lang", "text").mapInArrow(count, COUNTS).withColumn("phrase", F.col("phrase").cast("string"))
    return counts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def _joined(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """(lang, text) with some texts of one language at a time, each followed by a ``BREAK``."""
    waiting = defaultdict(bytearray)
    for lang, text in zip(*batch.columns):
        together = waiting[lang.as_py()]
        together += text.as_py() + BREAK
        if len(together) > TEXT_BYTES:
            yield lang.as_py(), bytes(waiting.pop(lang.as_py()))
    yield from ((lang, bytes(text)) for lang, text in waiting.items())


def _marks(frequent: DataFrame) -> np.ndarray:
    """The marks of all phrases of ``frequent``; their size does not depend on its rows."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (lang, _), phrases in batch.groupby(["lang", "words"])["phrase"]:
                words = [word_hashes(np.array(column, dtype=object)) for column in zip(*[p.split(b" ") for p in phrases])]
                hashes = words[0]
                for word in words[1:]:
                    hashes = longer(hashes, word)
                yield pd.DataFrame({"bit": np.unique(mark_bits(hashes, lang))})

    def pack(bits: pd.DataFrame) -> pd.DataFrame:
        chunk = np.zeros(CHUNK_BITS, np.uint8)
        chunk[bits["bit"] % CHUNK_BITS] = 1
        return pd.DataFrame({"chunk": bits["bit"][:1] // CHUNK_BITS, "bits": [np.packbits(chunk, bitorder="little").tobytes()]})

    found = frequent.select("lang", "words", F.col("phrase").cast("binary").alias("phrase")).mapInPandas(mark, "bit long").distinct()
    marks = np.zeros((MARK_BITS // CHUNK_BITS, CHUNK_BITS // 8), np.uint8)
    for row in found.groupBy(F.floor(F.col("bit") / CHUNK_BITS)).applyInPandas(pack, "chunk long, bits binary").toLocalIterator():
        marks[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return marks.ravel()


def _words(start: Column | int, length: Column | int) -> Column:
    """A part of the array ``parts`` as a phrase."""
    return F.array_join(F.slice("parts", start, length), " ")


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000, covered: int = 50
) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words in the texts of each language.

    ``docs`` has text and lang (NULL counts as ``und``); other columns are ignored, and
    so are NULL texts.  Words are runs of bytes other than space and tab, with A-Z
    lower-cased.  Phrases do not cross line ends or the marks ``.,;:!?``.  A phrase that
    occurs a >= ``least`` times has the score floor(1000000 * a * a / (l * r)), where l and r
    count the two parts of its weakest cut.  It is left out if a longer one that holds it
    occurs at least ``covered`` percent as often.  Returns lang, rank (from 1; ties go by
    a, then by the phrase's bytes), phrase, a, l, r, n (all words of the language) and score.

    All occurrences are counted.  Memory grows with the longest text, not with the corpus.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").cast("binary").alias("text")
    ).where("text is not null")
    # The empty phrase counts all words, in languages with few of them too.
    known = write_scratch(_counted(texts, 2, None).where(F.col("n") >= F.when(F.col("words") == 0, 0).otherwise(least)))
    for length in range(3, longest + 1):
        marks = _marks(known.where("words >= 2"))
        known = known.unionByName(write_scratch(_counted(texts, length, marks).where(F.col("n") >= least)))

    phrases = known.where("words >= 2").select("lang", "words", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))
    parts = known.where("words >= 1").select("lang", "phrase", "n")
    left, right = (parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right"))
    cuts = phrases.select("lang", "phrase", "a", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _words(1, F.col("cut")).alias("left"), _words(F.col("cut") + 1, F.size("parts")).alias("right"))
    # Products may need more than 64 bits.
    a, l, r = (F.col(name).cast("decimal(19,0)") for name in "alr")
    cuts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumns({"above": a * a * 1_000_000, "below": l * r})
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")

    lengths = F.explode(F.sequence(F.lit(2), F.col("words") - 1))
    held = phrases.where("words >= 3").select("lang", "a", "parts", "words", lengths.alias("length"))
    held = held.select("lang", "a", "parts", "length", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("start"))
    held = held.groupBy("lang", _words(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    open_ones = scored.join(held, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a").drop("longer")

    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    best = open_ones.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
    best = best.where(F.col("rank") <= most).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = known.where("words = 0").select("lang", F.col("n"))
    return best.where(F.col("rank") <= most).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
