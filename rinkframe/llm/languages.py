"""Language identification with Bloom filters of character trigrams.

One table of bit masks serves all languages: bit L of a slot belongs to language L's
filter, with one more 64-bit word a slot for every 64 languages.  The masks of a
trigram's slots, joined by AND, name every language that has the trigram.  A text gets
the language with the largest share of its trigrams, after the share that its filter
reports by mistake is taken off.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.llm.words import mixed

UNDETERMINED = "und"
SLOTS, HASHES = 2**18, 3
PARTS = 64  # of a language's documents, while the sample is drawn
STRETCH = 2**18  # characters of a text that are looked at together


@functools.cache
def _letters() -> np.ndarray:
    """The lower-case letter of every code point, and a space for what is no letter."""
    found = np.full(0x110000, ord(" "), np.uint32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            found[point] = ord(letter.lower()[0])
    return found


def grams(text: str) -> Iterator[np.ndarray]:
    """Character trigrams of a text's words, with the words' ends marked, as whole numbers."""
    for start in range(0, len(text), STRETCH):
        part = f" {text[:STRETCH]}" if not start else text[start - 1 : start + STRETCH]
        part += text[start + STRETCH : start + STRETCH + 1] or " "
        letters = _letters()[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")].astype(np.uint64)
        packed = letters[:-2] << np.uint64(42) | letters[1:-1] << np.uint64(21) | letters[2:]
        yield packed[letters[1:-1] != ord(" ")]


def slots(found: np.ndarray) -> list[np.ndarray]:
    """The filter slots of each trigram, one array per hash function."""
    hashes = mixed(found)
    return [((hashes >> np.uint64(20 * i)) % np.uint64(SLOTS)).astype(np.int64) for i in range(HASHES)]


@dataclass
class LanguageFilters:
    """Bit-sliced filters of any number of languages, in the order of their training texts."""

    languages: list[str]
    masks: np.ndarray = field(init=False)  # one row for every 64 languages

    def __post_init__(self) -> None:
        self.masks = np.zeros((-(-len(self.languages) // 64), SLOTS), np.uint64)

    def add(self, language: int, found: np.ndarray) -> None:
        for slot in slots(found.astype(np.uint64)):
            np.bitwise_or.at(self.masks[language // 64], slot, np.uint64(1 << language % 64))

    def false_rates(self) -> np.ndarray:
        """Chance that each language's filter holds a trigram it was never given."""
        return np.array([
            (self.masks[i // 64] & np.uint64(1 << i % 64) != 0).mean() ** HASHES for i in range(len(self.languages))
        ])

    def counts(self, text: str) -> np.ndarray:
        """Number of trigrams of a text, then how many of them each language's filter has."""
        total = np.zeros(1 + len(self.languages), np.int64)
        for found in grams(text):
            places = slots(found)
            held = [functools.reduce(np.bitwise_and, [words[slot] for slot in places]) for words in self.masks]
            total[0] += len(found)
            for i in range(len(self.languages)):
                total[1 + i] += np.count_nonzero(held[i // 64] & np.uint64(1 << i % 64))
        return total


def learn_languages(docs: DataFrame, docs_per_language: int = 1500, trigrams_per_language: int = 5000) -> LanguageFilters:
    """Fits the filters on at most ``docs_per_language`` labelled documents of each language.

    ``docs`` has doc_id, text and lang; the sample is the rows whose doc_id has the
    lowest hash.  A trigram belongs to each language that uses it at least a quarter as often as the language that uses it most; the
    ``trigrams_per_language`` most frequent ones are kept.  Rows that lack one of
    the three teach nothing.
    """
    labelled = docs.where("doc_id is not null and text is not null and lang is not null").select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"), F.xxhash64("doc_id").alias("draw")
    )
    # The lowest hashes are taken from parts of each language first, as one may hold most documents.
    lowest = labelled.select("lang", "draw", F.pmod("draw", F.lit(PARTS)).alias("part"))
    for group in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("draw"))
        lowest = lowest.withColumn("place", place).where(F.col("place") <= docs_per_language)
    last = lowest.groupBy("lang").agg(F.max("draw").alias("last"))
    # one row per language
    sample = labelled.join(F.broadcast(last), "lang").where("draw <= last")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [part for text in texts for part in grams(text)]
                values, times = np.unique(np.concatenate(found), return_counts=True) if found else ([], [])
                yield pd.DataFrame({"lang": lang, "gram": np.array(values, np.int64), "n": np.array(times, np.int64)})

    counts = sample.select("lang", "text").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    ranked = (
        counts.withColumn("share", share)
        .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
        .where("share >= most / 4")
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("share"), "gram")))
        .where(F.col("place") <= trigrams_per_language)
    )
    used = ranked.select("lang", "gram", "n").toPandas()
    order = used.groupby("lang")["n"].sum().sort_values(ascending=False, kind="stable").index
    filters, grams_of = LanguageFilters(list(order)), used.groupby("lang")["gram"]
    for language, name in enumerate(order):
        filters.add(language, grams_of.get_group(name).to_numpy())
    return filters


def language_of(text: Column, filters: LanguageFilters) -> Column:
    """Predicted language and score of a text column: struct<lang_pred string, score double>.

    The score is the part of the text's trigrams that the language knows, between 0
    and 1.  A text that is NULL or has no letter is undetermined (``und``, 0), and so
    is every text if no language was learned.  Ties go to the language with more
    training text.
    """
    names, rates = np.array([*filters.languages, UNDETERMINED], dtype=object), filters.false_rates()

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            for i, text in enumerate(texts):
                total, *known = filters.counts(text or "")
                if total and len(rates):
                    shares = (np.array(known) / total - rates) / (1 - rates)
                    best[i] = shares.argmax()
                    score[i] = min(max(shares[best[i]], 0.0), 1.0)
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    return identify(text.cast("string"))
