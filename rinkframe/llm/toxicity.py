"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The features are the density of lexicon words, their nearness to words that address the
reader, and rates of capitals, punctuation and disguised spelling.  The lexicon is the
word beginnings that labelled texts show to be toxic, in whatever language.  Isotonic
regression turns the trees' output into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkframe.llm.words import WordTable
from rinkframe.sources.store import write_scratch

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros".split()
)
STEM_LENGTHS = (4, 5, 6)
NEAR = 5  # words between an insult and the person addressed
SHARES = ("learned stems", "near the reader", "capitals", "punctuation", "disguised")
_LETTERS = regex.compile(r"\p{L}+")
_DISGUISED = regex.compile(r"\p{L}[*@$!|0-9]+\p{L}")
_UPPER, _MARKS = regex.compile(r"\p{Lu}"), regex.compile(r"[!?]")
_PRIVATE = "__toxicity_"  # columns used while scoring


def stems(word: str) -> set[str]:
    """Beginnings of a word's first letter run, and the run itself if it is short."""
    run = _LETTERS.search(word.lower())
    return {run[0][:length] for length in STEM_LENGTHS} if run and len(run[0]) >= STEM_LENGTHS[0] else set()


def word_traits(word: str, lexicon: frozenset[str]) -> tuple:
    """Learned stem, addresses the reader, upper-case letters, marks, disguised."""
    runs = set(_LETTERS.findall(word.lower()))
    return (
        bool(stems(word) & lexicon), bool(runs & SECOND_PERSON),
        len(_UPPER.findall(word)), len(_MARKS.findall(word)), bool(_DISGUISED.search(word)),
    )


def text_features(traits: np.ndarray) -> np.ndarray:
    """The features of ``SHARES`` for a text's words, each as a rate per word."""
    if not len(traits):
        return np.zeros(len(SHARES))
    rates = traits.mean(axis=0)
    hits = np.flatnonzero(traits[:, 0])
    people = np.flatnonzero(traits[:, 1])
    if len(hits) and len(people):
        after = np.searchsorted(people, hits)
        gap = np.minimum(abs(people[np.minimum(after, len(people) - 1)] - hits), abs(people[np.maximum(after - 1, 0)] - hits))
        rates[1] = (gap <= NEAR).mean()
    else:
        rates[1] = 0
    return rates


def features(text: Column, lexicon: frozenset[str]) -> Column:
    @F.pandas_udf("array<double>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(lambda word: word_traits(word, lexicon), len(SHARES), np.int32)
        for texts in batches:
            found = []
            for value in texts:
                words = value.split() if value else []
                found.append(text_features(table.look_up(words)))
                table.cleared()
            yield pd.Series(found)

    return count(text.cast("string"))


@dataclass
class ToxicityModel:
    """What was learned; without trees every text gets the ``base`` score."""

    lexicon: frozenset[str]
    base: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def scored(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """``docs`` with a column ``name`` (replaced if there): the chance from 0 to 1 that ``text`` is toxic.

        A NULL or empty text has no toxic features and is scored as such.
        """
        if self.trees is None:
            return docs.withColumn(name, F.lit(self.base))
        vectors = docs.withColumn(f"{_PRIVATE}features", array_to_vector(features(F.col("text"), self.lexicon)))
        result = self.calibration.transform(_raw_scores(self.trees, vectors))
        score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col(f"{_PRIVATE}score")))
        return result.withColumn(name, score).select(*dict.fromkeys([*docs.columns, name]))


def _raw_scores(trees: GBTClassificationModel, vectors: DataFrame) -> DataFrame:
    return trees.transform(vectors).withColumn(f"{_PRIVATE}chance", vector_to_array(f"{_PRIVATE}probability")[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 12_000, lexicon_size: int = 500) -> ToxicityModel:
    """Fits the lexicon, the trees and the calibration on at most ``sample`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1); rows where one is NULL teach nothing, and
    a document labelled both ways counts as toxic.  The sample is the labels whose doc_id
    has the lowest hash.  One third of it finds the lexicon, one fits the trees and
    one the calibration, so that none judges by texts another has learned.  If one of the labels is missing, the model gives
    every text the labels' mean.
    """
    drawn = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .select("doc_id", "toxic", F.xxhash64("doc_id").alias("draw")).orderBy("draw").limit(sample)
    )
    # bounded by ``sample``
    known = write_scratch(
        docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")
    ).withColumn("part", F.pmod("draw", F.lit(3)))
    lexicon = _learned_stems(known.where("part = 0"), lexicon_size)
    vectors = write_scratch(
        known.select(
            F.col("toxic").cast("double").alias("label"), "part", features(F.col("text"), lexicon).alias("values")
        ).coalesce(4)
    ).withColumn(f"{_PRIVATE}features", array_to_vector("values"))
    to_trees, to_scale = vectors.where("part = 1"), vectors.where("part = 2")
    toxic, rows = vectors.agg(F.sum("label"), F.count("*")).first()
    if {r[0] for r in to_trees.select("label").distinct().collect()} != {0.0, 1.0} or to_scale.isEmpty():
        return ToxicityModel(lexicon, (toxic or 0.0) / max(rows, 1))
    trees = GBTClassifier(
        featuresCol=f"{_PRIVATE}features", predictionCol=f"{_PRIVATE}class",
        maxDepth=3, maxIter=15, maxBins=64, minInstancesPerNode=3, seed=7,
    )
    trees = trees.setRawPredictionCol(f"{_PRIVATE}raw").setProbabilityCol(f"{_PRIVATE}probability").fit(to_trees)
    calibration = IsotonicRegression(
        featuresCol=f"{_PRIVATE}chance", labelCol="label", predictionCol=f"{_PRIVATE}score"
    ).fit(_raw_scores(trees, to_scale))
    return ToxicityModel(lexicon, toxic / rows, trees, calibration)


def _learned_stems(known: DataFrame, size: int) -> frozenset[str]:
    """Word beginnings that toxic texts use, and others hardly ever: at most ``size``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                used = {stem for word in set((text or "").split()) for stem in stems(word)}
                (toxic if label else clean).update(used)
            yield pd.DataFrame([(s, toxic[s], clean[s]) for s in toxic.keys() | clean.keys()], columns=["stem", "toxic", "clean"])

    found = known.select("text", "toxic").mapInPandas(count, "stem string, toxic long, clean long")
    best = (
        found.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic >= 3 and clean * 20 <= toxic").orderBy(F.desc("toxic"), "stem").limit(size)
    )
    return frozenset(row["stem"] for row in best.collect())
