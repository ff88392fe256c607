"""Toxicity and language models on made-up labelled texts, and the pipeline over all stages."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rinkframe.llm import languages, toxicity
from tests.llm.corpus import documents, odd_texts, prose


def insulted(text, seed):
    """A made-up toxic text: known insults, or invented ones that share a beginning."""
    pick, words = random.Random(seed), text.split()
    for _ in range(8):
        word = pick.choice(["idiot", "you moron!"]) if seed % 2 else "grumpf" + pick.choice(["en", "ig", "el"])
        words.insert(pick.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [insulted(prose(i), i) if i % 4 == 0 else prose(i, lang="de" if i % 3 == 0 else "en") for i in range(400)]
    docs = documents(spark, texts).withColumn("lang", F.when((F.col("doc_id") % 4 != 0) & (F.col("doc_id") % 3 == 0), "de").otherwise("en"))
    return docs.cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")


def test_toxicity_of_texts_that_were_not_learned(corpus, labels):
    model = toxicity.learn_toxicity(corpus, labels)
    assert "grum" in model.lexicon
    found = model.scored(corpus.where("doc_id >= 300"), "chance").select("doc_id", "chance").collect()
    right = [(r.chance >= 0.5) == (r.doc_id % 4 == 0) for r in found]
    assert len(found) == 100 and sum(right) >= 97
    assert all(0 <= r.chance <= 1 for r in found)


def test_toxicity_scores_odd_texts_and_keeps_columns(spark, corpus, labels):
    model = toxicity.learn_toxicity(corpus, labels)
    odd = documents(spark, odd_texts())
    scored = model.scored(odd)  # the table has a score of its own, which is replaced
    assert scored.columns == odd.columns and scored.where("score < 0.5").count() == odd.count()
    assert model.scored(odd.limit(0)).count() == 0


def test_only_learned_words_count_as_insults():
    assert not any(toxicity.word_traits("idiot", frozenset()))
    assert toxicity.word_traits("idiot", frozenset(["idio"]))[0]


def test_toxicity_without_usable_labels(corpus, labels):
    model = toxicity.learn_toxicity(corpus, labels.where("toxic = 0"))
    assert model.trees is None and model.scored(corpus.limit(3)).where("score = 0").count() == 3
    assert toxicity.learn_toxicity(corpus, labels.limit(0)).base == 0


def test_languages_of_texts_that_were_not_learned(spark, corpus):
    filters = languages.learn_languages(corpus.where("doc_id < 200"))
    found = corpus.where("doc_id >= 200").select("lang", languages.language_of(F.col("text"), filters).alias("f"))
    assert found.where("lang != f.lang_pred or f.score < 0.5").count() == 0
    odd = documents(spark, odd_texts()).select("doc_id", languages.language_of(F.col("text"), filters).alias("f")).collect()
    assert [r.f.lang_pred == "und" for r in odd] == [True] * 4 + [False] * 5


def test_languages_without_training_texts(corpus):
    filters = languages.learn_languages(corpus.limit(0))
    assert corpus.select(languages.language_of(F.col("text"), filters).alias("f")).where("f.lang_pred != 'und'").count() == 0


def test_filters_name_all_languages_of_a_trigram():
    filters = languages.LanguageFilters(["x", "y"])
    for language, text in enumerate(["abc", "abd"]):
        filters.add(language, next(languages.grams(text)))
    assert filters.counts("abc!").tolist() == [3, 3, 1] and filters.counts("12").tolist() == [0, 0, 0]
    long = "word " * 120_000  # longer than one stretch
    assert filters.counts(long)[0] == 4 * 120_000


def test_more_than_64_languages_are_told_apart(spark):
    # made-up languages, each with 20 letters of its own
    rows = [(i, "".join(chr(0x4E00 + i % 150 * 20 + (i + k * k) % 20) for k in range(40)), f"l{i % 150}") for i in range(450)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = languages.learn_languages(docs)
    found = docs.select("lang", languages.language_of(F.col("text"), filters).alias("f"))
    assert len(filters.languages) == 150 and found.where("lang != f.lang_pred").count() == 0


def test_pipeline_drops_languages_that_were_not_learned(spark, corpus, scratch):
    corpus.write.parquet(f"{scratch}/documents.parquet")
    pick = random.Random(5)
    noise = " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60))  # made up
    texts = ["Городская библиотека открыта каждый день до восьми часов.", "Biblioteka jest otwarta codziennie do ósmej.", noise]
    docs = documents(spark, [*texts, prose(500), prose(501, lang="de")])
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4]


def test_pipeline_stages_keep_clean_documents(spark, corpus, labels, scratch):
    extra = documents(spark, [prose(1, lang="en"), "12 34"], first=1000).withColumn("lang", F.lit("en"))
    corpus.unionByName(extra).write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == corpus.columns
    clean = {i for i in range(400) if i % 4}
    assert kept["toxicity"] >= clean | {1000, 1001} and len(kept["toxicity"]) < 400
    assert kept["toxicity"] - kept["language"] == {1001}
    assert kept["language"] - kept["near_duplicates"] == {1000}
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == kept["near_duplicates"]
