"""Small corpora built by the tests from made-up words."""

import random

DOCUMENT = "doc_id long, text string, score string, sketch string, row string"

SYLLABLES = {
    "en": ["the", "ing", "wh", "th", "er", "ness", "ow", "sh"],
    "de": ["sch", "ung", "ä", "ei", "keit", "ß", "ver", "ü"],
}


def prose(seed, words=120, lang="en"):
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(words))


def odd_texts():
    """Texts that need care: missing, empty, blank, without letters, very long, repetitive."""
    return [None, "", " \n\t ", "12 34 !?", "a", prose(1, 30_000), "x" * 70_000, "same line\n" * 50, "ﬁ é 日本 ▁ 😀"]


def documents(spark, texts, first=0):
    """doc_id and text, with other columns that are named like those the operators use."""
    rows = [(i, text, "a", None, "b") for i, text in enumerate(texts, first)]
    return spark.createDataFrame(rows, DOCUMENT)
