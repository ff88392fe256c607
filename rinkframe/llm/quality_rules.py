"""Quality rules for texts: a table of thresholds compiled into one Spark projection.

Everything is measured with Spark's own functions, so the rules run inside the scan that
reads the texts, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3  # words in a window that counts as repeated
SPACE = r"[ \x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
# Frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on with as was are be this by at from "
    "der die und das in zu den von mit ist des ein eine nicht auf als sich im für dem "
    "de la le et les des un une en que est pour dans qui du par sur pas au avec "
    "el la de que y en los se del las un por con una no su para es al lo"
).split()


@dataclass(frozen=True)
class Rule:
    """A text fails if ``part / whole`` (two measures) is below ``low`` or above ``high``."""

    name: str
    part: str
    whole: str | None = None
    low: float | None = None
    high: float | None = None

    def failed(self) -> Column:
        value = F.col(self.part).cast("double")
        if self.whole:
            value = value / F.greatest(F.col(self.whole), F.lit(1))
        bounds = [value < self.low] if self.low is not None else []
        bounds += [value > self.high] if self.high is not None else []
        return bounds[0] | bounds[1] if len(bounds) == 2 else bounds[0]


BASE_RULES = (
    Rule("too few words", "n_words", low=50),
    Rule("repeats itself", "n_repeat_words", "n_words", high=0.5),
)
RULES = (
    Rule("word length", "word_chars", "n_words", low=2, high=15),
    Rule("symbols", "n_symbols", "n_words", high=0.3),
    Rule("no stop words", "n_stop_words", "n_words", low=0.02),
    Rule("repeated lines", "n_dup_lines", "n_lines", high=0.5),
)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of each row's whole text; a NULL text counts as empty.

    Words are runs of characters other than ASCII white space, and lines count if they
    have one.  The measures are n_words, word_chars (characters in words), n_symbols,
    n_stop_words, n_lines, n_dup_lines (lines equal to an earlier one) and
    n_repeat_words (words in three-word windows that the text has more than once).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\r\x0b\x0c")) != "")
    parts = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"), lines.alias("lines"))
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.struct(F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]).alias("hash"), i.alias("place")),
    ))
    sorted_windows = parts.select(
        "doc_id", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.sort_array(windows).alias("windows"),
    )
    repeated = F.filter("windows", lambda w, i: w["hash"].isin(F.get("windows", i - 1)["hash"], F.get("windows", i + 1)["hash"]))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w["place"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda done, i: F.struct(i.alias("last"), (done["words"] + F.least(F.lit(WINDOW), i - done["last"])).alias("words")),
        lambda done: done["words"],
    )
    counts = [c for c in sorted_windows.columns if c not in ("doc_id", "windows")]
    return sorted_windows.select(
        "doc_id", *[F.col(c).cast("long").alias(c) for c in counts], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")
    )


def failed_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a measured text fails, in the table's order."""
    return F.array_compact(F.array(*[F.when(rule.failed(), F.lit(rule.name)) for rule in rules]))


def judged(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measured`` with base_failed, failed (names of all failed rules) and kept (none failed).

    One row per row of ``docs``; columns other than doc_id and text are ignored.
    """
    found = measured(docs).withColumn("base", failed_rules(base)).withColumn("failed", F.concat("base", failed_rules(rules)))
    return found.withColumn("base_failed", F.size("base") > 0).withColumn("kept", F.size("failed") == 0).drop("base")
