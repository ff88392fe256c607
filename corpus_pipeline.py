"""Turns raw documents into packed training sequences.

Each stage takes the documents that the one before it kept and calls one operator of
``rinkframe.llm``: toxic documents go, then those without a recognised language, then all
but one of each group of near copies; the rest is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe.llm import languages, near_duplicates, packing, queries
from rinkframe.sources.store import write_scratch


# Held-out texts in a learned language score 0.59 or more, other languages and letter noise below 0.37.
LEAST_LANGUAGE_SCORE = 0.42


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    scored = queries.trained_toxicity(spark, root).scored(docs, "__toxicity")
    return scored.where(F.col("__toxicity") < 0.5).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts in others, letter noise and texts without letters go."""
    found = languages.language_of(F.col("text"), queries.trained_languages(spark, root))
    judged = docs.withColumn("__language", found)
    known = (F.col("__language.lang_pred") != languages.UNDETERMINED) & (F.col("__language.score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(known).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near copies (5-word shingles, similarity of 0.8 or more).

    The row with the smallest doc_id stays.  Rows are told apart by a number of their own,
    as an id may be missing or repeated, also by different texts.
    """
    rows = write_scratch(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("__row"), "component_id").join(rows.select("__row", "doc_id"), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.__row")
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of all documents, dealt into sequences of 1024 ids."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``, storing what each one keeps."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = write_scratch(stage(spark, docs, root))
    return docs
