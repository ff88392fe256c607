"""Corpus jobs over a folder of tables, each a function of (spark, root)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe.llm import (
    collocations,
    languages,
    license_scan,
    near_duplicates,
    packing,
    quality_rules,
    sentence_pieces,
    sharding,
    token_files,
    toxicity,
    vector_codes,
    vector_search,
    warc_bundles,
)
from rinkframe.sources.store import shared_checkpoint_dir, write_scratch

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _new_folder(spark: SparkSession) -> str:
    return f"{shared_checkpoint_dir(spark)}/{uuid.uuid4().hex}"


def tokenizer_file() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def _held_out(folds: int, fold: int) -> Column:
    return _fold(folds) == fold


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents: 3-word shingles, similarity of 0.85 or more."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), words=3, percent=85)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token sequences of 1024 ids, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def trained_toxicity(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """The toxicity model of a folder's labels; one fold of five is never learned from."""
    labels = _table(spark, root, "labels").where(~_held_out(5, 0))
    return toxicity.learn_toxicity(_table(spark, root, "documents"), labels)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and whether it is in the fold kept for judging the model."""
    scored = trained_toxicity(spark, root).scored(_table(spark, root, "documents").select("doc_id", "text"))
    return scored.select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def trained_languages(spark: SparkSession, root: str) -> languages.LanguageFilters:
    """The language filters of a folder's documents; one fold of four is never learned from."""
    return languages.learn_languages(_table(spark, root, "documents").where(~_held_out(4, 2)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, and whether it is in the fold kept for judging the filters."""
    found = languages.language_of(F.col("text"), trained_languages(spark, root))
    return (
        _table(spark, root, "documents").select("doc_id", _held_out(4, 2).alias("held_out"), found.alias("found"))
        .select("doc_id", "held_out", "found.lang_pred", "found.score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth embedding, among all others.

    A score that is too large for a long is NULL; its rank still counts.
    """
    found = vector_search.top_matches(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.withColumn("score", F.col("score").try_cast("long"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Length, symbol, stop-word and repetition measures of every document, and whether it passes the rules."""
    return quality_rules.judged(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed"
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by one at most."""
    shards = sharding.write_shuffled_shards(_table(spark, root, "documents"), _new_folder(spark), shards=8)
    return shards.select(
        "row.doc_id", sharding.text_bytes(F.col("row.text")).alias("size"),
        F.crc32(F.coalesce(F.col("row.text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to web archives and reads the records back."""
    folder = _new_folder(spark)
    index = warc_bundles.write_archives(_table(spark, root, "pages"), folder, date="2025-01-01T00:00:00Z")
    return warc_bundles.read_archives(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Best-scoring SentencePiece ids of every document, and whether decoding them restores the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
    encoded = sentence_pieces.encode(_table(spark, root, "documents"), model)
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", "restored")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices of every document, with the words in which they differ from the known wording."""
    return license_scan.scan_licenses(_table(spark, root, "documents")).select(
        "doc_id", F.array_distinct("notices.license").alias("licenses"), "notices"
    )


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return collocations.collocations(_table(spark, root, "documents"))


def token_archive(spark: SparkSession, root: str) -> DataFrame:
    """Writes the token ids of all documents, each ended by id 2, to compressed files and reads them back."""
    folder = _new_folder(spark)
    token_files.write_token_files(_table(spark, root, "documents"), folder, tokenizer_file(), end_id=2)
    found = token_files.read_token_files(spark, folder)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return found.select("doc_id", F.col("first").alias("start"), n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as four codebook indexes, with its error and that of all embeddings with its label."""
    coded = write_scratch(vector_codes.compressed_vectors(_table(spark, root, "embeddings")))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256"
    )
