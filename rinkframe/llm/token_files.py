"""Token ids of a corpus in compressed files from which single documents can be read.

Every document's ids are compressed by themselves, so that one of them can be opened
without its neighbours.  A Zstandard dictionary, trained on id arrays of the corpus and
shared by all files, gives even short documents the savings of a long one.

A file holds the documents' frames in order, then an index and a footer:

    frame, newline, frame, newline, ..., index, footer, newline

The index has one ``ENTRY`` per document.  The footer tells the number of documents, the
bytes per id, the SHA-256 of the dictionary and the file's number of ids.  Spark's text
writer puts the newlines and commits the files, so any storage that Spark can write to
will do, and a failed task leaves nothing behind.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkframe.llm.tokens import byte_tokenizer

MAGIC = b"TOKENS01"
ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("offset", "<u8"), ("bytes", "<u8"), ("tokens", "<u8")])
FOOTER = ">QB32s8sQ"  # documents, bytes per id, dictionary's hash, magic, ids of the file
DOCUMENTS = "doc_id long, first long, ids binary"


class TokenFile:
    """One file, open for reading single documents by their place in it."""

    def __init__(self, file: BinaryIO, dictionary: bytes):
        end = file.seek(-struct.calcsize(FOOTER) - 1, io.SEEK_END)
        count, width, digest, magic, self.tokens = struct.unpack(FOOTER, file.read(struct.calcsize(FOOTER)))
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError("the file was written with another dictionary")
        file.seek(end - count * ENTRY.itemsize)
        self.index = np.frombuffer(file.read(count * ENTRY.itemsize), ENTRY)
        self._file, self._width = file, f"<u{width}"
        self._decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at ``place``."""
        entry = self.index[place]
        self._file.seek(int(entry["offset"]))
        return np.frombuffer(self._decompressor.decompress(self._file.read(int(entry["bytes"]))), self._width)


def trained_dictionary(docs: DataFrame, tokenizer_file: str, sample: int = 2000, longest: int = 8192, size: int = 2**16) -> bytes:
    """A dictionary of at most ``size`` bytes for the id arrays of a corpus.

    It learns from at most ``sample`` texts of up to ``longest`` characters, those with
    the lowest hash.  Too few texts to train on serve as the dictionary themselves.
    """
    with open(tokenizer_file, "rb") as file:
        tokenizer = byte_tokenizer(file.read())
    text = F.col("text").cast("string").alias("text")
    texts = docs.select(text).where(F.length("text").between(1, longest)).orderBy(F.xxhash64("text"), "text").limit(sample)
    arrays = [tokenizer.ids(row["text"]).astype(_id_type(tokenizer.size)).tobytes() for row in texts.toLocalIterator()]
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(arrays)[:size]


def _id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 2**16 else "<u4"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, file_bytes: int = 2**25
) -> None:
    """Writes the ids of every row of ``docs``, each followed by ``end_id``, in ascending order of doc_id.

    ``folder`` gets the files and the dictionary.  A file is made for about
    ``file_bytes`` of text.  A NULL or empty text is ``end_id`` alone.  Rows that repeat
    a doc_id are all written, in any order among themselves, and rows without one come
    last.  Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        ranks = file.read()
    dictionary = trained_dictionary(docs, tokenizer_file)
    spark.createDataFrame([(dictionary,)], "dictionary binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(ranks)
        kind = np.dtype(_id_type(tokenizer.size))
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        entries, offset = [], 0
        for batch in batches:
            frames, held = [], 0
            for doc_id, text in zip(*batch.columns):
                ids = np.append(tokenizer.ids(text.as_py()), np.uint32(end_id)).astype(kind)
                frames.append(compressor.compress(ids.tobytes()))
                entries.append((doc_id.as_py() or 0, doc_id.is_valid, offset, len(frames[-1]), len(ids)))
                offset, held = offset + len(frames[-1]) + 1, held + len(frames[-1])
                if held > 2**22:
                    yield pa.record_batch({"part": frames})
                    frames, held = [], 0
            yield pa.record_batch({"part": pa.array(frames, pa.binary())})
        if entries:
            index = np.array(entries, ENTRY)
            digest = hashlib.sha256(dictionary).digest()
            footer = struct.pack(FOOTER, len(index), kind.itemsize, digest, MAGIC, int(index["tokens"].sum()))
            yield pa.record_batch({"part": [index.tobytes() + footer]})

    text = F.col("text").cast("string").alias("text")
    files = (docs.select(text).agg(F.sum(F.octet_length("text"))).first()[0] or 0) // file_bytes + 1
    # A number of its own lets rows that share an id go to different files.
    order = [F.col("doc_id").asc_nulls_last(), F.col("row")]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, F.monotonically_increasing_id().alias("row"))
    ordered = ordered.repartitionByRange(files, *order).sortWithinPartitions(*order)
    parts = ordered.select("doc_id", "text").mapInArrow(write, "part binary")
    parts.select(F.col("part").cast("string")).write.text(f"{folder}/files", lineSep="\n")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder: doc_id, first (ids of all documents before it) and ids (32-bit little-endian)."""
    dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first()[0])
    files = (
        spark.read.format("binaryFile").load(f"{folder}/files").where("length > 0")
        .withColumn("file", F.regexp_extract("path", r"part-(\d+)", 1).cast("long"))
    )
    tokens = F.conv(F.hex(F.substring("content", -9, 8)), 16, 10).cast("long")
    before = F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    # one row of two numbers for every file
    starts = files.select("file", tokens.alias("tokens")).select("file", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, content in zip(batch["start"], batch["content"]):
                file = TokenFile(io.BytesIO(content), dictionary)
                first = start + np.cumsum(file.index["tokens"]) - file.index["tokens"]
                for low in range(0, len(file.index), 500):
                    places = range(low, min(low + 500, len(file.index)))
                    part = file.index[low : low + 500]
                    yield pd.DataFrame({
                        "doc_id": pd.Series(part["doc_id"]).astype("Int64").where(part["has_id"]),
                        "first": first[low : low + 500].astype("int64"),
                        "ids": [file.ids(i).astype("<u4").tobytes() for i in places],
                    })

    return files.join(F.broadcast(starts), "file").select("start", "content").mapInPandas(read, DOCUMENTS)
