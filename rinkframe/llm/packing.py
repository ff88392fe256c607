"""Packs tokenized documents into fixed-size training sequences with little padding.

Each task tokenizes its documents, cuts off whole windows and places what is left
online by the sum-of-squares rule: a piece goes into the window whose new fill level
keeps the squared counts of partly filled windows, summed over all levels, smallest.
No shuffle is needed, and a repeated task gives the same sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.llm.tokens import byte_tokenizer

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
ID_BYTES = 4
# So many partly filled windows are kept at most before they are poured together.
OPEN_WINDOWS = 512


class WindowPacker:
    """Windows of one task; ``place`` and ``finish`` yield the pieces of windows that are done."""

    def __init__(self, size: int, first_id: int):
        self.size, self._next = size, first_id
        self._levels = np.zeros(2 * size + 1, np.int64)  # counts by fill level; zero from ``size`` on
        self._open: dict[int, list[list[tuple]]] = defaultdict(list)

    def place(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        total = len(ids) // ID_BYTES
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            yield from self._closed([(doc_id, start, self.size, ids, total)])
        if total > whole:
            yield from self._add((doc_id, whole, total - whole, ids[whole * ID_BYTES :], total))

    def _add(self, piece: tuple) -> Iterator[tuple]:
        length, counts = piece[2], self._levels
        room = self.size - length + 1  # levels that leave room for the piece
        cost = 2 * counts[length : length + room] + 1 - (2 * counts[:room] - 1)
        cost[-1] -= 1  # a full window counts for nothing
        cost[0] -= 1  # and so does an empty one
        cost[1:][counts[1:room] == 0] = np.iinfo(np.int64).max
        level = int(cost.argmin())
        window = self._open[level].pop() if level else []
        window.append(piece)
        counts[level] -= level > 0
        if level + length == self.size:
            yield from self._closed(window)
        else:
            counts[level + length] += 1
            self._open[level + length].append(window)
            if counts.sum() > OPEN_WINDOWS:
                yield from self._pour()

    def _pour(self) -> Iterator[tuple]:
        """Cuts the pieces of partly filled windows so that all but the last are full."""
        pieces = [p for level in sorted(self._open, reverse=True) for window in self._open[level] for p in window]
        self._open.clear()
        self._levels[:] = 0
        window, fill = [], 0
        for doc_id, start, length, ids, total in pieces:
            while length:
                part = min(length, self.size - fill)
                window.append((doc_id, start, part, ids[: part * ID_BYTES], total))
                start, length, ids, fill = start + part, length - part, ids[part * ID_BYTES :], fill + part
                if fill == self.size:
                    yield from self._closed(window)
                    window, fill = [], 0
        if window:
            self._levels[fill] = 1
            self._open[fill].append(window)

    def finish(self) -> Iterator[tuple]:
        yield from self._pour()
        for windows in self._open.values():
            for window in windows:
                yield from self._closed(window)

    def _closed(self, window: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, length, ids, total in window:
            if len(ids) > length * ID_BYTES:
                ids = ids[start * ID_BYTES : (start + length) * ID_BYTES]
            yield doc_id, start, length, ids, total, self._next, offset
            offset += length
        self._next += 1


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Token ids of every document, dealt into sequences of at most ``size`` ids.

    ``tokenizer_file`` holds the ranks of a byte-level BPE vocabulary (``tokens``).
    A document is its text's ids followed by ``end_id``; a NULL or empty text is that
    id alone.  Returns one row per piece: doc_id, start (the document's ids before
    it), length, ids (32-bit little-endian), doc_tokens (ids of the document),
    sequence_id and offset (place in the sequence).  Each task leaves one sequence
    short at most.  Repeated rows and rows without doc_id are packed like any other;
    columns other than doc_id and text are ignored.
    """
    with open(tokenizer_file, "rb") as file:
        ranks = file.read()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, end = byte_tokenizer(ranks), np.array([end_id], "<u4").tobytes()
        packer = WindowPacker(size, TaskContext.get().partitionId() << 40)
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found += packer.place(doc_id, tokenizer.ids(text).tobytes() + end)
                if len(found) >= 20_000:
                    yield _rows(found)
                    found = []
            yield _rows(found)
        yield _rows(list(packer.finish()))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        pack, PIECES
    )


def _rows(pieces: list[tuple]) -> pd.DataFrame:
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pd.DataFrame(pieces, columns=names).astype({"doc_id": "Int64"})
