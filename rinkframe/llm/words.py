"""Small per-task helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd


class WordTable(dict):
    """Maps each distinct word to a row number of ``values``, scoring it on first sight.

    Texts repeat most of their words, so a per-word score is computed once per
    task.  ``cleared()`` bounds the memory: call it between batches.
    """

    def __init__(self, score: Callable[[str], np.ndarray | tuple], width: int, dtype, limit: int = 200_000):
        super().__init__()
        self._score, self._limit = score, limit
        self._values = np.zeros((4096, width), dtype)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self._values):
            self._values = np.concatenate([self._values, np.zeros_like(self._values)])
        self._values[row] = self._score(word)
        self[word] = row
        return row

    def look_up(self, words: list[str]) -> np.ndarray:
        """One row of scores per word."""
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self._values[rows]

    def cleared(self) -> WordTable:
        if len(self) > self._limit:
            self.clear()
        return self


_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, so that sums and products of hashes can be used as hashes."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text shorter than ``width`` words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    count = max(len(words) - width + 1, 1)
    shingles = np.zeros(count, np.uint64)
    for place in range(min(width, len(words))):
        shingles = mixed(shingles + hashes[place : place + count])
    return np.unique(shingles)
