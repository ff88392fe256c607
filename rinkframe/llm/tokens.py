"""Byte-level BPE tokenizers given as a file of ranks."""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import tiktoken

# How the public 50k byte-level vocabulary splits text before merging, and its one special token.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
# White space of the split pattern.  Its look-ahead runs out of stack on some hundred thousand of them in a row.
LONG_SPACE = 100_000
_SPACES = re.compile(r"[\t-\r \x85\xa0  -     　]{%d,}" % LONG_SPACE)


class ByteTokenizer:
    """The tokenizer of a rank file: one base64 token and its id per line.

    The id after the last is that of the end-of-text mark, which texts may contain.
    """

    def __init__(self, ranks: bytes):
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.size = len(ids) + 1
        self._words = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={END_OF_TEXT: len(ids)})
        self._ids = ids

    @functools.cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        """Takes a text as one word."""
        return tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=self._ids, special_tokens={})

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of a whole text as unsigned 32-bit numbers; none for NULL."""
        text = text or ""
        if len(text) < LONG_SPACE:
            return self._encoded(text)
        found, done = [], 0
        for run in _SPACES.finditer(text):
            # The last white space before a word belongs to what follows it.
            end = run.end() - (run.end() < len(text))
            found += [self._encoded(text[done : run.start()]), self._unsplit.encode_to_numpy(text[run.start() : end])]
            done = end
        return np.concatenate([*found, self._encoded(text[done:])]).astype("<u4", copy=False)

    def _encoded(self, text: str) -> np.ndarray:
        return self._words.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)


@functools.lru_cache(2)
def byte_tokenizer(ranks: bytes) -> ByteTokenizer:
    return ByteTokenizer(ranks)
