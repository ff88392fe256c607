"""Encodes texts as the best-scoring sequence of SentencePiece pieces, and decodes them.

Finding the best sequence is a chain of sums and maxima, so it can be cut anywhere: a
chunk of a giant text is summed up by a matrix that gives the best score from every place
where pieces can enter it to every place where they can leave it.  Matrices of neighbours
combine associatively (maxima of sums), which fixes where the best sequence crosses each
cut.  Every chunk is then traced back by itself.  Scores are whole numbers, so that cutting
a text does not change what is best.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkframe.sources.store import write_scratch

CHUNK = 65_536
NEVER = -(2**60)
UNITS_PER_NAT = 1024  # scores are whole numbers
UNKNOWN_PENALTY = 10 * UNITS_PER_NAT
# Runs of Latin letters and runs of anything else, each with the spaces before it.
_UNIT = re.compile(r" *[A-Za-zÀ-ÖØ-öø-ɏ]+| *[^ A-Za-zÀ-ÖØ-öø-ɏ]+| +")
_ANYTHING = re.compile(r".+", re.DOTALL)


_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _codes(texts: list[str]) -> np.ndarray:
    """Code points of texts of equal length: one row per place, one column per text."""
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(texts), -1).T.astype(np.uint64)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of each text up to each place; the hash of a part follows from those of its ends."""
    found = np.zeros((len(codes) + 1, codes.shape[1]), np.uint64)
    for place, row in enumerate(codes):
        found[place + 1] = found[place] * _FACTOR + row + np.uint64(1)
    return found


class Pieces:
    """A SentencePiece vocabulary with the best sequence of pieces for a text.

    A unigram model's scores are log-probabilities.  A BPE model has merge ranks
    instead, which are turned into log-probabilities by Zipf's law.  Characters that
    no piece covers are spelled with byte pieces, and so is the mark that pieces use
    for a space, so that every text can be restored exactly.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        self.spelled = [b""] * len(ids)  # what each id stands for
        scores, self.ids, byte_ids = {}, {}, {}
        for i in ids:
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
                self.spelled[i] = bytes([int(piece[1:-1], 16)])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                text = piece.replace("▁", " ")
                self.spelled[i], self.ids[text], scores[text] = text.encode(), i, vocabulary.get_score(i)
        if all(score == int(score) for score in scores.values()):
            ranked = sorted(scores, key=lambda text: -scores[text])
            scores = {text: -math.log(rank + 2) for rank, text in enumerate(ranked)}
        self.scores = {text: round(score * UNITS_PER_NAT) for text, score in scores.items()}
        self.unknown = min(self.scores.values(), default=0) - UNKNOWN_PENALTY
        self.longest = max(map(len, self.scores), default=1)
        # Beginnings of pieces that are no pieces themselves tell when to stop looking.
        self._table = {text[:n]: None for text in self.scores for n in range(1, len(text))} | self.scores
        self._byte_ids = byte_ids
        whole = all(_UNIT.fullmatch(text) for text in self.scores)
        self._units = _UNIT if whole else _ANYTHING  # stretches that no piece reaches across
        self._known: dict[str, tuple[int, bytes]] = {}
        by_length = sorted(self.scores, key=len)
        alike = [list(group) for _, group in itertools.groupby(by_length, len)]
        hashes = np.concatenate([_hashes(_codes(texts))[-1] for texts in alike])
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._hash_scores = np.array([self.scores[text] for text in by_length], np.int64)[order]
        self._hash_ids = np.array([self.ids[text] for text in by_length], np.int32)[order]

    def forward(self, text: str, start: int, stop: int) -> tuple[list[int], list[int]]:
        """Best score from ``start`` to every later place by pieces that begin before ``stop``, and the last piece's start."""
        best, back = [NEVER] * (len(text) + 1), [start] * (len(text) + 1)
        best[start], table, size = 0, self._table, len(text)
        for i in range(start, min(stop, size)):
            here = best[i]
            if here == NEVER:
                continue
            if table.get(text[i]) is None and here + self.unknown > best[i + 1]:
                best[i + 1], back[i + 1] = here + self.unknown, i
            for j in range(i + 1, size + 1):
                score = table.get(text[i:j], NEVER)
                if score is None:
                    continue
                if score == NEVER:
                    break
                if here + score > best[j]:
                    best[j], back[j] = here + score, i
        return best, back

    def trace(self, text: str, start: int, end: int, stop: int) -> tuple[int, bytes]:
        """Score and ids (32-bit little-endian) of the best pieces from ``start`` to ``end``."""
        best, back = self.forward(text, start, stop)
        places = [end]
        while places[-1] > start:
            places.append(back[places[-1]])
        found = []
        for i, j in zip(places[:0:-1], places[-2::-1]):
            piece = self.ids.get(text[i:j])
            found += [piece] if piece is not None else [self._byte_ids[b] for b in text[i:j].encode()]
        return best[end], np.array(found, "<i4").tobytes()

    def stretch(self, text: str) -> tuple[int, bytes]:
        """Like ``trace`` for a whole text, unit by unit."""
        units = self._units.findall(text)
        self._learn(units)
        found = list(map(self._known.__getitem__, units))
        return sum(score for score, _ in found), b"".join([ids for _, ids in found])

    def stretches(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of many texts; the units that are new are solved together, some million characters at a time."""
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and size < 1_000_000:
                size, end = size + len(texts[end]), end + 1
            split = [self._units.findall(text) for text in texts[start:end]]
            self._learn([unit for units in split for unit in units])
            for units in split:
                yield b"".join([self._known[unit][1] for unit in units])
            start = end

    def _learn(self, units: list[str]) -> None:
        """Solves the units that are not known yet: short ones of equal length at once, long ones one by one."""
        wanted = set(units)
        if len(self._known) > 100_000:
            self._known.clear()
        by_length: dict[int, list[str]] = {}
        for unit in wanted - self._known.keys():
            by_length.setdefault(len(unit), []).append(unit)
        for length, alike in by_length.items():
            if length > 32 or len(alike) < 8:
                self._known |= {unit: self.trace(unit, 0, length, length) for unit in alike}
            else:
                self._known |= self._solved(alike, length)

    def _solved(self, units: list[str], size: int) -> dict[str, tuple[int, bytes]]:
        """``trace`` for many units of ``size`` characters, one place after the other for all of them."""
        hashes, count = _hashes(_codes(units)), len(units)
        best = np.full((size + 1, count), NEVER, np.int64)
        back, last = np.zeros((size + 1, count), np.int64), np.full((size + 1, count), -1, np.int32)
        best[0], factor = 0, _FACTOR ** np.arange(self.longest + 1, dtype=np.uint64)
        for end in range(1, size + 1):
            for start in range(max(end - self.longest, 0), end):
                wanted = hashes[end] - hashes[start] * factor[end - start]
                row = np.minimum(np.searchsorted(self._hashes, wanted), len(self._hashes) - 1)
                known = self._hashes[row] == wanted
                score = best[start] + np.where(known, self._hash_scores[row], self.unknown if end - start == 1 else NEVER)
                better = score > best[end]
                best[end][better], back[end][better] = score[better], start
                last[end][better] = np.where(known, self._hash_ids[row], -1)[better]
        ids, place, column = np.full((count, size), -1, np.int32), np.full(count, size), np.arange(count)
        pieces, spelled = np.zeros(count, np.int64), np.zeros(count, bool)
        while (going := place > 0).any():
            pieces += going
            found = last[place, column]
            ids[column[going], size - pieces[going]] = found[going]
            spelled |= going & (found < 0)
            place = np.where(going, back[place, column], 0)
        return {
            unit: self.trace(unit, 0, size, size) if bytewise else (total, row[size - n :].tobytes())
            for unit, bytewise, total, row, n in zip(units, spelled, best[size].tolist(), ids, pieces.tolist())
        }

    def _free_part(self, text: str, size: int) -> tuple[int, int] | None:
        """The stretch of a chunk between its first and last unit border that every sequence passes."""
        cuts = [m.start() for m in self._units.finditer(text) if self.longest <= m.start() <= size]
        return (cuts[0], cuts[-1]) if cuts else None

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores of a chunk of ``size`` characters, from entry s to exit e characters past its end.

        ``text`` goes on for up to ``longest`` - 1 characters, which pieces may reach into.
        """
        matrix = np.full((self.longest, self.longest), NEVER, np.int64)
        free = self._free_part(text, size)
        if free:
            middle = self.stretch(text[free[0] : free[1]])[0]
            tail = np.array(self.forward(text[free[1] :], 0, size - free[1])[0][size - free[1] :]) + middle
        for entry in range(self.longest):
            if entry >= size:
                matrix[entry, entry - size] = 0
            elif free:
                head = self.forward(text[: free[0]], entry, free[0])[0][free[0]]
                matrix[entry, : len(tail)] = head + tail
            else:
                ends = self.forward(text, entry, size)[0][size:]
                matrix[entry, : len(ends)] = ends
        return np.maximum(matrix, NEVER)

    def chunk_ids(self, text: str, size: int, entry: int, exit: int) -> bytes:
        """Ids of a chunk's part of the best sequence, between its known entry and exit."""
        if entry >= size:
            return b""
        free = self._free_part(text, size)
        if not free:
            return self.trace(text, entry, size + exit, size)[1]
        head = self.trace(text[: free[0]], entry, free[0], free[0])[1]
        tail = self.trace(text[free[1] :], 0, size - free[1] + exit, size - free[1])[1]
        return head + self.stretch(text[free[0] : free[1]])[1] + tail

    def spelling(self, ids: list[int]) -> bytes:
        return b"".join(map(self.spelled.__getitem__, ids))

    def decoded(self, ids: list[int]) -> str:
        return self.spelling(ids).decode(errors="replace")[1:]


@functools.lru_cache(2)
def loaded(model: bytes) -> Pieces:
    """The vocabulary of a model file, built once per Python process."""
    return Pieces(model)


def combined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Max-plus product: best scores over two neighbouring stretches of chunks, for stacks of matrices."""
    return np.maximum((left[..., :, :, None] + right[..., None, :, :]).max(axis=-2), NEVER)


def crossings(matrices: np.ndarray) -> list[tuple[int, int]]:
    """Entry and exit of the best sequence for each chunk of a text.

    Products of all first chunks come from a scan in log2(chunks) rounds.
    """
    products, step = matrices.copy(), 1
    while step < len(products):
        for start in range(len(products) - step - 1, -1, -256):  # from the end, as earlier products are still needed
            low = max(start - 255, 0)
            products[low + step : start + step + 1] = combined(products[low : start + 1], products[low + step : start + step + 1])
        step *= 2
    found, exit = [], 0
    for chunk in range(len(matrices) - 1, -1, -1):
        reached = products[chunk - 1][0] if chunk else np.where(np.arange(matrices.shape[1]) == 0, 0, NEVER)
        entry = int((reached + matrices[chunk][:, exit]).argmax())
        found.append((entry, exit))
        exit = entry
    return found[::-1]


ENCODED = "doc_id {id}, ids array<int>, restored boolean"
ROWS = 1000  # texts that a task encodes at a time


def encode(docs: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """doc_id, ids (array of int) and restored (whether they spell the text exactly) of every row.

    ``docs`` has doc_id and text; other columns are ignored.  A NULL or empty text has
    no ids.  Texts of more than ``chunk`` characters are encoded in chunks, over as many
    tasks as there are.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model)
        for start, batch in ((i, batch) for batch in batches for i in range(0, batch.num_rows, ROWS)):
            part = batch.slice(start, ROWS)
            texts = [" " + text if text else "" for text in part.column("text").to_pylist()]
            found = list(pieces.stretches(texts))
            values = np.frombuffer(b"".join(found), "<i4")
            ends = np.cumsum([0, *(len(ids) // values.itemsize for ids in found)])
            restored = [
                pieces.spelling(values[a:b].tolist()) == text.encode() for a, b, text in zip(ends, ends[1:], texts)
            ]
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(restored)], ["doc_id", "ids", "restored"])

    schema = ENCODED.format(id=rows.schema["doc_id"].dataType.simpleString())
    short = rows.where(F.length("text") <= chunk).mapInArrow(whole, schema)
    return short.unionByName(_encode_giants(rows.where(F.length("text") > chunk), model, chunk))


def _encode_giants(rows: DataFrame, model: bytes, chunk: int) -> DataFrame:
    texts = write_scratch(rows.groupBy("doc_id", "text").agg(F.count("*").alias("copies")).withColumn("key", F.expr("uuid()")))
    parts = F.regexp_extract_all(F.concat(F.lit(" "), "text"), F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))
    reach = F.coalesce(F.left(F.get("parts", F.col("place") + 1), F.lit(64)), F.lit(""))
    chunks = write_scratch(
        texts.select("key", parts.alias("parts")).select("key", "parts", F.posexplode("parts").alias("place", "part"))
        .select("key", "place", "part", reach.alias("reach")).repartition("key", "place")
    )

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = loaded(model)
        for batch in batches:
            found = [pieces.transfer(a + b[: pieces.longest - 1], len(a)).tobytes() for a, b in zip(batch["part"], batch["reach"])]
            yield pd.DataFrame({"key": batch["key"], "place": batch["place"], "matrix": found})

    def cross(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        stack = np.stack([np.frombuffer(m, np.int64) for m in group["matrix"]])
        side = math.isqrt(stack.shape[1])
        entries, exits = zip(*crossings(stack.reshape(-1, side, side)))
        return pd.DataFrame({"key": group["key"], "place": group["place"], "entry": entries, "exit": exits})

    # A text of at most 2 GB has at most 33,000 chunks, so its matrices fit into one task.
    known = chunks.mapInPandas(weigh, "key string, place int, matrix binary").groupBy("key").applyInPandas(
        cross, "key string, place int, entry int, exit int"
    )

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = loaded(model)
        for batch in batches:
            found = []
            for a, b, entry, exit in zip(batch["part"], batch["reach"], batch["entry"], batch["exit"]):
                text = a + b[: pieces.longest - 1]
                ids = np.frombuffer(pieces.chunk_ids(text, len(a), entry, exit), "<i4")
                found.append((ids, pieces.spelling(ids.tolist()) == text[entry : len(a) + exit].encode()))
            made = pd.DataFrame(found, columns=["ids", "restored"])
            yield made.assign(key=batch["key"], place=batch["place"])[["key", "place", "ids", "restored"]]

    traced = chunks.join(known, ["key", "place"]).mapInPandas(trace, "key string, place int, ids array<int>, restored boolean")
    ids = traced.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("place", "ids"))).alias("parts"), F.every("restored").alias("restored")
    )
    return (
        texts.join(ids, "key").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select("doc_id", F.flatten("parts.ids").alias("ids"), "restored")
    )


def decode(ids: Column, model_file: str) -> Column:
    """The text of an array of ids, as ``encode`` gives them; NULL for NULL."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.pandas_udf("string")
    def spell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = loaded(model)
        for batch in batches:
            yield pd.Series([None if x is None else pieces.decoded(x.tolist()) for x in batch], dtype=object)

    return spell(ids)
