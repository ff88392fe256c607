import os
import struct
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pyspark.sql import functions as F
from rinkframe.llm import packing, queries, sentence_pieces as S
from tests.llm.corpus import documents, odd_texts, prose


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_FILE)


@pytest.fixture(scope="module")
def pieces(model):
    with open(model, "rb") as file:
        return S.Pieces(file.read())


def test_packed_pieces_restore_every_document(spark):
    texts = [*odd_texts(), "a <|endoftext|> b", "two  spaces   three \n x", *[prose(i, 40 + 13 * i) for i in range(60)]]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {i: [*reference.encode(text or "", add_special_tokens=False).ids, 0] for i, text in enumerate(texts)}
    rows = packing.pack_documents(documents(spark, texts).coalesce(1), queries.tokenizer_file(), size=256).collect()
    restored, windows = {i: [] for i in expected}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(restored[r.doc_id]) and r.doc_tokens == len(expected[r.doc_id])
        restored[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert restored == expected
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
    assert max(windows.values()) == 256 and sum(fill < 256 for fill in windows.values()) <= 1


def test_sum_of_squares_prefers_levels_that_even_out():
    packer = packing.WindowPacker(10, 0)
    placed = lambda n: list(packer.place(n, bytes(4 * n)))
    assert placed(6) == [] and placed(6) == []
    done = placed(4)  # fills one of the two windows of six
    assert [(p[2], p[6]) for p in done] == [(6, 0), (4, 6)]


def test_packing_an_empty_table(spark):
    assert packing.pack_documents(documents(spark, ["a"]).limit(0), queries.tokenizer_file()).count() == 0


def field(number, data):
    size, out = len(data), b""
    while size > 127:
        out, size = out + bytes([size & 127 | 128]), size >> 7
    return bytes([number << 3 | 2]) + out + bytes([size]) + data


def unigram_model(model, pieces):
    """The same vocabulary and scores as a unigram model, for the library to encode with."""
    given = sentencepiece.SentencePieceProcessor(model_file=model)
    out = b""
    for i in range(given.get_piece_size()):
        kind = 2 if given.is_unknown(i) else 3 if given.is_control(i) else 6 if given.is_byte(i) else 1
        text = given.id_to_piece(i)
        score = pieces.scores[text.replace("▁", " ")] / S.UNITS_PER_NAT if kind == 1 else 0.0
        out += field(1, field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([0x18, kind]))
    trainer = b"\x18\x01\x98\x02\x01"  # unigram, with byte pieces
    return out + field(2, trainer) + field(3, field(1, b"identity") + b"\x18\x01\x20\x00\x28\x01")


def test_best_pieces_equal_the_library(model, pieces):
    library = sentencepiece.SentencePieceProcessor(model_proto=unigram_model(model, pieces))
    for text in [prose(1), prose(2, lang="de"), "Hello, world!  12 \n x", "日本 😀 é"]:
        assert np.frombuffer(pieces.stretch(" " + text)[1], "<i4").tolist() == library.encode(text)


@pytest.mark.parametrize("size", [1, 5, 16, 40])
def test_chunks_give_the_best_score_of_the_whole(pieces, size):
    texts = {i: text for text, i in pieces.ids.items()}
    for text in [" " + prose(4, 20), " " + "ab" * 60, " 日本 ▁ x😀"]:
        parts = [(text[i : i + size], text[i : i + size + pieces.longest - 1]) for i in range(0, len(text), size)]
        borders = S.crossings(np.stack([pieces.transfer(reach, len(part)) for part, reach in parts]))
        ids = b"".join(pieces.chunk_ids(reach, len(part), *border) for (part, reach), border in zip(parts, borders))
        ids = np.frombuffer(ids, "<i4").tolist()
        assert pieces.spelling(ids).decode() == text
        if all(i in texts for i in ids):
            assert sum(pieces.scores[texts[i]] for i in ids) == pieces.stretch(text)[0]


def test_encoding_restores_odd_texts_in_one_piece_and_in_chunks(spark, model):
    docs = documents(spark, [*odd_texts(), *odd_texts()])
    for chunk in (S.CHUNK, 500):
        found = S.encode(docs, model, chunk).join(docs.select("doc_id", "text"), "doc_id")
        rows = found.select("restored", (S.decode(F.col("ids"), model) == F.coalesce("text", F.lit(""))).alias("same")).collect()
        assert len(rows) == docs.count() and all(r.restored and r.same for r in rows)
    assert S.encode(docs.limit(0), model).count() == 0


def test_piece_checksums(spark):
    ids = np.array([1, 2, 3], "<u4").tobytes()
    assert spark.createDataFrame([(ids,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
