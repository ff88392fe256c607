"""Files of token ids: what is read back equals what the tokenizers library encodes."""

import glob
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from rinkframe.llm import queries, token_files as T
from rinkframe.llm.tokens import LONG_SPACE, byte_tokenizer
from tests.llm.corpus import documents, odd_texts, prose


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_long_white_space_is_encoded_like_by_the_library(library):
    with open(queries.tokenizer_file(), "rb") as file:
        tokenizer = byte_tokenizer(file.read())
    run = " " * (LONG_SPACE + 5)
    for text in ["a" + " " * 2_000_000 + "b", f"a{run}", f"{run}b 's", f"a \n{run}\n7", f"x{run}  !{run}y", "\x1c" * LONG_SPACE]:
        assert tokenizer.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("file_bytes", [2**26, 20_000])
def test_files_return_every_document_in_order(spark, scratch, library, file_bytes):
    texts = [*odd_texts(), "a <|endoftext|> b", *[prose(i % 50, 5 + i) for i in range(200)]]
    docs = documents(spark, texts, first=-3)
    docs = docs.unionByName(documents(spark, [prose(1, 300)] * 40).selectExpr("cast(null as long) doc_id", "text", "score", "sketch", "row"))
    T.write_token_files(docs, scratch + "/out", queries.tokenizer_file(), end_id=2, file_bytes=file_bytes)
    found = sorted(T.read_token_files(spark, scratch + "/out").collect(), key=lambda r: r["first"])
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    before = 0
    for got, want in zip(found, rows, strict=True):
        ids = np.frombuffer(got.ids, "<u4").tolist()
        assert (got.doc_id, got["first"]) == (want.doc_id, before)
        assert ids == [*library.encode(want.text or "", add_special_tokens=False).ids, 2]
        before += len(ids)
    assert len(glob.glob(f"{scratch}/out/files/part-*")) > (1 if file_bytes < 2**26 else 0)


def test_one_document_is_read_without_the_others(spark, scratch, library):
    texts = [prose(i, 30) for i in range(300)]
    T.write_token_files(documents(spark, texts), scratch + "/out", queries.tokenizer_file(), end_id=2)
    dictionary = bytes(spark.read.parquet(f"{scratch}/out/dictionary").first()[0])
    with open(glob.glob(f"{scratch}/out/files/part-*")[0], "rb") as file:
        tokens = T.TokenFile(file, dictionary)
        assert tokens.ids(17).tolist() == [*library.encode(texts[17], add_special_tokens=False).ids, 2]
        assert tokens.index["doc_id"].tolist() == list(range(300))
        with pytest.raises(ValueError, match="another dictionary"):
            T.TokenFile(file, b"other")


def test_an_empty_table_gives_no_documents(spark, scratch):
    T.write_token_files(documents(spark, ["a"]).limit(0), scratch + "/out", queries.tokenizer_file(), end_id=2)
    assert T.read_token_files(spark, scratch + "/out").count() == 0
