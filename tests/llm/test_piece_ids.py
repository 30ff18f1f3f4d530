"""Ids and decoded texts against the library itself."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from feedsmith.llm.piece_ids import WordTable, decode_ids, document_piece_ids, encode_texts
from feedsmith.llm.subwords import tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

ODD_TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "  a  b \n\n c", "a▁b ▁ c", "▁", "<s> </s> <unk> <0x0A>", "a\x00b", "﻿x",
    "é é ﬁ ² \U0001f600\U0001f600 ‍", "word " * 30_000, "x" * 20_000, " " * 5_000, "数据 " * 3,
]


@pytest.fixture(scope="module")
def table():
    return WordTable(tokenizer_file("piece_bpe_32k.model"))


@settings(max_examples=600, deadline=None)
@given(text=st.text(alphabet=st.sampled_from(list("abthe \n\t's1.,▁ 　é<|>\U0001f600")), max_size=40) | st.text(max_size=20))
@example(text=" ▁ a")
def test_ids_equal_the_library(table, text):
    assert table.by_word
    assert [np.frombuffer(ids, np.int32).tolist() for ids in table.ids([text, ""])] == [table.model.encode(text), []]


def test_documents(spark, table):
    path = tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([(t, i, 0) for i, t in enumerate([*ODD_TEXTS, "a", "a"])], "text string, doc_id long, ids int")
    rows = decode_ids(encode_texts(docs, path), path).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    for row in rows:
        text = [*ODD_TEXTS, "a", "a"][row.doc_id] or ""
        assert row.ids == table.model.encode(text)
        assert row.text == table.model.decode(row.ids)


def test_digests_of_stored_documents(spark, table, tables_small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables_small}/documents.parquet").collect()}
    rows = document_piece_ids(spark, tables_small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = table.model.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(table.model.decode(ids).encode()).hexdigest()


def test_empty_table(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    assert decode_ids(encode_texts(spark.createDataFrame([], "doc_id long, text string"), path), path).count() == 0
