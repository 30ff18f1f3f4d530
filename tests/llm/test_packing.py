"""Packed sequences hold every id of every document once, without gaps."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from feedsmith.llm.packing import pack_documents
from feedsmith.llm.subwords import tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def _pack(docs, **options):
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True, **options).collect()


@pytest.mark.parametrize("length, open_windows", [(16, 1), (16, 3), (64, 32)])
def test_round_trip(spark, length, open_windows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = [None, "", "a", "long text " * 400, *["word " * (k % 37) for k in range(200)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn(
        "sequence_id", docs_label()
    ).repartition(5)
    rows = _pack(docs, length=length, open_windows=open_windows)
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row.ids) == 4 * row.length and zlib.crc32(row.ids) == row.ids_crc32
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    for doc_id, text in enumerate(texts):
        pieces = sorted(by_document[doc_id], key=lambda row: row.start)
        ids = np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [row.start for row in pieces] == np.cumsum([0, *[row.length for row in pieces]])[:-1].tolist()
        assert {row.doc_tokens for row in pieces} == {len(ids)}
    filled = []
    for pieces in by_sequence.values():
        pieces.sort(key=lambda row: row.offset)
        assert [row.offset for row in pieces] == np.cumsum([0, *[row.length for row in pieces]])[:-1].tolist()
        filled.append(sum(row.length for row in pieces))
    assert max(filled) == length and sum(size < length for size in filled) <= 1


def docs_label():
    from pyspark.sql import functions as F

    return F.lit("a column whose name clashes")


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "same"), (7, "same"), (None, "x")], "doc_id long, text string")
    assert sorted((row.doc_id or 0, row.start) for row in _pack(docs)) == [(0, 0), (7, 0), (7, 0)]
    assert _pack(docs.limit(0)) == []
