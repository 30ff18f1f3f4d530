"""SentencePiece ids of texts, and texts of ids.

A vocabulary whose pieces hold the mark of a space only in front cannot join two words. A text's ids are
then those of its words, each with the spaces before it, and workers segment each distinct word once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.subwords import tokenizer_file
from feedsmith.sources.tables import read_table

#: Distinct words a worker keeps; the table starts anew when it holds more.
KEPT_WORDS = 400_000
#: Texts whose words are looked up together.
TEXTS_AT_ONCE = 500

MARK = "▁"
_SPACED_WORD = re.compile(" *[^ ]+| +$")


class WordTable(dict):
    """The ids of marked words, as 32-bit bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = model = SentencePieceProcessor(model_file=path)
        pieces = map(model.id_to_piece, range(model.get_piece_size()))
        # Texts must also reach the pieces as they are: no folding of characters, no lost spaces.
        probe = " ﬁ²  A 　b\t "
        self.by_word = model.normalize(probe) == MARK + probe.replace(" ", MARK) and not any(
            MARK in piece.lstrip(MARK) for piece in pieces
        )

    def _words(self, text: str) -> list[str]:
        """The text's words, each with the spaces before it; the library puts one before the text."""
        if not text:
            return []
        return _SPACED_WORD.findall(" " + text.replace(MARK, " ")) if self.by_word else [" " + text]

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts. Words that the table lacks are segmented together, each once."""
        words = list(map(self._words, texts))
        new = list(set().union(*words).difference(self))
        for word, ids in zip(new, self.model.encode([word[1:] for word in new], num_threads=1)):
            # A space alone is one piece, but the library sees an empty text.
            self[word] = np.array(ids if word != " " else [self.model.piece_to_id(MARK)], np.int32).tobytes()
        coded = [b"".join(map(self.__getitem__, row)) for row in words]
        if len(self) > KEPT_WORDS or not self.by_word:
            self.clear()
        return coded


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """The ids of each document's whole text, as the library's ``encode`` gives them without begin and
    end ids: doc_id, ids.

    A null text counts as empty and has no ids. Repeated rows and null ids each give a row; other columns
    are ignored. Nothing is shuffled. If the model's pieces can cross spaces or it alters characters,
    texts are encoded in full.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model_path)
        for batch in batches:
            coded = []
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch.column(1)[start : start + TEXTS_AT_ONCE].to_pylist()
                coded += table.ids([text or "" for text in texts])
            offsets = np.cumsum([0, *map(len, coded)]) // 4
            values = pa.array(np.frombuffer(b"".join(coded), np.int32))
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """The text of each row's ids, as the library's ``decode`` gives it: doc_id, ids, text. Null ids count
    as none and give ''."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        for batch in batches:
            # A row at a time, as Python's numbers take nine times the room of the batch's.
            rows = (ids.values.to_numpy().tolist() if ids.is_valid else [] for ids in batch.column(1))
            texts = pa.array(map(model.decode, rows), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])

    schema = "doc_id long, ids array<int>, text string"
    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(decode, schema)


def document_piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ids of each document, with digests of the ids and of the text decoded from them. They tell
    whether a tokenized copy of the corpus still fits its texts and its vocabulary."""
    path = tokenizer_file("piece_bpe_32k.model")
    coded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), path), path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
