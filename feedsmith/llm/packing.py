"""Packing tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.llm.subwords import ByteLevelIds, tokenizer_file
from feedsmith.session import materialize
from feedsmith.sources.tables import read_table

ID_BYTES = 4

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
    " sequence_id long, offset long, ids binary"
)
_COLUMNS = [field.strip().split(" ")[0] for field in PIECE_SCHEMA.split(",")]
#: Sequences of one partition are numbered from its number times this.
_PER_PARTITION = 1 << 32
#: Sequences merged from what the partitions left over are numbered from here.
_MERGED_FROM = 1 << 62


class OpenWindows:
    """Best-fit packing with a fixed number of open sequences.

    A remainder goes to the open sequence it fills best. If it fits in none, it opens a new one
    while fewer than ``limit`` are open; otherwise the fullest is topped up with the head of the
    remainder and emitted, and the rest is placed anew. So emitted sequences are always full.
    """

    def __init__(self, length: int, limit: int):
        self._length, self._limit = length, limit
        self._open: list[list] = []  # [tokens, pieces]

    def place(self, piece: tuple[int, int, int]) -> Iterator[list[tuple[int, int, int]]]:
        """Take a piece (document, start, length); yield the sequences that became full."""
        document, start, size = piece
        while size:
            room = [(self._length - used, k) for k, (used, _) in enumerate(self._open)]
            fitting = min((entry for entry in room if entry[0] >= size), default=None)
            if size >= self._length:
                taken, window = self._length, [0, []]
            elif fitting:
                taken, window = size, self._open[fitting[1]]
            elif len(self._open) < self._limit:
                taken, window = size, [0, []]
                self._open.append(window)
            else:
                taken, fullest = min(room)
                window = self._open[fullest]
            window[1].append((document, start, taken))
            window[0] += taken
            if window[0] == self._length:
                self._open = [other for other in self._open if other is not window]
                yield window[1]
            start, size = start + taken, size - taken

    def leftovers(self) -> list[tuple[int, int, int]]:
        return [piece for _, pieces in self._open for piece in pieces]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 2048,
    end_id: int = 1,
    open_windows: int = 32,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack the token ids of all documents, each followed by ``end_id``, into sequences of
    ``length`` ids. Returns one row per piece of a document:

    doc_id, start (ids of the document before the piece), length, ids_crc32 (of the piece's ids as
    unsigned little-endian 32-bit numbers), doc_tokens, sequence_id, offset (in the sequence) and,
    with ``keep_ids``, ids (those bytes; null otherwise).

    Every partition packs its own documents with a fixed number of open sequences, then joins what
    is left in them. The last, unfilled sequences of all partitions are laid end to end and cut
    anew, so that at most one sequence of the whole result is short. Only one pair of numbers per
    partition takes part in that layout; the ids stay distributed.

    A null or empty text gives the single id ``end_id``. Repeated rows are packed once each, other
    columns of ``docs`` are ignored, and an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = ByteLevelIds(tokenizer_path), end_id.to_bytes(ID_BYTES, "little")
        windows = OpenWindows(length, open_windows)
        waiting: dict[int, tuple[int | None, bytes]] = {}  # documents with a piece in an open window
        sequence, number = TaskContext.get().partitionId() * _PER_PARTITION, 0

        def rows_of(pieces, sequence_id, with_ids):
            offset = 0
            for key, start, size in pieces:
                doc_id, ids = waiting[key]
                part = ids[start * ID_BYTES : (start + size) * ID_BYTES]
                tokens = len(ids) // ID_BYTES
                yield doc_id, start, size, zlib.crc32(part), tokens, sequence_id, offset, part if with_ids else None
                offset += size

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), pc.fill_null(batch.column(1), "").to_pylist()):
                ids = encoder.encode(text) + end
                waiting[number] = (doc_id, ids)
                for pieces in windows.place((number, 0, len(ids) // ID_BYTES)):
                    rows += rows_of(pieces, sequence, keep_ids)
                    sequence += 1
                number += 1
            needed = {key for key, _, _ in windows.leftovers()}
            waiting = {key: value for key, value in waiting.items() if key in needed}
            yield _batch(rows)
            encoder.trim()

        joined, rows = OpenWindows(length, 1), []
        for piece in windows.leftovers():
            for pieces in joined.place(piece):
                rows += rows_of(pieces, sequence, keep_ids)
                sequence += 1
        rows += rows_of(joined.leftovers(), None, True)
        yield _batch(rows)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    packed = materialize(
        texts.mapInArrow(pack, PIECE_SCHEMA).withColumn("part", F.spark_partition_id()), "packed"
    )
    whole = packed.where("sequence_id is not null").drop("part")
    return whole.unionByName(_merge_leftovers(packed.where("sequence_id is null"), length, keep_ids))


def _merge_leftovers(pieces: DataFrame, length: int, keep_ids: bool) -> DataFrame:
    """Lay the partitions' unfilled sequences end to end and cut them at multiples of ``length``."""
    sizes = pieces.groupBy("part").agg(F.sum("length").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                place, done = row["part_start"] + row["offset"], 0
                while done < row["length"]:
                    size = min(row["length"] - done, length - place % length)
                    ids = row["ids"][done * ID_BYTES : (done + size) * ID_BYTES]
                    rows.append((
                        row["doc_id"], row["start"] + done, size, zlib.crc32(ids), row["doc_tokens"],
                        _MERGED_FROM + place // length, place % length, ids if keep_ids else None,
                    ))
                    place, done = place + size, done + size
            yield _batch(rows)

    return pieces.join(starts, "part").mapInArrow(cut, PIECE_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * (len(_COLUMNS) - 1) + [pa.binary()]
    columns = list(zip(*rows)) or [()] * len(_COLUMNS)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=_COLUMNS)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).drop("ids")
