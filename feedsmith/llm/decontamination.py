"""Benchmark items inside training documents: MinHash containment search with an exact check."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.words import WordHashes, mixed, plain_words, shingle_hashes
from feedsmith.sources.tables import read_table

SHINGLE_WORDS, LEAST_CONTAINMENT = 5, 0.8
HASHES = 32
#: Items that one pass over the documents searches for; a larger benchmark takes several passes.
ITEMS_PER_PASS = 20_000
#: Shingles of a long document that are hashed at a time.
_SLAB = 1 << 14
_SEEDS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64))[:, None] | np.uint64(1)


def _hashed(shingles: np.ndarray) -> np.ndarray:
    """One row of values per hash function."""
    values = shingles[None, :] * _SEEDS
    return values ^ (values >> np.uint64(29))


class ItemIndex:
    """Short items, partitioned by size, with the MinHash values of each.

    An item is much shorter than the documents that may hold it, so their similarity as sets says
    little. Each partition therefore compares its items, of ``largest / 2`` to ``largest`` shingles,
    with stretches of 1.5 times ``largest``, one from every half of ``largest`` on: any occurrence
    lies whole in one of them and makes up a quarter of it at least. With 32 hash functions a
    contained item then shares a minimum with its stretch in all but 1 of 10,000 cases at worst.
    Every pair found is checked against all of the document's shingles.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]], least: float):
        self._least, self._items = least, items
        by_size = defaultdict(list)
        for number, (_, shingles) in enumerate(items):
            by_size[max(2, 1 << (len(shingles) - 1).bit_length())].append(number)
        self._partitions = []
        for largest, numbers in sorted(by_size.items()):
            owners = defaultdict(set)
            for number in numbers:
                for value in _hashed(items[number][1]).min(axis=1).tolist():
                    owners[value].add(number)
            seen = np.zeros(1 << 20, bool)
            seen[np.fromiter(owners, np.uint64) & np.uint64(len(seen) - 1)] = True
            self._partitions.append((largest, owners, seen))

    def _candidates(self, shingles: np.ndarray) -> set[int]:
        found: set[int] = set()
        overlap = 2 * self._partitions[-1][0]
        for start in range(0, len(shingles), _SLAB):
            hashed = _hashed(shingles[start : start + _SLAB + overlap])
            for largest, owners, seen in self._partitions:
                blocks = np.minimum.reduceat(hashed, np.arange(0, hashed.shape[1], largest // 2), axis=1)
                for _ in range(2):  # stretches of three blocks
                    if blocks.shape[1] > 1:
                        blocks = np.minimum(blocks[:, :-1], blocks[:, 1:])
                for value in blocks[seen[blocks & np.uint64(len(seen) - 1)]].tolist():
                    found |= owners.get(value, set())
        return found

    def items_in(self, shingles: np.ndarray) -> list[tuple[int, int, float]]:
        """Item id, shared shingles and containment of the items that the document holds."""
        found = []
        for number in sorted(self._candidates(shingles)) if len(shingles) else []:
            item_id, item = self._items[number]
            shared = int(np.isin(item, shingles).sum())
            if shared >= self._least * len(item):
                found.append((item_id, shared, shared / len(item)))
        return found


def _indexes(items: DataFrame, least: float) -> Iterator[ItemIndex]:
    """Indexes of at most ``ITEMS_PER_PASS`` items each."""
    hashes, block = WordHashes(), []
    for row in items.select("item_id", "text").where("item_id is not null").toLocalIterator():
        words = hashes.of(plain_words(row.text))
        if len(words) >= SHINGLE_WORDS:
            block.append((row.item_id, np.unique(shingle_hashes(words, SHINGLE_WORDS))))
        if len(block) == ITEMS_PER_PASS:
            yield ItemIndex(block, least)
            block = []
    if block:
        yield ItemIndex(block, least)


def find_contaminated(docs: DataFrame, items: DataFrame, least: float = LEAST_CONTAINMENT) -> DataFrame:
    """Pairs of a document (doc_id, text) and a test item (item_id, text) of which the document
    holds at least the share ``least``, counted in distinct runs of five words without case and
    punctuation: doc_id, item_id, shared_shingles, containment.

    Null and empty texts hold nothing. Items of fewer than five words are too short to tell and
    match nothing. Repeated rows give a pair each; other columns are ignored. The items go to the
    documents in blocks of a fixed size, so nothing is shuffled.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, shared_shingles long, containment double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(items, least):

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in batches:
                rows = [
                    (doc_id, *match)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for match in index.items_in(shingle_hashes(hashes.of(plain_words(text)), SHINGLE_WORDS))
                ]
                columns = list(zip(*rows)) or [()] * 4
                types = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, types)],
                    names=["doc_id", "item_id", "shared_shingles", "containment"],
                )

        found = found.unionByName(texts.mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, least: float = LEAST_CONTAINMENT) -> DataFrame:
    """``docs`` without the rows that ``find_contaminated`` reports; all columns are kept."""
    for index in _indexes(items, least):

        def keep(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
                yield batch.filter(pa.array([
                    not index.items_in(shingle_hashes(hashes.of(plain_words(text)), SHINGLE_WORDS)) for text in texts
                ], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
