"""Exact token counts of documents and of their prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.subwords import PieceCounts, tokenizer_file
from feedsmith.sources.tables import read_table


def longest_prefix(running: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens, from the counts of all
    prefixes."""
    return int(np.flatnonzero(running <= budget)[-1]) if budget >= 0 else 0


def count_tokens(
    docs: DataFrame, model_path: str, budget: int = 4096, with_prefixes: bool = False
) -> DataFrame:
    """Token counts of each document's whole text: doc_id, n_bytes (UTF-8), n_tokens and
    fitting_chars, the characters of the longest prefix that has at most ``budget`` tokens. Both are
    taken from the running count at every character.

    With ``with_prefixes``, the column prefix_tokens holds these counts: one for each prefix, from the
    first character's to the whole text's. They answer any later question about a truncation or a
    budget without encoding the text again.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows each give a row; other columns of
    ``docs`` are ignored. Rows stay where the scan put them, so nothing is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(model_path)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            tokens, fitting, prefixes = [], [], []
            for text in texts.to_pylist():
                running = counts.running(text)
                tokens.append(int(running[-1]))
                fitting.append(len(text) if running[-1] <= budget else longest_prefix(running, budget))
                if with_prefixes:
                    prefixes.append(running[1:])
            columns = {
                "doc_id": batch.column(0),
                "n_bytes": pc.cast(pc.binary_length(texts), pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "fitting_chars": pa.array(fitting, pa.int64()),
            }
            if with_prefixes:
                columns["prefix_tokens"] = pa.array(prefixes, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)
            counts.trim()

    schema = "doc_id long, n_bytes long, n_tokens long, fitting_chars long"
    if with_prefixes:
        schema += ", prefix_tokens array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which of them exceed a context of 4,096 tokens."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"), "fitting_chars"
    )
