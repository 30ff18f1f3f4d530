"""Stretches of a text that repeat one passage over and over.

A run is a longest possible stretch of words in which words ``period`` places apart are equal, with the
smallest such period. Runs are found with a dictionary of basic factors: for each power of two, every
stretch of that many words gets a name, equal stretches the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text taken up at once by a worker; a longer text is taken alone.
BYTES_AT_ONCE = 8_000_000


def _names(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings equal keys together, first ones first, and where a new key starts in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.ones(len(keys), bool)
    starts[1:] = ordered[1:] != ordered[:-1]
    return order, starts


def _shifts(at: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches that stand again ``shift`` words later, for shifts from ``size`` to ``2 * size - 1``:
    arrays of the shift, the first word and the word after the last.

    ``at`` holds the places of stretches of ``size`` words, equal ones together and marked by
    ``starts``. Places at most half a stretch apart form an arithmetic progression. Within one, the
    text repeats with that smaller step, so only places of different progressions propose a shift.
    Progressions of one stretch are over half a stretch apart: at most three follow within reach.
    """
    block = starts.copy()
    block[1:] |= 2 * np.diff(at) > size
    first = np.flatnonzero(block)
    counts = np.diff(np.append(first, len(at)))
    low, high = at[first], at[first + counts - 1]
    name = np.cumsum(starts)[first]
    steps = (high - low) // np.maximum(counts - 1, 1)
    found = []
    for hop in (1, 2, 3):
        a = np.arange(len(first) - hop)
        a = a[(name[a] == name[a + hop]) & (low[a + hop] - high[a] < 2 * size)]
        b = a + hop
        nearest, step = low[b] - high[a], np.maximum(np.maximum(steps[a], steps[b]), 1)
        begin = np.maximum(0, -((nearest - size) // step))
        end = np.minimum(counts[a] + counts[b] - 2, (2 * size - 1 - nearest) // step) + 1
        many = np.maximum(end - begin, 0)
        a, b = np.repeat(a, many), np.repeat(b, many)
        turn = np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(begin, many)
        shift = np.repeat(nearest, many) + turn * np.repeat(step, many)
        found.append((shift, np.maximum(low[a], low[b] - shift), np.minimum(high[a], high[b] - shift) + size))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _joined(shift: np.ndarray, low: np.ndarray, high: np.ndarray, total: int) -> tuple[np.ndarray, ...]:
    """The stretches of each shift, with those that touch or overlap made one."""
    order = np.lexsort((low, shift))
    shift, low, high = shift[order], low[order], high[order]
    reach = np.maximum.accumulate(high + shift * (total + 1))
    starts = np.ones(len(low), bool)
    starts[1:] = low[1:] + shift[1:] * (total + 1) > reach[:-1]
    first = np.flatnonzero(starts)
    last = np.append(first[1:], len(low)) - 1
    return shift[first], low[first], reach[last[: len(first)]] - shift[first] * (total + 1)


def find_runs(words: np.ndarray, shortest: int = 12) -> np.ndarray:
    """All runs of at least ``shortest`` words and two periods in a sequence of word numbers: rows of
    start, length and period, by start and then period. Negative numbers part texts: give each one once."""
    total = len(words)
    order, starts = _names(words)
    at = order.astype(np.int64)
    name = np.full(total + 1, -1, np.int64)
    runs, size = [], 1
    while len(at):
        shift, low, high = _joined(*_shifts(at, starts, size), total) if len(at) > 1 else (at[:0],) * 3
        whole = (high - low >= shift) & (high - low + shift >= shortest)
        runs.append(np.stack([low, high - low + shift, shift], 1)[whole])
        # Only a stretch whose two halves both stand elsewhere too can itself stand elsewhere.
        single = starts & np.append(starts[1:], True)
        name[:] = -1
        name[at[~single]] = np.cumsum(starts)[~single]
        at = np.sort(at[~single])
        at = at[at + 2 * size <= total]
        at = at[name[at + size] >= 0]
        order, starts = _names(name[at] * (total + 1) + name[at + size])
        at, size = at[order], 2 * size
    found = np.concatenate(runs) if runs else np.empty((0, 3), np.int64)
    # A run also repeats with multiples of its period; the smallest one counts.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    again = np.zeros(len(found), bool)
    again[1:] = (found[1:, :2] == found[:-1, :2]).all(1)
    found = found[~again]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``BYTES_AT_ONCE`` together."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
        yield start, end
        start = end


def _offsets(parents: np.ndarray, count: int) -> pa.Array:
    return pa.array(np.searchsorted(parents, np.arange(count + 1)), pa.int32())


def _runs_and_rest(texts: pa.Array, shortest: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repetitions."""
    count = len(texts)
    split = pc.ascii_split_whitespace(texts)
    parents, words = pc.list_parent_indices(split).to_numpy(), pc.list_flatten(split)
    filled = pc.not_equal(words, "")
    parents, words = parents[filled.to_numpy(zero_copy_only=False)], words.filter(filled)
    begins = np.searchsorted(parents, np.arange(count))

    # A word counts as another one in another text, and a mark of its own follows each text.
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    keys = np.empty(len(words) + count, np.int64)
    places = np.arange(len(words)) + parents
    keys[places] = parents * (len(words) + 1) + numbers
    keys[np.append(begins[1:], len(words)) + np.arange(count)] = -1 - np.arange(count)
    runs = find_runs(keys, shortest)

    owners = np.searchsorted(begins + np.arange(count), runs[:, 0], "right") - 1
    opened = np.zeros(len(keys) + 1, np.int64)
    np.add.at(opened, runs[:, 0] + runs[:, 2], 1)
    np.add.at(opened, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(opened)[places] == 0
    rest = pa.ListArray.from_arrays(_offsets(parents[kept], count), words.filter(pa.array(kept)))
    fields = [runs[:, 0] - (begins + np.arange(count))[owners], runs[:, 1], runs[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"])
    return pa.ListArray.from_arrays(_offsets(owners, count), rows), pc.binary_join(rest, " ")


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """The runs of each document's whole text: doc_id, runs (start, length and period in words, by start
    and then period) and collapsed, the text without the repetitions.

    A run has at least ``shortest`` words and two periods, and no neighbouring word continues it. Words
    are what ASCII white space parts, compared exactly. In ``collapsed``, words joined by one space, each
    run keeps its first period unless another run repeats that. A null or blank text has no runs and
    collapses to ''. Repeated rows and null ids each give a row; other columns are ignored. Rows stay
    where the scan put them, so nothing is shuffled, and work grows with n log n of a text's words.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for start, end in _pieces(texts):
                runs, rest = _runs_and_rest(texts[start:end], shortest)
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], runs, rest], ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, schema)


def run_report(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Per document the number of runs, the longest one (ties: the first, then that of the smallest
    period; nulls without runs) with its exponent in thousandths, and digests of all runs and of the
    collapsed text, for comparing two versions of a corpus."""
    longest = F.array_min(
        F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start.alias("start"), r.period.alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, F.concat(r.period.cast("string"), F.lit("\n"))))
    found = periodic_runs(docs, shortest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    length = -F.col("longest.less")
    return found.select(
        "doc_id", "n_runs", "longest.start", length.alias("length"), "longest.period",
        F.floor(F.lit(1000) * length / F.col("longest.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
