"""Groups of consecutive rows in a sorted partition."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def consecutive_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, where equal values stand together. Holds one group and one
    batch at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        start = 0
        for end in pc.run_end_encode(batch.column(key)).run_ends.to_pylist():
            part = batch.slice(start, end - start)
            if held and held[-1].column(key)[0] != part.column(key)[0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
            start = end
    if held:
        yield pa.Table.from_batches(held)
