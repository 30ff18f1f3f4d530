"""Exact similarity join of two sets of names.

At usual thresholds, names that differ in several letters still match, so no part of a name is sure to be
shared, and an index on parts of names gives far more candidates than matches. Names are compared in blocks
instead, and only matches leave a task:

1. The score bound fixes the smallest LCS for each pair of lengths. Lengths that can't reach it never meet.
2. The names of each length are dealt into pieces of bounded size. A block is a piece of one side with a
   piece of the other, and tasks hold one block at a time. What is shuffled are the names, once for every
   piece that they meet.
3. In a block, names are grouped by how many letters of a few kinds they have, and only groups that differ
   little are compared. 64-bit signatures of the names' letters come next: two names differ in at most as
   many bits as they have letters without a partner. The few pairs left are scored.

Similar names may have very many partners. Where only the best one counts, ``closest_pairs`` lets one pair per
name leave a block, and names that the other side holds too are found by a plain join.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.similarity import min_lcs_column, similar_names
from feedsmith.llm import groups
from feedsmith.session import materialize

# It travels with the job like the scorer.
cloudpickle.register_pickle_by_value(groups)

#: Names of one length in a piece, about.
PIECE_NAMES = 1 << 17
#: Pairs of names that a task compares, about.
PAIRS_PER_TASK = 1 << 31
#: Shorter names score less than 100 against any name but themselves.
LENGTH_OF_TIES = 100


def _comparer(threshold: int, closest: bool):
    """Per block: the pairs of a left and a right name that score ``threshold``, or the best of each left name."""
    consecutive_groups = groups.consecutive_groups

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in consecutive_groups(batches, "block"):
            left, right = (block.filter(side)["s"].to_pylist() for side in (pc.invert(block["is_right"]), block["is_right"]))
            if left and right:
                for pairs in similar_names(left, right, threshold, closest):
                    a, b, scores = zip(*pairs) if pairs else ((), (), ())
                    columns = [pa.array(a, pa.string()), pa.array(b, pa.string()), pa.array(scores, pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "score"])

    return compare


def _distinct_names(names: DataFrame) -> DataFrame:
    name = F.col(names.columns[0])
    return names.select(name.alias("s")).where(F.length("s") > 0).distinct().withColumn("len", F.length("s"))


def _lengths(names: DataFrame, end: str) -> DataFrame:
    """How many names have each length, and into how many pieces they are dealt."""
    counts = names.groupBy(F.col("len").alias(f"len_{end}")).agg(F.count("*").alias(f"names_{end}"))
    return counts.withColumn(f"pieces_{end}", F.ceil(F.col(f"names_{end}") / PIECE_NAMES))


def _dealt(names: DataFrame, meeting: DataFrame, own: str, other: str) -> DataFrame:
    """Every name once for each piece of the other side that it meets."""
    # There is a row per pair of lengths, whatever the number of names.
    return names.join(F.broadcast(meeting), names["len"] == meeting[f"len_{own}"]).select(
        *names.drop("len").columns, "len_a", "len_b", F.lit(own == "b").alias("is_right"),
        F.pmod(F.xxhash64("s"), f"pieces_{own}").alias(f"piece_{own}"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"pieces_{other}") - 1)).alias(f"piece_{other}"),
    )


def similar_pairs(left: DataFrame, right: DataFrame | None, threshold: int) -> DataFrame:
    """(a, b, score) for every distinct non-empty string a of ``left`` and b of ``right`` with
    score(a, b) >= threshold. Both inputs have one string column. With ``right`` None the join is of
    ``left`` with itself and gives each unordered pair of different strings once (a < b)."""
    # The names are read several times, so they are written once instead of being taken from the feed again.
    names = materialize(_distinct_names(left), "similarity-names")
    return _compared(names, None if right is None else materialize(_distinct_names(right), "similarity-names"), threshold)


def closest_pairs(left: DataFrame, right: DataFrame, threshold: int) -> DataFrame:
    """As ``similar_pairs``, but with few b for every a: always the best one, and others only if they are the
    best of their block. ``right`` has a second column, and of equally good names that with its smallest value
    counts as the best (null is smaller than any)."""
    name, order = (F.col(c) for c in right.columns)
    known = right.select(name.alias("s"), F.struct(order.alias("value")).alias("place")).where(F.length("s") > 0)
    known = known.groupBy("s").agg(F.min("place").alias("place")).withColumn("len", F.length("s"))
    known = materialize(known, "similarity-names")
    names = _distinct_names(left).join(known.select("s", F.lit(True).alias("is_known")), "s", "left")
    settled = F.col("is_known").isNotNull() & (F.col("len") < LENGTH_OF_TIES) & F.lit(threshold <= 100)
    names = materialize(names.select("s", "len", settled.alias("settled")), "similarity-names")
    equal = names.where("settled").select(F.col("s").alias("a"), F.col("s").alias("b"), F.lit(100).alias("score"))
    others = names.where("not settled").drop("settled")
    return _compared(others, known, threshold, closest=True).unionByName(equal)


def _compared(names_a: DataFrame, names_b: DataFrame | None, threshold: int, closest: bool = False) -> DataFrame:
    spark, self_join = names_a.sparkSession, names_b is None
    names_b = names_a if self_join else names_b
    needed: Column = min_lcs_column(threshold, F.col("len_a") + F.col("len_b"))
    meeting = _lengths(names_a, "a").crossJoin(_lengths(names_b, "b")).where(needed <= F.least("len_a", "len_b"))
    if self_join:
        meeting = meeting.where("len_a <= len_b")
    meeting = materialize(meeting, "similarity-lengths")
    compared = meeting.agg(F.sum(F.col("names_a").cast("double") * F.col("names_b"))).first()[0] or 0

    rows = _dealt(names_a, meeting, "a", "b").unionByName(_dealt(names_b, meeting, "b", "a"), allowMissingColumns=True)
    if self_join:  # each pair of pieces once
        rows = rows.where("len_a < len_b or piece_a <= piece_b")
    # Blocks are small next to the work on them, so their number of tasks follows from that.
    tasks = max(spark.sparkContext.defaultParallelism, int(compared // PAIRS_PER_TASK))
    order = ["place"] if closest else []
    blocks = rows.select(F.concat_ws("/", "len_a", "piece_a", "len_b", "piece_b").alias("block"), "is_right", "s", *order)
    blocks = blocks.repartition(tasks, "block").sortWithinPartitions("block", *order).select("block", "is_right", "s")
    pairs = blocks.mapInArrow(_comparer(threshold, closest), "a string, b string, score int")
    if self_join:  # a piece that meets itself gives its pairs both ways
        pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "score").distinct()
    # Comparing is the main work, and results may be read more than once.
    return materialize(pairs, "similarity-pairs")
