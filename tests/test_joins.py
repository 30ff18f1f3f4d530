"""Lookup joins: null-safe matching, row multiplication and the three join strategies."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager

import pytest

from feedsmith.operators.joins import (
    dictionary,
    exclude_known,
    key_join,
    lookup_join,
)

LOOKUP = [(1, "Acme"), (2, "Acme"), (3, "Globex"), (4, None)]
FEED = ["Acme", "Globex", "globex", "Globex ", None]


@contextmanager
def settings(spark, **values):
    old = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, str(v))
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


SHUFFLED = {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.adaptive.autoBroadcastJoinThreshold": -1}
STRATEGIES = {"by size": {}, "shuffled": SHUFFLED}


@pytest.fixture
def frames(spark):
    # A hot name (Acme) and a hot null make the split paths do work.
    feed = spark.createDataFrame([(n, i) for i, n in enumerate(FEED * 4)], "company_name string, row int")
    lookup = spark.createDataFrame(LOOKUP, "id long, name string")
    return feed, lookup


@pytest.mark.parametrize("strategy", list(STRATEGIES))
def test_lookup_join_multiplies_and_matches_null(spark, frames, strategy):
    feed, lookup = frames
    with settings(spark, **STRATEGIES[strategy]):
        rows = lookup_join(feed, lookup, "company_name", "name").collect()
    got = Counter((r.company_name, r.id) for r in rows)
    expected = Counter()
    for _ in range(4):
        expected.update([("Acme", 1), ("Acme", 2), ("Globex", 3), ("globex", None), ("Globex ", None), (None, 4)])
    assert got == expected


@pytest.mark.parametrize("strategy", list(STRATEGIES))
def test_anti_join_keeps_null_keys(spark, strategy):
    feed = spark.createDataFrame([(k,) for k in [7, 7, 8, None, None, 9]], "k long")
    known = spark.createDataFrame([(7,), (9,)], "k long")
    with settings(spark, **STRATEGIES[strategy]):
        kept = [r.k for r in exclude_known(feed, "k", known, "k").collect()]
    assert sorted(kept, key=lambda v: (v is None, v)) == [8, None, None]


def test_dictionary_keeps_row_count_and_last_wins(spark, frames):
    feed, lookup = frames
    one = dictionary(lookup, "name", "id")
    joined = lookup_join(feed, one, "company_name", "name")
    assert joined.count() == feed.count()
    assert {r.company_name: r.id for r in joined.collect()}["Acme"] == 2


def test_clashing_columns_get_suffixes(spark):
    feed = spark.createDataFrame([("Acme", "feed")], "company_name string, source string")
    lookup = spark.createDataFrame([("Acme", "c1", "lookup")], "name string, company_id string, source string")
    row = lookup_join(feed, lookup, "company_name", "name").first().asDict()
    assert row == {"company_name": "Acme", "source_x": "feed", "company_id": "c1", "source_y": "lookup"}


def test_inner_join_of_same_lineage(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    other = df.select("k", df.v.alias("w"))
    assert sorted(tuple(r) for r in key_join(df, other, "k", "inner").collect()) == [(1, "a", "a"), (2, "b", "b")]


def test_encode_and_dictionary_lookups(spark):
    from feedsmith.operators.joins import dictionary_lookup, encode_join

    feed = spark.createDataFrame([("a", "Nursing"), ("b", None), ("c", "x")], "k string, industry string")
    lookup = spark.createDataFrame([(1, "Nursing"), (5, "Nursing"), (9, None)], "id long, name string")
    encoded = sorted((r.k, r.industry_id) for r in encode_join(feed, lookup, "industry", "industry_id").collect())
    assert encoded == [("a", 1), ("a", 5), ("b", 9), ("c", None)]
    one = sorted((r.k, r.industry_id) for r in dictionary_lookup(feed, lookup, "industry", "industry_id").collect())
    assert one == [("a", 5), ("b", 9), ("c", None)]


def test_keyed_aggregates(spark):
    from feedsmith.operators.aggregates import count_by_key, distinct_pairs, has_rows, value_set_by_key

    df = spark.createDataFrame([("1", "b"), ("1", ""), ("1", "a"), ("1", "b"), ("2", "")], "ID string, Title string")
    assert {r.ID: r["count"] for r in count_by_key(df, "ID").collect()} == {"1": 4, "2": 1}
    assert {r.ID: list(r["values"]) for r in value_set_by_key(df, "ID", "Title").collect()} == {"1": ["a", "b"], "2": []}
    assert distinct_pairs(df, ["ID", "Title"]).count() == 4
    assert has_rows(df).first()[0] is True and has_rows(df.limit(0)).first()[0] is False


def test_enrichment_is_the_same_when_shuffled(spark, tables_mid):
    from feedsmith.plans.enrichment import enrich_listing_feed

    expected = Counter(tuple(r) for r in enrich_listing_feed(spark, tables_mid).collect())
    with settings(spark, **SHUFFLED):
        assert Counter(tuple(r) for r in enrich_listing_feed(spark, tables_mid).collect()) == expected


def test_rows_of_a_hot_key_are_split(spark):
    from pyspark.sql import functions as F

    feed = spark.range(0, 40_000, 1, 8).select(F.lit("Acme").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    feed = feed.unionByName(spark.range(2000).select(F.col("id").cast("string").alias("k"), F.lit("y").alias("v")))
    lookup = spark.createDataFrame([("Acme", 1), ("7", 2)], "k string, n int")
    skew = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with settings(spark, **SHUFFLED, **skew):
        joined = key_join(feed, lookup, "k").select("n", "v", F.spark_partition_id().alias("task")).collect()
    assert len(joined) == 42_000
    assert max(Counter(row.task for row in joined if row.n == 1).values()) < 20_000
