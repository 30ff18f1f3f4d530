"""Streaming jobs: the final output equals the batch job, also across a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedsmith.plans.enrichment import enrich_listing_feed
from feedsmith.plans.incremental import audit_exclusion, prepare_incremental_load
from feedsmith.sources.tables import read_table
from feedsmith.streaming.jobs import (
    read_stream,
    stream_dedupe,
    stream_enrichment,
    stream_hourly_counts,
    stream_load,
    stream_unmatched,
)


def _split_into_files(df, folder, parts=3):
    """Write the table as several files, so a stream can stop between them."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.monotonically_increasing_id())))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _copy_into(spark, src, dst):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dst)


def _bag(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_enrichment_stream_restarts_without_loss_or_repeats(spark, tables_small, scratch_dir):
    listings = read_table(spark, tables_small, "listings")
    companies = read_table(spark, tables_small, "companies")
    industries = read_table(spark, tables_small, "industries")
    parts = _split_into_files(listings, os.path.join(scratch_dir, "parts"))
    inbox = os.path.join(scratch_dir, "inbox")
    sink, checkpoint = os.path.join(scratch_dir, "rows"), os.path.join(scratch_dir, "ck")
    _copy_into(spark, parts[0], inbox)
    first = stream_enrichment(read_stream(spark, inbox), companies, industries, sink, checkpoint)
    assert 0 < first.count() < enrich_listing_feed(spark, tables_small).count()
    for part in parts[1:]:
        _copy_into(spark, part, inbox)
    stream_enrichment(read_stream(spark, inbox), companies, industries, sink, checkpoint)
    final = stream_enrichment(read_stream(spark, inbox), companies, industries, sink, checkpoint)
    assert _bag(final) == _bag(enrich_listing_feed(spark, tables_small))


def test_load_stream_counts(spark, tables_small, scratch_dir):
    postings = read_table(spark, tables_small, "postings")
    tables = [read_table(spark, tables_small, n) for n in ("loaded_ids", "industries", "companies")]
    parts = _split_into_files(postings, os.path.join(scratch_dir, "parts"))
    inbox = os.path.join(scratch_dir, "inbox")
    args = [os.path.join(scratch_dir, n) for n in ("rows", "counts", "ck")]
    _copy_into(spark, parts[0], inbox)
    stream_load(read_stream(spark, inbox), *tables, *args)
    for part in parts[1:]:
        _copy_into(spark, part, inbox)
    rows, totals = stream_load(read_stream(spark, inbox), *tables, *args)
    assert _bag(rows) == _bag(prepare_incremental_load(spark, tables_small))
    assert tuple(totals.first()) == tuple(audit_exclusion(postings, tables[0]).first())


def test_reports_and_dedupe_go_on_after_a_restart(spark, tables_small, scratch_dir):
    listings, industries = read_table(spark, tables_small, "listings"), read_table(spark, tables_small, "industries")
    work = [os.path.join(scratch_dir, n) for n in ("d", "dck", "h", "hck", "u", "uck")]
    inbox = os.path.join(scratch_dir, "inbox")
    for part in _split_into_files(listings, os.path.join(scratch_dir, "parts"), 2):
        _copy_into(spark, part, inbox)
        _copy_into(spark, part, inbox)  # every row arrives twice
        deduped = stream_dedupe(read_stream(spark, inbox, 1), *work[:2])
        hourly = stream_hourly_counts(read_stream(spark, inbox, 1), *work[2:4])
        unmatched = stream_unmatched(read_stream(spark, inbox, 1), industries, *work[4:])
    assert _bag(deduped) == _bag(listings.distinct())
    per_hour = listings.groupBy(F.window("scraped_at", "1 hour").start.alias("s")).agg(
        (2 * F.count(F.lit(1))).alias("n"), F.countDistinct("company_name").alias("c")
    )
    assert _bag(hourly.select("window_start", "listing_rows", "distinct_companies")) == _bag(per_hour)
    missed = listings.join(industries, listings["industry"] == industries["name"], "left_anti").where("industry is not null")
    expected = missed.groupBy("industry").agg(F.min("scraped_at"), 2 * F.count(F.lit(1)))
    assert _bag(unmatched.select("industry", "first_seen", "listing_rows")) == _bag(expected)


def test_dedupe_and_hourly_counts(spark, tables_small, scratch_dir):
    postings = read_table(spark, tables_small, "postings")
    deduped = stream_dedupe(read_stream(spark, os.path.join(tables_small, "postings.parquet")), *[os.path.join(scratch_dir, n) for n in ("d", "dck")])
    assert _bag(deduped) == _bag(postings.distinct())
    listings = read_table(spark, tables_small, "listings")
    hourly = stream_hourly_counts(read_stream(spark, os.path.join(tables_small, "listings.parquet")), *[os.path.join(scratch_dir, n) for n in ("h", "hck")])
    expected = listings.groupBy(F.window("scraped_at", "1 hour").start.alias("s")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("company_name").alias("c")
    )
    assert _bag(hourly.select("window_start", "listing_rows", "distinct_companies")) == _bag(expected)
