"""Incremental load rules on invented postings, and the keyed upsert's rerun laws."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from feedsmith.plans import incremental
from feedsmith.plans.incremental import (
    LOAD_LAYOUT,
    audit_exclusion,
    exclude_loaded,
    jobs_to_close,
    latest_per_job,
    prepare_load,
    upsert_postings,
)
from feedsmith.sources.tables import read_table

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
SCHEMA = "job_ref string, title string, industry string, expires_at string, salary_min double, salary_max double, description string, fetched_at timestamp"


def _postings(spark, refs):
    rows = [(r, f"t{i}", None, None, None, None, f"Job ID: {r} - d", T0 + timedelta(hours=i)) for i, r in enumerate(refs)]
    return spark.createDataFrame(rows, SCHEMA)


def test_exclusion_compares_numbers(spark):
    postings = _postings(spark, ["7", "7.0", "7e0", "7.5", "7d", "", "8", "8", None])
    loaded = spark.createDataFrame([(7,)], "job_id long")
    kept = [r.job_ref for r in exclude_loaded(postings, loaded).collect()]
    assert sorted(kept, key=str) == sorted(["7.5", "7d", "", "8", "8", None], key=str)
    audit = audit_exclusion(postings, loaded).first()
    assert (audit.original_rows, audit.removed_rows, audit.kept_rows) == (9, 3, 6)
    again = exclude_loaded(exclude_loaded(postings, loaded), loaded)
    assert again.count() == 6


def test_load_layout_and_constants(spark):
    postings = _postings(spark, ["1", "2"]).withColumn("industry", F.lit("Banking"))
    loaded = spark.createDataFrame([(2,)], "job_id long")
    industries = spark.createDataFrame([(1, "Banking"), (9, "Banking")], "id long, name string")
    companies = spark.createDataFrame([("c-1", "Coral Bay County")], "company_id string, name string")
    load = prepare_load(postings, loaded, industries, companies)
    row = load.rows.first()
    assert load.rows.columns == LOAD_LAYOUT
    assert row.industry_id == 9 and row.company_id == "c-1" and row.is_active == "TRUE" and row.keywords == ""
    assert row.posted_at == row.created_at == "2026-07-01T00:00:00.000000Z"
    assert load.unmatched_industries.count() == 0


def test_latest_fetch_wins_and_ties_go_to_smallest_ref(spark):
    rows = [("7", "old", T0), ("7.0", "new", T0 + timedelta(days=1)), (" 7 ", "tie", T0 + timedelta(days=1)), ("8.5", "x", T0)]
    postings = spark.createDataFrame(
        [(r, t, None, None, None, None, "d", ts) for r, t, ts in rows], SCHEMA
    )
    latest = {r.job_id: (r.job_ref, r.title) for r in latest_per_job(postings).collect()}
    assert latest == {7: (" 7 ", "tie")}


def test_upsert_reruns_and_slices_give_the_same_table(spark, tables_small, scratch_dir):
    postings = read_table(spark, tables_small, "postings")
    loaded = read_table(spark, tables_small, "loaded_ids")
    industries = read_table(spark, tables_small, "industries")
    whole = os.path.join(scratch_dir, "whole")
    first = sorted(tuple(r) for r in upsert_postings(postings, loaded, industries, whole).collect())
    again = sorted(tuple(r) for r in upsert_postings(postings, loaded, industries, whole).collect())
    assert first == again and len({r[0] for r in first}) == len(first)
    cut = postings.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    sliced = os.path.join(scratch_dir, "sliced")
    upsert_postings(postings.filter(F.col("fetched_at") <= F.lit(cut)), loaded, industries, sliced)
    upsert_postings(postings.filter(F.col("fetched_at") > F.lit(cut)), loaded, industries, sliced)
    in_slices = sorted(tuple(r) for r in upsert_postings(postings.limit(0), loaded, industries, sliced).collect())
    assert in_slices == first


def _merge(spark, rows, path, buckets=None):
    """Merge rows of (job_ref, title, industry, fetched_at) and return the table by job id."""
    feed = spark.createDataFrame([(r, t, i, None, None, None, "d", ts) for r, t, i, ts in rows], SCHEMA)
    loaded = spark.createDataFrame([], "job_id long")
    industries = spark.createDataFrame([(1, "Mining"), (2, "Banking")], "id long, name string")
    table = upsert_postings(feed, loaded, industries, path, buckets).collect()
    assert len({row.job_id for row in table}) == len(table)
    return {row.job_id: (row.title, row.industry_id) for row in table}


def test_upsert_of_part_of_a_feed_keeps_the_choice_between_ties(spark, scratch_dir):
    rows = [("7", "t", "Mining", T0), ("7", "t", "Banking", T0)]
    path = os.path.join(scratch_dir, "ties")
    assert _merge(spark, rows, path) == _merge(spark, rows[:1], path) == _merge(spark, rows[1:], path) == {7: ("t", 2)}


def test_upsert_keeps_the_buckets_of_the_table(spark, scratch_dir):
    rows = [(str(n), "t", None, T0) for n in range(40)]
    path = os.path.join(scratch_dir, "buckets")
    assert _merge(spark, rows, path, buckets=4) == _merge(spark, rows, path, buckets=64)


@pytest.mark.parametrize("switched", [False, True])
def test_upsert_survives_a_stop(spark, scratch_dir, monkeypatch, switched):
    path = os.path.join(scratch_dir, "stopped")
    early = [(str(n), "early", None, T0) for n in range(20)]
    late = [(str(n), "late", None, T0 + timedelta(days=1)) for n in range(10, 30)]
    before = _merge(spark, early, path, buckets=4)
    commit = incremental._commit

    def stop(*args):
        if switched:
            commit(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            _merge(spark, late, path)
    after = before | {n: ("late", None) for n in range(10, 30)}
    assert _merge(spark, [], path) == (after if switched else before)
    assert _merge(spark, late, path) == after


def test_jobs_to_close(spark):
    early, late = "2026-01-01 00:00:00", "2026-02-01 00:00:00"
    old, new = "2026-01-15T00:00:00.000000Z", "2026-03-01T00:00:00.000000Z"
    postings = [
        ("1.0", early, old), ("2", early, old), ("2", late, new),  # refetched with a later expiry
        ("3", early, new), ("3", late, old), ("4", late, None), ("5", late, "2026-01-15"), ("6", late, old), ("6", late, new),
    ]
    feed = spark.createDataFrame(postings, "job_ref string, t string, expires_at string").selectExpr(
        "job_ref", "timestamp(t) AS fetched_at", "expires_at"
    )
    loaded = spark.createDataFrame([(i,) for i in range(1, 8)], "job_id long")
    assert {r.job_id: r.reason for r in jobs_to_close(feed, loaded).collect()} == {1: "expired", 3: "expired", 7: "vanished"}
    assert {r.reason for r in jobs_to_close(feed.limit(0), loaded).collect()} == {"vanished"}
