"""Enrichment rules on invented feeds and lookups."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest

from feedsmith.plans.enrichment import enrich_feed, enrich_feed_one_per_row

RUN = datetime(2026, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
FEED_SCHEMA = "ID string, company_name string, industry string, company_id string, title string"


@pytest.fixture
def lookups(spark):
    companies = spark.createDataFrame(
        [("c1", "Acme", "x"), ("c2", "Acme", "y"), ("c3", "Globex", "z"), ("c4", None, "w")],
        "company_id string, name string, title string",
    )
    industries = spark.createDataFrame([(1, "Banking"), (2, "Nursing"), (5, "Nursing"), (9, None)], "id long, name string")
    return companies, industries


def test_exact_lookups_multiply_and_report_misses(spark, lookups):
    companies, industries = lookups
    rows = [
        ("r1", "Acme", "Banking", "stale", "t1"),
        ("r2", "Globex", "Nursing", None, "t2"),
        ("r3", "globex", "banking", None, "t3"),
        ("r4", "Globex ", None, None, "t4"),
        ("r5", None, "Unknown", "stale", "t5"),
    ]
    result = enrich_feed(spark.createDataFrame(rows, FEED_SCHEMA), companies, industries, RUN)
    got = Counter((r.ID, r.company_id, r.industry_id) for r in result.rows.collect())
    assert got == Counter(
        [("r1", "c1", 1), ("r1", "c2", 1), ("r2", "c3", 2), ("r2", "c3", 5), ("r3", None, None), ("r4", None, 9), ("r5", "c4", None)]
    )
    assert sorted(r[0] for r in result.unmatched_industries.collect()) == ["Unknown", "banking"]
    first = result.rows.first()
    assert first.created_at == first.posted_at == "2026-01-02 03:04:05+00"
    # The feed's own title stays; the lookup's clashing column becomes an extra with a suffix.
    assert "title_x" in result.rows.columns and "title_y" in result.rows.columns and "ID" in result.extras
    assert "industry" not in result.rows.columns


def test_all_null_industry_and_one_row_per_listing(spark, lookups):
    companies, industries = lookups
    rows = [("r1", "Acme", None, None, "t"), ("r2", "Nobody", None, None, "t")]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    one = enrich_feed_one_per_row(feed, companies, industries, RUN)
    assert sorted((r.ID, r.company_id, r.industry_id) for r in one.collect()) == [("r1", "c2", 9), ("r2", None, 9)]


def test_missing_columns_fail(spark, lookups):
    companies, industries = lookups
    feed = spark.createDataFrame([("Acme",)], "company_name string")
    with pytest.raises(KeyError, match="industry"):
        enrich_feed(feed, companies, industries, RUN)
