"""Plan shape: broadcast lookups, pruned scans, pushed filters, no Cartesian products and no
row-at-a-time Python in the hot path."""

from __future__ import annotations

from feedsmith.plans import enrichment, incremental, matching, roster
from feedsmith.plans.enrichment import daily_slice, enrich_feed
from feedsmith.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_plan(spark, tables_small):
    plan = _plan(enrichment.enrich_listing_feed(spark, tables_small))
    assert plan.count("BroadcastHashJoin") == 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_daily_slice_pushes_the_filter(spark, tables_small):
    listings = read_table(spark, tables_small, "listings")
    companies = read_table(spark, tables_small, "companies")
    industries = read_table(spark, tables_small, "industries")
    from datetime import date

    plan = _plan(enrich_feed(daily_slice(listings, date(2026, 6, 30)), companies, industries).rows)
    assert "PushedFilters: [IsNotNull(scraped_at), GreaterThanOrEqual(scraped_at" in plan


def test_no_cartesian_products(spark, tables_small):
    for df in [
        incremental.prepare_incremental_load(spark, tables_small),
        roster.diff_roster_snapshots(spark, tables_small),
        matching.company_name_similarity_join(spark, tables_small),
        matching.company_name_clusters(spark, tables_small),
    ]:
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, tables_small):
    plan = _plan(roster.diff_roster_snapshots(spark, tables_small))
    assert "sponsor" not in plan and "occupation_code" not in plan


def test_partitioning_changes_nothing(spark, tables_small):
    from collections import Counter

    jobs = [
        enrichment.enrich_listing_feed,
        enrichment.match_rates_by_day,
        incremental.latest_posting_per_job,
        roster.diff_roster_history,
        matching.fuzzy_company_lookup,
    ]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append([Counter(tuple(map(str, r)) for r in job(spark, tables_small).collect()) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
