"""Jobs that write their results: CSV outputs, logged reports and the day-partition reload."""

from __future__ import annotations

import logging
import os
from datetime import date

from feedsmith.functions.stamps import utc_date
from feedsmith.plans.enrichment import enrich_feed, load_day, report_enrichment
from feedsmith.plans.incremental import audit_exclusion, load_postings
from feedsmith.sources.csv import read_csv_text
from feedsmith.sources.tables import read_table


def _tables(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def test_enrichment_report(spark, tables_small, scratch_dir, caplog):
    listings, companies, industries = _tables(spark, tables_small, "listings", "companies", "industries")
    result = enrich_feed(listings, companies, industries)
    out = os.path.join(scratch_dir, "load")
    with caplog.at_level(logging.INFO, logger="feedsmith.plans.enrichment"):
        report_enrichment(result, out)
    back = read_csv_text(spark, out)
    assert back.columns == result.rows.columns and back.count() == result.rows.count()
    assert "industries have no id" in caplog.text and "industries" in result.extras
    assert result.company_sample.count() == 10


def test_load_report(spark, tables_small, scratch_dir):
    postings, loaded, industries, companies = _tables(spark, tables_small, "postings", "loaded_ids", "industries", "companies")
    out = os.path.join(scratch_dir, "load")
    audit = load_postings(postings, loaded, industries, companies, out)
    assert audit == audit_exclusion(postings, loaded).first().asDict()
    assert read_csv_text(spark, out).count() == audit["kept_rows"]
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    # Empty constants are bare empty fields, never "": is_bulk_upload, remote_type, then
    # approval_status, experience_level and contact_email.
    assert ",TRUE,,Approved,,," in text and ',"",' not in text


def test_day_reload_replaces_only_its_day(spark, tables_small, scratch_dir):
    listings, companies, industries = _tables(spark, tables_small, "listings", "companies", "industries")
    target = os.path.join(scratch_dir, "daily")
    days = sorted({r[0] for r in listings.select(utc_date("scraped_at").alias("d")).distinct().collect()})
    first, last = days[0], days[-1]
    early = load_day(listings, companies, industries, target, day=first).count()
    late = load_day(listings, companies, industries, target).count()
    again = load_day(listings, companies, industries, target).count()
    stored = spark.read.parquet(target).groupBy("scrape_date").count().collect()
    per_day = {r.scrape_date: r["count"] for r in stored}
    assert late == again and per_day == {first: early, last: late}
    assert isinstance(first, date)
    emptied = load_day(listings.filter(utc_date("scraped_at") != last), companies, industries, target, day=last)
    assert emptied.count() == 0 and spark.read.parquet(target).count() == early
