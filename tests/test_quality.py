"""Feed quality jobs: their laws and the approximate count's stated error."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedsmith.functions.stamps import utc_date
from feedsmith.plans.quality import (
    approx_companies_by_day,
    na_token_counts_of,
    screen_listings,
    without_repeats,
    write_screened,
)
from feedsmith.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def listings(request, spark, data_root):
    return read_table(spark, os.path.join(data_root, request.param), "listings")


def test_screening_splits_every_row(listings, scratch_dir):
    screened = screen_listings(listings)
    assert screened.valid.count() + screened.quarantined.count() == listings.count()
    reasons = {tuple(r[0]) for r in screened.quarantined.select("reasons").distinct().collect()}
    assert all(list(r) == sorted(r) and r for r in reasons)
    write_screened(screened, os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine"))


def test_screening_reasons(spark):
    rows = [("t", "u", 1.0, 2.0), ("　", "u", None, 1.0), (None, " ", 5.0, 1.0), ("t", "u", 3.0, 3.0)]
    df = spark.createDataFrame(rows, "title string, application_url string, salary_min double, salary_max double")
    got = [list(r.reasons) for r in screen_listings(df).quarantined.collect()]
    assert sorted(got) == [["no_title"], ["no_title", "no_url", "salary_inverted"]]


def test_dedupe_is_idempotent(listings):
    once = without_repeats(listings)
    assert once.count() == without_repeats(once).count() == listings.distinct().count()


def test_na_token_counts_cover_text_columns(listings):
    counts = na_token_counts_of(listings).collect()
    assert len(counts) == 21 and all(r.na_tokens >= 0 and r.nulls >= 0 for r in counts)


def test_approximate_distinct_within_error(listings):
    approx = {r.scrape_date: (r.approx_companies, r.listing_rows) for r in approx_companies_by_day(listings).collect()}
    exact = {
        r.d: (r.c, r.n)
        for r in listings.groupBy(utc_date("scraped_at").alias("d"))
        .agg(F.countDistinct("company_name").alias("c"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    errors = [abs(approx[d][0] - exact[d][0]) / max(1, exact[d][0]) for d in exact]
    assert all(approx[d][1] == exact[d][1] for d in exact)
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
