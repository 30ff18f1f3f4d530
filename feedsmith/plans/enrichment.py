"""Listing-feed enrichment: exact company and industry lookups, run stamp and target layout.

``enrich_feed`` is the load-ready job. The other functions are the checks a data team runs around
it: what matched, what did not, which lookup names are repeated, and per-day match rates.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.functions.stamps import run_stamp_sql, utc_date
from feedsmith.functions.text import normalize_name
from feedsmith.operators.columns import (
    conform_open,
    drop_if_present,
    quoted,
    require_columns,
)
from feedsmith.operators.aggregates import unmatched_values
from feedsmith.operators.joins import dictionary, encode_join, key_join, lookup_join
from feedsmith.plans.common import RUN_TS
from feedsmith.session import scratch_tables
from feedsmith.sources.csv import write_csv
from feedsmith.sources.tables import read_table

log = logging.getLogger(__name__)

# Target column order of the load table; columns the feed lacks are skipped, extras go last.
LISTING_LAYOUT = [
    "title", "description", "company_name", "location", "application_url",
    "created_at", "expires_at", "is_active", "approval_status", "is_bulk_upload",
    "company_id", "industry_id", "salary_min", "salary_max", "salary_period",
    "job_type", "experience_level", "remote_type", "contact_email",
    "applicant_count", "category", "creator_id", "outbound_clicks", "posted_at",
    "qualifications", "responsibilities", "verified", "is_featured",
    "applications_count", "keywords", "external_clicks",
]

SAMPLE_SIZE = 10


@dataclass
class Enrichment:
    """Load-ready rows and the side reports of one enrichment run, all built on use from ``matched``, the
    listings with their industry names and both ids."""

    matched: DataFrame
    run_ts: datetime
    layout: list[str]

    def _conformed(self) -> tuple[DataFrame, list[str]]:
        stamp = run_stamp_sql(self.run_ts)
        stamped = drop_if_present(self.matched, ["industry"]).withColumns({"created_at": stamp, "posted_at": stamp})
        return conform_open(stamped, self.layout)

    @property
    def rows(self) -> DataFrame:
        return self._conformed()[0]

    @property
    def extras(self) -> list[str]:
        """Columns outside the layout; they follow at the end."""
        return self._conformed()[1]

    @property
    def unmatched_industries(self) -> DataFrame:
        return unmatched_values(self.matched, "industry", "industry_id")

    @property
    def company_sample(self) -> DataFrame:
        return match_sample(self.rows, ["company_name", "company_id"])

    @property
    def industry_sample(self) -> DataFrame:
        return match_sample(self.rows, ["company_name", "industry_id"])


def attach_company_ids(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Drop stale ids, then left-join companies on exact ``company_name = name``.

    Every matching company gives its own row; a null name matches null-named companies; a miss
    keeps one row with a null ``company_id``. Other company columns come along.
    """
    require_columns(feed, ["company_name"], "listing feed")
    feed = drop_if_present(feed, ["company_id", "id"])
    return lookup_join(feed, companies, "company_name", "name")


def encode_industry(feed: DataFrame, industries: DataFrame) -> DataFrame:
    """Replace ``industry`` by ``industry_id`` from an exact, row-multiplying left join."""
    require_columns(feed, ["industry"], "listing feed")
    return encode_join(feed, industries, "industry", "industry_id")


def match_sample(df: DataFrame, columns: list[str], n: int = SAMPLE_SIZE) -> DataFrame:
    """The first ``n`` distinct combinations in ascending order (nulls first), ranked from 1."""
    order = [quoted(c).asc_nulls_first() for c in columns]
    top = df.select(*[quoted(c) for c in columns]).distinct().orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *[quoted(c) for c in columns])


def write_missed_industries(missed: DataFrame, output_path: str, logger: logging.Logger) -> None:
    """Write every industry name that got no id, and warn with their number and place."""
    path, written = f"{output_path}_unmatched_industries", Observation()
    write_csv(missed.observe(written, F.count(F.lit(1)).alias("rows")), path)
    if written.get["rows"]:
        logger.warning("%d industries have no id; they are listed in %s", written.get["rows"], path)


def enrich_feed(
    feed: DataFrame,
    companies: DataFrame,
    industries: DataFrame,
    run_ts: datetime = RUN_TS,
    layout: list[str] | None = None,
) -> Enrichment:
    """Load-ready listings: company and industry ids by exact lookup, the run stamp in
    ``created_at`` and ``posted_at``, and columns in the target layout with extras last."""
    require_columns(feed, ["company_name", "industry"], "listing feed")
    with_company = attach_company_ids(feed, companies)
    matched = encode_join(with_company, industries, "industry", "industry_id", keep_name=True)
    return Enrichment(matched, run_ts, layout or LISTING_LAYOUT)


def enrich_feed_one_per_row(
    feed: DataFrame, companies: DataFrame, industries: DataFrame, run_ts: datetime = RUN_TS
) -> DataFrame:
    """As ``enrich_feed`` but exactly one row per listing: a repeated lookup name resolves to
    its largest id, so the row count holds."""
    require_columns(feed, ["company_name", "industry"], "listing feed")
    company_ids = dictionary(companies, "name", "company_id")
    industry_ids = dictionary(industries, "name", "id")
    return enrich_feed(feed, company_ids, industry_ids, run_ts).rows


def report_enrichment(result: Enrichment, output_path: str) -> None:
    """Write the load-ready rows as CSV (replacing earlier output) and log the side reports. All
    industries without an id are written beside the rows, in ``<output_path>_unmatched_industries``. The
    lookups run once; all outputs are taken from their stored result."""
    with scratch_tables(result.matched.sparkSession, "enrichment") as keep:
        result = replace(result, matched=keep(result.matched))
        write_csv(result.rows, output_path)
        write_missed_industries(result.unmatched_industries, output_path, log)
        if result.extras:
            log.info("Columns outside the layout follow at the end: %s", result.extras)
        log.info("Sample company matches: %s", [tuple(r) for r in result.company_sample.collect()])
        log.info("Sample industry matches: %s", [tuple(r) for r in result.industry_sample.collect()])


# ---- reports on the exact lookups -------------------------------------------------------------


def company_id_pairs_of(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct (company_name, company_id) pairs of the exact company lookup.

    Names are made distinct before the join, so the join sees one row per name however many
    listings carry it.
    """
    names = feed.select("company_name").distinct()
    return attach_company_ids(names, companies.select("company_id", "name")).select("company_name", "company_id")


def company_industry_pairs_of(feed: DataFrame, industries: DataFrame) -> DataFrame:
    """Distinct (company_name, industry_id) pairs of the exact industry lookup."""
    pairs = feed.select("company_name", "industry").distinct()
    encoded = encode_industry(pairs, industries)
    return encoded.select("company_name", "industry_id").distinct()


def unmatched_industries_of(feed: DataFrame, industries: DataFrame) -> DataFrame:
    """Distinct non-null industry texts that equal no lookup name exactly."""
    names = feed.select("industry").filter(F.col("industry").isNotNull()).distinct()
    return key_join(names, industries.select(F.col("name").alias("industry")), "industry", "left_anti", null_safe=False)


def unmatched_company_names_of(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Non-null company names with no exact lookup match, with their listing counts."""
    counts = (
        feed.filter(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(F.count(F.lit(1)).alias("listing_rows"))
    )
    known = companies.select(F.col("name").alias("company_name")).filter(F.col("company_name").isNotNull()).distinct()
    return key_join(counts, known, "company_name", "left_anti", null_safe=False)


def unused_companies_of(companies: DataFrame, feed: DataFrame) -> DataFrame:
    """Companies whose name is null or named by no listing exactly."""
    used = feed.select(F.col("company_name").alias("name")).filter(F.col("name").isNotNull()).distinct()
    # Company names repeat only a few times and the used names are one row each.
    return key_join(companies.select("company_id", "name"), used, "name", "left_anti", null_safe=False)


def listings_per_industry_of(feed: DataFrame, industries: DataFrame) -> DataFrame:
    """Listing count for every industry row, 0 when unused; the null-named row counts null industries."""
    counts = feed.groupBy(F.col("industry").alias("name")).agg(F.count(F.lit(1)).alias("listing_rows"))
    joined = key_join(
        industries.select(F.col("id").alias("industry_id"), "name"), counts, "name", "left", null_safe=True
    )
    return joined.select("industry_id", "name", F.coalesce("listing_rows", F.lit(0)).alias("listing_rows"))


def top_companies_of(feed: DataFrame, companies: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` companies named by the most listings (ties by company_id), ranked from 1."""
    counts = (
        feed.filter(F.col("company_name").isNotNull())
        .groupBy(F.col("company_name").alias("name"))
        .agg(F.count(F.lit(1)).alias("listing_rows"))
    )
    named = companies.select("company_id", "name").filter(F.col("name").isNotNull())
    joined = key_join(named, counts, "name", "inner", null_safe=False)
    order = [F.desc("listing_rows"), F.asc("company_id")]
    top = joined.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "company_id", "name", "listing_rows")


def match_rates_by_day_of(feed: DataFrame, companies: DataFrame, industries: DataFrame) -> DataFrame:
    """Per UTC scrape date: listings, and how many resolve company and industry exactly.

    Listings are first counted per (date, company_name, industry), so the lookups join one row
    per combination rather than one per listing.
    """
    grouped = feed.groupBy(utc_date("scraped_at").alias("scrape_date"), "company_name", "industry").agg(
        F.count(F.lit(1)).alias("n")
    )
    company_names = (
        companies.select(F.col("name").alias("company_name")).filter(F.col("company_name").isNotNull())
        .distinct().withColumn("company_hit", F.lit(True))
    )
    industry_names = (
        industries.select(F.col("name").alias("industry")).filter(F.col("industry").isNotNull())
        .distinct().withColumn("industry_hit", F.lit(True))
    )
    flagged = key_join(grouped, company_names, "company_name", "left", null_safe=False)
    flagged = key_join(flagged, industry_names, "industry", "left", null_safe=False)
    return flagged.groupBy("scrape_date").agg(
        F.sum("n").alias("listing_rows"),
        F.coalesce(F.sum(F.when(F.col("company_hit"), F.col("n"))), F.lit(0)).alias("company_matched"),
        F.coalesce(F.sum(F.when(F.col("industry_hit"), F.col("n"))), F.lit(0)).alias("industry_matched"),
    )


def duplicate_company_names_of(companies: DataFrame) -> DataFrame:
    """Names (null included) held by two or more company ids, with the ids sorted."""
    grouped = companies.groupBy("name").agg(
        F.sort_array(F.collect_list("company_id")).alias("company_ids"), F.count(F.lit(1)).alias("id_count")
    )
    return grouped.filter(F.col("id_count") > 1)


def duplicate_industry_names_of(industries: DataFrame) -> DataFrame:
    """Names (null included) held by two or more industry ids; ``winner`` is the largest id."""
    grouped = industries.groupBy("name").agg(
        F.sort_array(F.collect_list("id")).alias("ids"), F.max("id").alias("winner"), F.count(F.lit(1)).alias("n")
    )
    return grouped.filter(F.col("n") > 1).select("name", "ids", "winner")


def near_miss_company_names_of(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Names that miss the exact lookup only by case or white space, with the ids they would match."""
    misses = unmatched_company_names_of(feed, companies).withColumn("name_norm", normalize_name("company_name"))
    normalized = companies.select("company_id", normalize_name("name").alias("name_norm")).filter(
        F.col("name_norm").isNotNull()
    )
    joined = key_join(misses.filter(F.col("name_norm").isNotNull()), normalized, "name_norm", "inner", null_safe=False)
    return joined.groupBy("company_name").agg(
        F.sort_array(F.collect_list("company_id")).alias("company_ids"), F.first("listing_rows").alias("listing_rows")
    )


def latest_day(feed: DataFrame) -> datetime | None:
    """The UTC date (as midnight) of the latest ``scraped_at``, or None for an empty feed."""
    value = feed.agg(F.max(utc_date("scraped_at"))).first()[0]
    return value


def daily_slice(feed: DataFrame, day) -> DataFrame:
    """Listings scraped on UTC date ``day``; written as a timestamp range so it reaches the scan."""
    start = datetime(day.year, day.month, day.day, tzinfo=RUN_TS.tzinfo)
    end = start + timedelta(days=1)
    return feed.filter((F.col("scraped_at") >= F.lit(start)) & (F.col("scraped_at") < F.lit(end)))


def load_day(
    feed: DataFrame, companies: DataFrame, industries: DataFrame, target_path: str, day=None, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Enrich one scrape day and replace only that day's partition of ``target_path``.

    The write uses dynamic partition overwrite: other days' partitions stay as they were, and the
    job commit swaps the day's files in whole, so a rerun after a stop leaves one copy. A day without
    rows any more replaces its partition by an empty one.
    Returns the day's slice as read back from the target.
    """
    day = day or latest_day(feed)
    if day is None:
        return enrich_feed(feed.limit(0), companies, industries, run_ts).rows
    rows = enrich_feed(daily_slice(feed, day), companies, industries, run_ts).rows
    columns, written = rows.columns, Observation()
    (
        rows.withColumn("scrape_date", F.lit(day))
        .observe(written, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("scrape_date")
        .parquet(target_path)
    )
    if not written.get["rows"]:
        rows.limit(0).write.mode("overwrite").parquet(f"{target_path.rstrip('/')}/scrape_date={day}")
    back = rows.sparkSession.read.parquet(target_path)
    return back.filter(F.col("scrape_date") == F.lit(day)).select(*[quoted(c) for c in columns])


# ---- jobs over stored tables ------------------------------------------------------------------


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def company_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, companies = _read(spark, tables_dir, "listings", "companies")
    return attach_company_ids(listings, companies)


def industry_encode_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, industries = _read(spark, tables_dir, "listings", "industries")
    return encode_industry(listings, industries)


def enrich_listing_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, companies, industries = _read(spark, tables_dir, "listings", "companies", "industries")
    return enrich_feed(listings, companies, industries, RUN_TS).rows


def enrich_listing_feed_keep_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, companies, industries = _read(spark, tables_dir, "listings", "companies", "industries")
    return enrich_feed_one_per_row(listings, companies, industries, RUN_TS)


def company_id_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, companies = _read(spark, tables_dir, "listings", "companies")
    return company_id_pairs_of(listings, companies)


def company_industry_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, industries = _read(spark, tables_dir, "listings", "industries")
    return company_industry_pairs_of(listings, industries)


def company_match_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_sample(company_id_pairs(spark, tables_dir), ["company_name", "company_id"])


def industry_match_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_sample(company_industry_pairs(spark, tables_dir), ["company_name", "industry_id"])


def unmatched_industries(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, industries = _read(spark, tables_dir, "listings", "industries")
    return unmatched_industries_of(listings, industries)


def unmatched_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, companies = _read(spark, tables_dir, "listings", "companies")
    return unmatched_company_names_of(listings, companies)


def unused_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, companies = _read(spark, tables_dir, "listings", "companies")
    return unused_companies_of(companies, listings)


def listings_per_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, industries = _read(spark, tables_dir, "listings", "industries")
    return listings_per_industry_of(listings, industries)


def top_companies_by_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, companies = _read(spark, tables_dir, "listings", "companies")
    return top_companies_of(listings, companies)


def match_rates_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, companies, industries = _read(spark, tables_dir, "listings", "companies", "industries")
    return match_rates_by_day_of(listings, companies, industries)


def duplicate_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    (companies,) = _read(spark, tables_dir, "companies")
    return duplicate_company_names_of(companies)


def duplicate_industry_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    (industries,) = _read(spark, tables_dir, "industries")
    return duplicate_industry_names_of(industries)


def near_miss_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, companies = _read(spark, tables_dir, "listings", "companies")
    return near_miss_company_names_of(listings, companies)


def daily_enrichment_load(spark: SparkSession, tables_dir: str, target_path: str | None = None) -> DataFrame:
    from feedsmith.session import shared_dir

    listings, companies, industries = _read(spark, tables_dir, "listings", "companies", "industries")
    return load_day(listings, companies, industries, target_path or shared_dir(spark, "daily-load"))


# ---- reference SQL (DuckDB, tables registered as views under their names) ---------------------

_STAMP = "'2026-07-01 00:00:00+00'"

_ENRICHED_COLUMNS = f"""
    l.title, l.description, l.company_name, l.location, l.application_url,
    {_STAMP} AS created_at, l.expires_at, l.is_active, l.approval_status,
    c.company_id, i.id AS industry_id, l.salary_min, l.salary_max, l.salary_period, l.job_type,
    l.experience_level, l.remote_type, l.contact_email, l.category, {_STAMP} AS posted_at,
    l.qualifications, l.responsibilities, l.is_featured, l.industries, l.skills, l.scraped_at"""

ENRICHED_LISTINGS_SQL = f"""
SELECT {_ENRICHED_COLUMNS}
FROM listings l
LEFT JOIN companies c ON l.company_name IS NOT DISTINCT FROM c.name
LEFT JOIN industries i ON l.industry IS NOT DISTINCT FROM i.name
"""

ENRICHED_LISTINGS_ONE_PER_ROW_SQL = f"""
WITH c AS (SELECT name, max(company_id) AS company_id FROM companies GROUP BY name),
     i AS (SELECT name, max(id) AS id FROM industries GROUP BY name)
SELECT {_ENRICHED_COLUMNS}
FROM listings l
LEFT JOIN c ON l.company_name IS NOT DISTINCT FROM c.name
LEFT JOIN i ON l.industry IS NOT DISTINCT FROM i.name
"""

LISTINGS_WITH_COMPANY_IDS_SQL = """
SELECT l.company_name, l.title, l.description, l.location, l.job_type, l.salary_min, l.salary_max,
       l.salary_period, l.application_url, l.industry, l.industries, l.posted_at, l.expires_at,
       l.approval_status, l.is_active, l.experience_level, l.remote_type, l.contact_email, l.skills,
       l.category, l.qualifications, l.responsibilities, l.is_featured, l.scraped_at, c.company_id
FROM listings l LEFT JOIN companies c ON l.company_name IS NOT DISTINCT FROM c.name
"""

LISTINGS_WITH_INDUSTRY_IDS_SQL = """
SELECT l.company_name, l.title, l.description, l.location, l.job_type, l.salary_min, l.salary_max,
       l.salary_period, l.application_url, l.industries, l.posted_at, l.expires_at,
       l.approval_status, l.is_active, l.experience_level, l.remote_type, l.contact_email, l.skills,
       l.category, l.qualifications, l.responsibilities, l.is_featured, l.company_id, l.scraped_at,
       i.id AS industry_id
FROM listings l LEFT JOIN industries i ON l.industry IS NOT DISTINCT FROM i.name
"""

COMPANY_ID_PAIRS_SQL = """
SELECT DISTINCT l.company_name, c.company_id
FROM listings l LEFT JOIN companies c ON l.company_name IS NOT DISTINCT FROM c.name
"""

COMPANY_INDUSTRY_PAIRS_SQL = """
SELECT DISTINCT l.company_name, i.id AS industry_id
FROM listings l LEFT JOIN industries i ON l.industry IS NOT DISTINCT FROM i.name
"""

COMPANY_MATCH_SAMPLE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY company_name ASC NULLS FIRST, company_id ASC NULLS FIRST) AS INTEGER) AS rank,
       company_name, company_id
FROM ({COMPANY_ID_PAIRS_SQL}) p
ORDER BY rank LIMIT 10
"""

INDUSTRY_MATCH_SAMPLE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY company_name ASC NULLS FIRST, industry_id ASC NULLS FIRST) AS INTEGER) AS rank,
       company_name, industry_id
FROM ({COMPANY_INDUSTRY_PAIRS_SQL}) p
ORDER BY rank LIMIT 10
"""

UNMATCHED_INDUSTRIES_SQL = """
SELECT DISTINCT industry FROM listings l
WHERE industry IS NOT NULL AND NOT EXISTS (SELECT 1 FROM industries i WHERE i.name = l.industry)
"""

UNMATCHED_COMPANY_NAMES_SQL = """
SELECT company_name, count(*) AS listing_rows FROM listings l
WHERE company_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.name = l.company_name)
GROUP BY company_name
"""

UNUSED_COMPANIES_SQL = """
SELECT company_id, name FROM companies c
WHERE name IS NULL OR NOT EXISTS (SELECT 1 FROM listings l WHERE l.company_name = c.name)
"""

LISTINGS_PER_INDUSTRY_SQL = """
SELECT i.id AS industry_id, i.name,
       (SELECT count(*) FROM listings l WHERE l.industry IS NOT DISTINCT FROM i.name) AS listing_rows
FROM industries i
"""

TOP_COMPANIES_BY_LISTINGS_SQL = """
WITH counts AS (
  SELECT c.company_id, c.name, count(*) AS listing_rows
  FROM companies c JOIN listings l ON l.company_name = c.name
  GROUP BY c.company_id, c.name)
SELECT CAST(row_number() OVER (ORDER BY listing_rows DESC, company_id ASC) AS INTEGER) AS rank,
       company_id, name, listing_rows
FROM counts ORDER BY rank LIMIT 20
"""

MATCH_RATES_BY_DAY_SQL = """
SELECT CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS scrape_date,
       count(*) AS listing_rows,
       count(*) FILTER (WHERE company_name IN (SELECT name FROM companies WHERE name IS NOT NULL)) AS company_matched,
       count(*) FILTER (WHERE industry IN (SELECT name FROM industries WHERE name IS NOT NULL)) AS industry_matched
FROM listings GROUP BY 1
"""

DUPLICATE_COMPANY_NAMES_SQL = """
SELECT name, list_sort(list(company_id)) AS company_ids, count(*) AS id_count
FROM companies GROUP BY name HAVING count(*) > 1
"""

DUPLICATE_INDUSTRY_NAMES_SQL = """
SELECT name, list_sort(list(id)) AS ids, max(id) AS winner
FROM industries GROUP BY name HAVING count(*) > 1
"""


def normalized_name_sql(expr: str) -> str:
    """DuckDB text of the name normalization used for fuzzy and near-miss matching."""
    from feedsmith.functions.text import WS_CLASS

    return f"nullif(trim(regexp_replace(lower({expr}), '{WS_CLASS}+', ' ', 'g'), ' '), '')"


NEAR_MISS_COMPANY_NAMES_SQL = f"""
WITH miss AS (
  SELECT company_name, count(*) AS listing_rows FROM listings l
  WHERE company_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.name = l.company_name)
  GROUP BY company_name),
norm AS (SELECT company_id, {normalized_name_sql('name')} AS n FROM companies)
SELECT m.company_name, list_sort(list(norm.company_id)) AS company_ids, any_value(m.listing_rows) AS listing_rows
FROM miss m JOIN norm ON {normalized_name_sql('m.company_name')} = norm.n
GROUP BY m.company_name
"""

DAILY_ENRICHMENT_LOAD_SQL = f"""
SELECT {_ENRICHED_COLUMNS}
FROM listings l
LEFT JOIN companies c ON l.company_name IS NOT DISTINCT FROM c.name
LEFT JOIN industries i ON l.industry IS NOT DISTINCT FROM i.name
WHERE CAST(l.scraped_at AT TIME ZONE 'UTC' AS DATE) =
      (SELECT max(CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)) FROM listings)
"""
