"""The jobs from file to file: CSV exports in, one CSV out.

Exports have a header, whose names may be padded or carry a byte-order mark, and fields that may hold line
breaks and quotes. Empty fields and the usual missing-value tokens are null. A CSV file with line breaks is
read by one task, so each feed is read once and stored as Parquet, which all tasks share from then on.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedsmith.plans.common import MATCH_THRESHOLD, RUN_TS
from feedsmith.plans.enrichment import enrich_feed, report_enrichment
from feedsmith.plans.incremental import BLANK_COLUMNS, CORAL_BAY_COUNTY, ZERO_COUNTERS, EmployerProfile, load_postings
from feedsmith.plans.matching import match_feed
from feedsmith.session import scratch_tables
from feedsmith.sources.csv import read_csv_encoded, write_csv
from feedsmith.sources.tables import literal_keys

#: Columns of the exports and outputs that are no text, by name.
COLUMN_TYPES = {
    "salary_min": "double", "salary_max": "double", "is_active": "boolean", "scraped_at": "timestamp",
    "fetched_at": "timestamp", "id": "bigint", "industry_id": "bigint", "match_score": "int",
}


def read_export(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """A CSV export with clean names, typed columns and missing values as null."""
    return read_csv_encoded(spark, path, encoding, COLUMN_TYPES)


def enrich_files(
    spark: SparkSession,
    listings_path: str,
    companies_path: str,
    industries_path: str,
    output_path: str,
    run_ts: datetime = RUN_TS,
    encoding: str = "ISO-8859-1",
) -> None:
    """Make an exported listing feed load-ready with exported lookups, and write it as UTF-8 CSV, replacing
    earlier output. Industries without an id are listed beside it; they and extra columns are logged. The
    listings are read by the lookups, whose result is stored once for all outputs."""
    listings, companies, industries = (
        read_export(spark, path, encoding) for path in (listings_path, companies_path, industries_path)
    )
    report_enrichment(enrich_feed(listings, companies, industries, run_ts), output_path)


def load_files(
    spark: SparkSession,
    postings_path: str,
    industries_path: str,
    loaded_ids: DataFrame | Iterable[int],
    companies: DataFrame,
    output_path: str,
    profile: EmployerProfile = CORAL_BAY_COUNTY,
    run_ts: datetime = RUN_TS,
) -> dict[str, int]:
    """Write the postings of an export that aren't loaded yet as load-ready CSV, replacing earlier output.
    ``loaded_ids`` is a table with the column job_id or a set of numbers. Returns the numbers of original,
    removed and kept rows."""
    known = loaded_ids if isinstance(loaded_ids, DataFrame) else literal_keys(spark, loaded_ids, "job_id")
    postings, industries = read_export(spark, postings_path), read_export(spark, industries_path)
    return load_postings(postings, known, industries, companies, output_path, profile, run_ts)


def read_load(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a CSV written by ``load_files``, with the employer's empty constants as empty text."""
    types = {**COLUMN_TYPES, "is_active": "string", **dict.fromkeys(ZERO_COUNTERS, "bigint")}
    return read_csv_encoded(spark, path, "UTF-8", types).fillna("", BLANK_COLUMNS)


def match_files(
    spark: SparkSession, input_path: str, reference_path: str, output_path: str, threshold: int = MATCH_THRESHOLD
) -> None:
    """Give every record of a CSV with company names the id of the most similar company of a reference CSV
    that scores at least ``threshold``, and write CSV, replacing earlier output."""
    with scratch_tables(spark, "match-export") as keep:
        feed, companies = keep(read_export(spark, input_path)), keep(read_export(spark, reference_path))
        write_csv(match_feed(feed, companies, threshold), output_path)
