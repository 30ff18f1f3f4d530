"""The one typed job table that listings and an employer's postings are loaded into together."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions.stamps import read_instant
from feedsmith.operators.columns import quoted
from feedsmith.plans.common import RUN_TS
from feedsmith.plans.enrichment import ENRICHED_LISTINGS_SQL, LISTING_LAYOUT, enrich_feed
from feedsmith.plans.incremental import PREPARE_INCREMENTAL_LOAD_SQL, prepare_load
from feedsmith.session import shared_dir
from feedsmith.sources.tables import read_current, read_table, replace_table

#: Columns of the target layout that are no text.
TARGET_TYPES = {
    **dict.fromkeys(["created_at", "expires_at", "posted_at"], "timestamp"),
    **dict.fromkeys(["is_active", "is_bulk_upload", "is_featured", "verified"], "boolean"),
    **dict.fromkeys(["salary_min", "salary_max"], "double"),
    **dict.fromkeys(["industry_id", "applicant_count", "outbound_clicks", "applications_count", "external_clicks"], "bigint"),
}


def as_jobs(rows: DataFrame, run_ts: datetime) -> DataFrame:
    """Load-ready rows with proper types in the target layout; columns that they lack are null, others are
    left out. Flags are read from 'TRUE' and 'FALSE' only, and an ``expires_at`` in no known format is null."""
    present = {f.name: f.dataType.typeName() for f in rows.schema}
    columns = []
    for name in LISTING_LAYOUT:
        target = TARGET_TYPES.get(name, "string")
        if name in ("created_at", "posted_at"):
            value = F.lit(run_ts)
        elif name not in present:
            value = F.lit(None)
        elif name == "expires_at":
            value = read_instant(name)
        elif target == "boolean" and present[name] == "string":
            value = F.when(quoted(name) == "TRUE", True).when(quoted(name) == "FALSE", False)
        else:
            value = quoted(name)
        columns.append(value.cast(target).alias(name))
    return rows.select(*columns)


def write_job_table(
    listings: DataFrame,
    companies: DataFrame,
    industries: DataFrame,
    postings: DataFrame,
    loaded_ids: DataFrame,
    path: str,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Replace the job table at ``path`` by all enriched listings and all postings not loaded yet, repeats
    included, and return it. A rerun doesn't double rows, and a run that stops leaves the table as it was."""
    enriched = enrich_feed(listings, companies, industries, run_ts).rows
    load = prepare_load(postings, loaded_ids, industries, companies, run_ts=run_ts).rows
    return replace_table(as_jobs(enriched, run_ts).unionByName(as_jobs(load, run_ts)), path)


# ---- job over stored tables -------------------------------------------------------------------


def target_job_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [read_table(spark, tables_dir, n) for n in ("listings", "companies", "industries", "postings", "loaded_ids")]
    path = shared_dir(spark, "job-table")
    write_job_table(*tables, path)
    return read_current(spark, path)


# ---- reference SQL (DuckDB, tables registered as views under their names) ---------------------

_RUN_TS = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
_EXPIRES = """CASE
  WHEN regexp_full_match(expires_at, '\\d{4}-\\d\\d-\\d\\d') THEN try_cast(expires_at || ' 00:00:00+00' AS TIMESTAMPTZ)
  WHEN regexp_full_match(expires_at, '\\d\\d/\\d\\d/\\d{4}')
    THEN try_cast(expires_at[7:] || '-' || expires_at[:2] || '-' || expires_at[4:5] || ' 00:00:00+00' AS TIMESTAMPTZ)
  WHEN regexp_full_match(expires_at, '\\d{4}-\\d\\d-\\d\\d(T\\d\\d:\\d\\d:\\d\\d\\.\\d{6}Z| \\d\\d:\\d\\d:\\d\\d\\+00)')
    THEN try_cast(expires_at AS TIMESTAMPTZ) END"""


def _jobs_sql(source: str, lacking: list[str], flags: list[str]) -> str:
    columns = []
    for name in LISTING_LAYOUT:
        value = name
        if name in ("created_at", "posted_at"):
            value = _RUN_TS
        elif name in lacking:
            value = f"NULL::{TARGET_TYPES.get(name, 'VARCHAR')}"
        elif name == "expires_at":
            value = _EXPIRES
        elif name in flags:
            value = f"CASE {name} WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END"
        columns.append(f"{value} AS {name}")
    return f"SELECT {', '.join(columns)} FROM ({source})"


_LISTINGS_LACK = [
    "is_bulk_upload", "applicant_count", "creator_id", "outbound_clicks", "verified", "applications_count", "keywords", "external_clicks",
]
TARGET_JOBS_SQL = (
    _jobs_sql(ENRICHED_LISTINGS_SQL, _LISTINGS_LACK, ["is_featured"]) + " UNION ALL "
    + _jobs_sql(PREPARE_INCREMENTAL_LOAD_SQL, ["creator_id"], ["is_active", "is_bulk_upload", "is_featured", "verified"])
)
