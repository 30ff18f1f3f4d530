"""Feed quality: missing-value tokens, invalid rows, exact repeats, CSV round trips and
approximate daily distinct counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith.functions.stamps import utc_date
from feedsmith.functions.text import NA_TOKENS, is_blank
from feedsmith.operators.columns import quoted
from feedsmith.sources.csv import csv_round_trip, write_csv
from feedsmith.sources.tables import read_table
from feedsmith.session import shared_dir


def na_token_counts_of(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Per text column: values equal to a missing-value token, and nulls; one pass over the data."""
    tokens = NA_TOKENS if tokens is None else tokens
    text_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(quoted(c).isin(tokens)).alias("na_tokens"),
            F.count_if(quoted(c).isNull()).alias("nulls"),
        )
        for c in text_columns
    ]
    return df.agg(F.array(*per_column).alias("_counts")).select(F.inline("_counts"))


# Reasons a listing cannot be loaded as it is, in the order they are reported (ascending).
NO_TITLE = "no_title"
NO_URL = "no_url"
SALARY_INVERTED = "salary_inverted"


def invalid_reasons(df: DataFrame) -> F.Column:
    inverted = F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull() & (F.col("salary_min") > F.col("salary_max"))
    return F.sort_array(
        F.array_compact(
            F.array(
                F.when(is_blank("title"), F.lit(NO_TITLE)),
                F.when(is_blank("application_url"), F.lit(NO_URL)),
                F.when(inverted, F.lit(SALARY_INVERTED)),
            )
        )
    )


@dataclass
class Screened:
    valid: DataFrame
    quarantined: DataFrame


def screen_listings(df: DataFrame) -> Screened:
    """Split listings into loadable rows and rows set aside with their sorted reasons."""
    flagged = df.withColumn("reasons", invalid_reasons(df))
    return Screened(
        valid=flagged.filter(F.size("reasons") == 0).drop("reasons"),
        quarantined=flagged.filter(F.size("reasons") > 0),
    )


def write_screened(screened: Screened, clean_path: str, quarantine_path: str) -> None:
    write_csv(screened.valid, clean_path)
    quarantined = screened.quarantined.withColumn("reasons", F.to_json("reasons"))
    write_csv(quarantined, quarantine_path)


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows occurring more than once with every column equal (nulls equal), with ``copies``."""
    return df.groupBy(*[quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies")).filter(
        F.col("copies") > 1
    )


def without_repeats(df: DataFrame) -> DataFrame:
    """Each distinct row once; partial aggregation removes most repeats before the shuffle."""
    return df.dropDuplicates()


def approx_companies_by_day(df: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per UTC scrape date: an estimate of the distinct company names (HyperLogLog++ with the
    given relative standard deviation) and the exact row count."""
    return df.groupBy(utc_date("scraped_at").alias("scrape_date")).agg(
        F.approx_count_distinct("company_name", rsd=relative_sd).alias("approx_companies"),
        F.count(F.lit(1)).alias("listing_rows"),
    )


# ---- jobs over stored tables ------------------------------------------------------------------


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def na_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return na_token_counts_of(_listings(spark, tables_dir))


def quarantine_invalid_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screen_listings(_listings(spark, tables_dir)).quarantined


def duplicate_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_rows(_listings(spark, tables_dir))


def dedupe_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return without_repeats(_listings(spark, tables_dir))


def listing_csv_round_trip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    return csv_round_trip(_listings(spark, tables_dir), path or shared_dir(spark, "listings-csv"))


def approx_distinct_companies_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_companies_by_day(_listings(spark, tables_dir))


# ---- reference SQL (DuckDB, tables registered as views under their names) ---------------------

_TEXT_COLUMNS = [
    "company_name", "title", "description", "location", "job_type", "salary_period", "application_url",
    "industry", "industries", "posted_at", "expires_at", "approval_status", "experience_level",
    "remote_type", "contact_email", "skills", "category", "qualifications", "responsibilities",
    "is_featured", "company_id",
]
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)

NA_TOKEN_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IN ({_TOKENS})) AS na_tokens, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM listings"
    for c in _TEXT_COLUMNS
)

_ALL = (
    "company_name, title, description, location, job_type, salary_min, salary_max, salary_period, "
    "application_url, industry, industries, posted_at, expires_at, approval_status, is_active, "
    "experience_level, remote_type, contact_email, skills, category, qualifications, responsibilities, "
    "is_featured, company_id, scraped_at"
)

DUPLICATE_LISTING_ROWS_SQL = f"SELECT {_ALL}, count(*) AS copies FROM listings GROUP BY ALL HAVING count(*) > 1"

DEDUPE_LISTINGS_SQL = f"SELECT DISTINCT {_ALL} FROM listings"


def _blank_sql(expr: str) -> str:
    from feedsmith.functions.text import WS_CLASS

    return f"coalesce(length(regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')) = 0, true)"


QUARANTINE_INVALID_LISTINGS_SQL = f"""
SELECT * FROM (
  SELECT {_ALL},
         list_filter([CASE WHEN {_blank_sql('title')} THEN 'no_title' END,
                      CASE WHEN {_blank_sql('application_url')} THEN 'no_url' END,
                      CASE WHEN salary_min > salary_max THEN 'salary_inverted' END], lambda x: x IS NOT NULL) AS reasons
  FROM listings)
WHERE len(reasons) > 0
"""

LISTING_CSV_ROUND_TRIP_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" if c in _TEXT_COLUMNS else c
    for c in [x.strip() for x in _ALL.split(",")]
) + " FROM listings"
