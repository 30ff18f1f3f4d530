"""Incremental loads of one employer's posting feed.

A posting feed is fetched repeatedly, so it holds repeats and refetches of the same job. The load
drops jobs already in the target database (compared as numbers: '7.0' is job 7), encodes the
industry with a one-id-per-name dictionary, overwrites the employer's constant columns and forces
the fixed 30-column layout. The other functions audit that load and keep a keyed load table.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedsmith.functions.numbers import is_number, to_whole_id
from feedsmith.functions.stamps import read_instant, run_stamp_iso
from feedsmith.operators.aggregates import unmatched_values
from feedsmith.operators.columns import conform_closed, drop_required, quoted, require_columns, with_constants
from feedsmith.operators.joins import dictionary, exclude_known, key_join
from feedsmith.plans.common import RUN_TS
from feedsmith.plans.enrichment import write_missed_industries
from feedsmith.session import materialize, scratch_tables
from feedsmith.sources.csv import write_csv
from feedsmith.sources.tables import read_table

log = logging.getLogger(__name__)

# Column order of the load table for bulk-uploaded postings.
LOAD_LAYOUT = [
    "title", "posted_at", "expires_at", "created_at",
    "salary_min", "salary_max", "industry_id", "description",
    "company_name", "location", "job_type", "application_url",
    "is_active", "salary_period", "is_bulk_upload", "remote_type",
    "approval_status", "experience_level", "contact_email", "company_id",
    "category", "qualifications", "responsibilities", "is_featured",
    "verified", "applicant_count", "outbound_clicks", "applications_count",
    "keywords", "external_clicks",
]

# Columns every bulk-uploaded posting gets as constants; the employer's name, place and
# careers page come from its profile, and its company_id from the company lookup.
BLANK_COLUMNS = [
    "remote_type", "experience_level", "contact_email", "category", "qualifications",
    "responsibilities", "is_featured", "verified", "keywords",
]
ZERO_COUNTERS = ["applicant_count", "outbound_clicks", "applications_count", "external_clicks"]


@dataclass(frozen=True)
class EmployerProfile:
    """The constant values an employer's bulk feed carries on every row."""

    company_name: str
    location: str
    application_url: str
    job_type: str = "Full-time"
    is_active: str = "TRUE"
    salary_period: str = "year"
    is_bulk_upload: str = "TRUE"
    approval_status: str = "Approved"


# The employer whose posting feed the stored tables hold.
CORAL_BAY_COUNTY = EmployerProfile(
    company_name="Coral Bay County",
    location="Port Aldon, FL",
    application_url="https://careers.coralbay.example/jobs",
)

JOB_KEY = "_fs_job_id"
POSTING_COLUMNS = ["job_ref", "title", "industry", "expires_at", "salary_min", "salary_max", "description", "fetched_at"]


@dataclass
class IncrementalLoad:
    """Load-ready rows of one run; the audit and the unmatched industries are built on use."""

    rows: DataFrame
    encoded: DataFrame
    postings: DataFrame
    loaded_ids: DataFrame
    ref: str = "job_ref"

    @property
    def audit(self) -> DataFrame:
        return audit_exclusion(self.postings, self.loaded_ids, self.ref)

    @property
    def unmatched_industries(self) -> DataFrame:
        return self.encoded.filter(F.col("industry").isNotNull() & F.col("industry_id").isNull()).select("industry").distinct()


def with_job_id(postings: DataFrame, ref: str = "job_ref", name: str = JOB_KEY) -> DataFrame:
    return postings.withColumn(name, to_whole_id(quoted(ref)))


def exclude_loaded(postings: DataFrame, loaded_ids: DataFrame, ref: str = "job_ref") -> DataFrame:
    """Postings whose job number is not already loaded. Rows without a readable number and
    repeats stay; only a whole number can equal a loaded BIGINT id."""
    keyed = with_job_id(postings, ref)
    kept = exclude_known(keyed, JOB_KEY, loaded_ids.select(F.col("job_id").alias(JOB_KEY)), JOB_KEY)
    return kept.drop(JOB_KEY)


def audit_exclusion(postings: DataFrame, loaded_ids: DataFrame, ref: str = "job_ref") -> DataFrame:
    """One row: original_rows, removed_rows (already loaded) and kept_rows. Rows are counted per job
    number before the join, so no number is hot there."""
    keyed = with_job_id(postings.select(quoted(ref)), ref).groupBy(JOB_KEY).agg(F.count("*").alias("rows"))
    known = loaded_ids.select(F.col("job_id").alias(JOB_KEY)).distinct().withColumn("_fs_loaded", F.lit(True))
    flagged = key_join(keyed, known, JOB_KEY, "left", null_safe=False)
    removed = F.sum(F.when(F.col("_fs_loaded"), F.col("rows")))
    counts = flagged.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("original_rows"), F.coalesce(removed, F.lit(0)).alias("removed_rows")
    )
    return counts.select("original_rows", "removed_rows", (F.col("original_rows") - F.col("removed_rows")).alias("kept_rows"))


def industry_ids(postings: DataFrame, industries: DataFrame) -> DataFrame:
    """Adds ``industry_id``: one id per name, the largest for a repeated name; the row count holds."""
    lookup = dictionary(industries, "name", "id").select(F.col("name").alias("_fs_industry"), F.col("id").alias("industry_id"))
    return key_join(postings, lookup, [("industry", "_fs_industry")], "left", null_safe=True)


def employer_company_id(companies: DataFrame, company_name: str) -> str | None:
    """The company_id of the lookup row with the employer's name (the largest if repeated)."""
    row = companies.filter(F.col("name") == F.lit(company_name)).agg(F.max("company_id")).first()
    return None if row is None else row[0]


def load_ready(
    encoded: DataFrame, companies: DataFrame, profile: EmployerProfile = CORAL_BAY_COUNTY, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Postings with industry ids in the fixed layout: the employer's constants overwrite what is there."""
    stamp = run_stamp_iso(run_ts)
    constants = {
        "company_name": profile.company_name,
        "location": profile.location,
        "job_type": profile.job_type,
        "application_url": profile.application_url,
        "is_active": profile.is_active,
        "salary_period": profile.salary_period,
        "is_bulk_upload": profile.is_bulk_upload,
        "approval_status": profile.approval_status,
        **{c: "" for c in BLANK_COLUMNS},
    }
    company_id = employer_company_id(companies, profile.company_name)
    shaped = with_constants(encoded, constants).withColumns(
        {
            "posted_at": stamp,
            "created_at": stamp,
            "company_id": F.lit(company_id).cast("string"),
            **{c: F.lit(0).cast("bigint") for c in ZERO_COUNTERS},
        }
    )
    return conform_closed(drop_required(shaped, ["industry"]), LOAD_LAYOUT)


def prepare_load(
    postings: DataFrame,
    loaded_ids: DataFrame,
    industries: DataFrame,
    companies: DataFrame,
    profile: EmployerProfile = CORAL_BAY_COUNTY,
    run_ts: datetime = RUN_TS,
    ref: str = "job_ref",
) -> IncrementalLoad:
    """Load-ready rows of the feed in the fixed layout, with the audit counts and the industries
    of kept rows that got no id."""
    require_columns(postings, [ref, "industry", "title", "expires_at", "salary_min", "salary_max", "description"], "posting feed")
    kept = exclude_loaded(postings, loaded_ids, ref)
    encoded = industry_ids(kept, industries)
    rows = load_ready(encoded, companies, profile, run_ts)
    return IncrementalLoad(rows=rows, encoded=encoded, postings=postings, loaded_ids=loaded_ids, ref=ref)


def _exclude_and_count(postings: DataFrame, loaded_ids: DataFrame, ref: str, counts: Observation) -> DataFrame:
    """As ``exclude_loaded``, counting original and removed rows while the result is written. They are
    counted after the join, in the tasks that write, whose counts Spark takes once however often a task
    runs."""
    known = loaded_ids.select(F.col("job_id").alias(JOB_KEY)).distinct().withColumn("_fs_loaded", F.lit(True))
    flagged = key_join(with_job_id(postings, ref), known, JOB_KEY, "left", null_safe=False)
    observed = flagged.observe(
        counts, F.count(F.lit(1)).alias("original_rows"), F.count_if(F.col("_fs_loaded")).alias("removed_rows")
    )
    return observed.filter(F.col("_fs_loaded").isNull()).drop(JOB_KEY, "_fs_loaded")


def load_postings(
    postings: DataFrame,
    loaded_ids: DataFrame,
    industries: DataFrame,
    companies: DataFrame,
    output_path: str,
    profile: EmployerProfile = CORAL_BAY_COUNTY,
    run_ts: datetime = RUN_TS,
    ref: str = "job_ref",
) -> dict[str, int]:
    """Write the load-ready rows of the feed as headed CSV (empty strings as bare fields), replacing
    earlier output, and beside them all industries of kept rows without an id. Returns the numbers of
    original, removed and kept rows. The postings are read once."""
    wanted = [ref, "industry", "title", "expires_at", "salary_min", "salary_max", "description"]
    postings = require_columns(postings, wanted, "posting feed").select(*[quoted(c) for c in wanted])
    counts = Observation()
    with scratch_tables(postings.sparkSession, "posting-load") as keep:
        encoded = keep(industry_ids(_exclude_and_count(postings, loaded_ids, ref, counts), industries).drop(ref))
        write_csv(load_ready(encoded, companies, profile, run_ts), output_path)
        write_missed_industries(unmatched_values(encoded, "industry", "industry_id"), output_path, log)
    audit = {**counts.get, "kept_rows": counts.get["original_rows"] - counts.get["removed_rows"]}
    log.info("Read %(original_rows)d postings, left out %(removed_rows)d that are loaded, wrote %(kept_rows)d", audit)
    return audit


def unmatched_kept_industries(postings: DataFrame, loaded_ids: DataFrame, industries: DataFrame) -> DataFrame:
    """Distinct non-null industries of postings that survive the exclusion and equal no lookup name."""
    kept = exclude_loaded(postings.select("job_ref", "industry"), loaded_ids)
    names = kept.select("industry").filter(F.col("industry").isNotNull()).distinct()
    return key_join(names, industries.select(F.col("name").alias("industry")), "industry", "left_anti", null_safe=False)


def unparseable_refs(postings: DataFrame, ref: str = "job_ref") -> DataFrame:
    """Each job reference that is not a number (null included), with its row count."""
    return (
        postings.filter(~is_number(quoted(ref)))
        .groupBy(quoted(ref))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _latest_first(columns: list[str]) -> F.Column:
    """Ordering for min_by: latest fetch first, then the smallest job_ref, then the other columns
    so the choice never depends on row order."""
    rest = [quoted(c) for c in columns if c not in ("fetched_at", "job_ref")]
    return F.struct((-F.unix_micros("fetched_at")).alias("_t"), quoted("job_ref"), *rest)


def latest_per_job(postings: DataFrame) -> DataFrame:
    """One row per whole-number job id: its latest fetch, ties to the smallest job_ref.

    An aggregate (not a window) picks the row, so a job fetched very often is reduced map-side
    instead of being sorted in one task.
    """
    keyed = postings.withColumn("job_id", to_whole_id("job_ref")).filter(F.col("job_id").isNotNull())
    columns = [c for c in postings.columns]
    chosen = keyed.groupBy("job_id").agg(
        F.min_by(F.struct(*[quoted(c) for c in columns]), _latest_first(columns)).alias("_row")
    )
    return chosen.select("job_id", *[F.col(f"_row.`{c}`").alias(c) for c in columns])


VERSION_COLUMNS = ["title", "industry", "expires_at", "salary_min", "salary_max", "description"]


def refetch_changes(postings: DataFrame) -> DataFrame:
    """Jobs seen in two or more versions, with fetch counts and the first and last fetch.

    A version is compared through a SHA-256 digest of its values (nulls marked), so long
    descriptions are not shuffled for the distinct count.
    """
    keyed = postings.withColumn("job_id", to_whole_id("job_ref")).filter(F.col("job_id").isNotNull())
    version = F.unhex(F.sha2(F.to_json(F.struct(*[quoted(c) for c in VERSION_COLUMNS])), 256))
    grouped = keyed.groupBy("job_id").agg(
        F.count_distinct(version).alias("versions"),
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return grouped.filter(F.col("versions") > 1)


UPSERT_COLUMNS = ["job_id", "title", "industry_id", "expires_at", "salary_min", "salary_max", "description", "fetched_at"]
#: Jobs of the first feed for each bucket of a new load table.
JOBS_PER_BUCKET = 50_000
_COMMIT = "version long, buckets int, runs map<int,string>"


def _upsert_candidates(postings: DataFrame, loaded_ids: DataFrame, industries: DataFrame) -> DataFrame:
    fresh = latest_per_job(postings.select(*POSTING_COLUMNS))
    fresh = key_join(fresh, loaded_ids.select("job_id"), "job_id", "left_anti", null_safe=False)
    return industry_ids(fresh, industries).select("job_id", *POSTING_COLUMNS, "industry_id")


def _last_commit(spark: SparkSession, path: str) -> Row | None:
    """The newest commit record of a load table, if there is one."""
    try:
        records = spark.read.schema(_COMMIT).parquet(f"{path}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return records.orderBy(F.desc("version")).first()


def _commit(spark: SparkSession, path: str, version: int, buckets: int, runs: dict[int, str]) -> None:
    """Switch the table to the given bucket versions; the record is one file, so it appears whole."""
    record = spark.createDataFrame([(version, buckets, runs)], _COMMIT)
    record.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def _read_buckets(spark: SparkSession, path: str, runs: dict[int, str], schema: StructType) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{run}/bucket={bucket}" for bucket, run in sorted(runs.items())])


def upsert_postings(
    postings: DataFrame, loaded_ids: DataFrame, industries: DataFrame, target_path: str, buckets: int | None = None
) -> DataFrame:
    """Merge the feed into a load table at ``target_path`` keyed by job_id, and return the table.

    New job ids are inserted and a job is replaced only by a later fetch; rows of one time are
    ordered as in ``latest_per_job``, by columns that the table keeps. The table lies in hash buckets
    of job_id. Only those that the feed touches are read, and their new versions are written to a
    folder of this run. One small commit record then switches the table to them. A run that stops
    before that leaves the table as it was, and any run can be repeated.

    ``buckets`` holds for a new table only (by default one for each ``JOBS_PER_BUCKET`` jobs of the
    feed); choose more for a table that will outgrow its first feed. Run one merge at a time. Folders
    that the newest record doesn't name are of no more use once no reader is left on them.
    """
    spark, path = postings.sparkSession, target_path.rstrip("/")
    fresh = materialize(_upsert_candidates(postings, loaded_ids, industries), "postings-feed")
    last = _last_commit(spark, path)
    count = last.buckets if last else buckets or 1 + fresh.count() // JOBS_PER_BUCKET
    runs = dict(last.runs) if last else {}

    bucket = F.pmod(F.xxhash64("job_id"), F.lit(count)).cast("int").alias("bucket")
    touched = [row.bucket for row in fresh.select(bucket).distinct().collect()]
    if touched:
        current = _read_buckets(spark, path, {b: runs[b] for b in touched if b in runs}, fresh.schema)
        candidates = current.withColumn("is_new", F.lit(False)).unionByName(fresh.withColumn("is_new", F.lit(True)))
        # Equal rows may differ in industry_id if the lookup has changed; the stored one stays.
        order = F.struct(_latest_first(POSTING_COLUMNS), "is_new")
        merged = candidates.groupBy("job_id").agg(F.min_by(F.struct(*POSTING_COLUMNS, "industry_id"), order).alias("row"))
        run = f"run-{uuid.uuid4().hex}"
        merged.select("job_id", "row.*", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{path}/{run}")
        runs |= dict.fromkeys(touched, run)
        _commit(spark, path, last.version + 1 if last else 1, count, runs)
    return _read_buckets(spark, path, runs, fresh.schema).select(*UPSERT_COLUMNS)


# The one form in which postings state their expiry.
_EXPIRY = r"^.{10}T.{15}Z\z"


def jobs_to_close(postings: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Loaded jobs to take down: job_id, reason, last_fetched_at and expires_at.

    A job has ``vanished`` if no posting belongs to it, and is ``expired`` if its latest fetch states an expiry
    before the feed's newest fetch. Earlier fetches' expiries don't count; of several postings fetched at
    that time, the latest expiry does. Jobs without a readable expiry stay open.
    """
    newest = postings.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    expiry = F.when(F.col("expires_at").rlike(_EXPIRY), read_instant("expires_at"))
    latest = (
        postings.select(to_whole_id("job_ref").alias("job_id"), F.struct("fetched_at", expiry.alias("expires_at")).alias("fetch"))
        .filter(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.max("fetch").alias("fetch"))
    )
    reason = F.when(F.col("fetch").isNull(), "vanished").when(
        F.col("fetch.expires_at") < F.timestamp_micros(F.lit(newest).cast("bigint")), "expired"
    )
    loaded = key_join(loaded_ids.select("job_id").distinct(), latest, "job_id", "left", null_safe=False)
    return loaded.select(
        "job_id", reason.alias("reason"), F.col("fetch.fetched_at").alias("last_fetched_at"), "fetch.expires_at"
    ).filter(F.col("reason").isNotNull())


# ---- jobs over stored tables ------------------------------------------------------------------


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def industry_dictionary_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    postings, industries = _read(spark, tables_dir, "postings", "industries")
    return industry_ids(postings, industries)


def exclude_loaded_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    postings, loaded = _read(spark, tables_dir, "postings", "loaded_ids")
    return exclude_loaded(postings, loaded)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    postings, loaded = _read(spark, tables_dir, "postings", "loaded_ids")
    return audit_exclusion(postings, loaded)


def prepare_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    postings, loaded, industries, companies = _read(spark, tables_dir, "postings", "loaded_ids", "industries", "companies")
    return prepare_load(postings, loaded, industries, companies).rows


def unmatched_industries_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    postings, loaded, industries = _read(spark, tables_dir, "postings", "loaded_ids", "industries")
    return unmatched_kept_industries(postings, loaded, industries)


def unparseable_job_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    (postings,) = _read(spark, tables_dir, "postings")
    return unparseable_refs(postings)


def latest_posting_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (postings,) = _read(spark, tables_dir, "postings")
    return latest_per_job(postings)


def posting_refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    (postings,) = _read(spark, tables_dir, "postings")
    return refetch_changes(postings)


def loaded_jobs_to_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    postings, loaded = _read(spark, tables_dir, "postings", "loaded_ids")
    return jobs_to_close(postings, loaded)


def upsert_new_postings(spark: SparkSession, tables_dir: str, target_path: str | None = None) -> DataFrame:
    from feedsmith.session import shared_dir

    postings, loaded, industries = _read(spark, tables_dir, "postings", "loaded_ids", "industries")
    return upsert_postings(postings, loaded, industries, target_path or shared_dir(spark, "postings-load"))


# ---- reference SQL (DuckDB, tables registered as views under their names) ---------------------


def _number_sql(expr: str) -> str:
    from feedsmith.functions.numbers import NUMBER_PATTERN
    from feedsmith.functions.text import WS_CLASS

    stripped = f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({stripped}, '{NUMBER_PATTERN}') THEN TRY_CAST({stripped} AS DOUBLE) END)"


def _whole_sql(expr: str) -> str:
    n = _number_sql(expr)
    return f"(CASE WHEN {n} = floor({n}) AND abs({n}) < 9.2e18 THEN CAST({n} AS BIGINT) END)"


_LOADED = f"EXISTS (SELECT 1 FROM loaded_ids k WHERE k.job_id = {_number_sql('p.job_ref')})"
_DICT = "d AS (SELECT name, max(id) AS id FROM industries GROUP BY name)"
_ISO = "'2026-07-01T00:00:00.000000Z'"

INDUSTRY_DICTIONARY_LOOKUP_SQL = f"""
WITH {_DICT}
SELECT p.*, d.id AS industry_id FROM postings p LEFT JOIN d ON p.industry IS NOT DISTINCT FROM d.name
"""

EXCLUDE_LOADED_POSTINGS_SQL = f"SELECT p.* FROM postings p WHERE NOT {_LOADED}"

LOAD_AUDIT_SQL = f"""
SELECT count(*) AS original_rows,
       count(*) FILTER (WHERE {_LOADED}) AS removed_rows,
       count(*) FILTER (WHERE NOT {_LOADED}) AS kept_rows
FROM postings p
"""

PREPARE_INCREMENTAL_LOAD_SQL = f"""
WITH kept AS (SELECT * FROM postings p WHERE NOT {_LOADED}), {_DICT}
SELECT k.title, {_ISO} AS posted_at, k.expires_at, {_ISO} AS created_at, k.salary_min, k.salary_max,
       d.id AS industry_id, k.description, 'Coral Bay County' AS company_name, 'Port Aldon, FL' AS location,
       'Full-time' AS job_type, 'https://careers.coralbay.example/jobs' AS application_url,
       'TRUE' AS is_active, 'year' AS salary_period, 'TRUE' AS is_bulk_upload, '' AS remote_type,
       'Approved' AS approval_status, '' AS experience_level, '' AS contact_email,
       (SELECT max(company_id) FROM companies WHERE name = 'Coral Bay County') AS company_id,
       '' AS category, '' AS qualifications, '' AS responsibilities, '' AS is_featured, '' AS verified,
       CAST(0 AS BIGINT) AS applicant_count, CAST(0 AS BIGINT) AS outbound_clicks,
       CAST(0 AS BIGINT) AS applications_count, '' AS keywords, CAST(0 AS BIGINT) AS external_clicks
FROM kept k LEFT JOIN d ON k.industry IS NOT DISTINCT FROM d.name
"""

LOADED_JOBS_TO_CLOSE_SQL = f"""
WITH read AS (
  SELECT {_whole_sql('job_ref')} AS job_id, fetched_at,
         CASE WHEN regexp_full_match(expires_at, '.{{10}}T.{{15}}Z') THEN try_cast(expires_at AS TIMESTAMPTZ) END AS expiry
  FROM postings
),
last AS (SELECT job_id, max(fetched_at) AS last_fetched_at FROM read WHERE job_id IS NOT NULL GROUP BY job_id),
latest AS (
  SELECT l.job_id, l.last_fetched_at, max(r.expiry) AS expires_at
  FROM last l JOIN read r ON r.job_id = l.job_id AND r.fetched_at = l.last_fetched_at GROUP BY ALL
)
SELECT k.job_id, CASE WHEN l.job_id IS NULL THEN 'vanished' ELSE 'expired' END AS reason, l.last_fetched_at, l.expires_at
FROM (SELECT DISTINCT job_id FROM loaded_ids) k LEFT JOIN latest l ON l.job_id = k.job_id
WHERE l.job_id IS NULL OR l.expires_at < (SELECT max(fetched_at) FROM postings)
"""

UNMATCHED_INDUSTRIES_INCREMENTAL_SQL = f"""
SELECT DISTINCT industry FROM postings p
WHERE industry IS NOT NULL AND NOT {_LOADED}
  AND NOT EXISTS (SELECT 1 FROM industries i WHERE i.name = p.industry)
"""

UNPARSEABLE_JOB_REFS_SQL = f"""
SELECT job_ref, count(*) AS rows FROM postings p
WHERE {_number_sql('p.job_ref')} IS NULL GROUP BY job_ref
"""

_LATEST = f"""
SELECT {_whole_sql('job_ref')} AS job_id, job_ref, title, industry, expires_at, salary_min, salary_max,
       description, fetched_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY {_whole_sql('job_ref')}
        ORDER BY fetched_at DESC, job_ref ASC NULLS FIRST, title ASC NULLS FIRST, industry ASC NULLS FIRST,
                 expires_at ASC NULLS FIRST, salary_min ASC NULLS FIRST, salary_max ASC NULLS FIRST,
                 description ASC NULLS FIRST) AS rn
      FROM postings WHERE {_whole_sql('job_ref')} IS NOT NULL)
WHERE rn = 1
"""

LATEST_POSTING_PER_JOB_SQL = _LATEST

POSTING_REFETCH_CHANGES_SQL = f"""
SELECT {_whole_sql('job_ref')} AS job_id,
       count(DISTINCT (title, industry, expires_at, salary_min, salary_max, description)) AS versions,
       count(*) AS fetches, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM postings WHERE {_whole_sql('job_ref')} IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT (title, industry, expires_at, salary_min, salary_max, description)) > 1
"""

UPSERT_NEW_POSTINGS_SQL = f"""
WITH latest AS ({_LATEST}),
kept AS (SELECT * FROM latest l WHERE NOT EXISTS (SELECT 1 FROM loaded_ids k WHERE k.job_id = l.job_id)),
{_DICT}
SELECT kept.job_id, kept.title, d.id AS industry_id, kept.expires_at, kept.salary_min, kept.salary_max,
       kept.description, kept.fetched_at
FROM kept LEFT JOIN d ON kept.industry IS NOT DISTINCT FROM d.name
"""
