"""Streaming enrichment, incremental load, de-duplication and running reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.operators.columns import quoted
from feedsmith.operators.joins import key_join
from feedsmith.plans.common import RUN_TS
from feedsmith.plans.enrichment import enrich_feed
from feedsmith.plans.incremental import CORAL_BAY_COUNTY, EmployerProfile, prepare_load
from feedsmith.session import shared_dir
from feedsmith.sources.tables import read_table, table_path

BATCH = "batch_id"
#: Files that a micro-batch of the jobs over stored tables reads at most, so that a backlog takes several.
FILES_PER_TRIGGER = 1000


def read_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder as a stream, with the schema of the data already there.

    A single file is matched through a one-file pattern, since the file source lists folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    source = path.rstrip("/")
    place = spark._jvm.org.apache.hadoop.fs.Path(source)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if system.exists(place) and system.getFileStatus(place).isFile():
        source = source[:-1] + "[" + source[-1] + "]"
    return reader.parquet(source)


def _run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a later run resumes from the checkpoint."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_parquet(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a stateless stream to Parquet through the file sink, exactly once."""
    _run_to_end(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def write_changes(stream: DataFrame, changes: str, checkpoint: str) -> None:
    """Run an update-mode aggregation and keep each micro-batch's changed groups under
    ``changes/batch_id=<n>``; replaying a batch overwrites its own folder."""

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/{BATCH}={batch_id}")

    _run_to_end(stream.writeStream.outputMode("update").foreachBatch(save), checkpoint)


def latest_versions(spark: SparkSession, changes: str, keys: list[str], schema_columns: list[str]) -> DataFrame:
    """The newest version of every group written by ``write_changes``."""
    try:
        rows = spark.read.parquet(changes)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Unable to infer schema" not in str(err):
            raise
        return None
    values = [c for c in schema_columns if c not in keys]
    latest = rows.groupBy(*[quoted(k) for k in keys]).agg(
        F.max_by(F.struct(*[quoted(v) for v in values]), F.col(BATCH)).alias("_v")
    )
    return latest.select(*[quoted(k) for k in keys], *[F.col(f"_v.`{v}`").alias(v) for v in values])


# ---- enrichment and loads ---------------------------------------------------------------------


def stream_enrichment(
    listings: DataFrame, companies: DataFrame, industries: DataFrame, sink: str, checkpoint: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Enrich the listing stream with the static lookups and append the load-ready rows."""
    rows = enrich_feed(listings, companies, industries, run_ts).rows
    append_to_parquet(rows, sink, checkpoint)
    return listings.sparkSession.read.parquet(sink).select(*[quoted(c) for c in rows.columns])


def stream_load(
    postings: DataFrame,
    loaded_ids: DataFrame,
    industries: DataFrame,
    companies: DataFrame,
    sink: str,
    counts: str,
    checkpoint: str,
    profile: EmployerProfile = CORAL_BAY_COUNTY,
    run_ts: datetime = RUN_TS,
) -> tuple[DataFrame, DataFrame]:
    """Load-ready rows of the posting stream and the running original, removed and kept counts.

    Each micro-batch is prepared like the batch job; its rows and its counts are written under
    its batch id, so a restart that replays a batch replaces, not repeats, its output.
    """
    spark = postings.sparkSession

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        load = prepare_load(batch, loaded_ids, industries, companies, profile, run_ts)
        load.rows.write.mode("overwrite").parquet(f"{sink}/{BATCH}={batch_id}")
        load.audit.write.mode("overwrite").parquet(f"{counts}/{BATCH}={batch_id}")
        batch.unpersist()

    _run_to_end(postings.writeStream.foreachBatch(save), checkpoint)
    layout = prepare_load(postings, loaded_ids, industries, companies, profile, run_ts).rows.columns
    rows = spark.read.parquet(sink).select(*[quoted(c) for c in layout])
    totals = spark.read.parquet(counts).agg(
        F.sum("original_rows").alias("original_rows"),
        F.sum("removed_rows").alias("removed_rows"),
        F.sum("kept_rows").alias("kept_rows"),
    )
    return rows, totals


def stream_dedupe(postings: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Pass each distinct posting row on once. Without a watermark no row is dropped for lateness;
    the state keeps a SHA-256 digest of every distinct row seen, not its long texts."""
    values = F.to_json(
        F.struct(*[quoted(c) for c in postings.columns]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    )
    keyed = postings.withColumn("_row", F.unhex(F.sha2(values, 256)))
    append_to_parquet(keyed.dropDuplicates(["_row"]).drop("_row"), sink, checkpoint)
    return postings.sparkSession.read.parquet(sink).select(*[quoted(c) for c in postings.columns])


# ---- running reports --------------------------------------------------------------------------


def stream_hourly_counts(listings: DataFrame, changes: str, checkpoint: str) -> DataFrame:
    """Per UTC hour of scrape time: rows and distinct non-null company names, late rows included.

    The stream keeps one count per (hour, company name); the hour's figures are summed from the
    latest version of each.
    """
    per_company = listings.groupBy(F.window("scraped_at", "1 hour").alias("w"), "company_name").agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "company_name", "n")
    write_changes(per_company, changes, checkpoint)
    spark = listings.sparkSession
    latest = latest_versions(spark, changes, ["window_start", "company_name"], ["window_start", "company_name", "window_end", "n"])
    return latest.groupBy("window_start").agg(
        F.first("window_end").alias("window_end"),
        F.sum("n").alias("listing_rows"),
        F.count("company_name").alias("distinct_companies"),
    )


def stream_unmatched(listings: DataFrame, industries: DataFrame, changes: str, checkpoint: str) -> DataFrame:
    """Running list of industry texts the exact lookup misses: first seen and row count."""
    named = listings.filter(F.col("industry").isNotNull())
    misses = key_join(named, industries.select(F.col("name").alias("industry")), "industry", "left_anti", null_safe=False)
    running = misses.groupBy("industry").agg(
        F.min("scraped_at").alias("first_seen"), F.count(F.lit(1)).alias("listing_rows")
    )
    write_changes(running, changes, checkpoint)
    return latest_versions(listings.sparkSession, changes, ["industry"], ["industry", "first_seen", "listing_rows"])


# ---- jobs over stored tables ------------------------------------------------------------------


def _stream_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(tables_dir, name), FILES_PER_TRIGGER)


def stream_enrich_listings(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or shared_dir(spark, "stream-enrich")
    listings = _stream_of(spark, tables_dir, "listings")
    companies = read_table(spark, tables_dir, "companies")
    industries = read_table(spark, tables_dir, "industries")
    return stream_enrichment(listings, companies, industries, f"{work}/rows", f"{work}/checkpoint")


def stream_incremental_load(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or shared_dir(spark, "stream-load")
    postings = _stream_of(spark, tables_dir, "postings")
    tables = [read_table(spark, tables_dir, n) for n in ("loaded_ids", "industries", "companies")]
    rows, _ = stream_load(postings, *tables, f"{work}/rows", f"{work}/counts", f"{work}/checkpoint")
    return rows


def stream_dedupe_postings(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or shared_dir(spark, "stream-dedupe")
    return stream_dedupe(_stream_of(spark, tables_dir, "postings"), f"{work}/rows", f"{work}/checkpoint")


def stream_hourly_listing_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or shared_dir(spark, "stream-hourly")
    return stream_hourly_counts(_stream_of(spark, tables_dir, "listings"), f"{work}/changes", f"{work}/checkpoint")


def stream_unmatched_industries(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or shared_dir(spark, "stream-unmatched")
    industries = read_table(spark, tables_dir, "industries")
    return stream_unmatched(_stream_of(spark, tables_dir, "listings"), industries, f"{work}/changes", f"{work}/checkpoint")


# ---- reference SQL (DuckDB, tables registered as views under their names) ---------------------

STREAM_HOURLY_LISTING_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, scraped_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, scraped_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS listing_rows, count(DISTINCT company_name) AS distinct_companies
FROM listings GROUP BY 1
"""

STREAM_UNMATCHED_INDUSTRIES_SQL = """
SELECT industry, min(scraped_at) AS first_seen, count(*) AS listing_rows FROM listings l
WHERE industry IS NOT NULL AND NOT EXISTS (SELECT 1 FROM industries i WHERE i.name = l.industry)
GROUP BY industry
"""

STREAM_DEDUPE_POSTINGS_SQL = "SELECT DISTINCT * FROM postings"
