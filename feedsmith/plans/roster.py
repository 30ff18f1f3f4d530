"""Apprenticeship roster snapshots: per-program summaries and the comparison of two snapshots.

A roster export has one row per (program ID, occupation title) line. Keys and titles are compared
as text after null becomes '' and Unicode white space is stripped at both ends, so '007' and '7'
are different programs and '' is a valid ID. The comparison reports programs that are new and
programs whose row count changed or that gained titles; programs that vanished and titles that
were removed have their own reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions.text import blank_to_empty_stripped
from feedsmith.operators.columns import quoted, require_columns
from feedsmith.operators.joins import key_join
from feedsmith.sources.csv import read_csv_text, write_report
from feedsmith.sources.tables import read_table

KEY = "ID"
VALUE = "Title"
NEW_ID = "new_id"
CHANGED = "count_or_title_change"
REPORT_COLUMNS = ["change_type", "ID", "old_count", "new_count", "new_titles_added"]


def clean_roster(rows: DataFrame, key: str = KEY, value: str = VALUE) -> DataFrame:
    """Rows with the key and title as stripped text ('' for null); other columns kept."""
    require_columns(rows, [key, value], "roster")
    return rows.withColumns({key: blank_to_empty_stripped(quoted(key)), value: blank_to_empty_stripped(quoted(value))})


def summarize(rows: DataFrame, by: list[str], key: str = KEY, value: str = VALUE) -> DataFrame:
    """Per group: ``row_count`` (every row, blank and repeated titles included) and ``titles``
    (distinct non-empty titles, sorted by code point; [] when none), in one aggregation."""
    return rows.groupBy(*[quoted(c) for c in by]).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sort_array(F.collect_set(F.nullif(quoted(value), F.lit("")))).alias("titles"),
    )


def _titles_only_in(rows: DataFrame, others: DataFrame, keys: list[str], value: str = VALUE) -> DataFrame:
    """Distinct (keys, title) pairs of ``rows`` that ``others`` lacks, empty titles left out."""
    pair = [*keys, value]
    pairs = rows.filter(quoted(value) != "").select(*[quoted(c) for c in pair]).distinct()
    return key_join(pairs, others.select(*[quoted(c) for c in pair]).distinct(), pair, "left_anti", null_safe=False)


def compare_rosters(old: DataFrame, new: DataFrame, keys: list[str], value: str = VALUE, with_titles: bool = True) -> DataFrame:
    """Report rows for keys of ``new`` that are absent from ``old``, changed their row count or gained
    titles. Both inputs are cleaned rosters. Titles are compared as (key, title) pairs, so only added
    ones are ever gathered; without ``with_titles`` the report leaves them out and gathers none."""
    gained = F.sort_array(F.collect_list(quoted(value))) if with_titles else F.count("*")
    by = [quoted(k) for k in keys]
    added = _titles_only_in(new, old, keys, value).groupBy(*by).agg(gained.alias("gained"))
    counts = new.groupBy(*by).agg(F.count("*").alias("new_count"))
    before = old.groupBy(*by).agg(F.count("*").alias("old_count"))
    joined = key_join(key_join(counts, before, keys, "left", null_safe=False), added, keys, "left", null_safe=False)
    report = joined.filter(
        F.col("old_count").isNull() | (F.col("old_count") != F.col("new_count")) | F.col("gained").isNotNull()
    )
    columns = [
        *by,
        F.when(F.col("old_count").isNull(), F.lit(NEW_ID)).otherwise(F.lit(CHANGED)).alias("change_type"),
        F.coalesce("old_count", F.lit(0)).cast("bigint").alias("old_count"),
        F.col("new_count"),
    ]
    if with_titles:
        columns.append(F.coalesce("gained", F.array().cast("array<string>")).alias("new_titles_added"))
    return report.select(*columns)


def diff_snapshots(old_rows: DataFrame, new_rows: DataFrame, key: str = KEY, value: str = VALUE) -> DataFrame:
    """Compare two snapshots by key: (change_type, ID, old_count, new_count, new_titles_added),
    ordered by key."""
    old, new = clean_roster(old_rows, key, value), clean_roster(new_rows, key, value)
    columns = [key if c == KEY else c for c in REPORT_COLUMNS]
    return compare_rosters(old, new, [key], value).select(*[quoted(c) for c in columns]).orderBy(quoted(key))


def diff_csv_files(spark: SparkSession, old_path: str, new_path: str, report_path: str) -> bool:
    """Compare two roster CSV exports read as text, write the report (its header even when it
    has no rows, lists as JSON) and tell whether anything changed."""
    old = read_csv_text(spark, old_path, blanks_as_empty=True)
    new = read_csv_text(spark, new_path, blanks_as_empty=True)
    report = diff_snapshots(old, new)
    write_report(report, report_path)
    return has_changes(report).first()[0]


def has_changes(report: DataFrame) -> DataFrame:
    """One row telling whether the report has any row; stops at the first row found."""
    return report.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_changes"))


def snapshot_dates(rows: DataFrame) -> list:
    """The distinct snapshot dates, ascending (one value per export, so few)."""
    return [r[0] for r in rows.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]


def latest_pair(rows: DataFrame):
    dates = snapshot_dates(rows)
    if len(dates) < 2:
        raise ValueError(f"need two snapshot dates, found {dates}")
    return dates[-2], dates[-1]


def latest_two(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cleaned rows of the two latest snapshots, older first."""
    cleaned = clean_roster(rows)
    old, new = (cleaned.filter(F.col("snapshot_date") == F.lit(date)) for date in latest_pair(rows))
    return old, new


def diff_history(rows: DataFrame) -> DataFrame:
    """The comparison for every pair of consecutive snapshot dates, stacked, in one job.

    Every older row carries the date that it is compared at, so rows are matched by that date and ID.
    """
    dates = snapshot_dates(rows)
    spark = rows.sparkSession
    following = spark.createDataFrame(
        [(p, d) for p, d in zip(dates, dates[1:])], "snapshot_date date, compared_at date"
    )
    cleaned = clean_roster(rows).select("snapshot_date", KEY, VALUE)
    # One row per snapshot date, built on the driver: its size is known.
    old = key_join(cleaned, following, "snapshot_date", "inner", null_safe=False, broadcast=True).drop("snapshot_date")
    new = cleaned.filter(F.col("snapshot_date") > F.lit(dates[0])) if dates else cleaned
    report = compare_rosters(old, new.withColumnRenamed("snapshot_date", "compared_at"), ["compared_at", KEY])
    return report.select(F.col("compared_at").alias("snapshot_date"), *REPORT_COLUMNS)


def change_counts(report: DataFrame) -> DataFrame:
    return report.groupBy("change_type").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_if(F.col("new_count") < F.col("old_count")).alias("count_fell"),
    )


def vanished_ids(rows: DataFrame) -> DataFrame:
    """IDs with rows in the older of the two latest snapshots and none in the newer."""
    old, new = latest_two(rows)
    gone = key_join(old, new.select(KEY).distinct(), KEY, "left_anti", null_safe=False)
    return summarize(gone, [KEY]).select(KEY, F.col("row_count").alias("old_count"), F.col("titles").alias("old_titles"))


def removed_titles(rows: DataFrame) -> DataFrame:
    """For IDs in both latest snapshots, the old titles the new snapshot lacks."""
    old, new = latest_two(rows)
    removed = key_join(_titles_only_in(old, new, [KEY]), new.select(KEY).distinct(), KEY, "left_semi", null_safe=False)
    return removed.groupBy(KEY).agg(F.sort_array(F.collect_list(VALUE)).alias("titles_removed"))


def id_presence(rows: DataFrame) -> DataFrame:
    cleaned = clean_roster(rows)
    return cleaned.groupBy(KEY).agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.count_distinct("snapshot_date").alias("snapshots"),
    )


def added_titles_by_title(rows: DataFrame) -> DataFrame:
    """Per title: how many IDs of the latest snapshot gained it, and how many of those are new IDs."""
    old, new = latest_two(rows)
    known = old.select(KEY).distinct().withColumn("_known", F.lit(True))
    added = key_join(_titles_only_in(new, old, [KEY]), known, KEY, "left", null_safe=False)
    return added.groupBy(VALUE).agg(
        F.count("*").alias("programs"), F.count_if(F.col("_known").isNull()).alias("new_programs")
    )


def title_periods(rows: DataFrame) -> DataFrame:
    """The roster's history as validity periods: one row per program, title and unbroken run of snapshots
    that list it.

    ``valid_from`` is the run's first snapshot date, ``valid_to`` the first one after the run, or null if it
    reaches the latest. So the rows with valid_from <= d and valid_to null or later than d are the roster of
    snapshot date d. Empty titles are left out.
    """
    dates = snapshot_dates(rows)
    numbered = rows.sparkSession.createDataFrame(list(enumerate(dates)), "number int, snapshot_date date")
    # One row per snapshot date, built on the driver: its size is known.
    titled = clean_roster(rows).filter(quoted(VALUE) != "").select("snapshot_date", KEY, VALUE)
    listed = key_join(titled, numbered, "snapshot_date", "inner", null_safe=False, broadcast=True)
    # A pair has at most one number per snapshot, however many rows it has.
    pairs = listed.groupBy(KEY, VALUE).agg(F.sort_array(F.collect_set("number")).alias("numbers"))
    numbers = F.col("numbers")
    first = F.filter(numbers, lambda n, i: F.coalesce(F.get(numbers, i - 1) != n - 1, F.lit(True)))
    last = F.filter(numbers, lambda n, i: F.coalesce(F.get(numbers, i + 1) != n + 1, F.lit(True)))
    runs = pairs.select(KEY, VALUE, F.inline(F.arrays_zip(first.alias("first"), last.alias("last"))))
    known = F.array(*[F.lit(date) for date in dates]).cast("array<date>")
    return runs.select(
        KEY, VALUE, F.get(known, F.col("first")).alias("valid_from"), F.get(known, F.col("last") + 1).alias("valid_to")
    )


def title_changes_by_sponsor(rows: DataFrame) -> DataFrame:
    """Per sponsor, the programs that gained, lost, or did either with titles between the two latest
    snapshots. Titles are compared over all rows of a program, and a program counts for each sponsor that
    its rows of either snapshot name; null is one too."""
    dates = latest_pair(rows)
    both = clean_roster(rows).filter(F.col("snapshot_date").isin(*dates))
    is_new = F.col("snapshot_date") == F.lit(dates[1])
    pairs = both.filter(quoted(VALUE) != "").groupBy(KEY, VALUE).agg(F.max(is_new).alias("new"), F.max(~is_new).alias("old"))
    programs = pairs.groupBy(KEY).agg(F.max(~F.col("old")).alias("gained"), F.max(~F.col("new")).alias("lost"))
    changed = programs.filter(F.col("gained") | F.col("lost"))
    sponsored = key_join(both.select(KEY, "sponsor").distinct(), changed, KEY, "inner", null_safe=False)
    return sponsored.groupBy("sponsor").agg(
        F.count_if("gained").alias("programs_gained"),
        F.count_if("lost").alias("programs_lost"),
        F.count("*").alias("programs_changed"),
    )


# ---- jobs over stored tables ------------------------------------------------------------------


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "roster_rows")


def diff_roster_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diff_snapshots(*latest_two(_roster(spark, tables_dir)))


def diff_roster_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diff_history(_roster(spark, tables_dir))


def roster_summary_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize(clean_roster(_roster(spark, tables_dir)), ["snapshot_date", KEY])


def roster_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_counts(compare_rosters(*latest_two(_roster(spark, tables_dir)), [KEY], with_titles=False))


def roster_has_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return has_changes(compare_rosters(*latest_two(_roster(spark, tables_dir)), [KEY], with_titles=False))


def vanished_roster_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vanished_ids(_roster(spark, tables_dir))


def removed_roster_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return removed_titles(_roster(spark, tables_dir))


def roster_id_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return id_presence(_roster(spark, tables_dir))


def new_roster_titles_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return added_titles_by_title(_roster(spark, tables_dir))


def roster_title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_periods(_roster(spark, tables_dir))


def roster_title_changes_by_sponsor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_changes_by_sponsor(_roster(spark, tables_dir))


# ---- reference SQL (DuckDB, tables registered as views under their names) ---------------------


def _strip_sql(expr: str) -> str:
    from feedsmith.functions.text import WS_CLASS

    return f"regexp_replace(coalesce({expr}, ''), '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


_CLEAN = f"SELECT snapshot_date, {_strip_sql('ID')} AS ID, {_strip_sql('Title')} AS Title FROM roster_rows"
_SUMMARY = f"""
SELECT snapshot_date, ID, count(*) AS row_count,
       coalesce(list_sort(list(DISTINCT Title) FILTER (WHERE Title <> '')), []::VARCHAR[]) AS titles
FROM ({_CLEAN}) GROUP BY snapshot_date, ID
"""
_LATEST_DATES = """
(SELECT max(snapshot_date) FROM roster_rows WHERE snapshot_date < (SELECT max(snapshot_date) FROM roster_rows))
"""
_ADDED = "list_sort(list_filter(n.titles, lambda x: NOT list_contains(coalesce(o.titles, []::VARCHAR[]), x)))"

ROSTER_SUMMARY_BY_ID_SQL = _SUMMARY

DIFF_ROSTER_SNAPSHOTS_SQL = f"""
WITH s AS ({_SUMMARY}),
o AS (SELECT * FROM s WHERE snapshot_date = {_LATEST_DATES}),
n AS (SELECT * FROM s WHERE snapshot_date = (SELECT max(snapshot_date) FROM roster_rows))
SELECT CASE WHEN o.ID IS NULL THEN 'new_id' ELSE 'count_or_title_change' END AS change_type,
       n.ID, coalesce(o.row_count, 0) AS old_count, n.row_count AS new_count, {_ADDED} AS new_titles_added
FROM n LEFT JOIN o ON n.ID = o.ID
WHERE o.ID IS NULL OR n.row_count <> o.row_count OR len({_ADDED}) > 0
ORDER BY n.ID
"""

DIFF_ROSTER_HISTORY_SQL = f"""
WITH s AS ({_SUMMARY}),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
      FROM (SELECT DISTINCT snapshot_date FROM roster_rows)),
n AS (SELECT s.*, d.prev FROM s JOIN d USING (snapshot_date) WHERE d.prev IS NOT NULL)
SELECT n.snapshot_date,
       CASE WHEN o.ID IS NULL THEN 'new_id' ELSE 'count_or_title_change' END AS change_type,
       n.ID, coalesce(o.row_count, 0) AS old_count, n.row_count AS new_count, {_ADDED} AS new_titles_added
FROM n LEFT JOIN s o ON o.snapshot_date = n.prev AND o.ID = n.ID
WHERE o.ID IS NULL OR n.row_count <> o.row_count OR len({_ADDED}) > 0
"""

ROSTER_CHANGE_COUNTS_SQL = f"""
SELECT change_type, count(*) AS report_rows, count(*) FILTER (WHERE new_count < old_count) AS count_fell
FROM ({DIFF_ROSTER_SNAPSHOTS_SQL}) GROUP BY change_type
"""

ROSTER_HAS_CHANGES_SQL = f"SELECT count(*) > 0 AS has_changes FROM ({DIFF_ROSTER_SNAPSHOTS_SQL})"

VANISHED_ROSTER_IDS_SQL = f"""
WITH s AS ({_SUMMARY}),
o AS (SELECT * FROM s WHERE snapshot_date = {_LATEST_DATES}),
n AS (SELECT * FROM s WHERE snapshot_date = (SELECT max(snapshot_date) FROM roster_rows))
SELECT o.ID, o.row_count AS old_count, o.titles AS old_titles
FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.ID = o.ID)
"""

REMOVED_ROSTER_TITLES_SQL = f"""
WITH s AS ({_SUMMARY}),
o AS (SELECT * FROM s WHERE snapshot_date = {_LATEST_DATES}),
n AS (SELECT * FROM s WHERE snapshot_date = (SELECT max(snapshot_date) FROM roster_rows)),
r AS (SELECT o.ID, list_sort(list_filter(o.titles, lambda x: NOT list_contains(n.titles, x))) AS titles_removed
      FROM o JOIN n ON o.ID = n.ID)
SELECT * FROM r WHERE len(titles_removed) > 0
"""

ROSTER_ID_PRESENCE_SQL = f"""
SELECT ID, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       count(DISTINCT snapshot_date) AS snapshots
FROM ({_CLEAN}) GROUP BY ID
"""

NEW_ROSTER_TITLES_BY_TITLE_SQL = f"""
SELECT Title, count(*) AS programs, count(*) FILTER (WHERE change_type = 'new_id') AS new_programs
FROM (SELECT change_type, unnest(new_titles_added) AS Title FROM ({DIFF_ROSTER_SNAPSHOTS_SQL}))
GROUP BY Title
"""

ROSTER_TITLE_HISTORY_SQL = f"""
WITH numbered AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n FROM (SELECT DISTINCT snapshot_date FROM roster_rows)),
listed AS (SELECT DISTINCT ID, Title, n FROM ({_CLEAN}) JOIN numbered USING (snapshot_date) WHERE Title <> ''),
islands AS (SELECT *, n - row_number() OVER (PARTITION BY ID, Title ORDER BY n) AS island FROM listed),
runs AS (SELECT ID, Title, min(n) AS first, max(n) AS last FROM islands GROUP BY ID, Title, island)
SELECT ID, Title, f.snapshot_date AS valid_from, t.snapshot_date AS valid_to
FROM runs JOIN numbered f ON f.n = first LEFT JOIN numbered t ON t.n = last + 1
"""

ROSTER_TITLE_CHANGES_BY_SPONSOR_SQL = f"""
WITH c AS (
  SELECT snapshot_date = (SELECT max(snapshot_date) FROM roster_rows) AS new, {_strip_sql('ID')} AS ID, {_strip_sql('Title')} AS Title, sponsor
  FROM roster_rows WHERE snapshot_date >= {_LATEST_DATES}
),
o AS (SELECT DISTINCT ID, Title FROM c WHERE NOT new AND Title <> ''),
n AS (SELECT DISTINCT ID, Title FROM c WHERE new AND Title <> ''),
gained AS (SELECT DISTINCT ID FROM (FROM n EXCEPT FROM o)),
lost AS (SELECT DISTINCT ID FROM (FROM o EXCEPT FROM n))
SELECT sponsor, count(g.ID) AS programs_gained, count(l.ID) AS programs_lost, count(*) AS programs_changed
FROM (SELECT DISTINCT ID, sponsor FROM c) s LEFT JOIN gained g ON g.ID = s.ID LEFT JOIN lost l ON l.ID = s.ID
WHERE g.ID IS NOT NULL OR l.ID IS NOT NULL GROUP BY sponsor
"""
