"""Run-time stamps. One instant is captured per run and rendered as text on every row."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_utc(run_ts: datetime) -> datetime:
    if run_ts.tzinfo is None:
        raise ValueError("run_ts must be timezone-aware")
    return run_ts.astimezone(timezone.utc)


def run_stamp_sql_text(run_ts: datetime) -> str:
    """UTC to the second with a literal '+00' offset, as in '2026-01-02 03:04:05+00'."""
    return _as_utc(run_ts).strftime("%Y-%m-%d %H:%M:%S+00")


def run_stamp_iso_text(run_ts: datetime) -> str:
    """UTC to the microsecond with a literal 'Z', as in '2026-01-02T03:04:05.123456Z'."""
    return _as_utc(run_ts).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def run_stamp_sql(run_ts: datetime) -> Column:
    return F.lit(run_stamp_sql_text(run_ts))


def run_stamp_iso(run_ts: datetime) -> Column:
    return F.lit(run_stamp_iso_text(run_ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    column = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / F.lit(86_400_000_000)).cast("int"))


def read_instant(c: Column | str) -> Column:
    """The instant that a feed's date text means, read as UTC: '2026-01-31' or '01/31/2026' (midnight),
    '2026-01-31T12:00:00.000000Z' or '2026-01-31 12:00:00+00'. Other text and impossible dates give null."""
    text = F.col(c) if isinstance(c, str) else c
    day = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    full = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z| [0-9]{2}:[0-9]{2}:[0-9]{2}\+00)\z"
    instant = F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.concat(day, F.lit("T00:00:00Z"))).when(
        text.rlike(full), F.regexp_replace(text, r"\+00\z", "Z")
    )
    return instant.try_cast("timestamp")
