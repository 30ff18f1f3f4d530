"""The typed job table: date texts, flags, and replacement as a whole."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from feedsmith.functions.stamps import read_instant
from feedsmith.plans.common import RUN_TS
from feedsmith.plans.job_table import as_jobs
from feedsmith.sources import tables
from feedsmith.sources.tables import read_current, replace_table

DATES = {
    "2026-01-31": (2026, 1, 31), "01/31/2026": (2026, 1, 31), "2026-01-31T12:30:00.250000Z": (2026, 1, 31, 12, 30, 0, 250000),
    "2026-01-31 12:30:00+00": (2026, 1, 31, 12, 30), "2026-02-30": None, "31/01/2026": None, "2026-01-31\n": None,
    " 2026-01-31": None, "2026-01-31 25:00:00+00": None, "soon": None, "": None, None: None,
}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_date_texts_are_read_as_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(text,) for text in DATES], "t string")
        rows = df.selectExpr("t").select("t", read_instant("t").cast("double").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r.t: r.s for r in rows} == {
        text: parts and datetime(*parts, tzinfo=timezone.utc).timestamp() for text, parts in DATES.items()
    }


def test_flags_and_missing_columns(spark):
    rows = spark.createDataFrame([("TRUE", True, "x"), ("true", None, "y"), ("FALSE", False, "z")], "verified string, is_active boolean, other string")
    jobs = as_jobs(rows, RUN_TS)
    assert len(jobs.columns) == 31 and "other" not in jobs.columns
    assert [(r.verified, r.is_active, r.title) for r in jobs.collect()] == [(True, True, None), (None, None, None), (False, False, None)]


def test_a_table_is_replaced_as_a_whole(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "jobs")
    with pytest.raises(FileNotFoundError):
        read_current(spark, path)
    for _ in range(2):
        assert replace_table(spark.range(5), path).count() == 5
    assert read_current(spark, path).count() == 5
    # A run that stops after writing its rows, before the switch, leaves the table as it was.
    with monkeypatch.context() as stopped:
        stopped.setattr(tables.uuid, "uuid4", lambda: type("Id", (), {"hex": "stopped"})())
        stopped.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            replace_table(spark.range(9), path)
    assert read_current(spark, path).count() == 5
    assert replace_table(spark.range(9), path).count() == read_current(spark, path).count() == 9
