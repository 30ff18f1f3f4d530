"""Column functions on small invented rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedsmith.functions.numbers import is_number, to_nullable_int, to_number, to_whole_id
from feedsmith.functions.similarity import lcs_length_of, score_of
from feedsmith.functions.stamps import run_stamp_iso_text, run_stamp_sql_text, utc_date
from feedsmith.functions.text import WHITESPACE, blank_to_empty_stripped, normalize_name, strip_text


def _lcs_table(a: str, b: str) -> int:
    rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
    return rows[len(a)][len(b)]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abc é", max_size=40), st.text(alphabet="abcd é", max_size=40))
def test_bit_parallel_lcs_equals_dynamic_programming(a, b):
    assert lcs_length_of(a, b) == _lcs_table(a, b)


def test_lcs_on_long_strings():
    rng = random.Random(7)
    for _ in range(50):
        a = "".join(rng.choice("xyz") for _ in range(rng.randint(60, 200)))
        b = "".join(rng.choice("xyzw") for _ in range(rng.randint(60, 200)))
        assert lcs_length_of(a, b) == _lcs_table(a, b)


@pytest.mark.parametrize(
    "a,b,score",
    [
        ("acme corp", "acme corp.", 95),
        ("globex", "globe", 91),
        ("acme corp", "acme crop", 89),
        ("acme corp", "acme corporation", 72),
        ("kitten", "sitting", 62),
    ],
)
def test_scores(a, b, score):
    assert score_of(a, b) == score


def test_whitespace_matches_python_isspace():
    assert WHITESPACE == "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def test_strip_and_blank(spark):
    values = [(" 007\t",), ("　Welder ",), (None,), ("\n",), ("a b",)]
    df = spark.createDataFrame(values, "v string")
    got = [tuple(r) for r in df.select(strip_text("v"), blank_to_empty_stripped("v")).collect()]
    assert got == [("007", "007"), ("Welder", "Welder"), (None, ""), ("", ""), ("a b", "a b")]


def test_normalize_name(spark):
    values = [("  Acme  Corp  ",), ("GLOBEX",), ("   ",), (None,), ("a\tb\nc",)]
    df = spark.createDataFrame(values, "v string")
    got = [r[0] for r in df.select(normalize_name("v")).collect()]
    assert got == ["acme corp", "globex", None, None, "a b c"]


def test_numbers(spark):
    refs = ["7", "7.0", " 7 ", "7e0", "7.5", "7d", "", "N/A", None, "REQ-7", "1.00463e5", "+7", ".5", "7.0000000001", "99999999999999999999"]
    df = spark.createDataFrame([(r,) for r in refs], "r string")
    rows = df.select("r", is_number("r").alias("n"), to_number("r").alias("x"), to_whole_id("r").alias("id")).collect()
    by_ref = {r.r: r for r in rows}
    assert [by_ref[r].id for r in ["7", "7.0", " 7 ", "7e0", "+7"]] == [7] * 5
    assert by_ref["1.00463e5"].id == 100463
    assert by_ref["7.5"].id is None and by_ref["7.5"].n
    assert by_ref["7.0000000001"].id is None
    assert by_ref["99999999999999999999"].id is None and by_ref["99999999999999999999"].n
    for ref in ["7d", "", "N/A", None, "REQ-7"]:
        assert by_ref[ref].n is False and by_ref[ref].x is None and by_ref[ref].id is None


def test_run_stamps():
    ts = datetime(2026, 1, 2, 3, 4, 5, 123456, tzinfo=timezone(timedelta(hours=-5)))
    assert run_stamp_sql_text(ts) == "2026-01-02 08:04:05+00"
    assert run_stamp_iso_text(ts) == "2026-01-02T08:04:05.123456Z"
    with pytest.raises(ValueError):
        run_stamp_sql_text(datetime(2026, 1, 2))


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 1, 23, 30, tzinfo=timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert str(df.select(utc_date("t")).first()[0]) == "2026-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert df.select(F.lit(1)).count() == 1


def test_whole_numbers_are_told_by_their_digits(spark):
    whole = {"7": 7, "7.0": 7, " 7 ": 7, "7e0": 7, "0.7e1": 7, "700e-2": 7, "-7.": -7, "0e9999": 0, "007": 7,
             "9223372036854775807": 9223372036854775807, "1.5e3": 1500, "12.50e1": 125}
    others = ["123456789.0000000001", "7.0000000000000000000000001", "7e-1", "9223372036854775808", "7e60", "7e99999999999",
              "1234567890.12345678901e10", ".5", "x", "", None, "7d"]
    df = spark.createDataFrame([(t,) for t in [*whole, *others]], "r string")
    found = {row.r: row.id for row in df.select("r", to_whole_id("r").alias("id")).collect()}
    assert found == {**whole, **dict.fromkeys(others)}


def test_ids_beside_nulls_stay_whole(spark):
    ids = spark.createDataFrame([("7.0",), (None,), ("9007199254740993",)], "v string").select(to_nullable_int("v").alias("v"))
    assert [r.v for r in ids.collect()] == [7, None, 9007199254740993]
    with pytest.raises(Exception, match="not an integral id: 7.5"):
        spark.createDataFrame([(7.5,)], "v double").select(to_nullable_int("v")).collect()
