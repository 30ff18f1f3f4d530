"""CSV reading and writing rules, on invented files."""

from __future__ import annotations

import glob
import os

from pyspark.sql import types as T

from feedsmith.sources import csv
from feedsmith.sources.csv import csv_round_trip, read_csv_encoded, read_csv_text, read_csv_typed, write_csv


def _text(path):
    return "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(path, "part-*"))))


def test_quoted_newline_comma_and_quote(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('a,b\n"line one\nline two","x, ""y"""\nNA,\n')
    rows = read_csv_text(spark, path).collect()
    assert [tuple(r) for r in rows] == [("line one\nline two", 'x, "y"'), ("NA", None)]
    typed = read_csv_typed(spark, path, {"a": "string", "b": "string"}).collect()
    assert tuple(typed[1]) == (None, None)
    blank = read_csv_text(spark, path, blanks_as_empty=True).collect()
    assert tuple(blank[1]) == ("NA", "")


def test_bom_and_latin1(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bom.csv")
    with open(path, "wb") as f:
        f.write(b"\xef\xbb\xbf company_name, name \n" + "caf".encode() + b"\xe9,x\n")
    df = read_csv_encoded(spark, path, "ISO-8859-1")
    # A space straight after the mark survives header cleaning; the E9 byte decodes as é.
    assert df.columns == ["ï»¿ company_name", "name"] or df.columns == [" company_name", "name"]
    assert df.first()[0] == "café"


def test_writing_keeps_spaces_and_bare_empty_fields(spark, scratch_dir):
    df = spark.createDataFrame([(" a ", "", None, 'q"r')], "w string, x string, y string, z string")
    path = os.path.join(scratch_dir, "out")
    write_csv(df, path)
    lines = [line for line in _text(path).splitlines() if line != "w,x,y,z"]
    assert lines == [' a ,,,"q""r"']
    back = read_csv_text(spark, path).first()
    assert tuple(back) == (" a ", None, None, 'q"r')


def test_round_trip_restores_types(spark, scratch_dir):
    from datetime import datetime, timezone

    schema = T.StructType(
        [
            T.StructField("t", T.StringType()),
            T.StructField("v", T.DoubleType()),
            T.StructField("b", T.BooleanType()),
            T.StructField("ts", T.TimestampType()),
        ]
    )
    ts = datetime(2026, 1, 2, 3, 4, 5, 123456, tzinfo=timezone.utc)
    rows = [("a\r\nb", 0.1, True, ts), ("N/A", None, None, None), ("  ", 1e300, False, ts)]
    back = csv_round_trip(spark.createDataFrame(rows, schema), os.path.join(scratch_dir, "rt")).collect()
    got = sorted([tuple(r) for r in back], key=str)
    expected = sorted([("a\r\nb", 0.1, True, ts.replace(tzinfo=None)), (None, None, None, None), ("  ", 1e300, False, ts.replace(tzinfo=None))], key=str)
    assert got == expected


def test_empty_text_alone_in_its_row_is_kept(spark, scratch_dir):
    df = spark.createDataFrame([("",), (None,), ("a",)], "name string")
    path = os.path.join(scratch_dir, "out")
    write_csv(df, path)
    assert sorted(r.name or "" for r in read_csv_text(spark, path).collect()) == ["", "", "a"]


def test_files_hold_a_bounded_number_of_records(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csv, "FILE_RECORDS", 10)
    path = os.path.join(scratch_dir, "many-records")
    write_csv(spark.range(95).selectExpr("id", "concat('line\n', id) text").coalesce(1), path)
    assert len(glob.glob(os.path.join(path, "part-*"))) == 10
    assert {tuple(r) for r in read_csv_text(spark, path).collect()} == {(str(n), f"line\n{n}") for n in range(95)}
