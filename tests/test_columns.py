"""Column shaping on small invented frames."""

from __future__ import annotations

import pytest

from feedsmith.operators.columns import (
    clean_header,
    conform_closed,
    conform_open,
    drop_if_present,
    drop_required,
    normalize_headers,
    require_columns,
    with_constants,
)


def test_clean_header():
    assert clean_header("  company_name ") == "company_name"
    assert clean_header("\ufeffcompany_name") == "company_name"
    assert clean_header("\u00ef\u00bb\u00bfcompany_name") == "company_name"
    # A space straight after the mark is not white space at the ends, so it survives.
    assert clean_header("\u00ef\u00bb\u00bf company_name") == " company_name"


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF("\u00ef\u00bb\u00bfa", " b ")
    assert normalize_headers(df).columns == ["a", "b"]


def test_require_columns_names_what_is_missing(spark):
    df = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(KeyError, match="company_name"):
        require_columns(df, ["company_name"], "listing feed")


def test_drop_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, 3)], "ID int, company_id int, x int")
    assert drop_if_present(df, ["id", "company_id"]).columns == ["ID", "x"]
    mixed = spark.createDataFrame([(1, 2)], "id int, x int").toDF("id", "ID")
    kept = drop_if_present(mixed, ["id"])
    assert kept.columns == ["ID"] and kept.first()[0] == 2
    with pytest.raises(KeyError):
        drop_required(df, ["missing"])


def test_conform_open_keeps_every_column(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "z int, b int, a int, y int")
    shaped, extras = conform_open(df, ["a", "b", "c"])
    assert shaped.columns == ["a", "b", "z", "y"] and extras == ["z", "y"]
    assert sorted(shaped.columns) == sorted(df.columns)


def test_conform_closed(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert conform_closed(df, ["b", "a"]).columns == ["b", "a"]
    with pytest.raises(KeyError):
        conform_closed(df, ["a", "c"])


def test_constants_overwrite(spark):
    df = spark.createDataFrame([("Part-time", "x")], "job_type string, title string")
    out = with_constants(df, {"job_type": "Full-time", "verified": ""}).first()
    assert out.job_type == "Full-time" and out.verified == "" and out.title == "x"
