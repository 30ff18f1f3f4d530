"""Roster comparison on invented snapshots covering each awkward case."""

from __future__ import annotations

import glob
import os

import pytest

from feedsmith.plans.roster import clean_roster, diff_csv_files, diff_snapshots, has_changes, title_changes_by_sponsor, title_periods

# (ID, old titles, new titles) -> expected report row or None when not reported.
CASES = [
    ("", [], ["Usher"], ("new_id", "", 0, 1, ["Usher"])),
    ("007", [], ["Pilot"], ("new_id", "007", 0, 1, ["Pilot"])),
    ("1", ["Welder"], [" Welder\t"], None),
    ("10", [], ["b", "B", ""], ("new_id", "10", 0, 3, ["B", "b"])),
    ("2", ["Cook"], ["Cook", "Chef"], ("count_or_title_change", "2", 1, 2, ["Chef"])),
    ("3", ["Mason", "Tiler"], ["Mason"], ("count_or_title_change", "3", 2, 1, [])),
    ("4", ["Baker"], ["baker"], ("count_or_title_change", "4", 1, 1, ["baker"])),
    ("5", ["Clerk"], ["Clerk", "Clerk"], ("count_or_title_change", "5", 1, 2, [])),
    ("6", ["Roofer", "Glazier"], ["Roofer", "Roofer"], None),
    ("7", ["Pilot"], [], None),
    ("8", [], [""], ("new_id", "8", 0, 1, [])),
    ("NA", [], ["null"], ("new_id", "NA", 0, 1, ["null"])),
]


def _frames(spark):
    old = [(i, t) for i, ts, _, _ in CASES for t in ts]
    new = [(i, t) for i, _, ts, _ in CASES for t in ts]
    schema = "ID string, Title string"
    return spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)


def test_every_case(spark):
    old, new = _frames(spark)
    rows = [(r.change_type, r.ID, r.old_count, r.new_count, list(r.new_titles_added)) for r in diff_snapshots(old, new).collect()]
    assert rows == [c[3] for c in CASES if c[3] is not None]


def test_null_id_is_the_empty_id(spark):
    old = spark.createDataFrame([(None, "A")], "ID string, Title string")
    new = spark.createDataFrame([(" ", "A"), ("　", None)], "ID string, Title string")
    rows = diff_snapshots(old, new).collect()
    assert [(r.ID, r.old_count, r.new_count, list(r.new_titles_added)) for r in rows] == [("", 1, 2, [])]


def test_snapshot_has_no_diff_with_itself(spark):
    old, new = _frames(spark)
    report = diff_snapshots(new, new)
    assert report.count() == 0 and has_changes(report).first()[0] is False


def test_missing_title_fails(spark):
    old, new = _frames(spark)
    with pytest.raises(KeyError, match="Title"):
        diff_snapshots(old, new.drop("Title"))


def test_csv_files_and_header_only_report(spark, scratch_dir):
    old_path = os.path.join(scratch_dir, "old.csv")
    new_path = os.path.join(scratch_dir, "new.csv")
    with open(old_path, "w", encoding="utf-8") as f:
        f.write("ID,Title,Sponsor\n007,Pilot,x\n2,Cook,y\n")
    with open(new_path, "w", encoding="utf-8") as f:
        f.write('ID,Title,Sponsor\n007,Pilot,z\n2,Cook,y\n2,"Chef, head",y\n')
    report_path = os.path.join(scratch_dir, "report")
    assert diff_csv_files(spark, old_path, new_path, report_path) is True
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(report_path, "part-*"))))
    assert "count_or_title_change,2,1,2,\"[\"\"Chef, head\"\"]\"" in text
    same_path = os.path.join(scratch_dir, "same")
    assert diff_csv_files(spark, old_path, old_path, same_path) is False
    lines = [l for p in glob.glob(os.path.join(same_path, "part-*")) for l in open(p, encoding="utf-8").read().splitlines()]
    assert lines == ["change_type,ID,old_count,new_count,new_titles_added"]


def _python_diff(old, new):
    """The comparison rules written directly: strip, count rows, compare title sets."""
    def summary(rows):
        out = {}
        for key, title in rows:
            key = (key or "").strip()
            title = (title or "").strip()
            count, titles = out.get(key, (0, set()))
            out[key] = (count + 1, titles | ({title} if title else set()))
        return out

    o, n = summary(old), summary(new)
    report = []
    for key in sorted(n, key=lambda k: k.encode("utf-8")):
        count, titles = n[key]
        if key not in o:
            report.append(("new_id", key, 0, count, sorted(titles)))
        else:
            added = sorted(titles - o[key][1])
            if count != o[key][0] or added:
                report.append(("count_or_title_change", key, o[key][0], count, added))
    return report


def test_random_snapshots_match_the_rules(spark):
    import random

    rng = random.Random(11)
    keys = ["1", "01", " 1", "2", "", None, "a　"]
    titles = ["Cook", "cook", " Cook", "Chef", "", None, " Baker\n", "Zoo"]
    for _ in range(5):
        old = [(rng.choice(keys), rng.choice(titles)) for _ in range(rng.randint(0, 25))]
        new = [(rng.choice(keys), rng.choice(titles)) for _ in range(rng.randint(1, 25))]
        schema = "ID string, Title string"
        got = [
            (r.change_type, r.ID, r.old_count, r.new_count, list(r.new_titles_added))
            for r in diff_snapshots(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
        ]
        assert got == _python_diff(old, new)


def test_periods_give_back_every_snapshot(spark, tables_small):
    rows = spark.read.parquet(f"{tables_small}/roster_rows.parquet")
    periods = [tuple(r) for r in title_periods(rows).collect()]
    listed = {tuple(r) for r in clean_roster(rows).filter("Title <> ''").select("snapshot_date", "ID", "Title").distinct().collect()}
    for date in {r.snapshot_date for r in rows.select("snapshot_date").distinct().collect()}:
        valid = [(date, i, t) for i, t, first, until in periods if first <= date and (until is None or until > date)]
        assert sorted(valid) == sorted(row for row in listed if row[0] == date)


def test_a_title_that_comes_back_has_two_periods(spark):
    listed = {"2026-01-01": ["Cook", "Baker"], "2026-02-01": ["Baker"], "2026-03-01": ["Cook", " Cook "]}
    rows = [(date, "1", title) for date, titles in listed.items() for title in titles]
    df = spark.createDataFrame(rows, "d string, ID string, Title string").selectExpr("date(d) AS snapshot_date", "ID", "Title")
    got = sorted((r.Title, str(r.valid_from), str(r.valid_to)) for r in title_periods(df).collect())
    assert got == [
        ("Baker", "2026-01-01", "2026-03-01"), ("Cook", "2026-01-01", "2026-02-01"), ("Cook", "2026-03-01", "None"),
    ]
    assert title_periods(df.limit(0)).count() == 0


def test_programs_count_for_each_of_their_sponsors(spark):
    old, new = "2026-01-01", "2026-02-01"
    rows = [
        (old, "1", "Cook", "A"), (new, "1", "cook", "B"),  # respelled, under two sponsors
        (old, "2", "Baker", "A"), (new, "3", "Pilot", None), (old, "4", "", "A"), (new, "4", None, "A"),
    ]
    df = spark.createDataFrame(rows, "d string, ID string, Title string, sponsor string")
    got = {tuple(r) for r in title_changes_by_sponsor(df.selectExpr("date(d) AS snapshot_date", "ID", "Title", "sponsor")).collect()}
    assert got == {("A", 1, 2, 2), ("B", 1, 1, 1), (None, 1, 0, 1)}
