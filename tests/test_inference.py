"""Types inferred from made-up CSV files."""

import os

from feedsmith.sources.inference import infer_types, read_csv_inferred

COLUMNS = {
    "flag": ["TRUE", "false", "NA"], "mixed_flag": ["TRUE", "yes", ""], "whole": ["7", " +8 ", "-9"],
    "large": ["7", "9223372036854775808", ""], "decimal": ["7", ".5", "-1e-3"], "infinite": ["-Infinity", "1.", ""],
    "word": ["7", "7x", "8"], "date": ["2026-01-31", "2026-02-01T00:00:00Z", "null"], "none": ["", "N/A", "nan"],
    "line": ["7\n", "8", "9"],
}
TYPES = {
    "flag": "BOOLEAN", "mixed_flag": "STRING", "whole": "BIGINT", "large": "DOUBLE", "decimal": "DOUBLE", "infinite": "DOUBLE",
    "word": "STRING", "date": "STRING", "none": "STRING", "line": "STRING",
}


def test_every_value_has_a_say(spark):
    text = spark.createDataFrame(list(zip(*COLUMNS.values())), list(COLUMNS)).repartition(3)
    found = {r.column_name: r for r in infer_types(text).collect()}
    assert {name: r.inferred_type for name, r in found.items()} == TYPES
    assert all(r.present + r.missing == 3 for r in found.values())
    assert (found["flag"].present, found["none"].present) == (2, 0)
    assert {r.inferred_type for r in infer_types(text.limit(0)).collect()} == {"STRING"}


def test_files_are_read_with_their_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("﻿id, pay ,date,flag\n 7,1.5,2026-01-31,True\n8,NaN,2026-02-01T00:00:00Z,\n")
    df = read_csv_inferred(spark, path)
    assert df.dtypes == [("id", "bigint"), ("pay", "double"), ("date", "string"), ("flag", "boolean")]
    assert [tuple(r) for r in df.collect()] == [(7, 1.5, "2026-01-31", True), (8, None, "2026-02-01T00:00:00Z", None)]
