"""Headed CSV in and out, with the options that keep values intact.

Spark's CSV defaults split quoted multi-line records, escape quotes with a backslash, trim values
and write empty strings as ``""``. These readers and writers set the options that keep quoted
newlines, doubled quotes, surrounding spaces and bare empty fields as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith.functions.arrays import array_to_text
from feedsmith.functions.numbers import to_nullable_int
from feedsmith.functions.text import NA_TOKENS, na_to_null
from feedsmith.operators.columns import normalize_headers, quoted

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

#: Records in a CSV file that is written. A file with line breaks inside fields is read by one task.
FILE_RECORDS = 50_000

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
}


def read_csv_text(
    spark: SparkSession, path: str, encoding: str = "UTF-8", multiline: bool = True, blanks_as_empty: bool = False
) -> DataFrame:
    """Every cell as text. Blank cells are null, or '' with ``blanks_as_empty``; nothing else
    changes, so 'NA' stays 'NA'. Multi-line records need one task per file; turn ``multiline``
    off for large single-line feeds, which then split across tasks. Line breaks inside fields stay, but
    in a file whose records end with CR-LF, Spark reads those inside fields as LF."""
    df = (
        spark.read.options(**_READ_OPTIONS)
        .option("multiLine", "true" if multiline else "false")
        .option("encoding", encoding)
        .csv(path)
    )
    return df.fillna("") if blanks_as_empty else df


def read_csv_typed(
    spark: SparkSession,
    path: str,
    types: T.StructType | dict[str, str],
    encoding: str = "UTF-8",
    na_tokens: list[str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read as text, turn missing-value tokens into null, then cast columns to ``types`` by name.

    Casting by name (not position) keeps a file whose columns come in another order correct.
    """
    tokens = NA_TOKENS if na_tokens is None else na_tokens
    text = read_csv_text(spark, path, encoding=encoding, multiline=multiline)
    wanted = {f.name: f.dataType for f in types.fields} if isinstance(types, T.StructType) else dict(types)
    columns = []
    for name in text.columns:
        target = wanted.get(name)
        if target in (T.DoubleType(), T.FloatType(), "double", "float"):
            # NaN is a value of these types; the other tokens are no numbers.
            value = quoted(name).try_cast(target)
        else:
            value = na_to_null(quoted(name), tokens)
            if target is not None and not (isinstance(target, T.StringType) or target == "string"):
                value = value.cast(target)
        columns.append(value.alias(name))
    return text.select(*columns)


def read_csv_encoded(
    spark: SparkSession, path: str, encoding: str = "ISO-8859-1", types: dict[str, str] | None = None
) -> DataFrame:
    """A feed exported in another encoding, with header names cleaned of white space and
    byte-order-mark debris, and missing-value tokens as null, NaN included. ``types`` holds types other
    than text, by cleaned name; ids ('bigint') may be written as '7.0'."""
    text = normalize_headers(read_csv_text(spark, path, encoding=encoding))
    columns = []
    for name in text.columns:
        value, target = na_to_null(quoted(name), NA_TOKENS), (types or {}).get(name, "string")
        columns.append((to_nullable_int(value) if target == "bigint" else value.cast(target)).alias(name))
    return text.select(*columns)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Headed UTF-8 CSV: empty strings as bare empty fields, quotes doubled, spaces kept,
    timestamps to the microsecond. Output is a folder of part files of bounded size, replaced by default.

    In a table of one text column, a bare empty field would be a blank line, which readers skip. There,
    nulls and empty strings are written as ``""``.
    """
    alone = len(df.columns) == 1 and isinstance(df.schema[0].dataType, T.StringType)
    if alone:
        df = df.select(F.coalesce(quoted(df.columns[0]), F.lit("")).alias(df.columns[0]))
    writer = (
        df.write.mode(mode)
        .option("maxRecordsPerFile", FILE_RECORDS)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""' if alone else "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("encoding", "UTF-8")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_report(df: DataFrame, path: str) -> None:
    """A report with list columns rendered as JSON text; the header is written even with no rows."""
    columns = [
        array_to_text(quoted(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else quoted(f.name)
        for f in df.schema.fields
    ]
    write_csv(df.select(*columns), path)


def csv_round_trip(df: DataFrame, path: str, na_tokens: list[str] | None = None) -> DataFrame:
    """Write ``df`` as headed CSV to ``path`` and read it back with its types restored by name."""
    write_csv(df, path)
    back = read_csv_typed(df.sparkSession, path, df.schema, na_tokens=na_tokens)
    return back.select(*[quoted(c) for c in df.columns])
