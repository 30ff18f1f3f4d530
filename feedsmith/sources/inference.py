"""Column types of CSV files, found from all their values.

Spark's own inference turns date text into timestamps, which rewrites it. Here, only flags and numbers get
types, and every value has a say: one that doesn't fit keeps its column text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions.text import NA_TOKENS, na_to_null
from feedsmith.operators.columns import normalize_headers, quoted
from feedsmith.sources.csv import read_csv_text

FLAGS = ["true", "True", "TRUE", "false", "False", "FALSE"]
_WHOLE = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)\z"


def _fits(value: Column) -> dict[str, Column]:
    """Whether a present field can have each type, the first choice first."""
    number = F.btrim(value, F.lit(" "))
    return {
        "BOOLEAN": value.isin(FLAGS),
        "BIGINT": number.rlike(_WHOLE) & number.try_cast("bigint").isNotNull(),
        "DOUBLE": number.rlike(_DECIMAL),
    }


def infer_types(text: DataFrame, na_tokens: list[str] | None = None) -> DataFrame:
    """One row per column of a table of text: column_name, inferred_type (BOOLEAN, BIGINT, DOUBLE or STRING),
    and the numbers of present and missing fields. Missing are nulls and missing-value tokens; a column
    without present fields is STRING. One pass over the rows finds all types."""
    tokens = NA_TOKENS if na_tokens is None else na_tokens
    votes = []
    for name in text.columns:
        value = na_to_null(quoted(name), tokens)
        kind = F.coalesce(*[F.when(F.every(fits), kind) for kind, fits in _fits(value).items()], F.lit("STRING"))
        present = F.count(value)
        votes.append(
            F.struct(
                F.lit(name).alias("column_name"), kind.alias("inferred_type"), present.alias("present"),
                (F.count(F.lit(1)) - present).alias("missing"),
            )
        )
    return text.agg(F.array(*votes).alias("columns")).select(F.inline("columns"))


def read_csv_inferred(spark: SparkSession, path: str, encoding: str = "UTF-8", na_tokens: list[str] | None = None) -> DataFrame:
    """A CSV file with clean header names, missing-value tokens as null and inferred types. Date text stays as
    it is. The file is read once for the types and once for the rows."""
    tokens = NA_TOKENS if na_tokens is None else na_tokens
    text = normalize_headers(read_csv_text(spark, path, encoding=encoding))
    types = {row.column_name: row.inferred_type for row in infer_types(text, tokens).collect()}
    columns = []
    for name in text.columns:
        value = na_to_null(quoted(name), tokens)
        value = value if types[name] == "STRING" else F.btrim(value, F.lit(" ")).cast(types[name])
        columns.append(value.alias(name))
    return text.select(*columns)
