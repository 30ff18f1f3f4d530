"""Grouping operators: keyed counts and value sets, unmatched values, distinct pairs and emptiness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.operators.columns import quoted


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key, blank and repeated values included."""
    return df.groupBy(quoted(key)).agg(F.count(F.lit(1)).alias(name))


def value_set_by_key(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """Sorted distinct non-empty values per key; [] when a key has none."""
    return df.groupBy(quoted(key)).agg(F.sort_array(F.collect_set(F.nullif(quoted(value), F.lit("")))).alias(name))


def unmatched_rows(df: DataFrame, name: str, id_column: str) -> DataFrame:
    """Rows with a name but no id; a null name is not a miss."""
    return df.filter(quoted(name).isNotNull() & quoted(id_column).isNull())


def unmatched_values(df: DataFrame, name: str, id_column: str) -> DataFrame:
    """Distinct names that got no id."""
    return unmatched_rows(df, name, id_column).select(quoted(name)).distinct()


def distinct_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of the columns, nulls included as values."""
    return df.select(*[quoted(c) for c in columns]).distinct()


def has_rows(df: DataFrame, name: str = "has_rows") -> DataFrame:
    """One row telling whether ``df`` has any row; stops at the first row found."""
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias(name))


def order_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows in ascending key order (text keys sort by code point, so '10' precedes '2')."""
    return df.orderBy(quoted(key))
