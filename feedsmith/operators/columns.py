"""Column shaping: header cleaning, required columns, exact-case drops, constants and layouts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Byte-order-mark debris left on a header when UTF-8 text is decoded as Latin-1.
BOM = "\ufeff"
BOM_AS_LATIN1 = "\u00ef\u00bb\u00bf"


def backticked(name: str) -> str:
    """A column name quoted for use as a select string."""
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str):
    return F.col(backticked(name))


def clean_header(name: str) -> str:
    """Strip white space, then a leading byte-order mark, then any leading run of its Latin-1 debris."""
    return name.strip().lstrip(BOM).lstrip(BOM_AS_LATIN1)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned header (schema only; no data is touched)."""
    return df.toDF(*[clean_header(c) for c in df.columns])


def missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    present = set(df.columns)
    return [n for n in names if n not in present]


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> DataFrame:
    """Pass ``df`` on, or fail naming the columns it lacks (names compare case-sensitively)."""
    missing = missing_columns(df, names)
    if missing:
        raise KeyError(f"{what} is missing columns {missing}; it has {df.columns}")
    return df


def select_exact(df: DataFrame, names: list[str]) -> DataFrame:
    """Select columns by exact, case-sensitive name, even when names differ only by case."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) == len(lowered):
        return df.select(*[backticked(n) for n in names])
    positions = {c: i for i, c in enumerate(df.columns)}
    placeholder = [f"_pos{i}" for i in range(len(df.columns))]
    return df.toDF(*placeholder).select(*[placeholder[positions[n]] for n in names]).toDF(*names)


def drop_if_present(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the listed columns that exist, matching exact case ('id' does not drop 'ID')."""
    gone = set(names)
    kept = [c for c in df.columns if c not in gone]
    return df if len(kept) == len(df.columns) else select_exact(df, kept)


def drop_required(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns that must exist; a missing one is an error."""
    names = list(names)
    require_columns(df, names)
    return drop_if_present(df, names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact, case-sensitive name; names that ``df`` lacks are ignored."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add or overwrite columns with literal values, in one projection."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def conform_open(df: DataFrame, layout: list[str]) -> tuple[DataFrame, list[str]]:
    """Layout columns that exist come first, in layout order, then the rest in input order.

    Returns the frame and the names of the extra columns. Missing layout columns are not added.
    """
    present = set(df.columns)
    ordered = [c for c in layout if c in present]
    extras = [c for c in df.columns if c not in set(ordered)]
    return select_exact(df, ordered + extras), extras


def conform_closed(df: DataFrame, layout: list[str]) -> DataFrame:
    """Exactly the layout columns, in order; a missing one is an error."""
    require_columns(df, layout, "load layout")
    return select_exact(df, list(layout))
