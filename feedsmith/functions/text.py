"""Text cleaning columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts (what str.strip() removes), in code-point
# order: tab, LF, VT, FF, CR, the four information separators, space, NEL, no-break space,
# ogham space mark, en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same characters as a regular-expression class, usable by Java and RE2 patterns alike.
WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"

# Missing-value tokens that a CSV reader with the usual defaults turns into null.
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", "None",
]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Text with all leading and trailing Unicode white space removed; null stays null."""
    return F.btrim(col_of(c).cast("string"), F.lit(WHITESPACE))


def blank_to_empty_stripped(c: Column | str) -> Column:
    """Null becomes '', then white space at both ends is removed (snapshot keys and titles)."""
    return strip_text(F.coalesce(col_of(c).cast("string"), F.lit("")))


def normalize_name(c: Column | str) -> Column:
    """Lower case, white space stripped at both ends and inner runs collapsed to one space.

    Null and names that end up empty give null, so they never match anything.
    """
    collapsed = F.regexp_replace(F.lower(col_of(c)), WS_CLASS + "+", " ")
    trimmed = F.btrim(collapsed, F.lit(" "))
    return F.when(F.length(trimmed) > 0, trimmed)


def na_to_null(c: Column | str, tokens: list[str] | None = None) -> Column:
    """Null where the text equals one of the missing-value tokens, the value otherwise."""
    column = col_of(c)
    return F.when(~column.isin(tokens if tokens is not None else NA_TOKENS), column)


def is_blank(c: Column | str) -> Column:
    """True when the text is null or only white space."""
    return F.coalesce(F.length(strip_text(c)) == 0, F.lit(True))


def to_join_key(c: Column | str) -> Column:
    """Text form of a key column, so a column that is null on every row still joins to text."""
    return col_of(c).cast("string")
