"""Numeric reading of id text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsmith.functions.text import col_of, strip_text

# Wide enough for any BIGINT and nine decimal places, so '7', '7.0' and '7e0' compare equal
# while '7.5' stays apart.
NUMBER_TYPE = "decimal(38,9)"

# A decimal or scientific-notation number such as '7', '-7', '7.0', '.5', '7.' or '7e0'.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_number(c: Column | str) -> Column:
    """True when the text, with white space around it ignored, is a decimal or
    scientific-notation number; false for null."""
    return F.coalesce(strip_text(c).rlike(NUMBER_PATTERN), F.lit(False))


def to_number(c: Column | str) -> Column:
    """The text read as a number, or null when it is not one (empty, prefixed, words)."""
    text = strip_text(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(NUMBER_TYPE))


# Digits before the decimal point beyond which no number fits BIGINT, leading zeros allowed for.
_MOST_PLACES = 60


def to_whole_id(c: Column | str) -> Column:
    """A BIGINT id when the text is a whole number that fits BIGINT, else null.

    The digits themselves decide: those after the decimal point, moved by the exponent, must all
    be zeros. So '7', '7.0', '7e0' and '0.7e1' are job 7, and '7.0000000000000000001' is none.
    """
    text = strip_text(c)
    exponent_text = F.regexp_extract(text, "[eE]([+-]?[0-9]+)$", 1)
    exponent = F.when(exponent_text == "", F.lit(0)).otherwise(exponent_text.try_cast("int"))
    before = F.regexp_extract(text, "^[+-]?([0-9]*)", 1)
    digits = F.concat(before, F.regexp_extract(text, r"\.([0-9]*)", 1))
    point = F.greatest(F.length(before).cast("long") + exponent, F.lit(0)).cast("long")
    within = F.least(point, F.lit(_MOST_PLACES)).cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), within), within, "0")
    rest = F.substring(digits, within + 1, F.length(digits))
    value = F.concat(F.when(text.startswith("-"), "-").otherwise(""), F.lit("0"), whole).try_cast("bigint")
    fits = (point <= _MOST_PLACES) | digits.rlike("^0*$")
    return F.when(text.rlike(NUMBER_PATTERN) & rest.rlike("^0*$") & fits, value)


def to_nullable_int(c: Column | str) -> Column:
    """Integral ids beside nulls, from numbers or their text ('7.0' is 7); a fraction is an error instead of
    being truncated."""
    column = col_of(c)
    number = column.cast(NUMBER_TYPE)
    return F.when(
        number != F.floor(number), F.raise_error(F.concat(F.lit("not an integral id: "), column.cast("string")))
    ).otherwise(number.cast("bigint"))
