"""Array columns used by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_to_text(c: Column) -> Column:
    """A list rendered as JSON text for one CSV cell, e.g. ["a","b"]."""
    return F.to_json(c)
