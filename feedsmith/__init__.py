"""feedsmith: Spark jobs that prepare record feeds (such as job listings) for a database load.

The package resolves names to ids with exact and fuzzy lookup joins, reports values that did not
match, excludes records that are already loaded, stamps rows and conforms them to a target layout,
and compares roster snapshots. Every operator is a DataFrame-in, DataFrame-out transformation built
from Spark built-ins, so Catalyst plans, prunes and parallelises the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
