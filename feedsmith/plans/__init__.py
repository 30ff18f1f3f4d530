"""End-to-end jobs: listing enrichment, incremental posting loads, roster comparison, matching
and feed quality reports. Each job is an operator over DataFrames plus a function of
``(spark, tables_dir)`` that reads the stored tables and returns the result rows."""
