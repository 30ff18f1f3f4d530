"""Readers and writers: Parquet tables, CSV files in and out, and inline key sets."""
