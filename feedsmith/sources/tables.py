"""Parquet tables kept one per file or folder under a common directory, and tables replaced as a whole."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def literal_keys(spark: SparkSession, values, name: str = "key") -> DataFrame:
    """An inline set of integer keys as a one-column table."""
    return spark.createDataFrame([(int(v),) for v in values], f"`{name}` long").distinct()


def _newest(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The number and folder of a replaceable table's newest version; 0 and None if there is none yet."""
    try:
        record = spark.read.schema("version long, folder string").parquet(f"{path}/versions").orderBy(F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        record = None
    return (record.version, record.folder) if record else (0, None)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the whole content of the table at ``path``, and return the table.

    The rows go to a new folder, and one small record then switches readers to it. A run that stops before
    that changes nothing, and one that is repeated doesn't double rows. Run one replacement at a time. Older
    versions stay for those who still read them; delete their folders when no one does.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    version, _ = _newest(spark, path)
    folder = f"rows-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    record = spark.createDataFrame([(version + 1, folder)], "version long, folder string")
    record.coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return spark.read.parquet(f"{path}/{folder}")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table written by ``replace_table``."""
    path = path.rstrip("/")
    _, folder = _newest(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no table has been written to {path}")
    return spark.read.parquet(f"{path}/{folder}")
