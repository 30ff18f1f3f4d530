"""Session settings and shared locations.

Jobs that write intermediate tables, stream checkpoints or sinks put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be shared by all executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Folders that materialize has written, for each temporary_tables block that is open.
_written: list[list[str]] = []


def build_session(app_name: str = "feedsmith", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings these jobs assume: UTC clock, adaptive execution, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or the context's checkpoint folder."""
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give a local session without a checkpoint folder a temporary one. On a cluster, where machines
    don't share such a folder, nothing is set, and jobs that need one stop with an error."""
    master = spark.sparkContext.master
    if not checkpoint_root(spark) and (master == "local" or master.startswith("local[")):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedsmith-shared-"))


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder for one run of one job."""
    base = checkpoint_root(spark)
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by all executors"
        )
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df, purpose: str):
    """Write ``df`` as Parquet to a new folder under the shared checkpoint folder and read it
    back: one job, and later jobs start from the written table instead of the whole lineage."""
    spark = df.sparkSession
    path = shared_dir(spark, purpose)
    if _written:
        _written[-1].append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, all tables that ``materialize`` wrote within it. Results built from
    them must be written elsewhere by then."""
    folders: list[str] = []
    _written.append(folders)
    try:
        yield
    finally:
        _written.remove(folders)
        for folder in folders:
            _delete(spark, folder)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that writes a table to a new shared folder and reads it back, for rows that a job
    needs several times. The tables are deleted when the block ends, so results must be written by then."""
    folder, numbers = shared_dir(spark, purpose), count()

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    try:
        yield keep
    finally:
        _delete(spark, folder)
