"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written before the
next stage reads it. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.llm.decontamination import drop_contaminated
from feedsmith.llm.jaccard_join import similar_documents
from feedsmith.llm.packing import pack_documents
from feedsmith.llm.secrets import redact_secrets
from feedsmith.llm.subwords import tokenizer_file
from feedsmith.llm.toxicity import fit_toxicity
from feedsmith.session import materialize, shared_dir, temporary_tables
from feedsmith.sources.tables import read_table


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of each row's own in ``row_key``, as ids can be null or repeated. It is made of
    the row's file and place, so that all reads see the same keys; rows that lie in no file are written."""
    try:
        placed = docs.select("*", "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        placed = materialize(docs, "placed-rows").select("*", "_metadata.file_path", "_metadata.row_index")
    files = placed.select("file_path").distinct()
    # One row per file, as many as Spark's own list of them.
    numbered = files.select("file_path", F.row_number().over(Window.orderBy("file_path")).cast("long").alias("file"))
    key = F.shiftleft("file", 40) + F.col("row_index")
    return placed.join(F.broadcast(numbered), "file_path").select(*docs.columns, key.alias("row_key"))


def _by_key(rows: DataFrame) -> DataFrame:
    """The texts under their row keys."""
    return rows.select(F.col("row_key").alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are more likely toxic than not."""
    score = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    rows = _with_row_keys(docs)
    toxic = score(_by_key(rows)).where("score >= 0.5").select(F.col("doc_id").alias("row_key"))
    return rows.join(toxic, "row_key", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word runs: the one with the smallest
    id, and of rows that repeat it the first. Rows without an id are kept only if no other has one."""
    rows = _with_row_keys(docs)
    groups = similar_documents(_by_key(rows), size=5, percent=80).select(F.col("doc_id").alias("row_key"), "component_id")
    members = materialize(groups.join(rows.select("row_key", "doc_id"), "row_key"), "near-copies")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = members.groupBy("component_id").agg(F.min_by("row_key", order).alias("kept"))
    copies = members.join(kept, "component_id").where("row_key <> kept")
    return rows.join(copies.select("row_key"), "row_key", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redact_secrets(docs).withColumn("n_chars", length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).drop("ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages. What a stage writes on its way is deleted once its
    result is written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = shared_dir(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
