"""The pipeline's stages over the stored tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedsmith.llm.decontamination import find_contaminated
from feedsmith.llm.secrets import find_secrets
from feedsmith.session import materialize


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_every_stage_acts_on_what_the_one_before_kept(spark, tables_mid):
    docs = spark.read.parquet(f"{tables_mid}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables_mid}/benchmark.parquet")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_mid), "stage")
        assert docs.columns == columns
        left.append(docs.count())
    assert left[0] > left[1] > left[2] > left[3] == left[4] > left[0] / 2
    assert find_contaminated(docs, benchmark).count() == 0
    assert find_secrets(docs).where("n_assign + n_access + n_hex > 0").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables_mid)
    assert packed.select("doc_id").distinct().count() == left[-1]


def test_empty_tables_pass_through(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, tables_small)
        assert kept.columns == docs.columns and kept.count() == 0


def test_repeated_rows_and_rows_without_an_id(spark, monkeypatch):
    text, other = (" ".join(f"{word}{k}" for k in range(40)) for word in ("tree", "house"))
    rows = [(7, text), (7, text), (None, text), (3, text), (3, text), (None, other), (None, other), (5, "alone"), (6, None), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(3, text), (None, other), (5, "alone"), (6, None), (6, None)]))

    def fit(docs, labels):
        return lambda table: table.select("doc_id", F.when(F.col("text") == text, 0.9).otherwise(0.1).alias("score"))

    monkeypatch.setattr(corpus_pipeline, "fit_toxicity", fit)
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: None)
    clean = corpus_pipeline.drop_toxic(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, clean))) == sorted(str(row) for row in rows if row[1] != text)
