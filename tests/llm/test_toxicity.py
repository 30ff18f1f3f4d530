"""Toxicity scores: accuracy on rows that were never learned from, and odd inputs."""

import os

import pytest
from pyspark.sql import functions as F

from feedsmith.llm.toxicity import document_toxicity, fit_toxicity


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    scores = document_toxicity(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    known = scores.where("held_out").join(labels.where("toxic is not null"), "doc_id")
    right = known.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double")).alias("share"))
    shares = {row.toxic: row.share for row in right.collect()}
    assert shares[0] > 0.98 and shares[1] > 0.8


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, None)], [(1, 1), (3, 1)]])
def test_without_both_labels(spark, labels):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "you idiot"), (3, "you idiot")], "doc_id long, text string")
    score = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert {row.score for row in score(docs).collect()} <= {0.0, 1.0}
    assert score(docs).count() == 4


def test_odd_texts_are_scored(spark):
    # The texts are made up for the test.
    texts = ["you are an idiot", "what a stupid clown", "a fine day", "the quick fox", None, "", "word " * 40_000]
    rows = [(k, texts[k % 7], "clash") for k in range(140)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(k % 7 < 2)) for k in range(140)], "doc_id long, toxic int")
    score = fit_toxicity(docs, labels)
    found = {row.doc_id: row.score for row in score(docs).collect()}
    assert len(found) == 140 and all(0 <= value <= 1 for value in found.values())
    assert min(found[0], found[1]) > 0.5 > max(found[2], found[4], found[5], found[6])
    assert score(docs.limit(0)).count() == 0
