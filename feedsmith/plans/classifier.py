"""Industry prediction from listing text, for listings whose industry text resolves to no id.

Listings whose industry names exactly one industry are the labelled examples; title and
description are tokenized, hashed into term frequencies, weighted by IDF and fed to a
multinomial naive Bayes model. Training is one distributed pass over the distinct labelled
texts, and prediction is a map over the distinct unlabelled texts, so both scale with the feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.operators.joins import key_join
from feedsmith.sources.tables import read_table

FEATURES = 1 << 15
SEED = 42


def _text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", F.concat_ws(" ", F.col("title"), F.coalesce(F.col("description"), F.lit(""))))


def labelled_and_unlabelled(listings: DataFrame, industries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (title, description, label) of listings whose industry names exactly one
    industry, and distinct (title, description) of all other listings."""
    unique_names = (
        industries.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("label"))
        .filter(F.col("n") == 1)
        .select(F.col("name").alias("industry"), F.col("label").cast("string").alias("label_id"))
    )
    texts = listings.select("title", "description", "industry")
    tagged = key_join(texts, unique_names, "industry", "left", null_safe=False)
    labelled = tagged.filter(F.col("label_id").isNotNull()).select("title", "description", "label_id").distinct()
    unlabelled = tagged.filter(F.col("label_id").isNull()).select("title", "description").distinct()
    return labelled, unlabelled


def train(labelled: DataFrame, smoothing: float = 0.1) -> PipelineModel:
    """Fit tokenizer, hashed term frequencies, IDF and naive Bayes; industry ids are mapped to
    dense class indices and back, since classifiers number classes from 0."""
    labels = StringIndexer(
        inputCol="label_id", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"
    ).fit(labelled)
    pipeline = Pipeline(
        stages=[
            labels,
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True, minTokenLength=2),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
            IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels.labels),
        ]
    )
    return pipeline.fit(_text(labelled))


def predict(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """The input columns plus ``predicted_id``."""
    scored = model.transform(_text(texts).withColumn("label_id", F.lit(None).cast("string")))
    return scored.select(*texts.columns, F.col("predicted_label").cast("bigint").alias("predicted_id"))


@dataclass
class HoldOut:
    accuracy: float
    tested: int


def held_out_accuracy(labelled: DataFrame, seed: int = SEED, train_share: float = 0.8) -> HoldOut:
    """Accuracy of the same method trained on a random share of the labelled texts and applied
    to the rest."""
    fit_part, test_part = labelled.randomSplit([train_share, 1 - train_share], seed=seed)
    model = train(fit_part)
    scored = predict(model, test_part.withColumnRenamed("label_id", "_truth"))
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted_id") == F.col("_truth").cast("bigint")).alias("hit")).first()
    return HoldOut(accuracy=(row["hit"] / row["n"]) if row["n"] else 0.0, tested=row["n"])


def classify_industries(listings: DataFrame, industries: DataFrame) -> DataFrame:
    """(title, description, predicted_id) for each distinct unlabelled listing text."""
    labelled, unlabelled = labelled_and_unlabelled(listings, industries)
    return predict(train(labelled), unlabelled)


def industry_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = read_table(spark, tables_dir, "listings")
    industries = read_table(spark, tables_dir, "industries")
    return classify_industries(listings, industries)
