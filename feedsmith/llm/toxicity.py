"""Toxicity scores: gradient-boosted trees over dense text features, with isotonic calibration."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.words import plain_words
from feedsmith.session import materialize
from feedsmith.sources.tables import read_table

#: Labelled rows, about, that the model is fitted on if there are more, chosen by a hash of their id.
TRAINING_ROWS = 40_000
#: Terms that the learned lexicon holds at most, and the documents that must hold each.
LEXICON_TERMS, LEXICON_SUPPORT = 5_000, 4

# Common insults, which count as lexicon terms whether or not the labelled rows hold them.
INSULTS = (
    "idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown",
    "idiota", "imbécil", "estúpido", "basura", "idiote", "crétin", "stupide", "ordure",
    "dummkopf", "abschaum", "widerlich", "wertlos",
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = {
    word.encode()
    for word in (
        "you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
        "tu", "te", "toi", "ton", "ta", "vous", "votre", "tú", "ti", "usted", "vosotros",
    )
}
#: Bytes of a word's start that form a term of their own, so that inflected forms are recognised.
START_BYTES = 5

FEATURES = (
    "hits", "hit_density", "weight_density", "top_weight", "hits_near_you", "masked_hits", "masked_rate",
    "capital_rate", "exclamation_rate", "punctuation_rate", "digit_rate", "second_person_rate",
)

_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_CAPITALS, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_MASKED = re.compile(rb"[a-z]+(?:[0-9@$*|!.\-_]+[a-z]+)+")
_UNMASKED = bytes.maketrans(b"013457@$|!", b"oieastasii")


def terms_of(words: list[bytes]) -> set[bytes]:
    """The distinct words, and the starts of longer ones, marked by a ``*``."""
    distinct = set(words)
    return distinct | {word[:START_BYTES] + b"*" for word in distinct if len(word) > START_BYTES}


def text_features(text: str, lexicon: dict[bytes, float]) -> list[float]:
    """The values of ``FEATURES``; ``lexicon`` holds a weight by term."""
    raw, lowered = text.encode(), text.lower().encode()
    words, size = plain_words(text), max(1, len(raw))
    present = terms_of(words) & lexicon.keys()
    places, weights = [], []
    if present:
        for place, word in enumerate(words):
            if weight := max(lexicon.get(word, 0.0), lexicon.get(word[:START_BYTES] + b"*", 0.0)):
                places.append(place)
                weights.append(weight)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, p - 3) : p + 4]) for p in places)
    masked = _MASKED.findall(lowered)
    plain = [re.sub(rb"[^a-z]", b"", word.translate(_UNMASKED)) for word in masked]
    count = max(1, len(words))

    def share(chars: bytes) -> float:
        return 1 - len(raw.translate(None, chars)) / size

    return [
        float(len(places)), len(places) / count, sum(weights) / count, max(weights, default=0.0), float(near),
        float(sum(word in lexicon for word in plain)), len(masked) / count, share(_CAPITALS), share(b"!?"),
        share(_PUNCTUATION), share(_DIGITS),
        sum(map(SECOND_PERSON.__contains__, words)) / count,
    ]


def _with_features(docs: DataFrame, lexicon: dict[bytes, float], others: str) -> DataFrame:
    """The features of ``text`` beside the other columns, which ``others`` names with their types."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").to_pylist()
            columns = list(zip(*(text_features(text, lexicon) for text in texts))) or [()] * len(FEATURES)
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), *(pa.array(c, pa.float64()) for c in columns)],
                names=[*kept, *FEATURES],
            )

    schema = ", ".join([others, *(f"{name} double" for name in FEATURES)])
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(docs.mapInArrow(extract, schema))


def learn_lexicon(labelled: DataFrame) -> dict[bytes, float]:
    """Log-odds weights of the terms that mark toxic rows of ``labelled`` (text, label). Each
    partition counts its documents by term before the counts are added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                (toxic if label else clean).update(terms_of(plain_words(text)))
        terms = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(terms, pa.binary()),
            "toxic": pa.array([toxic[term] for term in terms], pa.int64()),
            "clean": pa.array([clean[term] for term in terms], pa.int64()),
        })

    totals = labelled.agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).first()
    counts = labelled.select("text", "label").mapInArrow(count, "term binary, toxic long, clean long")
    odds = F.log((F.col("toxic") + 0.1) / (totals.toxic + 1)) - F.log((F.col("clean") + 0.1) / (totals.clean + 1))
    learned = (
        counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= LEXICON_SUPPORT)
        .withColumn("weight", odds).where("weight > 2")
        .orderBy(F.desc("weight"), "term").limit(LEXICON_TERMS)
    )
    return {word.encode(): 3.0 for word in INSULTS} | {bytes(r.term): r.weight for r in learned.collect()}


def _chosen(labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the labelled ids, or all if there are fewer, whatever their order."""
    share = min(1.0, rows / max(1, labels.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    return labels.where(place < share)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Callable[[DataFrame], DataFrame]:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks,
    or from a choice of about ``rows`` of them. Four fifths of those give the lexicon and the trees,
    the rest the calibration.

    Returns a function that gives doc_id and ``score`` (0 to 1) for every row of a table with doc_id
    and text. Null labels are left out of the fitting; null and empty texts are scored by their
    all-zero features. Without rows of both labels the score is the share of toxic ones, or 0.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("double").alias("label")
    ).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    calibrates = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(5)) == 0
    # The choice holds about ``rows`` ids however many labels there are, so the texts stay in place.
    sample = materialize(
        texts.join(F.broadcast(_chosen(known, rows)), "doc_id").select("text", "label", calibrates.alias("calibrates")),
        "toxicity-sample",
    )
    fitted, calibration = sample.where("not calibrates"), sample.where("calibrates")
    classes = fitted.agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).first()
    if not (classes.toxic and classes.clean):
        rate = classes.toxic / max(1, classes.toxic + classes.clean)
        return lambda table: table.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(rate).alias("score"))

    lexicon = learn_lexicon(fitted)
    trees = GBTClassifier(labelCol="label", maxDepth=4, maxIter=15, stepSize=0.3, subsamplingRate=0.8, seed=7)
    model = trees.fit(_with_features(fitted.select("text", "label"), lexicon, "label double"))

    def with_likelihood(table: DataFrame, others: str) -> DataFrame:
        likelihood = vector_to_array("probability")[1].alias("likelihood")
        return model.transform(_with_features(table, lexicon, others)).select(others.split(" ")[0], likelihood)

    curve = None
    if not calibration.isEmpty():
        held = with_likelihood(calibration.select("text", "label"), "label double")
        curve = IsotonicRegression(featuresCol="likelihood", predictionCol="calibrated").fit(held)

    def score(table: DataFrame) -> DataFrame:
        columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
        scored = with_likelihood(table.select(*columns), "doc_id long")
        if curve is None:
            return scored.withColumnRenamed("likelihood", "score")
        # The trees' likelihood orders the rows that the curve's steps leave equal.
        score = 0.99 * F.col("calibrated") + 0.01 * F.col("likelihood")
        return curve.transform(scored).select("doc_id", score.alias("score"))

    return score


def held_out() -> Column:
    """Whether a document belongs to the fifth that the registered job never learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    score = fit_toxicity(docs, labels.where(~held_out()))
    return score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
