"""Masked pseudo-likelihood: how well every word of a document follows from the words around it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.words import REMEMBERED_WORDS, plain_words
from feedsmith.session import materialize
from feedsmith.sources.tables import read_table

#: A word's slot is predicted in steps, each a choice that sees the choices before it.
STEPS, CHOICES = 3, 32
SLOTS = CHOICES**STEPS
#: Bits of a word's own hash below those of its slot.
HASH_BITS = 48
#: Words with at least this share of the corpus, a million at most, have their counts sent to all tasks.
COMMON_SHARE = 2.0**-20
#: Places of the words that the network sees, relative to the masked one.
WINDOW = (-2, -1, 1, 2)
#: Rows of the input table, its width and the hidden layer's.
INPUTS, WIDTH, HIDDEN = 4096, 16, 32
#: Rounds of training, which share the words between them.
ROUNDS = 2
_SLAB, _BATCH, _RATE = 1 << 11, 1 << 10, 0.1
_MARGIN = max(WINDOW)
#: What can have been chosen before a step: nothing, the first choice, or the first two.
_HISTORIES = sum(CHOICES**step for step in range(STEPS))

Weights = dict[str, np.ndarray]


class WordNumbers(dict):
    """Numbers by word: the slot, whose first choice words with the same ending share, and the word's hash."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        own = SLOTS // CHOICES << HASH_BITS
        number = self[word] = xxhash.xxh3_64_intdigest(word[-3:]) % CHOICES * own + xxhash.xxh3_64_intdigest(word) % own
        return number


def numbered(texts: list[str | None], numbers: WordNumbers) -> pa.ListArray:
    """The numbers of each text's words."""
    words = [plain_words(text) for text in texts]
    ends = np.cumsum([0, *map(len, words)])
    values = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


class Corpus:
    """The words of a batch of documents in one array, with blanks between the documents."""

    def __init__(self, documents: pa.ListArray):
        self.sizes = documents.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        #: The number of each word, without the blanks.
        self.words = documents.flatten().to_numpy(zero_copy_only=False)
        self.slots = self.words >> HASH_BITS
        before = np.cumsum(self.sizes + _MARGIN) - np.cumsum(self.sizes)
        self.places = np.repeat(before, self.sizes) + np.arange(len(self.words))
        self.inputs = np.full(len(self.words) + (len(self.sizes) + 1) * _MARGIN, INPUTS)
        self.inputs[self.places] = self.slots % INPUTS

    def examples(self, turn: int) -> slice:
        """The words that are masked in a round of training; all rounds take every word."""
        return slice(turn, None, ROUNDS)

    def around(self, words: slice) -> np.ndarray:
        return self.inputs[self.places[words, None] + np.array(WINDOW)]


def steps_to(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What was chosen before each step to a slot, and the choice made there; one row for each step."""
    reached = np.stack([slots // CHOICES ** (STEPS - step) for step in range(STEPS + 1)])
    first_history = np.cumsum([0, *(CHOICES**step for step in range(STEPS - 1))])
    return reached[:-1] + first_history[:, None], reached[1:] % CHOICES


def initial_weights(slot_counts: np.ndarray) -> Weights:
    """Weights before training. ``shares`` stays as it is: how often each choice follows those before it in
    the corpus. The network learns how the words around change that."""
    random = np.random.default_rng(23)
    shapes = {
        "inputs": (INPUTS + 1, WIDTH), "hidden": (len(WINDOW) * WIDTH, HIDDEN),
        "chosen": (_HISTORIES, HIDDEN), "output": (STEPS, HIDDEN, CHOICES),
    }
    weights = {name: (random.standard_normal(shape) * 0.1).astype(np.float32) for name, shape in shapes.items()}
    followed = np.concatenate([slot_counts.reshape(CHOICES**step, CHOICES, -1).sum(axis=2) for step in range(STEPS)])
    shares = followed / np.maximum(followed.sum(axis=1, keepdims=True), 1)
    return weights | {"shares": np.log(shares + 1e-18).astype(np.float32)}


def _forward(weights: Weights, around: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
    """The inputs, the hidden layer and the probability of each choice at each step."""
    seen = weights["inputs"][around].reshape(len(around), -1)
    hidden = np.tanh(seen @ weights["hidden"] + weights["chosen"][chosen])
    scores = hidden @ weights["output"]
    scores += weights["shares"][chosen]
    # Shares are below 1, so only far larger weights than training gives could reach this bound.
    np.minimum(scores, 60, out=scores)
    likely = np.exp(scores)
    totals = np.einsum("sij->si", likely)
    likely /= totals[:, :, None]
    return seen, hidden, likely


def slot_log_probabilities(weights: Weights, around: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Log-probability of each masked word's slot given the words around it."""
    chosen, choices = steps_to(slots)
    likely = _forward(weights, around, chosen)[2]
    return np.log(likely[np.arange(STEPS)[:, None], np.arange(len(slots)), choices]).sum(axis=0)


def _by_row(rows: np.ndarray, gradients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a table that were used, and the sum of each one's gradients."""
    order = np.argsort(rows.astype(np.uint16), axis=None, kind="stable")
    rows = rows.ravel()[order]
    firsts = np.flatnonzero(np.diff(rows, prepend=-1))
    return rows[firsts], np.add.reduceat(gradients.reshape(len(order), -1)[order], firsts)


def train(weights: Weights, squares: Weights, around: np.ndarray, slots: np.ndarray) -> None:
    """One pass of gradient steps over the examples, with a rate per weight (Adagrad)."""
    for start in range(0, len(slots), _BATCH):
        seen_words = around[start : start + _BATCH]
        chosen, choices = steps_to(slots[start : start + _BATCH])
        seen, hidden, error = _forward(weights, seen_words, chosen)
        error[np.arange(STEPS)[:, None], np.arange(len(seen)), choices] -= 1
        back = (error @ weights["output"].transpose(0, 2, 1)) * (1 - hidden**2)
        of_words = back.sum(axis=0)
        steps = {
            "inputs": _by_row(seen_words, of_words @ weights["hidden"].T), "chosen": _by_row(chosen, back),
            "hidden": (slice(None), seen.T @ of_words), "output": (slice(None), hidden.transpose(0, 2, 1) @ error),
        }
        for name, (changed, gradient) in steps.items():
            squares[name][changed] += gradient**2
            weights[name][changed] -= _RATE * gradient / np.sqrt(squares[name][changed] + 1e-6)


def _averaged(documents: DataFrame, weights: Weights, turn: int) -> Weights:
    """Train a copy of ``weights`` on every partition's own examples and average the copies, each
    weighted by its examples."""
    learned = [name for name in weights if name != "shares"]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {name: value.copy() for name, value in weights.items()}
        squares, examples = {name: np.zeros_like(value) for name, value in own.items()}, 0
        for batch in batches:
            corpus = Corpus(batch.column(0))
            taken = corpus.examples(turn)
            train(own, squares, corpus.around(taken), corpus.slots[taken])
            examples += len(corpus.slots[taken])
        if examples:
            values = np.concatenate([own[name].ravel() for name in learned]).astype(np.float64)
            yield pa.RecordBatch.from_pydict({
                "place": np.arange(len(values)), "total": values * examples, "examples": np.full(len(values), examples),
            })

    copies = documents.select("words").mapInArrow(fit, "place long, total double, examples long")
    mean = copies.groupBy("place").agg((F.sum("total") / F.sum("examples")).alias("value")).toPandas()
    if not len(mean):
        return weights
    values, at, averaged = mean.sort_values("place")["value"].to_numpy(np.float32), 0, dict(weights)
    for name in learned:
        old = weights[name]
        averaged[name], at = values[at : at + old.size].reshape(old.shape), at + old.size
    return averaged


def _numbered_documents(docs: DataFrame) -> DataFrame:
    """The documents with their words' numbers, written once for all that follows."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            words = numbered(batch.column(1).to_pylist(), numbers)
            yield pa.RecordBatch.from_arrays([batch.column(0), words], names=["doc_id", "words"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return materialize(texts.mapInArrow(number, "doc_id long, words array<long>"), "numbered-words")


def score_documents(docs: DataFrame) -> DataFrame:
    """Score documents (doc_id, text) by a language model that is trained on all of them: doc_id,
    n_words, log_likelihood (the sum over the words) and mean_log_likelihood (per word).

    Every word is masked in turn, and a network that sees the two words on either side predicts it. Words
    are spread over 32,768 slots, and the network chooses a slot in three steps. Words that share a slot
    share its probability by their own counts in the corpus.

    Words are lower-cased. The network's size is fixed while its training
    examples grow with the corpus: each partition trains a copy of the network on every
    second one of its words, the copies are averaged, and a second round does that with the others.

    Null and empty texts have no words, a sum of 0 and no mean. Repeated rows are scored each; other
    columns are ignored.
    """
    documents = _numbered_documents(docs)
    counts = documents.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("words"))
    counts = materialize(counts, "word-counts")
    of_slots = counts.groupBy(F.shiftright("word", HASH_BITS).alias("slot")).agg(F.sum("words").alias("words")).toPandas()
    slot_counts = np.zeros(SLOTS)
    slot_counts[of_slots["slot"].to_numpy(np.int64)] = of_slots["words"].to_numpy(np.float64)
    weights = initial_weights(slot_counts)
    for turn in range(ROUNDS):
        weights = _averaged(documents, weights, turn)
    slot_logs = np.log(np.maximum(slot_counts, 1))
    is_common = F.col("words") >= float(slot_counts.sum()) * COMMON_SHARE
    common = counts.where(is_common).toPandas().sort_values("word")
    # The last entry is larger than any word's number, so every search ends at an entry.
    common_words = np.append(common["word"].to_numpy(np.int64), np.iinfo(np.int64).max)
    common_logs = np.append(np.log(common["words"].to_numpy(np.float64)), 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            corpus = Corpus(batch.column(1))
            at = np.searchsorted(common_words, corpus.words)
            known = common_words[at] == corpus.words
            values = np.where(known, common_logs[at], 0) - slot_logs[corpus.slots]
            for start in range(0, len(values), _SLAB):
                part = slice(start, start + _SLAB)
                values[part] += slot_log_probabilities(weights, corpus.around(part), corpus.slots[part])
            owners = np.repeat(np.arange(len(corpus.sizes)), corpus.sizes)
            sums = np.bincount(owners, values, len(corpus.sizes))
            ends = np.concatenate([[0], np.cumsum(np.bincount(owners[~known], minlength=len(corpus.sizes)))])
            rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(corpus.words[~known]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(corpus.sizes), pa.array(sums), rare],
                names=["doc_id", "n_words", "known", "rare"],
            )

    scored = documents.mapInArrow(score, "doc_id long, n_words long, known double, rare array<long>")
    rows = scored.withColumn("row", F.monotonically_increasing_id())
    rows = rows.select("row", "doc_id", "n_words", "known", F.explode_outer("rare").alias("rare"))
    # Rows without a rare word match no count; a key of their own spreads them over the tasks.
    rows = rows.withColumn("word", F.coalesce("rare", -1 - F.col("row")))
    summed = (
        rows.join(counts.where(~is_common), "word", "left").groupBy("row")
        .agg(*(F.first(name).alias(name) for name in ("doc_id", "n_words", "known")), F.sum(F.log("words")).alias("rare"))
        .select("doc_id", "n_words", (F.col("known") + F.coalesce("rare", F.lit(0.0))).alias("log_likelihood"))
    )
    return summed.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihoods of all documents."""
    return score_documents(read_table(spark, tables_dir, "documents"))
