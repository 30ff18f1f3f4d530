"""The model against word counts alone, its gradients, and odd inputs."""

import math
import random

import numpy as np
import pytest

from feedsmith.llm import pseudo_likelihood
from feedsmith.llm.pseudo_likelihood import (
    CHOICES, HASH_BITS, INPUTS, SLOTS, Corpus, WordNumbers, initial_weights, numbered, score_documents,
    slot_log_probabilities, train,
)


def sentences(choose, count):
    """Made-up text in which neighbours tell much about a word."""
    parts = [["the", "a"], ["red", "old", "tall"], ["fox", "tree", "house"], ["sees", "likes"], ["every", "no"], ["bird", "cat"]]
    return " ".join(choose.choice(part) for _ in range(count) for part in parts)


def trained(corpus):
    weights = initial_weights(np.bincount(corpus.slots, minlength=SLOTS).astype(float))
    train(weights, {name: np.zeros_like(value) for name, value in weights.items()}, corpus.around(slice(None)), corpus.slots)
    return weights


def test_predicts_held_out_words_better_than_counts():
    choose, numbers = random.Random(1), WordNumbers()
    learned, held = (Corpus(numbered([sentences(choose, 3000)], numbers)) for _ in range(2))
    by_counts = np.log(np.bincount(learned.slots)[held.slots] / len(learned.slots)).mean()
    assert slot_log_probabilities(trained(learned), held.around(slice(None)), held.slots).mean() > by_counts + 1


def plain_log_probability(weights, around, slot):
    """The network's prediction, one number at a time."""
    seen = [value for word in around for value in weights["inputs"][word].tolist()]
    total, history, choices = 0.0, 0, [slot // CHOICES**2, slot // CHOICES % CHOICES, slot % CHOICES]
    histories = [0, 1 + choices[0], 1 + CHOICES + choices[0] * CHOICES + choices[1]]
    for step, (history, choice) in enumerate(zip(histories, choices)):
        hidden = [
            math.tanh(sum(x * w for x, w in zip(seen, weights["hidden"][:, k].tolist())) + float(weights["chosen"][history, k]))
            for k in range(weights["hidden"].shape[1])
        ]
        scores = [
            sum(h * w for h, w in zip(hidden, weights["output"][step, :, k].tolist())) + float(weights["shares"][history, k])
            for k in range(CHOICES)
        ]
        total += scores[choice] - math.log(sum(map(math.exp, scores)))
    return total


def test_same_probabilities_as_a_plain_calculation():
    corpus = Corpus(numbered([sentences(random.Random(2), 200), None, "one", "red fox"], WordNumbers()))
    weights = trained(corpus)
    found = slot_log_probabilities(weights, corpus.around(slice(None)), corpus.slots)
    blank = [INPUTS] * 2
    documents = [corpus.slots[:1200], corpus.slots[1200:1201], corpus.slots[1201:]]
    expected = []
    for slots in documents:
        padded = [*blank, *(slots % INPUTS).tolist(), *blank]
        expected += [
            plain_log_probability(weights, padded[k : k + 2] + padded[k + 3 : k + 5], int(slot)) for k, slot in enumerate(slots)
        ]
    assert found == pytest.approx(expected, abs=1e-3)


def test_probabilities_of_all_slots_sum_to_one():
    corpus = Corpus(numbered([sentences(random.Random(2), 200)], WordNumbers()))
    around = np.repeat(corpus.around(slice(7, 8)), SLOTS, axis=0)
    assert np.exp(slot_log_probabilities(trained(corpus), around, np.arange(SLOTS))).sum() == pytest.approx(1, abs=1e-3)


def test_documents_in_order_score_higher(spark):
    choose = random.Random(4)
    texts = [sentences(choose, 60) for _ in range(120)]
    shuffled = " ".join(choose.sample(texts[0].split(), len(texts[0].split())))
    rows = [*enumerate(texts), (200, shuffled), (201, None), (202, ""), (203, texts[0]), (203, texts[0])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_words string").repartition(3)
    found = {row.doc_id: row for row in score_documents(docs).collect()}
    assert found[0].mean_log_likelihood > found[200].mean_log_likelihood + 0.3
    assert found[203].log_likelihood == pytest.approx(found[0].log_likelihood, rel=1e-4)
    assert found[0].n_words == 360
    assert [(found[k].n_words, found[k].log_likelihood, found[k].mean_log_likelihood) for k in (201, 202)] == [(0, 0.0, None)] * 2
    assert score_documents(docs.limit(0)).count() == 0


def test_every_word_has_its_own_count(spark):
    numbers, alike = WordNumbers(), {}
    for k in range(10**6):
        word = f"{k}ing"
        other = alike.setdefault(numbers[word.encode()] >> HASH_BITS, word)
        if other != word:
            break
    rows = [(1, word), (2, other), (3, f"{other} " * 49), *((k, f"filler{k} " * 9) for k in range(4, 30))]
    for share in (2.0**-20, 0.1, 1.0):  # all counts sent to the tasks, some, and none
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(pseudo_likelihood, "COMMON_SHARE", share)
            found = {row.doc_id: row.log_likelihood for row in score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert len(found) == len(rows)
        assert found[2] - found[1] == pytest.approx(np.log(50), abs=1e-6)


def test_every_word_is_a_training_example():
    corpus = Corpus(numbered(["one two three four five six seven", None, "eight nine"], WordNumbers()))
    taken = np.concatenate([corpus.places[corpus.examples(turn)] for turn in range(pseudo_likelihood.ROUNDS)])
    assert sorted(taken) == corpus.places.tolist() and len(taken) == 9
