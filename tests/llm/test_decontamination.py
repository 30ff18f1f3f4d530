"""Contamination search against a comparison of every document with every item."""

import random

import pytest

from feedsmith.llm import decontamination
from feedsmith.llm.decontamination import drop_contaminated, find_contaminated
from feedsmith.llm.words import plain_words


def runs(text):
    words = plain_words(text)
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


@pytest.fixture(scope="module")
def tables(spark):
    choose = random.Random(5)
    prose = lambda n: " ".join("w%d" % choose.randrange(5000) for _ in range(n))
    items = [(k, prose(choose.choice([3, 5, 6, 9, 20, 40, 90, 300]))) for k in range(60)] + [(60, None), (61, "")]
    docs = [(0, None), (1, ""), (2, "too short"), (3, prose(40_000) + " " + items[5][1] + " " + prose(30))]
    for k in range(4, 200):
        item = items[choose.randrange(60)][1].split(" ")
        kept = item[: max(1, int(len(item) * choose.choice([0.5, 0.75, 0.85, 0.95, 1])))]
        docs.append((k, f"{prose(choose.randrange(300))} {' '.join(kept).upper()}! {prose(choose.randrange(50))}"))
    docs += docs[-3:]
    return (
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string"),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int"),
    )


@pytest.mark.parametrize("block", [7, 20_000])
def test_finds_what_a_full_comparison_finds(tables, monkeypatch, block):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", block)
    docs, items = tables
    wanted = {r.item_id: runs(r.text) for r in items.collect() if runs(r.text)}
    expected = sorted(
        (doc.doc_id, item_id, len(item & held))
        for doc in docs.collect() for held in [runs(doc.text)]
        for item_id, item in wanted.items() if len(item & held) >= 0.8 * len(item)
    )
    assert len(expected) > 50
    found = find_contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.shared_shingles) for r in found) == expected
    dirty = {doc_id for doc_id, _, _ in expected}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in docs.collect() if r.doc_id not in dirty)


def test_empty_tables(tables):
    docs, items = tables
    assert find_contaminated(docs.limit(0), items).count() == 0
    assert find_contaminated(docs, items.limit(0)).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()
