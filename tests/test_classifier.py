"""Industry classifier: held-out accuracy and repeatable output."""

from __future__ import annotations

from feedsmith.plans.classifier import held_out_accuracy, industry_classifier, labelled_and_unlabelled
from feedsmith.sources.tables import read_table


def test_held_out_accuracy(spark, tables_mid):
    listings = read_table(spark, tables_mid, "listings")
    industries = read_table(spark, tables_mid, "industries")
    labelled, _ = labelled_and_unlabelled(listings, industries)
    result = held_out_accuracy(labelled)
    assert result.tested > 100 and result.accuracy >= 0.7


def test_one_prediction_per_text_and_repeatable(spark, tables_small):
    first = industry_classifier(spark, tables_small)
    rows = sorted(tuple(r) for r in first.collect())
    assert len({(r[0], r[1]) for r in rows}) == len(rows)
    assert rows == sorted(tuple(r) for r in industry_classifier(spark, tables_small).collect())
    known = {r[0] for r in read_table(spark, tables_small, "industries").select("id").collect()}
    assert {r[2] for r in rows} <= known
