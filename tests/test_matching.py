"""Fuzzy matching jobs against brute-force Python versions on small tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import brute
from feedsmith.functions.similarity import score_of
from feedsmith.operators import similarity
from feedsmith.operators.similarity import closest_pairs, similar_pairs
from feedsmith.plans import matching
from feedsmith.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def inputs(spark, tables):
    listings = read_table(spark, tables, "listings")
    companies = read_table(spark, tables, "companies")
    names = [r[0] for r in listings.select("company_name").collect()]
    comps = [(r[0], r[1]) for r in companies.select("company_id", "name").collect()]
    return names, comps


def test_similarity_join_equals_brute_force(spark, tables, inputs):
    names, comps = inputs
    got = {(r.name_norm, r.company_id): r.score for r in matching.company_name_similarity_join(spark, tables).collect()}
    assert got == brute.company_pairs(names, comps)


def test_closest_company(spark, tables, inputs):
    names, comps = inputs
    got = {r.name_norm: (r.company_id, r.matched_name, r.score) for r in matching.fuzzy_company_lookup(spark, tables).collect()}
    assert got == brute.closest(names, comps)


def test_every_listing_matched_once(spark, tables, inputs):
    names, comps = inputs
    best = brute.closest(names, comps)
    rows = matching.match_company_ids(spark, tables).collect()
    assert len(rows) == len(names)
    for r in rows:
        assert (r.company_id, r.matched_name, r.match_score) == best.get(brute.normalize(r.company_name), (None, None, None))


def test_clusters(spark, tables, inputs):
    _, comps = inputs
    got = {r.company_id: (r.cluster_id, r.cluster_size) for r in matching.company_name_clusters(spark, tables).collect()}
    assert got == brute.clusters(comps)


def test_new_company_candidates(spark, tables, inputs):
    names, comps = inputs
    got = {r.name_norm: (r.listing_rows, tuple(r.spellings)) for r in matching.new_company_candidates(spark, tables).collect()}
    assert got == brute.unmatchable(names, comps)


def test_company_candidates_lose_no_pair(spark, tables, inputs):
    names, comps = inputs
    got = {(r.name_norm, r.company_id): r.score for r in matching.approx_company_candidates(spark, tables).collect()}
    assert got == brute.company_pairs(names, comps)


def test_fuzzy_enrichment_keeps_row_count(spark, tables):
    from feedsmith.plans.enrichment import enrich_listing_feed

    fuzzy = matching.enrich_listing_feed_fuzzy(spark, tables)
    assert fuzzy.count() == enrich_listing_feed(spark, tables).count()
    assert {r[0] for r in fuzzy.select("company_match").distinct().collect()} <= {"exact", "fuzzy", None}


@pytest.mark.parametrize("threshold", [60, 85, 90])
def test_random_strings_equal_brute_force(spark, threshold):
    rng = random.Random(threshold)
    alphabet = "ab cé中\U0001f600"
    left = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12))) for _ in range(120)})
    right = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12))) for _ in range(120)})
    a = spark.createDataFrame([(s,) for s in left], "s string")
    b = spark.createDataFrame([(s,) for s in right], "s string")
    got = {(r.a, r.b): r.score for r in similar_pairs(a, b, threshold).collect()}
    expected = {(x, y): score_of(x, y) for x in left for y in right if score_of(x, y) >= threshold}
    assert got == expected
    self_pairs = {(r.a, r.b) for r in similar_pairs(a, None, threshold).collect()}
    assert self_pairs == {(x, y) for x in left for y in left if x < y and score_of(x, y) >= threshold}


def test_generic_fuzzy_lookup(spark):
    from feedsmith.plans.matching import fuzzy_lookup

    feed = spark.createDataFrame([("Acme  Corp.",), ("globe",), ("kitten",), (None,)], "vendor string")
    lookup = spark.createDataFrame([(2, "ACME CORP"), (1, "acme corp"), (3, "Globex")], "vid long, vname string")
    rows = {r.vendor: (r.matched_vid, r.match_score) for r in fuzzy_lookup(feed, lookup, "vendor", "vname", "vid").collect()}
    assert rows == {"Acme  Corp.": (1, 95), "globe": (3, 91), "kitten": (None, None), None: (None, None)}


def test_posting_industry_suggestions(spark, tables):
    postings = read_table(spark, tables, "postings")
    industries = [(r.id, r.name) for r in read_table(spark, tables, "industries").collect()]
    names = {n for _, n in industries}
    kept_texts = [r.industry for r in matching.posting_industry_suggestions(spark, tables).collect()]
    rows = {r.industry: (r.industry_id, r.score, r.postings) for r in matching.posting_industry_suggestions(spark, tables).collect()}
    assert len(kept_texts) == len(rows) and not (set(rows) & names)
    for text, (iid, score, count) in rows.items():
        best = None
        a = brute.normalize(text)
        for i, n in industries:
            b = brute.normalize(n)
            if a and b and score_of(a, b) >= 85 and (best is None or (-score_of(a, b), i) < (-best[1], best[0])):
                best = (i, score_of(a, b))
        assert (iid, score) == (best or (None, None)) and count > 0
    assert postings.count() >= sum(v[2] for v in rows.values())


def test_fuzzy_industry_lookup(spark, tables):
    listings = read_table(spark, tables, "listings")
    industries = [(r.id, r.name) for r in read_table(spark, tables, "industries").collect()]
    names = {n for _, n in industries}
    texts = {r[0] for r in listings.select("industry").collect() if r[0] is not None and r[0] not in names}
    expected = {}
    for text in texts:
        a, best = brute.normalize(text), (None, None, None)
        for iid, name in industries:
            b = brute.normalize(name)
            if a and b and score_of(a, b) >= 85 and (best[2] is None or (-score_of(a, b), iid) < (-best[2], best[0])):
                best = (iid, name, score_of(a, b))
        expected[text] = best
    got = {r.industry: (r.industry_id, r.matched_name, r.score) for r in matching.fuzzy_industry_lookup(spark, tables).collect()}
    assert got == expected


def test_similarity_join_without_broadcasts(spark):
    rng = random.Random(3)
    left = sorted({"".join(rng.choice("ab c") for _ in range(rng.randint(2, 9))) for _ in range(80)})
    right = sorted({"".join(rng.choice("abc ") for _ in range(rng.randint(2, 9))) for _ in range(80)})
    a = spark.createDataFrame([(s,) for s in left], "s string")
    b = spark.createDataFrame([(s,) for s in right], "s string")
    expected = {(x, y): score_of(x, y) for x in left for y in right if score_of(x, y) >= 85}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {(r.a, r.b): r.score for r in similar_pairs(a, b, 85).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == expected


def test_similarity_join_in_many_pieces_and_with_long_names(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PIECE_NAMES", 7)
    rng = random.Random(5)
    names = {"".join(rng.choice("abé") for _ in range(rng.randint(3, 7))) for _ in range(90)}
    for length in (64, 65, 130, 131):  # longer than one word of bits
        base = "".join(rng.choice("abcdefgh 😀") for _ in range(length))
        for edits in (0, 3, 8, 12, 40):
            letters = list(base)
            for _ in range(edits):
                letters[rng.randrange(length)] = rng.choice("abcdefgh")
            names.add("".join(letters))
    left, right = sorted(names)[::2] + [None, ""], sorted(names)
    a, b = (spark.createDataFrame([(s,) for s in side], "s string") for side in (left, right))
    rows = similar_pairs(a, b, 85).collect()
    expected = {(x, y): score_of(x, y) for x in left if x for y in right if score_of(x, y) >= 85}
    assert {(r.a, r.b): r.score for r in rows} == expected and len(rows) == len(expected)
    pairs = [(r.a, r.b) for r in similar_pairs(b, None, 85).collect()]
    assert sorted(pairs) == [(x, y) for x in right for y in right if x < y and score_of(x, y) >= 85]


def test_best_matches_leave_out_the_other_pairs(spark):
    """Every name resembles every other. Then a name has few pairs, and its best one is among them."""
    names = [f"acme branch office {n:03}" for n in range(150)]
    feed = spark.createDataFrame([(name,) for name in names[::2]] + [("acme branch office",), (None,)], "s string")
    known = spark.createDataFrame([(name, -n) for n, name in enumerate(names[1::2])] + [(names[1], 3), ("", 1)], "b string, id long")
    rows = [(r.a, r.b, r.score) for r in closest_pairs(feed, known, 85).collect()]
    order = {name: -n for n, name in enumerate(names[1::2])}
    best = {a: min((-score_of(a, b), order[b], b) for b in order) for a in names[::2] + ["acme branch office"]}
    assert sorted(rows) == sorted((a, b, -score) for a, (score, _, b) in best.items())


def test_known_names_are_settled_before_the_comparison(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PIECE_NAMES", 1)
    long = "".join(chr(97 + i % 26) for i in range(120))
    known = spark.createDataFrame([("acme tools", "1"), ("acme tool", "0"), (long, "3"), (long + "x", "2")], "b string, id string")
    feed = spark.createDataFrame([("acme tools",), (long,)], "a string")
    rows = sorted((r.a, r.b, r.score) for r in closest_pairs(feed, known, 85).collect())
    # Another long name can score 100 too, so both are left to the caller's choice by id.
    assert rows == sorted([("acme tools", "acme tools", 100), (long, long, 100), (long, long + "x", 100)])
    assert closest_pairs(feed, known, 101).count() == 0


def test_rows_without_a_name_to_look_up_are_spread(spark):
    """Most listings have an exact match, and the fuzzy lookup must not bring them all to one task."""
    feed = spark.range(400).selectExpr("id", "if(id % 2 = 0, cast(null as string), ' ') company_name")
    keys = feed.select(matching._spread_key(F.col("company_name"), feed.columns).alias("key"))
    parts = keys.repartition(4, "key").groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 4 and max(r[1] for r in parts) < 200
    assert keys.where("key not like ' %'").count() == 0


def test_listings_are_not_sorted_to_receive_their_matches(spark):
    """Sorting whole listings spills them to disk once the matches are too many to be broadcast."""
    feed = spark.createDataFrame([("Acme Corp", "x", "old"), ("acme  corp", "y", None), (None, "z", "old")], "company_name string, title string, company_id string")
    companies = spark.createDataFrame([("7", "ACME Corp"), ("8", "Other")], "company_id string, name string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        matched = matching.match_feed(feed, companies)
        top = matched._jdf.queryExecution().sparkPlan().toString().split("Join", 1)[0]
        rows = sorted((r.title, r.company_id, r.match_score) for r in matched.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert top.endswith("ShuffledHash")
    assert rows == [("x", "7", 100), ("y", "7", 100), ("z", None, None)]


def test_listings_are_matched_with_two_scans(spark, scratch_dir):
    """One scan finds the names, which are compared at once; the other gives the rows that receive the matches."""
    names = ["Acme Corp", "acme  corp", "Zebra", "Zebra", None, " "]
    spark.createDataFrame([(n, "x") for n in names], "company_name string, title string").write.parquet(f"{scratch_dir}/feed")
    feed = spark.read.parquet(f"{scratch_dir}/feed")
    companies = spark.createDataFrame([("7", "ACME Corp"), ("8", None)], "company_id string, name string")
    matched = matching.match_feed(feed, companies)
    assert matched._jdf.queryExecution().optimizedPlan().toString().count("Relation [company_name#") == 1
    assert sorted(str(r.company_id) for r in matched.collect()) == ["7", "7", "None", "None", "None", "None"]
    closest = sorted(tuple(r) for r in matching.closest_companies(feed, companies).collect())
    assert closest == [("acme corp", "7", "ACME Corp", 100), ("zebra", None, None, None)]
