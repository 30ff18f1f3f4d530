"""Fuzzy company and industry matching, the matcher's documented purpose.

Names are normalized (lower case, white space stripped and collapsed) and scored by the LCS
ratio; a match needs the threshold score (85 by default). Matching runs on distinct normalized
names only: the feed is reduced to its distinct names before the similarity join, and results
are joined back to the listings afterwards, so a name carried by millions of listings is scored
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions.text import normalize_name
from feedsmith.operators.columns import quoted
from feedsmith.operators.components import connected_components
from feedsmith.operators.joins import key_join
from feedsmith.operators.similarity import closest_pairs, similar_pairs
from feedsmith.plans.common import MATCH_THRESHOLD, RUN_TS
from feedsmith.plans.enrichment import enrich_feed
from feedsmith.sources.tables import read_table

CLUSTER_THRESHOLD = 90


def _normalized_companies(companies: DataFrame) -> DataFrame:
    return companies.select("company_id", "name", normalize_name("name").alias("b")).filter(F.col("b").isNotNull())


def company_pairs(feed: DataFrame, companies: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """(name_norm, company_id, score) for every distinct normalized feed name and company
    scoring at least ``threshold``."""
    names = feed.select(normalize_name("company_name").alias("name_norm"))
    normalized = _normalized_companies(companies).select("company_id", "b")
    pairs = similar_pairs(names, normalized.select("b"), threshold)
    return key_join(pairs, normalized, "b", "inner", null_safe=False).select(F.col("a").alias("name_norm"), "company_id", "score")


def best_match(pairs: DataFrame, key: str, id_column: str, extra: list[str]) -> DataFrame:
    """Per ``key``: the highest score, ties to the smallest id (aggregated, not windowed)."""
    ordering = F.struct((-F.col("score")).alias("_s"), F.col(id_column))
    chosen = pairs.groupBy(key).agg(F.min_by(F.struct(id_column, "score", *extra), ordering).alias("_m"))
    return chosen.select(key, F.col(f"_m.{id_column}").alias(id_column), *[F.col(f"_m.{c}").alias(c) for c in extra], F.col("_m.score").alias("score"))


def _closest(names: DataFrame, known: DataFrame, id_column: str, threshold: int) -> tuple[DataFrame, DataFrame]:
    """Per string of ``names`` (one column) the best match among ``known`` (b, matched_name and the id):
    a, the id, matched_name and score. Names without a match are left out. The second table holds only the
    names with a match (a, perhaps repeated), which are known before the best match is."""
    # Rows of one name score alike, so only that with the smallest id can win.
    first = F.min_by(F.struct(id_column, "matched_name"), F.struct(id_column)).alias("_k")
    known = known.groupBy("b").agg(first).select("b", f"_k.{id_column}", "_k.matched_name")
    pairs = closest_pairs(names, known.select("b", id_column), threshold)
    best = best_match(key_join(pairs, known, "b", "inner", null_safe=False), "a", id_column, ["matched_name"])
    return best, pairs.select("a")


def _spread_key(names: Column, columns: list[str]) -> Column:
    """Normalized names as a join key. Rows without a name get keys that no name equals (names don't begin
    with a space), since a join would bring all null keys to one task."""
    row = F.xxhash64(*[quoted(c) for c in columns]).cast("string")
    return F.coalesce(normalize_name(names), F.concat(F.lit(" "), row))


def _with_matches(rows: DataFrame, best: DataFrame) -> DataFrame:
    """Add to every row the match of its name (``_fs_norm``, once in ``best``). The matches are few and short, so
    they are hashed; to merge them in order, Spark would sort whole listings and spill them to disk."""
    return key_join(rows, best.hint("shuffle_hash"), "_fs_norm", "left", null_safe=False)


def closest_companies(feed: DataFrame, companies: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """One row per distinct non-empty normalized feed name: the closest company at or above
    ``threshold`` (company_id, matched_name as stored, score), all null without one."""
    names = feed.select(normalize_name("company_name").alias("name_norm")).filter(F.col("name_norm").isNotNull()).distinct()
    known = _normalized_companies(companies).withColumnRenamed("name", "matched_name")
    best, paired = _closest(names, known, "company_id", threshold)
    best = best.select(F.col("a").alias("name_norm"), "company_id", "matched_name", "score")
    # Names without a match are added as rows of their own. Callers that want matches only filter by the id; Spark
    # then drops this part of the plan, and the feed isn't read for its names again.
    missed = key_join(names, paired, [("name_norm", "a")], "left_anti", null_safe=False)
    nulls = [F.lit(None).cast(best.schema[c].dataType).alias(c) for c in ("company_id", "matched_name", "score")]
    return best.unionByName(missed.select("name_norm", *nulls))


def fuzzy_lookup(
    feed: DataFrame, lookup: DataFrame, feed_key: str, lookup_key: str, lookup_id: str, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Give each feed row the id of the lookup row whose normalized ``lookup_key`` is most
    similar to its normalized ``feed_key`` (score >= ``threshold``, ties to the smallest id),
    as ``matched_<lookup_id>``, with ``matched_name`` and ``match_score``; one output row per
    feed row."""
    names = feed.select(normalize_name(quoted(feed_key)).alias("a"))
    known = lookup.select(
        quoted(lookup_id).alias("_fs_id"), quoted(lookup_key).alias("matched_name"), normalize_name(quoted(lookup_key)).alias("b")
    ).filter(F.col("b").isNotNull())
    best = _closest(names, known, "_fs_id", threshold)[0].select(
        F.col("a").alias("_fs_norm"), F.col("_fs_id").alias(f"matched_{lookup_id}"), "matched_name", F.col("score").alias("match_score")
    )
    keyed = feed.withColumn("_fs_norm", _spread_key(quoted(feed_key), feed.columns))
    return _with_matches(keyed, best).drop("_fs_norm")


def match_feed(feed: DataFrame, companies: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Every listing with ``company_id`` replaced by its closest company's id (or null),
    plus ``matched_name`` and ``match_score``; one output row per listing."""
    best = closest_companies(feed, companies, threshold).filter(F.col("company_id").isNotNull())
    best = best.select(
        F.col("name_norm").alias("_fs_norm"), F.col("company_id").alias("_fs_match_id"),
        "matched_name", F.col("score").alias("match_score"),
    )
    keyed = feed.withColumn("_fs_norm", _spread_key(F.col("company_name"), feed.columns))
    joined = _with_matches(keyed, best)
    columns = [F.col("_fs_match_id").alias("company_id") if c == "company_id" else F.col(c) for c in feed.columns]
    if "company_id" not in feed.columns:
        columns.append(F.col("_fs_match_id").alias("company_id"))
    return joined.select(*columns, "matched_name", "match_score")


def enrich_with_fuzzy(feed: DataFrame, companies: DataFrame, industries: DataFrame, run_ts=RUN_TS, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Load-ready enrichment where listings without an exact company match take the closest
    company id; ``company_match`` says which lookup gave the id."""
    rows = enrich_feed(feed, companies, industries, run_ts).rows
    best = closest_companies(feed, companies, threshold).filter(F.col("company_id").isNotNull()).select(
        F.col("name_norm").alias("_fs_norm"), F.col("company_id").alias("_fs_fuzzy_id")
    )
    keyed = rows.withColumn("_fs_norm", _spread_key(F.when(F.col("company_id").isNull(), F.col("company_name")), rows.columns))
    joined = _with_matches(keyed, best)
    match = (
        F.when(F.col("company_id").isNotNull(), F.lit("exact"))
        .when(F.col("_fs_fuzzy_id").isNotNull(), F.lit("fuzzy"))
    )
    columns = [F.coalesce("company_id", "_fs_fuzzy_id").alias("company_id") if c == "company_id" else F.col(c) for c in rows.columns]
    return joined.select(*columns, match.alias("company_match"))


def unmatchable_names(feed: DataFrame, companies: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Normalized feed names no company scores ``threshold`` against, with their listing
    counts and raw spellings, as companies to create."""
    names = feed.select(normalize_name("company_name").alias("name_norm"))
    known = _normalized_companies(companies).select("b", F.col("b").alias("order"))
    matched = closest_pairs(names, known, threshold).select(F.col("a").alias("name_norm")).distinct()
    grouped = (
        feed.withColumn("name_norm", normalize_name("company_name"))
        .filter(F.col("name_norm").isNotNull())
        .groupBy("name_norm")
        .agg(F.count(F.lit(1)).alias("listing_rows"), F.sort_array(F.collect_set("company_name")).alias("spellings"))
    )
    return key_join(grouped, matched, "name_norm", "left_anti", null_safe=False)


def closest_industries(feed: DataFrame, industries: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """For each distinct non-null industry text with no exact lookup match, the closest known
    industry at or above ``threshold`` (industry_id, matched_name, score), else nulls."""
    texts = feed.select("industry").filter(F.col("industry").isNotNull()).distinct()
    misses = key_join(texts, industries.select(F.col("name").alias("industry")), "industry", "left_anti", null_safe=False)
    misses = misses.withColumn("a", normalize_name("industry"))
    known = industries.select(F.col("id").alias("industry_id"), F.col("name").alias("matched_name"), normalize_name("name").alias("b")).filter(F.col("b").isNotNull())
    best, _ = _closest(misses.select("a"), known, "industry_id", threshold)
    # One suggestion per normalized text; only a few raw texts share a normalized form.
    joined = key_join(misses, best, "a", "left", null_safe=False)
    return joined.select("industry", "industry_id", "matched_name", "score")


def posting_industry_suggestions_of(
    postings: DataFrame, loaded_ids: DataFrame, industries: DataFrame, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """For posting industry texts that the load's exact dictionary leaves without an id (among
    postings that survive the already-loaded exclusion), the closest known industry, with how
    many kept postings carry each text."""
    from feedsmith.plans.incremental import exclude_loaded

    kept = exclude_loaded(postings.select("job_ref", "industry"), loaded_ids)
    counts = kept.filter(F.col("industry").isNotNull()).groupBy("industry").agg(F.count(F.lit(1)).alias("postings"))
    suggestions = closest_industries(kept, industries, threshold)
    return key_join(suggestions, counts, "industry", "inner", null_safe=False)


def company_clusters(companies: DataFrame, threshold: int = CLUSTER_THRESHOLD) -> DataFrame:
    """Companies linked by near-identical names (score >= ``threshold``, chained transitively):
    cluster_id = the smallest company_id of the cluster, cluster_size = its companies."""
    normalized = companies.select("company_id", normalize_name("name").alias("norm"))
    named = normalized.filter(F.col("norm").isNotNull())
    nodes = named.groupBy("norm").agg(F.min("company_id").alias("label"))
    links = similar_pairs(named.select("norm"), None, threshold).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    labels = connected_components(nodes.withColumnRenamed("norm", "node"), links)
    labelled = key_join(normalized, labels.withColumnRenamed("node", "norm"), "norm", "left", null_safe=False)
    with_cluster = labelled.select("company_id", F.coalesce("label", "company_id").alias("cluster_id"))
    sizes = with_cluster.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return key_join(with_cluster, sizes, "cluster_id", "left", null_safe=False).select("company_id", "cluster_id", "cluster_size")


# ---- jobs over stored tables ------------------------------------------------------------------


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def fuzzy_company_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, companies = _read(spark, tables_dir, "listings", "companies")
    return closest_companies(listings, companies)


def company_name_similarity_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, companies = _read(spark, tables_dir, "listings", "companies")
    return company_pairs(listings, companies)


def approx_company_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates for quick matching. The exact join is fast enough that none has to be given up."""
    listings, companies = _read(spark, tables_dir, "listings", "companies")
    return company_pairs(listings, companies)


def match_company_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, companies = _read(spark, tables_dir, "listings", "companies")
    return match_feed(listings, companies)


def enrich_listing_feed_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, companies, industries = _read(spark, tables_dir, "listings", "companies", "industries")
    return enrich_with_fuzzy(listings, companies, industries)


def new_company_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, companies = _read(spark, tables_dir, "listings", "companies")
    return unmatchable_names(listings, companies)


def fuzzy_industry_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings, industries = _read(spark, tables_dir, "listings", "industries")
    return closest_industries(listings, industries)


def posting_industry_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    postings, loaded, industries = _read(spark, tables_dir, "postings", "loaded_ids", "industries")
    return posting_industry_suggestions_of(postings, loaded, industries)


def company_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    (companies,) = _read(spark, tables_dir, "companies")
    return company_clusters(companies)
