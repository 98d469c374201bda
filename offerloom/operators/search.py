"""Batch evaluation of logged searches without a cross join of keywords and deals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    position,
    sequence,
    size,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from offerloom.functions.text import truncate, null_to_empty, word_set
from offerloom.operators.catalog import SCRAPE_ORDER
from offerloom.operators.joins import can_broadcast, lookup_join
from offerloom.operators.ranking import collect_top_k, top_k
from offerloom.operators.storefront import with_search_texts
from offerloom.session import materialize, ensure_parallelism

PAGE_SIZE = 20
_PREFIX_LENGTH = 3  # Number of leading characters used to index keywords
# The product of these two values bounds the index size, regardless of the number of keywords.
_HEAD_BUCKETS, _LENGTH_CLASSES = 16_384, 64


def find_substring_matches(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Join each row of ``texts`` to every ``keyword`` its ``text`` contains. Both inputs must be deduplicated.

    Each position in a text is looked up in a prefix index of keyword lengths, and substrings of
    those lengths are then joined to the keywords. Both steps are equi-joins, so the cost per text
    depends on its length rather than the number of keywords. If the keywords are too large to
    broadcast, substrings are shuffled as hash pairs and only matches are joined back to their text.
    """
    substrings = _candidate_keywords(texts, keywords)
    if can_broadcast(keywords):
        return substrings.join(broadcast(keywords), "keyword", "left_semi")
    text_hash = xxhash64("text").alias("text_hash")
    substring_hash = xxhash64("keyword").alias("piece_hash")
    # Both sides read directly from a shuffle, so AQE can split partitions skewed by a common substring.
    hashed_keywords = keywords.select("keyword", substring_hash).hint("merge")
    hash_matches = substrings.select(text_hash, substring_hash).join(
        hashed_keywords, "piece_hash"
    )
    matched_texts = hash_matches.join(
        texts.select("*", text_hash).hint("merge"), "text_hash"
    )
    return matched_texts.where(col("text").contains(col("keyword"))).select(
        "keyword", *texts.columns
    )


def _candidate_keywords(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Explode each text into the distinct substrings, as ``keyword``, that match the prefix and length index."""

    def hash_bucket(prefix: Column) -> Column:
        return pmod(F.hash(prefix), lit(_HEAD_BUCKETS)).alias("bucket")

    keyword_len = F.length("keyword")
    index = keywords.groupBy(
        hash_bucket(truncate(col("keyword"), _PREFIX_LENGTH)),
        keyword_len % _LENGTH_CLASSES,
    ).agg(F.min(keyword_len).alias("shortest"), F.max(keyword_len).alias("longest"))
    text = col("text")
    start = col("start")
    remaining = col("room")
    length = col("length")
    # A keyword shorter than _PREFIX_LENGTH is its own prefix. The empty keyword is checked once per text.
    prefix_lengths = sequence(
        (start > 1).cast("int"), least(lit(_PREFIX_LENGTH), remaining)
    )
    remaining_lengths = sequence(F.length(text), least(F.length(text), lit(1)))
    return (
        texts.select("*", posexplode(remaining_lengths).alias("skipped", "room"))
        .withColumn("start", col("skipped") + 1)
        .withColumn("head_length", explode(prefix_lengths))
        .withColumn("bucket", hash_bucket(substr(text, start, col("head_length"))))
        .join(broadcast(index), "bucket")
        .where(col("shortest") <= remaining)
        .withColumn(
            "length",
            explode(
                sequence("shortest", least("longest", remaining), lit(_LENGTH_CLASSES))
            ),
        )
        .withColumn("keyword", substr(text, start, length))
        .where(
            (least(length, lit(_PREFIX_LENGTH)) == col("head_length"))
            & (position(col("keyword"), text) == start)
        )
        .select(*texts.columns, "keyword")
    )


def first_result_pages(
    requests: DataFrame, deals: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first ``page_size`` matches for each searched keyword, in scrape order."""
    fields = [*SCRAPE_ORDER, "product_name"]
    search_texts = array_distinct(array("name_text", "description_text"))
    deal_texts = with_search_texts(deals).select(
        explode(search_texts).alias("text"), *fields
    )
    shortlists = materialize(
        collect_top_k(deal_texts, ["text"], SCRAPE_ORDER, page_size, fields)
    )

    texts = ensure_parallelism(
        shortlists.select(
            "text", *(col("shortlist")[0][name].alias(name) for name in SCRAPE_ORDER)
        )
    )
    # Each deal has at most two texts, so the earliest 2 * page_size texts always cover the first page.
    earliest = top_k(
        find_substring_matches(texts, _distinct_keywords(requests)),
        ["keyword"],
        SCRAPE_ORDER,
        2 * page_size,
    )
    results = lookup_join(
        materialize(earliest.select("keyword", "text")), shortlists, ["text"]
    )
    page = top_k(
        results.select("keyword", inline("shortlist")).distinct(),
        ["keyword"],
        SCRAPE_ORDER,
        page_size,
        "result_no",
    )
    return page.select("keyword", "result_no", "id", "product_name")


def replay_searches(requests: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute ``hit_count`` and ``lowest_price`` for each request, given its keyword and filters."""
    facets = ["retailer", "category"]
    aggs = [
        F.sum("hit_count").alias("hit_count"),
        F.min("lowest_price").alias("lowest_price"),
    ]
    deal_stats = materialize(
        with_search_texts(deals)
        .groupBy("name_text", "description_text", *facets)
        .agg(
            count("*").alias("hit_count"),
            F.min(when(col("price") > 0, col("price"))).alias("lowest_price"),
        )
    )
    texts = materialize(
        deal_stats.select(
            explode(array("name_text", "description_text")).alias("text")
        ).distinct()
    )
    # The collected lists are bounded: a text cannot match more keywords than it has substrings.
    keywords_by_text = materialize(
        find_substring_matches(ensure_parallelism(texts), _distinct_keywords(requests))
        .groupBy("text")
        .agg(collect_list("keyword").alias("found"))
    )

    def join_keywords(df: DataFrame, text_col: str) -> DataFrame:
        return lookup_join(
            df, keywords_by_text.withColumnRenamed("text", text_col), [text_col]
        ).withColumn("keyword", explode("found"))

    by_description = join_keywords(
        deal_stats.groupBy("description_text", *facets).agg(*aggs), "description_text"
    )
    by_name_only = join_keywords(ensure_parallelism(deal_stats), "name_text").where(
        ~col("description_text").contains(col("keyword"))
    )
    results = (
        by_description.unionByName(by_name_only.drop("name_text"))
        .groupBy("keyword", *facets)
        .agg(*aggs)
    )
    for facet in facets:
        # Count each deal under its facet value and under "", which means no filter.
        results = results.withColumn(
            facet, explode(array_distinct(array(null_to_empty(col(facet)), lit(""))))
        )

    searches = requests.select(
        "request_id",
        _normalized_keyword(),
        *(null_to_empty(col(name)).alias(name) for name in facets),
    ).distinct()
    joined = lookup_join(
        searches,
        results.groupBy("keyword", *facets).agg(*aggs),
        ["keyword", *facets],
        "left",
    )
    return joined.select(
        "request_id", zeroifnull("hit_count").alias("hit_count"), "lowest_price"
    )


def find_frequent_terms(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return exact counts of terms that occur in at least ``min_share`` of requests, ignoring requests with no words."""
    queries = (
        requests.select("request_id", "query_text")
        .distinct()
        .groupBy("query_text")
        .count()
    )
    tokenized = queries.withColumn("words", word_set(col("query_text"))).where(
        size("words") > 0
    )
    terms = (
        tokenized.withColumn("term", explode("words"))
        .groupBy("term")
        .agg(F.sum("count").alias("request_count"))
    )
    return terms.where(
        col("request_count") / tokenized.agg(F.sum("count")).scalar() >= min_share
    )


def _normalized_keyword() -> Column:
    return lower(null_to_empty(col("query_text"))).alias("keyword")


def _distinct_keywords(requests: DataFrame) -> DataFrame:
    return materialize(requests.select(_normalized_keyword()).distinct())
