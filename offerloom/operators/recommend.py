"""Exact top-k recommendations without scoring every user-deal pair.

Each recommender groups candidates into *pools* so that a user's top deals are guaranteed to be
among the top entries of that user's pools. Users are then joined to per-pool shortlists instead
of the full candidate set. Candidates use the schema returned by :func:`get_current_candidates`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_prepend,
    bit_get,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from offerloom.functions.text import word_set
from offerloom.operators.catalog import get_latest_deals, filter_priced_deals
from offerloom.operators.joins import tiled_join, lookup_join
from offerloom.operators.ordered import number_rows
from offerloom.operators.ranking import get_latest_rows, collect_top_k, top_k
from offerloom.schemas import FEED_THRESHOLD
from offerloom.session import materialize, ensure_parallelism

LIST_LENGTH = 10
ANY_CATEGORY = "*"  # Key of the global pool, which contains all candidates

_MAX_POOLED_WORDS = (
    4  # Each query gets one pool per subset of its N most frequent words
)


def get_current_candidates(deals: DataFrame) -> DataFrame:
    """Return each listing's latest deal if it has a price, keyed by ``deal_id``. A null ``pct`` becomes 0."""
    return filter_priced_deals(get_latest_deals(deals)).select(
        col("id").alias("deal_id"),
        "product_url",
        "product_name",
        "category",
        "price",
        zeroifnull("pct").alias("pct"),
    )


def recommendation_score(affinity: Column, pct: Column) -> Column:
    """Score a deal by category affinity and discount, weighted equally."""
    return 0.5 * affinity + 0.5 * pct / 100


def score_points(weight: Column, total: Column, pct: Column) -> Column:
    """Return :func:`recommendation_score` scaled by ``200 * total`` to an integer, so ties compare exactly."""
    return 100 * weight + pct * total


def to_recommendations(
    df: DataFrame, timestamp: Column, recommendation_id: Column | None = None
) -> DataFrame:
    """Map scored rows to the store's five-column schema. The id defaults to ``user_id:deal_id``."""
    if recommendation_id is None:
        recommendation_id = concat_ws(":", "user_id", "deal_id")
    return df.select(
        recommendation_id.alias("recommendation_id"),
        "user_id",
        "deal_id",
        "recommendation_score",
        timestamp.alias("recommendation_timestamp"),
    )


def category_pool(category: Column) -> Column:
    """Return a category's pool key, prefixed so it cannot collide with ``ANY_CATEGORY``."""
    return concat(lit("="), category)


def _explode_category_pools(candidates: DataFrame) -> DataFrame:
    pools = array_compact(array(lit(ANY_CATEGORY), category_pool(col("category"))))
    return candidates.withColumn("pool", explode(pools))


def top_discounts_by_category(
    candidates: DataFrame, k: int = LIST_LENGTH, id_cols: Sequence[str] = ("deal_id",)
) -> DataFrame:
    """Return the top ``k`` discounts per category and overall, breaking ties by ``id_cols``."""
    order_by = [desc("pct"), *id_cols]
    fields = [*id_cols, "pct"]
    return materialize(
        collect_top_k(
            _explode_category_pools(candidates), ["pool"], order_by, k, fields
        )
    )


def recommend_by_interest(
    affinity: DataFrame,
    pools: DataFrame,
    k: int = LIST_LENGTH,
    id_cols: Sequence[str] = ("deal_id",),
) -> DataFrame:
    """Return each user's top ``k`` candidates by category affinity and discount.

    ``pools`` comes from :func:`top_discounts_by_category`. It is sufficient because the score
    increases with the discount within a category, and a deal outside the user's categories can only
    qualify if it is among the top discounts overall. The last entry of any full pool gives a lower
    bound on the score, so deals below it are pruned before ranking.
    """
    weight = col("weight")
    total = col("total")
    pct = col("pct")
    user_window = Window.partitionBy("user_id")
    user_pool = struct(category_pool(col("category")).alias("pool"), weight)
    global_pool = struct(
        lit(ANY_CATEGORY).alias("pool"), lit(0).cast("long").alias("weight")
    )
    is_first = row_number().over(user_window.orderBy("category")) == 1
    users = affinity.withColumn(
        "pools",
        when(is_first, array(user_pool, global_pool)).otherwise(array(user_pool)),
    )
    points, kth_points = (
        score_points(weight, total, discount)
        for discount in (pct, get("shortlist", k - 1)["pct"])
    )
    user_candidates = (
        lookup_join(users.select("user_id", total, inline("pools")), pools, ["pool"])
        .withColumn("floor", F.max(kth_points).over(user_window))
        .select("user_id", total, weight, "floor", inline("shortlist"))
        .where(points >= zeroifnull("floor"))
        .groupBy("user_id", total, *id_cols, pct)
        .agg(F.max(weight).alias("weight"))
    )
    ranked = top_k(user_candidates, ["user_id"], [points.desc(), *id_cols], k)
    return ranked.select(
        "user_id",
        "rank_no",
        *id_cols,
        recommendation_score(weight / total, pct).alias("recommendation_score"),
    )


def recommend_by_preferences(
    shoppers: DataFrame,
    candidates: DataFrame,
    k: int = LIST_LENGTH,
    threshold: int = FEED_THRESHOLD,
) -> DataFrame:
    """Return each shopper's top ``k`` discounts within their preferred categories and ``max_price``.

    Each pool is pruned to the deals that make the top ``k`` for some budget: those with fewer than
    ``k`` higher-ranked deals at the same or a lower price. This leaves at most ``k`` deals per
    integer discount percentage.
    """
    feed_deals = _explode_category_pools(candidates.where(col("pct") >= threshold))
    entry = struct((-col("pct")).alias("depth"), "price", "deal_id", "category")
    ranked = top_k(feed_deals, ["pool", "pct"], ["price", "deal_id"], k).groupBy("pool")

    def append_if_eligible(acc: Column, deal: Column) -> Column:
        dominating_count = size(
            F.filter(acc, lambda other: other["price"] <= deal["price"])
        )
        return when(dominating_count < k, concat(acc, array(deal))).otherwise(acc)

    pools = ranked.agg(sort_array(collect_list(entry)).alias("deals")).withColumn(
        "deals", aggregate("deals", F.slice("deals", 1, 0), append_if_eligible)
    )
    preferences = shoppers.select(
        "user_id",
        "max_price",
        explode_outer(array_distinct(array_compact("preferred_categories"))).alias(
            "wish"
        ),
    ).select(
        "user_id",
        "max_price",
        coalesce(category_pool(col("wish")), lit(ANY_CATEGORY)).alias("pool"),
    )
    affordable = F.filter(
        "deals",
        lambda deal: col("max_price").isNull() | (deal["price"] <= col("max_price")),
    )
    user_candidates = lookup_join(preferences, pools, ["pool"]).select(
        "user_id", inline(F.slice(affordable, 1, k))
    )
    return top_k(user_candidates, ["user_id"], ["depth", "price", "deal_id"], k).select(
        "user_id",
        "rank_no",
        "deal_id",
        "category",
        "price",
        (-col("depth")).alias("pct"),
    )


def recommend_by_saved_query(
    shoppers: DataFrame, candidates: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each shopper's top ``k`` candidates by word overlap with their saved query, then by discount.

    A word like "air" appears in a large share of product names, so a query's most frequent words
    are not used as join keys. Instead, each subset of those words defines a pool of the candidates
    that contain it. Candidates outside a pool's top ``k`` can be pruned from it, since ``k`` others
    outrank them. The remaining, rarer words of a long query are joined directly. Identical queries
    are evaluated once.
    """
    order_by = [desc("pct"), "deal_id"]
    fields = ["deal_id", "pct", "words"]
    offers = materialize(
        candidates.select(
            "deal_id", "pct", word_set(col("product_name")).alias("words")
        )
    )
    user_queries = materialize(
        shoppers.select("user_id", word_set(col("saved_query")).alias("query"))
    )
    offer_words = offers.withColumn("word", explode("words"))
    queries = materialize(
        _split_by_frequency(
            user_queries.select("query").distinct(), offer_words.groupBy("word").count()
        )
    )

    query_pools = queries.select(
        "query", explode(_subsets(col("common"))).alias("pool")
    )
    pool_members = _explode_word_pools(
        ensure_parallelism(offers), materialize(query_pools.select("pool").distinct())
    )
    pools = collect_top_k(pool_members, ["pool"], order_by, k, fields)
    query_candidates = lookup_join(query_pools, pools, ["pool"]).select(
        "query", inline("shortlist")
    )

    rare_words = queries.select("query", explode("rare").alias("word"))
    overlap = size(array_intersect("query", "words"))
    if not rare_words.isEmpty():
        postings = lookup_join(
            offer_words, rare_words.select("word").distinct(), ["word"], "left_semi"
        )
        rare_matches = top_k(
            tiled_join(rare_words, postings, ["word"]),
            ["query", "word"],
            [overlap.desc(), *order_by],
            k,
        )
        query_candidates = query_candidates.unionByName(
            rare_matches.select(*query_candidates.columns)
        )

    scored = query_candidates.select(
        "query", "deal_id", overlap.alias("shared_words"), "pct"
    ).distinct()
    results = collect_top_k(
        scored, ["query"], [desc("shared_words"), *order_by], k, scored.columns[1:]
    )
    ranked = lookup_join(user_queries, results, ["query"]).select(
        "user_id", posexplode("shortlist").alias("index", "entry")
    )
    return ranked.select("user_id", (col("index") + 1).alias("rank_no"), "entry.*")


def _split_by_frequency(queries: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Split each query into sorted ``common`` words and ``rare`` words, dropping those not in any product name."""
    words = lookup_join(
        queries.withColumn("word", explode_outer("query")),
        frequencies,
        ["word"],
        "left",
    )
    frequency_rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("count"), "word")
    )
    is_common = when(col("count").isNotNull(), col("place") <= _MAX_POOLED_WORDS)
    return (
        words.withColumn("place", frequency_rank)
        .groupBy("query")
        .agg(
            sort_array(collect_list(when(is_common, col("word")))).alias("common"),
            collect_list(when(~is_common, col("word"))).alias("rare"),
        )
    )


def _subsets(words: Column) -> Column:
    bitmasks = sequence(lit(0), F.pow(2, size(words)).cast("int") - 1)
    return transform(
        bitmasks,
        lambda mask: F.filter(words, lambda _, index: bit_get(mask, index) == 1),
    )


def _explode_word_pools(offers: DataFrame, query_pools: DataFrame) -> DataFrame:
    """Emit one row per offer and subset of its words in ``query_pools``, pruning other subsets at each step."""
    pool_members = offers.withColumns(
        {"pool": F.slice("words", 1, 0), "unused": col("words")}
    )
    is_complete = col("word").isNull()
    for _ in range(_MAX_POOLED_WORDS):
        exploded = pool_members.select(
            "*", posexplode(array_prepend("unused", None)).alias("index", "word")
        )
        extended = exploded.select(
            *offers.columns,
            when(is_complete, col("pool"))
            .otherwise(concat("pool", array("word")))
            .alias("pool"),
            F.slice(
                "unused",
                col("index") + 1,
                when(is_complete, 0).otherwise(size("unused")),
            ).alias("unused"),
        )
        pool_members = lookup_join(extended, query_pools, ["pool"], "left_semi")
    return pool_members


def get_cold_start_shoppers(shoppers: DataFrame, affinity: DataFrame) -> DataFrame:
    """Return shoppers with no category affinity from their browsing history."""
    return shoppers.join(affinity.select("user_id").distinct(), "user_id", "left_anti")


def recommend_for_all_users(
    shoppers: DataFrame,
    affinity: DataFrame,
    candidates: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return scored deals for all users by category affinity, falling back to the saved query for cold-start users."""
    warm = recommend_by_interest(affinity, top_discounts_by_category(candidates, k), k)
    cold = recommend_by_saved_query(
        get_cold_start_shoppers(shoppers, affinity), candidates, k
    )
    cold = cold.withColumn(
        "recommendation_score", recommendation_score(lit(0), col("pct"))
    )
    return warm.unionByName(cold.select(*warm.columns))


def build_upsert_rows(
    target: DataFrame, source: DataFrame, timestamp: Column
) -> DataFrame:
    """Return the new and changed ``source`` rows to upsert into ``target``. Existing user-deal pairs keep their ids."""
    keys = ["user_id", "deal_id"]
    source = to_recommendations(source, timestamp)
    values = struct("recommendation_score", "recommendation_timestamp")
    matched = lookup_join(
        target.select("recommendation_id", *keys, values.alias("old")),
        source.drop("recommendation_id"),
        keys,
    )
    inserts = source.join(target.select(*keys).distinct(), keys, "left_anti")
    return matched.where(values != col("old")).drop("old").unionByName(inserts)


def get_latest_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return the latest recommendation for each user-deal pair."""
    keys = ["user_id", "deal_id"]
    return get_latest_rows(
        recommendations.dropna(subset=keys),
        keys,
        ["recommendation_timestamp", "recommendation_id"],
    )


def with_deal_details(
    recommendations: DataFrame, deals: DataFrame, *, origin: DataFrame | None = None
) -> DataFrame:
    """Enrich recommendations with the current details from ``deals`` and a ``deal_found`` flag.

    ``origin`` is the table the recommendations were selected from; see :func:`lookup_join`.
    """
    detail_cols = ["item", "retailer", "price", "discount", "url"]
    deal_details = deals.select("deal_id", lit(True).alias("deal_found"), *detail_cols)
    enriched = lookup_join(
        recommendations, deal_details, ["deal_id"], "left", origin=origin
    )
    other_cols = recommendations.drop("user_id", "deal_id").columns
    return enriched.fillna({"deal_found": False}).select(
        "user_id", "deal_id", *other_cols, "deal_found", *detail_cols
    )


def build_serving_lists(recommendations: DataFrame, deals: DataFrame) -> DataFrame:
    """Keep the latest recommendation per user-deal pair, rank by score per user and add deal details."""
    order_by = [desc("recommendation_score"), "deal_id"]
    ranked = number_rows(
        get_latest_recommendations(recommendations), ["user_id"], order_by, "rank_no"
    )
    serving_rows = ranked.select(
        "user_id", "deal_id", "rank_no", "recommendation_id", "recommendation_score"
    )
    return with_deal_details(serving_rows, deals)
