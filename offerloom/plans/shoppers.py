"""Clickstream analytics and rule-based recommendation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from offerloom.operators import browsing, feedback, recommend
from offerloom.operators.joins import lookup_join
from offerloom.operators.neighbours import find_audience_neighbours
from offerloom.operators.recommend import LIST_LENGTH
from offerloom.plans.common import (
    DEFAULT_AS_OF,
    DEFAULT_CUTOFF,
    load_affinity,
    deals_of,
    timestamp_literal,
    open_existing_store,
    resolve_output_folder,
    save,
    load_snapshot,
)
from offerloom.session import materialize
from offerloom.sources.inputs import read_table
from offerloom.sources.store import recommendation_table


def user_affinity(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute category affinity per user and write it to ``affinity``, optimised for lookup by user."""
    folder = resolve_output_folder(spark, output, "user_affinity")
    return save(
        load_affinity(spark, tables).drop("total"),
        folder,
        "affinity",
        lookup_by="user_id",
    )


def recommend_deals(
    spark: SparkSession, tables: str, output: str | None = None, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Write the top ``k`` current deals for each user with browsing history to ``recommendations``."""
    candidate_pools = recommend.top_discounts_by_category(
        _load_candidates(spark, tables), k
    )
    ranked_deals = materialize(
        recommend.recommend_by_interest(
            load_affinity(spark, tables), candidate_pools, k
        )
    )
    folder = resolve_output_folder(spark, output, "recommend_deals")
    save(
        recommend.to_recommendations(ranked_deals, current_timestamp()),
        folder,
        "recommendations",
    )
    return ranked_deals


def cold_start(spark: SparkSession, tables: str, *, k: int = LIST_LENGTH) -> DataFrame:
    """Recommend deals to shoppers with no browsing history by saved query, falling back to the largest discounts."""
    cold_start_shoppers = recommend.get_cold_start_shoppers(
        read_table(spark, tables, "shoppers"), load_affinity(spark, tables)
    )
    return recommend.recommend_by_saved_query(
        cold_start_shoppers, _load_candidates(spark, tables), k
    )


def preference_feed(
    spark: SparkSession, tables: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Personalise the home feed by each shopper's preferred categories and budget."""
    return recommend.recommend_by_preferences(
        read_table(spark, tables, "shoppers"), _load_candidates(spark, tables), k
    )


def recommendation_refresh(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    k: int = LIST_LENGTH,
    clock: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate recommendations for all users, with or without history, and upsert them into the ``store``.

    Upserted rows are timestamped with ``clock``. Existing (user, deal) pairs keep their recommendation id.
    """
    table = recommendation_table(
        spark, f"{resolve_output_folder(spark, output, 'recommendation_refresh')}/store"
    )
    table.create()
    table.seed(read_table(spark, tables, "recommended_deals"))
    affinity = materialize(load_affinity(spark, tables))
    candidates = materialize(_load_candidates(spark, tables))
    new_recommendations = materialize(
        recommend.recommend_for_all_users(
            read_table(spark, tables, "shoppers"), affinity, candidates, k
        )
    )
    return table.upsert(
        recommend.build_upsert_rows(
            table.read(), new_recommendations, timestamp_literal(clock)
        )
    ).read()


def user_recommendations_lookup(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    store: str | None = None,
) -> DataFrame:
    """Rank each user's stored recommendations, join their deals and write ``serving`` for lookup by user.

    ``store`` is the location of a live store to read instead of the two input tables.
    """
    recommendations = (
        open_existing_store(spark, store).recommendations.read()
        if store
        else read_table(spark, tables, "recommended_deals")
    )
    serving_lists = recommend.build_serving_lists(
        recommendations, deals_of(spark, tables, store)
    )
    return save(
        serving_lists,
        resolve_output_folder(spark, output, "user_recommendations_lookup"),
        "serving",
        lookup_by="user_id",
    )


def recommend_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Measure per day how many stored recommendations were clicked or purchased within a week."""
    return feedback.daily_accuracy(
        read_table(spark, tables, "recommended_deals"), _load_events(spark, tables)
    )


def recommend_backtest(
    spark: SparkSession, tables: str, *, cut: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Generate recommendations from data before the cutoff ``cut`` and evaluate them against subsequent events."""
    return feedback.backtest(
        _load_events(spark, tables),
        load_snapshot(spark, tables),
        timestamp_literal(cut),
    )


def deal_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the view, click and purchase conversion funnel by retailer and discount band."""
    return browsing.discount_funnel(
        _load_events(spark, tables), load_snapshot(spark, tables)
    )


def search_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Attribute each purchase to the user's latest search in the preceding hour and add the deal price."""
    purchases = browsing.attribute_purchases_to_searches(
        _load_events(spark, tables), read_table(spark, tables, "search_requests")
    )
    purchases_with_price = lookup_join(
        purchases,
        read_table(spark, tables, "deals").select("deal_id", "price"),
        ["deal_id"],
        "left",
    )
    return purchases_with_price.select(*purchases.columns, "price")


def also_viewed(spark: SparkSession, tables: str, *, k: int = 5) -> DataFrame:
    """For each listing, find the ``k`` most similar listings by audience overlap."""
    return find_audience_neighbours(
        _load_events(spark, tables), load_snapshot(spark, tables), k
    )


def listing_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Score listings with PageRank over view transitions, as a popularity signal for recommendations."""
    return browsing.rank_listings(
        _load_events(spark, tables), load_snapshot(spark, tables)
    )


def approx_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate daily and weekly distinct users per category."""
    return browsing.estimate_category_reach(
        _load_events(spark, tables), load_snapshot(spark, tables)
    )


def _load_events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "deal_events")


def _load_candidates(spark: SparkSession, tables: str) -> DataFrame:
    return recommend.get_current_candidates(load_snapshot(spark, tables))
