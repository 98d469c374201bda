"""Attribute shopper events to recommendations and evaluate recommendation quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, stack, when

from offerloom.functions.times import DAY, add_micros, utc_day
from offerloom.operators.browsing import (
    CLICK,
    EVENT_WEIGHTS,
    PURCHASE,
    category_affinity,
    is_event,
    with_deal_fields,
)
from offerloom.operators.catalog import filter_listed_deals
from offerloom.operators.joins import lookup_join
from offerloom.operators.ordered import next_non_null, sort_within_groups, running_total
from offerloom.operators.ranking import get_latest_rows
from offerloom.operators.recommend import (
    LIST_LENGTH,
    recommend_by_interest,
    get_current_candidates,
    top_discounts_by_category,
)
from offerloom.session import materialize

USER_DEAL_KEY = ("user_id", "deal_id")


def filter_shown_recommendations(recommendations: DataFrame) -> DataFrame:
    """Drop recommendations with a null user, deal or timestamp."""
    return recommendations.dropna(subset=[*USER_DEAL_KEY, "recommendation_timestamp"])


def attribute_events(
    recommendations: DataFrame,
    events: DataFrame,
    window_micros: int,
    dedup_order: Sequence[str] = (),
) -> DataFrame:
    """Compute ``event_count``, ``first_click`` and ``first_purchase`` in each recommendation's attribution window.

    The window starts at the recommendation and lasts ``window_micros``, end exclusive. Its boundaries
    are inserted into the event timeline for the user and deal, and the event count is the difference
    between their running counts. Repeated recommendations therefore cost no more than distinct ones.

    Duplicate events count once. If ``dedup_order`` names event columns, events are deduplicated by
    user, deal, time and id, keeping the row with the greatest values in those columns.
    """
    time = col("time")
    start = col("recommendation_timestamp")
    side = col("side")
    end = add_micros(start, window_micros)
    key_cols = ["recommendation_id", *USER_DEAL_KEY, "recommendation_timestamp"]
    boundaries = recommendations.select(
        *key_cols, stack(lit(2), lit(-1), start, lit(1), end).alias("side", "time")
    )
    interactions = events.select(
        *USER_DEAL_KEY,
        col("event_time").alias("time"),
        "event_id",
        "event_type",
        *dedup_order,
    )
    # Materialize so the join runs once: a semi join would be repeated per union branch, and the sort reads its input twice.
    interactions = materialize(
        lookup_join(
            interactions,
            recommendations.select(*USER_DEAL_KEY).distinct(),
            USER_DEAL_KEY,
        )
    )
    interactions = (
        get_latest_rows(
            interactions, [*USER_DEAL_KEY, "time", "event_id"], dedup_order
        ).drop(*dedup_order)
        if dedup_order
        else interactions.distinct()
    )

    # Boundary rows have a null event id, so they sort before events with the same timestamp.
    timeline = sort_within_groups(
        boundaries.unionByName(interactions, allowMissingColumns=True),
        USER_DEAL_KEY,
        ["time", "event_id", "recommendation_id"],
    )
    scanned = timeline.scan(
        events_before=running_total(col("event_id").isNotNull().cast("int")),
        first_click=next_non_null(when(is_event(CLICK), time)),
        first_purchase=next_non_null(when(is_event(PURCHASE), time)),
    )
    return (
        scanned.rows.where(side.isNotNull())
        .groupBy(*key_cols)
        .agg(
            F.sum(side * col("events_before")).alias("event_count"),
            *(
                F.min(when(col(name) < end, col(name))).alias(name)
                for name in ("first_click", "first_purchase")
            ),
        )
    )


def has_click_or_purchase() -> Column:
    """Return whether a row from :func:`attribute_events` has an attributed click or purchase."""
    return coalesce("first_click", "first_purchase").isNotNull()


def daily_accuracy(
    recommendations: DataFrame, events: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute daily precision (share of recommended deals clicked or bought) and hit rate (share of lists with a hit)."""
    deduplicated = (
        filter_shown_recommendations(recommendations)
        .groupBy(*USER_DEAL_KEY, "recommendation_timestamp")
        .agg(F.min("recommendation_id").alias("recommendation_id"))
    )
    list_metrics = (
        attribute_events(
            deduplicated, events.where(is_event(CLICK, PURCHASE)), window_days * DAY
        )
        .groupBy("user_id", "recommendation_timestamp")
        .agg(count("*").alias("deals"), count_if(has_click_or_purchase()).alias("hits"))
    )
    return list_metrics.groupBy(
        utc_day(col("recommendation_timestamp")).alias("list_day")
    ).agg(
        count("*").alias("list_count"),
        F.sum("deals").alias("deal_count"),
        F.sum("hits").alias("hit_count"),
        (F.sum("hits") / F.sum("deals")).alias("list_precision"),
        (count_if(col("hits") > 0) / count("*")).alias("hit_rate"),
    )


def backtest(
    events: DataFrame, deals: DataFrame, cutoff: Column, k: int = LIST_LENGTH
) -> DataFrame:
    """Build recommendations from data before ``cutoff`` and evaluate them against each user's later events."""
    training_deals = deals.where(col("scraped_at") < cutoff)
    key_cols = ("deal_id", "product_url")
    affinity = category_affinity(
        events.where(col("event_time") < cutoff), training_deals
    )
    recommendations = recommend_by_interest(
        affinity,
        top_discounts_by_category(get_current_candidates(training_deals), k, key_cols),
        k,
        key_cols,
    )

    holdout_events = (
        events.where((col("event_time") >= cutoff) & is_event(*EVENT_WEIGHTS))
        .select(*USER_DEAL_KEY)
        .dropna()
    )
    relevant = (
        with_deal_fields(holdout_events, filter_listed_deals(deals), "product_url")
        .select("user_id", "product_url")
        .distinct()
    )
    hit_rank = when(col("is_relevant"), col("rank_no"))
    user_metrics = (
        recommendations.join(
            relevant.withColumn("is_relevant", lit(True)),
            ["user_id", "product_url"],
            "full",
        )
        .groupBy("user_id")
        .agg(
            count("rank_no").alias("list_length"),
            count("is_relevant").alias("relevant_count"),
            count(hit_rank).cast("int").alias("hit_count"),
            F.min(hit_rank).alias("first_hit_rank"),
        )
    )
    return user_metrics.where(
        (col("list_length") > 0) & (col("relevant_count") > 0)
    ).select(
        "user_id",
        "relevant_count",
        "hit_count",
        (col("hit_count") / k).alias(f"precision_at_{k}"),
        (col("hit_count") / col("relevant_count")).alias(f"recall_at_{k}"),
        "first_hit_rank",
    )
