"""Clickstream analytics for users and listings.

Rows sharing an ``event_id`` are duplicates, so ``distinct`` on a projection that includes the id counts
each event once, and collapses heavily duplicated events before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from offerloom.functions.times import MINUTE, elapsed_micros, utc_day
from offerloom.operators.catalog import filter_listed_deals
from offerloom.operators.graphs import page_rank, with_node_ids
from offerloom.operators.joins import lookup_join
from offerloom.operators.ordered import sort_within_groups, previous_non_null
from offerloom.schemas import DEFAULT_USER, FEED_THRESHOLD
from offerloom.session import materialize

VIEW = "view"
CLICK = "click"
PURCHASE = "purchase"
EVENT_WEIGHTS = {VIEW: 1, CLICK: 2, PURCHASE: 5}
SESSION_GAP = 30 * MINUTE
DEEP_DISCOUNT = 40
MAX_CATEGORIES = 10_000  # enforced wherever all categories are materialised together


def is_event(*event_types: str) -> Column:
    """Return whether ``event_type`` exactly matches any of the given types."""
    return col("event_type").isin(*event_types)


def event_weight() -> Column:
    """Return the event's engagement weight, or null for unweighted event types."""
    return coalesce(
        *(
            when(is_event(event_type), weight)
            for event_type, weight in EVENT_WEIGHTS.items()
        )
    )


def filter_signed_in_events(events: DataFrame) -> DataFrame:
    """Keep events from signed-in users. The shared anonymous id does not identify a single user."""
    return events.where(col("user_id") != DEFAULT_USER)


def with_deal_fields(
    df: DataFrame, deals: DataFrame, *fields: str, how: str = "inner"
) -> DataFrame:
    """Add ``fields`` from the deals snapshot by joining on ``deal_id``."""
    return lookup_join(
        df, deals.select(col("id").alias("deal_id"), *fields), ["deal_id"], how
    )


def build_weighted_events(
    events: DataFrame, deals: DataFrame, *fields: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated user views, clicks and purchases of known deals, with ``weight`` and the deal's ``fields``.

    This shuffles the whole log, so additional event columns are included only if listed in ``keep``.
    """
    user_events = events.where(is_event(*EVENT_WEIGHTS) & col("user_id").isNotNull())
    weighted = user_events.select(
        "event_id", "user_id", "deal_id", *keep, event_weight().alias("weight")
    )
    return with_deal_fields(weighted, deals, *fields).drop("deal_id").distinct()


def category_affinity(events: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute each user's event ``weight`` per category, their overall ``total``, and the ratio, ``affinity``."""
    weights = (
        build_weighted_events(
            events, deals.where(col("category").isNotNull()), "category"
        )
        .groupBy("user_id", "category")
        .agg(F.sum("weight").alias("weight"))
        # The window is safe from skew: after aggregation, each user has only one row per category.
        .withColumn("total", F.sum("weight").over(Window.partitionBy("user_id")))
    )
    return weights.withColumn("affinity", col("weight") / col("total"))


def discount_funnel(events: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute the view-click-purchase conversion funnel per retailer and discount band."""
    funnel_counts = _count_funnel_steps(events)
    pct = zeroifnull("pct")
    band = (
        when(pct == 0, "none")
        .when(pct < FEED_THRESHOLD, "low")
        .when(pct < DEEP_DISCOUNT, "feed")
        .otherwise("deep")
    )
    return (
        funnel_counts.join(
            deals.select(col("id").alias("deal_id"), "retailer", band.alias("band")),
            "deal_id",
        )
        .groupBy("retailer", "band")
        .agg(*(F.sum(name).alias(name) for name in funnel_counts.columns[1:]))
        .withColumn("conversion", col("purchased") / col("viewed"))
    )


def _count_funnel_steps(events: DataFrame) -> DataFrame:
    """Count the users who ``viewed``, then ``clicked``, and then ``purchased`` each deal.

    A user's first and last click nearly always determine whether any click falls between their first view
    and last purchase. The remaining clicks are looked up only if those two straddle that interval.
    """
    keys = ["user_id", "deal_id"]
    time = col("event_time")
    start, end, first_click, last_click = map(
        col, ("first_view", "last_purchase", "first_click", "last_click")
    )
    events = events.dropna(subset=keys).where(is_event(*EVENT_WEIGHTS))
    journeys = events.groupBy(*keys).agg(
        F.min(when(is_event(VIEW), time)).alias("first_view"),
        F.min(when(is_event(CLICK), time)).alias("first_click"),
        F.max(when(is_event(CLICK), time)).alias("last_click"),
        F.max(when(is_event(PURCHASE), time)).alias("last_purchase"),
    )
    undecided = when(
        (first_click < start) & (start <= end) & (end < last_click),
        struct("user_id", start, end),
    )
    counts = materialize(
        journeys.where(start.isNotNull())
        .groupBy("deal_id", undecided.alias("undecided"))
        .agg(
            count("*").alias("viewed"),
            count_if(last_click >= start).alias("clicked"),
            count_if(
                first_click.between(start, end) | last_click.between(start, end)
            ).alias("purchased"),
        )
    )
    intervals = materialize(
        counts.where(col("undecided").isNotNull()).select("deal_id", "undecided.*")
    )
    buyers = (
        lookup_join(events.where(is_event(CLICK)), intervals, keys)
        .where(time.between(start, end))
        .select(*keys)
        .distinct()
    )
    combined = counts.unionByName(
        buyers.select("deal_id", lit(1).alias("purchased")), allowMissingColumns=True
    )
    return combined.groupBy("deal_id").agg(
        *(F.sum(name).alias(name) for name in ("viewed", "clicked", "purchased"))
    )


def attribute_purchases_to_searches(
    events: DataFrame, requests: DataFrame, lookback_minutes: int = 60
) -> DataFrame:
    """Attribute each purchase to the user's latest search in the preceding ``lookback_minutes``, if any.

    Searches and purchases are unioned into one timeline per user to avoid a many-to-many join.
    """
    purchases = events.where(is_event(PURCHASE)).select(
        "user_id", col("event_time").alias("time"), "event_id", "deal_id"
    )
    searches = requests.select(
        "user_id", col("requested_at").alias("time"), "request_id", "query_text"
    )
    timeline = (
        purchases.unionByName(searches, allowMissingColumns=True)
        .dropna(subset=["user_id"])
        .distinct()
    )
    search = when(
        col("request_id").isNotNull(), struct("time", "request_id", "query_text")
    )
    # A search has a null event id, so it sorts before a purchase with the same timestamp.
    scanned = (
        sort_within_groups(timeline, ["user_id"], ["time", "event_id", "request_id"])
        .scan(search=previous_non_null(search))
        .rows
    )
    attributed = when(
        elapsed_micros(col("search.time"), col("time")) <= lookback_minutes * MINUTE,
        col("search"),
    )
    return scanned.where(col("event_id").isNotNull()).select(
        "event_id",
        "user_id",
        "deal_id",
        *(attributed[name].alias(name) for name in ("request_id", "query_text")),
    )


def estimate_category_reach(
    events: DataFrame, deals: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct users per category for each day and the trailing ``window_days`` (about 1% error).

    Events are scanned once to build daily HyperLogLog sketches, which are merged for the rolling window.
    """
    visits = events.dropna(subset=["user_id"]).select(
        "deal_id",
        xxhash64("user_id").alias("user"),
        utc_day(col("event_time")).alias("day"),
    )
    daily_sketches = (
        with_deal_fields(visits, deals.where(col("category").isNotNull()), "category")
        .groupBy("category", "day")
        .agg(hll_sketch_agg("user", 14).alias("sketch"))
    )
    return (
        daily_sketches.withColumn("days_later", explode(lit(list(range(window_days)))))
        .groupBy("category", date_add("day", "days_later").alias("event_day"))
        .agg(
            F.max(when(col("days_later") == 0, hll_sketch_estimate("sketch"))).alias(
                "daily_users"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("weekly_users"),
        )
        .where(col("daily_users").isNotNull())
    )


def rank_listings(
    events: DataFrame, deals: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each viewed listing's PageRank ``score``, with edges between consecutive views in a session."""
    views = (
        filter_signed_in_events(events)
        .where(is_event(VIEW))
        .select("event_id", "user_id", "deal_id", "event_time")
    )
    visits = (
        with_deal_fields(views, filter_listed_deals(deals), "product_url")
        .drop("deal_id")
        .distinct()
    )
    sorted_visits = sort_within_groups(visits, ["user_id"], ["event_time", "event_id"])
    transitions = materialize(
        sorted_visits.scan(
            came_from=previous_non_null(col("product_url")),
            left_at=previous_non_null(col("event_time")),
        )
        .rows.where(col("came_from") != col("product_url"))
        .where(elapsed_micros(col("left_at"), col("event_time")) <= SESSION_GAP)
        .groupBy("came_from", "product_url")
        .agg(count("*").alias("weight"))
    )
    nodes = with_node_ids(
        sorted_visits.rows.select("product_url").distinct(), "product_url", "node"
    )
    edges = lookup_join(transitions, nodes.toDF("came_from", "source"), ["came_from"])
    edges = lookup_join(edges, nodes.toDF("product_url", "target"), ["product_url"])
    return page_rank(
        nodes, edges.select("source", "target", "weight"), iterations, damping
    ).drop("node")
