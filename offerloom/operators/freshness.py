"""Track price freshness: prioritize rescrapes and detect price drops and stale recommendations.

These functions expect deals as returned by :func:`offerloom.operators.catalog.parse_deals`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    exp,
    max_by,
    struct,
    when,
    zeroifnull,
)

from offerloom.functions.prices import is_price_parse_error
from offerloom.functions.times import DAY, elapsed_micros, add_micros
from offerloom.operators.browsing import (
    EVENT_WEIGHTS,
    PURCHASE,
    is_event,
    filter_signed_in_events,
    build_weighted_events,
    with_deal_fields,
)
from offerloom.operators.catalog import (
    SCRAPE_ORDER,
    get_latest_deals,
    filter_listed_deals,
    filter_priced_deals,
)
from offerloom.operators.feedback import USER_DEAL_KEY, filter_shown_recommendations
from offerloom.operators.joins import lookup_join
from offerloom.operators.ordered import (
    sort_within_groups,
    lower_medians,
    number_rows,
    previous_non_null,
)
from offerloom.operators.profiles import resolve_profile_name

# Smoothing prior of one price change per this many days, so a listing scraped only once has a nonzero change rate.
ASSUMED_DAYS_PER_CHANGE = 14


def build_rescrape_queue(
    deals: DataFrame,
    events: DataFrame,
    profiles: DataFrame,
    now: Column,
    demand_days: int = 14,
) -> DataFrame:
    """Rank each retailer's listings in ``queue_no`` by the expected impact of a stale price.

    Price changes are modelled as a Poisson process with a per-listing rate, giving ``change_chance``,
    the probability of a change since the last scrape. ``priority`` is ``change_chance * (demand + 1)``,
    where ``demand`` is the total event weight over the last ``demand_days``; adding one prevents starvation.
    There is one queue per profile, regardless of retailer spelling. Listings without a profile get a null retailer.
    """
    recent_events = events.where(
        (col("event_time") >= add_micros(now, -demand_days * DAY))
        & (col("event_time") < now)
    )
    weighted_events = build_weighted_events(
        recent_events, filter_listed_deals(deals), "product_url"
    )
    demand = weighted_events.groupBy("product_url").agg(F.sum("weight").alias("demand"))

    days_observed = elapsed_micros(col("first_seen"), col("last_seen")) / DAY
    changes_per_day = (col("price_changes") + 1) / (
        days_observed + ASSUMED_DAYS_PER_CHANGE
    )
    change_probability = 1 - exp(
        -changes_per_day * (elapsed_micros(col("last_seen"), now) / DAY)
    )
    listings = (
        _summarize_price_changes(deals.where(col("scraped_at") < now))
        .withColumn(
            "retailer",
            resolve_profile_name(col("product_url"), col("retailer"), profiles),
        )
        .join(demand, "product_url", "left")
        .withColumns(
            {"demand": zeroifnull("demand"), "change_chance": change_probability}
        )
        .withColumn("priority", col("change_chance") * (col("demand") + 1))
    )
    return number_rows(
        listings, ["retailer"], [desc("priority"), "product_url"], "queue_no"
    ).select(
        "retailer",
        "queue_no",
        "product_url",
        "last_seen",
        "price_changes",
        "demand",
        "change_chance",
        "priority",
    )


def _drop_price_outliers(deals: DataFrame) -> DataFrame:
    """Return price observations, excluding those far enough from the listing's median to be parse errors."""
    observations = filter_priced_deals(filter_listed_deals(deals)).select(
        "product_url", *SCRAPE_ORDER, "retailer", "price"
    )
    with_median = lookup_join(
        observations,
        lower_medians(observations, ["product_url"], "price"),
        ["product_url"],
    )
    return with_median.where(~is_price_parse_error(col("price"), col("median"))).select(
        *observations.columns
    )


def _summarize_price_changes(deals: DataFrame) -> DataFrame:
    observations = _drop_price_outliers(deals)
    with_previous_price = (
        sort_within_groups(observations, ["product_url"], SCRAPE_ORDER)
        .scan(price_before=previous_non_null(col("price")))
        .rows
    )
    return with_previous_price.groupBy("product_url").agg(
        max_by("retailer", struct(*SCRAPE_ORDER)).alias("retailer"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        count_if(col("price") != col("price_before")).alias("price_changes"),
    )


def find_watched_price_drops(
    events: DataFrame, deals: DataFrame, shoppers: DataFrame, min_drop_percent: int = 10
) -> DataFrame:
    """Find listings a shopper browsed but did not buy whose price has dropped by at least ``min_drop_percent``.

    The drop is measured from the last price the shopper saw, and the new price must not exceed their ``max_price``.
    """
    price = col("price")
    seen_price = col("seen_price")
    interactions = filter_signed_in_events(events).where(is_event(*EVENT_WEIGHTS))
    interactions = interactions.select(
        *USER_DEAL_KEY, "event_time", "event_id", is_event(PURCHASE).alias("bought")
    )
    last_price = max_by(price, when(price > 0, struct("event_time", "event_id")))
    watched_listings = (
        with_deal_fields(
            interactions, filter_listed_deals(deals), "product_url", "price"
        )
        .groupBy("user_id", "product_url")
        .agg(last_price.alias("seen_price"), bool_or("bought").alias("bought"))
        .where(~col("bought"))
    )
    latest_prices = filter_priced_deals(get_latest_deals(deals)).select(
        "product_url", col("id").alias("deal_id"), "price"
    )
    has_dropped = (
        price * 100 <= seen_price * (100 - min_drop_percent)
    ) & ~is_price_parse_error(price, seen_price)
    price_drops = lookup_join(watched_listings, latest_prices, ["product_url"]).where(
        has_dropped
    )
    return (
        lookup_join(price_drops, shoppers.select("user_id", "max_price"), ["user_id"])
        .where(col("max_price").isNull() | (price <= col("max_price")))
        .select("user_id", "product_url", "deal_id", seen_price, price)
    )


def find_stale_recommendations(
    recommendations: DataFrame, deals: DataFrame
) -> DataFrame:
    """Find recommendations whose listing had already been rescraped at a higher price when they were shown.

    Recommendations are unioned into each listing's price timeline, which avoids a many-to-many join.
    Price parse errors are ignored.
    """
    observations = _drop_price_outliers(deals)
    shown = filter_shown_recommendations(recommendations).withColumnRenamed(
        "recommendation_timestamp", "time"
    )
    shown_deals = with_deal_fields(
        shown.select("recommendation_id", *USER_DEAL_KEY, "time"),
        observations,
        "product_url",
        "scraped_at",
        "price",
    )
    scrapes = observations.select(
        "product_url", col("scraped_at").alias("time"), "id", "price"
    )
    # Scrape rows have a null recommendation id, so they sort before recommendations with the same timestamp.
    timeline = sort_within_groups(
        shown_deals.unionByName(scrapes, allowMissingColumns=True),
        ["product_url"],
        ["time", "recommendation_id", "id"],
    )
    scanned = timeline.scan(
        known=previous_non_null(
            when(col("id").isNotNull(), struct("time", "id", "price"))
        )
    ).rows
    has_risen = (col("known.price") > col("price")) & ~is_price_parse_error(
        col("known.price"), col("price")
    )
    stale = scanned.where((col("known.time") > col("scraped_at")) & has_risen)
    return stale.select(
        "recommendation_id",
        *USER_DEAL_KEY,
        col("price").alias("shown_price"),
        col("known.id").alias("latest_deal_id"),
        col("known.price").alias("latest_price"),
    )
