"""Transformations for the home and search pages. Functions expect snapshot rows with a ``pct`` column."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    explode,
    lit,
    lower,
    struct,
    transform,
    when,
)

from offerloom.functions.labels import card_description, category_label, price_label
from offerloom.functions.prices import stated_percent
from offerloom.functions.text import null_to_empty
from offerloom.operators.catalog import SCRAPE_ORDER
from offerloom.operators.offers import DEFAULT_CURRENCY
from offerloom.operators.ordered import number_rows
from offerloom.operators.profiles import collect_profiles
from offerloom.operators.quality import with_event_time
from offerloom.operators.ranking import get_latest_rows
from offerloom.schemas import FEED_THRESHOLD


class Search(NamedTuple):
    """A shopper's search query and filters. Empty fields are ignored."""

    query: str = ""
    retailer: str = ""
    category: str = ""

    def matches(self) -> Column:
        """Build a predicate for cards that contain the query in their name or description and pass both filters."""
        condition = lit(True)
        if self.query:
            keyword = lower(lit(self.query))
            condition &= lower("name").contains(keyword) | lower(
                "description"
            ).contains(keyword)
        if self.retailer:
            condition &= col("site") == self.retailer
        if self.category:
            condition &= col("category") == self.category
        return condition


def with_card_fields(deals: DataFrame) -> DataFrame:
    """Add the columns used to display a deal card."""
    return deals.withColumns(
        {
            "name": col("product_name"),
            "description": card_description(col("category"), col("pct")),
            "price_label": price_label(col("price"), col("currency")),
            "site": col("retailer"),
            "link": col("product_url"),
            "retailer_key": lower("retailer"),
        }
    )


def with_search_texts(deals: DataFrame) -> DataFrame:
    """Add the lowercase ``name_text`` and ``description_text`` columns used for keyword matching."""
    description = card_description(col("category"), col("pct"))
    return deals.withColumns(
        {
            "name_text": lower(null_to_empty(col("product_name"))),
            "description_text": lower(null_to_empty(description)),
        }
    )


def filter_feed_deals(deals: DataFrame, threshold: int = FEED_THRESHOLD) -> DataFrame:
    """Return deals discounted by at least ``threshold`` percent."""
    return deals.where(col("pct") >= threshold)


def get_latest_stored_deals(
    deals: DataFrame, categories: DataFrame, currency: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Return each listing's latest stored deal by event time as a snapshot row, joining ``categories`` on ``url``."""
    latest = get_latest_rows(
        with_event_time(deals.where(col("url") != "")),
        ["url"],
        ["event_time", "deal_id"],
    )
    return (
        latest.join(categories, "url", "left")
        .withColumnsRenamed({"item": "product_name", "url": "product_url"})
        .withColumns(
            {"pct": stated_percent(col("discount")), "currency": lit(currency)}
        )
    )


def build_button_feeds(
    feed: DataFrame, profiles: DataFrame, match_profile_name: bool = False
) -> DataFrame:
    """Build each retailer button's feed, numbered by ``feed_no``. Retailer names must match exactly, ignoring case."""
    names_per_button = [
        [row.button_label, row.retailer] if match_profile_name else [row.button_label]
        for row in collect_profiles(profiles)
        if row.button_label is not None
    ]
    matching_buttons = F.filter(
        lit(names_per_button).cast("array<array<string>>"),
        lambda names: array_contains(transform(names, lower), col("retailer_key")),
    )
    cards = with_card_fields(feed).withColumn("button", explode(matching_buttons))
    cards = cards.select(
        col("button")[0].alias("button_label"),
        *SCRAPE_ORDER,
        "name",
        "site",
        "price",
        "pct",
        "link",
    )
    return number_rows(cards, ["button_label"], SCRAPE_ORDER, "feed_no")


def search_results(deals: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Return the cards matching each search, with a 1-based ``search_no``. Unmatched rows are filtered at the scan."""
    cards = with_card_fields(deals).where(
        reduce(or_, (search.matches() for search in searches))
    )
    search_numbers = array(
        *(when(search.matches(), number) for number, search in enumerate(searches, 1))
    )
    return cards.withColumn("search_no", explode(array_compact(search_numbers)))


def facet_counts(deals: DataFrame, *fields: str) -> DataFrame:
    """Compute the ``deal_count`` and ``first`` occurrence for each ``field`` and ``value`` in a single pass."""
    grouped = deals.unpivot(list(SCRAPE_ORDER), list(fields), "field", "value").groupBy(
        "field", "value"
    )
    return grouped.agg(
        count("*").alias("deal_count"), F.min(struct(*SCRAPE_ORDER)).alias("first")
    )


def retailer_options(counts: DataFrame) -> DataFrame:
    """Build the retailer filter options from :func:`facet_counts`, ordered by first occurrence."""
    return _facet_options(counts, "retailer")


def category_options(counts: DataFrame) -> DataFrame:
    """Build the labeled category filter options from :func:`facet_counts`, ordered by first occurrence."""
    label = category_label(col("category")).alias("label")
    return _facet_options(counts, "category").select(
        "option_no", "category", label, "deal_count"
    )


def _facet_options(counts: DataFrame, field: str) -> DataFrame:
    numbered = number_rows(
        counts.where(col("field") == field), [], ["first"], "option_no"
    )
    return numbered.select(
        col("option_no").cast("int"), col("value").alias(field), "deal_count"
    )
