"""Retailer profiles: the configuration table of search and extraction settings for each retailer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, explode, lit, lower, when

from offerloom.functions.links import absolute_link, build_search_url
from offerloom.schemas import DEFAULT_USER
from offerloom.session import collect_at_most

CASCADE = "cascade"  # Try selectors in list order
DOCUMENT_ORDER = "document_order"  # Use the first element that matches any selector

MAX_PROFILES = 1_000
DEFAULT_QUERY = "air fryer"  # Used when a run has no product query


def collect_profiles(profiles: DataFrame) -> list[Row]:
    """Collect and validate the profiles, checking that there are few enough to send to every task."""
    rows = collect_at_most(profiles, MAX_PROFILES, "retailer profiles")
    if len({row.retailer for row in rows}) < len(rows):
        raise ValueError("a retailer may have only one profile")
    for row in rows:
        if row.extract_mode not in (CASCADE, DOCUMENT_ORDER):
            raise ValueError(
                f"{row.retailer} has the unknown extract_mode {row.extract_mode!r}"
            )
    return rows


def build_search_urls(runs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build a ``search_url`` for every combination of run and retailer."""
    search_configs = [
        [row.retailer, row.search_prefix, row.space_as]
        for row in collect_profiles(profiles)
    ]
    retailer, prefix, space_replacement = (col("shop")[index] for index in range(3))
    return runs.withColumn(
        "shop", explode(lit(search_configs).cast("array<array<string>>"))
    ).select(
        "run_id",
        retailer.alias("retailer"),
        coalesce("user_id", lit(DEFAULT_USER)).alias("user_id"),
        build_search_url(
            coalesce("product_query", lit(DEFAULT_QUERY)), prefix, space_replacement
        ).alias("search_url"),
        "started_at",
    )


def with_full_urls(offers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``base_key``, the first key by ``key_rank`` found in the retailer's name, and the absolute ``full_url``."""
    retailer_name = lower("retailer")
    candidates = [
        when(retailer_name.contains(row.base_key), lit([row.base_key, row.base_url]))
        for row in sorted(collect_profiles(profiles), key=lambda row: row.key_rank)
    ]
    matched = offers.withColumn(
        "base", coalesce(*candidates, lit(None).cast("array<string>"))
    )
    base_key = col("base")[0]
    base_url = col("base")[1]
    return matched.withColumns(
        {"base_key": base_key, "full_url": absolute_link(col("url"), base_url)}
    ).drop("base")


def resolve_profile_name(url: Column, retailer: Column, profiles: DataFrame) -> Column:
    """Return the ``retailer`` of the profile matched by base URL, then by exact name, then by ``base_key`` substring."""
    rows = sorted(collect_profiles(profiles), key=lambda row: row.key_rank)
    by_url = (
        when(url.startswith(f"{row.base_url.rstrip('/')}/"), row.retailer)
        for row in rows
    )
    by_name = (when(retailer == row.retailer, row.retailer) for row in rows)
    by_key = (
        when(lower(retailer).contains(row.base_key), row.retailer) for row in rows
    )
    return coalesce(*by_url, *by_name, *by_key, lit(None).cast("string"))
