"""Jobs that track listings, prices and products across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerloom.operators import catalog, products, quality
from offerloom.plans.common import (
    DEFAULT_CUTOFF,
    timestamp_literal,
    resolve_output_folder,
    save,
    load_snapshot,
)
from offerloom.sources.catalog import Catalog
from offerloom.sources.inputs import read_table


def current_catalog(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    cut: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Maintain a ``catalog`` of the latest row per listing: load deals scraped before ``cut``, then upsert the rest."""
    deals = load_snapshot(spark, tables)
    is_before_cutoff = col("scraped_at") < timestamp_literal(cut)
    listings = Catalog(spark, resolve_output_folder(spark, output, "current_catalog"))
    return (
        listings.load(deals.where(is_before_cutoff))
        .load(deals.where(~is_before_cutoff))
        .read()
    )


def price_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Collapse repeated scrapes into price validity periods and write them to ``price_history``."""
    periods = catalog.build_price_periods(load_snapshot(spark, tables))
    return save(
        periods, resolve_output_folder(spark, output, "price_history"), "price_history"
    )


def catalog_weekly_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Find listings that were added, removed or repriced week over week."""
    return catalog.find_weekly_changes(load_snapshot(spark, tables))


def price_index(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a weekly chained price index per retailer and category from like-for-like listings."""
    return catalog.compute_chained_price_index(load_snapshot(spark, tables))


def flash_sales(
    spark: SparkSession, tables: str, *, min_pct: int = 40, max_hours: int = 24
) -> DataFrame:
    """Find short periods during which a listing was heavily discounted."""
    return catalog.find_short_discount_periods(
        load_snapshot(spark, tables), min_pct, max_hours
    )


def genuine_bargains(spark: SparkSession, tables: str) -> DataFrame:
    """Use recent price history to distinguish real bargains from discounts on an inflated original price."""
    return catalog.flag_bargains(load_snapshot(spark, tables))


def discount_claim_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find deals whose stated discount is inconsistent with their current and original prices."""
    return quality.find_false_discount_claims(
        read_table(spark, tables, "snapshot_deals")
    )


def discount_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate discount frequency and size by retailer and category, including all subtotals."""
    return catalog.build_discount_cube(load_snapshot(spark, tables))


def approx_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate price quantiles per retailer and category."""
    return catalog.compute_price_quantiles(load_snapshot(spark, tables))


def cross_retailer_best_price(spark: SparkSession, tables: str) -> DataFrame:
    """Find the retailer with the lowest current price for each product sold by multiple retailers."""
    return products.best_prices(load_snapshot(spark, tables))


def product_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster listings of the same product across retailers, name changes and URL changes."""
    return products.name_clusters(products.listing_names(load_snapshot(spark, tables)))


def similar_titles(
    spark: SparkSession, tables: str, *, threshold: float = 0.7
) -> DataFrame:
    """Pair listings with near-duplicate names across retailers for price comparison."""
    return products.near_duplicate_listings(load_snapshot(spark, tables), threshold)
