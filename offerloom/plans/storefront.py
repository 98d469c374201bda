"""Jobs that prepare data for the home and search pages.

``snapshots`` is a folder of exported snapshot files to read instead of the ``snapshot_files`` input table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerloom.operators import search, spelling, storefront
from offerloom.operators.catalog import get_listing_categories
from offerloom.operators.storefront import Search
from offerloom.plans.common import deals_of, resolve_output_folder, save, load_snapshot
from offerloom.schemas import FEED_THRESHOLD
from offerloom.session import cached, materialize
from offerloom.sources.inputs import read_table
from offerloom.sources.snapshots import (
    UNREADABLE_POSITION,
    read_snapshot_files,
    scan_snapshots,
    split_unreadable,
)
from offerloom.sources.tables import Table

logger = logging.getLogger(__name__)

# Default searches used when none is given: an empty search, a keyword only, and all three fields set.
SHOWCASE_SEARCHES = (
    Search(),
    Search("FRYER"),
    Search("0% off", "Sahlora", "air_fryer"),
)


def snapshot_scan(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    snapshots: str | None = None,
) -> DataFrame:
    """Load snapshot files into the typed table ``deals``, and record unreadable files in ``quarantine``.

    Reloading a file adds no rows. Each unreadable file appears in the result as a row at position -1.
    """
    folder = resolve_output_folder(spark, output, "snapshot_scan")
    with cached(_load_scanned_snapshots(spark, tables, snapshots)) as scanned:
        deals, unreadable = split_unreadable(scanned)
        loaded = (
            Table(spark, f"{folder}/deals")
            .append_new(deals, ["file_path", "position"])
            .read()
        )
        quarantined = (
            Table(spark, f"{folder}/quarantine")
            .append_new(unreadable, ["file_path"])
            .read()
        )
    placeholder_rows = quarantined.select(
        "file_path", lit(UNREADABLE_POSITION).alias("position")
    )
    return loaded.unionByName(placeholder_rows, allowMissingColumns=True).select(
        *(
            "file_path",
            "position",
            "id",
            "retailer",
            "product_name",
            "price",
            "original_price",
        ),
        *(
            "discount_percentage",
            "pct",
            "product_url",
            "scraped_at",
            "currency",
            "category",
        ),
    )


def home_feed(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    snapshots: str | None = None,
    threshold: int = FEED_THRESHOLD,
) -> DataFrame:
    """Build the home page's ``feed``, with one card per snapshot deal discounted by at least ``threshold`` percent.

    Files that cannot be read are listed in ``unreadable_files`` and do not fail the job.
    """
    folder = resolve_output_folder(spark, output, "home_feed")
    with cached(_load_scanned_snapshots(spark, tables, snapshots)) as scanned:
        deals, unreadable = split_unreadable(scanned)
        if skipped_count := save(
            unreadable.select("file_path"), folder, "unreadable_files"
        ).count():
            logger.warning("skipped %d unreadable snapshot files", skipped_count)
        cards = storefront.with_card_fields(
            storefront.filter_feed_deals(deals, threshold)
        ).select(
            "file_path",
            "position",
            "name",
            "description",
            "price_label",
            "site",
            "link",
            "retailer_key",
        )
        return save(cards, folder, "feed")


def stored_deal_feed(
    spark: SparkSession,
    tables: str,
    *,
    store: str | None = None,
    threshold: int = FEED_THRESHOLD,
) -> DataFrame:
    """Build the home feed from the store instead of a snapshot, with one card per currently discounted listing.

    ``store`` is the location of a live store to read instead of the ``deals`` input table.
    """
    deals = storefront.get_latest_stored_deals(
        deals_of(spark, tables, store),
        get_listing_categories(load_snapshot(spark, tables)),
    )
    cards = storefront.with_card_fields(storefront.filter_feed_deals(deals, threshold))
    return cards.select(
        "deal_id", "name", "description", "price_label", "site", "link", "retailer_key"
    )


def feed_by_retailer(
    spark: SparkSession,
    tables: str,
    *,
    threshold: int = FEED_THRESHOLD,
    match_profile_name: bool = False,
) -> DataFrame:
    """List the discounted deals for each retailer button on the home page, in snapshot order.

    If a button's label differs from its retailer's name, it matches that retailer only with ``match_profile_name``.
    """
    deals = load_snapshot(spark, tables)
    profiles = read_table(spark, tables, "retailer_profiles")
    feeds = storefront.build_button_feeds(
        storefront.filter_feed_deals(deals, threshold), profiles, match_profile_name
    )
    return feeds.select(
        "button_label", "id", "feed_no", "name", "site", "price", "pct", "link"
    )


def search_page(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    query: str | None = None,
    retailer: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the result cards for a search, or for ``SHOWCASE_SEARCHES`` if none is given.

    The page's two facets are computed over the whole snapshot and written to ``retailers`` and ``categories``.
    """
    folder = resolve_output_folder(spark, output, "search_page")
    deals = load_snapshot(spark, tables)
    counts = materialize(storefront.facet_counts(deals, "retailer", "category"))
    save(storefront.retailer_options(counts), folder, "retailers")
    save(storefront.category_options(counts), folder, "categories")

    search_fields = (query, retailer, category)
    searches = (
        SHOWCASE_SEARCHES
        if search_fields == (None, None, None)
        else [Search(*(field or "" for field in search_fields))]
    )
    cards = storefront.search_results(deals, searches)
    return cards.select(
        "search_no",
        "id",
        "name",
        "description",
        "price_label",
        "site",
        "category",
        "link",
    )


def retailer_facet(spark: SparkSession, tables: str) -> DataFrame:
    """List the search page's retailer filter options in first-seen order."""
    return storefront.retailer_options(
        storefront.facet_counts(load_snapshot(spark, tables), "retailer")
    )


def category_facet(spark: SparkSession, tables: str) -> DataFrame:
    """List the search page's category filter options with their labels."""
    return storefront.category_options(
        storefront.facet_counts(load_snapshot(spark, tables), "category")
    )


def keyword_search(
    spark: SparkSession, tables: str, *, page_size: int = search.PAGE_SIZE
) -> DataFrame:
    """Precompute the first result page for every keyword in the search log, so it can be served from a cache."""
    return search.first_result_pages(
        read_table(spark, tables, "search_requests"),
        load_snapshot(spark, tables),
        page_size,
    )


def faceted_search(spark: SparkSession, tables: str) -> DataFrame:
    """Count the results of every logged search with its filters applied, to identify zero-result searches."""
    return search.replay_searches(
        read_table(spark, tables, "search_requests"), load_snapshot(spark, tables)
    )


def top_search_terms(
    spark: SparkSession, tables: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent search terms, as a guide to what to scrape next."""
    return search.find_frequent_terms(
        read_table(spark, tables, "search_requests"), min_share
    )


def search_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest a spelling correction for each zero-result search term at edit distance 1 from a catalogue word."""
    return spelling.suggest_corrections(
        read_table(spark, tables, "search_requests"), load_snapshot(spark, tables)
    )


def _load_scanned_snapshots(
    spark: SparkSession, tables: str, snapshots: str | None
) -> DataFrame:
    files = (
        read_snapshot_files(spark, snapshots)
        if snapshots
        else read_table(spark, tables, "snapshot_files")
    )
    return scan_snapshots(files)
