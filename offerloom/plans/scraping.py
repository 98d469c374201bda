"""Jobs that process saved search result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from offerloom.functions.times import parse_iso_time
from offerloom.operators import extraction
from offerloom.operators.extraction import OFFER_FIELDS
from offerloom.operators.offers import (
    DEFAULT_CATEGORY,
    DEFAULT_CURRENCY,
    daily_coverage,
    filter_valid_offers,
)
from offerloom.operators.profiles import CASCADE, DOCUMENT_ORDER, build_search_urls
from offerloom.plans.common import resolve_output_folder, save
from offerloom.schemas import MESSAGE_LIMIT
from offerloom.session import cached
from offerloom.sources.inputs import read_table
from offerloom.sources.producer import ScrapeOutput
from offerloom.sources.store import DealStore
from offerloom.sources.topic import open_topic
from offerloom.streaming.ingest import DealIngest


def search_urls(spark: SparkSession, tables: str) -> DataFrame:
    """List the search URLs to crawl, one per run and retailer."""
    return _load_search_urls(spark, tables).drop("started_at")


def card_select(spark: SparkSession, tables: str) -> DataFrame:
    """Count each page's product cards, and report the matching selector or the reason none were found."""
    page_cards = extraction.find_cards(
        *_load_pages_and_profiles(spark, tables), read_fields=False
    )
    return page_cards.select(
        "page_id", "retailer", "status", "group_no", size("cards").alias("card_count")
    )


def extract_cascade(spark: SparkSession, tables: str) -> DataFrame:
    """Extract all offers for retailers whose selectors are tried in fallback order."""
    return _extract_offers_by_mode(spark, tables, CASCADE).select(
        "page_id", "position", *OFFER_FIELDS
    )


def extract_document_order(spark: SparkSession, tables: str) -> DataFrame:
    """Extract all offers, with original prices and discounts, for retailers using the first match in document order."""
    return _extract_offers_by_mode(spark, tables, DOCUMENT_ORDER).select(
        "page_id",
        "position",
        "retailer",
        "item",
        "price",
        "original_price",
        "url",
        "discount",
    )


def extract_retailers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Extract offers for all retailers and number them within each run.

    Writes ``offers``, and ``failed_pages`` with the failure reason for each page that yielded no offers.
    """
    folder = resolve_output_folder(spark, output, "extract_retailers")
    with cached(
        extraction.parse_pages(*_load_pages_and_profiles(spark, tables))
    ) as pages:
        save(extraction.find_pages_without_offers(pages), folder, "failed_pages")
        numbered_offers = extraction.explode_offers_in_run_order(pages)
    return save(
        numbered_offers.select(
            "page_id", "position", "run_id", "offer_no", *OFFER_FIELDS
        ),
        folder,
        "offers",
    )


def first_offers_per_page(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the first offers on each page, up to the retailer's card and offer limits."""
    pages = extraction.parse_pages(*_load_pages_and_profiles(spark, tables))
    first_offers = extraction.explode_offers(pages, extraction.leading_offers())
    return first_offers.select("page_id", "position", "offer_no", *OFFER_FIELDS)


def cascade_selector_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Count the cards for which each title, price and link selector matches and is chosen, to find unused selectors."""
    return extraction.selector_usage(*_load_pages_and_profiles(spark, tables))


def card_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """List the cards that extraction drops or accepts with data quality issues, with the reason for each."""
    return extraction.find_invalid_cards(*_load_pages_and_profiles(spark, tables))


def retailer_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the share of runs with valid offers per retailer and day, from saved pages and ``raw_offers``."""
    extracted = extraction.explode_offers(
        extraction.parse_pages(*_load_pages_and_profiles(spark, tables))
    )
    offers = extracted.unionByName(
        read_table(spark, tables, "raw_offers"), allowMissingColumns=True
    )
    return daily_coverage(_load_search_urls(spark, tables), filter_valid_offers(offers))


def run_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count each run's pages, cards and offers per retailer and in total, to show where offers are dropped."""
    return extraction.summarize_runs(
        extraction.parse_pages(*_load_pages_and_profiles(spark, tables))
    )


def selector_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Flag the days on which a retailer's primary card selector stopped matching, e.g. after a site redesign."""
    return extraction.daily_selector_health(*_load_pages_and_profiles(spark, tables))


def scrape_run_ingest(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
    profiles: str | None = None,
    card_cap: int | None = None,
    offer_cap: int | None = None,
    message_limit: int = MESSAGE_LIMIT,
    grouped_prices: bool = False,
    currency: str = DEFAULT_CURRENCY,
    category: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Run the producer end to end: extract each page's first offers, then save, summarize and publish them.

    Writes ``failed_pages``, ``snapshots``, ``summary`` and an ``outbox``, and publishes to ``topic``,
    which defaults to a subfolder of the output. ``profiles`` is a Parquet path that overrides the
    ``retailer_profiles`` input table, and ``card_cap`` and ``offer_cap`` override the profile limits.
    A rerun emits only new offers.
    """
    folder = resolve_output_folder(spark, output, "scrape_run_ingest")
    pages = extraction.parse_pages(*_load_pages_and_profiles(spark, tables, profiles))
    first_offers = extraction.leading_offers(card_cap, offer_cap)
    runs = read_table(spark, tables, "scrape_runs")
    scrape_output = ScrapeOutput(spark, folder)
    scrape_output.add_pages(
        pages,
        runs,
        first_offers,
        message_limit=message_limit,
        grouped_prices=grouped_prices,
    )
    scrape_output.save_and_summarize(currency, category)
    scrape_output.outbox.send(open_topic(spark, topic or f"{folder}/topic"))
    return scrape_output.outbox.read().select(
        "page_id",
        "position",
        "run_id",
        "deal_id",
        "user_id",
        "retailer",
        "item",
        "price",
        "discount",
        "url",
        "event_time",
    )


def pages_to_store(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
) -> DataFrame:
    """Run the producer, then the consumer: publish all extracted offers and stream them into ``store``."""
    folder = resolve_output_folder(spark, output, "pages_to_store")
    deal_topic = open_topic(spark, topic or f"{folder}/topic")
    pages = extraction.parse_pages(*_load_pages_and_profiles(spark, tables))
    ScrapeOutput(spark, folder).add_pages(
        pages, read_table(spark, tables, "scrape_runs")
    ).outbox.send(deal_topic)

    store = DealStore(spark, f"{folder}/store")
    DealIngest(spark, store, f"{folder}/checkpoint").run(deal_topic.read_stream())
    deals = store.read_deals().withColumnRenamed("original_timestamp", "event_time")
    return deals.withColumn("event_time", parse_iso_time(col("event_time")))


def _load_search_urls(spark: SparkSession, tables: str) -> DataFrame:
    return build_search_urls(
        read_table(spark, tables, "scrape_runs"),
        read_table(spark, tables, "retailer_profiles"),
    )


def _load_pages_and_profiles(
    spark: SparkSession, tables: str, profiles: str | None = None
) -> tuple[DataFrame, DataFrame]:
    profiles_df = (
        spark.read.parquet(profiles)
        if profiles
        else read_table(spark, tables, "retailer_profiles")
    )
    return read_table(spark, tables, "listing_pages"), profiles_df


def _extract_offers_by_mode(spark: SparkSession, tables: str, mode: str) -> DataFrame:
    pages, profiles = _load_pages_and_profiles(spark, tables)
    profiles = profiles.where(col("extract_mode") == mode)
    return extraction.explode_offers(
        extraction.parse_pages(
            extraction.filter_pages_by_profiles(pages, profiles), profiles
        )
    )
