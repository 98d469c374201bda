"""Jobs that process raw offers from scrapers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offerloom.functions import prices
from offerloom.functions.ids import stable_id
from offerloom.operators import offers
from offerloom.operators.extraction import OFFER_FIELDS
from offerloom.operators.profiles import with_full_urls
from offerloom.plans.common import resolve_output_folder, save
from offerloom.schemas import MESSAGE_LIMIT
from offerloom.sources.inputs import read_table
from offerloom.sources.outbox import Outbox
from offerloom.sources.run_snapshots import RunSnapshots
from offerloom.sources.snapshots import (
    read_snapshot_files,
    scan_snapshots,
    write_snapshot,
)
from offerloom.sources.topic import open_topic


def valid_offers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Split offers into the ``valid`` and ``rejected`` tables, and report whether each passes strict validation."""
    folder = resolve_output_folder(spark, output, "valid_offers")
    validated = offers.with_validity(read_table(spark, tables, "raw_offers"))
    valid_df = save(validated.where("is_valid"), folder, "valid")
    rejected_df = save(validated.where(~col("is_valid")), folder, "rejected")
    return valid_df.unionByName(rejected_df).select(
        "offer_id", "run_id", "is_valid", "reason", "is_strict"
    )


def price_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Clean each price string and parse it into the numeric value used in messages and snapshots."""
    price = col("price")
    return read_table(spark, tables, "raw_offers").select(
        "offer_id",
        prices.price_text(price).alias("price_text"),
        prices.price_value(price).alias("price_value"),
    )


def price_parse_grouped(spark: SparkSession, tables: str) -> DataFrame:
    """Parse prices with support for thousands separators, and flag those that the plain parser gets wrong."""
    price = col("price")
    parsed = read_table(spark, tables, "raw_offers").withColumn(
        "grouped_value", prices.grouped_price_value(price)
    )
    is_mismatch = F.abs(col("grouped_value") - prices.price_value(price)) > 0.001
    return parsed.select(
        "offer_id", "grouped_value", is_mismatch.eqNullSafe(True).alias("misread")
    )


def discount_percent(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each offer's discount from its original and current price, ignoring the advertised discount."""
    parsed = read_table(spark, tables, "raw_offers").select(
        "offer_id",
        prices.price_value(col("original_price")).alias("old_value"),
        prices.price_value(col("price")).alias("new_value"),
    )
    discounts = parsed.withColumn(
        "discount_pct", prices.percent_off(col("old_value"), col("new_value"))
    )
    return discounts.withColumn(
        "discount_text", prices.format_discount(col("discount_pct"))
    )


def absolute_url(spark: SparkSession, tables: str) -> DataFrame:
    """Make each offer's URL absolute, using the base URL of the profile that matches its retailer name."""
    resolved = with_full_urls(
        read_table(spark, tables, "raw_offers"),
        read_table(spark, tables, "retailer_profiles"),
    )
    return resolved.select("offer_id", "base_key", "full_url")


def size_guard(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    limit: int = MESSAGE_LIMIT,
) -> DataFrame:
    """Truncate offers that exceed ``limit`` bytes, and reject those that are still oversized.

    Writes ``passed`` and ``rejected``. The default is the topic's message size limit of 10 MiB.
    """
    folder = resolve_output_folder(spark, output, "size_guard")
    checked = offers.enforce_size_limit(
        read_table(spark, tables, "raw_offers"), OFFER_FIELDS, limit
    )
    is_dropped = col("outcome") == "dropped"
    passed_df = save(checked.where(~is_dropped), folder, "passed")
    rejected_df = save(checked.where(is_dropped), folder, "rejected")
    return passed_df.unionByName(rejected_df).select(
        "offer_id", "outcome", "bytes_before", "bytes_after", "item", "url"
    )


def publish_offers(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
    message_limit: int = MESSAGE_LIMIT,
    strict: bool = False,
    grouped_prices: bool = False,
) -> DataFrame:
    """Publish one JSON message per valid offer to ``topic``, which defaults to a subfolder of the output.

    The ``outbox`` tracks sent messages and their volume, so a rerun publishes only new offers. ``strict``
    also rejects blank titles and prices without a digit; ``grouped_prices`` parses ``1,450`` as 1450.
    """
    folder = resolve_output_folder(spark, output, "publish_offers")
    valid_df = offers.with_parsed_prices(
        _load_valid_offers(spark, tables, strict), grouped_prices
    )
    messages = offers.to_messages(
        offers.with_user_ids(valid_df, read_table(spark, tables, "scrape_runs"))
    ).select(
        "offer_id",
        "deal_id",
        "user_id",
        "item",
        "retailer",
        "price",
        "discount",
        "event_time",
        "url",
        "payload",
    )
    outbox = Outbox(spark, f"{folder}/outbox").add(messages, message_limit)
    outbox.send(open_topic(spark, topic or f"{folder}/topic"))
    return outbox.read()


def export_snapshots(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    name: str | None = None,
    currency: str = offers.DEFAULT_CURRENCY,
    category: str = offers.DEFAULT_CATEGORY,
    strict: bool = False,
    grouped_prices: bool = False,
) -> DataFrame:
    """Export valid offers as JSON arrays for web pages to load, and read the exported deals back."""
    deals = offers.to_snapshot(
        offers.with_parsed_prices(
            _load_valid_offers(spark, tables, strict), grouped_prices
        ),
        currency,
        category,
    )
    path = write_snapshot(
        deals, resolve_output_folder(spark, output, "export_snapshots"), name
    )
    if path is not None:
        deals = scan_snapshots(read_snapshot_files(spark, path)).select(*deals.columns)
    return deals.withColumn("scraped_at", col("scraped_at").cast("timestamp"))


def publish_run_snapshots(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    currency: str = offers.DEFAULT_CURRENCY,
    category: str = offers.DEFAULT_CATEGORY,
) -> DataFrame:
    """Publish one JSON file of valid offers per run, and return the manifest that web pages use to find the files."""
    valid_df = offers.with_parsed_prices(_load_valid_offers(spark, tables)).withColumn(
        "deal", offers.snapshot_deal_struct(currency, category)
    )
    snapshots = RunSnapshots(
        spark, resolve_output_folder(spark, output, "publish_run_snapshots")
    )
    return snapshots.publish(
        valid_df, read_table(spark, tables, "scrape_runs")
    ).read_list()


def run_summary_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each run's retailers in order of arrival, with their offer counts and first five offers."""
    return offers.summary_lines(_load_valid_offers(spark, tables), ["offer_id"])


def _load_valid_offers(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    valid_df = offers.filter_valid_offers(
        read_table(spark, tables, "raw_offers"), strict
    )
    return valid_df.withColumn("deal_id", stable_id("offer", "offer_id"))
