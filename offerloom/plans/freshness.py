"""Jobs that handle prices that have changed since they were scraped or displayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import freshness
from offerloom.plans.common import (
    DEFAULT_AS_OF,
    timestamp_literal,
    resolve_output_folder,
    save,
    load_snapshot,
)
from offerloom.sources.inputs import read_table
from offerloom.sources.tables import Table


def rescrape_queue(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    clock: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Write each retailer's crawl ``queue``, prioritizing browsed listings whose price has likely changed."""
    events, profiles = (
        read_table(spark, tables, name) for name in ("deal_events", "retailer_profiles")
    )
    queue = freshness.build_rescrape_queue(
        load_snapshot(spark, tables), events, profiles, timestamp_literal(clock)
    )
    return save(queue, resolve_output_folder(spark, output, "rescrape_queue"), "queue")


def watched_price_drops(
    spark: SparkSession, tables: str, output: str | None = None, *, min_drop: int = 10
) -> DataFrame:
    """Append price drops to ``notices`` for listings that a shopper viewed but did not purchase.

    Notices are deduplicated by shopper, listing and price across repeated scrapes and job reruns.
    """
    events, shoppers = (
        read_table(spark, tables, name) for name in ("deal_events", "shoppers")
    )
    price_drops = freshness.find_watched_price_drops(
        events, load_snapshot(spark, tables), shoppers, min_drop
    )
    notices = Table(
        spark, f"{resolve_output_folder(spark, output, 'watched_price_drops')}/notices"
    )
    return notices.append_new(price_drops, ["user_id", "product_url", "price"]).read()


def stale_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Find stored recommendations whose price was already known to have increased at recommendation time."""
    return freshness.find_stale_recommendations(
        read_table(spark, tables, "recommended_deals"), load_snapshot(spark, tables)
    )
