"""Structured Streaming jobs.

With the default ``trigger`` a job processes all available data and returns its output table; with
an interval such as ``30 seconds`` it runs until it is stopped. ``topic`` is a broker or a folder to
read instead of the saved topic log in the input tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators.recommend import LIST_LENGTH
from offerloom.plans import services
from offerloom.plans.common import (
    resolve_output_folder,
    load_scoring_inputs,
    load_snapshot,
    resolve_topic,
)
from offerloom.schemas import FEED_THRESHOLD
from offerloom.sources.inputs import read_table, stream_table, table_path
from offerloom.sources.store import DealStore
from offerloom.streaming import ingest, listings, scoring, shoppers
from offerloom.streaming.backlog import drain_backlog
from offerloom.streaming.job import AVAILABLE_NOW


def stream_ingest_deals(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
    trigger: str = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the topic into the ``store``, seeded from the ``deals`` input table."""
    folder = resolve_output_folder(spark, output, "stream_ingest_deals")
    store_path = f"{folder}/store"
    store = DealStore(spark, store_path).seed_deals(read_table(spark, tables, "deals"))
    services.ingest(
        spark,
        topic or table_path(tables, "deal_topic"),
        store_path,
        f"{folder}/checkpoint",
        trigger=trigger,
    )
    return store.read_deals()


def topic_to_recommendations(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
    trigger: str = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the topic into both ``store`` tables and return the recommendations served to all users."""
    folder = resolve_output_folder(spark, output, "topic_to_recommendations")
    store = DealStore(spark, f"{folder}/store").seed_deals(
        read_table(spark, tables, "deals")
    )
    store.recommendations.seed(read_table(spark, tables, "recommended_deals"))
    job = scoring.DealConsumer(
        spark, store, f"{folder}/checkpoint", *load_scoring_inputs(spark, tables)
    )
    return job.run(resolve_topic(spark, tables, topic).read_stream(), trigger).served()


def stream_clean_deals(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
    trigger: str = AVAILABLE_NOW,
    arrival_as_clock: bool = False,
) -> DataFrame:
    """Maintain ``clean``: the latest valid message per deal, with timestamps parsed and missing values filled.

    An unparseable timestamp falls back to the processing time or, with ``arrival_as_clock``, to the
    record's arrival time, which is deterministic on replay. Invalid records go to ``rejects``.
    """
    job = ingest.DealCleaning(
        spark,
        resolve_output_folder(spark, output, "stream_clean_deals"),
        arrival_as_clock,
    )
    return job.run(resolve_topic(spark, tables, topic).read_stream(), trigger).read()


def stream_rate_limit(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
    rows_per_batch: int | None = None,
) -> DataFrame:
    """Ingest a backlog into the ``store`` in bounded micro-batches and report which batch delivered each record.

    ``rows_per_batch`` defaults to a quarter of the backlog. Batch sizes are written to ``batch_sizes``.
    """
    folder = resolve_output_folder(spark, output, "stream_rate_limit")
    backlog = resolve_topic(spark, tables, topic)
    batch_size = rows_per_batch or max(math.ceil(backlog.read().count() / 4), 1)
    job = ingest.AuditedIngest(spark, DealStore(spark, f"{folder}/store"), folder)
    drain_backlog(job, backlog, batch_size)
    return job.deliveries()


def flatten_envelope(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
    trigger: str = AVAILABLE_NOW,
) -> DataFrame:
    """Append every delivered message to ``messages`` as a flat row with its partition and offset."""
    folder = resolve_output_folder(spark, output, "flatten_envelope")
    records = resolve_topic(spark, tables, topic).read_stream()
    ingest.start_archive(
        records, f"{folder}/messages", f"{folder}/checkpoint", trigger
    ).awaitTermination()
    return spark.read.schema(ingest.flatten_records(records).schema).parquet(
        f"{folder}/messages"
    )


def stream_batch_counts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
    trigger: str = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor the topic: maintain ``counts`` of received and parsed records per 30-second window, with sample IDs."""
    job = ingest.ArrivalCounts(
        spark, resolve_output_folder(spark, output, "stream_batch_counts")
    )
    return job.run(resolve_topic(spark, tables, topic).read_stream(), trigger).read()


def stream_retailer_windows(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
    trigger: str = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``hours``: message counts and price statistics per retailer and event-time hour, including late data."""
    job = listings.HourlyRetailerStats(
        spark, resolve_output_folder(spark, output, "stream_retailer_windows")
    )
    return job.run(
        resolve_topic(spark, tables, topic).read_stream(), trigger
    ).hours.read()


def stream_discount_feed(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
    trigger: str = AVAILABLE_NOW,
    threshold: int = FEED_THRESHOLD,
) -> DataFrame:
    """Maintain the home ``feed``: add listings whose discount reaches ``threshold``, remove those that fall below."""
    job = listings.LiveFeed(
        spark, resolve_output_folder(spark, output, "stream_discount_feed"), threshold
    )
    return job.run(
        resolve_topic(spark, tables, topic).read_stream(), trigger
    ).feed.read()


def stream_price_drop_alerts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
    trigger: str = AVAILABLE_NOW,
) -> DataFrame:
    """Add a row to ``alerts`` whenever a listing's price drops by 20% or more."""
    job = listings.PriceDropAlerts(
        spark, resolve_output_folder(spark, output, "stream_price_drop_alerts")
    )
    return job.run(
        resolve_topic(spark, tables, topic).read_stream(), trigger
    ).alerts.read()


def stream_scoring(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
    trigger: str = AVAILABLE_NOW,
    min_score: float = scoring.MIN_SCORE,
) -> DataFrame:
    """Score each incoming deal for its user and upsert those reaching ``min_score`` into ``recommended_deals``."""
    folder = resolve_output_folder(spark, output, "stream_scoring")
    job = scoring.InterestScoring(
        spark, folder, *load_scoring_inputs(spark, tables), min_score
    )
    return (
        job.run(resolve_topic(spark, tables, topic).read_stream(), trigger)
        .scores.read()
        .drop("scorer")
    )


def stream_top_recommendations(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
    trigger: str = AVAILABLE_NOW,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Maintain ``lists`` of each user's top ``k`` deals as new deals arrive and old discounts end."""
    folder = resolve_output_folder(spark, output, "stream_top_recommendations")
    job = scoring.TopRecommendations(
        spark, folder, *load_scoring_inputs(spark, tables), k
    )
    return job.run(
        resolve_topic(spark, tables, topic).read_stream(), trigger
    ).lists.read()


def stream_user_features(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    trigger: str = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each user's browsing ``features`` for real-time scoring."""
    job = shoppers.UserFeatures(
        spark,
        resolve_output_folder(spark, output, "stream_user_features"),
        load_snapshot(spark, tables),
    )
    return job.run(stream_table(spark, tables, "deal_events"), trigger).read()


def stream_browse_sessions(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    trigger: str = AVAILABLE_NOW,
) -> DataFrame:
    """Group each user's events into ``sessions`` with a 30-minute inactivity gap."""
    job = shoppers.BrowseSessions(
        spark, resolve_output_folder(spark, output, "stream_browse_sessions")
    )
    return job.run(stream_table(spark, tables, "deal_events"), trigger).sessions.read()


def stream_trending_listings(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    trigger: str = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``rankings`` of the five most browsed listings per category over a 24-hour sliding window."""
    folder = resolve_output_folder(spark, output, "stream_trending_listings")
    job = shoppers.TrendingListings(spark, folder, load_snapshot(spark, tables))
    return job.run(stream_table(spark, tables, "deal_events"), trigger).rankings.read()


def stream_recommendation_feedback(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    trigger: str = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``feedback``: whether each recommended deal was clicked or purchased within 24 hours."""
    job = shoppers.RecommendationFeedback(
        spark, resolve_output_folder(spark, output, "stream_recommendation_feedback")
    )
    source = job.merge_sources(
        stream_table(spark, tables, "recommended_deals"),
        stream_table(spark, tables, "deal_events"),
    )
    return job.run(source, trigger).feedback.read()
