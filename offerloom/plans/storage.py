"""Batch jobs over the topic and the deal store.

``store`` is the location of a live store to read instead of the ``deals`` input table.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, desc, length, lit, zeroifnull

from offerloom.functions.ids import rows_digest
from offerloom.functions.times import utc_day
from offerloom.operators import messages, quality
from offerloom.operators.ordered import number_rows
from offerloom.plans.common import (
    DEFAULT_AS_OF,
    deals_of,
    timestamp_literal,
    resolve_output_folder,
    save,
    resolve_topic,
)
from offerloom.schemas import DEFAULT_USER, LOG_POSITION, RECORD_KEY
from offerloom.session import cached, collect_at_most, materialize
from offerloom.sources.inputs import read_table
from offerloom.sources.snapshots import scan_snapshots
from offerloom.sources.store import DEAL_COLUMNS, DealStore
from offerloom.sources.tables import Table

logger = logging.getLogger(__name__)

EXAMPLE_SALT = "example-salt"
MAX_LOG_DAYS = 3_660

# Maps each table with user ids, other than shoppers, to its row count column in the report.
_ROW_COUNT_COLUMNS = {
    "deals": "deal_rows",
    "recommended_deals": "recommendation_rows",
    "deal_events": "event_rows",
    "search_requests": "search_rows",
}


def topic_replay(
    spark: SparkSession, tables: str, *, topic: str | None = None
) -> DataFrame:
    """Return the topic's raw records, deduplicated and in log order, for debugging and archiving."""
    return messages.replay_records(resolve_topic(spark, tables, topic).read())


def topic_rejects(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
) -> DataFrame:
    """List the records that ingestion drops or stores without their price, and write them to ``quarantine``."""
    invalid_records = messages.get_invalid_records(
        messages.parse_records(resolve_topic(spark, tables, topic).read())
    )
    quarantined = save(
        invalid_records,
        resolve_output_folder(spark, output, "topic_rejects"),
        "quarantine",
    )
    payload_bytes = zeroifnull(length("msg_value")).cast("long")
    return quarantined.select(
        *RECORD_KEY,
        "msg_time",
        "reason",
        "dropped",
        payload_bytes.alias("payload_bytes"),
    )


def topic_offset_gaps(
    spark: SparkSession, tables: str, *, topic: str | None = None
) -> DataFrame:
    """Find offset gaps that ingestion silently skips."""
    return messages.find_offset_gaps(resolve_topic(spark, tables, topic).read())


def store_bootstrap(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Create the ``store`` and seed its two tables, then rerun the idempotent setup and describe the tables."""
    location = f"{resolve_output_folder(spark, output, 'store_bootstrap')}/store"
    store = (
        DealStore(spark, location)
        .create()
        .seed_deals(read_table(spark, tables, "deals"))
    )
    store.recommendations.seed(read_table(spark, tables, "recommended_deals"))
    return DealStore(spark, location).create().describe()


def keyed_upsert(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
) -> DataFrame:
    """Backfill the ``store`` by upserting the whole topic in one batch, and append the changes to ``change_log``.

    Only each deal's latest message is written. Both writes are labelled with a digest of those messages and the
    change log is written last, so a retry logs each change once and rerunning a completed merge writes nothing.
    """
    folder = resolve_output_folder(spark, output, "keyed_upsert")
    store = _create_seeded_store(spark, tables, folder)
    change_log = Table(spark, f"{folder}/change_log")
    latest_messages = materialize(
        messages.get_latest_messages(
            messages.read_messages(resolve_topic(spark, tables, topic).read())
        )
    )
    label = f"merge-{latest_messages.agg(_messages_digest()).first()[0]}"
    if change_log.has(label):
        return messages.compute_upsert_changes(latest_messages, store.deals.read())
    store.upsert_deals(latest_messages, label)
    return change_log.append(
        messages.compute_upsert_changes(
            latest_messages, store.deals.read_before(label)
        ),
        label,
    ).read_last_write()


def store_restore(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    store: str | None = None,
    clock: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Restore deals missing from the ``store`` using the saved snapshots, and return all stored deals.

    If ``store`` is omitted, one is seeded in the output folder from the ``deals`` input table. Restored rows
    are timestamped with ``clock``. Unreadable files and records without an id are listed in ``set_aside``.
    """
    folder = resolve_output_folder(spark, output, "store_restore")
    target = (
        DealStore(spark, store).create()
        if store
        else _create_seeded_store(spark, tables, folder)
    )
    snapshot_records = materialize(
        scan_snapshots(read_table(spark, tables, "snapshot_files"), keep=["written_at"])
    )
    save(snapshot_records.where(col("id").isNull()), folder, "set_aside")
    recovered = quality.recover_deals(
        read_table(spark, tables, "snapshot_deals"),
        snapshot_records,
        timestamp_literal(clock),
    )
    return target.restore_deals(recovered)


def store_compaction(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str | None = None,
) -> DataFrame:
    """Upsert the topic into the ``store`` in daily batches, compact it, and report removed versions per user."""
    store = _create_seeded_store(
        spark, tables, resolve_output_folder(spark, output, "store_compaction")
    )
    topic_messages = messages.read_messages(resolve_topic(spark, tables, topic).read())
    with cached(
        topic_messages.withColumn("day", utc_day(col("msg_time")))
    ) as messages_with_day:
        daily_digests = collect_at_most(
            messages_with_day.groupBy("day").agg(_messages_digest()),
            MAX_LOG_DAYS,
            "days in the topic",
        )
        for day, digest in sorted(daily_digests):
            store.upsert_deals(
                messages_with_day.where(col("day") == day), f"day-{day}-{digest}"
            )
    return store.compact_deals()


def user_deals_lookup(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    user_id: str = DEFAULT_USER,
) -> DataFrame:
    """Fetch all of one user's deals from the ``store``, newest first, without a full scan."""
    store = _create_seeded_store(
        spark, tables, resolve_output_folder(spark, output, "user_deals_lookup")
    )
    ranked_deals = number_rows(
        store.deals_of(user_id),
        [],
        [desc("processed_timestamp"), "deal_id"],
        "recency_no",
    )
    return ranked_deals.select("deal_id", "recency_no", *DEAL_COLUMNS[2:])


def normalize_time(
    spark: SparkSession, tables: str, *, store: str | None = None
) -> DataFrame:
    """Parse each deal's event time string into a timestamp, falling back to its processing time."""
    return quality.with_event_time(deals_of(spark, tables, store)).select(
        "deal_id", "event_time", "time_status"
    )


def clean_nulls(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    store: str | None = None,
) -> DataFrame:
    """Fill missing values and write the deals to ``clean``; deals without a valid price go to ``rejected``."""
    folder = resolve_output_folder(spark, output, "clean_nulls")
    clean, rejected = quality.split_clean_and_rejected(deals_of(spark, tables, store))
    save(rejected, folder, "rejected")
    return save(clean, folder, "clean").select(
        "deal_id",
        "user_id",
        "item",
        "retailer",
        "price",
        "discount",
        "pct",
        "url",
        "filled_fields",
    )


def price_outliers(
    spark: SparkSession, tables: str, *, store: str | None = None
) -> DataFrame:
    """Find likely misparsed prices that differ from their listing's median by more than a factor of ten."""
    return quality.find_price_outliers(deals_of(spark, tables, store))


def ingest_latency(
    spark: SparkSession, tables: str, *, store: str | None = None
) -> DataFrame:
    """Report daily ingested deal counts and scrape-to-store latency."""
    return quality.daily_latency(deals_of(spark, tables, store))


def snapshot_store_reconcile(
    spark: SparkSession, tables: str, *, store: str | None = None
) -> DataFrame:
    """Find deals that are missing from the store or the snapshot, or that differ between the two."""
    return quality.reconcile(
        read_table(spark, tables, "snapshot_deals"), deals_of(spark, tables, store)
    )


def pseudonymize_users(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    salt: str = EXAMPLE_SALT,
) -> DataFrame:
    """Copy the five user tables with PII removed and user ids replaced by tokens, and count rows per token.

    Anyone who knows the salt can test guessed ids against the tokens, so pass a secret one.
    """
    if salt == EXAMPLE_SALT:
        logger.warning(
            "tokens made with the example salt protect nobody; pass a secret salt"
        )
    folder = resolve_output_folder(spark, output, "pseudonymize_users")
    token_dfs = [
        save(
            quality.pseudonymize(read_table(spark, tables, table_name), salt),
            folder,
            table_name,
        ).select(col("user_id").alias("user_token"), lit(table_name).alias("source"))
        for table_name in ("shoppers", *_ROW_COUNT_COLUMNS)
    ]
    source = col("source")
    grouped_by_token = (
        reduce(DataFrame.unionByName, token_dfs).dropna().groupBy("user_token")
    )
    return grouped_by_token.agg(
        bool_or(source == "shoppers").alias("has_profile"),
        *(
            count_if(source == table_name).alias(count_column)
            for table_name, count_column in _ROW_COUNT_COLUMNS.items()
        ),
    )


def _messages_digest() -> Column:
    return rows_digest("deal_id", *LOG_POSITION, *messages.CONTENT_COLUMNS)


def _create_seeded_store(spark: SparkSession, tables: str, folder: str) -> DealStore:
    return DealStore(spark, f"{folder}/store").seed_deals(
        read_table(spark, tables, "deals")
    )
