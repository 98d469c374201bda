"""Parse topic records into messages and audit the topic log.

Redelivered records are exact duplicates, so ``distinct`` is enough to deduplicate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    length,
    struct,
    when,
    zeroifnull,
)

from offerloom.functions.payloads import parse_document
from offerloom.functions.text import decode_utf8
from offerloom.operators.joins import lookup_join
from offerloom.operators.ordered import (
    sort_within_groups,
    number_rows,
    previous_non_null,
)
from offerloom.schemas import LOG_POSITION, MESSAGE_SCHEMA, RECORD_KEY

CONTENT_COLUMNS = (
    "user_id",
    "item",
    "retailer",
    "price",
    "discount",
    "url",
    "original_timestamp",
)


def parse_records(records: DataFrame) -> DataFrame:
    """Add the parsed payload fields, ``processed_timestamp``, and the validation result.

    ``reason`` is null for valid records. ``empty``, ``malformed`` and ``no_id`` records are flagged
    as ``dropped`` and have a null ``deal_id``; ``bad_price`` records are kept with a null price.
    """
    parsed = records.select(
        "*", parse_document(decode_utf8(col("msg_value")), f"struct<{MESSAGE_SCHEMA}>")
    )
    message = when(col("complete"), col("document"))
    reason = (
        when(zeroifnull(length("msg_value")) == 0, "empty")
        .when(message.isNull(), "malformed")
        .when(message["deal_id"].isNull(), "no_id")
        # Any JSON value can be parsed as a string, so only the price can have a type mismatch.
        .when(col("flawed").isNotNull(), "bad_price")
    )
    return parsed.select(
        *records.columns,
        *(message[name].alias(name) for name in ("deal_id", *CONTENT_COLUMNS[:-1])),
        message["timestamp"].alias("original_timestamp"),
        current_timestamp().alias("processed_timestamp"),
        reason.alias("reason"),
        message["deal_id"].isNull().alias("dropped"),
    )


def filter_ingestible_messages(parsed: DataFrame) -> DataFrame:
    """Return the parsed records eligible for ingestion, without their raw payload."""
    ingestible = parsed.where(~col("dropped")).withColumn(
        "key_text", decode_utf8(col("msg_key"))
    )
    return ingestible.drop("msg_key", "msg_value", "reason", "dropped")


def read_messages(records: DataFrame) -> DataFrame:
    """Parse ``records`` into ingestible messages without deduplicating redeliveries."""
    return filter_ingestible_messages(parse_records(records))


def get_invalid_records(parsed: DataFrame) -> DataFrame:
    """Return the distinct records that have a failure ``reason``, with their raw bytes unchanged."""
    columns = [
        *RECORD_KEY,
        "topic",
        "msg_time",
        "msg_key",
        "msg_value",
        "reason",
        "dropped",
    ]
    return parsed.where(col("reason").isNotNull()).select(*columns).distinct()


def replay_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, number them within each topic partition, and decode their key and payload."""
    return number_rows(
        records.drop("topic").distinct(), ["msg_partition"], ["msg_offset"], "read_no"
    ).select(
        *RECORD_KEY,
        "read_no",
        "msg_time",
        decode_utf8(col("msg_key")).alias("key_text"),
        decode_utf8(col("msg_value")).alias("payload"),
        length("msg_value").cast("long").alias("payload_bytes"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive records in each topic partition."""
    positions = records.select(*LOG_POSITION).distinct()
    lagged = sort_within_groups(positions, ["msg_partition"], ["msg_offset"]).scan(
        offset_before=previous_non_null(col("msg_offset")),
        time_before=previous_non_null(col("msg_time")),
    )
    missing_count = col("msg_offset") - col("offset_before") - 1
    return lagged.rows.where(missing_count > 0).select(
        "msg_partition",
        (col("offset_before") + 1).alias("first_missing"),
        (col("msg_offset") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
        "time_before",
        col("msg_time").alias("time_after"),
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return each deal's latest message by log position, with the deal's ``message_count``."""
    latest = F.max(
        struct(*LOG_POSITION, *CONTENT_COLUMNS, "processed_timestamp")
    ).alias("newest")
    deals = messages.groupBy("deal_id").agg(
        latest, count_distinct(*RECORD_KEY).alias("message_count")
    )
    return deals.select("deal_id", "newest.*", "message_count")


def compute_upsert_changes(latest_messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each deal's upsert ``action`` and old and new price, given the output of :func:`get_latest_messages`.

    A message at or before the stored row's log position leaves that row ``unchanged``.
    """
    existing = stored.select(
        "deal_id",
        struct(*CONTENT_COLUMNS).alias("old"),
        struct(*LOG_POSITION).alias("old_position"),
    )
    is_update = (struct(*CONTENT_COLUMNS) != col("old")) & (
        struct(*LOG_POSITION) > col("old_position")
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(is_update, "updated")
        .otherwise("unchanged")
    )
    return (
        latest_messages.join(existing, "deal_id", "left")
        .withColumns(
            {"action": action, "old_price": col("old.price"), "new_price": col("price")}
        )
        .select("deal_id", "action", "old_price", "new_price", "message_count")
    )


def backlog_by_partition(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Count total and pending messages per partition. Pending means the deal's stored row is missing or earlier in the log."""
    position = struct(*LOG_POSITION)
    received = messages.select("deal_id", *LOG_POSITION).distinct()
    joined = lookup_join(
        received,
        stored.select("deal_id", position.alias("applied")),
        ["deal_id"],
        "left",
    )
    is_pending = col("applied").isNull() | (position > col("applied"))
    return joined.groupBy("msg_partition").agg(
        count("*").alias("message_count"),
        count_if(is_pending).alias("waiting_count"),
        F.min(when(is_pending, col("msg_time"))).alias("waiting_since"),
    )
