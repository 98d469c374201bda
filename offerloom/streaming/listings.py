"""Streaming jobs over the message stream: hourly retailer stats, the home feed and price drop alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct, when

from offerloom.functions.prices import stated_percent
from offerloom.functions.times import HOUR, interval_start, parse_iso_time
from offerloom.operators.messages import read_messages
from offerloom.operators.ordered import (
    next_non_null,
    sort_within_groups,
    previous_non_null,
)
from offerloom.operators.ranking import get_latest_rows
from offerloom.schemas import FEED_THRESHOLD, LOG_POSITION, RECORD_KEY, UNKNOWN_RETAILER
from offerloom.session import cached
from offerloom.sources.tables import KeyedTable, Table
from offerloom.streaming.job import MicroBatch, StreamJob, deduplicate_stream


def get_latest_per_listing(records: DataFrame) -> DataFrame:
    """Return the latest message for each URL. In update mode, a batch emits only URLs that received messages."""
    messages = (
        read_messages(records)
        .where(col("url") != "")
        .withColumn("pct", stated_percent(col("discount")))
    )
    latest_message = F.max(
        struct(*LOG_POSITION, "deal_id", "item", "retailer", "price", "pct")
    )
    return (
        messages.groupBy("url")
        .agg(latest_message.alias("newest"))
        .select("url", "newest.*")
    )


class HourlyRetailerStats(StreamJob):
    """Aggregates message counts and prices by retailer and event-time hour, including late-arriving messages."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, f"{output_dir}/checkpoint")
        self.hours = KeyedTable(
            spark,
            f"{output_dir}/hours",
            """hour_start timestamp, retailer string, message_count bigint, priced_count bigint,
            min_price double, mean_price double""",
            ["hour_start", "retailer"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        event_time = coalesce(parse_iso_time(col("original_timestamp")), "msg_time")
        messages = read_messages(source).select(
            *RECORD_KEY,
            interval_start(event_time, HOUR).alias("hour_start"),
            coalesce("retailer", lit(UNKNOWN_RETAILER)).alias("retailer"),
            when(col("price") > 0, col("price")).alias("price"),
        )
        hourly_groups = deduplicate_stream(messages, RECORD_KEY).groupBy(
            *self.hours.key
        )
        return hourly_groups.agg(
            count("*").alias("message_count"),
            count("price").alias("priced_count"),
            F.min("price").alias("min_price"),
            avg("price").alias("mean_price"),
        )

    def handle(self, batch: MicroBatch) -> None:
        self.hours.upsert(batch.rows, batch.label)


class LiveFeed(StreamJob):
    """Maintains a feed of listings whose latest message has a discount of at least ``threshold`` percent."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, threshold: int = FEED_THRESHOLD
    ):
        super().__init__(spark, f"{output_dir}/checkpoint")
        self.threshold = threshold
        self.feed = KeyedTable(
            spark,
            f"{output_dir}/feed",
            "url string, deal_id string, item string, retailer string, price double, pct int, msg_time timestamp",
            ["url"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return get_latest_per_listing(source)

    def handle(self, batch: MicroBatch) -> None:
        self.feed.upsert(
            batch.rows,
            batch.label,
            remove=col("pct").isNull() | (col("pct") < self.threshold),
        )


class PriceDropAlerts(StreamJob):
    """Emits an alert when a listing's price drops by at least 20% from its previous message.

    Alerts are written in the batch that triggers them. Records must arrive in ``msg_time`` order,
    but records with the same timestamp may span batches. Messages with the latest timestamp are
    therefore kept in ``pending`` and re-evaluated with the next batch, which updates or retracts any
    invalidated alerts. Messages delivered or redelivered after a later one go to ``out_of_order``.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, f"{output_dir}/checkpoint")
        schema = """msg_partition int, msg_offset bigint, deal_id string, url string, previous_price double,
            price double, msg_time timestamp"""
        self.alerts = KeyedTable(spark, f"{output_dir}/alerts", schema, RECORD_KEY)
        self.out_of_order = KeyedTable(
            spark, f"{output_dir}/out_of_order", schema, RECORD_KEY
        )
        self.last_prices = KeyedTable(
            spark, f"{output_dir}/last_prices", schema, ["url"], lookup_by="url"
        )
        self.pending = Table(spark, f"{output_dir}/pending", schema)

    def prepare(self, source: DataFrame) -> DataFrame:
        priced_messages = read_messages(source).where(
            (col("url") != "") & (col("price") > 0)
        )
        return priced_messages.select(*LOG_POSITION, "deal_id", "url", "price")

    def handle(self, batch: MicroBatch) -> None:
        incoming = (
            batch.rows.unionByName(self.pending.read(), allowMissingColumns=True)
            .groupBy(*batch.rows.columns)
            .agg(F.max("previous_price").alias("judged_against"))
        )
        stored_prices = (
            self.last_prices.read(matching=incoming)
            .drop("previous_price")
            .withColumn("is_known", lit(True))
        )
        timeline = sort_within_groups(
            incoming.unionByName(stored_prices, allowMissingColumns=True),
            ["url"],
            [*LOG_POSITION, "is_known"],
        )
        scanned = timeline.scan(
            previous_price=previous_non_null(col("price")),
            is_overtaken=next_non_null(col("is_known")),
        )
        with cached(scanned.rows.where(col("is_known").isNull())) as messages:
            out_of_order = messages.where("is_overtaken")
            in_order = messages.where(col("is_overtaken").isNull())
            # Skip if this batch already updated last_prices, or a replay would flag all of it as out of order.
            if not self.last_prices.log.has(batch.label) and not out_of_order.isEmpty():
                self.out_of_order.upsert(
                    out_of_order.withColumn("previous_price", lit(None)), batch.label
                )
            is_drop = _is_price_drop("previous_price")
            was_drop = _is_price_drop("judged_against")
            alert_changed = (is_drop | was_drop) & ~col("previous_price").eqNullSafe(
                col("judged_against")
            )
            self.alerts.upsert(
                in_order.where(alert_changed), batch.label, remove=~is_drop
            )

            is_final = col("msg_time") < in_order.agg(F.max("msg_time")).scalar()
            self.last_prices.upsert(
                get_latest_rows(in_order.where(is_final), ["url"], LOG_POSITION),
                batch.label,
            )
            self.pending.replace(in_order.where(~is_final), batch.label)


def _is_price_drop(previous_price_col: str) -> Column:
    return (col("price") * 5 <= col(previous_price_col) * 4).eqNullSafe(True)
