"""Streaming ingestion from the topic into the deal store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from offerloom.functions.times import SECOND, interval_start
from offerloom.operators.joins import lookup_join
from offerloom.operators.messages import (
    get_invalid_records,
    filter_ingestible_messages,
    parse_records,
    read_messages,
)
from offerloom.operators.ordered import number_rows
from offerloom.operators.quality import with_event_time, fill_missing_text
from offerloom.operators.ranking import collect_top_k
from offerloom.schemas import LOG_POSITION, RECORD_KEY, TABLE_SCHEMAS
from offerloom.session import materialize, create_single_row_df
from offerloom.sources.store import DEAL_COLUMNS, BatchWriter, DealStore
from offerloom.sources.tables import KeyedTable, Table
from offerloom.streaming.job import (
    DEFAULT_TRIGGER,
    MicroBatch,
    StreamJob,
    create_stream_writer,
)

logger = logging.getLogger(__name__)

STOP = "stop"  # fail the query; a restart replays the batch
QUARANTINE = "quarantine"  # quarantine the batch and continue
SAMPLE_SIZE = 5


class DealIngest(StreamJob):
    """Upserts the topic's messages into a store, creating the store if it does not exist.

    The stream is stateless: the store keeps the message with the latest log position, so
    redeliveries, replays and batch order do not affect the result. Invalid records go to the store's
    rejects table. ``write`` overrides the store's upsert, for example to write to another database.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: DealStore,
        checkpoint: str,
        *,
        write: BatchWriter | None = None,
        on_failure: str = STOP,
    ):
        if on_failure not in (STOP, QUARANTINE):
            raise ValueError(
                f"on_failure must be {STOP!r} or {QUARANTINE!r}, not {on_failure!r}"
            )
        super().__init__(spark, checkpoint)
        self.store = store.create()
        self.write = write or store.upsert_deals
        self.on_failure = on_failure

    def prepare(self, source: DataFrame) -> DataFrame:
        # Only invalid records need their raw payload later, so keep other payloads out of the cached batch.
        return parse_records(source).withColumn(
            "msg_value", when(col("reason").isNotNull(), col("msg_value"))
        )

    def handle(self, batch: MicroBatch) -> None:
        parsed_count, invalid_count = batch.rows.agg(
            count("deal_id"), count("reason")
        ).first()
        logger.info(
            "batch %d: %d messages, %d faulty records",
            batch.number,
            parsed_count,
            invalid_count,
        )
        if invalid_count:
            self.store.rejects.append(get_invalid_records(batch.rows), batch.label)
        if not parsed_count or self.store.quarantine.has(batch.label):
            return
        messages = filter_ingestible_messages(batch.rows).withColumn(
            "batch_id", lit(batch.number)
        )
        try:
            self.write(messages, batch.label)
        except Exception as error:
            logger.error("batch %d could not be stored: %r", batch.number, error)
            if self.on_failure == STOP:
                raise
            self.store.quarantine.append(
                messages.withColumn("error", lit(repr(error))), batch.label
            )

    def retry_quarantine(self) -> None:
        """Retry the quarantined batches, preserving newer deal versions. Call only while the stream is stopped."""
        for label, messages in self.store.quarantine.loads_missing_from(
            self.store.retries
        ):
            self.write(messages.drop("error"), label)
            self.store.retries.append(
                messages.groupBy("batch_id").agg(count("*").alias("messages")), label
            )

    def outcomes(self) -> DataFrame:
        """Return whether each message since the last compaction was ``stored`` or ``quarantined`` on first delivery.

        ``batch_no`` numbers only the batches that contained messages.
        """
        message_key = [*RECORD_KEY, "deal_id"]
        stored = self.store.deals.log.read().select(
            *message_key, "batch_id", lit("stored").alias("outcome")
        )
        quarantined = self.store.quarantine.read().select(
            *message_key, "batch_id", lit("quarantined").alias("outcome")
        )
        deliveries = stored.unionByName(quarantined).where(col("batch_id") >= 0)
        batches = materialize(
            number_rows(
                deliveries.select("batch_id").distinct(), [], ["batch_id"], "batch_no"
            )
        )
        first_deliveries = deliveries.groupBy(*message_key).agg(
            F.min(struct("batch_id", "outcome")).alias("first")
        )
        numbered = lookup_join(
            first_deliveries.select(*message_key, "first.*"), batches, ["batch_id"]
        )
        return numbered.select(*message_key, col("batch_no").cast("int"), "outcome")


class AuditedIngest(DealIngest):
    """An ingestion job that also writes each batch's size and delivered records to audit tables."""

    def __init__(self, spark: SparkSession, store: DealStore, folder: str):
        super().__init__(spark, store, f"{folder}/checkpoint")
        self.batch_sizes = Table(
            spark, f"{folder}/batch_sizes", "batch_no int, input_rows bigint"
        )
        self._deliveries = Table(
            spark,
            f"{folder}/deliveries",
            "msg_partition int, msg_offset bigint, msg_time timestamp, batch_no int",
        )

    def handle(self, batch: MicroBatch) -> None:
        super().handle(batch)
        batch_no = batch.number + 1
        self._deliveries.append(
            batch.rows.withColumn("batch_no", lit(batch_no)), batch.label
        )
        self.batch_sizes.append(
            create_single_row_df(self.spark, batch_no=batch_no, input_rows=batch.size),
            batch.label,
        )

    def deliveries(self) -> DataFrame:
        """Return each record with its count of ``deliveries`` and the batch that first delivered it."""
        grouped = self._deliveries.read().groupBy(*RECORD_KEY, "msg_time")
        return grouped.agg(
            count("*").alias("deliveries"), F.min("batch_no").alias("batch_no")
        )


class DealCleaning(StreamJob):
    """Normalises timestamps, fills missing values and keeps each deal's latest message that has a price.

    Invalid records never overwrite a deal. They are deduplicated and stored in ``rejects`` with their reason.
    """

    def __init__(
        self, spark: SparkSession, folder: str, arrival_as_clock: bool = False
    ):
        super().__init__(spark, f"{folder}/checkpoint")
        self.arrival_as_clock = arrival_as_clock
        self.clean = KeyedTable(
            spark,
            f"{folder}/clean",
            """deal_id string, user_id string, item string, retailer string, price double, discount string, pct int,
            url string, filled_fields int, event_time timestamp, time_status string,
            msg_time timestamp, msg_partition int, msg_offset bigint""",
            ["deal_id"],
            precedence=LOG_POSITION,
        )
        self.rejects = KeyedTable(
            spark,
            f"{folder}/rejects",
            f"{TABLE_SCHEMAS['deal_topic']}, reason string",
            RECORD_KEY,
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        parsed = parse_records(source).withColumnRenamed("reason", "fault")
        if self.arrival_as_clock:
            parsed = parsed.withColumn("processed_timestamp", col("msg_time"))
        validated = fill_missing_text(with_event_time(parsed)).withColumn(
            "reason", coalesce("fault", "reason")
        )
        return validated.withColumn(
            "msg_value", when(col("reason").isNotNull(), col("msg_value"))
        )

    def handle(self, batch: MicroBatch) -> None:
        self.rejects.upsert(get_invalid_records(batch.rows), batch.label)
        self.clean.upsert(batch.rows.where(col("reason").isNull()), batch.label)

    def read(self) -> DataFrame:
        """Return the cleaned deals without their log position columns."""
        return self.clean.read().drop(*LOG_POSITION)


class ArrivalCounts(StreamJob):
    """Counts received and parsed records per interval, keeping the smallest deal ids as a sample."""

    def __init__(self, spark: SparkSession, folder: str, interval_seconds: int = 30):
        super().__init__(spark, f"{folder}/checkpoint")
        self.interval = interval_seconds * SECOND
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            "interval_start timestamp, received bigint, parsed bigint, sample array<string>",
            ["interval_start"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        start = interval_start(col("msg_time"), self.interval).alias("interval_start")
        return parse_records(source).select(
            start, "deal_id", "user_id", "item", "retailer", "price"
        )

    def handle(self, batch: MicroBatch) -> None:
        messages = batch.rows.where(col("deal_id").isNotNull())
        logger.info("batch %d: %d rows parsed", batch.number, messages.count())
        for row in messages.drop("interval_start").take(SAMPLE_SIZE):
            logger.info("batch %d: %s", batch.number, row.asDict())

        key = self.counts.key
        stored_counts = self.counts.read(matching=batch.rows)
        batch_counts = batch.rows.groupBy(*key).agg(
            count("*").alias("received"), count("deal_id").alias("parsed")
        )
        totals = (
            stored_counts.drop("sample")
            .unionByName(batch_counts)
            .groupBy(*key)
            .agg(F.sum("received").alias("received"), F.sum("parsed").alias("parsed"))
        )
        ids = stored_counts.select(
            *key, explode("sample").alias("deal_id")
        ).unionByName(messages.select(*key, "deal_id"))
        smallest_ids = collect_top_k(ids, key, ["deal_id"], SAMPLE_SIZE, ["deal_id"])
        samples = smallest_ids.select(*key, col("shortlist.deal_id").alias("sample"))
        self.counts.upsert(totals.join(samples, key, "left"), batch.label)

    def read(self) -> DataFrame:
        """Return the counts, with each sample as a comma-separated string."""
        return (
            self.counts.read()
            .withColumn("sample_ids", array_join("sample", ","))
            .drop("sample")
        )


def flatten_records(records: DataFrame) -> DataFrame:
    """Return one flat row per delivered message, including its log position."""
    return read_messages(records).select(
        *DEAL_COLUMNS, "key_text", "topic", *RECORD_KEY
    )


def start_archive(
    records: DataFrame, path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append :func:`flatten_records` output to a Parquet folder. The file sink writes each batch exactly once."""
    return (
        create_stream_writer(flatten_records(records), checkpoint, trigger)
        .format("parquet")
        .start(path)
    )
