"""An outbox for publishing messages, so that a rerun sends only those still pending."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, octet_length

from offerloom.schemas import MESSAGE_LIMIT
from offerloom.sources.tables import Table
from offerloom.sources.topic import Topic

logger = logging.getLogger(__name__)


class SendResult(NamedTuple):
    """Counts of messages sent and messages skipped as oversized."""

    sent: int = 0
    oversized: int = 0


class Outbox:
    """Stores messages, deduplicated by ``deal_id``, and then publishes them one load at a time.

    Delivery is at least once: a load interrupted by a crash is resent with the same IDs, which the store deduplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._messages = Table(spark, f"{folder}/messages")
        self.receipts = Table(
            spark, f"{folder}/receipts", "sent bigint, oversized bigint"
        )

    def add(self, messages: DataFrame, max_bytes: int = MESSAGE_LIMIT) -> Outbox:
        """Append new messages. Those with a ``payload`` over ``max_bytes`` are flagged and will not be sent."""
        self._messages.append_new(
            messages.withColumn("oversized", octet_length("payload") > max_bytes),
            ["deal_id"],
        )
        return self

    def read(self) -> DataFrame:
        """Return all sent and pending messages, excluding oversized ones."""
        return _drop_oversized(self._messages.read())

    def loads_missing_from(self, consumer: Table) -> Iterator[tuple[str, DataFrame]]:
        """Iterate over the label and sendable messages of each load that ``consumer`` has not yet processed."""
        return (
            (label, _drop_oversized(load))
            for label, load in self._messages.loads_missing_from(consumer)
        )

    def send(self, topic: Topic) -> SendResult:
        """Publish every load that has no receipt yet."""
        total = SendResult()
        for label, load in self._messages.loads_missing_from(self.receipts):
            topic.publish(_drop_oversized(load))
            counts = load.agg(
                count_if(~col("oversized")).alias("sent"),
                count_if("oversized").alias("oversized"),
            )
            receipt = self.receipts.append(counts, label).read_last_write().first()
            total = SendResult(
                total.sent + receipt.sent, total.oversized + receipt.oversized
            )
        logger.info("sent %d messages and skipped %d oversized ones", *total)
        return total


def _drop_oversized(messages: DataFrame) -> DataFrame:
    return messages.where(~col("oversized")).drop("oversized")
