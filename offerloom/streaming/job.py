"""Shared streaming job infrastructure: checkpointing, triggers and idempotent micro-batch processing."""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offerloom.session import cached, default_settings, temporary_steps

logger = logging.getLogger(__name__)

DEFAULT_TRIGGER = "30 seconds"
AVAILABLE_NOW = "available-now"  # Process all available data, then stop

# There is no watermark, so state is never evicted and must be stored off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class MicroBatch(NamedTuple):
    """A micro-batch. Its ``label`` is stable across replays, so tables can skip duplicate writes."""

    rows: DataFrame
    number: int
    size: int
    label: str


def create_stream_writer(
    stream_df: DataFrame, checkpoint: str, trigger: str
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to ``checkpoint``; ``trigger`` is an interval or ``AVAILABLE_NOW``."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(availableNow=True)
        if trigger == AVAILABLE_NOW
        else writer.trigger(processingTime=trigger)
    )


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key_cols``, regardless of how far apart the duplicates arrive.

    Spark shuffles by key before dropping duplicates, so a heavily duplicated key would overload
    a single task. To limit skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(~batch.select(key_cols).to_pandas().duplicated())
            )

    return stream_df.mapInArrow(
        deduplicate_within_batches, stream_df.schema
    ).dropDuplicates(list(key_cols))


class StreamJob(ABC):
    """Base class for jobs that transform a stream and update tables from each micro-batch.

    A job that both reads and writes a table must write that table last, so that on replay
    either the table is unchanged or all of the batch's writes have completed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.checkpoint = checkpoint

    @abstractmethod
    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to ``source``."""

    @abstractmethod
    def handle(self, batch: MicroBatch) -> None:
        """Process one non-empty batch of the prepared stream. Its intermediate tables are removed afterwards."""

    def start(
        self, source: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the query in the background, resuming from the checkpoint if one exists."""
        writer = create_stream_writer(
            self.prepare(source), self.checkpoint, trigger
        ).outputMode(self.output_mode)
        with default_settings(self.spark, _STATE_DEFAULTS):
            return writer.foreachBatch(self._take_batch).start()

    def run(self, source: DataFrame, trigger: str = AVAILABLE_NOW) -> Self:
        """Start the query and block until the backlog is processed or, with an interval trigger, until stopped."""
        self.start(source, trigger).awaitTermination()
        return self

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint never reuses old labels.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with temporary_steps(self.spark), cached(
            self._in_own_session(batch_df)
        ) as batch_df:
            row_count = batch_df.count()
            logger.info(
                "%s: batch %d has %d rows", type(self).__name__, batch_id, row_count
            )
            if row_count:
                self.handle(
                    MicroBatch(
                        batch_df, batch_id, row_count, f"batch-{batch_id}-{query_id}"
                    )
                )

    def _in_own_session(self, batch_df: DataFrame) -> DataFrame:
        """Rebind a batch to the job's session, since stateful queries use a cloned session with AQE disabled."""
        view_name = f"batch_{uuid.uuid4().hex}"
        batch_df.createGlobalTempView(view_name)
        try:
            return self.spark.table(
                f"{self.spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)
