"""The deal message log: a Kafka topic, or a folder of Parquet files with the same schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from offerloom.functions.ids import row_index_in_partition
from offerloom.operators.joins import lookup_join
from offerloom.schemas import MESSAGE_LIMIT, TABLE_SCHEMAS
from offerloom.session import materialize
from offerloom.sources.files import HadoopFileSystem
from offerloom.sources.inputs import stream_parquet

TOPIC_NAME = "deals"

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package on the classpath."""

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    rows_per_batch: int | None = None

    def source_options(self) -> dict[str, str]:
        """Return source options that start at the earliest offset and tolerate records lost to retention."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            # A topic has few partitions, so split their offset ranges to use all cores.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        return options | (
            {"maxOffsetsPerTrigger": str(self.rows_per_batch)}
            if self.rows_per_batch
            else {}
        )

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""
        return records_from_kafka(
            self.spark.read.load(format="kafka", **self.source_options())
        )

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest record."""
        return records_from_kafka(
            self.spark.readStream.load(format="kafka", **self.source_options())
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish each ``payload`` as one unkeyed record."""
        writer = messages.select(col("payload").alias("value")).write.format("kafka")
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.max.request.size": 2 * MESSAGE_LIMIT,
        }
        writer.save(topic=self.name, **options)


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic, used as an archive or to pass messages between jobs without a broker."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""
        return self.spark.read.schema(TABLE_SCHEMAS["deal_topic"]).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest record."""
        return stream_parquet(
            self.spark, self.path, TABLE_SCHEMAS["deal_topic"], self.files_per_batch
        )

    def publish(self, messages: DataFrame) -> None:
        """Append each ``payload`` as one unkeyed record. Each task appends to its own topic partition."""
        records = messages.select(
            row_index_in_partition(monotonically_increasing_id()).alias("msg_offset"),
            spark_partition_id().alias("msg_partition"),
            lit(TOPIC_NAME).alias("topic"),
            current_timestamp().alias("msg_time"),
            lit(None).cast("binary").alias("msg_key"),
            col("payload").cast("binary").alias("msg_value"),
        )
        if HadoopFileSystem(self.spark, self.path).exists(self.path):
            end_offsets = materialize(
                self.read()
                .groupBy("msg_partition")
                .agg((F.max("msg_offset") + 1).alias("end"))
            )
            joined = lookup_join(records, end_offsets, ["msg_partition"], "left")
            offset = (col("msg_offset") + zeroifnull("end")).alias("msg_offset")
            records = joined.select(offset, *records.columns[1:])
        records.write.mode("append").parquet(self.path)


Topic = KafkaTopic | FolderTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port][/name]``, or a file-backed topic otherwise."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, location)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    return KafkaTopic(spark, servers, name or TOPIC_NAME)


def records_from_kafka(df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to match the project's record schema."""
    return df.select("offset", "partition", "topic", "timestamp", "key", "value").toDF(
        "msg_offset", "msg_partition", "topic", "msg_time", "msg_key", "msg_value"
    )
