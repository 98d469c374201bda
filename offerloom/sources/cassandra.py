"""Cassandra sink for deals and recommendations, as an alternative to Parquet. Requires the Spark Cassandra connector."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from offerloom.operators.ranking import get_latest_rows
from offerloom.schemas import LOG_POSITION, TABLE_SCHEMAS
from offerloom.session import default_settings
from offerloom.sources.store import DEAL_COLUMNS

_CATALOG = {
    "spark.sql.catalog.cassandra": "com.datastax.spark.connector.datasource.CassandraCatalog"
}
_PRIMARY_KEYS = {"deals": "deal_id", "recommended_deals": "recommendation_id"}


class CassandraWriter:
    """A :class:`offerloom.sources.store.StoreWriter` backed by a Cassandra keyspace."""

    def __init__(self, spark: SparkSession, keyspace: str, replication_factor: int = 1):
        if not re.fullmatch(r"\w+", keyspace, re.ASCII):
            raise ValueError(
                f"a keyspace may be named only with letters, digits and '_': {keyspace!r}"
            )
        self.spark = spark
        self.keyspace = keyspace
        self.replicas = replication_factor

    def create(self) -> CassandraWriter:
        """Create the keyspace and tables if missing. For another replication strategy, create the keyspace first."""
        with default_settings(self.spark, _CATALOG):
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS cassandra.{self.keyspace} "
                f"WITH DBPROPERTIES (class = 'SimpleStrategy', replication_factor = '{self.replicas:d}')"
            )
            for table, key in _PRIMARY_KEYS.items():
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS cassandra.{self.keyspace}.{table} ({TABLE_SCHEMAS[table]}) "
                    f"USING cassandra PARTITIONED BY ({key})"
                )
        return self

    def upsert_deals(self, messages: DataFrame, label: str) -> None:
        """Upsert deals using arrival time as the write timestamp, so a retried batch cannot overwrite newer data."""
        latest_messages = get_latest_rows(messages, ["deal_id"], LOG_POSITION)
        deals = latest_messages.select(
            *DEAL_COLUMNS, unix_micros("msg_time").alias("written_at")
        )
        self._save(deals, table="deals", writetime="written_at")

    def upsert_recommendations(self, recommendations: DataFrame, label: str) -> None:
        """Upsert recommendations by ``recommendation_id``."""
        self._save(recommendations, table="recommended_deals")

    def _save(self, rows: DataFrame, **options: str) -> None:
        rows.write.format("org.apache.spark.sql.cassandra").mode("append").save(
            keyspace=self.keyspace, **options
        )
