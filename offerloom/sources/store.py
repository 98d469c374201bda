"""The deal store: keyed tables of deals and recommendations that support lookups by user."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from offerloom.schemas import LOG_POSITION, TABLE_SCHEMAS
from offerloom.sources.tables import KeyedTable, Table

# Takes a batch of messages and a label that is stable across retries of that batch.
BatchWriter = Callable[[DataFrame, str], object]

DEAL_COLUMNS = [field.split()[0] for field in TABLE_SCHEMAS["deals"].split(",")]

# Provenance of each deal version. These are null for bulk-loaded rows, so any message takes precedence.
_PROVENANCE_COLUMNS = {
    "msg_time": "timestamp",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "batch_id": "bigint",
}
_RESTORE_BATCH_ID = -1


class StoreWriter(Protocol):
    """A streaming sink for deals and recommendations. Writes must be idempotent per label."""

    def create(self) -> object:
        """Create the deals and recommendations tables if they do not exist."""

    def upsert_deals(self, messages: DataFrame, label: str) -> None:
        """Upsert the nine deal columns. Messages include their log position, and the latest must take precedence."""

    def upsert_recommendations(self, recommendations: DataFrame, label: str) -> None:
        """Upsert the five recommendation columns. Input ids are unique."""


class DealStore:
    """The namespace at ``location`` containing the ``deals`` and ``recommended_deals`` tables.

    It also contains ``rejects`` (invalid records found during ingestion), ``quarantine`` (batches of
    valid messages that failed to write) and ``retries`` (quarantined batches that were written later).
    """

    def __init__(self, spark: SparkSession, location: str):
        deal_schema = ", ".join(
            [
                TABLE_SCHEMAS["deals"],
                *(f"{name} {dtype}" for name, dtype in _PROVENANCE_COLUMNS.items()),
            ]
        )
        self.deals = KeyedTable(
            spark,
            f"{location}/deals",
            deal_schema,
            ["deal_id"],
            precedence=LOG_POSITION,
            lookup_by="user_id",
            compact_after=None,
        )
        self.recommendations = recommendation_table(spark, location)
        self.rejects = Table(
            spark,
            f"{location}/rejects",
            f"{TABLE_SCHEMAS['deal_topic']}, reason string, dropped boolean",
        )
        self.quarantine = Table(
            spark, f"{location}/quarantine", f"{deal_schema}, error string"
        )
        self.retries = Table(
            spark, f"{location}/retries", "batch_id bigint, messages bigint"
        )

    def create(self) -> DealStore:
        """Create the deals and recommendations tables if they do not exist. Existing rows are unchanged."""
        self.deals.create()
        self.recommendations.create()
        return self

    def seed_deals(self, deals: DataFrame) -> DealStore:
        """Seed a new store from an export of the nine deal columns. Does nothing if the store is already in use."""
        self.deals.seed(_with_provenance_columns(deals))
        return self

    def upsert_deals(self, messages: DataFrame, label: str | None = None) -> None:
        """Upsert messages as deal versions. Readers see the version with the latest log position."""
        self.deals.upsert(_with_provenance_columns(messages), label)

    def upsert_recommendations(
        self, recommendations: DataFrame, label: str | None = None
    ) -> None:
        """Upsert recommendations by id. Input ids must be unique."""
        self.recommendations.upsert(recommendations, label)

    def restore_deals(self, deals: DataFrame) -> DataFrame:
        """Insert the ``deals`` missing from the store and return all deals with a ``restored`` flag.

        The input must be deduplicated. Restored rows have no log position, so a message for the same
        deal takes precedence regardless of when it arrives.
        """
        missing = deals.join(
            self.deals.log.read().select("deal_id"), "deal_id", "left_anti"
        )
        self.upsert_deals(missing.withColumn("batch_id", lit(_RESTORE_BATCH_ID)))
        return self.deals.read().select(
            *DEAL_COLUMNS,
            col("batch_id").eqNullSafe(_RESTORE_BATCH_ID).alias("restored"),
        )

    def read_deals(self) -> DataFrame:
        """Return the current version of every deal."""
        return self.deals.read().select(*DEAL_COLUMNS)

    def deals_of(self, user_id: str) -> DataFrame:
        """Return a user's current deals without a full table scan."""
        return self.deals.read_for(user_id).select(*DEAL_COLUMNS)

    def version_counts(self) -> DataFrame:
        """Count the distinct ``versions`` of each deal accumulated since the last compaction."""
        versions = (
            self.deals.log.read()
            .select("deal_id", "msg_partition", "msg_offset")
            .distinct()
        )
        return versions.groupBy("deal_id").agg(count("*").alias("versions"))

    def compact_deals(self) -> DataFrame:
        """Compact to one version per deal, bucketed by user. Return per-user totals of kept and removed rows."""
        counts_before = self.version_counts()
        self.deals.compact()
        deals_by_user = (
            self.read_deals().join(counts_before, "deal_id").groupBy("user_id")
        )
        return deals_by_user.agg(
            count("*").alias("deal_count"),
            F.sum(col("versions") - 1).alias("removed_versions"),
            F.sum("price").alias("price_sum"),
        )

    def describe(self) -> DataFrame:
        """Return one row per table column with its stored type, key flag, row count and null count."""
        descriptions = [
            _describe_table("deals", self.deals, DEAL_COLUMNS),
            _describe_table(
                "recommended_deals", self.recommendations, self.recommendations.columns
            ),
        ]
        return reduce(DataFrame.unionByName, descriptions)


def recommendation_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the five-column ``recommended_deals`` table in the namespace at ``location``."""
    return KeyedTable(
        spark,
        f"{location}/recommended_deals",
        TABLE_SCHEMAS["recommended_deals"],
        ["recommendation_id"],
        lookup_by="user_id",
        compact_after=None,
    )


def _with_provenance_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(None) for name in _PROVENANCE_COLUMNS if name not in df.columns}
    )


def _describe_table(name: str, table: KeyedTable, columns: list[str]) -> DataFrame:
    fields = [field for field in table.log.stored_schema() if field.name in columns]
    column_stats = [
        struct(
            lit(name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.metadata.get("key", False)).alias("is_key"),
            count("*").alias("row_count"),
            count_if(col(field.name).isNull()).alias("null_count"),
        )
        for ordinal, field in enumerate(fields, 1)
    ]
    return (
        table.read()
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )
