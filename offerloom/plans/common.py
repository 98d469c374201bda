"""Input and output helpers shared across jobs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerloom.operators.browsing import category_affinity
from offerloom.operators.catalog import get_listing_categories, parse_deals
from offerloom.session import materialize, new_folder_path
from offerloom.sources.inputs import read_table, table_path
from offerloom.sources.store import DealStore
from offerloom.sources.tables import Table
from offerloom.sources.topic import Topic, open_topic

# Default train/test cutoff: backtesting jobs train on data before this time.
DEFAULT_CUTOFF = "2026-04-13"
# Time-dependent jobs take an as-of time as an argument so that reruns are reproducible.
DEFAULT_AS_OF = "2026-04-27"


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return the ``output`` folder if given, otherwise a new folder path for the job."""
    return str(output).rstrip("/") if output else new_folder_path(spark, job_name)


def save(
    df: DataFrame, folder: str, name: str, lookup_by: str | None = None
) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` with ``df`` and read it back."""
    return (
        Table(df.sparkSession, f"{folder}/{name}", lookup_by=lookup_by)
        .replace(df)
        .read()
    )


def parse_iso_datetime(iso_time: str) -> datetime:
    """Parse an ISO 8601 date or datetime, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(iso_time)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def timestamp_literal(iso_time: str) -> Column:
    """Return the result of :func:`parse_iso_datetime` as a literal column."""
    return lit(parse_iso_datetime(iso_time))


def load_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Load the snapshot deals with parsed timestamps and discounts."""
    return parse_deals(read_table(spark, tables, "snapshot_deals"))


def load_affinity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each user's category affinity from the input tables."""
    return category_affinity(
        read_table(spark, tables, "deal_events"), load_snapshot(spark, tables)
    )


def load_scoring_inputs(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    """Return listing categories and user affinities, materialized to avoid recomputing them for every batch."""
    return materialize(
        get_listing_categories(load_snapshot(spark, tables))
    ), materialize(load_affinity(spark, tables))


def deals_of(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Read the current deals from ``store`` if given, otherwise from the ``deals`` input table."""
    return (
        open_existing_store(spark, store).read_deals()
        if store
        else read_table(spark, tables, "deals")
    )


def open_existing_store(spark: SparkSession, location: str) -> DealStore:
    """Open a store, raising if it is missing so that a mistyped location is not treated as an empty store."""
    store = DealStore(spark, location)
    if not store.deals.log.exists():
        raise FileNotFoundError(f"no store at {location}")
    return store


def resolve_topic(
    spark: SparkSession, tables: str, location: str | None = None
) -> Topic:
    """Open the broker or folder topic at ``location``, defaulting to the ``deal_topic`` input table."""
    return open_topic(spark, location or table_path(tables, "deal_topic"))
