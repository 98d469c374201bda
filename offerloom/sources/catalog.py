"""The listing catalog, updated incrementally with each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators.catalog import (
    CATALOG_SCHEMA,
    to_catalog_entries,
    merge_catalog_entries,
)
from offerloom.sources.tables import KeyedTable, Table


class Catalog:
    """One current row per listing. Loads may arrive out of order or overlap, and are safe to retry."""

    def __init__(self, spark: SparkSession, folder: str):
        self.sightings = Table(spark, f"{folder}/sightings", CATALOG_SCHEMA)
        self.listings = KeyedTable(
            spark, f"{folder}/catalog", CATALOG_SCHEMA, ["product_url"]
        )

    def load(self, deals: DataFrame) -> Catalog:
        """Append new deals and upsert only the affected listings."""
        self.sightings.append_new(to_catalog_entries(deals), ["id"])
        for label, entries in self.sightings.loads_missing_from(self.listings.log):
            self.listings.upsert(
                merge_catalog_entries(
                    self.listings.read(matching=entries).unionByName(entries)
                ),
                label,
            )
        return self

    def read(self) -> DataFrame:
        """Return the current row for each listing."""
        return self.listings.read()
