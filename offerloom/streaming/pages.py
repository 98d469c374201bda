"""Streaming extraction of offers from saved pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators.extraction import (
    find_pages_without_offers,
    explode_offers,
    parse_pages,
)
from offerloom.sources.tables import Table
from offerloom.streaming.job import MicroBatch, StreamJob


class PageExtraction(StreamJob):
    """Appends offers extracted from new pages to ``offers``, and pages with no offers to ``failed_pages``."""

    def __init__(self, spark: SparkSession, output_dir: str, profiles: DataFrame):
        super().__init__(spark, f"{output_dir}/checkpoint")
        self.profiles = profiles
        self.offers = Table(
            spark,
            f"{output_dir}/offers",
            """page_id bigint, position int, run_id bigint, retailer string, item string, price string,
            url string, discount string, scraped_at timestamp""",
        )
        self.failed_pages = Table(
            spark,
            f"{output_dir}/failed_pages",
            """page_id bigint, run_id bigint, retailer string, fetched_at timestamp, http_status int,
            reason string, error string""",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return parse_pages(source, self.profiles)

    def handle(self, batch: MicroBatch) -> None:
        self.offers.append(
            explode_offers(batch.rows).withColumnRenamed("fetched_at", "scraped_at"),
            batch.label,
        )
        self.failed_pages.append(find_pages_without_offers(batch.rows), batch.label)
