"""Scrape outputs: messages, snapshots, summaries and failed pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from offerloom.functions.ids import stable_id
from offerloom.operators import extraction, offers
from offerloom.operators.joins import lookup_join
from offerloom.schemas import MESSAGE_LIMIT
from offerloom.session import cached
from offerloom.sources.files import HadoopFileSystem
from offerloom.sources.outbox import Outbox
from offerloom.sources.snapshots import write_snapshot
from offerloom.sources.tables import KeyedTable, Table

_ARRIVAL_ORDER = (
    "run_order",
    "page_id",
    "position",
)  # sort order of offers within a run


class ScrapeOutput:
    """Scrape outputs in one folder. All derive from the ``outbox``, so they cover the same deduplicated offers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.snapshots = f"{folder}/snapshots"
        self.outbox = Outbox(spark, f"{folder}/outbox")
        self.failed_pages = Table(spark, f"{folder}/failed_pages")
        self.summary = KeyedTable(
            spark,
            f"{folder}/summary",
            """run_id bigint, retailer_no int, line_no int, retailer string, deal_count bigint,
            title_line string, price_line string, url_line string""",
            ["run_id", "retailer", "line_no"],
        )

    def add_pages(
        self,
        parsed_pages: DataFrame,
        runs: DataFrame,
        offers_col: Column | str = "offers",
        *,
        message_limit: int = MESSAGE_LIMIT,
        grouped_prices: bool = False,
    ) -> ScrapeOutput:
        """Add an outbox message for each valid offer in ``offers_col``, and record pages without offers as failed."""
        with cached(parsed_pages) as pages:
            self.failed_pages.append_new(
                extraction.find_pages_without_offers(pages), ["page_id"]
            )
            valid = offers.filter_valid_offers(
                extraction.explode_offers(pages, offers_col)
            ).select(
                "run_id",
                *_ARRIVAL_ORDER,
                *extraction.OFFER_FIELDS,
                "original_price",
                stable_id("card", "page_id", "position").alias("deal_id"),
                col("fetched_at").alias("scraped_at"),
            )
            messages = offers.to_messages(
                offers.with_user_ids(
                    offers.with_parsed_prices(valid, grouped_prices), runs
                )
            )
            self.outbox.add(messages, message_limit)
        return self

    def save_and_summarize(self, currency: str, category: str) -> None:
        """Write a snapshot of each new load of offers and upsert the summaries of the affected runs."""
        for label, load in self.outbox.loads_missing_from(self.summary.log):
            folder = f"{self.snapshots}/{label}"
            if not HadoopFileSystem(self.spark, folder).glob(f"{folder}/all_deals_*"):
                write_snapshot(offers.to_snapshot(load, currency, category), folder)
            run_offers = lookup_join(
                self.outbox.read(),
                load.select("run_id").distinct(),
                ["run_id"],
                "left_semi",
            )
            display_offers = run_offers.withColumn("price", col("shown_price"))
            self.summary.upsert(
                offers.summary_lines(display_offers, _ARRIVAL_ORDER), label
            )
