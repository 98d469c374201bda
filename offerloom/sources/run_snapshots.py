"""One snapshot file per scrape run, plus a manifest for web clients to find the latest file per user and query.

The manifest is sorted by user and query, and paginated. ``index.json`` lists each page with its
first user and query, so a client fetches the index, one page and then the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    floor,
    format_string,
    lit,
    struct,
    substring,
    translate,
)

from offerloom.functions.ids import rows_digest
from offerloom.functions.payloads import json_object
from offerloom.functions.times import iso_text
from offerloom.operators.joins import lookup_join
from offerloom.operators.ordered import (
    sort_within_groups,
    previous_non_null,
    running_total,
)
from offerloom.operators.profiles import DEFAULT_QUERY
from offerloom.schemas import DEFAULT_USER
from offerloom.session import materialize
from offerloom.sources.files import HadoopFileSystem
from offerloom.sources.json_files import write_json_arrays
from offerloom.sources.snapshots import INDEX_FILE, ROWS_PER_FILE, write_index

_ENTRY_SCHEMA = """run_id bigint, file_path string, saved_at timestamp, user_id string, product_query string,
    deal_count bigint, first_product string, last_product string, is_latest boolean"""
_SEARCH_COLUMNS = ("user_id", "product_query")


class RunSnapshots:
    """Per-run snapshots and their manifest, published in one folder."""

    def __init__(
        self, spark: SparkSession, folder: str, entries_per_page: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.folder = folder
        self.entries_per_page = entries_per_page

    def read_list(self) -> DataFrame:
        """Read the manifest, one row per published file. ``is_latest`` flags the latest for each user and query."""
        if not HadoopFileSystem(self.spark, self.folder).exists(
            f"{self.folder}/{INDEX_FILE}"
        ):
            return self.spark.createDataFrame([], _ENTRY_SCHEMA).limit(0)
        page_path = (
            self.spark.read.json(f"{self.folder}/{INDEX_FILE}", "page string")
            .first()
            .page
        )
        return self.spark.read.json(
            f"{self.folder}/{page_path.rpartition('/')[0]}", _ENTRY_SCHEMA
        )

    def publish(self, offers: DataFrame, runs: DataFrame) -> RunSnapshots:
        """Publish ``offers``, given ``run_id``, ``offer_id``, ``scraped_at`` and a ``deal`` struct of snapshot fields.

        Runs already in the manifest with the same timestamp and deal count are skipped, and runs absent from
        ``offers`` keep their entries. Snapshot files are written first, then manifest pages, and the index last.
        """
        product = struct("offer_id", "deal.product_name")
        file_timestamp = translate(
            substring(iso_text(col("saved_at")), 1, 19), "T-:", "_"
        )
        incoming = materialize(
            offers.groupBy("run_id")
            .agg(
                F.max("scraped_at").alias("saved_at"),
                count("*").alias("deal_count"),
                F.min(product)["product_name"].alias("first_product"),
                F.max(product)["product_name"].alias("last_product"),
            )
            .withColumn(
                "file_path",
                format_string("%d/all_deals_%s.json", "run_id", file_timestamp),
            )
            .join(runs.select("run_id", *_SEARCH_COLUMNS), "run_id", "left")
            .fillna({"user_id": DEFAULT_USER, "product_query": DEFAULT_QUERY})
        )
        existing = self.read_list().drop("is_latest")
        pending = materialize(
            incoming.join(existing, ["run_id", "saved_at", "deal_count"], "left_anti")
        )
        if not pending.isEmpty():
            elements = offers.select(
                "run_id",
                col("offer_id").alias("place"),
                json_object("deal.*").alias("element"),
            )
            write_json_arrays(
                lookup_join(
                    elements, pending.select("run_id", "file_path"), ["run_id"]
                ),
                self.folder,
            )
            self._write_list(
                existing.join(pending, "run_id", "left_anti").unionByName(pending)
            )
        return self

    def _write_list(self, entries: DataFrame) -> None:
        search_key = struct(*_SEARCH_COLUMNS)
        ordered = sort_within_groups(
            entries, [], [*_SEARCH_COLUMNS, desc("saved_at"), desc("run_id")]
        )
        manifest_digest = ordered.rows.agg(rows_digest(*entries.columns)).first()[0]
        page_no = floor((col("place") - 1) / self.entries_per_page)
        paged = ordered.scan(
            place=running_total(lit(1)), search_before=previous_non_null(search_key)
        ).rows.withColumns(
            {
                "is_latest": ~search_key.eqNullSafe(col("search_before")),
                "saved_at": concat(iso_text(col("saved_at")), lit("+00:00")),
                "page": format_string(
                    f"lists/{manifest_digest}/index-%05d.json", page_no
                ),
            }
        )
        entry_json = json_object(*entries.columns, "is_latest").alias("element")
        write_json_arrays(
            paged.select(col("page").alias("file_path"), "place", entry_json),
            self.folder,
        )
        page_starts = paged.where((col("place") - 1) % self.entries_per_page == 0)
        write_index(
            page_starts.select(
                "place", json_object("page", *_SEARCH_COLUMNS).alias("element")
            ),
            self.folder,
        )
