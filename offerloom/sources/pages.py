"""Read and load search pages saved as HTML files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    replace,
    sha2,
    try_url_decode,
    url_encode,
)

from offerloom.sources.tables import Table

_PAGE_PATH = r"/(?:retailer=)?([^/]*)/(-?\d+)\.html\z"


def page_file_path(retailer: Column, page_id: Column) -> Column:
    """Build the path where a crawler should save a page, relative to the page folder. Escapes the retailer name."""
    escaped = replace(url_encode(retailer), lit("+"), lit(" "))
    return format_string("retailer=%s/%s.html", escaped, page_id)


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.html`` files under ``folder``, one row per file with its content unchanged.

    The file name gives the ``page_id``. The parent folder gives the ``retailer``, either as a plain
    name or in :func:`page_file_path` format, and an ancestor folder ``run=N`` gives the ``run_id``.
    The result matches the ``listing_pages`` schema, so it can be passed directly to extraction.
    """
    files = spark.read.load(
        folder, format="binaryFile", recursiveFileLookup=True, pathGlobFilter="*.html"
    )
    parent = regexp_extract("path", _PAGE_PATH, 1)
    return files.select(
        regexp_extract("path", _PAGE_PATH, 2).try_cast("long").alias("page_id"),
        regexp_extract("path", r"/run=(\d+)/", 1).try_cast("long").alias("run_id"),
        coalesce(try_url_decode(replace(parent, lit("+"), lit("%2B"))), parent).alias(
            "retailer"
        ),
        lit(None).cast("string").alias("final_url"),
        lit(None).cast("int").alias("http_status"),
        col("modificationTime").alias("fetched_at"),
        col("content").cast("string").alias("html"),
    )


def load_page_folder(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Compact the small files in ``folder`` into a table at ``table_path``; return each page's size and digest."""
    pages = (
        Table(spark, table_path)
        .replace(read_page_folder(spark, folder).hint("rebalance"))
        .read()
    )
    return pages.select(
        "page_id",
        "retailer",
        octet_length("html").cast("long").alias("html_bytes"),
        sha2("html", 256).alias("html_sha256"),
    )
