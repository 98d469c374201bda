"""Read and write deal snapshots as JSON array files small enough for a web page to fetch."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    forall,
    format_string,
    lit,
    pmod,
    posexplode,
    when,
)

from offerloom.functions.payloads import json_object, parse_document
from offerloom.functions.prices import stated_percent
from offerloom.functions.text import decode_utf8
from offerloom.schemas import TABLE_SCHEMAS
from offerloom.sources.files import HadoopFileSystem
from offerloom.sources.json_files import write_json_arrays

ROWS_PER_FILE = 5_000
INDEX_FILE = "index.json"
UNREADABLE_POSITION = (
    -1
)  # sentinel position of the placeholder row for an unreadable file

_FILE_NAME = "part-%05d.json"


def snapshot_name(time: datetime | None = None) -> str:
    """Return the default name for a snapshot taken at ``time`` (now, if omitted)."""
    return f"all_deals_{(time or datetime.now(UTC)).astimezone(UTC):%Y%m%d_%H%M%S}"


def write_snapshot(
    deals: DataFrame,
    folder: str,
    name: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> str | None:
    """Write ``deals`` under ``folder`` and return the snapshot path, or None if ``deals`` is empty.

    Each file is a UTF-8 JSON array of about ``rows_per_file`` deals, hash-partitioned by their unique
    ``id``. The snapshot is published atomically and never overwrites one with the same name.
    ``INDEX_FILE`` in the folder is then updated to list its files, so a web page can find the latest snapshot.
    """
    spark = deals.sparkSession
    file_count = math.ceil(deals.count() / rows_per_file)
    if file_count == 0:
        return None
    name = name or snapshot_name()
    staging_path = f"{folder}/_{uuid.uuid4().hex}"
    elements = deals.select(
        format_string(_FILE_NAME, pmod(F.hash("id"), lit(file_count))).alias(
            "file_path"
        ),
        col("id").alias("place"),
        json_object(*deals.columns).alias("element"),
    )
    write_json_arrays(elements, staging_path)
    HadoopFileSystem(spark, folder).rename(staging_path, f"{folder}/{name}")

    entry = json_object(
        concat(lit(f"{name}/"), format_string(_FILE_NAME, "id")).alias("file_path")
    )
    write_index(
        spark.range(file_count).select(
            col("id").alias("place"), entry.alias("element")
        ),
        folder,
    )
    return f"{folder}/{name}"


def write_index(entries: DataFrame, folder: str) -> None:
    """Overwrite the folder's ``INDEX_FILE`` with the ``element`` values, ordered by ``place``.

    Each entry represents thousands of rows, so a single task is enough.
    """
    write_json_arrays(entries.withColumn("file_path", lit(INDEX_FILE)), folder, tasks=1)


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-index file at or under ``path`` as one row of ``file_path``, ``written_at`` and ``body``."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files.where(~col("path").rlike(r"/index(-\d+)?\.json$")).select(
        col("path").alias("file_path"),
        col("modificationTime").alias("written_at"),
        decode_utf8(col("content")).alias("body"),
    )


def scan_snapshots(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each ``body`` into one typed row per deal, with its ``position`` and its discount as ``pct``.

    A body that is not a single complete array of objects yields one row at ``UNREADABLE_POSITION``.
    Only that row retains the ``body``. The columns in ``keep`` are passed through to every row.
    """
    parsed = files.select(
        "*",
        parse_document(
            col("body"), f"array<struct<{TABLE_SCHEMAS['snapshot_deals']}>>"
        ),
    )
    is_readable = col("complete") & forall(
        "document", lambda element: element.isNotNull()
    )
    elements = when(is_readable, col("document")).otherwise(array(lit(None)))
    deals = parsed.select(
        "file_path", *keep, "body", posexplode(elements).alias("index", "deal")
    )
    return deals.select(
        "file_path",
        *keep,
        when(col("deal").isNull(), UNREADABLE_POSITION)
        .otherwise(col("index"))
        .alias("position"),
        "deal.*",
        stated_percent(col("deal.discount_percentage")).alias("pct"),
        when(col("deal").isNull(), col("body")).alias("body"),
    )


def split_unreadable(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split :func:`scan_snapshots` output into deals and unreadable files (``file_path`` and ``body``)."""
    is_unreadable = col("position") == UNREADABLE_POSITION
    return scanned.where(~is_unreadable).drop("body"), scanned.where(
        is_unreadable
    ).select("file_path", "body")
