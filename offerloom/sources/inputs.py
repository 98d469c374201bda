"""Input table readers. Each table is a Parquet file or folder ``NAME.parquet``, read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerloom.schemas import TABLE_SCHEMAS


def table_path(tables: str, name: str) -> str:
    """Return the path of table ``name`` under the folder ``tables``."""
    return f"{str(tables).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables, name))


def stream_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read an input table as a stream: existing rows first, then rows from files added later."""
    return stream_parquet(spark, table_path(tables, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or below ``path``, oldest first."""
    # The default maxFileAge would silently skip files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be an existing folder; a glob may also match a single file, or nothing yet.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
