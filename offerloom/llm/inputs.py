"""Readers for the built-in jobs' input tables, each a Parquet file or directory named ``NAME.parquet``.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and
``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerloom.llm.examples import is_held_out
from offerloom.sources.inputs import table_path


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read an input table with all of its rows and columns."""
    return spark.read.parquet(table_path(tables, name))


def read_training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Read the labels for classifier training, excluding held-out documents."""
    return read_corpus_table(spark, tables, "labels").where(~is_held_out(col("doc_id")))
