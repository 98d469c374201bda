"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes the session, the previous stage's output and the input table directory.
Its result is written to Parquet, which truncates the lineage before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from offerloom.llm.decontamination import decontaminate
from offerloom.llm.inputs import read_corpus_table, read_training_labels
from offerloom.llm.lines import dedup_lines
from offerloom.llm.mixing import assign_round_robin_weights, plan_mix
from offerloom.llm.quality import filter_quality_documents, train_quality_model
from offerloom.llm.simhash import drop_near_duplicates
from offerloom.session import new_folder_path, temporary_steps, written_to


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects."""
    return filter_quality_documents(
        docs, train_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents whose lines were all removed."""
    deduped = dedup_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("doc")
        )
    )
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    all_lines_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_lines"))
    return deduped.where(~all_lines_removed).select(doc.alias("doc")).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontaminate(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        remove="documents",
        window_words=10,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match round-robin source weights of 1, 2 and 3, with one row per copy."""
    return plan_mix(docs, assign_round_robin_weights(docs)).take()


STAGES = [
    ("quality", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the mix. Only each stage's final output is kept on disk."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_steps(spark):
            docs = written_to(stage(spark, docs, sf_dir), new_folder_path(spark, name))
    return docs
