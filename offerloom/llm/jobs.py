"""Built-in jobs. Each applies one operator to a full table in the ``tables`` directory and returns per-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from offerloom.llm.chat import format_conversations
from offerloom.llm.decontamination import mark_contamination
from offerloom.llm.embeddings import group_similar_embeddings
from offerloom.llm.examples import is_held_out
from offerloom.llm.inputs import read_corpus_table, read_training_labels
from offerloom.llm.lines import dedup_lines
from offerloom.llm.main_text import extract_main_text, train_block_classifier
from offerloom.llm.mentions import KINDS
from offerloom.llm.mixing import assign_round_robin_weights, plan_mix, word_count
from offerloom.llm.personal_data import find_personal_data
from offerloom.llm.quality import score_quality, train_quality_model
from offerloom.llm.simhash import group_by_simhash
from offerloom.llm.toxicity import score_toxicity, train_toxicity_model
from offerloom.session import materialize


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each document's contribution to a corpus-sized mix, with round-robin source weights of 1, 2 and 3."""
    docs = read_corpus_table(spark, tables, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    mix = plan_mix(
        doc_sizes, assign_round_robin_weights(doc_sizes), size=col("size")
    ).weigh()
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines that duplicate an earlier line exactly or differ from it by one character."""
    return dedup_lines(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    rule_spans = F.filter("spans", lambda span: ~span["discovered"])
    return find_personal_data(read_corpus_table(spark, tables, "documents")).select(
        "doc_id",
        *(count_spans(rule_spans, kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (size("spans") - size(rule_spans)).cast("long").alias("n_discovered"),
    )


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the article text from every page, removing menus, adverts, comments and markup."""
    pages = read_corpus_table(spark, tables, "pages").select("page_id", "url", "html")
    articles = extract_main_text(pages, train_block_classifier(pages))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles differ by at most two bits."""
    groups = group_by_simhash(
        read_corpus_table(spark, tables, "documents"), shingle_words=3, max_distance=2
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a toxicity classifier on the training split and score every document."""
    docs = read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    return _score_report(
        score_toxicity(
            docs, train_toxicity_model(docs, read_training_labels(spark, tables))
        )
    )


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Group vectors with a cosine similarity of at least 0.95 and count each vector's links."""
    return group_similar_embeddings(
        read_corpus_table(spark, tables, "embeddings"), threshold=0.95
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a quality classifier on the training split and score every document."""
    docs = read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    return _score_report(
        score_quality(
            docs, train_quality_model(docs, read_training_labels(spark, tables))
        )
    )


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    docs = read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    return mark_contamination(
        docs, read_corpus_table(spark, tables, "benchmark"), window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def formatted_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Format every conversation for training, including its loss mask spans."""
    return format_conversations(read_corpus_table(spark, tables, "conversations"))


def _score_report(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", "predicted"
    )
