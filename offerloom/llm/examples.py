"""Helpers for collecting a bounded training sample of labelled texts and scoring texts with a classifier."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, length, when

from offerloom.llm.columns import draw, is_sampled, text_bytes
from offerloom.llm.words import chunk_texts
from offerloom.session import materialize, ensure_parallelism


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the fixed 20% test split. Null ids are never held out."""
    return (crc32(doc_id.cast("string").cast("binary")) % 5).eqNullSafe(0)


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows_per_class: int,
    bytes_per_class: int,
) -> tuple[list[bytes], np.ndarray]:
    """Collect distinct, untruncated texts and their 0/1 labels, within the per-class row and byte limits.

    Sampling and ordering are hash-based, so they are deterministic. Other labels, including null, are
    ignored. A document or text with conflicting labels counts as 1. Texts larger than a quarter of
    ``bytes_per_class`` are skipped. Only the sampled texts are shuffled.
    """
    label = col(label_col).cast("int")
    valid_labels = labels.where(label.isin(0, 1) & col("doc_id").isNotNull())
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))
    )
    class_counts = dict(doc_labels.groupBy("label").count().collect())

    def sample_class(value: int) -> DataFrame:
        # Downsample first so that each task does not send a full top-N to the task that applies the limit.
        candidates = doc_labels.where(
            (col("label") == value)
            & is_sampled("doc_id", 2 * rows_per_class / class_counts.get(value, 1))
        )
        return candidates.orderBy(draw("doc_id")).limit(rows_per_class)

    examples = materialize(
        docs.select("doc_id", text_bytes().alias("text"))
        .join(broadcast(sample_class(0).union(sample_class(1))), "doc_id")
        .where(length("text") <= bytes_per_class // 4)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumns({"draw": draw("text"), "size": length("text")})
    )

    def find_draw_cutoff(value: int) -> int:
        top_rows = (
            examples.where(col("label") == value)
            .select("draw", "size")
            .orderBy("draw")
            .take(rows_per_class)
        )
        cumulative_bytes = itertools.accumulate(row.size for row in top_rows)
        return max(
            (
                row.draw
                for row, total in zip(top_rows, cumulative_bytes)
                if total <= bytes_per_class
            ),
            default=-1,
        )

    within_budget = col("draw") <= when(
        col("label") == 0, find_draw_cutoff(0)
    ).otherwise(find_draw_cutoff(1))
    sample = examples.where(within_budget).toArrow().sort_by("draw").to_pydict()
    pa.default_memory_pool().release_unused()
    return sample["text"], np.array(sample["label"], int)


def with_scores(
    docs: DataFrame, score_fn: Callable[[list[bytes]], np.ndarray], threshold: float
) -> DataFrame:
    """Add a ``score`` column and a ``predicted`` column (1 if the score is at least ``threshold``, else 0)."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.zeros(0),
                    *map(score_fn, chunk_texts(text.as_py() for text in texts)),
                ]
            )
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on the result.
    scored = ensure_parallelism(docs).withColumn(
        "score", arrow_udf(score_batch, "double").asNondeterministic()(text_bytes())
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
