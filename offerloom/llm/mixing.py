"""Weighted mixing of data sources using hash-based document sampling.

Each source contributes all its documents for a whole number of epochs, plus one extra copy of those
whose hash is below the source's threshold. The threshold comes from a histogram of sizes by hash
bucket, refining only the boundary bucket. Documents are never sorted, and everything runs in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from offerloom.functions.text import null_to_empty
from offerloom.llm.columns import SAMPLE_HASH_BITS, draw
from offerloom.operators.joins import lookup_join
from offerloom.session import materialize

BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, with sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", get(lit(list(weights)), source_index % len(weights)))
    )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan per source and budget. The mix for a smaller budget is a subset of the mix for a larger one."""

    drawn: DataFrame
    thresholds: DataFrame
    budgets: tuple[float, ...]

    def weigh(self, budget: float = 1.0) -> DataFrame:
        """Return all documents with ``size``, ``source_size``, source ``target``, ``copies`` and sampled size (``taken``)."""
        if budget not in self.budgets:
            raise ValueError(
                f"the plan is for the budgets {self.budgets}, not {budget}"
            )
        thresholds = self.thresholds.where(col("budget") == budget)
        joined = _break_ties(
            lookup_join(self.drawn, thresholds, ["source"]),
            thresholds.where(col("ties") > 1),
        )

        should_round_up = (col("draw") == col("threshold")) & (
            col("wanted") * 2 >= col("size")
        )
        extra_copy = ((col("draw") < col("threshold")) | should_round_up).cast("long")
        copies = when(col("size") > 0, col("epochs") + extra_copy).otherwise(0)
        added_cols = {name: col(name) for name in ("size", "source_size", "target")}
        added_cols |= {"copies": copies, "taken": copies * col("size")}
        passthrough_cols = [
            name
            for name in joined.schema["doc"].dataType.names
            if name.lower() not in added_cols
        ]
        return joined.select(
            *(col("doc")[name].alias(name) for name in passthrough_cols),
            *(expr.alias(name) for name, expr in added_cols.items()),
        )

    def take(self, budget: float = 1.0) -> DataFrame:
        """Return the mix: the rows of :meth:`weigh` exploded to one row per copy, with a 1-based ``copy`` index."""
        copy_indices = when(col("copies") > 0, sequence(lit(1), "copies"))
        return self.weigh(budget).withColumn("copy", explode(copy_indices))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Build a sampling plan for ``docs`` (``doc_id``, ``source``, ``text``) from ``weights`` (``source``, ``weight``).

    A budget is a fraction of the total corpus size, measured in words unless ``size`` is given. It is
    allocated to sources by weight. Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed to the other sources. Documents are never split, and each source ends
    up within half a document of its target, even with duplicate rows or null ids.

    A null source is treated as a regular source. Sources without a positive weight and documents of
    size 0 are not sampled. If a source is listed more than once, its weights are summed.
    """
    size = word_count(col("text")) if size is None else zeroifnull(size).cast("long")
    sized_docs = docs.select(
        struct("*").alias("doc"), _source_key(), size.alias("size")
    )
    hashed_docs = sized_docs.withColumn("draw", draw(lit(seed), "doc.doc_id", "size"))
    hashes = materialize(hashed_docs.drop("doc"))

    budgets = tuple(sorted({float(budget) for budget in budgets}))
    targets = materialize(_compute_targets(hashes, weights, budgets, max_epochs))
    thresholds = targets.drop("wanted").join(
        _compute_thresholds(hashes, targets), ["source", "budget"], "left"
    )
    return MixPlan(hashed_docs, materialize(thresholds), budgets)


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return null_to_empty(concat(lit(":"), col("source").cast("string"))).alias("source")


def _compute_targets(
    hashes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the ``target`` size per source and budget, split into full ``epochs`` and a remainder (``wanted``).

    Uses water-filling: sources saturate in order of their cap-to-weight ratio. Assuming that the first k
    are saturated gives a size per unit weight for the rest, and the maximum over k is the actual level.
    """
    positive_weights = (
        weights.where(col("weight") > 0)
        .groupBy(_source_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = (
        hashes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(positive_weights, "source", "left")
    )
    weight = zeroifnull("weight").cast("double")
    cap = col("source_size") * float(max_epochs)

    asc_window = Window.partitionBy("budget").orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source"
    )
    saturated_size = zeroifnull(
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    desc_window = Window.partitionBy("budget").orderBy(
        try_divide(cap, weight).desc_nulls_first(), desc("source")
    )
    size_per_weight = try_divide(
        col("budget") * col("total") - saturated_size, F.sum(weight).over(desc_window)
    )
    budget_window = Window.partitionBy("budget")
    return (
        sources.withColumn("budget", explode(lit(list(budgets))))
        .withColumn("total", F.sum("source_size").over(budget_window))
        .withColumn("level", size_per_weight)
        .withColumn(
            "target",
            least(cap, weight * zeroifnull(F.max("level").over(budget_window))),
        )
        .withColumn("epochs", zeroifnull(floor(try_divide("target", "source_size"))))
        .withColumn(
            "wanted",
            greatest(col("target") - col("epochs") * col("source_size"), lit(0.0)),
        )
        .drop("weight", "total", "level")
    )


def _compute_thresholds(hashes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash ``threshold`` per source and budget at which the cumulative size exceeds ``wanted``.

    In the result, ``ties`` counts the rows with that hash, and ``wanted`` is the remainder after all lower hashes.
    """
    boundaries = targets.select(
        "source", "budget", "wanted", lit(0).cast("long").alias("prefix")
    )
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucketed = hashes.select(
            "source",
            "size",
            "draw",
            shiftright("draw", shift + BUCKET_BITS).alias("prefix"),
        )
        histogram = (
            lookup_join(bucketed, boundaries, ["source", "prefix"])
            .groupBy(
                "source", "budget", "wanted", shiftright("draw", shift).alias("prefix")
            )
            .agg(
                F.sum("size").alias("size"),
                count("*").alias("ties"),
                F.min("draw").alias("threshold"),
                (F.min("draw") < F.max("draw")).alias("divisible"),
            )
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("source", "budget").orderBy("prefix")
        ) - col("size")
        remainders = histogram.withColumn("wanted", col("wanted") - preceding_size)
        boundaries = materialize(
            remainders.where((col("wanted") >= 0) & (col("wanted") < col("size"))).drop(
                "size"
            )
        )
        if boundaries.where("divisible").isEmpty():
            break
    return boundaries.drop("prefix", "divisible")


def _break_ties(docs: DataFrame, tied_targets: DataFrame) -> DataFrame:
    """Rehash duplicate rows that are tied at the threshold and compute a new threshold among them.

    Tied rows have the same id and size, so the number sampled does not depend on the new hashes.
    """
    if tied_targets.isEmpty():
        return docs
    is_tied = (col("ties") > 1) & col("draw").eqNullSafe(col("threshold"))
    tied_docs = docs.where(is_tied).drop("threshold", "ties", "wanted")
    rehashed = materialize(
        tied_docs.withColumn("draw", draw(monotonically_increasing_id()))
    )
    return docs.where(~is_tied).unionByName(
        lookup_join(
            rehashed, _compute_thresholds(rehashed, tied_targets), ["source", "budget"]
        )
    )
