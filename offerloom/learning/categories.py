"""Predict a product's category from its name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    desc,
    explode,
    inline,
    log1p,
    struct,
)

from offerloom.functions.text import null_to_empty, word_set
from offerloom.learning.training import NothingToLearn
from offerloom.operators.joins import lookup_join
from offerloom.operators.ranking import top_k
from offerloom.session import materialize
from offerloom.sources.tables import Table

# Pseudocount added to each word's total to limit the influence of a single mislabelled name.
SMOOTHING = 1


def label_product_names(deals: DataFrame) -> DataFrame:
    """Return each distinct ``product_name`` with its most frequent category as ``label``."""
    category_counts = (
        deals.dropna(subset=["product_name", "category"])
        .groupBy("product_name", "category")
        .count()
    )
    top_categories = top_k(
        category_counts, ["product_name"], [desc("count"), "category"], 1
    )
    return top_categories.select("product_name", col("category").alias("label"))


@dataclass(frozen=True)
class CategoryModel:
    """A noisy-OR classifier that estimates P(category | word) from co-occurrence counts in product names.

    Word weights are joined from the ``votes`` table, so the vocabulary can scale with the catalogue.
    """

    votes: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, model_dir: str) -> CategoryModel:
        """Train on the output of :func:`label_product_names` and save the model to ``model_dir``."""
        if examples.isEmpty():
            raise NothingToLearn(f"there are no examples for the model at {model_dir}")
        counts = (
            examples.select("label", _explode_words("product_name"))
            .groupBy("word", "label")
            .count()
        )
        # The window is safe from skew: after aggregation, each word has at most one row per category.
        probability = col("count") / (
            F.sum("count").over(Window.partitionBy("word")) + SMOOTHING
        )
        # Use integer weights so that sums do not depend on row order.
        weighted = counts.withColumn(
            "weight", (-1e9 * log1p(-probability)).cast("long")
        )
        votes = weighted.groupBy("word").agg(
            collect_list(struct("label", "weight")).alias("votes")
        )
        return cls(
            Table(examples.sparkSession, f"{model_dir}/votes").replace(votes).read()
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> CategoryModel:
        """Load the model that :meth:`train` saved to ``model_dir``."""
        return cls(Table(spark, f"{model_dir}/votes").read())

    def predict(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a ``predicted`` category column based on ``text_col``. Each distinct text is scored once."""
        keyed = df.withColumn("_text", null_to_empty(col(text_col)))
        words = materialize(keyed.select("_text").distinct()).select(
            "_text", _explode_words("_text")
        )
        grouped = (
            lookup_join(words, self.votes, ["word"])
            .select("_text", inline("votes"))
            .groupBy("_text", "label")
        )
        top_labels = top_k(
            grouped.agg(F.sum("weight").alias("weight")),
            ["_text"],
            [desc("weight"), "label"],
            1,
        )
        predictions = top_labels.select("_text", col("label").alias("predicted"))
        return lookup_join(keyed, predictions, ["_text"]).select(
            *df.columns, "predicted"
        )


def _explode_words(text_col: str) -> Column:
    """Explode text into words, plus an empty token that predicts the majority category if no word is known."""
    return explode(array_append(word_set(col(text_col)), "")).alias("word")
