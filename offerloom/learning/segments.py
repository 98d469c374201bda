"""User segmentation by category affinity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from offerloom.learning.training import NothingToLearn, fit_and_save
from offerloom.operators.browsing import MAX_CATEGORIES
from offerloom.operators.joins import lookup_join
from offerloom.session import collect_at_most, materialize


def assign_segments(
    affinity: DataFrame, num_segments: int, path: str
) -> tuple[DataFrame, DataFrame]:
    """Cluster users with k-means, and save the model to ``path``.

    Returns the users, with their ``interests`` vector and ``segment``, and the segments, with
    their ``size`` and their ``mean`` vector over ``categories``.
    """
    category_rows = collect_at_most(
        affinity.select("category").distinct(), MAX_CATEGORIES, "categories"
    )
    if not category_rows:
        raise NothingToLearn("no user has browsed a category")
    categories = lit(sorted(row.category for row in category_rows))
    user_affinities = affinity.groupBy("user_id").agg(
        map_from_entries(collect_list(struct("category", "affinity"))).alias("shares")
    )
    interests = transform(
        categories, lambda category: zeroifnull(try_element_at("shares", category))
    )
    users = materialize(
        user_affinities.select("user_id", array_to_vector(interests).alias("interests"))
    )

    kmeans = KMeans(
        featuresCol="interests",
        predictionCol="segment",
        k=num_segments,
        maxIter=50,
        tol=1e-3,
        seed=0,
    )
    assignments = fit_and_save([kmeans], users, path).transform(users)
    centroid = vector_to_array(Summarizer.mean(col("interests")))
    summary = assignments.groupBy("segment").agg(
        count("*").alias("size"), centroid.alias("mean"), categories.alias("categories")
    )
    return assignments, summary


def with_distances(assignments: DataFrame, summary: DataFrame) -> DataFrame:
    """Return each user's segment and their Euclidean ``distance`` from its centroid."""
    squared_diffs = zip_with(
        vector_to_array(col("interests")),
        "mean",
        lambda x, mean: (x - mean) * (x - mean),
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return lookup_join(
        assignments, summary.select("segment", "mean"), ["segment"]
    ).select("user_id", "segment", distance.alias("distance"))
