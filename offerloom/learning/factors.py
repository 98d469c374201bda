"""Implicit-feedback matrix factorisation by alternating least squares (Hu, Koren and Volinsky, 2008).

MLlib's ALS sends all interactions of a user or listing to one task. This implementation builds each
ID's normal equations with a regular aggregation, so it tolerates skewed keys.
Interactions are partitioned once into blocks by destination ID (the side being solved). Each iteration
then shuffles only the source factors that each block needs, and one set of equations per destination ID.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
)

from offerloom.operators.joins import Salting
from offerloom.session import cached, materialize, estimate_task_count

RANK = 8
RIDGE = 0.1  # L2 regularisation per interaction
CONFIDENCE = 5.0  # Added per unit of interaction strength to the baseline confidence of 1 for unobserved pairs
INTERACTIONS_PER_BLOCK = 500_000


@dataclass(frozen=True)
class _BlockedInteractions:
    """Interactions partitioned for solving the ``owner`` (destination) factors from the ``partner`` (source) ones."""

    owner: str
    partner: str
    blocks: int
    visits: DataFrame  # Interactions, with one partition per ``_block``
    routes: DataFrame  # Maps each source ID to the ``_blocks`` that contain its interactions


def factorize(
    interactions: DataFrame, one: str, other: str, iterations: int = 6
) -> tuple[DataFrame, DataFrame]:
    """Fit latent ``features`` for ID columns ``one`` and ``other`` from distinct interactions with a ``strength``."""
    initial_factors = array(*(F.hash(other, lit(dim)) / 2.0**32 for dim in range(RANK)))
    right_factors = materialize(
        interactions.select(other).distinct().withColumn("features", initial_factors)
    )
    parallelism = min(
        estimate_task_count(interactions),
        interactions.sparkSession.sparkContext.defaultParallelism,
    )
    num_blocks = max(interactions.count() // INTERACTIONS_PER_BLOCK + 1, parallelism)
    weighted = interactions.select(
        one, other, (CONFIDENCE * col("strength")).alias("confidence")
    )
    with (
        cached(_assign_blocks(weighted, one, num_blocks)) as by_left,
        cached(_assign_blocks(weighted, other, num_blocks)) as by_right,
    ):
        left_side = _BlockedInteractions(
            one, other, num_blocks, by_left, _build_routing_table(by_left, other)
        )
        right_side = _BlockedInteractions(
            other, one, num_blocks, by_right, _build_routing_table(by_right, one)
        )
        for _ in range(iterations):
            left_factors = _solve_factors(left_side, right_factors)
            right_factors = _solve_factors(right_side, left_factors)
    return left_factors, right_factors


def _assign_blocks(interactions: DataFrame, dst_col: str, num_blocks: int) -> DataFrame:
    """Partition interactions so each ``dst_col`` ID falls in one ``_block``. Hot keys are salted across all blocks."""
    salted = Salting.measure(interactions, [dst_col]).scatter(interactions)
    blocked = salted.withColumn(
        "_block", pmod(F.hash(dst_col, "_salt"), lit(num_blocks))
    ).drop("_salt")
    return blocked.repartitionById(num_blocks, "_block")


def _build_routing_table(blocked: DataFrame, src_col: str) -> DataFrame:
    return materialize(
        blocked.groupBy(src_col).agg(collect_set("_block").alias("_blocks"))
    )


def _solve_factors(side: _BlockedInteractions, src_factors: DataFrame) -> DataFrame:
    """Solve for each destination ID's factors by least squares, holding the source factors fixed."""
    upper_indices = np.triu_indices(RANK)
    gram_triangle = np.array(src_factors.agg(_sum_outer_products("1")).first()[0])

    def solve_normal_equations(
        products: pa.Array, targets: pa.Array, counts: pa.Array
    ) -> pa.Array:
        matrices = np.zeros((len(counts), RANK, RANK))
        triangles = gram_triangle + products.flatten().to_numpy().reshape(
            len(counts), -1
        )
        matrices[:, *upper_indices] = matrices[:, *upper_indices[::-1]] = triangles
        matrices += RIDGE * counts.to_numpy()[:, None, None] * np.eye(RANK)
        solutions = np.linalg.solve(
            matrices, targets.flatten().to_numpy().reshape(-1, RANK, 1)
        )
        return pa.array(solutions[..., 0].tolist())

    targets_sql = ", ".join(
        f"sum((1 + confidence) * features[{dim}])" for dim in range(RANK)
    )
    routed_factors = (
        src_factors.join(side.routes.hint("merge"), side.partner)
        .select(side.partner, "features", explode("_blocks").alias("_block"))
        .repartitionById(side.blocks, "_block")
    )
    equations = (
        side.visits.join(routed_factors.hint("shuffle_hash"), ["_block", side.partner])
        .groupBy(side.owner)
        .agg(
            _sum_outer_products("confidence").alias("products"),
            expr(f"array({targets_sql}) AS targets"),
            count("*").alias("visits"),
        )
    )
    features = arrow_udf(solve_normal_equations, "array<double>")(
        "products", "targets", "visits"
    )
    return materialize(equations.select(side.owner, features.alias("features")))


def _sum_outer_products(weight: str) -> Column:
    """Return the upper triangle of the weighted sum of the factor vectors' outer products."""
    sums = (
        f"sum({weight} * features[{row}] * features[{column}])"
        for row, column in zip(*np.triu_indices(RANK))
    )
    return expr(f"array({', '.join(sums)})")
