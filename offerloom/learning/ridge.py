"""Ridge regression on sparse binary features, with the weights stored as a table.

MLlib collects a dense gradient in every iteration, which only suits low-dimensional vectors.
High-dimensional models are fitted to the same objective by conjugate gradients (Hestenes and Stiefel, 1952).
The solver's vectors are then columns of one DataFrame, and only a few aggregates and the entries of the
most frequent features are collected to the driver.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    split,
    stddev,
    to_json,
    unwrap_udt,
    when,
    zeroifnull,
)

from offerloom.session import (
    cached,
    materialize,
    shuffle_partitions,
    temporary_steps,
    written_to,
)

INTERCEPT = -1  # feature index present in every example; its weight is not regularised
DENSE_FEATURES = (
    2**16
)  # up to this many features, a gradient is small enough to collect
BLOCK_ROWS = 25_000
COMMON_FEATURES = (
    1_024  # only affects the number of iterations: every feature is still fitted
)
# MLlib's defaults.
MAX_ITERATIONS = 100
TOLERANCE = 1e-6


def active_feature_indices() -> Column:
    """Return the active indices of the sparse vector ``features``, plus ``INTERCEPT``."""
    return array_append(unwrap_udt("features")["indices"], INTERCEPT)


def fit_weights(
    examples: DataFrame, num_features: int, l2_penalty: float, path: str
) -> DataFrame:
    """Regress ``label`` on ``features`` of size ``num_features``, and write each ``feature``'s ``weight`` to ``path``."""
    with temporary_steps(examples.sparkSession):
        weights = (
            _fit_with_mllib(examples, l2_penalty)
            if num_features <= DENSE_FEATURES
            else _fit_with_conjugate_gradients(examples, l2_penalty)
        )
        return written_to(weights, path)


def _fit_with_mllib(examples: DataFrame, l2_penalty: float) -> DataFrame:
    regression = LinearRegression(
        regParam=l2_penalty / examples.count(),
        standardization=False,
        solver="l-bfgs",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = regression.fit(examples)
    weights = np.append(model.intercept, model.coefficients.toArray())
    features = np.arange(INTERCEPT, model.numFeatures, dtype=np.int32)
    table = pa.table({"feature": features, "weight": weights}).filter(
        (weights != 0) | (features == INTERCEPT)
    )
    return examples.sparkSession.createDataFrame(table)


def _fit_with_conjugate_gradients(examples: DataFrame, l2_penalty: float) -> DataFrame:
    """Solve the normal equations with preconditioned conjugate gradients.

    Frequent features often co-occur, which is the main cause of slow convergence. The preconditioner
    therefore inverts their submatrix, and uses the diagonal for the rare features.
    """
    df = materialize(
        examples.select("label", active_feature_indices().alias("present"))
    )
    num_rows, label_mean, label_stddev = df.agg(
        count("*"), avg("label"), zeroifnull(stddev("label"))
    ).first()
    num_blocks = num_rows // BLOCK_ROWS + 1
    tasks = min(num_blocks, shuffle_partitions(df.sparkSession))
    df = materialize(
        df.withColumn(
            "block", pmod(F.hash(monotonically_increasing_id()), lit(num_blocks))
        )
    )
    # MLlib divides the penalty by the standard deviation of the label.
    state = _build_initial_state(df, label_mean, l2_penalty / (label_stddev or 1.0))
    loss = (num_rows - 1) * label_stddev**2

    by_frequency = state.orderBy(desc("frequency"), "feature").select(
        "feature", "penalty", "residual"
    )
    common_features, penalties, common_residual = map(
        np.array, zip(*sorted(by_frequency.take(COMMON_FEATURES)))
    )
    gram_inverse = np.linalg.inv(_gram_matrix(df, common_features) + np.diag(penalties))
    slot_lookup = df.sparkSession.createDataFrame(
        pa.table({"feature": common_features, "slot": np.arange(len(common_features))})
    )
    state = state.join(broadcast(slot_lookup), "feature", "left")

    direction = col("direction")
    residual = col("residual")
    product = col("product")
    diagonal = when(col("slot").isNull(), col("frequency") + col("penalty"))
    metric_exprs = [
        F.sum(direction * product).alias("curvature"),
        zeroifnull(F.sum(residual * residual / diagonal)).alias("norm"),
        zeroifnull(F.sum(residual * product / diagonal)).alias("cross"),
        zeroifnull(F.sum(product * product / diagonal)).alias("product_norm"),
        to_json(collect_list(when(diagonal.isNull(), array("slot", product)))).alias(
            "common"
        ),
    ]
    beta = 0.0
    with cached(
        df.select("block", "present").repartition(tasks, "block")
    ) as partitioned_df:
        for _ in range(MAX_ITERATIONS):
            common_preconditioned = gram_inverse @ common_residual
            preconditioned_residual = coalesce(
                residual / diagonal, _array_literal(common_preconditioned)[col("slot")]
            )
            state = state.withColumn(
                "direction", preconditioned_residual + beta * direction
            )
            state = state.repartition(tasks, "feature").join(
                _gram_product(partitioned_df, state, tasks), "feature"
            )
            state = state.withColumn("product", product + col("penalty") * direction)
            observation = Observation()
            state, metrics = (
                materialize(state.observe(observation, *metric_exprs)),
                observation.get,
            )
            norm = float(metrics["norm"] + common_residual @ common_preconditioned)
            if min(norm, metrics["curvature"]) <= 0:
                break
            step_size = norm / metrics["curvature"]
            updates = {
                "weight": col("weight") + step_size * direction,
                "residual": residual - step_size * product,
            }
            state = state.withColumns(updates).drop("product")
            common_residual -= (
                step_size * np.array(sorted(json.loads(metrics["common"])))[:, 1]
            )
            rare_norm = (
                metrics["norm"]
                - 2 * step_size * metrics["cross"]
                + step_size**2 * metrics["product_norm"]
            )
            beta = (
                float(rare_norm + common_residual @ gram_inverse @ common_residual)
                / norm
            )
            loss -= step_size * norm
            if step_size * norm <= TOLERANCE * loss or loss <= 0:
                break
    return state.select("feature", "weight")


def _build_initial_state(df: DataFrame, label_mean: float, penalty: float) -> DataFrame:
    """Initialise the solver to predict the mean, with one row per feature and the ``blocks`` that contain it."""
    is_intercept = col("feature") == INTERCEPT
    return materialize(
        df.select("block", "label", explode("present").alias("feature"))
        .groupBy("feature")
        .agg(
            collect_set("block").alias("blocks"),
            count("*").alias("frequency"),
            F.sum(col("label") - label_mean).alias("residual"),
            when(is_intercept, 0.0).otherwise(penalty).alias("penalty"),
            when(is_intercept, label_mean).otherwise(0.0).alias("weight"),
            lit(0.0).alias("direction"),
        )
    )


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a single string, because ``lit`` makes one JVM call per element."""
    return split(lit(",".join(map(repr, values.tolist()))), ",").cast("array<double>")


def _gram_matrix(df: DataFrame, features: np.ndarray) -> np.ndarray:
    """Return the pairwise co-occurrence counts of ``features``, which must be sorted."""
    predicate = f"feature -> feature IN ({', '.join(map(str, features))})"
    pairs = (
        df.selectExpr(f"filter(present, {predicate}) AS chosen")
        .withColumn("one", explode_outer("chosen"))
        .select("one", explode_outer("chosen").alias("other"))
    )
    pair_counts = (
        pairs.where(col("one") <= col("other"))
        .groupBy("one", "other")
        .count()
        .toArrow()
    )
    row_indices, col_indices = (
        np.searchsorted(features, pair_counts[name].to_numpy())
        for name in ("one", "other")
    )
    matrix = np.zeros((len(features), len(features)))
    matrix[row_indices, col_indices] = matrix[col_indices, row_indices] = pair_counts[
        "count"
    ].to_numpy()
    return matrix


def _gram_product(partitioned_df: DataFrame, state: DataFrame, tasks: int) -> DataFrame:
    """Compute the ``product`` of X'X and ``direction``. Each block of examples receives only the features it contains."""

    def multiply_block(examples: pa.Table, directions: pa.Table) -> pa.Table:
        directions = directions.sort_by("feature")
        active_features = examples["present"].combine_chunks()
        row_indices = active_features.value_parent_indices().to_numpy()
        col_indices = np.searchsorted(
            directions["feature"].to_numpy(), active_features.flatten().to_numpy()
        )
        row_products = np.bincount(
            row_indices, directions["direction"].to_numpy()[col_indices]
        )
        return pa.table(
            {
                "feature": directions["feature"],
                "product": np.bincount(col_indices, row_products[row_indices]),
            }
        )

    block_directions = state.select(
        "feature", "direction", explode("blocks").alias("block")
    ).repartition(tasks, "block")
    partial_products = (
        partitioned_df.groupBy("block")
        .cogroup(block_directions.groupBy("block"))
        .applyInArrow(multiply_block, "feature int, product double")
    )
    # Use a sort-merge join: a broadcast would collect the whole vector to the driver.
    return (
        partial_products.repartition(tasks, "feature")
        .groupBy("feature")
        .agg(F.sum("product").alias("product"))
        .hint("merge")
    )
