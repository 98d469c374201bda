"""Tests for ridge regression on high-dimensional sparse vectors against the closed-form solution and MLlib."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from offerloom.learning import ridge
from offerloom.learning.fair_prices import PriceModel


@pytest.mark.parametrize("dense_features", [0, 30], ids=["table", "mllib"])
def test_both_solvers_match_closed_form_solution(
    spark, tmp_path, monkeypatch, dense_features
):
    monkeypatch.setattr(ridge, "DENSE_FEATURES", dense_features)
    monkeypatch.setattr(ridge, "BLOCK_ROWS", 150)
    monkeypatch.setattr(ridge, "COMMON_FEATURES", 10)
    rng = np.random.default_rng(0)
    feature_matrix = rng.random((400, 30)) < 0.1
    labels = 5 + feature_matrix @ rng.normal(size=30) + rng.normal(scale=0.1, size=400)
    vectors = [
        Vectors.sparse(30, dict.fromkeys(np.flatnonzero(row).tolist(), 1.0))
        for row in feature_matrix
    ]
    examples = spark.createDataFrame(
        zip(labels.tolist(), vectors), ["label", "features"]
    )
    weights = dict(
        ridge.fit_weights(examples, 30, 1.0, f"{tmp_path}/weights").collect()
    )

    design = np.column_stack([np.ones(400), feature_matrix])
    penalty = np.diag([0] + [1 / labels.std(ddof=1)] * 30)
    expected = np.linalg.solve(design.T @ design + penalty, design.T @ labels)
    np.testing.assert_allclose(
        [weights[feature] for feature in range(ridge.INTERCEPT, 30)],
        expected,
        atol=1e-3,
    )


@pytest.mark.parametrize("dear", [10.0, 40.0])
def test_large_vocabulary_is_fully_fitted_on_executors(
    spark, tmp_path, monkeypatch, dear
):
    monkeypatch.setattr(
        LinearRegression,
        "fit",
        lambda *_: pytest.fail("MLlib would fetch every gradient"),
    )
    # Synthetic product names: each is one of 12,000 tokens and fully determines the price.
    listings = spark.range(24_000).selectExpr(
        "concat('w', id % 12000) AS product_name",
        "'fan' AS category",
        "string(null) AS retailer",
        f"double(if(id % 2 = 0, 10, {dear})) AS usual_price",
    )
    PriceModel.train(listings, str(tmp_path))
    predictions = PriceModel.load(str(tmp_path)).predict(listings).toArrow().to_pandas()
    assert len(predictions) == 24_000
    assert (predictions.predicted_price / predictions.usual_price).between(
        0.7, 1.4
    ).mean() >= 0.9
