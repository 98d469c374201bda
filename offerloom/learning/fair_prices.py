"""Predict a product's typical price from its name, category and retailer."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    to_json,
    when,
)

from offerloom.functions.text import word_set
from offerloom.learning.ridge import fit_weights, active_feature_indices
from offerloom.learning.training import NothingToLearn, term_hasher
from offerloom.operators.catalog import (
    get_latest_deals,
    filter_listed_deals,
    filter_priced_deals,
)
from offerloom.operators.joins import lookup_join
from offerloom.operators.ordered import lower_medians
from offerloom.session import materialize

RIDGE = 1.0  # L2 regularisation, equivalent to this many listings in which a term has no effect
OUTLIER_FACTOR = 100.0  # A price this far from its category median implies a lost separator or a concatenated range
_LOG_PRICE_LIMIT = 700.0  # Clipping bound that keeps exp(log price) finite and positive


def compute_median_prices(deals: DataFrame) -> DataFrame:
    """Return each listing's median price as ``usual_price``, with the attributes of its latest deal."""
    medians = lower_medians(
        filter_priced_deals(filter_listed_deals(deals)), ["product_url"], "price"
    )
    attributes = get_latest_deals(deals).select(
        "product_url", "product_name", "category", "retailer"
    )
    return attributes.join(
        medians.select("product_url", col("median").alias("usual_price")), "product_url"
    )


@dataclass(frozen=True)
class PriceModel:
    """A sparse ridge regression of log price on product name tokens, category and retailer."""

    hasher: HashingTF
    weights: DataFrame

    @classmethod
    def train(cls, listings: DataFrame, model_dir: str) -> PriceModel:
        """Train on the output of :func:`compute_median_prices` and save the model to ``model_dir``."""
        examples = materialize(_with_terms(_with_robust_label(listings)))
        if examples.isEmpty():
            raise NothingToLearn(f"there are no examples for the model at {model_dir}")
        hasher = term_hasher(examples, "terms")
        weights = fit_weights(
            hasher.transform(examples),
            hasher.getNumFeatures(),
            RIDGE,
            f"{model_dir}/weights",
        )
        hasher.save(f"{model_dir}/hasher")
        return cls(hasher, weights)

    @classmethod
    def load(cls, model_dir: str) -> PriceModel:
        """Load the model that :meth:`train` saved to ``model_dir``."""
        return cls(
            HashingTF.load(f"{model_dir}/hasher"),
            SparkSession.active().read.parquet(f"{model_dir}/weights"),
        )

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add a ``predicted_price`` column. Requires ``product_name``, ``category`` and ``retailer``."""
        keyed = _with_terms(listings).withColumn("description", to_json("terms"))
        hashed = self.hasher.transform(
            materialize(keyed.select("description", "terms").distinct())
        )
        features = hashed.select(
            "description", explode(active_feature_indices()).alias("feature")
        )
        log_price = greatest(
            least(F.sum("weight"), lit(_LOG_PRICE_LIMIT)), lit(-_LOG_PRICE_LIMIT)
        )
        weighted = lookup_join(features, self.weights, ["feature"])
        prices = materialize(
            weighted.groupBy("description").agg(exp(log_price).alias("predicted_price"))
        )
        return lookup_join(keyed, prices, ["description"]).select(
            *listings.columns, "predicted_price"
        )


def build_error_report(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Report the median relative error of the model and of a category-median baseline."""
    group_key = struct("category").alias("group")
    medians = lower_medians(
        train_df.select(group_key, "usual_price"), ["group"], "usual_price"
    )

    def median_relative_error(prediction_col: str) -> Column:
        return percentile_approx(
            F.abs(col(prediction_col) / col("usual_price") - 1), 0.5
        )

    return lookup_join(
        predictions.select("*", group_key), medians, ["group"], "left"
    ).agg(
        count("*").alias("listings"),
        median_relative_error("predicted_price").alias("model_error"),
        median_relative_error("median").alias("category_median_error"),
    )


def _with_robust_label(listings: DataFrame) -> DataFrame:
    """Add log price as ``label``. Outliers would dominate a least-squares fit, so they get the category median."""
    labelled = listings.withColumns(
        {"group": struct("category"), "label": log("usual_price")}
    )
    medians = labelled.groupBy("group").agg(
        percentile_approx("label", 0.5).alias("typical")
    )
    is_outlier = F.abs(col("label") - col("typical")) > math.log(OUTLIER_FACTOR)
    label = when(is_outlier, col("typical")).otherwise(col("label"))
    return lookup_join(labelled, medians, ["group"]).withColumn("label", label)


def _with_terms(listings: DataFrame) -> DataFrame:
    categorical_terms = array(
        *(concat_ws("", lit(f"{name}="), name) for name in ("category", "retailer"))
    )
    return listings.withColumn(
        "terms", concat(word_set(col("product_name")), categorical_terms)
    )
