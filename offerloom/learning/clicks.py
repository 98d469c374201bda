"""Predict the probability that a user clicks or purchases a deal after viewing it."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    greatest,
    lit,
    now,
    when,
    zeroifnull,
)

from offerloom.learning.training import NothingToLearn, chance_of_yes, fit_and_save
from offerloom.operators.browsing import (
    CLICK,
    EVENT_WEIGHTS,
    PURCHASE,
    VIEW,
    is_event,
    with_deal_fields,
)
from offerloom.operators.feedback import USER_DEAL_KEY
from offerloom.operators.joins import lookup_join, prefilter_lookup_table
from offerloom.session import cached, materialize, create_single_row_df
from offerloom.sources.tables import Table

logger = logging.getLogger(__name__)

DEAL_FEATURES = ("category", "retailer", "price", "pct")

_USERS_SCHEMA = "user_id string, views bigint, excess_clicks double"
_INTERESTS_SCHEMA = "user_id string, category string, category_views bigint"

# The smoothing constants shrink the features of users with few views towards the new-user prior.
_FEATURE_SQL = """
    SELECT *,
        least(coalesce(pct, 0), 100) / 100 AS discount_depth,
        ln(1 + greatest(price, 0)) AS price_level,
        excess_clicks / (views + 20) AS eagerness,
        sqrt((category_views + 0.5) / (views + 2.0D)) AS interest
    FROM __THIS__"""
# Cold-start fallback until training examples exist: click probability increases with the discount.
_FALLBACK_MODEL_SQL = (
    "SELECT *, 0.1 + 0.6 * discount_depth AS probability FROM __THIS__"
)
_FEATURES = [
    "discount_depth",
    "price_level",
    "eagerness",
    "interest",
    "category",
    "retailer",
]


def build_view_examples(events: DataFrame, deals: DataFrame) -> DataFrame:
    """Build one example per user and known deal viewed, with ``first_view`` and ``label`` 1 if clicked or purchased."""
    user_deal_pairs = (
        events.dropna(subset=USER_DEAL_KEY)
        .where(is_event(*EVENT_WEIGHTS))
        .groupBy(*USER_DEAL_KEY)
        .agg(
            F.min(when(is_event(VIEW), col("event_time"))).alias("first_view"),
            bool_or(is_event(CLICK, PURCHASE)).cast("int").alias("label"),
        )
    )
    return with_deal_fields(
        user_deal_pairs.dropna(subset=["first_view"]), deals, *DEAL_FEATURES
    )


@dataclass(frozen=True)
class ClickModel:
    """A logistic regression pipeline and its user feature tables."""

    regression: PipelineModel
    users: DataFrame
    interests: DataFrame

    @classmethod
    def train(
        cls, history: DataFrame, model_dir: str, examples: DataFrame | None = None
    ) -> ClickModel:
        """Train on ``examples``, which defaults to ``history``, and save the model to ``model_dir``.

        User features always come from ``history``, the output of :func:`build_view_examples`.
        Each example's own contribution is subtracted (leave-one-out) to prevent target leakage.
        """
        spark = history.sparkSession
        history = materialize(history)
        base_rate = history.agg(avg("label")).first()[0] or 0.0
        residual = col("label") - base_rate
        users = history.groupBy("user_id").agg(
            count("*").alias("views"), F.sum(residual).alias("excess_clicks")
        )
        interests = history.groupBy("user_id", "category").agg(
            count("*").alias("category_views")
        )
        users = Table(spark, f"{model_dir}/users", _USERS_SCHEMA).replace(users).read()
        interests = (
            Table(spark, f"{model_dir}/interests", _INTERESTS_SCHEMA)
            .replace(interests)
            .read()
        )

        residuals = history.withColumn("own_excess", residual)
        examples = (
            residuals
            if examples is None
            else lookup_join(
                examples,
                residuals.select(*USER_DEAL_KEY, "own_excess"),
                USER_DEAL_KEY,
                "left",
            )
        )
        own_view_count = col("own_excess").isNotNull().cast("int")
        leave_one_out = {
            "views": col("views") - own_view_count,
            "category_views": greatest(col("category_views") - own_view_count, lit(0)),
            "excess_clicks": col("excess_clicks") - zeroifnull("own_excess"),
        }
        with cached(
            _with_user_features(examples, users, interests).withColumns(leave_one_out)
        ) as train_df:
            return cls(
                _fit_regression(train_df, f"{model_dir}/regression"), users, interests
            )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ClickModel:
        """Load the model that :meth:`train` saved to ``model_dir``."""
        return cls(
            PipelineModel.load(f"{model_dir}/regression"),
            Table(spark, f"{model_dir}/users", _USERS_SCHEMA).read(),
            Table(spark, f"{model_dir}/interests", _INTERESTS_SCHEMA).read(),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column. Requires ``user_id`` and ``DEAL_FEATURES``, any of which may be null."""
        scored = self.regression.transform(
            _with_user_features(df, self.users, self.interests)
        )
        probability = (
            chance_of_yes("chances")
            if "chances" in scored.columns
            else col("probability")
        )
        return scored.select(*df.columns, probability.alias("probability"))


class ModelRegistry:
    """A registry of saved click models and their promotion history."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.promotions = Table(
            spark, f"{folder}/promotions", "model string, promoted_at timestamp"
        )
        self._loaded: dict[str, ClickModel] = {}

    def train(
        self, name_prefix: str, history: DataFrame, examples: DataFrame | None = None
    ) -> str:
        """Train and save a model with :meth:`ClickModel.train`, and return its generated name."""
        name = f"{name_prefix}-{uuid.uuid4().hex[:8]}"
        self._loaded[name] = ClickModel.train(
            history, f"{self.folder}/{name}", examples
        )
        return name

    def promote(self, name: str) -> None:
        """Promote a saved model to champion, the model that streaming jobs use for scoring."""
        entry = create_single_row_df(self.spark, model=name, promoted_at=now())
        self.promotions.append(entry, f"{self.promotions.next_number()}-{name}")

    def champion(self) -> str | None:
        """Return the champion's name, if any. It is read from the version label, so no Spark job is triggered."""
        promotion = self.promotions.last_version()
        return promotion.label.partition("-")[2] if promotion else None

    def load(self, name: str) -> ClickModel:
        """Load a saved model and cache it for later calls."""
        if name not in self._loaded:
            self._loaded[name] = ClickModel.load(self.spark, f"{self.folder}/{name}")
        return self._loaded[name]


def _fit_regression(examples: DataFrame, model_dir: str) -> PipelineModel:
    preprocessor = SQLTransformer(statement=_FEATURE_SQL)
    hasher = FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=4096)
    regression = LogisticRegression(
        family="binomial",
        regParam=0.002,
        maxIter=30,
        tol=1e-4,
        probabilityCol="chances",
    )
    try:
        return fit_and_save([preprocessor, hasher, regression], examples, model_dir)
    except NothingToLearn:
        logger.warning(
            "there are no views to learn from, so the model at %s goes by the discount alone",
            model_dir,
        )
        fallback = PipelineModel(
            [preprocessor, SQLTransformer(statement=_FALLBACK_MODEL_SQL)]
        )
        fallback.save(model_dir)
        return fallback


def _with_user_features(
    df: DataFrame, users: DataFrame, interests: DataFrame
) -> DataFrame:
    users, interests = (
        prefilter_lookup_table(table, df, ["user_id"]) for table in (users, interests)
    )
    joined = lookup_join(
        lookup_join(df, users, ["user_id"], "left"),
        interests,
        ["user_id", "category"],
        "left",
    )
    return joined.fillna(0, ["views", "excess_clicks", "category_views"])
