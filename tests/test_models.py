"""Tests for the quality of trained models on held-out data."""

import re
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from offerloom.learning import factors
from offerloom.learning.categories import CategoryModel
from offerloom.learning.clicks import ModelRegistry
from offerloom.learning.retraining import Retrainer, build_feedback_examples
from offerloom.plans.common import load_snapshot
from offerloom.plans.common_sql import CUTOFF, EVENT_WEIGHT
from offerloom.session import materialize
from offerloom.sources.inputs import read_table
from offerloom.sources.tables import Table
from offerloom.sources.topic import FolderTopic
from offerloom.streaming.scoring import ModelScoring
from tests import awkward as awkward_tables
from tests.helpers import create_df, write_rows


def table(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows)


def read_report(spark, output_dir) -> dict:
    return Table(spark, f"{output_dir}/report").read().first().asDict()


def get_saved_model_path(output_dir) -> str:
    [model_dir] = (output_dir / "models").iterdir()
    return str(model_dir)


def load_visits(dataset) -> pd.DataFrame:
    return table(
        dataset.sql(
            f"""
            SELECT DISTINCT user_id, product_url, event_time < {CUTOFF} AS is_past
            FROM deal_events JOIN snapshot_deals ON id = deal_id
            WHERE user_id <> 'default_user' AND product_url <> '' AND {EVENT_WEIGHT} IS NOT NULL"""
        )
    )


def assert_full_lists_of_unseen_listings(
    recommendations: pd.DataFrame, past_visits: pd.DataFrame
) -> None:
    known_urls = set(past_visits.product_url)
    recs_by_user = dict(list(recommendations.sort_values("rank_no").groupby("user_id")))
    for user, seen_urls in past_visits.groupby("user_id").product_url.agg(set).items():
        user_recs = recs_by_user.pop(user, recommendations[:0])
        assert list(user_recs.rank_no) == list(
            range(1, min(10, len(known_urls - seen_urls)) + 1)
        )
        assert (
            user_recs.product_url.is_unique
            and set(user_recs.product_url) <= known_urls - seen_urls
        )
        assert (
            user_recs.score.is_monotonic_decreasing
            and np.isfinite(user_recs.score).all()
        )
    assert not recs_by_user


def test_factors_match_least_squares_solution_even_for_most_visited_listing(
    spark, as_if_large
):
    strengths = np.random.default_rng(0).random((60, 12)) * (
        np.random.default_rng(1).random((60, 12)) < 0.3
    )
    strengths[:, 0] = 1.0
    visits = [
        (int(user), int(listing), strengths[user, listing])
        for user, listing in np.argwhere(strengths)
    ]
    factor_dfs = factors.factorize(
        create_df(spark, visits, "user int, listing int, strength double"),
        "user",
        "listing",
        1,
    )
    user_factors, listing_factors = (
        np.array([row.features for row in sorted(df.collect())]) for df in factor_dfs
    )
    for actual, strength in zip(listing_factors, strengths.T):
        weighted = user_factors.T * (1 + factors.CONFIDENCE * strength)
        ridge = factors.RIDGE * np.count_nonzero(strength) * np.eye(factors.RANK)
        np.testing.assert_allclose(
            actual,
            np.linalg.solve(weighted @ user_factors + ridge, weighted @ (strength > 0)),
        )


def test_worse_model_is_not_promoted_and_running_stream_loads_promoted_model(
    spark, sample, tmp_path
):
    events = read_table(spark, sample.folder, "deal_events")
    deals = load_snapshot(spark, sample.folder)
    feedback = materialize(
        build_feedback_examples(
            read_table(spark, sample.folder, "recommended_deals"), events, deals
        )
    )
    # Invert the training labels so the challenger underperforms.
    label = when(
        col("known_at") <= lit(awkward_tables.CUT), 1 - col("label")
    ).otherwise(col("label"))
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    retrainer = Retrainer(registry)
    retrainer.run_trial(
        feedback.withColumn("label", label),
        events,
        deals,
        awkward_tables.CUT + timedelta(days=7),
    )
    trial = retrainer.trials.read().first()
    assert not trial.promoted and registry.champion() == trial.champion

    class PromotingScoring(ModelScoring):
        def handle(self, batch):
            super().handle(batch)
            registry.promote(trial.challenger)

    for records in (sample.rows("deal_topic")[:20], sample.rows("deal_topic")[-20:]):
        write_rows(tmp_path, "deal_topic", records)
    categories = create_df(spark, [], "url string, category string")
    job = PromotingScoring(
        spark, str(tmp_path), categories, ModelRegistry(spark, registry.folder)
    )
    job.run(
        FolderTopic(
            spark, f"{tmp_path}/deal_topic.parquet", files_per_batch=1
        ).read_stream()
    )
    assert {row.scorer for row in job.scores.read().collect()} == {
        trial.champion,
        trial.challenger,
    }


def test_category_model_learns_predictive_tokens_in_large_vocabulary(spark, tmp_path):
    # Synthetic product names: one of 25,000 tokens determines the category; the other tokens are noise.
    examples = spark.range(100_000).selectExpr(
        "id",
        "concat('w', id % 25000, ' brand', pmod(hash(id), 50), ' new') AS product_name",
        "string(id % 25000 % 7) AS label",
    )
    predictions = CategoryModel.train(
        examples.where("id < 75000"), str(tmp_path)
    ).predict(examples.where("id >= 75000"), "product_name")
    assert predictions.where("predicted = label").count() >= 0.99 * 25_000


def pairwise_precision_recall(assignments: pd.DataFrame) -> tuple[float, float]:
    """Return the pairwise precision and recall of ``cluster_url`` assignments against the ``truth`` labels."""

    def count_pairs(*columns: str) -> float:
        sizes = assignments.groupby(list(columns)).size()
        return (sizes * (sizes - 1) / 2).sum()

    return count_pairs("cluster_url", "truth") / count_pairs(
        "cluster_url"
    ), count_pairs("cluster_url", "truth") / count_pairs("truth")
