"""Retrain the click model on recommendation feedback."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from offerloom.functions.times import DAY, add_micros
from offerloom.learning.clicks import DEAL_FEATURES, ModelRegistry, build_view_examples
from offerloom.learning.reports import measure_quality
from offerloom.operators.browsing import with_deal_fields
from offerloom.operators.feedback import (
    USER_DEAL_KEY,
    attribute_events,
    filter_shown_recommendations,
    has_click_or_purchase,
)
from offerloom.session import cached, create_single_row_df
from offerloom.sources.tables import Table

TRIALS_SCHEMA = """
    clock timestamp, champion string, challenger string, held_out_rows bigint, champion_log_loss double,
    challenger_log_loss double, champion_auc double, challenger_auc double, promoted boolean"""


def build_feedback_examples(
    recommendations: DataFrame, events: DataFrame, deals: DataFrame
) -> DataFrame:
    """Label each shown recommendation 1 if clicked or purchased in the one-day window ending at ``known_at``."""
    outcomes = attribute_events(
        filter_shown_recommendations(recommendations), events, DAY
    ).select(
        *USER_DEAL_KEY,
        has_click_or_purchase().cast("int").alias("label"),
        add_micros(col("recommendation_timestamp"), DAY).alias("known_at"),
    )
    return with_deal_fields(outcomes, deals, *DEAL_FEATURES)


def get_weekly_cutoffs(
    feedback: DataFrame, weeks: int, last_cutoff: datetime | None = None
) -> list[datetime]:
    """Return weekly cutoffs ending at ``last_cutoff``, which defaults to the latest ``known_at`` in ``feedback``."""
    if last_cutoff is None:
        micros = feedback.agg(F.max(unix_micros("known_at"))).first()[0]
        if micros is None:
            return []
        last_cutoff = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
    return [
        last_cutoff - timedelta(weeks=weeks_ago) for weeks_ago in reversed(range(weeks))
    ]


class Retrainer:
    """Runs champion/challenger trials between the production model and one retrained on newer feedback."""

    def __init__(
        self, registry: ModelRegistry, hold_out: timedelta = timedelta(days=7)
    ):
        self.registry = registry
        self.hold_out = hold_out
        self.trials = Table(registry.spark, f"{registry.folder}/trials", TRIALS_SCHEMA)

    def run_trial(
        self, feedback: DataFrame, events: DataFrame, deals: DataFrame, cutoff: datetime
    ) -> None:
        """Train a challenger and promote it if its holdout log loss is lower than the champion's.

        Both models are evaluated on feedback from the holdout period before ``cutoff``, which is excluded
        from the challenger's training data. If there is no champion, a browsing-only baseline is promoted
        first. The trial is skipped if it already ran for this cutoff or the training or holdout set is empty.
        """
        trial_label = f"trial-{cutoff:%Y%m%dT%H%M%S}"
        split_time = lit(cutoff - self.hold_out)
        train_df = feedback.where(col("known_at") <= split_time)
        holdout_df = feedback.where(
            col("known_at").between(add_micros(split_time, DAY), lit(cutoff))
        )
        if self.trials.has(trial_label) or train_df.isEmpty() or holdout_df.isEmpty():
            return

        with cached(
            build_view_examples(events.where(col("event_time") < split_time), deals)
        ) as history:
            if self.registry.champion() is None:
                self.registry.promote(self.registry.train("browsing", history))
            champion = self.registry.champion()
            challenger = self.registry.train("feedback", history, train_df)
        champion_metrics, challenger_metrics = (
            measure_quality(self.registry.load(name).predict(holdout_df))
            for name in (champion, challenger)
        )
        promoted = challenger_metrics.log_loss < champion_metrics.log_loss
        if promoted:
            self.registry.promote(challenger)
        trial = create_single_row_df(
            self.registry.spark,
            clock=cutoff,
            champion=champion,
            challenger=challenger,
            held_out_rows=challenger_metrics.examples,
            champion_log_loss=champion_metrics.log_loss,
            challenger_log_loss=challenger_metrics.log_loss,
            champion_auc=champion_metrics.auc,
            challenger_auc=challenger_metrics.auc,
            promoted=promoted,
        )
        self.trials.append(trial, trial_label)
