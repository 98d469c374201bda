"""Streaming jobs that generate recommendations from the message stream."""

from __future__ import annotations

import logging
import time
from abc import abstractmethod
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, expr, lit, struct, zeroifnull

from offerloom.functions.prices import stated_percent
from offerloom.learning.clicks import ModelRegistry
from offerloom.operators import recommend
from offerloom.operators.joins import lookup_join
from offerloom.operators.messages import read_messages
from offerloom.operators.ranking import top_k
from offerloom.schemas import LOG_POSITION, RECORD_KEY
from offerloom.session import cached, materialize
from offerloom.sources.store import DealStore, StoreWriter, recommendation_table
from offerloom.sources.tables import KeyedTable, Table
from offerloom.streaming.ingest import DealIngest
from offerloom.streaming.job import MicroBatch, StreamJob
from offerloom.streaming.listings import get_latest_per_listing

logger = logging.getLogger(__name__)

MIN_SCORE = 0.25
_SCORED_FIELDS = (
    "topic",
    *LOG_POSITION,
    "user_id",
    "deal_id",
    "url",
    "retailer",
    "price",
    "discount",
)


def categorize_messages(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Deduplicate messages and add the discount ``pct`` and the listing's ``category``.

    The result is materialized so that downstream joins have an accurate size estimate.
    """
    deduplicated = messages.select(
        *_SCORED_FIELDS, zeroifnull(stated_percent(col("discount"))).alias("pct")
    ).distinct()
    return materialize(
        lookup_join(deduplicated, categories, ["url"], "left", origin=messages)
    )


def compute_interest_scores(
    messages: DataFrame, affinity: DataFrame, min_score: float
) -> DataFrame:
    """Add ``recommendation_score`` to :func:`categorize_messages` output, keeping rows at or above ``min_score``."""
    weight = col("weight")
    total = col("total")
    pct = col("pct")
    min_points = 200 * Fraction(str(min_score))
    interests = affinity.select("user_id", "category", "weight", "total")
    return (
        lookup_join(
            messages.dropna(subset=["user_id"]),
            interests,
            ["user_id", "category"],
            "left",
        )
        .fillna({"weight": 0, "total": 1})
        .where(
            recommend.score_points(weight, total, pct) * min_points.denominator
            >= total * min_points.numerator
        )
        .withColumn(
            "recommendation_score", recommend.recommendation_score(weight / total, pct)
        )
    )


class DealConsumer(DealIngest):
    """Ingests deals and recommends those scoring at least ``min_score`` to the user they were scraped for.

    Both tables are written through ``writer``, which defaults to the store. Each batch writes deals
    before recommendations. Failed writes are logged and retried, up to ``max_attempts`` attempts in total.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: DealStore,
        checkpoint: str,
        categories: DataFrame,
        affinity: DataFrame,
        *,
        writer: StoreWriter | None = None,
        min_score: float = MIN_SCORE,
        max_attempts: int = 4,
    ):
        super().__init__(spark, store, checkpoint, write=self._write_both)
        self.categories = categories
        self.affinity = affinity
        self.min_score = min_score
        self.attempts = max_attempts
        self.writer = writer or store
        self.writer.create()

    def served(self) -> DataFrame:
        """Return the latest stored recommendation per user and deal, joined with current deal details."""
        table = self.store.recommendations
        latest_recommendations = recommend.get_latest_recommendations(table.read())
        return recommend.with_deal_details(
            latest_recommendations, self.store.read_deals(), origin=table.log.read()
        )

    def _write_both(self, messages: DataFrame, label: str) -> None:
        self._persevere(self.writer.upsert_deals, messages, label)
        scored = compute_interest_scores(
            categorize_messages(messages, self.categories),
            self.affinity,
            self.min_score,
        )
        recommendations = recommend.to_recommendations(
            scored, col("msg_time"), concat_ws(":", lit("msg"), *RECORD_KEY)
        )
        self._persevere(self.writer.upsert_recommendations, recommendations, label)

    def _persevere(
        self, write_fn: Callable[[DataFrame, str], None], df: DataFrame, label: str
    ) -> None:
        for attempt in range(1, self.attempts):
            try:
                return write_fn(df, label)
            except Exception as error:
                logger.warning(
                    "attempt %d to write %s failed: %r", attempt, label, error
                )
                time.sleep(0.1 * 4 ** (attempt - 1))
        return write_fn(df, label)


class MessageScoring(StreamJob):
    """Scores each message for the user it was scraped for.

    ``categories`` maps a ``url`` to its ``category``. Results are upserted into ``recommendations`` with
    an ID built from the topic, partition and offset, and into ``scores`` with the partition, offset and category.
    """

    def __init__(self, spark: SparkSession, output_dir: str, categories: DataFrame):
        super().__init__(spark, f"{output_dir}/checkpoint")
        self.categories = categories
        self.recommendations = recommendation_table(spark, output_dir)
        self.scores = KeyedTable(
            spark,
            f"{output_dir}/scores",
            """msg_partition int, msg_offset bigint, user_id string, deal_id string, category string,
            recommendation_score double, scorer string""",
            RECORD_KEY,
        )

    @abstractmethod
    def score(self, messages: DataFrame) -> DataFrame:
        """Return the messages to store, with a ``recommendation_score`` and the ``scorer`` name."""

    def prepare(self, source: DataFrame) -> DataFrame:
        return read_messages(source).select(*_SCORED_FIELDS)

    def handle(self, batch: MicroBatch) -> None:
        with cached(
            self.score(categorize_messages(batch.rows, self.categories))
        ) as scored:
            record_id = concat_ws(":", "topic", *RECORD_KEY)
            self.recommendations.upsert(
                recommend.to_recommendations(scored, col("msg_time"), record_id),
                batch.label,
            )
            self.scores.upsert(scored, batch.label)


class InterestScoring(MessageScoring):
    """Scores messages by category ``affinity`` and discount, keeping those at or above ``min_score``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        categories: DataFrame,
        affinity: DataFrame,
        min_score: float = MIN_SCORE,
    ):
        super().__init__(spark, output_dir, categories)
        self.affinity = affinity
        self.min_score = min_score

    def score(self, messages: DataFrame) -> DataFrame:
        return compute_interest_scores(
            messages, self.affinity, self.min_score
        ).withColumn("scorer", lit("interest"))


class ModelScoring(MessageScoring):
    """Scores messages with the registry's champion click model. A promotion takes effect with the next batch."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        categories: DataFrame,
        registry: ModelRegistry,
    ):
        super().__init__(spark, output_dir, categories)
        self.registry = registry

    def score(self, messages: DataFrame) -> DataFrame:
        model_name = self.registry.champion()
        if model_name is None:
            raise FileNotFoundError(
                f"no model has been promoted in {self.registry.folder}"
            )
        scored = self.registry.load(model_name).predict(messages)
        return scored.withColumns(
            {"recommendation_score": col("probability"), "scorer": lit(model_name)}
        )


class TopRecommendations(StreamJob):
    """Maintains each user's top ``k`` listings among those whose latest message has a price.

    The top ``k`` per category are stored in ``leaders``, and each batch is ranked against only those rows.
    A category's other ``candidates`` are read only when one of its top listings is removed,
    changes category or has its discount reduced.
    """

    output_mode = "update"
    _IDENTITY = ("url", "deal_id")
    _CANDIDATE = "url string, deal_id string, category string, pct int"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        categories: DataFrame,
        affinity: DataFrame,
        k: int = recommend.LIST_LENGTH,
    ):
        super().__init__(spark, f"{output_dir}/checkpoint")
        self.categories = categories
        self.affinity = affinity
        self.k = k
        self.candidates = KeyedTable(
            spark, f"{output_dir}/candidates", self._CANDIDATE, ["url"], lookup_by="url"
        )
        self.leaders = Table(spark, f"{output_dir}/leaders", self._CANDIDATE)
        self.lists = KeyedTable(
            spark,
            f"{output_dir}/lists",
            "user_id string, rank_no int, url string, deal_id string, recommendation_score double",
            ["user_id", "rank_no"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return get_latest_per_listing(source).select(
            *self._IDENTITY, "price", zeroifnull("pct").alias("pct")
        )

    def handle(self, batch: MicroBatch) -> None:
        updates = materialize(lookup_join(batch.rows, self.categories, ["url"], "left"))
        self.candidates.upsert(updates, batch.label, remove=zeroifnull("price") <= 0)
        old_leaders = self.leaders.read()
        leaders = materialize(
            top_k(
                self._contenders(old_leaders, updates),
                ["category"],
                [desc("pct"), "url"],
                self.k,
            )
        )
        pools, old_pools = (
            recommend.top_discounts_by_category(df, self.k, self._IDENTITY)
            for df in (leaders, old_leaders)
        )
        affected_users = self._affected_users(pools, old_pools)
        if affected_users is None:
            self.lists.replace(
                recommend.recommend_by_interest(
                    self.affinity, pools, self.k, self._IDENTITY
                ),
                batch.label,
            )
        elif not affected_users.isEmpty():
            affinity = lookup_join(
                self.affinity, affected_users.distinct(), ["user_id"], "left_semi"
            )
            self.lists.upsert(
                recommend.recommend_by_interest(
                    affinity, pools, self.k, self._IDENTITY
                ),
                batch.label,
            )
        self.leaders.replace(leaders, batch.label)

    def _contenders(self, leaders: DataFrame, updates: DataFrame) -> DataFrame:
        """Return the listings that could rank in their category's top ``k`` after this batch."""
        priced_updates = updates.where(col("price") > 0).select(*leaders.columns)
        candidates = leaders.join(updates, "url", "left_anti").unionByName(
            priced_updates
        )
        old = leaders.join(updates, "url", "left_semi").alias("old")
        new = priced_updates.alias("new")
        is_same_or_better = expr(
            "old.url = new.url AND old.category <=> new.category AND old.pct <= new.pct"
        )
        category_key = struct("category").alias("group")
        stale_categories = materialize(
            old.join(new, is_same_or_better, "left_anti")
            .select(category_key)
            .distinct()
        )
        if stale_categories.isEmpty():
            return candidates
        urls_to_reload = lookup_join(
            self.candidates.log.read().select("url", category_key),
            stale_categories,
            ["group"],
            "left_semi",
        )
        return candidates.unionByName(
            self.candidates.read(matching=urls_to_reload)
        ).distinct()

    def _affected_users(
        self, pools: DataFrame, old_pools: DataFrame
    ) -> DataFrame | None:
        """Return the users whose candidate pools changed, or None if all users are affected."""
        changed_rows = (
            pools.unionByName(old_pools)
            .groupBy(*pools.columns)
            .count()
            .where(col("count") == 1)
        )
        changed_pools = materialize(changed_rows.select("pool").distinct())
        if not changed_pools.where(col("pool") == recommend.ANY_CATEGORY).isEmpty():
            return None
        interests = self.affinity.select(
            "user_id", recommend.category_pool(col("category")).alias("pool")
        )
        return lookup_join(interests, changed_pools, ["pool"], "left_semi").select(
            "user_id"
        )
