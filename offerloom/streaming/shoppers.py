"""Streaming jobs over browsing events: user features, sessions, trending listings and feedback.

Each batch is pre-aggregated before it is merged with the stored aggregates, so high-traffic
users and listings do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from offerloom.functions.times import (
    DAY,
    HOUR,
    elapsed_micros,
    interval_start,
    add_micros,
)
from offerloom.operators.browsing import (
    CLICK,
    EVENT_WEIGHTS,
    PURCHASE,
    SESSION_GAP,
    event_weight,
    is_event,
    with_deal_fields,
)
from offerloom.operators.catalog import filter_listed_deals
from offerloom.operators.feedback import (
    USER_DEAL_KEY,
    attribute_events,
    filter_shown_recommendations,
)
from offerloom.operators.ranking import top_k
from offerloom.session import cached, materialize, shuffle_partitions
from offerloom.sources.tables import KeyedTable
from offerloom.streaming.job import MicroBatch, StreamJob, deduplicate_stream


class UserFeatures(StreamJob):
    """Maintains each user's event counts, last event time and top category."""

    _TALLY = "view_count bigint, click_count bigint, purchase_count bigint, last_event_time timestamp"

    def __init__(self, spark: SparkSession, output_dir: str, deals: DataFrame):
        super().__init__(spark, f"{output_dir}/checkpoint")
        self.deals = deals
        self.features = KeyedTable(
            spark,
            f"{output_dir}/features",
            f"""user_id string, {self._TALLY}, top_category string, top_weight bigint,
            by_category array<struct<category string, {self._TALLY}>>""",
            ["user_id"],
            lookup_by="user_id",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        events = source.where(col("user_id").isNotNull() & is_event(*EVENT_WEIGHTS))
        return deduplicate_stream(
            events.select("event_id", *USER_DEAL_KEY, "event_type", "event_time"),
            ["event_id"],
        )

    def handle(self, batch: MicroBatch) -> None:
        count_exprs = {
            f"{event_type}_count": is_event(event_type).cast("long")
            for event_type in EVENT_WEIGHTS
        }
        stats_cols = ["category", *count_exprs, "last_event_time"]
        agg_exprs = [
            *(F.sum(name).alias(name) for name in count_exprs),
            F.max("last_event_time").alias("last_event_time"),
        ]
        weight = sum(
            col(f"{event_type}_count") * weight
            for event_type, weight in EVENT_WEIGHTS.items()
        )
        top_category = F.min(
            when(
                col("category").isNotNull(), struct((-weight).alias("lack"), "category")
            )
        )

        incoming = with_deal_fields(batch.rows, self.deals, "category", how="left")
        incoming = incoming.withColumns(
            {**count_exprs, "last_event_time": col("event_time")}
        ).select("user_id", *stats_cols)
        stored = self.features.read(matching=batch.rows).select(
            "user_id", inline("by_category")
        )
        user_features = (
            stored.unionByName(incoming)
            .groupBy("user_id", "category")
            .agg(*agg_exprs)
            .groupBy("user_id")
            .agg(
                *agg_exprs,
                top_category["category"].alias("top_category"),
                (-top_category["lack"]).alias("top_weight"),
                collect_list(struct(*stats_cols)).alias("by_category"),
            )
        )
        self.features.upsert(user_features, batch.label)

    def read(self) -> DataFrame:
        """Return the user features without the per-category aggregates used for incremental updates."""
        return self.features.read().drop("by_category")


class BrowseSessions(StreamJob):
    """Sessionizes each user's events, including open sessions. A late event may extend a session or merge two."""

    def __init__(self, spark: SparkSession, output_dir: str, gap: int = SESSION_GAP):
        super().__init__(spark, f"{output_dir}/checkpoint")
        self.gap = gap
        self.sessions = KeyedTable(
            spark,
            f"{output_dir}/sessions",
            """user_id string, session_start timestamp, session_end timestamp, event_count bigint,
            click_count bigint, purchase_count bigint""",
            ["user_id", "session_start"],
            lookup_by="user_id",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        events = source.where(col("user_id").isNotNull())
        return deduplicate_stream(
            events.select("event_id", "user_id", "event_type", "event_time"),
            ["event_id"],
        )

    def handle(self, batch: MicroBatch) -> None:
        session_start = col("session_start")
        # A user's events within one gap-sized time bucket always share a session. Pre-aggregating
        # leaves at most one row per user and bucket, so the per-user window is safe from skew.
        partial_sessions = batch.rows.groupBy(
            "user_id", interval_start(col("event_time"), self.gap)
        ).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("event_count"),
            count_if(is_event(CLICK)).alias("click_count"),
            count_if(is_event(PURCHASE)).alias("purchase_count"),
        )
        partial_sessions = materialize(
            partial_sessions.select(*self.sessions.columns, lit(True).alias("is_new"))
        )
        stored = self._sessions_near(partial_sessions).withColumn("is_new", lit(False))

        user_window = Window.partitionBy("user_id").orderBy(session_start, "is_new")
        idle_micros = elapsed_micros(
            F.max("session_end").over(
                user_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            session_start,
        )
        updates = (
            stored.unionByName(partial_sessions)
            .withColumn("pause", idle_micros)
            .withColumn(
                "session_no", count_if(col("pause") > self.gap).over(user_window)
            )
            .groupBy("user_id", "session_no")
            .agg(
                F.min(session_start).alias("new_start"),
                F.max("session_end").alias("session_end"),
                *(
                    F.sum(name).alias(name)
                    for name in ("event_count", "click_count", "purchase_count")
                ),
                collect_list(when(~col("is_new"), session_start)).alias("old_starts"),
                bool_or("is_new").alias("has_changed"),
            )
            .where("has_changed")
            .withColumn(
                "session_start", explode(array_union(array("new_start"), "old_starts"))
            )
        )
        self.sessions.upsert(
            updates, batch.label, remove=session_start != col("new_start")
        )

    def _sessions_near(self, partial_sessions: DataFrame) -> DataFrame:
        """Return stored sessions within ``gap`` of the time range covered by each user's new partial sessions."""
        time_ranges = partial_sessions.groupBy("user_id").agg(
            F.min("session_start").alias("first"), F.max("session_end").alias("last")
        )
        gap_before = elapsed_micros(col("session_end"), col("first"))
        gap_after = elapsed_micros(col("last"), col("session_start"))
        sessions = self.sessions.read(matching=time_ranges).join(time_ranges, "user_id")
        return sessions.where(greatest(gap_before, gap_after) <= self.gap).drop(
            "first", "last"
        )


class TrendingListings(StreamJob):
    """Ranks the top ``k`` listings per category by event weight, over a 24-hour window sliding every six hours."""

    _SLIDE = 6 * HOUR
    _EVENTS_PER_TASK = 25_000

    def __init__(
        self, spark: SparkSession, output_dir: str, deals: DataFrame, k: int = 5
    ):
        super().__init__(spark, f"{output_dir}/checkpoint")
        self.deals = filter_listed_deals(deals).where(col("category").isNotNull())
        self.k = k
        self.weights = KeyedTable(
            spark,
            f"{output_dir}/weights",
            "window_start timestamp, category string, product_url string, weight bigint",
            ["window_start", "category", "product_url"],
            lookup_by="product_url",
        )
        self.rankings = KeyedTable(
            spark,
            f"{output_dir}/rankings",
            "window_start timestamp, category string, rank_no int, product_url string, weight bigint",
            ["window_start", "category", "rank_no"],
            lookup_by="category",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        events = source.where(is_event(*EVENT_WEIGHTS)).withColumn(
            "weight", event_weight()
        )
        return deduplicate_stream(
            events.select("event_id", "deal_id", "event_time", "weight"), ["event_id"]
        )

    def handle(self, batch: MicroBatch) -> None:
        listing_key = self.weights.key
        ranking_key = ["window_start", "category"]
        weight_deltas = self._gains(batch)
        stored = self.weights.read(matching=weight_deltas)
        totals = (
            stored.unionByName(weight_deltas)
            .groupBy(*listing_key)
            .agg(F.sum("weight").alias("weight"))
        )
        with cached(totals) as updated_weights:
            # Weights only increase, so the new top k must come from the previous top k or the updated listings.
            previous_top_k = self.rankings.read(matching=updated_weights).drop(
                "rank_no"
            )
            batch_top_k = top_k(
                updated_weights, ranking_key, [desc("weight"), "product_url"], self.k
            ).drop("rank_no")
            candidates = (
                previous_top_k.unionByName(batch_top_k)
                .groupBy(*listing_key)
                .agg(F.max("weight").alias("weight"))
            )
            self.rankings.upsert(
                top_k(candidates, ranking_key, [desc("weight"), "product_url"], self.k),
                batch.label,
            )
            self.weights.upsert(updated_weights, batch.label)

    def _gains(self, batch: MicroBatch) -> DataFrame:
        """Sum event weights per listing and six-hour slide, then explode each sum into the windows that contain it."""
        listing_key = ["category", "product_url"]
        slide_start = col("slide_start")
        events = with_deal_fields(
            batch.rows.dropna(subset=["event_time"]), self.deals, *listing_key
        )
        slide_groups = events.groupBy(
            *listing_key,
            interval_start(col("event_time"), self._SLIDE).alias("slide_start"),
        )
        slide_totals = materialize(slide_groups.agg(F.sum("weight").alias("weight")))
        # Each listing has at most four rows per day, so a single task can aggregate all of its windows.
        # Set the partition count explicitly, or Spark would coalesce partitions before the explode adds rows.
        num_partitions = min(
            batch.size // self._EVENTS_PER_TASK + 1, shuffle_partitions(self.spark)
        )
        window_starts = array(
            *(add_micros(slide_start, -offset) for offset in range(0, DAY, self._SLIDE))
        )
        return slide_totals.repartition(num_partitions, *listing_key).select(
            explode(window_starts).alias("window_start"), *listing_key, "weight"
        )


class RecommendationFeedback(StreamJob):
    """Attributes events to recommendations made up to ``hours`` earlier, regardless of which arrives first.

    Both streams are stored in the ``timeline`` table. Each batch reprocesses only the user-deal pairs
    it contains, within the time range it can affect. The batch's own rows are already available, so
    they are upserted into the timeline last instead of being read back from it.
    """

    def __init__(self, spark: SparkSession, output_dir: str, hours: int = 24):
        super().__init__(spark, f"{output_dir}/checkpoint")
        self.within = hours * HOUR
        self.timeline = KeyedTable(
            spark,
            f"{output_dir}/timeline",
            """user_id string, deal_id string, micros bigint, recommendation_id string, event_id bigint,
            event_type string""",
            [*USER_DEAL_KEY, "micros", "recommendation_id", "event_id"],
            lookup_by="deal_id",
        )
        self.feedback = KeyedTable(
            spark,
            f"{output_dir}/feedback",
            """recommendation_id string, user_id string, deal_id string, event_count bigint,
            first_click timestamp, first_purchase timestamp""",
            ["recommendation_id"],
        )

    @staticmethod
    def merge_sources(recommendations: DataFrame, events: DataFrame) -> DataFrame:
        """Union the recommendation and event streams into a single source for this job."""
        impressions = filter_shown_recommendations(recommendations).withColumnRenamed(
            "recommendation_timestamp", "event_time"
        )
        return impressions.unionByName(
            events.dropna(subset=USER_DEAL_KEY), allowMissingColumns=True
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.withColumn("micros", unix_micros("event_time")).select(
            *self.timeline.columns
        )

    def handle(self, batch: MicroBatch) -> None:
        micros = col("micros")
        timestamp = timestamp_micros("micros")
        min_micros, max_micros = batch.rows.agg(F.min(micros), F.max(micros)).first()
        is_in_range = micros.between(min_micros - self.within, max_micros + self.within)
        rows_in_range = batch.rows.where(is_in_range)
        precedence_cols = []
        if self.timeline.log.exists():
            stored = materialize(
                self.timeline.read(matching=batch.rows.select(*USER_DEAL_KEY)).where(
                    is_in_range
                )
            )
            rows_in_range = rows_in_range.withColumn("is_new", lit(True)).unionByName(
                stored.withColumn("is_new", lit(False))
            )
            precedence_cols = [
                "is_new"
            ]  # A redelivered event replaces the stored one, matching the timeline upsert
        impressions = rows_in_range.where(
            col("recommendation_id").isNotNull() & (micros <= max_micros)
        )
        impressions = impressions.select(
            "recommendation_id",
            *USER_DEAL_KEY,
            timestamp.alias("recommendation_timestamp"),
        ).distinct()
        events = rows_in_range.where(col("event_id").isNotNull()).withColumn(
            "event_time", timestamp
        )
        self.feedback.upsert(
            attribute_events(impressions, events, self.within, precedence_cols),
            batch.label,
        )
        self.timeline.upsert(batch.rows.distinct(), batch.label)
