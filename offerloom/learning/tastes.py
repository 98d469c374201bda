"""Collaborative filtering recommendations of unvisited listings.

The probability that a user visits a listing is modelled as their preference for its category (``taste``),
times the listing's recent ``share`` of that category's visits. A preference blends the user's own visits
with a prior from matrix factorisation (implicit ALS). Since the ranking within a category is the same for
all users, the exact top k is found without scoring every listing for every user.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    map_from_entries,
    mode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from offerloom.functions.times import DAY, elapsed_micros
from offerloom.learning.factors import RANK, factorize
from offerloom.learning.training import NothingToLearn
from offerloom.operators.browsing import (
    MAX_CATEGORIES,
    filter_signed_in_events,
    build_weighted_events,
)
from offerloom.operators.catalog import filter_listed_deals
from offerloom.operators.joins import lookup_join
from offerloom.operators.ordered import number_rows
from offerloom.operators.ranking import top_k
from offerloom.operators.recommend import LIST_LENGTH
from offerloom.session import collect_at_most, materialize, shuffle_partitions
from offerloom.sources.tables import Table

HALF_LIFE = 14 * DAY  # decay of a visit's contribution to a listing's popularity
PRIOR_INTERACTIONS = 12  # weight of the ALS prior in a preference, as an equivalent number of the user's visits

_PAIR_KEYS = ["user_no", "listing_no"]
_MIN_PREFERENCE = 0.001
_RANKS_PER_TASK = 10_000


def build_interactions(events: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the weighted events of signed-in users on listings."""
    return build_weighted_events(
        filter_signed_in_events(events),
        filter_listed_deals(deals),
        "product_url",
        "category",
        keep=["event_time"],
    )


@dataclass(frozen=True)
class PreferenceModel:
    """A trained recommendation model, stored as a set of tables."""

    users: DataFrame
    listings: DataFrame  # indexed by descending audience size, and ranked by share within their category
    visits: DataFrame
    user_factors: DataFrame
    categories: DataFrame

    @classmethod
    def train(cls, history: DataFrame, now: Column, path: str) -> PreferenceModel:
        """Train on ``history``, the output of :func:`build_interactions`, and save the model to ``path``."""

        def save_table(name: str, df: DataFrame) -> DataFrame:
            return Table(history.sparkSession, f"{path}/{name}").replace(df).read()

        pairs = materialize(
            history.groupBy("user_id", "product_url").agg(
                log1p(F.sum("weight")).alias("strength"),
                F.pow(0.5, elapsed_micros(F.max("event_time"), now) / HALF_LIFE).alias(
                    "freshness"
                ),
                F.max("category").alias("category"),
            )
        )
        if pairs.isEmpty():
            raise NothingToLearn("no signed-in user has visited a listing")
        users = save_table(
            "users",
            number_rows(pairs.select("user_id").distinct(), [], ["user_id"], "user_no"),
        )
        listings = save_table("listings", _rank_by_popularity(pairs))
        indexed_pairs = lookup_join(
            lookup_join(pairs.drop("category"), users, ["user_id"]),
            listings,
            ["product_url"],
        )
        visits = save_table(
            "visits", indexed_pairs.select(*_PAIR_KEYS, "category", "strength")
        )
        user_factors, listing_factors = factorize(visits, *_PAIR_KEYS)
        categories = save_table(
            "categories",
            _category_factors(listings.join(listing_factors, "listing_no")),
        )
        collect_at_most(categories.select("category"), MAX_CATEGORIES, "categories")
        return cls(
            users,
            listings,
            visits,
            save_table("user_factors", user_factors),
            categories,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PreferenceModel:
        """Load the model that :meth:`train` saved to ``path``."""
        return cls(
            *(Table(spark, f"{path}/{field.name}").read() for field in fields(cls))
        )

    def recommend(self, k: int = LIST_LENGTH) -> DataFrame:
        """Return each user's top ``k`` unvisited listings, with a ``score``."""
        ranks = _explode_ranks(self._promising_tastes(k), col("visited") + k)
        candidates = lookup_join(
            ranks,
            self.listings.select("category", "place", "listing_no", "share"),
            ["category", "place"],
        )
        scored = candidates.select(
            *_PAIR_KEYS, (col("taste") * col("share")).alias("score")
        )
        recommendations = top_k(
            scored.join(self.visits, _PAIR_KEYS, "left_anti"),
            ["user_no"],
            [desc("score"), "listing_no"],
            k,
        )
        return self._named(recommendations, "score")

    def most_popular(self, k: int = LIST_LENGTH) -> DataFrame:
        """Return the popularity baseline: each user's ``k`` unvisited listings with the largest audience."""
        ranks = _explode_ranks(self.visits.groupBy("user_no").count(), col("count") + k)
        unvisited = ranks.withColumnRenamed("place", "listing_no").join(
            self.visits, _PAIR_KEYS, "left_anti"
        )
        return self._named(top_k(unvisited, ["user_no"], ["listing_no"], k))

    def hit_report(
        self, recommendations: DataFrame, holdout: DataFrame, k: int = LIST_LENGTH
    ) -> DataFrame:
        """Compute model and baseline hit rates over the users who visit a listing new to them in ``holdout``."""
        join_keys = ["user_id", "product_url"]
        holdout_visits = lookup_join(
            materialize(holdout.select(*join_keys).distinct()), self.users, ["user_id"]
        )
        holdout_visits = lookup_join(
            holdout_visits,
            self.listings.select("product_url", "listing_no"),
            ["product_url"],
            "left",
        )
        new_visits = lookup_join(holdout_visits, self.visits, _PAIR_KEYS, "left_anti")
        strategies = {"model": recommendations, "popular": self.most_popular(k)}
        for name, recommended_pairs in strategies.items():
            new_visits = new_visits.join(
                recommended_pairs.select(*join_keys, lit(True).alias(name)),
                join_keys,
                "left",
            )
        return (
            new_visits.groupBy("user_id")
            .agg(*(bool_or(name).alias(name) for name in strategies))
            .agg(
                count("*").alias("test_users"),
                *(count_if(name).alias(f"{name}_hits") for name in strategies),
            )
            .withColumns(
                {
                    f"{name}_hit_rate": try_divide(f"{name}_hits", "test_users")
                    for name in strategies
                }
            )
        )

    def _promising_tastes(self, k: int) -> DataFrame:
        """Return each user's candidate categories, with their preference (``taste``) and ``visited`` listing count.

        A listing's score is at most the preference times its category's best share, and an unvisited category
        attains that upper bound. The k-th highest bound among unvisited categories is the pruning threshold.
        """

        def compute_prior(category: Column) -> Column:
            als_score = sum(
                col("features")[dim] * category["centre"][dim] for dim in range(RANK)
            )
            return category["popularity"] * greatest(als_score, lit(_MIN_PREFERENCE))

        def score_category(category: Column) -> Column:
            visit_count = zeroifnull(col("own")[category["category"]])
            prior_count = PRIOR_INTERACTIONS * zeroifnull(
                try_divide(compute_prior(category), "all_expected")
            )
            preference = (visit_count + prior_count) / (
                col("all_visited") + PRIOR_INTERACTIONS
            )
            upper_bound = (preference * category["best_share"]).alias("bound")
            name = category["category"].alias("category")
            return struct(
                upper_bound,
                name,
                preference.alias("taste"),
                visit_count.alias("visited"),
            )

        user_visit_counts = (
            self.visits.groupBy("user_no", "category")
            .count()
            .groupBy("user_no")
            .agg(
                map_from_entries(collect_list(struct("category", "count"))).alias(
                    "own"
                ),
                F.sum("count").alias("all_visited"),
            )
        )
        prior_total = aggregate(
            "categories", lit(0.0), lambda acc, category: acc + compute_prior(category)
        )
        top_unvisited = F.slice(
            sort_array(F.filter("tastes", lambda x: x["visited"] == 0), asc=False), 1, k
        )
        return (
            self.user_factors.join(user_visit_counts, "user_no")
            .withColumn(
                "categories",
                self.categories.agg(sort_array(collect_list(struct("*")))).scalar(),
            )
            # The explode stops the optimiser from inlining this sum into the per-category transform.
            .withColumn("all_expected", explode(array(prior_total)))
            .withColumn("tastes", transform("categories", score_category))
            .withColumn("unvisited", top_unvisited)
            .select(
                "user_no",
                zeroifnull(get("unvisited", k - 1)["bound"]).alias("floor"),
                inline(
                    concat(F.filter("tastes", lambda x: x["visited"] > 0), "unvisited")
                ),
            )
            .where(col("bound") >= col("floor"))
            .drop("bound", "floor")
        )

    def _named(self, recommendations: DataFrame, *columns: str) -> DataFrame:
        with_ids = lookup_join(
            recommendations.join(self.users, "user_no"),
            self.listings.select("listing_no", "product_url"),
            ["listing_no"],
        )
        return with_ids.select("user_id", "rank_no", "product_url", *columns)


def _rank_by_popularity(pairs: DataFrame) -> DataFrame:
    listings = pairs.groupBy("product_url").agg(
        count("*").alias("audience"),
        F.sum("freshness").alias("popularity"),
        coalesce(mode("category", deterministic=True), lit("")).alias("category"),
    )
    indexed = number_rows(listings, [], [desc("audience"), "product_url"], "listing_no")
    ranked = number_rows(
        indexed, ["category"], [desc("popularity"), "listing_no"], "place"
    )
    category_totals = materialize(
        indexed.groupBy("category").agg(F.sum("popularity").alias("total"))
    )
    return lookup_join(ranked, category_totals, ["category"]).withColumn(
        "share", zeroifnull(try_divide("popularity", "total"))
    )


def _category_factors(listings: DataFrame) -> DataFrame:
    """Compute each category's ``popularity``, ``best_share`` and share-weighted feature centroid (``centre``)."""
    centroid = array(
        *(F.sum(col("share") * col("features")[dim]) for dim in range(RANK))
    )
    return listings.groupBy("category").agg(
        F.sum("popularity").alias("popularity"),
        F.max("share").alias("best_share"),
        centroid.alias("centre"),
    )


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Repeat each row for every ``place`` from 1 to ``max_rank``. Large ranges are split across tasks to avoid skew."""
    rank_ranges = df.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_TASK)))
    )
    ranks = sequence("first", least(max_rank, col("first") + _RANKS_PER_TASK - 1))
    repartitioned = rank_ranges.repartition(
        shuffle_partitions(df.sparkSession), *rank_ranges.columns
    )
    return repartitioned.withColumn("place", explode(ranks)).drop("first")
