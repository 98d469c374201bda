"""Find listings visited by the same users, ranked by the exact Jaccard similarity of their audiences.

Counting co-visits is quadratic in the number of listings per user, and a crawler or shared account
may visit the whole catalogue. The self-join therefore covers only regular users, whose counts give
a lower bound (``floor``) on each listing's k-th similarity. Heavy users are collected into a set per
listing, and the sets are intersected only for pairs that could still reach that threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_size,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    stack,
    when,
    zeroifnull,
)

from offerloom.operators.browsing import (
    EVENT_WEIGHTS,
    is_event,
    filter_signed_in_events,
    with_deal_fields,
)
from offerloom.operators.catalog import filter_listed_deals
from offerloom.operators.graphs import with_node_ids
from offerloom.operators.joins import TILE_ROWS, tiled_join, lookup_join
from offerloom.operators.ordered import number_rows
from offerloom.operators.ranking import top_k
from offerloom.session import materialize, shuffle_partitions

PAIRS_PER_TASK = 2_000_000  # Small enough to aggregate in memory

_PAIR_COLUMNS = ("node", "audience", "other_node", "other_audience")
_BITMAP_WORDS = 4


def find_audience_neighbours(
    events: DataFrame,
    deals: DataFrame,
    k: int = 5,
    min_shared: int = 2,
    heavy_above: int = TILE_ROWS,
) -> DataFrame:
    """Return each listing's ``k`` most similar listings among those sharing at least ``min_shared`` users.

    Users who visited more than ``heavy_above`` listings are treated as heavy. This threshold only
    shifts work between the two counting strategies; the result is exact for any value.
    """
    interactions = (
        filter_signed_in_events(events)
        .where(is_event(*EVENT_WEIGHTS))
        .select("user_id", "deal_id")
    )
    visits = materialize(
        with_deal_fields(interactions, filter_listed_deals(deals), "product_url")
        .select("user_id", "product_url")
        .distinct()
    )
    heavy_users = materialize(
        visits.groupBy("user_id").count().where(col("count") > heavy_above)
    )
    heavy_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash("user_id"), lit(64))
    )
    flagged_visits = lookup_join(
        visits,
        heavy_users.select("user_id", heavy_bit.alias("heavy_bit")),
        ["user_id"],
        "left",
    )
    audiences = flagged_visits.groupBy("product_url").agg(
        count("*").alias("audience"),
        zeroifnull(bit_or("heavy_bit")).alias("heavy_bits"),
    )
    listings = with_node_ids(
        audiences.where(col("audience") >= min_shared), "product_url", "node"
    )

    visits = lookup_join(visits, listings, ["product_url"]).select(
        "user_id", "node", "audience", "heavy_bits"
    )
    covisits = _count_covisits(
        materialize(lookup_join(visits, heavy_users, ["user_id"], "left_anti")),
        min_shared,
    )
    if heavy_users.isEmpty():
        top_pairs = _top_k_neighbours(_symmetrize_pairs(covisits), k, min_shared)
    else:
        heavy_sets = _build_heavy_user_sets(visits, heavy_users)
        top_pairs = _top_k_neighbours(
            _add_heavy_user_counts(materialize(covisits), heavy_sets, k, min_shared),
            k,
            min_shared,
        )
        heavy_pairs = _find_heavy_user_pairs(
            heavy_sets, _similarity_thresholds(top_pairs, k), k, min_shared
        )
        top_pairs = _top_k_neighbours(
            _merge_pair_counts(
                top_pairs, _top_k_neighbours(heavy_pairs, k, min_shared)
            ),
            k,
            min_shared,
        )

    urls = listings.select("node", "product_url")
    pairs_with_urls = lookup_join(
        top_pairs.join(urls, "node"),
        urls.toDF("other_node", "other_url"),
        ["other_node"],
    )
    return pairs_with_urls.select(
        "product_url", "rank_no", "other_url", "shared_users", "similarity"
    )


def _top_k_neighbours(pairs: DataFrame, k: int, min_shared: int) -> DataFrame:
    overlap = col("shared_users").cast("long")
    scored = pairs.where(overlap >= min_shared).select(
        *_PAIR_COLUMNS, overlap, _jaccard_similarity(overlap).alias("similarity")
    )
    return materialize(top_k(scored, ["node"], [desc("similarity"), "other_node"], k))


def _similarity_thresholds(top_pairs: DataFrame, k: int) -> DataFrame:
    return top_pairs.where(col("rank_no") == k).select(
        "node", col("similarity").alias("floor")
    )


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (col("audience") + col("other_audience") - overlap)


def _merge_pair_counts(pairs: DataFrame, other_pairs: DataFrame) -> DataFrame:
    """Union and deduplicate two sets of pairs, keeping the higher count because it is the complete one."""
    combined = pairs.select(*_PAIR_COLUMNS, "shared_users").unionByName(
        other_pairs.select(*_PAIR_COLUMNS, "shared_users")
    )
    return combined.groupBy(*_PAIR_COLUMNS).agg(
        F.max("shared_users").alias("shared_users")
    )


def _count_covisits(visits: DataFrame, min_shared: int) -> DataFrame:
    """Count regular ``shared_users`` per unordered pair, keeping pairs that meet ``min_shared`` or ``may_share_heavy``.

    Each heavy user sets one bit in a listing's ``heavy_bits``, so disjoint bitmasks rule out shared heavy users.
    """
    user_counts = visits.groupBy("user_id").count()
    pair_count = (
        user_counts.agg(zeroifnull(F.sum(col("count") * (col("count") - 1)))).first()[0]
        // 2
    )
    num_partitions = max(
        pair_count // PAIRS_PER_TASK + 1, shuffle_partitions(visits.sparkSession)
    )
    may_share_heavy = col("heavy_bits").bitwiseAND(col("other_heavy_bits")) != 0
    return (
        tiled_join(
            visits,
            visits.toDF("user_id", *_PAIR_COLUMNS[2:], "other_heavy_bits"),
            ["user_id"],
        )
        .where(col("node") < col("other_node"))
        .select(*_PAIR_COLUMNS, may_share_heavy.alias("may_share_heavy"))
        # Few pairs repeat within a task, so partial aggregation before the shuffle would only cause spills.
        .repartition(num_partitions, "node", "other_node")
        .groupBy(*_PAIR_COLUMNS, "may_share_heavy")
        .agg(count("*").alias("shared_users"))
        .where((col("shared_users") >= min_shared) | col("may_share_heavy"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        stack(lit(2), *_PAIR_COLUMNS, *_PAIR_COLUMNS[2:], *_PAIR_COLUMNS[:2]).alias(
            *_PAIR_COLUMNS
        ),
        "shared_users",
    )


def _build_heavy_user_sets(visits: DataFrame, heavy_users: DataFrame) -> DataFrame:
    """Collect each listing's heavy ``users``, numbered and sorted by ascending activity, with a ``bitmap`` signature."""
    ranked_users = materialize(
        number_rows(heavy_users, [], ["count", "user_id"], "user_no").drop("count")
    )
    user_no = col("user_no").cast("int")
    bit = call_function(
        "shiftleft", lit(1).cast("long"), (user_no / _BITMAP_WORDS).cast("int")
    )
    words = (
        when(user_no % _BITMAP_WORDS == word, bit).otherwise(0)
        for word in range(_BITMAP_WORDS)
    )
    bitmap = array(*map(bit_or, words))
    listings = lookup_join(visits, ranked_users, ["user_id"]).groupBy(
        "node", "audience"
    )
    return materialize(
        listings.agg(
            sort_array(collect_list(user_no)).alias("users"), bitmap.alias("bitmap")
        )
    )


def _add_heavy_user_counts(
    covisits: DataFrame, heavy_sets: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Add heavy users to ``shared_users`` for pairs that could reach the threshold, and merge with the top co-visited pairs."""
    top_pairs = _top_k_neighbours(_symmetrize_pairs(covisits), k, min_shared)
    candidates = lookup_join(
        _symmetrize_pairs(covisits.where("may_share_heavy")),
        _similarity_thresholds(top_pairs, k),
        ["node"],
        "left",
    )
    candidates = candidates.where(
        _jaccard_similarity(least("audience", "other_audience")) >= zeroifnull("floor")
    )
    user_sets = heavy_sets.select("node", "users")
    other_user_sets = user_sets.toDF("other_node", "other_users")
    joined = lookup_join(
        lookup_join(candidates, user_sets, ["node"], "left"),
        other_user_sets,
        ["other_node"],
        "left",
    )
    heavy_overlap = zeroifnull(array_size(array_intersect("users", "other_users")))
    updated_pairs = joined.withColumn(
        "shared_users", col("shared_users") + heavy_overlap
    )
    return _merge_pair_counts(
        top_pairs, _top_k_neighbours(updated_pairs, k, min_shared)
    )


def _find_heavy_user_pairs(
    heavy_sets: DataFrame, thresholds: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Use prefix filtering to find pairs that reach a listing's similarity threshold on heavy users alone.

    An overlap of n users must include one outside the listing's n - 1 most active, so those are not
    probed. Among listings with identical sets, a smaller audience means a higher similarity, so only
    the ``k`` smallest per set are indexed, plus one to allow for a self-match. Pairs are filtered within
    the join, mostly by their bitmaps alone, and only each task's top pairs are shuffled.
    """
    size = F.size("users")
    other_size = F.size("other_users")
    min_overlap = greatest(
        ceil(col("floor") * col("audience") - 1e-6).cast("int"), lit(min_shared)
    )
    probes = (
        heavy_sets.join(thresholds, "node", "left")
        .fillna({"floor": 0.0})
        .where(size >= min_overlap)
    )
    representatives = top_k(
        heavy_sets.where(size >= min_shared), ["users"], ["audience", "node"], k + 1
    ).drop("rank_no")
    index = materialize(representatives).toDF(
        *(f"other_{name}" for name in representatives.columns)
    )
    candidates = tiled_join(
        materialize(probes).withColumn(
            "user_no", explode(F.slice("users", 1, size - min_overlap + 1))
        ),
        index.withColumn(
            "user_no", explode(F.slice("other_users", 1, other_size - min_shared + 1))
        ),
        ["user_no"],
    )
    # Each differing bit implies a user found in only one of the sets, which gives an upper bound on the overlap.
    hamming_distance = sum(
        bit_count(col("bitmap")[word].bitwiseXOR(col("other_bitmap")[word]))
        for word in range(_BITMAP_WORDS)
    )
    max_overlap = least(
        floor((size + other_size - hamming_distance) / 2), size, other_size
    )
    common_users = array_intersect("users", "other_users")
    return (
        candidates.where(
            (max_overlap >= min_shared)
            & (_jaccard_similarity(max_overlap) >= col("floor"))
        )
        .where(
            (col("node") != col("other_node"))
            & (array_min(common_users) == col("user_no"))
        )
        .withColumn("shared_users", F.size(common_users))
    )
