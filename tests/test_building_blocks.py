"""Test the skew-safe operators against standard windows, standard joins and brute-force results."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    first,
    last,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from offerloom.operators import neighbours
from offerloom.operators.graphs import connected_components, page_rank
from offerloom.operators.joins import tiled_join, lookup_join, prefilter_lookup_table
from offerloom.operators.ordered import (
    next_non_null,
    sort_within_groups,
    lower_medians,
    number_rows,
    previous_non_null,
    running_total,
)
from offerloom.operators.ranking import top_k
from offerloom.operators.search import find_substring_matches
from offerloom.plans.common import load_snapshot
from offerloom.plans.shoppers_sql import AUDIENCE_NEIGHBOURS
from offerloom.session import materialize
from offerloom.sources.inputs import read_table
from tests.helpers import (
    assert_same_rows,
    create_df,
    intermediate_tables,
    get_physical_plan,
    collect_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key, a null key and long runs of null values."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot"] * 12 + ["a", "z", None]),
            index,
            rng.randint(1, 9) if rng.random() < 0.02 else None,
        )
        for index in range(600)
    ]
    return create_df(spark, rows, "key string, turn int, value int")


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_scans_match_window_functions_and_split_hot_key(skewed):
    value = col("value")
    window = Window.partitionBy("key").orderBy("turn")
    groups = sort_within_groups(skewed, ["key"], ["turn"])
    scanned = groups.scan(
        total=running_total(zeroifnull(value)),
        before=previous_non_null(value),
        after=next_non_null(value),
    )
    expected_df = skewed.withColumns(
        {
            "total": F.sum(zeroifnull(value)).over(window),
            "before": last(value, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": first(value, True).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert_same_rows(scanned.rows, collect_rows(expected_df))
    assert largest_partition_fraction(scanned.rows.where("total >= 0")) < 0.3


def test_global_row_numbering_avoids_single_partition(skewed):
    numbered_df = number_rows(skewed, [], [desc("turn")], "number")
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert all(row["number"] == 600 - row["turn"] for row in collect_rows(numbered_df))
    assert number_rows(skewed.limit(0), [], ["turn"], "number").count() == 0


def test_lower_medians_returns_lower_middle_value(spark):
    groups = {
        "one": [5],
        "even": [1, 2, 3, 4],
        "odd": [9, 1, 5],
        "copies": [1, 1, 7, 7],
        None: [2, 8, 8, 8],
    }
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value int",
    )
    expected = [
        {
            "key": key,
            "median": sorted(values)[(len(values) - 1) // 2],
            "group_size": len(values),
        }
        for key, values in groups.items()
    ]
    assert_same_rows(lower_medians(df, ["key"], "value"), expected)


def test_top_k_limits_each_group_before_the_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(top_k(skewed, ["key"], ["turn"], 3)).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_standard_join(spark, skewed, how):
    lookup_df = create_df(
        spark,
        [("hot", 1), ("a", 2), (None, 3), ("unused", 4)],
        "key string, detail int",
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = create_df(spark, [("hot", 1)], "key string, detail int")
    assert largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.75
    assert (
        largest_partition_fraction(lookup_join(skewed, lookup_df, ["key"], "left"))
        < 0.45
    )


def test_lookup_join_does_not_broadcast_table_with_underestimated_size(spark):
    exploded_df = spark.range(1).select(
        explode(sequence(lit(1), lit(50_000))).alias("number")
    )
    large_df = exploded_df.select(xxhash64("number").alias("id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert "Broadcast" in get_physical_plan(spark.range(10**6).join(large_df, "id"))
        assert "Broadcast" not in get_physical_plan(
            lookup_join(spark.range(10**6), large_df, ["id"])
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(large_df, spark.range(10**6), ["id"])
        )
        assert "BuildRight" in get_physical_plan(
            lookup_join(large_df, spark.range(100), ["id"])
        )


def test_lookup_join_avoids_shuffle_for_aggregate_with_overestimated_size(spark):
    df = spark.range(100_000, numPartitions=2).select((col("id") % 3).alias("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        counts_df = df.groupBy("key").count()
        assert "Broadcast" not in get_physical_plan(df.join(counts_df, "key"))
        assert "hashpartitioning" not in get_physical_plan(
            lookup_join(df, counts_df, ["key"])
        )


def test_hot_key_sampling_does_not_recompute_aggregation(spark, skewed):
    lookup_df = create_df(spark, [("hot", 1)], "key string, detail int")
    assert "Aggregate" not in get_physical_plan(
        lookup_join(skewed.distinct(), lookup_df, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_origin_materializes_neither_side(spark, skewed, how):
    lookup_df = create_df(
        spark, [("hot", 1), ("hot", 1), ("a", 2), (None, 3)], "key string, detail int"
    ).distinct()
    df = skewed.distinct()
    with intermediate_tables() as materialized_tables:
        assert_same_rows(
            lookup_join(df, lookup_df, ["key"], how, origin=skewed),
            collect_rows(df.join(lookup_df, "key", how)),
        )
    assert not materialized_tables


def test_lookup_join_distributes_hot_key_detected_in_origin(spark, skewed):
    lookup_df = create_df(spark, [("hot", 1)], "key string, detail int").distinct()
    assert (
        largest_partition_fraction(
            lookup_join(skewed.distinct(), lookup_df, ["key"], "left", origin=skewed)
        )
        < 0.45
    )


def test_tiled_join_matches_standard_join_and_balances_partitions(skewed):
    right_df = skewed.limit(50).select("key", col("turn").alias("other_turn"))
    joined_df = tiled_join(skewed, right_df, ["key"])
    assert_same_rows(joined_df, collect_rows(skewed.join(right_df, "key")))
    assert largest_partition_fraction(joined_df) < 0.35


def test_connected_components_on_long_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (500, 500),
    ]
    roots = dict(
        connected_components(
            create_df(spark, edges, "a int, b int"), "a", "b"
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(201, 300), 200
    )


def test_page_rank_handles_empty_edges_or_nodes(spark):
    nodes_df = spark.range(4).toDF("node")
    edges_df = create_df(spark, [], "source bigint, target bigint, weight bigint")
    assert [row.score for row in page_rank(nodes_df, edges_df, 2, 0.85).collect()] == [
        0.25
    ] * 4
    assert page_rank(nodes_df.limit(0), edges_df, 2, 0.85).count() == 0


def test_substring_search_matches_brute_force(spark):
    rng = random.Random(0)
    texts = {
        "".join(rng.choices("ab 😀", k=rng.randint(0, 14))) for _ in range(150)
    } | {""}
    keywords = {
        "".join(rng.choices("ab 😀", k=rng.randint(0, 7))) for _ in range(300)
    } | {""}
    matches_df = find_substring_matches(
        create_df(spark, list(zip(texts)), "text string"),
        create_df(spark, list(zip(keywords)), "keyword string"),
    )
    expected = [
        {"text": text, "keyword": keyword}
        for text in texts
        for keyword in keywords
        if keyword in text
    ]
    assert_same_rows(matches_df, expected)


@pytest.mark.parametrize("heavy_above", [0, 60])
def test_neighbours_are_exact_regardless_of_heavy_user_threshold(
    spark, sample, heavy_above
):
    events_df = read_table(spark, sample.folder, "deal_events")
    deals_df = load_snapshot(spark, sample.folder)
    neighbours_df = neighbours.find_audience_neighbours(
        events_df, deals_df, heavy_above=heavy_above
    )
    assert_same_rows(neighbours_df, sample.sql(AUDIENCE_NEIGHBOURS))


def test_heavy_user_does_not_force_materializing_all_candidate_pairs(
    spark, monkeypatch
):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(neighbours, "materialize", materialize_spy)
    # Each user views one row or column of a 12x12 grid of listings. The heavy user views one row plus one listing.
    views = [
        (user, str(n))
        for n in range(144)
        for user in (f"row{n // 12}", f"column{n % 12}")
    ]
    views += [("heavy", str(n)) for n in range(13)]
    events_df = create_df(spark, views, "user_id string, deal_id string").withColumn(
        "event_type", lit("view")
    )
    deals_df = spark.range(144).selectExpr(
        "string(id) AS id", "string(id) AS product_url"
    )
    neighbours_df = neighbours.find_audience_neighbours(
        events_df, deals_df, k=12, heavy_above=12
    )
    expected = {(a, b) for a in range(12) for b in range(12) if a != b} | {
        (0, 12),
        (12, 0),
    }
    assert {
        (int(row.product_url), int(row.other_url)) for row in neighbours_df.collect()
    } == expected
    assert max(row_counts) <= len(views)


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_lookup_join_with_small_input_avoids_shuffling_large_table(spark, how):
    lookup_df = materialize(spark.range(100_000).selectExpr("id", "string(id) AS name"))
    small_df = materialize(spark.range(99_999, 100_001, numPartitions=1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        joined_df = lookup_join(small_df, lookup_df, ["id"], how)
        assert re.search(
            r"BroadcastHashJoin .* LeftSemi.*\n(.*Filter.*\n)?.*FileScan",
            get_physical_plan(joined_df),
        )
        assert_same_rows(joined_df, collect_rows(small_df.join(lookup_df, "id", how)))
        assert prefilter_lookup_table(lookup_df, small_df, ["id"]).collect() == [
            (99_999, "99999")
        ]
