import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offerloom.llm import jobs, jobs_sql
from offerloom.llm.mixing import assign_round_robin_weights, plan_mix
from tests.helpers import assert_same_rows, create_df, get_physical_plan, collect_rows
from tests.llm.helpers import assert_extra_columns_preserved

SCHEMA = "doc_id bigint, source string, text string"


def reference_mix_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, iteratively capping sources at 3x their size and redistributing the excess."""
    capped = {}
    while True:
        remaining_budget, uncapped_weight = budget - sum(capped.values()), sum(
            weights[source] for source in sizes.keys() - capped.keys()
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes.keys() - capped.keys()
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_mix_meets_targets(rows: list[dict]) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = reference_mix_targets(
        sizes, {name: 1 + i % 3 for i, name in enumerate(sorted_sources)}, sizes.total()
    )
    for row in rows:
        assert row["source_size"] == sizes[row["source"]] and row[
            "target"
        ] == pytest.approx(targets[row["source"]])
        assert 0 <= row["copies"] <= 3 and row["taken"] == row["copies"] * row["size"]
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row["size"] for row in rows if row["source"] == source) / 2 + 1e-6
        )


def test_source_mix_meets_targets_without_python_udfs_or_sorts(spark, sample):
    mix_df = jobs.source_mix(spark, sample.folder)
    rows = collect_rows(mix_df)
    assert_same_rows(
        rows, sample.sql(jobs_sql.MIX_TARGETS), ignoring=("taken", "copies", "source")
    )
    assert_mix_meets_targets(rows)
    assert "Python" not in get_physical_plan(
        mix_df
    ) and "Sort" not in get_physical_plan(mix_df)


def test_edge_case_mix_meets_targets_and_is_deterministic(table, as_if_large):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice(["a", "B", "é", "", None]), "w " * rng.randrange(30))
        for doc_id in range(600)
    ]
    rows += [(7, "repeated", "the same row")] * 500 + [
        (None, "unnumbered", "one two")
    ] * 333
    rows += [
        (900, "tiny", "x\ty\x0bz z"),
        (901, "hollow", None),
        (902, "hollow", " \n"),
        (903, "long", "w " * 99_999),
    ]
    docs_df = table(rows, SCHEMA)
    first_run, second_run = (
        collect_rows(plan_mix(df, assign_round_robin_weights(df)).weigh())
        for df in (docs_df, docs_df.repartition(3))
    )
    assert len(first_run) == len(rows)
    assert_mix_meets_targets(first_run)
    assert_extra_columns_preserved(first_run, but=("size",))
    assert Counter((row["doc_id"], row["taken"]) for row in first_run) == Counter(
        (row["doc_id"], row["taken"]) for row in second_run
    )


def test_splits_duplicate_rows_at_sampling_cutoff(spark, table):
    docs_df = table([(1, "a", "one two")] * 1000 + [(2, "b", "one two")] * 1000, SCHEMA)
    mix_df = plan_mix(
        docs_df, create_df(spark, [("a", 1), ("b", 3)], "source string, weight int")
    ).take()
    assert dict(mix_df.groupBy("source").count().collect()) == {"a": 500, "b": 1500}


def test_smaller_budget_selects_subset_of_larger_budget(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "1 + id % 7 AS tokens"
    )
    weights_df = create_df(
        spark,
        [("0", 1.0), ("1", 4.0), ("2", None), ("absent", 9.0)],
        "source string, weight double",
    )
    plan = plan_mix(docs_df, weights_df, budgets=(0.1, 0.6), size=col("tokens"))
    small_mix, large_mix = (
        {(row.doc_id, row.copy): row for row in plan.take(budget).collect()}
        for budget in (0.1, 0.6)
    )
    assert small_mix.keys() < large_mix.keys()
    total_tokens = docs_df.agg(F.sum("tokens")).first()[0]
    for source, fraction in {"0": 0.2, "1": 0.8, "2": 0}.items():
        assert sum(
            row.size for row in large_mix.values() if row.source == source
        ) == pytest.approx(0.6 * total_tokens * fraction, abs=4)


def test_empty_input_returns_empty_mix(table):
    docs_df = table([], SCHEMA)
    assert plan_mix(docs_df, assign_round_robin_weights(docs_df)).take().isEmpty()
