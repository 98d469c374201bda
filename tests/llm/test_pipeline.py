import re

import pytest

import corpus_pipeline
from offerloom.llm import jobs_sql
from offerloom.llm.inputs import read_corpus_table
from offerloom.session import materialize
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.helpers import (
    assert_extra_columns_preserved,
    reference_simhash,
    reference_overlap,
)


@pytest.fixture(scope="module")
def stages(spark, sample):
    """Return the pipeline's input rows and each stage's output rows, keyed by stage name."""
    results = {"input": read_corpus_table(spark, sample.folder, "documents")}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(
            stage(spark, list(results.values())[-1], sample.folder)
        )
    assert all(
        df.dtypes == results["input"].dtypes for df in list(results.values())[:-1]
    )
    return {name: collect_rows(df) for name, df in results.items()}


def get_doc_ids(rows: list[dict]) -> set[int]:
    return {row["doc_id"] for row in rows}


def test_quality_filter_matches_labels(stages, sample):
    retained_ids = get_doc_ids(stages["quality"])
    misclassified = [
        row
        for row in sample.rows("labels")
        if (row["doc_id"] in retained_ids) != row["quality"]
    ]
    assert len(misclassified) <= 2


def test_dedup_removes_duplicate_lines_and_fingerprints(stages):
    lines = [
        line.strip()
        for row in stages["line_dedup"]
        for line in row["text"].split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines)) and get_doc_ids(
        stages["line_dedup"]
    ) < get_doc_ids(stages["quality"])
    assert all(row["n_chars"] == len(row["text"]) for row in stages["line_dedup"])
    assert len({reference_simhash(row["text"]) for row in stages["near_dedup"]}) == len(
        stages["near_dedup"]
    )


def test_decontamination_drops_exactly_the_contaminated_documents(stages, sample):
    benchmark_items = [
        (row["item_id"], row["text"]) for row in sample.rows("benchmark")
    ]
    dropped_ids = get_doc_ids(stages["near_dedup"]) - get_doc_ids(
        stages["decontamination"]
    )
    candidate_ids = dropped_ids | {
        row["doc_id"]
        for row in sample.sql(jobs_sql.BENCHMARK_OVERLAP)
        if row["contaminated"]
    }
    contaminated_rows = [
        row
        for row in stages["near_dedup"]
        if row["doc_id"] in candidate_ids
        and reference_overlap(row["text"], benchmark_items)[1]
    ]
    assert dropped_ids and dropped_ids == get_doc_ids(contaminated_rows)


def test_end_to_end_run_matches_mixing_stage_output(spark, stages, sample):
    def count_words(rows: list[dict]) -> int:
        return sum(len(re.findall(r"\S+", row["text"], re.ASCII)) for row in rows)

    assert get_doc_ids(stages["mixing"]) < get_doc_ids(stages["decontamination"])
    assert count_words(stages["mixing"]) == pytest.approx(
        count_words(stages["decontamination"]), rel=0.02
    )
    mix_rows = collect_rows(corpus_pipeline.run(spark, sample.folder))
    assert sorted((row["doc_id"], row["copy"]) for row in mix_rows) == sorted(
        (row["doc_id"], row["copy"]) for row in stages["mixing"]
    )


def test_line_dedup_reuses_single_document_shuffle(spark, sample):
    docs_df = read_corpus_table(spark, sample.folder, "documents")
    result_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, sample.folder)
    result_df.collect()
    executed_plan = get_physical_plan(result_df).partition("Initial Plan")[0]
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(.*xxhash64\(text", executed_plan))
        == 1
    )


def test_near_dedup_join_reuses_aggregation_partitioning(spark, sample):
    docs_df = read_corpus_table(spark, sample.folder, "documents")
    plan = get_physical_plan(
        corpus_pipeline.remove_near_duplicates(spark, docs_df, sample.folder)
    )
    plan_above_scan = plan.partition("FileScan")[0]
    assert "first(text" in plan_above_scan and plan_above_scan.count("Exchange") == 1


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_cases_and_empty_input(spark, sample, table, stage):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rows = [
        (None, None, None, None, None),
        (-1, "", "en", "a", 0),
        *[(-2, "The same row.", "en", "a", None)] * 2,
    ]
    actual = collect_rows(
        stage(
            spark,
            table([*rows, (-3, "Very long. " * 50_000, "en", None, 1)], schema),
            sample.folder,
        )
    )
    assert -3 in get_doc_ids(actual)
    assert_extra_columns_preserved(actual, but=("size",))
    assert stage(spark, table([], schema), sample.folder).isEmpty()
