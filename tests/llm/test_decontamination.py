import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerloom.llm import jobs, jobs_sql
from offerloom.llm.decontamination import decontaminate, mark_contamination
from offerloom.llm.words import Words
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.helpers import (
    assert_extra_columns_preserved,
    reference_overlap,
    plain_words,
    generate_text,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé1 _\n\x00😀", max_size=40), max_size=5))
def test_word_counts_and_hashes_match_reference_tokenizer(texts):
    actual = Words([text.encode() for text in texts])
    expected = list(map(plain_words, texts))
    assert actual.counts.tolist() == list(map(len, expected))
    tokens = sum(expected, [])
    assert (
        len(set(zip(tokens, actual.hashes)))
        == len(set(tokens))
        == len(np.unique(actual.hashes))
    )


def test_benchmark_overlap_matches_sql_on_sample(spark, sample):
    expected = sample.sql(jobs_sql.BENCHMARK_OVERLAP)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(jobs.benchmark_overlap(spark, sample.folder), expected)


@pytest.mark.parametrize("broadcast_bytes", [2**26, 10_000])
def test_edge_case_rows_match_brute_force(table, broadcast_bytes):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(rng, length))
        for item_id, length in zip(range(7, 20), [1, 2, 9, 10, 11, 40, 60])
    ]
    items += [
        (100, items[5][1]),
        items[4],
        (None, "Nameless Item"),
        (101, None),
        (102, " ?! "),
        (103, "Étoile du Nord"),
    ]
    texts = [
        None,
        "",
        "nameless, ITEM",
        "étoile du nord",
        "Étoile_du\nNORD",
        "Étoile du",
        "Nord",
        generate_text(rng, 50_000) + " " + items[3][1],
    ]
    for _ in range(60):
        excerpt = rng.choice(items[:7])[1].split()[rng.randrange(3) :][
            : rng.randrange(8, 30)
        ]
        texts.append(
            rng.choice([" ", " - "]).join(
                [*words(rng, 3), *excerpt, *words(rng, rng.randrange(2))]
            )
        )
    docs = table([*enumerate(texts), (None, texts[2]), (2, texts[2])])
    rows = collect_rows(
        mark_contamination(
            docs, table(items, ITEMS_SCHEMA), broadcast_bytes=broadcast_bytes
        )
    )
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == reference_overlap(
            row["text"], items
        )
        assert row["contaminated"] == (row["n_hit"] > 0)
    assert_extra_columns_preserved(rows)


def test_removes_contaminated_spans_or_documents(table):
    docs = table(
        [
            (1, "Sö: what is, the answer? Nobody knows what is the answer"),
            (2, "What is the time?"),
            (3, None),
        ]
    )
    benchmark = table([(1, "What is the answer")], ITEMS_SCHEMA)
    cleaned_rows = collect_rows(decontaminate(docs, benchmark, remove="spans"))
    assert {row["doc_id"]: row["text"] for row in cleaned_rows} == {
        1: "Sö: \n? Nobody knows \n",
        2: "What is the time?",
        3: None,
    }
    assert_extra_columns_preserved(cleaned_rows)
    assert sorted(row.doc_id for row in decontaminate(docs, benchmark).collect()) == [
        2,
        3,
    ]
    assert decontaminate(docs, table([], ITEMS_SCHEMA)).count() == 3
    assert decontaminate(table([]), benchmark).isEmpty()
