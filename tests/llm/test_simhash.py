import itertools
import random

import numpy as np
import pytest

from offerloom.llm import components, jobs
from offerloom.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_pairs,
)
from offerloom.llm.simhash import drop_near_duplicates, group_by_simhash
from offerloom.session import materialize
from tests.helpers import create_df, collect_rows
from tests.llm.helpers import (
    assert_extra_columns_preserved,
    reference_connected_components,
    reference_simhash,
    generate_text,
)


def test_simhash_groups_match_brute_force(spark, large_sample):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in large_sample.rows("documents")
    }
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    edges = [
        (src, dst)
        for src in fingerprints
        for dst in ids[np.bitwise_count(values ^ fingerprints[src]) <= 2].tolist()
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = reference_connected_components(fingerprints, edges)
    rows = collect_rows(jobs.similar_documents(spark, large_sample.folder))
    actual = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in rows}
    assert actual == {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    }


@pytest.mark.parametrize("distance, partitions", [(0, None), (2, None), (2, 2), (4, 3)])
def test_finds_all_hamming_pairs_in_skewed_fingerprints(spark, distance, partitions):
    rng = random.Random(distance)
    # Most fingerprints share their 24 high bits, so one bit partition puts nearly all of them in a single bucket.
    values = {rng.getrandbits(40) - 2**63 for _ in range(1500)} | {
        rng.getrandbits(63) for _ in range(200)
    }
    for value in list(values)[:300]:
        for _ in range(5):
            values.add(
                value := value
                ^ rng.choice([-(2**63), *(1 << bit for bit in range(63))])
            )
    fingerprints_df = materialize(
        create_df(spark, [(value,) for value in values], "fingerprint bigint")
    )
    expected = {
        (b, a)
        for a, b in itertools.combinations(sorted(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert (
        set(
            map(
                tuple,
                find_hamming_pairs(fingerprints_df, distance, partitions).collect(),
            )
        )
        == expected
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = list(np.random.default_rng(0).random((4, 50, 5)).cumsum(axis=2) ** 3)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(5), repeat=4)
        if sum(allocation) == 4
    ]
    for row, thresholds in enumerate(zip(*allocate_thresholds(costs))):
        optimal = min(
            valid_allocations,
            key=lambda allocation: sum(
                cost[row, units] for cost, units in zip(costs, allocation)
            ),
        )
        assert tuple(threshold + 1 for threshold in thresholds) == optimal


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bits[:, ::4] = bits[:, :1]
    groups = group_correlated_bits(bits.T @ bits / len(bits), 3)
    assert sorted(sum(groups, [])) == list(range(64)) and set(range(0, 64, 4)) <= set(
        groups[0]
    )


def test_finds_connected_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 40)
    rng = random.Random(0)
    edges = [(rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(200)]
    roots_df = components.find_component_roots(
        create_df(spark, edges, "one bigint, other bigint").repartition(6)
    )
    assert dict(roots_df.collect()) == {
        node: root
        for node, root in reference_connected_components(
            range(-150, 150), edges
        ).items()
        if node != root
    }


def test_groups_and_deduplicates_edge_case_rows(table, as_if_large):
    long_text = generate_text(random.Random(0), 100_000)
    rows = [
        (5, None),
        (6, ""),
        (7, " \n"),
        (None, "One Two"),
        (9, "one\ttwo"),
        (None, "É alone"),
        (3, long_text),
        (3, long_text),
        (4, long_text + " more"),
    ]
    grouped_rows = collect_rows(group_by_simhash(table(rows)))
    assert sorted(
        ((row["doc_id"], row["component_id"]) for row in grouped_rows), key=str
    ) == sorted(
        zip([doc_id for doc_id, _ in rows], [5, 5, 5, 9, 9, None, 3, 3, 3]), key=str
    )
    assert {row["fingerprint"] % 2**64 for row in grouped_rows} == {
        reference_simhash(text or "") for _, text in rows
    }
    deduplicated_rows = collect_rows(drop_near_duplicates(table(rows)))
    assert sorted((row["doc_id"] for row in deduplicated_rows), key=str) == [
        3,
        5,
        9,
        None,
    ]
    assert_extra_columns_preserved(deduplicated_rows)


def test_near_dedup_handles_empty_input(table):
    assert drop_near_duplicates(table([])).isEmpty()
