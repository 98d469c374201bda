import math

import numpy as np
import pytest

from offerloom.llm import flat_graph, jobs
from offerloom.llm.embeddings import GraphSettings, group_similar_embeddings
from tests.helpers import collect_rows
from tests.llm.helpers import reference_connected_components

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines
) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def generate_test_vectors() -> np.ndarray:
    """Generate shuffled unit vectors with a range of similarities.

    Includes unrelated vectors, pairs on both sides of the 0.95 threshold, exact duplicates,
    a loose cluster, and a tight cluster containing a third of the rows.
    """
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(1200, 48)))
    pairs = rotate_vectors(rng, base[:400], rng.uniform(0.94, 0.97, 400))
    loose = rotate_vectors(
        rng, np.tile(base[500], (150, 1)), rng.uniform(0.96, 0.99, 150)
    )
    tight = rotate_vectors(rng, np.tile(base[600], (1000, 1)), 0.997)
    border_points = rotate_vectors(rng, np.tile(base[600], (30, 1)), 0.953)
    return rng.permutation(
        np.vstack([base, pairs, base[380:420], loose, tight, tight[:20], border_points])
    )


def compare_with_brute_force(
    vectors: np.ndarray, rows: list[dict]
) -> tuple[float, float]:
    """Return the mean link recall per vector and the fraction of vectors assigned to the correct component."""
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    rows = sorted(rows, key=lambda row: row["vec_id"])
    actual_counts = np.array([row["n_links"] for row in rows])
    expected_counts = adjacency.sum(axis=1)
    assert (actual_counts <= expected_counts).all() and actual_counts.sum() % 2 == 0
    assert all(
        component_ids[row["component_id"]] == component_ids[row["vec_id"]]
        for row in rows
    )
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in rows)
    return np.mean(
        actual_counts[expected_counts > 0] / expected_counts[expected_counts > 0]
    ), np.mean([row["component_id"] == component_ids[row["vec_id"]] for row in rows])


@pytest.mark.parametrize(
    "settings",
    [
        GraphSettings(),
        GraphSettings(shard_rows=150),
        GraphSettings(shard_rows=60, overlap=1),
    ],
    ids=["default", "tiled", "widened"],
)
def test_links_have_high_recall_and_no_false_positives(table, settings):
    vectors = generate_test_vectors()
    rows = collect_rows(
        group_similar_embeddings(
            table(list(enumerate(vectors.tolist())), SCHEMA), settings=settings
        )
    )
    recall, component_accuracy = compare_with_brute_force(vectors, rows)
    assert recall >= 0.95 and component_accuracy >= 0.98
    assert rows[0]["audit_recall"] == pytest.approx(recall, abs=0.02)


def test_greedy_search_finds_neighbors_of_unindexed_queries():
    rng = np.random.default_rng(1)
    vectors = generate_test_vectors()[:1500]
    edges = flat_graph.build_graph(vectors, degree=20, beam=24, threshold=0.95)
    matches = flat_graph.range_search(
        vectors, edges, rotate_vectors(rng, vectors, 0.96), beam=24, threshold=0.95
    )
    assert edges.shape == (1500, 20) and matches.diagonal().mean() >= 0.95


def test_handles_edge_case_rows(table, as_if_large):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_embeddings * 2))
    rows += [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (None, [1e-320, 2e-320]),
        (22, [1.0, 2.0, 0.0]),
        (23, [-1.0, -2.0]),
    ]
    actual = [
        (row["vec_id"], row["n_links"], row["component_id"])
        for row in collect_rows(group_similar_embeddings(table(rows, SCHEMA)))
    ]
    expected = [(vec_id, 0, vec_id) for vec_id in (*range(12), 22, 23)] + [
        (20, 3, 20),
        (20, 3, 20),
        (21, 3, 20),
        (None, 3, 20),
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_groups(table):
    assert group_similar_embeddings(table([], SCHEMA)).isEmpty()


def test_link_counts_match_brute_force_on_sample(spark, sample):
    rows = sample.rows("embeddings")
    vectors = normalize_vectors(np.array([row["embedding"] for row in rows]))
    expected = dict(
        zip(
            (row["vec_id"] for row in rows),
            (vectors @ vectors.T >= 0.95).sum(axis=1) - 1,
        )
    )
    assert {
        row["vec_id"]: row["n_links"]
        for row in collect_rows(jobs.similar_embeddings(spark, sample.folder))
    } == expected
