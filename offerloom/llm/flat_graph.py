"""A flat proximity graph over the unit vectors of one shard. This code runs on the executors.

The graph follows Subramanya et al., "DiskANN" (2019). Search and pruning are vectorized over batches of
points. ``edges`` has one row of neighbour indices per vector, with the vector count as the padding index.
"""

from __future__ import annotations

import numpy as np

from offerloom.llm.arrays import expand_group_indices, squared_distances, k_means

NUM_MEDOIDS = 8
PRUNE_ALPHA = (
    1.2  # an edge is pruned if another neighbour is closer to its target by this factor
)
SEARCH_RADIUS_FACTOR = 2.0  # range search expands vectors within this multiple of the squared search radius
_POINT_BATCH_SIZE = 256


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the search entry points: the indices of the vectors nearest to a few k-means centroids."""
    return np.unique(
        squared_distances(k_means(vectors, NUM_MEDOIDS, rounds=3), vectors).argmin(
            axis=0
        )
    )


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, threshold: float
) -> np.ndarray:
    """Insert vectors in batches of increasing size and return the edges. The input should be in random order.

    Each new vector searches the current graph, selects its neighbours from the expanded vectors, and
    becomes a reverse-edge candidate for those neighbours.
    """
    num_vectors = len(vectors)
    entry_points = find_medoids(vectors)
    padded = _pad_vectors(vectors)
    edges = np.full((num_vectors, degree), num_vectors)
    edges[entry_points] = robust_prune(
        padded,
        entry_points,
        np.tile(entry_points, (len(entry_points), 1)),
        degree,
        threshold,
    )
    pending = np.setdiff1d(np.arange(num_vectors), entry_points)
    while len(pending):
        batch, pending = np.split(
            pending, [min(num_vectors - len(pending), _POINT_BATCH_SIZE)]
        )
        expanded = greedy_search(padded, edges, padded[batch], entry_points, beam)
        edges[batch] = robust_prune(padded, batch, expanded, degree, threshold)

        dst = edges[batch].ravel()
        src = np.repeat(batch, degree)
        order = np.argsort(dst, kind="stable")[: np.count_nonzero(dst < num_vectors)]
        targets, reverse_counts = np.unique(dst[order], return_counts=True)
        rows, columns = expand_group_indices(reverse_counts)
        reverse_edges = np.full(
            (len(targets), reverse_counts.max(initial=0)), num_vectors
        )
        reverse_edges[rows, columns] = src[order]
        # Most vectors get few reverse edges; pruning them separately from the hubs greatly reduces padding.
        for block in np.array_split(
            np.argsort(reverse_counts, kind="stable"),
            len(targets) // _POINT_BATCH_SIZE + 1,
        ):
            candidates = np.hstack(
                [
                    edges[targets[block]],
                    reverse_edges[block, : reverse_counts[block].max(initial=0)],
                ]
            )
            edges[targets[block]] = robust_prune(
                padded, targets[block], candidates, degree, threshold
            )
    return edges


def robust_prune(
    padded: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    threshold: float,
) -> np.ndarray:
    """Select each node's neighbours by repeatedly taking the nearest candidate not occluded by a selected one.

    Near duplicates are limited to half of the edges, so that a search cannot get trapped in a large group.
    """
    pad_idx = len(padded) - 1
    rows = np.arange(len(nodes))
    points = padded[candidates]
    distances = 1 - (points @ padded[nodes, :, None])[..., 0]
    pairwise_distances = 1 - points @ points.mT
    eligible_distances = np.where(
        (candidates == pad_idx) | (candidates == nodes[:, None]), np.inf, distances
    )
    neighbours = np.full((len(nodes), degree), pad_idx)
    for slot in range(degree):
        if slot == degree // 2:
            eligible_distances[distances <= 1 - threshold] = np.inf
        nearest = eligible_distances.argmin(axis=1)
        neighbours[:, slot] = np.where(
            eligible_distances[rows, nearest] < np.inf,
            candidates[rows, nearest],
            pad_idx,
        )
        is_occluded = PRUNE_ALPHA**2 * pairwise_distances[rows, nearest] <= distances
        eligible_distances[is_occluded | (candidates == neighbours[:, slot, None])] = (
            np.inf
        )
    return neighbours


def greedy_search(
    padded: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a best-first search of width ``beam`` for each query, and return the indices of the expanded vectors."""
    pad_idx = len(edges)
    active = np.arange(len(queries))
    is_seen = np.zeros((len(queries), pad_idx + 1), bool)
    is_seen[:, pad_idx] = True
    beam_nodes = np.zeros((len(queries), 0), int)
    cosines = np.zeros((len(queries), 0), np.float32)
    candidates = np.tile(entry_points, (len(queries), 1))
    expanded = []
    while len(active):
        candidates = np.where(is_seen[active[:, None], candidates], pad_idx, candidates)
        is_seen[active[:, None], candidates] = True
        new_cosines = np.where(
            candidates < pad_idx,
            (padded[candidates] @ queries[active, :, None])[..., 0],
            -np.inf,
        )
        beam_nodes = np.hstack([beam_nodes, candidates])
        cosines = np.hstack([cosines, new_cosines])
        order = np.argsort(-cosines, axis=1, kind="stable")[:, :beam]
        beam_nodes = np.take_along_axis(beam_nodes, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)

        # An expanded vector keeps its slot and cosine in the beam, but its index is replaced with padding.
        has_unexpanded = (beam_nodes < pad_idx).any(axis=1)
        active = active[has_unexpanded]
        beam_nodes = beam_nodes[has_unexpanded]
        cosines = cosines[has_unexpanded]
        next_slot = np.arange(len(active)), (beam_nodes < pad_idx).argmax(axis=1)
        expanded.append(np.full(len(queries), pad_idx))
        expanded[-1][active] = beam_nodes[next_slot]
        candidates, beam_nodes[next_slot] = edges[beam_nodes[next_slot]], pad_idx
    return np.column_stack(expanded)


def range_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray | None,
    beam: int,
    threshold: float,
) -> np.ndarray:
    """Return a query-by-vector mask of the matches found with a double-precision cosine of at least ``threshold``.

    A greedy search from the medoids reaches the query's neighbourhood. A breadth-first search then follows
    edges in both directions while it finds nearby vectors, so a query can have any number of matches.
    If ``queries`` is None, this is a self-join, and a link found from either endpoint applies to both.
    """
    num_vectors = len(vectors)
    is_self_join = queries is None
    queries = vectors if is_self_join else queries
    padded = _pad_vectors(vectors)
    entry_points = find_medoids(vectors)
    expand_threshold = 1 - SEARCH_RADIUS_FACTOR * (1 - threshold) - 1e-4
    adjacency = np.zeros((num_vectors, num_vectors + 1), np.float32)
    adjacency[np.arange(num_vectors)[:, None], edges] = 1
    adjacency = np.maximum(adjacency[:, :num_vectors], adjacency[:, :num_vectors].T)

    is_linked = np.zeros((len(queries), num_vectors), bool)
    for rows in np.array_split(
        np.arange(len(queries)), len(queries) // (2 * _POINT_BATCH_SIZE) + 1
    ):
        queries_f32 = queries[rows].astype(np.float32)
        seeds = greedy_search(padded, edges, queries_f32, entry_points, beam)
        if is_self_join:
            seeds = np.hstack(
                [np.where(seeds == rows[:, None], num_vectors, seeds), edges[rows]]
            )
        frontier = np.zeros((len(rows), num_vectors + 1), bool)
        np.put_along_axis(
            frontier,
            seeds,
            (padded[seeds] @ queries_f32[:, :, None])[..., 0] >= expand_threshold,
            axis=1,
        )
        has_frontier = frontier[:, :num_vectors].any(axis=1)
        rows = rows[has_frontier]
        frontier = frontier[has_frontier, :num_vectors]
        visited = frontier
        while frontier.any():
            columns = np.flatnonzero(frontier.any(axis=0))
            cosines = np.where(
                frontier[:, columns], queries[rows] @ vectors[columns].T, -np.inf
            )
            is_linked[np.ix_(rows, columns)] |= cosines >= threshold
            frontier = (
                (cosines >= expand_threshold).astype(np.float32) @ adjacency[columns]
                > 0
            ) & ~visited
            visited = visited | frontier
    return (
        (is_linked | is_linked.T) & ~np.eye(num_vectors, dtype=bool)
        if is_self_join
        else is_linked
    )


def _pad_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float32, which is precise enough for graph traversal, and append a zero row for the padding index."""
    return np.pad(vectors.astype(np.float32), ((0, 1), (0, 0)))
