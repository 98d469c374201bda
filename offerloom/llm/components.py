"""Connected components of near-duplicate graphs, whose edges form dense clusters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerloom.operators.graphs import connected_components
from offerloom.session import materialize, estimate_task_count

LINKS_AT_ONCE = 500_000
_STAR_EDGES_SCHEMA = "node bigint, root bigint"


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``links`` has two ``bigint`` columns. Each task first contracts its edges into star graphs over the
    same nodes, so a dense cluster is shuffled as one edge per node and few distributed iterations are needed.
    """
    star_edges = materialize(links.mapInArrow(_contract_edges, _STAR_EDGES_SCHEMA))
    merged_edges = star_edges.coalesce(
        estimate_task_count(star_edges, LINKS_AT_ONCE)
    ).mapInArrow(_contract_edges, _STAR_EDGES_SCHEMA)
    return connected_components(merged_edges, "node", "root")


def find_min_reachable_nodes(
    count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """For each node 0 to ``count - 1``, return the smallest node reachable via the undirected ``src``-``dst`` edges."""
    roots = np.arange(count)
    while not np.array_equal(src_roots := roots[src], dst_roots := roots[dst]):
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        count += batch.num_rows
        if count >= LINKS_AT_ONCE:
            yield _build_star_edges(np.hstack(buffer))
            buffer, count = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(links: np.ndarray) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(links, return_inverse=True)
    roots = nodes[
        find_min_reachable_nodes(len(nodes), *endpoint_indices.reshape(links.shape))
    ]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )
