"""Cosine near-duplicate detection for embeddings, using proximity graphs over overlapping shards.

1. Deduplicate identical vectors into nodes, and assign each node to the shards of its nearest centroids.
2. Build a robust-pruned graph per shard, and replicate each edge to every shard containing both endpoints.
3. Search the merged graph in each of a node's shards, and verify the candidates.
4. Audit recall by brute force on a sample of nodes. If it is too low, retry with a wider search.

Tasks return a link count and a root per node, never the pairs. Oversized shards are split into parts,
and each pair of parts (a *tile*) is searched separately. That would still be quadratic for a huge group
of near duplicates, so vectors within half the threshold angle of the group's centroid form a *clique*:
they are all linked without a search.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    map_from_entries,
    mode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offerloom.llm.arrays import (
    expand_group_indices,
    squared_distances,
    distinct,
    k_means,
    find_sorted_indices,
)
from offerloom.llm.columns import draw, is_sampled
from offerloom.llm.components import find_component_roots, find_min_reachable_nodes
from offerloom.llm.flat_graph import build_graph, range_search
from offerloom.operators.joins import lookup_join
from offerloom.session import materialize, shuffle_partitions

log = logging.getLogger(__name__)

_SHARD_KEYS = ("shard", "dimensions")
_TILE_KEYS = (*_SHARD_KEYS, "low", "high")
_EDGE_LISTS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "dimensions": pa.int32(),
        "clique": pa.int64(),
        "node": pa.int64(),
        "neighbours": pa.list_(pa.int64()),
    }
)
_MAX_ATTEMPTS = 4
_CLIQUE_SAMPLES = (
    8  # minimum audited vectors in a group before a clique centroid is computed for it
)
_PARTS_PER_CLIQUE = 2**32


@dataclass(frozen=True)
class GraphSettings:
    """Graph index parameters. They affect only cost and recall, and never cause false positives."""

    shard_rows: int = (
        1_000  # target size; shards over twice this size are split into parts
    )
    overlap: int = 3  # shards per vector
    degree: int = 20  # edges per vector in each shard
    beam: int = 24  # beam width of the greedy search
    sample_values: int = (
        2**22
    )  # size (rows x dimensions) of the sample used to fit the centroids
    audit_rows: int = (
        2_000  # sampled vectors whose links are also counted by brute force
    )
    min_recall: float = 0.95


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return the near-duplicate group of each row of ``embeddings`` (``vec_id``, ``embedding``).

    Two rows are linked if the search finds them with a cosine similarity of at least ``threshold`` in
    double precision. ``n_links`` is a row's link count, ``component_id`` is the smallest id in its
    connected component, and ``kept`` marks the row with that id. ``audit_recall`` is the recall on the
    audit sample. The job fails if widening the search does not bring it to ``min_recall``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor
    are vectors of different dimensions. Duplicate rows count as copies and link to each other.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    rows = embeddings.select(
        "vec_id", "embedding", when(is_valid, xxhash64(vector)).alias("node")
    )
    nodes = materialize(
        rows.where(col("node").isNotNull())
        .groupBy("node")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    search_results, recall = _search_with_recall_check(nodes, threshold, settings)

    roots = find_component_roots(search_results.select("node", "root"))
    link_counts = search_results.groupBy("node").agg(F.sum("links").alias("links"))
    members = materialize(
        nodes.drop("embedding")
        .join(link_counts, "node", "left")
        .where(col("links").isNotNull() | (col("copies") > 1))
        .join(roots, "node", "left")
        .withColumns(
            {
                "root": coalesce("root", "node"),
                "links": zeroifnull("links") + col("copies") - 1,
            }
        )
    )
    groups = lookup_join(
        members,
        members.groupBy("root").agg(F.min("first_id").alias("smallest")),
        ["root"],
    )
    component_id = coalesce("smallest", "vec_id")
    return lookup_join(
        rows.drop("embedding"),
        groups.select("node", "links", "smallest"),
        ["node"],
        "left",
    ).select(
        "vec_id",
        zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
        lit(recall).alias("audit_recall"),
    )


def _search_with_recall_check(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float]:
    size = F.size("embedding")
    num_nodes, dimensions = nodes.agg(
        count("*"), coalesce(mode(size, deterministic=True), lit(1))
    ).first()
    sample_rows = max(settings.sample_values // dimensions, 1)
    sample_df = nodes.where(
        (size == dimensions) & is_sampled("node", 2 * sample_rows / max(num_nodes, 1))
    )
    collected = (
        sample_df.select("node", "embedding")
        .orderBy(draw("node"))
        .limit(sample_rows)
        .toArrow()
        .sort_by("node")
    )
    sample = _normalize_vectors(collected["embedding"], dimensions)
    audit_slice = slice(settings.audit_rows)
    exact_counts = _count_exact_links(
        nodes, collected["node"].to_numpy()[audit_slice], sample[audit_slice], threshold
    )

    for _ in range(_MAX_ATTEMPTS):
        assigned = _assign_shards_and_cliques(
            nodes, sample, num_nodes, threshold, settings
        )
        sharded = assigned.withColumn("shard", explode("shards"))
        layouts = _plan_shard_splits(sharded, 2 * settings.shard_rows)
        # The build and search stages reuse one shuffle of the vectors. Only edges are shuffled between them.
        tiles = _group_by_tile(_assign_tiles(sharded, layouts))
        edges = _assign_tiles(
            _build_edge_lists(tiles, threshold, settings), layouts
        ).where(col("part") == col("high"))
        tile_results = _search_tiles(
            tiles, _group_by_tile(edges.drop("clique", "part")), threshold, settings
        )
        results = materialize(tile_results.unionByName(_link_clique_members(assigned)))
        found_counts = dict(
            results.where(col("node").isin(list(exact_counts)))
            .groupBy("node")
            .sum("links")
            .collect()
        )
        # Large groups dominate the total link count, so the mean per-vector recall must be high as well.
        recalls = [
            found_counts.get(node, 0) / links for node, links in exact_counts.items()
        ]
        recall = (
            min(
                sum(found_counts.values()) / sum(exact_counts.values()),
                math.fsum(recalls) / len(recalls),
            )
            if exact_counts
            else 1.0
        )
        log.info(
            "the search found %.1f%% of the links of the audited vectors", 100 * recall
        )
        if recall >= settings.min_recall:
            return results, recall
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    raise RuntimeError(
        f"the search found only {recall:.1%} of the audited links; use larger shards or a higher degree"
    )


def _normalize_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """L2-normalize the vectors in double precision, then truncate or zero-pad them to ``dimensions``."""
    rows, columns = expand_group_indices(pc.list_value_length(embeddings).to_numpy())
    values = pc.list_flatten(embeddings).to_numpy().astype(float)
    offsets = np.flatnonzero(columns == 0)
    # Scaling by a power of two first is exact, and prevents overflow or underflow when squaring.
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), offsets))[1][rows]
    )
    values /= np.sqrt(np.add.reduceat(values**2, offsets))[rows]
    vectors = np.zeros((len(embeddings), dimensions))
    in_bounds = columns < dimensions
    vectors[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return vectors


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = 1_000
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, batch.num_rows, max_rows)
    )


def _count_exact_links(
    nodes: DataFrame, query_ids: np.ndarray, queries: np.ndarray, threshold: float
) -> dict[int, int]:
    """Count each query's links by brute force over all nodes, omitting queries with no links."""
    dimensions = queries.shape[1]

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_counts = np.zeros(len(query_ids), np.int64)
        for batch in _slice_batches(batches):
            query_idx, row_idx = np.nonzero(
                queries @ _normalize_vectors(batch["embedding"], dimensions).T
                >= threshold
            )
            is_other_node = query_ids[query_idx] != batch["node"].to_numpy()[row_idx]
            np.add.at(
                link_counts,
                query_idx,
                is_other_node * batch["copies"].to_numpy()[row_idx],
            )
        yield pa.record_batch(
            {"node": query_ids[link_counts > 0], "links": link_counts[link_counts > 0]}
        )

    candidates = nodes.where(F.size("embedding") == dimensions)
    return dict(
        candidates.mapInArrow(count_links, "node bigint, links bigint")
        .groupBy("node")
        .sum("links")
        .collect()
    )


def _assign_shards_and_cliques(
    nodes: DataFrame,
    sample: np.ndarray,
    num_nodes: int,
    threshold: float,
    settings: GraphSettings,
) -> DataFrame:
    """Add each node's ``shards`` and its ``clique`` id (1-based, or 0 for none).

    A shard is a pair of centroids, one for each half of the dimensions (Babenko and Lempitsky,
    "The Inverted Multi-Index", 2012), so a few thousand centroids yield millions of shards.
    """
    dimensions = sample.shape[1]
    centroids_per_half = math.ceil(
        math.sqrt(num_nodes * settings.overlap / settings.shard_rows)
    )
    halves = np.array_split(sample.astype(np.float32), 2, axis=1)
    codebooks = (
        [k_means(half, centroids_per_half) for half in halves] if num_nodes else []
    )
    clique_centroids = _find_clique_centres(sample[: settings.audit_rows], threshold)
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            vectors = _normalize_vectors(batch["embedding"], dimensions)
            shards = _nearest_shards(vectors, codebooks, settings.overlap)
            cosines = np.pad(
                vectors @ clique_centroids.T,
                ((0, 0), (1, 0)),
                constant_values=half_angle_cosine,
            )
            batch = batch.append_column("shards", pa.array(shards.tolist()))
            yield batch.append_column("clique", pa.array(cosines.argmax(axis=1)))

    inputs = nodes.drop("first_id").withColumn("dimensions", F.size("embedding"))
    return materialize(
        inputs.mapInArrow(
            assign_batches,
            f"{inputs.schema.toDDL()}, shards array<bigint>, clique bigint",
        )
    )


def _nearest_shards(
    vectors: np.ndarray, codebooks: list[np.ndarray], k: int
) -> np.ndarray:
    shards = np.zeros((len(vectors), 1), np.int64)
    distances = np.zeros((len(vectors), 1))
    for half, centroids in zip(np.array_split(vectors, 2, axis=1), codebooks):
        total_distances = (
            distances[:, :, None] + squared_distances(centroids, half)[:, None]
        ).reshape(len(vectors), -1)
        nearest = np.argpartition(
            total_distances, min(k, total_distances.shape[1]) - 1, axis=1
        )[:, :k]
        shards = np.take_along_axis(shards, nearest // len(centroids), 1) * len(
            centroids
        ) + nearest % len(centroids)
        distances = np.take_along_axis(total_distances, nearest, 1)
    return shards


def _find_clique_centres(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centroid of each near-duplicate group large enough to appear in a small sample."""
    is_similar = sample @ sample.T >= threshold
    centroids = []
    while (sizes := is_similar.sum(axis=1)).max(initial=0) >= _CLIQUE_SAMPLES:
        members = np.flatnonzero(is_similar[sizes.argmax()])
        centroids.append(sample[members].sum(axis=0))
        is_similar[:, members] = False
    return np.reshape(
        [centroid / np.linalg.norm(centroid) for centroid in centroids],
        (-1, sample.shape[1]),
    )


def _link_clique_members(assigned: DataFrame) -> DataFrame:
    """Link each clique member to all the others, with the same output schema as :func:`_search_tiles`."""
    keys = ["clique", "dimensions"]
    members = assigned.where(col("clique") > 0).select(*keys, "node", "copies")
    cliques = members.groupBy(*keys).agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return lookup_join(members, cliques, keys).select(
        "node", (col("size") - col("copies")).alias("links"), "root"
    )


def _plan_shard_splits(sharded: DataFrame, rows_per_part: int) -> DataFrame:
    """Return the ``layout`` (number of ``parts`` per clique) of each shard that has a clique or needs splitting."""
    part_counts = sharded.groupBy(*_SHARD_KEYS, "clique").agg(
        ceil(count("*") / rows_per_part).alias("parts")
    )
    layouts = part_counts.groupBy(*_SHARD_KEYS).agg(
        collect_list(struct("clique", "parts")).alias("layout")
    )
    return materialize(
        layouts.where(
            exists("layout", lambda entry: (entry["clique"] > 0) | (entry["parts"] > 1))
        )
    )


def _assign_tiles(sharded: DataFrame, layouts: DataFrame) -> DataFrame:
    """Assign each (node, shard) row a ``part``, and replicate it to every (``low``, ``high``) tile with that part.

    A part contains either members of one clique or nodes with no clique. It is paired with itself and
    with every other part, except those of the same clique.
    """
    layout = coalesce("layout", expr("array(named_struct('clique', 0L, 'parts', 1L))"))
    part = col("clique") * _PARTS_PER_CLIQUE + pmod(
        "node", map_from_entries(layout)[col("clique")]
    )
    first_part = col("met.clique") * _PARTS_PER_CLIQUE
    is_same_clique = (col("met.clique") == col("clique")) & (col("clique") > 0)
    paired_parts = when(is_same_clique, array("part")).otherwise(
        sequence(first_part, first_part + col("met.parts") - 1)
    )
    return (
        # Neither side of the join is an aggregate, so AQE can split a skewed shard.
        sharded.join(layouts, list(_SHARD_KEYS), "left")
        .withColumns({"part": part, "met": explode(layout)})
        .withColumn("other", explode(paired_parts))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .drop("layout", "met", "other")
    )


def _group_by_tile(df: DataFrame) -> GroupedData:
    """Group by tile with a fixed partition count, since tiles are small in bytes but expensive to process."""
    return df.repartition(shuffle_partitions(df.sparkSession), *_TILE_KEYS).groupBy(
        *_TILE_KEYS
    )


def _build_edge_lists(
    tiles: GroupedData, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Build each part's graph and return, per ``node`` and ``shard``, the ``neighbours`` that share that shard."""

    def build_tile_edges(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        _, dimensions, low, high = (value.as_py() for value in key)
        if low != high:
            return _EDGE_LISTS_SCHEMA.empty_table()
        members = members.sort_by("node")
        ids = members["node"].to_numpy()
        shards = _get_shard_matrix(members)
        edges = build_graph(
            _normalize_vectors(members["embedding"], dimensions),
            settings.degree,
            settings.beam,
            threshold,
        )
        neighbour_shards = np.pad(shards, ((0, 1), (0, 0)), constant_values=-1)[edges]
        edge_lists = []
        for shard in shards.T:
            in_shard = (neighbour_shards == shard[:, None, None]).any(axis=2)
            offsets = np.cumsum(np.append(0, in_shard.sum(axis=1)), dtype=np.int32)
            neighbours = pa.ListArray.from_arrays(offsets, ids[edges[in_shard]])
            columns = [shard, members["dimensions"], members["clique"], ids, neighbours]
            edge_lists.append(
                pa.table(columns, schema=_EDGE_LISTS_SCHEMA).filter(
                    in_shard.any(axis=1)
                )
            )
        return pa.concat_tables(edge_lists)

    return tiles.applyInArrow(build_tile_edges, from_arrow_schema(_EDGE_LISTS_SCHEMA))


def _search_tiles(
    tiles: GroupedData, edges: GroupedData, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Search each tile and return every linked ``node`` with its tile-local ``links`` count and component ``root``.

    A tile covers one or two parts of a shard. With two, the lower part queries the higher part's graph.
    """

    def search_tile(
        key: tuple[pa.Scalar, ...], rows: pa.Table, edge_lists: pa.Table
    ) -> pa.Table:
        shard, dimensions, low, high = (value.as_py() for value in key)
        rows = rows.sort_by("node")
        ids, copies, parts = (
            rows[name].to_numpy() for name in ("node", "copies", "part")
        )
        query_idx = np.flatnonzero(parts == low)
        graph_idx = np.flatnonzero(parts == high)
        is_linked = np.zeros((len(query_idx), len(graph_idx)), bool)
        is_single_clique = low == high >= _PARTS_PER_CLIQUE
        if is_linked.size and not is_single_clique:
            vectors = _normalize_vectors(rows["embedding"], dimensions)
            graph = _merge_edge_lists(ids[graph_idx], edge_lists)
            queries = None if low == high else vectors[query_idx]
            is_linked = range_search(
                vectors[graph_idx], graph, queries, settings.beam, threshold
            )
        src, dst = np.nonzero(np.triu(is_linked) if low == high else is_linked)
        src, dst = query_idx[src], graph_idx[dst]

        # Two nodes may share several shards. Count their link only in the lowest-numbered one.
        for src_shard, dst_shard in itertools.product(
            _get_shard_matrix(rows).T, repeat=2
        ):
            is_first_shard = (src_shard[src] != dst_shard[dst]) | (
                src_shard[src] >= shard
            )
            src = src[is_first_shard]
            dst = dst[is_first_shard]
        link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
            dst, copies[src], len(ids)
        )
        roots = ids[find_min_reachable_nodes(len(ids), src, dst)]
        return pa.table(
            {"node": ids, "links": link_counts.astype(np.int64), "root": roots}
        ).filter(link_counts > 0)

    return tiles.cogroup(edges).applyInArrow(
        search_tile, "node bigint, links bigint, root bigint"
    )


def _get_shard_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["shards"]).to_numpy().reshape(rows.num_rows, -1)


def _merge_edge_lists(ids: np.ndarray, edge_lists: pa.Table) -> np.ndarray:
    """Merge and deduplicate ``edge_lists``, returning the edges within the sorted ``ids`` as indices into it."""
    num_nodes = len(ids)
    src = np.repeat(
        find_sorted_indices(ids, edge_lists["node"].to_numpy()),
        pc.list_value_length(edge_lists["neighbours"]).to_numpy(),
    )
    dst = find_sorted_indices(ids, pc.list_flatten(edge_lists["neighbours"]).to_numpy())
    src, dst = np.divmod(distinct((src * num_nodes + dst)[dst < num_nodes]), num_nodes)
    _, slots = expand_group_indices(np.bincount(src, minlength=num_nodes))
    edges = np.full((num_nodes, slots.max(initial=0) + 1), num_nodes)
    edges[src, slots] = dst
    return edges
