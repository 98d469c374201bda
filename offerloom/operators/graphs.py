"""Connected components and PageRank implemented with iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    zeroifnull,
)

from offerloom.operators.joins import Salting, lookup_join
from offerloom.session import materialize, checkpoint_reliably, estimate_task_count


def with_node_ids(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Add a ``bigint`` surrogate id that preserves the order of the unique ``key_col`` and is cheaper to shuffle."""
    return materialize(
        df.orderBy(key_col).withColumn(id_col, monotonically_increasing_id())
    )


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected ``node`` to ``root``, the smallest node in its component. Roots have no row of their own.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Path lengths halve with each step and the edge count never grows.
    """
    edges = input_edges.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if it has one."""
    root_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, root_neighbours, ["root"], "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    child_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    with_smallest = lookup_join(edges, _smallest_neighbours(edges), ["node"])
    return with_smallest.select(
        child_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_child", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return degrees.where((col("is_child") == 1) & (col("edges") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes`` (key ``node``) from ``edges`` (``source``, ``target``, ``weight``).

    Dangling nodes distribute their score evenly across all nodes. Any score not propagated along
    edges is therefore the same for every node, so only the inflows need to be stored in a DataFrame.
    """
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", lit(0.0))

    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = lookup_join(edges, out_weights, ["source"]).select(
        col("source").alias("node"),
        "target",
        (damping * col("weight") / col("total")).alias("share"),
    )
    # Partition and cache the edges once, so each iteration shuffles only one value per node.
    salting = Salting.measure(edges.withColumnRenamed("source", "node"), ["node"])
    partitioned_edges = (
        salting.scatter(transitions)
        .repartition(estimate_task_count(edges), "node", "_salt")
        .persist()
    )

    inflows = nodes.select("node", lit(0.0).alias("inflow")).limit(0)
    base_score = 1 / node_count
    try:
        for _ in range(iterations):
            contribution = col("share") * (base_score + zeroifnull("inflow"))
            inflows = checkpoint_reliably(
                partitioned_edges.join(
                    salting.replicate(inflows).hint("shuffle_hash"),
                    ["node", "_salt"],
                    "left",
                )
                .groupBy(col("target").alias("node"))
                .agg(F.sum(contribution).alias("inflow"))
            )
            base_score = (
                1 - (inflows.agg(F.sum("inflow")).first()[0] or 0.0)
            ) / node_count
    finally:
        partitioned_edges.unpersist()
    scored = nodes.join(inflows, "node", "left")
    return scored.withColumn("score", base_score + zeroifnull("inflow")).drop("inflow")
