"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which is not the case when one side is an aggregate. These joins therefore salt hot keys explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from offerloom.functions.ids import row_hash
from offerloom.session import materialize, shuffle_partitions

HOT_KEY_ROWS = 20_000
# Any key ranked below this limit holds less than 0.1% of the rows and needs no salting.
MAX_HOT_KEYS = 1_000
SAMPLE_FRACTION = 0.005
# Salt values are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 8
TILE_ROWS = 512


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is reliable and within the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
        and not _has_explode(df)
    )


def _has_explode(df: DataFrame) -> bool:
    """Check the plan for an explode. The optimizer ignores the added rows, so its size estimate may be far too low."""
    return _has_plan_pattern(df, "GENERATE")


def _has_aggregation(df: DataFrame) -> bool:
    """Check the plan for an aggregate or window. These shuffle on every read and may inflate the size estimate."""
    return _has_plan_pattern(df, "AGGREGATE") or _has_plan_pattern(df, "WINDOW")


def _has_plan_pattern(df: DataFrame, pattern: str) -> bool:
    tree_patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return (
        df._jdf.queryExecution()
        .optimizedPlan()
        .containsPattern(tree_patterns.withName(pattern))
    )


@dataclass(frozen=True)
class Salting:
    """Distributes the hot keys on a join's large side across ``parts`` values of a ``_salt`` column."""

    is_hot: Column
    parts: int

    @classmethod
    def measure(cls, df: DataFrame, join_keys: Sequence[str]) -> Salting:
        """Detect hot keys, including null, from a sample. A missed key affects only performance."""
        key_hash = xxhash64(
            *(col(name).cast(df.schema[name].dataType) for name in join_keys)
        )
        counts = (
            df.select(key_hash.alias("key"))
            .sample(SAMPLE_FRACTION, seed=0)
            .groupBy("key")
            .count()
        )
        frequent_keys = counts.where(col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
        hot_keys = [
            row.key for row in frequent_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)
        ]
        return cls(
            key_hash.isin(hot_keys),
            SALTS_PER_TASK * shuffle_partitions(df.sparkSession) if hot_keys else 1,
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt the large side. The salt is independent of row order, so it is deterministic across task retries."""
        salt = pmod(F.hash(spark_partition_id(), row_hash(df)), lit(self.parts))
        return df.withColumn("_salt", when(self.is_hot, salt).otherwise(0))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate the lookup table's hot-key rows once per salt value."""
        max_salt = when(self.is_hot, self.parts - 1).otherwise(0)
        return table.withColumn("_salt", explode(sequence(lit(0), max_salt)))


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` with one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The table is broadcast if it is small
    enough; if its size estimate is unreliable, it is materialized to get the actual size.
    If only ``df`` is small, its keys are broadcast to filter the table without a shuffle.
    Otherwise both sides are shuffled, with the hot keys salted.

    ``origin`` is a stored or cached table that ``df`` was filtered from. Every hot key in ``df`` is also
    hot in ``origin``, so it is sampled instead, and neither side is materialized before the join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot keep the unmatched rows of its table: {how}")
    if can_broadcast(table):
        return df.join(broadcast(table), list(join_keys), how)
    if can_broadcast(df) and not _has_explode(table):
        return df.join(
            table if how == "inner" else _broadcast_semi_join(df, table, join_keys),
            list(join_keys),
            how,
        )
    if origin is not None and not _has_explode(table):
        return _salted_join(df, table, join_keys, how, origin)
    if _has_explode(table) or _has_aggregation(table):
        return lookup_join(df, materialize(table), join_keys, how)
    # df is read twice: once to sample its keys and once for the join.
    return _salted_join(
        materialize(df) if _has_aggregation(df) else df, table, join_keys, how
    )


def prefilter_lookup_table(
    table: DataFrame, df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the keys in ``df`` if only ``df`` can be broadcast; otherwise return it unchanged.

    The optimizer cannot tell that ``df`` stays small after a join, so call this before a chain of lookups.
    """
    return (
        table
        if can_broadcast(table) or not can_broadcast(df)
        else materialize(_broadcast_semi_join(df, table, join_keys))
    )


def _broadcast_semi_join(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    return table.join(broadcast(df.select(*join_keys)), list(join_keys), "left_semi")


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str,
    origin: DataFrame | None = None,
) -> DataFrame:
    join_cols = list(join_keys)
    salting = Salting.measure(df if origin is None else origin, join_keys)
    if salting.parts > 1:
        join_cols = [*join_keys, "_salt"]
        df = salting.scatter(df)
        table = salting.replicate(table)
    return df.join(
        table.hint("merge") if _has_explode(df) else table, join_cols, how
    ).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join where both sides may be skewed.

    Each key produces a Cartesian product. Large products are split into tiles of about ``TILE_ROWS``
    rows per side, which are distributed across all tasks. Both inputs are read more than once,
    so they should come directly from materialized tables.
    """
    tagged_keys = left.select(*join_keys, lit(True).alias("_left")).unionByName(
        right.select(*join_keys, lit(False).alias("_left"))
    )
    large_grids = materialize(
        tagged_keys.groupBy(*join_keys)
        .agg(
            ceil(count_if(col("_left")) / TILE_ROWS).alias("_rows"),
            ceil(count_if(~col("_left")) / TILE_ROWS).alias("_columns"),
        )
        .where(greatest("_rows", "_columns") > 1)
    )
    tile_keys = [*join_keys, "_row", "_column"]
    row_count, column_count = (greatest(name, lit(1)) for name in ("_rows", "_columns"))

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        bucket_count: Column,
        replica_col: str,
        replica_count: Column,
    ) -> DataFrame:
        return (
            lookup_join(df, large_grids, join_keys, "left")
            .withColumn(bucket_col, pmod(xxhash64(*df.columns), bucket_count))
            .withColumn(
                replica_col, explode(sequence(lit(0).cast("long"), replica_count - 1))
            )
            .drop("_rows", "_columns")
            # Set the partition count explicitly, or AQE would coalesce small inputs before the join fans out.
            .repartition(shuffle_partitions(df.sparkSession), *tile_keys)
        )

    tiled_left = assign_tiles(left, "_row", row_count, "_column", column_count)
    tiled_right = assign_tiles(right, "_column", column_count, "_row", row_count)
    return tiled_left.join(tiled_right.hint("merge"), tile_keys).drop("_row", "_column")
