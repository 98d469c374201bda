"""Skew-resistant running totals and lag/lead values within groups of any size.

A standard window sends a whole group to one task. Here the rows are evenly range-partitioned, so a
large group spans many tasks. Each partition is scanned independently, and the results are then
combined with the group's carry from the other partitions (a parallel prefix scan).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from offerloom.functions.ids import row_index_in_partition
from offerloom.session import checkpoint_reliably


@dataclass(frozen=True)
class CumulativeMeasure:
    """A cumulative aggregate over a group that can be computed per partition and then combined."""

    value: Column
    accumulate: Callable[
        [Column], Column
    ]  # Applied to rows in scan order, and to partition summaries
    summary: Column  # Partial aggregate of a group's rows in one partition
    combine: Callable[
        [Column, Column], Column
    ]  # Merges the partition-local result with the carry
    includes_row: bool = False
    backwards: bool = False

    def window(
        self, partition_by: Sequence[str], order_by: str, includes_row: bool
    ) -> WindowSpec:
        """Build a window over the preceding rows, or partition summaries, in this measure's scan direction."""
        order = desc(order_by) if self.backwards else asc(order_by)
        frame_end = Window.currentRow if includes_row else -1
        return (
            Window.partitionBy(*partition_by)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_total(value: Column) -> CumulativeMeasure:
    """Return a measure that sums a non-null ``value`` up to and including each row."""
    return CumulativeMeasure(
        value,
        F.sum,
        F.sum(value),
        lambda local_sum, carry: local_sum + zeroifnull(carry),
        includes_row=True,
    )


def previous_non_null(value: Column) -> CumulativeMeasure:
    """Return a measure for the nearest non-null ``value`` before each row."""
    return CumulativeMeasure(
        value,
        _last_non_null,
        max_by(value, when(value.isNotNull(), col("_seq"))),
        coalesce,
    )


def next_non_null(value: Column) -> CumulativeMeasure:
    """Return a measure for the nearest non-null ``value`` after each row."""
    first_non_null = min_by(value, when(value.isNotNull(), col("_seq")))
    return CumulativeMeasure(
        value, _last_non_null, first_non_null, coalesce, backwards=True
    )


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned and sorted by :func:`sort_within_groups`, reusable across scans."""

    sliced: DataFrame
    keys: tuple[str, ...]
    slices: int
    may_span: Column  # True for the rows of every group that spans multiple partitions
    is_placed: bool = (
        False  # Whether the planner knows that the data is partitioned by ``_slice``
    )

    @property
    def rows(self) -> DataFrame:
        """The rows with their scan results, without the internal columns."""
        return self.sliced.drop("_whole", "_slice", "_seq")

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows used by subsequent scans."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **measures: CumulativeMeasure) -> OrderedGroups:
        """Add one column per measure."""
        local_keys = ["_slice", *self.keys]
        local_results = {
            name: measure.accumulate(measure.value).over(
                measure.window(local_keys, "_seq", measure.includes_row)
            )
            for name, measure in measures.items()
        }
        if self.slices <= 1:
            return replace(self, sliced=self.sliced.withColumns(local_results))

        # Without this, the window would hash-partition on ``_slice`` and could send several ranges to one task.
        partitioned = (
            self.sliced
            if self.is_placed
            else self.sliced.repartitionById(self.slices, "_slice")
        )
        combined_results = {
            name: measure.combine(col(name), col("_carry")[name])
            for name, measure in measures.items()
        }
        scanned = (
            partitioned.withColumns(local_results)
            .join(
                broadcast(self._carries(measures)),
                col("_piece") == struct(*local_keys),
                "left",
            )
            .withColumns(combined_results)
        )
        return replace(self, sliced=scanned.drop("_piece", "_carry"), is_placed=True)

    def _carries(self, measures: dict[str, CumulativeMeasure]) -> DataFrame:
        """Compute the values that each group carries into a partition from other partitions.

        Only a partition's first and last groups can cross its boundaries. The result therefore has
        at most two rows per shuffle partition regardless of the data, so it is safe to broadcast.
        """
        local_keys = ["_slice", *self.keys]
        boundary_groups = self.sliced.where(self.may_span).groupBy(*local_keys)
        summaries = boundary_groups.agg(
            *(measure.summary.alias(name) for name, measure in measures.items())
        )
        carry_columns = [
            measure.accumulate(col(name))
            .over(measure.window(self.keys, "_slice", False))
            .alias(name)
            for name, measure in measures.items()
        ]
        return (
            summaries.select(*local_keys, *carry_columns)
            .dropna(how="all", subset=list(measures))
            .select(
                struct(*local_keys).alias("_piece"), struct(*measures).alias("_carry")
            )
        )


def sort_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> OrderedGroups:
    """Sort ``df`` by ``order_by`` within each group of ``keys``. With no keys, all rows form one group.

    Null keys form their own group. Rows that tie on ``order_by`` share a partition, so end it with a
    unique column. Range boundaries come from a random sample, so the result is checkpointed to
    ensure that every consumer and retried task sees the same partitions.
    """
    partitioned = checkpoint_reliably(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_whole": lit(True),
                "_slice": spark_partition_id(),
                "_seq": monotonically_increasing_id(),
            }
        )
    )
    num_partitions = partitioned.rdd.getNumPartitions()
    may_span = (
        _is_first_group_in_slice(partitioned, keys)
        if keys and num_partitions > 1
        else lit(True)
    )
    return OrderedGroups(
        partitioned, tuple(keys) or ("_whole",), num_partitions, may_span
    )


def _is_first_group_in_slice(partitioned: DataFrame, keys: Sequence[str]) -> Column:
    """Return whether a row's group is the first in any partition. Collects one hash per partition to the driver."""
    group_hash = xxhash64(*keys)
    return group_hash.isin(
        [
            row[0]
            for row in partitioned.where(row_index_in_partition(col("_seq")) == 0)
            .select(group_hash)
            .collect()
        ]
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group as the ``bigint`` column ``output_col``."""
    return (
        sort_within_groups(df, keys, order_by)
        .scan(**{output_col: running_total(lit(1))})
        .rows
    )


def lower_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute each group's exact ``median`` of a non-null column, and its ``group_size``.

    Even-sized groups use the lower of the two middle values, so the median always occurs in the data.
    """
    counts = df.groupBy(*keys, value).agg(count("*").alias("_copies"))
    running_count = running_total(col("_copies"))
    ranked = (
        sort_within_groups(counts, keys, [value])
        .scan(_at_most=running_count, _at_least=replace(running_count, backwards=True))
        .rows
    )
    group_size = col("_at_most") + col("_at_least") - col("_copies")
    is_median = (col("_at_most") * 2 >= group_size) & (
        col("_at_least") * 2 > group_size
    )
    return ranked.where(is_median).select(
        *keys, col(value).alias("median"), group_size.alias("group_size")
    )
