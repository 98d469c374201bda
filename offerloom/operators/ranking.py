"""Top-k selection per group.

Spark applies a rank filter within each input partition before the shuffle, so a group of any
size sends at most ``k`` rows per partition to the task that ranks it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows per group, sorted by ``order_by``, with a 1-based rank in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_by`` values. Nulls sort lowest."""
    return top_k(df, keys, [desc(name) for name in order_by], 1, "_place").drop(
        "_place"
    )


def collect_top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    fields: Sequence[str],
) -> DataFrame:
    """Collect the ``fields`` of each group's top ``k`` rows into the sorted array ``shortlist``.

    Looking up and exploding this array avoids a many-to-many join.
    """
    ranked = top_k(df, keys, order_by, k, "_place")
    sorted_entries = sort_array(
        collect_list(struct("_place", struct(*fields).alias("entry")))
    )
    return ranked.groupBy(*keys).agg(sorted_entries["entry"].alias("shortlist"))
