"""Deterministic identifiers that are stable across retries and reruns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    count,
    lit,
    sha2,
    substring,
    xxhash64,
)


def stable_id(namespace: str, *parts: Column | str) -> Column:
    """Return a 128-bit hex ID hashed from ``namespace`` and the non-null ``parts``."""
    return substring(sha2(concat_ws(":", lit(namespace), *parts), 256), 1, 32)


def row_hash(df: DataFrame) -> Column:
    """Return a deterministic row hash for use as a partition key.

    Doubles and nested types are excluded. Sums and collected lists can differ when a task is
    retried, and a row that moved to another partition as a result would be lost or duplicated.
    """
    hash_columns = [
        name
        for name, dtype in df.dtypes
        if dtype in ("string", "int", "bigint", "date", "timestamp")
    ]
    return xxhash64(lit(0), *hash_columns)


def rows_digest(*columns: Column | str) -> Column:
    """Aggregate ``columns`` into a digest that is independent of row order."""
    hash_sum = F.sum(xxhash64(*columns).cast("decimal(28, 0)"))
    return stable_id("rows", count("*"), hash_sum)


def row_index_in_partition(increasing_id: Column) -> Column:
    """Extract a row's zero-based index within its partition from a ``monotonically_increasing_id``."""
    return increasing_id % 2**33


def user_token(user_id: Column, salt: str) -> Column:
    """Pseudonymise a user ID with a salted hash that still works as a join key. Nulls are preserved."""
    return sha2(concat(lit(f"{salt}:"), user_id), 256)


def is_held_out(key: Column) -> Column:
    """Check whether ``key`` is in the deterministic 25% holdout set used for model evaluation."""
    return sha2(key, 256) < "4"
