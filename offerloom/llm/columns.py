"""Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from offerloom.functions.text import null_to_empty

SAMPLE_HASH_BITS = 60


def text_bytes(col_name: str = "text") -> Column:
    """Cast text to UTF-8 bytes for a Python worker, treating null as empty. Malformed text passes through."""
    return null_to_empty(col(col_name)).cast("binary")


def get_unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_names, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def draw(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom integer below ``2 ** SAMPLE_HASH_BITS``, stable across retries and reruns."""
    return shiftrightunsigned(xxhash64(*keys), 64 - SAMPLE_HASH_BITS)


def is_sampled(key: Column | str, fraction: Column | float) -> Column:
    """Return whether ``key`` is in a deterministic sample of the given ``fraction`` of all keys."""
    return draw(key) / 2.0**SAMPLE_HASH_BITS <= fraction
