"""Unicode-aware string functions. Spark's built-in ``trim`` only removes ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substring,
    transform,
    trim,
    try_validate_utf8,
)

SPACE = r"\p{IsWhite_Space}"
DIGIT = r"\p{Nd}"

# Exclude the four control characters that Python treats as whitespace but Unicode does not.
_SPACES = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(_SPACES))


def squeeze(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim the result, as a browser does."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only whitespace."""
    return strip(null_to_empty(text)) == ""


def has_digit(text: Column) -> Column:
    """Check whether the string contains a Unicode decimal digit."""
    return text.rlike(DIGIT)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def truncate(text: Column, length: int) -> Column:
    """Return the first ``length`` code points."""
    return substring(text, 1, length)


def word_set(text: Column) -> Column:
    """Return the sorted, distinct, lowercase alphanumeric tokens, or an empty array for null input."""
    tokens = regexp_extract_all(null_to_empty(text), lit(rf"[\p{{L}}{DIGIT}]+"), 0)
    return sort_array(array_distinct(transform(tokens, lower)))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(data.cast("string"))
