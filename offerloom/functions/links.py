"""URL builders for offers and searches."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, replace, when

from offerloom.functions.text import truncate, null_to_empty
from offerloom.schemas import URL_LIMIT


def absolute_link(link: Column, base_url: Column) -> Column:
    """Prepend the base URL to a relative link. A missing link returns an empty string.

    The parts are concatenated without URL resolution: the exact string is the listing's key, so
    normalising it would break joins to the listing's history. A null base URL adds no prefix.
    """
    is_relative = (link != "") & ~link.startswith("http")
    return truncate(
        concat_ws("", when(is_relative, base_url), null_to_empty(link)), URL_LIMIT
    )


def build_search_url(
    query: Column, prefix: Column, space_replacement: Column
) -> Column:
    """Build a retailer's search URL. Spaces become ``space_replacement``; nothing else is escaped."""
    return concat(prefix, replace(query, lit(" "), space_replacement))
