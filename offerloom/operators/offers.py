"""Validate scraped offers and transform them into messages, snapshot rows and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    zeroifnull,
)

from offerloom.functions.payloads import json_object
from offerloom.functions.prices import grouped_price_value, price_value
from offerloom.functions.text import truncate, has_digit, null_to_empty, strip
from offerloom.functions.times import iso_text, utc_day
from offerloom.operators.joins import lookup_join
from offerloom.operators.ranking import top_k
from offerloom.schemas import (
    DEFAULT_USER,
    MESSAGE_LIMIT,
    NOT_AVAILABLE,
    TITLE_LIMIT,
    UNKNOWN_RETAILER,
    URL_LIMIT,
)

# Offers have no currency or category, so snapshots use these defaults unless the caller overrides them.
DEFAULT_CURRENCY = "EGP"
DEFAULT_CATEGORY = "air_fryer"


def with_validity(offers: DataFrame) -> DataFrame:
    """Add ``is_valid``, the rejection ``reason``, and ``is_strict``.

    Validation is lenient: a whitespace-only title or a price like "Sold out" passes. ``is_strict`` flags
    valid offers that also have a trimmed title longer than three characters and a digit in their price.
    """
    item, price = col("item"), col("price")
    reason = when(null_to_empty(item) == "", "no_item").when(
        price == NOT_AVAILABLE, "no_price"
    )
    is_strict = (F.length(strip(item)) > 3) & has_digit(price)
    return offers.withColumns(
        {
            "is_valid": reason.isNull(),
            "reason": reason,
            "is_strict": is_strict.eqNullSafe(True),
        }
    )


def filter_valid_offers(offers: DataFrame, strict: bool = False) -> DataFrame:
    """Return the offers that are valid to save and publish."""
    if strict:
        return with_validity(offers).where("is_strict").select(*offers.columns)
    return offers.where((col("item") != "") & ~col("price").eqNullSafe(NOT_AVAILABLE))


def with_user_ids(offers: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``user_id`` of each offer's run, defaulting to the anonymous user for unknown runs."""
    return lookup_join(
        offers, runs.select("run_id", "user_id"), ["run_id"], "left"
    ).fillna({"user_id": DEFAULT_USER})


def with_parsed_prices(offers: DataFrame, grouped: bool = False) -> DataFrame:
    """Parse ``price`` and ``original_price`` as numbers (0.0 if unparseable), keeping the raw price as ``shown_price``.

    ``grouped`` handles thousands separators. It is off by default because stored prices were parsed without it.
    """
    parse_price = grouped_price_value if grouped else price_value
    parsed_prices = {
        name: zeroifnull(parse_price(col(name))) for name in ("price", "original_price")
    }
    return offers.withColumns({**parsed_prices, "shown_price": col("price")})


def to_messages(offers: DataFrame) -> DataFrame:
    """Convert offers to messages with a JSON ``payload``. Requires parsed prices, ``deal_id``, ``user_id`` and ``scraped_at``."""
    fields = _message_fields()
    messages = offers.withColumns({**fields, "event_time": col("scraped_at")})
    return messages.withColumn("payload", json_object(*fields)).drop("timestamp")


def to_snapshot(
    offers: DataFrame,
    currency: str = DEFAULT_CURRENCY,
    category: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Convert offers to the ten-column snapshot schema. Requires parsed prices, ``deal_id`` and ``scraped_at``."""
    return offers.select(snapshot_deal_struct(currency, category).alias("deal")).select(
        "deal.*"
    )


def snapshot_deal_struct(
    currency: str = DEFAULT_CURRENCY, category: str = DEFAULT_CATEGORY
) -> Column:
    """Return the :func:`to_snapshot` columns as a single struct."""
    message = _message_fields()
    return struct(
        col("deal_id").alias("id"),
        coalesce("retailer", lit(UNKNOWN_RETAILER)).alias("retailer"),
        message["item"].alias("product_name"),
        "price",
        "original_price",
        message["discount"].alias("discount_percentage"),
        message["url"].alias("product_url"),
        concat(message["timestamp"], lit("+00:00")).alias("scraped_at"),
        lit(currency).alias("currency"),
        lit(category).alias("category"),
    )


def _message_fields() -> dict[str, Column]:
    return {
        "deal_id": col("deal_id"),
        "user_id": col("user_id"),
        "item": truncate(col("item"), TITLE_LIMIT),
        "retailer": col("retailer"),
        "price": col("price"),
        "discount": coalesce("discount", lit(NOT_AVAILABLE)),
        "timestamp": iso_text(col("scraped_at")),
        "url": truncate(null_to_empty(col("url")), URL_LIMIT),
    }


def enforce_size_limit(
    offers: DataFrame, fields: Sequence[str], max_bytes: int = MESSAGE_LIMIT
) -> DataFrame:
    """Truncate ``item`` and ``url`` where ``fields`` serialized as JSON exceed ``max_bytes``.

    Adds ``bytes_before``, ``bytes_after`` and the ``outcome``: kept, shortened or dropped.
    """
    payload_bytes = octet_length(json_object(*fields)).cast("long")
    item = col("item")
    url = col("url")
    is_oversized = col("bytes_before") > max_bytes
    truncated_columns = {
        "item": when(
            is_oversized & (F.length(item) > TITLE_LIMIT),
            _truncate_with_ellipsis(item, TITLE_LIMIT),
        ).otherwise(item),
        "url": when(is_oversized, truncate(url, URL_LIMIT)).otherwise(url),
    }
    outcome = (
        when(~is_oversized, "kept")
        .when(col("bytes_after") <= max_bytes, "shortened")
        .otherwise("dropped")
    )
    return (
        offers.withColumn("bytes_before", payload_bytes)
        .withColumns(truncated_columns)
        .withColumn(
            "bytes_after",
            when(is_oversized, payload_bytes).otherwise(col("bytes_before")),
        )
        .withColumn("outcome", outcome)
    )


def retailer_counts(offers: DataFrame, arrival_order: Sequence[str]) -> DataFrame:
    """Compute ``deal_count`` per run and retailer, numbering each run's retailers by first arrival in ``retailer_no``."""
    counts = offers.groupBy("run_id", "retailer").agg(
        count("*").alias("deal_count"),
        F.min(struct(*arrival_order)).alias("first_arrival"),
    )
    retailer_no = row_number().over(
        Window.partitionBy("run_id").orderBy("first_arrival")
    )
    return counts.select(
        "run_id", retailer_no.alias("retailer_no"), "retailer", "deal_count"
    )


def summary_lines(
    offers: DataFrame, arrival_order: Sequence[str], max_offers: int = 5
) -> DataFrame:
    """Join :func:`retailer_counts` to each retailer's first ``max_offers`` offers, each formatted as three display lines."""
    join_key = struct("run_id", "retailer").alias("group")
    display_offers = offers.fillna(NOT_AVAILABLE, ["price", "discount", "url"])
    discount = when(
        col("discount") != NOT_AVAILABLE,
        concat(lit("(Discount: "), "discount", lit(")")),
    )
    first_offers = top_k(
        display_offers, ["run_id", "retailer"], arrival_order, max_offers, "line_no"
    ).select(
        join_key,
        "line_no",
        concat_ws(". ", "line_no", _truncate_with_ellipsis(col("item"), 60)).alias(
            "title_line"
        ),
        concat_ws(" ", lit("Price:"), "price", discount).alias("price_line"),
        concat(lit("URL: "), _truncate_with_ellipsis(col("url"), 80)).alias("url_line"),
    )
    return first_offers.join(
        retailer_counts(offers, arrival_order).select("*", join_key), "group"
    ).select(
        "run_id",
        "retailer_no",
        "line_no",
        "retailer",
        "deal_count",
        "title_line",
        "price_line",
        "url_line",
    )


def daily_coverage(searches: DataFrame, offers: DataFrame) -> DataFrame:
    """Report how many ``searches`` (one per run and retailer) returned offers, per retailer and day."""
    offer_counts = offers.groupBy("run_id", "retailer").agg(count("*").alias("offers"))
    daily_searches = searches.join(
        offer_counts, ["run_id", "retailer"], "left"
    ).groupBy("retailer", utc_day(col("started_at")).alias("run_day"))
    return daily_searches.agg(
        count("*").alias("runs"),
        count("offers").alias("runs_with_offers"),
        zeroifnull(F.sum("offers")).alias("offers"),
        (count("offers") / count("*")).alias("coverage"),
    )


def _truncate_with_ellipsis(text: Column, length: int) -> Column:
    return concat(truncate(text, length), lit("..."))
