"""Data cleaning and data quality checks for stored deals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    overlay,
    percentile_approx,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from offerloom.functions.ids import user_token
from offerloom.functions.prices import PARSE_ERROR_RATIO, percent_off, stated_percent
from offerloom.functions.text import is_blank, null_to_empty
from offerloom.functions.times import (
    MINUTE,
    elapsed_micros,
    interval_start,
    parse_iso_time,
    utc_day,
)
from offerloom.operators.joins import lookup_join
from offerloom.operators.ordered import lower_medians
from offerloom.operators.ranking import get_latest_rows
from offerloom.schemas import (
    DEFAULT_USER,
    NOT_AVAILABLE,
    UNKNOWN_PRODUCT,
    UNKNOWN_RETAILER,
)

FILL_VALUES = {
    "user_id": DEFAULT_USER,
    "item": UNKNOWN_PRODUCT,
    "retailer": UNKNOWN_RETAILER,
    "discount": NOT_AVAILABLE,
    "url": "",
}
PII_COLUMNS = ("full_name", "email", "gender")

# Columns that must match between the store and the snapshot, as store name -> snapshot name.
_SHARED_FIELDS = {
    "item": "product_name",
    "price": "price",
    "retailer": "retailer",
    "url": "product_url",
}


def with_event_time(deals: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``time_status``, using processing time if the timestamp is missing or malformed."""
    raw_time = col("original_timestamp")
    status = (
        when(col("event_time").isNotNull(), "ok")
        .when(null_to_empty(raw_time) == "", "missing")
        .otherwise("malformed")
    )
    return deals.withColumn("event_time", parse_iso_time(raw_time)).withColumns(
        {
            "event_time": coalesce("event_time", "processed_timestamp"),
            "time_status": status,
        }
    )


def fill_missing_text(deals: DataFrame) -> DataFrame:
    """Fill blank text columns with defaults and count them in ``filled_fields``. Set ``reason`` for invalid prices."""
    price = col("price")
    filled = {
        name: when(is_blank(col(name)), value).otherwise(col(name))
        for name, value in FILL_VALUES.items()
    }
    return deals.withColumns(
        {
            **filled,
            "filled_fields": sum(
                is_blank(col(name)).cast("int") for name in FILL_VALUES
            ),
            "pct": stated_percent(col("discount")),
            "reason": _price_rejection_reason(price),
        }
    )


def split_clean_and_rejected(deals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deals into clean rows (positive price, blank text filled) and rejected rows with a ``reason``."""
    price = col("price")
    rejected = deals.where(price.isNull() | (price <= 0)).withColumn(
        "reason", _price_rejection_reason(price)
    )
    return fill_missing_text(deals.where(price > 0)).drop("reason"), rejected


def _price_rejection_reason(price: Column) -> Column:
    return (
        when(price == 0, "zero_price")
        .when(price < 0, "negative_price")
        .when(price.isNull(), "no_price")
    )


def pseudonymize(df: DataFrame, salt: str) -> DataFrame:
    """Drop PII columns and tokenize ``user_id``, including in recommendation ids of the form ``user:deal``."""
    user_id = col("user_id")
    token = user_token(col("user_id"), salt)
    replacements = {"user_id": token}
    if "recommendation_id" in df.columns:
        old_id = col("recommendation_id")
        new_id = when(
            old_id.startswith(concat(user_id, lit(":"))),
            overlay(old_id, token, 1, length(user_id)),
        )
        replacements["recommendation_id"] = new_id.otherwise(old_id)
    return df.drop(*PII_COLUMNS).withColumns(replacements)


def reconcile(snapshot: DataFrame, deals: DataFrame) -> DataFrame:
    """Return deals that are missing from the snapshot or the store, or that differ between the two."""
    snapshot_rows = snapshot.select(
        col("id").alias("deal_id"),
        struct(
            *(
                col(snapshot_name).alias(name)
                for name, snapshot_name in _SHARED_FIELDS.items()
            )
        ).alias("saved"),
    )
    store_rows = deals.select("deal_id", struct(*_SHARED_FIELDS).alias("stored"))
    mismatches = [
        when(~col("saved")[name].eqNullSafe(col("stored")[name]), name)
        for name in _SHARED_FIELDS
    ]
    status = (
        when(col("stored").isNull(), "missing_in_store")
        .when(col("saved").isNull(), "missing_in_snapshot")
        .otherwise("differs")
    )
    return (
        snapshot_rows.join(store_rows, "deal_id", "full")
        .where(~col("saved").eqNullSafe(col("stored")))
        .select(
            "deal_id",
            status.alias("status"),
            when(status == "differs", concat_ws(",", *mismatches)).alias(
                "differing_fields"
            ),
            col("saved.price").alias("snapshot_price"),
            col("stored.price").alias("store_price"),
        )
    )


def recover_deals(
    loaded_rows: DataFrame, file_records: DataFrame, processing_time: Column
) -> DataFrame:
    """Deduplicate the snapshot's ``loaded_rows`` and ``file_records`` by id and map them to the store schema.

    Loaded rows take precedence, followed by the most recently written file record. Snapshots have no
    user, so ``user_id`` is set to the default.
    """
    candidates = loaded_rows.withColumn("is_loaded", lit(True)).unionByName(
        file_records, allowMissingColumns=True
    )
    latest = get_latest_rows(
        candidates.dropna(subset="id"),
        ["id"],
        ["is_loaded", "written_at", "file_path", "position"],
    )
    return latest.select(
        col("id").alias("deal_id"),
        lit(DEFAULT_USER).alias("user_id"),
        *(
            col(snapshot_name).alias(name)
            for name, snapshot_name in _SHARED_FIELDS.items()
        ),
        regexp_replace("discount_percentage", r"\A[0-9]{1,3}\z", "$0%").alias(
            "discount"
        ),
        col("scraped_at").alias("original_timestamp"),
        processing_time.alias("processed_timestamp"),
    )


def find_false_discount_claims(snapshot: DataFrame, tolerance: int = 1) -> DataFrame:
    """Return deals whose stated and computed discounts differ by more than ``tolerance`` percentage points."""
    price = col("price")
    original_price = col("original_price")
    discounts = snapshot.where((price > 0) & (original_price > 0)).select(
        "id",
        "retailer",
        price,
        original_price,
        stated_percent(col("discount_percentage")).alias("pct"),
        zeroifnull(percent_off(original_price, price)).alias("computed_pct"),
    )
    return discounts.withColumn("excess", col("pct") - col("computed_pct")).where(
        F.abs("excess") > tolerance
    )


def find_price_outliers(
    deals: DataFrame, factor: float = PARSE_ERROR_RATIO, min_deals: int = 3
) -> DataFrame:
    """Return deals priced above or below their listing's median by a ratio greater than ``factor``."""
    price, median = col("price"), col("median")
    priced_deals = deals.where((col("url") != "") & (price > 0)).select(
        "deal_id", "url", "price"
    )
    medians = lower_medians(priced_deals, ["url"], "price").where(
        col("group_size") >= min_deals
    )
    direction = when(price * factor < median, "low").when(
        price > median * factor, "high"
    )
    return (
        lookup_join(priced_deals, medians, ["url"])
        .select(
            "deal_id",
            "url",
            price,
            median.alias("median_price"),
            "group_size",
            direction.alias("direction"),
        )
        .where(col("direction").isNotNull())
    )


def daily_latency(deals: DataFrame, fast_threshold_ms: float = 200.0) -> DataFrame:
    """Compute throughput and scrape-to-store latency in milliseconds for each processing day."""
    processed_at = col("processed_timestamp")
    delay_us = col("delay")
    timings = deals.select(
        utc_day(processed_at).alias("store_day"),
        interval_start(processed_at, MINUTE).alias("minute"),
        elapsed_micros(parse_iso_time(col("original_timestamp")), processed_at).alias(
            "delay"
        ),
    )
    throughput = (
        timings.groupBy("store_day", "minute")
        .count()
        .groupBy("store_day")
        .agg(
            F.sum("count").alias("deal_count"), F.max("count").alias("peak_per_minute")
        )
    )
    delay_ms = when(delay_us >= 0, delay_us / 1000)
    latency_stats = timings.groupBy("store_day").agg(
        count(delay_ms).alias("timed_count"),
        count_if(delay_ms < fast_threshold_ms).alias("fast_count"),
        avg(delay_ms).alias("mean_ms"),
        percentile_approx(delay_ms, [0.5, 0.95, 0.99], accuracy=5_000).alias(
            "quantiles"
        ),
    )
    quantiles = {
        name: col("quantiles")[index]
        for index, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
    }
    return (
        throughput.join(latency_stats, "store_day")
        .withColumns(quantiles)
        .drop("quantiles")
    )
