"""DuckDB SQL fragments shared by the reference queries."""

import unicodedata

WHITESPACE = r"\t\n\x{0B}\f\r\x{85}\p{Z}"  # for use inside a regex character class
NEWEST_FIRST = "msg_time DESC, msg_partition DESC, msg_offset DESC"
EVENT_WEIGHT = (
    "CASE event_type WHEN 'view' THEN 1 WHEN 'click' THEN 2 WHEN 'purchase' THEN 5 END"
)
CUTOFF = "TIMESTAMPTZ '2026-04-13 00:00:00+00'"

_UNICODE_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x1000))))
_ASCII_DIGITS = "".join(str(unicodedata.decimal(digit)) for digit in _UNICODE_DIGITS)


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g')"


def to_ascii_digits(expr: str) -> str:
    return f"translate({expr}, '{_UNICODE_DIGITS}', '{_ASCII_DIGITS}')"


def parse_plain_price(expr: str) -> str:
    cleaned = f"regexp_replace({to_ascii_digits(expr)}, '[^0-9.,]', '', 'g')"
    with_decimal_marker = rf"regexp_replace({cleaned}, '[.,]([0-9]*)$', '#\1')"
    return f"coalesce(try_cast(replace(regexp_replace({with_decimal_marker}, '[.,]', '', 'g'), '#', '.') AS DOUBLE), 0)"


def parse_percent(expr: str) -> str:
    return f"try_cast(regexp_extract({expr}, '^([0-9]{{1,3}})%?$', 1) AS INTEGER)"


def words(expr: str) -> str:
    return rf"list_sort(list_distinct(regexp_extract_all(lower(coalesce({expr}, '')), '[\p{{L}}\p{{Nd}}]+')))"


def parse_iso_time(expr: str) -> str:
    naive_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""try_cast(CASE WHEN regexp_full_match({expr}, '{naive_pattern}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{naive_pattern}(Z|[+-]\d\d:\d\d)') THEN {expr} END AS TIMESTAMPTZ)"""


def utc_day(timestamp_expr: str) -> str:
    return f"CAST(timezone('UTC', {timestamp_expr}) AS DATE)"


def floor_timestamp(timestamp_expr: str, seconds: int) -> str:
    return f"to_timestamp(epoch_us({timestamp_expr}) // {seconds}000000 * {seconds})"


def json_number(json_expr: str, field: str) -> str:
    return f"""CASE WHEN json_type({json_expr}, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast({json_expr} ->> '$.{field}' AS DOUBLE) END"""


# Defines the CTEs records (every delivery, with its payload if that is a JSON object), deliveries and messages.
MESSAGES = f"""
texts AS MATERIALIZED (SELECT *, try(decode(msg_value)) AS payload FROM deal_topic),
records AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END AS doc
    FROM texts),
deliveries AS (
    SELECT msg_time, msg_partition, msg_offset, doc ->> '$.deal_id' AS deal_id, doc ->> '$.user_id' AS user_id,
        doc ->> '$.item' AS item, doc ->> '$.retailer' AS retailer, {json_number("doc", "price")} AS price,
        doc ->> '$.discount' AS discount, doc ->> '$.url' AS url, doc ->> '$.timestamp' AS original_timestamp,
        try(decode(msg_key)) AS key_text, topic
    FROM records WHERE (doc ->> '$.deal_id') IS NOT NULL),
messages AS MATERIALIZED (SELECT DISTINCT *, {parse_percent("discount")} AS pct FROM deliveries)"""

# Defines the CTEs typed (the snapshot with parsed timestamps and discounts), sightings and current_deals.
SNAPSHOT = f"""
typed AS (
    SELECT * REPLACE (CAST(scraped_at AS TIMESTAMPTZ) AS scraped_at), {parse_percent("discount_percentage")} AS pct
    FROM snapshot_deals),
sightings AS (SELECT * FROM typed WHERE product_url <> '' AND price > 0),
current_deals AS (
    SELECT * FROM typed WHERE product_url <> ''
    QUALIFY row_number() OVER (PARTITION BY product_url ORDER BY scraped_at DESC, id DESC) = 1)"""


def affinity(events_table: str = "deal_events", deals_table: str = "typed") -> str:
    """Build the CTEs ``affinity`` (weight per user and category) and ``totals`` (one row per user)."""
    return f"""
affinity AS (
    SELECT user_id, category, CAST(sum({EVENT_WEIGHT}) AS BIGINT) AS weight
    FROM (SELECT DISTINCT * FROM {events_table}) JOIN {deals_table} ON id = deal_id
    WHERE user_id IS NOT NULL AND category IS NOT NULL AND {EVENT_WEIGHT} IS NOT NULL
    GROUP BY ALL),
totals AS (SELECT user_id, sum(weight) AS total FROM affinity GROUP BY ALL)"""
