"""Reference SQL for the expected results of the topic and store jobs."""

from offerloom.plans.common_sql import (
    MESSAGES,
    NEWEST_FIRST,
    parse_iso_time,
    json_number,
    parse_percent,
    strip_whitespace,
    utc_day,
)
from offerloom.plans.storefront_sql import ELEMENTS

REPLAYED_RECORDS = """
SELECT msg_partition, msg_offset, row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS read_no,
    msg_time,
    try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS payload, octet_length(msg_value) AS payload_bytes
FROM (SELECT DISTINCT * FROM deal_topic)
"""

INVALID_RECORDS = f"""
WITH {MESSAGES}
SELECT DISTINCT msg_partition, msg_offset, msg_time,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN doc IS NULL THEN 'malformed'
        WHEN (doc ->> '$.deal_id') IS NULL THEN 'no_id'
        WHEN (doc ->> '$.price') IS NOT NULL AND {json_number("doc", "price")} IS NULL THEN 'bad_price' END AS reason,
    reason <> 'bad_price' AS dropped, coalesce(octet_length(msg_value), 0) AS payload_bytes
FROM records WHERE reason IS NOT NULL
"""

OFFSET_GAPS = """
SELECT msg_partition, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing_count, lag(msg_time) OVER log AS time_before, msg_time AS time_after
FROM deal_topic WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
"""

_STORE_COLUMNS = {
    "deals": {
        **dict.fromkeys(["deal_id", "user_id", "item", "retailer"], "string"),
        "price": "double",
        **dict.fromkeys(["discount", "url", "original_timestamp"], "string"),
        "processed_timestamp": "timestamp",
    },
    "recommended_deals": {
        **dict.fromkeys(["recommendation_id", "user_id", "deal_id"], "string"),
        "recommendation_score": "double",
        "recommendation_timestamp": "timestamp",
    },
}

STORE_DESCRIPTION = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {ordinal} AS column_no, '{data_type}' AS data_type,
    {ordinal == 1} AS is_key, count(*) AS row_count, count(*) - count({column}) AS null_count FROM {table}"""
    for table, columns in _STORE_COLUMNS.items()
    for ordinal, (column, data_type) in enumerate(columns.items(), 1)
)

UPSERT_CHANGES = f"""
WITH {MESSAGES},
winners AS (
    SELECT *, count(*) OVER (PARTITION BY deal_id) AS message_count FROM messages
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY {NEWEST_FIRST}) = 1)
SELECT m.deal_id,
    CASE WHEN d.deal_id IS NULL THEN 'inserted'
        WHEN (m.user_id, m.item, m.retailer, m.price, m.discount, m.url, m.original_timestamp) IS NOT DISTINCT FROM
             (d.user_id, d.item, d.retailer, d.price, d.discount, d.url, d.original_timestamp) THEN 'unchanged'
        ELSE 'updated' END AS action,
    d.price AS old_price, m.price AS new_price, message_count
FROM winners m LEFT JOIN deals d ON d.deal_id = m.deal_id
"""

RESTORED_STORE = f"""
WITH {ELEMENTS},
winners AS (
    FROM (SELECT *, 1 AS origin FROM snapshot_deals
        UNION ALL BY NAME SELECT *, 2 AS origin FROM elements JOIN snapshot_files USING (file_path))
    WHERE id NOT IN (SELECT deal_id FROM deals) AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY origin, written_at DESC, file_path DESC, position DESC) = 1)
SELECT *, false AS restored FROM deals
UNION ALL BY NAME
SELECT id AS deal_id, 'default_user' AS user_id, product_name AS item, retailer, price,
    discount_percentage || if(regexp_full_match(discount_percentage, '[0-9]{{1,3}}'), '%', '') AS discount,
    product_url AS url, scraped_at AS original_timestamp,
    TIMESTAMPTZ '2026-04-27 00:00:00+00' AS processed_timestamp, true AS restored
FROM winners
"""

COMPACTION_BY_USER = f"""
WITH {MESSAGES},
kept AS (
    SELECT *, count(*) OVER (PARTITION BY deal_id) - 1 AS removed FROM (FROM messages UNION ALL BY NAME FROM deals)
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY {NEWEST_FIRST}) = 1)
SELECT user_id, count(*) AS deal_count, CAST(sum(removed) AS BIGINT) AS removed_versions, sum(price) AS price_sum
FROM kept GROUP BY ALL
"""

DEALS_OF_DEFAULT_USER = """
SELECT deal_id, row_number() OVER (ORDER BY processed_timestamp DESC, deal_id) AS recency_no, item, retailer, price,
    discount, url, original_timestamp, processed_timestamp
FROM deals WHERE user_id = 'default_user'
"""

EVENT_TIMES = f"""
SELECT deal_id, coalesce(parsed, processed_timestamp) AS event_time,
    CASE WHEN parsed IS NOT NULL THEN 'ok' WHEN original_timestamp <> '' THEN 'malformed' ELSE 'missing' END
        AS time_status
FROM (SELECT *, {parse_iso_time("original_timestamp")} AS parsed FROM deals)
"""

_TEXT_COLUMNS = ["user_id", "item", "retailer", "discount", "url"]

CLEAN_DEALS = f"""
WITH blanked AS (
    SELECT deal_id, price, {", ".join(f"CASE WHEN {strip_whitespace(name)} <> '' THEN {name} END AS {name}" for name in _TEXT_COLUMNS)}
    FROM deals WHERE price > 0)
SELECT deal_id, coalesce(user_id, 'default_user') AS user_id, coalesce(item, 'Unknown Product') AS item,
    coalesce(retailer, 'Unknown') AS retailer, price, coalesce(discount, 'N/A') AS discount, {parse_percent("discount")}
        AS pct,
    coalesce(url, '') AS url, {" + ".join(f"CAST({name} IS NULL AS INTEGER)" for name in _TEXT_COLUMNS)} AS filled_fields
FROM blanked
"""

PRICE_OUTLIERS = """
SELECT deal_id, url, price, quantile_disc(price, 0.5) OVER listing AS median_price, count(*) OVER listing AS group_size,
    CASE WHEN price * 10 < median_price THEN 'low' WHEN price > median_price * 10 THEN 'high' END AS direction
FROM deals WHERE url <> '' AND price > 0 WINDOW listing AS (PARTITION BY url)
QUALIFY group_size >= 3 AND direction IS NOT NULL
"""

# Returns each day's full sorted list of latencies instead of the three approximate quantiles.
DAILY_LATENCIES = f"""
WITH delays AS (
    SELECT {utc_day("processed_timestamp")} AS store_day,
        count(*) OVER (PARTITION BY epoch_us(processed_timestamp) // 60000000) AS in_minute,
        (epoch_us(processed_timestamp) - epoch_us({parse_iso_time("original_timestamp")})) / 1000 AS ms
    FROM deals)
SELECT store_day, count(*) AS deal_count, max(in_minute) AS peak_per_minute, count(*) FILTER (ms >= 0) AS timed_count,
    count(*) FILTER (ms >= 0 AND ms < 200) AS fast_count, avg(ms) FILTER (ms >= 0) AS mean_ms,
    list(ms ORDER BY ms) FILTER (ms >= 0) AS sorted_values
FROM delays GROUP BY ALL
"""

STORE_DIFFERENCES = """
SELECT coalesce(deal_id, id) AS deal_id,
    CASE WHEN d.deal_id IS NULL THEN 'missing_in_store' WHEN id IS NULL THEN 'missing_in_snapshot' ELSE 'differs' END
        AS status,
    CASE WHEN status = 'differs' THEN concat_ws(',',
        CASE WHEN item IS DISTINCT FROM product_name THEN 'item' END,
        CASE WHEN d.price IS DISTINCT FROM s.price THEN 'price' END,
        CASE WHEN d.retailer IS DISTINCT FROM s.retailer THEN 'retailer' END,
        CASE WHEN url IS DISTINCT FROM product_url THEN 'url' END) END AS differing_fields,
    s.price AS snapshot_price, d.price AS store_price
FROM snapshot_deals s FULL JOIN deals d ON id = deal_id
WHERE differing_fields IS DISTINCT FROM ''
"""

ROWS_PER_TOKEN = """
SELECT sha256('example-salt:' || user_id) AS user_token, bool_or(source = 0) AS has_profile,
    count(*) FILTER (source = 1) AS deal_rows, count(*) FILTER (source = 2) AS recommendation_rows,
    count(*) FILTER (source = 3) AS event_rows, count(*) FILTER (source = 4) AS search_rows
FROM (SELECT user_id, 0 AS source FROM shoppers UNION ALL SELECT user_id, 1 FROM deals
    UNION ALL SELECT user_id, 2 FROM recommended_deals UNION ALL SELECT user_id, 3 FROM deal_events
    UNION ALL SELECT user_id, 4 FROM search_requests)
WHERE user_id IS NOT NULL GROUP BY ALL
"""
