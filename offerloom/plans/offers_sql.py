"""Reference SQL for the expected results of the offer jobs."""

from offerloom.plans.common_sql import (
    WHITESPACE,
    to_ascii_digits,
    parse_plain_price,
    strip_whitespace,
)

_VALID_PREDICATE = "item <> '' AND price IS DISTINCT FROM 'N/A'"
_DEAL_ID = "left(sha256('offer:' || offer_id), 32)"

OFFER_VALIDITY = rf"""
SELECT offer_id, run_id, coalesce({_VALID_PREDICATE}, false) AS is_valid,
    CASE WHEN coalesce(item, '') = '' THEN 'no_item' WHEN price = 'N/A' THEN 'no_price' END AS reason,
    coalesce(length({strip_whitespace("item")}) > 3 AND regexp_matches(price, '\p{{Nd}}'), false) AS is_strict
FROM raw_offers
"""

PLAIN_PRICES = rf"""
SELECT offer_id, coalesce(nullif({strip_whitespace("kept")}, ''), 'N/A') AS price_text, {parse_plain_price("price")} AS price_value
FROM (SELECT *, regexp_replace(price, '[^\p{{Nd}}.,{WHITESPACE}]', '', 'g') AS kept FROM raw_offers)
"""

GROUPED_PRICES = rf"""
WITH marked AS (
    -- Every run of digits is closed with '#', which stands in for a look-ahead.
    SELECT offer_id, price, regexp_replace(replace({to_ascii_digits("price")}, '#', '?'), '(\d+)', '\1#', 'g') AS text
    FROM raw_offers),
numbers AS (SELECT *, regexp_extract(text, '\d+#([.,]\d+#|[{WHITESPACE}]\d{{3}}#)*') AS number FROM marked),
readings AS (
    SELECT *, regexp_replace(number, '[.,](\d\d?)#$', '!\1') AS pointed,
        try_cast(replace(regexp_replace(pointed, '[^\d!]', '', 'g'), '!', '.') AS DOUBLE) AS grouped_value
    FROM numbers)
SELECT offer_id, grouped_value, coalesce(abs(grouped_value - {parse_plain_price("price")}) > 0.001, false) AS misread
FROM readings
"""

COMPUTED_DISCOUNTS = f"""
SELECT offer_id, {parse_plain_price("original_price")} AS old_value, {parse_plain_price("price")} AS new_value,
    CASE WHEN old_value > new_value THEN CAST(trunc((old_value - new_value) / old_value * 100) AS INTEGER) END
        AS discount_pct,
    coalesce(discount_pct || '%', 'N/A') AS discount_text
FROM raw_offers
"""

ABSOLUTE_URLS = """
SELECT offer_id, base_key,
    left(CASE WHEN coalesce(url, '') = '' THEN '' WHEN starts_with(url, 'http') OR base_key IS NULL THEN url
        ELSE base_url || url END, 500) AS full_url
FROM raw_offers o LEFT JOIN retailer_profiles p ON contains(lower(o.retailer), base_key)
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY key_rank) = 1
"""

_JSON_SIZE = "strlen(json_object('retailer', retailer, 'item', item, 'price', price, 'url', url, 'discount', discount))"

# Assumes a size limit of 1,000 bytes.
SIZE_LIMITED_OFFERS = f"""
WITH measured AS (SELECT *, {_JSON_SIZE} AS bytes_before FROM raw_offers),
shortened AS (
    SELECT * REPLACE (
        CASE WHEN bytes_before > 1000 AND length(item) > 200 THEN left(item, 200) || '...' ELSE item END AS item,
        CASE WHEN bytes_before > 1000 THEN left(url, 500) ELSE url END AS url)
    FROM measured)
SELECT offer_id,
    CASE WHEN bytes_before <= 1000 THEN 'kept' WHEN {_JSON_SIZE} <= 1000 THEN 'shortened' ELSE 'dropped' END AS outcome,
    bytes_before, {_JSON_SIZE} AS bytes_after, item, url
FROM shortened
"""

# Excludes the payload because its number formatting is Spark-specific.
PUBLISHED_MESSAGES = f"""
SELECT offer_id, {_DEAL_ID} AS deal_id, coalesce(user_id, 'default_user') AS user_id, left(item, 200) AS item, retailer,
    {parse_plain_price("price")} AS price, coalesce(discount, 'N/A') AS discount, scraped_at AS event_time,
    left(coalesce(url, ''), 500) AS url
FROM raw_offers LEFT JOIN scrape_runs USING (run_id) WHERE {_VALID_PREDICATE}
"""

EXPORTED_DEALS = f"""
SELECT {_DEAL_ID} AS id, coalesce(retailer, 'Unknown') AS retailer, left(item, 200) AS product_name,
    {parse_plain_price("price")} AS price, {parse_plain_price("original_price")} AS original_price,
    coalesce(discount, 'N/A') AS discount_percentage, left(coalesce(url, ''), 500) AS product_url, scraped_at,
    'EGP' AS currency, 'air_fryer' AS category
FROM raw_offers WHERE {_VALID_PREDICATE}
"""

RUN_SNAPSHOT_LIST = f"""
WITH files AS (
    SELECT run_id, max(scraped_at) AS saved_at, count(*) AS deal_count,
        arg_min(left(item, 200), offer_id) AS first_product, arg_max(left(item, 200), offer_id) AS last_product
    FROM raw_offers WHERE {_VALID_PREDICATE} GROUP BY run_id),
searched AS (
    SELECT files.*, coalesce(user_id, 'default_user') AS user_id, coalesce(product_query, 'air fryer') AS product_query
    FROM files LEFT JOIN scrape_runs USING (run_id))
SELECT *, run_id || strftime(timezone('UTC', saved_at), '/all_deals_%Y%m%d_%H%M%S.json') AS file_path,
    row_number() OVER (PARTITION BY user_id, product_query ORDER BY saved_at DESC, run_id DESC) = 1 AS is_latest
FROM searched
"""

SUMMARY_LINES = f"""
WITH grouped AS (
    SELECT *, CAST(row_number() OVER (shop ORDER BY offer_id) AS INTEGER) AS line_no, count(*) OVER shop AS deal_count,
        min(offer_id) OVER shop AS first_offer
    FROM raw_offers WHERE {_VALID_PREDICATE} WINDOW shop AS (PARTITION BY run_id, retailer))
SELECT run_id, CAST(dense_rank() OVER (PARTITION BY run_id ORDER BY first_offer) AS INTEGER) AS retailer_no, line_no,
    retailer, deal_count, line_no || '. ' || left(item, 60) || '...' AS title_line,
    concat('Price: ', coalesce(price, 'N/A'), ' (Discount: ' || nullif(discount, 'N/A') || ')') AS price_line,
    'URL: ' || left(coalesce(url, 'N/A'), 80) || '...' AS url_line
FROM grouped WHERE line_no <= 5
"""
