"""Reference SQL for the expected output of each streaming job once all input is processed."""

from offerloom.plans.common_sql import (
    MESSAGES,
    NEWEST_FIRST,
    SNAPSHOT,
    EVENT_WEIGHT,
    affinity,
    floor_timestamp,
    parse_iso_time,
)
from offerloom.plans.storage_sql import CLEAN_DEALS, EVENT_TIMES

_DISTINCT_EVENTS = "(SELECT DISTINCT * FROM deal_events)"
_NEWEST_PER_URL = f"WHERE url <> '' QUALIFY row_number() OVER (PARTITION BY url ORDER BY {NEWEST_FIRST}) = 1"
_CATEGORIZED = """
categorized AS (
    SELECT m.* REPLACE (coalesce(m.pct, 0) AS pct), category FROM messages m LEFT JOIN (
        SELECT product_url, last(category ORDER BY scraped_at, id) AS category FROM typed
        WHERE product_url <> '' AND category IS NOT NULL GROUP BY ALL) ON product_url = url)"""

# INGESTED_DEALS and FLAT_MESSAGES omit processed_timestamp because it depends on when the job runs.
INGESTED_DEALS = f"""
WITH {MESSAGES}
SELECT deal_id, user_id, item, retailer, price, discount, url, original_timestamp
FROM (FROM messages UNION ALL BY NAME FROM deals)
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY {NEWEST_FIRST}) = 1
"""

FLAT_MESSAGES = f"""
WITH {MESSAGES}
SELECT deal_id, user_id, item, retailer, price, discount, url, original_timestamp, key_text, topic, msg_partition,
    msg_offset
FROM deliveries
"""

# Uses the arrival time as the processing time (arrival_as_clock=True).
CLEANED_MESSAGES = f"""
WITH {MESSAGES},
deals AS (
    SELECT *, msg_time AS processed_timestamp FROM messages WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY {NEWEST_FIRST}) = 1)
FROM ({CLEAN_DEALS}) cleaned JOIN ({EVENT_TIMES}) timed USING (deal_id)
"""

ARRIVAL_COUNTS = f"""
WITH {MESSAGES}
SELECT {floor_timestamp("msg_time", 30)} AS interval_start, count(*) AS received, count(deal_id) AS parsed,
    array_to_string((list(deal_id ORDER BY deal_id) FILTER (deal_id IS NOT NULL))[:5], ',') AS sample_ids
FROM (SELECT msg_time, doc ->> '$.deal_id' AS deal_id FROM records) GROUP BY ALL
"""

# Omits batch_no, which depends on micro-batch boundaries.
RECORD_DELIVERIES = "SELECT msg_partition, msg_offset, msg_time, count(*) AS deliveries FROM deal_topic GROUP BY ALL"

RETAILER_HOURS = f"""
WITH {MESSAGES}
SELECT {floor_timestamp(f"coalesce({parse_iso_time('original_timestamp')}, msg_time)", 3600)} AS hour_start,
    coalesce(retailer, 'Unknown') AS retailer, count(*) AS message_count, count(*) FILTER (price > 0) AS priced_count,
    min(price) FILTER (price > 0) AS min_price, avg(price) FILTER (price > 0) AS mean_price
FROM messages GROUP BY ALL
"""

LIVE_FEED = f"""
WITH {MESSAGES}
SELECT url, deal_id, item, retailer, price, pct, msg_time FROM messages {_NEWEST_PER_URL} AND pct >= 20
"""

PRICE_DROPS = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, deal_id, url,
    lag(price) OVER (PARTITION BY url ORDER BY msg_time, msg_partition, msg_offset) AS previous_price, price, msg_time
FROM messages WHERE url <> '' AND price > 0 QUALIFY price * 5 <= previous_price * 4
"""

INTEREST_SCORES = f"""
WITH {MESSAGES}, {SNAPSHOT}, {affinity()}, {_CATEGORIZED}
SELECT msg_partition, msg_offset, user_id, deal_id, category,
    coalesce(weight / total, 0) / 2 + pct / 200 AS recommendation_score
FROM categorized LEFT JOIN affinity USING (user_id, category) LEFT JOIN totals USING (user_id)
WHERE user_id IS NOT NULL AND 100 * coalesce(weight, 0) >= (50 - pct) * coalesce(total, 1)
"""

SERVED_RECOMMENDATIONS = f"""
WITH fresh AS (
    SELECT 'msg:' || msg_partition || ':' || msg_offset AS recommendation_id, user_id, deal_id, recommendation_score,
        msg_time AS recommendation_timestamp
    FROM ({INTEREST_SCORES}) scores JOIN deal_topic USING (msg_partition, msg_offset)),
newest AS (
    FROM (FROM fresh UNION ALL BY NAME FROM recommended_deals ANTI JOIN fresh USING (recommendation_id))
    WHERE user_id IS NOT NULL AND deal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, deal_id ORDER BY recommendation_timestamp DESC NULLS LAST, recommendation_id DESC) = 1)
SELECT newest.*, d.deal_id IS NOT NULL AS deal_found, item, retailer, price, discount, url
FROM newest LEFT JOIN ({INGESTED_DEALS}) d ON d.deal_id = newest.deal_id
"""

LIVE_LISTS = f"""
WITH {MESSAGES}, {SNAPSHOT}, {affinity()}, {_CATEGORIZED}
SELECT t.user_id,
    CAST(row_number() OVER (PARTITION BY t.user_id ORDER BY 100 * coalesce(weight, 0) + pct * total DESC, url)
        AS INTEGER)
        AS rank_no,
    url, deal_id, coalesce(weight, 0) / total / 2 + pct / 200 AS recommendation_score
FROM totals t JOIN (FROM categorized {_NEWEST_PER_URL}) d ON price > 0
LEFT JOIN affinity a ON a.user_id = t.user_id AND a.category = d.category
QUALIFY rank_no <= 10
"""

USER_FEATURES = f"""
WITH {SNAPSHOT}, {affinity()},
activity AS (
    SELECT user_id, count(*) FILTER (event_type = 'view') AS view_count, count(*) FILTER (event_type = 'click')
        AS click_count,
        count(*) FILTER (event_type = 'purchase') AS purchase_count, max(event_time) AS last_event_time
    FROM {_DISTINCT_EVENTS} WHERE user_id IS NOT NULL AND {EVENT_WEIGHT} IS NOT NULL GROUP BY ALL),
favourites AS (
    SELECT user_id, first(category ORDER BY weight DESC, category) AS top_category, max(weight) AS top_weight
    FROM affinity GROUP BY ALL)
FROM activity LEFT JOIN favourites USING (user_id)
"""

BROWSE_SESSIONS = f"""
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE
        AS starts
    FROM {_DISTINCT_EVENTS} WHERE user_id IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM marked)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
    count(*) FILTER (event_type = 'click') AS click_count, count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM numbered GROUP BY user_id, session_no
"""

TRENDING_LISTINGS = f"""
WITH weights AS (
    SELECT {floor_timestamp("event_time", 21600)} - to_hours(6 * back) AS window_start, category, product_url,
        CAST(sum({EVENT_WEIGHT}) AS BIGINT) AS weight
    FROM {_DISTINCT_EVENTS} JOIN snapshot_deals ON id = deal_id, range(4) AS windows(back)
    WHERE category IS NOT NULL AND product_url <> '' AND {EVENT_WEIGHT} IS NOT NULL GROUP BY ALL)
SELECT window_start, category,
    CAST(row_number() OVER (PARTITION BY window_start, category ORDER BY weight DESC, product_url) AS INTEGER)
        AS rank_no,
    product_url, weight
FROM weights QUALIFY rank_no <= 5
"""

RECOMMENDATION_FEEDBACK = f"""
SELECT recommendation_id, r.user_id, r.deal_id, count(event_id) AS event_count,
    min(event_time) FILTER (event_type = 'click') AS first_click,
    min(event_time) FILTER (event_type = 'purchase') AS first_purchase
FROM recommended_deals r LEFT JOIN {_DISTINCT_EVENTS} e ON e.user_id = r.user_id AND e.deal_id = r.deal_id
    AND event_time >= recommendation_timestamp AND event_time < recommendation_timestamp + INTERVAL 24 HOUR
WHERE r.user_id IS NOT NULL AND r.deal_id IS NOT NULL AND recommendation_timestamp IS NOT NULL GROUP BY ALL
"""
