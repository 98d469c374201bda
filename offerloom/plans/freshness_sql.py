"""Brute-force reference SQL for the expected results of the price freshness jobs."""

from offerloom.plans.common_sql import SNAPSHOT, EVENT_WEIGHT

_AS_OF = "TIMESTAMPTZ '2026-04-27 00:00:00+00'"
_MICROS_PER_DAY = "86400e6"
_PRICE_INLIERS_CTE = """
well_read AS (
    SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY product_url) AS median FROM sightings
    QUALIFY price * 10 >= median AND price <= median * 10)"""

RESCRAPE_QUEUE = f"""
WITH {SNAPSHOT}, {_PRICE_INLIERS_CTE},
compared AS (
    SELECT *, price <> lag(price) OVER history AS changed, lead(id) OVER history IS NULL AS is_last
    FROM well_read WHERE scraped_at < {_AS_OF} WINDOW history AS (PARTITION BY product_url ORDER BY scraped_at, id)),
listings AS (
    SELECT product_url, max(retailer) FILTER (is_last) AS spelled, max(scraped_at) AS last_seen,
        count(*) FILTER (changed) AS price_changes,
        (epoch_us(max(scraped_at)) - epoch_us(min(scraped_at))) / {_MICROS_PER_DAY} AS days_watched,
        (epoch_us({_AS_OF}) - epoch_us(max(scraped_at))) / {_MICROS_PER_DAY} AS days_unseen
    FROM compared GROUP BY product_url),
owners AS (
    SELECT product_url, retailer,
        CASE WHEN starts_with(product_url, rtrim(base_url, '/') || '/') THEN 1 WHEN spelled = retailer THEN 2
            WHEN contains(lower(spelled), base_key) THEN 3 END AS rule
    FROM listings, retailer_profiles WHERE rule IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_url ORDER BY rule, key_rank) = 1),
visits AS (
    SELECT product_url, sum({EVENT_WEIGHT}) AS weight FROM (SELECT DISTINCT * FROM deal_events) JOIN typed ON id = deal_id
    WHERE user_id IS NOT NULL AND event_time >= {_AS_OF} - to_hours(14 * 24) AND event_time < {_AS_OF}
    GROUP BY ALL),
scored AS (
    SELECT retailer, product_url, last_seen, price_changes, CAST(coalesce(weight, 0) AS BIGINT) AS demand,
        1 - exp(-(price_changes + 1) / (days_watched + 14) * days_unseen) AS change_chance,
        change_chance * (demand + 1) AS priority
    FROM listings LEFT JOIN visits USING (product_url) LEFT JOIN owners USING (product_url))
SELECT retailer, row_number() OVER (PARTITION BY retailer ORDER BY priority DESC, product_url) AS queue_no,
    * EXCLUDE (retailer)
FROM scored
"""

WATCHED_PRICE_DROPS = f"""
WITH {SNAPSHOT},
touches AS (
    SELECT * FROM deal_events JOIN typed ON id = deal_id WHERE user_id <> 'default_user' AND {EVENT_WEIGHT} IS NOT NULL),
last_seen AS (
    SELECT user_id, product_url, price AS seen_price FROM touches WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, product_url ORDER BY event_time DESC, event_id DESC) = 1)
SELECT user_id, product_url, id AS deal_id, seen_price, price
FROM last_seen JOIN current_deals USING (product_url) JOIN shoppers USING (user_id)
ANTI JOIN (SELECT user_id, product_url FROM touches WHERE event_type = 'purchase') USING (user_id, product_url)
WHERE price * 100 <= seen_price * 90 AND price * 10 >= seen_price AND price <= coalesce(max_price, price)
"""

STALE_RECOMMENDATIONS = f"""
WITH {SNAPSHOT}, {_PRICE_INLIERS_CTE}
SELECT recommendation_id, user_id, deal_id, shown.price AS shown_price, known.id AS latest_deal_id,
    known.price AS latest_price
FROM recommended_deals JOIN well_read shown ON shown.id = deal_id
JOIN well_read known ON known.product_url = shown.product_url
    AND known.scraped_at > shown.scraped_at AND known.scraped_at <= recommendation_timestamp
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY recommendation_id ORDER BY known.scraped_at DESC, known.id DESC) = 1
    AND known.price > shown.price AND known.price <= shown.price * 10
"""
