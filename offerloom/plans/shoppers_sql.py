"""Brute-force reference SQL for the expected results of the browsing and recommendation jobs."""

from offerloom.plans.common_sql import (
    CUTOFF,
    SNAPSHOT,
    EVENT_WEIGHT,
    affinity,
    utc_day,
    words,
)


def _interest_lists_sql(deals_table: str = "current_deals") -> str:
    return f"""
lists AS (
    SELECT t.user_id,
        CAST(row_number() OVER (
            PARTITION BY t.user_id ORDER BY 100 * coalesce(weight, 0) + coalesce(pct, 0) * total DESC, id) AS INTEGER)
            AS rank_no,
        id AS deal_id, coalesce(weight, 0) / total / 2 + coalesce(pct, 0) / 200 AS recommendation_score
    FROM totals t JOIN {deals_table} d ON price > 0
    LEFT JOIN affinity a ON a.user_id = t.user_id AND a.category = d.category
    QUALIFY rank_no <= 10)"""


_COLD_START_LISTS = f"""
overlaps_found AS (
    SELECT user_id, id AS deal_id, coalesce(pct, 0) AS pct, CAST(len(list_intersect(wanted, words)) AS INTEGER)
        AS shared_words
    FROM (SELECT user_id, {words("saved_query")} AS wanted FROM shoppers ANTI JOIN totals USING (user_id)),
        (SELECT *, {words("product_name")} AS words FROM current_deals WHERE price > 0)),
cold_lists AS (
    SELECT user_id,
        CAST(row_number() OVER (PARTITION BY user_id ORDER BY shared_words DESC, pct DESC, deal_id) AS INTEGER)
            AS rank_no,
        deal_id, shared_words, pct
    FROM overlaps_found QUALIFY rank_no <= 10)"""

CATEGORY_AFFINITY = f"""
WITH {SNAPSHOT}, {affinity()}
SELECT user_id, category, weight, weight / total AS affinity FROM affinity JOIN totals USING (user_id)
"""

LISTS_BY_INTEREST = f"WITH {SNAPSHOT}, {affinity()}, {_interest_lists_sql()} FROM lists"

LISTS_BY_SAVED_QUERY = (
    f"WITH {SNAPSHOT}, {affinity()}, {_COLD_START_LISTS} FROM cold_lists"
)

LISTS_BY_PREFERENCES = f"""
WITH {SNAPSHOT}
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY pct DESC, price, id) AS INTEGER) AS rank_no,
    id AS deal_id, category, price, pct
FROM shoppers JOIN current_deals ON price <= coalesce(max_price, price)
    AND (coalesce(list_count(preferred_categories), 0) = 0 OR list_contains(preferred_categories, category))
WHERE pct >= 20 AND price > 0 QUALIFY rank_no <= 10
"""

REFRESHED_RECOMMENDATIONS = f"""
WITH {SNAPSHOT}, {affinity()}, {_interest_lists_sql()}, {_COLD_START_LISTS},
fresh AS (
    SELECT user_id, deal_id, recommendation_score AS score FROM lists
    UNION ALL SELECT user_id, deal_id, pct / 200 FROM cold_lists)
SELECT coalesce(recommendation_id, user_id || ':' || deal_id) AS recommendation_id, user_id, deal_id,
    coalesce(score, recommendation_score) AS recommendation_score,
    CASE WHEN score IS NULL THEN recommendation_timestamp ELSE TIMESTAMPTZ '2026-04-27 00:00:00+00' END
        AS recommendation_timestamp
FROM recommended_deals FULL JOIN fresh USING (user_id, deal_id)
"""

SERVING_LISTS = """
WITH newest AS (
    FROM recommended_deals WHERE user_id IS NOT NULL AND deal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, deal_id ORDER BY recommendation_timestamp DESC NULLS LAST, recommendation_id DESC) = 1)
SELECT r.user_id, r.deal_id,
    row_number() OVER (PARTITION BY r.user_id ORDER BY recommendation_score DESC NULLS LAST, r.deal_id) AS rank_no,
    recommendation_id, recommendation_score, d.deal_id IS NOT NULL AS deal_found, item, retailer, price, discount, url
FROM newest r LEFT JOIN deals d ON d.deal_id = r.deal_id
"""

DAILY_ACCURACY = f"""
WITH shown AS (
    SELECT DISTINCT user_id, deal_id, recommendation_timestamp AS shown_at FROM recommended_deals
    WHERE user_id IS NOT NULL AND deal_id IS NOT NULL AND shown_at IS NOT NULL),
lists AS (
    SELECT user_id, shown_at, count(*) AS listed, count(*) FILTER (EXISTS (
        FROM deal_events e WHERE e.user_id = s.user_id AND e.deal_id = s.deal_id AND event_type IN ('click', 'purchase')
            AND event_time >= shown_at AND event_time < shown_at + INTERVAL 168 HOUR)) AS hits
    FROM shown s GROUP BY user_id, shown_at)
SELECT {utc_day("shown_at")} AS list_day, count(*) AS list_count, CAST(sum(listed) AS BIGINT) AS deal_count,
    CAST(sum(hits) AS BIGINT) AS hit_count, sum(hits) / sum(listed) AS list_precision, avg(sign(hits)) AS hit_rate
FROM lists GROUP BY ALL
"""

BACKTEST_SCORES = f"""
WITH {SNAPSHOT},
past_events AS (FROM deal_events WHERE event_time < {CUTOFF}),
past_deals AS (FROM typed WHERE scraped_at < {CUTOFF}),
past_current AS (
    FROM past_deals WHERE product_url <> ''
    QUALIFY row_number() OVER (PARTITION BY product_url ORDER BY scraped_at DESC, id DESC) = 1),
{affinity("past_events", "past_deals")}, {_interest_lists_sql("past_current")},
relevant AS (
    SELECT DISTINCT user_id, product_url FROM deal_events JOIN typed ON id = deal_id SEMI JOIN lists USING (user_id)
    WHERE event_time >= {CUTOFF} AND {EVENT_WEIGHT} IS NOT NULL AND product_url <> '')
SELECT user_id, count(*) AS relevant_count, CAST(count(rank_no) AS INTEGER) AS hit_count,
    count(rank_no) / 10 AS precision_at_10, count(rank_no) / count(*) AS recall_at_10, min(rank_no) AS first_hit_rank
FROM relevant LEFT JOIN (SELECT user_id, product_url, rank_no FROM lists JOIN typed ON id = deal_id)
    USING (user_id, product_url)
GROUP BY ALL
"""

DISCOUNT_FUNNEL = f"""
WITH {SNAPSHOT},
views AS (
    SELECT user_id, deal_id, min(event_time) AS viewed_at FROM deal_events
    WHERE event_type = 'view' AND user_id IS NOT NULL GROUP BY ALL),
clicks AS (
    SELECT user_id, deal_id, min(event_time) AS clicked_at FROM views JOIN deal_events USING (user_id, deal_id)
    WHERE event_type = 'click' AND event_time >= viewed_at GROUP BY ALL),
purchases AS (
    SELECT user_id, deal_id, min(event_time) AS bought_at FROM clicks JOIN deal_events USING (user_id, deal_id)
    WHERE event_type = 'purchase' AND event_time >= clicked_at GROUP BY ALL)
SELECT retailer, CASE WHEN pct >= 40 THEN 'deep' WHEN pct >= 20 THEN 'feed' WHEN pct > 0 THEN 'low' ELSE 'none' END
    AS band,
    count(*) AS viewed, count(clicked_at) AS clicked, count(bought_at) AS purchased, count(bought_at) / count(*)
        AS conversion
FROM views LEFT JOIN clicks USING (user_id, deal_id)
LEFT JOIN purchases USING (user_id, deal_id) JOIN typed ON id = deal_id
GROUP BY ALL
"""

ATTRIBUTED_SEARCHES = """
SELECT event_id, e.user_id, e.deal_id, request_id, query_text, price
FROM deal_events e
LEFT JOIN search_requests r ON r.user_id = e.user_id AND requested_at BETWEEN event_time - INTERVAL 60 MINUTE
    AND event_time
LEFT JOIN deals d ON d.deal_id = e.deal_id
WHERE event_type = 'purchase' AND e.user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY requested_at DESC, request_id DESC) = 1
"""

AUDIENCE_NEIGHBOURS = f"""
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY product_url) AS audience
    FROM (SELECT DISTINCT user_id, product_url FROM deal_events JOIN snapshot_deals ON id = deal_id
        WHERE user_id <> 'default_user' AND product_url <> '' AND {EVENT_WEIGHT} IS NOT NULL)),
pairs AS (
    SELECT a.product_url, b.product_url AS other_url, count(*) AS shared_users,
        count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.product_url <> b.product_url
    GROUP BY a.product_url, b.product_url, a.audience, b.audience HAVING count(*) >= 2)
SELECT product_url,
    CAST(row_number() OVER (PARTITION BY product_url ORDER BY similarity DESC, other_url) AS INTEGER) AS rank_no,
    other_url, shared_users, similarity
FROM pairs QUALIFY rank_no <= 5
"""

LISTING_RANKS = """
WITH RECURSIVE
views AS (
    SELECT product_url, event_time, lag(product_url) OVER trail AS source, lag(event_time) OVER trail AS left_at
    FROM (SELECT DISTINCT * FROM deal_events) JOIN snapshot_deals ON id = deal_id
    WHERE event_type = 'view' AND user_id <> 'default_user' AND product_url <> ''
    WINDOW trail AS (PARTITION BY user_id ORDER BY event_time, event_id)),
links AS MATERIALIZED (
    SELECT source, product_url AS target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share FROM views
    WHERE source <> product_url AND event_time <= left_at + INTERVAL 30 MINUTE GROUP BY source, product_url),
ranks(step, product_url, is_dead_end, score) AS (
    SELECT 0, product_url, product_url NOT IN (SELECT source FROM links), 1 / count(*) OVER () FROM views
    GROUP BY product_url
    UNION ALL
    SELECT step + 1, product_url, is_dead_end,
        (0.15 + 0.85 * sum(score * CAST(is_dead_end AS INTEGER)) OVER ()) / count(*) OVER ()
            + 0.85 * coalesce(inflow, 0)
    FROM ranks LEFT JOIN (
        SELECT target, sum(share * score) AS inflow FROM links JOIN ranks ON product_url = source GROUP BY target
    ) ON target = product_url
    WHERE step < 20)
SELECT product_url, score FROM ranks WHERE step = 20
"""

EXACT_REACH = f"""
WITH visits AS (
    SELECT DISTINCT category, {utc_day("event_time")} AS seen_on, user_id
    FROM deal_events JOIN snapshot_deals ON id = deal_id
    WHERE user_id IS NOT NULL AND category IS NOT NULL)
SELECT category, event_day, count(DISTINCT user_id) FILTER (seen_on = event_day) AS daily_users,
    count(DISTINCT user_id) AS weekly_users
FROM (SELECT DISTINCT category, seen_on AS event_day FROM visits) JOIN visits USING (category)
WHERE event_day - seen_on BETWEEN 0 AND 6 GROUP BY ALL
"""
