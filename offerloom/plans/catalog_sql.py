"""Reference SQL for the expected results of the catalog jobs."""

from offerloom.plans.common_sql import SNAPSHOT, strip_whitespace, utc_day, words

_HISTORY_WINDOW = "history AS (PARTITION BY product_url ORDER BY scraped_at, id)"

CURRENT_CATALOG = f"""
WITH {SNAPSHOT},
totals AS (
    SELECT product_url, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS sightings,
        min(price) FILTER (price > 0) AS lowest_price
    FROM typed GROUP BY ALL)
SELECT product_url, id, retailer, product_name, category, price, pct, first_seen, last_seen, sightings, lowest_price
FROM current_deals JOIN totals USING (product_url)
"""

PRICE_PERIODS = f"""
WITH {SNAPSHOT},
starts AS (
    SELECT *, lag(price) OVER history AS previous_price, row_number() OVER history AS turn,
        count(*) OVER (PARTITION BY product_url) AS turns
    FROM sightings WINDOW {_HISTORY_WINDOW} QUALIFY price IS DISTINCT FROM previous_price)
SELECT product_url, CAST(row_number() OVER history AS INTEGER) AS period_no, price, previous_price,
    scraped_at AS valid_from, lead(scraped_at) OVER history AS valid_to,
    coalesce(lead(turn) OVER history, turns + 1) - turn AS sightings
FROM starts WINDOW {_HISTORY_WINDOW}
"""

_WEEKS = f"""
weeks AS (
    SELECT product_url, CAST(date_trunc('week', {utc_day("scraped_at")}) AS DATE) AS week_start, price, retailer,
        category
    FROM sightings
    QUALIFY row_number() OVER (PARTITION BY product_url, week_start ORDER BY scraped_at DESC, id DESC) = 1),
weeks_before AS (SELECT product_url, week_start + 7 AS week_start, price AS old_price FROM weeks)"""

PRICE_INDEX = f"""
WITH {SNAPSHOT}, {_WEEKS},
steps AS (
    SELECT retailer, category, week_start, count(*) AS matched_listings, geomean(price / old_price) AS weekly_factor
    FROM weeks JOIN weeks_before USING (product_url, week_start)
    WHERE price * 10 >= old_price AND price <= old_price * 10
    GROUP BY retailer, category, week_start)
SELECT *, 100 * product(weekly_factor) OVER (PARTITION BY retailer, category ORDER BY week_start) AS price_index
FROM steps
"""

WEEKLY_CHANGES = f"""
WITH {SNAPSHOT}, {_WEEKS}
SELECT week_start, product_url,
    CASE WHEN old_price IS NULL THEN 'new' WHEN price IS NULL THEN 'gone' WHEN price < old_price THEN 'cheaper'
        ELSE 'dearer' END AS change_kind,
    old_price, price AS new_price
FROM weeks FULL JOIN weeks_before USING (product_url, week_start)
WHERE price IS DISTINCT FROM old_price
    AND week_start > (SELECT min(week_start) FROM weeks) AND week_start <= (SELECT max(week_start) FROM weeks)
"""

FLASH_SALES = f"""
WITH {SNAPSHOT},
marked AS (
    SELECT *, count(*) FILTER (coalesce(pct, 0) < 40) OVER history AS calm_before,
        coalesce(lead(scraped_at) OVER history, TIMESTAMPTZ '9999-01-01 00:00:00+00') AS next_seen
    FROM sightings WINDOW {_HISTORY_WINDOW})
SELECT first(id ORDER BY scraped_at, id) AS first_id, product_url, min(scraped_at) AS started_at,
    max(next_seen) AS ended_at, count(*) AS sightings, max(pct) AS max_pct, min(price) AS lowest_price
FROM marked WHERE pct >= 40 AND calm_before > 0
GROUP BY product_url, calm_before HAVING ended_at <= started_at + INTERVAL 24 HOUR
"""

BARGAIN_VERDICTS = f"""
WITH {SNAPSHOT},
dated AS (SELECT *, {utc_day("scraped_at")} AS seen_on FROM sightings),
closings AS (
    FROM dated QUALIFY row_number() OVER (PARTITION BY product_url, seen_on ORDER BY scraped_at DESC, id DESC) = 1)
SELECT d.id, d.product_url, d.price, d.pct, CAST(count(c.id) AS INTEGER) AS days_known,
    CASE WHEN days_known >= 3 THEN quantile_disc(c.price, 0.5) END AS usual_price,
    CASE WHEN usual_price IS NULL THEN 'unknown' WHEN d.price * 10 <= usual_price * 9 THEN 'genuine' ELSE 'doubtful' END
        AS verdict
FROM dated d LEFT JOIN closings c ON c.product_url = d.product_url AND d.seen_on - c.seen_on BETWEEN 1 AND 30
WHERE d.pct >= 20 GROUP BY 1, 2, 3, 4
"""

FALSE_DISCOUNT_CLAIMS = f"""
WITH {SNAPSHOT}
SELECT id, retailer, price, original_price, pct,
    CAST(trunc(greatest((original_price - price) / original_price * 100, 0)) AS INTEGER) AS computed_pct,
    pct - computed_pct AS excess
FROM (FROM typed WHERE price > 0 AND original_price > 0) WHERE abs(excess) > 1
"""

DISCOUNT_CUBE = f"""
WITH {SNAPSHOT}
SELECT ['both', 'retailer', 'category', 'all'][grouping(retailer, category) + 1] AS grain, retailer, category,
    count(*) AS deal_count, count(*) FILTER (pct > 0) AS discounted_count, count(*) FILTER (pct >= 20) AS feed_count,
    count(DISTINCT nullif(product_url, '')) AS listing_count, avg(pct) FILTER (pct > 0) AS mean_pct,
    max(pct) FILTER (pct > 0) AS max_pct, avg(price) FILTER (price > 0) AS mean_price
FROM typed GROUP BY CUBE (retailer, category)
"""

# Returns each group's sorted prices instead of the three approximate quantiles.
PRICE_RANGES = """
SELECT category, retailer, count(*) AS deal_count, min(price) AS min_price, max(price) AS max_price,
    list(price ORDER BY price) AS sorted_values
FROM snapshot_deals WHERE price > 0 GROUP BY ALL
"""

BEST_PRICES = f"""
WITH {SNAPSHOT}
SELECT array_to_string({words("product_name")}, ' ') AS product_key,
    CAST(count(DISTINCT {strip_whitespace("lower(retailer)")}) AS INTEGER) AS retailer_count,
    first(id ORDER BY price, id) AS best_id, first(retailer ORDER BY price, id) AS best_retailer,
    min(price) AS best_price, max(price) AS highest_price
FROM current_deals WHERE price > 0 AND retailer IS NOT NULL AND product_key <> ''
GROUP BY product_key HAVING retailer_count >= 2
"""

NAME_CLUSTERS = f"""
WITH RECURSIVE
names AS (SELECT DISTINCT product_url, {words("product_name")} AS words FROM snapshot_deals WHERE product_url <> ''),
links AS (SELECT a.product_url AS one, b.product_url AS other FROM names a JOIN names b USING (words)
    WHERE len(words) > 0),
reach(product_url, reached) AS (
    SELECT product_url, product_url FROM names UNION SELECT product_url, other FROM reach JOIN links ON one = reached)
SELECT product_url, min(reached) AS cluster_url, count(*) AS cluster_size FROM reach GROUP BY ALL
"""

SIMILAR_TITLES = f"""
WITH {SNAPSHOT},
names AS (SELECT product_url, retailer, {words("product_name")} AS words FROM current_deals WHERE len(words) > 0),
compared AS (
    SELECT a.product_url AS url_a, b.product_url AS url_b, len(list_intersect(a.words, b.words)) AS shared,
        len(a.words) + len(b.words) AS summed
    FROM names a JOIN names b ON a.product_url < b.product_url AND a.retailer <> b.retailer)
SELECT url_a, url_b, shared / (summed - shared) AS similarity FROM compared WHERE shared * 10 >= (summed - shared) * 7
"""
