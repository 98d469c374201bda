"""Reference SQL for the expected results of the home and search page jobs."""

from offerloom.plans.common_sql import (
    SNAPSHOT,
    parse_iso_time,
    json_number,
    parse_percent,
    words,
)

_DESCRIPTION = "replace(category, '_', ' ') || coalesce(' • ' || pct || '% off', '')"
# printf rounds ties to even, and only multiples of 0.125 can be exact half-cent ties in floating point.
_PRICE_LABEL = "printf('%.2f', CASE WHEN price % 0.125 = 0 THEN round(price, 2) ELSE price END) || ' ' || currency"

ELEMENTS = rf"""
bodies AS MATERIALIZED (
    SELECT file_path, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\[') THEN body END AS body
    FROM snapshot_files),
files AS (
    SELECT file_path, json_extract(body, '$[*]') AS docs FROM bodies
    WHERE list_has_all(['OBJECT'], json_type(body, '$[*]'))),
elements AS (
    SELECT file_path, CAST(place - 1 AS INTEGER) AS position, doc ->> '$.id' AS id, doc ->> '$.retailer' AS retailer,
        doc ->> '$.product_name' AS product_name, {json_number("doc", "price")} AS price,
        {json_number("doc", "original_price")} AS original_price, doc ->> '$.discount_percentage'
            AS discount_percentage,
        {parse_percent("discount_percentage")} AS pct, doc ->> '$.product_url' AS product_url,
        doc ->> '$.scraped_at' AS scraped_at, doc ->> '$.currency' AS currency, doc ->> '$.category' AS category
    FROM (SELECT file_path, unnest(docs) AS doc, generate_subscripts(docs, 1) AS place FROM files))"""

_CARDS = f"""
cards AS (
    SELECT *, {_DESCRIPTION} AS description, lower(coalesce(product_name, '')) AS name_text,
        lower(coalesce(description, '')) AS description_text
    FROM typed)"""
_HAS_KEYWORD = "(contains(name_text, keyword) OR contains(description_text, keyword))"

SCANNED_SNAPSHOTS = f"""
WITH {ELEMENTS}
FROM elements UNION ALL BY NAME SELECT file_path, -1 AS position FROM snapshot_files ANTI JOIN files USING (file_path)
"""

FEED_CARDS = f"""
WITH {ELEMENTS}
SELECT file_path, position, product_name AS name, {_DESCRIPTION} AS description, {_PRICE_LABEL} AS price_label,
    retailer AS site, product_url AS link, lower(retailer) AS retailer_key
FROM elements WHERE pct >= 20
"""

STORED_FEED_CARDS = f"""
WITH {SNAPSHOT},
newest AS (
    SELECT *, {parse_percent("discount")} AS pct, 'EGP' AS currency FROM deals WHERE url <> ''
    QUALIFY row_number() OVER (PARTITION BY url
        ORDER BY coalesce({parse_iso_time("original_timestamp")}, processed_timestamp) DESC, deal_id DESC) = 1),
categories AS (
    SELECT product_url AS url, last(category ORDER BY scraped_at, id) AS category FROM typed
    WHERE category IS NOT NULL GROUP BY ALL)
SELECT deal_id, item AS name, {_DESCRIPTION} AS description, {_PRICE_LABEL} AS price_label, retailer AS site,
    url AS link, lower(retailer) AS retailer_key
FROM newest LEFT JOIN categories USING (url) WHERE pct >= 20
"""

BUTTON_FEEDS = f"""
WITH {SNAPSHOT}
SELECT button_label, id, row_number() OVER (PARTITION BY button_label ORDER BY scraped_at, id) AS feed_no,
    product_name AS name, d.retailer AS site, price, pct, product_url AS link
FROM typed d JOIN retailer_profiles ON lower(button_label) = lower(d.retailer) WHERE pct >= 20
"""

SHOWCASE_RESULTS = f"""
WITH {SNAPSHOT}, {_CARDS},
searches(search_no, keyword, shop, kind)
    AS (VALUES (1, '', '', ''), (2, 'fryer', '', ''), (3, '0% off', 'Sahlora', 'air_fryer'))
SELECT search_no, id, product_name AS name, description, {_PRICE_LABEL} AS price_label, retailer AS site, category,
    product_url AS link
FROM cards JOIN searches ON {_HAS_KEYWORD} AND shop IN ('', retailer) AND kind IN ('', category)
"""

_DEALS_IN_SCRAPE_ORDER = (
    "(SELECT *, row_number() OVER (ORDER BY scraped_at, id) AS turn FROM typed)"
)
_OPTION_NO = "CAST(row_number() OVER (ORDER BY min(turn)) AS INTEGER) AS option_no"

RETAILER_OPTIONS = f"""
WITH {SNAPSHOT}
SELECT {_OPTION_NO}, retailer, count(*) AS deal_count FROM {_DEALS_IN_SCRAPE_ORDER} GROUP BY retailer
"""

CATEGORY_OPTIONS = f"""
WITH {SNAPSHOT}
SELECT {_OPTION_NO}, category,
    array_to_string([upper(piece[:1]) || piece[2:] FOR piece IN string_split(category, '_')], ' ') AS label,
    count(*) AS deal_count
FROM {_DEALS_IN_SCRAPE_ORDER} GROUP BY category
"""

FIRST_RESULT_PAGES = f"""
WITH {SNAPSHOT}, {_CARDS}
SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY scraped_at, id) AS INTEGER) AS result_no, id,
    product_name
FROM (SELECT DISTINCT lower(coalesce(query_text, '')) AS keyword FROM search_requests) JOIN cards ON {_HAS_KEYWORD}
QUALIFY result_no <= 20
"""

SEARCH_HITS = f"""
WITH {SNAPSHOT}, {_CARDS},
requests AS (
    SELECT DISTINCT request_id, lower(coalesce(query_text, '')) AS keyword, coalesce(retailer, '') AS shop,
        coalesce(category, '') AS kind
    FROM search_requests)
SELECT request_id, count(id) AS hit_count, min(price) FILTER (price > 0) AS lowest_price
FROM requests LEFT JOIN cards ON {_HAS_KEYWORD} AND shop IN ('', retailer) AND kind IN ('', category)
GROUP BY ALL
"""

FREQUENT_TERMS = f"""
WITH requests AS (SELECT DISTINCT request_id, {words("query_text")} AS words FROM search_requests WHERE len(words) > 0)
SELECT term, count(*) AS request_count FROM (SELECT unnest(words) AS term FROM requests)
GROUP BY ALL HAVING count(*) * 200 >= (SELECT count(*) FROM requests)
"""

TERM_CORRECTIONS = rf"""
WITH {SNAPSHOT},
vocabulary AS (
    SELECT word, count(*) AS listing_count
    FROM (SELECT unnest({words("concat_ws(' ', product_name, category)")}) AS word FROM current_deals) GROUP BY ALL),
terms AS (
    SELECT term, count(DISTINCT request_id) AS request_count
    FROM (SELECT request_id, unnest({words("query_text")}) AS term FROM search_requests)
    WHERE regexp_full_match(term, '\pL+') AND NOT EXISTS (FROM vocabulary WHERE contains(word, term))
    GROUP BY ALL)
SELECT term, request_count, word AS correction, listing_count
FROM (SELECT *, unnest(range(length(term) + 1)) AS n FROM terms) JOIN vocabulary ON left(term, n) = left(word, n)
WHERE substr(term, n + 2) IN (substr(word, n + 1), substr(word, n + 2))
    OR substr(term, n + 1) IN (
        substr(word, n + 2), substr(word, n + 2, 1) || substr(word, n + 1, 1) || substr(word, n + 3))
QUALIFY row_number() OVER (PARTITION BY term ORDER BY listing_count DESC, word) = 1
"""
