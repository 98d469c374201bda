"""Reference SQL for the search URL job. SQL cannot parse HTML, so tests for the other scraping jobs parse the pages."""

SEARCH_URLS = """
SELECT run_id, retailer, coalesce(user_id, 'default_user') AS user_id,
    search_prefix || replace(coalesce(product_query, 'air fryer'), ' ', space_as) AS search_url
FROM scrape_runs, retailer_profiles
"""
