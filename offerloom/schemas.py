"""Schemas for the input tables and wire formats, with their sentinel values and constants."""

DEFAULT_USER = "default_user"  # shared by all anonymous users

# Placeholders for missing values in messages, snapshots and cleaned deals.
NOT_AVAILABLE = "N/A"
UNKNOWN_RETAILER = "Unknown"
UNKNOWN_PRODUCT = "Unknown Product"

# Maximum length of a published title and URL in code points, and maximum message size in bytes.
TITLE_LIMIT = 200
URL_LIMIT = 500
MESSAGE_LIMIT = 10 * 2**20

FEED_THRESHOLD = 20  # minimum discount percentage for a deal to appear on the home page

# Ordering columns for topic records; later records supersede earlier ones.
LOG_POSITION = ("msg_time", "msg_partition", "msg_offset")
RECORD_KEY = ("msg_partition", "msg_offset")

MESSAGE_SCHEMA = """
    deal_id string, user_id string, item string, retailer string, price double, discount string,
    timestamp string, url string"""

TABLE_SCHEMAS = {
    "retailer_profiles": """
        retailer string, run_order int, extract_mode string, search_prefix string, space_as string,
        base_key string, key_rank int, base_url string, button_label string,
        card_selectors array<string>, title_selectors array<string>, price_selectors array<string>,
        old_price_selectors array<string>, link_selectors array<string>, card_cap int, offer_cap int""",
    "scrape_runs": "run_id bigint, user_id string, product_query string, started_at timestamp",
    "listing_pages": """
        page_id bigint, run_id bigint, retailer string, final_url string, http_status int,
        fetched_at timestamp, html string""",
    "raw_offers": """
        offer_id bigint, run_id bigint, retailer string, item string, price string,
        original_price string, url string, discount string, scraped_at timestamp""",
    "deal_topic": """
        msg_offset bigint, msg_partition int, topic string, msg_time timestamp, msg_key binary,
        msg_value binary""",
    "deals": """
        deal_id string, user_id string, item string, retailer string, price double, discount string,
        url string, original_timestamp string, processed_timestamp timestamp""",
    "snapshot_files": "file_path string, written_at timestamp, body string",
    "snapshot_deals": """
        id string, retailer string, product_name string, price double, original_price double,
        discount_percentage string, product_url string, scraped_at string, currency string,
        category string""",
    "shoppers": """
        user_id string, full_name string, gender string, email string, saved_query string,
        preferred_categories array<string>, max_price double, signed_up_at timestamp""",
    "deal_events": """
        event_id bigint, user_id string, deal_id string, event_type string, event_time timestamp,
        received_at timestamp""",
    "search_requests": """
        request_id bigint, user_id string, query_text string, retailer string, category string,
        requested_at timestamp""",
    "recommended_deals": """
        recommendation_id string, user_id string, deal_id string, recommendation_score double,
        recommendation_timestamp timestamp""",
}
