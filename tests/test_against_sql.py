"""Compare each SQL-expressible job with DuckDB, on sample data and on edge cases processed as a large input."""

from bisect import bisect_left, bisect_right

import pytest

from offerloom.plans import (
    catalog,
    catalog_sql,
    freshness,
    freshness_sql,
    offers,
    offers_sql,
    scraping,
    scraping_sql,
    shoppers,
    shoppers_sql,
    storage,
    storage_sql,
    storefront,
    storefront_sql,
)
from offerloom.sources.tables import Table
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows, settings

EXPECTED = {
    scraping.search_urls: scraping_sql.SEARCH_URLS,
    offers.valid_offers: offers_sql.OFFER_VALIDITY,
    offers.price_parse: offers_sql.PLAIN_PRICES,
    offers.price_parse_grouped: offers_sql.GROUPED_PRICES,
    offers.discount_percent: offers_sql.COMPUTED_DISCOUNTS,
    offers.absolute_url: offers_sql.ABSOLUTE_URLS,
    offers.size_guard: offers_sql.SIZE_LIMITED_OFFERS,
    offers.export_snapshots: offers_sql.EXPORTED_DEALS,
    offers.publish_run_snapshots: offers_sql.RUN_SNAPSHOT_LIST,
    offers.run_summary_report: offers_sql.SUMMARY_LINES,
    storage.topic_replay: storage_sql.REPLAYED_RECORDS,
    storage.topic_rejects: storage_sql.INVALID_RECORDS,
    storage.topic_offset_gaps: storage_sql.OFFSET_GAPS,
    storage.store_bootstrap: storage_sql.STORE_DESCRIPTION,
    storage.keyed_upsert: storage_sql.UPSERT_CHANGES,
    storage.store_restore: storage_sql.RESTORED_STORE,
    storage.store_compaction: storage_sql.COMPACTION_BY_USER,
    storage.user_deals_lookup: storage_sql.DEALS_OF_DEFAULT_USER,
    storage.normalize_time: storage_sql.EVENT_TIMES,
    storage.clean_nulls: storage_sql.CLEAN_DEALS,
    storage.price_outliers: storage_sql.PRICE_OUTLIERS,
    storage.snapshot_store_reconcile: storage_sql.STORE_DIFFERENCES,
    storage.pseudonymize_users: storage_sql.ROWS_PER_TOKEN,
    storefront.snapshot_scan: storefront_sql.SCANNED_SNAPSHOTS,
    storefront.home_feed: storefront_sql.FEED_CARDS,
    storefront.stored_deal_feed: storefront_sql.STORED_FEED_CARDS,
    storefront.feed_by_retailer: storefront_sql.BUTTON_FEEDS,
    storefront.search_page: storefront_sql.SHOWCASE_RESULTS,
    storefront.retailer_facet: storefront_sql.RETAILER_OPTIONS,
    storefront.category_facet: storefront_sql.CATEGORY_OPTIONS,
    storefront.keyword_search: storefront_sql.FIRST_RESULT_PAGES,
    storefront.faceted_search: storefront_sql.SEARCH_HITS,
    storefront.top_search_terms: storefront_sql.FREQUENT_TERMS,
    catalog.current_catalog: catalog_sql.CURRENT_CATALOG,
    catalog.price_history: catalog_sql.PRICE_PERIODS,
    catalog.catalog_weekly_changes: catalog_sql.WEEKLY_CHANGES,
    catalog.price_index: catalog_sql.PRICE_INDEX,
    catalog.flash_sales: catalog_sql.FLASH_SALES,
    catalog.genuine_bargains: catalog_sql.BARGAIN_VERDICTS,
    catalog.discount_claim_audit: catalog_sql.FALSE_DISCOUNT_CLAIMS,
    catalog.discount_patterns: catalog_sql.DISCOUNT_CUBE,
    catalog.cross_retailer_best_price: catalog_sql.BEST_PRICES,
    catalog.product_clusters: catalog_sql.NAME_CLUSTERS,
    catalog.similar_titles: catalog_sql.SIMILAR_TITLES,
    shoppers.user_affinity: shoppers_sql.CATEGORY_AFFINITY,
    shoppers.recommend_deals: shoppers_sql.LISTS_BY_INTEREST,
    shoppers.cold_start: shoppers_sql.LISTS_BY_SAVED_QUERY,
    shoppers.preference_feed: shoppers_sql.LISTS_BY_PREFERENCES,
    shoppers.recommendation_refresh: shoppers_sql.REFRESHED_RECOMMENDATIONS,
    shoppers.user_recommendations_lookup: shoppers_sql.SERVING_LISTS,
    shoppers.recommend_accuracy: shoppers_sql.DAILY_ACCURACY,
    shoppers.recommend_backtest: shoppers_sql.BACKTEST_SCORES,
    shoppers.deal_funnel: shoppers_sql.DISCOUNT_FUNNEL,
    shoppers.search_conversion: shoppers_sql.ATTRIBUTED_SEARCHES,
    shoppers.also_viewed: shoppers_sql.AUDIENCE_NEIGHBOURS,
    shoppers.listing_rank: shoppers_sql.LISTING_RANKS,
    freshness.rescrape_queue: freshness_sql.RESCRAPE_QUEUE,
    freshness.watched_price_drops: freshness_sql.WATCHED_PRICE_DROPS,
    freshness.stale_recommendations: freshness_sql.STALE_RECOMMENDATIONS,
}
OPTIONS = {offers.size_guard: {"limit": 1_000}}


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data, job):
    expected = data.sql(EXPECTED[job])
    assert expected
    result_df = job(spark, data.folder, **OPTIONS.get(job, {}))
    assert not any(
        join in get_physical_plan(result_df)
        for join in ("CartesianProduct", "BroadcastNestedLoopJoin")
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("job", "sql", "key", "quantiles", "rank_error"),
    [
        (
            catalog.approx_price_quantiles,
            catalog_sql.PRICE_RANGES,
            ["category", "retailer"],
            {"p10": 0.1, "p50": 0.5, "p90": 0.9},
            0.01,
        ),
        (
            storage.ingest_latency,
            storage_sql.DAILY_LATENCIES,
            ["store_day"],
            {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
            0.002,
        ),
    ],
    ids=["prices", "latencies"],
)
def test_approx_quantiles_are_within_rank_error(
    spark, data, job, sql, key, quantiles, rank_error
):
    actual = collect_rows(job(spark, data.folder))
    expected = data.sql(sql)
    values_by_key = {
        tuple(row[column] for column in key): row.pop("sorted_values") or []
        for row in expected
    }
    assert_same_rows(actual, expected, ignoring=tuple(quantiles))
    for row in actual:
        values = values_by_key[tuple(row[column] for column in key)]
        for column, quantile in quantiles.items():
            if not values:
                assert row[column] is None
                continue
            ranks = range(
                bisect_left(values, row[column]) + 1,
                bisect_right(values, row[column]) + 1,
            )
            assert any(
                abs(rank - quantile * len(values)) <= rank_error * len(values) + 1
                for rank in ranks
            )


def test_approx_reach_is_close_to_exact_counts(spark, data):
    estimates = {
        (row["category"], row["event_day"]): row
        for row in collect_rows(shoppers.approx_reach(spark, data.folder))
    }
    exact_counts = data.sql(shoppers_sql.EXACT_REACH)
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        for column in ("daily_users", "weekly_users"):
            assert estimates[row["category"], row["event_day"]][
                column
            ] == pytest.approx(row[column], rel=0.03)


def test_retailer_feed_optionally_matches_profile_name(spark, awkward):
    feed_df = storefront.feed_by_retailer(
        spark, awkward.folder, match_profile_name=True
    )
    assert {
        row["site"] for row in collect_rows(feed_df) if row["button_label"] == "Qvolt"
    } == {"Qvolt", "Q.VOLT"}


def test_search_does_not_filter_facet_options(spark, awkward, tmp_path):
    result_df = storefront.search_page(
        spark, awkward.folder, tmp_path, query="100%", retailer="Sahlora"
    )
    expected = awkward.sql(
        """
        SELECT id FROM snapshot_deals WHERE retailer = 'Sahlora'
            AND (contains(product_name, '100%') OR discount_percentage = '100%' AND category IS NOT NULL)"""
    )
    assert_same_rows(result_df.select("id"), expected)
    assert_same_rows(
        Table(spark, f"{tmp_path}/retailers").read(),
        awkward.sql(storefront_sql.RETAILER_OPTIONS),
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/categories").read(),
        awkward.sql(storefront_sql.CATEGORY_OPTIONS),
    )


def test_search_filters_are_pushed_down_to_scan(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            storefront.search_page(
                spark, sample.folder, query="a", retailer="Sahlora", category="fan"
            )
        )
    assert "EqualTo(retailer,Sahlora)" in plan and "EqualTo(category,fan)" in plan


def test_size_guard_keeps_all_offers_by_default(spark, awkward):
    assert {
        row["outcome"] for row in collect_rows(offers.size_guard(spark, awkward.folder))
    } == {"kept"}


def test_quarantine_preserves_raw_bytes_of_invalid_records(spark, awkward, tmp_path):
    storage.topic_rejects(spark, awkward.folder, tmp_path)
    expected = awkward.sql(
        f"""
        SELECT DISTINCT msg_partition, msg_offset, msg_key, msg_value, reason
        FROM deal_topic JOIN ({storage_sql.INVALID_RECORDS}) USING (msg_partition, msg_offset)"""
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/quarantine").read().select(*expected[0]), expected
    )


def test_home_feed_reports_unreadable_files(spark, awkward, tmp_path):
    storefront.home_feed(spark, awkward.folder, tmp_path)
    expected = awkward.sql(
        f"SELECT file_path FROM ({storefront_sql.SCANNED_SNAPSHOTS}) WHERE position = -1"
    )
    assert expected
    assert_same_rows(Table(spark, f"{tmp_path}/unreadable_files").read(), expected)
