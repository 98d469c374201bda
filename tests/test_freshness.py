"""Test the price change jobs on datasets small enough to verify by hand."""

from datetime import timedelta

import pytest

from offerloom.plans.catalog import price_index
from offerloom.plans.freshness import (
    rescrape_queue,
    stale_recommendations,
    watched_price_drops,
)
from tests.awkward import CUT, PROFILES
from tests.helpers import write_rows


def sightings(url: str, prices_by_day: dict[int, float]) -> list[dict]:
    return [
        {
            "id": f"{url}{day}",
            "product_url": url,
            "price": price,
            "scraped_at": (CUT + timedelta(day)).isoformat(),
        }
        for day, price in prices_by_day.items()
    ]


def make_events(*interactions: tuple[str, str, str]) -> list[dict]:
    return [
        {
            "event_id": event_id,
            "user_id": user,
            "deal_id": deal,
            "event_type": event_type,
            "event_time": CUT + timedelta(1),
        }
        for event_id, (user, deal, event_type) in enumerate(interactions)
    ]


def test_browsed_and_volatile_listings_are_scraped_first(spark, tmp_path):
    stable = {0: 9.0, 1: 9.0, 2: 9.0}
    volatile = {0: 9.0, 1: 8.0, 2: 9.0}
    recently_scraped = {11: 9.0, 13: 9.0}
    histories = {
        "steady": stable,
        "browsed": stable,
        "restless": volatile,
        "just seen": recently_scraped,
    }
    write_rows(
        tmp_path,
        "snapshot_deals",
        [row for history in histories.items() for row in sightings(*history)],
    )
    write_rows(tmp_path, "deal_events", make_events(("ann", "browsed0", "click")))
    write_rows(tmp_path, "retailer_profiles", PROFILES)
    queue_df = rescrape_queue(spark, str(tmp_path)).orderBy("queue_no")
    assert [row.product_url for row in queue_df.collect()] == [
        "browsed",
        "restless",
        "steady",
        "just seen",
    ]


def test_rescrape_queue_normalizes_retailer_names_and_ignores_misparsed_prices(
    spark, tmp_path
):
    raw_retailer_by_url = {
        "https://2.example/a": None,
        "https://2.example/b": "Qvolt",
        "/c": "SAHLORA ",
        "/d": "Q.VOLT",
        "/e": "?",
    }
    prices = {0: 1_450.0, 1: 1.45, 2: 1_450.0}
    deals = [
        deal | {"retailer": name}
        for url, name in raw_retailer_by_url.items()
        for deal in sightings(url, prices)
    ]
    for name, rows in {
        "snapshot_deals": deals,
        "deal_events": [],
        "retailer_profiles": PROFILES,
    }.items():
        write_rows(tmp_path, name, rows)
    queue = rescrape_queue(spark, str(tmp_path)).collect()
    assert {row.product_url: row.retailer for row in queue} == dict(
        zip(raw_retailer_by_url, [*["Sahlora"] * 3, "Q.VOLT", None])
    )
    assert {row.price_changes for row in queue} == {0}


def test_stale_recommendations_ignores_misparsed_prices(spark, tmp_path):
    histories = {
        "glued": {0: 90.0, 1: 90_120.0},
        "cut": {0: 1.45, 1: 1_450.0},
        "risen": {0: 90.0, 1: 99.0, 2: 0.09},
    }
    write_rows(
        tmp_path,
        "snapshot_deals",
        [row for history in histories.items() for row in sightings(*history)],
    )
    base_row = {"user_id": "ann", "recommendation_timestamp": CUT + timedelta(3)}
    write_rows(
        tmp_path,
        "recommended_deals",
        [
            base_row | {"recommendation_id": url, "deal_id": f"{url}0"}
            for url in histories
        ],
    )
    assert stale_recommendations(spark, str(tmp_path)).select(
        "recommendation_id", "latest_price"
    ).collect() == [("risen", 99.0)]


def test_shopper_is_notified_once_per_price_drop(spark, tmp_path):
    budgets = {"ann": None, "buyer": None, "thrifty": 75.0}
    write_rows(
        tmp_path,
        "shoppers",
        [{"user_id": user, "max_price": budget} for user, budget in budgets.items()],
    )
    views = [(user, "fan0", "view") for user in budgets]
    write_rows(
        tmp_path, "deal_events", make_events(*views, ("buyer", "fan0", "purchase"))
    )

    def process_batch(prices_by_day: dict[int, float]) -> list[tuple]:
        write_rows(tmp_path, "snapshot_deals", sightings("fan", prices_by_day))
        notifications_df = watched_price_drops(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        return sorted(notifications_df.select("user_id", "price").collect())

    assert process_batch({0: 100.0, 2: 80.0}) == [("ann", 80.0)]
    assert process_batch({3: 80.0}) == [("ann", 80.0)]
    assert process_batch({4: 70.0}) == [("ann", 70.0), ("ann", 80.0), ("thrifty", 70.0)]


def test_price_index_ignores_new_listings_and_misparsed_prices(spark, tmp_path):
    histories = {
        "a": {0: 100.0, 7: 400.0, 14: 200.0},
        "b": {0: 50.0, 7: 50.0, 14: 0.05},
        "new": {14: 9_000.0},
    }
    write_rows(
        tmp_path,
        "snapshot_deals",
        [row for history in histories.items() for row in sightings(*history)],
    )
    weeks = price_index(spark, str(tmp_path)).orderBy("week_start").collect()
    assert [row.matched_listings for row in weeks] == [2, 1]
    assert [row.price_index for row in weeks] == pytest.approx([200, 100])
