"""Batch-by-batch tests for the browsing stream views. All users, deals and events are synthetic."""

from datetime import timedelta

import pytest

from offerloom.plans import streams
from tests.awkward import CUT
from tests.helpers import intermediate_tables, collect_rows, write_rows


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def timestamp_at_hour(hour: float | None):
    return None if hour is None else CUT + timedelta(hours=hour)


def event(
    event_id: int, event_type: str | None, hour: float | None, user="ann", deal="a"
) -> dict:
    return dict(
        event_id=event_id,
        user_id=user,
        deal_id=deal,
        event_type=event_type,
        event_time=timestamp_at_hour(hour),
        received_at=CUT,
    )


def make_recommendation(
    recommendation_id: str, hour: float | None, user="ann", deal="a"
) -> dict:
    return dict(
        recommendation_id=recommendation_id,
        user_id=user,
        deal_id=deal,
        recommendation_timestamp=timestamp_at_hour(hour),
    )


@pytest.fixture
def feedback_after(spark, tmp_path):
    def process_batch(recommendations: list[dict], events: list[dict]) -> list[tuple]:
        write_rows(tmp_path, "recommended_deals", recommendations)
        write_rows(tmp_path, "deal_events", events)
        feedback_df = streams.stream_recommendation_feedback(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        return sorted(
            tuple(row.values())
            for row in collect_rows(feedback_df.drop("user_id", "deal_id"))
        )

    return process_batch


def test_feedback_does_not_materialize_unmatched_events(as_if_large, feedback_after):
    with intermediate_tables() as materialized_tables:
        feedback_after(
            [make_recommendation("r1", 0)],
            [event(1, "view", 1), event(2, "view", 1, deal="b")],
        )
        feedback_after([], [event(3, "click", 2), event(4, "view", 2, deal="c")])
    assert not {2, 4} & {
        row.get("event_id") for table in materialized_tables for row in table
    }
    assert feedback_after([make_recommendation("r2", 0, deal="b")], []) == [
        ("r1", 2, timestamp_at_hour(2), None),
        ("r2", 1, None, None),
    ]


def test_feedback_handles_null_empty_and_duplicate_rows(any_size, feedback_after):
    assert feedback_after([], []) == []

    invalid_recommendations = [
        make_recommendation("r7", None),
        make_recommendation("r8", 0, user=None),
        make_recommendation("r9", 0, deal=None),
    ]
    ignored_events = [
        event(6, "click", 24),
        event(7, "click", None),
        event(8, "click", 1, user=None),
    ]
    counted_events = [
        event(1, "view", 0),
        event(1, "view", 0),
        event(2, None, 3),
        event(3, "click", 1, user="", deal=""),
    ]
    recommendations = [
        make_recommendation("r1", 0),
        make_recommendation("r1", 0),
        make_recommendation("r2", 0, user="", deal=""),
    ]
    assert feedback_after(
        recommendations + invalid_recommendations, counted_events + ignored_events
    ) == [
        ("r1", 2, None, None),
        ("r2", 1, timestamp_at_hour(1), None),
    ]

    # Stored rows are redelivered, one with a different event type, and a recommendation arrives after its events.
    redelivered_events = [
        event(1, "view", 0),
        event(2, "purchase", 3),
        event(2, "purchase", 3),
    ]
    assert feedback_after(
        [make_recommendation("r1", 0), make_recommendation("r3", 2)], redelivered_events
    ) == [
        ("r1", 2, None, timestamp_at_hour(3)),
        ("r2", 1, timestamp_at_hour(1), None),
        ("r3", 2, timestamp_at_hour(24), timestamp_at_hour(3)),
    ]


@pytest.fixture
def trends_after(spark, tmp_path):
    deals = [
        ("a", "fans", "/a"),
        ("b", "fans", "/b"),
        ("c", None, "/c"),
        ("d", "fans", ""),
        ("e", "fans", None),
    ]
    write_rows(
        tmp_path,
        "snapshot_deals",
        [dict(zip(("id", "category", "product_url"), deal)) for deal in deals],
    )

    def process_batch(events: list[dict]) -> dict[float, list[tuple]]:
        """Process a batch of events and return each window's ranking, keyed by start hour."""
        write_rows(tmp_path, "deal_events", events)
        rankings_df = streams.stream_trending_listings(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        rankings_by_hour = {}
        for row in collect_rows(rankings_df.orderBy("rank_no")):
            hour = (row["window_start"] - CUT) / timedelta(hours=1)
            rankings_by_hour.setdefault(hour, []).append(
                (row["product_url"], row["weight"])
            )
        return rankings_by_hour

    return process_batch


def test_trends_are_aggregated_before_sliding_window_expansion(trends_after):
    with intermediate_tables() as materialized_tables:
        rankings = trends_after([event(1, "view", 0), event(2, "click", 5.9)])
    assert rankings == dict.fromkeys((-18, -12, -6, 0), [("/a", 3)])
    assert [len(table) for table in materialized_tables] == [1]


def test_trends_handle_null_empty_duplicate_and_late_rows(any_size, trends_after):
    assert trends_after([]) == {}

    unmatched_events = [
        event(10 + index, "view", 0, deal=deal)
        for index, deal in enumerate(("c", "d", "e", "x", None))
    ]
    assert (
        trends_after([*unmatched_events, event(8, None, 0), event(9, "view", None)])
        == {}
    )

    pre_epoch_hour = -24 * 25_000
    trends_after(
        [event(1, "click", 0, user=None)] * 2
        + [event(2, "view", 6), event(3, "view", pre_epoch_hour + 1)]
    )
    assert trends_after(
        [event(2, "view", 6), event(4, "purchase", -7, deal="b"), event(5, "view", 7)]
    ) == {
        **{pre_epoch_hour - offset: [("/a", 1)] for offset in (0, 6, 12, 18)},
        **dict.fromkeys((-30, -24), [("/b", 5)]),
        -18: [("/b", 5), ("/a", 2)],
        -12: [("/b", 5), ("/a", 4)],
        **dict.fromkeys((-6, 0), [("/a", 4)]),
        6: [("/a", 2)],
    }
