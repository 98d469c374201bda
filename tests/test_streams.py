"""Test streaming jobs against reference SQL, in one batch and across batches with restarts and failures between writes."""

from dataclasses import replace
from operator import itemgetter

import pytest

from offerloom.operators.catalog import get_listing_categories
from offerloom.plans import streams, streams_sql
from offerloom.plans.common import load_affinity, load_snapshot, resolve_topic
from offerloom.session import materialize
from offerloom.streaming.scoring import TopRecommendations
from tests.helpers import (
    assert_same_rows,
    copy_tables,
    collect_rows,
    run_with_injected_failures,
    write_rows,
)

TOPIC, EVENTS = ("deal_topic",), ("deal_events",)
STREAMS = {
    streams.stream_ingest_deals: (streams_sql.INGESTED_DEALS, TOPIC),
    streams.topic_to_recommendations: (streams_sql.SERVED_RECOMMENDATIONS, TOPIC),
    streams.stream_clean_deals: (streams_sql.CLEANED_MESSAGES, TOPIC),
    streams.flatten_envelope: (streams_sql.FLAT_MESSAGES, TOPIC),
    streams.stream_batch_counts: (streams_sql.ARRIVAL_COUNTS, TOPIC),
    streams.stream_retailer_windows: (streams_sql.RETAILER_HOURS, TOPIC),
    streams.stream_discount_feed: (streams_sql.LIVE_FEED, TOPIC),
    streams.stream_price_drop_alerts: (streams_sql.PRICE_DROPS, TOPIC),
    streams.stream_scoring: (streams_sql.INTEREST_SCORES, TOPIC),
    streams.stream_top_recommendations: (streams_sql.LIVE_LISTS, TOPIC),
    streams.stream_user_features: (streams_sql.USER_FEATURES, EVENTS),
    streams.stream_browse_sessions: (streams_sql.BROWSE_SESSIONS, EVENTS),
    streams.stream_trending_listings: (streams_sql.TRENDING_LISTINGS, EVENTS),
    streams.stream_recommendation_feedback: (
        streams_sql.RECOMMENDATION_FEEDBACK,
        (*EVENTS, "recommended_deals"),
    ),
}
OPTIONS = {streams.stream_clean_deals: {"arrival_as_clock": True}}
parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


@parametrize_streams
def test_stream_matches_reference_sql(spark, sample, job):
    actual = collect_rows(job(spark, sample.folder, **OPTIONS.get(job, {})))
    assert all(row.get("processed_timestamp", True) for row in actual)
    assert_same_rows(
        actual, sample.sql(STREAMS[job][0]), ignoring=("processed_timestamp",)
    )


@parametrize_streams
def test_stream_matches_sql_across_batches_restarts_and_failures(
    spark, awkward, as_if_large, tmp_path, job
):
    sql, source_tables = STREAMS[job]
    input_dir = copy_tables(awkward, tmp_path / "tables", without=source_tables)

    def write_batch(index: int) -> None:
        for name in source_tables:
            rows = awkward.rows(name)
            if job is streams.stream_price_drop_alerts:
                rows.sort(key=itemgetter("msg_time"))
            write_rows(
                tmp_path / "tables",
                name,
                rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3],
            )

    def run_job():
        return job(spark, input_dir, tmp_path / "output", **OPTIONS.get(job, {}))

    write_batch(0)
    run_job()
    write_batch(1)
    run_with_injected_failures(run_job)
    write_batch(2)
    expected = awkward.sql(sql)
    assert expected
    assert_same_rows(run_job(), expected, ignoring=("processed_timestamp",))


def test_top_recommendations_update_only_affected_users(spark, sample, tmp_path):
    records = sorted(sample.rows("deal_topic"), key=itemgetter("msg_time"))
    for batch in (records[:-12], records[-12:-8], records[-8:-4], records[-4:]):
        write_rows(tmp_path, "deal_topic", batch)
    categories = materialize(
        get_listing_categories(load_snapshot(spark, sample.folder))
    )
    job = TopRecommendations(
        spark,
        f"{tmp_path}/output",
        categories,
        materialize(load_affinity(spark, sample.folder)),
    )
    job.run(
        replace(resolve_topic(spark, str(tmp_path)), files_per_batch=1).read_stream()
    )

    assert "added" in {version.kind for version in job.lists.log.versions()}
    assert_same_rows(job.lists.read(), sample.sql(streams_sql.LIVE_LISTS))
