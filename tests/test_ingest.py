"""Tests for topics and the ingest stream: failure policies, restarts and rate limits."""

import json
import logging
import os
from collections import Counter
from datetime import timedelta
from operator import itemgetter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from offerloom.operators.messages import find_offset_gaps, parse_records, read_messages
from offerloom.plans import services, storage, storefront, streams, streams_sql
from offerloom.schemas import TABLE_SCHEMAS
from offerloom.sources.cassandra import CassandraWriter
from offerloom.sources.snapshots import scan_snapshots
from offerloom.sources.store import DealStore
from offerloom.sources.tables import Table
from offerloom.sources.topic import (
    FolderTopic,
    KafkaTopic,
    open_topic,
    records_from_kafka,
)
from offerloom.streaming.backlog import drain_backlog
from offerloom.streaming.ingest import (
    QUARANTINE,
    ArrivalCounts,
    AuditedIngest,
    DealCleaning,
    DealIngest,
)
from offerloom.streaming.listings import PriceDropAlerts
from offerloom.streaming.scoring import DealConsumer
from tests.awkward import CUT
from tests.helpers import (
    InjectedFailure,
    assert_same_rows,
    create_df,
    intermediate_tables,
    collect_rows,
    run_with_injected_failures,
    write_rows,
)


def make_record(offset: int, payload: dict | bytes) -> dict:
    value = payload if isinstance(payload, bytes) else json.dumps(payload).encode()
    timestamp = CUT + timedelta(seconds=offset)
    return dict(
        msg_offset=offset,
        msg_partition=0,
        topic="deals",
        msg_time=timestamp,
        msg_key=None,
        msg_value=value,
    )


@pytest.fixture
def topic(spark, tmp_path):
    """Create a four-batch topic: deal a at three prices, deal b in the second batch, and one malformed payload."""
    write_rows(tmp_path, "deal_topic", [make_record(0, {"deal_id": "a", "price": 1})])
    write_rows(
        tmp_path,
        "deal_topic",
        [
            make_record(1, {"deal_id": "a", "price": 2}),
            make_record(2, {"deal_id": "b", "price": 7}),
        ],
    )
    write_rows(tmp_path, "deal_topic", [make_record(3, b"\xff not JSON")])
    write_rows(tmp_path, "deal_topic", [make_record(4, {"deal_id": "a", "price": 3})])
    return FolderTopic(spark, f"{tmp_path}/deal_topic.parquet", files_per_batch=1)


@pytest.fixture
def store(spark, tmp_path):
    return DealStore(spark, f"{tmp_path}/store")


def make_failing_writer(failing_batch_id: int, store: DealStore):
    def write(messages, label):
        if label.startswith(f"batch-{failing_batch_id}-"):
            raise InjectedFailure("the store is down")
        store.upsert_deals(messages, label)

    return write


def read_prices(store: DealStore) -> dict:
    return dict(store.read_deals().select("deal_id", "price").collect())


def test_failed_write_stops_stream_and_restart_replays_batch(
    spark, topic, store, tmp_path
):
    checkpoint = f"{tmp_path}/checkpoint"
    with pytest.raises(StreamingQueryException, match="the store is down"):
        DealIngest(spark, store, checkpoint, write=make_failing_writer(1, store)).run(
            topic.read_stream()
        )
    assert read_prices(store) == {"a": 1}

    DealIngest(spark, store, checkpoint).run(topic.read_stream())
    assert read_prices(store) == {"a": 3, "b": 7}
    assert store.deals.log.read().count() == 4
    assert [
        (row["msg_value"], row["reason"]) for row in collect_rows(store.rejects.read())
    ] == [(b"\xff not JSON", "malformed")]

    versions_before = store.deals.log.versions()
    DealIngest(spark, store, checkpoint).run(topic.read_stream())
    assert store.deals.log.versions() == versions_before


def test_quarantined_batch_is_retried_once_without_overwriting_newer_deals(
    spark, topic, store, tmp_path, caplog
):
    checkpoint = f"{tmp_path}/checkpoint"
    job = DealIngest(
        spark,
        store,
        checkpoint,
        write=make_failing_writer(1, store),
        on_failure=QUARANTINE,
    )
    outcomes = (
        job.run(topic.read_stream())
        .outcomes()
        .select("msg_offset", "batch_no", "outcome")
    )
    assert sorted(outcomes.collect()) == [
        (0, 1, "stored"),
        (1, 2, "quarantined"),
        (2, 2, "quarantined"),
        (4, 3, "stored"),
    ]
    assert read_prices(store) == {"a": 3}
    assert "the store is down" in caplog.text

    for _ in range(2):
        services.ingest(
            spark, topic.path, f"{tmp_path}/store", checkpoint, trigger="available-now"
        )
    assert read_prices(store) == {"a": 3, "b": 7}
    assert store.retries.read().collect() == [(1, 2)]


def test_batches_from_new_checkpoint_are_not_skipped_as_replays(
    spark, topic, store, tmp_path
):
    unthrottled_topic = FolderTopic(spark, topic.path)
    DealIngest(spark, store, f"{tmp_path}/first").run(unthrottled_topic.read_stream())
    write_rows(tmp_path, "deal_topic", [make_record(5, {"deal_id": "c", "price": 9})])
    DealIngest(spark, store, f"{tmp_path}/second").run(unthrottled_topic.read_stream())
    assert read_prices(store) == {"a": 3, "b": 7, "c": 9}


def test_file_with_old_mtime_is_not_skipped(spark, topic, store, tmp_path):
    job = DealIngest(spark, store, f"{tmp_path}/checkpoint").run(
        FolderTopic(spark, topic.path).read_stream()
    )
    write_rows(tmp_path, "deal_topic", [make_record(5, {"deal_id": "c", "price": 9})])
    os.utime(max(Path(topic.path).iterdir(), key=os.path.getmtime), (1e9, 1e9))
    job.run(topic.read_stream())
    assert read_prices(store)["c"] == 9


def test_batches_are_logged_with_sample_rows(spark, topic, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "offerloom"):
        ArrivalCounts(spark, str(tmp_path)).run(
            FolderTopic(spark, topic.path).read_stream()
        )
    assert "batch 0: 4 rows parsed" in caplog.text
    assert "'deal_id': 'b'" in caplog.text


def assert_drained_in_order(deliveries: list[dict], expected: list[dict]) -> None:
    assert_same_rows(deliveries, expected, ignoring=("batch_no",))
    in_offset_order = sorted(deliveries, key=itemgetter("msg_partition", "msg_offset"))
    assert in_offset_order == sorted(
        in_offset_order, key=itemgetter("msg_partition", "batch_no")
    )


def test_default_rate_limit_is_one_quarter_of_backlog(spark, sample, tmp_path):
    deliveries = collect_rows(streams.stream_rate_limit(spark, sample.folder, tmp_path))
    assert_drained_in_order(deliveries, sample.sql(streams_sql.RECORD_DELIVERIES))
    sizes = dict(Table(spark, f"{tmp_path}/batch_sizes").read().collect())
    total = len(sample.rows("deal_topic"))
    assert sum(sizes.values()) == total
    assert max(sizes.values()) <= -(-total // 4)


def test_rate_limit_holds_when_duplicates_of_one_record_exceed_it(
    spark, awkward, as_if_large, store, tmp_path
):
    assert (
        max(Counter(row["msg_offset"] for row in awkward.rows("deal_topic")).values())
        > 150
    )
    backlog = FolderTopic(spark, f"{awkward.folder}/deal_topic.parquet")
    job = AuditedIngest(spark, store, str(tmp_path))
    drain_backlog(job, backlog, 150)
    assert_drained_in_order(
        collect_rows(job.deliveries()), awkward.sql(streams_sql.RECORD_DELIVERIES)
    )
    assert max(row.input_rows for row in job.batch_sizes.read().collect()) <= 150


def test_no_duplicate_deliveries_after_topic_grows_and_rate_limit_changes(
    spark, tmp_path
):
    for offsets, limit in ((range(4), 2), (range(4, 6), 3)):
        write_rows(
            tmp_path,
            "deal_topic",
            [make_record(offset, {"deal_id": "a"}) for offset in offsets],
        )
        deliveries = streams.stream_rate_limit(
            spark, str(tmp_path), tmp_path / "output", rows_per_batch=limit
        )
    actual = sorted(deliveries.select("msg_offset", "deliveries", "batch_no").collect())
    assert actual == [(offset, 1, offset // 2 + 1) for offset in range(6)]


def test_payload_cannot_inject_fields_into_json_envelope(spark):
    # Synthetic JSON injection payloads.
    payloads = [
        b'{"deal_id":"a"},"x":1',
        b'{"deal_id":"c"},"document":{"deal_id":"evil"}',
        b'{"deal_id":"d"}]',
    ]
    payloads += [
        b'{"deal_id":"e"},"complete":true}',
        b' {"deal_id": "sound", "price": 99.99} ',
    ]
    parsed = parse_records(
        create_df(
            spark,
            [make_record(*pair) for pair in enumerate(payloads)],
            TABLE_SCHEMAS["deal_topic"],
        )
    )
    assert parsed.orderBy("msg_offset").select("deal_id", "reason").collect() == [
        (None, "malformed")
    ] * 4 + [("sound", None)]
    files = create_df(
        spark, [("f", '[{"id":"a"}],"x":1')], "file_path string, body string"
    )
    assert [row.position for row in scan_snapshots(files).collect()] == [-1]


def test_ingested_deal_is_visible_to_store_readers(spark, tmp_path):
    write_rows(tmp_path, "snapshot_deals", [])
    write_rows(
        tmp_path,
        "deal_topic",
        [
            make_record(
                0,
                {
                    "deal_id": "a",
                    "item": "Fan",
                    "price": 7,
                    "discount": "30%",
                    "url": "/a",
                },
            )
        ],
    )
    store_path = f"{tmp_path}/store"
    with pytest.raises(FileNotFoundError):
        storefront.stored_deal_feed(spark, str(tmp_path), store=store_path)
    services.ingest(
        spark,
        f"{tmp_path}/deal_topic.parquet",
        store_path,
        f"{tmp_path}/checkpoint",
        trigger="available-now",
    )
    for job in (
        storefront.stored_deal_feed,
        storage.normalize_time,
        storage.clean_nulls,
        storage.snapshot_store_reconcile,
    ):
        assert [
            row.deal_id for row in job(spark, str(tmp_path), store=store_path).collect()
        ] == ["a"]


def test_consumer_writes_deals_first_and_retries_recommendations_via_writer(
    spark, store, tmp_path, caplog
):
    write_rows(
        tmp_path,
        "deal_topic",
        [make_record(7, {"deal_id": "a", "user_id": "ann", "discount": "60%"})] * 2,
    )
    written_rows = []
    pending_errors = [OSError("the store is down")]

    def flaky_upsert(df, label):
        if pending_errors:
            raise pending_errors.pop()
        written_rows.extend(df.drop("recommendation_timestamp").collect())

    writer = mock.Mock(**{"upsert_recommendations.side_effect": flaky_upsert})
    categories = create_df(spark, [], "url string, category string")
    affinity = create_df(
        spark, [], "user_id string, category string, weight bigint, total bigint"
    )
    job = DealConsumer(
        spark, store, f"{tmp_path}/checkpoint", categories, affinity, writer=writer
    )
    job.run(FolderTopic(spark, f"{tmp_path}/deal_topic.parquet").read_stream())
    assert [call[0] for call in writer.method_calls] == [
        "create",
        "upsert_deals",
        *["upsert_recommendations"] * 2,
    ]
    assert (
        written_rows == [("msg:0:7", "ann", "a", 0.3)]
        and "the store is down" in caplog.text
    )


def test_consumer_materializes_messages_once_without_materializing_store(
    spark, as_if_large, store, tmp_path
):
    # Synthetic data: a deal that is duplicated and then updated, plus deals missing a URL or user ID.
    offer = {"deal_id": "a", "user_id": "ann", "url": "/a", "price": 9}
    payloads = [
        offer,
        {**offer, "url": "", "price": 8},
        {"deal_id": "b", "user_id": "bob", "discount": "60%"},
        {"deal_id": "c", "discount": "90%"},
    ]
    write_rows(
        tmp_path,
        "deal_topic",
        [make_record(0, offer), *(make_record(*pair) for pair in enumerate(payloads))],
    )
    seed_rows = [
        ("r1", "ann", "a"),
        ("r2", "ann", "gone"),
        ("r3", "ann", None),
        ("r4", None, "a"),
    ]
    store.recommendations.seed(
        create_df(
            spark,
            [(*row, 0.1, None) for row in seed_rows],
            TABLE_SCHEMAS["recommended_deals"],
        )
    )
    categories = create_df(spark, [("/a", "fans")], "url string, category string")
    affinity = create_df(
        spark,
        [("ann", "fans", 1, 1)],
        "user_id string, category string, weight bigint, total bigint",
    )

    job = DealConsumer(spark, store, f"{tmp_path}/checkpoint", categories, affinity)
    with intermediate_tables() as materialized_tables:
        served = job.run(
            FolderTopic(spark, f"{tmp_path}/deal_topic.parquet").read_stream()
        ).served()
    assert sorted(
        served.select(
            "user_id", "deal_id", "recommendation_id", "deal_found", "price"
        ).collect()
    ) == [
        ("ann", "a", "msg:0:0", True, 8),
        ("ann", "gone", "r2", False, None),
        ("bob", "b", "msg:0:2", True, None),
    ]
    assert [len(table) for table in materialized_tables] == [len(payloads)]


def test_consumer_serves_no_rows_from_empty_store(spark, as_if_large, store, tmp_path):
    categories = create_df(spark, [], "url string, category string")
    affinity = create_df(
        spark, [], "user_id string, category string, weight bigint, total bigint"
    )
    assert (
        DealConsumer(spark, store, f"{tmp_path}/checkpoint", categories, affinity)
        .served()
        .isEmpty()
    )


def test_rejected_messages_are_deduplicated_and_do_not_overwrite_valid_deals(
    spark, topic, tmp_path
):
    for _ in range(2):
        write_rows(
            tmp_path, "deal_topic", [make_record(5, {"deal_id": "b", "price": 0})]
        )
        job = DealCleaning(spark, f"{tmp_path}/output").run(
            FolderTopic(spark, topic.path).read_stream()
        )
    assert dict(job.read().select("deal_id", "price").collect()) == {"a": 3, "b": 7}
    assert sorted(job.rejects.read().select("msg_offset", "reason").collect()) == [
        (3, "malformed"),
        (5, "zero_price"),
    ]


def test_alert_is_written_immediately_and_retracted_only_by_same_timestamp_messages(
    spark, tmp_path
):
    job = PriceDropAlerts(spark, f"{tmp_path}/output")

    def ingest_and_read_alerts(*offers: tuple[int, int, float]) -> list[tuple]:
        records = [
            make_record(offset, {"deal_id": "a", "url": "/a", "price": price})
            for _, offset, price in offers
        ]
        timestamped = [
            record | {"msg_time": CUT + timedelta(offer[0])}
            for record, offer in zip(records, offers)
        ]
        write_rows(tmp_path, "deal_topic", timestamped)
        job.run(FolderTopic(spark, f"{tmp_path}/deal_topic.parquet").read_stream())
        return job.alerts.read().select("msg_offset", "previous_price").collect()

    assert ingest_and_read_alerts((1, 1, 100), (2, 5, 50)) == [(5, 100)]
    assert (
        ingest_and_read_alerts((2, 5, 50), (0, 0, 500)) == [(5, 100)]
        and job.alerts.log.read().count() == 1
    )
    assert [row.price for row in job.out_of_order.read().collect()] == [500]
    assert ingest_and_read_alerts((2, 3, 90)) == [(5, 90)]
    assert ingest_and_read_alerts((2, 4, 55)) == [(4, 90)]


def test_two_topics_with_equal_daily_message_counts_are_both_stored(
    spark, store, tmp_path
):
    write_rows(tmp_path, "deals", [])
    for name in "ab":
        write_rows(
            tmp_path / name,
            "deal_topic",
            [make_record(0, {"deal_id": name, "price": 1})],
        )
        storage.store_compaction(
            spark, str(tmp_path), tmp_path, topic=f"{tmp_path}/{name}"
        )
    assert read_prices(store) == {"a": 1, "b": 1}


def test_retried_upsert_logs_each_change_once(spark, topic, store, tmp_path):
    write_rows(tmp_path, "deals", [{"deal_id": "b", "price": 1.0}])
    change_log = Table(spark, f"{tmp_path}/change_log")
    with mock.patch.object(
        DealStore, "upsert_deals", side_effect=InjectedFailure
    ), pytest.raises(InjectedFailure):
        storage.keyed_upsert(spark, str(tmp_path), tmp_path)
    assert not change_log.exists()
    run_with_injected_failures(
        lambda: storage.keyed_upsert(spark, str(tmp_path), tmp_path)
    )
    assert sorted(change_log.read().select("deal_id", "action").collect()) == [
        ("a", "inserted"),
        ("b", "updated"),
    ]
    assert (
        store.deals.log.read_last_write().count() == 2
        and store.deals.log.last_version().kind == "added"
    )


def test_catch_up_rerun_ingests_only_new_records(spark, topic, store, tmp_path):
    def catch_up():
        services.catch_up(
            spark, topic.path, f"{tmp_path}/store", f"{tmp_path}/checkpoint"
        )

    catch_up()
    write_rows(tmp_path, "deal_topic", [make_record(5, {"deal_id": "c", "price": 9})])
    catch_up()
    assert read_prices(store) == {"a": 3, "b": 7, "c": 9}
    assert store.deals.log.read().count() == 5


def test_backlog_counts_messages_since_last_ingest_even_after_compaction(
    spark, topic, store, tmp_path
):
    def read_backlog() -> list[tuple]:
        return [
            tuple(row.values())
            for row in collect_rows(
                services.ingest_backlog(spark, topic.path, f"{tmp_path}/store")
            )
        ]

    assert read_backlog() == [(0, 4, 4, CUT)]
    store.upsert_deals(read_messages(topic.read()))
    store.deals.compact()
    assert read_backlog() == [(0, 4, 0, None)]
    write_rows(
        tmp_path, "deal_topic", [make_record(5, {"deal_id": "a", "price": 9})] * 2
    )
    assert read_backlog() == [(0, 5, 1, CUT + timedelta(seconds=5))]


def test_folder_topic_offsets_are_contiguous_across_publishes(spark, tmp_path):
    folder_topic = FolderTopic(spark, f"{tmp_path}/topic")
    for count in (10, 7):
        folder_topic.publish(
            spark.range(count, numPartitions=3).selectExpr("concat('é', id) AS payload")
        )
    records = collect_rows(folder_topic.read())
    assert len({(row["msg_partition"], row["msg_offset"]) for row in records}) == 17
    assert find_offset_gaps(folder_topic.read()).isEmpty()
    assert {
        (row["topic"], row["msg_key"], row["msg_value"][:2]) for row in records
    } == {("deals", None, "é".encode())}


def test_kafka_topic_is_read_from_earliest_offset_with_rate_limit(spark):
    kafka_topic = open_topic(spark, "kafka://one.example:9092,two.example:9092")
    assert kafka_topic == KafkaTopic(
        spark, "one.example:9092,two.example:9092", "deals"
    )
    job = mock.Mock()
    with mock.patch.object(KafkaTopic, "read_stream", KafkaTopic.source_options):
        drain_backlog(job, kafka_topic, 450)
    assert job.run.call_args.args[0] == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "deals",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "450",
    }
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    assert_same_rows(
        records_from_kafka(
            create_df(spark, [(None, b"x", "deals", 0, 0, CUT)], kafka_schema)
        ),
        [make_record(0, b"x")],
    )


def test_cassandra_upserts_latest_message_per_deal_with_arrival_as_writetime(
    spark, monkeypatch
):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append(
            (collect_rows(writer._df), options)
        ),
    )
    records = [
        make_record(1, {"deal_id": "a", "price": 2}),
        make_record(0, {"deal_id": "a", "price": 1}),
    ]
    CassandraWriter(spark, "shop").upsert_deals(
        read_messages(create_df(spark, records, TABLE_SCHEMAS["deal_topic"])), "batch-0"
    )
    [([row], options)] = save_calls
    assert (row["price"], row["written_at"]) == (2, (CUT.timestamp() + 1) * 1e6)
    assert options == {"keyspace": "shop", "table": "deals", "writetime": "written_at"}


def test_cassandra_setup_creates_keyspace_and_tables_if_not_exists(spark, monkeypatch):
    parser = spark._jsparkSession.sessionState().sqlParser()
    plans = []
    monkeypatch.setattr(
        spark, "sql", lambda statement: plans.append(parser.parsePlan(statement))
    )
    CassandraWriter(spark, "shop").create()
    keyspace, *tables = plans
    assert keyspace.ifNotExists() and all(table.ignoreIfExists() for table in tables)
    assert [table.partitioning().head().describe() for table in tables] == [
        "deal_id",
        "recommendation_id",
    ]
    with pytest.raises(ValueError, match="keyspace"):
        CassandraWriter(spark, "two words")
