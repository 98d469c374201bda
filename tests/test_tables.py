"""Tests for output tables and the deal store: atomic writes, upserts, compaction and lookups."""

import re
import shutil
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, now

from offerloom.operators.catalog import parse_deals
from offerloom.operators.quality import pseudonymize
from offerloom.plans import services, shoppers, storage, storefront
from offerloom.plans.catalog_sql import CURRENT_CATALOG
from offerloom.sources.catalog import Catalog
from offerloom.sources.files import HadoopFileSystem
from offerloom.sources.inputs import read_table
from offerloom.sources.store import DealStore, recommendation_table
from offerloom.sources.tables import KeyedTable, Table
from tests.helpers import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    run_with_injected_failures,
    settings,
)

SCHEMA = "id int, owner string, turn int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, list(values), SCHEMA)


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_failed_write_preserves_existing_data_and_can_be_retried(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path)).replace(rows((1, "a", 1)))
    with pytest.raises(Exception, match="injected"):
        table.replace(
            spark.range(1).selectExpr(
                "id", "raise_error('injected') AS owner", "1 AS turn"
            ),
            "second",
        )
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(1, "a", 1)]
    assert collect_sorted_rows(table.replace(rows((2, "b", 1)), "second").read()) == [
        (2, "b", 1)
    ]


def test_labelled_write_is_idempotent(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    assert (
        table.append(rows((1, "a", 1)), "x")
        .append(rows((1, "a", 1)), "x")
        .read()
        .count()
        == 1
    )
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../x")


def test_upsert_keeps_latest_write_and_deletes_persist_after_compaction(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], compact_after=2)
    table.upsert(rows((1, "a", 1), (2, "a", 1), (3, "a", 1)))
    table.upsert(rows((1, None, None), (2, "gone", 2)), remove=col("owner") == "gone")
    assert collect_sorted_rows(table.read()) == [(1, None, None), (3, "a", 1)]

    table.upsert(rows((4, "a", 1)), "last")
    assert len(table.log.live_versions()) == 1
    for folder in table.log.obsolete_folders():
        shutil.rmtree(folder)
    table.upsert(rows((4, "replayed", 1)), "last")
    assert collect_sorted_rows(table.read()) == [
        (1, None, None),
        (3, "a", 1),
        (4, "a", 1),
    ]


def test_upsert_skips_obsolete_folders_after_compaction(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(rows((1, "a", 1))).upsert(rows((2, "a", 1))).compact()
    obsolete = table.log.obsolete_folders()
    with mock.patch.object(
        HadoopFileSystem, "exists", autospec=True, side_effect=HadoopFileSystem.exists
    ) as exists:
        assert table.upsert(rows((3, "a", 1)), "next").read().count() == 3
    checked_paths = [call.args[1] for call in exists.call_args_list]
    assert (
        obsolete
        and checked_paths
        and not any(folder in path for folder in obsolete for path in checked_paths)
    )


def test_read_after_small_upsert_does_not_shuffle_large_table(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.seed(
        spark.range(100_000).selectExpr(
            "int(nullif(id, 0)) AS id", "'old' AS owner", "0 AS turn"
        )
    )
    table.upsert(
        rows((None, "new", 1), (1, "new", 1), (2, "gone", 1)).coalesce(1),
        remove=col("owner") == "gone",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        current_df = table.read()
        assert re.search(
            r"BroadcastHashJoin .* LeftAnti",
            get_physical_plan(current_df).partition("Window")[0],
        )
        assert collect_sorted_rows(current_df.groupBy("owner").count()) == [
            ("new", 2),
            ("old", 99_997),
        ]


def test_compaction_preserves_concurrent_write(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA).append(rows((1, "a", 1)))
    snapshot_df = table.read()
    snapshot_version = table.versions()[-1]
    table.append(rows((2, "b", 1))).rewrite(snapshot_df, snapshot_version)
    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (2, "b", 1)]


def test_compaction_merges_appends_and_keeps_last_append_idempotent(
    spark, rows, tmp_path
):
    table = (
        Table(spark, str(tmp_path), SCHEMA)
        .append(rows((1, "a", 1)), "x")
        .append(rows((1, "a", 1)), "y")
    )
    services.compact_table(spark, str(tmp_path))
    assert len(table.append(rows((2, "replayed", 1)), "y").live_versions()) == 1
    assert collect_sorted_rows(table.read()) == [(1, "a", 1)] * 2


def test_lookup_reflects_updates_to_lookup_column(spark, rows, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], precedence=["turn"], lookup_by="owner"
    )
    table.seed(rows((1, "a", None), (2, "a", 5), (3, "b", 5), (4, "b", 5), (5, "a", 5)))
    table.upsert(rows((1, "b", 1), (2, "b", 4), (3, "a", 4), (4, "a", 6), (5, "b", 5)))
    expected = [(2, "a", 5), (4, "a", 6), (5, "a", 5)]
    assert collect_sorted_rows(table.read_for("a")) == expected
    table.compact()
    assert collect_sorted_rows(table.read_for("a")) == expected


def test_user_deals_lookup_reads_single_bucket(spark, sample, tmp_path):
    store = DealStore(spark, str(tmp_path)).seed_deals(
        read_table(spark, sample.folder, "deals")
    )
    plan = get_physical_plan(store.deals_of("default_user"))
    assert "Exchange" not in plan
    assert (
        "lookup_bucket"
        in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )
    assert "EqualTo(user_id,default_user)" in plan


def test_buckets_are_sorted_and_lookup_handles_any_bucket_count(spark, tmp_path):
    source_df = spark.range(2_000).selectExpr("id", "string(id % 97) AS owner")
    with mock.patch(
        "offerloom.sources.tables.MIN_LOOKUP_BUCKETS",
        spark.sparkContext.defaultParallelism + 9,
    ):
        Table(spark, str(tmp_path), lookup_by="owner").replace(source_df)
    result_df = Table(spark, str(tmp_path), lookup_by="owner").read_for("5")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        source_df.where("owner = '5'")
    )
    owners_per_file = [
        pq.ParquetFile(path).read()["owner"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert owners_per_file and all(
        owners == sorted(owners) for owners in owners_per_file
    )


def test_store_creation_rejects_existing_table_with_different_schema(
    spark, rows, tmp_path
):
    Table(spark, f"{tmp_path}/deals").replace(rows((1, "a", 1)))
    with pytest.raises(ValueError, match="other columns"):
        DealStore(spark, str(tmp_path)).create()


def test_topic_upsert_is_idempotent(spark, awkward, tmp_path):
    store = DealStore(spark, f"{tmp_path}/store")
    storage.keyed_upsert(spark, awkward.folder, tmp_path)
    merged = collect_rows(store.read_deals())
    assert {
        row["action"]
        for row in collect_rows(storage.keyed_upsert(spark, awkward.folder, tmp_path))
    } == {"unchanged"}
    assert_same_rows(store.read_deals(), merged)


def test_compaction_preserves_read_results_and_is_idempotent(spark, awkward, tmp_path):
    location = f"{tmp_path}/store"
    store = DealStore(spark, location).seed_deals(
        read_table(spark, awkward.folder, "deals")
    )
    services.catch_up(
        spark,
        f"{awkward.folder}/deal_topic.parquet",
        location,
        f"{tmp_path}/checkpoint",
    )
    rows_before = collect_rows(store.read_deals())
    assert store.deals.log.read().count() > len(rows_before)

    services.compact_store(spark, location)
    assert_same_rows(store.read_deals(), rows_before)
    assert store.deals.log.read().count() == len(rows_before)
    compacted_versions = store.deals.log.versions()
    assert {row["removed_versions"] for row in collect_rows(store.compact_deals())} == {
        0
    }
    assert store.deals.log.versions() == compacted_versions


def test_overlapping_catalog_loads_are_order_independent(spark, awkward, tmp_path):
    deals = parse_deals(read_table(spark, awkward.folder, "snapshot_deals"))
    catalog = Catalog(spark, str(tmp_path))
    catalog.load(deals.where(col("id") > "d2"))
    run_with_injected_failures(lambda: catalog.load(deals.where(col("id") < "d3")))
    versions_before = catalog.listings.log.versions()
    assert_same_rows(catalog.load(deals).read(), awkward.sql(CURRENT_CATALOG))
    assert catalog.listings.log.versions() == versions_before


def test_snapshot_scan_is_idempotent(spark, awkward, tmp_path):
    first_run = collect_rows(storefront.snapshot_scan(spark, awkward.folder, tmp_path))
    assert_same_rows(
        storefront.snapshot_scan(spark, awkward.folder, tmp_path), first_run
    )
    bodies = {row["file_path"]: row["body"] for row in awkward.rows("snapshot_files")}
    quarantined = dict(Table(spark, f"{tmp_path}/quarantine").read().collect())
    assert quarantined == {
        row["file_path"]: bodies[row["file_path"]]
        for row in first_run
        if row["position"] == -1
    }


def test_recommendation_refresh_is_idempotent(spark, awkward, tmp_path):
    first_run = collect_rows(
        shoppers.recommendation_refresh(spark, awkward.folder, tmp_path)
    )
    assert_same_rows(
        shoppers.recommendation_refresh(spark, awkward.folder, tmp_path), first_run
    )
    assert (
        recommendation_table(spark, f"{tmp_path}/store").log.read_last_write().isEmpty()
    )


def test_pseudonymized_tables_exclude_user_ids_pii_and_salt(spark, awkward, tmp_path):
    salt = "pepper-and-salt"  # Dummy value for this test
    storage.pseudonymize_users(spark, awkward.folder, tmp_path, salt=salt)
    table_names = {path.name for path in Path(tmp_path).iterdir()}
    assert table_names == {
        "shoppers",
        "deals",
        "recommended_deals",
        "deal_events",
        "search_requests",
    }
    for name in table_names:
        output_rows = collect_rows(Table(spark, f"{tmp_path}/{name}").read())
        assert len(output_rows) == len(awkward.rows(name))
        assert not any(
            secret in repr(output_rows)
            for secret in (salt, "default_user", "full_name", "email", "gender")
        )


def test_pseudonymized_recommendation_ids_do_not_leak_user_ids(spark, sample):
    recommendations_df = shoppers.recommendation_refresh(spark, sample.folder)
    user_ids = {row["user_id"] for row in collect_rows(recommendations_df)} - {None, ""}
    output_rows = collect_rows(pseudonymize(recommendations_df, "salt"))
    assert len({row["recommendation_id"] for row in output_rows}) == len(output_rows)
    assert not any(user_id in repr(output_rows) for user_id in user_ids)


def test_restore_is_idempotent_and_message_overrides_restored_deal(
    spark, awkward, tmp_path
):
    first_run = collect_rows(storage.store_restore(spark, awkward.folder, tmp_path))
    assert_same_rows(
        storage.store_restore(
            spark, awkward.folder, store=f"{tmp_path}/store", clock="2030-01-01"
        ),
        first_run,
    )
    assert -1 in {
        row.position for row in Table(spark, f"{tmp_path}/set_aside").read().collect()
    }

    store = DealStore(spark, f"{tmp_path}/store")
    deal_id = next(row["deal_id"] for row in first_run if row["restored"])
    store.upsert_deals(
        store.read_deals()
        .where(col("deal_id") == deal_id)
        .withColumns({"item": lit("new"), "msg_time": now()})
    )
    assert store.read_deals().where(col("deal_id") == deal_id).first().item == "new"


def test_key_lookup_prunes_buckets_and_pushes_down_filters(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["owner"], lookup_by="owner")
    table.seed(
        spark.range(50_000).selectExpr("int(id)", "string(id) AS owner", "0 AS turn")
    ).upsert(rows((7, "7", 1)))
    result_df = table.read(matching=rows((0, "7", 0), (0, "8", 0), (0, None, 0)))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = [
            line
            for line in get_physical_plan(result_df).splitlines()
            if "FileScan" in line and "turn" in line
        ]
    assert all("In(owner" in scan for scan in scans) and re.search(
        r"PartitionFilters: \[[^]]*lookup_bucket", scans[0]
    )
    assert collect_sorted_rows(result_df) == [(7, "7", 1), (8, "8", 0)]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (shoppers.user_affinity, "affinity"),
        (shoppers.user_recommendations_lookup, "serving"),
    ],
)
def test_feature_and_serving_tables_support_lookup_by_user(
    spark, awkward, tmp_path, job, name
):
    expected = [
        row
        for row in collect_rows(job(spark, awkward.folder, tmp_path))
        if row["user_id"] == "ann"
    ]
    assert expected
    assert_same_rows(
        Table(spark, f"{tmp_path}/{name}", lookup_by="user_id").read_for("ann"),
        expected,
    )


def test_cleaned_and_rejected_counts_sum_to_input_count(spark, awkward, tmp_path):
    cleaned_df = storage.clean_nulls(spark, awkward.folder, tmp_path)
    rejected = collect_rows(Table(spark, f"{tmp_path}/rejected").read())
    assert cleaned_df.count() + len(rejected) == len(awkward.rows("deals"))
    assert {row["reason"] for row in rejected} == {
        "no_price",
        "zero_price",
        "negative_price",
    }


def test_store_with_empty_seed_can_be_created_and_read(spark, awkward, tmp_path):
    DealStore(spark, str(tmp_path)).seed_deals(
        read_table(spark, awkward.folder, "deals").limit(0)
    )
    assert DealStore(spark, str(tmp_path)).create().read_deals().isEmpty()
