"""Tests for the producer: message publishing, snapshots and the pages-to-store pipeline."""

import json
import logging
import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from offerloom.operators.offers import filter_valid_offers
from offerloom.plans import offers, offers_sql, scraping, services, storefront
from offerloom.plans.common_sql import parse_percent
from offerloom.sources.inputs import read_table
from offerloom.sources.producer import ScrapeOutput
from offerloom.sources.snapshots import (
    read_snapshot_files,
    scan_snapshots,
    write_snapshot,
)
from offerloom.sources.tables import Table
from offerloom.sources.topic import FolderTopic
from tests.helpers import (
    assert_same_rows,
    copy_tables,
    collect_rows,
    run_with_injected_failures,
    write_rows,
)
from tests.page_oracle import reference_parse_price, read_all


def read_published_messages(spark, output_dir) -> list[dict]:
    return [
        json.loads(row["msg_value"])
        for row in collect_rows(FolderTopic(spark, f"{output_dir}/topic").read())
    ]


def read_saved_json_arrays(folder) -> list[list[dict]]:
    return [
        json.loads(path.read_bytes()) for path in folder.rglob("all_deals_*/part-*")
    ]


def expected_messages(dataset, capped: bool) -> list[dict]:
    user_by_run = {
        run["run_id"]: run["user_id"]
        for run in dataset.rows("scrape_runs")
        if run["user_id"] is not None
    }
    return [
        {name: value for name, value in offer.items() if name != "original_price"}
        | {
            "price": reference_parse_price(offer["price"]),
            "event_time": parsed.page["fetched_at"],
        }
        | {
            "run_id": parsed.page["run_id"],
            "user_id": user_by_run.get(parsed.page["run_id"], "default_user"),
        }
        for parsed in read_all(
            dataset.rows("listing_pages"), dataset.rows("retailer_profiles")
        )
        for offer in (parsed.leading_offers if capped else parsed.offers)
        if offer["price"] != "N/A"
    ]


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_each_valid_offer_is_published_once(spark, request, tmp_path, name):
    dataset = request.getfixturevalue(name)
    run_with_injected_failures(
        lambda: offers.publish_offers(spark, dataset.folder, tmp_path)
    )
    messages = collect_rows(offers.publish_offers(spark, dataset.folder, tmp_path))
    assert_same_rows(
        messages, dataset.sql(offers_sql.PUBLISHED_MESSAGES), ignoring=("payload",)
    )

    payloads = [json.loads(message["payload"]) for message in messages]
    assert_same_rows(read_published_messages(spark, tmp_path), payloads)
    for message, payload in zip(messages, payloads):
        assert datetime.fromisoformat(payload.pop("timestamp")) == message[
            "event_time"
        ].astimezone(UTC).replace(tzinfo=None)
        assert payload == {
            name: message[name]
            for name in message.keys() - {"offer_id", "event_time", "payload"}
        }


def test_oversized_messages_are_skipped_and_counted(spark, awkward, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "offerloom"):
        sent = collect_rows(
            offers.publish_offers(spark, awkward.folder, tmp_path, message_limit=600)
        )
    skipped = len(awkward.sql(offers_sql.PUBLISHED_MESSAGES)) - len(sent)
    assert skipped > 0 and all(
        len(message["payload"].encode()) <= 600 for message in sent
    )
    assert len(read_published_messages(spark, tmp_path)) == len(sent)
    assert f"sent {len(sent)} messages and skipped {skipped}" in caplog.text


def test_strict_filter_keeps_only_valid_titles_and_prices(spark, awkward):
    valid_df = filter_valid_offers(
        read_table(spark, awkward.folder, "raw_offers"), strict=True
    ).select("offer_id")
    assert_same_rows(
        valid_df,
        awkward.sql(
            f"SELECT offer_id FROM ({offers_sql.OFFER_VALIDITY}) WHERE is_strict"
        ),
    )


def test_snapshot_is_split_into_valid_json_arrays_with_unescaped_unicode(
    spark, awkward, tmp_path
):
    path = write_snapshot(
        read_table(spark, awkward.folder, "snapshot_deals"),
        str(tmp_path),
        rows_per_file=50,
    )
    assert re.search(r"/all_deals_\d{8}_\d{6}$", path)
    arrays = read_saved_json_arrays(tmp_path)
    assert len(arrays) == 8
    assert_same_rows(
        [deal for array in arrays for deal in array], awkward.rows("snapshot_deals")
    )
    assert any(
        "قلاية".encode() in file.read_bytes() for file in tmp_path.rglob("part-*")
    )


def test_snapshot_can_have_more_files_than_tasks(spark, awkward, as_if_large, tmp_path):
    write_snapshot(
        read_table(spark, awkward.folder, "snapshot_deals"),
        str(tmp_path),
        rows_per_file=20,
    )
    arrays = read_saved_json_arrays(tmp_path)
    assert len(arrays) == 19
    indexed_paths = [
        tmp_path / entry["file_path"]
        for entry in json.loads((tmp_path / "index.json").read_bytes())
    ]
    assert indexed_paths == sorted(tmp_path.glob("all_deals_*/*.json"))
    assert_same_rows(
        [deal for array in arrays for deal in array], awkward.rows("snapshot_deals")
    )


def test_index_lists_every_run_snapshot_and_rerun_is_idempotent(
    spark, awkward, tmp_path
):
    def read_json(path: str) -> list[dict]:
        return json.loads((tmp_path / path).read_bytes())

    published_snapshots = collect_rows(
        offers.publish_run_snapshots(spark, awkward.folder, tmp_path)
    )
    entries = [
        entry for page in read_json("index.json") for entry in read_json(page["page"])
    ]
    assert len(entries) == len(published_snapshots)
    for entry in entries:
        names = [deal["product_name"] for deal in read_json(entry["file_path"])]
        assert (len(names), names[0], names[-1]) == (
            entry["deal_count"],
            entry["first_product"],
            entry["last_product"],
        )
    saved_df = scan_snapshots(read_snapshot_files(spark, str(tmp_path))).drop(
        "file_path", "position", "pct", "body"
    )
    assert_same_rows(
        saved_df.withColumn("scraped_at", saved_df.scraped_at.cast("timestamp")),
        awkward.sql(offers_sql.EXPORTED_DEALS),
    )

    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert_same_rows(
        offers.publish_run_snapshots(spark, awkward.folder, tmp_path),
        published_snapshots,
    )
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before


def test_newer_run_of_same_search_is_marked_latest(spark, tmp_path):
    write_rows(tmp_path, "scrape_runs", [])
    for run_id in (1, 2):
        offer = {
            "offer_id": run_id,
            "run_id": run_id,
            "item": "Fan",
            "scraped_at": datetime(2026, 4, run_id, tzinfo=UTC),
        }
        write_rows(tmp_path, "raw_offers", [offer])
        index_df = offers.publish_run_snapshots(spark, str(tmp_path), tmp_path / "site")
    expected = {
        "1/all_deals_20260401_000000.json": False,
        "2/all_deals_20260402_000000.json": True,
    }
    assert dict(index_df.select("file_path", "is_latest").collect()) == expected


def test_home_feed_can_be_built_from_exported_snapshot(spark, awkward, tmp_path):
    offers.export_snapshots(spark, awkward.folder, tmp_path)
    feed = storefront.home_feed(spark, awkward.folder, snapshots=str(tmp_path))
    expected_sql = f"""
        SELECT product_name AS name, product_url AS link FROM ({offers_sql.EXPORTED_DEALS})
        WHERE {parse_percent("discount_percentage")} >= 20"""
    assert_same_rows(feed.select("name", "link"), awkward.sql(expected_sql))


def test_export_does_not_overwrite_existing_snapshot(spark, awkward, tmp_path):
    offers.export_snapshots(spark, awkward.folder, tmp_path, name="today")
    with pytest.raises(FileExistsError):
        offers.export_snapshots(spark, awkward.folder, tmp_path, name="today")


@pytest.mark.parametrize(
    ("grouped", "amounts"), [(False, (1.45, 0.0)), (True, (1450.0, 0.0))]
)
def test_thousands_separator_parsing_is_configurable(spark, tmp_path, grouped, amounts):
    write_rows(
        tmp_path,
        "raw_offers",
        [{"offer_id": 1, "item": "Air Fryer", "price": "EGP 1,450"}],
    )
    exported_df = offers.export_snapshots(spark, str(tmp_path), grouped_prices=grouped)
    assert exported_df.select("price", "original_price").collect() == [amounts]


def test_export_writes_nothing_without_valid_offers(spark, tmp_path):
    write_rows(
        tmp_path, "raw_offers", [{"offer_id": 1, "item": "Air Fryer", "price": "N/A"}]
    )
    assert offers.export_snapshots(spark, str(tmp_path), tmp_path / "output").isEmpty()
    assert not (tmp_path / "output").exists()


def test_snapshot_messages_and_summary_stay_consistent_across_reruns(
    spark, awkward, tmp_path
):
    input_dir = copy_tables(awkward, tmp_path / "tables", without=("listing_pages",))
    output_dir = tmp_path / "output"
    pages = awkward.rows("listing_pages")
    write_rows(tmp_path / "tables", "listing_pages", pages[60:])
    scraping.scrape_run_ingest(spark, input_dir, output_dir)
    write_rows(tmp_path / "tables", "listing_pages", pages[:60])
    messages = collect_rows(
        run_with_injected_failures(
            lambda: scraping.scrape_run_ingest(spark, input_dir, output_dir)
        )
    )
    assert_same_rows(
        messages, expected_messages(awkward, capped=True), ignoring=("deal_id",)
    )

    prices = sorted((message["deal_id"], message["price"]) for message in messages)
    assert len(dict(prices)) == len(messages)
    assert (
        sorted(
            (payload["deal_id"], payload["price"])
            for payload in read_published_messages(spark, output_dir)
        )
        == prices
    )
    assert (
        sorted(
            (deal["id"], deal["price"])
            for array in read_saved_json_arrays(output_dir)
            for deal in array
        )
        == prices
    )
    summary = collect_rows(ScrapeOutput(spark, str(output_dir)).summary.read())
    counts = {(row["run_id"], row["retailer"]): row["deal_count"] for row in summary}
    assert counts == Counter(
        (message["run_id"], message["retailer"]) for message in messages
    )


def test_pages_to_store_writes_deals_and_is_idempotent(spark, sample, tmp_path):
    stored = collect_rows(scraping.pages_to_store(spark, sample.folder, tmp_path))
    expected = [
        {
            name: value
            for name, value in message.items()
            if name not in ("page_id", "position", "run_id")
        }
        for message in expected_messages(sample, capped=False)
    ]
    assert_same_rows(stored, expected, ignoring=("deal_id", "processed_timestamp"))
    assert_same_rows(scraping.pages_to_store(spark, sample.folder, tmp_path), stored)


def test_new_pages_are_extracted_exactly_once_across_restarts(spark, awkward, tmp_path):
    def watch_pages():
        inputs = (
            f"{tmp_path}/listing_pages.parquet",
            f"{awkward.folder}/retailer_profiles.parquet",
        )
        services.watch_pages(
            spark, *inputs, f"{tmp_path}/output", trigger="available-now"
        )

    pages = awkward.rows("listing_pages")
    write_rows(tmp_path, "listing_pages", pages[:60])
    watch_pages()
    write_rows(tmp_path, "listing_pages", pages[60:])
    run_with_injected_failures(watch_pages)

    parsed_pages = read_all(pages, awkward.rows("retailer_profiles"))
    offers_df = (
        Table(spark, f"{tmp_path}/output/offers").read().drop("run_id", "scraped_at")
    )
    assert_same_rows(
        offers_df,
        [
            {name: offer[name] for name in offers_df.columns}
            for parsed in parsed_pages
            for offer in parsed.offers
        ],
    )
    failed_df = Table(spark, f"{tmp_path}/output/failed_pages").read().select("page_id")
    assert_same_rows(
        failed_df,
        [
            {"page_id": parsed.page["page_id"]}
            for parsed in parsed_pages
            if not parsed.offers
        ],
    )


def test_html_files_are_loaded_intact_from_nested_folders(spark, tmp_path):
    pages = {
        "2026/Q.VOLT/1.html": (1, "Q.VOLT", "﻿ <p>قلاية\r\n\n"),
        "2026/04/7K Depot+ 5%/2.html": (2, "7K Depot+ 5%", "same"),
        "retailer=_a%2Fb/3.html": (3, "_a/b", "same"),
    }
    for name, (_, _, html) in pages.items():
        (tmp_path / "saved" / name).parent.mkdir(parents=True)
        (tmp_path / "saved" / name).write_bytes(html.encode())
    sizes = services.load_pages(spark, f"{tmp_path}/saved", f"{tmp_path}/pages").select(
        "page_id", "html_bytes"
    )
    assert dict(sizes.collect()) == {
        page_id: len(html.encode()) for page_id, _, html in pages.values()
    }
    loaded_df = (
        Table(spark, f"{tmp_path}/pages").read().select("page_id", "retailer", "html")
    )
    assert sorted(loaded_df.collect()) == sorted(pages.values())
