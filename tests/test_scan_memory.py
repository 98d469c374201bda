"""Tests that a page scan task's memory usage is independent of the number of input pages."""

import tracemalloc
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from offerloom.operators import extraction, markup
from offerloom.plans import scraping
from offerloom.sources.inputs import read_table, stream_table
from offerloom.streaming.pages import PageExtraction
from tests.awkward import profile
from tests.helpers import copy_tables, collect_rows, settings, write_rows

CARD = '<div class="card"><h3>Air Fryer</h3><b class="price">9</b></div>'
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_larger_batch_is_fully_scanned_in_bounded_memory():
    def scan(page_count: int) -> None:
        pages = [None if i % 7 == 0 else page for i in range(page_count)]
        batch = pa.record_batch(
            {
                "page_id": range(page_count),
                "retailer": ["Shop"] * page_count,
                "html": pages,
            }
        )
        results = pa.Table.from_batches(
            extraction._page_scanner({"Shop": ([".card"], [["h3"]] * 4)})(iter([batch]))
        )
        assert results["page_id"].to_pylist() == list(range(page_count))
        assert [
            len(result["cards"]) if result.is_valid else None
            for result in results["scan"]
        ] == [p and 10 for p in pages]

    page = (CARD * 10).ljust(10_000).encode()
    assert measure_peak_bytes(lambda: scan(1_500)) < 2 * measure_peak_bytes(
        lambda: scan(300)
    )


def test_scripts_from_previous_pages_are_not_retained():
    finder = markup.CardFinder([".card"], [["h3"]])
    # Each page contains a large, unique synthetic script.
    pages = (f"<script>{i}{';' * 50_000}</script>{CARD}" for i in range(100))
    assert (
        measure_peak_bytes(lambda: [finder.cards(page) for page in pages]) < 1_000_000
    )


@pytest.fixture
def long_pages(spark, sample, tmp_path, monkeypatch) -> str:
    """Write tables with several long pages per task and make the scanner fail if it holds more than two at once."""
    page_scanner = extraction._page_scanner

    def make_checked_scanner(selectors):
        scan = page_scanner(selectors)

        def checked_scan(batches):
            for output_batch in scan(batches):
                scanned_count = len(output_batch) - output_batch["scan"].null_count
                if scanned_count > 2:
                    raise MemoryError(f"{scanned_count} long pages at once")
                yield output_batch

        return checked_scan

    monkeypatch.setattr(extraction, "_page_scanner", make_checked_scanner)
    input_dir = copy_tables(sample, tmp_path / "tables", without=("listing_pages",))
    pages = [page for page in sample.rows("listing_pages") if page["html"]][:80]
    write_rows(
        tmp_path / "tables",
        "listing_pages",
        [page | {"html": page["html"].ljust(600_000)} for page in pages],
    )
    return input_dir


@pytest.mark.parametrize(
    "job",
    [
        scraping.retailer_coverage,
        scraping.pages_to_store,
        scraping.cascade_selector_usage,
        scraping.extract_retailers,
        scraping.run_counts,
        scraping.selector_drift,
        scraping.extract_cascade,
        scraping.scrape_run_ingest,
        scraping.card_rejects,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_scan_long_pages_in_small_batches(spark, long_pages, job):
    assert collect_rows(job(spark, long_pages))


def test_stream_scans_long_pages_in_small_batches(spark, long_pages, tmp_path):
    job = PageExtraction(
        spark, f"{tmp_path}/output", read_table(spark, long_pages, "retailer_profiles")
    )
    assert collect_rows(
        job.run(stream_table(spark, long_pages, "listing_pages")).offers.read()
    )


def write_retailer_tables(folder, page_sizes: list[int]) -> str:
    """Write input tables for one retailer, with pages of the given sizes that each end in a single card."""
    timestamp = datetime(2026, 3, 2, tzinfo=UTC)
    page = {"run_id": 1, "retailer": "Shop", "fetched_at": timestamp}
    pages = [
        page | {"page_id": page_id, "html": CARD.rjust(size)}
        for page_id, size in enumerate(page_sizes)
    ]
    write_rows(folder, "listing_pages", pages)
    write_rows(folder, "retailer_profiles", [profile("Shop", 1)])
    write_rows(folder, "scrape_runs", [{"run_id": 1, "started_at": timestamp}])
    return str(folder)


@pytest.fixture
def backlog(spark, tmp_path, monkeypatch) -> tuple[str, int]:
    """Write 12 MB of pages per task and return the path and page count. The scanner fails on batches over 6 MB."""
    page_scanner = extraction._page_scanner

    def make_checked_scanner(selectors):
        scan = page_scanner(selectors)

        def check_batch_size(batch):
            if batch.nbytes > 6_000_000:
                raise MemoryError(f"handed {batch.nbytes} bytes at once")
            return batch

        return lambda batches: scan(map(check_batch_size, batches))

    monkeypatch.setattr(extraction, "_page_scanner", make_checked_scanner)
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    page_count = 12 * spark.sparkContext.defaultParallelism
    return (
        write_retailer_tables(tmp_path / "tables", [1_000_000] * page_count),
        page_count,
    )


def test_page_exceeding_batch_size_is_not_truncated(spark, tmp_path):
    offers = collect_rows(
        scraping.extract_cascade(
            spark, write_retailer_tables(tmp_path, [100, 10_000_000, 100])
        )
    )
    assert sorted((offer["page_id"], offer["item"]) for offer in offers) == [
        (n, "Air Fryer") for n in range(3)
    ]


def test_session_batch_size_config_is_not_overridden(spark, tmp_path):
    with settings(spark, {MAX_BATCH_BYTES_KEY: "1000"}):
        assert (
            len(
                collect_rows(
                    scraping.extract_cascade(
                        spark, write_retailer_tables(tmp_path, [100])
                    )
                )
            )
            == 1
        )
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1000"


def test_store_is_populated_from_small_batches(spark, backlog):
    input_dir, page_count = backlog
    assert [
        deal["item"] for deal in collect_rows(scraping.pages_to_store(spark, input_dir))
    ] == ["Air Fryer"] * page_count


def test_memory_stays_bounded_as_retailer_count_grows():
    def scan(retailer_count: int) -> None:
        retailers = [f"Shop {i}" for i in range(retailer_count)]
        batch = pa.record_batch(
            {"retailer": retailers, "html": [page] * retailer_count}
        )
        scanner = extraction._page_scanner(
            dict.fromkeys(retailers, ([".card"], [["h3"]] * 4))
        )
        assert [
            len(result["cards"])
            for output_batch in scanner(iter([batch]))
            for result in output_batch["scan"]
        ] == [1] * retailer_count

    page = ("".join(f'<a href="/item/{i}"></a>' for i in range(10_000)) + CARD).encode()
    assert measure_peak_bytes(lambda: scan(12)) < 2 * measure_peak_bytes(
        lambda: scan(2)
    )


def test_each_retailer_applies_its_own_selectors_to_same_tag():
    finders = markup.build_card_finders(
        {"Titles": ([".card"], [["h3"]]), "Prices": ([".card"], [[".price"]])}
    )
    assert finders["Titles"].cards(CARD) == (1, [([(1, ["Air Fryer"], None)],)])
    assert finders["Prices"].cards(CARD) == (1, [([(1, ["9"], None)],)])


def test_selector_usage_is_counted_from_small_batches(spark, backlog):
    input_dir, page_count = backlog
    usage = collect_rows(scraping.cascade_selector_usage(spark, input_dir))
    assert {row["field"]: row["won_cards"] for row in usage if row["won_cards"]} == {
        "title": page_count,
        "price": page_count,
    }


def test_offers_are_numbered_sequentially_across_small_batches(spark, backlog):
    input_dir, page_count = backlog
    offers = collect_rows(scraping.extract_retailers(spark, input_dir))
    assert sorted((offer["page_id"], offer["offer_no"]) for offer in offers) == [
        (n, n + 1) for n in range(page_count)
    ]


def test_run_counts_are_aggregated_from_small_batches(spark, backlog):
    input_dir, page_count = backlog
    counts = collect_rows(scraping.run_counts(spark, input_dir))
    assert {row["retailer"]: row["valid_offers"] for row in counts} == {
        "Shop": page_count,
        None: page_count,
    }


def test_selector_drift_is_computed_from_small_batches(spark, backlog):
    input_dir, page_count = backlog
    assert [
        day["primary_pages"]
        for day in collect_rows(scraping.selector_drift(spark, input_dir))
    ] == [page_count]


def test_cascade_extraction_uses_small_batches(spark, backlog):
    input_dir, page_count = backlog
    assert sorted(
        offer["page_id"]
        for offer in collect_rows(scraping.extract_cascade(spark, input_dir))
    ) == list(range(page_count))


def test_scrape_run_is_published_from_small_batches(spark, backlog):
    input_dir, page_count = backlog
    messages = collect_rows(scraping.scrape_run_ingest(spark, input_dir))
    assert sorted(message["page_id"] for message in messages) == list(range(page_count))


def test_invalid_cards_are_detected_in_small_batches(spark, backlog):
    input_dir, page_count = backlog
    assert [
        card["reason"] for card in collect_rows(scraping.card_rejects(spark, input_dir))
    ] == ["no_link"] * page_count


def test_stream_processes_backlog_in_small_batches(spark, backlog, tmp_path):
    input_dir, page_count = backlog
    job = PageExtraction(
        spark, f"{tmp_path}/output", read_table(spark, input_dir, "retailer_profiles")
    )
    offers = collect_rows(
        job.run(stream_table(spark, input_dir, "listing_pages")).offers.read()
    )
    assert sorted(offer["page_id"] for offer in offers) == list(range(page_count))
