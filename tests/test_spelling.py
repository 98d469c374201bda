"""Tests for search term spelling correction: parity with the SQL reference and coverage of each typo type."""

from offerloom.plans.storefront import search_corrections
from offerloom.plans.storefront_sql import TERM_CORRECTIONS
from tests.helpers import assert_same_rows, write_rows


def test_corrections_match_brute_force_sql(spark, sample):
    expected = sample.sql(TERM_CORRECTIONS)
    assert expected
    assert_same_rows(search_corrections(spark, sample.folder), expected)


def test_corrects_only_single_edit_typos(spark, as_if_large, tmp_path):
    names = [
        "Kettle AB1234",
        "Crème Maker",
        "Baker",
        "Baker",
        "Air Mixer",
        "Fixer",
        "قلاية",
        "x" * 5_000,
        "",
        None,
    ]
    write_rows(
        tmp_path,
        "snapshot_deals",
        [{"product_url": str(i), "product_name": name} for i, name in enumerate(names)],
    )
    # Synthetic misspellings mapped to their expected corrections.
    typos = dict.fromkeys(
        ["ketle", "kettles", "skettle", "kattle", "ekttle", "kettel"], "kettle"
    )
    typos |= {"creme": "crème", "قلايه": "قلاية", "waker": "baker", "sixer": "fixer"}
    typos |= {"ari": "air", "ar": "air", "x" * 4_999 + "y": "x" * 5_000}
    uncorrected = ["kettle", "kettl", "katle", "ab1235", "mxr", "🔥", "", None]
    requests = [
        {"request_id": i, "query_text": text}
        for i, text in enumerate([*typos, *uncorrected, "KETLE, ketle"])
    ]
    write_rows(tmp_path, "search_requests", requests * 2)

    actual = {
        row.term: row for row in search_corrections(spark, str(tmp_path)).collect()
    }
    assert {term: row.correction for term, row in actual.items()} == typos
    assert (actual["ketle"].request_count, actual["waker"].listing_count) == (2, 2)
