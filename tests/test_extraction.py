"""Test the page extraction jobs against a brute-force reference implementation."""

import time
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import groupby, product

import pytest

from offerloom.operators import extraction, markup
from offerloom.plans import scraping
from offerloom.schemas import TABLE_SCHEMAS
from offerloom.sources.tables import Table
from tests.awkward import PROFILES, profile
from tests.helpers import assert_same_rows, create_df, get_physical_plan, collect_rows
from tests.page_oracle import read_all


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def readings(data):
    return read_all(data.rows("listing_pages"), data.rows("retailer_profiles"))


def drop_original_price(offer: dict) -> dict:
    return {name: value for name, value in offer.items() if name != "original_price"}


def extract_offers_from_html(
    spark, retailer: str, html: str, profiles=PROFILES, offers_col="offers"
) -> list[tuple]:
    pages_df = create_df(
        spark,
        [{"page_id": 1, "retailer": retailer, "html": html}],
        TABLE_SCHEMAS["listing_pages"],
    )
    parsed_df = extraction.parse_pages(
        pages_df, create_df(spark, profiles, TABLE_SCHEMAS["retailer_profiles"])
    )
    offers_df = extraction.explode_offers(parsed_df, offers_col).select(
        "position", "item", "price", "url", "discount"
    )
    return sorted(map(tuple, offers_df.collect()))


def cards(*bodies: str) -> str:
    return "".join(f'<div class="card">{body}</div>' for body in bodies)


def test_card_select(spark, data, readings):
    expected = [
        {name: r.page[name] for name in ("page_id", "retailer")}
        | {"status": r.status, "group_no": r.group_no, "card_count": len(r.cards)}
        for r in readings
    ]
    assert_same_rows(scraping.card_select(spark, data.folder), expected)


@pytest.mark.parametrize(
    ("mode", "job"),
    [
        ("cascade", scraping.extract_cascade),
        ("document_order", scraping.extract_document_order),
    ],
)
def test_extracts_offers_for_each_mode(spark, data, readings, mode, job):
    expected = [
        offer
        for r in readings
        if r.profile and r.profile["extract_mode"] == mode
        for offer in r.offers
    ]
    assert expected
    assert_same_rows(job(spark, data.folder), expected)


def test_offers_are_numbered_sequentially_per_run(
    spark, data, readings, as_if_large, tmp_path
):
    pages_with_offers = [r for r in readings if r.offers]
    pages_with_offers.sort(
        key=lambda r: (r.page["run_id"], r.profile["run_order"], r.page["page_id"])
    )
    expected = [
        drop_original_price(offer) | {"run_id": run_id, "offer_no": offer_no}
        for run_id, run_pages in groupby(
            pages_with_offers, key=lambda r: r.page["run_id"]
        )
        for offer_no, offer in enumerate(
            (offer for r in run_pages for offer in r.offers), 1
        )
    ]
    assert_same_rows(scraping.extract_retailers(spark, data.folder, tmp_path), expected)
    reasons = dict(
        Table(spark, f"{tmp_path}/failed_pages")
        .read()
        .select("page_id", "reason")
        .collect()
    )
    assert reasons == {
        r.page["page_id"]: r.status.replace("ok", "no_usable_cards")
        for r in readings
        if not r.offers
    }


def test_first_offers_per_page(spark, data, readings):
    expected = [
        drop_original_price(offer) | {"offer_no": offer_no}
        for r in readings
        for offer_no, offer in enumerate(r.leading_offers, 1)
    ]
    assert_same_rows(scraping.first_offers_per_page(spark, data.folder), expected)


def test_run_counts(spark, data, readings):
    counts_by_key = {}
    for r in readings:
        for retailer in (r.page["retailer"], None):
            counts_by_key.setdefault((r.page["run_id"], retailer), Counter()).update(
                pages=1,
                failed_pages=int(r.status in ("no_profile", "failed")),
                cards_found=len(r.cards),
                offers_extracted=len(r.offers),
                offers_kept=len(r.leading_offers),
                valid_offers=sum(offer["price"] != "N/A" for offer in r.leading_offers),
            )
    expected = [
        {"run_id": run_id, "retailer": retailer, **counts}
        for (run_id, retailer), counts in counts_by_key.items()
    ]
    assert_same_rows(scraping.run_counts(spark, data.folder), expected)


def test_card_rejects(spark, data, readings):
    rejects = {
        (row["page_id"], row["position"]): row
        for row in collect_rows(scraping.card_rejects(spark, data.folder))
    }
    for r in readings:
        offers = {offer["position"]: offer for offer in r.offers}
        for position in range(len(r.cards)):
            row, offer = rejects.pop((r.page["page_id"], position), {}), offers.get(
                position
            )
            if offer is None:
                assert row["dropped"] and (
                    not row["price"]
                    if row["reason"] == "no_price"
                    else len(row["item"] or "") < 3
                )
                continue
            quality_flags = {
                "short_title": r.profile["extract_mode"] == "cascade"
                and len(offer["item"]) <= 3,
                "unreadable_price": not any(map(str.isdecimal, offer["price"])),
                "no_link": not offer["url"],
            }
            assert row.get("reason") == next(
                filter(quality_flags.get, quality_flags), None
            ) and not row.get("dropped")
    assert not rejects


def test_retailer_coverage(spark, data, readings):
    offers = data.rows("raw_offers") + [
        offer | {"run_id": r.page["run_id"]} for r in readings for offer in r.offers
    ]
    counts = Counter(
        (offer["run_id"], offer["retailer"])
        for offer in offers
        if offer["item"] and offer["price"] != "N/A"
    )
    daily_counts = {}
    for run, retailer_profile in product(
        data.rows("scrape_runs"), data.rows("retailer_profiles")
    ):
        daily_counts.setdefault(
            (retailer_profile["retailer"], run["started_at"].date()), []
        ).append(counts[run["run_id"], retailer_profile["retailer"]])
    expected = [
        {
            "retailer": retailer,
            "run_day": day,
            "runs": len(offers_per_run),
            "offers": sum(offers_per_run),
        }
        | {
            "runs_with_offers": sum(map(bool, offers_per_run)),
            "coverage": sum(map(bool, offers_per_run)) / len(offers_per_run),
        }
        for (retailer, day), offers_per_run in daily_counts.items()
    ]
    assert_same_rows(scraping.retailer_coverage(spark, data.folder), expected)


def test_selector_usage(spark, data, readings):
    fields = ("title", "price", "link")
    cascade_profiles = [
        row
        for row in data.rows("retailer_profiles")
        if row["extract_mode"] == "cascade"
    ]
    match_counts = Counter()
    selected_counts = Counter()
    for r in readings:
        for card, field in (
            (card, field)
            for card in r.cards
            for field in fields
            if r.profile in cascade_profiles
        ):
            candidates = r.candidates(card, field)
            match_counts.update(
                (r.page["retailer"], field, selector_no)
                for selector_no, _, _ in candidates
            )
            selected_counts.update(
                [
                    (r.page["retailer"], field, selector_no)
                    for selector_no, _, is_valid in candidates
                    if is_valid
                ][:1]
            )
    expected = [
        {
            "retailer": row["retailer"],
            "field": field,
            "selector_no": selector_no,
            "selector": selector,
        }
        | {
            "matched_cards": match_counts[row["retailer"], field, selector_no],
            "won_cards": selected_counts[row["retailer"], field, selector_no],
        }
        for row in cascade_profiles
        for field in fields
        for selector_no, selector in enumerate(row[f"{field}_selectors"], 1)
    ]
    assert_same_rows(scraping.cascade_selector_usage(spark, data.folder), expected)


def test_selector_drift(spark, data, readings):
    daily_groups = {}
    for r in readings:
        if r.status in ("ok", "no_cards"):
            daily_groups.setdefault(
                (r.page["retailer"], r.page["fetched_at"].date()), []
            ).append(r.group_no)
    expected = []
    for (retailer, day), current_groups in daily_groups.items():
        prior_groups = [
            group
            for days_ago in range(1, 8)
            for group in daily_groups.get((retailer, day - timedelta(days_ago)), [])
        ]
        primary_share = Fraction(current_groups.count(1), len(current_groups))
        expected.append(
            {
                "retailer": retailer,
                "fetch_day": day,
                "pages": len(current_groups),
                "primary_pages": current_groups.count(1),
            }
            | {
                "fallback_pages": sum(
                    group not in (1, None) for group in current_groups
                ),
                "empty_pages": current_groups.count(None),
            }
            | {
                "primary_share": float(primary_share),
                "prior_share": (
                    prior_groups.count(1) / len(prior_groups) if prior_groups else None
                ),
            }
            | {
                "drifted": bool(prior_groups)
                and primary_share
                < Fraction(prior_groups.count(1), 2 * len(prior_groups))
            }
        )
    assert_same_rows(scraping.selector_drift(spark, data.folder), expected)


def test_cascade_tries_selectors_in_order_and_falls_back_to_last_text(spark):
    html = cards(
        '<p class="name">Second choice</p><h3> First\n choice </h3>'
        '<b class="price">EGP 1,299.00</b><a href="/p/1">x</a>',
        '<h3>New</h3><p class="name">TV</p><b class="price">Sold out</b>',
        "<h3>No price at all</h3>",
    )
    assert extract_offers_from_html(spark, "Sahlora", html) == [
        (0, "First choice", "1,299.00", "https://2.example/p/1", "N/A"),
        (1, "TV", "Sold out", "", "N/A"),
    ]


def test_document_order_treats_leading_old_price_as_current_price(spark):
    title = '<a class="name" href="/x">Air <b>Fryer</b></a>'
    price = '<span class="price">800.00</span>'
    old_price = '<s class="old"><span class="price">1,000.00</span></s>'
    assert extract_offers_from_html(
        spark, "Q.VOLT", cards(title + price + old_price, title + old_price + price)
    ) == [
        (0, "AirFryer", "800.00", "https://1.example/x", "20%"),
        (1, "AirFryer", "1,000.00", "https://1.example/x", "N/A"),
    ]


@pytest.mark.parametrize(
    ("card_cap", "offer_cap", "positions"),
    [(5, None, [2, 3, 4]), (10, 5, [2, 3, 4, 5, 6])],
)
def test_invalid_cards_count_towards_card_cap(spark, card_cap, offer_cap, positions):
    html = cards(
        *["<h3>No price</h3>"] * 2, *['<h3>Air Fryer</h3><b class="price">9</b>'] * 6
    )
    profiles = [profile("Shop", 1, card_cap=card_cap, offer_cap=offer_cap)]
    assert [
        offer[0]
        for offer in extract_offers_from_html(
            spark, "Shop", html, profiles, extraction.leading_offers()
        )
    ] == positions


def test_page_parse_error_is_reported_without_affecting_other_pages(spark, monkeypatch):
    class FailingCardFinder(markup.CardFinder):
        def cards(self, html):
            if "poison" in html:
                raise RuntimeError("cannot read this")
            return super().cards(html)

    monkeypatch.setattr(markup, "CardFinder", FailingCardFinder)
    pages = [
        {"page_id": n, "retailer": "Sahlora", "html": html}
        for n, html in enumerate(["poison", cards("")])
    ]
    result_df = extraction.find_cards(
        create_df(spark, pages, TABLE_SCHEMAS["listing_pages"]),
        create_df(spark, PROFILES, TABLE_SCHEMAS["retailer_profiles"]),
    )
    assert {
        row["page_id"]: (row["status"], row["error"]) for row in collect_rows(result_df)
    } == {
        0: ("failed", "RuntimeError('cannot read this')"),
        1: ("ok", None),
    }


def test_card_parse_error_does_not_affect_other_cards(monkeypatch):
    # The malformed cards are synthetic.
    page = "".join(
        f"<div class=card><h3>{title}</h3></div>"
        for title in (f"&#{'9' * 5_000};", "poison", "Fan")
    )
    original_decode = markup.decoded
    monkeypatch.setattr(
        markup,
        "decoded",
        lambda text: 1 / 0 if text == "poison" else original_decode(text),
    )
    result = markup.CardFinder([".card"], [["h3"]]).cards(page)
    assert result == (1, [([(1, ["\ufffd"], None)],), ([],), ([(1, ["Fan"], None)],)])


def test_unclosed_cards_are_scanned_in_near_linear_time():
    start_time = time.process_time()
    _, parsed_cards = markup.CardFinder([".card"], [["h3"], [".price"]]).cards(
        "<div class=card><h3>Fan</h3>" * 40_000
    )
    assert len(parsed_cards) == 40_000 and time.process_time() - start_time < 5


def test_entity_like_query_parameter_is_preserved_as_in_browsers():
    result = markup.CardFinder([".card"], [["a"]]).cards(
        cards('<a href="?a=1&amp;b=2&copy=3">&copy</a>')
    )
    assert result == (1, [([(1, ["©"], "?a=1&b=2&copy=3")],)])


@pytest.mark.parametrize("selector", ["ul > li", "a:hover", "", "a,,b", "[href^=x]"])
def test_unsupported_selector_is_rejected_before_parsing(selector):
    with pytest.raises(ValueError, match="selector"):
        markup.CardFinder([selector], [])


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<a b='",
        "<!--",
        "<script>",
        "</",
        "<b>",
        "</b>",
        "<a b=",
        "<!",
        "<b></i>",
    ],
)
def test_pathological_markup_is_scanned_in_linear_time(piece):
    # The malformed pages are synthetic.
    start_time = time.process_time()
    assert markup.CardFinder([".card"], [["h3"]]).cards(piece * 100_000) == (None, [])
    assert time.process_time() - start_time < 5


def test_page_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_physical_plan(scraping.extract_document_order(spark, sample.folder))
    scan = next(
        line for line in plan.splitlines() if "FileScan" in line and "html" in line
    )
    assert "EqualTo(retailer,Q.VOLT)" in scan
    assert "final_url" not in scan
