"""Test column functions against known values and pure Python reference implementations."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from offerloom.functions import labels, links, payloads, prices, text, times
from tests.helpers import create_df
from tests.page_oracle import reference_parse_price

# Each example is a whole column of values, so few are needed.
few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def apply(spark, function, values, *dtypes):
    """Apply a column function to each value or argument tuple and return the results as a list."""
    dtypes = dtypes or ("string",)
    rows = [value if len(dtypes) > 1 else (value,) for value in values]
    df = create_df(
        spark,
        rows,
        ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(dtypes)),
    )
    return df.select(function(*map(col, df.columns))).toArrow()[0].to_pylist()


def assert_function_results(spark, function, cases: dict, *dtypes):
    assert dict(zip(cases, apply(spark, function, list(cases), *dtypes))) == cases


def test_price_parsers_on_known_values(spark):
    cases = {
        "EGP 1,299.00": ("1,299.00", 1299.0, 1299.0),
        "1.299,50": ("1.299,50", 1299.5, 1299.5),
        "EGP 2 499": ("2 499", 2499.0, 2499.0),
        "2 4990": ("2 4990", 24990.0, 2.0),
        "1,299": ("1,299", 1.299, 1299.0),
        "1,234,567": ("1,234,567", 1234.567, 1234567.0),
        "L.E. 500": (".. 500", 0.5, 500.0),
        "100 - 200": ("100  200", 100200.0, 100.0),
        "-5": ("5", 5.0, 5.0),
        "١٢٩٩": ("١٢٩٩", 1299.0, 1299.0),
        "𝟙𝟚.５": ("𝟙𝟚.５", 12.5, 12.5),
        "\xa0999\n": ("999", 999.0, 999.0),
        "m²": ("N/A", 0.0, None),
        "Sold out.": (".", 0.0, None),
        "": ("N/A", 0.0, None),
        None: ("N/A", 0.0, None),
    }
    for index, parser in enumerate(
        [prices.price_text, prices.price_value, prices.grouped_price_value]
    ):
        assert_function_results(
            spark,
            parser,
            {raw_price: expected[index] for raw_price, expected in cases.items()},
        )


@few_examples
@given(
    st.lists(
        st.text("0123456789٣۴५.,  \xa0-eEGP", max_size=14), min_size=100, max_size=100
    )
)
def test_price_value_matches_reference_before_and_after_cleaning(spark, raw_prices):
    expected = [reference_parse_price(value) for value in raw_prices]
    assert apply(spark, prices.price_value, raw_prices) == expected
    assert (
        apply(
            spark,
            lambda value: prices.price_value(prices.price_text(value)),
            raw_prices,
        )
        == expected
    )


def test_overflowing_price_yields_null_discount(spark):
    def compute_discount(raw_price):
        return prices.percent_off(
            prices.grouped_price_value(raw_price), prices.price_value(lit("1"))
        )

    assert apply(spark, compute_discount, ["1,000" * 20_000]) == [None]


def test_discounts_are_truncated_in_double_precision(spark):
    cases = {
        (100, 80): "20%",
        (3, 1): "66%",
        (100, 71): "28%",
        (1000, 999): "0%",
        (100, 0): "100%",
        (0, 0): "N/A",
    }
    assert_function_results(
        spark,
        lambda old, new: prices.format_discount(prices.percent_off(old, new)),
        cases,
        "double",
        "double",
    )


def test_stated_percent_parses_only_plain_integers(spark):
    invalid_cases = dict.fromkeys(
        ["N/A", "", None, "-30%", "up to 50%", "1000", "20.0", "20%\n", " 20", "٢٠"]
    )
    assert_function_results(
        spark, prices.stated_percent, {"20%": 20, "7": 7, "007%": 7} | invalid_cases
    )


@few_examples
@given(
    st.lists(
        st.floats(-1e15, 1e15) | st.integers(0, 10**7).map(lambda n: n / 1000),
        min_size=100,
        max_size=100,
    )
)
def test_price_labels_round_the_exact_binary_value(spark, values):
    values = [
        value or 0.0 for value in [*values, 1.005, 0.125, 2.675, 0.995, 99.999, 0.005]
    ]
    expected = [
        f"{Decimal(value).quantize(Decimal('0.01'), ROUND_HALF_UP)} EGP"
        for value in values
    ]
    assert (
        apply(
            spark, lambda price: labels.price_label(price, lit("EGP")), values, "double"
        )
        == expected
    )


def test_card_description_and_label_formatting(spark):
    descriptions = {
        ("air_fryer", 20): "air fryer • 20% off",
        ("air_fryer", None): "air fryer",
        (None, 20): None,
    }
    assert_function_results(
        spark, labels.card_description, descriptions, "string", "int"
    )
    assert_function_results(
        spark,
        labels.category_label,
        {
            "smart_TV": "Smart TV",
            "deep fryer": "Deep fryer",
            "_é__b": " É  B",
            None: None,
        },
    )
    assert_function_results(
        spark,
        labels.price_label,
        {(None, "EGP"): None, (1.0, None): None},
        "double",
        "string",
    )


def test_absolute_link_concatenates_without_url_resolution(spark):
    cases = {
        ("/p/1", "https://a.example"): "https://a.example/p/1",
        ("p/1", "https://a.example"): "https://a.examplep/1",
        ("http://b.example", "https://a.example"): "http://b.example",
        ("/p/1", None): "/p/1",
        ("", "https://a.example"): "",
        (None, "https://a.example"): "",
        ("😀" * 600, "x"): "x" + "😀" * 499,
    }
    assert_function_results(spark, links.absolute_link, cases, "string", "string")


def test_tokenization_and_whitespace_handling_are_unicode_aware(spark):
    assert_function_results(
        spark,
        text.word_set,
        {
            "CRÈME 2.5L, crème_قلاية 🔥": ["2", "5l", "crème", "قلاية"],
            "!": [],
            None: [],
        },
    )
    assert_function_results(spark, text.strip, {"  a b　\n": "a b", "​a": "​a"})
    assert_function_results(spark, text.squeeze, {"\xa0a \n\xa0b ": "a b"})


@pytest.mark.usefixtures("as_if_large")
def test_time_functions_ignore_session_time_zone(spark):
    # This time of day falls in a daylight saving gap in the session time zone.
    instant = datetime(2026, 3, 8, 2, 30, 0, 500, tzinfo=UTC)
    iso_strings = [
        "2026-03-08T02:30:00.0005",
        "2026-03-08T02:30:00.000500Z",
        "2026-03-07T23:00:00.0005-03:30",
    ]
    assert_function_results(
        spark,
        times.parse_iso_time,
        dict.fromkeys(iso_strings, instant)
        | dict.fromkeys(["2026-02-30T00:00:00", "2026"]),
    )
    assert_function_results(
        spark,
        times.iso_text,
        {instant: "2026-03-08T02:30:00.000500", None: None},
        "timestamp",
    )
    assert_function_results(
        spark,
        times.utc_day,
        {instant: date(2026, 3, 8), instant.replace(year=1969): date(1969, 3, 8)},
        "timestamp",
    )
    assert_function_results(
        spark,
        times.utc_week,
        {instant: date(2026, 3, 2), instant.replace(day=9): date(2026, 3, 9)},
        "timestamp",
    )


def test_parse_document_is_complete_only_if_entire_text_is_valid_json(spark):
    # The malformed payloads are synthetic.
    cases = {' {"a": 1} ': True, '{"a": "x"}': True} | dict.fromkeys(
        ['{"a": 1} x', '{"a": 1}}', '{"a":', "", "{'a': 1}"]
    )
    df = create_df(spark, [(value,) for value in cases], "text string")
    parsed_df = df.select("text", payloads.parse_document(col("text"), "struct<a int>"))
    assert dict(parsed_df.select("text", "complete").collect()) == cases
