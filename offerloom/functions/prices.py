"""Parse prices and discounts from retailers' display strings."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    try_divide,
    when,
)

from offerloom.functions.text import DIGIT, SPACE, strip
from offerloom.schemas import NOT_AVAILABLE

# Translation table from non-ASCII Unicode decimal digits to their ASCII equivalents.
_NON_ASCII_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x20000))))
_ASCII_EQUIVALENTS = "".join(
    str(unicodedata.decimal(digit)) for digit in _NON_ASCII_DIGITS
)

PARSE_ERROR_RATIO = 10  # Maximum plausible ratio between two prices of the same listing

_NOISE_OR_EARLIER_SEPARATOR = rf"[^{DIGIT}.,]+|[.,](?=[^.,]*[.,])"
_FIRST_NUMBER = rf"{DIGIT}++(?:(?:[.,]|{SPACE}(?={DIGIT}{{3}}(?!{DIGIT}))){DIGIT}++)*+"
_GROUPING_SEPARATOR = rf"{SPACE}|[.,](?!{DIGIT}{{1,2}}\z)"


def price_characters(shown: Column) -> Column:
    """Remove words and symbols from a displayed price."""
    return strip(regexp_replace(shown, f"[^{DIGIT}.,{SPACE}]+", ""))


def price_text(shown: Column) -> Column:
    """Return the price string stored on offers: :func:`price_characters`, or ``N/A`` if null or empty."""
    return coalesce(nullif(price_characters(shown), lit("")), lit(NOT_AVAILABLE))


def price_value(shown: Column) -> Column:
    """Parse all digits as one number with the last ``.`` or ``,`` as the decimal point, defaulting to 0.0.

    Published messages and snapshots store this value. It parses ``1,450`` as 1.45 and concatenates
    price ranges, so prefer :func:`grouped_price_value` unless the result must match a stored value.
    """
    number = regexp_replace(shown, _NOISE_OR_EARLIER_SEPARATOR, "")
    return coalesce(_as_double(number), lit(0.0))


def grouped_price_value(shown: Column) -> Column:
    """Parse the first number in the string, handling thousands separators. Return null if there are no digits."""
    number = regexp_extract(shown, _FIRST_NUMBER, 0)
    return _as_double(regexp_replace(number, _GROUPING_SEPARATOR, ""))


def _as_double(number: Column) -> Column:
    return translate(
        number, "," + _NON_ASCII_DIGITS, "." + _ASCII_EQUIVALENTS
    ).try_cast("double")


def percent_off(old_price: Column, price: Column) -> Column:
    """Return the percentage price drop, computed in doubles and truncated to an int, or null if there is no drop."""
    return when(
        old_price > price,
        (try_divide(old_price - price, old_price) * 100).try_cast("int"),
    )


def is_price_parse_error(price: Column, other_price: Column) -> Column:
    """Check whether two prices of a listing differ enough to imply a lost separator or a concatenated range."""
    return (price * PARSE_ERROR_RATIO < other_price) | (
        price > other_price * PARSE_ERROR_RATIO
    )


def format_discount(percent: Column) -> Column:
    """Format an offer's discount as ``20%``, or ``N/A`` if null."""
    return coalesce(concat(percent.cast("string"), lit("%")), lit(NOT_AVAILABLE))


def stated_percent(discount: Column) -> Column:
    """Parse a discount like ``20%`` or ``20``. Return null for other formats, such as ``N/A`` or ``up to 50%``."""
    return when(
        discount.rlike(r"\A[0-9]{1,3}%?\z"), replace(discount, lit("%")).try_cast("int")
    )
