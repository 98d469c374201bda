"""Display labels for deal cards and filter lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_string,
    lit,
    lpad,
    replace,
    shiftright,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
)

# The fractional part of any double of at least half a cent fits in twice this many bits.
_HALF_BITS = 30


def card_description(category: Column, percent: Column) -> Column:
    """``air fryer • 20% off``; the category alone without a discount, and null without a category."""
    discount = concat(lit(" • "), percent.cast("string"), lit("% off"))
    return concat(replace(category, lit("_"), lit(" ")), coalesce(discount, lit("")))


def category_label(category: Column) -> Column:
    """Format ``smart_TV`` as ``Smart TV``, uppercasing each word's first letter and preserving the rest."""
    words = transform(
        split(category, "_"),
        lambda word: concat(upper(substring(word, 1, 1)), substr(word, lit(2))),
    )
    return array_join(words, " ")


def price_label(price: Column, currency: Column) -> Column:
    """Format a price as ``1299.00 EGP``, matching browser rounding.

    Browsers round the exact binary value, so 1.005 becomes ``1.00``. Spark rounds the shortest
    decimal representation and gives ``1.01``, so the cents are computed with integer arithmetic.
    """
    abs_price = F.abs(price)
    units = abs_price.try_cast("long")
    cents = _rounded_cents(abs_price - units)
    exact_amount = concat(
        (units + (cents == 100).cast("long")).cast("string"),
        lit("."),
        lpad((cents % 100).cast("string"), 2, "0"),
    )
    amount = coalesce(
        exact_amount, when(abs_price.isNotNull(), format_string("%.2f", abs_price))
    )
    return concat(when(price < 0, "-").otherwise(""), amount, lit(" "), currency)


def _rounded_cents(fraction: Column) -> Column:
    """Round a fraction to 0-100 cents. The high and low bits are multiplied separately to avoid overflow."""
    bits = (fraction * 4**_HALF_BITS).cast("long")
    high = shiftright(bits, _HALF_BITS)
    low = bits.bitwiseAND(2**_HALF_BITS - 1)
    return shiftright(
        high * 100 + shiftright(low * 100, _HALF_BITS) + 2 ** (_HALF_BITS - 1),
        _HALF_BITS,
    )
