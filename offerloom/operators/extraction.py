"""Extract offers from saved search pages.

Each page is parsed once and remains a single row, with its cards and offers in array columns.
Per-page limits, counts and numbering therefore need no shuffle and work in both batch and streaming.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    get,
    inline,
    length,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from offerloom.functions.links import absolute_link
from offerloom.functions.prices import (
    format_discount,
    percent_off,
    price_characters,
    price_value,
)
from offerloom.functions.text import truncate, has_digit, null_to_empty, squeeze, strip
from offerloom.functions.times import epoch_day
from offerloom.operators import markup
from offerloom.operators.ordered import sort_within_groups, running_total
from offerloom.operators.profiles import CASCADE, collect_profiles
from offerloom.schemas import NOT_AVAILABLE, TITLE_LIMIT
from offerloom.session import limit_arrow_batches, ensure_parallelism

# Pickle the markup module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)

OK = "ok"
OFFER_FIELDS = ("retailer", "item", "price", "url", "discount")
PAGE_FIELDS = ("page_id", "run_id", "retailer", "fetched_at")

_CARD_FIELDS = ("title", "price", "old_price", "link")
_MATCH_TYPE = pa.struct(
    {"selector_no": pa.int32(), "texts": pa.list_(pa.string()), "href": pa.string()}
)
_CARD_TYPE = pa.struct({field: pa.list_(_MATCH_TYPE) for field in _CARD_FIELDS})
_SCAN_TYPE = pa.struct(
    {"group_no": pa.int32(), "cards": pa.list_(_CARD_TYPE), "error": pa.string()}
)
# Limit the HTML scanned per output batch: as Python objects, cards use many times the memory of their HTML.
_SCAN_BYTES = 2**20

# In cascade mode, the first selector whose value passes the field's validator is used.
_FIELD_VALIDATORS: dict[str, Callable[[Column], Column]] = {
    "title": lambda text: length(text) > 3,
    "price": has_digit,
    "link": lambda href: href != "",
}


def find_cards(
    pages: DataFrame, profiles: DataFrame, *, read_fields: bool = True
) -> DataFrame:
    """Return one row per page with its ``status``, ``group_no``, ``cards`` and profile settings.

    The status is ``no_profile``, ``failed`` (missing HTML, an HTTP error, or a parse failure
    with the cause in ``error``), ``no_cards`` or ``ok``. If ``read_fields`` is false, cards
    are only counted, which is faster. Page rows are large, so this also applies
    :func:`~offerloom.session.limit_arrow_batches` to their session.
    """
    limit_arrow_batches(pages.sparkSession)
    selectors = {
        row.retailer: (
            row.card_selectors,
            [
                row[f"{field}_selectors"] if read_fields else []
                for field in _CARD_FIELDS
            ],
        )
        for row in collect_profiles(profiles)
    }
    html_bytes = when(zeroifnull("http_status") < 400, col("html").cast("binary"))
    inputs = ensure_parallelism(
        pages.select(*PAGE_FIELDS, "http_status", html_bytes.alias("html"))
    )
    output_schema = StructType(
        [*inputs.drop("html").schema, StructField("scan", from_arrow_type(_SCAN_TYPE))]
    )
    settings = profiles.select(
        "retailer", "run_order", "extract_mode", "base_url", "card_cap", "offer_cap"
    )
    status = (
        when(col("extract_mode").isNull(), "no_profile")
        .when(col("cards").isNull(), "failed")
        .when(col("group_no").isNull(), "no_cards")
        .otherwise(OK)
    )
    return (
        inputs.mapInArrow(_page_scanner(selectors), output_schema)
        .select(*PAGE_FIELDS, "http_status", "scan.*")
        .join(broadcast(settings), "retailer", "left")
        .withColumns({"status": status, "cards": coalesce("cards", array())})
    )


def _page_scanner(
    selectors: dict[str, tuple],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that replaces ``html`` with ``scan``. Fails fast on invalid selectors."""
    for selector_lists in selectors.values():
        markup.CardFinder(*selector_lists)

    def scan_page(finder: markup.CardFinder | None, html: bytes | None) -> tuple | None:
        if finder is None or html is None:
            return None
        try:
            return (*finder.cards(html.decode(errors="replace")), None)
        except Exception as error:
            return (None, None, repr(error))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = markup.build_card_finders(selectors)
        for batch in batches:
            page_metadata = batch.drop_columns("html")
            scans = []
            scanned_bytes = 0
            for end, (retailer, page) in enumerate(
                zip(batch["retailer"], batch["html"]), 1
            ):
                html = page.as_py()
                scans.append(scan_page(finders.get(retailer.as_py()), html))
                scanned_bytes += len(html or b"")
                if scanned_bytes >= _SCAN_BYTES or end == len(batch):
                    yield page_metadata[end - len(scans) : end].append_column(
                        "scan", pa.array(scans, _SCAN_TYPE)
                    )
                    scans, scanned_bytes = [], 0

    return scan_batches


def parse_pages(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Run :func:`find_cards` and replace each page's cards with ``card_count`` and an ``offers`` array."""
    valid_cards = F.filter(
        _parse_cards(), lambda reading: _rejection_reason(reading).isNull()
    )
    output_cols = {
        "card_count": size("cards"),
        "offers": transform(valid_cards, _with_discount),
    }
    return find_cards(pages, profiles).withColumns(output_cols).drop("cards")


def find_invalid_cards(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return rejected or suspect cards with their parsed fields and the first applicable ``reason``."""
    reading = col("reading")
    warning_reason = (
        when(
            (col("extract_mode") == CASCADE)
            & ~_FIELD_VALIDATORS["title"](reading["item"]),
            "short_title",
        )
        .when(~has_digit(reading["price"]), "unreadable_price")
        .when(reading["url"] == "", "no_link")
    )
    cards = find_cards(pages, profiles).withColumn("reading", explode(_parse_cards()))
    return cards.select(
        "page_id",
        "reading.position",
        "retailer",
        *(f"reading.{name}" for name in ("item", "price", "url")),
        coalesce(_rejection_reason(reading), warning_reason).alias("reason"),
        _rejection_reason(reading).isNotNull().alias("dropped"),
    ).where(col("reason").isNotNull())


def _parse_cards() -> Column:
    """Parse every card on a page, including invalid ones."""
    by_cascade = when(
        col("extract_mode") == CASCADE, transform("cards", _parse_by_selector_priority)
    )
    return by_cascade.otherwise(transform("cards", _parse_in_document_order))


def _parse_by_selector_priority(card: Column, position: Column) -> Column:
    """Select and clean each field's first valid candidate, falling back to the last candidate as is."""

    def select_value(field: str, clean: Callable[[Column], Column]) -> Column:
        candidates = _candidate_values(card, field)
        first_valid = get(F.filter(candidates, _FIELD_VALIDATORS[field]), 0)
        return coalesce(clean(first_valid), try_element_at(candidates, lit(-1)))

    return struct(
        position.alias("position"),
        select_value("title", lambda title: truncate(title, TITLE_LIMIT)).alias("item"),
        select_value("price", price_characters).alias("price"),
        lit(None).cast("string").alias("original_price"),
        select_value("link", lambda href: absolute_link(href, col("base_url"))).alias(
            "url"
        ),
    )


def _parse_in_document_order(card: Column, position: Column) -> Column:
    """Use the first match for each field. An old price that appears first is parsed as the current price."""
    title, price, old_price = (
        get(card[field], 0) for field in ("title", "price", "old_price")
    )
    return struct(
        position.alias("position"),
        truncate(_concat_texts(transform(title["texts"], strip)), TITLE_LIMIT).alias(
            "item"
        ),
        price_characters(_concat_texts(price["texts"])).alias("price"),
        nullif(price_characters(_concat_texts(old_price["texts"])), lit("")).alias(
            "original_price"
        ),
        absolute_link(title["href"], col("base_url")).alias("url"),
    )


def _candidate_values(card: Column, field: str) -> Column:
    """Return the values matched by a field's selectors, in selector order."""
    matches = sort_array(card[field])
    return (
        matches["href"]
        if field == "link"
        else transform(matches["texts"], lambda texts: squeeze(_concat_texts(texts)))
    )


def _concat_texts(texts: Column) -> Column:
    return array_join(texts, "")


def _rejection_reason(reading: Column) -> Column:
    """Return the reason a parsed card is rejected, or null if it is a valid offer."""
    min_title_length = when(col("extract_mode") == CASCADE, 1).otherwise(3)
    no_title = length(null_to_empty(reading["item"])) < min_title_length
    return when(no_title, "no_title").when(
        null_to_empty(reading["price"]) == "", "no_price"
    )


def _with_discount(reading: Column) -> Column:
    old_price = reading["original_price"]
    percent = when(
        old_price.isNotNull(),
        percent_off(price_value(old_price), price_value(reading["price"])),
    )
    return reading.withField("discount", format_discount(percent))


def leading_offers(card_cap: int | None = None, offer_cap: int | None = None) -> Column:
    """Return the first ``offer_cap`` offers from a page's first ``card_cap`` cards. Caps default to the profile's."""
    card_limit = col("card_cap") if card_cap is None else lit(card_cap)
    offer_limit = col("offer_cap") if offer_cap is None else lit(offer_cap)
    eligible_offers = F.filter("offers", lambda offer: offer["position"] < card_limit)
    return F.filter(
        eligible_offers, lambda _, index: offer_limit.isNull() | (index < offer_limit)
    )


def explode_offers(
    parsed_pages: DataFrame, offers: Column | str = "offers"
) -> DataFrame:
    """Explode :func:`parse_pages` output to one row per offer, with a 1-based ``offer_no`` per page."""
    # A non-outer explode would add a size filter that evaluates each page's offers a second time.
    exploded = parsed_pages.select(
        "*", posexplode_outer(offers).alias("index", "offer")
    ).where(col("index").isNotNull())
    return exploded.select(
        *parsed_pages.drop("offers").columns,
        (col("index") + 1).alias("offer_no"),
        "offer.*",
    )


def explode_offers_in_run_order(parsed_pages: DataFrame) -> DataFrame:
    """Apply :func:`explode_offers`, numbering ``offer_no`` across the whole run in retailer run order."""
    pages_with_offers = parsed_pages.where(size("offers") > 0).select(
        *PAGE_FIELDS, "run_order", "offers"
    )
    cumulative = sort_within_groups(
        pages_with_offers, ["run_id"], ["run_order", "page_id"]
    ).scan(through=running_total(size("offers")))
    offers = explode_offers(
        cumulative.rows.withColumn("before", col("through") - size("offers"))
    )
    return offers.withColumn(
        "offer_no", (col("before") + col("offer_no")).cast("int")
    ).drop("through", "before")


def find_pages_without_offers(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages that produced no offers, each with a ``reason``."""
    reason = when(col("status") == OK, "no_usable_cards").otherwise(col("status"))
    return parsed_pages.where(size("offers") == 0).select(
        *PAGE_FIELDS, "http_status", reason.alias("reason"), "error"
    )


def summarize_runs(parsed_pages: DataFrame) -> DataFrame:
    """Count pages, cards and offers per run and retailer, plus a total row per run with a null retailer."""
    capped_offers = col("kept")
    page_metrics = parsed_pages.withColumn("kept", leading_offers()).select(
        "run_id",
        "retailer",
        lit(1).alias("pages"),
        col("status").isin("no_profile", "failed").cast("int").alias("failed_pages"),
        col("card_count").alias("cards_found"),
        size("offers").alias("offers_extracted"),
        size(capped_offers).alias("offers_kept"),
        size(
            F.filter(capped_offers, lambda offer: offer["price"] != NOT_AVAILABLE)
        ).alias("valid_offers"),
    )
    grouped = page_metrics.groupingSets(
        [["run_id", "retailer"], ["run_id"]], "run_id", "retailer"
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in page_metrics.columns[2:]))


def selector_usage(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the cards each cascade selector matched and those for which it supplied the first valid value."""
    cascade_profiles = profiles.where(col("extract_mode") == CASCADE)
    cards = find_cards(
        filter_pages_by_profiles(pages, cascade_profiles), cascade_profiles
    ).select("retailer", explode("cards").alias("card"))

    def summarize_matches(field: str) -> Column:
        selector_numbers = sort_array(col("card")[field]["selector_no"])
        first_valid_pos = array_position(
            transform(_candidate_values(col("card"), field), _FIELD_VALIDATORS[field]),
            True,
        )
        chosen_selector = get(selector_numbers, first_valid_pos.cast("int") - 1)
        return struct(
            lit(field).alias("field"),
            selector_numbers.alias("matched"),
            chosen_selector.alias("winner"),
        )

    counts = (
        cards.select(
            "retailer", inline(array(*map(summarize_matches, _FIELD_VALIDATORS)))
        )
        .withColumn("selector_no", explode("matched"))
        .groupBy("retailer", "field", "selector_no")
        .agg(
            count("*").alias("matched_cards"),
            count_if(col("selector_no") == col("winner")).alias("won_cards"),
        )
    )
    selectors = (
        cascade_profiles.unpivot(
            "retailer",
            [col(f"{field}_selectors").alias(field) for field in _FIELD_VALIDATORS],
            "field",
            "list",
        )
        .select("retailer", "field", posexplode("list").alias("index", "selector"))
        .select(
            "retailer", "field", (col("index") + 1).alias("selector_no"), "selector"
        )
    )
    return selectors.join(counts, ["retailer", "field", "selector_no"], "left").fillna(
        0, ["matched_cards", "won_cards"]
    )


def daily_selector_health(
    pages: DataFrame, profiles: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Compare the primary card selector's daily page match rate with the lookback window, per retailer.

    ``drifted`` flags days whose match rate is less than half the rate over the preceding ``lookback_days``.
    """
    group_no = col("group_no")
    daily_counts = (
        find_cards(pages, profiles, read_fields=False)
        .where(col("status").isin(OK, "no_cards"))
        .groupBy("retailer", epoch_day(col("fetched_at")).alias("day"))
        .agg(
            count("*").alias("pages"),
            count_if(group_no == 1).alias("primary_pages"),
            count_if(group_no > 1).alias("fallback_pages"),
            count_if(group_no.isNull()).alias("empty_pages"),
        )
    )
    lookback_window = (
        Window.partitionBy("retailer").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    prior_primary = F.sum("primary_pages").over(lookback_window)
    prior_pages = F.sum("pages").over(lookback_window)
    decimal_type = "decimal(19, 0)"
    has_drifted = col("primary_pages").cast(
        decimal_type
    ) * 2 * prior_pages < prior_primary.cast(decimal_type) * col("pages")
    return daily_counts.select(
        "retailer",
        date_from_unix_date("day").alias("fetch_day"),
        *daily_counts.columns[2:],
        (col("primary_pages") / col("pages")).alias("primary_share"),
        (prior_primary / prior_pages).alias("prior_share"),
        has_drifted.eqNullSafe(True).alias("drifted"),
    )


def filter_pages_by_profiles(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Filter pages to the profiles' retailers, using a predicate that can be pushed down to the scan."""
    return pages.where(
        col("retailer").isin([row.retailer for row in collect_profiles(profiles)])
    )
