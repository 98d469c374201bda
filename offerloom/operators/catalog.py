"""Listing catalogue and price history, built from repeated scrapes.

A listing is one product at one retailer, keyed by URL. A deal is one observation of a listing.
Functions in this module take the output of :func:`parse_deals`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    every,
    exp,
    explode,
    get,
    grouping_id,
    lit,
    log,
    min_by,
    nullif,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from offerloom.functions.prices import is_price_parse_error, stated_percent
from offerloom.functions.times import HOUR, epoch_day, elapsed_micros, utc_week
from offerloom.operators.joins import lookup_join
from offerloom.operators.ordered import (
    next_non_null,
    sort_within_groups,
    previous_non_null,
    running_total,
)
from offerloom.operators.ranking import get_latest_rows
from offerloom.schemas import FEED_THRESHOLD

SCRAPE_ORDER = ("scraped_at", "id")
CATALOG_SCHEMA = """
    product_url string, id string, retailer string, product_name string, category string, price double,
    pct int, first_seen timestamp, last_seen timestamp, sightings bigint, lowest_price double"""


def parse_deals(snapshot: DataFrame) -> DataFrame:
    """Cast ``scraped_at`` to a timestamp and parse the stated discount into ``pct``."""
    return snapshot.withColumns(
        {
            "scraped_at": col("scraped_at").try_cast("timestamp"),
            "pct": stated_percent(col("discount_percentage")),
        }
    )


def filter_listed_deals(deals: DataFrame) -> DataFrame:
    """Keep deals with a non-empty ``product_url``."""
    return deals.where(col("product_url") != "")


def filter_priced_deals(deals: DataFrame) -> DataFrame:
    """Keep deals with a successfully parsed (positive) price."""
    return deals.where(col("price") > 0)


def get_latest_deals(deals: DataFrame) -> DataFrame:
    """Return the latest deal for each listing."""
    return get_latest_rows(filter_listed_deals(deals), ["product_url"], SCRAPE_ORDER)


def get_listing_categories(deals: DataFrame) -> DataFrame:
    """Return each listing's latest non-null ``category``, keyed by ``url``. Messages do not include a category."""
    return get_latest_deals(deals.where(col("category").isNotNull())).select(
        col("product_url").alias("url"), "category"
    )


def to_catalog_entries(deals: DataFrame) -> DataFrame:
    """Convert each listed deal to a catalogue row representing a single observation."""
    return filter_listed_deals(deals).select(
        *("product_url", "id", "retailer", "product_name", "category", "price", "pct"),
        col("scraped_at").alias("first_seen"),
        col("scraped_at").alias("last_seen"),
        lit(1).cast("long").alias("sightings"),
        when(col("price") > 0, col("price")).alias("lowest_price"),
    )


def merge_catalog_entries(entries: DataFrame) -> DataFrame:
    """Merge catalogue rows into one per listing. The merge is commutative and associative."""
    latest_cols = ["id", "retailer", "product_name", "category", "price", "pct"]
    merged = entries.groupBy("product_url").agg(
        F.max(struct("last_seen", *latest_cols)).alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.sum("sightings").alias("sightings"),
        F.min("lowest_price").alias("lowest_price"),
    )
    return merged.select("*", "latest.*").select(*entries.columns)


def build_price_periods(deals: DataFrame) -> DataFrame:
    """Build each listing's price history as contiguous SCD Type 2 periods; the current one has a null ``valid_to``."""
    price = col("price")
    is_period_start = ~price.eqNullSafe(col("price_before"))
    observations = (
        sort_within_groups(
            filter_priced_deals(filter_listed_deals(deals)).select(
                "product_url", *SCRAPE_ORDER, "price"
            ),
            ["product_url"],
            SCRAPE_ORDER,
        )
        .scan(
            price_before=previous_non_null(price),
            next_seen=next_non_null(col("scraped_at")),
        )
        .scan(period_no=running_total(is_period_start.cast("int")))
    )
    return observations.rows.groupBy(
        "product_url", col("period_no").cast("int").alias("period_no"), "price"
    ).agg(
        F.max(when(is_period_start, col("price_before"))).alias("previous_price"),
        F.min("scraped_at").alias("valid_from"),
        when(every(col("next_seen").isNotNull()), F.max("next_seen")).alias("valid_to"),
        count("*").alias("sightings"),
    )


def find_short_discount_periods(
    deals: DataFrame, min_pct: int = 40, max_hours: int = 24
) -> DataFrame:
    """Find periods discounted by at least ``min_pct`` whose observed start and end are at most ``max_hours`` apart."""
    is_deep_discount = zeroifnull("pct") >= min_pct
    observations = filter_priced_deals(filter_listed_deals(deals)).select(
        "product_url", *SCRAPE_ORDER, "price", "pct"
    )
    discounted = (
        sort_within_groups(observations, ["product_url"], SCRAPE_ORDER)
        .scan(
            was_deep=previous_non_null(is_deep_discount),
            next_seen=next_non_null(col("scraped_at")),
        )
        .where(is_deep_discount)
        .scan(spell_no=running_total(col("was_deep").eqNullSafe(False).cast("int")))
        # Period 0 was already in progress at the listing's first scrape, so its start is unknown.
        .where(col("spell_no") > 0)
    )
    periods = discounted.rows.groupBy("product_url", "spell_no").agg(
        min_by("id", struct(*SCRAPE_ORDER)).alias("first_id"),
        F.min("scraped_at").alias("started_at"),
        when(every(col("next_seen").isNotNull()), F.max("next_seen")).alias("ended_at"),
        count("*").alias("sightings"),
        F.max("pct").alias("max_pct"),
        F.min("price").alias("lowest_price"),
    )
    is_short = elapsed_micros(col("started_at"), col("ended_at")) <= max_hours * HOUR
    return periods.where(is_short).select(
        "first_id", "product_url", *periods.columns[3:]
    )


def compare_weekly_prices(deals: DataFrame, *fields: str) -> DataFrame:
    """Return each listing's weekly closing price, ``new_price``, with the previous week's, ``old_price``.

    Either is null if its week has no observations. ``fields`` come from the same observation as ``new_price``.
    """
    observations = filter_priced_deals(filter_listed_deals(deals)).withColumn(
        "week_start", utc_week(col("scraped_at"))
    )
    is_current_week = col("days_later") == 0
    return (
        get_latest_rows(observations, ["product_url", "week_start"], SCRAPE_ORDER)
        .withColumn("days_later", explode(lit([0, 7])))
        .groupBy(
            date_add("week_start", "days_later").alias("week_start"), "product_url"
        )
        .agg(
            F.max(when(~is_current_week, col("price"))).alias("old_price"),
            F.max(when(is_current_week, col("price"))).alias("new_price"),
            *(F.max(when(is_current_week, col(name))).alias(name) for name in fields),
        )
    )


def compute_chained_price_index(deals: DataFrame) -> DataFrame:
    """Compute a weekly price index per retailer and category, with a base of 100 before each group's first row.

    The weekly factor is the geometric mean of price ratios for listings observed in both that week and the previous
    one (a chained Jevons index), so adding or removing expensive products does not by itself move the index.
    """
    old = col("old_price")
    new = col("new_price")
    group_cols = ["retailer", "category"]
    weekly_changes = (
        compare_weekly_prices(deals, *group_cols)
        .where(~is_price_parse_error(new, old))
        .groupBy(*group_cols, "week_start")
        .agg(count("*").alias("matched_listings"), avg(log(new / old)).alias("step"))
    )
    log_index = F.sum("step").over(
        Window.partitionBy(*group_cols).orderBy("week_start")
    )
    return weekly_changes.withColumns(
        {"weekly_factor": exp("step"), "price_index": 100 * exp(log_index)}
    ).drop("step")


def find_weekly_changes(deals: DataFrame) -> DataFrame:
    """Find listings that were added, removed or repriced week over week."""
    week = col("week_start")
    old = col("old_price")
    new = col("new_price")
    first = utc_week(F.min("scraped_at"))
    last = utc_week(F.max("scraped_at"))
    bounds = (
        filter_priced_deals(filter_listed_deals(deals))
        .agg(struct(first.alias("first"), last.alias("last")))
        .scalar()
    )
    kind = (
        when(old.isNull(), "new")
        .when(new.isNull(), "gone")
        .when(new < old, "cheaper")
        .otherwise("dearer")
    )
    changed = compare_weekly_prices(deals).where(
        (week > bounds["first"]) & (week <= bounds["last"]) & ~old.eqNullSafe(new)
    )
    return changed.select(week, "product_url", kind.alias("change_kind"), old, new)


def flag_bargains(
    deals: DataFrame, lookback_days: int = 30, min_days: int = 3
) -> DataFrame:
    """Flag whether each feed deal is at least 10% below its listing's baseline, ``usual_price``.

    The baseline is the rolling median of daily closing prices before the deal's day. The window
    runs over closing prices only, so even the most frequently scraped listing has just one row per day.
    """
    observations = filter_priced_deals(filter_listed_deals(deals)).withColumn(
        "day", epoch_day(col("scraped_at"))
    )
    lookback_window = (
        Window.partitionBy("product_url")
        .orderBy("day")
        .rangeBetween(-lookback_days, -1)
    )
    num_days = size("recent")
    baseline_prices = (
        get_latest_rows(observations, ["product_url", "day"], SCRAPE_ORDER)
        .withColumn("recent", collect_list("price").over(lookback_window))
        .select(
            "product_url",
            "day",
            num_days.alias("days_known"),
            when(
                num_days >= min_days,
                get(sort_array("recent"), shiftright(num_days - 1, 1)),
            ).alias("usual_price"),
        )
    )
    verdict = (
        when(col("usual_price").isNull(), "unknown")
        .when(col("price") * 10 <= col("usual_price") * 9, "genuine")
        .otherwise("doubtful")
    )
    feed_deals = observations.where(col("pct") >= FEED_THRESHOLD).select(
        "id", "product_url", "day", "price", "pct"
    )
    return lookup_join(feed_deals, baseline_prices, ["product_url", "day"]).select(
        "id",
        "product_url",
        "price",
        "pct",
        "days_known",
        "usual_price",
        verdict.alias("verdict"),
    )


def build_discount_cube(deals: DataFrame) -> DataFrame:
    """Aggregate discount frequency and depth by retailer, by category, by both and overall."""
    pct = when(col("pct") > 0, col("pct"))
    price = when(col("price") > 0, col("price"))
    # Pre-aggregate deals by listing, because the cube replicates its input for every grain.
    listings = deals.groupBy(
        "retailer", "category", nullif("product_url", lit("")).alias("listing")
    ).agg(
        count("*").alias("deals"),
        count(pct).alias("discounted"),
        count_if(pct >= FEED_THRESHOLD).alias("in_feed"),
        F.sum(pct).alias("pct_sum"),
        F.max(pct).alias("max_pct"),
        count(price).alias("priced"),
        F.sum(price).alias("price_sum"),
    )
    measures = [
        zeroifnull(F.sum("deals")).alias("deal_count"),
        zeroifnull(F.sum("discounted")).alias("discounted_count"),
        zeroifnull(F.sum("in_feed")).alias("feed_count"),
        count_distinct("listing").alias("listing_count"),
        try_divide(F.sum("pct_sum"), F.sum("discounted")).alias("mean_pct"),
        F.max("max_pct").alias("max_pct"),
        try_divide(F.sum("price_sum"), F.sum("priced")).alias("mean_price"),
    ]
    grain = get(lit(["both", "retailer", "category"]), grouping_id().cast("int"))
    grouped = listings.groupingSets(
        [["retailer", "category"], ["retailer"], ["category"]], "retailer", "category"
    )
    # Compute the grand total separately, because a cube over empty input would omit it.
    grand_total = listings.agg(lit("all").alias("grain"), *measures)
    cube = grouped.agg(grain.alias("grain"), *measures).unionByName(
        grand_total, allowMissingColumns=True
    )
    return cube.select("grain", *cube.drop("grain").columns)


def compute_price_quantiles(deals: DataFrame) -> DataFrame:
    """Compute the price range and approximate quantiles (0.1% rank error) per category and retailer."""
    price_stats = (
        filter_priced_deals(deals)
        .groupBy("category", "retailer")
        .agg(
            count("*").alias("deal_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            percentile_approx("price", [0.1, 0.5, 0.9], accuracy=1_000).alias(
                "quantiles"
            ),
        )
    )
    quantiles = {
        name: col("quantiles")[index]
        for index, name in enumerate(["p10", "p50", "p90"])
    }
    return price_stats.withColumns(quantiles).drop("quantiles")
