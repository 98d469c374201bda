"""UTC calendar arithmetic and ISO 8601 text, whatever the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

# Lengths of time in microseconds, the resolution of a timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_LOCAL_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"


def parse_iso_time(text: Column) -> Column:
    """The instant in ``YYYY-MM-DDThh:mm:ss[.ffffff][Z|±hh:mm]``, UTC without a zone; else null."""
    with_zone = when(text.rlike(_LOCAL_TIME + r"\z"), concat(text, lit("Z"))).when(
        text.rlike(_LOCAL_TIME + r"(Z|[+-]\d\d:\d\d)\z"), text
    )
    return with_zone.try_cast("timestamp")


def iso_text(time: Column) -> Column:
    """The instant as ``YYYY-MM-DDThh:mm:ss.ffffff`` in UTC, without a zone."""

    def field(unit: int, within: int, width: int) -> Column:
        count = floor(pmod(unix_micros(time), lit(within)) / unit)
        return lpad(count.cast("string"), width, "0")

    return concat(
        utc_day(time).cast("string"),
        lit("T"),
        concat_ws(
            ":", field(HOUR, DAY, 2), field(MINUTE, HOUR, 2), field(SECOND, MINUTE, 2)
        ),
        lit("."),
        field(1, SECOND, 6),
    )


def epoch_day(time: Column) -> Column:
    """The UTC day, counted from 1970-01-01."""
    return floor(unix_seconds(time) / (DAY // SECOND)).cast("int")


def utc_day(time: Column) -> Column:
    """The UTC day as a date."""
    return date_from_unix_date(epoch_day(time))


def utc_week(time: Column) -> Column:
    """The Monday on which the UTC week starts."""
    day = utc_day(time)
    return date_sub(day, weekday(day))


def interval_start(time: Column, length: int) -> Column:
    """The start of the interval of ``length`` microseconds, aligned to midnight UTC."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(length)))


def add_micros(time: Column, micros: int) -> Column:
    """The instant ``micros`` later. Unlike an interval of days, this ignores daylight saving."""
    return timestamp_micros(unix_micros(time) + micros)


def elapsed_micros(start: Column, end: Column) -> Column:
    """The microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
