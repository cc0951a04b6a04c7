"""Date and time expressions for wall-clock (`timestamp_ntz`) values.

Readings have local timestamps without a time zone, including times in the March DST gap. Several
Spark functions (`date_trunc`, `unix_timestamp`, `timestampdiff`) convert through the session time
zone and would shift these values. The functions in this module preserve them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofmonth,
    lit,
    make_dt_interval,
    to_date,
    trunc,
    try_make_timestamp_ntz,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
)

from counterflow.functions.numbers import integer_divide

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_READING_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?\z"
)


def parse_timestamp(text: Column, time_format: Column | None = None) -> Column:
    """Parse `yyyy-MM-dd`, then `T` or a space, then `HH:mm[:ss]`. Returns null for other formats or invalid dates.

    A non-null `time_format` overrides the default. It must be a Spark datetime pattern without a time zone.
    """
    iso_ts = when(text.rlike(_READING_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    if time_format is None:
        return iso_ts
    # Parse as UTC, which has no DST gap.
    utc_ts = try_to_timestamp(concat(text, lit(" Z")), concat(time_format, lit(" X")))
    return when(time_format.isNull(), iso_ts).otherwise(
        from_seconds(unix_seconds(utc_ts))
    )


def parse_digit_time(digits: Column) -> Column:
    """Parse a 14-digit `yyyyMMddHHmmss` number. Returns null for other formats or invalid timestamps."""
    year = integer_divide(digits, 10**10)
    month, day, hour, minute, second = (
        integer_divide(digits, 100**power) % 100 for power in (4, 3, 2, 1, 0)
    )
    return when(
        year.between(1000, 9999) & (second < 60),
        try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def date_of(ts: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(ts)


def month_start(date: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(date, "month")


def format_month(date: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return date_format(date, "yyyy-MM")


def year_label(date: Column | str) -> Column:
    """Format a date as `yyyy`."""
    return date_format(date, "yyyy")


def at_hour(date: Column, hour: Column | int) -> Column:
    """Return the timestamp `hour` wall-clock hours after midnight on `date`."""
    return date.cast("timestamp_ntz") + make_dt_interval(hours=lit(hour))


def hour_of(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(date_of(ts), F.hour(ts))


def is_weekend(date: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday(date) >= 5


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in whole seconds."""
    return (end - start).cast("bigint")


def to_seconds(ts: Column) -> Column:
    """Convert a timestamp to wall-clock seconds since 1970-01-01."""
    return seconds_between(_epoch(), ts)


def from_seconds(seconds: Column) -> Column:
    """Convert wall-clock epoch seconds to a timestamp. Inverse of `to_seconds`."""
    return _epoch() + seconds.cast("interval second")


def is_ambiguous_dst_hour(ts: Column | str) -> Column:
    """Check for the hour repeated when DST ends: 02:00 to 02:59 on the last Sunday of October."""
    is_dst_end_day = (F.month(ts) == 10) & (dayofmonth(ts) >= 25) & (weekday(ts) == 6)
    return is_dst_end_day & (F.hour(ts) == 2)


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
