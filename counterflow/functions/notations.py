"""Validation and inference of source timestamp formats."""

import re
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    dayofmonth,
    getbit,
    lit,
    make_date,
    substr,
    substring,
    substring_index,
    when,
    year,
)

from counterflow.functions.clock import date_of, parse_timestamp

# Date formats that can be inferred, in priority order.
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")

# The only two formats that can match the same string.
_MONTH_FIRST, _DAY_FIRST = DATE_FORMATS[2:]

_DATE_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"0?[1-9]|1[0-2]",
    "dd": r"0?[1-9]|[12]\d|3[01]",
}
_TIME_OF_DAY_PATTERN = r"(?:[T ](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"

# Each field has a distinct value, so fields cannot be confused in the round-trip check.
_SAMPLE_DATETIME = datetime(2024, 11, 23, 17, 45)


def is_valid_datetime_pattern(spark: SparkSession, pattern: str) -> bool:
    """Check that Spark accepts a datetime pattern and can round-trip a timestamp, or at least its date, with it.

    This also catches mistakes that Spark allows, such as `mm` for the month or `hh` for a 24-hour clock.
    """
    formatted = date_format(
        lit(_SAMPLE_DATETIME.isoformat()).cast("timestamp_ntz"), pattern
    )
    try:
        (parsed,) = (
            spark.sql("VALUES (0)")
            .select(parse_timestamp(formatted, lit(pattern)))
            .first()
        )
    except PySparkException:
        return False
    return parsed in (
        _SAMPLE_DATETIME,
        _SAMPLE_DATETIME.replace(minute=0),
        _SAMPLE_DATETIME.replace(hour=0, minute=0),
    )


def date_format_mask(text: Column) -> Column:
    """Return a bitmask of the `DATE_FORMATS` the text matches. Aggregate with `bit_and` to find common formats.

    The date may be followed by `T` or a space and `H:mm[:ss]`. Leading zeros are optional for day and month.
    """

    def matches_format(fmt: str) -> Column:
        date_regex = re.sub(
            r"\w+",
            lambda match: f"(?:{_DATE_FIELD_PATTERNS[match[0]]})",
            re.escape(fmt),
        )
        return text.contains(_separator(fmt)) & text.rlike(
            rf"\A{date_regex}{_TIME_OF_DAY_PATTERN}\z"
        )

    return sum(
        matches_format(fmt).cast("int") * 2**i for i, fmt in enumerate(DATE_FORMATS)
    )


def date_formats_from_mask(mask: Column) -> Column:
    """Decode a `date_format_mask` into an array of date formats in priority order."""
    return F.filter(lit(list(DATE_FORMATS)), lambda _, i: getbit(mask, i) == 1)


def parse_preferred_timestamp(text: Column, mask: Column) -> Column:
    """Parse the text with the first format in `mask`. Returns null if there is none or the date is invalid."""
    iso_texts = (
        when(_mask_has_format(mask, fmt), _to_iso_format(text, fmt))
        for fmt in DATE_FORMATS
    )
    return coalesce(*iso_texts).try_cast("timestamp_ntz")


def timestamp_for_format(fmt: Column, preferred_ts: Column, mask: Column) -> Column:
    """Derive the timestamp for any format in `mask` from the `parse_preferred_timestamp` result without reparsing."""
    midnight = date_of(preferred_ts).cast("timestamp_ntz")
    swapped = make_date(
        year(preferred_ts), dayofmonth(preferred_ts), F.month(preferred_ts)
    ).cast("timestamp_ntz")
    needs_swap = (
        (fmt == _DAY_FIRST)
        & _mask_has_format(mask, _MONTH_FIRST)
        & _mask_has_format(mask, _DAY_FIRST)
    )
    return when(needs_swap, swapped + (preferred_ts - midnight)).otherwise(preferred_ts)


def _mask_has_format(mask: Column, fmt: str) -> Column:
    return getbit(mask, lit(DATE_FORMATS.index(fmt))) == 1


def _separator(fmt: str) -> str:
    return re.search(r"\W", fmt)[0]


def _to_iso_format(text: Column, fmt: str) -> Column:
    """Reorder text matching `fmt` into ISO field order. Splitting on separators is much cheaper than a regex."""
    if fmt.startswith("yyyy"):
        return text
    separator = _separator(fmt)
    first, last = (substring_index(text, separator, side) for side in (1, -1))
    second = substring_index(substring_index(text, separator, 2), separator, -1)
    month, day = (first, second) if fmt.startswith("MM") else (second, first)
    return concat(
        concat_ws("-", substring(last, 1, 4), month, day), substr(last, lit(5))
    )
