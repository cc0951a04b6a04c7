"""Lenient number parsing and small arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    call_function,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    try_divide,
    when,
)

# Capture groups: integer digits, fractional digits, exponent.
_NUMBER_PATTERN = r"\A *[+-]?(?=\.?\d)(\d*)(?:\.(\d*))?(?:[eE]([+-]?\d+))? *\z"


def parse_whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse `7`, `+7.0` or `0.7e1` as an integer. Returns null for fractions, overflow or invalid input.

    The digits are checked directly, because a cast would round `7.5` and accept `7d`.
    """
    int_digits, frac_digits, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = length(
        regexp_replace(concat(int_digits, frac_digits), r"0+\z", "")
    )
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int"))
    is_integer = (last_nonzero_pos == 0) | (
        last_nonzero_pos - length(int_digits) <= shift
    )
    return when(
        text.rlike(_NUMBER_PATTERN) & is_integer,
        text.try_cast("decimal(38,0)").try_cast(data_type),
    )


def parse_real_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces. Returns null otherwise."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & is_finite(value), value)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def sorted_unique_ids(ids: Column | str) -> Column:
    """Remove nulls and duplicates from an array of ids and sort it numerically."""
    return sort_array(array_distinct(array_compact(ids)))


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return when(denominator > 0, try_divide(numerator, denominator))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, dropping the remainder."""
    return call_function("div", dividend, lit(divisor))
