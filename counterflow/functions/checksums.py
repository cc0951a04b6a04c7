"""Distributed checksums for detecting changes without collecting rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    concat,
    count,
    lit,
    shiftleft,
    shiftright,
    substring_index,
    try_sum,
    when,
    xxhash64,
)

PARTIAL_CHECKSUM_TYPE = "array<bigint>"


def checksum(*columns: Column | str) -> Column:
    """Aggregate the row count and 64-bit row hashes into an order-independent checksum.

    Returns null, which never compares equal, if billions of identical rows cause a sum to overflow.
    """
    return _format_checksum(*_checksum_aggregates(*columns))


def partial_checksum(*columns: Column | str) -> Column:
    """Compute a partial aggregate that can be merged with `combined_checksum`."""
    return array(*_checksum_aggregates(*columns))


def combined_checksum(partial: Column) -> Column:
    """Merge partial checksums into the `checksum` of all their rows. Returns null if any overflowed."""
    return _format_checksum(
        *(when(bool_and(partial[i].isNotNull()), try_sum(partial[i])) for i in range(3))
    )


def checksum_row_count(checksum_col: Column | str) -> Column:
    """Extract the row count from a `checksum`."""
    return substring_index(checksum_col, ":", 1).try_cast("bigint")


def _checksum_aggregates(*columns: Column | str) -> list[Column]:
    row_hash = xxhash64(*columns)
    return [
        count("*"),
        *(
            try_sum(shiftright(half, 32))
            for half in (row_hash, shiftleft(row_hash, 32))
        ),
    ]


def _format_checksum(n_rows: Column, high_sum: Column, low_sum: Column) -> Column:
    return concat(n_rows, lit(":"), F.hex(high_sum), lit(":"), F.hex(low_sum))
