"""Cleaning and formatting of names, directions and id lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    rpad,
    sha2,
    url_encode,
    when,
)

# Sentinel used in requests to select counters with no outbound direction.
NO_DIRECTION = "nan"

# CSV field values that are treated as null.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Column widths of the mapping listing, in code points.
NAME_WIDTH = 35
DIRECTION_WIDTH = 20

_OUTER_WHITESPACE_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
_MAX_PATH_PART_LENGTH = 140
_MAX_FILE_NAME_BYTES = 255


def null_if_missing(field: Column) -> Column:
    """Replace CSV missing-value tokens with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def strip_name(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including the tabs and no-break spaces that `trim` leaves."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def normalize_direction(text: Column | str) -> Column:
    """Trim a direction and replace null with `NO_DIRECTION`, so that its counters can still be requested."""
    return coalesce(strip_name(text), lit(NO_DIRECTION))


def format_ids(ids: Column | str) -> Column:
    """Format an array of ids as a string such as `[9, 10]`."""
    return concat(lit("["), array_join(ids, ", "), lit("]"))


def format_mapping_line(
    name: Column | str, direction: Column | str, ids: Column | str
) -> Column:
    """Format one line of the mapping listing. Values wider than their column are not truncated."""
    return concat(
        _pad_right(name, NAME_WIDTH),
        lit(" | "),
        _pad_right(direction, DIRECTION_WIDTH),
        lit(" → "),
        format_ids(ids),
    )


def file_name(name: Column | str, suffix: str) -> Column:
    """Append `suffix` to `name`, falling back to the name's SHA-256 digest if the file name would be invalid."""
    candidate = concat(name, lit(suffix))
    is_valid = (octet_length(candidate) <= _MAX_FILE_NAME_BYTES) & ~candidate.rlike(
        r"[/\x00]"
    )
    return when(is_valid, candidate).otherwise(concat(sha2(name, 256), lit(suffix)))


def path_safe(name: Column | str) -> Column:
    """Encode a name as a directory name that Spark can read, avoiding collisions.

    Letters, digits, `-`, `_` and `.` are preserved. Anything that could cause path traversal, act as a
    glob or hide the file from Spark is percent-encoded. Overlong names are replaced by their digest.
    """
    encoded = url_encode(name)
    for pattern, replacement in ((r"\*", "%2A"), (r"\A\.", "%2E"), (r"\A_", "%5F")):
        encoded = regexp_replace(encoded, pattern, replacement)
    digest = concat(lit("~"), sha2(name, 256))
    return when(length(encoded).between(1, _MAX_PATH_PART_LENGTH), encoded).otherwise(
        digest
    )


def _pad_right(text: Column | str, width: int) -> Column:
    return rpad(text, greatest(length(text), lit(width)), " ")
