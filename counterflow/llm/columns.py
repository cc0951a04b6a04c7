"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, regexp_count, transform

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark would otherwise recompute it on each reference in a lambda."""
    return transform(array(value), func)[0]
