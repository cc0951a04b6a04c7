"""A fuzzy string join that finds all pairs within a Levenshtein distance of two."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)

MAX_EDITS = 2

_SEGMENT_LENGTH = 2
_SHORT_TEXT_LENGTH = 8
_MAX_SEGMENTS = 64


def find_fuzzy_matches(queries: DataFrame, references: DataFrame) -> DataFrame:
    """Fuzzy join two single-column DataFrames, returning `typed` (query), `known` (reference) and edit `distance`.

    Each reference string is split into segments: single characters if it is short, 64 segments if it is very
    long, and character pairs otherwise. Two edits affect at most two segments, so the rest appear unchanged in
    the query, shifted by at most one position per edit. A hash of the unchanged segments is the blocking key,
    and edit distance is computed only for the resulting candidates. Strings that share only their length or a
    word such as "strasse" are never compared.
    """
    candidates = generate_candidate_pairs(queries, references).distinct()
    return candidates.withColumn(
        "distance", levenshtein("typed", "known", MAX_EDITS)
    ).filter(col("distance") >= 0)


def generate_candidate_pairs(queries: DataFrame, references: DataFrame) -> DataFrame:
    """Return the candidate pairs for `find_fuzzy_matches`, with one row per shared signature."""
    single_edit_deltas = (-1, 0, 1)
    query_signatures = _generate_signatures(
        queries.toDF("typed").distinct(),
        "typed",
        list(product(single_edit_deltas, single_edit_deltas)),
    )
    reference_signatures = _generate_signatures(
        references.toDF("known").distinct(), "known", [(0, 0)]
    )
    # Spark's size estimate ignores exploded rows, so force a sort-merge join to avoid broadcasting either side.
    return query_signatures.join(
        reference_signatures.hint("merge"), "signature"
    ).select("typed", "known")


def _generate_signatures(
    df: DataFrame, column: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Generate one hash per combination of two edited segments and their changes in length."""
    text = col(column)
    first_segment = col("first")
    second_segment = col("second")
    middle_shift = col("growth")[0]
    suffix_shift = middle_shift + col("growth")[1]
    reference_length = col("known_length")
    n_segments = col("n_pieces")
    capped_length = least(reference_length, lit(_SHORT_TEXT_LENGTH))
    n_segments_uncapped = greatest(
        ceil(reference_length / _SEGMENT_LENGTH), capped_length, lit(MAX_EDITS)
    )

    def get_segment_start(segment: Column) -> Column:
        return floor(segment * reference_length / n_segments)

    prefix = substr(text, lit(1), get_segment_start(first_segment))
    middle = substr(
        text,
        get_segment_start(first_segment + 1) + middle_shift + 1,
        get_segment_start(second_segment) - get_segment_start(first_segment + 1),
    )
    suffix = substr(text, get_segment_start(second_segment + 1) + suffix_shift + 1)
    return (
        df.withColumn(
            "growth",
            explode(array(*(lit(list(delta_pair)) for delta_pair in length_deltas))),
        )
        .withColumn("known_length", (length(text) - suffix_shift).cast("bigint"))
        .withColumn("n_pieces", least(n_segments_uncapped, lit(_MAX_SEGMENTS)))
        .withColumn("second", explode(sequence(lit(1), n_segments - 1)))
        .withColumn("first", explode(sequence(lit(0), second_segment - 1)))
        .select(
            column,
            xxhash64(
                "known_length", first_segment, second_segment, prefix, middle, suffix
            ).alias("signature"),
        )
    )
