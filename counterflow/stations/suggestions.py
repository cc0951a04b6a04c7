"""Fuzzy-match suggestions for requests that match no site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import levenshtein, lower

from counterflow.functions.text import strip_name
from counterflow.operators.joins import lookup_join, tiled_join
from counterflow.operators.ordering import top_n_per_group
from counterflow.operators.similarity import find_fuzzy_matches
from counterflow.stations.selection import (
    SITE_KEY_COLUMNS,
    get_known_sites,
    find_unmatched_requests,
)
from counterflow.workspace import checkpoint_to_shared_storage

_REQUEST_INPUT_COLUMNS = ("typed", "typed_direction")


def suggest_sites(
    register: DataFrame, requests: DataFrame, n_suggestions: int = 3
) -> DataFrame:
    """Suggest the most similar known sites for each unmatched request, ignoring case and surrounding whitespace.

    Candidate names are within an edit distance of two. Candidates are ranked by name distance, then by
    direction distance. Inputs are deduplicated so that each distinct spelling is looked up only once.
    """
    unmatched = checkpoint_to_shared_storage(
        find_unmatched_requests(register, requests).select(
            "request_no",
            _normalize_name("site_name").alias("typed"),
            _normalize_name("direction_out").alias("typed_direction"),
        )
    )
    sites = get_known_sites(register).withColumn("known", _normalize_name("site_name"))
    name_matches = find_fuzzy_matches(unmatched.select("typed"), sites.select("known"))
    input_matches = lookup_join(
        unmatched.select(*_REQUEST_INPUT_COLUMNS).distinct(), name_matches, ["typed"]
    )
    candidates = tiled_join(
        input_matches.withColumnRenamed("distance", "name_distance"), sites, ["known"]
    ).withColumn(
        "direction_distance",
        levenshtein("typed_direction", _normalize_name("direction_out")),
    )
    order_by = ["name_distance", "direction_distance", *SITE_KEY_COLUMNS]
    top_candidates = top_n_per_group(
        candidates, n_suggestions, "suggestion_no", order_by, _REQUEST_INPUT_COLUMNS
    )
    return lookup_join(unmatched, top_candidates, _REQUEST_INPUT_COLUMNS).select(
        "request_no",
        "suggestion_no",
        *SITE_KEY_COLUMNS,
        "name_distance",
        "direction_distance"
    )


def _normalize_name(column_name: str) -> Column:
    return lower(strip_name(column_name))
