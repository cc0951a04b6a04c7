"""Resolve site names and directions to counter ids.

A *site* is identified by its name and outbound direction. It can have many counters over time, and a
request for the site selects all of them. Requests are matched exactly, without normalization.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_distinct,
    format_string,
    lit,
    size,
    sort_array,
    when,
)

from counterflow.functions.labels import DEFAULT_PREFIX
from counterflow.functions.text import format_ids, format_mapping_line, strip_name
from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import with_row_number
from counterflow.sources.tables import SCHEMAS
from counterflow.stations.identity import find_site_components

SITE_KEY_COLUMNS = ("site_name", "direction_out")
# Register status of an active (in-service) counter.
CURRENT_STATUS = "aktuell"
# Warning template for an unmatched request, formatted with its site name and direction.
UNMATCHED_WARNING = "Warning: no entry for %s → %s"


def create_requests_from_pairs(
    spark: SparkSession,
    sites: Iterable[tuple[str, str]],
    report_prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Create a requests DataFrame from (site name, outbound direction) pairs."""
    rows = [
        (request_no, report_prefix, *site)
        for request_no, site in enumerate(sites, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["station_requests"])


def get_site_counters(register: DataFrame) -> DataFrame:
    """Return one row per distinct site and counter id. This flat form has no arrays and is used for joins."""
    return register.select(*SITE_KEY_COLUMNS, "station_id").dropna().distinct()


def get_known_sites(register: DataFrame) -> DataFrame:
    """Return the distinct sites in the register, including those with no counter id."""
    return register.select(*SITE_KEY_COLUMNS).dropna().distinct()


def build_station_mapping(register: DataFrame) -> DataFrame:
    """Return one row per site with a sorted array of its past and current `station_ids`, for display."""
    named_entries = register.filter(col("site_name").isNotNull())
    return named_entries.groupBy(*SITE_KEY_COLUMNS).agg(
        sort_array(collect_set("station_id")).alias("station_ids")
    )


def with_ids_as_text(mapping: DataFrame) -> DataFrame:
    """Format the `station_ids` array as a string and add its length as `n_ids`."""
    other_columns = [name for name in mapping.columns if name != "station_ids"]
    return mapping.select(
        *other_columns,
        size("station_ids").cast("bigint").alias("n_ids"),
        format_ids("station_ids").alias("station_ids")
    )


def format_mapping_listing(register: DataFrame) -> DataFrame:
    """Format the full station mapping as lines, numbered by name and direction in code-point order."""
    numbered = with_row_number(
        build_station_mapping(register), "position", SITE_KEY_COLUMNS
    )
    lines = numbered.withColumn(
        "line", format_mapping_line(*SITE_KEY_COLUMNS, "station_ids")
    )
    return with_ids_as_text(lines).select(
        "position", *SITE_KEY_COLUMNS, "n_ids", "station_ids", "line"
    )


def get_requested_entries(
    register: DataFrame, requests: DataFrame, on: tuple[str, ...] = SITE_KEY_COLUMNS
) -> DataFrame:
    """Return the register entries that match at least one request, without duplicating rows."""
    return lookup_join(register, requests.select(*on), on, "left_semi")


def lookup_stations(register: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request that matches a known site, with that site's `station_ids` array."""
    mapping = build_station_mapping(get_requested_entries(register, requests))
    return lookup_join(requests, mapping, SITE_KEY_COLUMNS).select(
        *requests.columns, "station_ids"
    )


def find_unmatched_requests(register: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request that matches no known site, with a user-facing `warning`."""
    unmatched = lookup_join(
        requests, register.select(*SITE_KEY_COLUMNS), SITE_KEY_COLUMNS, "left_anti"
    )
    warning = format_string(UNMATCHED_WARNING, *SITE_KEY_COLUMNS)
    return unmatched.select(*requests.columns, warning.alias("warning"))


def get_selected_station_ids(register: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct `station_id` values selected by the requests."""
    return (
        get_requested_entries(register, requests)
        .select("station_id")
        .dropna()
        .distinct()
    )


def select_counts(readings: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter readings to the counters in the `ids` DataFrame, using a semi join to avoid duplicating rows."""
    return lookup_join(readings, ids, ["station_id"], "left_semi").select(
        *readings.columns
    )


def filter_station_ids(readings: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Filter readings by a literal list of counter ids. The predicate is pushed down to the file scan."""
    return readings.filter(col("station_id").isin(list(ids)))


def lookup_by_name(register: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up counters by requested site name in any direction, including those whose directions were swapped."""
    entries = get_requested_entries(
        register.filter(col("station_id").isNotNull()), requests, on=("site_name",)
    )
    return entries.groupBy("site_name", "station_id").agg(
        bool_or(col("status").eqNullSafe(CURRENT_STATUS)).alias("is_current"),
        count_distinct("direction_out").alias("n_directions"),
    )


def find_unselected_related_entries(
    register: DataFrame, requests: DataFrame
) -> DataFrame:
    """Find entries that resolve to the same site as a requested entry but whose counter is not selected.

    When a site is renamed, recoded or has its directions swapped, an old request still matches but silently
    misses the new counters. Each row gives the name and direction to add, and the likely `reason`.
    """
    component_entries = register.join(
        find_site_components(register).select("objectid", "component"), "objectid"
    )
    requested_components = (
        get_requested_entries(component_entries, requests)
        .select("component")
        .distinct()
    )
    related = lookup_join(
        component_entries.filter(col("station_id").isNotNull()),
        requested_components,
        ["component"],
        "left_semi",
    )
    unselected = lookup_join(
        related,
        get_selected_station_ids(register, requests),
        ["station_id"],
        "left_anti",
    )

    reversed_sites = requests.select(
        "site_name", col("direction_out").alias("inbound"), lit(True).alias("swapped")
    )
    requested_names = requests.select("site_name", lit(True).alias("named"))
    unselected = unselected.withColumn("inbound", strip_name("richtung_in"))
    unselected = lookup_join(
        unselected, reversed_sites.distinct(), ["site_name", "inbound"], "left"
    )
    unselected = lookup_join(
        unselected, requested_names.distinct(), ["site_name"], "left"
    )
    reason = (
        when(col("swapped"), "swapped")
        .when(col("named"), "other_direction")
        .otherwise("other_name")
    )
    site_code = col("abkuerzung").alias("site_code")
    return unselected.select(
        "objectid", site_code, "station_id", *SITE_KEY_COLUMNS, reason.alias("reason")
    )
