"""Predefined queries over the counter register in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, max_by, min_by, struct

from counterflow.functions import numbers, text
from counterflow.operators.ordering import with_row_number
from counterflow.sources import tables
from counterflow.stations import history, identity, places, selection, suggestions
from counterflow.stations.selection import CURRENT_STATUS, SITE_KEY_COLUMNS


def station_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each site name and outbound direction to its past and current counter ids."""
    return selection.with_ids_as_text(
        selection.build_station_mapping(tables.register(spark, data_dir))
    )


def mapping_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the station mapping as a sorted listing from which users can choose sites."""
    return selection.format_mapping_listing(tables.register(spark, data_dir))


def lookup_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the counter ids for each requested site."""
    requests = tables.read_requests(spark, data_dir).select(
        "request_no", *SITE_KEY_COLUMNS
    )
    return selection.with_ids_as_text(
        selection.lookup_stations(tables.register(spark, data_dir), requests)
    )


def format_mapping_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a listing line for each matched request, showing which counters it selects."""
    matched = selection.lookup_stations(
        tables.register(spark, data_dir), tables.read_requests(spark, data_dir)
    )
    return matched.select(
        "request_no",
        "report_prefix",
        text.format_mapping_line(*SITE_KEY_COLUMNS, "station_ids").alias("line"),
    )


def unmatched_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each request with no match in the register."""
    requests = tables.read_requests(spark, data_dir).select(
        "request_no", *SITE_KEY_COLUMNS
    )
    return selection.find_unmatched_requests(tables.register(spark, data_dir), requests)


def union_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct counter ids selected by the requests, numbered in ascending order."""
    ids = selection.get_selected_station_ids(
        tables.register(spark, data_dir), tables.read_requests(spark, data_dir)
    )
    return with_row_number(ids, "position", ["station_id"])


def current_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the currently active counters for each requested site."""
    active_entries = tables.register(spark, data_dir).filter(
        col("status") == CURRENT_STATUS
    )
    return selection.get_site_counters(
        selection.get_requested_entries(
            active_entries, tables.read_requests(spark, data_dir)
        )
    )


def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up counters by requested site name in any direction, flagging the active ones."""
    return selection.lookup_by_name(
        tables.register(spark, data_dir), tables.read_requests(spark, data_dir)
    )


def overlooked_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counters at requested sites that the requests miss because of a name change or direction swap."""
    return selection.find_unselected_related_entries(
        tables.register(spark, data_dir), tables.read_requests(spark, data_dir)
    )


def suggest_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three similarly named sites for each unmatched request."""
    return suggestions.suggest_sites(
        tables.register(spark, data_dir), tables.read_requests(spark, data_dir)
    )


def strip_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's raw name and the trimmed name that requests must match."""
    return tables.register(spark, data_dir).select(
        "objectid", "bezeichnung", "site_name"
    )


def normalize_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's raw outbound direction and the normalized direction that requests must match."""
    return tables.register(spark, data_dir).select(
        "objectid", "richtung_out", "direction_out"
    )


def sorted_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of each site's earliest and latest counters as a sorted, deduplicated list."""
    periods = history.with_service_periods(tables.register(spark, data_dir)).filter(
        col("site_name").isNotNull()
    )
    sort_key = struct("valid_from", "objectid")
    first_and_last_ids = numbers.sorted_unique_ids(
        array(min_by("station_id", sort_key), max_by("station_id", sort_key))
    )
    return selection.with_ids_as_text(
        periods.groupBy(*SITE_KEY_COLUMNS).agg(first_and_last_ids.alias("station_ids"))
    )


def deployment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployment history of each site code, with gaps, overlaps and direction swaps."""
    return history.build_deployment_history(tables.register(spark, data_dir))


def device_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that the register assigns to two counter ids at the same time."""
    return history.device_double_bookings(tables.register(spark, data_dir))


def site_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the register entries that refer to the same site."""
    return identity.build_site_identity_groups(tables.register(spark, data_dir))


def nearest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest active counters within 2 km of each counter."""
    return places.find_nearest_counters(tables.register(spark, data_dir))


def counter_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster counters by location, using single linkage with a maximum link distance of 150 m."""
    return places.cluster_counters_by_location(tables.register(spark, data_dir))
