"""Derive counter service periods and deployment history, and detect conflicting register entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from counterflow.functions.clock import parse_digit_time, seconds_between
from counterflow.functions.text import strip_name
from counterflow.operators.intervals import (
    build_entry_timeline,
    find_overlapping_periods,
)
from counterflow.operators.ordering import latest_per_key, with_preceding_aggregates


def with_service_periods(register: DataFrame) -> DataFrame:
    """Add `valid_from` and `valid_to`. Rows with no parseable start are dropped; no parseable end means open-ended."""
    bounds = {
        "valid_from": parse_digit_time(col("von")),
        "valid_to": parse_digit_time(col("bis")),
    }
    return register.withColumns(bounds).filter(col("valid_from").isNotNull())


def get_latest_entries(register: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest entry (highest `objectid`) for each counter."""
    return latest_per_key(
        register.filter(col("station_id").isNotNull()),
        ["station_id"],
        "objectid",
        columns,
    )


def build_service_timeline(register: DataFrame) -> DataFrame:
    """Build a per-counter timeline of the register `entry` in effect from each `since` timestamp.

    `entry` is null while the counter is out of service. Where periods overlap, the latest entry takes precedence.
    """
    periods = with_service_periods(register).filter(col("station_id").isNotNull())
    return build_entry_timeline(
        periods, "station_id", struct("objectid", "korrekturfaktor")
    )


def build_deployment_history(register: DataFrame) -> DataFrame:
    """Number the deployments of each site code and compare each with the previous one.

    `gap_seconds` is negative for an overlap. `direction_swapped` flags the deployment from which requests
    using the old outbound direction no longer match the site's counters.
    """
    deployments = (
        with_service_periods(register)
        .filter(col("abkuerzung").isNotNull())
        .select(
            "objectid",
            col("abkuerzung").alias("site_code"),
            "station_id",
            "valid_from",
            "valid_to",
            strip_name("richtung_in").alias("inbound"),
            strip_name("richtung_out").alias("outbound"),
        )
    )
    order_by = ("valid_from", "objectid")
    with_previous = with_preceding_aggregates(
        deployments,
        order_by,
        ["site_code"],
        sums={"n_earlier": lit(1)},
        maxima={"previous": struct(*order_by, "valid_to", "inbound", "outbound")},
    )
    inbound = col("inbound")
    outbound = col("outbound")
    previous = col("previous")
    is_swapped = (
        (inbound != outbound)
        & (inbound == previous.outbound)
        & (outbound == previous.inbound)
    )
    return with_previous.select(
        "objectid",
        "site_code",
        (col("n_earlier") + 1).alias("seq_no"),
        "station_id",
        "valid_from",
        "valid_to",
        seconds_between(previous.valid_to, col("valid_from")).alias("gap_seconds"),
        coalesce(is_swapped, lit(False)).alias("direction_swapped"),
    )


def device_double_bookings(register: DataFrame) -> DataFrame:
    """Find all pairs of entries that assign the same device to different counter ids in overlapping periods."""
    assignments = (
        with_service_periods(register)
        .select(
            "objectid",
            col("fk_zaehler").alias("device"),
            "station_id",
            "valid_from",
            "valid_to",
        )
        .dropna(subset=["device", "station_id"])
    )
    earlier, later = col("earlier"), col("later")
    entry_a = least(earlier, later)
    entry_b = greatest(earlier, later)
    return find_overlapping_periods(
        assignments, "device", owner="station_id", row_id="objectid"
    ).select(
        "device",
        entry_a.objectid.alias("objectid_a"),
        entry_b.objectid.alias("objectid_b"),
        entry_a.station_id.alias("station_id_a"),
        entry_b.station_id.alias("station_id_b"),
        later.valid_from.alias("overlap_from"),
        least(earlier.valid_to, later.valid_to).alias("overlap_to"),
    )
