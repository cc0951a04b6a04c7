"""Schema, count columns and derived totals for readings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl

BIKE_COUNT_COLUMNS = ("bike_in", "bike_out")
FOOT_COUNT_COLUMNS = ("foot_in", "foot_out")
COUNT_COLUMNS = (*BIKE_COUNT_COLUMNS, *FOOT_COUNT_COLUMNS)
READING_COLUMNS = ("station_id", "ts", *COUNT_COLUMNS)
READING_SCHEMA = "station_id bigint, ts timestamp_ntz, bike_in float, bike_out float, foot_in float, foot_out float"


def nan_to_null(count: Column | str) -> Column:
    """Replace NaN with null so that missing counts have a single representation."""
    return nanvl(count, lit(None))


def zero_fill(count: Column | str) -> Column:
    """Cast a count to double, replacing null and NaN with 0."""
    return coalesce(nan_to_null(count).cast("double"), lit(0.0))


def bike_total() -> Column:
    """Sum inbound and outbound bike counts, treating missing values as 0."""
    return zero_fill("bike_in") + zero_fill("bike_out")


def foot_total() -> Column:
    """Sum inbound and outbound pedestrian counts, treating missing values as 0."""
    return zero_fill("foot_in") + zero_fill("foot_out")


def has_any_count(count_columns: tuple[str, ...]) -> Column:
    """Check whether at least one of the count columns is neither null nor NaN."""
    return coalesce(*map(nan_to_null, count_columns)).isNotNull()
