"""Daily and hourly totals used by most downstream analyses.

Totals only cover periods with actual bike counts, so an outage appears as a missing row, never a
zero. Aggregation also removes data skew: each station has one row per day or hour regardless of its
reporting frequency, so per-station windows and arrays are bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour

from counterflow.functions.clock import at_hour, date_of
from counterflow.functions.counts import BIKE_COUNT_COLUMNS, bike_total, has_any_count
from counterflow.operators.sizing import num_partitions_by_rows
from counterflow.stations.selection import SITE_KEY_COLUMNS


def filter_timestamped_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null timestamp and add `reading_date`."""
    return readings.filter(col("ts").isNotNull()).withColumn(
        "reading_date", date_of("ts")
    )


def filter_bike_readings(readings: DataFrame) -> DataFrame:
    """Keep timestamped readings that have a bike count and add `total`."""
    return (
        filter_timestamped_readings(readings)
        .filter(has_any_count(BIKE_COUNT_COLUMNS))
        .withColumn("total", bike_total())
    )


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Compute `day_total` per station and date."""
    return (
        filter_bike_readings(readings)
        .groupBy("station_id", "reading_date")
        .agg(F.sum("total").alias("day_total"))
    )


def compute_hourly_totals(readings: DataFrame) -> DataFrame:
    """Compute `total` per station and clock hour, with `reading_date`, `hour_of_day` and `hour_start`.

    Most hours have few readings, so map-side aggregation would hold nearly a whole input split in memory. To avoid
    this, readings are first repartitioned by station and date into partitions of bounded size.
    """
    return (
        filter_bike_readings(readings)
        .repartition(num_partitions_by_rows(readings), "station_id", "reading_date")
        .groupBy("station_id", "reading_date", hour("ts").alias("hour_of_day"))
        .agg(F.sum("total").alias("total"))
        .withColumn("hour_start", at_hour(col("reading_date"), col("hour_of_day")))
    )


def compute_site_daily_totals(
    readings: DataFrame, register: DataFrame, site: Sequence[str] = SITE_KEY_COLUMNS
) -> DataFrame:
    """Build one continuous daily series per site by summing over all stations ever registered there."""
    site_stations = register.select(*site, "station_id").dropna().distinct()
    return (
        compute_daily_totals(readings)
        .join(site_stations, "station_id")
        .groupBy(*site, "reading_date")
        .agg(
            count("*").alias("n_counters"),
            F.sum("day_total").alias("bikes"),
            F.min("station_id").alias("first_station_id"),
        )
    )
