"""Daily metrics per counter."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    unix_date,
    when,
    year,
)

from counterflow.functions.counts import BIKE_COUNT_COLUMNS, bike_total, has_any_count
from counterflow.functions.numbers import is_finite
from counterflow.operators.intervals import aggregate_by_entry
from counterflow.operators.ordering import latest_per_key
from counterflow.stations.history import build_service_timeline
from counterflow.traffic.totals import (
    filter_bike_readings,
    compute_daily_totals,
    filter_timestamped_readings,
)


def daily_stats(readings: DataFrame) -> DataFrame:
    """Compute the count, sum, min, max and mean of bike totals per counter and day. Blank readings count as 0."""
    return (
        filter_timestamped_readings(readings)
        .withColumn("total", bike_total())
        .groupBy("station_id", "reading_date")
        .agg(
            count("*").alias("n_readings"),
            count_if(~has_any_count(BIKE_COUNT_COLUMNS)).alias("n_blank"),
            F.sum("total").alias("sum_total"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
        )
        .withColumn("mean_total", col("sum_total") / col("n_readings"))
    )


def compute_corrected_daily_counts(
    readings: DataFrame, register: DataFrame
) -> DataFrame:
    """Compute calibrated bike counts per counter and day.

    Readings are deduplicated, keeping the last loaded, and negative values (error codes) are excluded. Each reading
    is multiplied by the correction factor in effect at its timestamp, or by 1 if that factor is missing or invalid.
    """
    latest = latest_per_key(
        filter_timestamped_readings(readings),
        ["station_id", "ts"],
        "row_no",
        BIKE_COUNT_COLUMNS,
    )
    valid_readings = filter_bike_readings(
        latest.withColumns(
            {name: when(col(name) >= 0, col(name)) for name in BIKE_COUNT_COLUMNS}
        )
    )
    entry_totals = aggregate_by_entry(
        valid_readings.select("station_id", "ts", "total"),
        build_service_timeline(register),
        "station_id",
        count("*").alias("n_readings"),
        F.sum("total").alias("total"),
    )
    raw_factor = col("entry.korrekturfaktor")
    factor = when((raw_factor > 0) & is_finite(raw_factor), raw_factor)
    return entry_totals.groupBy("station_id", "reading_date").agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum(when(factor.isNull(), col("n_readings")).otherwise(0)).alias(
            "n_uncorrected"
        ),
        F.sum("total").alias("raw_total"),
        F.sum(col("total") * coalesce(factor, lit(1.0))).alias("corrected_total"),
    )


def compute_rolling_means(
    readings: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute trailing means of daily totals and counts of days with data. `window_sizes` are in calendar days."""
    station_window = Window.partitionBy("station_id").orderBy("day_no")
    columns = []
    for window_size in window_sizes:
        trailing_window = station_window.rangeBetween(1 - window_size, 0)
        columns.append(
            avg("day_total").over(trailing_window).alias(f"mean_{window_size}")
        )
        columns.append(count("*").over(trailing_window).alias(f"n_days_{window_size}"))
    daily_totals = compute_daily_totals(readings).withColumn(
        "day_no", unix_date("reading_date")
    )
    return daily_totals.select("station_id", "reading_date", "day_total", *columns)


def year_to_date(readings: DataFrame) -> DataFrame:
    """Compute each counter's year-to-date total and flag the days that set a new all-time high."""
    ytd_window = Window.partitionBy("station_id", year("reading_date")).orderBy(
        "reading_date"
    )
    prior_window = (
        Window.partitionBy("station_id")
        .orderBy("reading_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Apply the per-counter window first so that the year-to-date window can reuse its shuffle.
    daily_totals = compute_daily_totals(readings).withColumn(
        "best_before", F.max("day_total").over(prior_window)
    )
    return daily_totals.select(
        "station_id",
        "reading_date",
        "day_total",
        F.sum("day_total").over(ytd_window).alias("year_to_date"),
        "best_before",
        coalesce(col("day_total") > col("best_before"), lit(False)).alias("is_record"),
    )
