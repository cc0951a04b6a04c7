"""Intraday traffic metrics: hourly series, weekly profiles, peaks and rush hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hour,
    lead,
    lit,
    row_number,
    sequence,
    unix_date,
    weekday,
    when,
    year,
    zeroifnull,
)

from counterflow.functions.clock import HOUR_SECONDS, at_hour, is_weekend, to_seconds
from counterflow.functions.numbers import share
from counterflow.operators.sizing import num_partitions_by_rows
from counterflow.traffic.totals import (
    filter_bike_readings,
    compute_hourly_totals,
    filter_timestamped_readings,
)

# Weekday rush hours as inclusive (first, last) hours of the day.
MORNING_RUSH = (6, 9)
EVENING_RUSH = (15, 18)


def fill_short_gaps(readings: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Return hourly totals with gaps of up to `max_gap_hours` filled by linear interpolation."""
    station_window = Window.partitionBy("station_id").orderBy("hour_no")
    hourly_totals = compute_hourly_totals(readings).withColumn(
        "hour_no", unix_date("reading_date") * 24 + col("hour_of_day")
    )
    hourly_totals = hourly_totals.withColumns(
        {
            "step": lead("hour_no").over(station_window) - col("hour_no"),
            "rise": lead("total").over(station_window) - col("total"),
        }
    )
    step, offset = col("step"), col("offset")
    n_filled = when(step <= max_gap_hours + 1, step - 1).otherwise(0)
    return hourly_totals.withColumn(
        "offset", explode(sequence(lit(0), n_filled))
    ).select(
        "station_id",
        at_hour(col("reading_date"), col("hour_of_day") + offset).alias("hour_start"),
        (
            col("total") + when(offset > 0, col("rise") * offset / step).otherwise(0)
        ).alias("total"),
        (offset > 0).alias("is_filled"),
    )


def weekday_hour_profile(readings: DataFrame) -> DataFrame:
    """Compute each counter's mean total by day of week (1 is Monday) and hour, and its share of the weekly total."""
    weekday_no = weekday("reading_date") + 1
    weekly_total = F.sum("mean_total").over(Window.partitionBy("station_id"))
    return (
        compute_hourly_totals(readings)
        .repartition(num_partitions_by_rows(readings), "station_id")
        .groupBy("station_id", weekday_no.alias("weekday_no"), "hour_of_day")
        .agg(count("*").alias("n_hours"), avg("total").alias("mean_total"))
        .withColumn("week_share", share(col("mean_total"), weekly_total))
    )


def daily_peak_hour(readings: DataFrame) -> DataFrame:
    """Find the busiest 60-minute window per counter and day, starting at any reading and truncated at midnight.

    Readings are pre-aggregated per second, which limits a window partition to 86,400 rows. Volume is the
    difference of two cumulative sums, because Spark would recompute a sliding frame's sum for every row.
    """
    totals_per_second = (
        filter_bike_readings(readings)
        .groupBy("station_id", "reading_date", "ts")
        .agg(F.sum("total").alias("total"))
        .withColumn("second", to_seconds(col("ts")))
    )
    day_window = Window.partitionBy("station_id", "reading_date")

    def cumulative_sum(offset_seconds: int) -> Column:
        return F.sum("total").over(
            day_window.orderBy("second").rangeBetween(
                Window.unboundedPreceding, offset_seconds
            )
        )

    return (
        totals_per_second.withColumn(
            "volume", cumulative_sum(HOUR_SECONDS - 1) - zeroifnull(cumulative_sum(-1))
        )
        .withColumn("is_peak", col("volume") == F.max("volume").over(day_window))
        .groupBy("station_id", "reading_date")
        .agg(
            F.min(when(col("is_peak"), col("ts"))).alias("peak_start"),
            F.max("volume").alias("peak_total"),
            F.sum("total").alias("day_total"),
        )
        .withColumn("peak_share", share(col("peak_total"), col("day_total")))
    )


def design_hour_volume(readings: DataFrame, rank: int = 30) -> DataFrame:
    """Find the design hour used to size cycle paths: the `rank`-th busiest hour per counter and year."""
    group_keys = ("station_id", "reading_year")
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("total"), "hour_start")
    ranked = (
        compute_hourly_totals(readings)
        .withColumn("reading_year", year("reading_date"))
        .withColumn("is_design_hour", row_number().over(rank_window) == rank)
    )

    def design_hour_value(column_name: str) -> Column:
        return F.max(when(col("is_design_hour"), col(column_name)))

    mean_daily = F.sum("total") / count_distinct("reading_date")
    return (
        ranked.groupBy(*group_keys)
        .agg(
            count("*").alias("n_hours"),
            F.max("total").alias("top_total"),
            design_hour_value("hour_start").alias("design_hour_start"),
            design_hour_value("total").alias("design_total"),
            share(design_hour_value("total"), mean_daily).alias("design_share"),
        )
        .filter(col("n_hours") >= rank)
    )


def direction_balance(readings: DataFrame) -> DataFrame:
    """Compute the inbound share of bike traffic per two-way counter, overall and for each rush hour period."""
    two_way_readings = filter_timestamped_readings(readings).filter(
        (col("bike_in") >= 0) & (col("bike_out") >= 0)
    )

    def inbound_share(condition: Column) -> Column:
        inbound, outbound = (
            F.sum(when(condition, col(name))) for name in ("bike_in", "bike_out")
        )
        return share(inbound, inbound + outbound)

    def is_rush_hour(hour_range: tuple[int, int]) -> Column:
        return ~is_weekend("reading_date") & hour("ts").between(*hour_range)

    return two_way_readings.groupBy("station_id").agg(
        F.sum("bike_in").alias("bikes_in"),
        F.sum("bike_out").alias("bikes_out"),
        inbound_share(lit(True)).alias("in_share"),
        inbound_share(is_rush_hour(MORNING_RUSH)).alias("morning_in_share"),
        inbound_share(is_rush_hour(EVENING_RUSH)).alias("evening_in_share"),
    )
