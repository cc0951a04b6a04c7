"""Detect anomalous days by comparing them with each counter's baseline day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    log1p,
    median,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from counterflow.functions.clock import is_weekend, month_start
from counterflow.functions.numbers import share
from counterflow.operators.sizing import num_partitions_by_rows
from counterflow.traffic.totals import compute_hourly_totals

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
# Lower bounds on each metric's standard deviation, so that a counter with no variance can still be scored.
_MIN_SPREADS = {"shape_excess": 0.03, "volume_change": 0.2, "missing_share": 0.05}

_BASELINE_KEYS = ("station_id", "is_weekend")


def score_daily_anomalies(
    readings: DataFrame, min_score: float = 4.0, min_days_per_month: int = 5
) -> DataFrame:
    """Score and rank each counter's days against its working-day or weekend baseline.

    `shape_distance` is the fraction of the day's bikes that would have to move between its measured hours to match
    the baseline profile. `usual_total` is the total for those hours on a median day of that month, or of the full
    history if the month has fewer than `min_days_per_month` days of that type. `missing_hours` is the shortfall from
    the number of hours the counter usually reports. `score` is the largest of the shape, volume and missing-hours
    deviations, in robust standard deviations of the counter's own days, so noisy counters get more tolerance.
    Days scoring at least `min_score` get a `likely_cause`.
    """
    station_window = Window.partitionBy("station_id")
    baseline_window = Window.partitionBy(*_BASELINE_KEYS)
    month_window = Window.partitionBy(*_BASELINE_KEYS, month_start("reading_date"))

    def baseline_median(value: Column) -> Column:
        has_enough_days = count(value).over(month_window) >= min_days_per_month
        return when(has_enough_days, median(value).over(month_window)).otherwise(
            median(value).over(baseline_window)
        )

    def standardize(name: str) -> Column:
        robust_stddev = median(F.abs(name)).over(baseline_window) * _MAD_TO_STDDEV
        return col(name) / greatest(robust_stddev, lit(_MIN_SPREADS[name]))

    # Hours before a counter's first reading or after its last do not count as missing.
    date = col("reading_date")
    total = col("day_total")
    first_hour = when(
        date == F.min(date).over(station_window), col("first_hour")
    ).otherwise(0)
    end_hour = when(
        date == F.max(date).over(station_window), col("last_hour") + 1
    ).otherwise(24)
    expected_total = baseline_median(share(total, col("normal_total"))) * col(
        "normal_total"
    )
    expected = {
        "usual_hours": floor(
            baseline_median(col("n_hours")) * (end_hour - first_hour) / 24
        ),
        "usual_total": zeroifnull(expected_total),
    }
    missing_hours = greatest(col("usual_hours") - col("n_hours"), lit(0))
    deviations = {
        "shape_excess": col("shape_distance")
        - median("shape_distance").over(baseline_window),
        "volume_change": F.abs(log1p(total) - log1p("usual_total")),
        "missing_share": missing_hours / greatest("usual_hours", lit(1)),
    }
    daily_df = (
        _compute_shape_distances(readings).withColumns(expected).withColumns(deviations)
    )
    scored_df = daily_df.withColumns({name: standardize(name) for name in deviations})
    return scored_df.withColumn("score", F.round(greatest(*deviations), 6)).select(
        "station_id",
        row_number().over(station_window.orderBy(desc("score"), date)).alias("rank_no"),
        date,
        "score",
        when(col("score") >= min_score, _classify_anomaly_cause(min_score)).alias(
            "likely_cause"
        ),
        total,
        "usual_total",
        "shape_distance",
        "oddest_hour",
        missing_hours.alias("missing_hours"),
    )


def _compute_shape_distances(readings: DataFrame) -> DataFrame:
    """Return one row per counter and day with its distance from the median hourly profile, over its measured hours."""
    day_window = Window.partitionBy("station_id", "reading_date")
    actual_share, baseline_share = (
        zeroifnull(share(col(name), F.sum(name).over(day_window)))
        for name in ("bikes", "normal")
    )
    deviation = F.abs("shortfall")
    is_constant = (count("*") > 1) & (F.min("total") == F.max("total"))
    return (
        compute_hourly_totals(readings)
        .repartition(num_partitions_by_rows(readings), "station_id")
        .withColumns(
            {
                "is_weekend": is_weekend("reading_date"),
                "bikes": greatest("total", lit(0.0)),
            }
        )
        .withColumn(
            "normal",
            median("bikes").over(Window.partitionBy(*_BASELINE_KEYS, "hour_of_day")),
        )
        .withColumn("shortfall", baseline_share - actual_share)
        .groupBy(*_BASELINE_KEYS, "reading_date")
        .agg(
            count("*").alias("n_hours"),
            F.min("hour_of_day").alias("first_hour"),
            F.max("hour_of_day").alias("last_hour"),
            F.sum("bikes").alias("day_total"),
            F.sum("normal").alias("normal_total"),
            F.round(F.sum(greatest("shortfall", lit(0.0))), 6).alias("shape_distance"),
            min_by("hour_of_day", struct(-deviation, "hour_of_day")).alias(
                "oddest_hour"
            ),
            F.max(deviation).alias("largest_departure"),
            (is_constant | (F.min("total") < 0)).alias("is_frozen_or_negative"),
        )
    )


def _classify_anomaly_cause(min_score: float) -> Column:
    """Classify the likely cause of an anomalous day.

    Missing hours, constant or negative values, or an isolated spike indicate a sensor fault. Otherwise a low total
    indicates a closure, a high total an event, and anything else shifted hours.
    """
    total = col("day_total")
    expected_total = col("usual_total")
    is_spike = (total > expected_total) & (
        col("largest_departure") > col("shape_distance") * 0.8
    )
    return (
        when(
            (col("missing_share") >= min_score)
            | col("is_frozen_or_negative")
            | is_spike,
            "sensor_fault",
        )
        .when(total < expected_total * 0.6, "closure")
        .when(total > expected_total * 1.25, "event")
        .otherwise("shifted_hours")
    )
