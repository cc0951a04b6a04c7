"""Sensor fault detection: stuck values and spikes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    hour,
    lag,
    lead,
    lit,
    percentile_approx,
    when,
)

from counterflow.functions.clock import DAY_SECONDS, is_weekend, seconds_between
from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import latest_per_key
from counterflow.operators.quantiles import with_medians
from counterflow.operators.sizing import num_partitions_by_rows
from counterflow.traffic.totals import filter_bike_readings

# Readings are compared within the same counter, hour of day and day type (weekday or weekend).
COMPARISON_KEYS = ("station_id", "hour_of_day", "is_weekend")
SPIKE_TOLERANCE = 10.0
MIN_COMPARABLE_READINGS = 10


def find_stuck_runs(readings: DataFrame, min_readings: int = 4) -> DataFrame:
    """Find runs of a day or more in which a counter's bike total stays constant.

    Runs are first detected within each day. A run lasting a day must include a day's first or last reading,
    so only each day's first and last segments are kept and merged across midnight.
    """
    n_partitions = num_partitions_by_rows(readings)
    day_keys = ["station_id", "reading_date"]
    day_window = Window.partitionBy(*day_keys).orderBy("ts")
    segments = (
        latest_per_key(
            filter_bike_readings(readings).repartition(n_partitions, *day_keys),
            [*day_keys, "ts"],
            "row_no",
            ["total"],
        )
        .withColumns(
            {
                "starts": _has_total_changed(day_window),
                "closes_day": lead("ts").over(day_window).isNull(),
            }
        )
        .withColumn("piece_no", count_if("starts").over(day_window))
        .groupBy("station_id", "reading_date", "piece_no", "total")
        .agg(
            F.min("ts").alias("run_from"),
            F.max("ts").alias("run_to"),
            count("*").alias("n_readings"),
            bool_or("closes_day").alias("closes_day"),
        )
        .filter((col("piece_no") == 1) | col("closes_day"))
        .repartition(n_partitions, "station_id")
    )
    station_window = Window.partitionBy("station_id").orderBy("run_from")
    runs = (
        segments.withColumn(
            "starts", _has_total_changed(station_window) | (col("piece_no") > 1)
        )
        .withColumn("run_no", count_if("starts").over(station_window))
        .groupBy("station_id", "run_no", "total")
        .agg(
            F.min("run_from").alias("run_from"),
            F.max("run_to").alias("run_to"),
            F.sum("n_readings").alias("n_readings"),
        )
    )
    meets_min_duration = seconds_between(col("run_from"), col("run_to")) >= DAY_SECONDS
    run_kind = when(col("total") == 0, "zero").otherwise("constant")
    return runs.filter(meets_min_duration & (col("n_readings") >= min_readings)).select(
        "station_id",
        "run_from",
        "run_to",
        "n_readings",
        "total",
        run_kind.alias("run_kind"),
    )


def detect_spikes(
    readings: DataFrame,
    tolerance: float = SPIKE_TOLERANCE,
    min_readings: int = MIN_COMPARABLE_READINGS,
) -> DataFrame:
    """Return readings more than `tolerance` median absolute deviations (MAD) above their comparison group's median.

    The MAD has a floor of 1, so a few bikes in a low-traffic hour are not flagged. Both medians are exact.
    """
    bike_readings = with_comparison_group(filter_bike_readings(readings))
    spike_totals = find_spike_totals(
        bike_readings.groupBy(*COMPARISON_KEYS, "total").count(),
        tolerance,
        min_readings,
    )
    return lookup_join(
        bike_readings, spike_totals.drop("count"), [*COMPARISON_KEYS, "total"]
    ).select("row_no", "station_id", "ts", "total", "median_total", "deviation")


def with_comparison_group(readings: DataFrame) -> DataFrame:
    """Add the time-derived columns of `COMPARISON_KEYS`. They are null for readings without a timestamp."""
    return readings.withColumns(
        {"hour_of_day": hour("ts"), "is_weekend": is_weekend("ts")}
    )


def find_spike_totals(
    histogram: DataFrame,
    tolerance: float = SPIKE_TOLERANCE,
    min_readings: int = MIN_COMPARABLE_READINGS,
) -> DataFrame:
    """Filter a histogram (`count` per comparison group and `total`) to spikes, as defined in `detect_spikes`."""
    total = col("total")
    median = col("median_total")
    return (
        with_medians(
            histogram,
            COMPARISON_KEYS,
            {"median_total": total, "deviation": F.abs(total - median)},
        )
        .filter(col("n_values") >= min_readings)
        .filter(total > median + tolerance * greatest("deviation", lit(1.0)))
        .drop("n_values")
    )


def estimate_total_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each counter's median, 90th and 99th percentile total, for chart axes and plausibility thresholds.

    Uses mergeable sketches of bounded size. Each estimate is one of the counter's n totals, with a
    rank error of at most n / `accuracy`.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("total", list(quantiles.values()), accuracy)
    return (
        filter_bike_readings(readings)
        .groupBy("station_id")
        .agg(
            count("*").alias("n_readings"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("total").alias("max_total"),
        )
    )


def _has_total_changed(window: WindowSpec) -> Column:
    return ~col("total").eqNullSafe(lag("total").over(window))
