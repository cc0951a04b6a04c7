"""Reconcile readings against the register's counter ids, service periods and locations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    greatest,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from counterflow.functions.clock import DAY_SECONDS, to_seconds
from counterflow.operators.intervals import aggregate_by_entry
from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import with_preceding_aggregates
from counterflow.operators.spatial import distance
from counterflow.stations.history import with_service_periods, build_service_timeline
from counterflow.stations.places import get_counter_locations
from counterflow.traffic.totals import filter_timestamped_readings

# End day number for open-ended periods, later than any real date.
_OPEN_END_SENTINEL = 2**31 - 1


def audit_register(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Classify each counter id in either table as `unregistered`, `no_readings`, `outside_period` or `ok`."""
    daily_counts = aggregate_by_entry(
        readings.select("station_id", "ts"),
        build_service_timeline(register),
        "station_id",
        count("*").alias("n_readings"),
    )

    def count_readings_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n_readings")))

    has_timestamp = col("reading_date").isNotNull()
    reading_counts = daily_counts.groupBy("station_id").agg(
        F.sum("n_readings").alias("n_readings"),
        count_readings_if(~has_timestamp).alias("n_untimed"),
        count_readings_if(has_timestamp & col("entry").isNull()).alias("n_outside"),
    )
    entry_counts = (
        register.select("station_id")
        .dropna()
        .groupBy("station_id")
        .agg(count("*").alias("n_entries"))
    )
    audit_status = (
        when(col("n_entries") == 0, "unregistered")
        .when(col("n_readings") == 0, "no_readings")
        .when(col("n_outside") > 0, "outside_period")
        .otherwise("ok")
    )
    return (
        entry_counts.join(reading_counts, "station_id", "full")
        .fillna(0)
        .withColumn("verdict", audit_status)
    )


def network_availability(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Compare the counters in service at noon with those that reported, for each date with readings.

    Uses a sweep line to avoid exploding periods into days. A period that extends a counter's service adds 1 where
    the extension starts and subtracts 1 where it ends, so a running sum by date gives the number in service.
    """
    counter_days = _build_counter_days(readings, register)
    day_no = col("day_no")
    end = col("end")
    covered_until = col("covered_until")
    extends_service = end > covered_until
    in_service = greatest(end, covered_until) > day_no

    def build_event(condition: Column, event_day: Column, event_type: str) -> Column:
        return when(
            condition, struct(event_day.alias("day_no"), lit(event_type).alias("kind"))
        )

    def count_events(event_type: str) -> Column:
        return count_if(col("kind") == event_type)

    events = array(
        build_event(extends_service, covered_until, "enters"),
        build_event(extends_service, end, "leaves"),
        build_event(col("reported") & in_service, day_no, "expected"),
        build_event(col("reported") & ~in_service, day_no, "unexpected"),
    )
    daily_counts = (
        counter_days.select(inline(events))
        .dropna()
        .groupBy("day_no")
        .agg(
            (count_events("enters") - count_events("leaves")).alias("net_change"),
            count_events("expected").alias("n_expected"),
            count_events("unexpected").alias("n_unexpected"),
        )
    )
    n_in_service = col("n_day_before") + col("net_change")
    return (
        with_preceding_aggregates(
            daily_counts, ["day_no"], sums={"n_day_before": col("net_change")}
        )
        .withColumn("n_reporting", col("n_expected") + col("n_unexpected"))
        .filter(col("n_reporting") > 0)
        .select(
            date_from_unix_date(day_no.cast("int")).alias("reading_date"),
            n_in_service.alias("n_in_service"),
            "n_reporting",
            (n_in_service - col("n_expected")).alias("n_silent"),
            "n_unexpected",
        )
    )


def find_coordinate_mismatches(
    readings: DataFrame, register: DataFrame, tolerance: float = 50.0
) -> DataFrame:
    """Return reported coordinates more than `tolerance` metres from their counter's registered location."""
    reported_locations = (
        readings.dropna(subset=["ost", "nord"])
        .groupBy("station_id", "ost", "nord")
        .agg(
            count("*").alias("n_readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return (
        lookup_join(
            reported_locations,
            get_counter_locations(register).drop("status"),
            ["station_id"],
        )
        .withColumn(
            "distance_m", distance(col("ost") - col("x"), col("nord") - col("y"))
        )
        .filter(col("distance_m") > tolerance)
        .select(
            "station_id",
            "ost",
            "nord",
            "distance_m",
            "n_readings",
            "first_ts",
            "last_ts",
        )
    )


def _build_counter_days(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Return one row per counter and day on which it `reported` or a service period started.

    `end` is the latest exclusive end day of the periods starting that day. `covered_until` is the first
    day on or after `day_no` that no earlier period covers.
    """
    reading_days = filter_timestamped_readings(readings).select(
        "station_id", unix_date("reading_date").alias("day_no"), "ts"
    )
    period_starts = (
        with_service_periods(register)
        .select(
            "station_id",
            _first_noon_day_number("valid_from").alias("day_no"),
            coalesce(_first_noon_day_number("valid_to"), lit(_OPEN_END_SENTINEL)).alias(
                "end"
            ),
        )
        .filter(col("station_id").isNotNull() & (col("day_no") < col("end")))
    )
    preceding_window = (
        Window.partitionBy("station_id")
        .orderBy("day_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        reading_days.unionByName(period_starts, allowMissingColumns=True)
        .groupBy("station_id", "day_no")
        .agg((count("ts") > 0).alias("reported"), F.max("end").alias("end"))
        .withColumn(
            "covered_until", greatest(F.max("end").over(preceding_window), "day_no")
        )
    )


def _first_noon_day_number(ts_column: str) -> Column:
    """Return the epoch day of the first noon at or after the timestamp in `ts_column`."""
    return ceil((to_seconds(col(ts_column)) - DAY_SECONDS // 2) / DAY_SECONDS)
