"""Reporting coverage and gap detection for counters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_min,
    arrays_zip,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    dayofmonth,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    last_day,
    lead,
    lit,
    month,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from counterflow.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    from_seconds,
    month_start,
    to_seconds,
)
from counterflow.functions.counts import COUNT_COLUMNS, has_any_count
from counterflow.traffic.network import explode_period_labels
from counterflow.traffic.totals import filter_timestamped_readings

# 2**14 registers keep a sketch under 16 KB and its standard error near 0.8 percent.
SKETCH_BITS = 14


def reading_gaps(readings: DataFrame, min_gap_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Find outages: intervals between readings that exceed both `min_gap_seconds` and twice the counter's median.

    Only long intervals keep their start time; shorter ones are counted by length. This keeps each counter's
    window partition small: by default a day fits at most 24 long intervals, and there are at most
    `min_gap_seconds` distinct short lengths.
    """
    interval = col("step")
    median_interval = col("usual_step_seconds")
    start_if_long = when(interval > min_gap_seconds, col("start"))
    histogram = (
        _compute_reading_intervals(readings)
        .groupBy("station_id", "step", start_if_long.alias("start"))
        .count()
    )
    window = Window.partitionBy("station_id")
    reaches_median = F.sum("count").over(window.orderBy("step")) * 2 >= F.sum(
        "count"
    ).over(window)
    return (
        histogram.withColumn("reaches_middle", reaches_median)
        .withColumn(
            "usual_step_seconds",
            F.min(when(col("reaches_middle"), interval)).over(window),
        )
        .filter((interval > min_gap_seconds) & (interval > median_interval * 2))
        .select(
            "station_id",
            from_seconds(col("start")).alias("gap_from"),
            from_seconds(col("start") + interval).alias("gap_to"),
            interval.alias("gap_seconds"),
            median_interval,
        )
    )


def _compute_reading_intervals(readings: DataFrame) -> DataFrame:
    """Return the `start` and length (`step`) of each interval between a counter's distinct timestamps, in seconds.

    Timestamps are sorted per day, at most 86,400 at once. The window only processes each day's first and last.
    """
    days = (
        readings.select("station_id", to_seconds(col("ts")).alias("second"))
        .filter(col("ts").isNotNull())
        .groupBy("station_id", floor(col("second") / DAY_SECONDS).alias("day_no"))
        .agg(sort_array(collect_set("second")).alias("seconds"))
    )
    n_intervals = size("seconds") - 1
    starts = F.slice("seconds", 1, n_intervals).alias("start")
    ends = F.slice("seconds", 2, n_intervals).alias("end")
    intraday = days.select("station_id", inline(arrays_zip(starts, ends)))
    next_day_first_ts = lead("first").over(
        Window.partitionBy("station_id").orderBy("first")
    )
    cross_day = days.select(
        "station_id",
        array_min("seconds").alias("first"),
        array_max("seconds").alias("start"),
    ).select("station_id", "start", next_day_first_ts.alias("end"))
    return intraday.unionByName(cross_day.dropna()).withColumn(
        "step", col("end") - col("start")
    )


def compute_monthly_coverage(readings: DataFrame) -> DataFrame:
    """Count readings, active days and active hours per counter and month, zero-filling gaps between active months."""
    hour_bit = call_function("shiftleft", lit(1), hour("ts"))
    months = (
        _filter_nonempty_readings(readings)
        .groupBy("station_id", "reading_date")
        .agg(
            count("*").alias("n_readings"), bit_count(bit_or(hour_bit)).alias("n_hours")
        )
        .groupBy("station_id", month_start("reading_date").alias("month"))
        .agg(
            F.sum("n_readings").alias("n_readings"),
            count("*").alias("n_days"),
            F.sum("n_hours").alias("n_hours"),
        )
    )
    month_no = year("month") * 12 + month("month")
    n_empty_after = (
        lead(month_no).over(Window.partitionBy("station_id").orderBy("month"))
        - month_no
        - 1
    )
    metric_columns = ("n_readings", "n_days", "n_hours")
    return (
        months.withColumn("n_empty_after", zeroifnull(n_empty_after))
        .withColumn("offset", explode(sequence(lit(0), "n_empty_after")))
        .select(
            "station_id",
            add_months("month", "offset").alias("month_start"),
            *(
                when(col("offset") == 0, col(name)).otherwise(0).alias(name)
                for name in metric_columns
            ),
        )
        .withColumn("day_coverage", col("n_days") / dayofmonth(last_day("month_start")))
    )


def build_daily_activity_sketches(readings: DataFrame) -> DataFrame:
    """Return each date's reading count and bounded-size HyperLogLog sketches of active counters and counter-hours."""
    counter_hour = xxhash64("station_id", "reading_date", hour("ts"))
    return (
        _filter_nonempty_readings(readings)
        .groupBy("reading_date")
        .agg(
            count("*").alias("n_readings"),
            hll_sketch_agg("station_id", SKETCH_BITS).alias("counters"),
            hll_sketch_agg(counter_hour, SKETCH_BITS).alias("counter_hours"),
        )
    )


def estimate_activity_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate active counters and counter-hours per month, per year and overall by merging daily sketches."""
    return (
        sketches.withColumn("period_label", explode_period_labels("reading_date"))
        .groupBy("period_label")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            hll_sketch_estimate(hll_union_agg("counters")).alias("approx_counters"),
            hll_sketch_estimate(hll_union_agg("counter_hours")).alias(
                "approx_counter_hours"
            ),
        )
    )


def _filter_nonempty_readings(readings: DataFrame) -> DataFrame:
    return filter_timestamped_readings(readings).filter(has_any_count(COUNT_COLUMNS))
