"""Forecast next week's daily totals and impute those of days that a counter missed.

Both models multiply a level by factors. They are fitted only on the `known` column, which is null on the
days held out for validation. Medians make them robust to spikes and outages.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    median,
    percentile,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from counterflow.functions.numbers import share
from counterflow.operators.joins import lookup_join
from counterflow.sinks.tables import write_and_read_snapshot
from counterflow.traffic.totals import compute_daily_totals
from counterflow.workspace import checkpoint_to_shared_storage

RECENT_DAYS = 21
NEARBY_DAYS = 5
# A day's ratio to its local level is clipped to the range [1 / MAX_RATIO, MAX_RATIO].
MAX_RATIO = 2.0

log = logging.getLogger("counterflow")


def forecast_last_days(
    readings: DataFrame, horizon: int = 7, min_days: int = 28
) -> DataFrame:
    """Hold out each counter's last `horizon` daily totals and predict them from the preceding days.

    `predicted` is the counter's level over its last three known weeks times its factor for that weekday.
    `baseline` is the simple mean of the known days.
    """
    station_window = Window.partitionBy("station_id")
    age = col("age")
    daily_df = (
        compute_daily_totals(readings)
        .withColumn(
            "age", row_number().over(station_window.orderBy(desc("reading_date")))
        )
        .withColumn("n_days", count("*").over(station_window))
        .filter(col("n_days") >= min_days)
        .withColumn("known", when(age > horizon, col("day_total")))
    )
    recent_level = median(when(age <= horizon + RECENT_DAYS, col("adjusted"))).over(
        station_window
    )
    return (
        _with_weekday_factor(daily_df)
        .withColumns(
            {
                "baseline": avg("known").over(station_window),
                "predicted": recent_level * col("weekday_factor"),
            }
        )
        .filter(age <= horizon)
        .select(
            "station_id",
            "reading_date",
            col("day_total").alias("actual"),
            "baseline",
            "predicted",
        )
    )


def impute_days(
    readings: DataFrame, is_holdout: Column | None = None, min_days: int = 14
) -> DataFrame:
    """Impute every missing or held-out day between a counter's first and last known days.

    `estimate` is the product of the counter's level interpolated across the gap, its weekday factor, and a date
    factor for the other counters' relative traffic. Days matching `is_holdout` keep their total in `actual`.
    """
    station_window = Window.partitionBy("station_id")
    ordered_window = station_window.orderBy("day_no")
    known_total = (
        col("day_total") if is_holdout is None else when(~is_holdout, col("day_total"))
    )
    daily_df = (
        compute_daily_totals(readings)
        .withColumn("known", known_total)
        .withColumns(
            {
                "n_known": count("known").over(station_window),
                "baseline": avg("known").over(station_window),
            }
        )
        .filter(col("n_known") >= min_days)
    )
    rolling_median = percentile("adjusted", 0.5).over(
        ordered_window.rowsBetween(-NEARBY_DAYS, NEARBY_DAYS)
    )
    daily_df = checkpoint_to_shared_storage(
        _with_weekday_factor(_fill_missing_dates(daily_df))
        .withColumn(
            "anchor",
            when(
                col("known").isNotNull(),
                struct("day_no", rolling_median.alias("level")),
            ),
        )
        .withColumn("level", _interpolate_level())
        .filter(col("level").isNotNull())
        .select(
            "station_id",
            "reading_date",
            "day_total",
            "known",
            "baseline",
            "weekday_factor",
            "adjusted",
            "level",
        )
    )
    date_factor = coalesce("date_factor", lit(1.0))
    return lookup_join(
        daily_df.filter(col("known").isNull()),
        _compute_date_factors(daily_df),
        ["reading_date"],
        "left",
    ).select(
        "station_id",
        "reading_date",
        col("day_total").alias("actual"),
        "baseline",
        (col("level") * col("weekday_factor") * date_factor).alias("estimate"),
    )


def is_validation_day() -> Column:
    """Select a deterministic 10% holdout per counter: the day of month and station id end in the same digit."""
    return dayofmonth("reading_date") % 10 == F.abs(col("station_id") % 10)


def report_errors(estimates: DataFrame, prediction_col: str, folder: str) -> None:
    """Log the mean absolute errors of `prediction_col` and `baseline`, and write them to `<folder>/errors`."""
    metric_cols = {"model_error": prediction_col, "baseline_error": "baseline"}
    mae_exprs = (
        avg(F.abs(col(column) - col("actual"))).alias(name)
        for name, column in metric_cols.items()
    )
    errors_df = write_and_read_snapshot(
        estimates.agg(count("actual").alias("n_days"), *mae_exprs), folder, "errors"
    )
    log.info(
        "Mean absolute error on %d days kept back: model %s, baseline %s",
        *errors_df.first()
    )


def _with_weekday_factor(daily_df: DataFrame) -> DataFrame:
    """Add the counter's strictly positive `weekday_factor`, and `adjusted`, the known total divided by it.

    The factor is the median ratio of that weekday's total to its two-week median, shrunk towards 1 by one
    pseudo-observation.
    """
    bikes = when(col("known") < 0, 0.0).otherwise(col("known"))
    two_week_window = Window.partitionBy(
        "station_id", floor(unix_date("reading_date") / 14)
    )
    weekday_window = Window.partitionBy("station_id", weekday("reading_date"))
    n_ratios = count("ratio").over(weekday_window)
    return (
        daily_df.withColumn("ratio", share(bikes, median(bikes).over(two_week_window)))
        .withColumn(
            "weekday_factor",
            (n_ratios * zeroifnull(median("ratio").over(weekday_window)) + 1)
            / (n_ratios + 1),
        )
        .withColumn("adjusted", bikes / col("weekday_factor"))
    )


def _fill_missing_dates(daily_df: DataFrame) -> DataFrame:
    """Add a row with a null total for each date missing from a counter's series."""
    next_date = lead("reading_date").over(
        Window.partitionBy("station_id").orderBy("reading_date")
    )
    is_original = col("offset") == 0
    return (
        daily_df.withColumn(
            "n_skipped", zeroifnull(datediff(next_date, "reading_date") - 1)
        )
        .withColumn("offset", explode(sequence(lit(0), "n_skipped")))
        .withColumns(
            {name: when(is_original, col(name)) for name in ("day_total", "known")}
        )
        .withColumn("reading_date", date_add("reading_date", "offset"))
        .withColumn("day_no", unix_date("reading_date"))
    )


def _interpolate_level() -> Column:
    """Linearly interpolate the level between the previous and next anchors; null outside the known date range."""
    station_window = Window.partitionBy("station_id")
    prev_anchor = F.max("anchor").over(station_window.orderBy("day_no"))
    next_anchor = F.min("anchor").over(station_window.orderBy(desc("day_no")))
    weight = zeroifnull(
        try_divide(
            col("day_no") - prev_anchor.day_no, next_anchor.day_no - prev_anchor.day_no
        )
    )
    return prev_anchor.level * (1 - weight) + next_anchor.level * weight


def _compute_date_factors(daily_df: DataFrame) -> DataFrame:
    """Compute each date's network-wide traffic factor, shrunk towards 1 by one pseudo-observation."""
    ratio = least(
        greatest(col("adjusted") / col("level"), lit(1 / MAX_RATIO)), lit(MAX_RATIO)
    )
    # Sum as decimals so that the result does not depend on row order.
    ratio_sum = F.sum(ratio.cast("decimal(8,6)")).cast("double")
    return (
        daily_df.filter(col("known").isNotNull() & (col("level") > 0))
        .groupBy("reading_date")
        .agg(((ratio_sum + 1) / (count("*") + 1)).alias("date_factor"))
    )
