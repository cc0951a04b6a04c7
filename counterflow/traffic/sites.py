"""Site-level traffic metrics, combining the successive stations installed at each site."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    lag,
    lead,
    struct,
    unix_date,
    when,
)

from counterflow.functions.clock import month_start
from counterflow.functions.numbers import share
from counterflow.operators.ordering import top_n_per_group, with_preceding_aggregates
from counterflow.stations.history import get_latest_entries
from counterflow.stations.selection import SITE_KEY_COLUMNS
from counterflow.traffic.totals import compute_daily_totals, compute_site_daily_totals

YEAR_OVER_YEAR_OFFSET_DAYS = 364


def compute_year_over_year_growth(
    readings: DataFrame, register: DataFrame
) -> DataFrame:
    """Compare each site's monthly traffic with the same weekdays a year earlier, on days with data in both years."""
    prior_year_window = (
        Window.partitionBy(*SITE_KEY_COLUMNS)
        .orderBy(unix_date("reading_date"))
        .rangeBetween(-YEAR_OVER_YEAR_OFFSET_DAYS, -YEAR_OVER_YEAR_OFFSET_DAYS)
    )
    return (
        compute_site_daily_totals(readings, register)
        .withColumn("bikes_before", F.max("bikes").over(prior_year_window))
        .filter(col("bikes_before").isNotNull())
        .groupBy(*SITE_KEY_COLUMNS, month_start("reading_date").alias("month_start"))
        .agg(
            count("*").alias("n_days"),
            F.sum("bikes").alias("bikes"),
            F.sum("bikes_before").alias("bikes_before"),
        )
        .withColumn("ratio", share(col("bikes"), col("bikes_before")))
    )


def top_sites_per_month(
    readings: DataFrame, register: DataFrame, n_sites: int = 10
) -> DataFrame:
    """Return the top `n_sites` site names per month by mean daily bike count, summed over all directions."""
    monthly_totals = (
        compute_site_daily_totals(readings, register, site=["site_name"])
        .groupBy(month_start("reading_date").alias("month_start"), "site_name")
        .agg(F.sum("bikes").alias("bikes"), count("*").alias("n_days"))
        .withColumn("mean_daily", col("bikes") / col("n_days"))
    )
    return top_n_per_group(
        monthly_totals,
        n_sites,
        "position",
        [desc("mean_daily"), "site_name"],
        ["month_start"],
    ).select("month_start", "position", "site_name", "bikes", "n_days", "mean_daily")


def compute_handover_shifts(
    readings: DataFrame, register: DataFrame, n_days: int = 14
) -> DataFrame:
    """Compare mean daily totals over a station's last `n_days` and its successor's first, within each site code.

    A ratio far from 1 suggests that the two devices count differently, which would create a spurious trend.
    """
    station_window = Window.partitionBy("station_id").orderBy("reading_date")

    def mean_where(flag_column: str) -> Column:
        return avg(when(col(flag_column), col("day_total")))

    station_stats = (
        compute_daily_totals(readings)
        .withColumns(
            {
                "is_opening": lag("reading_date", n_days).over(station_window).isNull(),
                "is_closing": lead("reading_date", n_days)
                .over(station_window)
                .isNull(),
            }
        )
        .groupBy("station_id")
        .agg(
            F.min("reading_date").alias("first_date"),
            F.max("reading_date").alias("last_date"),
            mean_where("is_opening").alias("opening_mean"),
            mean_where("is_closing").alias("closing_mean"),
        )
        .join(get_latest_entries(register, "abkuerzung").dropna(), "station_id")
    )
    order_by = ("first_date", "station_id")
    predecessor_agg = {"old": struct(*order_by, "last_date", "closing_mean")}
    predecessor = col("old")
    return (
        with_preceding_aggregates(
            station_stats, order_by, ["abkuerzung"], maxima=predecessor_agg
        )
        .filter(predecessor.isNotNull())
        .select(
            col("abkuerzung").alias("site_code"),
            predecessor.station_id.alias("old_id"),
            col("station_id").alias("new_id"),
            predecessor.closing_mean.alias("old_mean"),
            col("opening_mean").alias("new_mean"),
            share(col("opening_mean"), predecessor.closing_mean).alias("ratio"),
            datediff("first_date", predecessor.last_date).alias("days_between"),
        )
    )
