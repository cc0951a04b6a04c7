"""Network-level metrics: rollups, spatial aggregates, seasonal adjustment and neighbour correlation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    explode,
    floor,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
    year,
)

from counterflow.functions.clock import format_month, month_start, year_label
from counterflow.functions.counts import bike_total, foot_total
from counterflow.functions.numbers import share
from counterflow.operators.joins import lookup_join, tiled_join
from counterflow.operators.spatial import (
    grid_cell,
    cell_size_for,
    distance,
    explode_to_cells,
    neighbour_offsets,
)
from counterflow.stations.places import get_counter_locations
from counterflow.traffic.totals import (
    filter_bike_readings,
    compute_daily_totals,
    filter_timestamped_readings,
)
from counterflow.workspace import checkpoint_to_shared_storage

ALL_TIME_LABEL = "all"


def explode_period_labels(date: Column | str) -> Column:
    """Explode a date into one row per reporting period: its month, its year and `all`."""
    return explode(array(format_month(date), year_label(date), lit(ALL_TIME_LABEL)))


def compute_mode_share_rollup(readings: DataFrame) -> DataFrame:
    """Roll up bike and pedestrian counts per counter and for the network, by month, by year and overall.

    Each level is aggregated from the one below, so the raw readings are aggregated only once and counting
    counters does not require a distinct count.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_readings", "bikes", "pedestrians")
    ]
    station_labels = explode(
        array(col("station_id").cast("string"), lit(ALL_TIME_LABEL))
    )
    return (
        filter_timestamped_readings(readings)
        .groupBy("station_id", month_start("reading_date").alias("month_start"))
        .agg(
            count("*").alias("n_readings"),
            F.sum(bike_total()).alias("bikes"),
            F.sum(foot_total()).alias("pedestrians"),
        )
        .withColumn("period_label", explode_period_labels("month_start"))
        .groupBy("station_id", "period_label")
        .agg(*sum_exprs)
        .withColumn("station_label", station_labels)
        .groupBy("station_label", "period_label")
        .agg(*sum_exprs, count("*").alias("n_counters"))
        .select(
            "station_label",
            "period_label",
            "n_readings",
            "n_counters",
            "bikes",
            "pedestrians",
        )
        .withColumn(
            "bike_share", share(col("bikes"), col("bikes") + col("pedestrians"))
        )
    )


def estimate_annual_averages(
    readings: DataFrame, min_reference_days: int = 240
) -> DataFrame:
    """Estimate seasonally adjusted average daily bike traffic per counter and year.

    Each date's factor is the average ratio of daily total to annual mean across counters active for most of the year.
    Dividing by these factors makes a few summer weeks comparable with a full year.
    """
    group_keys = ("station_id", "reading_year")
    year_window = Window.partitionBy(*group_keys)
    daily_totals = checkpoint_to_shared_storage(
        compute_daily_totals(readings)
        .withColumn("reading_year", year("reading_date"))
        .withColumns(
            {
                "n_days": count("*").over(year_window),
                "observed_mean": avg("day_total").over(year_window),
            }
        )
    ).withColumn(
        "is_reference",
        (col("n_days") >= min_reference_days) & (col("observed_mean") > 0),
    )
    seasonal_factors = (
        daily_totals.filter("is_reference")
        .groupBy("reading_date")
        .agg(avg(col("day_total") / col("observed_mean")).alias("factor"))
    )
    matched_total = F.sum(when(col("factor").isNotNull(), col("day_total")))
    return (
        lookup_join(daily_totals, seasonal_factors, ["reading_date"], "left")
        .groupBy(*group_keys, "n_days", "observed_mean", "is_reference")
        .agg(share(matched_total, F.sum("factor")).alias("annual_average"))
    )


def aggregate_by_grid_cell(readings: DataFrame, cell_metres: int = 500) -> DataFrame:
    """Aggregate yearly bike traffic per square grid cell, using the coordinates reported in each reading."""
    east, north = col("ost"), col("nord")
    geolocated = (
        filter_bike_readings(readings)
        .dropna(subset=["ost", "nord"])
        .filter((east != 0) | (north != 0))
    )
    return (
        geolocated.groupBy(
            (floor(east / cell_metres) * cell_metres).alias("cell_east"),
            (floor(north / cell_metres) * cell_metres).alias("cell_north"),
            "station_id",
            "reading_date",
        )
        .agg(F.sum("total").alias("bikes"))
        .groupBy("cell_east", "cell_north", year("reading_date").alias("reading_year"))
        .agg(
            count_distinct("station_id").alias("n_counters"),
            count("*").alias("n_counter_days"),
            F.sum("bikes").alias("bikes"),
        )
        .withColumn("mean_daily", col("bikes") / col("n_counter_days"))
    )


def neighbour_correlation(
    readings: DataFrame, register: DataFrame, radius: float = 2000.0, min_days: int = 10
) -> DataFrame:
    """Correlate the daily totals of counters within `radius` metres to find pairs that can validate each other.

    The join key is grid cell and date, so only nearby counters with data on the same day are paired.
    To limit skew, a dense cell is split by date, and each date is further split into tiles.
    """
    cell_size = cell_size_for(radius)
    daily_totals = checkpoint_to_shared_storage(
        compute_daily_totals(readings)
        .withColumn("n_own_days", count("*").over(Window.partitionBy("station_id")))
        .filter(col("n_own_days") >= min_days)
        .join(get_counter_locations(register), "station_id")
        .select("station_id", "reading_date", "day_total", "x", "y")
    )
    # Search only half of the neighbouring cells so that each pair is found once.
    left = explode_to_cells(
        daily_totals,
        cell_size,
        [offset for offset in neighbour_offsets(1) if offset >= (0, 0)],
    )
    counter = struct("station_id", "day_total", "x", "y")
    is_own_cell = col("cell") == grid_cell(cell_size)
    left = left.select(
        "cell", "reading_date", counter.alias("a"), is_own_cell.alias("at_home")
    )
    right = daily_totals.select(
        grid_cell(cell_size).alias("cell"), "reading_date", counter.alias("b")
    )
    distance_m = distance(col("a.x") - col("b.x"), col("a.y") - col("b.y"))
    ids = (col("a.station_id"), col("b.station_id"))
    return (
        tiled_join(left, right, ["cell", "reading_date"])
        .filter((distance_m <= radius) & (~col("at_home") | (ids[0] < ids[1])))
        .groupBy(
            least(*ids).alias("station_id_a"),
            greatest(*ids).alias("station_id_b"),
            distance_m.alias("distance_m"),
        )
        .agg(
            count("*").alias("n_days"),
            _correlation("a.day_total", "b.day_total").alias("correlation"),
        )
        .filter(col("n_days") >= min_days)
    )


def _correlation(col_a: str, col_b: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (Spark's `corr` would divide by zero)."""
    both_vary = (F.min(col_a) < F.max(col_a)) & (F.min(col_b) < F.max(col_b))
    return when(
        both_vary,
        try_divide(covar_pop(col_a, col_b), stddev_pop(col_a) * stddev_pop(col_b)),
    )
