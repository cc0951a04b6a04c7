"""Predefined traffic queries over a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from counterflow.functions import labels
from counterflow.functions.counts import BIKE_COUNT_COLUMNS, READING_COLUMNS
from counterflow.sources import tables
from counterflow.stations import selection
from counterflow.traffic import daily, hourly, network, series, sites, totals

# Default IDs for the station filter queries.
DEFAULT_STATION_IDS = (10000, 10006, 10013, 10013, 10018, 10024, 10029, 99)


def select_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived readings of all stations at the requested sites."""
    ids = selection.get_selected_station_ids(
        tables.register(spark, data_dir), tables.read_requests(spark, data_dir)
    )
    return selection.select_counts(
        tables.readings(spark, data_dir).select("row_no", *READING_COLUMNS), ids
    )


def selected_bike_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series of bike totals for each station matching the requested names and directions."""
    return series.number_series_points(select_counts(spark, data_dir))


def counts_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the readings for the requested sites."""
    return series.shape(select_counts(spark, data_dir))


def preview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five readings for the requested sites, in load order."""
    return series.preview_readings(select_counts(spark, data_dir))


def filter_station_ids(
    spark: SparkSession, data_dir: str, ids: Iterable[int] = DEFAULT_STATION_IDS
) -> DataFrame:
    """Return the readings and bike totals for the given station IDs."""
    readings = tables.readings(spark, data_dir).select("row_no", *READING_COLUMNS)
    return series.with_total(selection.filter_station_ids(readings, ids))


def filter_station(
    spark: SparkSession, data_dir: str, station_id: int = DEFAULT_STATION_IDS[0]
) -> DataFrame:
    """Return the readings and bike totals for a single station."""
    return filter_station_ids(spark, data_dir, [station_id])


def bike_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived readings with bike counts summed over both directions."""
    return series.with_total(
        tables.readings(spark, data_dir).select(
            "row_no", "station_id", "ts", *BIKE_COUNT_COLUMNS
        )
    )


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's time series with points numbered in timestamp order."""
    return series.number_series_points(tables.readings(spark, data_dir))


def station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's time series as sorted `points` arrays, in pages of 1,000."""
    return series.paginate_series(tables.readings(spark, data_dir))


def distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stations in the archive, numbered in order of first appearance."""
    return series.get_distinct_stations(tables.readings(spark, data_dir))


def station_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles and file names used to publish each station in the archive."""
    stations = tables.readings(spark, data_dir).select("station_id").distinct()
    return stations.withColumns(
        labels.station_labels("station_id", lit(labels.DEFAULT_PREFIX))
    )


def chart_pixel_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each station's time series for a chart 2,100 pixels wide."""
    return series.compute_pixel_envelope(
        series.with_total(tables.readings(spark, data_dir))
    )


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics of bike totals per station."""
    return daily.daily_stats(tables.readings(spark, data_dir))


def corrected_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bike counts excluding duplicates and error codes, scaled by the register's correction factor."""
    return daily.compute_corrected_daily_counts(
        tables.readings(spark, data_dir), tables.register(spark, data_dir)
    )


def rolling_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per station with trailing 7-day and 28-day means."""
    return daily.compute_rolling_means(tables.readings(spark, data_dir))


def year_to_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date totals and record-high days per station."""
    return daily.year_to_date(tables.readings(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals, filling gaps of up to three hours."""
    return hourly.fill_short_gaps(tables.readings(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean bike count per station, weekday and hour."""
    return hourly.weekday_hour_profile(tables.readings(spark, data_dir))


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per station and day."""
    return hourly.daily_peak_hour(tables.readings(spark, data_dir))


def design_hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 30th busiest hour per station and year."""
    return hourly.design_hour_volume(tables.readings(spark, data_dir))


def direction_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the split between inbound and outbound bike traffic per station."""
    return hourly.direction_balance(tables.readings(spark, data_dir))


def site_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one continuous series of daily bike totals per site name and direction."""
    return totals.compute_site_daily_totals(
        tables.readings(spark, data_dir), tables.register(spark, data_dir)
    )


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's monthly traffic with the same weekdays a year earlier."""
    return sites.compute_year_over_year_growth(
        tables.readings(spark, data_dir), tables.register(spark, data_dir)
    )


def top_sites_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest site names per month."""
    return sites.top_sites_per_month(
        tables.readings(spark, data_dir), tables.register(spark, data_dir)
    )


def counter_handover_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the level shift in daily counts when one station replaces another at a site."""
    return sites.compute_handover_shifts(
        tables.readings(spark, data_dir), tables.register(spark, data_dir)
    )


def mode_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bike and pedestrian counts by station and period, including all subtotals."""
    return network.compute_mode_share_rollup(tables.readings(spark, data_dir))


def annual_average_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual average daily bike traffic, including for stations active for only a few weeks."""
    return network.estimate_annual_averages(tables.readings(spark, data_dir))


def traffic_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly bike traffic into 500-metre square grid cells."""
    return network.aggregate_by_grid_cell(tables.readings(spark, data_dir))


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily traffic between stations within 2 km of each other."""
    return network.neighbour_correlation(
        tables.readings(spark, data_dir), tables.register(spark, data_dir)
    )
