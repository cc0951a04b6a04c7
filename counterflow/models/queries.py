"""Predefined model queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from counterflow.models import day_shapes, estimates, series_fits, usage_types
from counterflow.models.traffic_index import traffic_index
from counterflow.models.weather import adjust_for_weather
from counterflow.sinks.tables import write_and_read_snapshot
from counterflow.sources import tables
from counterflow.workspace import checkpoint_to_shared_storage, new_run_folder


def network_traffic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily cycling index that is robust to counters being added or removed."""
    return traffic_index(tables.readings(spark, data_dir))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's baseline daily range, iteratively removing days beyond three standard deviations."""
    return series_fits.compute_clipped_baselines(tables.readings(spark, data_dir))


def level_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each counter's series by traffic level to reveal road works, seasonality and drift."""
    return series_fits.segment_by_level(tables.readings(spark, data_dir))


def site_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit yearly growth, weekend effect and seasonal amplitude for each site with at least a year of data."""
    return series_fits.fit_site_trends(
        tables.readings(spark, data_dir), tables.register(spark, data_dir)
    )


def forecast_daily_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return a one-week forecast per counter with the held-out actuals, and write error metrics to `folder`."""
    forecast = checkpoint_to_shared_storage(
        estimates.forecast_last_days(tables.readings(spark, data_dir))
    )
    estimates.report_errors(
        forecast, "predicted", folder or new_run_folder(spark, "forecast")
    )
    return forecast


def impute_missing_days(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Impute missing days and held-out validation days, and write error metrics to `folder`."""
    imputed = checkpoint_to_shared_storage(
        estimates.impute_days(
            tables.readings(spark, data_dir), estimates.is_validation_day()
        )
    )
    estimates.report_errors(
        imputed, "estimate", folder or new_run_folder(spark, "imputation")
    )
    return imputed


def usage_pattern_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assign each counter to one of four usage clusters, and write the clusters' mean profiles to `folder`."""
    assignments, clusters = usage_types.cluster_usage_profiles(
        tables.readings(spark, data_dir)
    )
    write_and_read_snapshot(
        clusters, folder or new_run_folder(spark, "usage-types"), "mean_profiles"
    )
    return assignments


def unusual_day_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each counter's days by descending anomaly score, with a likely cause for the anomalous ones."""
    return day_shapes.score_daily_anomalies(tables.readings(spark, data_dir))


def weather_adjusted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each site's daily bike count into a rain effect, a temperature effect and the remainder."""
    readers = (tables.readings, tables.register, tables.districts, tables.weather)
    return adjust_for_weather(*(read_table(spark, data_dir) for read_table in readers))
