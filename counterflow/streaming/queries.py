"""Backfill the streaming jobs from a data directory. Each job needs an empty `folder` and defaults to a new one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from counterflow.functions.counts import bike_total
from counterflow.sources import tables
from counterflow.stations.selection import get_requested_entries, get_site_counters
from counterflow.streaming.feeds import FeedMirror
from counterflow.streaming.health import ReportingSessions, CounterStatusTracker
from counterflow.streaming.messages import (
    MessageLog,
    SurgeAlerts,
    compute_baseline_totals,
)
from counterflow.streaming.totals import HourlyTotals, SiteDailyTotals
from counterflow.workspace import new_run_folder


def stream_feed_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest count file updates and aggregate readings per counter from the latest valid version of each URL."""
    job = FeedMirror(spark, folder or new_run_folder(spark, "feed-mirror"))
    return (
        job.backfill(tables.read_responses(spark, data_dir), arrival="response_id")
        .groupBy("url", "station_id", "response_id")
        .agg(
            count("*").alias("n_rows"),
            F.max("ts").alias("last_ts"),
            F.sum(bike_total()).alias("sum_total"),
        )
    )


def stream_append_readings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest every live message exactly once, as either accepted or quarantined."""
    job = MessageLog(spark, folder or new_run_folder(spark, "message-log"))
    return job.backfill(tables.live_readings(spark, data_dir), arrival="message_id")


def stream_hourly_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute hourly bike totals per counter, applying all late readings and corrections."""
    job = HourlyTotals(spark, folder or new_run_folder(spark, "hourly-totals"))
    return job.backfill(tables.live_readings(spark, data_dir), arrival="message_id")


def stream_selected_site_daily(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally compute daily bike totals for the requested sites by streaming the archived readings."""
    counters = get_site_counters(
        get_requested_entries(
            tables.register(spark, data_dir), tables.read_requests(spark, data_dir)
        )
    )
    job = SiteDailyTotals(spark, folder or new_run_folder(spark, "site-days"), counters)
    readings = tables.readings(spark, data_dir).select(
        "row_no", "station_id", "ts", "bike_in", "bike_out"
    )
    return job.backfill(readings, arrival="row_no")


def stream_counter_status(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each counter's latest reading and whether it has been inactive for more than 48 hours."""
    job = CounterStatusTracker(spark, folder or new_run_folder(spark, "status-board"))
    return job.backfill(tables.live_readings(spark, data_dir), arrival="message_id")


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Group each counter's readings into sessions of continuous reporting."""
    job = ReportingSessions(
        spark, folder or new_run_folder(spark, "reporting-sessions")
    )
    return job.backfill(tables.live_readings(spark, data_dir), arrival="message_id")


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the live readings that far exceed the historical baseline for their counter and hour of day."""
    baseline = compute_baseline_totals(tables.readings(spark, data_dir))
    job = SurgeAlerts(spark, folder or new_run_folder(spark, "surge-alerts"), baseline)
    return job.backfill(tables.live_readings(spark, data_dir), arrival="message_id")
