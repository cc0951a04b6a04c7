"""Predefined data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from counterflow.quality import coverage, deliveries, overview, reconciliation, sensors
from counterflow.sinks.tables import write_and_read_snapshot
from counterflow.sources import tables
from counterflow.workspace import new_run_folder


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, error codes and value ranges of the four count columns in each raw yearly file."""
    raw_readings = tables.read_table(spark, data_dir, "counter_readings")
    return deliveries.profile_columns(
        raw_readings, ["velo_in", "velo_out", "fuss_in", "fuss_out"]
    )


def repeated_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings, distinguishing exact duplicates from conflicting values."""
    return deliveries.find_duplicate_readings(tables.readings(spark, data_dir))


def heavy_hitter_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counters that account for at least 2 percent of a yearly file's rows."""
    return deliveries.find_heavy_hitters(tables.readings(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 readings per counter."""
    return deliveries.audit_sample(tables.readings(spark, data_dir))


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late and out-of-order live readings per counter."""
    return deliveries.summarize_arrival_delays(tables.live_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages based on each counter's typical reporting interval."""
    return coverage.reading_gaps(tables.readings(spark, data_dir))


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data completeness per counter and month."""
    return coverage.compute_monthly_coverage(tables.readings(spark, data_dir))


def approx_active_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a compact sketch per date and use the sketches to estimate active counters over longer periods."""
    sketches = coverage.build_daily_activity_sketches(tables.readings(spark, data_dir))
    return coverage.estimate_activity_by_period(
        write_and_read_snapshot(sketches, new_run_folder(spark, "activity"), "sketches")
    )


def stuck_counter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dead or stuck sensors whose bike totals stay constant for a day or more."""
    return sensors.find_stuck_runs(tables.readings(spark, data_dir))


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are implausibly high for their counter, hour and day type."""
    return sensors.detect_spikes(tables.readings(spark, data_dir))


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each counter's bike totals."""
    return sensors.estimate_total_quantiles(tables.readings(spark, data_dir))


def readings_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unregistered ids, counters without data and readings outside any service period."""
    return reconciliation.audit_register(
        tables.readings(spark, data_dir), tables.register(spark, data_dir)
    )


def network_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of in-service and reporting counters for each day."""
    return reconciliation.network_availability(
        tables.readings(spark, data_dir), tables.register(spark, data_dir)
    )


def coordinate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported coordinates more than 50 m from the counter's registered location."""
    return reconciliation.find_coordinate_mismatches(
        tables.readings(spark, data_dir), tables.register(spark, data_dir)
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's consecutive failures and the freshness of its last valid data."""
    return overview.source_freshness(
        tables.read_manifest(spark, data_dir), tables.read_responses(spark, data_dir)
    )


def counter_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize blank readings, error codes, outages, stuck hours and spikes in one row per counter."""
    return overview.summarize_counter_health(tables.readings(spark, data_dir))
