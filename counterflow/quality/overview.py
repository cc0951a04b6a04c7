"""Monitoring summaries with one row per source or counter."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    least,
    struct,
    when,
    zeroifnull,
)

from counterflow.functions.clock import HOUR_SECONDS, seconds_between
from counterflow.functions.counts import (
    BIKE_COUNT_COLUMNS,
    COUNT_COLUMNS,
    bike_total,
    has_any_count,
)
from counterflow.functions.numbers import share
from counterflow.operators.joins import lookup_join
from counterflow.quality.coverage import reading_gaps
from counterflow.quality.sensors import (
    COMPARISON_KEYS,
    find_spike_totals,
    find_stuck_runs,
    with_comparison_group,
)
from counterflow.sources.count_files import VALID, check_files
from counterflow.sources.csv_files import from_bodies
from counterflow.sources.manifest import get_active_sources
from counterflow.sources.recordings import is_http_success
from counterflow.workspace import staged


def source_freshness(manifest: DataFrame, responses: DataFrame) -> DataFrame:
    """Report when each source last served a valid file, that file's latest reading time, and the failures since.

    A refresh keeps the existing rows of a failing source, so reports go stale without an error. `state`
    exposes this as `ok`, `failing` or `never_loaded`.
    """
    validation_results, readings = check_files(
        from_bodies(responses.filter(is_http_success()), "response_id")
    )
    response_metadata = responses.select("response_id", "url", "served_at")
    latest_timestamps = readings.groupBy("response_id").agg(
        F.max("ts").alias("newest_reading")
    )
    last_valid = (
        response_metadata.join(
            validation_results.filter(col("verdict") == VALID),
            "response_id",
            "left_semi",
        )
        .join(latest_timestamps, "response_id", "left")
        .groupBy("url")
        .agg(F.max(struct("response_id", "served_at", "newest_reading")).alias("valid"))
    )
    valid = col("valid")
    url_stats = (
        lookup_join(response_metadata, last_valid, ["url"], "left")
        .groupBy("url", "valid")
        .agg(
            count_if(valid.isNull() | (col("response_id") > valid.response_id)).alias(
                "n_failures"
            )
        )
    )
    state = (
        when(valid.isNull(), "never_loaded")
        .when(col("n_failures") > 0, "failing")
        .otherwise("ok")
    )
    return lookup_join(get_active_sources(manifest), url_stats, ["url"], "left").select(
        "source_name",
        "tier",
        state.alias("state"),
        valid.served_at.alias("last_valid_at"),
        valid.newest_reading.alias("newest_reading"),
        zeroifnull("n_failures").alias("n_failures_since"),
    )


def summarize_counter_health(readings: DataFrame) -> DataFrame:
    """Return one row of fault metrics per counter, to identify devices that need maintenance.

    `uptime_share` is the fraction of time between the first and last reading that is not part of an outage.
    All counts, including spikes, come from one histogram. Only outages and stuck runs need individual timestamps.
    """
    total = when(
        col("ts").isNotNull() & has_any_count(BIKE_COUNT_COLUMNS), bike_total()
    ).alias("total")
    histogram = staged(
        with_comparison_group(readings)
        .groupBy(*COMPARISON_KEYS, total)
        .agg(
            count("*").alias("count"),
            count_if(isnull("ts")).alias("n_untimed"),
            count_if(~has_any_count(COUNT_COLUMNS)).alias("n_blank"),
            count_if(least(*COUNT_COLUMNS) < 0).alias("n_error_codes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    base_metrics = histogram.groupBy("station_id").agg(
        F.sum("count").alias("n_readings"),
        *(
            F.sum(name).alias(name)
            for name in ("n_untimed", "n_blank", "n_error_codes")
        ),
        (seconds_between(F.min("first_ts"), F.max("last_ts")) / HOUR_SECONDS).alias(
            "span_hours"
        ),
    )
    spike_totals = find_spike_totals(
        histogram.select(*COMPARISON_KEYS, "total", "count").dropna(subset="total")
    )
    stuck_seconds = F.sum(seconds_between(col("run_from"), col("run_to")))
    fault_metrics = (
        reading_gaps(readings)
        .groupBy("station_id")
        .agg((F.sum("gap_seconds") / HOUR_SECONDS).alias("outage_hours")),
        find_stuck_runs(readings)
        .groupBy("station_id")
        .agg((stuck_seconds / HOUR_SECONDS).alias("stuck_hours")),
        spike_totals.groupBy("station_id").agg(F.sum("count").alias("n_spikes")),
    )
    combined = reduce(
        lambda left, right: left.join(right, "station_id", "left"),
        fault_metrics,
        base_metrics,
    ).fillna(0)
    return combined.withColumn(
        "uptime_share", 1 - share(col("outage_hours"), col("span_hours"))
    )
