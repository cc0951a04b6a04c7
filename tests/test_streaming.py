"""Streaming results do not depend on arrival order, batch boundaries, redeliveries or crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from counterflow.plain_sql import load_sql_queries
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
from tests.support import assert_same_table, rows, run_sql, create_df


def process_batch(job, batch_df):
    input_dir = f"{job.folder}/inbox"
    batch_df.write.mode("append").parquet(input_dir)
    job.start(
        job.spark.readStream.schema(batch_df.schema).parquet(input_dir)
    ).awaitTermination()


def run_with_crash_recovery(job_factory, input_df):
    """Stream a shuffled table in two batches, failing once between the batch write and the checkpoint commit."""
    spark = input_df.sparkSession
    shuffled = input_df.toArrow()
    midpoint = shuffled.num_rows // 2
    failing_job = job_factory()
    original_store = failing_job.store

    def store_and_crash(batch_df):
        original_store(batch_df)
        raise RuntimeError("made-up crash")

    failing_job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        process_batch(
            failing_job, spark.createDataFrame(shuffled[:midpoint], input_df.schema)
        )
    process_batch(
        job_factory(), spark.createDataFrame(shuffled[midpoint:], input_df.schema)
    )
    return job_factory().result().toArrow()


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (MessageLog, "stream_append_readings"),
        (HourlyTotals, "stream_hourly_totals"),
        (CounterStatusTracker, "stream_counter_status"),
        (ReportingSessions, "stream_reporting_sessions"),
    ],
)
def test_live_feed_jobs_handle_out_of_order_data_and_crash(
    spark, rough_dir, tmp_path, job, name
):
    result = run_with_crash_recovery(
        lambda: job(spark, str(tmp_path)), tables.live_readings(spark, rough_dir)
    )
    assert_same_table(result, run_sql(load_sql_queries()[name], rough_dir))


def test_surge_alerts_handle_out_of_order_data_and_crash(spark, rough_dir, tmp_path):
    baseline_df = compute_baseline_totals(tables.readings(spark, rough_dir))
    live_df = tables.live_readings(spark, rough_dir)
    result = run_with_crash_recovery(
        lambda: SurgeAlerts(spark, str(tmp_path), baseline_df), live_df
    )
    assert_same_table(
        result, run_sql(load_sql_queries()["stream_surge_alerts"], rough_dir)
    )


def test_site_daily_totals_are_not_double_counted_after_crash(
    spark, rough_dir, tmp_path
):
    counters_df = get_site_counters(
        get_requested_entries(
            tables.register(spark, rough_dir), tables.read_requests(spark, rough_dir)
        )
    )
    result = run_with_crash_recovery(
        lambda: SiteDailyTotals(spark, str(tmp_path), counters_df),
        tables.readings(spark, rough_dir),
    )
    assert_same_table(
        result, run_sql(load_sql_queries()["stream_selected_site_daily"], rough_dir)
    )


def test_feed_mirror_ignores_stale_and_invalid_versions(spark, tmp_path, caplog):
    header = "FK_STANDORT,DATUM,VELO_IN,VELO_OUT,FUSS_IN,FUSS_OUT\n"
    # Synthetic responses: URLs a and b get late, stale versions (b's latest is empty), and c gets an invalid update.
    batches = (
        [
            (5, "a", 200, header + "1,,5"),
            (6, "b", 200, header),
            (3, "c", 200, header + "3,,3"),
        ],
        [
            (1, "a", 200, header + "1,,1"),
            (2, "b", 200, header + "2,,2"),
            (7, "c", 200, header + "3,,x"),
        ],
    )
    for responses in batches:
        job = FeedMirror(spark, str(tmp_path))
        process_batch(
            job,
            create_df(
                spark,
                responses,
                "response_id bigint, url string, http_status int, body string",
            ),
        )
    assert rows(job.result(), "url", "response_id", "bike_in") == [
        ("a", 5, 5),
        ("c", 3, 3),
    ]
    assert '"response_id":7' in caplog.text


def test_feed_mirror_records_response_in_ledger_with_null_stamp(spark, tmp_path):
    # A synthetic response.
    responses = [
        (1, "a", 200, "FK_STANDORT,DATUM,VELO_IN,VELO_OUT,FUSS_IN,FUSS_OUT\n1,,5")
    ]
    job = FeedMirror(spark, str(tmp_path))
    process_batch(
        job,
        create_df(
            spark,
            responses,
            "response_id bigint, url string, http_status int, body string",
        ),
    )
    assert rows(job.mirror.ledger(), "response_id", "stamp", "outcome", "n_rows") == [
        (1, None, "loaded", 1)
    ]
