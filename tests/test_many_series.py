"""Tests for reports with enough series that executor tasks write, list and read the files directly."""

from datetime import timedelta

import pyarrow.parquet as pq

from counterflow.operators import sizing
from counterflow.sinks import folders, small_files
from counterflow.sinks.reports import ReportFolder
from tests.support import at, create_readings_df, rows, create_df


def test_many_series_preserve_partition_layout_without_driver_side_listing(
    spark, tmp_path
):
    timestamps = [
        at("2024-03-31 02:00") + timedelta(seconds=n * 7919 % 1000) for n in range(1000)
    ]
    readings = [
        (1, None, 2),
        *((1, ts, 1) for ts in timestamps),
        *((-n, timestamps[n], n) for n in range(250)),
    ]
    report = ReportFolder(spark, str(tmp_path / "100% new"))
    report.write_series(create_readings_df(spark, readings))
    part_files = sorted(tmp_path.glob("*/plots/series/*/station_id=1/part-*"))
    assert len(part_files) > 1
    assert [
        ts
        for path in part_files
        for ts in pq.ParquetFile(path).read()["ts"].to_pylist()
    ] == [*sorted(timestamps), None]
    stored_df = report.series()
    assert stored_df.count() == len(readings) and set(
        rows(stored_df, "station_id", "ts", "total")
    ) == set(readings)
    assert not any("station_id=" in path for path in stored_df.inputFiles())
    single_series_df = report.series(spark.range(-7, -6).toDF("station_id"))
    assert single_series_df.dtypes == stored_df.dtypes and rows(
        single_series_df, "ts", "total"
    ) == [(timestamps[7], 7)]


def test_partitioned_write_limits_rows_per_file_and_is_idempotent(spark, tmp_path):
    df = create_df(
        spark, [("a%2F", n) for n in range(5)] + [(None, 5)], "name string, n int"
    ).coalesce(1)
    for _ in range(2):
        small_files.write_partition_folders(df, str(tmp_path), "name", rows_per_file=2)
    assert rows(spark.read.parquet(str(tmp_path)), "name", "n") == rows(df)
    assert [
        pq.read_metadata(path).num_rows for path in sorted(tmp_path.glob("name=a*/*"))
    ] == [2, 2, 1]


def test_write_task_count_scales_with_row_count(
    spark, many_files, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20)
    readings = [
        (1, at("2024-01-01 00:00") + timedelta(minutes=n), n) for n in range(200)
    ]
    ReportFolder(spark, str(tmp_path)).write_series(create_readings_df(spark, readings))
    part_tables = [
        pq.ParquetFile(path).read()
        for path in sorted(tmp_path.glob("plots/series/*/station_id=1/part-*"))
    ]
    assert len(part_tables) == 10 and [
        total for table in part_tables for total in table["total"].to_pylist()
    ] == list(range(200))


def test_reading_series_once_skips_staging(spark, many_files, tmp_path, monkeypatch):
    readings = [(n, at("2024-01-01 00:00"), n) for n in range(30)]
    report = ReportFolder(spark, str(tmp_path))
    report.write_series(create_readings_df(spark, readings))
    monkeypatch.setattr(folders, "staged", None)
    assert rows(report.series(once=True), "station_id", "ts", "total") == readings
