import json
import time
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import arrow_udf, col, raise_error, when

from counterflow.plans import publishing
from counterflow.sinks import tables
from counterflow.sinks.reports import ReportFolder
from counterflow.sinks.series import SeriesFolders
from tests.support import at, list_data_files, create_readings_df, rows, create_df


@pytest.fixture
def report(spark, tmp_path):
    return ReportFolder(spark, str(tmp_path))


def list_series_files(output_dir, station_id):
    return {
        name: stamp
        for name, stamp in list_data_files(output_dir).items()
        if f"/station_id={station_id}/" in name
    }


def get_published_snapshot_path(output_dir):
    """Resolve the current index snapshot path as an external reader would, without this library."""
    pointer = max(
        output_dir.glob("plots/index/current/*.json"), key=lambda path: int(path.stem)
    )
    return output_dir / "plots" / json.loads(pointer.read_text())


def collect_outcomes(outcomes_df):
    return dict(rows(outcomes_df, "station_id", "outcome"))


def read_index_from_disk(index_dir):
    return [
        json.loads(line)
        for path in sorted(index_dir.glob("part-*"))
        for line in path.read_text().split("\n")
        if line
    ]


def test_large_series_is_split_across_files_in_timestamp_order(spark, report, tmp_path):
    timestamps = [
        at("2024-01-01") + timedelta(seconds=n * 7919 % 1000) for n in range(1000)
    ]
    report.write_series(
        create_readings_df(
            spark,
            [(1, None, 2), *((1, ts, 1) for ts in timestamps), (2, timestamps[0], 1)],
        )
    )
    part_files = sorted(tmp_path.glob("plots/series/*/station_id=1/part-*"))
    assert len(part_files) > 1
    assert [
        ts
        for path in part_files
        for ts in pq.ParquetFile(path).read()["ts"].to_pylist()
    ] == [*sorted(timestamps), None]


def test_series_can_be_published_as_csv(spark, tmp_path):
    report = ReportFolder(spark, str(tmp_path), series_format="csv")
    points = [
        (1, None, 2),
        (1, at("2024-03-31 02:30:15"), 0.25),
        (-2, at("2024-01-01"), -1),
    ]
    report.write_series(create_readings_df(spark, points))
    assert set(rows(report.series(), "station_id", "ts", "total")) == set(points)
    assert all(
        name.endswith(".csv")
        for name in list_series_files(tmp_path, 1) | list_series_files(tmp_path, -2)
    )


def test_unchanged_series_is_rewritten_when_format_changes(spark, report, tmp_path):
    readings_df = create_readings_df(spark, [(1, None, 2)])
    csv_report = ReportFolder(spark, str(tmp_path), series_format="csv")
    report.write_series(readings_df)
    assert collect_outcomes(csv_report.write_series(readings_df)) == {
        1: "written"
    } and rows(csv_report.series(), "total") == [(2,)]


def test_reads_mixed_format_series_regardless_of_output_format(spark, report, tmp_path):
    csv_report = ReportFolder(spark, str(tmp_path), series_format="csv")
    publishing.publish(create_readings_df(spark, [(1, None, 1), (2, None, 2)]), report)
    publishing.publish(create_readings_df(spark, [(2, None, 20)]), csv_report)
    for reader in (report, csv_report):
        assert rows(reader.series(), "station_id", "total") == [(1, 1), (2, 20)]
    csv_report.restore_index(1)
    assert rows(csv_report.indexed_series(), "station_id", "total") == [(1, 1), (2, 2)]


def test_index_is_stored_in_order_of_first_appearance(
    spark, spread_out, report, tmp_path
):
    station_ids = [n * 37 % 23 for n in range(23)]
    publishing.publish(
        create_readings_df(
            spark, [(station_id, None, None) for station_id in station_ids * 2]
        ),
        report,
    )
    assert [
        entry["station_id"]
        for entry in read_index_from_disk(get_published_snapshot_path(tmp_path))
    ] == station_ids


def test_republishing_preserves_files_of_other_stations(spark, report, tmp_path):
    publishing.publish(
        create_readings_df(
            spark, [(1, "2024-01-01", 1), (2, "2024-01-01", 2), (2, None, 3)]
        ),
        report,
    )
    original_files = list_series_files(tmp_path, 1)
    publishing.publish(create_readings_df(spark, [(2, "2025-01-01", 9)]), report)
    assert rows(report.series(), "station_id", "total") == [(1, 1), (2, 9)]
    assert rows(report.indexed_series(), "station_id", "total") == [(2, 9)]
    (entry,) = read_index_from_disk(get_published_snapshot_path(tmp_path))
    assert pq.read_table(tmp_path / "plots" / entry["path"])["total"].to_pylist() == [9]

    publishing.publish(create_readings_df(spark, []), report)
    assert report.index().isEmpty()
    assert original_files and list_series_files(tmp_path, 1) == original_files


def test_failed_run_leaves_series_and_index_unchanged(spark, report, tmp_path):
    readings_df = create_readings_df(
        spark, [(1, "2024-01-01", 1), (2, "2024-01-01", 2)]
    )
    publishing.publish(readings_df, report)
    original_files = list_data_files(tmp_path)
    failing_col = when(col("station_id") == 1, 5.0).otherwise(
        raise_error("made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"):
        publishing.publish(
            readings_df.repartition(2).withColumn("bike_in", failing_col), report
        )
    assert list_data_files(tmp_path) == original_files


def test_resume_keeps_complete_series_and_writes_partial_stale_and_missing_ones(
    spark, report, tmp_path
):
    points = [
        (station_id, f"2024-01-0{day}", day)
        for station_id in (1, 2, 3, 4)
        for day in (1, 2)
    ]
    report.write_series(
        create_readings_df(
            spark, [*points[:3], (3, "2024-01-01", 2), (3, "2024-01-02", 1)]
        )
    )
    completed_files = list_series_files(tmp_path, 1)
    assert not (tmp_path / "plots/index").exists()

    publishing.publish(
        create_readings_df(spark, points), ReportFolder(spark, str(tmp_path)), run_no=2
    )
    summary_rows = rows(
        publishing.describe_series(report.series()),
        "station_id",
        "n_points",
        "written_in_run",
    )
    assert summary_rows == [(1, 2, 1), (2, 2, 2), (3, 2, 2), (4, 2, 2)]
    assert completed_files and list_series_files(tmp_path, 1) == completed_files
    assert report.index().count() == 4


def test_report_index_is_empty_when_stations_no_longer_match(
    spark, report, tmp_path, caplog
):
    entries = [(1, "Alder Road", "North")]
    register_df = create_df(
        spark, entries, "station_id bigint, site_name string, direction_out string"
    )
    readings_df = create_readings_df(spark, [(1, "2024-01-01", 1)])
    for site_name, expected in (("Alder Road", ["west/station_1.png"]), ("Gone", [])):
        request_rows = [("east", "Alder Road", "North"), ("west", site_name, "North")]
        requests_df = create_df(
            spark,
            request_rows,
            "report_prefix string, site_name string, direction_out string",
        )
        publishing.publish_per_prefix(readings_df, register_df, requests_df, report)
        latest_index_dir = max(
            tmp_path.glob("indexes/*/report=west"),
            key=lambda path: path.stat().st_mtime_ns,
        )
        assert (
            list_data_files(latest_index_dir)
            and [
                entry["object_key"] for entry in read_index_from_disk(latest_index_dir)
            ]
            == expected
        )
        assert [key for (key,) in rows(report.shared_indexes(), "object_key")] == [
            "east/station_1.png",
            *expected,
        ]
    assert (
        '"report_prefix":"west"' in caplog.text
        and "no entry for Gone → North" in caplog.text
    )
    assert report.series().count() == 1


def test_only_changed_series_are_rewritten(spark, report, tmp_path):
    original_rows = [
        (n, ts, bike_count)
        for n in range(1, 6)
        for ts, bike_count in (("2024-01-01", 1), ("2024-01-02", 2), (None, 3))
    ]
    publishing.publish(create_readings_df(spark, original_rows), report)
    original_files = list_series_files(tmp_path, 1)
    swapped_rows = [(2, "2024-01-01", 2), (2, "2024-01-02", 1), original_rows[5]]
    updated_rows = [
        *reversed(original_rows[:3]),
        *swapped_rows,
        *original_rows[6:9],
        original_rows[8],
        *original_rows[9:11],
        *original_rows[12:],
        (6, None, None),
    ]
    outcomes = collect_outcomes(
        publishing.publish(create_readings_df(spark, updated_rows), report)
    )
    assert outcomes == dict.fromkeys((2, 3, 4, 6), "written") | dict.fromkeys(
        (1, 5), "unchanged"
    )
    assert list_series_files(
        tmp_path, 1
    ) == original_files and report.indexed_series().count() == len(updated_rows)

    files_before_rerun = list_data_files(tmp_path / "plots/series")
    assert set(
        collect_outcomes(
            publishing.publish(create_readings_df(spark, updated_rows), report)
        ).values()
    ) == {"unchanged"}
    assert list_data_files(tmp_path / "plots/series") == files_before_rerun


def test_reading_one_station_lists_only_its_partition(
    spark, report, tmp_path, monkeypatch
):
    for bike_count in (1, 2):
        publishing.publish(
            create_readings_df(
                spark, [(n, None, bike_count * (n > 0)) for n in range(8)]
            ),
            report,
        )
    scan_calls = []
    original_scan = SeriesFolders.scan
    monkeypatch.setattr(
        SeriesFolders,
        "scan",
        lambda table, paths: scan_calls.append(paths) or original_scan(table, paths),
    )

    assert rows(
        report.series(spark.range(5, 6).toDF("station_id")), "station_id", "total"
    ) == [(5, 2)]
    assert rows(
        report.indexed_series(report.index().filter("station_id = 3")), "station_id"
    ) == [(3,)]
    # Only station 0 is still current from the first run, so that run's other partitions are pruned.
    all_rows = rows(report.series())
    assert [
        [path.rpartition("/")[2][:12] for path in paths if "station_id" in path]
        for paths in scan_calls
    ] == [[f"station_id={n}"] for n in (5, 3, 0)]
    assert list(map(len, scan_calls)) == [1, 1, 2]
    monkeypatch.setattr(tables, "MOST_NAMED_PATHS", 0)
    assert rows(report.series()) == all_rows


def test_series_write_failure_preserves_report_and_completed_series(
    spark, report, tmp_path, monkeypatch
):
    publishing.publish(create_readings_df(spark, [(1, None, 7)]), report)
    # Station 9 spans all four tasks; the last task fails after the others have committed.
    points = [
        (1, None, 1),
        (2, None, 1),
        *((9, at("2024-01-01") + timedelta(hours=n), n) for n in range(400)),
    ]
    output_dir = tmp_path
    original_write = report.series_table.folders.write

    @arrow_udf("double")
    def fail_last_task(totals: pa.Array) -> pa.Array:
        if 399 not in totals.to_pylist():
            return totals
        deadline = time.monotonic() + 60
        while (
            len(list(output_dir.glob("plots/series/*/station_id=9/part-*"))) < 3
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        time.sleep(0.5)
        raise RuntimeError("made-up failure")

    def write_with_failure(partitioned_df, run):
        original_write(partitioned_df.withColumn("total", fail_last_task("total")), run)

    monkeypatch.setattr(report.series_table.folders, "write", write_with_failure)
    with pytest.raises(Exception, match="made-up failure"):
        publishing.publish(create_readings_df(spark, points), report, run_no=2)
    reopened_report = ReportFolder(spark, str(tmp_path))
    assert rows(reopened_report.indexed_series(), "station_id", "total") == [(1, 7)]
    completed_files = list_series_files(tmp_path, 2)

    outcomes_df = publishing.publish(
        create_readings_df(spark, points), reopened_report, run_no=3
    )
    assert collect_outcomes(outcomes_df) == {1: "resumed", 2: "resumed", 9: "written"}
    summary_df = publishing.describe_series(reopened_report.indexed_series())
    assert rows(summary_df, "station_id", "n_points", "written_in_run") == [
        (1, 1, 2),
        (2, 1, 2),
        (9, 400, 3),
    ]
    assert completed_files and list_series_files(tmp_path, 2) == completed_files


def test_index_write_failure_preserves_previous_snapshot(
    spark, report, tmp_path, monkeypatch
):
    publishing.publish(create_readings_df(spark, [(1, None, 1), (2, None, 1)]), report)
    previous_index_df = report.index()
    new_readings_df = create_readings_df(spark, [(3, None, 2), (1, None, 2)])
    failing_col = (
        when(col("position") == 1, "fine")
        .otherwise(raise_error("made-up failure"))
        .alias("label")
    )
    monkeypatch.setattr(
        report, "entry_columns", lambda prefix: ["position", failing_col]
    )
    with pytest.raises(Exception, match="made-up failure"):
        publishing.publish(new_readings_df, report)
    assert len(list(tmp_path.glob("plots/index/edition=*"))) == 2

    reopened_report = ReportFolder(spark, str(tmp_path))
    assert rows(reopened_report.indexed_series(), "station_id", "total") == [
        (1, 1),
        (2, 1),
    ]
    assert collect_outcomes(publishing.publish(new_readings_df, reopened_report)) == {
        1: "unchanged",
        3: "unchanged",
    }
    assert rows(reopened_report.indexed_series(), "station_id", "total") == [
        (1, 2),
        (3, 2),
    ]
    assert rows(
        reopened_report.indexed_series(previous_index_df), "station_id", "total"
    ) == [(1, 1), (2, 1)]


def test_only_series_unreferenced_by_retained_snapshots_are_reclaimable(spark, report):
    assert report.reclaimable(1).isEmpty()
    for bike_count in (1, 2, 3):
        publishing.publish(
            create_readings_df(spark, [(1, None, bike_count), (2, None, 9)]), report
        )

    def get_reclaimable_totals(n_snapshots):
        return sorted(
            pq.read_table(path)["total"][0].as_py()
            for (path,) in rows(report.reclaimable(n_snapshots))
        )

    assert [get_reclaimable_totals(n_snapshots) for n_snapshots in (1, 2, 5)] == [
        [1, 2],
        [1],
        [],
    ]
    report.restore_index(1)
    assert get_reclaimable_totals(1) == [2]
