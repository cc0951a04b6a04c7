from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, format_string

from counterflow.plans import archive
from counterflow.plans.history import ReadingHistory
from counterflow.storage import StoragePath
from tests.support import at, list_data_files, create_readings_df, rows


def test_write_by_year_overwrites_all_partitions(spark, tmp_path):
    archive.write_by_year(
        create_readings_df(spark, [(1, "2022-06-01", 1)]), str(tmp_path)
    )
    stored_df = archive.write_by_year(
        create_readings_df(spark, [(1, "2023-12-31 23:59", 1), (1, None, 2)]),
        str(tmp_path),
    )
    assert rows(stored_df, "year_label", "bike_in") == [("2023", 1), ("unknown", 2)]


def test_merge_writes_only_upserted_rows_and_is_idempotent(spark, tmp_path):
    table = archive.open_current_readings(spark, str(tmp_path / "table"))
    table.load(
        create_readings_df(
            spark, [(1, "2024-01-05", 1), (1, "2024-02-05", 2), (2, "2024-02-05", 3)]
        ),
        "row_no",
    )
    initial_files = list_data_files(tmp_path / "table")
    updates_df = create_readings_df(
        spark,
        [
            (1, "2024-02-05", 8),
            (1, "2024-02-05", None),
            (1, "2024-03-05", 4),
            (1, None, 5),
        ],
    )

    for expected_results in (
        ["kept", "updated", "inserted", "kept"],
        ["kept", "unchanged", "unchanged", "kept"],
    ):
        table.merge(updates_df, "row_no")
        stored_rows = rows(table.read(), "station_id", "ts", "bike_in", "merge_result")
        assert [row[:3] for row in stored_rows] == [
            (1, at("2024-01-05"), 1),
            (1, at("2024-02-05"), None),
            (1, at("2024-03-05"), 4),
            (2, at("2024-02-05"), 3),
        ]
        assert [row[3] for row in stored_rows] == expected_results
    assert initial_files.items() < list_data_files(tmp_path / "table").items()
    assert (
        sum(
            pq.ParquetFile(part).metadata.num_rows
            for part in tmp_path.rglob("*.parquet")
        )
        == 3 + 2 + 2
    )


def test_failed_commit_and_compaction_preserve_data(spark, tmp_path, monkeypatch):
    def open_table():
        return archive.open_current_readings(spark, str(tmp_path))

    def fail_write(path, text):
        raise OSError("made-up crash")

    open_table().load(
        create_readings_df(
            spark, [(1, "2024-02-05", 1), (2, "2024-02-05", 2), (3, "2024-03-05", 3)]
        ),
        "row_no",
    )
    with monkeypatch.context() as patch:
        patch.setattr(StoragePath, "create_text", fail_write)
        with pytest.raises(OSError, match="made-up crash"):
            open_table().merge(
                create_readings_df(spark, [(1, "2024-02-05", 7), (2, "2024-02-05", 7)]),
                "row_no",
            )
    snapshot_df = open_table().read()

    for bikes in (8, 9):
        open_table().merge(
            create_readings_df(spark, [(2, "2024-02-05", bikes)]), "row_no"
        )
    open_table().table.compact()
    assert rows(open_table().read(), "station_id", "bike_in") == [
        (1, 1),
        (2, 9),
        (3, 3),
    ]
    assert (
        len(open_table().read().inputFiles()) == 2
        and len(list(tmp_path.rglob("month=202403"))) == 1
    )
    assert rows(snapshot_df, "station_id", "bike_in") == [(1, 1), (2, 2), (3, 3)]


def test_history_supports_as_of_queries_and_deduplicates_versions(spark, tmp_path):
    history = ReadingHistory(spark, str(tmp_path))
    history.load(
        create_readings_df(
            spark,
            [(1, "2024-01-01 08:00", 99), (1, "2024-01-01 08:00", 5), (1, None, 1)],
        )
    )
    # Received at 02:00, 02:01 and 02:02, which fall in a DST gap in the session time zone.
    updates_df = create_readings_df(
        spark,
        [
            (1, "2024-01-01 08:00", 7),
            (1, "2024-01-01 09:00", 1),
            (1, "2024-01-01 08:00", 5),
        ],
    )
    received_at = format_string("2024-03-31 02:0%s", "row_no").cast("timestamp_ntz")
    messages = updates_df.withColumns(
        {"message_id": col("row_no"), "received_at": received_at}
    )
    for _ in range(2):
        history.receive(messages.union(messages))
    assert history.versions.read().count() == 4
    daily_stats = [
        rows(history.restated_days(at(f"2024-03-31 {time}")))[0][2:]
        for time in ("01:59", "02:00", "02:02")
    ]
    assert daily_stats == [(1, 5, 2, 6, 0), (1, 7, 2, 6, 1), (2, 6, 2, 6, 0)]


def test_redelivered_file_replaces_its_previous_aggregates(spark, tmp_path):
    daily_stats = archive.DailyStatsTable(spark, str(tmp_path))
    daily_stats.load(
        create_readings_df(
            spark, [(1, "2025-06-01", 1), (1, "2025-12-31", 2)], "closed"
        )
    )

    def ingest_and_collect(points):
        daily_stats.receive("current", create_readings_df(spark, points))
        return rows(
            daily_stats.read(), "reading_date", "n_readings", "sum_total", "max_total"
        )[1:]

    assert ingest_and_collect([(1, "2025-12-31", 50), (1, "2026-01-01", 3)]) == [
        (date(2025, 12, 31), 2, 52, 50),
        (date(2026, 1, 1), 1, 3, 3),
    ]
    assert ingest_and_collect([(1, "2026-02-01", 4)]) == [
        (date(2025, 12, 31), 1, 2, 2),
        (date(2026, 2, 1), 1, 4, 4),
    ]
    assert len(list(tmp_path.glob("days/**/month=202506"))) == 1
