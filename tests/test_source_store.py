"""Test source store backfills and refreshes. All count files are synthetic, and some are deliberately malformed."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from counterflow.plans.ingestion import refresh_sources, sync_sources
from counterflow.plans.publishing import publish_report_from_store
from counterflow.sinks.clustering import FileRangeIndex
from counterflow.sinks.folders import FolderTable
from counterflow.sinks.reports import ReportFolder
from counterflow.sinks.source_store import SourceStore
from counterflow.sources import loading
from counterflow.sources.manifest import TIERS, create_manifest_from_config
from tests.support import HEADER, list_data_files, collect_notices, rows, create_df


@pytest.fixture
def store(spark, tmp_path):
    return SourceStore(spark, str(tmp_path / "store"))


@pytest.fixture
def offer(tmp_path):
    """Provide a helper that writes a count file and returns its path. Passing `None` as records skips the write."""

    def write_count_file(name, records):
        if records is not None:
            (tmp_path / name).write_text(HEADER + records)
        return str(tmp_path / name)

    return write_count_file


@pytest.fixture
def parsed_lines(monkeypatch):
    """Capture every record passed to the parser."""
    lines = []
    original_check_files = loading.check_files

    def spy(files, ids):
        lines.extend(line for (line,) in rows(files.records, "line"))
        return original_check_files(files, ids)

    monkeypatch.setattr(loading, "check_files", spy)
    return lines


def run_update_and_get_outcomes(update_fn, spark, store, *args, **tiers):
    return dict(
        rows(
            update_fn(create_manifest_from_config(spark, tiers), store, *args),
            "source_name",
            "outcome",
        )
    )


def test_sync_backfills_missing_sources_without_reparsing_unchanged_ones(
    spark, store, offer, parsed_lines, tmp_path
):
    static = {
        "old": offer("old.csv", "1,,1"),
        "down": offer("down.csv", None),
        "moved": offer("a.csv", "2,,2"),
    }
    dynamic = {
        "calm 100%": offer("calm.csv", "3,,3"),
        "spoilt": offer("spoilt.csv", "4,,4"),
    }
    dynamic_to_static = {"closing": offer("closing.csv", "5,,5")}
    first_outcomes = run_update_and_get_outcomes(
        sync_sources, spark, store, static=static, dynamic=dynamic | dynamic_to_static
    )
    assert first_outcomes == dict.fromkeys(
        static | dynamic | dynamic_to_static, "loaded"
    ) | {"down": "missing"}

    for name, records in {
        "old": "1,,10",
        "down": "6,,60",
        "spoilt": "4,,forty",
        "closing": "5,,50",
    }.items():
        offer(f"{name}.csv", records)
    static |= {"moved": offer("b.csv", "2,,20"), "added": offer("added.csv", "")}
    parsed_lines.clear()
    second_outcomes = run_update_and_get_outcomes(
        sync_sources,
        spark,
        SourceStore(spark, store.path),
        static=static | dynamic_to_static,
        dynamic=dynamic,
    )
    assert second_outcomes == dict.fromkeys(second_outcomes, "loaded") | {
        "old": "kept",
        "calm 100%": "unchanged",
        "spoilt": "stale",
    }
    assert parsed_lines == ["2,,20", "4,,forty", "5,,50", "6,,60"]
    assert len(list(tmp_path.glob("store/run=*/folder=calm*"))) == 1
    expected_readings = [(1, 1), (2, 20), (3, 3), (4, 4), (5, 50), (6, 60)]
    assert rows(store.readings(), "station_id", "bike_in") == expected_readings
    assert (
        rows(
            store.readings(spark.range(2, 4).toDF("station_id")),
            "station_id",
            "bike_in",
        )
        == expected_readings[1:3]
    )
    assert rows(
        store.ledger().filter("n_failures > 0 OR n_rows = 0"),
        "source_name",
        "fault",
        "n_rows",
    ) == [
        ("added", None, 0),
        ("spoilt", "bad_records", 1),
    ]
    replaced_sources = [
        path.rpartition("=")[2]
        for (path,) in rows(store.reclaimable())
        if Path(path).is_dir()
    ]
    assert replaced_sources == ["closing", "moved"]
    notices = collect_notices(
        tmp_path / "store", "source_name", "outcome", topic="Incomplete store"
    )
    assert notices == [("down", "missing"), ("spoilt", "stale")]


def test_rejected_content_is_reparsed_only_when_time_format_changes(
    spark, store, offer, parsed_lines, tmp_path
):
    record = "1,31.03.2024 08:00,5"
    path = offer("year.csv", record)
    for _ in range(2):
        assert run_update_and_get_outcomes(
            sync_sources, spark, store, static={"year": path}
        ) == {"year": "missing"}
    assert parsed_lines == [record]
    assert rows(store.ledger(), "fault", "n_failures") == [("bad_records", 2)]
    assert (
        collect_notices(tmp_path / "store", "fault", topic="Incomplete store")
        == [("bad_records",)] * 2
    )

    source_config = {"url": path, "time_format": "dd.MM.yyyy HH:mm"}
    assert run_update_and_get_outcomes(
        sync_sources, spark, store, static={"year": source_config}
    ) == {"year": "loaded"}
    assert parsed_lines == [record] * 2 and rows(
        store.ledger(), "rejected", "n_rows"
    ) == [(None, 1)]


def test_refresh_without_backfill_reports_missing_sources(
    spark, store, offer, tmp_path
):
    assert run_update_and_get_outcomes(
        refresh_sources, spark, store, static={"year": offer("a.csv", "1")}
    ) == {"year": "missing"}
    assert collect_notices(tmp_path / "store", "topic", "source_name") == [
        ("Incomplete store", "year")
    ]


def test_next_sync_recovers_from_failure_before_commit(spark, store, monkeypatch):
    url = "https://counts.invalid/year"
    manifest_df = create_manifest_from_config(spark, {"static": {"year": url}})
    response_df = create_df(
        spark, [(url, 1, 200)], "url string, response_id bigint, http_status int"
    )

    def sync(records):
        return sync_sources(
            manifest_df,
            store,
            TIERS,
            response_df.withColumn("body", lit(HEADER + records)),
        )

    sync("1,,1")
    original_state = rows(store.ledger()), rows(store.readings())
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(FolderTable, "commit", None)
        sync("1,,2")
    assert (rows(store.ledger()), rows(store.readings())) == original_state
    assert rows(sync("1,,2"), "outcome") == [("loaded",)] and rows(
        store.readings(), "bike_in"
    ) == [(2,)]


def test_station_filter_skips_most_data_files(spark, offer, tmp_path):
    # As in real files, each timestamp has a row for every station.
    records = "".join(
        f"{n},2024-01-01 00:{minute:02},1\n" for minute in range(20) for n in range(200)
    )
    store = SourceStore(spark, str(tmp_path / "store"), rows_per_file=100)
    run_update_and_get_outcomes(
        sync_sources,
        spark,
        store,
        static={year: offer(f"{year}.csv", records) for year in "ab"},
    )
    selected_df = store.readings(
        create_df(spark, [(17,), (150,), (999,)], "station_id bigint")
    )
    assert rows(selected_df.groupBy("station_id").count()) == [(17, 40), (150, 40)]
    n_files_read = sum("/store/" in path for path in selected_df.inputFiles())
    assert (
        n_files_read <= 8
        and sum(name.startswith("run=") for name in list_data_files(tmp_path / "store"))
        >= 80
    )


def test_daily_report_reads_only_stations_with_changed_series(
    spark, store, offer, tmp_path, monkeypatch
):
    site_schema = "site_name string, direction_out string"
    register_df = create_df(
        spark,
        [(n, "Alder Road", "North") for n in (1, 2, 3)],
        f"station_id bigint, {site_schema}",
    )
    requests_df = create_df(spark, [("Alder Road", "North")], site_schema)
    report = ReportFolder(spark, str(tmp_path))
    loaded_station_ids = []
    original_load = FileRangeIndex.load

    def spy(range_index, files, ids, everything):
        loaded_station_ids.append([station_id for (station_id,) in rows(ids)])
        return original_load(range_index, files, ids, everything)

    def run_daily_report(static, records):
        manifest_df = create_manifest_from_config(
            spark, {"static": static, "dynamic": {"now": offer("now.csv", records)}}
        )
        publish_report_from_store(register_df, requests_df, manifest_df, store, report)
        station_order = [
            station_id
            for _, station_id in rows(report.index(), "position", "station_id")
        ]
        return station_order, rows(report.indexed_series(), "station_id", "total")

    monkeypatch.setattr(FileRangeIndex, "load", spy)
    static_sources = {"old": offer("old.csv", "2,2024-01-01 08:00,5\n1,,1\n1,,1")}
    assert run_daily_report(static_sources, "3,,3\n2,,2\n9,,9") == (
        [2, 1, 3],
        [(1, 1), (1, 1), (2, 2), (2, 5), (3, 3)],
    )
    assert run_daily_report(static_sources, "2,,2\n3,,30\n9,,9") == (
        [2, 1, 3],
        [(1, 1), (1, 1), (2, 2), (2, 5), (3, 30)],
    )
    # Checksums aggregated from the store's metadata match those computed directly from the readings.
    direct_outcomes_df = report.write_series(
        store.readings().filter("station_id < 9").withColumn("row_no", col("line_no"))
    )
    assert rows(direct_outcomes_df, "outcome") == [("unchanged",)] * 3

    # The report drops sources removed from the config and ignores unselected stations and pedestrian counts.
    assert run_daily_report({}, "2,,2\n3,,30\n9,,9") == ([2, 3], [(2, 2), (3, 30)])
    assert run_daily_report({}, "9,,90\n3,,30,,7\n2,,2") == ([3, 2], [(2, 2), (3, 30)])
    assert loaded_station_ids == [[1, 2, 3], [3], [2]]
