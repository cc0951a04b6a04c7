"""End-to-end CLI tests, from files on disk to a published report. Sites and counts are synthetic."""

import subprocess
import sys
from pathlib import Path

import pytest
import yaml

from counterflow.cli import MAX_DISPLAY_ROWS, main
from counterflow.sinks.reports import ReportFolder
from counterflow.sinks.source_store import SourceStore
from counterflow.sources import tables
from counterflow.traffic import queries
from tests.support import data_dir, collect_notices, rows

REGISTER = """\
"objectid","id1","bezeichnung","richtung_out"
"1","10","Alder Road","North"
"2","9"," Alder Road ","North "
"1","10","Alder Road","North"
"3","11","Alder Road","South"
"4","21","Brücke",""
"5","x","Cedar Way","East"
"","30","","West"
"""
COUNTS_2024 = """\
FK_STANDORT,DATUM,VELO_IN,VELO_OUT,FUSS_IN,FUSS_OUT,OST,NORD
10,2024-03-31T02:15,3,4,,,1,2
10,2024-03-31T02:00,5,,,,1,2
10,2024-03-31T02:00,5,,,,1,2
11,2024-03-31T02:00,8,8,,,1,2
21,2024-03-31T02:00,,,6,7,1,2
"""
COUNTS_2023 = """\
DATUM,VELO_OUT,VELO_IN,FK_STANDORT,FUSS_OUT,FUSS_IN
2023-12-31T23:45,2,NA,9,,
2023-12-31T23:45,NaN,1,10,,
"""


@pytest.fixture
def inputs(spark, tmp_path):
    (tmp_path / "register.csv").write_text(
        REGISTER, encoding="utf-8-sig", newline="\r\n"
    )
    (tmp_path / "2024.csv").write_text(COUNTS_2024)
    (tmp_path / "2023.csv").write_text(COUNTS_2023)
    static_sources = {
        name: str(tmp_path / f"{name}.csv") for name in ("2024", "2023", "absent")
    }
    (tmp_path / "sources.yaml").write_text(
        yaml.safe_dump({"data_sources": {"static": static_sources}}, sort_keys=False)
    )
    return [
        "--register",
        str(tmp_path / "register.csv"),
        "--sources",
        str(tmp_path / "sources.yaml"),
    ]


def test_report(spark, inputs, tmp_path, caplog, capsys):
    site_args = [
        "--site",
        "Alder Road|North",
        "--site",
        "Brücke|nan",
        "--site",
        "alder road|North",
        "--site",
        "Quay|---",
    ]
    main(
        [
            "report",
            *inputs,
            *site_args,
            "--output",
            str(tmp_path / "site"),
            "--prefix",
            "web",
            "--title",
            "Bikes",
        ]
    )

    report = ReportFolder(spark, str(tmp_path / "site"), "web")
    assert rows(report.index(), "position", "page_title", "object_key") == [
        (position, "Bikes", f"web/station_{station_id}.png")
        for position, station_id in enumerate((10, 21, 9), start=1)
    ]
    points = [
        (station_id, total)
        for station_id, _, total in rows(report.series(), "station_id", "ts", "total")
    ]
    assert points == [(9, 2), (10, 1), (10, 5), (10, 5), (10, 7), (21, 0)]
    assert "no entry for alder road → North" in caplog.text
    assert "no entry for Quay → ---" in caplog.text
    assert '"source_name":"absent"' in caplog.text
    assert "Station 21" in capsys.readouterr().out


def test_report_without_sources_has_empty_index(spark, inputs, tmp_path):
    (tmp_path / "sources.yaml").write_text("data_sources: {}")
    main(
        [
            "report",
            *inputs,
            "--site",
            "Alder Road|North",
            "--output",
            str(tmp_path / "site"),
        ]
    )
    assert ReportFolder(spark, str(tmp_path / "site")).index().isEmpty()


def test_sites(inputs, capsys):
    main(["sites", *inputs[:2]])
    stdout = capsys.readouterr().out
    assert f"{'Alder Road':35} | {'North':20} → [9, 10]" in stdout
    assert f"{'Cedar Way':35} | {'East':20} → []" in stdout


def test_sites_output_is_not_truncated(inputs, tmp_path, capsys):
    entries = "".join(f"{n},Site {n},North\n" for n in range(3 * MAX_DISPLAY_ROWS))
    (tmp_path / "register.csv").write_text(f"id1,bezeichnung,richtung_out\n{entries}")
    main(["sites", *inputs[:2]])
    assert capsys.readouterr().out.count("North") == 3 * MAX_DISPLAY_ROWS


def test_daily_report_refreshes_only_dynamic_tier(spark, inputs, tmp_path):
    tiers = {
        "static": {"2023": str(tmp_path / "2023.csv")},
        "dynamic": {"2024": str(tmp_path / "2024.csv")},
    }
    (tmp_path / "sources.yaml").write_text(yaml.safe_dump({"data_sources": tiers}))
    command = [
        "report",
        *inputs,
        "--site",
        "Alder Road|North",
        "--output",
        str(tmp_path),
    ]
    command += ["--store", str(tmp_path / "store")]
    main(command)
    (tmp_path / "2023.csv").write_text(COUNTS_2023.replace(",9,", ",10,"))
    (tmp_path / "2024.csv").write_text(COUNTS_2024.replace(",3,4,", ",3,40,"))
    main(command)
    report = ReportFolder(spark, str(tmp_path))
    assert rows(report.index(), "position", "station_id") == [(1, 9), (2, 10)]
    assert rows(report.indexed_series(), "station_id", "total") == [
        (9, 2),
        (10, 1),
        (10, 5),
        (10, 5),
        (10, 43),
    ]


def test_daily_report_backfills_missing_year_and_can_be_restored(
    spark, inputs, tmp_path, capsys
):
    output_args = ["--output", str(tmp_path)]
    store_args = ["--store", str(tmp_path / "store")]
    command = [
        "report",
        *inputs,
        "--site",
        "Alder Road|North",
        *output_args,
        *store_args,
        "--time-format",
        "infer",
    ]
    main(command)
    main(["ledger", *store_args])
    assert "no_response" in capsys.readouterr().out
    (tmp_path / "absent.csv").write_text(
        COUNTS_2023.replace("2023-12-31T", "31.12.2022 ").replace(",10,", ",11,")
    )
    main(command)
    report = ReportFolder(spark, str(tmp_path))
    assert report.indexed_series().filter("year(ts) = 2022").count() == 1
    assert collect_notices(
        tmp_path / "plots", "source_name", topic="Incomplete store"
    ) == [("absent",)]
    assert [
        len(list(tmp_path.glob(f"plots/series/*/station_id={n}"))) for n in (9, 10)
    ] == [2, 1]

    main(["restore", *output_args, "1"])
    assert report.indexed_series().filter("year(ts) = 2022").isEmpty()


def test_process_exit_keeps_notices_and_removes_staged_tables(tmp_path, monkeypatch):
    submit_args = (
        f"--master local[2] --conf spark.checkpoint.dir={tmp_path}/shared pyspark-shell"
    )
    monkeypatch.setenv("PYSPARK_SUBMIT_ARGS", submit_args)
    monkeypatch.chdir(Path(__file__).parents[1])
    script = (
        "from counterflow import session, workspace; from counterflow.sinks.notices import warn_about;"
        "warn_about(workspace.staged(session.build_session().range(75)), 'Example')"
    )
    subprocess.run(
        [sys.executable, "-c", script], check=True, capture_output=True, timeout=300
    )
    assert (
        sum(
            part.read_text().count("Example")
            for part in tmp_path.glob("shared/output/*/notices/*.json")
        )
        == 75
    )
    assert not list(tmp_path.glob("shared/scratch-*"))


def test_fetch_and_refresh(spark, inputs, tmp_path):
    main(["fetch", *inputs[2:], "--tier", "static", "--landing", str(tmp_path / "raw")])
    assert {path.name: path.read_text() for path in (tmp_path / "raw").iterdir()} == {
        "2024.csv": COUNTS_2024,
        "2023.csv": COUNTS_2023,
    }
    main(
        ["refresh", *inputs[2:], "--tier", "static", "--store", str(tmp_path / "store")]
    )
    assert SourceStore(spark, str(tmp_path / "store")).readings().count() == 7
    (tmp_path / "2024.csv").unlink()
    main(
        [
            "sync",
            *inputs[2:],
            "--offline",
            str(tmp_path / "raw"),
            "--store",
            str(tmp_path / "copy"),
        ]
    )
    assert SourceStore(spark, str(tmp_path / "copy")).readings().count() == 7


def test_builtin_queries_run_on_imported_tables(spark, inputs, tmp_path, caplog):
    tables_dir = str(tmp_path / "tables")
    main(["import", *inputs, "--site", "Alder Road|North", "--tables", tables_dir])
    preview_rows = rows(
        queries.preview_counts(spark, tables_dir), "position", "station_id", "bike_in"
    )
    assert preview_rows == [
        (1, 10, 3),
        (2, 10, 5),
        (3, 10, 5),
        (4, 9, None),
        (5, 10, 1),
    ]
    assert rows(queries.traffic_grid_map(spark, tables_dir), "n_counters", "bikes") == [
        (2, 33)
    ]
    assert rows(tables.register(spark, tables_dir), "objectid") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert "without objectid" in caplog.text


def test_list_queries_and_save_result(spark, tmp_path, capsys):
    main(["list"])
    assert "counts_shape" in capsys.readouterr().out
    main(
        [
            "query",
            "counts_shape",
            "--tables",
            data_dir("sf0.001"),
            "--save",
            str(tmp_path / "shape"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "shape")).first().n_columns == 6
