import re
from xml.etree import ElementTree

from counterflow.plans import charts, publishing, queries
from counterflow.sinks.reports import ReportFolder
from tests.support import create_readings_df, rows


def read_line_points(path):
    points = ElementTree.parse(path).find("{*}polyline").get("points")
    return list(
        dict.fromkeys(tuple(map(int, point.split(","))) for point in points.split())
    )


def test_charts_preserve_peaks_and_are_paginated_in_index_order(spark, tmp_path):
    report = ReportFolder(spark, str(tmp_path), page_title="Bikes <& more>")
    points = [
        (7, "2024-01-01", 0),
        (7, "2024-01-02", 30),
        (7, "2024-01-02", 90),
        (7, "2024-01-04", 45),
    ]
    publishing.publish(
        create_readings_df(spark, [*points, (3, None, 1), (-5, "2024-01-01", -1)]),
        report,
    )
    file_sizes = dict(rows(charts.publish_charts(report, charts_per_page=2)))

    plots_dir = tmp_path / "plots"
    assert file_sizes == {
        path.name: path.stat().st_size for path in plots_dir.iterdir() if path.is_file()
    }
    assert read_line_points(plots_dir / "station_7.svg") == [
        (0, 900),
        (699, 600),
        (699, 0),
        (2099, 450),
    ]
    assert read_line_points(plots_dir / "station_3.svg") == []
    assert read_line_points(plots_dir / "station_-5.svg") == [(0, 900)]

    first_page, second_page = (
        (plots_dir / name).read_text(encoding="utf-8")
        for name in ("index.html", "index_2.html")
    )
    assert re.findall(r'href="(.*?)"', first_page) == [
        "station_7.svg",
        "station_3.svg",
        "index_2.html",
    ]
    assert re.findall(r'href="(.*?)"', second_page) == ["station_-5.svg"]
    assert "<h1>Bikes &lt;&amp; more&gt;</h1>" in first_page


def test_empty_report_publishes_index_page(spark, tmp_path):
    report = ReportFolder(spark, str(tmp_path))
    publishing.publish(create_readings_df(spark, []), report)
    assert rows(charts.publish_charts(report), "file_name") == [("index.html",)]


def test_publishes_chart_for_every_indexed_station_in_edge_case_tables(
    spark, rough_dir
):
    index_rows = rows(queries.write_report_index(spark, rough_dir), "station_id")
    file_names = {
        name
        for (name,) in rows(
            queries.publish_station_charts(spark, rough_dir), "file_name"
        )
    }
    assert file_names == {
        "index.html",
        *(f"station_{station_id}.svg" for (station_id,) in index_rows),
    }


def test_rerenders_charts_only_for_changed_series(spark, tmp_path):
    report = ReportFolder(spark, str(tmp_path))
    for bikes, expected in (
        (5, ["station_1.svg", "station_2.svg"]),
        (6, ["station_2.svg"]),
    ):
        publishing.publish(
            create_readings_df(spark, [(1, "2024-01-01", 1), (2, "2024-01-01", bikes)]),
            report,
        )
        assert [name for name, _ in rows(charts.publish_charts(report))] == [
            "index.html",
            *expected,
        ]
