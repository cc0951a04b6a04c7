"""Boundary condition tests for queries, using small synthetic inputs and hand-computed expected results."""

from datetime import date, timedelta

import pytest

from counterflow.catalog import discover_queries
from counterflow.sources.tables import REGISTER_TYPES
from tests.rough_tables import write_tables
from tests.support import at, rows

HEADER = "FK_STANDORT,DATUM,VELO_IN,VELO_OUT,FUSS_IN,FUSS_OUT\n"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, points=(), entries=(), **extra_tables):
        readings = [
            (n, "counts", *point, None, None, None, None, None)
            for n, point in enumerate(points)
        ]
        register = [
            tuple(map((entry | {"objectid": n}).get, REGISTER_TYPES))
            for n, entry in enumerate(entries)
        ]
        write_tables(
            tmp_path,
            counter_readings=readings,
            counter_register=register,
            **extra_tables
        )
        return rows(discover_queries()[name](spark, str(tmp_path)))

    return run_query


def hour(hours):
    return at("2024-01-01") + timedelta(hours=hours)


def test_station_series_points_are_sorted(run):
    points = [
        (1, hour(2), 5),
        (1, hour(1), 9),
        (1, None, 7),
        (1, hour(1), None),
        (2, None, 1),
    ]
    assert run("station_series", points) == [
        (1, 1, [(hour(1), 0), (hour(1), 9), (hour(2), 5)])
    ]


def test_peak_hour_is_end_exclusive_stops_at_midnight_and_picks_earliest_on_ties(run):
    points = [
        (1, hour(8), 3),
        (1, hour(8.5), 2),
        (1, hour(9), 3),
        (1, hour(23.5), 2),
        (1, hour(24), 9),
    ]
    assert run("daily_peak_hour", [*points, (2, hour(1), -1)]) == [
        (1, date(2024, 1, 1), hour(8), 5, 10, 0.5),
        (1, date(2024, 1, 2), hour(24), 9, 9, 1),
        (2, date(2024, 1, 1), hour(1), -1, -1, None),
    ]


def test_stuck_run_requires_four_readings_spanning_24_hours(run):
    hours_by_station = {
        1: (0, 1, 2, 24),
        2: (0, 1, 2, 23.75),
        3: (0, 24, 48),
        4: (0, 1, 2, 24),
    }
    points = [
        (n, hour(offset), 0)
        for n, offsets in hours_by_station.items()
        for offset in offsets
    ]
    # A null reading does not end a run, but a later correction at one of the run's timestamps does.
    points += [(1, hour(3), None), (4, hour(2), 1)]
    assert run("stuck_counter_runs", points) == [(1, hour(0), hour(24), 4, 0, "zero")]


def test_gap_must_exceed_one_hour_and_twice_the_typical_interval(run):
    hours_by_station = {1: (0, 0.25, 0.5, 0.75, 1.75, 3), 2: (0, 1, 2, 4, 7)}
    assert run(
        "reading_gaps",
        [
            (n, hour(offset), None)
            for n, offsets in hours_by_station.items()
            for offset in offsets
        ],
    ) == [
        (1, hour(1.75), hour(3), 4500, 900),
        (2, hour(4), hour(7), 10800, 3600),
    ]


def test_counter_is_in_service_if_validity_period_contains_noon(run):
    entries = [
        {"id1": 1, "von": 20240101120000, "bis": 20240102120000},
        {"id1": 2, "von": 20240101120001, "bis": 20240231000000},
        {"id1": 2, "von": 20240102000000},
        {"id1": 3},
    ]
    points = [(1, hour(5), None), (1, hour(29), 1), (9, hour(30), 1)]
    actual = run("network_availability", points, entries)
    assert actual == [(date(2024, 1, 1), 1, 1, 0, 0), (date(2024, 1, 2), 1, 2, 1, 2)]


def test_site_is_matched_across_code_direction_and_name_changes(run):
    fields = ("id1", "abkuerzung", "bezeichnung", "richtung_in", "richtung_out")
    entries = [
        (1, "OLD", "Alder Road", "South", "North"),
        (2, "NEW", "Alder Road", "North", "South"),
        (3, "NEW", "Alder Bridge", "North", "South"),
        (4, "FAR", "Dock Lane", "North", "South"),
    ]
    actual = run(
        "overlooked_counters",
        entries=[dict(zip(fields, entry, strict=True)) for entry in entries],
        station_requests=[(1, "plots", "Alder Road", "North")],
    )
    assert actual == [
        (1, "NEW", 2, "Alder Road", "South", "swapped"),
        (2, "NEW", 3, "Alder Bridge", "South", "other_name"),
    ]


def test_freshness_counts_failures_since_last_valid_file(run):
    valid_csv = HEADER + "1,2024-01-01 03:00"
    responses = [
        ("a", 503, ""),
        ("a", 200, valid_csv),
        ("b", 200, valid_csv),
        ("b", 200, "<html>"),
        ("b", 400, valid_csv),
    ]
    responses.append(("c", 404, ""))
    assert run(
        "source_freshness",
        source_manifest=[(n, "dynamic", name, name) for n, name in enumerate("abcd")],
        feed_responses=[
            (n, hour(10 + n), *response) for n, response in enumerate(responses)
        ],
    ) == [
        ("a", "dynamic", "ok", hour(11), hour(3), 0),
        ("b", "dynamic", "failing", hour(12), hour(3), 2),
        ("c", "dynamic", "never_loaded", None, None, 1),
        ("d", "dynamic", "never_loaded", None, None, 0),
    ]


@pytest.mark.parametrize("name", discover_queries())
def test_query_handles_empty_tables(run, name):
    # Empty input still produces a shape summary and an index page.
    assert len(run(name)) == (name in ("counts_shape", "publish_station_charts"))
