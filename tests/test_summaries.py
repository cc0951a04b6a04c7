"""Test sketches, samples and summary reports against exact values computed from the input rows."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import sqrt

import pytest

from counterflow.plain_sql import load_sql_queries
from counterflow.quality import deliveries, queries
from counterflow.sources import tables
from tests.support import data_dir, rows, run_sql


@pytest.fixture(scope="module", params=["rough", "sample"])
def folder(request, rough_dir):
    return rough_dir if request.param == "rough" else data_dir("sf0.01")


@pytest.fixture(scope="module")
def readings(spark, folder):
    return tables.readings(spark, folder).toArrow().to_pylist()


def get_non_null_values(
    reading, columns=("bike_in", "bike_out", "foot_in", "foot_out")
):
    return [reading[column] for column in columns if reading[column] is not None]


@pytest.fixture(scope="module")
def bike_points(readings):
    """Return (timestamp, bike total) pairs keyed by station ID, then by row number."""
    points = defaultdict(dict)
    for reading in readings:
        if reading["ts"] and (
            bike_counts := get_non_null_values(reading, ("bike_in", "bike_out"))
        ):
            points[reading["station_id"]][reading["row_no"]] = (
                reading["ts"],
                sum(bike_counts),
            )
    return points


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(
    spark, folder, bike_points
):
    actual = rows(queries.approx_total_quantiles(spark, folder))
    assert [row[0] for row in actual] == sorted(bike_points)
    for station_id, n, *estimates, max_total in actual:
        totals = sorted(total for _, total in bike_points[station_id].values())
        assert (n, max_total) == (len(totals), totals[-1]) and estimates == sorted(
            estimates
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(totals, estimate) + 1
            max_rank = bisect_right(totals, estimate)
            tolerance = 0.002 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_sketches_estimate_distinct_counters_and_hours(spark, folder, readings):
    hours_by_period = defaultdict(list)
    for reading in readings:
        if (ts := reading["ts"]) and get_non_null_values(reading):
            for period in (f"{ts:%Y-%m}", f"{ts:%Y}", "all"):
                hours_by_period[period].append(
                    (reading["station_id"], ts.date(), ts.hour)
                )
    actual = rows(queries.approx_active_counters(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (period, len(hours)) for period, hours in hours_by_period.items()
    )
    for period, _, n_counters, n_hours in actual:
        assert n_counters == pytest.approx(
            len({hour[0] for hour in hours_by_period[period]}), rel=0.04, abs=1
        )
        assert n_hours == pytest.approx(
            len(set(hours_by_period[period])), rel=0.04, abs=1
        )


def test_audit_sample_is_complete_unbiased_and_deterministic(
    spark, folder, bike_points
):
    actual = rows(queries.audit_sample(spark, folder))
    in_lower_half = []
    for station_id, points in bike_points.items():
        sampled_row_nos = sorted({row[2] for row in actual if row[0] == station_id})
        assert len(sampled_row_nos) == min(20, len(points))
        weight = len(points) / len(sampled_row_nos)
        expected = [
            (station_id, n, row_no, *points[row_no], weight)
            for n, row_no in enumerate(sampled_row_nos, start=1)
        ]
        assert [row for row in actual if row[0] == station_id] == expected
        median_row_no = sorted(points)[len(points) // 2]
        in_lower_half += [
            row_no < median_row_no for row_no in sampled_row_nos if len(points) > 40
        ]
    assert abs(sum(in_lower_half) - len(in_lower_half) / 2) < 2 * sqrt(
        len(in_lower_half)
    )
    assert (
        rows(deliveries.audit_sample(tables.readings(spark, folder).repartition(5)))
        == actual
    )


def test_health_report_aggregates_individual_checks(spark, folder, readings):
    def sum_by_station(records, value_fn):
        sums = Counter()
        for record in records:
            sums[record["station_id"]] += value_fn(record)
        return sums

    def run_check(query_name):
        return run_sql(load_sql_queries()[query_name], folder).to_pylist()

    expected = {
        "n_readings": sum_by_station(readings, lambda reading: 1),
        "n_untimed": sum_by_station(readings, lambda reading: reading["ts"] is None),
        "n_blank": sum_by_station(
            readings, lambda reading: not get_non_null_values(reading)
        ),
        "n_error_codes": sum_by_station(
            readings, lambda reading: min(get_non_null_values(reading), default=0) < 0
        ),
        "outage_hours": sum_by_station(
            run_check("reading_gaps"), lambda gap: gap["gap_seconds"] / 3600
        ),
        "stuck_hours": sum_by_station(
            run_check("stuck_counter_runs"),
            lambda run: (run["run_to"] - run["run_from"]).total_seconds() / 3600,
        ),
        "n_spikes": sum_by_station(run_check("spike_readings"), lambda spike: 1),
    }
    report = queries.counter_health_report(spark, folder).collect()
    assert sorted(row.station_id for row in report) == sorted(expected["n_readings"])
    for row in report:
        assert [row[metric] for metric in expected] == pytest.approx(
            [sums[row.station_id] for sums in expected.values()]
        )
        assert (
            row.uptime_share is None
            if row.span_hours == 0
            else 0 <= row.uptime_share <= 1
        )
