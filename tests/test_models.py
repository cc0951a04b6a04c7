"""Tests that validate the models against brute-force implementations, ground truth and held-out days."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, to_date, zeroifnull

from counterflow.models import estimates, queries, series_fits
from counterflow.models.day_shapes import score_daily_anomalies
from counterflow.models.usage_types import (
    cluster_usage_profiles,
    build_working_day_profiles,
)
from counterflow.models.weather import adjust_for_weather
from counterflow.sources import tables
from counterflow.storage import SnapshotStore
from counterflow.traffic.totals import compute_daily_totals
from tests.support import at, data_dir, create_readings_df, rows, create_df


@pytest.fixture(scope="module")
def rough_days(spark, rough_dir):
    return rows(compute_daily_totals(tables.readings(spark, rough_dir)))


@pytest.fixture(scope="module")
def sample(spark):
    return tables.readings(spark, data_dir("sf0.01"))


def assert_close(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, abs=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def test_clipped_baselines_match_iterative_sigma_clipping(spark, rough_dir, rough_days):
    groups = defaultdict(list)
    for station_id, day, total in rough_days:
        groups[station_id, day.weekday() >= 5].append(Fraction(total))
    expected = []
    for key, totals in sorted(groups.items()):
        history = [totals]
        while len(retained := history[-1]) > 1:
            mean, variance = statistics.mean(retained), statistics.variance(retained)
            inliers = [
                total for total in retained if (total - mean) ** 2 <= 9 * variance
            ]
            if inliers == retained:
                break
            history.append(inliers)
        stddev = statistics.stdev(retained) if len(retained) > 1 else None
        expected.append(
            (
                *key,
                len(totals),
                len(retained),
                len(history) - 1,
                float(statistics.mean(retained)),
                stddev,
            )
        )
    assert max(row[4] for row in expected) > 1
    assert_close(rows(queries.clipped_baselines(spark, rough_dir)), expected)


def test_level_segments_match_brute_force_binary_segmentation(
    spark, rough_dir, rough_days
):
    def compute_sse(days):
        return np.var([total for _, total in days]) * len(days)

    def segment_series(days):
        candidates = [
            (compute_sse(days[:split]) + compute_sse(days[split:]), split)
            for split in range(28, len(days) - 27)
        ]
        min_sse, split = min(candidates, default=(math.inf, None))
        return (
            segment_series(days[:split]) + segment_series(days[split:])
            if min_sse < 0.95 * compute_sse(days)
            else [days]
        )

    series = defaultdict(list)
    for station_id, *day_and_total in rough_days:
        series[station_id].append(day_and_total)
    expected = [
        (
            station_id,
            segment_no,
            segment[0][0],
            segment[-1][0],
            len(segment),
            statistics.fmean(total for _, total in segment),
        )
        for station_id, days in series.items()
        for segment_no, segment in enumerate(segment_series(days), start=1)
    ]
    assert len(expected) > len(series)
    assert_close(rows(queries.level_change_points(spark, rough_dir)), expected)


def test_segmentation_picks_earliest_split_on_tie_and_does_not_split_constant_series(
    spark,
):
    symmetric_totals = [0] * 28 + [5] + [10] * 28
    readings = [
        (1, at("2024-01-01") + timedelta(days=day), total)
        for day, total in enumerate(symmetric_totals)
    ]
    readings += [(2, at("2024-01-01") + timedelta(days=day), 0.1) for day in range(90)]
    segments_df = series_fits.segment_by_level(create_readings_df(spark, readings))
    assert rows(segments_df, "station_id", "segment_no", "n_days") == [
        (1, 1, 28),
        (1, 2, 29),
        (2, 1, 90),
    ]


def test_traffic_index_matches_iterative_proportional_fitting(
    spark, rough_dir, rough_days
):
    positive_days = [row for row in rough_days if row[2] > 0]
    by_counter = defaultdict(dict)
    by_date = defaultdict(dict)
    for station_id, day, total in positive_days:
        by_counter[station_id][day] = by_date[day][station_id] = total
    index = dict.fromkeys(by_date, 1.0)
    for _ in range(20):
        levels = {
            counter: sum(totals.values()) / sum(map(index.get, totals))
            for counter, totals in by_counter.items()
        }
        index = {
            day: sum(totals.values()) / sum(map(levels.get, totals))
            for day, totals in by_date.items()
        }
    mean = statistics.fmean(index.values())
    expected = [
        (day, len(totals), sum(totals.values()), index[day] / mean)
        for day, totals in sorted(by_date.items())
    ]
    assert_close(rows(queries.network_traffic_index(spark, rough_dir)), expected)


def test_trend_model_recovers_known_effects_across_counter_replacement(spark):
    def simulate_total(day, noise):
        years = day / 365.25
        is_weekend = (date(2023, 1, 1) + timedelta(days=day)).weekday() >= 5
        seasonality = 0.3 * math.sin(2 * math.pi * years) + 0.4 * math.cos(
            2 * math.pi * years
        )
        return 200 * 1.1**years * 0.6**is_weekend * math.exp(seasonality + noise)

    days = [(day, at("2023-01-01") + timedelta(days=day)) for day in range(700)]
    readings = [
        (1 + (day > 300), ts, simulate_total(day, 0.05 * (-1) ** day))
        for day, ts in days
    ] + [(1, "2022-05-05", 0)]
    readings += [
        (3, ts, simulate_total(day, 0)) for day, ts in days if ts.weekday() < 5
    ]
    readings += [(4, ts, simulate_total(day, 0)) for day, ts in days[:364]]
    sites = [
        (1, "Long", "N"),
        (2, "Long", "N"),
        (2, "Long", "N"),
        (3, "No weekends", "N"),
        (4, "Short", "N"),
    ]
    register_df = create_df(
        spark, sites, "station_id bigint, site_name string, direction_out string"
    )
    trends_df = series_fits.fit_site_trends(
        create_readings_df(spark, readings), register_df
    )
    [(*site_key, n_days, yearly_factor, weekend_factor, amplitude, rmse)] = rows(
        trends_df
    )
    assert (*site_key, n_days) == ("Long", "N", 700)
    assert (yearly_factor, weekend_factor, amplitude, rmse) == pytest.approx(
        (1.1, 0.6, 0.5, 0.05), abs=1e-3
    )


def assert_beats_baseline(result_df, output_dir, prediction_col, max_error_ratio):
    predictions = [value for (value,) in rows(result_df, prediction_col)]
    assert len(predictions) > 200 and all(
        0 <= value < math.inf for value in predictions
    )
    labeled_rows = rows(
        result_df.dropna(subset="actual"), "actual", prediction_col, "baseline"
    )
    model_mae, baseline_mae = (
        statistics.fmean(abs(row[i] - row[0]) for row in labeled_rows) for i in (1, 2)
    )
    metrics_df = result_df.sparkSession.read.parquet(
        SnapshotStore(result_df.sparkSession, f"{output_dir}/errors").current()
    )
    assert_close(rows(metrics_df), [(len(labeled_rows), model_mae, baseline_mae)])
    assert model_mae < max_error_ratio * baseline_mae


def perturb_counts(readings_df, days_df):
    """Add a large offset to `bike_in` for readings matching a (station_id, reading_date) in `days_df`."""
    offsets_df = days_df.select(
        "station_id", "reading_date", lit(1000.0).cast("float").alias("extra")
    )
    joined_df = readings_df.withColumn("reading_date", to_date("ts")).join(
        offsets_df, ["station_id", "reading_date"], "left"
    )
    return joined_df.withColumn(
        "bike_in", col("bike_in") + zeroifnull("extra")
    ).repartition(3)


def test_forecast_beats_mean_baseline_without_data_leakage(spark, sample, tmp_path):
    forecast_df = queries.forecast_daily_totals(
        spark, data_dir("sf0.01"), str(tmp_path)
    )
    assert_beats_baseline(forecast_df, tmp_path, "predicted", 0.75)
    columns = ("station_id", "reading_date", "baseline", "predicted")
    assert rows(
        estimates.forecast_last_days(perturb_counts(sample, forecast_df)), *columns
    ) == rows(forecast_df, *columns)


def test_imputation_beats_mean_baseline_without_data_leakage(spark, sample, tmp_path):
    imputed_df = queries.impute_missing_days(spark, data_dir("sf0.01"), str(tmp_path))
    assert_beats_baseline(imputed_df, tmp_path, "estimate", 0.6)
    columns = ("station_id", "reading_date", "baseline", "estimate")
    reimputed_df = estimates.impute_days(
        perturb_counts(sample, imputed_df), estimates.is_validation_day()
    )
    assert rows(reimputed_df, *columns) == rows(imputed_df, *columns)


def test_estimates_cover_exactly_the_target_days_on_dirty_data(
    spark, rough_dir, rough_days
):
    series = defaultdict(dict)
    for station_id, day, total in rough_days:
        series[station_id][day] = total
    held_out, missing = [], []
    for station_id, totals in series.items():
        if len(totals) >= 28:
            baseline = statistics.fmean(list(totals.values())[:-7])
            held_out += [
                (station_id, day, totals[day], baseline) for day in list(totals)[-7:]
            ]
        train_totals = {
            day: total
            for day, total in totals.items()
            if str(day)[-1] != str(station_id)[-1]
        }
        if len(train_totals) >= 14:
            date_range = (
                min(train_totals) + timedelta(days=n)
                for n in range((max(train_totals) - min(train_totals)).days)
            )
            baseline = statistics.fmean(train_totals.values())
            missing += [
                (station_id, day, totals.get(day), baseline)
                for day in date_range
                if day not in train_totals
            ]
    for query, expected in (
        (queries.forecast_daily_totals, held_out),
        (queries.impute_missing_days, missing),
    ):
        actual = rows(query(spark, rough_dir))
        assert_close([row[:4] for row in actual], expected)
        assert all(0 <= row[4] < math.inf for row in actual)


def test_usage_clusters_are_compact_converged_and_independent_of_partitioning(sample):
    assignments_df, clusters_df = cluster_usage_profiles(sample)
    assignments = rows(assignments_df)
    profiles = np.array(
        [
            profile
            for _, profile in rows(
                build_working_day_profiles(sample), "station_id", "profile"
            )
        ]
    )
    ids, peak_hours, labels, distances = map(np.array, zip(*assignments))
    cluster_ids = sorted(set(labels))
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    assert (
        cluster_ids == [ids[labels == cluster_id].min() for cluster_id in cluster_ids]
        and len(cluster_ids) == 4
    )
    assert (peak_hours == profiles.argmax(axis=1)).all()
    assert distances == pytest.approx(squared_distances.min(axis=1))
    assert distances.sum() < 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert np.array(
        [mean for _, mean in rows(clusters_df, "cluster_id", "mean_profile")]
    ) == pytest.approx(centroids)
    assert_close(rows(cluster_usage_profiles(sample.repartition(7))[0]), assignments)


def test_fewer_distinct_profiles_than_clusters(spark):
    peak_hours = {1: 8, 2: 17, 3: 8}
    monday_hours = [at("2024-01-08") + timedelta(hours=hour) for hour in range(24)]
    readings = [
        (n, ts, n * (1 + (ts.hour == peak_hour)))
        for n, peak_hour in peak_hours.items()
        for ts in monday_hours
    ]
    assignments_df, _ = cluster_usage_profiles(
        create_readings_df(spark, [*readings, (4, "2024-01-08", 5), (5, None, None)])
    )
    assert_close(
        rows(assignments_df), [(1, 8, 1, 0.0), (2, 17, 2, 0.0), (3, 8, 1, 0.0)]
    )


def test_injected_anomalies_are_detected_and_classified(spark):
    rng = random.Random(3)
    injected = {
        8: ("closure", lambda hour, baseline: baseline // 10),
        15: ("event", lambda hour, baseline: baseline + 150 * (11 <= hour <= 15)),
        23: ("sensor_fault", lambda hour, baseline: 33),
        37: ("sensor_fault", lambda hour, baseline: baseline + 5000 * (hour == 3)),
        44: ("shifted_hours", lambda hour, baseline: 20 + 150 * (hour in (2, 11))),
    }
    readings = [(2, "2024-01-01", 5), (1, None, 5), (3, "2024-01-01", None)]
    for day in range(60):
        for hour in range(24):
            ts = at("2024-01-01") + timedelta(days=day, hours=hour)
            baseline = rng.randint(15, 25) + 150 * (
                hour in ((14,) if ts.weekday() >= 5 else (8, 17))
            )
            readings.append(
                (
                    1,
                    ts,
                    injected[day][1](hour, baseline) if day in injected else baseline,
                )
            )

    scores_df = score_daily_anomalies(create_readings_df(spark, readings))
    assert scores_df.count() == 60 + 1
    detected = rows(
        scores_df.dropna(subset="likely_cause"),
        "rank_no",
        "score",
        "reading_date",
        "likely_cause",
    )
    assert {(day - date(2024, 1, 1)).days: cause for *_, day, cause in detected} == {
        n: anomaly[0] for n, anomaly in injected.items()
    }
    assert [row[0] for row in detected] == [1, 2, 3, 4, 5]
    assert [row[1] for row in detected] == sorted(
        (row[1] for row in detected), reverse=True
    )


def test_daily_counter_closure_and_six_hour_outage_are_detected(spark):
    rng, start = random.Random(4), at("2024-01-01")
    daily_readings = [
        (1, start + timedelta(days=day), 0 if day == 17 else rng.randint(900, 1100))
        for day in range(60)
    ]
    # This series starts and ends at noon; its partial first and last days must not be flagged as faults.
    timestamps = (
        start + timedelta(hours=hour)
        for hour in range(12, 30 * 24 + 12)
        if not 0 <= hour - (9 * 24 + 6) < 6
    )
    hourly_readings = [
        (2, ts, rng.randint(15, 25) + 150 * (ts.hour in (8, 17))) for ts in timestamps
    ]
    scores_df = score_daily_anomalies(
        create_readings_df(spark, daily_readings + hourly_readings)
    )
    assert rows(scores_df.dropna(subset="score").groupBy("station_id").count()) == [
        (1, 60),
        (2, 31),
    ]
    assert rows(
        scores_df.dropna(subset="likely_cause"),
        "station_id",
        "reading_date",
        "likely_cause",
        "missing_hours",
    ) == [
        (1, date(2024, 1, 18), "closure", 0),
        (2, date(2024, 1, 10), "sensor_fault", 6),
    ]


def test_weather_model_recovers_known_effects(spark):
    rng = random.Random(2)
    dates = [date(2024, 1, 1) + timedelta(days=day) for day in range(30)]
    rainfall, temperatures = ([rng.uniform(low, 20) for _ in dates] for low in (0, -5))
    daily_weather = list(zip(dates, rainfall, temperatures))
    bike_counts = [
        1000 * math.exp(-0.05 * rain + 0.02 * temp - 0.5 * (day.weekday() >= 5))
        for day, rain, temp in daily_weather
    ]
    # Day 0 has missing rainfall and day 1 has a zero count, leaving 28 usable days. Rainfall is always 0 in district 2.
    observations = [
        (1, dates[2], 99.0, 99.0),
        *((1, *row) for row in daily_weather),
        (1, dates[0], math.nan, 1.0),
    ]
    observations += [(2, day, 0.0, temp) for day, _, temp in daily_weather]
    series = {
        1: [*bike_counts[:1], 0, *bike_counts[2:]],
        2: bike_counts[:28],
        3: bike_counts,
        4: bike_counts,
    }
    sites = [
        (1, "Fitted", ""),
        (5, "Fitted", ""),
        (2, "Short", ""),
        (3, "Dry", ""),
        (4, "Unplaced", ""),
    ]
    readings = [
        (n, str(day), total)
        for n, totals in series.items()
        for day, total in zip(dates, totals)
    ]
    result_df = adjust_for_weather(
        create_readings_df(spark, readings),
        create_df(
            spark, sites, "station_id bigint, site_name string, direction_out string"
        ),
        create_df(
            spark,
            [(1, 2), (5, 1), (2, 1), (3, 2), (4, None)],
            "station_id bigint, district_id bigint",
        ),
        create_df(
            spark,
            [(n, *row) for n, row in enumerate(observations)],
            tables.SCHEMAS["district_weather"],
        ),
    )
    assert result_df.count() == 30 + 28 + 30 + 30
    fitted_rows = rows(result_df.dropna(how="all", subset=result_df.columns[-3:]))
    mean_temp = statistics.fmean(temperatures[2:])
    assert [row[:3] for row in fitted_rows] == [
        ("Fitted", "", day) for day in dates[2:]
    ]
    for row, (day, rain, temp) in zip(fitted_rows, daily_weather[2:]):
        adjusted_total = 1000 * math.exp(0.02 * mean_temp - 0.5 * (day.weekday() >= 5))
        assert row[4:] == pytest.approx(
            (
                math.exp(-0.05 * rain),
                math.exp(0.02 * (temp - mean_temp)),
                adjusted_total,
            )
        )
