"""Models fitted independently to each daily series.

Spark aggregates the readings to daily totals and collects one array per series, a few hundred values per
year. Tasks then fit whole batches of series with NumPy, so a fit can iterate as long as it needs without
another pass over the data.
"""

from collections.abc import Callable, Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    inline,
    pandas_udf,
    size,
    sort_array,
    struct,
    unix_date,
)

from counterflow.functions.clock import is_weekend
from counterflow.stations.selection import SITE_KEY_COLUMNS
from counterflow.traffic.totals import compute_daily_totals, compute_site_daily_totals

CLIP_STDDEVS = 3
MIN_SEGMENT_DAYS = 28
MAX_SPLIT_COST_RATIO = 0.95
MIN_TREND_DAYS = 365
TREND_ORIGIN = date(2023, 1, 1)
DAYS_PER_YEAR = 365.25


def compute_clipped_baselines(readings: DataFrame) -> DataFrame:
    """Compute each counter's working-day and weekend baselines, removing outlier days by sigma clipping."""
    daily_df = compute_daily_totals(readings).withColumn(
        "is_weekend", is_weekend("reading_date")
    )
    result_fields = "n_days: bigint, n_kept: bigint, n_rounds: int, mean_total: double, stddev_total: double"
    return _fit_per_series(
        daily_df, ["station_id", "is_weekend"], "day_total", _sigma_clip, result_fields
    )


def segment_by_level(readings: DataFrame) -> DataFrame:
    """Split each counter's daily series at level change points using binary segmentation."""
    result_fields = "segment_no: int, first_date: int, last_date: int, n_days: bigint, mean_total: double"
    segments = _fit_per_series(
        compute_daily_totals(readings),
        ["station_id"],
        "day_total",
        _segment_series,
        result_fields,
    )
    return segments.withColumns(
        {name: date_from_unix_date(name) for name in ("first_date", "last_date")}
    )


def fit_site_trends(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Fit yearly growth, weekend effect and seasonality for each site with enough history.

    The log of the daily bike count is fitted by least squares, so `yearly_factor` and `weekend_factor` are
    multipliers. Sites with a rank-deficient design matrix are omitted, as their effects are not identifiable.
    """
    daily_df = compute_site_daily_totals(readings, register).where(col("bikes") > 0)
    result_fields = "n_days: bigint, yearly_factor: double, weekend_factor: double, season_amplitude: double, rmse: double"
    return _fit_per_series(
        daily_df,
        SITE_KEY_COLUMNS,
        "bikes",
        _fit_trend,
        result_fields,
        least_days=MIN_TREND_DAYS,
    )


def _fit_per_series(
    daily_df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    fit_fn: Callable[[np.ndarray, np.ndarray], list[dict]],
    result_fields: str,
    least_days: int = 1,
) -> DataFrame:
    """Apply `fit_fn(day_numbers, values)` to each date-sorted series and return the rows it produces."""

    @pandas_udf(f"array<struct<{result_fields}>>")
    def fit_batch(day_numbers: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(list(map(fit_fn, day_numbers, values)), dtype=object)

    point = struct(unix_date("reading_date").alias("day_no"), value_col)
    series_df = daily_df.groupBy(*key_cols).agg(
        sort_array(collect_list(point)).alias("points")
    )
    fit_results = fit_batch("points.day_no", f"points.{value_col}")
    return series_df.where(size("points") >= least_days).select(
        *key_cols, inline(fit_results)
    )


def _sigma_clip(_day_numbers: np.ndarray, totals: np.ndarray) -> list[dict]:
    inliers, n_iterations = totals, 0
    while (is_outlier := _outlier_mask(inliers)).any():
        inliers = inliers[~is_outlier]
        n_iterations = n_iterations + 1
    return [
        {
            "n_days": len(totals),
            "n_kept": len(inliers),
            "n_rounds": n_iterations,
            "mean_total": inliers.mean(),
            "stddev_total": inliers.std(ddof=1) if len(inliers) > 1 else None,
        }
    ]


def _outlier_mask(totals: np.ndarray) -> np.ndarray:
    squared_deviations = _scaled_deviations(totals) ** 2
    return (
        squared_deviations * (len(totals) - 1)
        > CLIP_STDDEVS**2 * squared_deviations.sum()
    )


def _segment_series(day_numbers: np.ndarray, totals: np.ndarray) -> list[dict]:
    pending, segments = [(0, len(totals))], []
    while pending:
        start, end = pending.pop()
        split_idx = _find_best_split(totals[start:end])
        if split_idx is None:
            segments.append((start, end))
        else:
            pending += [(start + split_idx, end), (start, start + split_idx)]
    return [
        {
            "segment_no": segment_no,
            "first_date": day_numbers[start],
            "last_date": day_numbers[end - 1],
            "n_days": end - start,
            "mean_total": totals[start:end].mean(),
        }
        for segment_no, (start, end) in enumerate(segments, start=1)
    ]


def _find_best_split(totals: np.ndarray) -> int | None:
    """Return the split index that minimizes squared error, or None if no split reduces it enough."""
    n = len(totals)
    left_sizes = np.arange(MIN_SEGMENT_DAYS, n - MIN_SEGMENT_DAYS + 1)
    if not len(left_sizes):
        return None
    deviations = _scaled_deviations(totals)
    gains = (
        np.cumsum(deviations)[left_sizes - 1] ** 2 * n / (left_sizes * (n - left_sizes))
    )
    cost = (deviations**2).sum()
    return (
        int(left_sizes[gains.argmax()])
        if cost - gains.max() < MAX_SPLIT_COST_RATIO * cost
        else None
    )


def _scaled_deviations(totals: np.ndarray) -> np.ndarray:
    """Return deviations from the mean times the series length. Avoiding division keeps ties exact for integers."""
    shifted = totals - totals[0]
    return shifted * len(totals) - shifted.sum()


def _fit_trend(day_numbers: np.ndarray, bikes: np.ndarray) -> list[dict]:
    dates = day_numbers.astype("datetime64[D]")
    years = (dates - np.datetime64(TREND_ORIGIN)).astype(float) / DAYS_PER_YEAR
    angle = 2 * np.pi * years
    design_matrix = np.column_stack(
        [np.ones(len(years)), years, ~np.is_busday(dates), np.sin(angle), np.cos(angle)]
    )
    (_, trend, weekend, sine, cosine), squared_error, rank, _ = np.linalg.lstsq(
        design_matrix, np.log(bikes)
    )
    if rank < design_matrix.shape[1]:
        return []
    return [
        {
            "n_days": len(bikes),
            "yearly_factor": np.exp(trend),
            "weekend_factor": np.exp(weekend),
            "season_amplitude": np.hypot(sine, cosine),
            "rmse": np.sqrt(squared_error[0] / len(bikes)),
        }
    ]
