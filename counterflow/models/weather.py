"""Weather normalisation of daily bike counts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exp,
    flatten,
    inline,
    pandas_udf,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from counterflow.functions.clock import is_weekend
from counterflow.functions.counts import nan_to_null
from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import latest_per_key
from counterflow.stations.selection import SITE_KEY_COLUMNS, get_site_counters
from counterflow.traffic.totals import compute_site_daily_totals

_WEATHER_COLUMNS = ("rain_mm", "temperature_c")
_WEATHER_JOIN_KEYS = ("district_id", "reading_date")


def adjust_for_weather(
    readings: DataFrame,
    register: DataFrame,
    districts: DataFrame,
    weather: DataFrame,
    min_days: int = 28,
) -> DataFrame:
    """Return each site's daily `bikes` with its rain factor, temperature factor and weather-adjusted count.

    For each site, a least-squares regression fits log(bikes) on rain, mean-centred temperature and a weekend flag.
    A site uses the weather of the lowest district ID among its counters. The factors are null on days without
    bikes or weather data, and for sites with fewer than `min_days` usable days or a rank-deficient fit. Each
    site's days are collected into a single array, whose size is bounded by the date range.
    """

    @pandas_udf("rain double, warmth double, mean_temperature double")
    def fit_site_models(site_days: pd.Series) -> pd.DataFrame:
        effects = (
            _fit_weather_effects(values.reshape(-1, 4), min_days)
            for values in site_days
        )
        return pd.DataFrame(
            effects, columns=["rain", "warmth", "mean_temperature"], dtype=float
        )

    counter_districts = lookup_join(
        get_site_counters(register), districts, ["station_id"]
    )
    site_districts = counter_districts.groupBy(*SITE_KEY_COLUMNS).agg(
        F.min("district_id").alias("district_id")
    )
    renamed_weather = weather.withColumnRenamed("weather_date", "reading_date")
    latest_weather = latest_per_key(
        renamed_weather, _WEATHER_JOIN_KEYS, "observation_id", _WEATHER_COLUMNS
    )
    valid_weather = latest_weather.withColumns(
        {name: nan_to_null(name) for name in _WEATHER_COLUMNS}
    ).dropna()
    daily_totals = compute_site_daily_totals(readings, register).join(
        site_districts, list(SITE_KEY_COLUMNS), "left"
    )
    daily_totals = lookup_join(daily_totals, valid_weather, _WEATHER_JOIN_KEYS, "left")

    is_usable = ((col("bikes") > 0) & col("rain_mm").isNotNull()).alias("is_usable")
    sorted_days = sort_array(
        collect_list(struct("reading_date", "bikes", *_WEATHER_COLUMNS, is_usable))
    ).alias("days")
    training_samples = transform(
        F.filter("days", lambda day: day.is_usable),
        lambda day: array(
            day.bikes,
            day.rain_mm,
            day.temperature_c,
            is_weekend(day.reading_date).cast("double"),
        ),
    )
    site_models = (
        daily_totals.groupBy(*SITE_KEY_COLUMNS)
        .agg(sorted_days)
        .withColumn("fit", fit_site_models(flatten(training_samples)))
    )
    model = when(col("is_usable"), col("fit"))
    rain_factor = exp(model.rain * col("rain_mm"))
    temperature_factor = exp(
        model.warmth * (col("temperature_c") - model.mean_temperature)
    )
    return site_models.select(*SITE_KEY_COLUMNS, "fit", inline("days")).select(
        *SITE_KEY_COLUMNS,
        "reading_date",
        "bikes",
        rain_factor.alias("rain_factor"),
        temperature_factor.alias("temperature_factor"),
        try_divide("bikes", rain_factor * temperature_factor).alias("adjusted_bikes"),
    )


def _fit_weather_effects(
    samples: np.ndarray, min_days: int
) -> tuple[float | None, ...]:
    if len(samples) < min_days:
        return None, None, None
    bikes, rain, temperature, weekend = samples.T
    design_matrix = np.column_stack(
        [np.ones(len(samples)), rain, temperature - temperature.mean(), weekend]
    )
    (_, rain_coef, temperature_coef, _), _, rank, _ = np.linalg.lstsq(
        design_matrix, np.log(bikes)
    )
    return (
        (rain_coef, temperature_coef, temperature.mean())
        if rank == design_matrix.shape[1]
        else (None, None, None)
    )
