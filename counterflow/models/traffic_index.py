"""Network-wide daily cycling index."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    element_at,
    explode,
    from_json,
    lit,
    sort_array,
)

from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import with_row_number
from counterflow.traffic.totals import compute_daily_totals
from counterflow.workspace import checkpoint_to_shared_storage, staged


def traffic_index(readings: DataFrame, n_iterations: int = 20) -> DataFrame:
    """Model each positive daily total as a counter level times a date index, with the index normalized to mean 1.

    Unlike a simple sum, the index does not jump when a counter is added or fails. Levels and indexes are
    fitted alternately. Each counter's row holds all of its dates, so its level is computed without a shuffle,
    and each iteration transfers only the model itself: one number per calendar date.
    """
    daily_df = checkpoint_to_shared_storage(
        compute_daily_totals(readings).filter(col("day_total") > 0)
    )
    date_totals = daily_df.groupBy("reading_date").agg(
        count("*").alias("n_counters"), F.sum("day_total").alias("bikes")
    )
    numbered_dates = with_row_number(date_totals, "slot", ["reading_date"])
    calendar = staged(numbered_dates.withColumn("slot", col("slot").cast("int")))
    counter_totals = checkpoint_to_shared_storage(
        lookup_join(daily_df, calendar.select("reading_date", "slot"), ["reading_date"])
        .groupBy("station_id")
        .agg(
            F.sum("day_total").alias("bikes"),
            sort_array(collect_list("slot")).alias("slots"),
        )
    )

    bikes = _collect_by_slot(calendar.select("slot", "bikes"))
    index = np.ones(len(bikes))
    for _ in range(n_iterations if len(bikes) else 0):
        index = bikes / _sum_levels_by_date(counter_totals, _to_array_literal(index))
        index /= index.mean()
    return calendar.withColumn(
        "traffic_index", element_at(_to_array_literal(index), col("slot"))
    ).drop("slot")


def _sum_levels_by_date(counter_totals: DataFrame, index: Column) -> np.ndarray:
    """Estimate each counter's level given `index`, then sum the levels of the counters active on each date."""
    exposure = aggregate(
        "slots", lit(0.0), lambda acc, slot: acc + element_at(index, slot)
    )
    levels = counter_totals.select((col("bikes") / exposure).alias("level"), "slots")
    return _collect_by_slot(
        levels.withColumn("slot", explode("slots")).groupBy("slot").agg(F.sum("level"))
    )


def _collect_by_slot(per_date_df: DataFrame) -> np.ndarray:
    return np.array([value for _, value in sorted(per_date_df.collect())])


def _to_array_literal(vector: np.ndarray) -> Column:
    """Build an array literal from JSON, because `lit` would send the elements to the JVM one by one."""
    return from_json(lit(json.dumps(vector.tolist())), "array<double>")
