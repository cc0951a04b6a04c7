"""Ingestion quality checks: column profiles, duplicates, heavy hitters, arrival delays and audit samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    xxhash64,
)

from counterflow.functions.clock import is_ambiguous_dst_hour, seconds_between
from counterflow.functions.counts import COUNT_COLUMNS, nan_to_null
from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import top_n_per_group, with_preceding_aggregates
from counterflow.operators.quantiles import exact_percentiles
from counterflow.traffic.totals import filter_bike_readings
from counterflow.workspace import checkpoint_to_shared_storage


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile missing values, error codes and value ranges per `file_name` and numeric column in a single pass."""

    def build_profile(name: str) -> Column:
        value = nan_to_null(name).cast("double")
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_null"),
            count_if(isnan(name)).alias("n_nan"),
            count_if(value < 0).alias("n_negative"),
            count_if(value == 0).alias("n_zero"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
        )

    file_profiles = df.groupBy("file_name").agg(
        array(*map(build_profile, columns)).alias("profiles")
    )
    return file_profiles.select("file_name", inline("profiles"))


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Return one row per duplicated (counter, timestamp) key. `n_versions` is 1 for exact duplicates.

    Duplicates are rare, so they are detected on the key alone before their values are compared.
    """
    key_columns = ["station_id", "ts"]
    duplicate_keys = (
        readings.select(*key_columns)
        .dropna()
        .groupBy(*key_columns)
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    return (
        lookup_join(readings, duplicate_keys, key_columns, "left_semi")
        .groupBy(*key_columns)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("file_name").alias("n_files"),
            count_distinct(struct(*COUNT_COLUMNS)).alias("n_versions"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
        .withColumn("clock_change", is_ambiguous_dst_hour("ts"))
    )


def find_heavy_hitters(readings: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return the counters that account for at least `min_percent` of a file's rows.

    Partial aggregation leaves each task one count per counter before the shuffle, so a sketch would save little
    and `approx_rows` is in fact exact.
    """
    counts = checkpoint_to_shared_storage(
        readings.groupBy("file_name", "station_id").agg(count("*").alias("approx_rows"))
    )
    file_totals = counts.groupBy("file_name").agg(
        F.sum("approx_rows").alias("n_file_rows")
    )
    return lookup_join(counts, file_totals, ["file_name"]).filter(
        col("approx_rows") * 100 >= col("n_file_rows") * min_percent
    )


def audit_sample(
    readings: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to `sample_size` bike readings per counter, for comparison with manual counts.

    The rows with the lowest hash of `row_no` are selected, so the sample does not depend on row order
    or partitioning. `weight` is the number of readings that each sampled row represents.
    """
    population = filter_bike_readings(readings).select(
        "station_id", "row_no", "ts", "total"
    )
    hashed = population.withColumn("lot", xxhash64(lit(seed), "row_no"))
    sampled = top_n_per_group(
        hashed, sample_size, "lot_no", ["lot", "row_no"], ["station_id"]
    )
    weights = population.groupBy("station_id").agg(
        greatest(count("*") / sample_size, lit(1.0)).alias("weight")
    )
    return (
        top_n_per_group(sampled, sample_size, "draw_no", ["row_no"], ["station_id"])
        .join(weights, "station_id")
        .select("station_id", "draw_no", "row_no", "ts", "total", "weight")
    )


def summarize_arrival_delays(live_readings: DataFrame) -> DataFrame:
    """Summarize arrival delays, redeliveries, out-of-order messages and corrections per counter.

    The delay percentiles give the lookback window a refresh needs to capture a given share of late readings.
    """
    messages = live_readings.groupBy(
        "station_id", "message_id", "ts", "received_at"
    ).agg(count("*").alias("n_deliveries"))
    messages = with_preceding_aggregates(
        messages, ["message_id"], ["station_id"], maxima={"newest_before": col("ts")}
    )
    message_stats = messages.groupBy("station_id").agg(
        count("*").alias("n_messages"),
        (F.sum("n_deliveries") - count("*")).alias("n_redelivered"),
        count_if(col("ts") < col("newest_before")).alias("n_out_of_order"),
        (count("ts") - count_distinct("ts")).alias("n_corrections"),
    )
    delay = seconds_between(col("ts"), col("received_at"))
    histogram = (
        messages.filter(col("ts").isNotNull())
        .groupBy("station_id", delay.alias("delay"))
        .count()
    )
    percentiles = {"median_delay": 50, "p95_delay": 95, "max_delay": 100}
    delay_stats = exact_percentiles(histogram, ["station_id"], "delay", percentiles)
    return message_stats.join(delay_stats, "station_id", "left").select(
        "station_id",
        "n_messages",
        "n_redelivered",
        *percentiles,
        "n_out_of_order",
        "n_corrections"
    )
