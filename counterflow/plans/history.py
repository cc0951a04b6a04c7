"""Version history of all readings, for reproducing metrics as of any earlier point in time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    when,
    zeroifnull,
)

from counterflow.functions.counts import READING_SCHEMA, bike_total
from counterflow.operators.sizing import num_partitions_by_rows
from counterflow.sinks.tables import StoredTable, partition_by_month
from counterflow.traffic.totals import filter_timestamped_readings

_READING_KEY = ["station_id", "ts"]


class ReadingHistory:
    """Append-only table of reading versions. Archived versions have no `message_id` and are known at any cutoff."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{READING_SCHEMA}, message_id bigint, known_from timestamp_ntz"
        self.versions = StoredTable(spark, path, schema, partition_by_month("ts"))

    def load(self, readings: DataFrame) -> None:
        """Initialize an empty history with the latest archived row per counter and timestamp."""
        null_metadata = {
            "message_id": lit(None).cast("bigint"),
            "known_from": lit(None).cast("timestamp_ntz"),
        }
        self.versions.replace_by_latest(
            readings.dropna(subset="ts"), _READING_KEY, "row_no", **null_metadata
        )

    def receive(self, messages: DataFrame) -> None:
        """Append live messages as new versions, skipping duplicate deliveries and messages already stored."""
        versions = messages.dropna(subset="ts").withColumnRenamed(
            "received_at", "known_from"
        )
        self.versions.append_new(
            versions.select(*self.versions.columns).distinct(), ["message_id"]
        )

    def restated_days(self, cut_off: datetime) -> DataFrame:
        """Return daily totals per counter as of wall-clock time `cut_off` and now, with restated reading counts."""
        total = col("total")
        message_id = col("message_id")

        def latest_total(is_known: Column) -> Column:
            return coalesce(
                max_by(total, when(is_known, message_id)),
                F.max(when(message_id.isNull(), total)),
            )

        known_at_cut_off = col("known_from") <= lit(cut_off.isoformat()).cast(
            "timestamp_ntz"
        )
        totals = latest_total(known_at_cut_off).alias("then"), latest_total(
            lit(True)
        ).alias("now")
        versions = self.versions.read()
        day_key = ["station_id", "reading_date"]
        # Repartition by counter and day so that both aggregations share a single shuffle.
        return (
            filter_timestamped_readings(versions)
            .withColumn("total", bike_total())
            .repartition(num_partitions_by_rows(versions), *day_key)
            .groupBy(*day_key, "ts")
            .agg(*totals)
            .groupBy(*day_key)
            .agg(
                count("then").alias("n_then"),
                zeroifnull(F.sum("then")).alias("bikes_then"),
                count("*").alias("n_now"),
                F.sum("now").alias("bikes_now"),
                count_if(col("then") != col("now")).alias("n_restated"),
            )
        )
