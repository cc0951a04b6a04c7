"""Streaming jobs that incrementally aggregate bike totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, max_by

from counterflow.functions.clock import hour_of
from counterflow.operators.joins import lookup_join
from counterflow.sinks.tables import partition_by_month
from counterflow.stations.selection import SITE_KEY_COLUMNS
from counterflow.streaming.job import StreamJob
from counterflow.traffic.series import with_total
from counterflow.traffic.totals import filter_timestamped_readings
from counterflow.workspace import staged


class HourlyTotals(StreamJob):
    """Maintains hourly bike totals per counter from live messages, with corrections replacing earlier values.

    The first and last message IDs are stored per counter and timestamp, so duplicate messages have no effect.
    Each batch reads the stored readings for the affected hours, then upserts the changed readings and hourly totals.
    """

    _HOUR = ["station_id", "hour_start"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_schema = "station_id bigint, hour_start timestamp_ntz"
        partitioning = partition_by_month("hour_start")
        times_schema = f"{key_schema}, ts timestamp_ntz, first_message bigint, last_message bigint, total double"
        hours_schema = (
            f"{key_schema}, n_readings bigint, n_corrected bigint, bikes double"
        )
        self.times = self.table(
            "times", times_schema, partitioning, [*self._HOUR, "ts"]
        )
        self.hours = self.table("hours", hours_schema, partitioning, self._HOUR)

    def prepare(self, stream: DataFrame) -> DataFrame:
        message_id = col("message_id")
        columns = {
            "hour_start": hour_of("ts"),
            "first_message": message_id,
            "last_message": message_id,
        }
        return with_total(filter_timestamped_readings(stream)).withColumns(columns)

    def store(self, batch: DataFrame) -> None:
        incoming = staged(batch.select(*self.times.columns))
        existing = self.times.matching(incoming, self._HOUR).withColumn(
            "is_touched", lit(False)
        )
        merged = staged(
            self._per_time(
                existing.unionByName(incoming.withColumn("is_touched", lit(True)))
            )
        )
        hourly_totals = merged.groupBy(*self._HOUR).agg(
            count("*").alias("n_readings"),
            count_if(col("first_message") < col("last_message")).alias("n_corrected"),
            F.sum("total").alias("bikes"),
        )
        self.times.append(merged.filter("is_touched"))
        self.hours.append(hourly_totals)

    def result(self) -> DataFrame:
        return self.hours.read()

    def _per_time(self, readings: DataFrame) -> DataFrame:
        return readings.groupBy(*self._HOUR, "ts").agg(
            F.min("first_message").alias("first_message"),
            F.max("last_message").alias("last_message"),
            max_by("total", "last_message").alias("total"),
            bool_or("is_touched").alias("is_touched"),
        )


class SiteDailyTotals(StreamJob):
    """Aggregates streamed readings into daily bike totals per site. `counters` has one row per site and counter."""

    _DAY = [*SITE_KEY_COLUMNS, "reading_date"]

    def __init__(self, spark: SparkSession, folder: str, counters: DataFrame):
        super().__init__(spark, folder)
        self.counters = counters
        schema = "site_name string, direction_out string, reading_date date, n_readings bigint, bikes double"
        self.days = self.table(
            "site_days", schema, partition_by_month("reading_date"), self._DAY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            lookup_join(
                with_total(filter_timestamped_readings(stream)),
                self.counters,
                ["station_id"],
            )
            .groupBy(*self._DAY)
            .agg(count("*").alias("n_readings"), F.sum("total").alias("bikes"))
        )

    def store(self, batch: DataFrame) -> None:
        self.days.append(batch)

    def result(self) -> DataFrame:
        return self.days.read()
