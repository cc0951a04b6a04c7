"""Streaming jobs that monitor whether counters are reporting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lag, lit, struct, when

from counterflow.functions.clock import DAY_SECONDS, HOUR_SECONDS, seconds_between
from counterflow.functions.counts import bike_total
from counterflow.sinks.tables import partition_by_month, unpartitioned
from counterflow.streaming.job import StreamJob
from counterflow.traffic.totals import filter_timestamped_readings
from counterflow.workspace import staged


class CounterStatusTracker(StreamJob):
    """Tracks each counter's latest reading and last-seen time. Streaming state is one small row per counter."""

    def __init__(self, spark: SparkSession, folder: str, silence_hours: int = 48):
        super().__init__(spark, folder)
        self.silence_hours = silence_hours
        schema = "station_id bigint, last_heard timestamp_ntz, last_ts timestamp_ntz, last_total double"
        self.board = self.table("status", schema, unpartitioned(), ["station_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        reading = struct(
            col("ts").alias("last_ts"), "message_id", bike_total().alias("last_total")
        )
        return (
            stream.groupBy("station_id")
            .agg(
                F.max("received_at").alias("last_heard"),
                F.max(when(col("ts").isNotNull(), reading)).alias("latest"),
            )
            .select("station_id", "last_heard", "latest.last_ts", "latest.last_total")
        )

    def store(self, batch: DataFrame) -> None:
        self.board.append(batch)

    def result(self) -> DataFrame:
        """Return each counter's status. `is_silent` is computed on read, as inactive counters trigger no updates."""
        statuses = self.board.read()
        latest_arrival = statuses.agg(F.max("last_heard")).scalar()
        inactive_seconds = seconds_between(col("last_heard"), latest_arrival)
        return statuses.withColumn(
            "is_silent", inactive_seconds > self.silence_hours * HOUR_SECONDS
        )


class ReportingSessions(StreamJob):
    """Sessionizes each counter's readings, starting a new session after a gap of more than 24 hours.

    Such a gap cannot occur within one date, so the stream only tracks daily summaries per counter. Sessions are
    built from those summaries, and a late reading that closes a gap merges two sessions. The job has no
    streaming state: timestamps are stored in a table, and each batch recomputes only the affected days.
    """

    _DAY = ["station_id", "reading_date"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_schema = "station_id bigint, reading_date date"
        partitioning = partition_by_month("reading_date")
        summary_schema = f"{key_schema}, first_ts timestamp_ntz, last_ts timestamp_ntz, n_times bigint"
        self.times = self.table(
            "times", f"{key_schema}, ts timestamp_ntz", partitioning
        )
        self.days = self.table(
            "reporting_days", summary_schema, partitioning, self._DAY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_timestamped_readings(stream).select(*self.times.columns)

    def store(self, batch: DataFrame) -> None:
        incoming = staged(batch)
        existing = self.times.matching(incoming, self._DAY).withColumn(
            "is_new", lit(False)
        )
        combined = existing.unionByName(incoming.withColumn("is_new", lit(True)))
        deduplicated = staged(
            combined.groupBy(*self.times.columns).agg(
                bool_and("is_new").alias("is_new")
            )
        )
        agg_exprs = (
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_times"),
        )
        self.times.append(deduplicated.filter("is_new"))
        self.days.append(deduplicated.groupBy(*self._DAY).agg(*agg_exprs))

    def result(self) -> DataFrame:
        station_window = Window.partitionBy("station_id").orderBy("reading_date")
        gap_seconds = seconds_between(
            lag("last_ts").over(station_window), col("first_ts")
        )
        return (
            self.days.read()
            .withColumn("after_break", gap_seconds > DAY_SECONDS)
            .withColumn("stretch_no", count_if("after_break").over(station_window))
            .groupBy("station_id", "stretch_no")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("n_times").alias("n_times"),
            )
            .drop("stretch_no")
        )
