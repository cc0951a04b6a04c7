"""Streaming jobs that write individual live messages exactly once.

A redelivered message keeps its original arrival time, so its duplicates can only be in one daily
partition of the output. Deduplicating against that partition handles both redeliveries and replayed
batches, however late they arrive, without keeping message IDs in streaming state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, when

from counterflow.functions.counts import READING_SCHEMA, bike_total
from counterflow.operators.joins import Lookup
from counterflow.operators.quantiles import with_medians
from counterflow.sinks.tables import partition_by_day
from counterflow.streaming.job import StreamJob
from counterflow.traffic.totals import filter_bike_readings
from counterflow.workspace import staged

_ENVELOPE_SCHEMA = "message_id bigint, received_at timestamp_ntz"


class MessageLog(StreamJob):
    """Ingests the live feed, quarantining messages whose timestamp is null or later than their arrival time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{_ENVELOPE_SCHEMA}, {READING_SCHEMA}, outcome string"
        self.accepted = self.table("readings", schema, partition_by_day("received_at"))
        self.quarantine = self.table(
            "quarantine", schema, partition_by_day("received_at")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        ts = col("ts")
        outcome = (
            when(ts.isNull(), "no_time")
            .when(ts > col("received_at"), "future")
            .otherwise("accepted")
        )
        return stream.withColumn("outcome", outcome)

    def store(self, batch: DataFrame) -> None:
        messages = batch.distinct()
        is_accepted = col("outcome") == "accepted"
        self.accepted.append_new(messages.filter(is_accepted), ["message_id"])
        self.quarantine.append_new(messages.filter(~is_accepted), ["message_id"])

    def result(self) -> DataFrame:
        messages = self.accepted.read().unionByName(self.quarantine.read())
        return messages.select(
            "message_id", "station_id", "ts", bike_total().alias("total"), "outcome"
        )


def compute_baseline_totals(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Compute the exact median bike total for each counter and hour of day with at least `min_readings` readings."""
    group_keys = ["station_id", "hour_of_day"]
    histogram = (
        filter_bike_readings(readings)
        .withColumn("hour_of_day", hour("ts"))
        .groupBy(*group_keys, "total")
        .count()
    )
    medians = with_medians(histogram, group_keys, {"usual_total": col("total")})
    return (
        medians.filter(col("n_values") >= min_readings)
        .select(*group_keys, "usual_total")
        .distinct()
    )


class SurgeAlerts(StreamJob):
    """Emits one alert for each message whose total exceeds `usual_total * factor + margin`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: DataFrame,
        factor: float = 3.0,
        margin: float = 10.0,
    ):
        super().__init__(spark, folder)
        self.usual = Lookup(staged(baseline))
        self.factor = factor
        self.margin = margin
        schema = f"{_ENVELOPE_SCHEMA}, station_id bigint, ts timestamp_ntz, total double, usual_total double"
        self.alerts = self.table("alerts", schema, partition_by_day("received_at"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_bike_readings(stream).withColumn("hour_of_day", hour("ts"))

    def store(self, batch: DataFrame) -> None:
        surges = (
            self.usual.join(batch, ["station_id", "hour_of_day"])
            .filter(col("total") > col("usual_total") * self.factor + self.margin)
            .select(
                "message_id", "received_at", "station_id", "ts", "total", "usual_total"
            )
        )
        self.alerts.append_new(surges.distinct(), ["message_id"])

    def result(self) -> DataFrame:
        return self.alerts.read().drop("received_at")
