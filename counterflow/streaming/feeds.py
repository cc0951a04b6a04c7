"""Streaming ingestion of count files that the publisher repeatedly overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from counterflow.operators.joins import lookup_join
from counterflow.sinks.notices import warn_about
from counterflow.sinks.source_store import SourceStore
from counterflow.sources.count_files import VALID, check_files
from counterflow.sources.csv_files import from_bodies
from counterflow.sources.recordings import is_http_success
from counterflow.streaming.job import StreamJob
from counterflow.workspace import checkpoint_to_shared_storage, staged


class FeedMirror(StreamJob):
    """Consumes a stream of HTTP responses and stores the readings from the latest valid response for each URL."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.mirror = SourceStore(spark, f"{folder}/readings")

    def store(self, batch: DataFrame) -> None:
        file_checks, readings = check_files(
            from_bodies(batch.filter(is_http_success()), "response_id")
        )
        responses = batch.select("response_id", "url", "http_status")
        checked = checkpoint_to_shared_storage(
            responses.join(file_checks, "response_id", "left").fillna(
                {"verdict": "http_error"}
            )
        )
        is_valid = col("verdict") == VALID
        warn_about(checked.filter(~is_valid), "Rejected count file", self.folder)

        latest = (
            checked.filter(is_valid)
            .groupBy("url")
            .agg(F.max("response_id").alias("response_id"))
        )
        existing = self.mirror.ledger()
        is_stale = (latest.url == existing.url) & (
            latest.response_id <= existing.response_id
        )
        updates = staged(
            latest.join(existing, is_stale, "left_anti").withColumn(
                "source_name", col("url")
            )
        )
        null_columns = dict.fromkeys(
            ("tier", "time_format", "digest", "stamp", "fault"),
            lit(None).cast("string"),
        )
        fetches = updates.withColumns(null_columns | {"is_new": lit(True)})
        self.mirror.record(fetches, lookup_join(readings, updates, ["response_id"]))

    def result(self) -> DataFrame:
        return self.mirror.readings().withColumnRenamed("source_name", "url")
