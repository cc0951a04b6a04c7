"""Base class for streaming jobs, providing a job directory, checkpointing and backfill from a stored table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from counterflow.session import temporary_settings
from counterflow.sinks.tables import Partitioning, StoredTable
from counterflow.workspace import scratch_scope

# Compact a table partition once this many batches have appended to it.
MAX_COMMITS = 64

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in `folder` and resumes from them on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._tables: list[StoredTable] = []

    def table(
        self,
        name: str,
        schema: str,
        partitioning: Partitioning,
        key_columns: Sequence[str] = (),
    ) -> StoredTable:
        """Register and return a table in the job directory. Registered tables are compacted between batches."""
        self._tables.append(
            StoredTable(
                self.spark, f"{self.folder}/{name}", schema, partitioning, key_columns
            )
        )
        return self._tables[-1]

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. New or updated output rows are passed to `store`."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame) -> None:
        """Write one micro-batch. Must be idempotent, because Spark replays a batch after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from storage."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        n_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with the given trigger `interval`. By default, process all available data and stop.

        State is split into `n_partitions` partitions (default: one per core); the count is fixed on the first start.
        Unless the session configures a state store provider, RocksDB is used so that state can exceed memory.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(lambda batch, _batch_id: self._apply(batch))
            .trigger(**trigger)
        )
        settings = {
            _STATE_STORE_PROVIDER_KEY: self.spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            ),
            "spark.sql.shuffle.partitions": str(
                n_partitions or self.spark.sparkContext.defaultParallelism
            ),
        }
        with temporary_settings(self.spark, settings):
            return writer.start()

    def backfill(
        self, history: DataFrame, arrival: str, n_chunks: int = 3
    ) -> DataFrame:
        """Replay `history` through the job in order of its non-null `arrival` column and return the result.

        Rows are appended to the job's input directory in chunks of similar size. The job reads that directory as
        a file stream, stops once it has caught up, and resumes from its checkpoint for the next chunk.
        """
        input_dir = f"{self.folder}/inbox"
        boundaries = history.approxQuantile(
            arrival, [n / n_chunks for n in range(1, n_chunks)], 0.01
        )
        cutoff_filters = [
            lit(False),
            *(col(arrival) <= int(boundary) for boundary in boundaries),
            lit(True),
        ]
        for previous_filter, current_filter in pairwise(cutoff_filters):
            history.filter(current_filter & ~previous_filter).write.mode(
                "append"
            ).parquet(input_dir)
            self.start(
                self.spark.readStream.schema(history.schema).parquet(input_dir)
            ).awaitTermination()
        return self.result()

    def _apply(self, batch: DataFrame) -> None:
        with scratch_scope(self.spark):
            self.store(batch)
            for table in self._tables:
                table.compact(MAX_COMMITS)
