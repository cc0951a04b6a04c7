"""An append-only archive of readings, with compaction to optimize reads by counter."""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from counterflow.sinks.clustering import ROWS_PER_FILE, FileRangeIndex, cluster_readings
from counterflow.sinks.tables import task_commit_writer, read_partitioned
from counterflow.sinks.writing import fanning_out, limit_split_size
from counterflow.storage import VersionedPointer

# A task's last file is rarely full, so writing more files per task produces fewer small files.
_FILES_PER_TASK = 8


class DeliveryStore:
    """A single-writer table of readings. `schema` must include `station_id` and `ts`.

        <path>/run=<id>/...            (data files)
        <path>/files/<id>/             (row count and counter id range per file)
        <path>/current/<number>.json   (the latest version lists the table's active runs)

    A delivery covers all counters over a short time range, so its files cannot be pruned. `compact` clusters each
    counter into a few adjacent files. Appends and compactions commit only after writing all files, and delete none.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._ranges = FileRangeIndex(spark, path, schema)
        self._current = VersionedPointer(spark, f"{path}/current")

    def append(self, readings: DataFrame, *partition_by: Column | str) -> None:
        """Append readings without scanning existing data. Rows that differ in `partition_by` go to separate files."""
        runs = self._runs()
        delivery_hash = xxhash64(
            struct(*partition_by, *map(isnull, partition_by))
        ).alias("delivery")
        df = readings.select(*StructType.fromDDL(self.schema).names, delivery_hash)
        # Avoid a shuffle by deferring clustering to `compact`.
        with fanning_out(self.spark):
            run = self._write(task_commit_writer(df, "delivery"))
        self._current.replace([*runs, run])

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Rewrite the table into files clustered by counter and timestamp, using a single shuffle.

        Each file has at most `rows_per_file` rows, and the file count is less than twice the minimum required.
        """
        if rows_per_file < 1:
            raise ValueError("A file must be able to hold a row.")
        runs = self._runs()
        if not (n_rows := self._n_rows(runs)):
            return
        n_files = -(-n_rows // rows_per_file)
        n_partitions = min(
            n_files,
            max(n_files // _FILES_PER_TASK, self.spark.sparkContext.defaultParallelism),
        )
        writer = task_commit_writer(cluster_readings(self._scan(runs), n_partitions))
        with limit_split_size(self.spark):
            run = self._write(writer.option("maxRecordsPerFile", rows_per_file))
        if (n_written := self._n_rows([run])) != n_rows:
            raise RuntimeError(
                f"{self.path} lists {n_rows} rows, but {n_written} were found. It is left as it was."
            )
        self._current.replace([run])

    def readings(self, ids: DataFrame | None = None) -> DataFrame:
        """Return readings for the counters in `ids` (all by default), skipping files that cannot contain them."""
        runs = self._runs()
        if ids is None:
            return self._scan(runs)
        return self._ranges.load(self._ranges.of(runs), ids, lambda: self._scan(runs))

    def files(self) -> DataFrame:
        """Return each active data `file` with its `n_rows`, `lowest_id` and `highest_id`."""
        return self._ranges.of(self._runs())

    def _runs(self) -> list[str]:
        return self._current.read(default=[])

    def _n_rows(self, runs: list[str]) -> int:
        return self._ranges.of(runs).agg(zeroifnull(F.sum("n_rows"))).first()[0]

    def _scan(self, runs: list[str]) -> DataFrame:
        run_paths = [f"{self.path}/run={run}" for run in runs]
        return read_partitioned(
            self.spark, run_paths, self.schema, recursiveFileLookup=True
        )

    def _write(self, writer: DataFrameWriter) -> str:
        run = uuid.uuid4().hex
        writer.parquet(f"{self.path}/run={run}")
        self._ranges.record(run)
        return run
