"""Typed readings partitioned by source, with one current version per source and a ledger of all sources."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from counterflow.functions.checksums import PARTIAL_CHECKSUM_TYPE, partial_checksum
from counterflow.functions.counts import READING_COLUMNS, READING_SCHEMA
from counterflow.functions.text import path_safe
from counterflow.operators.joins import lookup_join
from counterflow.operators.sizing import num_partitions_by_rows, num_partitions_by_size
from counterflow.sinks import small_files
from counterflow.sinks.clustering import ROWS_PER_FILE, FileRangeIndex, cluster_readings
from counterflow.sinks.folders import FolderTable
from counterflow.sinks.series import point
from counterflow.sinks.tables import read_partitioned
from counterflow.sinks.writing import limit_split_size
from counterflow.workspace import staged

# Fetch outcomes: a new version, no change, a failure with a stored version to fall back on, or a failure without one.
LOADED = "loaded"
UNCHANGED = "unchanged"
STALE = "stale"
MISSING = "missing"

_VERSION_COLUMNS = ("tier", "url", "time_format", "response_id", "digest", "stamp")
_LEDGER_SCHEMA = (
    "folder string, source_name string, tier string, url string, time_format string, response_id bigint, "
    "digest string, stamp string, n_rows bigint, loaded_at timestamp, outcome string, fault string, n_failures int, "
    "fetched_at timestamp, rejected struct<digest string, time_format string, fault string>"
)
_ROW_SCHEMA = (
    f"source_name string, response_id bigint, line_no bigint, {READING_SCHEMA}"
)
_ROW_COLUMNS = ("source_name", "response_id", "line_no", *READING_COLUMNS)
_HOLDING_SCHEMA = (
    "run string, source_name string, response_id bigint, station_id bigint, line_no bigint, "
    f"points {PARTIAL_CHECKSUM_TYPE}"
)


class SourceStore:
    """A table with one folder per `source_name`, whose files are sorted by counter and time.

    The folder catalog also serves as the ledger, so readings and their metadata are committed atomically. Even
    after a crash, the ledger never references a missing version.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.path = path
        self.rows_per_file = rows_per_file
        self._folders = FolderTable(spark, path, _ROW_SCHEMA, _LEDGER_SCHEMA)
        self._ranges = FileRangeIndex(spark, path, _ROW_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return one row per source that has ever been fetched.

        `tier`, `url`, `time_format`, `response_id` and `digest` describe the last accepted response (null if none),
        stored as `n_rows` readings at `loaded_at`. `fetched_at`, `outcome` and `fault` (if any) describe the latest
        fetch. `n_failures` counts consecutive failures, and `rejected` describes the latest of those whose content
        was read but failed validation. `stamp` identifies the accepted response without reading its content: it is
        either an ETag or a fingerprint of file names, sizes and timestamps.
        """
        return self._folders.catalog.read().drop("run", "folder")

    def readings(self, ids: DataFrame | None = None, once: bool = False) -> DataFrame:
        """Return the readings of the counters in `ids` (default: all), skipping files that cannot contain them.

        For a single pass over all readings, set `once` to skip making a compacted copy of many small files.
        """
        if ids is None:
            return self._folders.read(once=once).drop("folder")
        return self._ranges.load(self.files(), ids, self.readings)

    def holdings(self) -> DataFrame:
        """Return a summary per counter and count file of the stored sources, without opening any data file.

        Each row has `source_name`, `response_id`, `station_id`, the first `line_no` and the partial checksum of its
        `points`. This is enough to check whether a published series is up to date.
        """
        entries, runs = self._current()
        summaries = read_partitioned(
            self.spark, list(map(self._holdings_path, runs)), _HOLDING_SCHEMA
        )
        join_keys = ["run", "source_name"]
        return lookup_join(
            summaries, entries.select(*join_keys), join_keys, "left_semi"
        ).drop("run")

    def files(self) -> DataFrame:
        """Return every current data `file` with its `n_rows`, `lowest_id` and `highest_id`."""
        entries, runs = self._current()
        file_stats = self._ranges.of(runs).withColumn(
            "place", substring_index("file", "/", 2)
        )
        current_folders = entries.select(self._folders.folder().alias("place"))
        return lookup_join(file_stats, current_folders, ["place"], "left_semi").drop(
            "place"
        )

    def reclaimable(self) -> DataFrame:
        """Return the `path` of each superseded source version. The store no longer needs but never deletes them."""
        return self._folders.superseded().select(
            concat(lit(f"{self.path}/"), "path").alias("path")
        )

    def record(self, fetches: DataFrame, readings: DataFrame) -> DataFrame:
        """Upsert one fetch per `source_name` into the ledger and return the new entries.

        Each fetch describes its request and response using the ledger's columns. It is accepted if `fault` is null.
        If `is_new` is also true, the source's rows in `readings` replace the stored ones, even if there are none.
        """

        def load(sources: DataFrame) -> DataFrame:
            return lookup_join(readings.select(*_ROW_COLUMNS), sources, ["source_name"])

        return self.record_on_demand(fetches, load, num_partitions_by_size(readings))

    def record_on_demand(
        self, fetches: DataFrame, load: Callable[[DataFrame], DataFrame], n_tasks: int
    ) -> DataFrame:
        """Like `record`, for callers that already need to join the readings to their sources.

        `load` receives the `source_name` and `folder` of the sources to replace and returns only their readings, with
        both columns. It is not called if there are none to replace. Runs with few sources use `n_tasks` write tasks.
        """
        is_loaded = col("fault").isNull() & col("is_new")
        fetches = staged(
            fetches.withColumns(
                {"folder": path_safe("source_name"), "is_loaded": is_loaded}
            )
        )
        loaded = fetches.filter("is_loaded").select("source_name", "folder")
        n_loaded = loaded.count()
        run = self._folders.new_run(n_loaded)
        files = self._ranges.of([])
        if n_loaded:
            files = self._write(
                load(loaded).select(*_ROW_COLUMNS, "folder"), run, n_loaded, n_tasks
            )
        entries = staged(self._entries(fetches.withColumn("run", lit(run)), files))
        self._folders.commit(entries)
        return entries.drop("run", "folder")

    def _current(self) -> tuple[DataFrame, list[str]]:
        """Return the catalog entries of non-empty sources and the runs that wrote them."""
        entries = self._folders.catalog.read().dropna(subset="run")
        return entries, [run for (run,) in entries.select("run").distinct().collect()]

    def _holdings_path(self, run: str) -> str:
        return f"{self.path}/holdings/{run}"

    def _write(
        self, df: DataFrame, run: str, n_sources: int, n_tasks: int
    ) -> DataFrame:
        """Write a run's rows and per-counter summaries, and return the range statistics of its files."""
        if not self._folders.suits_arrow({run: n_sources}):
            self._folders.write(
                cluster_readings(df, n_tasks, "folder"), run, self.rows_per_file
            )
            self._record_holdings(
                self._folders.scan([self._folders.run_path(run)]), run
            )
            return self._ranges.record(run)
        # Stage the rows: rereading a few large files is much faster than rereading one file per source.
        df = staged(df)
        clustered = cluster_readings(df, num_partitions_by_rows(df), "folder")
        path = self._folders.run_path(run)
        with limit_split_size(self.spark):
            files = small_files.write_with_range_stats(
                clustered, path, "folder", self.rows_per_file, "station_id"
            )
        self._record_holdings(df.withColumn("run", lit(run)), run)
        return self._ranges.record_measured(run, files)

    def _record_holdings(self, readings: DataFrame, run: str) -> None:
        agg_exprs = F.min("line_no").alias("line_no"), partial_checksum(*point()).alias(
            "points"
        )
        summaries = readings.groupBy(
            "run", "source_name", "response_id", "station_id"
        ).agg(*agg_exprs)
        summaries.write.parquet(self._holdings_path(run))

    def _entries(self, fetches: DataFrame, files: DataFrame) -> DataFrame:
        counts = files.groupBy(substring_index("file", "/", 2).alias("place")).agg(
            F.sum("n_rows").alias("n_rows")
        )
        prev_entries = self._folders.catalog.read().select(
            "folder", struct("*").alias("held")
        )
        now = lit(datetime.now(timezone.utc))
        prev = col("held")
        is_accepted = col("fault").isNull()
        is_loaded = col("is_loaded")
        load_cols = {
            "run": when(col("n_rows") > 0, col("run")),
            "n_rows": col("n_rows"),
            "loaded_at": now,
        }
        outcome = (
            when(is_loaded, LOADED)
            .when(is_accepted, UNCHANGED)
            .when(prev.loaded_at.isNotNull(), STALE)
        )
        rejected = when(
            col("digest").isNotNull(), struct("digest", "time_format", "fault")
        )
        return (
            fetches.withColumn("place", self._folders.folder())
            .join(counts, "place", "left")
            .join(prev_entries, "folder", "left")
            .select(
                "folder",
                "source_name",
                *(
                    when(is_accepted, col(name)).otherwise(prev[name]).alias(name)
                    for name in _VERSION_COLUMNS
                ),
                *(
                    when(is_loaded, expr).otherwise(prev[name]).alias(name)
                    for name, expr in load_cols.items()
                ),
                outcome.otherwise(MISSING).alias("outcome"),
                "fault",
                when(is_accepted, 0)
                .otherwise(zeroifnull(prev.n_failures) + 1)
                .alias("n_failures"),
                now.alias("fetched_at"),
                when(~is_accepted, rejected.otherwise(prev.rejected)).alias("rejected"),
            )
            .fillna({"n_rows": 0})
        )
