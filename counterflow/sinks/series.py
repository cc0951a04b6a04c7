"""Incremental storage for time series of bike totals. Each run writes only new or changed series."""

from collections.abc import Callable
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit, when

from counterflow.functions.checksums import checksum, checksum_row_count
from counterflow.functions.counts import bike_total
from counterflow.operators.joins import lookup_join
from counterflow.operators.sizing import num_partitions_by_rows, num_partitions_by_size
from counterflow.sinks.folders import FolderTable
from counterflow.sinks.tables import read_partitioned
from counterflow.sinks.writing import limit_split_size
from counterflow.storage import VersionedPointer, StoragePath
from counterflow.workspace import staged

SERIES_FORMATS = {
    "parquet": {"format": "parquet"},
    "csv": {"format": "csv", "header": True},
}
SERIES_SCHEMA = "ts timestamp_ntz, total double, written_in_run int"

UNCHANGED = "unchanged"
RESUMED = "resumed"
WRITTEN = "written"


def point() -> list[Column]:
    """Return the columns that project a reading to a series point."""
    return [col("ts"), bike_total().alias("total")]


class SeriesFolders(FolderTable):
    """A folder table that prefixes run names with the file format, so series stay readable after a format change."""

    def __init__(self, spark: SparkSession, path: str, series_format: str):
        entry_schema = "station_id bigint, checksum string"
        super().__init__(
            spark, path, SERIES_SCHEMA, entry_schema, **SERIES_FORMATS[series_format]
        )
        self.series_format = series_format

    def new_run(self, n_keys: int) -> str:
        return f"{self.series_format}_{super().new_run(n_keys)}"

    def scan(self, folders: list[str]) -> DataFrame:
        dfs = [
            read_partitioned(
                self.spark,
                list(paths),
                self.schema,
                basePath=self.path,
                **SERIES_FORMATS[series_format],
            )
            for series_format, paths in groupby(
                sorted(folders, key=self._format_of), self._format_of
            )
        ]
        return reduce(DataFrame.unionByName, dfs) if dfs else super().scan([])

    def _format_of(self, folder: str) -> str:
        """Parse the file format from the run name, falling back to the table's format."""
        prefix = folder.removeprefix(self.run_path("")).partition("_")[0]
        return prefix if prefix in SERIES_FORMATS else self.series_format


class SeriesTable:
    """Stores one folder of time-ordered points per counter, with a catalog of their checksums.

    A run is marked unfinished before its first task starts, and each task commits its own files on completion.
    After a crash, those files act as a checkpoint: the next run reuses every folder whose points match the
    expected checksum. A series that is missing a file, or was built from different readings, fails this check
    and is rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, series_format: str = "parquet"):
        self.spark = spark
        self.series_format = series_format
        self.folders = SeriesFolders(spark, path, series_format)
        self._unfinished = VersionedPointer(spark, f"{path}/unfinished/{series_format}")

    def update(
        self, readings: DataFrame, run_no: int = 1, force: bool = False
    ) -> DataFrame:
        """Replace the series of the counters in `readings`, leaving other counters' files untouched.

        Returns each counter's `first_row_no` and `outcome`: `unchanged`, `resumed` from a failed run, or `written`.
        With `force`, every series in `readings` is written.
        """

        def load(ids: DataFrame | None) -> DataFrame:
            return (
                readings
                if ids is None
                else lookup_join(readings, ids, ["station_id"], "left_semi")
            )

        agg_exprs = checksum(*point()).alias("checksum"), F.min("row_no").alias(
            "first_row_no"
        )
        return self.update_on_demand(
            readings.groupBy("station_id").agg(*agg_exprs), load, run_no, force
        )

    def update_on_demand(
        self,
        expected: DataFrame,
        load: Callable[[DataFrame | None], DataFrame],
        run_no: int = 1,
        force: bool = False,
    ) -> DataFrame:
        """Like `update`, but take each counter's precomputed `first_row_no` and series `checksum` from `expected`.

        `load` returns the readings to write. It is called with only the ids whose series need writing, or with
        `None` if all of them do. It is not called if there is nothing to write.
        """
        unfinished_runs = self._unfinished.read(default=[])
        plan = staged(self._plan(expected, [] if force else unfinished_runs, force))
        counts = (
            plan.groupBy("outcome")
            .agg(count("*"), F.sum(checksum_row_count("checksum")))
            .collect()
        )
        n_series = {outcome: n for outcome, n, _ in counts}
        n_points = {outcome: n for outcome, _, n in counts}
        run = self.folders.new_run(n_series.get(WRITTEN, 0))
        if WRITTEN in n_series:
            ids_to_write = (
                plan.filter(col("outcome") == WRITTEN).select("station_id")
                if len(n_series) > 1
                else None
            )
            points = load(ids_to_write).select("station_id", *point(), "row_no")
            unfinished_runs.append(run)
            self._unfinished.replace(unfinished_runs)
            with limit_split_size(self.spark):
                self.folders.write(
                    _partition_for_write(points, run_no, n_points[WRITTEN]), run
                )
        if n_series.keys() - {UNCHANGED}:
            self.folders.commit(
                plan.filter(col("outcome") != UNCHANGED).fillna({"run": run})
            )
        if unfinished_runs:
            self._unfinished.replace([])
        return plan.select("station_id", "first_row_no", "outcome")

    def read(self, ids: DataFrame | None = None, once: bool = False) -> DataFrame:
        """Read the points of the counters in `ids` (default: all). See `FolderTable.read` for `once`."""
        entries = self.folders.catalog.read()
        selected = (
            entries
            if ids is None
            else lookup_join(entries, ids, ["station_id"], "left_semi")
        )
        return self.folders.read(selected, once)

    def _plan(
        self, expected: DataFrame, failed_runs: list[str], force: bool
    ) -> DataFrame:
        """Add each expected series' `outcome` and the `run` that already stores it, if any, preferring the catalog."""
        join_keys = ["station_id", "checksum"]
        is_reusable = lit(not force) & col("run").startswith(f"{self.series_format}_")
        current = (
            self.folders.catalog.read()
            .filter(is_reusable)
            .withColumn("outcome", lit(UNCHANGED))
        )
        run_paths = [
            path
            for path in map(self.folders.run_path, failed_runs)
            if StoragePath(self.spark, path).exists()
        ]
        checksum_col = checksum("ts", "total").alias("checksum")
        uncommitted = (
            self.folders.scan(run_paths).groupBy("run", "station_id").agg(checksum_col)
        )
        resumable = uncommitted.groupBy(*join_keys).agg(
            F.min("run").alias("failed_run")
        )
        outcome = coalesce(
            "outcome", when(col("failed_run").isNotNull(), RESUMED).otherwise(WRITTEN)
        )
        joined = expected.join(current, join_keys, "left").join(
            resumable, join_keys, "left"
        )
        return joined.withColumns(
            {"outcome": outcome, "run": coalesce("run", "failed_run")}
        )


def _partition_for_write(
    points: DataFrame, run_no: int, n_points: int | None
) -> DataFrame:
    """Range-partition and sort by counter and time, so a skewed counter is split across consecutive files."""
    sort_cols = ["station_id", asc_nulls_last("ts"), "total"]
    return (
        points.repartitionByRange(
            max(
                num_partitions_by_size(points), num_partitions_by_rows(points, n_points)
            ),
            *sort_cols,
            "row_no",
        )
        .select("station_id", "ts", "total", lit(run_no).alias("written_in_run"))
        .sortWithinPartitions(*sort_cols)
    )
