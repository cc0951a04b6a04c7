"""Tables partitioned by counter or source, with potentially millions of partitions."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, replace

from counterflow.operators.joins import lookup_join
from counterflow.sinks import small_files
from counterflow.sinks.tables import (
    StoredTable,
    task_commit_writer,
    collect_read_paths,
    read_partitioned,
    unpartitioned,
)
from counterflow.workspace import staged

_MAX_CATALOG_COMMITS = 16


class FolderTable:
    """A table partitioned by a key column, where each partition is replaced as a whole.

        <path>/run=<id>_<number of keys>/<key>=<value>/part-*
        <path>/catalog/

    Tasks write and commit partitions under a new run. A single commit to the catalog, which maps each key to its
    current run, then makes them visible. Partitions are never moved or deleted, and a failed run has no effect.
    `entry_schema` starts with the key column, optionally followed by metadata columns to store in the catalog.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, entry_schema: str, **options
    ):
        key_field = entry_schema.split(",")[0]
        self.spark = spark
        self.path = path
        self.key = key_field.split()[0]
        self.options = options
        self.schema = f"{schema}, run string, {key_field}"
        self.catalog = StoredTable(
            spark,
            f"{path}/catalog",
            f"run string, {entry_schema}",
            unpartitioned(),
            [self.key],
        )

    def new_run(self, n_keys: int) -> str:
        return f"{uuid.uuid4().hex}_{n_keys}"

    def run_path(self, run: str) -> str:
        return f"{self.path}/run={run}"

    def folder(self) -> Column:
        """Return the table-relative partition path for a row's `run` and key. Keys must be numeric or `path_safe`."""
        escaped_key = replace(col(self.key).cast("string"), lit("%"), lit("%25"))
        return concat(lit("run="), "run", lit(f"/{self.key}="), escaped_key)

    def write(
        self,
        df: DataFrame,
        run: str,
        rows_per_file: int = small_files.MAX_ROWS_PER_FILE,
    ) -> None:
        """Write `df`, already sorted by key within partitions, to a new run that stays invisible until committed."""
        if self.suits_arrow({run: _parse_key_count(run)}):
            small_files.write_partition_folders(
                df, self.run_path(run), self.key, rows_per_file
            )
        else:
            writer = task_commit_writer(df, self.key).format("parquet")
            writer.save(
                self.run_path(run), **self.options, maxRecordsPerFile=rows_per_file
            )

    def suits_arrow(self, partition_counts: dict[str, int]) -> bool:
        """Return whether to use Arrow (`small_files`) instead of Spark I/O, given the partition count of each run."""
        has_many_partitions = sum(partition_counts.values()) > small_files.MANY_FILES
        all_parquet = all(
            self._format_of(self.run_path(run)) == "parquet" for run in partition_counts
        )
        return (
            has_many_partitions
            and all_parquet
            and small_files.is_arrow_accessible(self.spark, self.path)
        )

    def files(self, entries: DataFrame, n_entries: int) -> DataFrame:
        """List the partitions of `entries` on the executors, returning each data file's `run`, key and `file`."""
        partitions = entries.select("run", self.key, self.folder().alias("place"))
        return small_files.list_folders(partitions, self.path, n_entries)

    def commit(self, entries: DataFrame) -> None:
        """Atomically upsert `entries` into the catalog. A key with a null `run` has no rows."""
        self.catalog.append(entries)
        self.catalog.compact(_MAX_CATALOG_COMMITS)

    def read(self, entries: DataFrame | None = None, once: bool = False) -> DataFrame:
        """Read the rows for distinct catalog `entries`, defaulting to all current entries.

        Only the requested partitions are listed, unless they make up most of a run, which tasks then list in full.
        Large numbers of partitions are read eagerly and staged, so downstream steps do not reopen every file.
        Set `once` to skip staging when the result is scanned only once, such as for an aggregation.
        """
        partitions = (
            (self.catalog.read() if entries is None else entries)
            .select("run", self.key)
            .dropna()
        )
        partition_counts = dict(partitions.groupBy("run").count().collect())
        if self.suits_arrow(partition_counts):
            n_partitions = sum(partition_counts.values())
            schema = self.scan([]).drop("run").schema.toDDL()
            files = self.files(partitions.distinct(), n_partitions)
            df = small_files.read_files(files, self.path, schema, n_partitions)
            return df if once else staged(df)
        paths = list(map(self.run_path, partition_counts))
        if sparse_runs := [
            run for run, n in partition_counts.items() if 2 * n <= _parse_key_count(run)
        ]:
            partition_paths = collect_read_paths(
                self.path,
                partitions.filter(col("run").isin(sparse_runs)).select(self.folder()),
            )
            if partition_paths is not None:
                paths = [
                    self.run_path(run)
                    for run in partition_counts
                    if run not in sparse_runs
                ] + partition_paths
        df = self.scan(paths)
        return (
            lookup_join(df, partitions, ["run", self.key], "left_semi")
            .select(*df.columns)
            .drop("run")
        )

    def superseded(self) -> DataFrame:
        """Return the table-relative `path` of every partition that the catalog no longer references."""
        historical_paths, current_paths = (
            df.select(self.folder().alias("path"))
            for df in (self.catalog.history(), self.catalog.read())
        )
        return historical_paths.subtract(current_paths).dropna()

    def scan(self, paths: list[str]) -> DataFrame:
        """Read all rows under `paths` with their `run`, bypassing the catalog."""
        return read_partitioned(
            self.spark, paths, self.schema, basePath=self.path, **self.options
        )

    def _format_of(self, folder: str) -> str:
        return self.options.get("format", "parquet")


def _parse_key_count(run: str) -> int:
    return int(run.rpartition("_")[2])
