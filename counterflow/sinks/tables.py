"""Incrementally updated Parquet tables. Each table supports a single writer at a time."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    dayofmonth,
    lit,
    substring_index,
    year,
    zeroifnull,
)
from pyspark.sql.types import StructType

from counterflow.operators.joins import Lookup, with_bloom_filter_flag
from counterflow.operators.ordering import latest_per_key
from counterflow.operators.sizing import num_partitions_by_rows
from counterflow.session import temporary_settings
from counterflow.sinks.writing import limit_split_size
from counterflow.storage import VersionedPointer, SnapshotStore
from counterflow.workspace import staged

# Spark checks each explicit input path on the driver, whereas folder contents are listed on the executors.
MOST_NAMED_PATHS = 50_000


def write_and_read_snapshot(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` as the latest snapshot of the `SnapshotStore` called `name` in a job's folder, and read it back."""
    with SnapshotStore(df.sparkSession, f"{folder}/{name}").replacing() as path:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_partitioned(
    spark: SparkSession, path: str | list[str] | None, schema: str, **options
) -> DataFrame:
    """Read a table with many partitions, running partition discovery in one task per core rather than per folder."""
    if not path:
        return (
            spark.range(0)
            .select(lit(None).cast(StructType.fromDDL(schema)).alias("row"))
            .select("row.*")
            .limit(0)
        )
    n_tasks = str(spark.sparkContext.defaultParallelism)
    with temporary_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks}
    ):
        return spark.read.schema(schema).format("parquet").load(path, **options)


def collect_read_paths(folder: str, relative_paths: DataFrame) -> list[str] | None:
    """Collect `relative_paths` as full paths under `folder`, or return `None` if scanning their folders is cheaper."""
    paths = [
        f"{folder}/{path}"
        for (path,) in relative_paths.limit(MOST_NAMED_PATHS + 1).collect()
    ]
    return paths if len(paths) <= MOST_NAMED_PATHS else None


def task_commit_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer whose tasks commit their own files. Use it for new folders that are not read until complete."""
    return df.write.option(
        "mapreduce.fileoutputcommitter.algorithm.version", "2"
    ).partitionBy(*partition_cols)


@dataclass(frozen=True)
class Partitioning:
    """A partition spec made of bounded integer expressions derived from a table's columns.

    `value` is a row's partition value. Files are sorted by `detail`, so readers can skip most of a partition.
    Both increase monotonically with the `time` column, if there is one.
    """

    name: str
    value: Column
    detail: Column
    time: str | None = None


def partition_by_month(time_col: str) -> Partitioning:
    """Partition by month, e.g. `month=202603`, and sort by day. Rows with a null timestamp go to month 0."""
    month = zeroifnull(year(time_col) * 100 + F.month(time_col))
    return Partitioning(
        "month", month, month * 100 + zeroifnull(dayofmonth(time_col)), time_col
    )


def partition_by_day(time_col: str) -> Partitioning:
    """Partition by day, e.g. `day=20260331`."""
    return Partitioning("day", partition_by_month(time_col).detail, lit(0), time_col)


def unpartitioned() -> Partitioning:
    """Use a single partition, for tables without a time column."""
    return Partitioning("part", lit(0), lit(0))


class StoredTable:
    """A table updated only by adding files, so write cost scales with the change and a crash loses no data.

        <path>/data/commit=<number>-<id>/<partition>=<value>/part-*.parquet
        <path>/commits/<number>.json

    A commit is visible once its JSON manifest exists, listing the commits that make up each partition. If a `key` is
    set, it must determine the partition, and reads return the latest row per key. `compact` keeps those reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partitioning = partitioning
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        self._commits = VersionedPointer(spark, f"{path}/commits")

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later commits do not affect the result."""
        return self._current(self._layout())

    def history(self) -> DataFrame:
        """Return every row ever written, including superseded ones. The result may contain duplicates."""
        data_dir = f"{self.path}/data" if self._layout() else None
        return read_partitioned(
            self.spark, data_dir, self.schema, recursiveFileLookup=True
        )

    def matching(self, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Semi-join the table with `lookup_df` using the `on` columns, reading only the relevant partitions and days."""
        if not (manifest := self._layout()):
            return self._current(manifest)
        partitions = (
            lookup_df.select(self.partitioning.value, self.partitioning.detail)
            .distinct()
            .collect()
        )
        pruned = self._scan(
            {str(value): manifest.get(str(value), []) for value, _ in partitions}
        )
        candidates = pruned.filter(
            col("detail").isin([detail for _, detail in partitions])
        )
        keys = Lookup(lookup_df.select(*on))
        if (flagged := self._sifted(candidates, keys)) is not None:
            candidates = flagged.filter("may_match")
        return self._latest(keys.join(candidates, on, "left_semi"))

    def append(self, df: DataFrame) -> None:
        """Append rows without reading existing data. Each row supersedes any stored row with the same key."""
        self._commit(df, replacing=False)

    def append_new(self, df: DataFrame, on: Sequence[str]) -> None:
        """Append only the rows whose `on` values are not already stored. This is idempotent."""
        df = staged(df)
        self.append(df.join(self.matching(df, on), list(on), "left_anti"))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions for which `df` has rows."""
        self._commit(df, replacing=True)

    def replace_by_latest(
        self, df: DataFrame, key: Sequence[str], version: str, **extra: Column
    ) -> None:
        """Like `replace_partitions`, but deduplicate to the highest `version` per `key` and add the `extra` columns.

        A single shuffle into bounded time ranges serves both the deduplication and the output file layout.
        """
        range_cols = sorted(key, key=lambda name: name != self.partitioning.time)
        values = [name for name in self.columns if name not in (*key, *extra)]
        shuffled = df.repartitionByRange(num_partitions_by_rows(df), *range_cols)
        with limit_split_size(self.spark):
            self._commit(
                latest_per_key(shuffled, key, version, values).withColumns(extra),
                replacing=True,
                dealt=True,
            )

    def compact(self, max_commits: int = 1) -> None:
        """Rewrite partitions that have more than `max_commits` commits. Old files are retained for active readers."""
        if fragmented := {
            value: commits
            for value, commits in self._layout().items()
            if len(commits) > max_commits
        }:
            self.replace_partitions(self._current(fragmented))

    def _current(self, manifest: dict[str, list[str]]) -> DataFrame:
        """Merge on read. A partition's first commit is its base, which is only anti-joined with later commits' keys."""
        if not self.key or all(len(commits) == 1 for commits in manifest.values()):
            return self._scan(manifest).select(*self.columns)
        base = self._scan({value: commits[:1] for value, commits in manifest.items()})
        changes = self._scan(
            {value: commits[1:] for value, commits in manifest.items()}
        )
        keys = Lookup(changes.select(*self.key))
        if (flagged := self._sifted(base, keys)) is None:
            unchanged = keys.join(base, self.key, "left_anti")
        else:
            false_positives = keys.join(
                flagged.filter("may_match"), self.key, "left_anti"
            )
            unchanged = flagged.filter("NOT may_match").unionByName(false_positives)
        return unchanged.select(*self.columns).unionByName(self._latest(changes))

    def _sifted(self, df: DataFrame, keys: Lookup) -> DataFrame | None:
        """Add a Bloom filter `may_match` flag. Return `None` if the keys can be broadcast or lack the time column."""
        time_col = self.partitioning.time
        if keys.fits or time_col not in keys.rows.columns:
            return None
        return with_bloom_filter_flag(df, keys.rows, col(time_col).cast("date"))

    def _latest(self, df: DataFrame) -> DataFrame:
        values = [name for name in self.columns if name not in self.key]
        versioned = df.withColumn(
            "commit", substring_index("commit", "-", 1).cast("bigint")
        )
        return (
            latest_per_key(versioned, self.key, "commit", values) if self.key else df
        ).select(*self.columns)

    def _scan(self, manifest: dict[str, list[str]]) -> DataFrame:
        root = f"{self.path}/data"
        name = self.partitioning.name
        paths = [
            f"{root}/commit={commit}/{name}={value}"
            for value, commits in manifest.items()
            for commit in commits
        ]
        schema = f"{self.schema}, detail int, commit string, {name} int"
        return read_partitioned(self.spark, paths, schema, basePath=root)

    def _commit(self, df: DataFrame, replacing: bool, dealt: bool = False) -> None:
        manifest = self._layout()
        name = self.partitioning.name
        observation = Observation()
        commit = f"{self._commits.number + 1}-{uuid.uuid4().hex}"
        partition_exprs = {
            "detail": self.partitioning.detail,
            name: self.partitioning.value,
        }
        output_df = df.select(*self.columns).withColumns(partition_exprs)
        # Rebalancing gives each small partition one file and splits large partitions across tasks.
        sorted_df = (
            output_df if dealt else output_df.hint("rebalance", name)
        ).sortWithinPartitions(name, "detail")
        observed_df = sorted_df.observe(observation, collect_set(name).alias("values"))
        task_commit_writer(observed_df, name).parquet(
            f"{self.path}/data/commit={commit}"
        )
        if partition_values := observation.get["values"]:
            for value in map(str, partition_values):
                manifest[value] = (
                    [commit] if replacing else [*manifest.get(value, []), commit]
                )
            self._commits.replace(manifest)

    def _layout(self) -> dict[str, list[str]]:
        return self._commits.read(default={})
