"""Report output: one time-ordered series per counter, plus an index of those series.

    <output>/<prefix>/series/run=<id>/station_id=<id>/part-*.parquet   (or .csv)
    <output>/<prefix>/index/edition=<id>/part-*.json                   (each entry has the `path` of its series)
    <output>/<prefix>/index/current/<number>.json                      (the latest points to the published edition)
    <output>/<prefix>/notices/part-*.json                              (what was skipped)
    <output>/indexes/run=<id>/report=<prefix>/part-*.txt               (JSON lines, for reports that share series)

Files are never overwritten. A new edition is published by writing one small pointer file after all its data is
complete, so readers that follow the index always see a complete report. Part files are numbered in sort order.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    regexp_extract,
    struct,
    to_json,
)

from counterflow.functions.labels import DEFAULT_PREFIX, PAGE_TITLE, station_labels
from counterflow.functions.text import path_safe
from counterflow.operators.joins import lookup_join
from counterflow.operators.sizing import num_partitions_by_size
from counterflow.sinks.folders import FolderTable
from counterflow.sinks.series import SeriesTable
from counterflow.sinks.tables import read_partitioned
from counterflow.storage import VersionedPointer

INDEX_SCHEMA = (
    "position bigint, station_id bigint, page_title string, label string, chart_title string, "
    "description string, file_name string, object_key string, path string"
)


class ReportFolder:
    """Reads and writes a report under any Hadoop path, such as `s3a://bucket/site`."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        prefix: str = DEFAULT_PREFIX,
        page_title: str = PAGE_TITLE,
        series_format: str = "parquet",
    ):
        self.spark = spark
        self.prefix = prefix
        self.page_title = page_title
        self.folder = f"{output_dir}/{prefix}"
        self.series_table = SeriesTable(spark, f"{self.folder}/series", series_format)
        self._edition = VersionedPointer(spark, f"{self.folder}/index/current")
        self._shared = FolderTable(
            spark,
            f"{output_dir}/indexes",
            "line string",
            "report string",
            format="text",
        )

    def write_series(
        self, readings: DataFrame, run_no: int = 1, force: bool = False
    ) -> DataFrame:
        """Write the series of the counters in `readings` without updating the index. See `SeriesTable.update`."""
        return self.series_table.update(readings, run_no, force)

    def write_index(self, counters: DataFrame) -> None:
        """Atomically replace the index with one entry per `position` and `station_id`, even if `counters` is empty.

        Each entry's series `path` is relative to the report folder, or null if no series has been stored.
        """
        edition = f"index/edition={uuid.uuid4().hex}"
        self._edition.read()
        entries = (
            self._with_paths(counters)
            .orderBy("position")
            .select(*self.entry_columns(lit(self.prefix)))
        )
        entries.write.json(f"{self.folder}/{edition}")
        self._edition.replace(edition)

    def restore_index(self, version: int) -> None:
        """Republish the edition with the given 1-based `version`. Its series paths are still valid."""
        edition = self._edition.earlier(version)
        self._edition.read()
        self._edition.replace(edition)

    def write_shared_indexes(self, counters: DataFrame, prefixes: DataFrame) -> None:
        """Atomically replace the indexes of all the distinct `prefixes` with their entries in `counters`."""
        entry_json = to_json(
            struct("report_prefix", *self.entry_columns(col("report_prefix")))
        )
        entries = self._with_paths(counters).select(
            "report_prefix", "position", entry_json.alias("line")
        )
        # An empty index is a file with a blank line, which JSON readers skip.
        empty_df = prefixes.join(
            counters.filter(col("position") == 1), "report_prefix", "left_anti"
        )
        report = path_safe("report_prefix").alias("report")
        run = self._shared.new_run(prefixes.count())
        lines = (
            entries.unionByName(
                empty_df.select(
                    "report_prefix", lit(0).alias("position"), lit("").alias("line")
                )
            )
            .select(report, "position", "line")
            .repartitionByRange(num_partitions_by_size(counters), "report", "position")
            .sortWithinPartitions("report", "position")
        )
        self._shared.write(lines.drop("position"), run)
        self._shared.commit(prefixes.select(report, lit(run).alias("run")))

    def series(self, ids: DataFrame | None = None, once: bool = False) -> DataFrame:
        """Read the latest stored series for the counters in `ids` (default: all), whether or not they are indexed.

        Large numbers of series are first compacted into a few files. Set `once` to skip this for a single-pass read.
        """
        return self.series_table.read(ids, once)

    def indexed_series(
        self, entries: DataFrame | None = None, once: bool = False
    ) -> DataFrame:
        """Like `series`, but read the series referenced by index `entries` (default: the published index)."""
        entries = self.index() if entries is None else entries
        run = regexp_extract("path", r"run=(\w+)/", 1)
        return self.series_table.folders.read(entries.withColumn("run", run), once)

    def index(self) -> DataFrame:
        """Return a snapshot of the published index, empty if there is none. Later editions do not affect it."""
        edition = self._edition.read()
        return self._entries([f"{self.folder}/{edition}"] if edition else [])

    def shared_indexes(self) -> DataFrame:
        """Return the index entries of all reports that share the series, with their `report_prefix`."""
        entry = from_json("line", f"report_prefix string, {INDEX_SCHEMA}").alias(
            "entry"
        )
        return (
            self._shared.read()
            .filter(col("line") != "")
            .select(entry)
            .select("entry.*")
        )

    def reclaimable(self, n_editions: int) -> DataFrame:
        """Return the `path` of each superseded series not referenced by the last `n_editions` or a shared index.

        Call this only between runs, following a successful one. Deleting the paths is left to the storage owner.
        """
        if n_editions < 1:
            raise ValueError("The published edition must stay.")
        self._edition.read()
        retained = {
            self._edition.earlier(version)
            for version in range(self._edition.number, 0, -1)[:n_editions]
        }
        entries = self._entries([f"{self.folder}/{edition}" for edition in retained])
        referenced = entries.select("path").union(self.shared_indexes().select("path"))
        superseded = self.series_table.folders.superseded().select(
            concat(lit("series/"), "path").alias("path")
        )
        return superseded.subtract(referenced).select(
            concat(lit(f"{self.folder}/"), "path").alias("path")
        )

    def entry_columns(self, prefix: Column) -> list[Column | str]:
        """Build the columns of an index entry from its `position`, `station_id` and `path`."""
        labels = (
            label.alias(name)
            for name, label in station_labels("station_id", prefix).items()
        )
        return [
            "position",
            "station_id",
            lit(self.page_title).alias("page_title"),
            *labels,
            "path",
        ]

    def _entries(self, edition_paths: list[str]) -> DataFrame:
        return read_partitioned(self.spark, edition_paths, INDEX_SCHEMA, format="json")

    def _with_paths(self, counters: DataFrame) -> DataFrame:
        folders = self.series_table.folders
        paths = folders.catalog.read().select(
            "station_id", concat(lit("series/"), folders.folder()).alias("path")
        )
        return lookup_join(counters, paths, ["station_id"], "left")
