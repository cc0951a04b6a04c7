"""Cluster data files by counter and prune them using min/max id statistics."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    concat,
    count,
    desc,
    lit,
    replace,
    spark_partition_id,
    substring_index,
    url_decode,
)

from counterflow.operators.joins import Lookup
from counterflow.operators.ordering import with_preceding_aggregates
from counterflow.sinks import small_files
from counterflow.sinks.tables import collect_read_paths, read_partitioned
from counterflow.workspace import staged

ROWS_PER_FILE = 500_000
FILE_SCHEMA = "file string, n_rows bigint, lowest_id bigint, highest_id bigint"

# Below this row count, Spark takes longer to open a file than to read it.
_SMALL_FILE_ROWS = 10_000


def cluster_readings(
    readings: DataFrame, n_partitions: int, *leading_columns: str
) -> DataFrame:
    """Range-partition and sort readings by `leading_columns`, counter and timestamp, with null timestamps last."""
    sort_keys = [*leading_columns, "station_id", asc_nulls_last("ts")]
    # Salt with the source partition id so that a skewed (counter, timestamp) key can be split across partitions.
    partitioned = readings.withColumn(
        "_origin", spark_partition_id()
    ).repartitionByRange(n_partitions, *sort_keys, "_origin")
    return partitioned.drop("_origin").sortWithinPartitions(*sort_keys)


def prune_files_by_id(files: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the `files` whose counter id range contains at least one of `ids`.

    Sorts ids and range upper bounds together, then compares each file's nearest preceding id with its lower bound.
    """
    upper_bounds = files.withColumn("at", col("highest_id"))
    events = upper_bounds.unionByName(
        ids.select("station_id", col("station_id").alias("at")),
        allowMissingColumns=True,
    )
    with_nearest_id = with_preceding_aggregates(
        events,
        ["at", asc_nulls_first("file")],
        maxima={"nearest_id": col("station_id")},
    )
    return with_nearest_id.filter(col("nearest_id") >= col("lowest_id")).select(
        *files.columns
    )


def with_scan_costs(files: DataFrame, counters: DataFrame) -> DataFrame:
    """Add the scan cost of loading each counter as `n_files` and `rows_to_read`. `counters` must be distinct."""

    def build_events(bound_column: str, sign: int) -> DataFrame:
        return files.select(
            col(bound_column).alias("station_id"),
            lit(sign).alias("_sign"),
            col("n_rows").alias("_rows"),
        )

    events = counters.withColumns({"_sign": lit(0), "_rows": lit(0)})
    events = events.unionByName(
        build_events("lowest_id", 1).union(build_events("highest_id", -1)),
        allowMissingColumns=True,
    )
    cost_deltas = {"n_files": col("_sign"), "rows_to_read": col("_sign") * col("_rows")}
    running_totals = with_preceding_aggregates(
        events, ["station_id", desc("_sign")], sums=cost_deltas
    )
    return running_totals.filter(col("_sign") == 0).drop("_sign", "_rows")


class FileRangeIndex:
    """Index of the row count and min/max counter id of each Parquet file under `<path>/run=<id>`.

    Statistics are stored in `<path>/files/<id>`, so reads can be planned without opening or listing data files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def record(self, run: str) -> DataFrame:
        """Compute, store and return the file statistics of a newly written run."""
        encoded_path = substring_index("_metadata.file_path", f"/run={run}/", -1)
        relative_path = concat(
            lit(f"run={run}/"), url_decode(replace("encoded", lit("+"), lit("%2B")))
        )
        file_stats = (
            self._scan([f"{self.path}/run={run}"])
            .groupBy(encoded_path.alias("encoded"))
            .agg(
                count("*").alias("n_rows"),
                F.min("station_id").alias("lowest_id"),
                F.max("station_id").alias("highest_id"),
            )
        )
        file_stats.withColumn("file", relative_path).drop("encoded").write.parquet(
            f"{self.path}/files/{run}"
        )
        return self.of([run])

    def record_measured(self, run: str, file_stats: DataFrame) -> DataFrame:
        """Like `record`, but for `file_stats` collected at write time, with paths relative to the run directory."""
        file_stats.withColumn("file", concat(lit(f"run={run}/"), "file")).write.parquet(
            f"{self.path}/files/{run}"
        )
        return self.of([run])

    def of(self, runs: Iterable[str]) -> DataFrame:
        """Return the statistics of each `file` in `runs`, with paths relative to the table root."""
        return read_partitioned(
            self.spark, [f"{self.path}/files/{run}" for run in runs], FILE_SCHEMA
        )

    def load(
        self, files: DataFrame, ids: DataFrame, everything: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the rows of the counters in `ids`, skipping any `files` that cannot contain them.

        Large numbers of small files are read eagerly and the matching rows staged. Otherwise, if there are too many
        paths to collect, the same rows are read from `everything`, a full table scan.
        """
        ids = staged(ids.select("station_id"))
        candidate_files = staged(prune_files_by_id(files, ids))
        id_lookup = Lookup(ids)

        def filter_by_ids(df: DataFrame) -> DataFrame:
            return id_lookup.join(df, ["station_id"], "left_semi").select(*df.columns)

        n_files, n_rows = candidate_files.agg(count("*"), F.sum("n_rows")).first()
        has_many_small_files = (
            n_files > small_files.MANY_FILES and n_rows < n_files * _SMALL_FILE_ROWS
        )
        if has_many_small_files and small_files.is_arrow_accessible(
            self.spark, self.path
        ):
            df = small_files.read_files(
                candidate_files.select("file"), self.path, self.schema, n_files
            )
            # Without a broadcast, the lookup join scans its input twice, so stage the input first.
            return (
                staged(filter_by_ids(df))
                if id_lookup.fits
                else filter_by_ids(staged(df))
            )
        paths = collect_read_paths(self.path, candidate_files.select("file"))
        return filter_by_ids(everything() if paths is None else self._scan(paths))

    def _scan(self, paths: list[str]) -> DataFrame:
        return read_partitioned(
            self.spark, paths, self.schema, recursiveFileLookup=True
        )
