"""Loading and incremental updates for the readings archive, its daily statistics and the register."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
)

from counterflow.functions.counts import COUNT_COLUMNS, READING_COLUMNS, READING_SCHEMA
from counterflow.operators.ordering import latest_per_key
from counterflow.sinks.tables import StoredTable, partition_by_month, unpartitioned
from counterflow.sinks.writing import fanning_out
from counterflow.storage import SnapshotStore
from counterflow.traffic.daily import daily_stats
from counterflow.traffic.series import with_total
from counterflow.traffic.totals import filter_timestamped_readings
from counterflow.workspace import staged

UNKNOWN_YEAR = "unknown"


def write_by_year(readings: DataFrame, folder: str) -> DataFrame:
    """Write all readings to a new snapshot of `<folder>/readings`, partitioned by year, and return it.

    Late-arriving rows are partitioned by event time, regardless of which yearly file they arrived in. The
    snapshot is committed only if its row count matches the input.
    """
    year = coalesce(F.year("ts").cast("string"), lit(UNKNOWN_YEAR))
    output_df = readings.select(*READING_COLUMNS, "file_name", year.alias("year_label"))
    with SnapshotStore(readings.sparkSession, f"{folder}/readings").replacing() as path:
        # No repartition is needed: there are few years, and most tasks read from only one of them.
        with fanning_out(readings.sparkSession):
            output_df.write.partitionBy("year_label").parquet(path)
        snapshot_df = readings.sparkSession.read.schema(output_df.schema).parquet(path)
        n_expected = readings.count()
        n_written = snapshot_df.count()
        if n_expected != n_written:
            raise RuntimeError(
                f"{path} holds {n_written} rows instead of {n_expected}."
            )
    return snapshot_df


class MergedTable:
    """A stored table with one row per key, where `merge_result` records the outcome of each row's last upsert."""

    def __init__(self, table: StoredTable, values: Sequence[str]):
        self.table = table
        self.key = table.key
        self.values = list(values)

    def load(self, df: DataFrame, version: str) -> None:
        """Load the table with the highest `version` of each key."""
        self.table.replace_by_latest(
            df.dropna(subset=self.key), self.key, version, merge_result=lit("kept")
        )

    def merge(self, df: DataFrame, version: str) -> None:
        """Upsert the highest `version` of each key. All value columns are overwritten, even with nulls."""
        values = struct(*self.values)
        updates = staged(self._latest(df, version))
        existing = self.table.matching(updates, self.key).select(
            *self.key, values.alias("old")
        )
        merge_result = (
            when(isnull("old"), "inserted")
            .when(col("old") == values, "unchanged")
            .otherwise("updated")
        )
        self.table.append(
            updates.join(existing, self.key, "left").withColumn(
                "merge_result", merge_result
            )
        )

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.table.read()

    def _latest(self, df: DataFrame, version: str) -> DataFrame:
        return latest_per_key(
            df.dropna(subset=self.key), self.key, version, self.values
        )


def open_current_readings(spark: SparkSession, path: str) -> MergedTable:
    """Open the table of current readings, keyed by counter and timestamp and partitioned by month."""
    table = StoredTable(
        spark,
        path,
        f"{READING_SCHEMA}, merge_result string",
        partition_by_month("ts"),
        ["station_id", "ts"],
    )
    return MergedTable(table, COUNT_COLUMNS)


def open_current_register(spark: SparkSession, path: str) -> MergedTable:
    """Open the cleaned register table, keyed by `objectid`."""
    values = {
        "station_id": "bigint",
        "site_name": "string",
        "direction_out": "string",
        "von": "bigint",
        "bis": "bigint",
        "korrekturfaktor": "double",
        "status": "string",
    }
    columns_ddl = ", ".join(f"{name} {data_type}" for name, data_type in values.items())
    table = StoredTable(
        spark,
        path,
        f"objectid bigint, {columns_ddl}, merge_result string",
        unpartitioned(),
        ["objectid"],
    )
    return MergedTable(table, values)


class DailyStatsTable:
    """Daily statistics per counter, updated incrementally as yearly files arrive.

    Each file's contribution to each day is also stored as a partial aggregate. A redelivered file replaces its
    previous contribution, and the affected days are recomputed without reading any other file's readings.
    """

    _DAY = ["station_id", "reading_date"]
    _SCHEMA = "station_id bigint, reading_date date, n_readings bigint, sum_total double, max_total double"

    def __init__(self, spark: SparkSession, folder: str):
        partitioning = partition_by_month("reading_date")
        day_key = self._DAY
        contribution_key = [*self._DAY, "file_name"]
        self.days = StoredTable(
            spark,
            f"{folder}/days",
            f"{self._SCHEMA}, refresh_result string",
            partitioning,
            day_key,
        )
        self.contributions = StoredTable(
            spark,
            f"{folder}/parts",
            f"{self._SCHEMA}, file_name string",
            partitioning,
            contribution_key,
        )

    def load(self, readings: DataFrame) -> None:
        """Run the initial load of an empty table from the readings of any number of files."""
        contributions = staged(
            with_total(filter_timestamped_readings(readings))
            .groupBy(*self._DAY, "file_name")
            .agg(
                count("*").alias("n_readings"),
                F.sum("total").alias("sum_total"),
                F.max("total").alias("max_total"),
            )
        )
        self.days.replace_partitions(
            self._added_up(contributions, lit("kept").alias("refresh_result"))
        )
        self.contributions.replace_partitions(contributions)

    def receive(self, file_name: str, readings: DataFrame) -> None:
        """Ingest the complete, current contents of one file. The statistics are updated idempotently."""
        is_this_file = col("file_name") == file_name
        existing = self.contributions.read()
        # Keep days that are no longer in the file as empty contributions, so they are recomputed too.
        previous_days = existing.filter(is_this_file).select(
            *self._DAY, lit(0).alias("n_readings")
        )
        incoming_stats = daily_stats(readings).unionByName(
            previous_days, allowMissingColumns=True
        )
        file_contributions = staged(
            self._added_up(incoming_stats, lit(file_name).alias("file_name"))
        )

        other_contributions = self.contributions.matching(
            file_contributions, self._DAY
        ).filter(~is_this_file & (col("n_readings") > 0))
        refresh_result = (
            when(bool_and(is_this_file), "inserted")
            .otherwise("updated")
            .alias("refresh_result")
        )
        # Write the days first: after a crash between the writes, a retry still finds the old contribution to undo.
        self.days.append(
            self._added_up(
                file_contributions.unionByName(other_contributions), refresh_result
            )
        )
        self.contributions.append(file_contributions)

    def read(self) -> DataFrame:
        """Return the statistics for days with at least one reading."""
        return self.days.read().filter(col("n_readings") > 0)

    def _added_up(self, contributions: DataFrame, label: Column) -> DataFrame:
        return contributions.groupBy(*self._DAY).agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("sum_total").alias("sum_total"),
            F.max("max_total").alias("max_total"),
            label,
        )
