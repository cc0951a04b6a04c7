"""Predefined queries over the source manifest and raw CSV files in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from counterflow.functions import clock, counts
from counterflow.functions.counts import COUNT_COLUMNS, READING_COLUMNS
from counterflow.functions.numbers import parse_whole_number
from counterflow.sources import (
    count_files,
    loading,
    manifest,
    recordings,
    register_files,
    tables,
)
from counterflow.sources.register_files import LOOKUP_COLUMNS
from counterflow.stations.selection import get_selected_station_ids
from counterflow.workspace import staged


def merge_source_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources in load order, with dynamic entries overriding static ones."""
    return manifest.get_ordered_sources(tables.read_manifest(spark, data_dir))


def scan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of all valid downloaded count files into six typed columns."""
    return count_files.read_count_files(tables.read_downloaded_files(spark, data_dir))


def validate_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as HTTP error, empty, missing column, bad records or valid."""
    validation_results = count_files.validate(
        tables.read_downloaded_files(spark, data_dir)
    )
    responses = tables.read_responses(spark, data_dir).select("response_id", "url")
    return responses.join(validation_results, "response_id", "left").fillna(
        {"verdict": "http_error"}
    )


def feed_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that the publisher added, updated or deleted between downloads of a file."""
    return count_files.diff_revisions(
        tables.read_downloaded_files(spark, data_dir),
        tables.read_responses(spark, data_dir),
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the readings of all counters from the latest successful download of each source."""
    return _load_counts_for_ids(spark, data_dir, ids=None).select(
        "source_name", "line_no", *READING_COLUMNS
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requested counters' readings from all sources, with source name, line number and year."""
    ids = get_selected_station_ids(
        tables.register(spark, data_dir), tables.read_requests(spark, data_dir)
    )
    return _load_counts_for_ids(spark, data_dir, ids).select(
        "source_name",
        "line_no",
        "station_id",
        "ts",
        year("ts").alias("reading_year"),
        *COUNT_COLUMNS
    )


def scan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records and columns of the register's CSV exports, cleaning the id, name and outbound direction."""
    entries = register_files.read_register_files(
        tables.read_register_exports(spark, data_dir)
    )
    return entries.select(
        "export_id",
        "line_no",
        *(LOOKUP_COLUMNS.get(name, name) for name in tables.REGISTER_TYPES)
    )


def coerce_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed value of each exported counter id, to debug ids that fail to parse."""
    raw_records = register_files.read_raw_register_records(
        tables.read_register_exports(spark, data_dir)
    )
    return raw_records.select(
        "export_id",
        "line_no",
        "id1",
        parse_whole_number(col("id1")).alias("station_id"),
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of each downloaded reading. Malformed values parse to null."""
    _, raw_records = count_files.bind_count_columns(
        tables.read_downloaded_files(spark, data_dir)
    )
    return raw_records.filter(col("missing_columns").isNull()).select(
        "response_id",
        "line_no",
        col("ts").alias("written"),
        clock.parse_timestamp(col("ts")).alias("ts"),
    )


def project_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the archive to `row_no` and the six measurement columns, using the library's column names."""
    return tables.project_counts(
        tables.read_table(spark, data_dir, "counter_readings"), keep=("row_no",)
    )


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with missing counts filled with 0, for tools that cannot handle nulls."""
    return project_counts(spark, data_dir).withColumns(
        {name: counts.zero_fill(name) for name in COUNT_COLUMNS}
    )


def _load_counts_for_ids(
    spark: SparkSession, data_dir: str, ids: DataFrame | None
) -> DataFrame:
    sources = staged(manifest.get_active_sources(tables.read_manifest(spark, data_dir)))
    return loading.load_counts(
        sources,
        ids,
        recordings.get_latest_successful_responses(
            tables.read_responses(spark, data_dir)
        ),
    )
