"""Publish reports. The index is always written last, so it never references a missing series."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from counterflow.functions.checksums import combined_checksum
from counterflow.functions.counts import BIKE_COUNT_COLUMNS
from counterflow.operators.joins import Lookup
from counterflow.operators.ordering import with_row_number
from counterflow.plans.ingestion import refresh_sources, sync_sources
from counterflow.sinks.notices import warn_about
from counterflow.sinks.reports import ReportFolder
from counterflow.sinks.source_store import SourceStore
from counterflow.sources.csv_files import CsvFiles
from counterflow.sources.loading import with_load_order, load_counts
from counterflow.sources.manifest import DYNAMIC, get_active_sources
from counterflow.sources.register_files import read_register_files
from counterflow.stations.selection import (
    SITE_KEY_COLUMNS,
    select_counts,
    get_selected_station_ids,
    get_site_counters,
    find_unmatched_requests,
)
from counterflow.storage import SnapshotStore
from counterflow.traffic.series import DOCUMENT_SCHEMA, build_daily_documents
from counterflow.workspace import staged


def publish_report_from_files(
    register_files: CsvFiles,
    requests: DataFrame,
    manifest: DataFrame,
    report: ReportFolder,
    recorded: DataFrame | None = None,
) -> None:
    """Run the end-to-end job: resolve the requested sites, load their counters from all sources and publish them.

    Unknown sites and unusable sources are skipped and logged in the report folder.
    """
    register = staged(
        read_register_files(register_files, report.folder).select(
            *SITE_KEY_COLUMNS, "station_id"
        )
    )
    station_ids = _resolve_station_ids(register, requests, report)
    readings = with_load_order(
        load_counts(
            staged(get_active_sources(manifest)), station_ids, recorded, report.folder
        )
    )
    # Publishing scans its input three times, so materialize the selected readings to avoid recomputing them.
    publish(
        staged(readings.select("row_no", "station_id", "ts", *BIKE_COUNT_COLUMNS)),
        report,
    )


def publish_report_from_store(
    register: DataFrame,
    requests: DataFrame,
    manifest: DataFrame,
    store: SourceStore,
    report: ReportFolder,
    tiers: Collection[str] = (DYNAMIC,),
    recorded: DataFrame | None = None,
    catch_up: bool = True,
) -> DataFrame:
    """Run the daily job: update `store`, then publish the requested counters from it.

    Fetches the selected tiers and, with `catch_up`, backfills sources missing from the store. Sources that remain
    missing or stale are logged in the report folder. Changed series are detected from `store.holdings()`, and only
    files that may contain those counters are read. Returns the `outcome` for each counter.
    """
    update_store = sync_sources if catch_up else refresh_sources
    update_store(manifest, store, tiers, recorded, report.folder)
    station_ids = _resolve_station_ids(register, requests, report)
    sources = Lookup(
        staged(get_active_sources(manifest).select("source_name", "load_order"))
    )

    def join_active_sources(df: DataFrame) -> DataFrame:
        return with_load_order(sources.join(df, ["source_name"]))

    def load_readings(pending_ids: DataFrame | None) -> DataFrame:
        return join_active_sources(
            store.readings(station_ids if pending_ids is None else pending_ids)
        )

    aggregates = combined_checksum(col("points")).alias("checksum"), F.min(
        "row_no"
    ).alias("first_row_no")
    checksums = (
        join_active_sources(select_counts(store.holdings(), station_ids))
        .groupBy("station_id")
        .agg(*aggregates)
    )
    return _publish_index(
        report.series_table.update_on_demand(checksums, load_readings), report
    )


def publish(
    readings: DataFrame, report: ReportFolder, run_no: int = 1, force: bool = False
) -> DataFrame:
    """Atomically replace the report with one for the counters in `readings`. Other counters' series stay in storage.

    Unless `force` is set, series that are unchanged or were fully written by a failed run are skipped, so
    rerunning is enough to recover from any crash. Returns the `outcome` for each counter.
    """
    return _publish_index(report.write_series(readings, run_no, force), report)


def publish_per_prefix(
    readings: DataFrame, register: DataFrame, requests: DataFrame, report: ReportFolder
) -> None:
    """Publish every `report_prefix` in one pass, storing each series once and writing one index per report."""
    warn_about(
        find_unmatched_requests(register, requests), "Unmatched request", report.folder
    )
    requested_counters = staged(
        requests.select("report_prefix", *SITE_KEY_COLUMNS)
        .distinct()
        .join(get_site_counters(register), list(SITE_KEY_COLUMNS))
        .select("report_prefix", "station_id")
        .distinct()
    )
    selected = select_counts(
        readings, requested_counters.select("station_id").distinct()
    )
    index_entries = requested_counters.join(report.write_series(selected), "station_id")
    report.write_shared_indexes(
        with_row_number(index_entries, "position", ["first_row_no"], ["report_prefix"]),
        requests.select("report_prefix").distinct(),
    )


def export_day_documents(readings: DataFrame, folder: str) -> DataFrame:
    """Write one JSON document per counter and day as a new snapshot of `<folder>/documents`, and read them back."""
    with SnapshotStore(
        readings.sparkSession, f"{folder}/documents"
    ).replacing() as path:
        build_daily_documents(readings).write.json(path)
    return readings.sparkSession.read.schema(DOCUMENT_SCHEMA).json(
        path, mode="FAILFAST"
    )


def describe_series(points: DataFrame) -> DataFrame:
    """Return summary statistics for each series in a report's published `points`."""
    return points.groupBy("station_id").agg(
        count("*").alias("n_points"),
        count_if(isnull("ts")).alias("n_untimed"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("total").alias("sum_total"),
        F.max("total").alias("max_total"),
        F.max("written_in_run").alias("written_in_run"),
    )


def _resolve_station_ids(
    register: DataFrame, requests: DataFrame, report: ReportFolder
) -> DataFrame:
    warn_about(
        find_unmatched_requests(register, requests), "Unmatched request", report.folder
    )
    return get_selected_station_ids(register, requests)


def _publish_index(counters: DataFrame, report: ReportFolder) -> DataFrame:
    report.write_index(
        with_row_number(counters, "position", ["first_row_no"]).select(
            "position", "station_id"
        )
    )
    return counters.select("station_id", "outcome")
