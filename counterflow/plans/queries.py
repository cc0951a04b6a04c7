"""End-to-end runs of the stateful jobs against a data folder.

Each job starts in an empty `folder` (by default a new one in shared storage), executes every run in
its lifecycle and returns the resulting stored state.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from counterflow.functions.clock import date_of, month_start
from counterflow.functions.counts import READING_COLUMNS, bike_total, foot_total
from counterflow.operators.joins import lookup_join
from counterflow.plans import archive, charts, importing, ingestion, publishing
from counterflow.plans.history import ReadingHistory
from counterflow.sinks.clustering import with_scan_costs
from counterflow.sinks.delivery_store import DeliveryStore
from counterflow.sinks.reports import ReportFolder
from counterflow.sinks.source_store import SourceStore
from counterflow.sources import loading, recordings, tables
from counterflow.sources.manifest import DYNAMIC, TIERS, get_active_sources
from counterflow.sources.register_files import read_register_files
from counterflow.stations.selection import get_selected_station_ids
from counterflow.traffic.queries import select_counts
from counterflow.traffic.series import summarize_points, get_distinct_stations
from counterflow.workspace import new_run_folder, staged

# The yearly file that is still receiving updates.
CURRENT_FILE = "counts_2026"
COMPACTED_FILE_ROWS = 50_000
CUT_OFF = datetime(2026, 4, 8)


def ingest_sources(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Land the raw files of both tiers and return the outcome for each manifest entry."""
    recorded = recordings.get_latest_responses(tables.read_responses(spark, data_dir))
    folder = folder or new_run_folder(spark, "landing")
    return ingestion.land_sources(
        tables.read_manifest(spark, data_dir), folder, TIERS, recorded
    )


def load_landed_sources(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Land each source's latest successful response, then load all readings directly from the landed files."""
    folder = folder or new_run_folder(spark, "landing")
    manifest = tables.read_manifest(spark, data_dir)
    ingestion.land_missing_sources(
        manifest,
        folder,
        recordings.get_latest_successful_responses(
            tables.read_responses(spark, data_dir)
        ),
    )
    landed_sources = staged(
        get_active_sources(ingestion.to_landed_manifest(manifest, f"{folder}/files"))
    )
    return loading.load_counts(landed_sources, folder=folder).select(
        "source_name", "line_no", *READING_COLUMNS
    )


def retry_failed_downloads(
    spark: SparkSession, data_dir: str, folder: str | None = None, n_runs: int = 3
) -> DataFrame:
    """Run the download job `n_runs` times, replaying each URL's next recorded response; return the final state."""
    folder = folder or new_run_folder(spark, "landing")
    manifest = tables.read_manifest(spark, data_dir)
    responses = tables.read_responses(spark, data_dir)
    for run_no in range(1, n_runs + 1):
        state = ingestion.land_missing_sources(
            manifest, folder, recordings.get_nth_responses(responses, run_no)
        )
    return state


def refresh_tiers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load both tiers from their first responses, refresh the dynamic tier from its latest, and summarize by source."""
    store = SourceStore(spark, folder or new_run_folder(spark, "sources"))
    manifest = tables.read_manifest(spark, data_dir)
    responses = tables.read_responses(spark, data_dir)
    ingestion.refresh_sources(
        manifest, store, TIERS, recordings.get_nth_responses(responses, 1)
    )
    ingestion.refresh_sources(
        manifest, store, recorded=recordings.get_latest_responses(responses)
    )

    versions = store.ledger().select("source_name", "response_id")
    stats = (
        store.readings(once=True)
        .groupBy("source_name")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("station_id").alias("n_counters"),
            F.max("ts").alias("last_ts"),
            F.sum(bike_total()).alias("sum_total"),
        )
    )
    source_names = (
        manifest.filter(col("tier").isin(*TIERS)).select("source_name").distinct()
    )
    summary = source_names.join(versions, "source_name", "left").join(
        staged(stats), "source_name", "left"
    )
    return summary.fillna(0, ["n_rows", "n_counters", "sum_total"])


def sync_source_store(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    n_runs: int = 3,
    late_source_suffix: str = "_2024",
) -> DataFrame:
    """Sync a store over `n_runs` daily runs and return the outcome per run and source.

    Each run replays every URL's next recorded response. Sources ending in `late_source_suffix` are added in run 2.
    """
    folder = folder or new_run_folder(spark, "sources")
    manifest = tables.read_manifest(spark, data_dir)
    responses = tables.read_responses(spark, data_dir)
    run_summaries = []
    for run_no in range(1, n_runs + 1):
        store = SourceStore(spark, folder)
        run_manifest = (
            manifest
            if run_no > 1
            else manifest.filter(~col("source_name").endswith(late_source_suffix))
        )
        state = ingestion.sync_sources(
            run_manifest,
            store,
            recorded=recordings.get_nth_responses(responses, run_no),
        )
        outcomes = state.select(lit(run_no).alias("run_no"), "source_name", "outcome")
        stats = outcomes.join(
            _aggregate_totals(store.readings(), "source_name"), "source_name", "left"
        )
        run_summaries.append(
            stats.select(*outcomes.columns, "n_rows", "sum_total").fillna(0)
        )
    return reduce(DataFrame.unionByName, run_summaries)


def compact_store_by_counter(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    rows_per_file: int = COMPACTED_FILE_ROWS,
) -> DataFrame:
    """Store the archive as monthly deliveries, compact it, and return the resulting scan cost per counter."""
    store = _build_compacted_archive(spark, data_dir, folder, rows_per_file)
    files = store.files()
    costs = with_scan_costs(
        files, staged(_aggregate_totals(store.readings(), "station_id"))
    )
    return costs.withColumn("store_files", lit(files.count()).cast("bigint"))


def select_counts_from_store(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    rows_per_file: int = COMPACTED_FILE_ROWS,
) -> DataFrame:
    """Return the requested sites' readings from a compacted archive, skipping files that cannot contain them."""
    station_ids = get_selected_station_ids(
        tables.register(spark, data_dir), tables.read_requests(spark, data_dir)
    )
    return (
        _build_compacted_archive(spark, data_dir, folder, rows_per_file)
        .readings(station_ids)
        .select("row_no", *READING_COLUMNS)
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load all downloads permissively and return the quarantined lines, each with its file's loaded row count."""
    files = tables.read_downloaded_files(spark, data_dir)
    readings, quarantine = ingestion.load_with_quarantine(
        files, folder or new_run_folder(spark, "lenient")
    )
    loaded_counts = readings.groupBy("response_id").agg(count("*").alias("n_loaded"))
    return lookup_join(quarantine, loaded_counts, ["response_id"], "left").fillna(
        0, ["n_loaded"]
    )


def import_raw_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build a new data folder from raw files only, and count the readings in each file that match the register."""
    folder = folder or new_run_folder(spark, "tables")
    importing.import_tables(
        tables.read_register_exports(spark, data_dir),
        tables.read_requests(spark, data_dir),
        tables.read_manifest(spark, data_dir),
        folder,
        recordings.get_latest_successful_responses(
            tables.read_responses(spark, data_dir)
        ),
    )
    registered_ids = (
        tables.register(spark, folder)
        .select("station_id", lit(True).alias("known"))
        .distinct()
    )
    return (
        lookup_join(
            tables.readings(spark, folder), registered_ids, ["station_id"], "left"
        )
        .groupBy("file_name")
        .agg(
            count("*").alias("n_rows"),
            count("known").alias("n_registered"),
            F.sum(bike_total()).alias("bikes"),
        )
    )


def station_report_from_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish a report from raw register and count files; return one row per published counter."""
    report = _open_report_folder(spark, folder)
    publishing.publish_report_from_files(
        tables.read_register_exports(spark, data_dir),
        tables.read_requests(spark, data_dir),
        tables.read_manifest(spark, data_dir),
        report,
        recordings.get_latest_successful_responses(
            tables.read_responses(spark, data_dir)
        ),
    )
    published = report.index().join(
        publishing.describe_series(report.series()), "station_id"
    )
    return published.select(
        "station_id", "label", "n_points", "first_ts", "last_ts", "sum_total"
    )


def daily_report_from_store(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish from a store of both tiers, refresh the dynamic tier and republish; return one row per counter."""
    report, _ = _run_daily_job_twice(spark, data_dir, folder)
    published = staged(publishing.describe_series(report.indexed_series(once=True)))
    return published.select(
        "station_id", "n_points", "first_ts", "last_ts", "sum_total"
    )


def daily_report_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return, per counter, whether the second daily run wrote its series or skipped it without loading readings."""
    report, outcomes = _run_daily_job_twice(spark, data_dir, folder)
    published = publishing.describe_series(report.indexed_series())
    return outcomes.join(published, "station_id").select(
        "station_id", "outcome", "n_points", "sum_total"
    )


def write_station_series(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the series of every counter in the archive and summarize each stored series."""
    report = _open_report_folder(spark, folder)
    report.write_series(tables.readings(spark, data_dir))
    return staged(
        publishing.describe_series(report.series(once=True)).drop("written_in_run")
    )


def write_report_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the index of the requested counters that have data, and read it back."""
    report = _open_report_folder(spark, folder)
    report.write_index(get_distinct_stations(select_counts(spark, data_dir)))
    return report.index().drop("path")


def republish_station_series(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    current_file: str = CURRENT_FILE,
) -> DataFrame:
    """Publish closed years for all counters, republish the requested counters in full, and summarize each series."""
    report = _open_report_folder(spark, folder)
    publishing.publish(
        tables.readings(spark, data_dir).filter(col("file_name") != current_file),
        report,
        run_no=1,
    )
    publishing.publish(select_counts(spark, data_dir), report, run_no=2, force=True)
    stored = publishing.describe_series(report.series()).join(
        report.index(), "station_id", "left"
    )
    in_index = col("position").isNotNull().alias("in_index")
    return stored.select(
        "station_id", "written_in_run", in_index, "n_points", "last_ts", "sum_total"
    )


def publish_report_per_prefix(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish every user's report from one shared set of series; return one row per index entry."""
    report = _open_report_folder(spark, folder)
    publishing.publish_per_prefix(
        tables.readings(spark, data_dir),
        tables.register(spark, data_dir),
        tables.read_requests(spark, data_dir),
        report,
    )
    published = lookup_join(
        report.shared_indexes(),
        publishing.describe_series(report.series()),
        ["station_id"],
    )
    return published.select(
        "report_prefix", "station_id", "position", "n_points", "sum_total"
    )


def publish_station_charts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish charts of the requested counters as a static website; return each written file and its size."""
    report = _open_report_folder(spark, folder)
    publishing.publish(select_counts(spark, data_dir), report)
    return charts.publish_charts(report)


def station_series_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export one nested JSON document per counter and day, and summarize each stored document."""
    folder = folder or new_run_folder(spark, "charts")
    return summarize_points(
        publishing.export_day_documents(tables.readings(spark, data_dir), folder)
    )


def archive_by_year(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rewrite the archive partitioned by calendar year and return totals per year and source file."""
    stored = archive.write_by_year(
        tables.readings(spark, data_dir), folder or new_run_folder(spark, "archive")
    )
    return stored.groupBy("year_label", "file_name").agg(
        count("*").alias("n_rows"),
        count_distinct("station_id").alias("n_counters"),
        F.sum(bike_total()).alias("bikes"),
        F.sum(foot_total()).alias("pedestrians"),
    )


def upsert_live_readings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store one reading per counter and timestamp, upsert the live feed and return the table."""
    table = archive.open_current_readings(
        spark, folder or new_run_folder(spark, "readings")
    )
    table.load(tables.readings(spark, data_dir), version="row_no")
    table.merge(tables.live_readings(spark, data_dir), version="message_id")
    return table.read()


def restated_totals_as_of(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Store every version of each reading, and compare daily totals as of `cut_off` with the current totals."""
    history = ReadingHistory(spark, folder or new_run_folder(spark, "history"))
    history.load(tables.readings(spark, data_dir))
    history.receive(tables.live_readings(spark, data_dir))
    return history.restated_days(cut_off)


def merge_register_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the cleaned register, merge the newer CSV exports into it and return the table."""
    table = archive.open_current_register(
        spark, folder or new_run_folder(spark, "register")
    )
    table.load(tables.register(spark, data_dir), version="objectid")
    updates = read_register_files(tables.read_register_exports(spark, data_dir))
    table.merge(
        updates.withColumn("origin", struct("export_id", "line_no")), version="origin"
    )
    return table.read()


def refresh_daily_stats(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    current_file: str = CURRENT_FILE,
) -> DataFrame:
    """Store daily statistics for the closed years, ingest the current year's file twice and return the table."""
    daily_stats = archive.DailyStatsTable(
        spark, folder or new_run_folder(spark, "daily")
    )
    readings = tables.readings(spark, data_dir)
    is_current = col("file_name") == current_file
    daily_stats.load(readings.filter(~is_current))
    daily_stats.receive(current_file, readings.filter(is_current))
    daily_stats.receive(current_file, readings.filter(is_current))
    return daily_stats.read()


def _run_daily_job_twice(
    spark: SparkSession, data_dir: str, folder: str | None
) -> tuple[ReportFolder, DataFrame]:
    """Run on both tiers' first responses, then on the latest dynamic ones; return the report and final outcomes."""
    folder = folder or new_run_folder(spark, "daily-report")
    register = tables.register(spark, data_dir)
    requests = tables.read_requests(spark, data_dir)
    manifest = tables.read_manifest(spark, data_dir)
    responses = tables.read_responses(spark, data_dir)
    runs = (TIERS, recordings.get_nth_responses(responses, 1)), (
        [DYNAMIC],
        recordings.get_latest_responses(responses),
    )
    for tiers, recorded in runs:
        store = SourceStore(spark, f"{folder}/store")
        report = ReportFolder(spark, folder)
        outcomes = publishing.publish_report_from_store(
            register, requests, manifest, store, report, tiers, recorded, catch_up=False
        )
    return report, outcomes


def _build_compacted_archive(
    spark: SparkSession, data_dir: str, folder: str | None, rows_per_file: int
) -> DeliveryStore:
    readings = tables.readings(spark, data_dir)
    store = DeliveryStore(
        spark, folder or new_run_folder(spark, "deliveries"), readings.schema.toDDL()
    )
    store.append(readings, "file_name", month_start(date_of("ts")))
    store.compact(rows_per_file)
    return store


def _aggregate_totals(readings: DataFrame, key: str) -> DataFrame:
    return readings.groupBy(key).agg(
        count("*").alias("n_rows"), F.sum(bike_total()).alias("sum_total")
    )


def _open_report_folder(spark: SparkSession, folder: str | None) -> ReportFolder:
    return ReportFolder(spark, folder or new_run_folder(spark, "report"))
