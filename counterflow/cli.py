"""Command-line interface. See `python -m counterflow --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

import yaml
from pyspark.sql import DataFrame, SparkSession

from counterflow.catalog import discover_queries
from counterflow.functions.labels import DEFAULT_PREFIX, PAGE_TITLE
from counterflow.plans import charts, importing, ingestion, publishing
from counterflow.session import build_session
from counterflow.sinks.reports import ReportFolder
from counterflow.sinks.series import SERIES_FORMATS
from counterflow.sinks.source_store import SourceStore
from counterflow.sources import csv_files, tables
from counterflow.sources.manifest import (
    DYNAMIC,
    INFER,
    TIERS,
    create_manifest_from_config,
)
from counterflow.sources.register_files import read_register_files
from counterflow.stations.selection import (
    format_mapping_listing,
    create_requests_from_pairs,
)

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("counterflow").setLevel(logging.INFO)
    result = options.run(build_session(), options)
    if options.save:
        result.write.parquet(options.save)
    elif options.command == "sites":
        for row in result.toLocalIterator():
            print(row.line)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish a series for every counter of the given sites, and an index of them."""
    report = ReportFolder(
        spark, options.output, options.prefix, options.title, options.format
    )
    register_files = csv_files.from_path(spark, options.register)
    requests = create_requests_from_pairs(spark, options.site, options.prefix)
    manifest = _resolve_manifest(spark, options)
    if options.store:
        register = read_register_files(register_files, report.folder)
        store = SourceStore(spark, options.store)
        publishing.publish_report_from_store(
            register, requests, manifest, store, report, options.tier or [DYNAMIC]
        )
    else:
        publishing.publish_report_from_files(register_files, requests, manifest, report)
    return _finalize_report(report, options)


def _run_restore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Restore a report's index and series to an earlier edition."""
    report = ReportFolder(
        spark, options.output, options.prefix, options.title, options.format
    )
    report.restore_index(options.edition)
    return _finalize_report(report, options)


def _finalize_report(report: ReportFolder, options: argparse.Namespace) -> DataFrame:
    if options.charts:
        charts.publish_charts(report)
    return report.index().orderBy("position")


def _run_sites(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the site names and directions that can be requested, with their counters."""
    register = read_register_files(csv_files.from_path(spark, options.register))
    return (
        format_mapping_listing(register).select("position", "line").orderBy("position")
    )


def _run_fetch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Download the raw source files to a landing directory."""
    return ingestion.land_sources(
        _resolve_manifest(spark, options), options.landing, options.tier or [DYNAMIC]
    )


def _run_sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Sync a store of typed readings, fetching the selected tiers and any missing sources."""
    store = SourceStore(spark, options.store)
    return ingestion.sync_sources(
        _resolve_manifest(spark, options), store, options.tier or [DYNAMIC]
    ).orderBy("source_name")


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Refresh only the selected tiers in a store of typed readings."""
    store = SourceStore(spark, options.store)
    return ingestion.refresh_sources(
        _resolve_manifest(spark, options), store, options.tier or [DYNAMIC]
    ).orderBy("source_name")


def _run_ledger(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show each source's stored state and last fetch status, ordered by failure count descending."""
    return (
        SourceStore(spark, options.store)
        .ledger()
        .orderBy(["n_failures", "source_name"], ascending=[False, True])
    )


def _run_import(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Import the register and all sources into a new directory of tables for the built-in queries."""
    register = csv_files.from_path(spark, options.register)
    requests = create_requests_from_pairs(spark, options.site or [])
    importing.import_tables(
        register, requests, _resolve_manifest(spark, options), options.tables
    )
    return tables.readings(spark, options.tables).groupBy("file_name").count()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a directory of tables."""
    query = discover_queries()[options.name]
    if "folder" in inspect.signature(query).parameters:
        return query(spark, options.tables, folder=options.output)
    return query(spark, options.tables)


def _resolve_manifest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    config = yaml.safe_load(Path(options.sources).read_text(encoding="utf-8"))
    manifest = create_manifest_from_config(
        spark, config["data_sources"], options.time_format
    )
    return (
        ingestion.to_landed_manifest(manifest, options.offline)
        if options.offline
        else manifest
    )


def _parse_site(text: str) -> tuple[str, str]:
    """Parse `NAME|DIRECTION`. They share one argument because the direction `---` alone looks like an option."""
    name, separator, direction = text.rpartition("|")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME|DIRECTION, not {text!r}")
    return name, direction


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="counterflow", description="Bicycle and pedestrian counter analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    shared_options = {
        "--register": {
            "required": True,
            "help": "CSV file, folder or glob of the register",
        },
        "--sources": {
            "required": True,
            "help": "YAML file that lists the count files by tier",
        },
        "--tables": {"required": True, "help": "folder of tables"},
        "--tier": {
            "action": "append",
            "choices": TIERS,
            "help": "may be repeated; default: dynamic",
        },
        "--store": {"required": True, "help": "folder of the stored readings"},
        "--output": {"required": True, "help": "folder or bucket to publish to"},
        "--prefix": {
            "default": DEFAULT_PREFIX,
            "help": "folder of the report within the output",
        },
        "--title": {"default": PAGE_TITLE, "help": "title of the pages"},
        "--format": {
            "default": "parquet",
            "choices": SERIES_FORMATS,
            "help": "file format of the series",
        },
        "--charts": {
            "action": "store_true",
            "help": "also write a chart per counter and index.html",
        },
        "--save": {
            "help": "write the whole result to this new Parquet folder instead of showing its start"
        },
    }
    publish_flags = ("--output", "--prefix", "--title", "--format", "--charts")
    site_kwargs = {
        "action": "append",
        "type": _parse_site,
        "metavar": "NAME|DIRECTION",
        "help": "may be repeated",
    }

    def add_command(name, handler, *flags):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag in (*flags, "--save"):
            subparser.add_argument(flag, **shared_options[flag])
        if "--sources" in flags:
            subparser.add_argument(
                "--time-format",
                help=f"pattern or '{INFER}', for sources without one; default: ISO",
            )
            subparser.add_argument(
                "--offline",
                metavar="LANDING",
                help="read the copies that fetch has put there",
            )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("sites", _run_sites, "--register")

    report_parser = add_command(
        "report", _run_report, "--register", "--sources", "--tier", *publish_flags
    )
    report_parser.add_argument(
        "--store",
        help="keep all readings in this folder, so that closed years are read once",
    )
    report_parser.add_argument("--site", required=True, **site_kwargs)

    restore_parser = add_command("restore", _run_restore, *publish_flags)
    restore_parser.add_argument(
        "edition", type=int, help="its number in the report's folder index/current"
    )

    fetch_parser = add_command("fetch", _run_fetch, "--sources", "--tier")
    fetch_parser.add_argument(
        "--landing", required=True, help="folder for the files, shared by all executors"
    )

    add_command("sync", _run_sync, "--sources", "--tier", "--store")
    add_command("refresh", _refresh, "--sources", "--tier", "--store")
    add_command("ledger", _run_ledger, "--store")

    add_command(
        "import", _run_import, "--register", "--sources", "--tables"
    ).add_argument("--site", **site_kwargs)

    query_parser = add_command("query", _run_query, "--tables")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--output",
        help="empty folder for what the query stores, if anything; default: a new one",
    )
    return parser
