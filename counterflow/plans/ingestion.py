"""Ingest the publisher's count files into storage."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from counterflow.functions.counts import READING_COLUMNS
from counterflow.operators.sizing import num_partitions_by_size
from counterflow.sinks.notices import warn_about
from counterflow.sinks.source_store import MISSING, STALE, SourceStore
from counterflow.sinks.tables import StoredTable, write_and_read_snapshot, unpartitioned
from counterflow.sources.count_files import VALID, parse_records
from counterflow.sources.csv_files import CsvFiles
from counterflow.sources.downloads import (
    KNOWN_STAMP,
    describe_landed,
    download,
    landed_file_name,
    with_known_stamp,
)
from counterflow.sources.fetching import fetch
from counterflow.sources.loading import read_sources
from counterflow.sources.manifest import (
    DYNAMIC,
    TIERS,
    TIME_FORMAT,
    get_active_sources,
    with_time_format,
)
from counterflow.sources.recordings import is_http_success
from counterflow.workspace import checkpoint_to_shared_storage, staged

# Outcome for a stored source that did not need fetching in this run.
KEPT = "kept"

_MANIFEST_COLUMNS = ("source_name", "tier", "url", TIME_FORMAT)
_STATE_COLUMNS = ("n_rows", "loaded_at", "fault", "n_failures")
_ATTEMPT_SCHEMA = "source_name string, http_status int, response_id bigint, n_bytes bigint, run_no int"


def land_sources(
    manifest: DataFrame,
    folder: str,
    tiers: Collection[str] = (DYNAMIC,),
    recorded: DataFrame | None = None,
) -> DataFrame:
    """Copy the sources of the selected tiers into `folder` byte for byte, static tier first.

    Returns each entry's `outcome`, plus the size and digest of the file stored at its `file_name` after the run.
    The file name is `<source_name>.csv`, or a digest if the source name contains a slash or is too long.
    """
    entries = manifest.select("entry_no", "tier", "source_name", "url")
    fetched = [
        download(entries.filter(col("tier") == tier), folder, recorded)
        for tier in _sort_tiers(tiers)
    ]
    outcome = (
        when(col("http_status").isNull(), "no_response")
        .when(is_http_success(), "landed")
        .otherwise("http_error")
    )
    return describe_landed(
        reduce(DataFrame.unionByName, fetched).drop("n_bytes"), folder
    ).select(
        "entry_no",
        landed_file_name().alias("file_name"),
        outcome.alias("outcome"),
        "http_status",
        "n_bytes",
        "sha256",
    )


def land_missing_sources(
    manifest: DataFrame, folder: str, recorded: DataFrame | None = None
) -> DataFrame:
    """Make one download attempt for each source that previous runs have not landed in `folder`.

    Files are written to `<folder>/files` and attempts are logged to `<folder>/attempts`, the only state
    the next run needs. Returns the status of every source attempted so far.
    """
    attempts = StoredTable(
        manifest.sparkSession, f"{folder}/attempts", _ATTEMPT_SCHEMA, unpartitioned()
    )
    previous_attempts = attempts.read()
    has_landed = col("n_bytes").isNotNull()
    run_no = (previous_attempts.agg(F.max("run_no")).first()[0] or 0) + 1
    pending = get_active_sources(manifest).join(
        previous_attempts.filter(has_landed), "source_name", "left_anti"
    )
    new_attempts = download(
        pending.select("source_name", "url"), f"{folder}/files", recorded
    )
    attempts.append(new_attempts.drop("url").withColumn("run_no", lit(run_no)))
    return (
        attempts.read()
        .groupBy("source_name")
        .agg(
            count("*").cast("int").alias("attempts"),
            bool_or(has_landed).alias("landed"),
            max_by("http_status", "run_no").alias("last_status"),
            F.max(when(has_landed, col("response_id"))).alias("response_id"),
            F.max("n_bytes").alias("n_bytes"),
        )
    )


def to_landed_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    """Point the manifest's URLs at the copies in the landing `folder`, so that any job can run offline."""
    return manifest.withColumn("url", concat(lit(f"{folder}/"), landed_file_name()))


def sync_sources(
    manifest: DataFrame,
    store: SourceStore,
    tiers: Collection[str] = (DYNAMIC,),
    recorded: DataFrame | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Like `refresh_sources`, but also backfill every source that is not stored with its current configuration.

    This covers sources that are new, have never loaded, or have a changed URL, time format or tier. A newly closed
    year is therefore fetched one last time. If a name appears in both tiers, only the dynamic entry is used.

    For other sources, the version stamp is checked first: the ETag, or the files' names, sizes and timestamps. If it
    matches the ledger, the source is marked `unchanged` without being downloaded or read.
    """
    config = struct(*_MANIFEST_COLUMNS)
    stored = (
        store.ledger()
        .filter(isnull("fault"))
        .select("source_name", config.alias("held"), "stamp")
    )
    configured = with_time_format(get_active_sources(manifest)).join(
        stored, "source_name", "left"
    )
    config_matches = config.eqNullSafe(col("held"))
    stamped = configured.withColumn(KNOWN_STAMP, when(config_matches, col("stamp")))
    pending = stamped.filter(col("tier").isin(_sort_tiers(tiers)) | ~config_matches)
    folder = folder or store.path
    return _report_completeness(
        manifest, store, _fetch_and_store(pending, store, recorded, folder), folder
    )


def refresh_sources(
    manifest: DataFrame,
    store: SourceStore,
    tiers: Collection[str] = (DYNAMIC,),
    recorded: DataFrame | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Overwrite the stored readings of each source in the selected tiers whose download is a valid count file.

    Downloads whose digest matches the stored version are neither parsed nor written. Content rejected last time is
    rejected again without parsing, unless its time format has changed. Failed sources and sources in other tiers
    keep their rows. Warnings go to `folder`, which defaults to the store's path. Version stamps are not relied on.

    Returns every configured source with its `n_rows` and `outcome`: `loaded`, `unchanged`, `kept` if not fetched,
    `stale` if its last fetch failed, or `missing` if the store has no version of it.
    """
    selected = manifest.filter(col("tier").isin(_sort_tiers(tiers)))
    folder = folder or store.path
    return _report_completeness(
        manifest, store, _fetch_and_store(selected, store, recorded, folder), folder
    )


def load_with_quarantine(files: CsvFiles, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write valid records to `<folder>/readings` and invalid lines to `<folder>/quarantine`; return both tables."""
    _, records = parse_records(files)
    records = checkpoint_to_shared_storage(records)
    is_valid = col("reason").isNull()
    readings = records.filter(is_valid).select(files.key, "line_no", *READING_COLUMNS)
    quarantine = records.filter(~is_valid).select(
        files.key, "line_no", "raw_line", "reason"
    )
    return write_and_read_snapshot(
        readings, folder, "readings"
    ), write_and_read_snapshot(quarantine, folder, "quarantine")


def _fetch_and_store(
    entries: DataFrame, store: SourceStore, recorded: DataFrame | None, folder: str
) -> DataFrame:
    """Fetch the manifest `entries` and record the results in the store, parsing only new content."""
    entries = staged(
        with_known_stamp(with_time_format(entries)).select(
            *_MANIFEST_COLUMNS, KNOWN_STAMP
        )
    )
    fetched = fetch(entries, recorded)
    compared = staged(
        _compare_with_ledger(
            entries.join(fetched.digests(), "url", "left"), store.ledger()
        )
    )

    changed = compared.filter("is_new").drop("response_id", "fault")
    validated = read_sources(changed, fetched.only(changed), folder=folder)
    parsed = validated.sources.withColumn(
        "fault", nullif("verdict", lit(VALID))
    ).select(*compared.columns)
    attempts = parsed.unionByName(compared.filter(~col("is_new")))
    # If a name appears in both tiers, prefer the dynamic entry unless it failed and the static one succeeded.
    preferred = max_by(
        struct("*"), struct(isnull("fault"), col("tier") == DYNAMIC)
    ).alias("best")
    fetches = staged(attempts.groupBy("source_name").agg(preferred).select("best.*"))
    # Filter at the file level so that the readings need only one join, against a narrow table.
    selected = validated.files.join(fetches, ["source_name", "tier"], "left_semi")
    files = selected.select(
        *dict.fromkeys(["source_name", "response_id", validated.key, "notation"])
    )
    return store.record_on_demand(
        fetches,
        lambda sources: validated.readings(files.join(sources, "source_name")),
        num_partitions_by_size(validated.records),
    )


def _compare_with_ledger(downloads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add an `is_new` flag to each download, and carry over the `fault` of previously rejected content."""
    content_key = struct("digest", TIME_FORMAT)
    rejected = col("rejected")
    stored = ledger.select(
        "source_name",
        when(col("digest").isNotNull(), content_key).alias("held"),
        rejected,
    )
    fault = when(content_key == rejected.dropFields("fault"), rejected.fault)
    is_new = coalesce(content_key != col("held"), lit(True)) & fault.isNull()
    digest = coalesce(
        "digest", when(col("stamp") == col(KNOWN_STAMP), col("held.digest"))
    )
    joined = downloads.join(stored, "source_name", "left").withColumn("digest", digest)
    return joined.withColumns({"is_new": is_new, "fault": fault}).drop(
        "held", "rejected", KNOWN_STAMP
    )


def _report_completeness(
    manifest: DataFrame, store: SourceStore, fetches: DataFrame, folder: str
) -> DataFrame:
    """Return the stored state of each configured source, warning about missing or stale ones on every run."""
    fetch_outcomes = fetches.select("source_name", col("outcome").alias("latest"))
    fallback = (
        when(isnull("loaded_at"), MISSING)
        .when(col("outcome") == STALE, STALE)
        .otherwise(KEPT)
    )
    state = staged(
        get_active_sources(manifest)
        .select("source_name")
        .join(store.ledger(), "source_name", "left")
        .join(fetch_outcomes, "source_name", "left")
        .select(
            "source_name",
            coalesce("latest", fallback).alias("outcome"),
            *_STATE_COLUMNS,
        )
        .fillna(0, ["n_rows", "n_failures"])
    )
    warn_about(
        state.filter(col("outcome").isin(MISSING, STALE)), "Incomplete store", folder
    )
    return state


def _sort_tiers(tiers: Collection[str]) -> list[str]:
    if not tiers or set(tiers) - set(TIERS):
        raise ValueError(f"Choose one or more of the tiers {TIERS}, not {tiers!r}.")
    return [tier for tier in TIERS if tier in tiers]
