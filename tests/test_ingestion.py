"""Tests for downloading and refreshing sources, using local files and fake HTTP responses."""

import hashlib
import io
from urllib.error import HTTPError

import pytest

from counterflow.plans import ingestion
from counterflow.sinks.notices import MAX_LOGGED_ROWS, warn_about
from counterflow.sinks.source_store import SourceStore
from counterflow.sources import downloads, loading
from counterflow.sources.manifest import (
    TIERS,
    get_active_sources,
    create_manifest_from_config,
    get_ordered_sources,
)
from tests.support import HEADER, at, list_data_files, collect_notices, rows


@pytest.fixture
def publisher(tmp_path):
    publisher_dir = tmp_path / "publisher"
    publisher_dir.mkdir()
    (publisher_dir / "closed.csv").write_text(HEADER + "1,,5\n")
    (publisher_dir / "open.csv").write_text(HEADER + "2,,6\n")
    return publisher_dir


@pytest.fixture
def manifest(spark, publisher):
    tiers = {
        "static": {"closed": str(publisher / "closed.csv")},
        "dynamic": {"open": str(publisher / "open.csv")},
    }
    return create_manifest_from_config(spark, tiers)


def test_dynamic_source_overrides_static_source_at_same_position(spark):
    tiers = {
        "dynamic": {2026: "file:///d26", 2024: "file:///d24"},
        "static": {2025: "file:///s25", 2024: "file:///s24"},
    }
    sources_df = get_ordered_sources(create_manifest_from_config(spark, tiers))
    assert rows(sources_df, "source_ordinal", "url") == [
        (0, "file:///s25"),
        (1, "file:///d24"),
        (2, "file:///d26"),
    ]
    assert create_manifest_from_config(spark, {"static": None}).isEmpty()


def test_landing_preserves_bytes_defaults_to_dynamic_tier_and_keeps_file_on_failure(
    manifest, publisher, tmp_path
):
    content = b"\xef\xbb\xbfnot csv\r\n\xff"
    (publisher / "open.csv").write_bytes(content)
    landing_dir = tmp_path / "landing #1"
    size_and_checksum = (len(content), hashlib.sha256(content).hexdigest())
    assert rows(ingestion.land_sources(manifest, str(landing_dir))) == [
        (2, "open.csv", "landed", 200, *size_and_checksum)
    ]

    (publisher / "open.csv").unlink()
    assert rows(ingestion.land_sources(manifest, str(landing_dir))) == [
        (2, "open.csv", "no_response", None, *size_and_checksum)
    ]
    assert [(path.name, path.read_bytes()) for path in landing_dir.iterdir()] == [
        ("open.csv", content)
    ]


def test_unknown_tiers_are_rejected(manifest, tmp_path):
    with pytest.raises(ValueError, match="tiers"):
        ingestion.land_sources(manifest, str(tmp_path), ["weekly"])


class TruncatedResponse(io.BytesIO):
    status = 200
    headers = {"Content-Length": "100"}


def refuse(url, timeout):
    raise HTTPError(url, 503, "unavailable", None, None)


@pytest.mark.parametrize(
    ("answer", "status"),
    [(refuse, 503), (lambda url, timeout: TruncatedResponse(b"half"), None)],
)
def test_failed_or_truncated_download_leaves_only_existing_file(
    monkeypatch, tmp_path, answer, status
):
    (tmp_path / "year.csv").write_text("old")
    monkeypatch.setattr(downloads, "urlopen", answer)
    assert downloads.land_url(
        "https://counts.invalid/year.csv", str(tmp_path), "year.csv"
    ) == (status, None, None)
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("year.csv", "old")
    ]


def test_retry_downloads_only_missing_sources(manifest, publisher, tmp_path):
    landing_dir = tmp_path / "landing"
    (publisher / "open.csv").unlink()
    ingestion.land_missing_sources(manifest, str(landing_dir))
    (publisher / "open.csv").write_text("back")
    (publisher / "closed.csv").write_text("newer")
    state_df = ingestion.land_missing_sources(manifest, str(landing_dir))
    assert rows(state_df, "source_name", "attempts", "landed") == [
        ("closed", 1, True),
        ("open", 2, True),
    ]
    assert (landing_dir / "files" / "closed.csv").read_text() == HEADER + "1,,5\n"


def test_refresh_overwrites_only_dynamic_sources_and_skips_malformed_updates(
    spark, manifest, publisher, tmp_path
):
    store = SourceStore(spark, str(tmp_path / "store"))
    ingestion.refresh_sources(manifest, store, TIERS)
    initial_files = list_data_files(tmp_path / "store")
    (publisher / "closed.csv").write_text(HEADER + "1,,999\n")

    for records, expected in (
        ("2,,7\n", [("open", 7)]),
        ("2,,broken\n", [("open", 7)]),
        ("", []),
    ):
        (publisher / "open.csv").write_text(HEADER + records)
        ingestion.refresh_sources(manifest, store)
        assert rows(store.readings(), "source_name", "bike_in") == [
            ("closed", 5),
            *expected,
        ]
    assert initial_files.items() < list_data_files(tmp_path / "store").items()
    assert len(list(tmp_path.rglob("folder=closed"))) == 1


def test_landing_preserves_valid_file_names_and_reports_sanitized_ones(
    spark, publisher, tmp_path
):
    names = ["Zürich 2025", "n" * 200, "100% a+b:[c]", "../escape", "é" * 126]
    manifest_df = create_manifest_from_config(
        spark, {"dynamic": dict.fromkeys(names, str(publisher / "open.csv"))}
    )
    reported_names = [
        name
        for _, name, *_ in rows(
            ingestion.land_sources(manifest_df, str(tmp_path / "raw"))
        )
    ]
    assert reported_names[:3] == [
        "Zürich 2025.csv",
        "n" * 200 + ".csv",
        "100% a+b:[c].csv",
    ]
    assert sorted(reported_names) == sorted(
        path.name for path in (tmp_path / "raw").iterdir()
    )


def test_filesystem_sources_are_read_in_place_with_per_source_time_formats(
    spark, tmp_path
):
    contents = {
        "us [1].csv": "1,03/04/2024 08:00",
        "eu/a.csv": "2,03/04/2024 08:00\n2,",
        "eu/b ü%.csv": "2,31/03/2024 02:30",
        "iso.csv": "3,2024-04-03T08:00",
        "broken/good.csv": "4,03/04/2024 08:00",
        "broken/bad.csv": "4,2024-04-03 08:00",
    }
    for name, records in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(HEADER + records)
    # Use viewfs:// because only Spark's built-in readers can open this scheme.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.counts.link./in", tmp_path.as_uri()
    )
    time_formats = {
        "us*": "MM/dd/yyyy HH:mm",
        "eu": "dd/MM/yyyy HH:mm",
        "iso.csv": None,
        "broken": "dd/MM/yyyy HH:mm",
    }
    sources = {
        path: {"url": f"viewfs://counts/in/{path}", "time_format": pattern}
        for path, pattern in time_formats.items()
    }
    loaded_df = loading.load_counts(
        get_active_sources(create_manifest_from_config(spark, {"static": sources})),
        folder=str(tmp_path),
    )
    assert rows(loaded_df, "station_id", "ts") == [
        (1, at("2024-03-04 08:00")),
        (2, None),
        (2, at("2024-03-31 02:30")),
        (2, at("2024-04-03 08:00")),
        (3, at("2024-04-03 08:00")),
    ]
    assert collect_notices(tmp_path, "source_name", "verdict") == [
        ("broken", "bad_records")
    ]


def test_http_and_filesystem_sources_are_loaded_together(
    spark, publisher, tmp_path, monkeypatch
):
    host = "https://counts.invalid"
    real_urlopen = downloads.urlopen
    monkeypatch.setattr(
        downloads,
        "urlopen",
        lambda url, timeout: real_urlopen(url.replace(host, publisher.as_uri())),
    )
    sources = {
        "open": f"{host}/open.csv",
        "gone": f"{host}/gone.csv",
        "closed": f"{publisher}/closed.csv",
    }
    sources["mistyped"] = "htps://counts.invalid/open.csv"
    loaded_df = loading.load_counts(
        get_active_sources(create_manifest_from_config(spark, {"static": sources})),
        folder=str(tmp_path),
    )
    assert rows(loaded_df, "source_name", "bike_in") == [("closed", 5), ("open", 6)]
    assert collect_notices(tmp_path, "source_name", "verdict") == [
        ("gone", "no_response"),
        ("mistyped", "no_response"),
    ]


def test_notices_over_log_limit_are_written_in_full_to_output_dir(
    spark, tmp_path, caplog
):
    warn_about(spark.range(MAX_LOGGED_ROWS * 3), "Example", str(tmp_path))
    assert (
        len(caplog.messages) == MAX_LOGGED_ROWS + 1
        and str(tmp_path) in caplog.messages[-1]
    )
    assert collect_notices(tmp_path, "id") == [(n,) for n in range(MAX_LOGGED_ROWS * 3)]
