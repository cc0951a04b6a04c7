"""Test detecting unchanged sources from metadata alone, using synthetic count files and a fake HTTP opener."""

import io
import os
from functools import partial
from urllib.error import HTTPError
from urllib.response import addinfourl

from counterflow.plans.ingestion import refresh_sources, sync_sources
from counterflow.sinks.source_store import SourceStore
from counterflow.sources import downloads
from counterflow.sources.manifest import create_manifest_from_config
from tests.support import HEADER, rows

URL = "https://counts.invalid/year.csv"
OLD_MTIME = 1_700_000_000


def publisher(etag, records):
    """Return a fake `urlopen` that serves one count file with the given ETag."""

    def fake_urlopen(request, timeout):
        if not isinstance(request, str) and request.get_header("If-none-match") == etag:
            raise HTTPError(URL, 304, "Not Modified", {}, None)
        return addinfourl(
            io.BytesIO((HEADER + records).encode()), {"ETag": etag}, URL, 200
        )

    return fake_urlopen


def test_file_is_downloaded_only_when_etag_differs(tmp_path):
    def download(etag, records, cached_etag):
        result = downloads.land_url(
            URL, str(tmp_path), "year.csv", publisher(etag, records), cached_etag
        )
        return (
            result.http_status,
            result.entity_tag,
            (tmp_path / "year.csv").read_text().removeprefix(HEADER),
        )

    assert download('"a"', "1,,1", None) == (200, '"a"', "1,,1")
    assert download('"a"', "1,,2", '"a"') == (304, '"a"', "1,,1")
    assert download('"b"', "1,,3", '"a"') == (200, '"b"', "1,,3")
    assert download('W/"c"', "1,,4", '"b"') == (200, None, "1,,4")


def test_sync_skips_sources_with_stable_metadata_and_refresh_rereads_all(
    spark, tmp_path, monkeypatch
):
    store = SourceStore(spark, str(tmp_path / "store"))
    original_download_changed = downloads.download_changed
    mtimes = {
        "settled": OLD_MTIME,
        "touched": OLD_MTIME,
        "shared": OLD_MTIME,
        "young": tmp_path.stat().st_mtime,
    }
    sources = {name: str(tmp_path / f"{name}.csv") for name in mtimes} | {"web": URL}

    def run_update(update_fn, record):
        """Rewrite each source and run the update. Sizes and ETags stay fixed, so new content shows which were read."""
        monkeypatch.setattr(
            downloads,
            "download_changed",
            partial(original_download_changed, opener=publisher('"a"', record)),
        )
        for name, mtime in mtimes.items():
            (tmp_path / f"{name}.csv").write_text(HEADER + record)
            os.utime(sources[name], (mtime, mtime))
        state_df = update_fn(
            create_manifest_from_config(spark, {"dynamic": sources}), store
        )
        return rows(
            state_df.join(store.readings(), "source_name"),
            "source_name",
            "outcome",
            "bike_in",
        )

    run_update(sync_sources, "1,,1")
    mtimes["touched"] += 1
    sources["alias"] = sources["shared"]
    assert run_update(sync_sources, "1,,2") == [
        ("alias", "loaded", 2),
        ("settled", "unchanged", 1),
        ("shared", "loaded", 2),
        ("touched", "loaded", 2),
        ("web", "unchanged", 1),
        ("young", "loaded", 2),
    ]
    assert rows(
        store.ledger().filter("stamp IS NULL OR digest IS NULL"), "source_name"
    ) == [("young",)]
    reloaded_sources = [
        name
        for name, outcome, bike_count in run_update(refresh_sources, "1,,2")
        if (outcome, bike_count) == ("loaded", 2)
    ]
    assert reloaded_sources == ["settled", "web"]
