"""Tests for executor-side file writes, listings and reads in stores with many sources, using synthetic count files."""

from counterflow.plans.ingestion import sync_sources
from counterflow.sinks import small_files, source_store
from counterflow.sinks.clustering import FileRangeIndex
from counterflow.sinks.source_store import SourceStore
from counterflow.sources.manifest import create_manifest_from_config
from tests.support import HEADER, rows, create_df


def test_many_sources_are_stored_with_id_ranges_and_holdings(
    spark, many_files, tmp_path
):
    bodies = {"calm 100%": "3,,1\n1,,2", "a/b": "2,,3", "empty": ""}
    urls = {name: f"https://counts.invalid/{n}" for n, name in enumerate(bodies)}
    responses = [
        (urls[name], n, 200, HEADER + body)
        for n, (name, body) in enumerate(bodies.items())
    ]
    responses_df = create_df(
        spark, responses, "url string, response_id bigint, http_status int, body string"
    )
    store = SourceStore(spark, str(tmp_path), rows_per_file=1)
    sync_sources(
        create_manifest_from_config(spark, {"static": urls}),
        store,
        recorded=responses_df,
    )
    expected = [("a/b", 2, 2), ("calm 100%", 1, 3), ("calm 100%", 3, 2)]
    for df in (store.readings(), store.holdings()):
        assert rows(df, "source_name", "station_id", "line_no") == expected
    assert rows(store.ledger(), "source_name", "n_rows") == [
        ("a/b", 1),
        ("calm 100%", 2),
        ("empty", 0),
    ]
    files = rows(store.files(), "lowest_id", "highest_id", "file")
    assert [
        (min_id, max_id)
        for min_id, max_id, file in files
        if (tmp_path / file).is_file()
    ] == [(1, 1), (2, 2), (3, 3)]


def test_sync_does_not_rejoin_readings_or_list_written_files(
    spark, many_files, tmp_path, monkeypatch
):
    urls = {name: f"https://counts.invalid/{name}" for name in ("good", "bad")}
    responses = [
        (urls["good"], 1, 200, HEADER + "7,,1\n7,,2"),
        (urls["bad"], 2, 200, HEADER + "8,,1\n8,,two"),
    ]
    responses_df = create_df(
        spark, responses, "url string, response_id bigint, http_status int, body string"
    )
    store = SourceStore(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(small_files, "list_folders", None)
        patch.setattr(source_store, "lookup_join", None)
        sync_sources(
            create_manifest_from_config(spark, {"static": urls}),
            store,
            recorded=responses_df,
        )
    assert rows(store.files(), "n_rows", "lowest_id", "highest_id") == [(2, 7, 7)]
    assert rows(store.readings(once=True), "source_name", "bike_in") == [
        ("good", 1),
        ("good", 2),
    ]


def test_small_file_load_stages_only_requested_counters(spark, many_files, tmp_path):
    spark.range(10, numPartitions=2).toDF("station_id").write.parquet(
        str(tmp_path / "run=first")
    )
    range_index = FileRangeIndex(spark, str(tmp_path), "station_id bigint")
    ids_df = create_df(spark, [(2,), (2,), (7,), (None,)], "station_id bigint")
    loaded_df = range_index.load(range_index.record("first"), ids_df, everything=None)
    assert (
        rows(loaded_df)
        == rows(spark.read.parquet(*loaded_df.inputFiles()))
        == [(2,), (7,)]
    )
