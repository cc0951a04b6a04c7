"""Tests for DeliveryStore compaction by counter and file pruning."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from counterflow.plans import queries
from counterflow.sinks import tables as stored_tables
from counterflow.sinks.clustering import FILE_SCHEMA, prune_files_by_id, with_scan_costs
from counterflow.sinks.delivery_store import DeliveryStore
from counterflow.sources import tables
from tests.support import create_readings_df, rows, run_sql, create_df

LIMIT = 250


def create_station_ids_df(spark, *ids):
    return create_df(spark, [(station_id,) for station_id in ids], "station_id bigint")


@pytest.fixture(scope="module")
def compacted(spark, rough_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("deliveries"))
    scan_costs = rows(
        queries.compact_store_by_counter(spark, rough_dir, store_dir, LIMIT)
    )
    return (
        DeliveryStore(
            spark, store_dir, tables.readings(spark, rough_dir).schema.toDDL()
        ),
        scan_costs,
    )


def test_compacted_files_are_bounded_globally_sorted_and_preserve_all_rows(
    spark, rough_dir, compacted
):
    store, keys_per_file = compacted[0], []
    for file, n_rows, min_id, max_id in rows(store.files()):
        records = pq.ParquetFile(f"{store.path}/{file}").read().to_pylist()
        keys_per_file.append(
            [(row["station_id"], row["ts"] is None, row["ts"]) for row in records]
        )
        assert (n_rows, min_id, max_id) == (
            len(records),
            records[0]["station_id"],
            records[-1]["station_id"],
        )
    all_keys = [
        key
        for file_keys in sorted(keys_per_file, key=lambda keys: (keys[0], keys[-1]))
        for key in file_keys
    ]
    assert all_keys == sorted(all_keys) and max(map(len, keys_per_file)) == LIMIT
    assert len(keys_per_file) <= 2 * -(-len(all_keys) // LIMIT)
    assert rows(store.readings()) == rows(tables.readings(spark, rough_dir))


def test_scan_costs_per_counter_match_file_statistics(rough_dir, compacted):
    (store, scan_costs), zero_fill = (
        compacted,
        "if(isnan({0}), 0, coalesce({0}, 0))::DOUBLE".format,
    )
    sql = f"SELECT fk_standort, count(*), sum({zero_fill('velo_in')} + {zero_fill('velo_out')}) FROM counter_readings GROUP BY 1"
    assert [row[:3] for row in scan_costs] == sorted(
        tuple(row.values()) for row in run_sql(sql, rough_dir).to_pylist()
    )
    files = rows(store.files(), "n_rows", "lowest_id", "highest_id")
    for station_id, n_rows, _, *metrics in scan_costs:
        row_counts = [
            row_count
            for row_count, min_id, max_id in files
            if min_id <= station_id <= max_id
        ]
        assert (
            metrics == [len(row_counts), sum(row_counts), len(files)]
            and n_rows <= sum(row_counts) <= n_rows + 2 * LIMIT
        )


def test_read_prunes_files_by_counter_unless_path_limit_is_exceeded(
    spark, compacted, monkeypatch
):
    store = compacted[0]
    expected = rows(store.readings().filter("station_id IN (12, 21)"))
    for max_paths, allowed_file_counts in (
        (100, range(2, 5)),
        (1, [store.files().count()]),
    ):
        monkeypatch.setattr(stored_tables, "MOST_NAMED_PATHS", max_paths)
        selected_df = store.readings(
            create_station_ids_df(spark, 12, 21, 21, None, -99)
        )
        assert (
            rows(selected_df) == expected
            and sum(store.path in path for path in selected_df.inputFiles())
            in allowed_file_counts
        )


def test_file_pruning_and_scan_costs_match_brute_force_search(spark, spread_out):
    rng = random.Random(2)
    files = [
        (
            f"f{n:03}",
            n,
            min_id := rng.randrange(300),
            min_id + rng.choice((0, 1, 9, 150)),
        )
        for n in range(200)
    ]
    ids = sorted(rng.sample(range(-5, 460), 25))
    files_df = create_df(spark, files, FILE_SCHEMA)
    files_by_id = {
        station_id: [file for file in files if file[2] <= station_id <= file[3]]
        for station_id in ids
    }
    assert rows(
        prune_files_by_id(files_df, create_station_ids_df(spark, *ids))
    ) == sorted({file for matches in files_by_id.values() for file in matches})
    assert rows(with_scan_costs(files_df, create_station_ids_df(spark, *ids))) == [
        (station_id, len(matches), sum(file[1] for file in matches))
        for station_id, matches in files_by_id.items()
    ]


def test_append_works_after_compaction_and_failed_compaction_leaves_store_unchanged(
    spark, tmp_path, monkeypatch
):
    delivery_df = create_readings_df(
        spark, [(n % 5, "2024-01-01", n) for n in range(20)]
    )
    store = DeliveryStore(spark, str(tmp_path), delivery_df.schema.toDDL())
    store.append(delivery_df)
    pre_compaction_df = store.readings()
    store.compact(4)
    store.append(delivery_df)
    assert (
        store.readings(create_station_ids_df(spark, 3)).count() == 8
        and pre_compaction_df.count() == 20
    )

    files_before = rows(store.files())
    original_record = store._ranges.record
    monkeypatch.setattr(
        store._ranges,
        "record",
        lambda run_id: (
            delete_one_parquet_file(tmp_path / f"run={run_id}"),
            original_record(run_id),
        ),
    )
    with pytest.raises(RuntimeError, match="left as it was"):
        store.compact(4)
    assert rows(store.files()) == files_before


def test_many_small_files_are_read_without_passing_paths_to_spark(
    spark, compacted, many_files
):
    store = compacted[0]
    selected_df = store.readings(create_station_ids_df(spark, 12, 21, 21, None, -99))
    assert (
        rows(selected_df)
        == rows(store.readings().filter("station_id IN (12, 21)"))
        != []
    )
    assert not any(store.path in path for path in selected_df.inputFiles())


def delete_one_parquet_file(directory: Path) -> None:
    max(directory.glob("*.parquet")).unlink()
