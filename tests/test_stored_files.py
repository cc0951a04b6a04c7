"""Test listing and reading source files on the executors. All files are synthetic."""

import gzip
import io
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, lit, right

from counterflow.session import temporary_settings
from counterflow.sources import csv_files, loading, stored_files
from counterflow.sources.fetching import fetch
from counterflow.sources.stored_files import BLOCK_BYTES
from counterflow.storage import StoragePath
from counterflow.workspace import staged
from tests.support import HEADER, rows, create_df

LINE_LENGTHS = (0, 1, BLOCK_BYTES - 2, BLOCK_BYTES - 1, BLOCK_BYTES, 3 * BLOCK_BYTES)


def create_sources_df(spark, *paths):
    return create_df(
        spark,
        [(str(path), str(path)) for path in paths],
        "source_name string, url string",
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(LINE_LENGTHS)), st.integers(1, 3))
def test_blocks_are_line_aligned_and_independent_of_split_size(
    line_lengths, blocks_per_split
):
    content = b"\n".join(b"x" * length for length in line_lengths)
    split_size = blocks_per_split * BLOCK_BYTES
    unsplit_blocks = list(
        stored_files._iter_line_blocks(io.BytesIO(content), 0, len(content))
    )
    splits = (
        stored_files._iter_line_blocks(io.BytesIO(content), start, start + split_size)
        for start in range(0, len(content), split_size)
    )
    assert [block for split in splits for block in split] == unsplit_blocks
    assert b"".join(block for _, block in unsplit_blocks) == content and all(
        block.endswith(b"\n") for _, block in unsplit_blocks[:-1]
    )


def test_executor_file_listing_matches_spark_listing(spark, tmp_path):
    for name in (
        "a/1.csv",
        "a/2.csv",
        "a/_SUCCESS",
        "a/.1.crc",
        "a/deep/3.csv",
        "b/1.csv",
        "b/x*y.csv",
        "c/ü %.txt",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("")
    globs = (
        "a",
        "a/",
        "a/1.csv",
        "*",
        "*/1.csv",
        "{a,c}/*",
        "a/[^1].csv",
        "?/[1-2].{csv,txt}",
        r"b/x\*y.csv",
        "no/*",
    )
    paths = [f"file:{tmp_path}/{glob}" for glob in globs]
    paths_df = create_df(spark, [(path,) for path in paths], "path string")
    executor_listing = rows(stored_files.list_files(paths_df), "path", "file_path")
    spark_listing = (
        (path, StoragePath(spark, path).visible_files().values()) for path in paths
    )
    assert executor_listing == sorted(
        (path, glob.replace("\\", ""))
        for path, matches in spark_listing
        for glob in matches
    )


def test_file_reads_match_in_memory_content_regardless_of_splits_and_compression(
    spark, tmp_path
):
    records = "".join(f"{n},,1,Brücke\r\n" + "\n" * (n % 3) for n in range(6000))
    body = "\ufeff" + "\r\n" * 20_000 + HEADER + records + "9"
    for name, compress in {
        "plain.csv": bytes,
        "packed.csv.gz": gzip.compress,
        "framed.csv.deflate": zlib.compress,
    }.items():
        (tmp_path / name).write_bytes(compress(body.encode()))
    expected = csv_files.from_bodies(
        create_df(spark, [(n, body) for n in (1, 2, 3)], "id bigint, body string"), "id"
    )
    sources_df = create_sources_df(spark, *tmp_path.iterdir())
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        multi_split_result = fetch(sources_df)
    assert multi_split_result.content.select("split").distinct().count() > 8
    assert rows(multi_split_result.files().headers) == rows(expected.headers)
    assert rows(multi_split_result.files().records) == rows(expected.records)
    assert rows(multi_split_result.digests()) == rows(fetch(sources_df).digests())


def test_file_modified_or_deleted_after_listing_is_flagged(spark, tmp_path):
    for name in "123":
        (tmp_path / name).write_text("line\n")
    files_df = staged(
        stored_files.list_files(
            create_df(spark, [(f"file:{tmp_path}",)], "path string")
        )
    )
    (tmp_path / "1").write_text("another line\n")
    (tmp_path / "2").unlink()
    blocks_df = stored_files.read_blocks(
        files_df.withColumn("file_id", right("file_path", lit(1)).cast("bigint"))
    )
    assert rows(blocks_df.filter("n_lines IS NULL"), "file_id") == [(1,), (2,)]


def test_many_sources_load_without_per_file_driver_calls(spark, tmp_path, monkeypatch):
    n_sources = 10_000
    for n in range(n_sources):
        (tmp_path / f"{n}.csv").write_text(f"{HEADER}{n},,1\n\n{n},,2\n")
    source_name_col = col("id").cast("string").alias("source_name")
    sources_df = spark.range(n_sources).select(
        source_name_col, format_string(f"{tmp_path}/%s.csv", "id").alias("url")
    )
    monkeypatch.setattr(StoragePath, "visible_files", None)
    monkeypatch.setattr(csv_files, "line_blocks", None)
    loaded_df = loading.load_counts(sources_df, folder=str(tmp_path))
    assert not any(str(tmp_path) in path for path in loaded_df.inputFiles())
    assert rows(loaded_df, "station_id", "source_name", "line_no", "bike_in") == [
        (n, str(n), 2 * bike_count, bike_count)
        for n in range(n_sources)
        for bike_count in (1, 2)
    ]
