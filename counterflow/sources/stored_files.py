"""List and read text files on the executors, taking their paths from a DataFrame column.

Spark's readers take a list of paths on the driver and check each one there. Here, one stage lists the files, the
splits are DataFrame rows, and another stage reads them, so no single-node step scales with the number of files.
Tasks access storage through Arrow. Paths that Arrow cannot open are flagged to fall back to Spark's own reader.
"""

import io
import re
import time
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    explode,
    greatest,
    lit,
    regexp_extract,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from counterflow.functions.checksums import checksum
from counterflow.operators.sizing import get_conf_bytes, num_partitions_by_size
from counterflow.sinks.files import open_storage

# Lines that start within the same byte range of this size are emitted as one block.
BLOCK_BYTES = 2**14

# Storage timestamps are coarse and subject to clock skew, so a newer file may change without its mtime changing.
MIN_FILE_AGE_SECONDS = 300

_LISTING_SCHEMA = pa.schema(
    {
        "path": "string",
        "file_path": "string",
        "n_bytes": "int64",
        "modified": "int64",
        "needs_spark": "bool",
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "file_id": "int64",
        "split": "int64",
        "block_no": "int64",
        "read_no": "int64",
        "n_lines": "int64",
        "content": "binary",
    }
)
_ROWS_PER_BATCH = 512
_BUFFER_BYTES = 2**20
# Estimated cost of opening a file, expressed as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 2**18
# Compressed file extensions: formats that Arrow can decompress, and formats that use Hadoop-specific framing.
_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst")
_HADOOP_COMPRESSED_EXTENSIONS = (".deflate", ".lz4", ".snappy")


def list_files(paths: DataFrame) -> DataFrame:
    """List the files matching each distinct `path`, which is a file, directory or glob with a URI scheme.

    An existing path is never treated as a glob, and hidden files are included only when named explicitly.
    Rows have `file_path`, `n_bytes` and `modified`. A path flagged `needs_spark` gets one row with these null.
    """

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        rows = (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in _list_path(path, fs_cache)
        )
        return _iter_record_batches(rows, _LISTING_SCHEMA)

    partitioned_paths = (
        paths.select("path")
        .dropna()
        .repartition(num_partitions_by_size(paths), "path")
        .distinct()
    )
    return partitioned_paths.mapInArrow(
        list_partition, from_arrow_schema(_LISTING_SCHEMA)
    )


def compute_path_fingerprints(files: DataFrame) -> DataFrame:
    """Hash each `path`'s file names, sizes and mtimes into `stamp`, or null if any mtime is unknown or too recent."""
    is_stable = (
        col("modified")
        .between(1, time.time_ns() - MIN_FILE_AGE_SECONDS * 10**9)
        .eqNullSafe(True)
    )
    fingerprint = when(
        bool_and(is_stable), checksum("file_path", "n_bytes", "modified")
    )
    return files.groupBy("path").agg(fingerprint.alias("stamp"))


def read_blocks(files: DataFrame) -> DataFrame:
    """Read listed files, keyed by `file_id`, into `content` blocks of `n_lines` whole lines. Large files are split.

    `read_no` is the block's line offset within its `split`, while `block_no` is independent of split boundaries.
    A file that is unreadable or has changed since it was listed yields a block with null `n_lines`.
    """
    spark = files.sparkSession
    n_bytes = col("n_bytes")
    total_cost_bytes = files.agg(
        zeroifnull(F.sum(n_bytes + _FILE_OPEN_COST_BYTES))
    ).first()[0]
    bytes_per_core = total_cost_bytes // spark.sparkContext.defaultParallelism
    bytes_per_task = min(
        get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes"), bytes_per_core
    )
    split_bytes = max(1, bytes_per_task // BLOCK_BYTES) * BLOCK_BYTES
    n_tasks = max(1, total_cost_bytes // max(split_bytes, _FILE_OPEN_COST_BYTES))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        splits = (split for batch in batches for split in batch.to_pylist())
        return _iter_record_batches(
            (
                block
                for split in splits
                for block in _read_split(split, split_bytes, fs_cache)
            ),
            _BLOCK_SCHEMA,
        )

    is_compressed = regexp_extract("file_path", r"\.\w+\z", 0).isin(
        *_COMPRESSED_EXTENSIONS
    )
    max_offset = when(is_compressed, 0).otherwise(greatest(n_bytes - 1, lit(0)))
    splits = files.withColumn(
        "split", explode(sequence(lit(0), max_offset, lit(split_bytes)))
    )
    return splits.repartition(n_tasks, "file_id", "split").mapInArrow(
        read_partition, from_arrow_schema(_BLOCK_SCHEMA)
    )


class _FileSystemCache(dict):
    """Per-task file system cache, keyed by scheme and host. Connecting can take longer than reading a small file."""

    def locate(self, path: str) -> tuple[fs.FileSystem, str, str, str]:
        """Resolve `path` to its file system, Spark root prefix, Arrow root prefix and root-relative path."""
        spark_root, relative_path = re.fullmatch(
            r"([\w+.-]+:(?://[^/]*)?)(.*)", path, re.DOTALL
        ).groups()
        if spark_root not in self:
            self[spark_root] = open_storage(f"{spark_root}/")
        filesystem, arrow_root = self[spark_root]
        return filesystem, spark_root, arrow_root.rstrip("/"), relative_path


def _list_path(path: str, fs_cache: _FileSystemCache) -> list[dict]:
    spark_fallback = [{"path": path, "needs_spark": True}]
    try:
        filesystem, spark_root, arrow_root, relative_path = fs_cache.locate(path)
        path_info = filesystem.get_file_info(arrow_root + relative_path)
        matches = (
            _glob(filesystem, arrow_root, relative_path)
            if path_info.type == fs.FileType.NotFound
            else [path_info]
        )
        entries = (
            entry
            for match in matches
            for entry in (
                [match] if match.is_file else _entries(filesystem, match.path)
            )
        )
        visible_entries = (
            entry
            for entry in entries
            if path_info.is_file or not entry.base_name.startswith((".", "_"))
        )
        files = {entry.path: entry for entry in visible_entries if entry.is_file}
    except (OSError, ValueError, NotImplementedError):
        return spark_fallback
    if any(name.endswith(_HADOOP_COMPRESSED_EXTENSIONS) for name in files):
        return spark_fallback
    rows = (
        (path, spark_root + name[len(arrow_root) :], file.size, file.mtime_ns, False)
        for name, file in files.items()
    )
    return [dict(zip(_LISTING_SCHEMA.names, row, strict=True)) for row in rows]


def _glob(filesystem: fs.FileSystem, directory: str, pattern: str) -> list[fs.FileInfo]:
    """Expand a Hadoop glob under `directory`, listing only the levels that contain a wildcard."""
    if brace_group := re.search(r"(?<!\\)\{([^{}]*)\}", pattern):
        patterns = (
            pattern[: brace_group.start()] + option + pattern[brace_group.end() :]
            for option in brace_group[1].split(",")
        )
        return [
            match
            for expanded_pattern in patterns
            for match in _glob(filesystem, directory, expanded_pattern)
        ]
    segment, _, remaining_pattern = pattern.strip("/").partition("/")
    if re.search(r"[*?\[\\]", segment):
        fnmatch_pattern = re.sub(
            r"\\(.)|\[\^", lambda token: f"[{token[1]}]" if token[1] else "[!", segment
        )
        matches = [
            entry
            for entry in _entries(filesystem, directory)
            if fnmatchcase(entry.base_name, fnmatch_pattern)
        ]
    else:
        matches = [
            entry
            for entry in filesystem.get_file_info([f"{directory}/{segment}"])
            if entry.type != fs.FileType.NotFound
        ]
    if not remaining_pattern:
        return matches
    return [
        match
        for entry in matches
        if not entry.is_file
        for match in _glob(filesystem, entry.path, remaining_pattern)
    ]


def _entries(filesystem: fs.FileSystem, directory: str) -> list[fs.FileInfo]:
    return filesystem.get_file_info(
        fs.FileSelector(directory or "/", allow_not_found=True)
    )


def _read_split(
    split: dict, split_bytes: int, fs_cache: _FileSystemCache
) -> Iterator[dict]:
    start = split["split"]
    split_key = {"file_id": split["file_id"], "split": split["split"]}
    line_offset = 0
    try:
        filesystem, _, arrow_root, relative_path = fs_cache.locate(split["file_path"])
        path = arrow_root + relative_path
        is_compressed = relative_path.endswith(_COMPRESSED_EXTENSIONS)
        raw_stream = (
            filesystem.open_input_stream(path)
            if is_compressed
            else filesystem.open_input_file(path)
        )
        with io.BufferedReader(raw_stream, _BUFFER_BYTES) as stream:
            for block_no, content in _iter_line_blocks(
                stream, start, float("inf") if is_compressed else start + split_bytes
            ):
                n_lines = content.count(b"\n")
                yield split_key | {
                    "block_no": block_no,
                    "read_no": line_offset,
                    "n_lines": n_lines,
                    "content": content,
                }
                line_offset += n_lines
        current_info = filesystem.get_file_info(path)
        is_valid_read = (current_info.size, current_info.mtime_ns) == (
            split["n_bytes"],
            split["modified"],
        )
    except (OSError, ValueError):
        is_valid_read = False
    if not is_valid_read:
        yield split_key


def _iter_line_blocks(
    stream: BinaryIO, start: int, end: float
) -> Iterator[tuple[int, bytes]]:
    """Yield numbered blocks of the lines starting in byte range [`start`, `end`). The last may extend past `end`."""
    position = start and stream.seek(start - 1) + len(stream.readline())
    while position < end and (
        content := stream.read(BLOCK_BYTES - position % BLOCK_BYTES)
    ):
        if not content.endswith(b"\n"):
            content += stream.readline()
        yield position // BLOCK_BYTES, content
        position += len(content)


def _iter_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
