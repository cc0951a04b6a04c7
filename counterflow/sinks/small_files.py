"""Write, list and read hundreds of thousands of small Parquet files on the executors using Arrow.

For small files, Spark's built-in writer and reader spend far longer on per-file setup than on the rows, and keep the
full file listing on the driver. This module keeps the paths in a DataFrame instead, relative to a `folder`.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from counterflow.sinks.files import open_storage
from counterflow.storage import StoragePath
from counterflow.workspace import staged

# Up to this many files or folders, Spark's reader is as fast as Arrow.
MANY_FILES = 200
MAX_ROWS_PER_FILE = 1_000_000

_FILES_PER_TASK = 2000
_BATCH_ROWS = 10_000
_BATCH_FILES = 500
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_arrow_accessible(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow can access `folder`. Hadoop-only storage requires Spark's built-in writer and reader."""
    try:
        storage, root = open_storage(StoragePath(spark, folder).uri())
        storage.get_file_info(root)
    except (OSError, ValueError, NotImplementedError):
        return False
    return True


def write_partition_folders(
    df: DataFrame, folder: str, key: str, rows_per_file: int = MAX_ROWS_PER_FILE
) -> None:
    """Write `df`, already sorted by `key` within partitions, to `<folder>/<key>=<value>/part-*`, preserving order.

    Each task buffers one file's rows at a time and publishes the file atomically. A retry overwrites its own files.
    """
    _write_partition_files(
        df, folder, key, rows_per_file, lambda file, table: (), "nothing int"
    ).collect()


def write_with_range_stats(
    df: DataFrame, folder: str, key: str, rows_per_file: int, column: str
) -> DataFrame:
    """Like `write_partition_folders`, but return each `file` with its `n_rows`, `lowest_id` and `highest_id`.

    The ids are the min and max of `column`. Statistics are computed in memory, so no file is listed or reopened.
    """
    schema = "file string, n_rows bigint, lowest_id bigint, highest_id bigint"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_range_stats(file: str, table: pa.Table) -> Iterator[pa.RecordBatch]:
        bounds = pc.min_max(table[column]).as_py()
        yield pa.record_batch(
            [[file], [len(table)], [bounds["min"]], [bounds["max"]]],
            schema=arrow_schema,
        )

    return staged(
        _write_partition_files(
            df, folder, key, rows_per_file, compute_range_stats, schema
        )
    )


def list_folders(subdirs: DataFrame, folder: str, n_subdirs: int) -> DataFrame:
    """Return one row per data `file` in each `place` subdirectory, keeping the other columns of `subdirs`."""
    uri = StoragePath(subdirs.sparkSession, folder).uri()

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(uri)
        for batch in batches:
            indices, files = [], []
            for row_index, subdir in enumerate(batch["place"].to_pylist()):
                for file_info in storage.get_file_info(
                    fs.FileSelector(f"{root}/{subdir}")
                ):
                    if file_info.is_file and not file_info.base_name.startswith(
                        (".", "_")
                    ):
                        indices.append(row_index)
                        files.append(f"{subdir}/{file_info.base_name}")
            yield batch.take(pa.array(indices, pa.int32())).append_column(
                "file", pa.array(files, batch["place"].type)
            )

    schema = StructType(list(subdirs.schema)).add("file", "string")
    return (
        _repartition_paths(subdirs, "place", n_subdirs)
        .mapInArrow(list_files, schema)
        .drop("place")
    )


def read_files(files: DataFrame, folder: str, schema: str, n_files: int) -> DataFrame:
    """Read the roughly `n_files` listed files. Columns of `schema` that `files` has besides `file` are copied from it.

    Spark estimates the result to be as small as the file list, so stage or aggregate it before any join.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    data_cols = [name for name in arrow_schema.names if name not in files.columns]

    def read_batches(
        entry: dict, parquet_file: pq.ParquetFile
    ) -> Iterator[pa.RecordBatch]:
        scalars = {
            f.name: pa.scalar(entry[f.name], f.type)
            for f in arrow_schema
            if f.name in entry
        }
        for batch in parquet_file.iter_batches(columns=data_cols, use_threads=False):
            columns = [
                pa.repeat(scalars[c], len(batch)) if c in scalars else batch[c]
                for c in arrow_schema.names
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return _map_files(
        _repartition_paths(files, "file", n_files), folder, read_batches, schema
    )


def _write_partition_files(
    df: DataFrame,
    folder: str,
    key: str,
    rows_per_file: int,
    stats_fn: Callable[[str, pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    uri = StoragePath(df.sparkSession, folder).uri()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (storage, root), partition_id = (
            open_storage(uri),
            TaskContext.get().partitionId(),
        )
        for (value, file_no), chunks in groupby(
            _split_batches(batches, key, rows_per_file), itemgetter(0)
        ):
            table = pa.Table.from_batches([chunk for _, chunk in chunks])
            partition_dir = f"{key}={_NULL_PARTITION if value is None else str(value).replace('%', '%25')}"
            file = (
                f"{partition_dir}/part-{partition_id:05}-c{file_no:05}.snappy.parquet"
            )
            temp_path = f"{root}/{partition_dir}/.{uuid.uuid4().hex}.partial"
            storage.create_dir(f"{root}/{partition_dir}")
            with storage.open_output_stream(
                temp_path, compression=None, buffer_size=2**16
            ) as output:
                pq.write_table(table, output, store_schema=False)
            storage.move(temp_path, f"{root}/{file}")
            yield from stats_fn(file, table)

    return df.mapInArrow(
        lambda batches: _coalesce_batches(write_batches(batches)), schema
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], key: str, rows_per_file: int
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches where the key changes or a file is full. Yield each chunk with its key value and file number."""
    row_counts = Counter()
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        data = batch.drop_columns([key])
        for value, (start, end) in zip(
            runs.values.to_pylist(),
            pairwise([0, *runs.run_ends.to_pylist()]),
            strict=True,
        ):
            while start < end:
                file_no, rows_in_file = divmod(row_counts[value], rows_per_file)
                length = min(end - start, rows_per_file - rows_in_file)
                yield (value, file_no), data.slice(start, length)
                row_counts[value] += length
                start += length


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to amortize the fixed cost of transferring each batch to Spark."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _BATCH_ROWS or len(buffer) == _BATCH_FILES:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _repartition_paths(paths: DataFrame, column: str, n_paths: int) -> DataFrame:
    n_cores = paths.sparkSession.sparkContext.defaultParallelism
    return paths.repartition(max(n_paths // _FILES_PER_TASK, n_cores), column)


def _map_files(
    files: DataFrame,
    folder: str,
    map_fn: Callable[[dict, pq.ParquetFile], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    uri = StoragePath(files.sparkSession, folder).uri()

    def process_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with storage.open_input_file(f"{root}/{entry['file']}") as input_file:
                yield from map_fn(entry, pq.ParquetFile(input_file))

    return files.mapInArrow(
        lambda batches: _coalesce_batches(process_files(batches)), schema
    )
