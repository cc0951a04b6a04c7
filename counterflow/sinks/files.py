"""Stream files from tasks to shared storage under custom names, which Spark's writers do not support."""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pandas_udf

from counterflow.operators.sizing import num_partitions_by_size
from counterflow.session import temporary_settings
from counterflow.storage import StoragePath
from counterflow.workspace import checkpoint_to_shared_storage

BATCH_BYTES = 2**21

_READ_BYTES = 2**20


class IncompleteContentError(Exception):
    """Raised when a source stream ends before the file's content is complete."""


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Eagerly write each row's `content` to `folder` as `file_name`, and return the names with their `n_bytes`."""
    folder = StoragePath(files.sparkSession, folder).uri()
    write_udf = make_transfer_udf(
        lambda content, name: (write_atomically([content], folder, name),),
        n_bytes="bigint",
    )
    write_result = write_udf(col("content").cast("binary"), "file_name")
    partitioned = files.repartition(num_partitions_by_size(files), "file_name")
    return execute_transfers(
        partitioned.select("file_name", write_result.n_bytes.alias("n_bytes"))
    )


def execute_transfers(transfers: DataFrame) -> DataFrame:
    """Eagerly run transfers whose content is a column, capping Arrow batches at about `BATCH_BYTES` plus one file."""
    with temporary_settings(
        transfers.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    ):
        return checkpoint_to_shared_storage(transfers)


def make_transfer_udf(
    transfer_fn: Callable[..., tuple], **result_types: str
) -> Callable[..., Column]:
    """Wrap a file transfer in a pandas UDF, marked nondeterministic so Spark does not duplicate or reorder it."""

    def transfer_batch(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            list(map(transfer_fn, *columns)), columns=list(result_types), dtype=object
        )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in result_types.items()
    )
    return pandas_udf(transfer_batch, schema).asNondeterministic()


def write_atomically(chunks: Iterable[bytes], folder: str, name: str) -> int:
    """Write to a unique hidden temp file, then rename it, so failed or retried tasks never expose partial output."""
    filesystem, root = open_storage(folder)
    filesystem.create_dir(root)
    temp_path = f"{root}/.{uuid.uuid4().hex}.partial"
    output = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with output:
            n_bytes = sum(output.write(chunk) for chunk in chunks)
    except IncompleteContentError:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{root}/{name}")
    return n_bytes


def get_size_and_digest(folder: str, name: str) -> tuple[int | None, str | None]:
    """Return a file's size and SHA-256 digest, or `(None, None)` if it does not exist."""
    filesystem, root = open_storage(folder)
    file_info = filesystem.get_file_info(f"{root}/{name}")
    if not file_info.is_file:
        return None, None
    digest = hashlib.sha256()
    with filesystem.open_input_stream(file_info.path, compression=None) as stream:
        while chunk := stream.read(_READ_BYTES):
            digest.update(chunk)
    return file_info.size, digest.hexdigest()


def open_storage(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path, mapping the `s3a` scheme to Arrow's `s3`."""
    if folder.startswith(("file:", "/")):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3a:", "s3:", folder), safe=":/@"))
