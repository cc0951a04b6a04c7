"""Spark settings that keep the memory usage of write tasks bounded regardless of table size."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from counterflow.operators.sizing import get_conf_bytes
from counterflow.session import temporary_settings

SPLIT_BYTES = 32 * 2**20

# An open Parquet file needs buffers for every column, whereas a text file needs only one.
MAX_OPEN_PARQUET_FILES = 128
MAX_OPEN_TEXT_FILES = 256


def limit_split_size(spark: SparkSession) -> AbstractContextManager:
    """Cap input splits at `SPLIT_BYTES`, since a reading takes over ten times its on-disk size during a sort."""
    conf_key = "spark.sql.files.maxPartitionBytes"
    return temporary_settings(
        spark, {conf_key: str(min(get_conf_bytes(spark, conf_key), SPLIT_BYTES))}
    )


@contextmanager
def fanning_out(
    spark: SparkSession, most_open_files: int = MAX_OPEN_PARQUET_FILES
) -> Iterator[None]:
    """Enable concurrent writers, so each task keeps one file open per output partition instead of sorting its rows.

    A task with more than `most_open_files` output partitions falls back to sorting the rest of its size-capped split.
    """
    with limit_split_size(spark):
        with temporary_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(most_open_files)}
        ):
            yield
