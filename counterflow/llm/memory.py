"""Utilities for limiting the memory that Python workers retain between tasks.

An executor reuses several workers in turn, and each would otherwise retain the peak memory of its tasks.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import SparkSession

from counterflow.session import temporary_settings

BATCH_BYTES = 2**21

ArrowTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap Arrow batches at about `BATCH_BYTES`, since the JVM and the worker each hold several copies."""
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def release_memory() -> None:
    """Release unused memory to the OS from Arrow's allocator and the system allocator used by NumPy and others."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_memory_release(step: ArrowTransform) -> ArrowTransform:
    """Wrap a `mapInArrow` function to release unused memory after each batch, and its own state when it finishes."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in step(batches):
            yield batch
            del batch
            release_memory()
        release_memory()

    return wrapper
