"""Shared storage for intermediate results and for the output of runs that specify no output folder."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from counterflow.storage import ScratchFolder, StoragePath

log = logging.getLogger("counterflow")

_application_scratch: WeakKeyDictionary[SparkContext, ScratchFolder] = (
    WeakKeyDictionary()
)
_scoped_scratch: ContextVar[ScratchFolder | None] = ContextVar("scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave it unset. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="counterflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output folder for a run and log its location. It is retained after the application exits."""
    folder = f"{get_shared_folder(spark)}/output/{job_name}-{uuid.uuid4().hex}"
    log.info("Writing to %s", folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, deleted when the innermost `scratch_scope` (or, if none, the application) exits."""
    sc = spark.sparkContext
    if sc not in _application_scratch:
        scratch = ScratchFolder(spark, get_shared_folder(spark))
        if not sc.master.startswith("local") and StoragePath(
            spark, scratch.path
        ).uri().startswith("file:"):
            _require_shared_storage(spark, f"{scratch.path}/probe")
        _application_scratch[sc] = scratch
    return (
        f"{(_scoped_scratch.get() or _application_scratch[sc]).path}/{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block on exit. Intended for applications that run several jobs in sequence."""
    scratch = ScratchFolder(spark, get_shared_folder(spark))
    token = _scoped_scratch.set(scratch)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        scratch.remove()


def checkpoint_to_shared_storage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to a path from `new_scratch_path` and read it back.

    Compared with a checkpoint, the table is smaller, supports column pruning and has accurate size statistics.
    Iterative joins need these statistics: a checkpoint inherits its plan's size estimate, which multiplies with
    every join until query planning stalls.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _require_shared_storage(spark: SparkSession, path: str) -> None:
    """Verify with a test write that executors share `path`, as a `file:` URI may be a network mount or local disk."""
    n_tasks = spark.sparkContext.defaultParallelism
    spark.range(n_tasks, numPartitions=n_tasks).write.parquet(path)
    if len(StoragePath(spark, path).visible_files()) < n_tasks:
        raise RuntimeError(
            "spark.checkpoint.dir names a local folder that the executors do not share."
        )
