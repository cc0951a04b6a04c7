"""DataFrame size estimation for broadcast decisions and partition counts."""

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from counterflow.workspace import checkpoint_to_shared_storage

BYTES_PER_TASK = 16 * 2**20
ROWS_PER_TASK = 1_000_000

_FIELD_BYTES = 16
_UNIT_BYTES = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the file-based size estimate that Spark uses to choose join strategies, as shown by `explain("cost")`."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def may_exceed_size_estimate(df: DataFrame) -> bool:
    """Check for arrays, maps or explodes, since Spark's estimate ignores collection lengths and exploded rows."""
    has_collections = any(
        isinstance(field.dataType, (ArrayType, MapType)) for field in df.schema
    )
    return (
        has_collections
        or "Generate " in df._jdf.queryExecution().optimizedPlan().toString()
    )


def checkpoint_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and return it with its in-memory size in bytes, estimated from its values in the same pass."""
    row_bytes = lit(_FIELD_BYTES * len(df.columns))
    observation = Observation()
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    df = checkpoint_to_shared_storage(
        df.observe(observation, F.sum(row_bytes).alias("n_bytes"))
    )
    return df, observation.get["n_bytes"] or 0


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes, negative if broadcasts are off."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Parse a size-valued session config, such as `128m`, into bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgt]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(amount) * _UNIT_BYTES[unit]


def num_partitions_by_size(df: DataFrame) -> int:
    """Return a partition count for a compute-heavy stage that Spark would otherwise coalesce into too few tasks.

    The count is at least one per core and grows with the input size, up to `spark.sql.shuffle.partitions`.
    """
    spark = df.sparkSession
    n_partitions = min(
        estimate_plan_bytes(df) // BYTES_PER_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def num_partitions_by_rows(df: DataFrame, n_rows: int | None = None) -> int:
    """Return a partition count for a memory-heavy stage: one per `ROWS_PER_TASK` rows, and at least one per core.

    Omitting `n_rows` triggers a count, which for a stored table reads only the file footers.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return max(
        -(-n_rows // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
    )
