"""Row numbers and running aggregates over groups of any size.

A standard window sorts each group in a single task. These operators first range-partition the rows by the
sort order, so a large group spans many partitions. Windows then run within each partition, and per-partition
summaries carry the result across partition boundaries.

Group columns (`by`) must not be null, and `order_by` should have few ties, as ties cannot span partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from counterflow.operators.joins import Lookup, lookup_join
from counterflow.operators.sizing import (
    get_broadcast_threshold,
    may_exceed_size_estimate,
    estimate_plan_bytes,
)
from counterflow.workspace import staged

ROWS_PER_WINDOW = 1_000_000

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: SortOrder,
    by: Sequence[str] = (),
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if `by` is empty.

    Groups of up to `rows_per_window` rows, and tables small enough to broadcast, use a standard window with a
    single shuffle. Only the remaining rows are range-partitioned.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*by).orderBy(*order_by))
        .cast("bigint")
        .alias(output_col)
    )
    if estimate_plan_bytes(df) <= get_broadcast_threshold(
        df.sparkSession
    ) and not may_exceed_size_estimate(df):
        return df.select("*", row_number)
    if not by:
        return _with_partitioned_row_number(df, output_col, order_by, by)
    oversized_groups = Lookup(
        staged(_find_oversized_groups(df, by, rows_per_window).select(*by))
    )
    numbered_small_groups = oversized_groups.join(df, by, "left_anti").select(
        *df.columns, row_number
    )
    return numbered_small_groups.unionByName(
        _with_partitioned_row_number(
            oversized_groups.join(df, by, "left_semi"), output_col, order_by, by
        )
    )


def _with_partitioned_row_number(
    df: DataFrame, output_col: str, order_by: SortOrder, by: Sequence[str]
) -> DataFrame:
    """Number each row by its position in its sorted partition plus its group's offset for that partition."""
    group_cols = list(by) or ["_all"]
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    partitioned = _materialize_range_partitions(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    n_preceding = zeroifnull(
        F.sum("_n_rows").over(
            _cumulative_window(Window.partitionBy(*group_cols).orderBy("_slice"), -1)
        )
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(count("*").alias("_n_rows"), F.min("_place").alias("_first_place"))
        .select(
            *group_cols,
            "_slice",
            (n_preceding + 1 - col("_first_place")).alias("_shift"),
        )
    )
    return lookup_join(partitioned, offsets, [*group_cols, "_slice"]).select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def with_preceding_aggregates(
    df: DataFrame,
    order_by: SortOrder,
    by: Sequence[str] = (),
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    group_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    `sums` are 0 and `maxima` are null on a group's first row; `group_sums` cover the whole group. Each maps
    an output column name to its input expression. To get the previous row, take the maximum of a struct
    whose leading fields are the sort keys.
    """
    sums, maxima, group_sums = sums or {}, maxima or {}, group_sums or {}
    group_cols = list(by) or ["_all"]
    partitioned = _materialize_range_partitions(
        df.repartitionByRange(*by, *order_by)
    ).withColumns({**sums, **maxima, **group_sums})

    def build_window_aggregates(window: WindowSpec) -> list[Column]:
        return [
            *(
                F.sum(name).over(_cumulative_window(window, -1)).alias(name)
                for name in sums
            ),
            *(
                F.max(name).over(_cumulative_window(window, -1)).alias(name)
                for name in maxima
            ),
            *(
                F.sum(name)
                .over(_cumulative_window(window, Window.unboundedFollowing))
                .alias(name)
                for name in group_sums
            ),
        ]

    cross_partition_window = Window.partitionBy(*group_cols).orderBy("_slice")
    spans_partitions = (
        count("*").over(
            _cumulative_window(cross_partition_window, Window.unboundedFollowing)
        )
        > 1
    )
    carryover = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(
            *(F.sum(name).alias(name) for name in (*sums, *group_sums)),
            *(F.max(name).alias(name) for name in maxima),
        )
        .select(
            *group_cols,
            "_slice",
            struct(*build_window_aggregates(cross_partition_window)).alias("_carried"),
            spans_partitions.alias("_crosses"),
        )
        .filter("_crosses")
    )
    local_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_by)
    local_aggregates = partitioned.select(
        *df.columns, "_all", "_slice", *build_window_aggregates(local_window)
    )
    # Only a partition's first and last groups can cross a boundary, so at most two rows per partition are broadcast.
    return local_aggregates.join(
        broadcast(carryover), [*group_cols, "_slice"], "left"
    ).select(
        *df.columns,
        *(
            (zeroifnull(f"_carried.{name}") + zeroifnull(name)).alias(name)
            for name in sums
        ),
        *(greatest(f"_carried.{name}", name).alias(name) for name in maxima),
        *(coalesce(f"_carried.{name}", name).alias(name) for name in group_sums),
    )


def top_n_per_group(
    df: DataFrame, n: int, output_col: str, order_by: SortOrder, by: Sequence[str]
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `output_col`.

    For `n` below 1000 Spark applies the limit in every task before the shuffle, so a skewed group shuffles
    at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the highest version's values. Rows sharing a key and version must be identical."""
    return df.groupBy(*key_cols).agg(
        *(max_by(name, version_col).alias(name) for name in value_cols)
    )


def has_oversized_group(
    df: DataFrame, by: Sequence[Column | str], max_rows: int
) -> bool:
    """Check whether any group has more than `max_rows` rows."""
    return not _find_oversized_groups(df, by, max_rows).isEmpty()


def _find_oversized_groups(
    df: DataFrame, by: Sequence[Column | str], max_rows: int
) -> DataFrame:
    return (
        df.groupBy(*by)
        .agg(count("*").alias("_n_rows"))
        .filter(col("_n_rows") > max_rows)
    )


def _materialize_range_partitions(df: DataFrame) -> DataFrame:
    """Write out the rows with their partition IDs, since sampled range bounds could change on recomputation."""
    return staged(df.withColumns({"_all": lit(True), "_slice": spark_partition_id()}))


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
