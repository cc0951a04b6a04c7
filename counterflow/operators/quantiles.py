"""Exact quantiles of groups of any size.

The input is a histogram: one row per group and distinct value, with the value's frequency in `count`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from counterflow.functions.numbers import integer_divide
from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import (
    has_oversized_group,
    with_preceding_aggregates,
)
from counterflow.workspace import checkpoint_to_shared_storage

VALUES_PER_TASK = 20_000


def with_medians(
    histogram: DataFrame,
    by: Sequence[str],
    medians: Mapping[str, Column],
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Add each group's `n_values` and the median of each named expression, which may reference earlier medians.

    Counts have low cardinality, so even a skewed group's histogram usually fits in a single window. If any
    group has more than `values_per_task` histogram rows, the groups are range-partitioned instead.
    """
    df = checkpoint_to_shared_storage(histogram)
    if has_oversized_group(df, by, values_per_task):
        for name, value_expr in medians.items():
            df = lookup_join(
                df.drop("n_values"), _distributed_median(df, by, name, value_expr), by
            )
        return df
    group_window = Window.partitionBy(*by)
    df = df.withColumn("n_values", F.sum("count").over(group_window))
    for name, value_expr in medians.items():
        df = df.withColumn(
            name, F.percentile(value_expr, 0.5, col("count")).over(group_window)
        )
    return df


def exact_percentiles(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return one row per group with each named percentile p, using the nearest rank, ceil(p * n / 100)."""
    percentile_exprs = (
        _value_at_rank(
            value_col, integer_divide(col("n_values") * percentile + 99, 100)
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return (
        _with_cumulative_counts(histogram, by, value_col)
        .groupBy(*by)
        .agg(*percentile_exprs)
    )


def _distributed_median(
    histogram: DataFrame, by: Sequence[str], output_col: str, value_expr: Column
) -> DataFrame:
    cumulative_counts = _with_cumulative_counts(
        histogram.select(*by, value_expr.alias("_value"), "count"), by, "_value"
    )
    lower, upper = (
        _value_at_rank("_value", integer_divide(col("n_values") + offset, 2))
        for offset in (1, 2)
    )
    return cumulative_counts.groupBy(*by, "n_values").agg(
        ((lower + upper) / 2).alias(output_col)
    )


def _with_cumulative_counts(
    histogram: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    count = col("count")
    return with_preceding_aggregates(
        histogram,
        [value_col],
        by,
        sums={"n_lower": count},
        group_sums={"n_values": count},
    )


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.max(when(col("n_lower") < rank, col(value_col)))
