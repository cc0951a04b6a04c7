"""Range joins on validity periods that avoid a Cartesian product per key.

A period has `valid_from` (inclusive) and `valid_to` (exclusive, null if open-ended). It is decomposed into a
few aligned blocks of 1, 2, 4, ... seconds (dyadic intervals), and a timestamp lies in one block of each size.
A timestamp is inside a period if and only if they share a block, which turns containment into an equi-join.

Spark's size estimates ignore exploded rows, so these joins use a sort-merge hint to prevent a broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from counterflow.functions.clock import at_hour, date_of, to_seconds
from counterflow.operators.joins import lookup_join, tiled_join
from counterflow.operators.sizing import num_partitions_by_size
from counterflow.workspace import checkpoint_to_shared_storage

# 2**38 seconds after the Unix epoch is beyond the year 9999.
_MAX_LEVEL = 38


def find_overlapping_periods(
    periods: DataFrame, key: str, owner: str, row_id: str
) -> DataFrame:
    """Find pairs of overlapping periods with the same `key` and different `owner` values.

    Returns `key` and both rows as the structs `earlier` and `later`, ordered by start time. Two periods
    overlap if one starts inside the other. Distinct owners are joined before individual rows, so periods of
    the same owner are never paired and the cost scales with the number of actual overlaps.
    """
    valid_periods = periods.filter(
        col("valid_to").isNull() | (col("valid_to") > col("valid_from"))
    )
    row_struct = struct(*periods.columns)
    block_keys = [key, "_level", "_block"]
    period_blocks = _covering_blocks(valid_periods).select(
        *block_keys, col(owner).alias("_holder"), row_struct.alias("earlier")
    )
    start_blocks = _enclosing_blocks(valid_periods, "valid_from").select(
        *block_keys, col(owner).alias("_rival"), row_struct.alias("later")
    )
    owner_pairs = tiled_join(
        period_blocks.drop("earlier").distinct(),
        start_blocks.drop("later").distinct(),
        block_keys,
    )
    owner_conflicts = owner_pairs.filter(col("_holder") != col("_rival"))
    conflicting_blocks = checkpoint_to_shared_storage(
        owner_conflicts.join(period_blocks.hint("merge"), [*block_keys, "_holder"])
    )

    def build_sort_key(side: str) -> Column:
        return struct(f"{side}.valid_from", f"{side}.{row_id}")

    pairs = tiled_join(conflicting_blocks, start_blocks, [*block_keys, "_rival"])
    return pairs.filter(build_sort_key("earlier") < build_sort_key("later")).select(
        key, "earlier", "later"
    )


def build_entry_timeline(periods: DataFrame, key: str, entry: Column) -> DataFrame:
    """Flatten overlapping periods into a timeline of `key`, `since` and `entry`.

    Returns one row per key and timestamp at which a period starts or ends. Its `entry` is the maximum
    over the periods active at that timestamp, or null if there are none.
    """
    max_entry_per_block = (
        _covering_blocks(periods)
        .groupBy(key, "_level", "_block")
        .agg(F.max(entry).alias("entry"))
    )
    boundaries = (
        periods.select(key, explode(array("valid_from", "valid_to")).alias("since"))
        .dropna()
        .distinct()
    )
    return (
        _enclosing_blocks(boundaries, "since")
        .join(max_entry_per_block.hint("merge"), [key, "_level", "_block"], "left")
        .groupBy(key, "since")
        .agg(F.max("entry").alias("entry"))
    )


def aggregate_by_entry(
    events: DataFrame, timeline: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate events by `key` and `reading_date`, split by the `entry` in effect as of their `ts`.

    `timeline` comes from `build_entry_timeline`. Individual events are joined only to the rare intraday
    changes on their own date. The entry in effect at midnight is then forward-filled on the much smaller daily
    aggregates, by a window over a few rows per day. A day may produce several rows with the same entry.
    """
    timeline = checkpoint_to_shared_storage(timeline)
    change = struct("since", "entry")
    change_date = date_of("since")
    is_midnight = col("since") == at_hour(change_date, 0)

    intraday_changes = (
        timeline.filter(~is_midnight)
        .groupBy(key, change_date.alias("reading_date"))
        .agg(collect_list(change).alias("_changes"))
    )
    last_change = array_max(
        F.filter("_changes", lambda candidate: candidate.since <= col("ts"))
    )
    daily_aggregates = (
        lookup_join(
            events.withColumn("reading_date", date_of("ts")),
            intraday_changes,
            [key, "reading_date"],
            "left",
        )
        .groupBy(key, "reading_date", last_change.alias("_change"))
        .agg(*aggregates)
    )

    first_full_day = when(is_midnight, change_date).otherwise(date_add(change_date, 1))
    day_start_entries = timeline.groupBy(key, first_full_day.alias("reading_date")).agg(
        F.max(change).alias("_opening")
    )
    forward_filled_entry = F.max("_opening").over(
        Window.partitionBy(key).orderBy("reading_date")
    )
    return (
        daily_aggregates.unionByName(day_start_entries, allowMissingColumns=True)
        .withColumn("entry", coalesce("_change", forward_filled_entry).entry)
        .filter(col("_opening").isNull())
        .drop("_change", "_opening")
    )


def _covering_blocks(periods: DataFrame) -> DataFrame:
    """Explode each period into its maximal blocks: those that fit inside it while their parent block does not."""
    first_block = -_block_index(-col("_start"))
    last_block = _block_index(col("_end")) - 1
    boundary_blocks = array(
        when(first_block % 2 != 0, first_block), when(last_block % 2 == 0, last_block)
    )
    bounds = {
        "_start": to_seconds(col("valid_from")),
        "_end": coalesce(to_seconds(col("valid_to")), lit(2**_MAX_LEVEL)),
    }
    return (
        _explode_levels(periods.withColumns(bounds))
        .filter(first_block <= last_block)
        .withColumn("_block", explode(boundary_blocks))
        .filter(col("_block").isNotNull())
    )


def _enclosing_blocks(df: DataFrame, timestamp_col: str) -> DataFrame:
    with_seconds = df.withColumn("_second", to_seconds(col(timestamp_col)))
    return _explode_levels(with_seconds).withColumn(
        "_block", _block_index(col("_second"))
    )


def _explode_levels(df: DataFrame) -> DataFrame:
    """Replicate each row once per block size, repartitioning first because the explode multiplies the work."""
    repartitioned = df.repartition(num_partitions_by_size(df))
    return repartitioned.withColumn(
        "_level", explode(sequence(lit(0), lit(_MAX_LEVEL)))
    )


def _block_index(seconds: Column) -> Column:
    return call_function("shiftright", seconds, col("_level"))
