"""Skew-tolerant joins for inputs whose sizes are not known in advance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from counterflow.operators.sizing import (
    get_broadcast_threshold,
    may_exceed_size_estimate,
    checkpoint_and_measure,
    estimate_plan_bytes,
    num_partitions_by_size,
)
from counterflow.workspace import checkpoint_to_shared_storage, staged

ROWS_PER_SALT = 200_000
ROWS_PER_TILE_SIDE = 1000

_KEY_SLOTS = 2**17
_SLOTS_PER_CLUSTER = 128
_COMPRESSION_MARGIN = 10


class Lookup:
    """A lookup table with few rows per key, sized once and reusable across joins.

    It is broadcast only if it fits within the session's `spark.sql.autoBroadcastJoinThreshold`. It is checkpointed
    and measured first if its size estimate is unreliable or exceeds a tenth of that threshold. If it is too large
    to broadcast, joins fall back to a shuffle join with hot keys salted.
    """

    def __init__(self, df: DataFrame):
        threshold = get_broadcast_threshold(df.sparkSession)
        n_bytes = estimate_plan_bytes(df) * _COMPRESSION_MARGIN
        if n_bytes > threshold or may_exceed_size_estimate(df):
            df, n_bytes = checkpoint_and_measure(df)
        self.rows, self.fits = df, n_bytes <= threshold

    def join(
        self, facts: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `facts` to the table (inner, left, left_semi or left_anti). Semi and anti joins allow duplicate keys."""
        if self.fits:
            return facts.join(broadcast(self.rows), list(on), how)
        is_filtering_join = how in ("left_semi", "left_anti")
        return salted_join(
            facts,
            self.rows.select(*on).distinct() if is_filtering_join else self.rows,
            on,
            how,
        )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to a single-use `Lookup`."""
    return Lookup(lookup).join(facts, on, how)


def with_bloom_filter_flag(
    facts: DataFrame, keys: DataFrame, cluster_key: Column
) -> DataFrame:
    """Add a Bloom filter flag `may_match`. If false, the row has no match in `keys` and can skip the shuffle.

    Each key sets one bit in a fixed-size broadcast table. Keys with the same `cluster_key`, such as a date, are
    confined to a few slots, so a large cluster cannot saturate the filter for the others.
    """
    # Cast to matching types, since equal values of different types can hash differently.
    keys = keys.select(
        *(
            col(name).try_cast(facts.schema[name].dataType).alias(name)
            for name in keys.columns
        )
    )
    key_hash = xxhash64(*keys.columns)
    slot = pmod(xxhash64(cluster_key, pmod(key_hash, _SLOTS_PER_CLUSTER)), _KEY_SLOTS)
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    bloom_filter = keys.groupBy(slot.alias("_slot")).agg(
        bit_or(bitmask).alias("_taken")
    )
    joined = facts.join(
        broadcast(checkpoint_to_shared_storage(bloom_filter)),
        slot == col("_slot"),
        "left",
    )
    return joined.select(
        *facts.columns,
        (zeroifnull("_taken").bitwiseAND(bitmask) != 0).alias("may_match"),
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_side: int = ROWS_PER_TILE_SIDE,
) -> DataFrame:
    """Inner join inputs that may both be skewed, splitting each key's Cartesian product into bounded-size tiles."""
    tagged_keys = left.select(*on, lit("_row").alias("_side")).union(
        right.select(*on, lit("_column"))
    )
    n_blocks = (
        ceil(count_if(col("_side") == side) / rows_per_side).alias(side)
        for side in ("_row", "_column")
    )
    grid_sizes = tagged_keys.groupBy(*on).agg(struct(*n_blocks).alias("_grid"))
    hot_key_grids = Lookup(
        staged(grid_sizes.filter(greatest("_grid._row", "_grid._column") > 1))
    )
    tile_keys = [*on, "_row", "_column"]
    n_partitions = max(num_partitions_by_size(left), num_partitions_by_size(right))

    def partition_by_tile(
        df: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        n_buckets, n_replicas = (
            greatest(col("_grid")[side], lit(1)) for side in (hash_axis, replica_axis)
        )
        tile_indices = pmod(xxhash64(*df.columns), n_buckets), explode(
            sequence(lit(0), n_replicas - 1)
        )
        tiled = hot_key_grids.join(df, on, "left").select(
            *df.columns,
            tile_indices[0].alias(hash_axis),
            tile_indices[1].alias(replica_axis),
        )
        return tiled.repartition(n_partitions, *tile_keys)

    pairs = partition_by_tile(left, "_row", "_column").join(
        partition_by_tile(right, "_column", "_row").hint("merge"), tile_keys
    )
    return pairs.drop("_row", "_column")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in `facts` with one salt per `rows_per_salt` rows.

    Keys are counted in a fixed number of hash slots, and a slot's skew is its row count above the average.
    Only lookup rows in hot slots are replicated, and only the list of hot slots is broadcast. A stream cannot
    be counted in advance, so in streaming every key gets one salt per core.
    """
    if facts.isStreaming:
        n_cores = facts.sparkSession.sparkContext.defaultParallelism
        facts, lookup = (
            df.withColumn("_salts", lit(n_cores)) for df in (facts, lookup)
        )
    else:
        # Cast to matching types, since equal values of different types can hash differently.
        slot = pmod(
            xxhash64(*(col(name).try_cast(facts.schema[name].dataType) for name in on)),
            _KEY_SLOTS,
        )
        slot_counts = checkpoint_to_shared_storage(
            facts.groupBy(slot.alias("_slot")).count()
        )
        avg_rows_per_slot = (
            slot_counts.agg(F.sum("count")).first()[0] or 0
        ) / _KEY_SLOTS
        salt_counts = slot_counts.select(
            "_slot",
            ceil((col("count") - avg_rows_per_slot) / rows_per_salt).alias("_salts"),
        )
        hot_slots = salt_counts.filter(col("_salts") > 1)
        facts, lookup = (
            df.join(broadcast(hot_slots), slot == col("_slot"), "left").drop("_slot")
            for df in (facts, lookup)
        )

    n_salts = coalesce("_salts", lit(1))
    # Salt by input partition ID so that exact duplicate rows are distributed too.
    salted_facts = facts.withColumn("_salt", spark_partition_id() % n_salts).drop(
        "_salts"
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    ).drop("_salts")
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
