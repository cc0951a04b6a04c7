"""Uniform shuffle into exactly sized shards (Gustedt, "Randomized permutations in a coarse grained parallel
environment", 2003). Uses only DataFrame functions.

Under a uniform permutation, the row counts sent from each input partition to each target follow a multivariate
hypergeometric distribution. This communication matrix is sampled first. Each partition then shuffles its rows and
distributes them according to the matrix, and each target shuffles the rows it receives. Each shard is split into
enough targets to keep them small, and the matrix is stored as a sparse DataFrame of its non-zero entries.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from counterflow.functions.numbers import integer_divide
from counterflow.llm.columns import bind_once
from counterflow.operators.joins import lookup_join
from counterflow.workspace import staged

ROWS_PER_TARGET = 50_000

# Number of low bits that `monotonically_increasing_id` uses for the row position within a partition.
_POSITION_BITS = 33
_HALVINGS_PER_STEP = 4
# At or above this variance, Stirling's series is accurate to double precision for all non-negligible outcomes.
_REJECTION_VARIANCE_THRESHOLD = 64
# With a 70% acceptance rate, the probability of rejecting every proposal is below 1e-30.
_MAX_PROPOSALS = 60


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, rows_per_target: int = ROWS_PER_TARGET
) -> DataFrame:
    """Shuffle rows uniformly, adding `shard` and a contiguous, zero-based `slot`. Shard sizes differ by at most 1.

    Assignment ignores row values, so nulls, duplicates and hot keys need no special handling. Existing `shard` and
    `slot` columns are replaced. The result is deterministic for the same seed and input partitions. Empty input
    returns no rows. Spark's sort spills to disk, so a task only needs enough memory for the largest row.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    shuffled = staged(_shuffle_within_partitions(df.drop("shard", "slot"), seed))
    origin_counts = shuffled.groupBy("origin").agg(count("*").alias("n"))
    n_origins, n_rows = origin_counts.agg(count("*"), zeroifnull(F.sum("n"))).first()
    targets_per_shard = max(1, -(-n_rows // (n_shards * rows_per_target)))
    n_targets = n_shards * targets_per_shard

    def get_offset(target: Column) -> Column:
        return integer_divide(target.cast("bigint") * n_rows, n_targets)

    matrix = sample_communication_matrix(origin_counts, n_targets, get_offset, seed)
    assigned = _assign_targets(
        shuffled, matrix, cell_rows=max(1, n_rows // max(1, n_origins * n_targets))
    )
    window = Window.partitionBy("target").orderBy(
        xxhash64(lit(seed), "origin", "place"), "origin", "place"
    )
    shard = integer_divide(col("target"), targets_per_shard)
    slot = (
        get_offset(col("target"))
        - get_offset(shard * targets_per_shard)
        + row_number().over(window)
        - 1
    )
    return assigned.select(
        "row", shard.cast("int").alias("shard"), slot.alias("slot")
    ).select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet partitioned by shard and read it back. A shard's files, sorted by name, are in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def sample_communication_matrix(
    origin_counts: DataFrame,
    n_targets: int,
    get_offset: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Sample the row count `n` that each `origin` sends to each `target`. Consecutive offsets define target sizes.

    Merging origins or targets preserves the form of the distribution, so the matrix starts as a few blocks and is
    refined along alternating axes. Each step splits one axis's blocks independently, so parallelism grows with size.
    """
    target = col("target")
    targets = origin_counts.sparkSession.range(n_targets).toDF("target")
    target_counts = targets.withColumn("n", get_offset(target + 1) - get_offset(target))
    marginals = {
        "target": target_counts,
        "origin": origin_counts.select(col("origin").cast("bigint"), "n"),
    }
    max_id = {
        "target": n_targets - 1,
        "origin": origin_counts.agg(zeroifnull(F.max("origin"))).first()[0],
    }
    # A block groups the origins or targets whose IDs differ only in this many low bits.
    block_bits = {
        "target": max_id["target"].bit_length(),
        "origin": (max_id["origin"] >> _HALVINGS_PER_STEP).bit_length(),
    }

    def sum_by_block(axis: str) -> DataFrame:
        return (
            marginals[axis]
            .groupBy(shiftright(axis, block_bits[axis]).alias("block"))
            .agg(F.sum("n").alias("n"))
        )

    cells = (
        sum_by_block("origin")
        .toDF("origin", "n")
        .withColumn("target", lit(0).cast("bigint"))
    )
    max_partitions = int(
        origin_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    halves = _bisect_parts()
    while any(block_bits.values()):
        for axis, other_axis in (("target", "origin"), ("origin", "target")):
            if not (n_halvings := min(block_bits[axis], _HALVINGS_PER_STEP)):
                continue
            repartitioned = cells.repartition(
                min((max_id[axis] >> block_bits[axis]) + 1, max_partitions), axis
            )
            urns = (
                repartitioned.withColumnRenamed(other_axis, "block")
                .groupBy(axis)
                .agg(_block_list().alias("urn"))
            )
            block_bits[axis] -= n_halvings
            parts = sum_by_block(axis).groupBy(
                shiftright("block", n_halvings).alias(axis)
            )
            stream_seed = xxhash64(lit(f"{seed} {axis} {block_bits[axis]}")).alias(
                "stream"
            )
            spans = urns.join(parts.agg(_block_list().alias("parts")), axis).select(
                "parts", "urn", stream_seed
            )
            for _ in range(n_halvings):
                spans = spans.select("stream", inline(halves)).filter(size("urn") > 0)
            cells = spans.select(col("parts")[0].block, inline("urn")).toDF(
                axis, other_axis, "n"
            )
    return cells.select("target", col("origin").cast("int"), "n")


def _block_list() -> Column:
    """Collect sorted block counts. There is at most one per input partition or target, regardless of row count."""
    return sort_array(collect_list(struct("block", "n")))


def _bisect_parts() -> Column:
    """Split `parts` in half, sampling the lower half's rows from `urn` and assigning the rest to the upper half."""
    parts, urn = col("parts"), col("urn")
    n_lower = shiftright(size(parts), 1)
    lower = F.slice(parts, 1, n_lower)
    upper = F.slice(parts, n_lower + 1, size(parts))

    def build_half(
        half_parts: Column, sample: Column, count_fn: Callable[[Column, Column], Column]
    ) -> Column:
        entries = transform(
            urn, lambda entry, i: entry.withField("n", count_fn(entry.n, sample[i]))
        )
        return struct(
            half_parts.alias("parts"),
            F.filter(entries, lambda entry: entry.n > 0).alias("urn"),
        )

    return bind_once(
        _sample_multivariate_hypergeometric(
            urn, _sum_counts(lower), xxhash64("stream", parts[0].block, size(parts))
        ),
        lambda sample: array(
            build_half(lower, sample, lambda _, k: k),
            build_half(upper, sample, lambda n, k: n - k),
        ),
    )


def _sum_counts(entries: Column) -> Column:
    return aggregate(entries, lit(0).cast("bigint"), lambda acc, entry: acc + entry.n)


def _shuffle_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    sort_key = xxhash64(monotonically_increasing_id(), lit(seed))
    shuffled = df.select(
        struct("*").alias("row"), sort_key.alias("lot")
    ).sortWithinPartitions("lot")
    position = monotonically_increasing_id() % 2**_POSITION_BITS
    return shuffled.select(
        "row", spark_partition_id().alias("origin"), position.alias("place")
    )


def _assign_targets(
    shuffled: DataFrame, matrix: DataFrame, cell_rows: int
) -> DataFrame:
    """Assign each origin's position ranges to targets. Bins about one range wide make the range join an equi-join."""
    end = F.sum("n").over(Window.partitionBy("origin").orderBy("target"))
    ranges = matrix.select(
        "origin", "target", (end - col("n")).alias("low"), (end - 1).alias("high")
    )
    bins = explode(
        sequence(
            integer_divide(col("low"), cell_rows),
            integer_divide(col("high"), cell_rows),
        )
    )
    binned = shuffled.withColumn("cell", integer_divide(col("place"), cell_rows))
    joined = lookup_join(
        binned, staged(ranges.withColumn("cell", bins)), ["origin", "cell"]
    )
    return joined.filter(col("place").between(col("low"), col("high")))


def _sample_multivariate_hypergeometric(
    urn: Column, n_draws: Column, stream_seed: Column
) -> Column:
    """Sample how many of `n_draws` come from each entry of `urn` by recursive bisection."""

    def sum_range(start: Column, width: Column) -> Column:
        # Access elements by index because `slice` would copy the whole array.
        return _sum_counts(
            array_compact(
                transform(sequence(start, start + width - 1), lambda i: get(urn, i))
            )
        )

    def split_draws(draws: Column, i: Column, width: Column) -> Column:
        totals = struct(
            sum_range(2 * i * width, width).alias("left"),
            sum_range((2 * i + 1) * width, width).alias("right"),
        )
        n_left = bind_once(
            totals,
            lambda t: _sample_hypergeometric(
                t.left, t.right, draws, xxhash64(stream_seed, width, i)
            ),
        )
        return bind_once(
            when(draws > 0, n_left).otherwise(draws), lambda n: array(n, draws - n)
        )

    n_levels = length(F.bin(greatest(size(urn) - 1, lit(1))))
    half_widths = transform(
        sequence(n_levels - 1, lit(0), lit(-1)),
        lambda level: F.pow(2, level).cast("int"),
    )
    return aggregate(
        half_widths,
        array(n_draws),
        lambda acc, width: flatten(
            transform(acc, lambda draws, i: split_draws(draws, i, width))
        ),
    )


def _sample_hypergeometric(
    n_good: Column, n_bad: Column, n_draws: Column, stream_seed: Column
) -> Column:
    """Sample the number of successes in `n_draws` draws without replacement, in constant time."""
    mean = n_draws * (n_good / (n_good + n_bad))
    variance = mean * (n_bad / (n_good + n_bad)) * (1 - n_draws / (n_good + n_bad))
    fields = {
        "good": n_good,
        "bad": n_bad,
        "draws": n_draws,
        "mean": mean,
        "variance": variance,
        "stream": stream_seed,
    }
    return bind_once(
        struct(*(value.alias(name) for name, value in fields.items())),
        lambda dist: when(
            dist.variance < _REJECTION_VARIANCE_THRESHOLD,
            _sample_by_weighted_reservoir(dist),
        ).otherwise(_sample_by_rejection(dist)),
    )


def _sample_by_weighted_reservoir(dist: Column) -> Column:
    """Sample in one pass, selecting each outcome with probability equal to its share of the cumulative weight.

    Only the ratios of consecutive probabilities are needed. Outcomes negligible at double precision are skipped.
    """
    max_deviation = 9 * sqrt(dist.variance) + 20
    lower_bound = greatest(
        lit(0), dist.draws - dist.bad, floor(dist.mean - max_deviation)
    )
    upper_bound = least(dist.good, dist.draws, ceil(dist.mean + max_deviation))

    def update_reservoir(state: Column, k: Column) -> Column:
        odds = (
            state.share
            * ((dist.good - k) / (k + 1))
            * ((dist.draws - k) / (dist.bad - dist.draws + k + 1))
        )
        sample = when(_sample_uniform(dist.stream, k) <= state.share, k).otherwise(
            state.pick
        )
        return struct((odds / (1 + odds)).alias("share"), sample.alias("pick"))

    initial_state = struct(lit(1.0).alias("share"), lower_bound.alias("pick"))
    return aggregate(
        sequence(lower_bound, upper_bound),
        initial_state,
        update_reservoir,
        lambda state: state.pick,
    )


def _sample_by_rejection(dist: Column) -> Column:
    """Sample by ratio-of-uniforms (Stadlober, 1990), comparing each proposal's probability with the mode's."""
    width = 2 * math.sqrt(2 / math.e) * sqrt(dist.variance + 1) + (
        3 - 2 * math.sqrt(3 / math.e)
    )
    mode = floor((dist.draws + 1) / (dist.good + dist.bad + 2) * (dist.good + 1))

    def contingency_table(k: Column) -> Column:
        return array(k, dist.good - k, dist.draws - k, dist.bad - dist.draws + k)

    def accept_or_null(k: Column, u: Column) -> Column:
        terms = zip_with(
            contingency_table(mode),
            contingency_table(k),
            lambda a, b: _log_gamma_ratio(a + 1.0, b + 1.0),
        )
        in_support = k.between(
            greatest(lit(0), dist.draws - dist.bad), least(dist.good, dist.draws)
        )
        return when(
            in_support,
            when(2 * log(u) <= aggregate(terms, lit(0.0), lambda acc, x: acc + x), k),
        )

    def propose(sample: Column, attempt: Column) -> Column:
        u = _sample_uniform(dist.stream, attempt)
        v = _sample_uniform(dist.stream, -attempt) - 0.5
        return coalesce(
            sample,
            bind_once(
                floor(dist.mean + 0.5 + width * v / u), lambda k: accept_or_null(k, u)
            ),
        )

    return aggregate(
        sequence(lit(1), lit(_MAX_PROPOSALS)), lit(None).cast("bigint"), propose
    )


def _log_gamma_ratio(a: Column, b: Column) -> Column:
    """Compute log(gamma(a) / gamma(b)) with Stirling's series, avoiding cancellation for large, close arguments."""

    def correction(z: Column) -> Column:
        return (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z

    return (
        (b - 0.5) * log1p((a - b) / b)
        + (a - b) * (log(a) - 1)
        + correction(a)
        - correction(b)
    )


def _sample_uniform(stream_seed: Column, counter: Column) -> Column:
    """Return a deterministic uniform sample in (0, 1] for the given seed and counter."""
    return (shiftrightunsigned(xxhash64(stream_seed, counter), 11) + 1) / 2**53
