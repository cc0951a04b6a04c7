"""Mix sources to target weights by hash-threshold sampling, using only DataFrame functions.

Each document gets a sampling hash of its id and text (the `lot` column). A source's target is met by full passes
over the source plus one more copy of the documents whose hash is below a threshold. The threshold comes from a
histogram of word counts by source and hash prefix, refining only the bucket that contains the budget cutoff.
Documents are never sorted, and since hashes do not depend on the budget, each mix is a subset of every larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from counterflow.functions.numbers import integer_divide
from counterflow.llm.columns import text_or_empty, word_count
from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import with_preceding_aggregates, with_row_number
from counterflow.workspace import staged

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """Document sizes and the resulting sampling thresholds, per source and share, for one or more nested mixes."""

    sizes: DataFrame
    thresholds: DataFrame
    shares: tuple[float, ...]
    seed: int

    def report(self, share: float) -> DataFrame:
        """Return each document's `doc_id`, `size`, `source_size`, source `target`, words `taken` and `copies`."""
        sampled_words = (col("size") * col("copies")).alias("taken")
        return self._with_copies(self.sizes, share).select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies"
        )

    def apply(self, docs: DataFrame, share: float) -> DataFrame:
        """Resample `docs`, returning the planned number of unchanged copies of each row."""
        keyed_docs = docs.select(
            struct("*").alias("row"), _source_key(), _sampling_hash(self.seed)
        )
        repeated = explode(array_repeat(lit(True), col("copies").cast("int")))
        return (
            self._with_copies(keyed_docs, share).select("row", repeated).select("row.*")
        )

    def _with_copies(self, df: DataFrame, share: float) -> DataFrame:
        if share not in self.shares:
            raise ValueError(
                f"The mix was planned for the shares {self.shares}, not for {share}."
            )
        joined = lookup_join(
            df, self.thresholds.filter(col("share") == share), ["source"]
        )
        return joined.withColumn(
            "copies", col("passes") + (col("lot") < col("threshold")).cast("bigint")
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    shares: Sequence[float],
    max_passes: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix of the `source` values for each budget in `shares`, given as a multiple of the total word count.

    `weights` maps sources to weights (0 if absent), or is a sequence assigned round-robin to the sources in
    code-point order. Each source is capped at `max_passes` passes, and any shortfall is redistributed to the others
    by weight. Documents are never split, so a source misses its target by at most half a document.

    A null source is a separate source that sorts last. A null text has zero words, and sources without words are
    excluded. Rows with the same source, id and text are counted separately but sampled together. An empty table
    yields an empty mix. Words are counted map-side, one text at a time, and texts are never shuffled.
    """
    size = word_count(text_or_empty()).alias("size")
    sizes = staged(docs.select("doc_id", _source_key(), _sampling_hash(seed), size))
    sources = _with_weights(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    target_words = F.round("target").cast("bigint")
    source_words = greatest("source_size", lit(1))
    pass_columns = {
        "passes": integer_divide(target_words, source_words),
        "remainder": target_words % source_words,
    }
    targets = staged(
        _allocate_word_budgets(sources, shares, max_passes).withColumns(pass_columns)
    )
    remainder_thresholds = _find_sampling_thresholds(
        sizes.filter(col("size") > 0), targets.filter(col("remainder") > 0)
    )
    thresholds = staged(
        targets.join(remainder_thresholds, ["source", "share"], "left").fillna(
            {"threshold": 0}
        )
    )
    return MixPlan(sizes, thresholds, tuple(shares), seed)


def _source_key(source: Column | None = None) -> Column:
    """Encode the source as a non-null join key that sorts a null source last."""
    return coalesce(
        concat(lit("+"), col("source") if source is None else source), lit("-")
    ).alias("source")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - SAMPLING_HASH_BITS
    ).alias("lot")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = array(
            *(_source_key(lit(name).cast("string")) for name in weights)
        ).cast("array<string>")
        weight_map = map_from_arrays(
            source_keys, lit(list(weights.values())).cast("array<double>")
        )
        return sources.withColumn(
            "weight", zeroifnull(try_element_at(weight_map, "source"))
        )
    weight_array = lit([float(weight) for weight in weights])
    numbered = with_row_number(sources, "source_no", ["source"])
    return numbered.select(
        *sources.columns,
        weight_array[(col("source_no") - 1) % len(weights)].alias("weight"),
    )


def _allocate_word_budgets(
    sources: DataFrame, shares: Sequence[float], max_passes: int
) -> DataFrame:
    """Allocate budgets by water-filling: every source gets the same words per unit weight, up to its capacity.

    Sources saturate in order of capacity per unit weight. Each yields a candidate level, assuming that only the
    preceding sources are saturated, and the highest candidate is the true level.
    """
    capacity = col("source_size") * max_passes
    weight = col("weight")
    ranked = with_preceding_aggregates(
        sources,
        [asc_nulls_last(try_divide(capacity, weight)), "source"],
        sums={"supply_before": capacity, "weight_before": weight},
        group_sums={"all_words": col("source_size"), "all_weight": weight},
    ).withColumn("share", explode(lit(sorted({float(share) for share in shares}))))
    remaining_words = col("share") * col("all_words") - col("supply_before")
    candidate_level = when(
        weight > 0,
        try_divide(remaining_words, col("all_weight") - col("weight_before")),
    )
    levels = ranked.groupBy("share").agg(
        zeroifnull(F.max(candidate_level)).alias("level")
    )
    target = least(capacity.cast("double"), col("level") * weight).alias("target")
    return ranked.join(broadcast(levels), "share").select(
        "source", "share", "source_size", target
    )


def _find_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source and share, find the hash threshold whose sample is closest to `remainder` words."""
    pending = targets.select(
        "source", "share", "remainder", lit(0).cast("bigint").alias("prefix")
    )
    has_single_hash = col("first_lot") == col("last_lot")
    threshold = col("first_lot") + (2 * col("remainder") > col("words")).cast("bigint")
    resolved = []
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = staged(_refine_boundary_buckets(sizes, pending, shift))
        resolved.append(
            boundaries.filter(has_single_hash).select(
                "source", "share", threshold.alias("threshold")
            )
        )
        pending = boundaries.filter(~has_single_hash).select(*pending.columns)
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, resolved)


def _refine_boundary_buckets(
    sizes: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Split each pending bucket by the next hash bits, and keep the sub-bucket that contains the budget cutoff."""
    join_keys = ["source", "prefix"]
    prefixed = sizes.withColumn("prefix", shiftright("lot", shift + BUCKET_BITS))
    histogram = (
        lookup_join(prefixed, pending.select(*join_keys), join_keys, "left_semi")
        .groupBy(*join_keys, shiftright("lot", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("lot").alias("first_lot"),
            F.max("lot").alias("last_lot"),
        )
        .withColumn(
            "words_before",
            F.sum("words").over(Window.partitionBy(*join_keys).orderBy("bucket"))
            - col("words"),
        )
    )
    updates = {
        "remainder": col("remainder") - col("words_before"),
        "prefix": col("bucket"),
    }
    return (
        histogram.join(pending, join_keys)
        .withColumns(updates)
        .filter(col("remainder").between(0, col("words") - 1))
    )
