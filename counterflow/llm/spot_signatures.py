"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008). Uses only DataFrame functions.

Stopwords are frequent in prose but rare in menus and ads. A spot signature is a stopword (the anchor) plus the chain
of content words that follows it, and each document is represented by its set of signatures. Similar sets must have
similar sizes, so partitioning them by size prunes most comparisons.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    concat,
    conv,
    desc,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from counterflow.llm.columns import bind_once
from counterflow.operators.joins import Lookup, lookup_join, salted_join, tiled_join
from counterflow.workspace import staged

# Stopwords by language: articles, the most common prepositions and conjunctions, and forms of "to be".
COMMON_WORDS = {
    "en": "a an and are as at be by for from in is it of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für in ist mit nicht sich und von zu",
    "fr": "au dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "con de del el en es la las los no para por que se su un una y",
}
ANCHORS = tuple(
    sorted({word for words in COMMON_WORDS.values() for word in words.split()})
)
CHAIN_LENGTH = 2
# In words. Longer than any anchor-free span expected in prose or a menu.
LONG_SPAN_LENGTH = 32
MATCH_THRESHOLD = 0.44

_SIGNATURE_BITS = 48
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Prevents floating-point rounding from pruning a pair that lies exactly on a bound.
_EPSILON = 1e-9


def spot_signatures(
    text: Column, anchors: Sequence[str] = ANCHORS, chain_length: int = CHAIN_LENGTH
) -> Column:
    """Return the sorted, distinct signature hashes of a text, ignoring case and punctuation.

    Chains skip anchors and may be truncated at the end of the text. Only the last of consecutive anchors is used.
    Falls back to word shingles where anchors are missing (e.g. other languages): in anchor-free spans that cover at
    least `LONG_SPAN_LENGTH` words or most of the text, and in texts with no chains. A text with no words gets one
    signature; only null and empty texts get none. Texts are materialized as word arrays, one at a time.
    """

    def hash_words(*words: Column) -> Column:
        return shiftrightunsigned(xxhash64(*words), 64 - _SIGNATURE_BITS)

    def hash_shingles(words: Column, start: Column, n_words: Column) -> Column:
        positions = sequence(start, start + n_words - 1)
        offsets = range(chain_length + 1)
        return transform(
            positions,
            lambda pos: hash_words(*(get(words, pos + offset) for offset in offsets)),
        )

    def hash_chains(words: Column, content_positions: Column) -> Column:
        def hash_span(start: Column, end: Column) -> Column:
            pos = content_positions[start]
            n_words = coalesce(end, size(content_positions)) - start
            next_words = (
                get(words, get(content_positions, start + offset))
                for offset in range(1, chain_length)
            )
            chain = array(
                when(pos > 0, hash_words(words[pos - 1], words[pos], *next_words))
            )
            is_long = (n_words >= LONG_SPAN_LENGTH) | (2 * n_words > size(words))
            return when(
                is_long, concat(chain, hash_shingles(words, pos, n_words))
            ).otherwise(chain)

        def hash_spans(starts: Column) -> Column:
            return flatten(
                transform(starts, lambda start, i: hash_span(start, get(starts, i + 1)))
            )

        span_starts = transform(
            content_positions,
            lambda pos, i: when(~get(content_positions, i - 1).eqNullSafe(pos - 1), i),
        )
        return array_compact(bind_once(array_compact(span_starts), hash_spans))

    def extract_signatures(words: Column) -> Column:
        content_positions = array_compact(
            transform(words, lambda word, pos: when(~word.isin(*anchors), pos))
        )
        shingles = hash_shingles(words, lit(0), size(words))
        fallback = when(size(words) > 0, shingles).otherwise(array(hash_words(text)))
        chains = bind_once(
            content_positions, lambda positions: hash_chains(words, positions)
        )
        return bind_once(
            chains, lambda hashes: when(size(hashes) > 0, hashes).otherwise(fallback)
        )

    words = array_remove(split(lower(text), _WORD_SEPARATOR_PATTERN), "")
    signatures = sort_array(array_distinct(bind_once(words, extract_signatures)))
    return when(text != "", signatures).otherwise(array().cast("array<bigint>"))


def fingerprint(signatures: Column) -> Column:
    """Serialize signatures to a space-separated hex string for storage and exchange."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def parse_fingerprint(encoded: Column) -> Column:
    """Parse a serialized fingerprint into an array of signatures."""
    return transform(
        array_remove(split(encoded, " "), ""),
        lambda digits: conv(digits, 16, 10).cast("bigint"),
    )


def length_partition(signatures: Column, threshold: float = MATCH_THRESHOLD) -> Column:
    """Bucket sets by size so that pairs with similarity of at least `threshold` are in the same or adjacent buckets."""
    return floor(
        log(greatest(size(signatures), lit(1))) / (_EPSILON - math.log(threshold))
    )


def likeness(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below `threshold`. Two empty sets score 1.

    Skips the intersection when the set sizes differ too much to reach the threshold.
    """
    min_size = least(size(left), size(right))
    max_size = greatest(size(left), size(right))
    jaccard = bind_once(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    score = bind_once(
        jaccard, lambda value: when(value >= threshold, value).otherwise(0.0)
    )
    return (
        when(max_size == 0, 1.0)
        .when(min_size / max_size < threshold, 0.0)
        .otherwise(score)
    )


def find_matches(
    probes: DataFrame, docs: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return all (`probe_id`, `doc_id`) pairs with a `likeness` of at least `threshold`, which must be positive.

    Both inputs are document tables. `find_matching_sets` compares distinct signature sets, which are then expanded
    to document IDs. The search is exact, and duplicate input rows are reported once. Empty input returns no matches.
    """
    probes, docs = (staged(_with_signatures(df)) for df in (probes, docs))
    matches = staged(find_matching_sets(probes, docs, threshold))

    def get_members(signatures_df: DataFrame, side: str) -> DataFrame:
        distinct_docs = signatures_df.select("set", "doc_id", "text_hash").distinct()
        return distinct_docs.drop("text_hash").toDF(f"{side}_set", f"{side}_id")

    probe_matches = staged(
        tiled_join(get_members(probes, "probe"), matches, ["probe_set"])
    )
    return tiled_join(get_members(docs, "doc"), probe_matches, ["doc_set"]).select(
        "probe_id", "doc_id", "likeness"
    )


def find_matching_classes(
    docs: DataFrame, is_probe: Column, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Match probe rows against the whole table like `find_matches`, without emitting a pair for every duplicate.

    Documents with identical signatures form an equivalence class, identified by its smallest ID. Returns `doc_id`,
    `class_id`, `likeness` and `relation`. A `member` row links each document to its own class. A `match` row links
    the ID of each class containing a probe to every other similar class.
    """
    signatures_df = staged(_with_signatures(docs, is_probe.alias("is_probe")))
    class_ids = staged(
        signatures_df.groupBy("set").agg(F.min("doc_id").alias("class_id"))
    )
    pairs = find_matching_sets(
        signatures_df.filter("is_probe"), signatures_df, threshold
    ).filter(col("probe_set") != col("doc_set"))
    for join_key, id_col in (("probe_set", "doc_id"), ("doc_set", "class_id")):
        pairs = salted_join(staged(pairs), class_ids.toDF(join_key, id_col), [join_key])
    members = salted_join(
        signatures_df.select("doc_id", "set"), class_ids, ["set"]
    ).withColumn("likeness", lit(1.0))
    columns = ("doc_id", "class_id", "likeness")
    return members.select(lit("member").alias("relation"), *columns).union(
        pairs.select(lit("match"), *columns)
    )


def find_matching_sets(
    probes: DataFrame, docs: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return all (`probe_set`, `doc_set`) pairs with a `likeness` of at least `threshold`.

    Both inputs need `signatures` and `set`, a non-null key shared by identical sets. Duplicate sets are compared once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and not above 1.")
    probes, docs = (
        staged(df.select("set", "signatures").dropDuplicates(["set"]))
        for df in (probes, docs)
    )
    pairs = staged(find_candidate_sets(probes, docs, threshold))
    for side, sets in (("doc", docs), ("probe", probes)):
        pairs = lookup_join(pairs, sets.toDF(f"{side}_set", side), [f"{side}_set"])
    scored = pairs.select(
        "probe_set",
        "doc_set",
        likeness(col("probe"), col("doc"), threshold).alias("likeness"),
    )
    return scored.filter(col("likeness") > 0)


def find_candidate_sets(
    probes: DataFrame, docs: DataFrame, threshold: float
) -> DataFrame:
    """Generate candidate pairs of deduplicated sets for `find_matching_sets` to verify.

    Joins on length partition and signature, using prefix filtering to keep only each set's rarest signatures. Sets
    that share none of these cannot reach the threshold, so boilerplate common to many documents only produces
    candidates when it makes up much of their text.
    """
    # Any ordering works if both sides use it. Signatures found on only one side produce no pairs, so they go first.
    probe_counts, doc_counts = (
        _entries(df).groupBy("signature").count() for df in (probes, docs)
    )
    shared_counts = probe_counts.toDF("signature", "n_probes").join(
        doc_counts, "signature"
    )
    costs = Lookup(
        staged(
            shared_counts.select(
                "signature", (col("n_probes") * col("count")).alias("cost")
            )
        )
    )

    adjacent_partitions = explode(sequence(col("partition") - 1, col("partition") + 1))
    probe_index = _build_prefix_index(probes, "probe_set", costs, threshold).withColumn(
        "partition", adjacent_partitions
    )
    pairs = tiled_join(
        _build_prefix_index(docs, "doc_set", costs, threshold),
        probe_index,
        ["partition", "signature"],
    )
    return pairs.select("probe_set", "doc_set").distinct()


def _with_signatures(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    signatures = spot_signatures(col("text")).alias("signatures")
    signatures_df = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), signatures, *extra_cols
    )
    return signatures_df.withColumn(
        "set", unhex(sha2(fingerprint(col("signatures")), 256))
    )


def _entries(sets: DataFrame, *extra_cols: Column) -> DataFrame:
    """Explode to one row per set and signature. Empty sets get the sentinel -1 so that they join with each other."""
    signature = explode_outer("signatures").alias("signature")
    return sets.select("set", *extra_cols, signature).fillna({"signature": -1})


def _build_prefix_index(
    sets: DataFrame, set_col: str, costs: Lookup, threshold: float
) -> DataFrame:
    """Index each set by enough of its lowest-cost signatures that the rest alone cannot reach the threshold."""
    min_overlap = greatest(
        ceil(size("signatures") * threshold - _EPSILON), lit(1)
    ).alias("n_needed")
    entries = _entries(
        sets,
        length_partition(col("signatures"), threshold).alias("partition"),
        min_overlap,
    )
    cost_window = Window.partitionBy("set").orderBy(desc("cost"), "signature")
    ranked = costs.join(entries, ["signature"]).withColumn(
        "place", row_number().over(cost_window)
    )
    prefixes = ranked.filter(col("place") >= col("n_needed"))
    return staged(prefixes.select(col("set").alias(set_col), "partition", "signature"))
