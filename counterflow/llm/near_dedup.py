"""Near-duplicate detection with MinHash and an LSH forest.

1. Documents with identical shingle sets are deduplicated into one node, so exact copies add no further cost.
2. The forest finds each node's longest-common-prefix neighbours, and the nearest are verified by exact Jaccard
   similarity. This connects a near-duplicate cluster of any size with a linear number of comparisons.
3. Regions of the forest that still contain more than one component are resolved exactly.

The result is equivalent to comparing every pair of sets that share a region. Joins on a skewed key have a
materialized table on the other side, which lets adaptive query execution split that key across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from counterflow.llm.linking import (
    find_connected_components,
    split_by_bloom_filter,
    with_component_root,
    join_texts,
)
from counterflow.llm.lsh_forest import LshForest
from counterflow.llm.memory import limit_arrow_batch_size
from counterflow.llm.minhash import meets_jaccard_threshold, sketch
from counterflow.llm.settling import find_remaining_edges
from counterflow.operators.ordering import top_n_per_group
from counterflow.workspace import staged

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
DEFAULT_FOREST = LshForest()

_INITIAL_NEIGHBOURS = 2


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILARITY_PERCENT,
    forest: LshForest = DEFAULT_FOREST,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Documents match if the Jaccard similarity of their shingle sets is at least `threshold_pct` percent. A null text
    or one without words matches nothing. `component_id` is the smallest id in the connected component, with nulls
    sorted last. `kept` is true where `doc_id` equals `component_id`, including rows that duplicate this id. An empty
    table yields no rows. A task holds the shingles of a few megabytes of text, or of two longer texts.
    """
    clustered = _with_representatives(docs, shingle_words, threshold_pct, forest)
    assignments = clustered.select(
        "key.doc_id", "n_shingles", col("keeper.doc_id").alias("component_id")
    )
    return assignments.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILARITY_PERCENT,
    forest: LshForest = DEFAULT_FOREST,
) -> DataFrame:
    """Deduplicate `docs` to exactly one unchanged row per `find_near_duplicates` component, keeping the smallest id."""
    key_counts = (
        _with_representatives(docs, shingle_words, threshold_pct, forest)
        .groupBy("key", "keeper")
        .count()
    )
    duplicate_keys = staged(
        key_counts.filter((col("key") != col("keeper")) | (col("count") > 1))
    )
    candidates, unaffected = split_by_bloom_filter(
        docs.select(_row_key(), struct("*").alias("row")), duplicate_keys, "key"
    )
    joined = candidates.join(duplicate_keys.hint("merge"), "key", "left")
    deduplicated = joined.filter(
        coalesce("keeper", "key") == col("key")
    ).dropDuplicates(["key"])
    return unaffected.select("row").union(deduplicated.select("row")).select("row.*")


def _row_key() -> Column:
    """Build a key that identifies a document even if its id is null or duplicated, and sorts by id with nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias("key")


def _with_representatives(
    docs: DataFrame, shingle_words: int, threshold_pct: int, forest: LshForest
) -> DataFrame:
    texts = docs.select(_row_key(), "text")
    sketches = texts.select(
        "key", sketch("text", shingle_words, forest.n_hashes).alias("sketch")
    )
    with limit_arrow_batch_size(docs.sparkSession):
        staged_sketches = staged(sketches.select("key", "sketch.*"))
    nodes = staged(
        staged_sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("key").alias("key"), first("signature").alias("signature"))
        .withColumn("node", monotonically_increasing_id())
    )
    neighbours = staged(forest.neighbours(nodes))

    # Shingle sets are twice the size of their texts, so shuffle the texts instead, and only for candidate nodes.
    candidates = staged(
        nodes.join(neighbours.select("node").distinct(), "node").select(
            "key", "node", "n_shingles"
        )
    )
    node_texts = staged(
        join_texts(candidates, texts, "key")
        .dropDuplicates(["node"])
        .select("node", "n_shingles", "text")
    )
    pairs = _nearest_pairs(neighbours)
    for side in ("a", "b"):
        pairs = pairs.join(
            node_texts.drop("n_shingles").toDF(side, f"text_{side}").hint("merge"), side
        )
    with limit_arrow_batch_size(docs.sparkSession):
        roots = find_connected_components(
            pairs.filter(
                meets_jaccard_threshold(
                    "text_a", "text_b", shingle_words, threshold_pct
                )
            ).select("a", "b")
        )

    labelled = with_component_root(
        nodes.select("digest", "key", "node"), "node", roots, "component"
    )
    region_members = with_component_root(
        neighbours.select("node", "region"), "node", roots, "component"
    )
    remaining_edges = find_remaining_edges(
        region_members, node_texts, shingle_words, threshold_pct
    )
    if remaining_edges is not None:
        labelled = with_component_root(
            labelled,
            "component",
            find_connected_components(remaining_edges),
            "component",
        )

    labelled = staged(labelled)
    min_keys = staged(labelled.groupBy("component").agg(F.min("key").alias("keeper")))
    representatives = labelled.join(min_keys, "component").select("digest", "keeper")
    return staged_sketches.join(representatives, "digest", "left").withColumn(
        "keeper", coalesce("keeper", "key")
    )


def _nearest_pairs(neighbours: DataFrame) -> DataFrame:
    """Pair each node with its nearest neighbours, ranked by common prefix length summed over all trees."""
    pairs = (
        neighbours.dropna(subset="partner")
        .groupBy("node", "partner")
        .agg(F.sum("depth").alias("depth"))
    )
    nearest = top_n_per_group(
        pairs, _INITIAL_NEIGHBOURS, "rank", [desc("depth"), "partner"], ["node"]
    )
    return nearest.select(col("node").alias("a"), col("partner").alias("b"))
