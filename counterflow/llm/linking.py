"""Bloom-filtered text joins and connected components for graphs with integer node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    lit,
    pmod,
    xxhash64,
)

from counterflow.operators.components import with_component
from counterflow.workspace import staged

EDGES_PER_TASK = 500_000

_FILTER_WORDS = 2**20


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `keys_df` and rows whose key definitely is not.

    The Bloom filter has at most 2**26 bits. Saturating it only raises the false positive rate.
    """
    word_index = pmod(xxhash64(key), _FILTER_WORDS)
    bit_index = pmod(F.hash(key), 64)
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = broadcast(
        keys_df.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    might_contain = (word_index == col("word")) & (getbit("bits", bit_index) == 1)
    return df.join(bitmap, might_contain, "left_semi"), df.join(
        bitmap, might_contain, "left_anti"
    )


def join_texts(keys_df: DataFrame, texts: DataFrame, key: str) -> DataFrame:
    """Join the narrow `keys_df`, which grows with the corpus, to `texts`, shuffling only the texts likely to match."""
    return split_by_bloom_filter(texts, keys_df, key)[0].join(
        keys_df.hint("merge"), key
    )


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in `edges` (columns `a` and `b`) to the `root` of its connected component.

    Each task first reduces a bounded partition of the edges to star graphs. If there are multiple partitions, a
    distributed contraction merges their stars.
    """

    def to_stars(partition: pa.Table) -> pa.Table:
        return pa.table(
            list(
                find_local_components(
                    partition["a"].to_numpy(), partition["b"].to_numpy()
                )
            ),
            names=["node", "root"],
        )

    edges = staged(edges)
    n_partitions = max(1, -(-edges.count() // links_per_task))
    partitions = edges.withColumn(
        "share", pmod(xxhash64("a", "b"), lit(n_partitions))
    ).groupBy("share")
    local_roots = staged(partitions.applyInArrow(to_stars, "node bigint, root bigint"))
    if n_partitions == 1:
        return local_roots
    return staged(
        with_component(
            local_roots.select("node").distinct(), "node", local_roots.toDF("a", "b")
        ).toDF("node", "root")
    )


def with_component_root(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the component root of `node_col`. An isolated node is its own root."""
    joined = df.join(roots.toDF(node_col, "root"), node_col, "left")
    return joined.withColumn(output_col, coalesce("root", node_col)).drop("root")


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges from `src` to `dst`, and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]
