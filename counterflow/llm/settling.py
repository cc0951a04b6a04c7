"""Exact comparison for regions that still contain multiple components after the forest's nearest-neighbour search.

Sets with too many unshared shingles cannot reach the similarity threshold and are pruned first, which eliminates
regions caused only by boilerplate. Large neighbourhoods are then refined by their rarest shingles. The remaining sets
are compared in tiles of bounded size, distributing a large region across many tasks. Members of its largest component
are never compared with each other, and tasks emit only component merges rather than all matching pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from counterflow.llm import tiling
from counterflow.llm.linking import (
    find_connected_components,
    find_local_components,
    with_component_root,
    join_texts,
)
from counterflow.llm.minhash import flat_shingle_sets, shingle_set
from counterflow.llm.narrowing import find_candidate_groups
from counterflow.llm.tiling import get_tile_blocks
from counterflow.operators.joins import lookup_join
from counterflow.workspace import staged

BLOCK_SHINGLES = 2**18

# Refining a neighbourhood shuffles about as much data as replicating each text to this many tiles.
_MAX_REPLICATION = 4
_COLUMNS_PER_BATCH = 2048


def find_remaining_edges(
    members: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold_pct: int,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame | None:
    """Return edges (`a`, `b`) that merge all components with similar sets in the same region.

    Two sets are similar if their Jaccard similarity is at least `threshold_pct` percent.
    `members` has `node`, `region` and `component`; `texts` has the `text` and `n_shingles` of each `node`.
    Returns None if no regions are left to compare.
    """
    candidates = staged(_filter_multi_component_regions(members).drop("lowest"))
    if candidates.isEmpty():
        return None
    sets = join_texts(candidates.select("node").distinct(), texts, "node")
    eligible = candidates.join(
        _find_low_overlap_nodes(sets, shingle_words, threshold_pct), "node", "left_anti"
    )
    unresolved = staged(
        _filter_multi_component_regions(staged(eligible)).drop("region").distinct()
    )
    if unresolved.isEmpty():
        return None
    # Similar sets co-occur in many trees. Merge their regions into one neighbourhood to compare them only once.
    roots = find_connected_components(
        unresolved.select(
            col("component").alias("a"), col("lowest").alias("b")
        ).distinct()
    )
    assignments = with_component_root(
        unresolved.select("node", "component").distinct(),
        "component",
        roots,
        "neighbourhood",
    )
    sets = staged(join_texts(staged(assignments), texts, "node"))
    sets = _refine_large_neighbourhoods(
        sets, shingle_words, threshold_pct, block_shingles
    )
    tiles = tiling.tiles(sets, "neighbourhood", block_shingles, "text")
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: _find_tile_edges(tile, shingle_words, threshold_pct),
        "a bigint, b bigint",
    )


def _filter_multi_component_regions(members: DataFrame) -> DataFrame:
    """Return the members of regions with multiple components, adding the region's minimum component as `lowest`."""
    component_range = members.groupBy("region").agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest")
    )
    return members.join(
        staged(component_range.filter(col("lowest") < col("highest")).drop("highest")),
        "region",
    )


def _find_low_overlap_nodes(
    sets: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return the nodes that share less than `threshold_pct` percent of their shingles with all other sets combined."""
    shingle_counts = (
        sets.select(
            "node",
            "n_shingles",
            explode(shingle_set("text", shingle_words)).alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("n_holders"),
            F.min("node").alias("node"),
            F.min("n_shingles").alias("n_shingles"),
        )
    )
    unshared_counts = (
        shingle_counts.filter(col("n_holders") == 1)
        .groupBy("node", "n_shingles")
        .count()
    )
    return unshared_counts.filter(
        100 * col("count") > (100 - threshold_pct) * col("n_shingles")
    ).select("node")


def _refine_large_neighbourhoods(
    sets: DataFrame, shingle_words: int, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Return the sets to compare, regrouping neighbourhoods whose texts would be replicated to too many tiles."""
    oversized = staged(
        tiling.plan_tile_layouts(sets, "neighbourhood", block_shingles).filter(
            col("n_others") > _MAX_REPLICATION
        )
    )
    if oversized.isEmpty():
        return sets
    sets_to_refine = staged(
        lookup_join(
            sets, oversized.select("neighbourhood", "n_sets"), ["neighbourhood"]
        )
    )
    regrouped = join_texts(
        find_candidate_groups(
            sets_to_refine, shingle_words, threshold_pct, block_shingles
        ),
        sets_to_refine,
        "node",
    )
    unchanged = lookup_join(sets, oversized, ["neighbourhood"], "left_anti")
    return staged(
        regrouped.withColumn("neighbourhood", col("root"))
        .select(*sets.columns)
        .unionByName(unchanged)
    )


def _find_tile_edges(
    tile: pa.Table, shingle_words: int, threshold_pct: int
) -> pa.Table:
    """Find edges between a tile's two blocks, computing all pairwise intersection sizes as binary matrix products."""
    left, right = (
        _ShingleIndex(block, shingle_words) for block in get_tile_blocks(tile)
    )
    on_diagonal = tile["block"][0] == tile["partner"][0]
    tile_shingles = (
        left.shingles
        if on_diagonal
        else np.concatenate([np.unique(left.shingles), np.unique(right.shingles)])
    )
    shingles, counts = np.unique(tile_shingles, return_counts=True)
    shared_shingles = shingles[counts > 1]
    n_shared = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, len(shared_shingles), _COLUMNS_PER_BATCH):
        columns = shared_shingles[start : start + _COLUMNS_PER_BATCH]
        n_shared += (left.incidence(columns) @ right.incidence(columns).T).astype(
            np.int64
        )
    is_similar = 100 * n_shared >= threshold_pct * (
        left.sizes[:, None] + right.sizes - n_shared
    )
    rows, columns = np.nonzero(
        is_similar & (left.components[:, None] != right.components)
    )
    return pa.table(
        list(find_local_components(left.components[rows], right.components[columns])),
        names=["a", "b"],
    )


class _ShingleIndex:
    """An inverted index from shingles to the sets that contain them."""

    def __init__(self, sets: pa.Table, shingle_words: int):
        shingles, bounds = flat_shingle_sets(sets["text"], shingle_words)
        self.components = sets["component"].to_numpy()
        self.sizes = np.diff(bounds)
        order = np.argsort(shingles)
        self.shingles, self._holders = (
            shingles[order],
            np.repeat(np.arange(len(sets)), self.sizes)[order],
        )

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        """Return the set-by-shingle incidence matrix for the sorted shingles in `columns`."""
        span = slice(
            np.searchsorted(self.shingles, columns[0]),
            np.searchsorted(self.shingles, columns[-1], "right"),
        )
        column_indices = np.searchsorted(columns, self.shingles[span])
        is_present = columns[column_indices] == self.shingles[span]
        matrix = np.zeros((len(self.sizes), len(columns)), np.float32)
        matrix[self._holders[span][is_present], column_indices[is_present]] = 1
        return matrix
