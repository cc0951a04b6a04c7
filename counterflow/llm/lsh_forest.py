"""An LSH forest (Bawa, Condie and Ganesan, WWW 2005) implemented as a single distributed sort.

Each tree uses a different slice of the MinHash signature as its path. Sorting by path flattens the tree, so sets
with a long common prefix are adjacent. A region is the subtree under one prefix of length `min_depth`. In dense
regions the search descends until it reaches a small leaf, which bounds the number of candidates per set.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    lpad,
    sequence,
    substring,
    unhex,
)

from counterflow.llm import arrays
from counterflow.llm.minhash import SIGNATURE_DTYPE


@dataclass(frozen=True)
class LshForest:
    """Approximate nearest-neighbour search over MinHash signatures.

    Two sets with Jaccard similarity `s` share no region with probability `(1 - s ** min_depth) ** n_trees`.
    With the defaults, this false-negative rate is 3 in a million at 0.8, and 4 in ten billion at 0.9.
    """

    n_trees: int = 32
    min_depth: int = 5
    max_depth: int = 11
    leaf_size: int = 8

    @property
    def n_hashes(self) -> int:
        return self.n_trees * self.min_depth + self.max_depth - self.min_depth

    def neighbours(self, signatures: DataFrame) -> DataFrame:
        """For each `node` with a `signature`, return one row per `region` that it may share with other nodes.

        `partner` is the lower-numbered node in the same leaf with the longest common prefix, or null if there is
        none, and `depth` is the length of that prefix. Range partitioning spreads large regions across tasks.
        """
        hash_bytes = SIGNATURE_DTYPE.itemsize
        tree = col("tree")
        signature_slice = substring(
            "signature",
            tree * self.min_depth * hash_bytes + 1,
            lit(self.max_depth * hash_bytes),
        )
        path = concat(
            unhex(lpad(F.hex(tree), 2 * hash_bytes, "0")), signature_slice
        ).alias("path")
        entries = signatures.withColumn(
            "tree", explode(sequence(lit(0), lit(self.n_trees - 1)))
        ).select(path, "node")

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(self._search, batches)

        sorted_entries = entries.repartitionByRange(
            "path", "node"
        ).sortWithinPartitions("path", "node")
        return sorted_entries.mapInArrow(
            search_batches, "node bigint, region bigint, partner bigint, depth bigint"
        )

    def _search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes = batch["node"].to_numpy()
        data, offsets = arrays.flatten_bytes(batch["path"])
        paths = data.view(SIGNATURE_DTYPE).reshape(len(nodes), -1)
        # Length of the common prefix with the previous entry; -1 at tree boundaries.
        prefix_lengths = (
            np.append(
                0,
                np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1),
            )
            - 1
        )
        partner, depth = self._nearest_in_leaf(
            nodes, prefix_lengths, self._leaf_depths(prefix_lengths)
        )

        # Always keep the first and last regions, since they may continue in another batch.
        region_ids = np.cumsum(prefix_lengths < self.min_depth)
        keep_mask = (np.bincount(region_ids)[region_ids] > 1) | np.isin(
            region_ids, region_ids[[0, -1]]
        )
        starts = offsets[:-1][keep_mask]
        regions = arrays.span_hashes(
            data, starts, starts + (1 + self.min_depth) * SIGNATURE_DTYPE.itemsize
        )
        partners = pa.array(partner[keep_mask], mask=depth[keep_mask] == 0)
        return pa.record_batch(
            {
                "node": nodes[keep_mask],
                "region": regions.view(np.int64),
                "partner": partners,
                "depth": depth[keep_mask],
            }
        )

    def _leaf_depths(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Find each entry's leaf depth: descend while its subtree exceeds `leaf_size` and the next is not a singleton."""
        subtrees = (
            np.cumsum(prefix_lengths < depth)
            for depth in range(self.min_depth, self.max_depth + 1)
        )
        sizes = np.stack([np.bincount(subtree)[subtree] for subtree in subtrees])
        return self.min_depth + ((sizes[:-1] > self.leaf_size) & (sizes[1:] > 1)).sum(
            axis=0
        )

    def _nearest_in_leaf(
        self, nodes: np.ndarray, prefix_lengths: np.ndarray, leaf_depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        partner, depth = np.zeros((2, len(nodes)), np.int64)
        right = np.flatnonzero(prefix_lengths >= self.min_depth)
        common_depth = prefix_lengths[right]
        for distance in range(1, self.leaf_size):
            left = right - distance
            for src, dst in ((right, left), (left, right)):
                is_closer = (
                    (nodes[dst] < nodes[src])
                    & (common_depth >= leaf_depths[src])
                    & (common_depth > depth[src])
                )
                partner[src[is_closer]], depth[src[is_closer]] = (
                    nodes[dst[is_closer]],
                    common_depth[is_closer],
                )
            common_depth = np.minimum(common_depth, prefix_lengths[left])
            right = right[common_depth >= self.min_depth]
            common_depth = common_depth[common_depth >= self.min_depth]
        return partner, depth
