"""Split a large neighbourhood of sets into small candidate groups without losing matches or shuffling text.

Prefix filtering (Xiao et al., WWW 2008): with shingles sorted by ascending frequency, two similar sets must have
overlapping prefixes, so only those pairs become candidates. A candidate is then pruned if too few shingles follow
the shared one (positional filter), or if the Hamming distance between the parity bitmaps exceeds the largest allowed
symmetric difference (bitmap filter; Sandes et al., 2020). Neither filter produces false negatives. This separates
pages that share only a template and boilerplate paragraphs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    count,
    desc,
    explode,
    xxhash64,
)

from counterflow.llm import arrays, tiling
from counterflow.llm.linking import find_connected_components, find_local_components
from counterflow.llm.minhash import flat_shingle_sets, shingle_set
from counterflow.llm.tiling import get_tile_blocks
from counterflow.operators.joins import salted_join
from counterflow.workspace import staged

# Shingles found in more than this fraction of a neighbourhood's sets are not selective enough to be worth filtering.
_COMMON_SHARE = 1 / 4
_MAX_BITMAP_WORDS = 512
_WORDS_PER_BATCH = 2**20


def find_candidate_groups(
    sets: DataFrame, shingle_words: int, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Assign a `root` to every `node` that may match a node in another component. Matching nodes share a root.

    `sets` must have the columns `node`, `component`, `n_shingles`, `text`, `neighbourhood` and its size, `n_sets`.
    """
    prefixes = staged(_prefix_filter_classes(sets, shingle_words, threshold_pct))
    is_common = col("n_holders") > col("n_sets") * _COMMON_SHARE
    bitmaps = staged(
        sets.select("node", _parity_bitmap("text", shingle_words).alias("bitmap"))
    )
    entries = staged(prefixes.filter(~is_common).join(bitmaps.hint("merge"), "node"))
    tiles = tiling.tiles(
        entries,
        "holders",
        block_shingles,
        "node",
        "n_shingles",
        "n_from_here",
        "bitmap",
    )
    candidate_edges = tiles.groupBy("tile").applyInArrow(
        lambda tile: _find_candidate_edges(tile, threshold_pct), "a bigint, b bigint"
    )
    return find_connected_components(
        candidate_edges.union(prefixes.filter(is_common).select("node", "holders"))
    )


def _prefix_filter_classes(
    sets: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return each set's prefix: the shingle classes that could be the first one it shares with a similar set.

    A class groups the shingles that occur in exactly the same sets (fingerprinted by `holders`), such as those of
    one paragraph. `n_from_here` counts the set's shingles in that class and in all more frequent ones.
    """
    join_keys = ["neighbourhood", "shingle"]
    shingle = explode(shingle_set("text", shingle_words))
    postings = staged(sets.select("neighbourhood", "node", shingle.alias("shingle")))
    classes = postings.groupBy(*join_keys).agg(
        count("*").alias("n_holders"), bit_xor(xxhash64("node")).alias("holders")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("n_holders"), "holders")
    return (
        salted_join(postings, classes.filter(col("n_holders") > 1), join_keys)
        .groupBy("node", "n_holders", "holders")
        .count()
        .withColumn("n_from_here", F.sum("count").over(frequency_window))
        .join(
            sets.select("node", "component", "n_shingles", "n_sets").hint("merge"),
            "node",
        )
        .filter(100 * col("n_from_here") >= threshold_pct * col("n_shingles"))
    )


def _parity_bitmap(text_col: str, shingle_words: int) -> Column:
    """Build a bitmap in which each shingle toggles one bit. Its length in 64-bit words is a power of two."""

    def build_bitmap(shingles: np.ndarray) -> bytes:
        n_bits = 64 * min(1 << (len(shingles) // 32).bit_length(), _MAX_BITMAP_WORDS)
        return np.packbits(
            np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits) % 2
        ).tobytes()

    @arrow_udf("binary")
    def bitmap_udf(texts: pa.Array) -> pa.Array:
        chunks = (
            flat_shingle_sets(texts[chunk], shingle_words)
            for chunk in arrays.slice_by_bytes(texts)
        )
        shingle_sets = (
            shingles
            for hashes, offsets in chunks
            for shingles in np.split(hashes, offsets[1:-1])
        )
        return pa.array(map(build_bitmap, shingle_sets), pa.binary())

    return bitmap_udf(text_col)


def _find_candidate_edges(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Return star-graph edges connecting all pairs in a tile that pass the positional and bitmap filters."""
    left, right = (
        {name: block[name].to_numpy() for name in block.column_names}
        for block in get_tile_blocks(tile)
    )
    size_sums = left["n_shingles"][:, None] + right["n_shingles"]
    max_overlap = np.minimum(left["n_from_here"][:, None], right["n_from_here"])
    is_cross_component = left["component"][:, None] != right["component"]
    rows, columns = np.nonzero(
        is_cross_component
        & ((100 + threshold_pct) * max_overlap >= threshold_pct * size_sums)
    )
    distances = _hamming_distances(left["bitmap"], right["bitmap"], rows, columns)
    is_candidate = (100 + threshold_pct) * distances <= (
        100 - threshold_pct
    ) * size_sums[rows, columns]
    return pa.table(
        list(
            find_local_components(
                left["node"][rows[is_candidate]], right["node"][columns[is_candidate]]
            )
        ),
        names=["a", "b"],
    )


def _hamming_distances(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute each pair's Hamming distance after XOR-folding the longer bitmap to the length of the shorter."""
    left_words, right_words = (
        np.array([len(bitmap) // 8 for bitmap in side], np.int64)
        for side in (left, right)
    )
    min_words = np.minimum(left_words[rows], right_words[columns])
    distances = np.zeros(len(rows), np.int64)
    for n_words in np.unique(min_words):
        left_folded = _fold_bitmaps(left, n_words)
        right_folded = _fold_bitmaps(right, n_words)
        pairs = np.flatnonzero(min_words == n_words)
        for batch in np.array_split(
            pairs, len(pairs) * n_words // _WORDS_PER_BATCH + 1
        ):
            distances[batch] = np.bitwise_count(
                left_folded[rows[batch]] ^ right_folded[columns[batch]]
            ).sum(axis=1)
    return distances


def _fold_bitmaps(bitmaps: np.ndarray, n_words: int) -> np.ndarray:
    """XOR-fold each bitmap to `n_words` words. Shorter bitmaps yield all zeros."""
    folded = np.zeros((len(bitmaps), n_words), np.uint64)
    for row, bitmap in zip(folded, bitmaps, strict=True):
        if len(bitmap) >= row.nbytes:
            np.bitwise_xor.reduce(
                np.frombuffer(bitmap, np.uint64).reshape(-1, n_words), out=row
            )
    return folded
