"""Partition the pairwise comparisons within groups of sets into tiles of bounded size."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from counterflow.workspace import staged

# Fixed overhead added to each set's size, so that blocks of tiny sets are also bounded.
_SHINGLES_PER_SET = 256
_MIN_BLOCK_FRACTION = 1 / 16


def plan_tile_layouts(sets: DataFrame, group: str, block_shingles: int) -> DataFrame:
    """Return each group's `n_sets`, its `largest` component, and block counts for that component and for the rest.

    Tiles are roughly square, so a large component is spread across tasks even if it is compared with only a few sets.
    """
    component_sizes = sets.groupBy(group, "component").agg(
        (F.sum(col("n_shingles") + _SHINGLES_PER_SET) / block_shingles).alias(
            "n_blocks"
        ),
        count("*").alias("n_sets"),
    )
    n_other_blocks = F.sum("n_blocks") - F.max("n_blocks")
    block_fraction = least(greatest(n_other_blocks, lit(_MIN_BLOCK_FRACTION)), lit(1))
    return component_sizes.groupBy(group).agg(
        F.sum("n_sets").alias("n_sets"),
        max_by("component", "n_blocks").alias("largest"),
        ceil(F.max("n_blocks") / block_fraction).alias("n_largest"),
        ceil(n_other_blocks).alias("n_others"),
    )


def tiles(sets: DataFrame, group: str, block_shingles: int, *carried: str) -> DataFrame:
    """Hash-partition each group into blocks and pair the blocks into tiles.

    The largest component's blocks are numbered last, and each remaining block is paired with every block.
    `sets` must have `node`, `component` and `n_shingles`. The result has each set's `carried` columns once per `tile`.
    """
    in_largest = col("component") == col("largest")
    node_hash = xxhash64("node")
    n_largest = col("n_largest")
    n_others = col("n_others")
    block = when(in_largest, n_others + pmod(node_hash, n_largest)).otherwise(
        pmod(node_hash, n_others)
    )
    n_partners = when(in_largest, n_others).otherwise(n_others + n_largest)
    tile = array(group, least(block, "partner"), greatest(block, "partner"))
    return (
        sets.join(
            staged(plan_tile_layouts(sets, group, block_shingles).filter(n_others > 0)),
            group,
        )
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            tile.alias("tile"), block.alias("block"), "partner", "component", *carried
        )
    )


def get_tile_blocks(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the two blocks of a tile, which are identical for a diagonal tile."""
    return tuple(
        tile.filter(pc.equal(tile["block"], tile[side][0]))
        for side in ("block", "partner")
    )
