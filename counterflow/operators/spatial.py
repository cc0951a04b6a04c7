"""Nearest-neighbour search on a planar grid. Points have the columns `x` and `y`, in metres."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_add,
    when,
)

from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import has_oversized_group, top_n_per_group
from counterflow.workspace import checkpoint_to_shared_storage

TARGETS_PER_CELL = 128

_SPLIT_FACTOR = 4
_MIN_CELL_SIZE = 1e-6


def distance(dx: Column, dy: Column) -> Column:
    """Return the Euclidean distance for the offset (`dx`, `dy`)."""
    return sqrt(dx * dx + dy * dy)


def grid_cell(
    cell_size: float, x: str = "x", y: str = "y", offset: tuple[int, int] = (0, 0)
) -> Column:
    """Return the square grid cell containing a point, optionally shifted by `offset` cells."""
    return struct(
        try_add(floor(col(x) / cell_size), lit(offset[0])).alias("east"),
        try_add(floor(col(y) / cell_size), lit(offset[1])).alias("north"),
    )


def cell_size_for(radius: float) -> float:
    """Return a cell size that puts points within `radius` in the same or adjacent cells, with a rounding margin."""
    return radius * 1.001


def neighbour_offsets(max_offset: int) -> list[tuple[int, int]]:
    """Return the offsets of all cells at most `max_offset` cells away on each axis, including (0, 0)."""
    return list(product(range(-max_offset, max_offset + 1), repeat=2))


def explode_to_cells(
    points: DataFrame, cell_size: float, offsets: Iterable[tuple[int, int]]
) -> DataFrame:
    """Explode each point into one row per offset, with the corresponding neighbouring cell in `cell`."""
    return points.withColumn(
        "cell",
        explode(array(*(grid_cell(cell_size, offset=offset) for offset in offsets))),
    )


def find_nearest_targets(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    radius: float,
    cell_size: float,
    targets_per_cell: int = TARGETS_PER_CELL,
) -> DataFrame:
    """Find the exact `k` nearest targets within `radius` of each query point, breaking ties by lowest ID.

    `queries` has one row per `cell` to search; its other columns, including `x` and `y`, identify the
    query. `targets` has `target_id`, `x` and `y`. The result adds `target_id` and `distance_m`.

    To avoid pairwise comparisons in dense areas, targets with identical coordinates are reduced to the `k`
    lowest IDs. While any cell has too many targets, the grid is subdivided and each query prunes the cells
    that are too far away to contain a result.
    """
    query_cols = [name for name in queries.columns if name != "cell"]
    candidates = top_n_per_group(targets, k, "_place", ["target_id"], ["x", "y"])
    targets = checkpoint_to_shared_storage(
        candidates.select("target_id", col("x").alias("_x"), col("y").alias("_y"))
    )

    cell_capacity = max(targets_per_cell, k)
    while cell_size > _MIN_CELL_SIZE and has_oversized_group(
        targets, [grid_cell(cell_size, "_x", "_y")], cell_capacity
    ):
        queries = checkpoint_to_shared_storage(
            _refine_searches(
                queries, query_cols, _summarize_subcells(targets, cell_size), k, radius
            )
        )
        cell_size /= _SPLIT_FACTOR

    pairs_within_radius = (
        lookup_join(
            queries,
            targets.withColumn("cell", grid_cell(cell_size, "_x", "_y")),
            ["cell"],
        )
        .select(
            *query_cols,
            "target_id",
            distance(col("x") - col("_x"), col("y") - col("_y")).alias("distance_m")
        )
        .filter(col("distance_m") <= radius)
    )
    return top_n_per_group(
        pairs_within_radius, k, "_place", ["distance_m", "target_id"], query_cols
    ).drop("_place")


def _summarize_subcells(targets: DataFrame, cell_size: float) -> DataFrame:
    """Return the count and bounding box of the targets in each non-empty subcell."""
    return targets.groupBy(
        grid_cell(cell_size, "_x", "_y").alias("cell"),
        grid_cell(cell_size / _SPLIT_FACTOR, "_x", "_y").alias("_subcell"),
    ).agg(
        count("*").alias("_n_targets"),
        F.min("_x").alias("_west"),
        F.max("_x").alias("_east"),
        F.min("_y").alias("_south"),
        F.max("_y").alias("_north"),
    )


def _refine_searches(
    queries: DataFrame,
    query_cols: list[str],
    subcells: DataFrame,
    k: int,
    radius: float,
) -> DataFrame:
    """Narrow each query to the subcells that could contain one of its `k` nearest targets."""
    bbox_dx = (col("_west") - col("x"), col("x") - col("_east"))
    bbox_dy = (col("_south") - col("y"), col("y") - col("_north"))
    min_distance = distance(greatest(*bbox_dx, lit(0.0)), greatest(*bbox_dy, lit(0.0)))
    max_distance = distance(least(*bbox_dx), least(*bbox_dy))
    query_window = Window.partitionBy(*query_cols)
    return (
        lookup_join(queries, subcells, ["cell"])
        .withColumns({"_nearest": min_distance, "_farthest": max_distance})
        .filter(col("_nearest") <= radius)
        .withColumn(
            "_n_assured", F.sum("_n_targets").over(query_window.orderBy("_farthest"))
        )
        .withColumn(
            "_enough",
            F.min(when(col("_n_assured") >= k, col("_farthest"))).over(query_window),
        )
        .filter(col("_enough").isNull() | (col("_nearest") <= col("_enough")))
        .select(*query_cols, col("_subcell").alias("cell"))
    )
