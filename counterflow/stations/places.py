"""Counter locations, nearest-neighbour search and spatial clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regexp_extract

from counterflow.operators.components import with_component
from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import top_n_per_group
from counterflow.operators.spatial import (
    grid_cell,
    cell_size_for,
    explode_to_cells,
    find_nearest_targets,
    neighbour_offsets,
)
from counterflow.stations.history import get_latest_entries
from counterflow.stations.selection import CURRENT_STATUS
from counterflow.workspace import checkpoint_to_shared_storage

_WKT_POINT_PATTERN = r"\APOINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)\z"


def get_counter_locations(register: DataFrame) -> DataFrame:
    """Return `x`, `y` and `status` from each counter's latest entry, dropping counters without a valid WKT point."""
    return (
        get_latest_entries(register, "geometry", "status")
        .filter(col("geometry").rlike(_WKT_POINT_PATTERN))
        .select(
            "station_id",
            regexp_extract("geometry", _WKT_POINT_PATTERN, 1)
            .try_cast("double")
            .alias("x"),
            regexp_extract("geometry", _WKT_POINT_PATTERN, 2)
            .try_cast("double")
            .alias("y"),
            "status",
        )
    )


def find_nearest_counters(
    register: DataFrame, n_neighbours: int = 3, radius: float = 2000.0
) -> DataFrame:
    """Find each counter's nearest active neighbours within `radius` metres, as possible substitutes."""
    locations = checkpoint_to_shared_storage(get_counter_locations(register))
    active_counters = locations.filter(
        col("status") == CURRENT_STATUS
    ).withColumnRenamed("station_id", "target_id")
    cell_size = cell_size_for(radius)
    query_points = explode_to_cells(
        locations.select("x", "y").distinct(), cell_size, neighbour_offsets(1)
    )
    # Counters at the same coordinates share one search. Fetch one extra neighbour to allow for the self-match.
    candidates = find_nearest_targets(
        query_points, active_counters, n_neighbours + 1, radius, cell_size
    )
    neighbours = lookup_join(locations, candidates, ["x", "y"]).filter(
        col("target_id") != col("station_id")
    )
    return top_n_per_group(
        neighbours,
        n_neighbours,
        "neighbour_no",
        ["distance_m", "target_id"],
        ["station_id"],
    ).select(
        "station_id",
        "neighbour_no",
        col("target_id").alias("neighbour_id"),
        "distance_m",
    )


def cluster_counters_by_location(
    register: DataFrame, link_distance: float = 150.0
) -> DataFrame:
    """Group counters into junctions and corridors by single-linkage clustering within `link_distance` metres.

    Grid cells are small enough that all counters in a cell are within `link_distance` of each other. Only
    edges between cells are needed, so it is enough to find the nearest counter in each nearby cell.
    """
    cell_size = link_distance / 1.5
    locations = get_counter_locations(register).select(
        "station_id", "x", "y", grid_cell(cell_size).alias("home")
    )
    cell_ids = locations.groupBy("home").agg(F.min("station_id").alias("cell_id"))
    locations = checkpoint_to_shared_storage(
        lookup_join(locations, cell_ids, ["home"]).drop("home")
    )

    points = locations.select("cell_id", "x", "y").distinct()
    query_points = explode_to_cells(
        points,
        cell_size,
        [offset for offset in neighbour_offsets(2) if offset > (0, 0)],
    )
    edges = find_nearest_targets(
        query_points.withColumn("searched_cell", col("cell")),
        points.withColumnRenamed("cell_id", "target_id"),
        1,
        link_distance,
        cell_size,
    ).select(col("cell_id").alias("a"), col("target_id").alias("b"))

    members = with_component(locations, "cell_id", edges)
    clusters = members.groupBy("component").agg(
        F.min("station_id").alias("cluster_id"),
        count("*").alias("n_counters"),
        avg("x").alias("centre_x"),
        avg("y").alias("centre_y"),
    )
    return lookup_join(members, clusters, ["component"]).select(
        "station_id", "cluster_id", "n_counters", "centre_x", "centre_y"
    )
