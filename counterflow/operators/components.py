"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from counterflow.operators.joins import lookup_join
from counterflow.workspace import checkpoint_to_shared_storage, staged


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` label shared by rows whose `node_col` values are connected by `edges` (columns `a`, `b`).

    Each pass merges every node into a pseudo-randomly chosen neighbour, which shrinks the graph by a
    constant factor, so even a long chain converges in a logarithmic number of passes. The neighbours of a
    high-degree node are aggregated, never collected into a list. The label is an arbitrary node of the component.
    """
    leader_mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        leaders = _select_leaders(edges, pass_no=len(leader_mappings))
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
        )
        leader_mappings.append(leaders)

    labelled = df.withColumn("component", col(node_col))
    if not leader_mappings:
        return labelled
    final_leaders = leader_mappings.pop()
    while leader_mappings:
        final_leaders = staged(
            _relabel_nodes(leader_mappings.pop(), "leader", final_leaders)
        )
    return _relabel_nodes(labelled, "component", final_leaders)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return checkpoint_to_shared_storage(
        undirected.filter(col("a") != col("b")).distinct()
    )


def _select_leaders(edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to its leader: the node with the lowest sort key among itself and its neighbours.

    The first pass sorts by ID, which immediately collapses the typical input of star graphs centred on their
    lowest ID. Later passes sort by a hash of the pass number and ID.
    """
    sort_key = xxhash64(lit(pass_no), "choice") if pass_no else col("choice")
    endpoints = array("a", "b")
    candidates = edges.withColumn("node", explode(endpoints)).withColumn(
        "choice", explode(endpoints)
    )
    return staged(
        candidates.groupBy("node").agg(min_by("choice", sort_key).alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    leader_lookup = leaders.select(
        col("node").alias(column), col("leader").alias("_leader")
    )
    joined = lookup_join(df, leader_lookup, [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)
