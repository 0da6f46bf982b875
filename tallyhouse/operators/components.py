"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
converges in a logarithmic number of iterations in practice and never increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.groups import with_group_totals
from tallyhouse.session import materialize, materialize_to_parquet

EDGES_PER_TASK = 250_000


def _with_lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest``: the node's minimum neighbour id, or null if no neighbour has a lower id than the node."""
    aggregates = {"lowest": F.min("neighbour")}
    return with_group_totals(
        edges,
        ["node"],
        aggregates,
        ["neighbour"],
        having=F.col("lowest") < F.col("node"),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id among the node and its neighbours."""
    edges_to_higher = _with_lowest_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return edges_to_higher.selectExpr(
        "neighbour AS node", "coalesce(lowest, node) AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    node_expr = "if(neighbour = lowest, node, neighbour) AS node"
    return (
        _with_lowest_neighbour(edges)
        .selectExpr(node_expr, "lowest AS neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.min("neighbour").alias("lowest"))
    )
    return node_stats.filter("lowest < node AND links > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) rows for a two-column edge list, where root is the minimum id in the node's component.

    Root nodes have no row of their own.
    """
    non_loop_edges = edges.toDF("one", "other").filter("one <> other")
    # Invariant between steps: every edge points from a node to a lower-id neighbour.
    oriented_edges = non_loop_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS neighbour"
    )
    current_edges = materialize_to_parquet(oriented_edges.distinct(), "links")
    # The edge count is often far below the row count that the session's partitioning was sized for.
    num_partitions = current_edges.count() // EDGES_PER_TASK + 1
    while not _is_star_forest(current_edges := current_edges.coalesce(num_partitions)):
        large_star_edges = materialize(_large_star(current_edges)).coalesce(
            num_partitions
        )
        # Write to Parquet to reset size estimates, which checkpoints propagate and every join squares.
        current_edges = materialize_to_parquet(_small_star(large_star_edges), "links")
    return current_edges.toDF("node", "root")
