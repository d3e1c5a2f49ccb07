"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step links nodes
to the minimum node in a neighbourhood without increasing the edge count. A chain converges in a
number of iterations logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shoptrail.operators.skew import HotKeys
from shoptrail.sources.workspace import materialize, temporary_tables


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame, edge_count: int) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    return HotKeys.find(edges, "node", at_most=edge_count).join(edges, min_neighbours)


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges), edge_count)
        .where("neighbour > node")
        .selectExpr("neighbour AS node", "least(node, lowest) AS neighbour")
        .distinct()
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    return (
        _with_min_neighbour(edges, edge_count)
        .selectExpr(
            "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
        )
        .distinct()
    )


def _check_convergence(edges: DataFrame) -> tuple[bool, int]:
    """Return whether every component is a star rooted at its minimum node, and the edge count."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count_if(neighbour < node) AS lower"), count("*").alias("degree"))
    )
    unconverged_count, edge_count = degrees.selectExpr(
        "count_if(lower > 0 AND degree > 1)", "sum(lower)"
    ).first()
    return unconverged_count == 0, edge_count or 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each linked node in a two-column edge list with the minimum node in its component."""
    with temporary_tables(edge_list.sparkSession) as keep_table:
        edges = materialize(
            edge_list.toDF("a", "b")
            .where("a <> b")
            .selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
            .distinct()
        )
        converged, edge_count = _check_convergence(edges)
        while not converged:
            edges = materialize(_small_star(edges, edge_count))
            edges = materialize(_large_star(edges, edge_count))
            converged, edge_count = _check_convergence(edges)
        roots = (
            edges.select("neighbour", "neighbour").toDF("node", "neighbour").distinct()
        )
        return keep_table(edges.union(roots).toDF("node", "component"))
