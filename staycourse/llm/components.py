"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from staycourse.llm.frames import with_group_aggregates
from staycourse.storage import ScratchDir


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return oriented.filter("node != other").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "other", hub=(F.min, least("node", "other"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges))
    return neighbours.filter("other > node").selectExpr("other AS node", "hub AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = _with_min_neighbour(edges)
    return neighbours.selectExpr("if(other = hub, node, other) AS node", "hub AS other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    neighbours = _symmetrize_edges(edges).groupBy("node")
    is_inner = (F.min("other") < col("node")) & (count("*") > 1)
    return neighbours.agg(is_inner.alias("is_inner")).filter("is_inner").isEmpty()


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``node`` and ``other``; direction and duplicates are ignored. The
    steps run until convergence, and each is checkpointed to the shared scratch directory.
    """
    edges = scratch.table(_orient_edges(edges))
    step = _large_star
    next_step = _small_star
    while not _is_star_forest(edges):
        edges, step, next_step = (
            scratch.table(_orient_edges(step(edges))),
            next_step,
            step,
        )
    return edges.withColumnRenamed("other", "root")
