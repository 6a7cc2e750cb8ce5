"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014).

Each iteration roughly halves the longest path and never adds edges. A node's minimum neighbour is found
by aggregation and joined back, so no task has to hold all the neighbours of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adswing.relational.broadcasts import estimate_table_bytes
from adswing.relational.frames import aggregate, look_up, project
from adswing.session import materialize

# Up to this size, keep the edges in one partition, since shuffle overhead would dominate each iteration.
UNSHUFFLED_BYTES = 4 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots have no output row.

    ``edges`` must have two non-null columns of the same orderable type.
    """
    endpoints = ", ".join(edges.columns)
    directed_edges = project(
        edges, [], node=f"greatest({endpoints})", root=f"least({endpoints})"
    )
    edges = materialize(directed_edges.filter("node != root").distinct())
    is_small = estimate_table_bytes(edges) <= UNSHUFFLED_BYTES
    while not _is_star_forest(
        current_edges := edges.coalesce(1) if is_small else edges
    ):
        edges = materialize(_small_star(_large_star(current_edges, is_small), is_small))
    return edges


def _get_min_neighbours(edges: DataFrame, is_small: bool) -> DataFrame:
    min_neighbours = aggregate(edges, ["node"], lowest="min(root)")
    return F.broadcast(min_neighbours) if is_small else min_neighbours


def _large_star(edges: DataFrame, is_small: bool) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    next_roots = _get_min_neighbours(edges, is_small).toDF("root", "onward")
    return project(
        look_up(edges, next_roots, ["root"], "left"),
        ["node"],
        root="coalesce(onward, root)",
    )


def _small_star(edges: DataFrame, is_small: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = look_up(edges, _get_min_neighbours(edges, is_small), ["node"])
    return (
        joined.selectExpr("IF(root = lowest, node, root)", "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = aggregate(endpoints, ["id"], degree="count(*)", points="bool_or(points)")
    return degrees.filter("points AND degree > 1").isEmpty()
