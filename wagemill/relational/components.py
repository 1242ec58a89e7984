"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Each iteration reconnects a node's neighbours to the one with the lowest id. Long chains shrink
geometrically, the edge count never grows, and no step collects a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagemill.relational.keyed import lookup, summarize
from wagemill.sources.scratch import materialize

_BIDIRECTIONAL_EDGES = "stack(2, node, root, root, node) AS (node, neighbour)"


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the lowest id in its connected component.

    ``pairs`` is an edge list with two id columns. Nodes that are their own root are omitted.
    """
    non_loop_edges = pairs.toDF("a", "b").filter("a <> b")
    edges = materialize(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has its root as its only neighbour."""
    node_stats = summarize(
        edges.selectExpr(_BIDIRECTIONAL_EDGES),
        ["node"],
        "min(neighbour) AS low",
        "count(*) AS degree",
    )
    return node_stats.filter("low < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = summarize(edges, ["node AS root"], "min(root) AS lowest")
    relinked = lookup(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )
    return relinked.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbours = summarize(edges, ["node"], "min(root) AS lowest")
    joined = lookup(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
