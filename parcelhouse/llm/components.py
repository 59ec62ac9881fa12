"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, inline, least

from parcelhouse.llm.workspace import Workspace


def _orient_edges(
    edges_df: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    """Direct each edge from its larger ``node`` to its smaller ``root``, dropping self-loops and duplicates."""
    oriented_df = edges_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return oriented_df.filter("node != root").distinct()


def connected_components(df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Each iteration makes a node's smallest neighbour its parent and moves its other edges to that parent (hooking),
    then replaces each edge's lower endpoint with its parent (pointer jumping). Paths halve, so the iteration count is
    logarithmic in component size. Both sides of each join are materialised so AQE can split partitions skewed by hubs.
    """
    edges_df = workspace.store(_orient_edges(df, *df.columns))
    while True:
        # Find each node's parent, and flag the nodes that are not yet a root or a leaf.
        endpoints_df = edges_df.select(
            inline(
                expr("array(struct(node, root), struct(root AS node, NULL AS root))")
            )
        )
        nodes_df = endpoints_df.groupBy("node").agg(
            F.min("root").alias("hook"), expr("count(*) > 1 AS unsettled")
        )
        parents_df = workspace.store(nodes_df.filter("hook IS NOT NULL"))
        if parents_df.filter("unsettled").isEmpty():
            workspace.discard(parents_df)
            return edges_df
        jump_targets_df = parents_df.selectExpr("node AS root", "hook AS onward")
        joined_df = edges_df.join(parents_df, "node").join(
            jump_targets_df, "root", "left"
        )
        new_src = expr("if(root = hook, node, hook)")
        previous_df = edges_df
        edges_df = workspace.store(
            _orient_edges(joined_df, new_src, coalesce("onward", "root"))
        )
        workspace.discard(previous_df, parents_df)
