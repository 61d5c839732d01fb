"""Connected components of a graph stored as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from claimforge.llm.steps import Store
from claimforge.operators.skew import equi_join, skew_aware_join


def connected_components(graph_df: DataFrame, materialize: Store) -> DataFrame:
    """Label nodes in the materialized `graph_df` (node, other) with their component's minimum id.

    A node's parent is its minimum neighbour with a lower id. Each iteration redirects the parent
    edge to the grandparent and moves every other edge to the parents of its endpoints. This
    preserves connectivity, never adds edges and halves path lengths, until each component is a
    star around its minimum node. Returns node and component, omitting the minimum nodes themselves.
    """
    node = col("node")
    other = col("other")
    parent = col("parent")
    edges_df = _orient_edges(graph_df, node, other)
    while True:
        parents_df = edges_df.groupBy(node).agg(F.min(other).alias("parent"))
        other_parents_df = parents_df.toDF("other", "other_parent")
        joined_df = skew_aware_join(
            edges_df, other_parents_df, ["other"], "left", nulls_match=True
        )
        rewired_df = _orient_edges(
            equi_join(joined_df, parents_df, ["node"]),
            when(other == parent, node).otherwise(parent),
            coalesce("other_parent", other),
            ((other != parent) | isnotnull("other_parent")).alias("has_moved"),
        )
        edges_df = materialize(
            rewired_df.groupBy(node, other).agg(F.max("has_moved").alias("has_moved"))
        )
        if edges_df.where("has_moved").isEmpty():
            return edges_df.select(node, other.alias("component"))


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    """Orient each edge from its larger endpoint to its smaller one and drop self-loops."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("other")
    return df.where(src != dst).select(*endpoints, *extra_cols)
