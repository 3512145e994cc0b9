"""Connected components by randomised contraction.

Each node is merged into its lowest-hash neighbour, which shrinks even a long chain by a constant
factor (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). Once the
remaining edge count is within the group limit, a single task finishes with union-find.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.operators.scale.hot_keys import (
    find_hot_keys,
    get_group_limit,
    salted_join,
)
from quaybook.sources.scratch import materialize, materialize_with_metric


def connected_components(df: DataFrame, _depth: int = 0) -> DataFrame:
    """Label each non-isolated `node` with a `component` ID, which is one of the component's nodes.

    Args:
        df: undirected edges in columns `a` and `b`, both strings or both integers. Duplicate edges and
            self-loops are ignored.
    """
    edges = df.where(F.col("a") != F.col("b"))
    edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    edges, edge_count = materialize_with_metric(edges, F.count("*"))
    if edge_count <= get_group_limit(df.sparkSession):
        return _union_find(edges)

    leaders = materialize(_min_hash_neighbours(edges, _depth))
    hot_nodes = find_hot_keys(edges, F.explode(F.array("a", "b")))
    edges = salted_join(
        edges,
        leaders.toDF("a", "leader_a"),
        "a",
        "inner",
        hot_keys=hot_nodes,
        spread_by="b",
    )
    edges = salted_join(
        edges,
        leaders.toDF("b", "leader_b"),
        "b",
        "inner",
        hot_keys=hot_nodes,
        spread_by="a",
    )
    contracted = edges.select(
        F.col("leader_a").alias("a"), F.col("leader_b").alias("b")
    )
    leader_components = connected_components(contracted, _depth + 1).withColumnRenamed(
        "node", "leader"
    )
    hot_leaders = find_hot_keys(leaders, "leader")
    labelled = salted_join(
        leaders,
        leader_components,
        "leader",
        "left",
        hot_keys=hot_leaders,
        spread_by="node",
    )
    return materialize(
        labelled.select("node", F.coalesce("component", "leader").alias("component"))
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's `leader`: the node with the lowest hash among itself and its neighbours."""

    def hash_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("rank"),
            F.col(node_col).alias("node"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(hash_node("a"), hash_node("b")).alias("lowest"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("leader"))


def _union_find(edges: DataFrame) -> DataFrame:
    """Run union-find in one task. A component's ID is its smallest node, so task retries are deterministic."""

    def label_components(batches):
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"], batch["b"], strict=True):
                min_root, max_root = sorted([find_root(a), find_root(b)])
                parent[max_root] = min_root
        yield pd.DataFrame(
            [(node, find_root(node)) for node in parent], columns=["node", "component"]
        )

    node_type = dict(edges.dtypes)["a"]
    return edges.coalesce(1).mapInPandas(
        label_components, f"node {node_type}, component {node_type}"
    )
