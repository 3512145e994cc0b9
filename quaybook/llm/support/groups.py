"""Group labelling for skewed data, where a single group may contain a large share of the rows.

Groups are salted and aggregated in two stages, first per salt and then across salts. For any group, a task
therefore processes only one salt's rows or one partial aggregate per salt.

All joins use a sort-merge hint. Spark estimates the size of Python output from its input, which may be just a
small list of files, and would otherwise broadcast it.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions import ColumnOrName
from quaybook.operators.scale.components import connected_components
from quaybook.session import get_shuffle_partitions


def deterministic_salt(df: DataFrame, spread_by: ColumnOrName) -> Column:
    """Hash `spread_by` to a salt in [0, shuffle partitions) that is stable across task retries."""
    return F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df.sparkSession)))


def with_group_minimum(
    df: DataFrame,
    key: str,
    value: ColumnOrName,
    output_col: str,
    *,
    spread_by: ColumnOrName,
) -> DataFrame:
    """Add the minimum `value` per key as `output_col`, along with a `group_salt` column.

    The result is partitioned by the key and `group_salt`. A null key gets a null minimum.
    """
    salted = df.withColumn("group_salt", deterministic_salt(df, spread_by))
    minima = salted.groupBy(key, "group_salt").agg(F.min(value).alias(output_col))
    minima = minima.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key))
    )
    return salted.join(minima.hint("merge"), [key, "group_salt"], "left")


def with_connected_components(
    members: DataFrame,
    id_col: str,
    edges: DataFrame,
    node_stats: DataFrame | None = None,
) -> DataFrame:
    """Add each connected component's representative node (`component`) and minimum id (`component_id`).

    Args:
        members: materialized rows with an id and a `node`. Duplicates share a node; a null node yields nulls.
        edges: node pairs in columns `a` and `b`.
        node_stats: extra columns to join, with at most one row per `node`.
    """
    salted = members.withColumn("node_salt", deterministic_salt(members, id_col))
    nodes = salted.groupBy("node", "node_salt").agg(F.min(id_col).alias("least_id"))
    nodes = nodes.join(connected_components(edges).hint("merge"), "node", "left")
    if node_stats is not None:
        nodes = nodes.join(node_stats.hint("merge"), "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    spread_by = F.xxhash64("node", "node_salt")
    nodes = with_group_minimum(
        nodes, "component", "least_id", "component_id", spread_by=spread_by
    )
    return salted.join(nodes.hint("merge"), ["node", "node_salt"], "left").drop(
        "node_salt", "group_salt", "least_id"
    )


class SpanningForest:
    """Union-find over the edges found by one task. `roots` maps each node to the lowest index in its component."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of `left[i]` and `right[i]` for every index `i`."""
        roots = self.roots
        while (disjoint := roots[left] != roots[right]).any():
            left = roots[left[disjoint]]
            right = roots[right[disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots[:] = grandparents
