"""Invoice coverage of packing lists: lines matched by multiple invoice codes, and lines matched by none."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.numbers import round_measure, sum_or_zero
from quaybook.operators.invoices.pools import Pools, explode_join_keys
from quaybook.operators.reshape import union_all
from quaybook.operators.scale.components import connected_components
from quaybook.operators.scale.hot_keys import (
    join_group_stats,
    find_hot_keys,
    salted_join,
)
from quaybook.sources.scratch import materialize


def overlap_groups(pools: Pools) -> DataFrame:
    """Group codes with non-empty pools into components connected by shared lines, with each group's package totals.

    To avoid pairwise edges between codes that share a line, each join key (`link`) is represented by its lowest
    code (`head`). The key's other codes connect to that code, and each line connects the heads of its two keys.
    """
    code_keys = materialize(
        pools.codes.select(
            "invoice_code", "billed_pkgs", F.explode_outer("links").alias("link")
        )
    )
    code_keys = code_keys.filter(F.col("link").isNotNull())
    representatives = code_keys.groupBy("link").agg(F.min("invoice_code").alias("head"))
    line_groups = pools.lines.groupBy("packing_code", "line_shipment").agg(
        F.min("packing_id").alias("bundle"), sum_or_zero("pkg").alias("pool_pkgs")
    )
    matched = salted_join(
        explode_join_keys(line_groups),
        representatives,
        "link",
        "inner",
        hot_keys=pools.hot_links,
        spread_by="bundle",
    )
    matched = materialize(matched.select("bundle", "link", "head", "pool_pkgs"))

    code_edges = salted_join(
        code_keys,
        matched.groupBy("link").agg(F.min("head").alias("b")),
        "link",
        "inner",
        hot_keys=find_hot_keys(code_keys, "link"),
        spread_by="invoice_code",
    ).select(F.col("invoice_code").alias("a"), "b", "billed_pkgs")
    line_edges = matched.groupBy("bundle", "pool_pkgs").agg(
        F.min("head").alias("a"), F.max("head").alias("b")
    )
    edges = materialize(union_all(code_edges, line_edges.drop("bundle")))

    # Assign each line's packages to only one of its codes to avoid double counting within a group.
    nodes = edges.groupBy(F.col("a").alias("node")).agg(
        F.max("billed_pkgs").alias("billed_pkgs"),
        sum_or_zero("pool_pkgs").alias("pool_pkgs"),
    )
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    group_stats = labelled.groupBy("component").agg(
        F.min("node").alias("group_code"),
        F.count("*").alias("group_size"),
        F.sum("billed_pkgs").alias("group_billed_pkgs"),
        F.sum("pool_pkgs").alias("group_pool_pkgs"),
        (F.sum("billed_pkgs") > F.sum("pool_pkgs")).alias("overbilled"),
    )
    return join_group_stats(labelled, group_stats, ["component"]).select(
        F.col("node").alias("invoice_code"), *group_stats.columns[1:]
    )


def unbilled_shipments(pools: Pools) -> DataFrame:
    """Aggregate the lines that are not in any invoice code's pool, grouped by raw packing-list code."""
    measures = {
        "lines": F.lit(1),
        "packages": "pkg",
        "total_gw": "gw",
        "total_cbm": "cbm",
    }
    line_groups = materialize(
        pools.lines.groupBy("packing_code", "line_shipment").agg(
            F.min("packing_id").alias("bundle"),
            F.min("received_at").alias("received_at"),
            *[sum_or_zero(measure).alias(name) for name, measure in measures.items()],
        )
    )
    billed_keys = pools.codes.select(F.explode("links").alias("link")).distinct()
    matched = salted_join(
        explode_join_keys(line_groups),
        billed_keys,
        "link",
        "inner",
        hot_keys=pools.hot_links,
        spread_by="bundle",
    )
    return (
        line_groups.join(matched.select("bundle"), "bundle", "left_anti")
        .groupBy("packing_code")
        .agg(
            *[round_measure(F.sum(name)).alias(name) for name in measures],
            F.min("received_at").alias("first_received_at"),
        )
    )
