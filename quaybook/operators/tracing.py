"""Case routes as hops from the port through each location, and the flow diagram and KPIs derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions.dates import full_days_between
from quaybook.functions.numbers import null_to_zero, percent
from quaybook.network import MARINE_BASE, PORT, Network
from quaybook.operators import cases
from quaybook.operators.reshape import merge_single_rows

# Locations included in the average dwell time.
DWELL_LOCATIONS = (PORT, "hazmat_store", "depot_indoor", "depot_central", "depot_yard")


def hops(register: DataFrame, network: Network) -> DataFrame:
    """Return one hop per visit with the prior dwell in full days. The first hop starts at the port with zero dwell."""
    raw_packages = F.coalesce("pkg", F.lit(1)).alias("packages")
    started_at = F.coalesce("previous_at", "arrived_at")
    return cases.visits(
        register, network.locations, "row_id", "case_no", raw_packages
    ).select(
        "row_id",
        F.col("visit_no").alias("hop_no"),
        "case_no",
        F.coalesce("previous_loc", F.lit(PORT)).alias("from_loc"),
        F.col("loc").alias("to_loc"),
        started_at.alias("started_at"),
        F.col("arrived_at").alias("ended_at"),
        full_days_between(started_at, "arrived_at").alias("dwell_days"),
        "packages",
    )


def links(all_hops: DataFrame) -> DataFrame:
    """Aggregate hops and packages by location pair, assigning zero-based node IDs in location name order."""
    location_pairs = all_hops.groupBy("from_loc", "to_loc").agg(
        F.count("*").alias("hops"), F.sum("packages").alias("packages")
    )
    window = Window.partitionBy()
    locations = F.array_union(
        F.collect_set("from_loc").over(window), F.collect_set("to_loc").over(window)
    )
    return location_pairs.withColumn("places", F.sort_array(locations)).select(
        "from_loc",
        "to_loc",
        (F.array_position("places", F.col("from_loc")) - 1)
        .cast("int")
        .alias("source_node"),
        (F.array_position("places", F.col("to_loc")) - 1)
        .cast("int")
        .alias("target_node"),
        "hops",
        "packages",
    )


def build_nodes(all_links: DataFrame) -> DataFrame:
    """Return the node ID and label of each location in the diagram."""
    endpoints = all_links.select("source_node", "from_loc").union(
        all_links.select("target_node", "to_loc")
    )
    return endpoints.toDF("node", "label").distinct()


def flow_kpis(all_hops: DataFrame, register: DataFrame, network: Network) -> DataFrame:
    """Return one row with the marine base pass-through rate, direct delivery rate and average dwell time."""
    dwell_days = F.when(F.col("from_loc").isin(*DWELL_LOCATIONS), F.col("dwell_days"))
    per_case = all_hops.groupBy("case_no").agg(
        F.bool_or(F.col("to_loc") == MARINE_BASE).alias("via_base"),
        F.sum(dwell_days).alias("dwell_days"),
        F.count(dwell_days).alias("waits"),
    )
    via_base_count = F.count_if(F.col("via_base") & F.col("case_no").isNotNull())
    hop_metrics = per_case.agg(
        null_to_zero(percent(via_base_count, F.count("case_no"))).alias(
            "base_pass_pct"
        ),
        null_to_zero(F.try_divide(F.sum("dwell_days"), F.sum("waits"))).alias(
            "avg_dwell_days"
        ),
    )
    direct_count = F.count_if(cases.flow_code(network) == cases.DIRECT_FLOW)
    register_metrics = register.agg(
        null_to_zero(percent(direct_count, F.count("*"))).alias("direct_pct")
    )
    return merge_single_rows(hop_metrics, register_metrics).select(
        "base_pass_pct", "direct_pct", "avg_dwell_days"
    )
