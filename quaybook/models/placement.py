"""Assign stored cases to warehouses to minimise storage cost.

A case must stay in the storage class of its current warehouse. Its charge is its area times the
warehouse's rate, so the warehouses of a class are filled greedily in ascending order of rate.
This is optimal for the fractional relaxation, which gives a lower bound on the plan's cost. Since cases
are indivisible, a warehouse is filled until no unassigned case fits. Its free capacity is then reduced by
the best subset exchange within a small sample, followed by pairwise swaps over all cases until none helps.
Filling uses a running sum per class and swapping a running maximum, both with the usual hot-key handling.
"""

import logging
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions.numbers import null_to_zero, round_measure, sum_or_zero
from quaybook.functions.text import map_lookup
from quaybook.network import WAREHOUSE, Location, Network
from quaybook.operators import cases, master
from quaybook.operators.scale.hot_keys import find_hot_keys
from quaybook.operators.scale.ordering import (
    MergeableAggregate,
    with_preceding_aggregates,
)
from quaybook.settings import CLOSING_DATE
from quaybook.sources.output import Output
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Tables

log = logging.getLogger(__name__)

# Maximum cases sampled per side (assigned, unassigned) of a warehouse's exchange; all subsets are evaluated.
_MAX_EXCHANGE_CASES = 14


def storage_cost_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    closing_date: date = CLOSING_DATE,
) -> DataFrame:
    """Compute the planned warehouse and charge for each case in storage at the closing date.

    Writes `storage_plan` and `storage_plan_summary`. The summary reports, per storage class, the overflow
    area, the current and planned charges, and an upper bound on the optimality gap.
    """
    tables = Tables(spark, data_dir)
    writer = Output(spark, out_dir, "storage-plan")
    end_of_day = datetime.combine(closing_date, time.max)
    deduplicated_df = master.deduplicate_by_sku(tables.register)
    locations_df = cases.location_as_of(
        deduplicated_df, tables.network, end_of_day, "sku", cases.floor_area()
    )
    stored_df = locations_df.filter(F.col("kind") == WAREHOUSE).select(
        "sku", "area_sqm", F.col("loc").alias("current_loc")
    )
    plan_df = writer.write("storage_plan", plan_placement(stored_df, tables.network))
    for row in writer.write(
        "storage_plan_summary", summarise_plan(plan_df, tables.network)
    ).collect():
        log.info("storage plan: %s", row.asDict())
    return plan_df


def plan_placement(stored_df: DataFrame, network: Network) -> DataFrame:
    """Return one row per case with its `planned_loc` and `action`: 'STAY', 'MOVE' or 'NO_ROOM'.

    The plan never exceeds a warehouse's capacity. A case that does not fit in its storage class stays
    unassigned. Its area must be rented separately and is charged at the highest rate in the class.

    Args:
        stored_df: one row per `sku` with its `area_sqm` and its `current_loc`, a warehouse.
    """
    classes = _group_warehouses_by_class(network)
    plan_df = materialize(
        stored_df.withColumns(
            {
                "pool": _current_storage_class(classes),
                "planned_loc": F.lit(None).cast("string"),
            }
        )
    )
    hot_keys = find_hot_keys(plan_df, "pool")
    filled_warehouses: list[str] = []
    for tier in zip_longest(*classes.values()):
        targets = {
            name: warehouse
            for name, warehouse in zip(classes, tier, strict=True)
            if warehouse
        }
        # To minimise moves, prefer cases already in the target warehouse, then those that must move anyway.
        is_at_target = F.col("current_loc").isin(
            [warehouse.name for warehouse in targets.values()]
        )
        order_by = [
            is_at_target.desc(),
            F.col("current_loc").isin(filled_warehouses).desc(),
            F.desc("area_sqm"),
        ]
        free_capacity, any_fits = _get_free_capacity(plan_df, targets)
        while any_fits:
            plan_df = _assign_cases(plan_df, targets, free_capacity, order_by, hot_keys)
            # Assigning the largest cases first at least halves the free capacity on each pass.
            order_by = [F.desc("area_sqm"), is_at_target.desc()]
            free_capacity, any_fits = _get_free_capacity(plan_df, targets)
        plan_df = _exchange_case_subsets(plan_df, targets, free_capacity)
        while swaps := _find_best_swaps(plan_df, targets, hot_keys):
            plan_df = _apply_swaps(plan_df, targets, swaps)
        filled_warehouses += [warehouse.name for warehouse in targets.values()]

    class_by_warehouse = {
        warehouse.name: warehouse.storage_class for warehouse in network.warehouses
    }
    is_unchanged = F.col("planned_loc") == F.col("current_loc")
    max_rate = map_lookup(
        "pool",
        {name: warehouses[-1].area_rate for name, warehouses in classes.items()},
        "double",
    )
    planned_rate = F.coalesce(
        network.warehouse_term("planned_loc", "area_rate"), max_rate
    )
    return plan_df.select(
        "sku",
        map_lookup("current_loc", class_by_warehouse).alias("storage_class"),
        "area_sqm",
        "current_loc",
        "planned_loc",
        F.when(is_unchanged, "STAY")
        .when(~is_unchanged, "MOVE")
        .otherwise("NO_ROOM")
        .alias("action"),
        (F.col("area_sqm") * network.warehouse_term("current_loc", "area_rate")).alias(
            "current_charge"
        ),
        (F.col("area_sqm") * planned_rate).alias("planned_charge"),
    )


def summarise_plan(plan_df: DataFrame, network: Network) -> DataFrame:
    """Aggregate the output of `plan_placement` by storage class. No plan can cost less than `lower_bound`."""
    classes = _group_warehouses_by_class(network)
    is_overflow = F.col("planned_loc").isNull()
    totals_df = plan_df.groupBy(
        _current_storage_class(classes).alias("storage_class")
    ).agg(
        F.count("*").alias("cases"),
        F.count_if(F.col("action") == "MOVE").alias("moves"),
        F.sum("area_sqm").alias("area_sqm"),
        sum_or_zero(F.when(is_overflow, F.col("area_sqm"))).alias("overflow_sqm"),
        sum_or_zero(F.when(is_overflow, F.col("planned_charge"))).alias(
            "overflow_charge"
        ),
        F.sum("current_charge").alias("current_charge"),
        F.sum("planned_charge").alias("planned_charge"),
    )

    def fractional_lower_bound(warehouses: Sequence[Location]) -> Column:
        charge = F.col("area_sqm") * warehouses[0].area_rate
        cumulative_capacity = 0.0
        for cheaper, costlier in zip(warehouses, warehouses[1:], strict=False):
            cumulative_capacity += max(cheaper.capacity_sqm, 0.0)
            charge += F.greatest(
                F.col("area_sqm") - cumulative_capacity, F.lit(0.0)
            ) * (costlier.area_rate - cheaper.area_rate)
        return charge

    lower_bound = map_lookup(
        "storage_class",
        {name: fractional_lower_bound(classes[name]) for name in classes},
        "double",
    )
    return totals_df.withColumns(
        {
            "lower_bound": lower_bound,
            "gap_to_bound": round_measure(F.col("planned_charge") - lower_bound),
        }
    )


def _group_warehouses_by_class(network: Network) -> dict[str, list[Location]]:
    """Group warehouses by storage class, cheapest first. A warehouse without a class forms its own group."""
    classes: dict[str, list[Location]] = {}
    for warehouse in sorted(
        network.warehouses, key=lambda warehouse: warehouse.area_rate
    ):
        classes.setdefault(
            warehouse.storage_class or f"only {warehouse.name}", []
        ).append(warehouse)
    return classes


def _current_storage_class(classes: Mapping[str, Sequence[Location]]) -> Column:
    return map_lookup(
        "current_loc",
        {warehouse.name: name for name in classes for warehouse in classes[name]},
    )


def _get_free_capacity(
    plan_df: DataFrame, targets: Mapping[str, Location]
) -> tuple[dict[str, float], bool]:
    """Return the free area of each class's target warehouse, and whether any unassigned case fits its target."""
    area_stats = (
        plan_df.groupBy("pool", "planned_loc")
        .agg(F.sum("area_sqm"), F.min("area_sqm"))
        .collect()
    )
    used_area = {loc: area for _, loc, area, _ in area_stats}
    free_capacity = {
        name: round(target.capacity_sqm - used_area.get(target.name, 0.0), 6)
        for name, target in targets.items()
    }
    return free_capacity, any(
        loc is None and min_area <= free_capacity.get(name, -1)
        for name, loc, _, min_area in area_stats
    )


def _assign_cases(
    plan_df: DataFrame,
    targets: Mapping[str, Location],
    free_capacity: Mapping[str, float],
    order_by: Sequence[Column],
    hot_keys: Sequence[str],
) -> DataFrame:
    """Assign each class's unassigned cases to its target warehouse, in the given order, while they fit."""
    free_area = map_lookup("pool", free_capacity, "double")
    required_area = F.when(
        F.col("planned_loc").isNull() & (F.col("area_sqm") <= free_area),
        F.col("area_sqm"),
    )
    cumulative_df = with_preceding_aggregates(
        plan_df,
        "pool",
        [*order_by, "sku"],
        {"ahead": MergeableAggregate(F.sum, required_area)},
        hot_keys=hot_keys,
    )
    target = map_lookup("pool", {name: target.name for name, target in targets.items()})
    fits = round_measure(null_to_zero("ahead") + required_area) <= free_area
    return materialize(
        cumulative_df.withColumn(
            "planned_loc", F.coalesce(F.when(fits, target), "planned_loc")
        ).drop("ahead")
    )


def _exchange_case_subsets(
    plan_df: DataFrame,
    targets: Mapping[str, Location],
    free_capacity: Mapping[str, float],
) -> DataFrame:
    """Exchange subsets of sampled assigned and unassigned cases where that improves a target's utilisation."""
    target = map_lookup("pool", {name: targets[name].name for name in targets})
    is_unassigned = F.isnull("planned_loc")
    capacity = map_lookup(
        "pool", {name: targets[name].capacity_sqm for name in targets}, "double"
    )
    eligible_df = plan_df.filter(
        (F.col("planned_loc") == target)
        | (is_unassigned & (F.col("area_sqm") <= capacity))
    )
    rank = F.row_number().over(
        Window.partitionBy("pool", "planned_loc").orderBy(F.xxhash64("sku"), "sku")
    )
    sampled_cases = (
        eligible_df.withColumn("rank", rank)
        .filter(F.col("rank") <= _MAX_EXCHANGE_CASES)
        .collect()
    )

    to_assign, to_unassign = [], []
    for name, free_area in free_capacity.items():
        class_cases = sorted(
            (case for case in sampled_cases if case.pool == name),
            key=lambda case: case.sku,
        )
        subsets_in = _subset_areas(
            [case for case in class_cases if not case.planned_loc]
        )
        candidates = []
        for area_out, skus_out in _subset_areas(
            [case for case in class_cases if case.planned_loc]
        ):
            area_in, skus_in = subsets_in[
                max(
                    0,
                    bisect_right(
                        subsets_in,
                        round(free_area + area_out, 6),
                        key=lambda pair: pair[0],
                    )
                    - 1,
                )
            ]
            candidates.append(
                (
                    round(area_out - area_in, 6),
                    len(skus_in + skus_out),
                    skus_in,
                    skus_out,
                )
            )
        *_, skus_in, skus_out = min(candidates)
        to_assign = [*to_assign, *skus_in]
        to_unassign = [*to_unassign, *skus_out]
    sku = F.col("sku")
    return plan_df.withColumn(
        "planned_loc",
        F.when(sku.isin(to_assign), target).when(
            ~sku.isin(to_unassign), plan_df.planned_loc
        ),
    )


def _find_best_swaps(
    plan_df: DataFrame, targets: Mapping[str, Location], hot_keys: Sequence[str]
) -> list[Row]:
    """Find, per class, the assigned and unassigned areas whose swap fills the most space, and how many pairs fit."""
    free_capacity = {
        name: free_area
        for name, free_area in _get_free_capacity(plan_df, targets)[0].items()
        if free_area > 0
    }
    if not free_capacity:
        return []
    free_area = map_lookup("pool", free_capacity, "double")
    area = F.col("area_sqm")
    is_unassigned = F.isnull("planned_loc")
    is_assigned = F.col("planned_loc").isin(
        [targets[name].name for name in free_capacity]
    )
    areas_df = plan_df.filter(
        (free_area > 0) & area.isNotNull() & (is_unassigned | is_assigned)
    )
    areas_df = areas_df.groupBy("pool", "planned_loc", "area_sqm").agg(
        F.count("*").alias("cases")
    )
    areas_df = areas_df.withColumn(
        "reach", round_measure(F.when(is_unassigned, area).otherwise(area + free_area))
    )
    largest_unassigned = MergeableAggregate(
        F.max, F.when(is_unassigned, F.struct("area_sqm", "cases"))
    )
    order_by = ["reach", F.asc_nulls_first("planned_loc"), "area_sqm"]
    matched_df = with_preceding_aggregates(
        areas_df, "pool", order_by, {"entering": largest_unassigned}, hot_keys=hot_keys
    )

    gain = F.col("entering.area_sqm") - area
    num_pairs = F.least(
        "cases",
        "entering.cases",
        F.greatest(F.floor(F.try_divide(free_area, gain)), F.lit(1)),
    )
    swap = F.struct(
        gain,
        area.alias("area_out"),
        F.col("entering.area_sqm").alias("area_in"),
        num_pairs.alias("pairs"),
    )
    best_swaps_df = (
        matched_df.filter(is_assigned & (round_measure(gain) > 0))
        .groupBy("pool")
        .agg(F.max(swap).alias("swap"))
    )
    return best_swaps_df.select(
        "pool", "swap.area_out", "swap.area_in", "swap.pairs"
    ).collect()


def _apply_swaps(
    plan_df: DataFrame, targets: Mapping[str, Location], swaps: Sequence[Row]
) -> DataFrame:
    """Apply the swaps. To minimise moves, cases already at the target are assigned first and unassigned last."""
    area_out, area_in, num_pairs = (
        map_lookup("pool", {swap.pool: float(swap[field]) for swap in swaps}, "double")
        for field in ("area_out", "area_in", "pairs")
    )
    target = map_lookup("pool", {name: targets[name].name for name in targets})
    is_unassigned = F.isnull("planned_loc")
    swap_area = F.when(is_unassigned, area_in).when(
        F.col("planned_loc") == target, area_out
    )
    requires_move = (F.col("current_loc") == target) != is_unassigned
    rank = F.row_number().over(
        Window.partitionBy("pool", "planned_loc").orderBy(requires_move, "sku")
    )
    ranked_df = plan_df.filter(F.col("area_sqm") == swap_area).withColumn("rank", rank)
    # The literal rank limit lets each task drop excess rows before the shuffle.
    selected_df = ranked_df.filter(
        (F.col("rank") <= max(swap.pairs for swap in swaps))
        & (F.col("rank") <= num_pairs)
    )
    joined_df = plan_df.join(selected_df.select("sku", "rank"), "sku", "left")
    planned_loc = F.when(F.isnull("rank"), F.col("planned_loc")).when(
        is_unassigned, target
    )
    return materialize(joined_df.withColumn("planned_loc", planned_loc).drop("rank"))


def _subset_areas(sampled_cases: Sequence[Row]) -> list[tuple[float, tuple[str, ...]]]:
    """Return the distinct subset sums of the case areas in ascending order, each with one matching set of SKUs."""
    subset_sums: dict[float, tuple[str, ...]] = {0.0: ()}
    for case in sampled_cases:
        subset_sums = {
            round(area + case.area_sqm, 9): (*skus, case.sku)
            for area, skus in subset_sums.items()
        } | subset_sums
    return sorted(subset_sums.items())
