"""Reconciliation checks across movements, arrival dates, declared statuses and packing lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions import greatest_of
from quaybook.functions.dates import month_start, months_in_period, year_month
from quaybook.functions.numbers import (
    FAIL,
    PASS,
    null_to_zero,
    pass_fail,
    percent,
    round_measure,
    sum_or_zero,
)
from quaybook.network import UNKNOWN, Network, Route
from quaybook.operators import cases, master, occupancy
from quaybook.operators.movements import DELIVERY, INBOUND, TRANSFER
from quaybook.operators.reshape import record, merge_single_rows, union_all
from quaybook.operators.tallies import (
    ARRIVAL,
    CASE,
    is_move_type,
    aggregate_movements,
    to_ledger_entries,
)
from quaybook.settings import DEFAULT_TOLERANCE, REPORTING_PERIOD, Period
from quaybook.sources.scratch import materialize

DISCREPANCY_PACKAGES = 10
TOLERATED_GAP_PCT = 5
ALERT_GAP_PCT = 10
MIN_PKG_ACCURACY_PCT = 99


def cross_check(movement_totals: DataFrame, network: Network) -> DataFrame:
    """Reconcile package counts by declared status with counts by arrival, per location and month.

    A status has no date of its own, so its date is taken from the most frequently populated arrival column.
    """
    monthly_arrivals = materialize(
        movement_totals.filter(is_move_type(ARRIVAL)).select(
            F.col("to_loc").alias("loc"),
            F.last_day("month").alias("month_end"),
            "status_location",
            F.col("rows").alias("visits"),
            null_to_zero("pkg").alias("pkg"),
        )
    )
    position = F.array_position(F.lit(network.location_names), F.col("loc"))
    location_usage = monthly_arrivals.groupBy("loc").agg(
        F.struct(F.sum("visits"), -position).alias("usage")
    )
    main_location = location_usage.agg(F.max_by("loc", "usage")).first()[0]
    comparison_records = F.array(
        record(
            loc=F.when(F.col("loc") == main_location, F.col("status_location")),
            declared="pkg",
            arrived=F.lit(0),
        ),
        record(loc="loc", declared=F.lit(0), arrived="pkg"),
    )
    difference = F.sum("declared") - F.sum("arrived")
    return (
        monthly_arrivals.select("month_end", F.inline(comparison_records))
        .filter(F.col("loc").isNotNull())
        .groupBy("loc", "month_end")
        .agg(
            F.sum("declared").alias("status_packages"),
            F.sum("arrived").alias("arrived_packages"),
            F.least(F.sum("declared"), F.sum("arrived")).alias("verified_packages"),
            difference.alias("difference"),
            (F.abs(difference) > DISCREPANCY_PACKAGES).alias("discrepancy"),
        )
    )


def overall_consistency(movement_totals: DataFrame, network: Network) -> DataFrame:
    """Return a single row reconciling total inbound, total outbound and declared stock."""

    def sum_for_types(measure: str, *move_types: str) -> Column:
        return sum_or_zero(F.when(is_move_type(*move_types), F.col(measure)))

    metrics = merge_single_rows(
        movement_totals.agg(
            sum_for_types("packages", INBOUND).alias("total_in"),
            sum_for_types("packages", TRANSFER, DELIVERY).alias("total_out"),
            percent(sum_for_types("pkg", CASE), sum_for_types("rows", CASE)).alias(
                "pkg_accuracy_pct"
            ),
        ),
        cross_check(movement_totals, network).agg(
            sum_or_zero("status_packages").alias("declared_stock"),
            F.count_if("discrepancy").alias("discrepancies"),
        ),
    )
    expected = F.col("total_in") - F.col("total_out")
    is_flow_valid = expected >= 0
    is_stock_valid = (
        100 * F.abs(expected - F.col("declared_stock")) <= TOLERATED_GAP_PCT * expected
    )
    return metrics.select(
        "total_in",
        "total_out",
        expected.alias("expected_stock"),
        "declared_stock",
        "discrepancies",
        "pkg_accuracy_pct",
        pass_fail(is_flow_valid).alias("flow_check"),
        pass_fail(is_stock_valid).alias("stock_check"),
        pass_fail(F.col("pkg_accuracy_pct") >= MIN_PKG_ACCURACY_PCT).alias("pkg_check"),
        pass_fail(is_flow_valid & is_stock_valid & (F.col("discrepancies") == 0)).alias(
            "overall"
        ),
    )


def balance_checks(
    register: DataFrame,
    network: Network,
    routes: Sequence[Route],
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Reconcile book stock with on-hand stock for each warehouse at each month end."""
    visits = cases.visits(
        register, cases.sort_locations_by_priority(network), cases.packages()
    )
    on_hand_changes = occupancy.stock_changes(
        visits, network, {"on_hand": F.col("packages")}
    )
    changes = union_all(
        to_ledger_entries(aggregate_movements(register, network, routes), network),
        on_hand_changes.withColumn("month", month_start("at")).drop("at"),
    )
    inbound = F.col("packages_in")
    outbound = F.col("packages_out")
    book_stock = inbound - outbound
    scaled_gap = 100 * F.abs(F.col("on_hand") - book_stock)
    return occupancy.running_totals(
        changes, network, "month", months_in_period(period)
    ).select(
        "warehouse",
        year_month("month").alias("year_month"),
        inbound.alias("cum_in"),
        outbound.alias("cum_out"),
        book_stock.alias("book_stock"),
        "on_hand",
        pass_fail(100 * outbound <= (100 + TOLERATED_GAP_PCT) * inbound).alias(
            "flow_check"
        ),
        F.when(scaled_gap <= TOLERATED_GAP_PCT * F.abs(book_stock), PASS)
        .when(scaled_gap >= ALERT_GAP_PCT * F.abs(book_stock), "ALERT")
        .otherwise(FAIL)
        .alias("balance_check"),
    )


def status_audit(register: DataFrame, network: Network) -> DataFrame:
    """Count rows by declared location and latest arrival location; a mismatch indicates a stale status."""
    last_stop = greatest_of(cases.stops(network.locations[::-1]))
    location_counts = register.groupBy(
        cases.final_location().alias("declared_loc"),
        F.coalesce(last_stop["loc"], F.lit(UNKNOWN)).alias("latest_loc"),
    ).agg(F.count("*").alias("cases"))
    is_pending_arrival = (F.col("latest_loc") == UNKNOWN) & cases.is_pre_arrival(
        "declared_loc"
    )
    return location_counts.select(
        "declared_loc",
        "latest_loc",
        F.coalesce(network.kind_of("declared_loc"), F.lit("other")).alias(
            "declared_kind"
        ),
        "cases",
        ((F.col("declared_loc") == F.col("latest_loc")) | is_pending_arrival).alias(
            "agrees"
        ),
    )


def packing_differences(
    master_cases: DataFrame,
    packing_lines: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return SKUs that differ between the vendor packing list and the warehouse register, ignoring null measures."""
    packing_totals = (
        master.with_sku(packing_lines)
        .groupBy("sku")
        .agg(
            F.count("*").alias("packing_lines"),
            *[
                round_measure(F.sum(name)).alias(f"packed_{name}")
                for name in ("pkg", "gw", "cbm")
            ],
        )
    )

    def abs_diff(measure: str) -> Column:
        return round_measure(F.abs(F.col(measure) - F.col(f"packed_{measure}")))

    finding = (
        F.when(F.col("packing_lines").isNull(), "NOT_PACKED")
        .when(F.col("row_id").isNull(), "NOT_REGISTERED")
        .when(abs_diff("pkg") > 0, "PACKAGES_DIFFER")
        .when(abs_diff("gw") > tolerance, "WEIGHT_DIFFERS")
        .when(abs_diff("cbm") > tolerance, "VOLUME_DIFFERS")
    )
    return (
        master_cases.select("sku", "row_id", "pkg", "gw", "cbm")
        .join(packing_totals, "sku", "full")
        .withColumns(
            {"finding": finding, "packing_lines": null_to_zero("packing_lines")}
        )
        .filter(F.col("finding").isNotNull())
        .drop("row_id")
    )
