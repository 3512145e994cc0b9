"""Volume-based storage charges and the standard billing events for each flow code.

Billing runs on the output of `master.deduplicate_by_sku`, so a duplicated case is billed only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.dates import month_sequence, year_month
from quaybook.functions.numbers import band, null_to_zero, round_measure, sum_or_zero
from quaybook.network import Network
from quaybook.operators import cases
from quaybook.operators.reshape import merge_single_rows
from quaybook.settings import REPORTING_PERIOD, Period

TOTAL = "TOTAL"

# Billed floor area is volume divided by this height.
STACK_HEIGHT_M = 2.5

# Usage bands by billed square metres.
USAGE_LIMITS = (100, 500, 1000)
USAGE_BANDS = ("LOW", "MEDIUM", "HIGH", "VERY_HIGH")

DEFAULT_EVENT_MONTH = "2024-01"


def billed_days_per_month(
    deduplicated_df: DataFrame, network: Network, period: Period
) -> DataFrame:
    """Return `billed_days` per SKU, warehouse and month of storage within the period.

    A stay ends the day before the next arrival, but always includes its own arrival day.
    """
    visits_df = cases.visits(
        deduplicated_df, network.locations, "sku", null_to_zero("cbm").alias("cbm")
    )
    arrival_date = F.to_date("arrived_at")
    stay_end_date = F.when(
        F.col("left_at").isNotNull(), F.greatest(F.date_sub("left_at", 1), arrival_date)
    )
    stays_df = visits_df.filter(F.col("loc").isin(network.warehouse_names)).withColumns(
        {
            "first_day": F.greatest(arrival_date, F.lit(period.first_day)),
            "last_day": F.least(stay_end_date, F.lit(period.last_day)),
        }
    )
    stay_months_df = stays_df.filter(
        F.col("first_day") <= F.col("last_day")
    ).withColumn("month", F.explode(month_sequence("first_day", "last_day")))
    days = (
        F.datediff(
            F.least("last_day", F.last_day("month")), F.greatest("first_day", "month")
        )
        + 1
    )
    return stay_months_df.select(
        "sku",
        F.col("loc").alias("warehouse"),
        "month",
        "cbm",
        days.alias("billed_days"),
    )


def prorated_charges(
    deduplicated_df: DataFrame, network: Network, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the monthly charge per case and warehouse, prorated by days in storage."""
    month_fraction = F.col("billed_days") / F.dayofmonth(F.last_day("month"))
    billed_sqm = F.col("cbm") / STACK_HEIGHT_M
    rate = network.warehouse_term("warehouse", "billing_rate")
    return billed_days_per_month(deduplicated_df, network, period).select(
        "sku",
        "warehouse",
        year_month("month").alias("year_month"),
        "billed_days",
        billed_sqm.alias("billed_sqm"),
        rate.alias("rate"),
        (billed_sqm * rate * month_fraction).alias("charge"),
    )


def monthly_bill(
    deduplicated_df: DataFrame, network: Network, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Bill a full month for every case a warehouse held on any day of that month, and add monthly totals."""
    warehouse_totals_df = (
        billed_days_per_month(deduplicated_df, network, period)
        .groupBy("month", "warehouse")
        .agg(F.count("*").alias("cases"), F.sum("cbm").alias("total_cbm"))
    )
    return _build_bill_lines(warehouse_totals_df, network)


def event_timeline(
    master_df: DataFrame, flow_steps_df: DataFrame, month: str = DEFAULT_EVENT_MONTH
) -> DataFrame:
    """Expand each case into its flow code's standard events, offset from the first day of the billing month."""
    return master_df.join(flow_steps_df, "flow_code").select(
        "sku",
        "step_id",
        "flow_code",
        "event_type",
        F.coalesce("event_loc", "final_location").alias("event_loc"),
        F.date_add(F.lit(Period.of_months(month, month).first_day), "day_offset").alias(
            "event_date"
        ),
        null_to_zero("cbm").alias("cbm"),
        "is_inbound",
        "is_outbound",
    )


def in_out_summary(timeline_df: DataFrame) -> DataFrame:
    """Aggregate inbound, outbound and net SKU counts and volume by event location."""
    sku_totals_df = (
        timeline_df.filter(F.col("is_inbound") | F.col("is_outbound"))
        .groupBy("event_loc", "sku")
        .agg(
            F.sum(F.when(F.col("is_inbound"), F.col("cbm"))).alias("cbm_in"),
            F.sum(F.when(F.col("is_outbound"), F.col("cbm"))).alias("cbm_out"),
        )
    )
    return sku_totals_df.groupBy("event_loc").agg(
        F.count("cbm_in").alias("in_skus"),
        F.round(sum_or_zero("cbm_in"), 4).alias("in_cbm"),
        F.count("cbm_out").alias("out_skus"),
        F.round(sum_or_zero("cbm_out"), 4).alias("out_cbm"),
        (F.count("cbm_in") - F.count("cbm_out")).alias("net_skus"),
        F.round(sum_or_zero("cbm_in") - sum_or_zero("cbm_out"), 4).alias("net_cbm"),
    )


def headline_figures(bill_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return a single row of summary metrics for the bill, excluding its total rows to avoid double counting."""
    bill_metrics_df = bill_df.filter(F.col("warehouse") != TOTAL).agg(
        sum_or_zero("cost").alias("total_cost"),
        sum_or_zero("total_sqm").alias("total_sqm"),
        F.try_divide(F.sum("cost"), F.sum("total_sqm")).alias("mean_rate"),
        F.count_distinct("warehouse").alias("active_warehouses"),
    )
    case_metrics_df = master_df.agg(
        F.count("*").alias("cases"), F.count_distinct("vendor").alias("vendors")
    )
    return merge_single_rows(bill_metrics_df, case_metrics_df)


def _build_bill_lines(warehouse_totals_df: DataFrame, network: Network) -> DataFrame:
    """Build bill lines and monthly total rows from `cases` and `total_cbm` per month and warehouse."""
    area = F.col("total_cbm") / STACK_HEIGHT_M
    rate = network.warehouse_term("warehouse", "billing_rate")
    lines_df = (
        warehouse_totals_df.withColumns({"total_sqm": area, "cost": area * rate})
        .groupingSets([["month", "warehouse"], ["month"]], "month", "warehouse")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("cases", "total_cbm", "total_sqm", "cost")
            ]
        )
    )
    is_total = F.col("warehouse").isNull()
    usage_band = band(round_measure("total_sqm"), USAGE_LIMITS, USAGE_BANDS)
    return lines_df.select(
        year_month("month").alias("year_month"),
        F.coalesce("warehouse", F.lit(TOTAL)).alias("warehouse"),
        "cases",
        "total_cbm",
        "total_sqm",
        F.when(is_total, F.try_divide("cost", "total_sqm"))
        .otherwise(rate)
        .alias("rate"),
        "cost",
        F.when(is_total, "SUMMARY").otherwise(usage_band).alias("usage_band"),
    )
