"""The monthly floor area ledger per warehouse, and the invoice and pivot table derived from it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions.dates import year_month
from quaybook.functions.numbers import percent, sum_or_zero
from quaybook.network import Network
from quaybook.operators.movements import TRANSFER
from quaybook.operators.reshape import pivot_sums
from quaybook.operators.tallies import ARRIVAL, RELEASE, is_move_type

TOTAL = "TOTAL"

_PIVOT_MEASURES = {
    "in_": "in_sqm",
    "out_": "out_sqm",
    "balance_": "balance_sqm",
    "util_": "utilisation_pct",
}


def build_ledger(move_totals_df: DataFrame, network: Network) -> DataFrame:
    """Compute inbound, outbound and occupied area for every warehouse and every month with any movement.

    Each arrival occupies area. It is released by a transfer, or otherwise by the next arrival at a site,
    so a case that passed through several warehouses releases its area in all of them.
    """
    monthly_df = (
        move_totals_df.filter(is_move_type(ARRIVAL, RELEASE, TRANSFER))
        .withColumns(
            {
                "booked_at": F.coalesce("from_loc", "to_loc"),
                "takes": is_move_type(ARRIVAL),
            }
        )
        .filter(F.col("booked_at").isin(network.warehouse_names))
    )
    warehouse_area = F.when(F.col("booked_at") == F.col("warehouse"), F.col("area_sqm"))
    warehouse_months_df = (
        monthly_df.withColumn("warehouse", F.explode(F.lit(network.warehouse_names)))
        .groupBy("month", "warehouse")
        .agg(
            sum_or_zero(F.when(F.col("takes"), warehouse_area)).alias("taken"),
            sum_or_zero(F.when(~F.col("takes"), warehouse_area)).alias("released"),
        )
    )
    net_area = F.col("taken") - F.col("released")
    return warehouse_months_df.select(
        year_month("month").alias("year_month"),
        "warehouse",
        F.round("taken", 4).alias("in_sqm"),
        F.round("released", 4).alias("out_sqm"),
        F.round(net_area, 4).alias("net_sqm"),
        F.round(
            F.sum(net_area).over(Window.partitionBy("warehouse").orderBy("month")), 4
        ).alias("balance_sqm"),
    ).withColumn(
        "utilisation_pct",
        percent("balance_sqm", network.warehouse_term("warehouse", "capacity_sqm")),
    )


def build_invoice(ledger_df: DataFrame, network: Network) -> DataFrame:
    """Compute the charge for occupied area per month and warehouse, with a total row per month."""
    rate = network.warehouse_term("warehouse", "area_rate")
    lines_df = (
        ledger_df.withColumns({"rate": rate, "charge": F.col("balance_sqm") * rate})
        .groupingSets(
            [["year_month", "warehouse"], ["year_month"]], "year_month", "warehouse"
        )
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("balance_sqm", "rate", "charge", "utilisation_pct")
            ]
        )
    )
    is_total = F.col("warehouse").isNull()
    return lines_df.select(
        "year_month",
        F.coalesce("warehouse", F.lit(TOTAL)).alias("warehouse"),
        F.col("balance_sqm").alias("sqm_used"),
        F.when(is_total, 0.0).otherwise(F.col("rate")).alias("rate"),
        "charge",
        F.when(is_total, 0.0)
        .otherwise(F.col("utilisation_pct"))
        .alias("utilisation_pct"),
        F.max(F.when(is_total, F.col("charge")))
        .over(Window.partitionBy("year_month"))
        .alias("month_total"),
    )


def pivot_ledger(ledger_df: DataFrame, network: Network) -> DataFrame:
    """Pivot the ledger to one row per month and four columns per warehouse."""
    return ledger_df.groupBy("year_month").agg(
        *[
            column
            for warehouse in network.warehouse_names
            for prefix, measure in _PIVOT_MEASURES.items()
            for column in pivot_sums(
                "warehouse", [warehouse], measure, prefix, total=F.sum
            )
        ]
    )
