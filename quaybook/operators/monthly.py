"""Monthly sheets of the warehouse report, pivoted to one column per location.

All are built from the register's pre-aggregated `tallies`, so totals and running sums only process a few
rows per month and location.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions import quote_identifier
from quaybook.functions.dates import months_in_period, year_month
from quaybook.functions.numbers import percent, sum_or_zero
from quaybook.network import Network
from quaybook.operators.reshape import (
    unpivot_sections,
    build_grid,
    union_all,
    pivot_sums,
)
from quaybook.operators.tallies import ARRIVAL, CASE, is_move_type, to_ledger_entries
from quaybook.settings import REPORTING_PERIOD, Period

TOTAL = "Total"


def warehouse_movements(
    tallies: DataFrame, network: Network, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Sum inbound and outbound packages per warehouse and month, with a total row."""
    report = (
        _fill_missing_months(to_ledger_entries(tallies, network), period)
        .rollup("month")
        .agg(
            *pivot_sums("warehouse", network.warehouse_names, "packages_in", "in_"),
            *pivot_sums("warehouse", network.warehouse_names, "packages_out", "out_"),
            sum_or_zero("packages_in").alias("total_in"),
            sum_or_zero("packages_out").alias("total_out"),
        )
    )
    return _with_month_label(report)


def arrivals_pivot(
    tallies: DataFrame, network: Network, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Sum the listed packages arriving at each warehouse and site per month, including transfers."""
    arrivals = tallies.filter(is_move_type(ARRIVAL))
    report = (
        _fill_missing_months(arrivals, period)
        .groupBy("month")
        .agg(*pivot_sums("to_loc", network.location_names, "pkg"))
    )
    return _with_month_label(report)


def site_stock(
    tallies: DataFrame, network: Network, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Sum the monthly deliveries still declared at each site, with a running sum and a total row."""
    arrivals = tallies.filter(
        is_move_type(ARRIVAL) & (F.col("status_location") == F.col("to_loc"))
    )
    report = (
        _fill_missing_months(arrivals, period)
        .rollup("month")
        .agg(*pivot_sums("to_loc", network.site_names, "pkg", "in_"))
    )
    # The total row gets its own window partition, so its stock equals its deliveries.
    window = Window.partitionBy(F.col("month").isNull()).orderBy("month")
    stock_cols = {
        f"stock_{site}": F.sum(quote_identifier(f"in_{site}")).over(window)
        for site in network.site_names
    }
    return _with_month_label(report.withColumns(stock_cols))


def register_summary(tallies: DataFrame) -> DataFrame:
    """Return row counts and percentages overall and by vendor, flow code and floor area source."""
    sections = {
        "total": F.lit("all"),
        "vendor": "vendor",
        "flow_code": "flow_code",
        "area_source": "area_source",
    }
    total_row = build_grid(
        tallies.sparkSession, section=F.lit(["total"]), item=F.lit(["all"])
    )
    summary = (
        union_all(
            unpivot_sections(
                tallies.filter(is_move_type(CASE)), sections, keep=["rows"]
            ),
            total_row,
        )
        .groupBy("section", "item")
        .agg(sum_or_zero("rows").alias("row_count"))
    )
    section_total = F.sum("row_count").over(Window.partitionBy("section"))
    return summary.withColumn("share_pct", percent("row_count", section_total))


def _fill_missing_months(df: DataFrame, period: Period) -> DataFrame:
    """Filter to the period's months and add a placeholder row for each so that every month appears."""
    in_period = df.filter(
        F.col("month").between(period.first_day.replace(day=1), period.last_day)
    )
    return union_all(
        in_period, build_grid(df.sparkSession, month=months_in_period(period))
    )


def _with_month_label(report: DataFrame) -> DataFrame:
    label = F.coalesce(year_month("month"), F.lit(TOTAL))
    return report.select(label.alias("year_month"), "*").drop("month")
