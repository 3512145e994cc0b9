"""Case movement queries: visits, routes, transfers and monthly volumes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quaybook.operators import cases, monthly, movements, tallies, tracing
from quaybook.settings import FIRST_MONTH, LAST_MONTH, Period
from quaybook.sources.tables import Tables


def case_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per case arrival, with its visit order and departure time."""
    tables = Tables(spark, data_dir)
    return cases.case_visits(tables.register, tables.network)


def case_flow_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow code, final location, package count, floor area and handling count per register row."""
    tables = Tables(spark, data_dir)
    return cases.flow_codes(tables.register, tables.network)


def case_location_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = datetime(2024, 12, 31)
) -> DataFrame:
    """Return each case's location as of `moment`, for a stocktake or an insurance claim."""
    tables = Tables(spark, data_dir)
    return cases.location_as_of(
        tables.register, tables.network, moment, "row_id", "case_no"
    )


def warehouse_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return same-day transfers between warehouses on permitted routes."""
    tables = Tables(spark, data_dir)
    return movements.transfers(tables.register, tables.routes)


def warehouse_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse arrivals, excluding transfers."""
    tables = Tables(spark, data_dir)
    return movements.inbound(tables.register, tables.network, tables.routes)


def warehouse_outbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse departures, covering both transfers and site deliveries."""
    tables = Tables(spark, data_dir)
    return movements.outbound(tables.register, tables.network, tables.routes)


def direct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site deliveries that bypassed the warehouses."""
    tables = Tables(spark, data_dir)
    return movements.direct_deliveries(tables.register, tables.network)


def monthly_arrivals_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH
) -> DataFrame:
    """Return monthly package arrivals, pivoted to one column per warehouse and site."""
    tables = Tables(spark, data_dir)
    arrivals = tallies.aggregate_arrivals(tables.register, tables.network.locations)
    return monthly.arrivals_pivot(
        arrivals, tables.network, Period.of_months(first_month, last_month)
    )


def site_monthly_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH
) -> DataFrame:
    """Return monthly receipts and cumulative stock for each site."""
    tables = Tables(spark, data_dir)
    deliveries = tallies.aggregate_arrivals(tables.register, tables.network.sites)
    return monthly.site_stock(
        deliveries, tables.network, Period.of_months(first_month, last_month)
    )


def register_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count register rows by vendor, by flow code and by floor area source."""
    tables = Tables(spark, data_dir)
    return monthly.register_summary(
        tallies.aggregate_cases(tables.register, tables.network)
    )


def flow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted edges of a flow diagram connecting the port, warehouses and sites."""
    tables = Tables(spark, data_dir)
    return tracing.links(tracing.hops(tables.register, tables.network))


def flow_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of cargo routed via the marine base and delivered directly, and the mean dwell time."""
    tables = Tables(spark, data_dir)
    return tracing.flow_kpis(
        tracing.hops(tables.register, tables.network), tables.register, tables.network
    )
