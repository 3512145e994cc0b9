"""Queries on floor area, occupancy and storage charges."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quaybook.operators import area, billing, master, occupancy, sketches, tallies
from quaybook.plans.shared import routed_cases_of
from quaybook.settings import CLOSING_DATE, FIRST_MONTH, LAST_MONTH, Period
from quaybook.sources.tables import Tables


def area_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the floor area allocated, released and occupied per warehouse and month."""
    tables = Tables(spark, data_dir)
    return _build_area_ledger(tables)


def area_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate charges for occupied floor area per warehouse and month, with monthly totals."""
    tables = Tables(spark, data_dir)
    return area.build_invoice(_build_area_ledger(tables), tables.network)


def area_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the area ledger to one row per month and four columns per warehouse."""
    tables = Tables(spark, data_dir)
    return area.pivot_ledger(_build_area_ledger(tables), tables.network)


def warehouse_daily_occupancy(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH
) -> DataFrame:
    """Return daily occupancy per warehouse, flagging days near capacity."""
    tables = Tables(spark, data_dir)
    return occupancy.warehouse_days(
        tables.register, tables.network, Period.of_months(first_month, last_month)
    )


def daily_occupancy_billing(
    spark: SparkSession, data_dir: str, *, closing_date: date = CLOSING_DATE
) -> DataFrame:
    """Calculate the flat-rate daily charge for all packages that have arrived, with a running total."""
    tables = Tables(spark, data_dir)
    return occupancy.daily_charges(tables.register, tables.network, closing_date)


def occupancy_month_report(
    spark: SparkSession, data_dir: str, *, closing_date: date = CLOSING_DATE
) -> DataFrame:
    """Summarise the flat-rate daily charges by month."""
    return occupancy.monthly_charges(
        daily_occupancy_billing(spark, data_dir, closing_date=closing_date)
    )


def prorated_storage_charges(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH
) -> DataFrame:
    """Calculate each case's charge per warehouse and month, prorated by days in storage."""
    tables = Tables(spark, data_dir)
    period = Period.of_months(first_month, last_month)
    return billing.prorated_charges(
        master.deduplicate_by_sku(tables.register), tables.network, period
    )


def billing_event_timeline(
    spark: SparkSession, data_dir: str, *, month: str = billing.DEFAULT_EVENT_MONTH
) -> DataFrame:
    """Generate the standard billing events for each case's flow code, dated within the billing month."""
    tables = Tables(spark, data_dir)
    return billing.event_timeline(
        routed_cases_of(tables), tables.read("flow_steps"), month
    )


def billing_in_out_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise inbound and outbound cases and volume per location from the standard billing events."""
    return billing.in_out_summary(billing_event_timeline(spark, data_dir))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate dwell time quantiles per warehouse and vendor."""
    tables = Tables(spark, data_dir)
    return sketches.dwell_quantiles(tables.register, tables.network)


def _build_area_ledger(tables: Tables) -> DataFrame:
    return area.build_ledger(
        tallies.aggregate_floor_area(tables.register, tables.network, tables.routes),
        tables.network,
    )
