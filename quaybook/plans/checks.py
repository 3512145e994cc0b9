"""Data quality queries: date validation, threshold checks and cross-source reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quaybook.operators import inventory, outliers, quality, tallies
from quaybook.plans.shared import cases_of, verdicts_of
from quaybook.settings import (
    CLOSING_DATE,
    DEFAULT_TOLERANCE,
    FIRST_MONTH,
    LAST_MONTH,
    Period,
)
from quaybook.sources.tables import Tables, read_settings


def inventory_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stock by declared status with arrivals per location and month, flagging discrepancies."""
    tables = Tables(spark, data_dir)
    return inventory.cross_check(
        tallies.aggregate_arrivals(tables.register, tables.network.locations),
        tables.network,
    )


def inbound_outbound_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that total inbound minus total outbound matches the declared stock."""
    tables = Tables(spark, data_dir)
    aggregates = tallies.aggregate_balance(
        tables.register, tables.network, tables.routes
    )
    return inventory.overall_consistency(aggregates, tables.network)


def warehouse_balance_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH
) -> DataFrame:
    """Reconcile book stock with on-hand stock per warehouse at each month end."""
    tables = Tables(spark, data_dir)
    period = Period.of_months(first_month, last_month)
    return inventory.balance_checks(
        tables.register, tables.network, tables.routes, period
    )


def status_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared locations with the latest arrivals to detect stale statuses."""
    tables = Tables(spark, data_dir)
    return inventory.status_audit(tables.register, tables.network)


def register_packing_differences(
    spark: SparkSession, data_dir: str, *, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return cases that differ between the register and the packing lists, or are missing from either."""
    tables = Tables(spark, data_dir)
    return inventory.packing_differences(
        cases_of(tables), tables.read("packing_lines"), tolerance
    )


def flow_date_violations(
    spark: SparkSession, data_dir: str, *, today: date = CLOSING_DATE
) -> DataFrame:
    """Return cases that have out-of-order or future dates, or are long overdue."""
    tables = Tables(spark, data_dir)
    return quality.date_violations(tables.register, tables.network, today)


def measure_outliers(
    spark: SparkSession, data_dir: str, *, z_limit: float = outliers.Z_LIMIT
) -> DataFrame:
    """Detect weight and volume outliers per vendor and location, which are often data entry errors."""
    return outliers.measure_outliers(cases_of(Tables(spark, data_dir)), z_limit)


def approx_outlier_limits(
    spark: SparkSession, data_dir: str, *, z_limit: float = outliers.Z_LIMIT
) -> DataFrame:
    """Estimate the outlier thresholds for weight and volume per vendor and location."""
    return outliers.estimated_limits(cases_of(Tables(spark, data_dir)), z_limit)


def quality_threshold_checks(
    spark: SparkSession, data_dir: str, *, settings_file: str | None = None
) -> DataFrame:
    """Check source completeness, accuracy and consistency against the configured thresholds."""
    settings = read_settings(spark, settings_file)
    tables = Tables(spark, data_dir)
    match_results = verdicts_of(tables, settings)
    return quality.threshold_checks(
        tables.register, tables.network, match_results, settings.quality_limits
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match rates and output sizes for joining the register to stock, tracking and packing on case number."""
    tables = Tables(spark, data_dir)
    join_targets = {
        name: tables.read(name)
        for name in ("stock_rows", "case_events", "packing_lines")
    }
    return quality.join_key_audit(tables.read("case_register"), join_targets)
