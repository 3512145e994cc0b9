"""Dashboard queries that combine register, stock and invoice data.

When `master_dir` is set, a query reads that published master table, including revisions, instead of the inputs.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from quaybook.operators import dashboard, exceptions
from quaybook.plans.shared import (
    join_exceptions_to_skus,
    invoiced_cases_of,
    master_of,
    stocked_cases_of,
    read_or_build,
    verdicts_of,
)
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Tables

log = logging.getLogger(__name__)


def dashboard_kpis(
    spark: SparkSession, data_dir: str, *, master_dir: str | None = None
) -> DataFrame:
    """Return the headline KPIs for invoice mismatches and coverage."""
    return dashboard.headline_kpis(
        read_or_build(master_of, Tables(spark, data_dir), master_dir)
    )


def three_way_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance_pct: float = dashboard.DEFAULT_TOLERANCE_PCT,
    master_dir: str | None = None,
) -> DataFrame:
    """Reconcile each SKU across register, stock and invoice, largest error first. Log pass and fail counts."""
    reconciled_df = dashboard.three_way_verdicts(
        read_or_build(master_of, Tables(spark, data_dir), master_dir), tolerance_pct
    )
    ranked_df = dashboard.rank_by_error(reconciled_df)
    log.info(
        "three-way verdicts: %s", dashboard.verdict_counts(ranked_df).first().asDict()
    )
    return ranked_df


def invoice_status_mix(
    spark: SparkSession, data_dir: str, *, master_dir: str | None = None
) -> DataFrame:
    """Count SKUs by invoice status: passed, failed or uninvoiced."""
    return dashboard.invoice_status_distribution(
        read_or_build(invoiced_cases_of, Tables(spark, data_dir), master_dir)
    )


def sku_invoice_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str = "all",
    master_dir: str | None = None,
) -> DataFrame:
    """Return invoice errors per SKU. `status` is "all", "pass" or "fail"; "fail" includes uninvoiced SKUs."""
    return dashboard.invoice_errors(
        read_or_build(invoiced_cases_of, Tables(spark, data_dir), master_dir), status
    )


def top_invoice_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 20,
    master_dir: str | None = None,
) -> DataFrame:
    """Return the SKUs with the largest invoice errors."""
    return dashboard.top_invoice_failures(
        read_or_build(invoiced_cases_of, Tables(spark, data_dir), master_dir), count
    )


def exceptions_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed invoice codes and their severity per affected SKU. Log the count and mean errors."""
    tables = Tables(spark, data_dir)
    sku_exceptions = materialize(
        exceptions.summarise_by_sku(verdicts_of(tables), tables.read("case_register"))
    )
    log.info(
        "exceptions by SKU: %s", exceptions.mean_errors(sku_exceptions).first().asDict()
    )
    return sku_exceptions.drop(*exceptions.ERROR_SUMS)


def exception_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise invoice exceptions: count, mean errors and distribution across SKUs."""
    return exceptions.summarise_exceptions(
        join_exceptions_to_skus(Tables(spark, data_dir))
    )


def stock_heatmap(
    spark: SparkSession,
    data_dir: str,
    *,
    seen_only: bool = False,
    master_dir: str | None = None,
) -> DataFrame:
    """Return stock and floor area by location and month, scaled for a heatmap. `seen_only` drops uncounted cases."""
    return dashboard.stock_heatmap(
        read_or_build(stocked_cases_of, Tables(spark, data_dir), master_dir), seen_only
    )


def location_seen_counts(
    spark: SparkSession, data_dir: str, *, master_dir: str | None = None
) -> DataFrame:
    """Count cases by location and the date range over which they appear in stock counts."""
    return dashboard.location_seen_counts(
        read_or_build(stocked_cases_of, Tables(spark, data_dir), master_dir)
    )
