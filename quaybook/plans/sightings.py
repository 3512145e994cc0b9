"""Queries for case locations observed in stock counts and the tracking feed."""

from pyspark.sql import DataFrame, SparkSession

from quaybook.operators import losses, stock, tracking
from quaybook.plans.shared import cases_of, stocked_cases_of
from quaybook.sources.tables import Tables


def stock_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, dated observations of in-stock and outbound cases from the stock sheets."""
    return stock.entries(Tables(spark, data_dir).read("stock_rows"))


def stock_sheet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stock sheet's size, valid rows and date range, to check a workbook before use."""
    return stock.sheet_profile(Tables(spark, data_dir).read("stock_rows"))


def stock_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocked cases by first-seen month, last-seen month, location and status."""
    return stock.timeline(
        stock.onhand_summary(Tables(spark, data_dir).read("stock_rows"))
    )


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of on-hand stock per warehouse, to identify idle cases accruing storage charges."""
    return stock.ageing(
        stock.onhand_summary(Tables(spark, data_dir).read("stock_rows"), by_sku=True)
    )


def stock_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed and reappearing cases between consecutive stock snapshots."""
    return stock.snapshot_changes(Tables(spark, data_dir).read("stock_rows"))


def stock_register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest stock count with the cases that the register lists in a warehouse."""
    tables = Tables(spark, data_dir)
    return stock.reconcile_with_register(
        tables.read("stock_rows"), cases_of(tables), tables.network
    )


def stock_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs that no longer appear in stock counts, with any known reason, to identify lost cases."""
    tables = Tables(spark, data_dir)
    return losses.audit_missing_stock(
        tables.read("stock_rows"),
        tables.register,
        tables.read("case_events"),
        tables.network,
    )


def stock_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each counted stock row with the case's last tracked location as of that count."""
    tables = Tables(spark, data_dir)
    return tracking.audit_stock_counts(
        tables.read("stock_rows"), tables.read("case_events")
    )


def event_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stage-to-stage transitions in the tracking feed and flag whether each is allowed."""
    return tracking.transition_matrix(Tables(spark, data_dir).read("case_events"))


def case_flow_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four summary metrics for the tracking feed."""
    return tracking.feed_stats(Tables(spark, data_dir).read("case_events"))


def case_flow_history(
    spark: SparkSession, data_dir: str, *, sku: str | None = None
) -> DataFrame:
    """Return the movement history of one or all SKUs, falling back to stock counts for untracked SKUs."""
    tables = Tables(spark, data_dir)
    return tracking.build_sku_history(
        tables.read("case_events"), stocked_cases_of(tables), only_sku=sku
    )


def history_sku_choices(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """Return the first `count` SKUs that have a history, sorted by name, for a selection list."""
    tables = Tables(spark, data_dir)
    return tracking.list_skus_with_history(
        tables.read("case_events"), stocked_cases_of(tables), count
    )
