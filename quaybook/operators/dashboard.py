"""Dashboard tables built from the master table and its stock and invoice columns."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions.dates import month_start
from quaybook.functions.numbers import (
    FAIL,
    PASS,
    percent,
    round_measure,
    sum_or_zero,
    total_error,
)
from quaybook.operators import cases
from quaybook.operators.reports import case_counts, is_complete, with_share
from quaybook.operators.scale.ordering import number_rows, top_rows
from quaybook.settings import SettingsError

DEFAULT_TOLERANCE_PCT = 10.0

# Fallback heatmap month for cases that never appeared in a stock count.
DEFAULT_HEATMAP_MONTH = date(2024, 1, 1)


def headline_kpis(master: DataFrame) -> DataFrame:
    """Return a single row of KPIs for invoice mismatches and for flow, stock and floor area coverage."""
    status = F.col("match_status")
    grouped_counts = master.groupBy("final_location", "flow_code").agg(
        F.count("*").alias("cases"),
        F.count_if(status == PASS).alias("passed"),
        F.count_if(status == FAIL).alias("failed"),
        F.count_if(status.isNull()).alias("unbilled"),
        F.count("stock_qty").alias("counted"),
        F.count("sqm").alias("measured"),
    )
    return grouped_counts.agg(
        sum_or_zero("cases").alias("total"),
        sum_or_zero("passed").alias("pass_cases"),
        sum_or_zero("failed").alias("fail_cases"),
        sum_or_zero("unbilled").alias("no_data_cases"),
        percent(F.sum("failed"), F.sum("cases")).alias("mismatch_pct"),
        percent(cases.distinct_flow_codes(), F.lit(len(cases.FLOW_DESCRIPTIONS))).alias(
            "flow_coverage_pct"
        ),
        percent(F.sum("counted"), F.sum("cases")).alias("stock_coverage_pct"),
        percent(F.sum("measured"), F.sum("cases")).alias("sqm_coverage_pct"),
        F.count_distinct("final_location").alias("location_count"),
    )


def invoice_status_distribution(master: DataFrame) -> DataFrame:
    """Return the case count and share per invoice match status, using 'NO_DATA' for uninvoiced cases."""
    return with_share(
        case_counts(
            master, F.coalesce("match_status", F.lit("NO_DATA")).alias("match_status")
        )
    )


def three_way_verdicts(
    master: DataFrame, tolerance_pct: float = DEFAULT_TOLERANCE_PCT
) -> DataFrame:
    """Return each SKU's verdict, flagging invoice errors above `tolerance_pct` of its weight or volume."""

    def exceeds_tolerance(measure: str) -> Column:
        return round_measure(F.abs(f"err_{measure}")) > round_measure(
            F.col(measure) * tolerance_pct / 100
        )

    return master.fillna(0.0, ["err_gw", "err_cbm"]).select(
        "sku",
        "match_status",
        "stock_qty",
        "gw",
        "cbm",
        "final_location",
        "flow_code",
        "err_gw",
        "err_cbm",
        F.when(F.col("match_status") == FAIL, FAIL).otherwise(PASS).alias("verdict"),
        F.when(exceeds_tolerance("gw"), "GW_TOLERANCE_EXCEEDED")
        .when(exceeds_tolerance("cbm"), "CBM_TOLERANCE_EXCEEDED")
        .otherwise("WITHIN_TOLERANCE")
        .alias("tolerance_status"),
    )


def rank_by_error(verdicts: DataFrame) -> DataFrame:
    """Rank the `three_way_verdicts` rows by absolute weight error, then absolute volume error, descending."""
    ranked = number_rows(
        verdicts, [F.abs("err_gw").desc(), F.abs("err_cbm").desc(), "sku"], "sort_no"
    )
    return ranked.select("sku", "sort_no", *verdicts.columns[1:])


def verdict_counts(verdicts: DataFrame) -> DataFrame:
    """Return a single row counting the `three_way_verdicts` rows that pass, fail and exceed the tolerance."""
    return verdicts.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("verdict") == PASS).alias("passing"),
        F.count_if(F.col("verdict") == FAIL).alias("failing"),
        F.count_if(F.col("tolerance_status") != "WITHIN_TOLERANCE").alias(
            "beyond_tolerance"
        ),
    )


def invoice_errors(master: DataFrame, status: str = "all") -> DataFrame:
    """Return invoice errors and `total_error` per SKU for `status` 'all', 'pass' or 'fail' (any non-passing SKU)."""
    is_passing = F.col("match_status").eqNullSafe(PASS)
    filters = {"all": F.lit(True), "pass": is_passing, "fail": ~is_passing}
    if status not in filters:
        raise SettingsError(f"status must be one of {', '.join(filters)}")
    return master.filter(filters[status]).select(
        "sku",
        "match_status",
        "err_gw",
        "err_cbm",
        "gw",
        "cbm",
        total_error().alias("total_error"),
    )


def invoice_failures(master: DataFrame) -> DataFrame:
    """Return the SKUs that have no passing invoice match, with their `total_error`."""
    return invoice_errors(master, "fail")


def top_invoice_failures(master: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` rows of `invoice_failures` by total error."""
    failures = invoice_failures(master)
    return top_rows(failures, [F.desc("total_error"), "sku"], limit, "rank_no").select(
        "rank_no", *failures.columns
    )


def location_seen_counts(master: DataFrame) -> DataFrame:
    """Count cases by final location and by the first and last dates they appeared in a stock count."""
    return case_counts(master, "final_location", "first_seen", "last_seen")


def master_figures(master: DataFrame) -> DataFrame:
    """Return a single row of heatmap totals and dimensions, plus weight and volume stats for cases with both."""
    gw, cbm = (F.when(is_complete(), F.col(name)) for name in ("gw", "cbm"))
    cells = master.groupBy(*_heatmap_keys()).agg(
        F.count("*").alias("cases"),
        F.count_if(F.col("match_status") == FAIL).alias("failed_cases"),
        F.sum("stock_qty").alias("total_stock"),
        F.sum("sqm").alias("total_sqm"),
        F.count("first_seen").alias("seen"),
        F.count(gw).alias("complete"),
        F.sum(gw).alias("gw"),
        F.sum(cbm).alias("cbm"),
        F.min(gw).alias("min_gw"),
        F.max(gw).alias("max_gw"),
    )
    return cells.agg(
        *[
            sum_or_zero(name).alias(name)
            for name in ("cases", "failed_cases", "total_stock", "total_sqm")
        ],
        F.count_distinct("loc").alias("locations"),
        F.count_distinct("month_start").alias("months"),
        F.count("*").alias("cells"),
        F.count_if(F.col("seen") > 0).alias("seen_cells"),
        sum_or_zero("complete").alias("complete_cases"),
        (F.sum("gw") / 1000).alias("tons"),
        F.sum("cbm").alias("total_cbm"),
        *[
            F.try_divide(F.sum(name), F.sum("complete")).alias(f"avg_{name}")
            for name in ("gw", "cbm")
        ],
        F.min("min_gw").alias("min_gw"),
        F.max("max_gw").alias("max_gw"),
    )


def stock_heatmap(master: DataFrame, seen_only: bool = False) -> DataFrame:
    """Aggregate stock and floor area by location and first-seen month, adding per-location summary columns."""
    filtered = master.filter(F.col("first_seen").isNotNull()) if seen_only else master
    cells = filtered.groupBy(*_heatmap_keys()).agg(
        F.count("*").alias("sku_count"),
        sum_or_zero("stock_qty").alias("stock"),
        sum_or_zero("sqm").alias("sqm"),
    )
    max_stock = F.max("stock").over(Window.partitionBy())
    location_window = Window.partitionBy("loc")
    return cells.withColumn("peak", max_stock).select(
        *cells.columns,
        F.count("*").over(location_window).alias("active_months"),
        F.sum("stock").over(location_window).alias("total_stock"),
        F.sum("sqm").over(location_window).alias("total_sqm"),
        F.avg("stock").over(location_window).alias("avg_stock"),
        F.avg("sqm").over(location_window).alias("avg_sqm"),
        F.when(F.col("stock") > 0, F.try_divide("stock", "peak"))
        .otherwise(0.0)
        .alias("intensity"),
    )


def _heatmap_keys() -> list[Column]:
    month = F.coalesce(month_start("first_seen"), F.lit(DEFAULT_HEATMAP_MONTH))
    return [F.col("final_location").alias("loc"), month.alias("month_start")]
