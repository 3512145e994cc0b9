"""Data quality checks and reports."""

import logging
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.numbers import FAIL, PASS
from quaybook.operators import outliers, quality, reports
from quaybook.plans.shared import routed_cases_of
from quaybook.sources.output import Output, register_temp_views
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Tables

log = logging.getLogger(__name__)


def kpi_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate an incoming register against the four KPI thresholds; log each check and the overall result.

    Writes the check results to `kpi_gate`. The CLI exits with status 1 if any check fails.
    """
    tables = Tables(spark, data_dir)
    tables.require("case_register", "dim_location")
    kpi_df = Output(spark, out_dir, "kpi-gate").write(
        "kpi_gate", quality.kpi_gate(tables.register, tables.network)
    )
    checks = kpi_df.collect()
    for check in checks:
        log.info(
            "%s: %s (measured %s, limit %s)",
            check.kpi,
            check.status,
            check.measured,
            check.threshold,
        )
    n_passed = checks[0].passed_checks
    log.info(
        "overall: %s, %d of %d checks passed",
        PASS if n_passed == len(checks) else FAIL,
        n_passed,
        len(checks),
    )
    return kpi_df


def master_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the master table and return its row counts, null counts, outlier counts and distributions.

    Writes the profile to `quality_report` and `quality_report.txt`, and the outlier rows to `outliers`. Registers
    the temp views `quality_metrics`, `vendor_stats`, `location_stats`, `weight_outliers` and `volume_outliers`.
    """
    tables = Tables(spark, data_dir)
    writer = Output(spark, out_dir, "quality-report")
    master_df = materialize(routed_cases_of(tables))
    outliers_df = writer.write("outliers", outliers.measure_outliers(master_df))
    report_df = writer.write(
        "quality_report",
        quality.master_profile(tables.register, master_df, outliers_df),
    )
    writer.write_text("quality_report.txt", _format_text_report(report_df))
    register_temp_views(
        quality_metrics=report_df.filter(F.col("section").isin("totals", "nulls")),
        vendor_stats=reports.vendor_stats(master_df),
        location_stats=reports.location_stats(master_df, tables.network),
        weight_outliers=outliers_df.filter(F.col("measure") == "gw"),
        volume_outliers=outliers_df.filter(F.col("measure") == "cbm"),
    )
    return report_df


_MAX_TEXT_ROWS = 1000

_SECTION_TITLES = {
    "totals": "Rows",
    "nulls": "Master rows with a gap",
    "outliers": "Outliers",
    "flow_code": "Cases per flow code",
    "vendor": "Cases per vendor",
    "location": "Most frequent locations",
}


def _format_text_report(report_df: DataFrame) -> str:
    """Format the report as text. Only the vendor section is unbounded, so list the top vendors and count the rest."""
    sections = list(_SECTION_TITLES)
    is_vendor = F.col("section") == "vendor"
    top_rows = report_df.orderBy(is_vendor, F.desc("n"), "item").take(_MAX_TEXT_ROWS)
    sorted_rows = sorted(
        top_rows, key=lambda row: (sections.index(row.section), -row.n, row.item)
    )
    lines = ["MASTER QUALITY REPORT"]
    for section, rows in groupby(sorted_rows, key=lambda row: row.section):
        lines += [
            "",
            _SECTION_TITLES[section],
            *(f"  {row.item:<32}{row.n:>16,}" for row in rows),
        ]
    if len(top_rows) == _MAX_TEXT_ROWS:
        lines += [
            "",
            f"The table quality_report has {report_df.count() - len(top_rows):,} more vendors.",
        ]
    return "\n".join(lines) + "\n"
