"""Reports built from the case register: warehouse movements, flow traceability and storage billing."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.jobs.loading import write_case_exports
from quaybook.operators import (
    area,
    billing,
    cases,
    inventory,
    master,
    monthly,
    reports,
    tallies,
    tracing,
)
from quaybook.operators.reshape import union_all
from quaybook.session import run_concurrently
from quaybook.settings import FIRST_MONTH, LAST_MONTH, REPORTING_PERIOD, Period
from quaybook.sources.output import Output
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Tables

log = logging.getLogger(__name__)

SAMPLE_ROWS = 1000


class ReadBackError(RuntimeError):
    """Raised when a written report reads back with an unexpected row count."""


def warehouse_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Publish the warehouse report and return its main sheet, the monthly movements per warehouse.

    The other sheets hold site stock, the register summary, floor area and its charges, the
    consistency checks and a sample of cases. All cases are also exported as CSV. One scan of the register
    feeds every summary sheet.
    """
    period = Period.of_months(first_month, last_month)
    tables = Tables(spark, data_dir)
    tables.require("case_register", "dim_location", "transfer_routes")
    register_df = tables.register
    network = tables.network
    routes = tables.routes
    enriched_df = cases.enrich_register(register_df, network)
    output = Output(spark, out_dir, "warehouse-report")

    def write_summaries() -> dict[str, DataFrame]:
        aggregates = tallies.aggregate_all(register_df, network, routes)
        ledger_df = area.build_ledger(aggregates, network)
        summaries = {
            "warehouse_monthly": monthly.warehouse_movements(
                aggregates, network, period
            ),
            "site_monthly_stock": monthly.site_stock(aggregates, network, period),
            "register_summary": monthly.register_summary(aggregates),
            "area_ledger": ledger_df,
            "area_invoice": area.build_invoice(ledger_df, network),
            "area_pivot": area.pivot_ledger(ledger_df, network),
            "kpis": inventory.overall_consistency(aggregates, network),
        }
        return output.write_all(
            {name: _sort_sheet(df) for name, df in summaries.items()}
        )

    def write_sample() -> dict[str, DataFrame]:
        # Filtering on the sample's max row id lets the scan skip nearly all of the long descriptions.
        (max_row_id,) = (
            register_df.select("row_id")
            .orderBy("row_id")
            .limit(SAMPLE_ROWS)
            .agg(F.max("row_id"))
            .first()
        )
        sample_df = (
            enriched_df.filter(F.col("row_id") <= max_row_id)
            .orderBy("row_id")
            .limit(SAMPLE_ROWS)
        )
        return {"case_sample": output.write("case_sample", sample_df)}

    def write_cases() -> dict[str, DataFrame]:
        return {"cases_csv": write_case_exports(enriched_df, output)}

    results = run_concurrently(spark, write_cases, write_sample, write_summaries)
    sheets = {name: df for result in results for name, df in result.items()}
    output.write_json(
        "report.json",
        {
            "months": [first_month, last_month],
            "rows": _verify_row_counts(sheets, period),
        },
    )
    return sheets["warehouse_monthly"]


def flow_traceability(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trace every case from the port through each location, and return the hops.

    Publishes the hops as `flow_timeline`, the diagram tables `flow_links` and `flow_nodes`, and `flow_kpis`.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, out_dir, "flow-traceability")
    hops_df = output.write(
        "flow_timeline", tracing.hops(tables.register, tables.network)
    )
    written = output.write_all(
        {
            "flow_links": tracing.links(hops_df),
            "flow_kpis": tracing.flow_kpis(hops_df, tables.register, tables.network),
        }
    )
    output.write("flow_nodes", tracing.build_nodes(written["flow_links"]))
    return hops_df


def monthly_storage_billing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str | None = None,
) -> DataFrame:
    """Publish and return the storage bill per warehouse, for one month (yyyy-MM) or all months.

    `storage_bill` is partitioned by month, and rerunning one month overwrites only that partition. The
    billing events, the totals per vendor and flow code, and the headline figures reflect only the latest run.
    """
    period = Period.of_months(month, month) if month else REPORTING_PERIOD
    tables = Tables(spark, data_dir)
    tables.require("case_register", "dim_location", "flow_steps")
    output = Output(spark, out_dir, "storage-billing")
    network = tables.network
    billing_columns = [
        "sku",
        "vendor",
        "pkg",
        "gw",
        "cbm",
        cases.flow_code(network),
        cases.final_location(),
    ]
    arrival_columns = [location.arrival for location in network.locations]
    cases_df = materialize(
        master.deduplicate_by_sku(tables.register).select(
            *billing_columns, *arrival_columns
        )
    )
    bill_df = _write_bill(
        output, billing.monthly_bill(cases_df, network, period), month
    )
    events_df = billing.event_timeline(
        cases_df, tables.read("flow_steps"), month or billing.DEFAULT_EVENT_MONTH
    )
    output.write_all(
        {
            "billing_event_timeline": events_df,
            "billing_in_out_summary": billing.in_out_summary(events_df),
            "vendor_summary": reports.vendor_stats(cases_df),
            "flow_summary": reports.flow_mix(cases_df),
            "headline_figures": billing.headline_figures(bill_df, cases_df),
        }
    )
    return bill_df


def _write_bill(output: Output, bill_df: DataFrame, month: str | None) -> DataFrame:
    if month is None:
        return output.write("storage_bill", bill_df, partition_by=["year_month"])
    # Write directly to the partition directory so that a month with no remaining charges is also cleared.
    written_df = output.write(
        f"storage_bill/year_month={month}", bill_df.drop("year_month")
    )
    return written_df.select(F.lit(month).alias("year_month"), "*")


def _sort_sheet(df: DataFrame) -> DataFrame:
    """Sort a summary sheet by its first two columns for display."""
    return df.orderBy(1, 2)


def _verify_row_counts(
    sheets: Mapping[str, DataFrame], period: Period
) -> dict[str, int]:
    """Return the row count of every written sheet, validating those whose expected count is known."""
    count_dfs = [
        df.select(F.lit(name).alias("sheet"), F.lit(1).alias("rows"))
        for name, df in sheets.items()
    ]
    register_total_df = sheets["register_summary"].filter(F.col("section") == "total")
    count_dfs.append(
        register_total_df.select(
            F.lit("register").alias("sheet"), F.col("row_count").alias("rows")
        )
    )
    counts = dict.fromkeys(sheets, 0) | dict(
        union_all(*count_dfs).groupBy("sheet").sum("rows").collect()
    )
    register_count = counts.pop("register", 0)
    expected_counts = {
        "warehouse_monthly": period.month_count + 1,
        "site_monthly_stock": period.month_count + 1,
        "kpis": 1,
        "cases_csv": register_count,
        "case_sample": min(register_count, SAMPLE_ROWS),
    }
    for name, expected in expected_counts.items():
        if counts[name] != expected:
            raise ReadBackError(
                f"{name} reads back with {counts[name]} rows instead of {expected}"
            )
    log.info("warehouse report read back: %s", counts)
    return counts
