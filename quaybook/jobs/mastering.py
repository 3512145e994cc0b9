"""Jobs that build and update the master table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.network import Network
from quaybook.operators import dashboard, master, quality, reports, revisions
from quaybook.operators.reshape import union_all
from quaybook.plans.shared import (
    INVOICE_TABLES,
    cases_of,
    master_of,
    routed_cases_of,
    get_stock_date_ranges,
    verdicts_of,
)
from quaybook.session import run_concurrently
from quaybook.settings import DEFAULT_SETTINGS, MAX_BACKUPS, Settings
from quaybook.sources.output import Output, register_temp_views
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Tables
from quaybook.sources.versioned import VersionedTable, read_published

log = logging.getLogger(__name__)


def master_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the register, stock counts and invoice verdicts, and return a master table with one row per SKU.

    Writes `sku_master`, `repeated_keys` and `master_checks`, and registers the temp views `sku_master`,
    `flow_mix`, `location_seen_counts` and `invoice_failures`. The invoice tables are optional.
    """
    tables = Tables(spark, data_dir)
    validate_master_inputs(tables)
    writer = Output(spark, out_dir, "master")
    verdicts_df, date_ranges_df, cases_df, hot_codes = run_concurrently(
        spark,
        lambda: get_verdicts_if_available(tables),
        lambda: materialize(get_stock_date_ranges(tables)),
        lambda: materialize(routed_cases_of(tables)),
        lambda: master.find_hot_codes(tables.read("case_register")),
    )
    for row in writer.write(
        "repeated_keys", master.repeated_keys(cases_df, date_ranges_df, verdicts_df)
    ).collect():
        log.info(
            "%s: %d of %d rows repeat a key",
            row.side,
            row.repeated_rows,
            row.keyed_rows,
        )

    master_df = writer.write(
        "sku_master", master.build(cases_df, date_ranges_df, verdicts_df, hot_codes)
    )
    log.info(
        "master checks: %s",
        writer.write("master_checks", quality.master_checks(master_df))
        .first()
        .asDict(),
    )
    register_temp_views(
        sku_master=master_df,
        flow_mix=reports.flow_mix(master_df),
        location_seen_counts=dashboard.location_seen_counts(master_df),
        invoice_failures=dashboard.invoice_failures(master_df),
    )
    return master_df


def master_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    backups: int = MAX_BACKUPS,
) -> DataFrame:
    """Upsert the latest revision of each SKU into the master table, and return the stored result.

    `case_master` is a `VersionedTable`, initialised from the register if it does not exist. `change_type`
    records how this upsert affected each row.
    """
    settings = Settings(backups=backups)
    tables = Tables(spark, data_dir)
    tables.require("case_revisions")
    master_table = VersionedTable(
        spark, Output(spark, out_dir, "master").path("case_master"), settings.backups
    )
    if master_table.exists():
        current_df = master_table.read()
    else:
        current_df = master_table.write(
            cases_of(tables).select("sku", *revisions.TRACKED_FIELDS)
        )
    return master_table.write(_upsert_revisions(current_df, tables))


def stored_master_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    master_dir: str | None = None,
) -> DataFrame:
    """Build the dashboard and standard reports from a stored master table, and return its metrics per version.

    Writes the master to the `VersionedTable` `full_master` ('published'), then upserts the revisions into it
    ('revised'). If `master_dir` is set, that master is used unchanged ('stored') and only `dim_location` is read
    from the data directory. Writes `master_figures`, plus each report for the latest version under
    its query name.
    """
    tables = Tables(spark, data_dir)
    writer = Output(spark, out_dir, "master-report")
    if master_dir:
        versions = {"stored": read_published(spark, master_dir)}
    else:
        tables.require(
            "case_register",
            "case_revisions",
            "dim_location",
            "stock_rows",
            *INVOICE_TABLES,
        )
        master_table = VersionedTable(spark, writer.path("full_master"))
        published_df = master_table.write(master_of(tables))
        revised_df = master_table.write(
            _upsert_revisions(published_df, tables).select(*published_df.columns)
        )
        versions = {"published": published_df, "revised": revised_df}
    metrics = [
        dashboard.master_figures(versions[name]).select(
            F.lit(name).alias("version"), "*"
        )
        for name in versions
    ]
    report_dfs = _build_reports(list(versions.values())[-1], tables.network)
    return writer.write_all({"master_figures": union_all(*metrics), **report_dfs})[
        "master_figures"
    ]


def validate_master_inputs(tables: Tables) -> None:
    """Check that the required tables exist and the register has rows, to avoid publishing an empty master."""
    tables.require("case_register", "dim_location", "stock_rows")
    tables.require_rows("case_register")


def get_verdicts_if_available(
    tables: Tables, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame | None:
    """Return the invoice verdicts, materialized for reuse, or None if any invoice table is missing."""
    if missing := tables.missing(*INVOICE_TABLES):
        log.warning("going on without invoices, for lack of %s", ", ".join(missing))
        return None
    required_cols = [
        "invoice_code",
        "first_line_id",
        "method",
        "match_status",
        "err_gw",
        "err_cbm",
    ]
    return materialize(verdicts_of(tables, settings).select(*required_cols))


def _upsert_revisions(master_df: DataFrame, tables: Tables) -> DataFrame:
    return revisions.upsert(
        master_df,
        revisions.latest_states(
            revisions.revised_states(tables.read("case_revisions"))
        ),
    )


def _build_reports(master_df: DataFrame, network: Network) -> dict[str, DataFrame]:
    return {
        "dashboard_kpis": dashboard.headline_kpis(master_df),
        "three_way_verdicts": dashboard.rank_by_error(
            dashboard.three_way_verdicts(master_df)
        ),
        "stock_heatmap": dashboard.stock_heatmap(master_df),
        "top_invoice_failures": dashboard.top_invoice_failures(master_df),
        "sku_invoice_errors": dashboard.invoice_errors(master_df),
        "vendor_flow_mix": reports.vendor_flow_mix(master_df),
        "location_stats": reports.location_stats(master_df, network),
        "weight_volume_bands": reports.weight_volume_bands(master_df),
        "heaviest_cases": reports.heaviest_cases(master_df),
    }
