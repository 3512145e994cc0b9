"""Job that reconciles the case register, stock and invoices, from input validation to run logging."""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.jobs.invoicing import publish_exceptions
from quaybook.jobs.mastering import get_verdicts_if_available, validate_master_inputs
from quaybook.operators import dashboard, exceptions, master, reports, revisions, stock
from quaybook.operators.reshape import merge_single_rows
from quaybook.plans.shared import INVOICE_TABLES, routed_cases_of
from quaybook.session import run_concurrently
from quaybook.settings import Settings
from quaybook.sources.output import Output, register_temp_views
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Tables, read_settings
from quaybook.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def three_source_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    paths: Mapping[str, str] | None = None,
    settings_file: str | None = None,
    validate_only: bool = False,
    skip_exceptions: bool = False,
) -> DataFrame | None:
    """Reconcile the register, stock and invoices, and return one row of metrics for the published master table.

    Settings and inputs are validated before anything is written; `validate_only` stops after validation.
    Invoices are optional. The master is upserted into the `VersionedTable` `reconciled_master`. The job also
    writes `summary`, `vendor_counts`, `location_flow_counts`, `figures`, the `exception_bridge` tables and
    `last_run.json`, and appends a row to `run_log`.
    """
    started_at = datetime.now(timezone.utc)
    timer_start = time.monotonic()
    settings = read_settings(spark, settings_file)
    tables = Tables(spark, data_dir, paths)
    validate_master_inputs(tables)
    if validate_only:
        log.info(
            "settings and inputs are valid; absent invoice tables: %s",
            tables.missing(*INVOICE_TABLES),
        )
        return None

    output = Output(spark, out_dir, "reconciliation")
    verdicts_df, stock_locations_df, cases_df, hot_codes = run_concurrently(
        spark,
        lambda: get_verdicts_if_available(tables, settings),
        lambda: materialize(
            stock.aggregate_by_location(
                stock.sightings(tables.read("stock_rows"))
            ).drop("days")
        ),
        lambda: materialize(routed_cases_of(tables)),
        lambda: master.find_hot_codes(tables.register),
    )
    master_df = master.build(
        cases_df, stock.sku_date_ranges(stock_locations_df), verdicts_df, hot_codes
    )
    source_counts = [
        tables.read("case_register").agg(F.count("*").alias("register_rows")),
        stock_locations_df.agg(F.count_distinct("case_no").alias("stock_cases")),
        (spark.range(0) if verdicts_df is None else verdicts_df).agg(
            F.count("*").alias("invoice_codes")
        ),
    ]
    steps = [lambda: _publish_master(master_df, source_counts, output, settings)]
    if verdicts_df is not None and not skip_exceptions:
        steps.append(
            lambda: publish_exceptions(
                exceptions.map_to_skus(verdicts_df, cases_df, hot_codes), output
            )
        )
    metrics_df, *_ = run_concurrently(spark, *steps)

    input_names = [
        "case_register",
        "stock_rows",
        *(INVOICE_TABLES if verdicts_df is not None else ()),
    ]
    run_metadata = {
        "started_at": started_at,
        "inputs": {name: tables.path(name) for name in input_names},
        "settings": asdict(settings),
        "figures": metrics_df.first().asDict(),
        "seconds": round(time.monotonic() - timer_start, 3),
    }
    _log_run(output, run_metadata)
    return metrics_df


def _publish_master(
    df: DataFrame,
    source_counts: Sequence[DataFrame],
    output: Output,
    settings: Settings,
) -> DataFrame:
    """Upsert the master, write its derived tables, and return its coverage metrics with the source counts."""
    master_table = VersionedTable(
        output.spark, output.path("reconciled_master"), settings.backups
    )
    if master_table.exists():
        df = revisions.upsert(
            master_table.read(), df, fields=df.drop("sku").columns
        ).drop("change_type")
    published_df = master_table.write(df)
    register_temp_views(
        top_invoice_failures=dashboard.top_invoice_failures(published_df)
    )
    written = output.write_all(
        {
            "figures": merge_single_rows(
                *source_counts, master.coverage_metrics(published_df)
            ),
            "summary": published_df,
            "vendor_counts": reports.case_counts(published_df, "vendor"),
            "location_flow_counts": reports.case_counts(
                published_df, "final_location", "flow_code"
            ),
        }
    )
    return written["figures"]


def _log_run(output: Output, run_metadata: Mapping) -> None:
    log_entry_df = output.spark.range(1, numPartitions=1).select(
        F.lit(run_metadata["started_at"]).alias("started_at"),
        F.lit(list(run_metadata["inputs"].values())).alias("inputs"),
        F.lit(run_metadata["figures"]["total_records"])
        .cast("bigint")
        .alias("total_records"),
        F.lit(run_metadata["seconds"]).alias("seconds"),
    )
    log_entry_df.write.parquet(output.path("run_log"), mode="append")
    output.write_json("last_run.json", run_metadata)
    log.info(
        "reconciled in %.1f s: %s", run_metadata["seconds"], run_metadata["figures"]
    )
