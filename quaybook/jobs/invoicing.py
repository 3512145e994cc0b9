"""Invoice validation and exception reporting for failed invoice codes."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.codes import is_case_digit_reference
from quaybook.network import Network
from quaybook.operators import exceptions
from quaybook.operators.invoices import alternatives, results, screening
from quaybook.operators.invoices.pools import Pools
from quaybook.operators.reshape import union_all
from quaybook.plans.shared import (
    INVOICE_TABLES,
    join_exceptions_to_skus,
    build_candidate_pools,
)
from quaybook.session import run_concurrently
from quaybook.settings import DEFAULT_SETTINGS, DEFAULT_TOLERANCE, Settings
from quaybook.sources.output import Output
from quaybook.sources.scratch import materialize, materialize_with_metric
from quaybook.sources.tables import Tables

log = logging.getLogger(__name__)

TOP_EXCEPTION_COUNT = 10


def invoice_input_screening(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_weight: float = DEFAULT_SETTINGS.min_weight,
    min_volume: float = DEFAULT_SETTINGS.min_volume,
) -> DataFrame:
    """Quarantine incomplete, below-minimum or duplicate invoice and packing lines, and return the reasons.

    Writes the accepted lines and vendor codes under their source table names, so `out_dir` can be used as the
    input to `invoice_validation`. Rejected lines go to `quarantined_invoice_lines` and
    `quarantined_packing_lines`, and the read, accepted and quarantined row counts to `screening.json`.
    """
    settings = Settings(min_weight=min_weight, min_volume=min_volume)
    tables = Tables(spark, data_dir)
    validators = {
        "invoice_lines": screening.screen_invoice_lines,
        "packing_lines": screening.screen_packing_lines,
    }
    tables.require(*validators)
    writer = Output(spark, out_dir, "invoice-screening")
    writer.require_apart_from(data_dir)

    def validate(name: str) -> tuple[dict, DataFrame]:
        screened_df, n_read = materialize_with_metric(
            validators[name](tables.read(name), settings), F.count("*")
        )
        n_accepted = writer.write(
            f"{name}.parquet", screening.accepted(screened_df)
        ).count()
        quarantined_df = writer.write(
            f"quarantined_{name}", screening.quarantined(screened_df)
        )
        source_cols = [
            F.lit(name).alias("source_table"),
            quarantined_df[0].alias("source_id"),
            "shipment_code",
        ]
        counts = {
            "read": n_read,
            "accepted": n_accepted,
            "quarantined": n_read - n_accepted,
        }
        return counts, quarantined_df.select(*source_cols, *screening.FINDING_COLUMNS)

    counts, findings = zip(
        *run_concurrently(spark, *[partial(validate, name) for name in validators]),
        strict=True,
    )
    if not tables.missing("vendor_codes"):
        writer.write("vendor_codes.parquet", tables.read("vendor_codes"))
    report = dict(zip(validators, counts, strict=True))
    writer.write_json("screening.json", report)
    log.info("screened lines: %s", report)
    return union_all(*findings)


def invoice_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    paths: Mapping[str, str] | None = None,
    tolerance: float = DEFAULT_TOLERANCE,
    same_month_only: bool = False,
    exact_items: int = DEFAULT_SETTINGS.exact_items,
    max_sweeps: int = DEFAULT_SETTINGS.max_sweeps,
) -> DataFrame:
    """Reconcile each invoice code's billed totals against the packed packages, and return the results.

    Writes `invoice_validation`, along with `picked_units`, `exceptions`, `worst_exceptions`,
    `line_results` and `method_kpis`. Only pools of up to `exact_items` packages are searched exhaustively;
    codes that fail in larger pools are listed in `unproven_failures`, which also flags searches that hit
    `max_sweeps`. `paths` gives the locations of input tables outside the data directory.
    """
    settings = Settings(
        tolerance,
        same_month_only=same_month_only,
        exact_items=exact_items,
        max_sweeps=max_sweeps,
    )
    tables = Tables(spark, data_dir, paths)
    tables.require(*INVOICE_TABLES)
    # Locations are optional: they are only used to look up the storage class of a picked package.
    network = Network([]) if tables.missing("dim_location") else tables.network
    writer = Output(spark, out_dir, "invoice-validation")
    pools = build_candidate_pools(tables, settings)
    verdicts_df = materialize(results.validate(pools, settings))

    def write_exceptions() -> None:
        exceptions_df = writer.write(
            "exceptions", results.exceptions(pools.invoice_lines, verdicts_df)
        )
        writer.write(
            "worst_exceptions",
            exceptions_df.filter(F.col("sort_no") <= TOP_EXCEPTION_COUNT),
        )

    validation_df, *_ = run_concurrently(
        spark,
        lambda: writer.write(
            "invoice_validation", verdicts_df.select(*results.VALIDATION_COLUMNS)
        ),
        lambda: writer.write(
            "picked_units", results.picked_units(verdicts_df, pools, network)
        ),
        lambda: writer.write(
            "line_results", results.line_results(pools.invoice_lines, verdicts_df)
        ),
        lambda: writer.write("method_kpis", results.method_kpis(verdicts_df)),
        lambda: writer.write(
            "unproven_failures", results.unproven_failures(verdicts_df)
        ),
        write_exceptions,
    )
    return validation_df


def invoice_alternatives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    proposal_units: int = DEFAULT_SETTINGS.proposal_units,
    whole_pool: bool = False,
) -> DataFrame:
    """Suggest the three closest package combinations for each failed invoice code.

    Searches each pool's first `proposal_units` packages exhaustively. `whole_pool` adds candidates from swap-based
    local search over the full pool. Writes the combinations to `alternatives` and, as one JSON string per code, to
    `alternatives_json`. `search_coverage` records how much of each pool was searched and why a code has no result.
    """
    settings = Settings(proposal_units=proposal_units)
    pools = build_candidate_pools(Tables(spark, data_dir))
    writer = Output(spark, out_dir, "invoice-alternatives")
    failed_df = materialize(results.failed(results.validate(pools)))
    search_fn = (
        alternatives.closest_in_whole_pools
        if whole_pool
        else alternatives.closest_combinations
    )
    proposals_df = writer.write("alternatives", search_fn(failed_df, pools, settings))
    coverage_df = alternatives.search_coverage(
        failed_df, proposals_df, None if whole_pool else proposal_units
    )
    outputs = writer.write_all(
        {
            "alternatives_json": alternatives.collect_as_json(proposals_df),
            "search_coverage": coverage_df,
        }
    )
    if (
        n_truncated := outputs["search_coverage"]
        .filter(F.col("units_searched") < F.col("pool_units"))
        .count()
    ):
        log.warning(
            "%d pools were searched up to package %d only; whole_pool searches on",
            n_truncated,
            proposal_units,
        )
    return proposals_df


def exception_bridge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    verdicts_dir: str | None = None,
) -> DataFrame:
    """Map each failed invoice code to the SKUs in its shipment, and return the mapping.

    Writes it to `exceptions_by_code`, along with `mapping_summary`, `most_affected_skus`,
    `exceptions_per_method` and `exception_overview`. Set `verdicts_dir` to reuse an existing
    `invoice_validation` table instead of rerunning invoice matching.
    """
    mapping_df = join_exceptions_to_skus(Tables(spark, data_dir), verdicts_dir)
    return publish_exceptions(mapping_df, Output(spark, out_dir, "exceptions"))


def exception_bridge_short_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map failed invoices with numeric short codes to the SKUs whose case numbers contain those digits.

    Writes the mapping to `exceptions_by_short_code`.
    """
    tables = Tables(spark, data_dir)
    invoice_lines, packing_lines, vendor_codes = map(tables.read, INVOICE_TABLES)
    pools = Pools(
        invoice_lines.filter(is_case_digit_reference("shipment_code")),
        packing_lines,
        vendor_codes,
    )
    mapping_df = exceptions.map_to_skus_by_short_code(
        results.validate(pools), tables.read("case_register")
    )
    return Output(spark, out_dir, "exceptions").write(
        "exceptions_by_short_code", mapping_df
    )


def publish_exceptions(mapping_df: DataFrame, writer: Output) -> DataFrame:
    """Write the output of `exceptions.map_to_skus` and its summary reports, and return the stored mapping."""
    mapping_df = writer.write("exceptions_by_code", mapping_df)
    outputs = writer.write_all(
        {
            "mapping_summary": exceptions.mapping_summary(mapping_df),
            "most_affected_skus": exceptions.most_affected_skus(mapping_df),
            "exceptions_per_method": exceptions.count_by_method(mapping_df),
            "exception_overview": exceptions.summarise_exceptions(mapping_df),
        }
    )
    log.info("exceptions: %s", outputs["exception_overview"].first().asDict())
    return mapping_df
