"""Queries for packing lists and invoice reconciliation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from quaybook.operators import exceptions
from quaybook.operators.invoices import coverage, packing, pools, results, suggestions
from quaybook.plans.shared import cases_of, build_candidate_pools, verdicts_of
from quaybook.settings import DEFAULT_TOLERANCE, Settings
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Tables


def packing_code_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each packing line's code into segments and add its vendor tier and storage class."""
    tables = Tables(spark, data_dir)
    return packing.code_segments(
        tables.read("packing_lines"), tables.read("vendor_codes"), tables.network
    )


def packing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode packing lines into one row per package."""
    return packing.units(Tables(spark, data_dir).read("packing_lines"))


def invoice_code_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each invoice code, including shorthand notation, into full shipment codes."""
    return pools.expand_invoice_codes(Tables(spark, data_dir).read("invoice_lines"))


def invoice_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely correction for each invoice code not found in the packing lists."""
    tables = Tables(spark, data_dir)
    return suggestions.suggest_codes(
        tables.read("invoice_lines"), tables.read("packing_lines")
    )


def invoice_pools(
    spark: SparkSession, data_dir: str, *, same_month_only: bool = False
) -> DataFrame:
    """Return billed totals and the number of candidate packing lines and packages per invoice code."""
    return build_candidate_pools(
        Tables(spark, data_dir), Settings(same_month_only=same_month_only)
    ).summary()


def invoice_exact_match(
    spark: SparkSession, data_dir: str, *, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """For small candidate pools, find the first package subset that matches the invoice totals, if any."""
    return results.select_picks(
        results.validate(
            build_candidate_pools(Tables(spark, data_dir)),
            Settings(tolerance),
            results.EXACT,
        )
    )


def invoice_swap_match(
    spark: SparkSession, data_dir: str, *, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """For large candidate pools, return the closest-matching package subset found by swap search."""
    return results.select_picks(
        results.validate(
            build_candidate_pools(Tables(spark, data_dir)),
            Settings(tolerance),
            results.SWAP,
        )
    )


def invoice_picked_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every selected package and its packing line as an audit trail for the validation results."""
    tables = Tables(spark, data_dir)
    candidate_pools = build_candidate_pools(tables)
    return results.picked_units(
        materialize(results.validate(candidate_pools)), candidate_pools, tables.network
    )


def invoice_line_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invoice line in billing order, with the validation result for its code."""
    tables = Tables(spark, data_dir)
    return results.line_results(tables.read("invoice_lines"), verdicts_of(tables))


def invoice_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed invoice codes with their billing runs and dates, most severe first."""
    tables = Tables(spark, data_dir)
    failed_df = results.failed(verdicts_of(tables)).select(*results.VALIDATION_COLUMNS)
    return results.exceptions(tables.read("invoice_lines"), materialize(failed_df))


def invoice_error_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Sequence[float] = exceptions.ERROR_BAND_LIMITS
) -> DataFrame:
    """Bucket failed invoice codes by percentage error in weight and volume, with the affected SKUs."""
    tables = Tables(spark, data_dir)
    return exceptions.error_bands(verdicts_of(tables), cases_of(tables), limits)


def invoice_method_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice matching pass rates and mean errors, per method and overall."""
    return results.method_kpis(verdicts_of(Tables(spark, data_dir)))


def invoice_profile_match(
    spark: SparkSession,
    data_dir: str,
    *,
    monthly_tolerances: Mapping[str, float] | None = None
) -> DataFrame:
    """Compare validation results under vendor and warehouse tolerance profiles with those under the default."""
    settings = Settings(monthly_tolerances=monthly_tolerances or {})
    tables = Tables(spark, data_dir)
    return results.match_with_profiles(
        build_candidate_pools(tables), tables.read("tolerance_profiles"), settings
    )


def invoice_best_strategy(
    spark: SparkSession, data_dir: str, *, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Select the better matching strategy per invoice code: whole packing lines or individual packages."""
    return results.select_best_strategy(
        build_candidate_pools(Tables(spark, data_dir)), Settings(tolerance)
    )


def invoice_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group invoice codes that share packing lines and flag groups that bill more than was packed."""
    return coverage.overlap_groups(build_candidate_pools(Tables(spark, data_dir)))


def unbilled_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packed but uninvoiced cargo per shipment code, so that its charges can be accrued."""
    return coverage.unbilled_shipments(build_candidate_pools(Tables(spark, data_dir)))
