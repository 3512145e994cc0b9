"""Validate invoice codes and build reports from the results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.dates import year_month
from quaybook.functions.numbers import (
    FAIL,
    PASS,
    null_to_zero,
    pass_fail,
    percent,
    total_error,
)
from quaybook.functions.text import empty_to_null, map_lookup
from quaybook.network import Network
from quaybook.operators.invoices import packing
from quaybook.operators.invoices.pools import Pools, billing_details
from quaybook.operators.invoices.search import attempt, search
from quaybook.operators.reshape import record, union_all
from quaybook.operators.scale.hot_keys import (
    MAX_HOT_KEYS,
    find_hot_keys,
    get_group_limit,
    salted_join,
)
from quaybook.operators.scale.ordering import (
    MergeableAggregate,
    number_rows,
    with_preceding_aggregates,
)
from quaybook.operators.tolerances import with_tolerances
from quaybook.settings import DEFAULT_SETTINGS, DEFAULT_TOLERANCE, Settings

NO_CANDIDATE = "no-candidate"
EXACT = "exact-exploded"
SWAP = "robust-greedy-local-exploded"
NO_MATCH = "NO_MATCH"

VALIDATION_COLUMNS = (
    "invoice_code",
    "billed_pkgs",
    "billed_gw",
    "billed_cbm",
    "method",
    "picked_count",
    "picked_gw",
    "picked_cbm",
    "err_gw",
    "err_cbm",
    "pkg_status",
    "gw_status",
    "cbm_status",
    "match_status",
)


def validate(
    pools: Pools, settings: Settings = DEFAULT_SETTINGS, only_method: str | None = None
) -> DataFrame:
    """Return one result per invoice code with its pool totals, selected packages and `VALIDATION_COLUMNS`.

    Args:
        only_method: filter to the codes that use this matching method before searching.
    """
    codes = pools.totals.withColumn("method", _match_method(settings.exact_items))
    if only_method:
        codes = codes.filter(F.col("method") == only_method)
    tolerance = _billing_month_tolerance(
        settings.monthly_tolerances, F.lit(float(settings.tolerance))
    )
    return search(
        pools, codes, attempt("plain", tolerance, tolerance), settings=settings
    ).withColumns(
        {
            "picked_count": F.when(F.col("picked_gw").isNull(), 0).otherwise(
                F.col("billed_pkgs")
            ),
            "gw_status": pass_fail(F.abs("err_gw") <= F.col("gw_tol")),
            "cbm_status": pass_fail(F.abs("err_cbm") <= F.col("cbm_tol")),
            "match_status": _match_status(),
        }
    )


def failed(results: DataFrame) -> DataFrame:
    """Filter validation results to the codes that failed to match."""
    return results.filter(F.col("match_status") == FAIL)


def select_picks(results: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each code's `found` flag and the pool positions and totals of its selected packages."""
    all_positions = F.sequence(F.lit(1), F.col("billed_pkgs").cast("int"))
    picked = F.when(F.col("takes_all"), all_positions).otherwise(F.col("picked"))
    return results.select(
        "invoice_code",
        "found",
        picked.alias("picked"),
        "picked_gw",
        "picked_cbm",
        *extra_cols,
    )


def unproven_failures(results: DataFrame) -> DataFrame:
    """Return codes that failed the heuristic swap search but may have a match, and whether it hit the sweep limit."""
    used_swap_search = (F.col("method") == SWAP) & (
        F.col("billed_pkgs") < F.col("pool_units")
    )
    return results.filter(used_swap_search & ~F.col("found")).select(
        "invoice_code",
        "billed_pkgs",
        "pool_units",
        "err_gw",
        "err_cbm",
        "hit_sweep_limit",
    )


def picked_units(results: DataFrame, pools: Pools, network: Network) -> DataFrame:
    """Return one row per code and selected package, with its source line. Reads `results` several times.

    Only selected lines are joined: a search lists its lines, and any other selection is an entire pool.
    """
    unit_fields = F.inline(F.arrays_zip("picked_lines", "picked_unit_nos", "picked"))
    selected = results.select(
        "invoice_code",
        "full_codes",
        unit_fields.alias("packing_id", "unit_no", "pool_no"),
    )
    units = union_all(
        selected.join(pools.lines, "packing_id"),
        _explode_units(results.filter("takes_all"), pools),
    )
    return units.select(
        "invoice_code",
        "packing_id",
        "unit_no",
        "pool_no",
        (F.col("gw") / F.col("pkg")).alias("unit_gw"),
        (F.col("cbm") / F.col("pkg")).alias("unit_cbm"),
        "packing_code",
        F.col("pkg").alias("line_pkg"),
        packing.storage_class(network),
        F.array_contains("full_codes", F.col("packing_code")).alias("named_on_invoice"),
    )


def line_results(invoice_lines: DataFrame, results: DataFrame) -> DataFrame:
    """Join each invoice line to its code's validation result and number the lines in billing order."""
    result_cols = [
        "pool_pkgs",
        "pkg_status",
        "match_status",
        "method",
        "picked_count",
        "err_gw",
        "err_cbm",
    ]
    invoice_cols = ["rev_no", "shipment_code", "pkgs", "weight_kg", "cbm"]
    joined = salted_join(
        invoice_lines.select("line_id", *invoice_cols),
        results.select(F.col("invoice_code").alias("shipment_code"), *result_cols),
        "shipment_code",
        "left",
        hot_keys=find_hot_keys(invoice_lines, "shipment_code"),
        spread_by="line_id",
    )
    filled = joined.fillna(NO_MATCH, ["pkg_status", "match_status", "method"]).fillna(
        0, ["pool_pkgs", "picked_count"]
    )
    numbered = number_rows(filled, [F.asc_nulls_last("rev_no"), "line_id"], "sort_no")
    return numbered.select("line_id", "sort_no", *invoice_cols, *result_cols)


def exceptions(invoice_lines: DataFrame, results: DataFrame) -> DataFrame:
    """Return failed codes ranked by descending total error, with their last billing date and billing runs."""
    rev_list = F.array_join(F.col("billing_runs").cast("array<string>"), ", ")
    failures = failed(results).join(billing_details(invoice_lines), "invoice_code")
    report = failures.select(
        "invoice_code",
        "method",
        "pkg_status",
        "err_gw",
        "err_cbm",
        total_error().alias("total_error"),
        "operation_date",
        F.coalesce(empty_to_null(rev_list), F.lit("N/A")).alias("rev_list"),
        F.size("billing_runs").cast("bigint").alias("rev_count"),
    )
    order_by = [
        F.desc("total_error"),
        F.asc_nulls_last("operation_date"),
        "invoice_code",
    ]
    return number_rows(report, order_by, "sort_no").select(
        "invoice_code", "sort_no", *report.columns[1:]
    )


def method_kpis(results: DataFrame) -> DataFrame:
    """Compute pass rates and mean absolute errors per matching method, plus an 'ALL' rollup row."""
    passed_count = F.count_if(F.col("match_status") == PASS)
    kpis = results.rollup("method").agg(
        F.count("*").alias("codes"),
        passed_count.alias("passed"),
        (F.count("*") - passed_count).alias("failed"),
        percent(passed_count, F.count("*")).alias("pass_pct"),
        F.avg(F.abs(null_to_zero("err_gw"))).alias("avg_err_gw"),
        F.avg(F.abs(null_to_zero("err_cbm"))).alias("avg_err_cbm"),
    )
    return kpis.fillna("ALL", ["method"])


def match_with_profiles(
    pools: Pools, profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each code's match status under the default tolerance and its vendor and warehouse profile.

    Tolerances also affect the search itself, so codes with non-default tolerances are searched twice.
    """
    warehouses = billing_details(pools.invoice_lines).select(
        "invoice_code", "warehouse"
    )
    codes = with_tolerances(
        pools.totals.join(warehouses, "invoice_code"), profiles, warehouse="warehouse"
    )
    codes = codes.withColumns(
        {
            f"own_{name}": _billing_month_tolerance(
                settings.monthly_tolerances, F.col(name)
            )
            for name in ("gw_tol", "cbm_tol")
        }
    ).drop("gw_tol", "cbm_tol")
    default_tol = F.lit(DEFAULT_TOLERANCE)
    gw_tol = F.col("own_gw_tol")
    cbm_tol = F.col("own_cbm_tol")
    results = search(
        pools,
        codes,
        attempt("default", default_tol, default_tol),
        F.when(
            (gw_tol != default_tol) | (cbm_tol != default_tol),
            attempt("profile", gw_tol, cbm_tol),
        ),
        settings=settings,
    )

    def attempt_status(name: str) -> Column:
        return F.max(F.when(F.col("attempt") == name, _match_status()))

    profile_status = F.coalesce(attempt_status("profile"), attempt_status("default"))
    return results.groupBy(
        "invoice_code",
        "vendor_code",
        "warehouse",
        gw_tol.alias("gw_tol"),
        cbm_tol.alias("cbm_tol"),
    ).agg(
        attempt_status("default").alias("default_status"),
        profile_status.alias("profile_status"),
        (profile_status != attempt_status("default")).alias("changed"),
    )


def select_best_strategy(
    pools: Pools, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each code at line and package level, preferring an exact-search match, then the lowest error."""
    tolerance = F.lit(float(settings.tolerance))
    attempts = attempt("LINE", tolerance, tolerance, whole_lines=True), attempt(
        "UNIT", tolerance, tolerance
    )
    results = search(pools, pools.totals, *attempts, settings=settings)
    is_exact = F.col("item_count") <= settings.exact_items
    candidate = record(
        preference=F.when(is_exact, -1.0).otherwise(total_error()),
        match_level="attempt",
        search_kind=F.when(is_exact, "exact").otherwise("swap"),
        total_error=total_error(),
    )
    best_matches = results.groupBy("invoice_code").agg(
        F.bool_or("found").alias("found"),
        F.min(F.when(F.col("found"), candidate)).alias("fit"),
    )
    return best_matches.select(
        "invoice_code", "found", "fit.match_level", "fit.search_kind", "fit.total_error"
    )


def _explode_units(codes: DataFrame, pools: Pools) -> DataFrame:
    """Explode each code's pool into one row per package, adding `unit_no` and `pool_no`."""
    hot_codes = codes.filter(F.col("pool_lines") >= get_group_limit(codes.sparkSession))
    hot_code_rows = (
        hot_codes.orderBy(F.desc("pool_lines"))
        .select("invoice_code")
        .take(MAX_HOT_KEYS)
    )
    lines = pools.members(codes).filter(packing.unit_count() > 0)
    lines_with_offsets = with_preceding_aggregates(
        lines.select("invoice_code", "full_codes", *pools.lines.columns),
        "invoice_code",
        ["packing_id"],
        {"units_before": MergeableAggregate(F.sum, F.col("pkg"))},
        hot_keys=[row.invoice_code for row in hot_code_rows],
    )
    units = lines_with_offsets.withColumn(
        "unit_no", F.explode(F.sequence(F.lit(1), "pkg"))
    )
    return units.withColumn(
        "pool_no", (null_to_zero("units_before") + F.col("unit_no")).cast("int")
    )


def _match_method(exact_items: int) -> Column:
    nothing_to_match = (F.col("pool_units") == 0) | (F.col("billed_pkgs") < 1)
    return (
        F.when(nothing_to_match, NO_CANDIDATE)
        .when(F.col("pool_units") <= exact_items, EXACT)
        .otherwise(SWAP)
    )


def _match_status() -> Column:
    return pass_fail(F.col("found") & (F.col("pkg_status") == PASS))


def _billing_month_tolerance(
    monthly_tolerances: Mapping[str, float], default: Column
) -> Column:
    return F.coalesce(
        map_lookup(year_month("billing_month"), monthly_tolerances, "double"), default
    )
