"""Map failed invoice codes to the cases they affect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.codes import quoted_short_codes, short_code_of
from quaybook.functions.numbers import null_to_zero, percent, round_measure, sum_or_zero
from quaybook.functions.text import normalise_code, sku_of
from quaybook.operators import master
from quaybook.operators.invoices.results import failed
from quaybook.operators.reports import with_share
from quaybook.operators.reshape import explode_records, record, union_all
from quaybook.operators.scale.hot_keys import find_hot_keys, salted_join
from quaybook.operators.scale.ordering import top_rows
from quaybook.settings import SettingsError
from quaybook.sources.scratch import materialize

MAPPED = "Mapped"
UNMAPPED = "Unmapped"

# Error thresholds above which severity is (medium, high), in kg for gw and cubic metres for cbm.
SEVERITY_LIMITS = {"gw": (10, 100), "cbm": (0.1, 1)}

ERROR_SUMS = ("abs_err_gw", "abs_err_cbm")

# Error bands and their inclusive upper bounds, as a percentage of the billed value. The last band is unbounded.
ERROR_BANDS = ("LOW", "MEDIUM", "HIGH", "VERY_HIGH", "OVER_LIMIT")
ERROR_BAND_LIMITS = (5, 10, 20, 50)


def map_to_skus(verdicts: DataFrame, cases: DataFrame, hot_codes: list) -> DataFrame:
    """Left-join failed codes to SKUs on shipment code; an unmatched code appears once with a null SKU.

    Args:
        cases: cases from the master table.
        hot_codes: skewed shipment codes, as returned by `master.find_hot_codes`.
    """
    joined = _join_failed_codes_to_skus(
        verdicts, cases.select("sku", "code_norm"), hot_codes
    )
    status = (
        F.when(F.col("sku").isNull(), UNMAPPED)
        .otherwise(MAPPED)
        .alias("mapping_status")
    )
    return joined.select(
        "invoice_code", "sku", "code_norm", status, "method", "err_gw", "err_cbm"
    )


def map_to_skus_by_short_code(verdicts: DataFrame, register: DataFrame) -> DataFrame:
    """Join digit-only failed codes to the SKUs whose case number contains the same short code."""
    failed_short_codes = failed(verdicts).select(
        "invoice_code",
        F.explode(quoted_short_codes("invoice_code")).alias("short_code"),
        "err_gw",
        "err_cbm",
    )
    keyed_cases = master.master_cases(register).withColumn(
        "short_code", short_code_of("sku")
    )
    hot_codes = find_hot_keys(register, short_code_of(sku_of("case_no")))
    matches = salted_join(
        keyed_cases,
        failed_short_codes,
        "short_code",
        "inner",
        hot_keys=hot_codes,
        spread_by="sku",
    )
    return matches.select(
        "invoice_code",
        "sku",
        "short_code",
        "vendor",
        "final_location",
        "err_gw",
        "err_cbm",
    )


def summarise_by_sku(verdicts: DataFrame, register: DataFrame) -> DataFrame:
    """Return the failed codes, `ERROR_SUMS`, maximum errors and their severity for each affected SKU.

    SKUs with the same shipment code share the same exceptions, so these are aggregated by code before the join.
    """

    def classify_severity(measure: str) -> Column:
        max_error, (medium, high) = (
            F.col(f"worst_err_{measure}"),
            SEVERITY_LIMITS[measure],
        )
        return (
            F.when(max_error > high, "HIGH")
            .when(max_error > medium, "MEDIUM")
            .otherwise("LOW")
        )

    code_stats = (
        _failed_codes(verdicts)
        .groupBy("code_norm")
        .agg(
            F.count("*").alias("exception_count"),
            F.array_join(F.sort_array(F.collect_list("invoice_code")), ", ").alias(
                "invoice_codes"
            ),
            F.max(F.abs(null_to_zero("err_gw"))).alias("worst_err_gw"),
            F.max(F.abs(null_to_zero("err_cbm"))).alias("worst_err_cbm"),
            *_error_sums(),
        )
        .withColumns(
            {
                f"{measure}_severity": classify_severity(measure)
                for measure in SEVERITY_LIMITS
            }
        )
    )
    cases = master.master_cases(register).select(
        "sku", "code_norm", "vendor", "final_location"
    )
    affected = salted_join(
        cases,
        code_stats,
        "code_norm",
        "inner",
        hot_keys=master.find_hot_codes(register),
        spread_by="sku",
    )
    return affected.select(*cases.columns, *code_stats.columns[1:])


def error_bands(
    verdicts: DataFrame, cases: DataFrame, limits: Sequence[float] = ERROR_BAND_LIMITS
) -> DataFrame:
    """Aggregate failed codes, errors and SKU exceptions by measure and percentage error band.

    SKUs are counted per shipment code before the join to avoid fanning out to one row per code and SKU.
    """
    if len(limits) != len(ERROR_BANDS) - 1 or list(limits) != sorted(limits):
        raise SettingsError(
            f"the error bands need {len(ERROR_BANDS) - 1} ascending limits"
        )

    def classify_error(measure: str) -> Column:
        error = F.abs(f"err_{measure}")
        error_pct = round_measure(percent(error, F.abs(f"billed_{measure}")))
        band_exprs = [
            F.when(error_pct <= limit, name)
            for limit, name in zip(limits, ERROR_BANDS, strict=False)
        ]
        band = F.coalesce(
            F.when(error_pct.isNull(), "UNRATED"), *band_exprs, F.lit(ERROR_BANDS[-1])
        )
        return record(measure=F.lit(measure), band=band, error=error)

    sku_counts = cases.groupBy("code_norm").agg(F.count("*").alias("skus"))
    codes = (
        failed(verdicts)
        .withColumn("code_norm", normalise_code("invoice_code"))
        .join(sku_counts, "code_norm", "left")
    )
    has_large_gw_error = F.abs("err_gw") > SEVERITY_LIMITS["gw"][0]
    return (
        explode_records(
            codes, ["skus", "err_gw"], [classify_error("gw"), classify_error("cbm")]
        )
        .groupBy("measure", "band")
        .agg(
            F.count("*").alias("codes"),
            round_measure(sum_or_zero("error")).alias("error_sum"),
            sum_or_zero("skus").alias("sku_exceptions"),
            sum_or_zero(F.when(has_large_gw_error, F.col("skus"))).alias(
                "high_gw_exceptions"
            ),
        )
    )


def mean_errors(sku_summary: DataFrame) -> DataFrame:
    """Aggregate `summarise_by_sku` output into a single row with the exception count and mean absolute errors."""
    return sku_summary.agg(*_count_and_means())


def mapping_summary(sku_mappings: DataFrame) -> DataFrame:
    """Return the count and share of mapped and unmapped `map_to_skus` rows."""
    return with_share(
        _count_exceptions_by(sku_mappings, "mapping_status"), of="exceptions"
    )


def count_by_method(sku_mappings: DataFrame) -> DataFrame:
    """Count the `map_to_skus` rows by matching method."""
    return _count_exceptions_by(sku_mappings, "method")


def most_affected_skus(sku_mappings: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` SKUs by exception count."""
    counts = _count_exceptions_by(sku_mappings.filter(F.col("sku").isNotNull()), "sku")
    return top_rows(counts, [F.desc("exceptions"), "sku"], limit, "rank_no").select(
        "rank_no", *counts.columns
    )


def summarise_exceptions(sku_mappings: DataFrame) -> DataFrame:
    """Aggregate `map_to_skus` output into a single row with the exception count, mean errors and per-SKU stats."""
    totals = sku_mappings.groupBy("sku").agg(
        F.count("*").alias("exception_count"), *_error_sums()
    )
    mapped_count = F.when(F.col("sku").isNotNull(), F.col("exception_count"))
    return totals.agg(
        *_count_and_means(),
        F.count("sku").alias("affected_skus"),
        F.max(mapped_count).alias("max_per_sku"),
        F.avg(mapped_count).alias("mean_per_sku"),
    )


def _error_sums() -> list[Column]:
    return [
        sum_or_zero(F.abs(name.removeprefix("abs_"))).alias(name) for name in ERROR_SUMS
    ]


def _count_and_means() -> list[Column]:
    count = sum_or_zero("exception_count")
    return [
        count.alias("exceptions"),
        *[
            F.try_divide(F.sum(name), count).alias(f"mean_{name}")
            for name in ERROR_SUMS
        ],
    ]


def _failed_codes(verdicts: DataFrame) -> DataFrame:
    code_norm = normalise_code("invoice_code").alias("code_norm")
    return failed(verdicts).select(
        "invoice_code", code_norm, "method", "err_gw", "err_cbm"
    )


def _join_failed_codes_to_skus(
    verdicts: DataFrame, cases: DataFrame, hot_codes: list
) -> DataFrame:
    """Left-join failed codes to SKUs on shipment code.

    The nullable side of an outer join cannot be split by salting. When there are hot keys, use a salted
    inner join instead, then add the unmatched codes with an anti join against the distinct shipment codes.
    """
    codes = _failed_codes(verdicts)
    if not hot_codes:
        return codes.join(cases, "code_norm", "left")
    codes = materialize(codes)
    cases = materialize(cases)
    mapped = salted_join(
        cases, codes, "code_norm", "inner", hot_keys=hot_codes, spread_by="sku"
    )
    return union_all(
        mapped,
        codes.join(cases.select("code_norm").distinct(), "code_norm", "left_anti"),
    )


def _count_exceptions_by(sku_mappings: DataFrame, key: str) -> DataFrame:
    return sku_mappings.groupBy(key).agg(F.count("*").alias("exceptions"))
