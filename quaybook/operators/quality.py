"""Data quality checks: date rules, KPI thresholds, master table profiling and join key audits."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions import greatest_of
from quaybook.functions.dates import hours
from quaybook.functions.numbers import FAIL, pass_fail, percent, sum_or_zero
from quaybook.functions.text import sku_of
from quaybook.network import UNKNOWN, Network
from quaybook.operators import cases, inventory, tallies
from quaybook.operators.outliers import MEASURES
from quaybook.operators.reshape import (
    unpivot_sections,
    record,
    merge_single_rows,
    union_all,
)
from quaybook.settings import CLOSING_DATE, QUALITY_MAXIMUMS, QUALITY_MINIMUMS

# Date rule thresholds.
MAX_REVERSAL_HOURS = 24
MAX_DAYS_AHEAD = 7
MAX_DAYS_AWAITED = 30

# KPI gate thresholds.
MIN_PKG_ACCURACY_PCT = 99
MIN_LOCATION_COVERAGE_PCT = 90

TOP_LOCATIONS = 10

_FLOW_CODE_COUNT = len(cases.FLOW_DESCRIPTIONS)


def date_rules(network: Network, today: date = CLOSING_DATE) -> dict[str, Column]:
    """Map each date rule to a predicate that is true for register rows that violate it.

    The register's columns are in route order, so timestamps should not decrease from left to right.
    """
    arrivals = [location.arrival for location in network.freight_locations]
    reversals = [
        F.coalesce(*arrivals[index - 1 :: -1]) - arrivals[index]
        for index in range(1, len(arrivals))
    ]
    max_reversal = greatest_of(reversals)
    return {
        "ORDER": max_reversal > hours(0),
        "REVERSAL": max_reversal > hours(MAX_REVERSAL_HOURS),
        "FUTURE": F.to_date(cases.last_arrival(network.locations))
        > today + timedelta(MAX_DAYS_AHEAD),
        "PRE_ARRIVAL_OVERDUE": cases.is_pre_arrival()
        & (F.to_date("etd") < today - timedelta(MAX_DAYS_AWAITED)),
    }


def date_violations(
    register: DataFrame, network: Network, today: date = CLOSING_DATE
) -> DataFrame:
    """Return one row per register row and violated date rule."""
    rules = [
        is_violated.alias(rule)
        for rule, is_violated in date_rules(network, today).items()
    ]
    results = register.unpivot(["row_id", "case_no", "vendor"], rules, "rule", "broken")
    return results.filter("broken").select("row_id", "rule", "case_no", "vendor")


def kpi_gate(register: DataFrame, network: Network) -> DataFrame:
    """Evaluate the four KPI checks that a delivered register must pass."""
    flow_codes = F.col("flow_codes")
    duplicate_count = F.col("repeated_skus")
    pkg_pct = percent("with_pkg", "rows")
    location_pct = percent("with_location", "rows")
    checks = {
        "flow_coverage": (flow_codes, _FLOW_CODE_COUNT, flow_codes == _FLOW_CODE_COUNT),
        "pkg_accuracy": (
            pkg_pct,
            MIN_PKG_ACCURACY_PCT,
            pkg_pct >= MIN_PKG_ACCURACY_PCT,
        ),
        "sku_integrity": (duplicate_count, 0, duplicate_count == 0),
        "location_coverage": (
            location_pct,
            MIN_LOCATION_COVERAGE_PCT,
            location_pct >= MIN_LOCATION_COVERAGE_PCT,
        ),
    }
    results = [
        record(
            kpi=F.lit(kpi),
            measured=value.cast("double"),
            threshold=F.lit(float(limit)),
            status=pass_fail(passed),
        )
        for kpi, (value, limit, passed) in checks.items()
    ]
    passed_count = sum(
        F.when(passed, 1).otherwise(0) for _, _, passed in checks.values()
    )
    return _register_metrics(register, network).select(
        F.inline(F.array(*results)), passed_count.alias("passed_checks")
    )


def threshold_checks(
    register: DataFrame,
    network: Network,
    verdicts: DataFrame,
    limits: Mapping[str, float] | None = None,
) -> DataFrame:
    """Check ten completeness, accuracy and consistency ratios against their thresholds.

    Args:
        verdicts: one row per invoice code with its `match_status`.
        limits: overrides for the default thresholds, keyed by metric.
    """
    metrics = merge_single_rows(
        _register_metrics(register, network).select(
            F.try_divide("with_sku", "rows").alias("sku_coverage"),
            F.try_divide("with_location", "rows").alias("location_coverage"),
            (F.col("flow_codes") / _FLOW_CODE_COUNT).alias("flow_coverage"),
            F.try_divide("repeated_skus", "rows").alias("duplicate_skus"),
            F.try_divide("without_gw", "rows").alias("null_gw"),
            F.try_divide("without_cbm", "rows").alias("null_cbm"),
            F.try_divide("out_of_order", "rows").alias("flow_errors"),
            F.try_divide("reversed", "rows").alias("time_reversal"),
        ),
        verdicts.agg(_share(F.col("match_status") == FAIL).alias("invoice_fail")),
        inventory.cross_check(
            tallies.aggregate_arrivals(register, network.locations), network
        ).agg(_share(F.col("discrepancy")).alias("inventory_discrepancy")),
    )

    def check_metric(metric: str, limit: float) -> Column:
        passed = (
            F.col(metric) >= limit
            if metric in QUALITY_MINIMUMS
            else F.col(metric) <= limit
        )
        return record(
            metric=F.lit(metric),
            ratio=metric,
            threshold=F.lit(float(limit)),
            status=pass_fail(passed),
        )

    all_limits = {**QUALITY_MINIMUMS, **QUALITY_MAXIMUMS, **(limits or {})}
    return metrics.select(
        F.inline(
            F.array(
                *[check_metric(metric, limit) for metric, limit in all_limits.items()]
            )
        )
    )


def master_checks(master: DataFrame) -> DataFrame:
    """Return one row with the master table's flow code coverage, completeness and SKU uniqueness."""
    return master.agg(
        F.count("*").alias("total_records"),
        (cases.distinct_flow_codes() == _FLOW_CODE_COUNT).alias("all_flow_codes"),
        _share(F.col("pkg").isNotNull()).alias("pkg_completeness"),
        _share(F.col("final_location") != UNKNOWN).alias("location_completeness"),
        (F.count_distinct("sku") == F.count("*")).alias("skus_unique"),
    )


def master_profile(
    register: DataFrame, master_cases: DataFrame, outliers: DataFrame
) -> DataFrame:
    """Profile the master table's counts, missing values, outliers and distributions as `section`, `item` and `n`."""
    null_checks = {
        name: F.col(name).isNull() for name in ("pkg", "gw", "cbm", "sqm", "code_norm")
    }
    null_checks["location"] = F.col("final_location") == UNKNOWN
    register_rows = register.agg(F.count("*")).scalar()
    keyed_rows = F.col("keyed_rows")
    counts = master_cases.agg(
        F.count("*").alias("skus"),
        sum_or_zero("copies").alias("keyed_rows"),
        *[
            F.count_if(is_missing).alias(item)
            for item, is_missing in null_checks.items()
        ],
    ).withColumn("register_rows", register_rows)
    totals = {
        "register_rows": F.col("register_rows"),
        "unique_skus": F.col("skus"),
        "rows_without_sku": F.col("register_rows") - keyed_rows,
        "duplicate_rows": keyed_rows - F.col("skus"),
    }
    outlier_counts = outliers.agg(
        *[F.count_if(F.col("measure") == name).alias(name) for name in MEASURES]
    )
    location_counts = _distribution(master_cases, location="final_location").orderBy(
        F.desc("n"), "item"
    )
    return union_all(
        _unpivot_metrics(
            counts, totals=totals, nulls={item: F.col(item) for item in null_checks}
        ),
        _unpivot_metrics(
            outlier_counts, outliers={name: F.col(name) for name in MEASURES}
        ),
        _distribution(master_cases, flow_code="flow_code", vendor="vendor"),
        location_counts.limit(TOP_LOCATIONS),
    )


def join_key_audit(left: DataFrame, right_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report match, duplicate and row counts for a left join to each right table on the normalised `case_no`.

    The join is never executed. Rows are counted per raw key and then per SKU, and the join cardinality
    is the sum of the products of those counts. It is null if it would overflow a bigint.
    """
    tables = [left, *right_tables.values()]
    sides = range(len(tables))
    tagged = union_all(
        *[
            df.select("case_no", F.lit(side).alias("side"))
            for side, df in enumerate(tables)
        ]
    )
    row_counts = [F.col(f"rows_{side}") for side in sides]
    per_raw_key = tagged.groupBy("case_no").agg(
        *[F.count_if(F.col("side") == side).alias(f"rows_{side}") for side in sides]
    )
    per_sku = per_raw_key.groupBy(sku_of("case_no").alias("sku")).agg(
        *[F.sum(row_counts[side]).alias(f"rows_{side}") for side in sides],
        *[
            F.sum(F.when(row_counts[side] > 0, row_counts[0])).alias(
                f"as_written_{side}"
            )
            for side in sides[1:]
        ],
    )
    has_key = F.col("sku").isNotNull()

    def count_duplicates(side: int) -> Column:
        return sum_or_zero(
            F.when(has_key & (row_counts[side] > 0), row_counts[side] - 1)
        )

    def audit_join(side: int, table_name: str) -> Column:
        has_match = has_key & (row_counts[side] > 0)
        fan_out = F.when(has_match, row_counts[side]).otherwise(1)
        return record(
            right_table=F.lit(table_name),
            left_rows=sum_or_zero(row_counts[0]),
            right_rows=sum_or_zero(row_counts[side]),
            left_duplicates=count_duplicates(0),
            right_duplicates=count_duplicates(side),
            matched_rows=sum_or_zero(F.when(has_match, row_counts[0])),
            matched_as_written=sum_or_zero(
                F.when(has_key, F.col(f"as_written_{side}"))
            ),
            joined_rows=sum_or_zero(
                row_counts[0].cast("decimal(18)") * fan_out
            ).try_cast("bigint"),
        )

    audits = [audit_join(side, name) for side, name in enumerate(right_tables, start=1)]
    return per_sku.agg(F.array(*audits).alias("audits")).select(F.inline("audits"))


def _register_metrics(register: DataFrame, network: Network) -> DataFrame:
    """Return one row with the counts used by `kpi_gate` and `threshold_checks`."""
    rules = date_rules(network)
    return register.select(
        "*", sku_of("case_no").alias("sku"), cases.flow_code(network)
    ).agg(
        F.count("*").alias("rows"),
        F.count("sku").alias("with_sku"),
        (F.count("sku") - F.count_distinct("sku")).alias("repeated_skus"),
        F.count("pkg").alias("with_pkg"),
        F.count("status_location").alias("with_location"),
        F.count_if(F.col("gw").isNull()).alias("without_gw"),
        F.count_if(F.col("cbm").isNull()).alias("without_cbm"),
        cases.distinct_flow_codes().alias("flow_codes"),
        F.count_if(rules["ORDER"]).alias("out_of_order"),
        F.count_if(rules["REVERSAL"]).alias("reversed"),
    )


def _share(condition: Column) -> Column:
    return F.try_divide(F.count_if(condition), F.count("*"))


def _unpivot_metrics(metrics: DataFrame, **sections: Mapping[str, Column]) -> DataFrame:
    records = [
        record(section=F.lit(section), item=F.lit(item), n=value)
        for section, items in sections.items()
        for item, value in items.items()
    ]
    return metrics.select(F.inline(F.array(*records)))


def _distribution(df: DataFrame, **sections: str) -> DataFrame:
    return (
        unpivot_sections(df, sections)
        .groupBy("section", "item")
        .agg(F.count("*").alias("n"))
    )
