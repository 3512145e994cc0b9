"""Build the master table: one row per SKU, combining the register, stock counts and invoice verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions import ColumnOrName, prevent_inlining, quote_identifier
from quaybook.functions.numbers import FAIL, PASS, null_to_zero, sum_or_zero
from quaybook.functions.text import normalise_code, sku_of
from quaybook.network import Network
from quaybook.operators import cases
from quaybook.operators.reshape import union_all
from quaybook.operators.scale.hot_keys import (
    join_group_stats,
    find_hot_keys,
    salted_join,
)

_VERDICT_TYPES = {"match_status": "string", "err_gw": "double", "err_cbm": "double"}

# Register columns read by `_case_fields`.
_CASE_FIELD_SOURCES = (
    "shipment_code",
    "vendor",
    "pkg",
    "gw",
    "cbm",
    "sqm",
    "status_location",
)


def with_sku(df: DataFrame) -> DataFrame:
    """Add the normalised case number as `sku` and drop rows without one."""
    return df.withColumn("sku", prevent_inlining(sku_of("case_no"))).filter(
        F.col("sku").isNotNull()
    )


def deduplicate_by_sku(register: DataFrame) -> DataFrame:
    """Keep the register row with the lowest `row_id` per `sku`, adding the SKU's row count as `copies`.

    Each column is aggregated separately so that unused columns can be pruned from the scan. Since `row_id`
    is unique, all values come from the same row. Partial aggregation merges duplicates before the shuffle.
    """
    first_values = [
        F.min_by(quote_identifier(name), "row_id").alias(name)
        for name in register.columns
    ]
    return (
        with_sku(register)
        .groupBy("sku")
        .agg(F.count("*").alias("copies"), *first_values)
    )


def master_cases(
    register: DataFrame, network: Network | None = None, *, whole_rows: bool = False
) -> DataFrame:
    """Return one row per SKU with its lineage and measures, plus `flow_code` if a network is given.

    Args:
        whole_rows: set when the caller uses every column. Shuffles the columns as one struct instead of
            each with its own copy of `row_id`, but prevents column pruning. The result is the same.
    """
    flow_cols = [cases.flow_code(network)] if network else []
    if whole_rows:
        fields = F.struct("source_file", *_CASE_FIELD_SOURCES, *flow_cols).alias(
            "fields"
        )
        deduped = deduplicate_by_sku(
            register.select("row_id", "case_no", fields)
        ).select("*", "fields.*")
    else:
        deduped = deduplicate_by_sku(register.select("*", *flow_cols))
    return deduped.select(
        "sku",
        "row_id",
        "source_file",
        "copies",
        *_case_fields(),
        *(["flow_code"] if network else [])
    )


def duplicate_conflicts(register: DataFrame, network: Network) -> DataFrame:
    """Return each duplicate row with the master fields in which it differs from its SKU's first row.

    Only SKUs with duplicates are joined back. The placeholder case number is split like any other skewed key.
    """
    state = F.struct(*_case_fields(), cases.flow_code(network)).alias("state")
    rows = with_sku(register).select("sku", "row_id", "source_file", state)
    first_rows = rows.groupBy("sku").agg(
        F.min("row_id").alias("kept_row_id"),
        F.min_by("state", "row_id").alias("kept"),
        F.count("*").alias("copies"),
    )
    duplicates = join_group_stats(
        rows, first_rows.filter(F.col("copies") > 1), ["sku"]
    ).filter(F.col("row_id") != F.col("kept_row_id"))
    fields = rows.schema["state"].dataType.names
    field_diffs = [
        F.when(~F.col("state")[name].eqNullSafe(F.col("kept")[name]), name)
        for name in fields
    ]
    return duplicates.select(
        "row_id",
        "sku",
        "kept_row_id",
        "source_file",
        F.array_compact(F.array(*field_diffs)).alias("differing_fields"),
    ).withColumn("conflict", F.size("differing_fields") > 0)


def find_hot_codes(register: DataFrame) -> list:
    """Return the normalised shipment codes that are frequent enough to require a salted join."""
    return find_hot_keys(register, normalise_code("shipment_code"))


def deduplicate_verdicts(verdicts: DataFrame) -> DataFrame:
    """Keep the first-billed verdict per normalised shipment code, counting its spellings as `copies`.

    Args:
        verdicts: one row per invoice code with its `first_line_id`.
    """
    per_code = verdicts.groupBy(normalise_code("invoice_code").alias("code_norm")).agg(
        F.count("*").alias("copies"),
        *[F.min_by(name, "first_line_id").alias(name) for name in _VERDICT_TYPES]
    )
    return per_code.filter(F.col("code_norm").isNotNull())


def with_stock(master: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Add `first_seen`, `last_seen` and `stock_qty` from `stock.sku_date_ranges`; null for cases never counted."""
    return master.join(date_ranges.drop("copies"), "sku", "left")


def with_verdicts(
    master: DataFrame, verdicts: DataFrame | None, hot_codes: list
) -> DataFrame:
    """Add the invoice verdict for each case's shipment code.

    Args:
        verdicts: see `deduplicate_verdicts`; None if there are no invoices.
        hot_codes: skewed join keys to salt, as returned by `find_hot_codes`.
    """
    if verdicts is None:
        return master.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in _VERDICT_TYPES.items()}
        )
    per_code = deduplicate_verdicts(verdicts).drop("copies")
    joined = salted_join(
        master, per_code, "code_norm", "left", hot_keys=hot_codes, spread_by="sku"
    )
    return joined.select(*master.columns, *_VERDICT_TYPES)


def build(
    routed_cases: DataFrame,
    date_ranges: DataFrame,
    verdicts: DataFrame | None,
    hot_codes: list,
) -> DataFrame:
    """Build the master table from `master_cases` with flow codes. The stock and invoice joins never add rows."""
    enriched = routed_cases.drop("copies").select("*", cases.flow_description())
    return with_verdicts(with_stock(enriched, date_ranges), verdicts, hot_codes)


def repeated_keys(
    routed_cases: DataFrame, date_ranges: DataFrame, verdicts: DataFrame | None
) -> DataFrame:
    """For each input of `build`, count the source rows that duplicate an earlier row's join key."""
    sides = {"register": routed_cases, "stock": date_ranges}
    if verdicts is not None:
        sides["invoices"] = deduplicate_verdicts(verdicts)
    keyed_rows = sum_or_zero("copies")
    distinct_keys = F.count("*")
    metrics = [
        keyed_rows.alias("keyed_rows"),
        distinct_keys.alias("distinct_keys"),
        (keyed_rows - distinct_keys).alias("repeated_rows"),
    ]
    return union_all(
        *[df.agg(F.lit(side).alias("side"), *metrics) for side, df in sides.items()]
    )


def coverage_metrics(master: DataFrame) -> DataFrame:
    """Return one row with the master table's counts and its stock and invoice coverage as ratios from 0 to 1."""
    groups = master.groupBy(
        "vendor", "final_location", "flow_code", "match_status"
    ).agg(
        F.count("*").alias("cases"),
        F.count("stock_qty").alias("counted"),
        F.count("sqm").alias("measured"),
    )

    def count_cases(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("cases")))

    status = F.col("match_status")
    return groups.agg(
        sum_or_zero("cases").alias("total_records"),
        cases.distinct_flow_codes().alias("flow_codes"),
        F.count_distinct("final_location").alias("locations"),
        F.count_distinct("vendor").alias("vendor_count"),
        count_cases(status == FAIL).alias("invoice_fail_count"),
        null_to_zero(
            F.try_divide(count_cases(status == PASS), count_cases(status.isNotNull()))
        ).alias("invoice_pass_rate"),
        F.try_divide(F.sum("counted"), F.sum("cases")).alias("stock_qty_coverage"),
        F.try_divide(F.sum("measured"), F.sum("cases")).alias("sqm_coverage"),
    )


def _case_fields() -> list[ColumnOrName]:
    code_norm = normalise_code("shipment_code").alias("code_norm")
    return [code_norm, "vendor", "pkg", "gw", "cbm", "sqm", cases.final_location()]
