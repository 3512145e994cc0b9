"""Warehouse stock workbook operators: case observations, on-hand status and changes between snapshots."""

import json
from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quaybook.functions import prevent_inlining
from quaybook.functions.dates import parse_date, year_month
from quaybook.functions.numbers import band, null_to_zero, sum_or_zero
from quaybook.functions.text import is_missing_cell, sku_of, trim
from quaybook.network import Network
from quaybook.operators.reports import with_share
from quaybook.operators.reshape import unpivot_sections, record
from quaybook.sources.scratch import materialize

IN = "IN"
OUT = "OUT"
OUT_BY_SHEET = "OUT (by OUTsheet)"
OUT_BY_ABSENCE = "OUT (absent in latest snapshot)"

# Workbook sheet names.
COUNT_SHEET_PREFIX = "On hand "
MANUAL_SHEET = "SKU summary"
ANALYSIS_SHEETS = ("Date trend", "Monthly analysis")
LEGACY_SUMMARY_SHEET = "Onhand_Summary"
EXPECTED_SHEETS = (MANUAL_SHEET, *ANALYSIS_SHEETS)
MIN_EXPECTED_SHEETS = 2

# Session config key for a JSON list of additional sheets that contain metrics rather than cases.
EXTRA_ANALYSIS_SHEETS_CONF = "spark.quaybook.analysisSheets"

# Year assumed when a date string has none.
DEFAULT_YEAR = 2024

# Ageing bucket boundaries, in days in storage. Each value starts a new bucket.
AGE_LIMITS = (30, 90, 180, 365)

ENTRY_KEY = ("case_no", "direction", "seen_on", "loc")


def seen_on() -> Column:
    """Parse a stock row's date, or return null if invalid. The text is trimmed only if the first parse fails."""
    parse_attempts = [
        parse_date(text, DEFAULT_YEAR) for text in ("date_text", trim("date_text"))
    ]
    return prevent_inlining(F.coalesce(*parse_attempts)).alias("seen_on")


def get_snapshot_rows(stock_rows: DataFrame) -> DataFrame:
    """Return the periodic stock snapshot rows with a `sku` column, which is null if the case number is missing."""
    snapshots = stock_rows.filter(F.col("sheet_name").startswith(COUNT_SHEET_PREFIX))
    return snapshots.withColumn("sku", prevent_inlining(sku_of("case_no"))).replace(
        "NAN", None, "sku"
    )


def sightings(stock_rows: DataFrame) -> DataFrame:
    """Return cleaned IN and OUT case observations, including duplicates. Supports streaming input."""
    sheet = F.col("sheet_name")
    is_outbound = F.when(
        sheet == MANUAL_SHEET, F.col("status").contains(OUT)
    ).otherwise(F.lower(sheet).contains("out") | F.lower(sheet).contains("dispatch"))
    return _case_rows(stock_rows).select(
        "stock_row_id",
        "case_no",
        prevent_inlining(F.when(is_outbound, OUT).otherwise(IN)).alias("direction"),
        seen_on(),
        F.coalesce(trim("loc"), F.lit("")).alias("loc"),
        "sheet_name",
        "qty",
    )


def in_stock_observations(stock_rows: DataFrame) -> DataFrame:
    """Return the observations with direction IN."""
    return sightings(stock_rows).filter(F.col("direction") == IN)


def entries(stock_rows: DataFrame) -> DataFrame:
    """Deduplicate observations by case, direction, date and location, keeping the first row."""
    deduplicated = (
        sightings(stock_rows)
        .groupBy(*ENTRY_KEY)
        .agg(
            F.min("stock_row_id").alias("stock_row_id"),
            F.min_by("sheet_name", "stock_row_id").alias("sheet_name"),
            F.min_by("qty", "stock_row_id").alias("qty"),
        )
    )
    return deduplicated.select("stock_row_id", *ENTRY_KEY, "sheet_name", "qty")


def aggregate_by_location(observations: DataFrame) -> DataFrame:
    """Aggregate by case, direction and location, keeping the distinct `days` and the first row of the latest day.

    This replaces `entries` with a single aggregation that returns far fewer rows. The size of `days` is
    bounded by the date range, regardless of how many rows a case has.
    """
    with_sort_key = observations.withColumn(
        "recency", _day_number_sort_key("seen_on", F.bitwise_not("stock_row_id"))
    )
    return with_sort_key.groupBy("case_no", "direction", "loc").agg(
        F.count("*").alias("copies"),
        F.collect_set("seen_on").alias("days"),
        F.bool_or(F.col("seen_on").isNull()).alias("has_undated"),
        F.min("seen_on").alias("first_day"),
        F.max("seen_on").alias("last_day"),
        F.max_by("stock_row_id", "recency").alias("last_row_id"),
        F.max_by("qty", "recency").alias("last_qty"),
    )


def with_latest_date(reduced: DataFrame) -> DataFrame:
    """Add `latest_date`, the global max of `last_seen`. Materializes the input so the workbook is cleaned only once."""
    materialized = materialize(reduced)
    return materialized.withColumn(
        "latest_date", materialized.agg(F.max("last_seen")).scalar()
    )


def onhand_status(latest_date: Column) -> Column:
    """Derive a case's status: OUT if it is on an outbound sheet or absent from the latest snapshot, otherwise IN."""
    is_absent = F.col("last_seen") < latest_date
    return (
        F.when(F.col("has_left"), OUT_BY_SHEET)
        .when(is_absent, OUT_BY_ABSENCE)
        .otherwise(IN)
        .alias("status")
    )


def onhand_summary(stock_rows: DataFrame, by_sku: bool = False) -> DataFrame:
    """Return one row per case number with its observation dates, last location and on-hand status.

    Args:
        by_sku: group by SKU, merging all spelling variants of a case number.
    """
    observations = (
        sightings(stock_rows).withColumn("case_no", sku_of("case_no"))
        if by_sku
        else sightings(stock_rows)
    )
    is_in_stock = F.col("direction") == IN

    def format_dates(direction_filter: Column) -> Column:
        days = F.flatten(F.collect_list(F.when(direction_filter, F.col("days"))))
        return F.array_join(F.sort_array(days).cast("array<string>"), ", ")

    # A case's locations are in different partitions, so partial aggregation before the shuffle would only widen rows.
    # Derive the first and last day from `days` after repartitioning to keep them out of both shuffles.
    per_case = (
        aggregate_by_location(observations)
        .repartition("case_no")
        .withColumns(
            {"first_day": F.array_min("days"), "last_day": F.array_max("days")}
        )
        .groupBy("case_no")
        .agg(
            sum_or_zero(
                F.when(is_in_stock, F.size("days") + F.col("has_undated").cast("int"))
            ).alias("in_count"),
            F.min(F.when(is_in_stock, F.col("first_day"))).alias("first_in"),
            F.max(F.when(is_in_stock, F.col("last_day"))).alias("last_seen"),
            F.max(F.when(is_in_stock, F.struct("last_day", "last_row_id", "loc")))[
                "loc"
            ].alias("last_location"),
            F.bool_or(~is_in_stock).alias("has_left"),
            format_dates(is_in_stock).alias("all_in_dates"),
            format_dates(~is_in_stock).alias("out_dates"),
        )
        .transform(with_latest_date)
        .select("*", onhand_status(F.col("latest_date")))
    )
    absence_note = F.concat(
        F.lit("LastSeen: "), "last_seen", F.lit(" ; GlobalLatest: "), "latest_date"
    )
    note = (
        F.when(
            F.col("status") == OUT_BY_SHEET, F.concat(F.lit("OutDates: "), "out_dates")
        )
        .when(F.col("status") == OUT_BY_ABSENCE, absence_note)
        .otherwise("")
    )
    return per_case.withColumn("note", note).select(
        "case_no",
        "in_count",
        "first_in",
        "last_seen",
        "all_in_dates",
        "last_location",
        "status",
        "note",
    )


def status_counts(summary: DataFrame) -> DataFrame:
    """Count cases by on-hand status."""
    return summary.groupBy("status").agg(F.count("*").alias("cases"))


def analysis_rows(stock_rows: DataFrame) -> DataFrame:
    """Return the rows of the analysis sheets, which contain stock metrics rather than cases."""
    return stock_rows.filter(F.col("sheet_name").isin(_get_analysis_sheets(stock_rows)))


def timeline(summary: DataFrame) -> DataFrame:
    """Count on-hand summary rows overall and by first-seen month, last-seen month, location and status."""
    sections = {
        "total": F.lit("all"),
        "first_in": year_month("first_in"),
        "last_seen": year_month("last_seen"),
        "location": "last_location",
        "status": "status",
    }
    with_date_range = summary.withColumns(
        {"earliest": F.col("first_in"), "latest": F.col("last_seen")}
    )
    return (
        unpivot_sections(with_date_range, sections, keep=["earliest", "latest"])
        .filter(F.col("item").isNotNull())
        .groupBy("section", "item")
        .agg(
            F.count("*").alias("cases"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
    )


def ageing(summary: DataFrame) -> DataFrame:
    """Count in-stock cases by location and ageing bucket, based on days since they were first seen."""
    age_days = F.datediff("last_seen", "first_in")
    buckets = (
        summary.filter((F.col("status") == IN) & age_days.isNotNull())
        .groupBy(
            F.lower("last_location").alias("loc"),
            band(age_days, AGE_LIMITS, (0, *AGE_LIMITS)).alias("from_days"),
        )
        .agg(F.count("*").alias("cases"), F.max(age_days).alias("longest_days"))
    )
    return with_share(buckets, "loc")


def sku_date_ranges(location_aggregates: DataFrame) -> DataFrame:
    """Return each SKU's in-stock row count (`copies`), first and last dates, and latest quantity.

    Args:
        location_aggregates: the output of `aggregate_by_location`.
    """
    return _group_in_stock_by_sku(location_aggregates).agg(
        F.sum("copies").alias("copies"),
        F.min("first_day").alias("first_seen"),
        F.max("last_day").alias("last_seen"),
        F.max_by(
            "last_qty", _day_number_sort_key("last_day", F.col("last_row_id"))
        ).alias("stock_qty"),
    )


def latest_observations(location_aggregates: DataFrame) -> DataFrame:
    """Return each SKU's last in-stock date and lowercase location from the dated rows of `aggregate_by_location`."""
    return _group_in_stock_by_sku(
        location_aggregates.filter(F.col("last_day").isNotNull())
    ).agg(
        F.max("last_day").alias("last_seen"),
        F.lower(F.max_by("loc", F.struct("last_day", "last_row_id"))).alias(
            "last_location"
        ),
    )


def sheet_profile(stock_rows: DataFrame) -> DataFrame:
    """Profile each sheet's row count, missing values and date range, and flag whether enough expected sheets exist."""
    sheet_stats = (
        stock_rows.select("sheet_name", trim("case_no").alias("case_no"), seen_on())
        .withColumn("case_no", F.when(~is_missing_cell("case_no"), F.col("case_no")))
        .groupBy("sheet_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("case_no").isNull()).alias("rows_without_case"),
            F.count_distinct("case_no").alias("distinct_cases"),
            F.count_if(F.col("seen_on").isNull()).alias("undated_rows"),
            F.min("seen_on").alias("first_date"),
            F.max("seen_on").alias("last_date"),
        )
    )
    expected_sheets_found = F.count_if(F.col("sheet_name").isin(*EXPECTED_SHEETS)).over(
        Window.partitionBy()
    )
    return sheet_stats.withColumn(
        "workbook_valid", expected_sheets_found >= MIN_EXPECTED_SHEETS
    )


def snapshot_changes(stock_rows: DataFrame) -> DataFrame:
    """Count the SKUs that appeared, disappeared or reappeared in each snapshot relative to the previous one.

    Each SKU is aggregated to the list of snapshots containing it, so the placeholder case number causes
    no skew. Subsequent steps operate on one row per snapshot pair.
    """
    per_sku = (
        get_snapshot_rows(stock_rows)
        .groupBy("sku")
        .agg(F.sort_array(F.collect_set("sheet_name")).alias("sheets"))
    )
    snapshot_pairs = (
        per_sku.select("*", F.posexplode("sheets").alias("index", "sheet_name"))
        .groupBy("sheet_name", F.get("sheets", F.col("index") - 1).alias("last_sheet"))
        .agg(F.count("sku").alias("skus"))
    )
    per_snapshot = snapshot_pairs.groupBy("sheet_name").agg(
        F.sum("skus").alias("cases"),
        sum_or_zero(F.when(F.col("last_sheet").isNotNull(), F.col("skus"))).alias(
            "seen_before"
        ),
        F.max(record(sheet="last_sheet", skus="skus")).alias("nearest_origin"),
    )
    snapshot_window = Window.orderBy("sheet_name")
    is_from_previous = F.col("nearest_origin.sheet") == F.lag("sheet_name").over(
        snapshot_window
    )
    retained_count = null_to_zero(
        F.when(is_from_previous, F.col("nearest_origin.skus"))
    )
    return per_snapshot.select(
        "sheet_name",
        "cases",
        (F.col("cases") - retained_count).alias("appeared"),
        (F.col("seen_before") - retained_count).alias("returned"),
        (F.lag("cases", default=0).over(snapshot_window) - retained_count).alias(
            "vanished"
        ),
    )


def reconcile_with_register(
    stock_rows: DataFrame, master_cases: DataFrame, network: Network
) -> DataFrame:
    """Reconcile the SKUs in the latest snapshot with those the register locates in a warehouse."""
    latest_snapshot = (
        in_stock_observations(stock_rows)
        .groupBy("case_no", "loc")
        .agg(F.max("seen_on").alias("last_seen"))
        .transform(with_latest_date)
        .filter(F.col("last_seen") == F.col("latest_date"))
        .groupBy(sku_of("case_no").alias("sku"))
        .agg(F.sort_array(F.collect_set(F.lower("loc"))).alias("counted_locs"))
    )
    register_locations = master_cases.select(
        "sku", F.col("final_location").alias("register_loc")
    )
    is_counted = F.col("counted_locs").isNotNull()
    is_expected = F.col("register_loc").isin(network.warehouse_names)
    finding = (
        F.when(~is_counted, "NOT_COUNTED")
        .when(F.col("register_loc").isNull(), "NOT_REGISTERED")
        .when(~is_expected, "NOT_EXPECTED")
        .when(F.array_contains("counted_locs", F.col("register_loc")), "MATCH")
        .otherwise("WRONG_WAREHOUSE")
    )
    return (
        register_locations.join(latest_snapshot, "sku", "full")
        .filter(is_counted | is_expected)
        .withColumns(
            {"counted_locs": F.coalesce("counted_locs", F.array()), "finding": finding}
        )
    )


def _case_rows(stock_rows: DataFrame) -> DataFrame:
    """Trim `case_no` and drop rows that have no case number or come from summary or analysis sheets."""
    detail_rows = stock_rows.filter(
        ~F.col("sheet_name").isin(
            LEGACY_SUMMARY_SHEET, *_get_analysis_sheets(stock_rows)
        )
    )
    return detail_rows.withColumn("case_no", prevent_inlining(trim("case_no"))).filter(
        ~is_missing_cell("case_no")
    )


def _get_analysis_sheets(stock_rows: DataFrame) -> list[str]:
    return [
        *ANALYSIS_SHEETS,
        *json.loads(stock_rows.sparkSession.conf.get(EXTRA_ANALYSIS_SHEETS_CONF, "[]")),
    ]


def _group_in_stock_by_sku(location_aggregates: DataFrame) -> GroupedData:
    return location_aggregates.filter(F.col("direction") == IN).groupBy(
        sku_of("case_no").alias("sku")
    )


def _day_number_sort_key(day: str, tiebreaker: Column) -> Column:
    """Build a decimal key that sorts like a struct of the date (nulls first) and a 64-bit tiebreaker.

    A fixed-width key lets Spark use hash aggregation, whereas a struct would force sort-based aggregation.
    """
    return (
        F.coalesce(F.unix_date(day), F.lit(-(2**31))) * F.lit(Decimal(2**64))
        + tiebreaker
    )
