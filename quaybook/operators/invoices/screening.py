"""Data quality checks that run on invoice and packing lines before matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.text import is_not_blank
from quaybook.operators.scale.hot_keys import join_group_stats
from quaybook.settings import DEFAULT_SETTINGS, Settings

FINDING_COLUMNS = ("reasons", "repeat_of")


def screen_invoice_lines(
    lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `FINDING_COLUMNS` to each invoice line. Checks use absolute values so that credit notes can pass."""
    return _screen_lines(
        lines,
        "line_id",
        F.abs(F.col("pkgs").cast("bigint")),
        F.abs("weight_kg"),
        F.abs("cbm"),
        settings,
    )


def screen_packing_lines(
    lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `FINDING_COLUMNS` to each packing line."""
    return _screen_lines(
        lines, "packing_id", F.col("pkg"), F.col("gw"), F.col("cbm"), settings
    )


def accepted(screened: DataFrame) -> DataFrame:
    """Return the lines that passed every check, with their original schema."""
    return screened.filter(F.size("reasons") == 0).drop(*FINDING_COLUMNS)


def quarantined(screened: DataFrame) -> DataFrame:
    """Return the lines that failed any check, with all original columns and `FINDING_COLUMNS`."""
    return screened.filter(F.size("reasons") > 0)


def _screen_lines(
    lines: DataFrame,
    id_col: str,
    packages: Column,
    gw: Column,
    cbm: Column,
    settings: Settings,
) -> DataFrame:
    """Flag failed checks and duplicate lines.

    A duplicate equals an earlier line in every column except `id_col`. Only groups with duplicates are joined back.
    """
    keyed_lines = lines.withColumn("content", F.struct(*lines.drop(id_col).columns))
    group_stats = keyed_lines.groupBy("content").agg(
        F.min(id_col).alias("original"), F.count("*").alias("copies")
    )
    keyed_lines = join_group_stats(
        keyed_lines, group_stats.filter(F.col("copies") > 1), ["content"], "left"
    )
    is_duplicate = F.col("original") < F.col(id_col)
    checks = {
        "NO_CODE": is_not_blank("shipment_code"),
        "NO_PACKAGES": packages >= 1,
        "LOW_WEIGHT": gw >= settings.min_weight,
        "LOW_VOLUME": cbm >= settings.min_volume,
    }
    reasons = [
        F.when(~is_valid.eqNullSafe(True), reason)
        for reason, is_valid in checks.items()
    ]
    return keyed_lines.select(
        *lines.columns,
        F.array_compact(F.array(*reasons, F.when(is_duplicate, "REPEAT"))).alias(
            "reasons"
        ),
        F.when(is_duplicate, F.col("original")).alias("repeat_of"),
    )
