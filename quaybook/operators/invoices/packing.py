"""Packing line transformations: parse code segments, derive storage classes and explode lines into packages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.codes import clean_code, split_code, trailing_number
from quaybook.functions.text import contains_ignoring_case, trim
from quaybook.network import UNKNOWN, Network

UNLISTED_VENDOR = "NO_DATA"

# In priority order: if a line mentions several locations, the first matching class is used.
STORAGE_CLASSES = ("Indoor", "Outdoor", "Site", "Dangerous")


def line_segments() -> list[Column]:
    """Split the shipment code into five segments, overriding the third with `vendor_code` when it is set."""
    parts = split_code(clean_code("shipment_code"))
    segments = [F.get(parts, index) for index in range(5)]
    vendor_code = F.upper(trim("vendor_code"))
    segments[2] = F.when(~vendor_code.isin("", "NAN", "NONE"), vendor_code).otherwise(
        segments[2]
    )
    return segments


def storage_class(network: Network) -> Column:
    """Return the storage class of the location mentioned in the free-text `loc` column."""
    class_exprs = [
        F.when(contains_ignoring_case("loc", location.name), class_name)
        for class_name in STORAGE_CLASSES
        for location in network.locations
        if location.storage_class == class_name
    ]
    return F.coalesce(*class_exprs, F.lit(UNKNOWN)).alias("storage_class")


def is_measured() -> Column:
    """True if the line has both a weight and a volume."""
    return F.col("gw").isNotNull() & F.col("cbm").isNotNull()


def unit_count() -> Column:
    """Return the number of individual packages in the line, or 0 if its count, weight or volume is missing."""
    return F.when(is_measured() & (F.col("pkg") >= 1), F.col("pkg")).otherwise(0)


def with_vendor_type(
    df: DataFrame, vendor_codes: DataFrame, code_col: str
) -> DataFrame:
    """Look up the tier of the vendor code in `code_col` and add it as `vendor_type`."""
    tiers = vendor_codes.select(
        F.col("vendor_code").alias(code_col), F.col("tier").alias("vendor_type")
    )
    return df.join(tiers, code_col, "left").fillna(UNLISTED_VENDOR, ["vendor_type"])


def code_segments(
    packing_lines: DataFrame, vendor_codes: DataFrame, network: Network
) -> DataFrame:
    """Return each line's cleaned code, code segments, vendor tier and storage class."""
    segments = {
        f"seg{number}": segment
        for number, segment in enumerate(line_segments(), start=1)
    }
    parsed_lines = packing_lines.withColumns(
        {"clean_code": clean_code("shipment_code"), **segments}
    )
    return with_vendor_type(parsed_lines, vendor_codes, "seg3").select(
        "packing_id",
        "clean_code",
        *segments,
        trailing_number("seg4").alias("code_number"),
        "vendor_type",
        storage_class(network),
    )


def units(packing_lines: DataFrame) -> DataFrame:
    """Explode lines into one row per package, splitting each line's weight and volume evenly."""
    return packing_lines.filter(unit_count() > 0).select(
        "packing_id",
        F.explode(F.sequence(F.lit(1), "pkg")).alias("unit_no"),
        "shipment_code",
        (F.col("gw") / F.col("pkg")).alias("unit_gw"),
        (F.col("cbm") / F.col("pkg")).alias("unit_cbm"),
    )
