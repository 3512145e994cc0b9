"""Matching tolerances by vendor and warehouse, with fallbacks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.settings import DEFAULT_TOLERANCE

WILDCARD = "*"


def with_tolerances(
    df: DataFrame,
    profiles: DataFrame,
    warehouse: str,
    default: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Add `profile_id`, `gw_tol` and `cbm_tol`, looked up by `vendor_code` and the column named by `warehouse`.

    The vendor-warehouse profile takes precedence, then the vendor default, then the global default.
    Profiles are deduplicated by join key, keeping the lowest ID, so the joins never fan out.
    """
    unique_profiles = profiles.groupBy(
        "vendor_code", F.col("warehouse").alias(warehouse)
    ).agg(F.min(F.struct("profile_id", "gw_tol", "cbm_tol")).alias("_for_pair"))
    vendor_defaults = unique_profiles.filter(F.col(warehouse) == WILDCARD).select(
        "vendor_code", F.col("_for_pair").alias("_for_vendor")
    )
    global_default = (
        vendor_defaults.filter(F.col("vendor_code") == WILDCARD)
        .select("_for_vendor")
        .scalar()
    )
    with_profile = (
        df.join(unique_profiles, ["vendor_code", warehouse], "left")
        .join(vendor_defaults, "vendor_code", "left")
        .withColumn("_profile", F.coalesce("_for_pair", "_for_vendor", global_default))
    )
    return with_profile.select(
        *df.columns,
        "_profile.profile_id",
        F.coalesce("_profile.gw_tol", F.lit(default)).alias("gw_tol"),
        F.coalesce("_profile.cbm_tol", F.lit(default)).alias("cbm_tol"),
    )


def case_tolerances(
    master_cases: DataFrame, vendor_codes: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Look up each case's tolerances. A missing vendor code defaults to the vendor's first three letters."""
    code_lookup = vendor_codes.groupBy("vendor").agg(
        F.min("vendor_code").alias("vendor_code")
    )
    vendor_code = F.coalesce("vendor_code", F.upper(F.substring("vendor", 1, 3))).alias(
        "vendor_code"
    )
    with_vendor_code = master_cases.join(code_lookup, "vendor", "left").select(
        "sku", vendor_code, "final_location"
    )
    return with_tolerances(with_vendor_code, profiles, warehouse="final_location")
