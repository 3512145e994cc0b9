"""Approximate distinct counts and quantiles using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.dates import month_start, full_days_between, year_month
from quaybook.functions.text import map_lookup, sku_of
from quaybook.network import Network
from quaybook.operators import cases, stock

# 2^15 HyperLogLog buckets give a standard error of 0.6%.
_LOG_BUCKETS = 15

# Gives a relative rank error of 0.1%.
_QUANTILE_ACCURACY = 1000
_DWELL_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# Grouping set names for the cube over location and month, keyed by grouping ID.
_GRAIN_BY_GROUPING_ID = {0: "loc_month", 1: "loc", 2: "month", 3: "total"}


def stock_sketches(stock_rows: DataFrame) -> DataFrame:
    """Count inbound stock entries and build a HyperLogLog sketch of their SKUs per warehouse and month."""
    inbound = stock.entries(stock_rows).filter(
        (F.col("direction") == stock.IN) & F.col("seen_on").isNotNull()
    )
    sketches = inbound.groupBy(
        F.lower("loc").alias("loc"), month_start("seen_on").alias("month")
    ).agg(
        F.count("*").alias("entries"),
        F.hll_sketch_agg(sku_of("case_no"), _LOG_BUCKETS).alias("sku_sketch"),
    )
    return sketches.select(
        "loc", year_month("month").alias("year_month"), "entries", "sku_sketch"
    )


def distinct_stocked_skus(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct SKUs per warehouse and month, per warehouse, per month and overall."""
    merged = sketches.cube("loc", "year_month").agg(
        map_lookup(F.grouping_id(), _GRAIN_BY_GROUPING_ID).alias("grain"),
        F.sum("entries").alias("entries"),
        F.hll_sketch_estimate(F.hll_union_agg("sku_sketch")).alias("approx_skus"),
    )
    return merged.select("grain", "loc", "year_month", "entries", "approx_skus")


def dwell_quantiles(register: DataFrame, network: Network) -> DataFrame:
    """Estimate dwell time percentiles in full days per warehouse and vendor, over completed visits only."""
    completed_visits = cases.visits(register, network.locations, "vendor").filter(
        F.col("loc").isin(network.warehouse_names) & F.col("left_at").isNotNull()
    )
    dwell_times = completed_visits.select(
        F.col("loc").alias("warehouse"),
        "vendor",
        full_days_between("arrived_at", "left_at").alias("days"),
    )
    quantiles = F.percentile_approx(
        "days", list(_DWELL_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return dwell_times.groupBy("warehouse", "vendor").agg(
        F.count("*").alias("stays"),
        *[quantiles[index].alias(name) for index, name in enumerate(_DWELL_QUANTILES)],
        F.max("days").alias("max_days"),
    )
