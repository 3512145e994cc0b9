"""Detect weight and volume outliers per vendor and location.

Uses the modified z-score of Iglewicz and Hoaglin, based on the median and the median absolute
deviation (MAD), so that a few values off by a factor of 1000 do not mask each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.operators.scale.hot_keys import join_group_stats
from quaybook.operators.scale.medians import exact_medians
from quaybook.sources.scratch import materialize, materialize_with_metric

MEASURES = ("gw", "cbm")
Z_LIMIT = 3.5

# The MAD of a standard normal distribution.
NORMAL_MAD = 0.6745

_GROUP = ["measure", "vendor", "final_location"]

# Gives a relative rank error of 0.1%.
_SKETCH_ACCURACY = 1000


def measure_outliers(master_cases: DataFrame, z_limit: float = Z_LIMIT) -> DataFrame:
    """Return weights and volumes whose absolute modified z-score exceeds `z_limit`, using exact medians."""
    max_count_per_measure = F.greatest(
        *[F.count_if(F.col("measure") == name) for name in MEASURES]
    )
    values, value_count = materialize_with_metric(
        _unpivot_measures(master_cases, "sku"), max_count_per_measure
    )
    medians = exact_medians(values, _GROUP, F.col("measured"), value_count)
    with_median = join_group_stats(
        values, medians.withColumnRenamed("median", "group_median"), _GROUP
    )
    deviation = F.col("measured") - F.col("group_median")
    mads = exact_medians(with_median, _GROUP, F.abs(deviation), value_count)
    scored = join_group_stats(
        with_median, mads.select(*_GROUP, _one_if_zero("median").alias("mad")), _GROUP
    ).select(
        "sku",
        *_GROUP,
        "measured",
        "group_median",
        "mad",
        (NORMAL_MAD * deviation / F.col("mad")).alias("robust_z")
    )
    return scored.filter(F.abs("robust_z") > z_limit)


def estimated_limits(master_cases: DataFrame, z_limit: float = Z_LIMIT) -> DataFrame:
    """Estimate outlier bounds per group from quantile sketches, in two passes regardless of group size."""
    values = materialize(_unpivot_measures(master_cases))
    medians = values.groupBy(*_GROUP).agg(
        _approx_median(F.col("measured")).alias("approx_median")
    )
    deviation = F.abs(F.col("measured") - F.col("approx_median"))
    margin = z_limit * _one_if_zero("approx_mad") / NORMAL_MAD
    return (
        join_group_stats(values, medians, _GROUP)
        .groupBy(*_GROUP)
        .agg(
            F.count("*").alias("cases"),
            F.max("approx_median").alias("approx_median"),
            _approx_median(deviation).alias("approx_mad"),
        )
        .withColumns(
            {
                "low_limit": F.col("approx_median") - margin,
                "high_limit": F.col("approx_median") + margin,
            }
        )
    )


def _unpivot_measures(master_cases: DataFrame, *id_cols: str) -> DataFrame:
    values = master_cases.unpivot(
        [*id_cols, "vendor", "final_location"], list(MEASURES), "measure", "measured"
    )
    return values.filter(F.col("measured").isNotNull())


def _approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, _SKETCH_ACCURACY)


def _one_if_zero(mad_col: str) -> Column:
    """Replace a MAD of 0 (most values are equal) with 1, so that the unscaled deviation is used instead."""
    return F.coalesce(F.nullifzero(mad_col), F.lit(1.0))
