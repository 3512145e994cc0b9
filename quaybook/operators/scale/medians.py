"""Exact medians for groups of any size.

Spark's `median` holds all distinct values of a group in the memory of one task. This module first uses
quantile sketches to narrow the bounds around the median. Values outside the bounds are only counted,
and the few inside them are sorted.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaybook.operators.scale.hot_keys import join_group_stats, get_group_limit

# Each pass splits the current range into `_QUANTILE_STEPS` quantiles and keeps `_MARGIN_STEPS` of them on either
# side of the median. The sketch error is at most a tenth of a step, so the median always stays within the bounds.
_QUANTILE_STEPS = 1000
_MARGIN_STEPS = 2
_SKETCH_ACCURACY = 10 * _QUANTILE_STEPS


def exact_medians(
    df: DataFrame, keys: Sequence[str], value: Column, max_group_size: int
) -> DataFrame:
    """Return the exact `median` of each group, averaging the two middle values for an even count.

    Args:
        keys: the grouping columns; like `value`, they must not be null.
        max_group_size: an upper bound on the rows per group, which determines the number of passes.
    """
    values = df.select(*keys, value.alias("value"))
    with_bounds = values.withColumns({"low": F.lit(-math.inf), "high": F.lit(math.inf)})
    max_candidates = max_group_size
    while max_candidates > get_group_limit(df.sparkSession):
        with_bounds = join_group_stats(values, _narrow_bounds(with_bounds, keys), keys)
        max_candidates = max_candidates * (2 * _MARGIN_STEPS + 1) // _QUANTILE_STEPS
    return _medians_within_bounds(with_bounds, keys)


def _narrow_bounds(with_bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute tighter `low` and `high` bounds around each group's median."""
    value = F.col("value")
    value_in_bounds = F.when((value > F.col("low")) & (value < F.col("high")), value)
    probabilities = F.expr(
        f"array({', '.join(f'{step / _QUANTILE_STEPS}D' for step in range(_QUANTILE_STEPS + 1))})"
    )
    group_stats = with_bounds.groupBy(*keys, "low", "high").agg(
        F.count("*").alias("size"),
        F.count_if(value <= F.col("low")).alias("below"),
        F.count(value_in_bounds).alias("inside"),
        F.percentile_approx(value_in_bounds, probabilities, _SKETCH_ACCURACY).alias(
            "quantiles"
        ),
    )

    def rank_to_step(rank: Column) -> Column:
        return F.floor(
            F.try_divide((rank - F.col("below")) * _QUANTILE_STEPS, "inside")
        )

    def get_quantile(step: Column) -> Column:
        return F.get("quantiles", step.try_cast("int"))

    # Clamp a step that overshoots the opposite bound. A step that falls outside its own bound keeps that bound.
    low_step = F.least(
        rank_to_step(F.col("size") / 2 - 1) - _MARGIN_STEPS, F.lit(_QUANTILE_STEPS)
    )
    high_step = F.greatest(
        rank_to_step(F.col("size") / 2 + 2) + _MARGIN_STEPS, F.lit(0)
    )
    return group_stats.select(
        *keys,
        F.coalesce(get_quantile(low_step), "low").alias("low"),
        F.coalesce(get_quantile(high_step), "high").alias("high"),
    )


def _medians_within_bounds(with_bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute medians after clamping to the bounds, which preserves the median and leaves few distinct values."""
    clamped = F.least(F.greatest("value", "low"), "high").alias("value")
    window = Window.partitionBy(*keys)
    value_counts = with_bounds.groupBy(*keys, clamped).count()
    cumulative_counts = value_counts.withColumns(
        {
            "through": F.sum("count").over(window.orderBy("value")),
            "size": F.sum("count").over(window),
        }
    )
    preceding_count = F.col("through") - F.col("count")
    middle_values = cumulative_counts.filter(
        F.col("size").between(2 * preceding_count, 2 * F.col("through"))
    )
    return middle_values.groupBy(*keys).agg(
        (F.min("value") / 2 + F.max("value") / 2).alias("median")
    )
