"""Row numbers and running aggregates over windows too large for one task.

Rows are range partitioned, and each partition is processed independently, starting from the totals of
the preceding partitions. Range boundaries are sampled and would differ if recomputed, so the
partitioned rows are materialized before their totals are calculated.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions import ColumnOrName
from quaybook.operators.scale.hot_keys import isin_null_safe
from quaybook.sources.scratch import materialize


class MergeableAggregate(NamedTuple):
    """An aggregate that can be reapplied to merge its own partial results, such as a sum or maximum."""

    function: Callable[[str], Column]
    value: Column


def row_count() -> MergeableAggregate:
    """Return an aggregate that counts rows."""
    return MergeableAggregate(F.sum, F.lit(1).cast("bigint"))


def latest(*fields: ColumnOrName) -> MergeableAggregate:
    """Return an aggregate that takes the maximum struct of `fields`. Pass sort keys first, then payload fields."""
    return MergeableAggregate(F.max, F.struct(*fields))


def top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, output_col: str
) -> DataFrame:
    """Return the top `k` rows, numbered from 1. Each task emits only its local top `k`."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort globally and assign consecutive row numbers from 1. `order_by` must not produce ties."""
    sorted_rows = materialize(
        df.orderBy(*order_by).withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition, regardless of input size. IDs are consecutive within a partition.
    partition_stats = sorted(
        sorted_rows.groupBy("_slice").agg(F.count("*"), F.max("_id")).collect()
    )
    offsets, cumulative_count = [], 0
    for partition_id, partition_size, max_id in partition_stats:
        cumulative_count += partition_size
        offsets += [None] * (partition_id - len(offsets)) + [cumulative_count - max_id]
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_slice")
    return sorted_rows.withColumn(output_col, F.col("_id") + offset).drop(
        "_slice", "_id"
    )


def with_preceding_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, MergeableAggregate],
    *,
    hot_keys: Sequence,
) -> DataFrame:
    """Add a column per aggregate, computed over the preceding rows of the same key; null for a key's first row.

    Non-hot keys use a regular window. Only the rows of `hot_keys` are range partitioned, and each partition
    gets a seed row with the totals of the preceding partitions, which the same window then includes. With
    hot keys, `df` is read three times, so materialize it first if it costs more than a scan.
    """
    df = df.withColumns({name: agg.value for name, agg in aggregates.items()})

    def aggregate_preceding(
        rows: DataFrame, partition_cols: list[str], sort_cols: Sequence[ColumnOrName]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return rows.withColumns(
            {name: agg.function(name).over(window) for name, agg in aggregates.items()}
        )

    if not hot_keys:
        return aggregate_preceding(df, [key], order_by)

    is_hot = isin_null_safe(key, hot_keys)
    partitioned = materialize(
        df.filter(is_hot)
        .repartitionByRange(key, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    partition_totals = partitioned.groupBy(key, "_slice").agg(
        *[agg.function(name).alias(name) for name, agg in aggregates.items()]
    )
    seed_rows = aggregate_preceding(partition_totals, [key], ["_slice"]).withColumn(
        "_opening", F.lit(True)
    )
    unioned = (
        df.filter(~is_hot)
        .unionByName(partitioned, allowMissingColumns=True)
        .unionByName(seed_rows, allowMissingColumns=True)
    )
    aggregated = aggregate_preceding(
        unioned, [key, "_slice"], [F.desc("_opening"), *order_by]
    )
    return aggregated.filter(F.col("_opening").isNull()).drop("_slice", "_opening")
