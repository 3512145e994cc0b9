"""DataFrame reshaping helpers shared by the reports."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions import ColumnOrName, as_column
from quaybook.functions.numbers import sum_or_zero


def record(**fields: ColumnOrName) -> Column:
    """Build a struct column with the given field names."""
    return F.struct(*[as_column(value).alias(name) for name, value in fields.items()])


def struct_fields(struct_col: str, *field_names: str) -> list[Column]:
    """Extract fields from a struct or an array of structs, each aliased to its field name."""
    return [F.col(struct_col)[name].alias(name) for name in field_names]


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    unioned = union_all(*dfs)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def explode_records(
    df: DataFrame, keep: Sequence[ColumnOrName], records: Sequence[Column]
) -> DataFrame:
    """Return one row per non-null struct in `records`, with its fields flattened alongside the `keep` columns."""
    with_records = df.select(*keep, F.array(*records).alias("_record"))
    exploded = with_records.withColumn("_record", F.explode_outer("_record")).filter(
        F.col("_record").isNotNull()
    )
    return exploded.select("*", "_record.*").drop("_record")


def unpivot_sections(
    df: DataFrame, sections: Mapping[str, ColumnOrName], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each row into one row per `section`, with that section's value cast to string as `item`.

    Aggregating the result computes several breakdowns in a single pass.
    """
    section_cols = [
        as_column(value).cast("string").alias(name) for name, value in sections.items()
    ]
    return df.select(*keep, *section_cols).unpivot(
        list(keep), list(sections), "section", "item"
    )


def build_grid(spark: SparkSession, **dimensions: Column) -> DataFrame:
    """Build the Cartesian product of a report's dimension arrays, such as months and warehouses.

    Union it with the fact rows before aggregating to include empty combinations without a join.
    """
    grid = spark.range(1, numPartitions=1).select()
    for name, values in dimensions.items():
        grid = grid.withColumn(name, F.explode(values))
    return grid


def pivot_sums(
    key: str,
    values: Iterable[str],
    measure: str,
    prefix: str = "",
    total: Callable[[Column], Column] = sum_or_zero,
) -> list[Column]:
    """Build pivot aggregates that sum `measure` for each value of `key`, aliased as `prefix + value`."""
    key_col, measure_col = F.col(key), F.col(measure)
    return [
        total(F.when(key_col == value, measure_col)).alias(prefix + value)
        for value in values
    ]
