"""Hot key detection and salted joins for skewed data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions import ColumnOrName, as_column
from quaybook.session import get_shuffle_partitions
from quaybook.sources.scratch import materialize_with_metric

GROUP_LIMIT_CONF = "spark.quaybook.groupLimit"
_DEFAULT_GROUP_LIMIT = 50_000

# Expected sample count for a key at the group limit, high enough to distinguish it from non-hot keys.
_SAMPLED_ROWS_AT_LIMIT = 100

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

SALT_COLUMN = "_salt"
_SALTS_PER_PARTITION = 4

_MAX_BROADCAST_BYTES = 32 * 2**20


def get_group_limit(spark: SparkSession) -> int:
    """Return the row count threshold for splitting a group across tasks. It never affects results."""
    return int(spark.conf.get(GROUP_LIMIT_CONF, str(_DEFAULT_GROUP_LIMIT)))


def find_hot_keys(
    rows: DataFrame,
    key: ColumnOrName,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> list:
    """Return the values of `key`, including null, estimated by sampling to reach the group limit.

    Args:
        prepare: adds the columns that `key` depends on; applied to the sampled rows only.
    """
    limit = get_group_limit(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    key_counts = (
        prepare(rows.sample(fraction, seed=0))
        .select(key)
        .toDF("key")
        .groupBy("key")
        .count()
    )
    hot_key_counts = key_counts.filter(F.col("count") >= limit * fraction).orderBy(
        F.desc("count")
    )
    return [row.key for row in hot_key_counts.take(MAX_HOT_KEYS)]


def isin_null_safe(key: ColumnOrName, values: Sequence) -> Column:
    """Build an `isin` condition that is never null and matches a null key if `values` contains None."""
    non_null_values = [value for value in values if value is not None]
    return F.when(F.isnull(key), None in values).otherwise(
        as_column(key).isin(non_null_values)
    )


def add_salt(
    rows: DataFrame,
    other: DataFrame,
    key: ColumnOrName,
    *,
    hot_keys: Sequence,
    spread_by: ColumnOrName,
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both sides. For hot keys, hash `rows` into salt buckets and replicate `other` to each.

    Args:
        hot_keys: the skewed keys in `rows`, as returned by `find_hot_keys`.
        spread_by: a column of `rows` with high cardinality within each hot key.
    """
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    salts_per_key = F.when(isin_null_safe(key, hot_keys), num_salts).otherwise(1)
    salted = rows.withColumn(SALT_COLUMN, F.pmod(F.hash(spread_by), salts_per_key))
    return salted, other.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    how: str,
    *,
    hot_keys: Sequence,
    spread_by: str,
) -> DataFrame:
    """Perform an inner or left join, using `add_salt` to distribute each hot key across tasks.

    Spark's built-in skew join optimisation is not sufficient: it skips joins whose other side is
    aggregated on the join key.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a {how} join cannot be salted")
    if not hot_keys:
        return rows.join(other, key, how)
    salted, replicated = add_salt(
        rows, other, key, hot_keys=hot_keys, spread_by=spread_by
    )
    return salted.join(replicated, [key, SALT_COLUMN], how).drop(SALT_COLUMN)


def join_group_stats(
    rows: DataFrame, figures: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `figures`, one row of statistics per group, to `rows`, whose groups may be heavily skewed.

    The statistics are materialized and their size measured. If small enough, they are broadcast to avoid
    shuffling `rows`. Otherwise both sides are shuffled, with the hot keys salted.

    Args:
        how: 'inner', 'left' or 'left_semi'.
    """
    stats, size_bytes = materialize_with_metric(
        figures, F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    if size_bytes <= _MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(stats), list(keys), how)
    key_hash = F.xxhash64(*keys)
    salted, replicated = add_salt(
        rows,
        stats,
        key_hash,
        hot_keys=find_hot_keys(rows, key_hash),
        spread_by=F.spark_partition_id(),
    )
    return salted.join(replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)
