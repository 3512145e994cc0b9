"""Test that the skew-handling helpers match plain Spark results and split large groups across tasks."""

from random import Random
from statistics import median

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaybook.operators.scale import hot_keys
from quaybook.operators.scale.components import connected_components
from quaybook.operators.scale.hot_keys import (
    SALT_COLUMN,
    join_group_stats,
    find_hot_keys,
    add_salt,
    salted_join,
)
from quaybook.operators.scale.medians import exact_medians
from quaybook.operators.scale.ordering import (
    MergeableAggregate,
    latest,
    number_rows,
    with_preceding_aggregates,
)
from quaybook.sources.scratch import materialize_with_metric
from tests.support.compare import assert_rows, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def skewed(crowded) -> DataFrame:
    """Return 900 rows: a third with one hot key, a third with a null key, and the rest with three rows per key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('k', id % 100) END")
    return crowded.range(900).select(
        "id", key.alias("key"), (F.hash("id") % 50).alias("value")
    )


def test_only_frequent_keys_are_hot(skewed):
    assert set(find_hot_keys(skewed, "key")) == {"hot", None}


def test_salting_distributes_hot_keys(skewed):
    salted, _ = add_salt(skewed, skewed, "key", hot_keys=["hot", None], spread_by="id")
    assert (
        salted.groupBy("key", SALT_COLUMN).count().agg(F.max("count")).first()[0] < 30
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(crowded, skewed, how):
    right = crowded.sql(
        "VALUES ('hot', 1), ('hot', 2), ('k1', 3), (NULL, 4), ('absent', 5) AS other(key, partner)"
    )
    joined = salted_join(
        skewed, right, "key", how, hot_keys=["hot", None, "absent"], spread_by="id"
    )
    assert_rows(joined, collect_rows(skewed.join(right, "key", how)))


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(skewed, skewed, "key", "full", hot_keys=[], spread_by="id")


@pytest.mark.parametrize("sliced_keys", [[], ["hot"], ["hot", None, "k1"]])
def test_running_aggregates_are_unaffected_by_hot_key_splitting(skewed, sliced_keys):
    window = (
        Window.partitionBy("key")
        .orderBy("value", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*", F.sum("value").over(window), F.last(F.struct("value", "id")).over(window)
    )
    aggs = {
        "total": MergeableAggregate(F.sum, F.col("value")),
        "before": latest("value", "id"),
    }
    assert_rows(
        with_preceding_aggregates(
            skewed, "key", ["value", "id"], aggs, hot_keys=sliced_keys
        ),
        collect_rows(expected),
    )


def test_row_numbers_are_consecutive_across_partitions(skewed):
    numbered = number_rows(skewed, [F.desc("value"), "id"], "number")
    sorted_rows = sorted(collect_rows(skewed), key=lambda row: (-row[2], row[0]))
    assert_rows(numbered, [(*row, i) for i, row in enumerate(sorted_rows, start=1)])
    assert numbered.select(F.spark_partition_id()).distinct().count() > 4


def test_task_retries_do_not_change_counts_or_row_numbers(crowded):
    @F.udf("bigint")
    def fail_once_per_task(value):
        if value % 250 == 249 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")
        return -value

    df = crowded.range(1000, numPartitions=4).select(
        fail_once_per_task("id").alias("value")
    )
    assert materialize_with_metric(df, F.count("*"))[1] == 1000
    assert_rows(
        number_rows(df, ["value"], "number"), [(i - 1000, i) for i in range(1, 1001)]
    )


@pytest.mark.parametrize("largest_group", [1, 30_000])
def test_medians_are_exact_with_and_without_range_narrowing(crowded, largest_group):
    rng = Random(4)
    groups = {
        "single": [7.0],
        "pair": [-1.0, 4.0],
        "constant": [2.5] * 500,
        "two levels": [0.0, 1e9] * 400,
        "long tail": [rng.paretovariate(0.5) for _ in range(30_000)],
        "odd count": [round(rng.gauss(0, 3), 2) for _ in range(4001)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    medians = exact_medians(
        crowded.createDataFrame(rows, "name string, x double"),
        ["name"],
        F.col("x"),
        largest_group,
    )
    assert dict(collect_rows(medians)) == {
        name: median(values) for name, values in groups.items()
    }


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_finds_connected_components_of_chain_star_and_pair(request, session):
    chain = [(f"chain {i}", f"chain {i + 1}") for i in range(120)]
    star = [(f"star {i}", "star hub") for i in range(60)]
    edges = [*chain, *star, *star, ("pair a", "pair b"), ("loop a", "loop a")]
    labels = connected_components(
        request.getfixturevalue(session).createDataFrame(edges, "a string, b string")
    )
    components = labels.groupBy("component").agg(
        F.collect_set(F.split("node", " ")[0]), F.count("*")
    )
    assert_rows(
        components.drop("component"), [(["chain"], 121), (["star"], 61), (["pair"], 2)]
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (100, False)])
def test_group_stats_are_broadcast_when_small_and_salted_otherwise(
    skewed, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(hot_keys, "_MAX_BROADCAST_BYTES", limit)
    joined = join_group_stats(skewed, skewed.groupBy("key").count(), ["key"])
    assert ("Broadcast" in get_physical_plan(joined)) == is_broadcast
    assert_rows(joined, collect_rows(skewed.join(skewed.groupBy("key").count(), "key")))
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 300
    )
