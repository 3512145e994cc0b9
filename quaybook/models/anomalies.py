"""Detect case journeys that are anomalous for their goods category.

Three features are counted per category: transitions between locations, dwell time at each location,
and the number of stops in the tracking feed that the register does not list. A case's anomaly score is the
sum of its three surprisals (negative log-probabilities). The count tables are bounded by the number of
categories, locations and days, so fitting takes three aggregations.

Category counts are leave-one-out and smoothed with a global prior over all categories, so a case in a
rare category is scored against other goods rather than against itself.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions.numbers import null_to_zero, round_measure
from quaybook.network import PORT, UNKNOWN, Network
from quaybook.operators import cases, master
from quaybook.operators.reshape import explode_records, record
from quaybook.operators.scale.hot_keys import join_group_stats
from quaybook.operators.scale.ordering import number_rows
from quaybook.settings import CLOSING_DATE
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Tables

_REASON_CODES = {
    "route_surprise": "RARE_ROUTE",
    "wait_surprise": "UNUSUAL_WAIT",
    "feed_surprise": "UNLISTED_STOPS",
}

# Weight of the global prior, as a pseudo-count of cases added to each category.
_GLOBAL_PRIOR_WEIGHT = 10


def route_anomaly_scores(
    spark: SparkSession, data_dir: str, *, closing_date: date = CLOSING_DATE
) -> DataFrame:
    """Rank the cases that have arrived by journey anomaly score, each with its main reason code."""
    tables = Tables(spark, data_dir)
    return score_journeys(
        tables.register, tables.read("case_events"), tables.network, closing_date
    )


def score_journeys(
    register: DataFrame,
    events: DataFrame,
    network: Network,
    closing_date: date = CLOSING_DATE,
) -> DataFrame:
    """Return one row per SKU with at least one visit: its route, three surprisals, total score and rank."""
    dwell_times = materialize(_compute_dwell_times(register, network, closing_date))
    journeys = materialize(
        _with_unlisted_stops(_aggregate_journeys(dwell_times), events, network)
    )
    unlisted_stop_probs = _estimate_probabilities(journeys, [], "unlisted_stops")
    scored_df = (
        join_group_stats(journeys, unlisted_stop_probs, ["category", "unlisted_stops"])
        .withColumn("feed_surprise", _surprisal(F.col("share_at_least")))
        .withColumns({name: round_measure(name) for name in _REASON_CODES})
    )
    top_factor = F.greatest(
        *[
            record(surprise=name, reason=F.lit(reason))
            for name, reason in _REASON_CODES.items()
        ]
    )
    result_df = scored_df.select(
        "sku",
        "category",
        "route",
        "oddest_wait_loc",
        "oddest_wait_days",
        "unlisted_stops",
        *_REASON_CODES,
        round_measure(sum(map(F.col, _REASON_CODES))).alias("score"),
        F.when(top_factor["surprise"] > 0, top_factor["reason"]).alias("main_reason"),
    )
    return number_rows(result_df, [F.desc("score"), "sku"], "rank_no").select(
        "rank_no", *result_df.columns
    )


def _compute_dwell_times(
    register: DataFrame, network: Network, closing_date: date
) -> DataFrame:
    """Return one row per stay at a `place`, with its dwell time in `days` and its `next_loc` (null if ongoing)."""
    category = F.coalesce("category", F.lit(UNKNOWN)).alias("category")
    visits = cases.visits(
        master.deduplicate_by_sku(register), network.locations, "sku", category, "eta"
    )
    completed = record(
        place=F.coalesce("previous_loc", F.lit(PORT)),
        days=F.datediff("arrived_at", F.coalesce("previous_at", "eta")),
        next_loc="loc",
    )
    ongoing = record(
        place="loc",
        days=F.datediff(F.lit(closing_date), "arrived_at"),
        next_loc=F.lit(None),
    )
    is_in_warehouse = F.col("left_at").isNull() & F.col("loc").isin(
        network.warehouse_names
    )
    return explode_records(
        visits,
        ["sku", "category", "visit_no"],
        [completed, F.when(is_in_warehouse, ongoing)],
    )


def _aggregate_journeys(dwell_times: DataFrame) -> DataFrame:
    """Aggregate each SKU's ordered stops, route surprisal and highest dwell-time surprisal."""
    keys = ["category", "place"]
    is_completed = F.col("next_loc").isNotNull()
    transitions = _estimate_probabilities(
        dwell_times, ["place"], "next_loc"
    ).selectExpr(*keys, "next_loc", "share_equal AS step_share")
    joined_df = join_group_stats(dwell_times, transitions, [*keys, "next_loc"], "left")
    joined_df = join_group_stats(
        joined_df,
        _estimate_probabilities(dwell_times, ["place"], "days"),
        [*keys, "days"],
        "left",
    )
    # A completed stay may be too short or too long (two-tailed); an ongoing one can only be too long (upper tail).
    two_tailed_prob = F.least(
        2 * F.least("share_at_most", "share_at_least"), F.lit(1.0)
    )
    dwell_surprisal = _surprisal(
        F.when(is_completed, two_tailed_prob).otherwise(F.col("share_at_least"))
    )
    most_anomalous_stay = F.max(
        record(surprise=dwell_surprisal, days="days", place="place")
    )
    return joined_df.groupBy("sku", "category").agg(
        F.sort_array(
            F.collect_list(F.when(is_completed, F.struct("visit_no", "next_loc")))
        )["next_loc"].alias("stops"),
        F.sum(_surprisal(F.col("step_share"))).alias("route_surprise"),
        most_anomalous_stay["surprise"].alias("wait_surprise"),
        most_anomalous_stay["place"].alias("oddest_wait_loc"),
        most_anomalous_stay["days"].alias("oddest_wait_days"),
    )


def _with_unlisted_stops(
    journeys: DataFrame, events: DataFrame, network: Network
) -> DataFrame:
    network_events = master.with_sku(events).filter(
        F.col("status_location").isin(network.location_names)
    )
    tracked_locations = network_events.groupBy("sku").agg(
        F.collect_set("status_location").alias("tracked")
    )
    unlisted = F.array_except(F.coalesce("tracked", F.array()), "stops")
    route = F.concat_ws(" → ", F.lit(PORT), "stops")
    joined_df = journeys.join(tracked_locations, "sku", "left")
    return joined_df.withColumns(
        {"unlisted_stops": F.size(unlisted), "route": route}
    ).drop("tracked", "stops")


def _estimate_probabilities(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Estimate leave-one-out P(X = x), P(X <= x) and P(X >= x) for `value_col`, given category and `group_cols`.

    Probabilities are floored at 1 / (the group's row count across all categories), since the data cannot show
    anything to be rarer.
    """

    def compute_count_stats(
        counts: DataFrame, partition_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols)
        count = F.col("count")
        total = F.sum(count).over(window)
        at_most = F.sum(count).over(window.orderBy(value_col))
        stats = record(
            total=total, equal=count, at_most=at_most, at_least=total - at_most + count
        )
        return counts.select(*partition_cols, value_col, stats.alias(output_col))

    def smooth_probability(field: str) -> Column:
        category_stats = F.col("own")
        global_stats = F.col("overall")
        smoothed_count = (
            category_stats[field]
            - 1
            + _GLOBAL_PRIOR_WEIGHT * global_stats[field] / global_stats["total"]
        )
        probability = smoothed_count / (
            category_stats["total"] - 1 + _GLOBAL_PRIOR_WEIGHT
        )
        return F.greatest(probability, 1 / global_stats["total"]).alias(
            f"share_{field}"
        )

    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy("category", *group_cols, value_col)
        .count()
    )
    global_counts = counts.groupBy(*group_cols, value_col).agg(
        F.sum("count").alias("count")
    )
    stats_df = compute_count_stats(counts, ["category", *group_cols], "own").join(
        compute_count_stats(global_counts, group_cols, "overall"),
        [*group_cols, value_col],
    )
    return stats_df.select(
        "category",
        *group_cols,
        value_col,
        *map(smooth_probability, ("equal", "at_most", "at_least")),
    )


def _surprisal(probability: Column) -> Column:
    return null_to_zero(F.abs(F.log(probability)))
