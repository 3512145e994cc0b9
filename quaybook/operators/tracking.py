"""Tracking feed operators: stage transitions, movement histories and stock count audits.

The placeholder case number is a hot key whose event count grows with the feed, so every step that
processes a SKU's events in time order splits hot keys across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions.dates import hours
from quaybook.functions.numbers import null_to_zero, sum_or_zero
from quaybook.functions.text import sku_of, trim
from quaybook.operators import stock
from quaybook.operators.master import with_sku
from quaybook.operators.quality import MAX_REVERSAL_HOURS
from quaybook.operators.reshape import union_all
from quaybook.operators.scale.hot_keys import (
    SALT_COLUMN,
    find_hot_keys,
    isin_null_safe,
    add_salt,
)
from quaybook.operators.scale.ordering import (
    MergeableAggregate,
    latest,
    row_count,
    with_preceding_aggregates,
)

# Tracking stages and the transitions allowed by the flow rules.
ANNOUNCED, AT_PORT, IN_WAREHOUSE, AT_BASE, AT_SITE = range(5)
VALID_TRANSITIONS = (
    (ANNOUNCED, AT_PORT),
    (AT_PORT, IN_WAREHOUSE),
    (IN_WAREHOUSE, AT_BASE),
    (AT_BASE, AT_SITE),
    (AT_PORT, AT_SITE),
    (IN_WAREHOUSE, AT_SITE),
)

RECEIVED_ORDER = ("received_at", "event_id")


def is_valid_transition() -> Column:
    """Return true if the flow rules allow the transition from `from_stage` to `to_stage`."""
    return F.array("from_stage", "to_stage").isin(
        [F.lit(list(transition)) for transition in VALID_TRANSITIONS]
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with a timestamp and a case number, and add `sku`. Supports streaming input."""
    return with_sku(events.filter(F.col("ts").isNotNull()))


def transition_matrix(events: DataFrame) -> DataFrame:
    """Count transitions and distinct SKUs per pair of consecutive stages, and flag whether the pair is valid."""
    stage_events = filter_valid_events(events).filter(F.col("stage").isNotNull())
    deduplicated = stage_events.groupBy("sku", "ts", "stage", "status_location").agg(
        F.min("event_id").alias("event_id")
    )
    transitions = with_preceding_aggregates(
        deduplicated.drop("status_location"),
        "sku",
        ["ts", "event_id"],
        {"before": latest("ts", "event_id", "stage")},
        hot_keys=find_hot_keys(events, sku_of("case_no")),
    )
    return (
        transitions.filter(F.col("before").isNotNull())
        .groupBy(
            F.col("before.stage").alias("from_stage"), F.col("stage").alias("to_stage")
        )
        .agg(F.count("*").alias("transitions"), F.count_distinct("sku").alias("skus"))
        .withColumn("legal", is_valid_transition())
    )


def alerts(new_events: DataFrame, previous_events: DataFrame) -> DataFrame:
    """Return alerts for new events with an invalid stage transition or a time reversal over `MAX_REVERSAL_HOURS`.

    Each event is compared with the SKU's current event: the latest by event time among those received before it.

    Args:
        new_events: events with non-null `sku`, `ts`, `stage` and `RECEIVED_ORDER` columns.
        previous_events: previously received events in the same format; only each SKU's current event is required.
    """
    transitions = with_preceding_aggregates(
        union_all(previous_events, new_events.withColumn("is_new", F.lit(True))),
        "sku",
        [F.asc_nulls_first("is_new"), *RECEIVED_ORDER],
        {"current": latest("ts", *RECEIVED_ORDER, "stage")},
        hot_keys=find_hot_keys(new_events, "sku"),
    ).withColumns({"from_stage": F.col("current.stage"), "to_stage": F.col("stage")})
    is_illegal = (F.col("from_stage") != F.col("to_stage")) & ~is_valid_transition()
    alert = F.when(
        F.col("ts") + hours(MAX_REVERSAL_HOURS) < F.col("current.ts"), "TIME_REVERSAL"
    ).when((F.col("ts") >= F.col("current.ts")) & is_illegal, "ILLEGAL_TRANSITION")
    return transitions.filter(F.col("is_new") & alert.isNotNull()).select(
        "event_id", "sku", alert.alias("alert"), "from_stage", "to_stage", "ts"
    )


def first_arrivals(events: DataFrame) -> DataFrame:
    """Return each announced SKU's first announcement time and its first arrival at or after that time.

    Args:
        events: `sku`, `ts` and `announces` (true for an announcement, false for an arrival). May contain duplicates.
    """
    is_announcement = F.col("announces")
    ts = F.col("ts")

    def aggregate_first_times(events_since_announcement: DataFrame) -> DataFrame:
        return events_since_announcement.groupBy("sku").agg(
            F.min(ts).alias("announced_at"),
            F.min(F.when(~is_announcement, ts)).alias("arrived_at"),
        )

    hot_skus = find_hot_keys(events, "sku")
    is_hot = isin_null_safe("sku", hot_skus)
    non_hot_events = with_preceding_aggregates(
        events.filter(~is_hot),
        "sku",
        [ts, is_announcement.desc()],
        {"is_awaited": MergeableAggregate(F.bool_or, is_announcement)},
        hot_keys=[],
    )
    non_hot_arrivals = aggregate_first_times(
        non_hot_events.filter(is_announcement | F.col("is_awaited"))
    )
    if not hot_skus:
        return non_hot_arrivals

    # Aggregate hot SKUs map-side to avoid a skewed shuffle. The broadcast table has at most `MAX_HOT_KEYS` rows.
    hot_events = events.filter(is_hot)
    first_announcements = (
        hot_events.filter(is_announcement)
        .groupBy(F.col("sku").alias("hot_sku"))
        .agg(F.min(ts).alias("first_ts"))
    )
    with_first_ts = hot_events.join(
        F.broadcast(first_announcements), F.col("sku").eqNullSafe(F.col("hot_sku"))
    )
    return union_all(
        non_hot_arrivals,
        aggregate_first_times(with_first_ts.filter(ts >= F.col("first_ts"))),
    )


def feed_stats(events: DataFrame) -> DataFrame:
    """Return one row with counts of events, SKUs and SKUs that reached a site, plus average events per SKU."""
    per_sku = (
        with_sku(events)
        .groupBy("sku")
        .agg(
            F.count("*").alias("events"),
            F.bool_or(F.col("stage") == AT_SITE).alias("completed"),
        )
    )
    return per_sku.agg(
        sum_or_zero("events").alias("total_events"),
        F.count("*").alias("unique_skus"),
        F.count_if("completed").alias("completed_flows"),
        null_to_zero(F.avg("events")).alias("avg_events_per_sku"),
    )


def build_sku_history(
    events: DataFrame, master_with_stock: DataFrame, only_sku: str | None = None
) -> DataFrame:
    """Build each SKU's chronological event history, falling back to first and last seen dates for untracked cases.

    Args:
        master_with_stock: master cases with `first_seen` and `last_seen`.
        only_sku: optional case number to filter by, normalized to a SKU before matching.
    """
    sku_events = with_sku(events).select(
        "sku", "ts", "event_id", "status_location", "stage"
    )
    if only_sku is not None:
        sku_filter = F.col("sku") == sku_of(F.lit(only_sku))
        sku_events = sku_events.filter(sku_filter)
        master_with_stock = master_with_stock.filter(sku_filter)
    recorded_history = with_preceding_aggregates(
        sku_events,
        "sku",
        [F.asc_nulls_last("ts"), "event_id"],
        {"earlier": row_count()},
        hot_keys=find_hot_keys(events, sku_of("case_no")),
    ).withColumn("source_type", F.lit("event"))
    untracked_cases = master_with_stock.filter(F.col("first_seen").isNotNull()).join(
        sku_events.select("sku").distinct(), "sku", "left_anti"
    )
    seen_timestamps = F.array_distinct(F.array("first_seen", "last_seen")).cast(
        "array<timestamp>"
    )
    simulated_history = untracked_cases.select(
        "sku",
        F.posexplode(seen_timestamps).alias("earlier", "ts"),
        F.col("final_location").alias("status_location"),
        F.lit("simulated").alias("source_type"),
    )
    return union_all(recorded_history, simulated_history).select(
        "sku",
        (null_to_zero("earlier") + 1).alias("seq_no"),
        "ts",
        "status_location",
        "stage",
        "source_type",
    )


def list_skus_with_history(
    events: DataFrame, master_with_stock: DataFrame, limit: int
) -> DataFrame:
    """Return the first `limit` SKUs that have a history, sorted by SKU."""
    observed = master_with_stock.filter(F.col("first_seen").isNotNull())
    return (
        union_all(with_sku(events).select("sku"), observed.select("sku"))
        .distinct()
        .orderBy("sku")
        .limit(limit)
    )


def audit_stock_counts(stock_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each snapshot row's location with the case's last tracked location as of that date.

    The as-of join uses a single sort: snapshot rows and events are unioned and ordered per SKU, with each
    day's event before its snapshot rows. Only the last event per day is kept, so even the hottest SKU has
    few enough events to replicate to all of its salted partitions.
    """
    snapshots = stock.get_snapshot_rows(stock_rows).filter(F.col("sku").isNotNull())
    dated_snapshots = snapshots.select(
        "sku", stock.seen_on(), "stock_row_id", "loc"
    ).filter(F.col("seen_on").isNotNull())
    daily_events = (
        filter_valid_events(events)
        .groupBy("sku", F.to_date("ts").alias("seen_on"))
        .agg(F.max(F.struct("ts", "event_id", "status_location")).alias("event"))
    )
    hot_skus = find_hot_keys(stock_rows, sku_of("case_no"))
    sku_window = Window.partitionBy("sku", SALT_COLUMN).orderBy(
        "seen_on", F.asc_nulls_first("stock_row_id")
    )
    with_last_event = union_all(
        *add_salt(
            dated_snapshots,
            daily_events,
            "sku",
            hot_keys=hot_skus,
            spread_by="stock_row_id",
        )
    ).withColumn(
        "last_event",
        F.last("event", ignorenulls=True).over(
            sku_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    locations_match = F.lower(trim("last_event.status_location")) == F.lower(
        trim("loc")
    )
    finding = (
        F.when(F.col("last_event").isNull(), "NO_EVENT")
        .when(locations_match, "MATCH")
        .otherwise("MISMATCH")
    )
    return with_last_event.filter(F.col("stock_row_id").isNotNull()).select(
        "stock_row_id",
        "sku",
        "seen_on",
        "last_event.event_id",
        F.col("last_event.status_location").alias("tracked_loc"),
        finding.alias("finding"),
    )
