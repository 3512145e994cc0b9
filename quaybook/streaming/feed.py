"""Streaming jobs over the tracking feed."""

import logging
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.dates import hours
from quaybook.network import UNKNOWN
from quaybook.operators import tracking
from quaybook.operators.quality import MAX_DAYS_AWAITED
from quaybook.operators.reshape import union_all
from quaybook.operators.scale.hot_keys import join_group_stats
from quaybook.operators.tracking import (
    ANNOUNCED,
    AT_SITE,
    RECEIVED_ORDER,
    filter_valid_events,
)
from quaybook.session import run_concurrently
from quaybook.settings import CLOSING_DATE
from quaybook.sources.scratch import materialize, materialize_with_metric
from quaybook.sources.tables import Tables
from quaybook.streaming.batch_table import BatchTable, max_by_key
from quaybook.streaming.job import (
    DEFAULT_NUM_BATCHES,
    StreamJob,
    assign_even_batches,
    flag_new_keys,
)
from quaybook.streaming.memory import get_prior_state

log = logging.getLogger(__name__)

# Events with a longer ingestion delay are excluded from the daily arrival counts.
MAX_DELAY_HOURS = 168

# Number of earliest arrivals per SKU kept in state for the watch list. Does not affect results.
ARRIVALS_IN_STATE = 64

_ARRIVAL_KEYS = ("sku", "loc", "ts", "stage")


class CaseStatus(StreamJob):
    """Maintains each SKU's current location and stage in `case_status`.

    The state store holds one row per SKU, with partial aggregation before the shuffle. There is no watermark
    because events must be included however late they arrive.
    """

    table = "case_events"

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self._statuses = BatchTable(
            spark,
            self.output.path("case_status"),
            "sku string, status_location string, stage int, first_ts timestamp, last_ts timestamp, "
            "event_count bigint, delivered boolean",
            max_by_key("sku", by=["event_count"]),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest_event = F.max(F.struct("ts", "event_id", "status_location", "stage"))
        return (
            filter_valid_events(stream_df)
            .groupBy("sku")
            .agg(
                latest_event["status_location"].alias("status_location"),
                latest_event["stage"].alias("stage"),
                F.min("ts").alias("first_ts"),
                latest_event["ts"].alias("last_ts"),
                F.count("*").alias("event_count"),
                F.bool_or(F.col("stage").eqNullSafe(AT_SITE)).alias("delivered"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._statuses.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._statuses.read()


class DailyArrivals(StreamJob):
    """Counts distinct arrivals per location and day in `daily_arrivals`; late events go to `late_events`.

    Files must arrive in `received_at` order. Arrivals in a file that is over a week out of order can no longer be
    deduplicated. They are excluded from the counts and written to `missed_arrivals`, and a warning is logged.
    """

    table = "case_events"

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self._counts = BatchTable(
            spark,
            self.output.path("daily_arrivals"),
            "loc string, day date, arrivals bigint, late_rows bigint",
            lambda df: df.groupBy("loc", "day")
            .sum("arrivals", "late_rows")
            .toDF(*df.columns),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Flag late events and new arrivals, evicting deduplication state once any duplicate would be late.

        Spark uses the minimum of the two watermarks. The one on `received_at` prevents a scanner
        with a fast clock from advancing the global watermark past events that are still on time.
        """
        events = filter_valid_events(stream_df).withColumn(
            "loc", F.coalesce("status_location", F.lit(UNKNOWN))
        )
        is_late = F.col("received_at") > F.col("ts") + hours(MAX_DELAY_HOURS)
        watermark_delay = f"{MAX_DELAY_HOURS + 1} hours"
        flagged = flag_new_keys(
            events.filter(~is_late).withWatermark("ts", watermark_delay), *_ARRIVAL_KEYS
        )
        return union_all(
            events.withWatermark("received_at", watermark_delay).withColumn(
                "is_late", is_late
            ),
            flagged,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the outputs for a batch of all events (with `is_late`) and deduplicated arrivals (with `is_new`)."""
        df = materialize(batch_df)
        counts = df.groupBy("loc", F.to_date("ts").alias("day")).agg(
            F.count_if("is_new").alias("arrivals"),
            F.count_if("is_late").alias("late_rows"),
        )

        def report_missed_arrivals() -> None:
            arrivals = df.groupBy(*_ARRIVAL_KEYS).agg(
                F.min(F.when(~F.col("is_late"), F.col("event_id"))).alias("event_id"),
                F.count("is_new").alias("checks"),
            )
            missed = arrivals.filter(
                F.col("event_id").isNotNull() & (F.col("checks") == 0)
            ).drop("checks")
            if count := missed.count():
                self.output.write(f"missed_arrivals/batch={batch_id}", missed)
                log.warning(
                    "batch %d: %d arrivals came out of turn and were not counted",
                    batch_id,
                    count,
                )

        run_concurrently(
            self.spark,
            lambda: self._counts.add(counts, batch_id),
            lambda: self.output.write(
                f"late_events/batch={batch_id}",
                df.filter("is_late").drop("is_late", "is_new"),
            ),
            report_missed_arrivals,
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class TransitionAlerts(StreamJob):
    """Appends events with an invalid stage transition or a large backward timestamp jump to `alerts`.

    The state store only supplies each SKU's latest event. Validation runs outside the stateful operator so that
    a hot SKU can be split across tasks. Files must arrive in `RECEIVED_ORDER`.
    """

    table = "case_events"

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self._alerts = BatchTable(
            spark,
            self.output.path("alerts"),
            "event_id bigint, sku string, alert string, from_stage int, to_stage int, ts timestamp",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events = (
            filter_valid_events(stream_df)
            .filter(F.col("stage").isNotNull())
            .select("sku", "ts", *RECEIVED_ORDER, "stage")
        )
        ts_columns = ("ts", "received_at")

        def retain_latest(skus: np.ndarray, *_: np.ndarray) -> np.ndarray:
            return np.append(skus[1:] != skus[:-1], True)

        state = get_prior_state(
            events.withColumns({name: F.unix_micros(name) for name in ts_columns}),
            retain_latest,
        )
        prior_events = state.select(
            "sku",
            *map(F.timestamp_micros, ts_columns),
            "event_id",
            F.col("stage").cast("int"),
            F.lit(False),
        )
        return events.withColumn("is_new", F.lit(True)).union(prior_events)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df)
        new_events, prior_events = (
            events.filter(F.col("is_new") == is_new).drop("is_new")
            for is_new in (True, False)
        )
        self._alerts.add(tracking.alerts(new_events, prior_events), batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()


class OverdueArrivals(StreamJob):
    """Maintains `watch_list`: each announced SKU, its first subsequent arrival, and whether that was on time.

    An out-of-order announcement can make an earlier arrival qualify, so the state store keeps each SKU's first
    announcement and first `ARRIVALS_IN_STATE` arrivals. All timestamps are also written to `sightings`, whose history
    is scanned only when a new first announcement is later than all of those arrivals.
    """

    table = "case_events"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        closing_date: date = CLOSING_DATE,
    ) -> None:
        super().__init__(spark, out_dir)
        self._closing_date = closing_date
        self._sightings = BatchTable(
            spark,
            self.output.path("sightings"),
            "sku string, ts timestamp, announces boolean",
            lambda df: df.distinct(),
        )
        self._watch_list = BatchTable(
            spark,
            self.output.path("watch_list"),
            "sku string, announced_at timestamp, arrived_at timestamp, status string",
            self._earliest_pairs,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_events = filter_valid_events(stream_df).filter(
            F.col("stage").between(ANNOUNCED, AT_SITE)
        )
        sightings = valid_events.select(
            "sku", "ts", (F.col("stage") == ANNOUNCED).alias("announces")
        )
        max_arrivals = ARRIVALS_IN_STATE

        def retain_earliest(
            skus: np.ndarray, is_announcement: np.ndarray, _: np.ndarray
        ) -> np.ndarray:
            groups = 2 * skus + is_announcement
            return np.arange(len(groups)) - np.searchsorted(groups, groups) < np.where(
                is_announcement, 1, max_arrivals
            )

        state = get_prior_state(
            sightings.select("sku", "announces", F.unix_micros("ts").alias("ts")),
            retain_earliest,
        )
        prior_sightings = state.select(
            "sku", F.timestamp_micros("ts"), F.col("announces") == 1, F.lit(False)
        )
        return sightings.withColumn("is_new", F.lit(True)).union(prior_sightings)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch once to `sightings`, whose merge drops duplicate and state rows, then update `watch_list`."""
        self._sightings.add(batch_df, batch_id)
        sightings = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
            self._sightings.folder_of(batch_id)
        )
        lookup_skus, count = materialize_with_metric(
            self._beyond_state(sightings), F.count("*")
        )
        if count:
            history = join_group_stats(
                self._sightings.unmerged(before=batch_id),
                lookup_skus,
                ["sku"],
                "left_semi",
            )
            sightings = union_all(sightings, history)
        self._watch_list.add(self._judged(tracking.first_arrivals(sightings)), batch_id)

    def result(self) -> DataFrame:
        return self._watch_list.read()

    @staticmethod
    def _beyond_state(sightings: DataFrame) -> DataFrame:
        """Return SKUs with a new first announcement whose next arrival may have been dropped from state."""
        is_announcement = F.col("announces")
        is_new = F.col("is_new")
        ts = F.col("ts")
        # Plain timestamps allow a hash aggregate, whereas min over a struct would force a sort aggregate.
        first_ts = F.min(F.when(is_announcement, ts))
        prior_ts = F.min(F.when(is_announcement & ~is_new, ts))
        state_arrival_ts = F.when(~is_announcement, ts)
        exceeds_state = (F.count(state_arrival_ts) >= ARRIVALS_IN_STATE) & (
            F.max(state_arrival_ts) < first_ts
        )
        by_sku = sightings.filter(is_announcement | ~is_new).groupBy("sku")
        return (
            by_sku.agg((~first_ts.eqNullSafe(prior_ts) & exceeds_state).alias("open"))
            .filter("open")
            .select("sku")
        )

    def _earliest_pairs(self, pairs: DataFrame) -> DataFrame:
        """Keep each SKU's earliest timestamps, since an arrival after any announcement also follows the first."""
        min_exprs = [F.min(name).alias(name) for name in ("announced_at", "arrived_at")]
        return self._judged(pairs.groupBy("sku").agg(*min_exprs))

    def _judged(self, pairs: DataFrame) -> DataFrame:
        """Derive `status`. It is recomputed on read because a later closing date can make a waiting SKU overdue."""
        deadline = F.col("announced_at") + hours(24 * MAX_DAYS_AWAITED)
        status = (
            F.when(F.col("arrived_at") <= deadline, "ON_TIME")
            .when(F.col("arrived_at").isNotNull(), "LATE")
            .when(deadline < self._closing_date + timedelta(days=1), "OVERDUE")
            .otherwise("WAITING")
        )
        return pairs.withColumn("status", status)


def stream_case_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    follow: bool = False,
) -> DataFrame:
    """Replay the tracking feed as a stream and return each SKU's current location and stage."""
    return _replay_feed(CaseStatus(spark, out_dir), data_dir, deliveries, follow)


def stream_daily_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    follow: bool = False,
) -> DataFrame:
    """Replay the tracking feed as a stream and return arrival and late event counts per location and day."""
    return _replay_feed(DailyArrivals(spark, out_dir), data_dir, deliveries, follow)


def stream_transition_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    follow: bool = False,
) -> DataFrame:
    """Replay the tracking feed as a stream and return alerts for invalid transitions and out-of-order timestamps."""
    return _replay_feed(TransitionAlerts(spark, out_dir), data_dir, deliveries, follow)


def stream_overdue_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    follow: bool = False,
    closing_date: date = CLOSING_DATE,
) -> DataFrame:
    """Replay the tracking feed as a stream and return the watch list of announced cases."""
    return _replay_feed(
        OverdueArrivals(spark, out_dir, closing_date), data_dir, deliveries, follow
    )


def _replay_feed(
    job: StreamJob, data_dir: str, deliveries: int, follow: bool
) -> DataFrame:
    events = Tables(job.spark, data_dir).read(job.table)
    return job.replay(
        events,
        assign_even_batches(events, F.unix_seconds("received_at"), deliveries),
        follow,
    )
