"""Streaming jobs over vendor and warehouse data: case revisions and stock sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.numbers import sum_or_zero
from quaybook.operators import revisions, stock
from quaybook.plans.shared import cases_of
from quaybook.sources.tables import Tables
from quaybook.streaming.batch_table import BatchTable, max_by_key
from quaybook.streaming.job import DEFAULT_NUM_BATCHES, StreamJob, assign_even_batches

_PRESENCE_KEYS = ("case_no", "direction", "loc")


class MasterUpsert(StreamJob):
    """Upserts revisions into `case_master`.

    The latest revision of a SKU wins regardless of its batch, so input may arrive out of order
    or more than once. The initial master is stored as the table's first batch.

    Args:
        initial_cases: the master cases used to seed the table; ignored if the table already exists.
    """

    table = "case_revisions"

    def __init__(
        self, spark: SparkSession, out_dir: str | None, initial_cases: DataFrame
    ) -> None:
        super().__init__(spark, out_dir)
        states = revisions.initial_states(initial_cases)
        self._master = BatchTable(
            spark,
            self.output.path("case_master"),
            states.schema,
            revisions.latest_states,
        )
        if not self._master.exists():
            self._master.add(states, 0)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return revisions.revised_states(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._master.add(revisions.latest_states(batch_df), batch_id + 1)

    def result(self) -> DataFrame:
        return self._master.read()


class StockStatus(StreamJob):
    """Maintains stock sheet aggregates by case, direction and location in `case_presence`.

    The state store holds one row per key with its distinct dates, so duplicates count once however late they arrive.
    Status is computed on read because a new stock count also changes the status of cases that it does not list.
    """

    table = "stock_rows"

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self._presence = BatchTable(
            spark,
            self.output.path("case_presence"),
            "case_no string, direction string, loc string, entries int, first_day date, last_day date",
            max_by_key(*_PRESENCE_KEYS, by=["entries"]),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        entry_count = F.size(F.collect_set("seen_on")) + F.bool_or(
            F.col("seen_on").isNull()
        ).cast("int")
        by_location = stock.sightings(stream_df).groupBy(*_PRESENCE_KEYS)
        return by_location.agg(
            entry_count.alias("entries"),
            F.min("seen_on").alias("first_day"),
            F.max("seen_on").alias("last_day"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._presence.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        presence = self._presence.read()
        is_inbound = F.col("direction") == stock.IN
        case_summary = presence.groupBy("case_no").agg(
            sum_or_zero(F.when(is_inbound, F.col("entries"))).alias("in_count"),
            F.min(F.when(is_inbound, F.col("first_day"))).alias("first_in"),
            F.max(F.when(is_inbound, F.col("last_day"))).alias("last_seen"),
            F.bool_or(~is_inbound).alias("has_left"),
        )
        status = stock.onhand_status(F.col("latest_date"))
        return stock.with_latest_date(case_summary).select(
            "case_no", "in_count", "first_in", "last_seen", status
        )


def stream_master_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    follow: bool = False,
) -> DataFrame:
    """Replay the revisions as a stream, batch by batch, and return the updated master table."""
    tables = Tables(spark, data_dir)
    job = MasterUpsert(spark, out_dir, cases_of(tables))
    return job.replay(tables.read("case_revisions"), F.col("batch_no"), follow)


def stream_stock_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    follow: bool = False,
) -> DataFrame:
    """Replay the stock sheets as a stream and return every case's on-hand status."""
    stock_rows = Tables(spark, data_dir).read("stock_rows")
    batch_number = assign_even_batches(stock_rows, F.col("stock_row_id"), deliveries)
    return StockStatus(spark, out_dir).replay(stock_rows, batch_number, follow)
