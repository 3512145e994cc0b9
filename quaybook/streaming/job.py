"""Base class and helpers for streaming jobs: file source, checkpointing and replay of stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaybook.session import use_utc
from quaybook.sources.output import Output
from quaybook.sources.schemas import SCHEMAS
from quaybook.sources.storage import Storage, join
from quaybook.sources.tables import nullify_non_finite

DEFAULT_NUM_BATCHES = 4
FOLLOW_INTERVAL = "10 seconds"

_BATCH_COLUMN = "delivery"
_COMPLETE = "_COMPLETE"


class StreamJob(ABC):
    """Streams Parquet files from a directory and updates tables in `out_dir` after each micro-batch.

    The checkpoint is also stored in `out_dir`, so a job restarted with the same directory resumes where
    the last run stopped. Subclasses set the input `table` and define how each batch is processed.
    """

    table: str

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        use_utc(spark)
        self.spark = spark
        self.output = Output(spark, out_dir, "stream")
        self.inbox = self.output.path("inbox")

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the rows updated by each batch."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `transform` output. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    def start(self, source: str | None = None, **trigger) -> StreamingQuery:
        """Start streaming from `source` (the job's `inbox` by default). `trigger` is passed to the stream writer."""
        Storage(self.spark).make_folder(self.inbox)
        reader = self.spark.readStream.schema(SCHEMAS[self.table]).option(
            "recursiveFileLookup", True
        )
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        stream_df = reader.option("maxFileAge", "36500d").parquet(source or self.inbox)
        writer = self.transform(nullify_non_finite(stream_df)).writeStream.foreachBatch(
            self.store
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(
            outputMode="update", checkpointLocation=self.output.path("_checkpoint")
        )

    def replay(
        self, df: DataFrame, batch_number: Column, follow: bool = False
    ) -> DataFrame:
        """Replay stored rows through the job, one micro-batch per `batch_number`, and return its `result`.

        This backfills the tables before the job goes live on its inbox. The backfill runs once per
        `out_dir`: later calls only process batches that are still pending. Each batch is moved to the
        inbox by renaming its directory, so the file system must support atomic renames.

        Args:
            follow: keep streaming after the backfill and block until the query is stopped.
        """
        storage = Storage(self.spark)
        pending_dir = self.output.path("_pending")
        if not storage.exists(join(pending_dir, _COMPLETE)):
            df.withColumn(_BATCH_COLUMN, batch_number).write.parquet(
                pending_dir, "overwrite", partitionBy=_BATCH_COLUMN
            )
            storage.write_text(join(pending_dir, _COMPLETE), "")
        batch_dirs = [
            name
            for name in storage.names(pending_dir)
            if name.startswith(f"{_BATCH_COLUMN}=")
        ]
        with self._running() as query:
            for name in sorted(
                batch_dirs, key=lambda name: int(name.partition("=")[2])
            ):
                storage.move(join(pending_dir, name), join(self.inbox, name))
                query.processAllAvailable()
            # Wait again: a file listing started just before the last move may have ended the previous wait early.
            query.processAllAvailable()
        if follow:
            with self._running(processingTime=FOLLOW_INTERVAL) as query:
                query.awaitTermination()
        return self.result()

    @contextmanager
    def _running(self, **trigger) -> Iterator[StreamingQuery]:
        query = self.start(**trigger)
        try:
            yield query
        finally:
            query.stop()


def flag_new_keys(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Return each batch's distinct keys, with `is_new` marking those not seen in an earlier batch.

    Streaming `dropDuplicates` shuffles every duplicate to the same task, whereas an aggregation combines
    them map-side. A key is new if all of its rows have the same batch timestamp.
    """
    timestamped = stream_df.withColumn("batch_time", F.current_timestamp())
    return timestamped.groupBy(*keys).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )


def assign_even_batches(df: DataFrame, sort_key: Column, num_batches: int) -> Column:
    """Return a batch number column that splits `df` into `num_batches` roughly equal batches by `sort_key`."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        df.select(sort_key.alias("position")).approxQuantile(
            "position", quantiles, 0.01
        )
        if quantiles
        else []
    )
    return sum(((sort_key > bound).cast("int") for bound in bounds), F.lit(0))
