"""A merge-on-read Parquet table for streaming writes, with write cost proportional to the micro-batch size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaybook.sources.storage import join
from quaybook.sources.versioned import VersionedTable

BATCHES_PER_SNAPSHOT = 16

Merge = Callable[[DataFrame], DataFrame]


class MissingBatchError(RuntimeError):
    """Raised when an earlier batch is missing, so a read would return incomplete data."""


def max_by_key(*keys: str, by: Sequence[str]) -> Merge:
    """Return a merge function that keeps the row with the greatest `by` values for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        other_columns = [
            name for name in rows.columns if name not in keys and name not in by
        ]
        max_rows = rows.groupBy(*keys).agg(
            F.max(F.struct(*by, *other_columns)).alias("row")
        )
        return max_rows.select(*keys, "row.*").select(*rows.columns)

    return merge


class BatchTable:
    """Stores each batch separately and combines them with `merge` on read.

    A batch becomes visible once committed. Writes are idempotent: a batch retried after a restart overwrites its
    previous output. Every `BATCHES_PER_SNAPSHOT` batches, the table is compacted into a snapshot. Reads start from
    that snapshot, and later batches reuse the directories of the compacted ones.

    Args:
        merge: reduces rows of `schema` to one per key; its input may include its own earlier output.
            If omitted, the table is the union of all batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Merge | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._merge = merge or (lambda rows: rows)
        # In both tables, the version number is the count of batches processed so far.
        self._batches = VersionedTable(
            spark, join(folder, "batches"), backups=2 * BATCHES_PER_SNAPSHOT
        )
        self._snapshots = VersionedTable(spark, join(folder, "snapshots"), backups=1)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch. Batch IDs must be consecutive, starting at 0."""
        if (
            batch_id - max(self._snapshots.versions(), default=0)
            >= BATCHES_PER_SNAPSHOT
        ):
            self._snapshots.write(
                self._merge(self.unmerged(before=batch_id)), version=batch_id
            )
        self._batches.write(rows, version=batch_id + 1)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._batches.exists()

    def read(self) -> DataFrame:
        """Read and merge all committed batches."""
        return self._merge(self.unmerged())

    def folder_of(self, batch_id: int) -> str:
        """Return the path of a recent batch as written, including any columns outside the table schema."""
        return self._batches.versions()[batch_id + 1]

    def unmerged(self, before: int | None = None) -> DataFrame:
        """Read the stored rows of all committed batches, or those with IDs below `before`, without merging."""
        snapshots = self._snapshots.versions()
        batches = self._batches.versions()
        count = max(batches, default=0) if before is None else before
        compacted = max(
            (version for version in snapshots if version <= count), default=0
        )
        if missing := [
            version - 1
            for version in range(compacted + 1, count + 1)
            if version not in batches
        ]:
            raise MissingBatchError(f"{self._folder} lacks the batches {missing}")
        paths = ([snapshots[compacted]] if compacted else []) + [
            batches[n] for n in range(compacted + 1, count + 1)
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)
