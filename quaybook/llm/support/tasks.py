"""Helpers for running this package's Python code in Spark tasks on bounded-size batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaybook.functions import ColumnOrName
from quaybook.sources.scratch import new_scratch_path
from quaybook.sources.storage import Storage

# Intermediate arrays use tens of bytes per byte of text, so Spark's batches are split into smaller slices.
SLICE_BYTES = 2 * 2**20

_contexts_with_library = WeakSet()


def map_batches(df: DataFrame, func: Callable, schema: str | StructType) -> DataFrame:
    """Apply `func` via `mapInArrow`. It takes the task's batches and yields lists of columns in `schema` order."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        release_freed_memory()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Apply `func` via `applyInArrow`. It maps a group to a list of columns; the caller must bound the group size."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(list(func(group)), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.BinaryArray], Sequence],
    schema: str,
    passthrough_cols: Sequence[ColumnOrName] = ("doc_id",),
    *,
    whole_rows: bool = False,
) -> DataFrame:
    """Return one row per document: `passthrough_cols`, followed by the columns `func` computes from the text bytes.

    Args:
        whole_rows: also pass through all input columns in a `document` struct. A string `text` column is then
            read from the struct to avoid sending it to Python twice.
    """
    cols = (
        [*passthrough_cols, F.struct("*").alias("document")]
        if whole_rows
        else passthrough_cols
    )
    text_in_struct = whole_rows and dict(documents.dtypes).get("text") == "string"
    df = (
        documents.select(*cols)
        if text_in_struct
        else documents.select(*cols, to_utf8_bytes("text").alias("_text"))
    )

    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column(
            "_text", batch["document"].field("text").cast(pa.binary()).fill_null(b"")
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for *columns, texts in iter_text_slices(
            map(with_text, batches) if text_in_struct else batches
        ):
            yield [*columns, *func(texts)]

    return map_batches(
        df,
        process_batches,
        StructType([*documents.select(*cols).schema, *StructType.fromDDL(schema)]),
    )


def to_utf8_bytes(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).cast("binary")


def iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Yield batch slices as column lists, with about `SLICE_BYTES` in the last column. Texts are never split."""
    for batch in batches:
        texts = batch.columns[-1].cast(pa.binary())
        for start, stop in find_runs(get_value_offsets(texts)[:-1] // SLICE_BYTES):
            yield [column[start:stop] for column in (*batch.columns[:-1], texts)]


def find_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the (start, stop) indices of each run of equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return list(zip(boundaries, boundaries[1:])) if len(values) else []


def get_value_offsets(values: pa.BinaryArray) -> np.ndarray:
    """Return each value's start offset in `get_value_bytes(values)`, followed by the final end offset."""
    offsets = _raw_offsets(values)
    return offsets - offsets[0]


def get_value_bytes(values: pa.BinaryArray) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all values."""
    offsets = _raw_offsets(values)
    return np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]


def binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting `content` at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_list(values: pa.BinaryArray | pa.StringArray) -> list:
    """Convert to a Python list, about 20x faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def ship_library(spark: SparkSession) -> None:
    """Make the `quaybook` package importable on all executors, including those added later."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [("quaybook", files("quaybook"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    storage = Storage(spark)
    path = new_scratch_path(spark, "quaybook") + ".zip"
    storage.write_bytes(path, zip_buffer.getvalue())
    context.addPyFile(storage.uri(path))
    _contexts_with_library.add(context)


def release_freed_memory() -> None:
    """Return unused memory to the OS. Workers outlive tasks, and the JVM or other pool cannot use what one retains."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _raw_offsets(values: pa.BinaryArray) -> np.ndarray:
    return np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    )
