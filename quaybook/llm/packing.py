"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Documents are split only when they exceed the sequence length. Chunks are hash-partitioned into streams, and each
stream is packed by a single task with a bounded number of open sequences (Csirik and Johnson, "Bounded space
on-line bin packing: best is better than first", 2001).
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from quaybook.functions import quote_identifier
from quaybook.llm.support.files import read_vocabulary
from quaybook.llm.support.segments import ID_TYPE
from quaybook.llm.support.tasks import binary_array, map_batches, map_texts, find_runs
from quaybook.llm.support.tokenizer import DEFAULT_TOKENIZER, text_encoder
from quaybook.session import get_shuffle_partitions
from quaybook.sources.scratch import materialize_with_metric

SEQUENCE_LENGTH = 2048


class OpenBinIndex:
    """An index of up to `limit` open bins, keyed by remaining capacity.

    Bit f of the bitset is set when an open bin has exactly f free slots. The best fit for a chunk is therefore
    the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity = capacity
        self._limit = limit
        self._bitset = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._open = 0
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit bin, or a new bin if none fits. Return the bin ID and the offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot be packed into sequences of {self._capacity}"
            )
        if candidate_bits := self._bitset >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(_lowest_set_bit(self._bitset))
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if remaining := free_space - length:
            self._by_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def chunk_documents(
    documents: DataFrame,
    *,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into chunks of `capacity` tokens; only the first may be shorter.

    Returns:
        `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`, and `ids` as
        little-endian unsigned 32-bit integers. Null or empty text produces one chunk containing only `end_id`.
    """
    tokenizer_definition = read_vocabulary(tokenizer_file, DEFAULT_TOKENIZER)

    def chunk_batch(texts: pa.BinaryArray) -> list:
        ids, offsets = text_encoder(tokenizer_definition).encode(texts, end_id)
        counts = -(-np.diff(offsets) // capacity)
        cumulative_counts = np.cumsum(counts)
        chunks_after = np.repeat(cumulative_counts, counts) - np.arange(
            1, cumulative_counts[-1] + 1
        )
        chunk_ends = np.repeat(offsets[1:], counts) - capacity * chunks_after
        chunks = binary_array(ids, np.append(0, chunk_ends) * ID_TYPE.itemsize)
        return [
            counts * capacity - np.diff(offsets),
            pa.ListArray.from_arrays(np.append(0, cumulative_counts), chunks),
        ]

    chunked_df = map_texts(
        documents, chunk_batch, "shortfall long, pieces array<binary>"
    )
    return chunked_df.select(
        "doc_id", "shortfall", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        F.greatest(
            F.col("piece").cast("long") * capacity - F.col("shortfall"), F.lit(0)
        ).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack_sequences(
    chunks_df: DataFrame,
    *,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = 8192,
    stream_pieces: int = 65_536,
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk, replacing any existing columns with those names.

    Each chunk goes to the open sequence with the tightest fit. If none fits and `open_bins` sequences are
    already open, the fullest is permanently closed. Each stream is processed in buckets of about `open_bins`
    chunks, sorted by descending length so that short chunks fill the gaps left by long ones.
    The result is independent of input partitioning. Duplicate rows are packed like any other rows.

    Args:
        chunks_df: `doc_id`, `piece` and a `length` from 1 to `capacity`, as returned by `chunk_documents`.
            Other columns are passed through; drop `ids` if only the layout is needed.
        stream_pieces: upper bound on the mean chunk count per stream. Each stream ends with a few
            underfilled sequences.
    """
    if min(capacity, open_bins, stream_pieces) < 1:
        raise ValueError("capacity, open_bins and stream_pieces must be positive")
    chunks_df = chunks_df.drop("sequence_id", "offset")
    # Materialize a row ID as a tiebreaker so the sort order is deterministic across task retries.
    indexed_df = chunks_df.select(
        F.struct("*").alias("item"), F.monotonically_increasing_id().alias("row")
    )
    materialized_df, num_chunks = materialize_with_metric(indexed_df, F.count("*"))
    num_streams = max(1, math.ceil(num_chunks / stream_pieces))
    buckets_per_stream = max(1, math.ceil(num_chunks / num_streams / open_bins))
    bucket = F.pmod(
        F.xxhash64("item.doc_id", "item.piece", "item.length"),
        F.lit(num_streams * buckets_per_stream),
    )
    sorted_df = (
        materialized_df.withColumn("stream", bucket % num_streams)
        .repartition(
            min(num_streams, get_shuffle_partitions(chunks_df.sparkSession)), "stream"
        )
        .sortWithinPartitions(
            "stream", bucket, F.desc("item.length"), "item.doc_id", "item.piece", "row"
        )
        .select("item", "stream", F.coalesce("item.length", F.lit(0)).alias("length"))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        current_stream, bins = None, None
        for batch in batches:
            stream_ids, lengths = (
                batch["stream"].to_numpy(),
                batch["length"].to_numpy().tolist(),
            )
            for start, stop in find_runs(stream_ids):
                if stream_ids[start] != current_stream:
                    current_stream, bins = stream_ids[start], OpenBinIndex(
                        capacity, open_bins
                    )
                bin_ids, offsets = np.array(
                    [bins.place(length) for length in lengths[start:stop]]
                ).T
                yield [
                    batch["item"][start:stop],
                    bin_ids * num_streams + current_stream,
                    offsets,
                ]

    schema = (
        StructType([sorted_df.schema["item"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    passthrough_cols = [f"item.{quote_identifier(name)}" for name in chunks_df.columns]
    return map_batches(sorted_df, pack_partition, schema).select(
        *passthrough_cols, "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, `ids`, and `pieces` (document boundaries for attention masks)."""
    layout = F.struct("offset", "length", "doc_id", "piece")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.collect_list(layout).alias("pieces"),
    )
    return sequences_df.withColumn("pieces", F.sort_array("pieces"))


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
