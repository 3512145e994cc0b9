"""Store a corpus as a single stream of token ids, with random access to any token without decoding the others.

A folder contains files in the `formats.dac` format and a manifest with each file's offset in the stream.
The manifest is written last, and files that it does not list are ignored.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.llm.formats import dac
from quaybook.llm.support.files import (
    MANIFEST_FILE,
    create_output_folder,
    new_file,
    open_file,
    read_vocabulary,
)
from quaybook.llm.support.segments import ID_TYPE
from quaybook.llm.support.tasks import (
    binary_array,
    map_batches,
    find_runs,
    iter_text_slices,
    to_utf8_bytes,
)
from quaybook.llm.support.tokenizer import DEFAULT_TOKENIZER, text_encoder
from quaybook.operators.scale.hot_keys import join_group_stats
from quaybook.session import get_shuffle_partitions
from quaybook.sources.scratch import materialize
from quaybook.sources.storage import Storage, join

TOKENS_PER_FILE = 2**23

_TOKENS_PER_BATCH = 2**19


def write_tokens(
    documents: DataFrame,
    folder: str,
    *,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and write the token ids in ascending `doc_id` order.

    A null or empty text produces only `end_id`. Null document ids sort first; rows with duplicate ids are all
    written, ordered by text hash. Task retries are idempotent: they write the same files under the same names.

    Args:
        folder: a new or empty folder accessible to all executors.
        file_tokens: the approximate number of tokens per file. Files roll over at document boundaries.

    Returns:
        The manifest: `file`, `start` (token offset in the stream), `n_tokens` and `n_documents`.
    """
    spark = documents.sparkSession
    vocabulary = read_vocabulary(tokenizer_file, DEFAULT_TOKENIZER)
    output_uri = create_output_folder(spark, folder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        token_offset = 0
        for doc_ids, texts in iter_text_slices(batches):
            ids, offsets = text_encoder(vocabulary).encode(texts, end_id)
            file_indices = (token_offset + offsets[:-1]) // file_tokens
            for start, stop in find_runs(file_indices):
                lengths = np.diff(offsets[start : stop + 1])
                yield file_indices[start], doc_ids[start:stop], lengths, ids[
                    offsets[start] : offsets[stop]
                ]
            token_offset += len(ids)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for file_index, slices in groupby(
            tokenize_batches(batches), key=lambda item: item[0]
        ):
            _, doc_ids, lengths, ids = zip(*slices)
            name = f"part-{partition_id:06d}-{file_index:05d}.dac"
            lengths = np.concatenate(lengths)
            ids = np.concatenate(ids)
            with new_file(join(output_uri, name)) as stream:
                dac.write(stream, pa.concat_arrays(doc_ids), lengths, ids)
            yield [[partition_id], [name], [token_offset], [len(ids)], [len(lengths)]]
            token_offset += len(ids)

    texts_df = documents.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    files = materialize(
        map_batches(
            sorted_df,
            write_partition,
            "part int, file string, at long, n_tokens long, n_documents long",
        )
    )

    # The unpartitioned window processes only one row per shuffle partition, regardless of the file count.
    partitions = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partitions = partitions.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"),
    )
    start = (F.col("before") + F.col("at")).alias("start")
    files.join(partitions, "part").select(
        "file", start, "n_tokens", "n_documents"
    ).write.parquet(join(folder, MANIFEST_FILE))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file manifest of a completed `write_tokens` run."""
    return spark.read.parquet(join(folder, MANIFEST_FILE))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids` (little-endian uint32)."""
    source_uri = Storage(spark).uri(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_file(join(source_uri, entry["file"])) as file:
                reader = dac.Reader(file)
                doc_ids, offsets = reader.documents()
                for start, stop in find_runs(offsets[:-1] // _TOKENS_PER_BATCH):
                    bounds = offsets[start : stop + 1]
                    ids = binary_array(
                        reader.tokens(bounds[0], bounds[-1]),
                        (bounds - bounds[0]) * ID_TYPE.itemsize,
                    )
                    yield [
                        doc_ids[start:stop],
                        entry["start"] + bounds[:-1],
                        np.diff(bounds),
                        ids,
                    ]

    files = read_manifest(spark, folder).repartitionByRange(
        get_shuffle_partitions(spark), "start"
    )
    return map_batches(
        files, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the `token_id` at each stream `position`, returning null if the position is null or out of range."""
    spark = positions.sparkSession
    source_uri = Storage(spark).uri(folder)
    range_bins = F.expr(
        f"sequence(start DIV {TOKENS_PER_FILE}, (start + n_tokens - 1) DIV {TOKENS_PER_FILE})"
    )
    files = read_manifest(spark, folder).withColumn("stretch", F.explode(range_bins))
    files = files.groupBy("stretch").agg(
        F.collect_list(F.struct("file", "start", "n_tokens")).alias("files")
    )

    position = F.col("position")
    lookups = positions.select(position.cast("long")).withColumn(
        "stretch", F.expr(f"position DIV {TOKENS_PER_FILE}")
    )
    matching_file = F.get(
        F.filter(
            "files", lambda f: position.between(f.start, f.start + f.n_tokens - 1)
        ),
        0,
    )
    file_offsets = join_group_stats(lookups, files, ["stretch"], "left").select(
        position,
        matching_file["file"].alias("file"),
        (position - matching_file["start"]).alias("place"),
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            file_names = batch["file"].to_numpy(zero_copy_only=False)
            offsets = batch["place"].to_pylist()
            for start, stop in find_runs(file_names):
                token_ids = [None] * (stop - start)
                if file_names[start]:
                    with open_file(join(source_uri, file_names[start])) as file:
                        token_ids = list(
                            map(dac.Reader(file).token, offsets[start:stop])
                        )
                yield [batch["position"][start:stop], token_ids]

    return map_batches(
        file_offsets.sortWithinPartitions("file", "place"),
        read_partition,
        "position long, token_id long",
    )
