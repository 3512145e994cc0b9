"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Identical fingerprints are deduplicated first. When split into more than `radius` blocks, two matching fingerprints
differ in at most `radius` of them (Manku, Jain and Das Sarma, 2007), so each fingerprint only needs to probe the
trees of the buckets keyed by its own blocks. Buckets are grouped into shards of bounded size, with oversized
buckets split across several shards. Each shard's trees are built once, on an executor.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from quaybook.functions import ColumnOrName
from quaybook.llm.bk_forest import BKForest
from quaybook.llm.support.groups import SpanningForest, with_connected_components
from quaybook.llm.support.tasks import as_list, map_batches, map_groups, map_texts
from quaybook.operators.scale.hot_keys import join_group_stats
from quaybook.session import get_shuffle_partitions
from quaybook.sources.scratch import materialize, materialize_with_metric

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 2**17
MAX_BROADCAST_BYTES = 8 * 2**20

_SEED = 42
_SHINGLES_PER_STEP = 2**16 - 1

# The block count is increased until the expected number of unrelated fingerprints per bucket is at most this.
_MEAN_BUCKET_SIZE = 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than `shingle_words` is
    treated as a single shingle. A text with no words has fingerprint 0.
    """
    words = text.lower().split()
    size = min(shingle_words, len(words))
    hashes = map(
        xxh64_digest,
        map(b" ".join, zip(*(words[offset:] for offset in range(size)))),
        repeat(_SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - size + 1), "big", signed=True
    )


def fingerprints(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    passthrough_cols: Sequence[ColumnOrName] = ("doc_id",),
) -> DataFrame:
    """Return `passthrough_cols` and a `fingerprint` computed over each document's full `text`."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.BinaryArray) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in as_list(texts)]]

    return map_texts(
        documents, compute_fingerprints, "fingerprint long", passthrough_cols
    )


def group_fingerprints(
    rows: DataFrame,
    *,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `component_id`, the minimum id in each connected component, to rows of `doc_id` and `fingerprint`.

    Rows with a null id are matched like any other; a component with only null ids has a null `component_id`.
    Also adds `component`, a representative fingerprint that uniquely identifies each component.

    Args:
        max_distance: maximum Hamming distance (inclusive) at which two fingerprints match.
        shard_size: approximate number of tree nodes per shard.
        max_broadcast_bytes: broadcast threshold for the trees' total size. Above it, each tree is shuffled only to
            the tasks that probe it. Neither this nor `shard_size` affects the result.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must lie between 0 and 15")
    members = materialize(rows.withColumnRenamed("fingerprint", "node"))
    trees = _build_shard_trees(
        members.select("node").dropna().distinct(), max_distance, shard_size
    )
    edges = _probe_shards(trees, max_distance, max_broadcast_bytes)
    return with_connected_components(members, "doc_id", edges).withColumnRenamed(
        "node", "fingerprint"
    )


def group_documents(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` per row. Null, empty and blank texts count as duplicates."""
    grouped = group_fingerprints(
        fingerprints(documents, shingle_words), max_distance=max_distance
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def deduplicate_documents(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the smallest `doc_id` (nulls last) from each near-duplicate group, unchanged.

    Ties are broken by a hash of the row content. Only one copy of an exact duplicate row is kept.
    """
    sort_key = _row_sort_key().alias("identity")
    fingerprinted = fingerprints(documents, shingle_words, ["doc_id", sort_key])
    grouped = group_fingerprints(fingerprinted, max_distance=max_distance)
    keys_to_keep = grouped.groupBy("component").agg(F.min("identity").alias("identity"))
    row_num = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    deduped = (
        documents.select(sort_key, F.struct("*").alias("document"))
        .withColumn("copy", row_num)
        .filter("copy = 1")
    )
    return deduped.join(keys_to_keep, "identity", "left_semi").select("document.*")


def _row_sort_key() -> Column:
    content_hash = F.xxhash64(F.struct("*").cast("string"))
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id"),
        content_hash.alias("content"),
    )


def _bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `radius` are equal under at least one mask."""
    min_bits = math.log2(max(1, num_fingerprints / _MEAN_BUCKET_SIZE))
    blocks = next(
        blocks
        for blocks in range(radius + 1, 65)
        if 64 * (blocks - radius) / blocks >= min_bits
    )
    masks = [
        2 ** (64 * (block + 1) // blocks) - 2 ** (64 * block // blocks)
        for block in range(blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(masks, blocks - radius)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_shard_trees(nodes: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Build one BK-forest row per (`cell`, `shard`). Cells hold whole buckets; only oversized cells are split."""
    nodes, num_nodes = materialize_with_metric(nodes, F.count("*"))
    masks = _bucket_masks(num_nodes, radius)
    num_cells = max(
        get_shuffle_partitions(nodes.sparkSession),
        math.ceil(2 * num_nodes * len(masks) / shard_size),
    )
    buckets = [
        F.xxhash64(F.lit(i), F.col("node").bitwiseAND(mask))
        for i, mask in enumerate(masks)
    ]
    entries = nodes.withColumn("bucket", F.explode(F.array(*buckets)))
    entries = entries.withColumn("cell", F.pmod("bucket", F.lit(num_cells)))
    hot_cells = (
        entries.groupBy("cell")
        .agg(F.ceil(F.count("*") / shard_size).alias("shards"))
        .filter("shards > 1")
    )
    entries = join_group_stats(entries, hot_cells, ["cell"], "left").fillna(1, "shards")
    entries = entries.withColumn("shard", F.pmod(F.xxhash64("node"), "shards"))

    def build_forest(shard: pa.Table) -> list:
        forest = BKForest.build(shard["bucket"].to_numpy(), shard["node"].to_numpy())
        return [
            shard["cell"][:1],
            shard["shard"][:1],
            shard["shards"][:1],
            [[array.tobytes() for array in forest]],
        ]

    return map_groups(
        entries,
        ["cell", "shard"],
        build_forest,
        "cell long, shard long, shards long, forest array<binary>",
    )


def _probe_shards(trees: DataFrame, radius: int, max_broadcast_bytes: int) -> DataFrame:
    """Query each shard's fingerprints against its own trees and those of lower-numbered shards in the same cell."""
    trees, size_bytes = materialize_with_metric(
        trees, F.sum(F.expr("aggregate(forest, 0L, (n, part) -> n + length(part))"))
    )
    probes = trees.select(
        "cell",
        F.col("shard").alias("asker"),
        F.slice("forest", 1, 2).alias("probes"),
        F.explode(F.sequence(F.lit(0), "shard")).alias("shard"),
    ).repartition(get_shuffle_partitions(trees.sparkSession), "cell", "shard", "asker")
    if size_bytes <= max_broadcast_bytes:
        shard_pairs = probes.join(F.broadcast(trees), ["cell", "shard"])
    else:
        replicated_trees = trees.withColumn(
            "asker", F.explode(F.sequence("shard", F.col("shards") - 1))
        )
        shard_pairs = probes.join(replicated_trees, ["cell", "shard", "asker"])

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for pair in (row for batch in batches for row in zip(*batch.columns)):
            arrays, (buckets, queries) = (
                [np.frombuffer(buffer, np.int64) for buffer in side.as_py()]
                for side in pair
            )
            forest = BKForest(*arrays)
            nodes, node_indices = np.unique(
                np.append(queries, forest.fingerprints), return_inverse=True
            )
            union_find = SpanningForest(len(nodes))
            for query_indices, match_indices in forest.search(buckets, queries, radius):
                union_find.link(
                    node_indices[query_indices],
                    node_indices[len(queries) + match_indices],
                )
            roots = nodes[union_find.roots]
            yield [nodes[nodes != roots], roots[nodes != roots]]

    return map_batches(
        shard_pairs.select("forest", "probes"), find_edges, "a long, b long"
    )
