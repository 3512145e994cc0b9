"""Exact near-duplicate grouping of embeddings, using int8 dot products as a prefilter.

Each unit vector is quantised to int8 codes with its own scale, leaving a quantisation error of known norm e.
By Cauchy-Schwarz, the dot product of two quantised vectors is within e1 + e2 + e1 e2 of their cosine similarity.
Only pairs whose upper bound reaches the threshold are recomputed in double precision, with no false negatives.

Exact duplicates are merged first. The distinct vectors are hashed into a p x p grid of blocks, where p is prime.
Modulo p, exactly one line passes through any two blocks, so each task takes the blocks on one line and multiplies
them tile by tile. For a given task size, the shuffle volume is near optimal (Afrati and Ullman, "Matching bounds
for the all-pairs MapReduce problem", 2013). Each task returns match counts and a spanning forest, never the pairs.
As with any exact high-dimensional search, the number of dot products is quadratic in the number of distinct vectors.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.llm.support.groups import SpanningForest, with_connected_components
from quaybook.llm.support.tasks import map_groups
from quaybook.operators.scale.hot_keys import join_group_stats
from quaybook.session import get_shuffle_partitions
from quaybook.sources.scratch import materialize

_LINE_KEY_COLUMNS = ("size", "slope", "intercept")

_TILE = 1024
_VALUES_PER_RECHECK = 2**20

# Fraction of candidate pairs in a tile above which one matrix product is faster than per-pair dot products.
_CROWDED_SHARE = 0.01

# Allows for double-precision rounding error.
_COSINE_TOLERANCE = 1e-9


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as `scales` times `codes`, with error norms bounded by `errors`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """L2-normalise finite, non-zero vectors and quantise them to int8."""
    unit_vectors = _l2_normalise(vectors)
    scales = abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return QuantisedVectors(
        codes,
        scales,
        np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        + _COSINE_TOLERANCE,
    )


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs from two tiles whose cosine similarity upper bound reaches the threshold."""
    # NumPy has no fast integer matmul, but float arithmetic is exact for integers that fit in the mantissa.
    dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    products = left.codes.astype(dtype) @ right.codes.astype(dtype).T

    # The right tile's maximum scale and error give a minimum dot product per row, which prunes nearly all pairs.
    min_estimates = threshold - left.errors - (1 + left.errors) * right.errors.max()
    min_products = np.where(
        min_estimates > 0,
        np.floor(min_estimates / (left.scales * right.scales.max())),
        -np.inf,
    )
    rows, columns = np.divmod(
        np.flatnonzero(products >= min_products.astype(dtype)[:, None]),
        len(right.codes),
    )

    estimates = products[rows, columns] * left.scales[rows] * right.scales[columns]
    is_candidate = (
        estimates + left.errors[rows] + (1 + left.errors[rows]) * right.errors[columns]
        >= threshold
    )
    return rows[is_candidate], columns[is_candidate]


def group_embeddings(
    embeddings: DataFrame, *, threshold: float = 0.9, task_values: int = 2**23
) -> DataFrame:
    """Group rows by matching every pair whose `embedding` cosine similarity is at least `threshold` in double precision.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, match nothing. Vectors of
    different dimensions are not compared. Duplicate rows match each other. A row with a null `vec_id` is matched
    like any other but is never marked `kept`.

    Args:
        task_values: upper bound on the average number of vector elements per task. Does not affect the result.

    Returns:
        One row per input row with `vec_id`, `n_links` (the number of direct matches), `component_id` (the smallest
        id in the connected component) and `kept`.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must lie between -1 and 1")
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    # Combine two hashes into 128 bits so that collisions between different vectors are negligible.
    node_id = F.concat_ws(
        ":", *[F.hex(F.xxhash64(F.lit(seed), vector)) for seed in (0, 1)]
    )
    hashed_df = embeddings.select(
        F.col("vec_id").cast("long"), F.when(is_valid, node_id).alias("node"), vector
    )
    distinct_df = materialize(
        hashed_df.dropna(subset="node")
        .groupBy("node")
        .agg(F.first(vector).alias("vector"), F.count("*").alias("copies"))
    )

    edges_df = materialize(
        map_groups(
            _replicate_to_grid_lines(distinct_df, task_values),
            _LINE_KEY_COLUMNS,
            lambda line: _compare_line_vectors(line, threshold),
            "a string, b string, n_links long",
        )
    )
    duplicate_counts_df = distinct_df.select(
        "node", (F.col("copies") - 1).alias("n_links")
    )
    degrees_df = (
        duplicate_counts_df.union(edges_df.select("a", "n_links"))
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    components_df = with_connected_components(
        materialize(hashed_df.select("vec_id", "node")), "vec_id", edges_df, degrees_df
    )
    component_id = F.coalesce("component_id", "vec_id")
    return components_df.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _replicate_to_grid_lines(distinct_df: DataFrame, task_values: int) -> DataFrame:
    """Replicate each vector to every grid line through its block. Each vector size has its own grid.

    Pairs within a block are compared on the block's vertical line, where `block` is null.
    """
    num_partitions = get_shuffle_partitions(distinct_df.sparkSession)
    sized_df = distinct_df.withColumn("size", F.size("vector"))
    side_for_memory = F.ceil(F.count("*") * F.col("size") / task_values)
    side_for_parallelism = F.least(
        F.ceil(F.count("*") / _TILE), F.lit(math.isqrt(num_partitions))
    )
    sides_df = sized_df.groupBy("size").agg(
        F.greatest(side_for_memory, side_for_parallelism, F.lit(2)).alias("side")
    )
    grid_df = join_group_stats(
        sized_df, sides_df.withColumn("side", _next_prime(F.col("side"))), ["size"]
    )

    side, slope = F.col("side"), F.col("slope")
    x, y = (F.pmod(F.xxhash64(F.lit(axis), "node"), side) for axis in range(2))
    grid_df = grid_df.withColumn(
        "slope", F.explode(F.sequence(F.lit(0), side))
    ).withColumns(
        {
            "intercept": F.when(slope < side, F.pmod(y - slope * x, side)).otherwise(x),
            "block": F.when(slope < side, x),
        }
    )
    return grid_df.select(
        *_LINE_KEY_COLUMNS, "block", "node", "copies", "vector"
    ).repartition(num_partitions, *_LINE_KEY_COLUMNS)


def _next_prime(n: Column) -> Column:
    """Return the smallest prime >= n, for n >= 2. Bertrand's postulate guarantees one below 2n."""

    def is_prime(number: Column) -> Column:
        return ~F.exists(
            F.sequence(F.lit(1), F.floor(F.sqrt(number))),
            lambda divisor: (divisor > 1) & (number % divisor == 0),
        )

    return F.filter(F.sequence(n, 2 * n), is_prime)[0]


def _compare_line_vectors(line: pa.Table, threshold: float) -> list:
    """Return the node id, local component root and matching row count of each vector with a match on this line."""
    vectors = (
        line["vector"].combine_chunks().flatten().to_numpy().reshape(len(line), -1)
    )
    row_counts = line["copies"].to_numpy()
    nodes = line["node"]
    blocks = (
        np.arange(len(line)) if line["block"].null_count else line["block"].to_numpy()
    )

    degrees = np.zeros(len(vectors), np.int64)
    forest = SpanningForest(len(vectors))
    for left, right in _find_cross_block_pairs(vectors, blocks, threshold):
        np.add.at(degrees, left, row_counts[right])
        np.add.at(degrees, right, row_counts[left])
        forest.link(left, right)
    matched_idx = np.flatnonzero(degrees)
    return [
        nodes.take(matched_idx),
        nodes.take(forest.roots[matched_idx]),
        degrees[matched_idx],
    ]


def _find_cross_block_pairs(
    vectors: np.ndarray, blocks: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of matching vectors in different blocks, each pair once."""
    tiles = [
        (start, quantise(vectors[start : start + _TILE]))
        for start in range(0, len(vectors), _TILE)
    ]
    for (left_start, left_tile), (
        right_start,
        right_tile,
    ) in combinations_with_replacement(tiles, 2):
        rows, columns = find_candidate_pairs(left_tile, right_tile, threshold)
        mask = blocks[left_start:][rows] != blocks[right_start:][columns]
        if left_start == right_start:
            mask &= rows < columns
        if mask.any():
            rows, columns = rows[mask], columns[mask]
            is_match = _verify_candidate_pairs(
                vectors[left_start : left_start + _TILE],
                vectors[right_start : right_start + _TILE],
                rows,
                columns,
                threshold,
            )
            yield left_start + rows[is_match], right_start + columns[is_match]


def _verify_candidate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the candidate pairs from two tiles that reach the threshold in double precision.

    Dense candidate sets are verified with one matrix product of the vectors that passed the prefilter. That can
    round differently, so borderline pairs are always checked individually to keep their result independent of the
    rest of the tile.
    """
    is_match = np.zeros(len(rows), bool)
    undecided = np.arange(len(rows))
    if len(rows) > _CROWDED_SHARE * len(left) * len(right):
        left_mask = np.bincount(rows, minlength=len(left)) > 0
        right_mask = np.bincount(columns, minlength=len(right)) > 0
        similarities = (
            _l2_normalise(left[left_mask]) @ _l2_normalise(right[right_mask]).T
        )
        margins = (
            similarities[
                (np.cumsum(left_mask) - 1)[rows], (np.cumsum(right_mask) - 1)[columns]
            ]
            - threshold
        )
        is_match = margins >= 0
        undecided = np.flatnonzero(abs(margins) < _COSINE_TOLERANCE)
    batch_size = max(1, _VALUES_PER_RECHECK // left.shape[1])
    for start in range(0, len(undecided), batch_size):
        pair_idx = undecided[start : start + batch_size]
        is_match[pair_idx] = (
            _cosine_similarities(left[rows[pair_idx]], right[columns[pair_idx]])
            >= threshold
        )
    return is_match


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_to_safe_range(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_to_safe_range(left)
    right = _rescale_to_safe_range(right)
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )


def _rescale_to_safe_range(vectors: np.ndarray) -> np.ndarray:
    """Return float64 vectors whose squared norms won't overflow or underflow. Power-of-two scaling preserves cosines."""
    if vectors.dtype != np.float64:
        return vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
