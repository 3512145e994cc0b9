import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaybook.llm import embedding_dedup
from quaybook.llm.embedding_dedup import (
    group_embeddings,
    find_candidate_pairs,
    quantise,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    sort_null_safe,
    brute_force_components,
)


def table(spark, rows, element_type="float"):
    df = spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    return df.select(
        "*",
        *[
            F.lit("clash").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "label", "size", "n_links"]
        ],
    )


def make_clustered_vectors(num_vectors: int, dim: int, num_clusters: int) -> np.ndarray:
    """Generate vectors with within-cluster cosine similarities of around 0.9."""
    rng = np.random.default_rng(dim)
    vectors = rng.normal(size=(num_clusters, dim))[
        rng.integers(0, num_clusters, num_vectors)
    ]
    vectors += rng.normal(0, 0.4, (num_vectors, dim))
    return (vectors * rng.lognormal(0, 3, (num_vectors, 1))).astype(np.float32)


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("size", [2, 64, 1100])
@pytest.mark.parametrize("threshold", [-0.2, 0.5, 0.86])
def test_candidate_pairs_have_full_recall_and_few_false_positives(size, threshold):
    vectors = make_clustered_vectors(300, size, 20)
    quantised = quantise(vectors)
    similarities = cosine_similarity_matrix(vectors)
    is_candidate = np.zeros(similarities.shape, bool)
    is_candidate[find_candidate_pairs(quantised, quantised, threshold)] = True
    assert quantised.codes.dtype == np.int8
    assert is_candidate[similarities >= threshold].all()
    assert not is_candidate[similarities < threshold - 0.05].any()


@pytest.mark.parametrize("crowded_share", [0, 1])
def test_dense_and_sparse_tiles_agree_at_threshold(monkeypatch, crowded_share):
    monkeypatch.setattr(embedding_dedup, "_CROWDED_SHARE", crowded_share)
    vectors = make_clustered_vectors(30, 64, 1)
    rows, columns = np.triu_indices(30, 1)
    similarities = embedding_dedup._cosine_similarities(vectors[rows], vectors[columns])
    for threshold in similarities:
        assert (
            embedding_dedup._verify_candidate_pairs(
                vectors, vectors, rows, columns, threshold
            )
            == (similarities >= threshold)
        ).all()


@pytest.mark.parametrize("block_count", [3, 200])
@pytest.mark.parametrize("crowded_share", [0, 1])
def test_cross_block_pairs_are_found_exactly_once_across_tiles(
    monkeypatch, crowded_share, block_count
):
    monkeypatch.setattr(embedding_dedup, "_CROWDED_SHARE", crowded_share)
    monkeypatch.setattr(embedding_dedup, "_TILE", 37)
    vectors = make_clustered_vectors(200, 8, 5)
    blocks = np.arange(200) % block_count
    pairs = [
        pair
        for batch in embedding_dedup._find_cross_block_pairs(vectors, blocks, 0.9)
        for pair in zip(*batch)
    ]
    adjacency = (cosine_similarity_matrix(vectors) >= 0.9) & (blocks[:, None] != blocks)
    assert sorted(pairs) == list(zip(*np.nonzero(np.triu(adjacency, 1))))


@pytest.mark.parametrize(
    ("task_values", "side"), [(10**6, 2), (200, 3), (150, 5), (75, 11)]
)
def test_each_pair_is_compared_on_exactly_one_grid_line(spark, task_values, side):
    rows = [(str(i), [1.0, float(i)], 1) for i in range(300)]
    distinct_vectors = spark.createDataFrame(
        rows, "node string, vector array<float>, copies long"
    )
    replicated = embedding_dedup._replicate_to_grid_lines(distinct_vectors, task_values)
    grid_lines = (
        replicated.groupBy(*embedding_dedup._LINE_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("node", "block")))
        .collect()
    )
    pair_counts = Counter(
        frozenset([left.node, right.node])
        for *_, members in grid_lines
        for left, right in combinations(members, 2)
        if left.block is None or left.block != right.block
    )
    assert list(pair_counts.values()) == [1] * math.comb(300, 2)
    assert sum(len(members) for *_, members in grid_lines) == 300 * (side + 1)
    assert max(len(members) for *_, members in grid_lines) < 2 * 300 / side


def test_groups_match_brute_force_on_skewed_data(crowded):
    vectors = make_clustered_vectors(900, 16, 90)
    vectors[:900:6], vectors[3:900:6] = vectors[1], vectors[1] * np.random.default_rng(
        0
    ).normal(1, 0.01, (150, 16))
    ids = np.random.default_rng(1).permutation(900) - 50
    adjacency = cosine_similarity_matrix(vectors) >= 0.9
    group_ids = brute_force_components(adjacency, ids)
    expected = zip(
        ids.tolist(),
        (adjacency.sum(axis=1) - 1).tolist(),
        group_ids.tolist(),
        (ids == group_ids).tolist(),
    )
    grouped = group_embeddings(
        table(crowded, list(zip(ids.tolist(), vectors.tolist()))), task_values=4000
    )
    assert sort_null_safe(grouped) == sort_null_safe(expected)


def test_handles_edge_case_vectors(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid),
        (10, [1.0, 0.0]),
        (11, make_unit_vector(0.9 + 1e-12)),
        (12, [0.9 - 1e-12, -make_unit_vector(0.9 - 1e-12)[1]]),
        (20, [1e200, 1e200, 0.0]),
        (21, [1e-200, 1e-200, 0.0]),
        (30, [5.0]),
        (30, [5.0]),
        (None, [2.0]),
        (31, [-5.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(8), 12, 31)]
    expected += [
        (10, 1, 10, True),
        (11, 1, 10, False),
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    expected += [(30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)]
    assert sort_null_safe(
        group_embeddings(table(spark, rows, "double"))
    ) == sort_null_safe(expected)


def test_similarity_threshold_is_inclusive(spark):
    grouped = group_embeddings(
        table(spark, [(1, [1.0, 0.0, 0.0, 0.0]), (2, [9.0, 3.0, 3.0, 1.0])])
    )
    assert sort_null_safe(grouped) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_empty_input_returns_no_groups(spark):
    assert group_embeddings(table(spark, [])).isEmpty()
