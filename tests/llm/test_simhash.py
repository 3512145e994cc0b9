import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quaybook.llm import bk_forest, simhash
from quaybook.llm.bk_forest import BKForest, distances
from tests.llm.corpus import (
    WORD,
    documents,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
    brute_force_components,
)


def reference_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_near_duplicate_fingerprints(count: int) -> np.ndarray:
    """Generate fingerprints, most within Hamming distance 5 of an earlier one. A third share their upper 32 bits."""
    rng = np.random.default_rng(count)
    fingerprints = rng.integers(0, 2**64, count, np.uint64)
    fingerprints[: count // 3] >>= np.uint64(32)
    for i in range(count // 3, count):
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(0, 6), replace=False)
        )
        fingerprints[i] = fingerprints[
            rng.integers(0, i + count // 10) % count
        ] ^ np.uint64(flip_mask)
    return fingerprints.view(np.int64)


@pytest.mark.parametrize("radius", [0, 3, 20, 64])
def test_bk_forest_search_matches_brute_force_within_buckets(radius, monkeypatch):
    monkeypatch.setattr(bk_forest, "_VISITS_PER_STEP", 500)
    fingerprints = np.append(make_near_duplicate_fingerprints(400), [0, -1, -1, 0])
    buckets = np.arange(len(fingerprints)) % 3
    forest = BKForest.build(buckets[buckets < 2], fingerprints[buckets < 2])
    actual_pairs = [
        pair
        for batch in forest.search(buckets, fingerprints, radius)
        for pair in zip(*batch)
    ]
    is_neighbour = (distances(fingerprints[:, None], forest.fingerprints) <= radius) & (
        buckets[:, None] == forest.buckets
    )
    assert sorted(actual_pairs) == list(zip(*np.nonzero(is_neighbour)))


def test_bk_forest_search_prunes_most_nodes(monkeypatch):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    forest = BKForest.build(np.zeros_like(fingerprints), fingerprints)
    visit_counts = []
    monkeypatch.setattr(
        bk_forest,
        "distances",
        lambda left, right: visit_counts.append(len(left)) or distances(left, right),
    )
    list(forest.search(np.zeros(50, np.int64), fingerprints[:50], 3))
    assert sum(visit_counts) < 0.2 * 50 * len(fingerprints)


@pytest.mark.parametrize(
    ("count", "tables"), [(0, 4), (10**7, 4), (10**9, 10), (10**11, 20)]
)
def test_bucket_masks_scale_with_fingerprint_count_without_false_negatives(
    count, tables
):
    masks = np.array(simhash._bucket_masks(count, 3))
    bits = np.int64(1) << np.arange(64)
    differences = (bits[:, None, None] | bits[:, None] | bits).ravel()
    assert len(masks) == tables
    assert (differences[:, None] & masks == 0).any(axis=1).all()


@pytest.mark.parametrize(
    "limits",
    [{}, {"shard_size": 150}, {"shard_size": 150, "max_broadcast_bytes": 0}],
    ids=str,
)
def test_groups_match_brute_force_regardless_of_sharding(spark, limits):
    fingerprints = make_near_duplicate_fingerprints(1500)
    ids = np.random.default_rng(1).permutation(1500)
    component_ids = brute_force_components(
        distances(fingerprints[:, None], fingerprints) <= 3, ids
    )
    fingerprints_df = spark.createDataFrame(
        zip(ids.tolist(), fingerprints.tolist()), "doc_id long, fingerprint long"
    )
    grouped_df = simhash.group_fingerprints(fingerprints_df, **limits).select(
        "doc_id", "component_id"
    )
    assert sort_null_safe(grouped_df) == sort_null_safe(
        zip(ids.tolist(), component_ids.tolist())
    )


def test_edge_case_fingerprints_match_reference(spark):
    grouped = simhash.group_documents(documents(spark, make_edge_case_rows())).collect()
    expected = (
        (doc_id, reference_fingerprint(text)) for doc_id, text in make_edge_case_rows()
    )
    assert sort_null_safe(
        (row.doc_id, row.fingerprint % 2**64) for row in grouped
    ) == sort_null_safe(expected)
    assert {row.doc_id for row in grouped if row.component_id == 0} == {
        0,
        1,
        2,
        3,
        None,
    }
    assert all(row.component_id == row.doc_id for row in grouped if row.fingerprint)
    assert spark.range(1).select(F.xxhash64(F.lit("two words"))).first()[
        0
    ] == simhash.fingerprint(b"Two\tWORDS")


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 5000)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    expected = [
        (3, text_a + " more"),
        (4, text_b),
        (4, generate_text(4, 50)),
        (None, text_c),
        (8, None),
    ]
    duplicates = [
        (7, text_a),
        (None, text_a),
        (9, text_a.upper()),
        (4, text_b),
        (None, text_c),
        (10, ""),
    ]
    docs_df = documents(spark, duplicates + expected)
    deduped_df = simhash.deduplicate_documents(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sort_null_safe(deduped_df.select("doc_id", "text")) == sort_null_safe(
        expected
    )


def test_handles_empty_input(spark):
    assert simhash.group_documents(documents(spark, [])).isEmpty()
