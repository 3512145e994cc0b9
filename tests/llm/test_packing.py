import math
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaybook.llm.packing import (
    OpenBinIndex,
    assemble_sequences,
    chunk_documents,
    pack_sequences,
)
from tests.llm.corpus import (
    documents,
    fail_first_attempt,
    sort_null_safe,
    reference_token_ids,
    make_edge_case_rows,
    unpack_token_ids,
)


def reference_best_fit(lengths, capacity, max_open_bins):
    bin_loads, open_bins, offsets = [], [], []
    for length in lengths:
        best_bin = max(
            (i for i in open_bins if bin_loads[i] + length <= capacity),
            key=bin_loads.__getitem__,
            default=None,
        )
        if best_bin is None:
            if len(open_bins) == max_open_bins and length < capacity:
                open_bins.remove(max(open_bins, key=bin_loads.__getitem__))
            best_bin = len(bin_loads)
            bin_loads.append(0)
            open_bins.append(best_bin)
        offsets.append(bin_loads[best_bin])
        bin_loads[best_bin] += length
        open_bins = [bin_id for bin_id in open_bins if bin_loads[bin_id] < capacity]
    return offsets, len(bin_loads)


def validate_and_group_sequences(rows, capacity):
    """Group chunks by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(chunk.length for chunk in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=80), st.integers(1, 5))
def test_bitset_index_matches_reference_best_fit(lengths, max_open_bins):
    bins = OpenBinIndex(20, max_open_bins)
    bin_ids, offsets = zip(*map(bins.place, lengths))
    assert (list(offsets), len(set(bin_ids))) == reference_best_fit(
        lengths, 20, max_open_bins
    )


def test_closes_fullest_bin_first():
    bins = OpenBinIndex(10, 2)
    assert [bins.place(length) for length in (6, 9, 7, 1, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
    ]
    with pytest.raises(ValueError):
        bins.place(11)


def test_splits_edge_case_rows_only_above_capacity_and_preserves_tokens(spark):
    rows = [
        *make_edge_case_rows(),
        (50, " the" * 63),
        (51, " the" * 64),
        (52, " the" * 127),
    ]
    expected = []
    for doc_id, text in rows:
        ids = reference_token_ids(text)
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for chunk_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append((doc_id, chunk_index, start, stop - start, ids[start:stop]))
    packed_df = pack_sequences(
        chunk_documents(documents(spark, rows), capacity=64),
        capacity=64,
        open_bins=4,
        stream_pieces=500,
    )
    chunks = packed_df.collect()
    assert sort_null_safe(
        (*chunk[:4], unpack_token_ids(chunk.ids)) for chunk in chunks
    ) == sort_null_safe(expected)

    sequences = validate_and_group_sequences(chunks, 64)
    assembled = assemble_sequences(packed_df).collect()
    assert len(assembled) == len(sequences)
    for sequence in assembled:
        assert sequence.ids == b"".join(
            chunk.ids for chunk in sequences[sequence.sequence_id]
        )
        assert [chunk.doc_id for chunk in sequence.pieces] == [
            chunk.doc_id for chunk in sequences[sequence.sequence_id]
        ]


def test_packing_is_near_optimal_and_deterministic_across_repartitioning_and_retries(
    spark,
):
    rng = random.Random(1)
    rows = [
        (doc_id, 0, min(2048, int(rng.lognormvariate(6.3, 0.9)) + 1), "old")
        for doc_id in range(12_000)
    ]
    chunks_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, offset string"
    )
    packed = pack_sequences(chunks_df, open_bins=1000, stream_pieces=4000).collect()
    assert len(validate_and_group_sequences(packed, 2048)) <= 1.003 * math.ceil(
        sum(row[2] for row in rows) / 2048
    )
    assert sort_null_safe(
        fail_first_attempt(
            pack_sequences(chunks_df.repartition(5), open_bins=1000, stream_pieces=4000)
        )
    ) == sort_null_safe(packed)


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(
        pack_sequences(chunk_documents(documents(spark, [])))
    ).isEmpty()
