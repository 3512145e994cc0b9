import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaybook.llm import token_files
from quaybook.llm.formats import dac
from quaybook.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    fail_first_attempt,
    sort_null_safe,
    reference_token_ids,
    make_edge_case_rows,
    unpack_token_ids,
)


class CountingFile:
    def __init__(self, content: bytes) -> None:
        self.content, self.bytes_read = content, 0

    def size(self) -> int:
        return len(self.content)

    def read_at(self, nbytes: int, offset: int) -> bytes:
        self.bytes_read += nbytes
        return self.content[offset : offset + nbytes]


def serialize_token_ids(ids: np.ndarray) -> bytes:
    stream = pa.BufferOutputStream()
    dac.write(stream, pa.array([7]), np.array([len(ids)]), ids)
    return stream.getvalue().to_pybytes()


def make_skewed_ids(num_tokens: int, vocab_size: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.permutation(vocab_size)[rng.zipf(1.2, num_tokens) % vocab_size].astype(
        np.uint32
    )


@settings(deadline=None, derandomize=True)
@given(
    st.sampled_from([1, 7, 8, 9, 511, 512, 513, 1024, 5000]),
    st.sampled_from([1, 2, 256, 257, 70_000]),
    st.data(),
)
def test_any_token_range_round_trips(num_tokens, vocab_size, data):
    ids = make_skewed_ids(num_tokens, vocab_size)
    reader = dac.Reader(CountingFile(serialize_token_ids(ids)))
    start = data.draw(st.integers(0, num_tokens))
    stop = data.draw(st.integers(start, num_tokens))
    assert reader.tokens(start, stop).tolist() == ids[start:stop].tolist()
    assert reader.tokens(0, num_tokens).tolist() == ids.tolist()


def test_vocabulary_exceeding_uint16_range_round_trips():
    ids = np.random.default_rng(0).permutation(70_000).astype(np.uint32)
    assert np.array_equal(
        dac.Reader(CountingFile(serialize_token_ids(ids))).tokens(0, len(ids)), ids
    )


def test_random_access_reads_few_bytes_and_file_size_is_near_entropy():
    ids = make_skewed_ids(400_000, 5000)
    file = CountingFile(serialize_token_ids(ids))
    reader = dac.Reader(file)
    reader.token(0)
    for position in [*range(0, len(ids), 997), len(ids) - 1]:
        file.bytes_read = 0
        assert reader.token(position) == ids[position]
        assert file.bytes_read < 400
    counts = np.unique(ids, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert file.size() - 4 * len(counts) < 1.2 * entropy_bytes
    with pytest.raises(IndexError):
        reader.token(len(ids))


def test_optimal_levels_depend_on_token_frequencies():
    assert dac.find_optimal_levels(np.ones(256, int)) == [(8, 256)]
    assert dac.find_optimal_levels(np.array([1000] * 4 + [1] * 252)) == [
        (2, 4252),
        (6, 252),
    ]


def test_reader_rejects_truncated_or_non_dac_file():
    content = serialize_token_ids(make_skewed_ids(100, 50))
    for corrupted in (content[:-1], b"", b"x" + content[1:]):
        with pytest.raises(ValueError):
            dac.Reader(CountingFile(corrupted))


def test_edge_case_rows_form_ordered_stream_despite_task_failures(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        token_files, "materialize", lambda df: materialize(fail_first_attempt(df))
    )
    output_dir = str(tmp_path / "token files")
    manifest = token_files.write_tokens(
        documents(spark, make_edge_case_rows()[::-1]), output_dir, file_tokens=20
    ).collect()
    assert {file.name for file in (tmp_path / "token files").glob("*.dac")} == {
        entry.file for entry in manifest
    }

    stored_rows, stream = (
        token_files.read_documents(spark, output_dir).orderBy("start").collect(),
        [],
    )
    for row in stored_rows:
        assert (row.start, row.n_tokens) == (
            len(stream),
            len(unpack_token_ids(row.ids)),
        )
        stream += unpack_token_ids(row.ids)
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in make_edge_case_rows() if row[0] is not None),
    ]
    expected = (
        (doc_id, reference_token_ids(text)) for doc_id, text in make_edge_case_rows()
    )
    assert sort_null_safe(
        (row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows
    ) == sort_null_safe(expected)

    in_bounds = [*range(120), 5, 5, 70_000, len(stream) - 1]
    out_of_bounds = [None, -1, len(stream), 2**40]
    positions_df = spark.createDataFrame(
        [(position,) for position in in_bounds + out_of_bounds], "position long"
    )
    expected = [(position, stream[position]) for position in in_bounds] + [
        (position, None) for position in out_of_bounds
    ]
    assert sort_null_safe(
        token_files.lookup_tokens(positions_df, output_dir)
    ) == sort_null_safe(expected)


def test_empty_input_produces_empty_stream(spark, tmp_path):
    assert token_files.write_tokens(documents(spark, []), str(tmp_path)).isEmpty()
    assert token_files.read_documents(spark, str(tmp_path)).isEmpty()
