import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from quaybook.llm import sentence_pieces
from quaybook.llm.sentence_pieces import DEFAULT_MODEL, LibraryMismatchError, PieceCodec
from quaybook.llm.support.files import read_vocabulary
from quaybook.llm.support.segments import ID_TYPE, pack_ids
from tests.llm.corpus import documents, sort_null_safe, make_edge_case_rows

FRAGMENTS = [*" ▁\n\t\x00aaeinst-=.19é語😀", "   ", " " * 17, "the", "<s>", "<0x0A>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text()

# Cover unknown and control IDs, byte IDs, encodings of spaces and the whitespace marker, and arbitrary IDs.
SPACE_TOKEN_IDS = st.sampled_from([35, 229, 153, 132, 259, 28705])
TOKEN_IDS = (
    st.integers(0, 2) | st.integers(3, 258) | SPACE_TOKEN_IDS | st.integers(0, 31_999)
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(None, DEFAULT_MODEL))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(read_vocabulary(None, DEFAULT_MODEL))


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_and_heap_merge_match_sentencepiece(codec, library, texts):
    expected = library.encode(texts, add_eos=True)
    assert (
        codec.encode(pa.array(texts, pa.binary()), check=False).to_pylist() == expected
    )
    assert [codec.merge(library.normalize(text)) for text in texts] == [
        ids[:-1] for ids in expected
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(st.lists(TOKEN_IDS, max_size=12), min_size=1, max_size=5))
def test_decode_matches_sentencepiece(codec, library, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())), check=False)
    assert decoded == [library.decode(ids) if ids else "" for ids in id_lists]


def test_vectorized_merge_matches_heap_merge_across_text_lengths(codec, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(token_id)
        for token_id in range(259, library.get_piece_size())
    ]
    texts = ["".join(rng.choices(pieces, k=12))[: i % 40] for i in range(4000)]
    texts += [char * count for char in "▁a=-\n" for count in range(40)]
    merged = [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in codec.merge_all(texts).to_pylist()
    ]
    assert merged == list(map(codec.merge, texts))


def test_validation_raises_on_incorrect_merge(monkeypatch):
    monkeypatch.setattr(
        PieceCodec, "merge_all", lambda self, texts: pack_ids([[5]] * len(texts))
    )
    with pytest.raises(LibraryMismatchError):
        PieceCodec(read_vocabulary(None, DEFAULT_MODEL)).encode(
            pa.array([b"some words"]), check=True
        )


def test_edge_case_round_trip_matches_sentencepiece(spark, library):
    id_lists = [
        library.encode(text or "", add_eos=True) for _, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, ids, library.decode(ids))
        for (doc_id, _), ids in zip(make_edge_case_rows(), id_lists)
    ]
    docs_df = documents(spark, make_edge_case_rows())
    assert sort_null_safe(sentence_pieces.round_trip(docs_df)) == sort_null_safe(
        expected
    )
    decoded_df = sentence_pieces.decode(
        sentence_pieces.encode(docs_df, check=False), check=False
    )
    assert sort_null_safe(decoded_df) == sort_null_safe(
        (doc_id, text) for doc_id, _, text in expected
    )


def test_invalid_token_ids_decode_to_null(spark):
    rows = [(1, None), (2, []), (3, [None]), (4, [32_000]), (5, [-1, 5]), (6, [1, 2])]
    decoded_df = sentence_pieces.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<long>").coalesce(1)
    )
    assert sort_null_safe(decoded_df) == [
        (1, None),
        (2, ""),
        (3, None),
        (4, None),
        (5, None),
        (6, ""),
    ]


def test_handles_empty_input(spark):
    assert sentence_pieces.decode(
        sentence_pieces.encode(documents(spark, []))
    ).isEmpty()
