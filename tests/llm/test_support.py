import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaybook.llm.support.files import create_output_folder, read_vocabulary
from quaybook.llm.support.groups import SpanningForest, with_group_minimum
from quaybook.llm.support.labels import clean_labels
from quaybook.llm.support.tasks import SLICE_BYTES, map_texts, iter_text_slices
from quaybook.llm.support.tokenizer import text_encoder
from quaybook.settings import SettingsError
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_null_safe,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　'.,!?<|aZsé9ßあ€😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]


def encode_texts(texts, vocab_name="byte_bpe_50k.json"):
    ids, offsets = text_encoder(read_vocabulary(None, vocab_name)).encode(
        pa.array(texts, pa.binary()), 0
    )
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_segmented_encoding_matches_full_text_encoding(texts):
    assert encode_texts(texts) == [reference_token_ids(text) for text in texts]


def test_full_cache_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(
        text_encoder(read_vocabulary(None, "byte_bpe_50k.json")), "cache_bytes", 1
    )
    for seed in range(3):
        assert encode_texts([generate_text(seed, 300)]) == [
            reference_token_ids(generate_text(seed, 300))
        ]


def test_word_bpe_vocabulary_uses_full_text_encoding():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert encode_texts(texts, "word_bpe_49k.json") == [
        reference_token_ids(text, "word_bpe_49k.json") for text in texts
    ]


def test_read_vocabulary_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(SettingsError, match="TOKENIZER_DIR"):
        read_vocabulary(None, "any.json")


def test_slices_are_bounded_and_do_not_split_texts():
    texts = [b"", b"a" * (3 * SLICE_BYTES), *[b"b" * (SLICE_BYTES // 3)] * 9, b""]
    slices = list(
        iter_text_slices(iter([pa.record_batch([pa.array(texts)], ["text"])]))
    )
    assert [
        text for (text_slice,) in slices for text in text_slice.to_pylist()
    ] == texts
    assert max(len(text_slice) for (text_slice,) in slices) <= 4


def test_non_empty_output_folder_is_rejected_and_unchanged(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        create_output_folder(spark, str(tmp_path))
    assert (tmp_path / "mine.txt").read_text() == "kept"


def test_clean_labels_drops_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
        (5, 7),
        (6, 0),
        (6, None),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")
    assert sort_null_safe(clean_labels(labels_df)) == [
        (1, True),
        (2, False),
        (6, False),
    ]


def test_group_minimum_distributes_skewed_key_across_partitions(crowded):
    skewed_df = crowded.range(5, 6005).withColumn(
        "key", F.when(F.col("id") % 10 > 0, -1).otherwise(F.col("id"))
    )
    result_df = with_group_minimum(skewed_df, "key", "id", "least", spread_by="id")
    assert result_df.filter(
        F.col("least") != F.when(F.col("key") < 0, 5).otherwise(F.col("id"))
    ).isEmpty()
    assert (
        result_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3000
    )


def test_spanning_forest_merges_shuffled_chain_into_one_component():
    nodes = np.random.default_rng(0).permutation(500)
    forest = SpanningForest(502)
    forest.link(nodes[:-1:2], nodes[1::2])
    forest.link(nodes[1:-1:2], nodes[2::2])
    assert forest.roots.tolist() == [0] * 500 + [500, 501]


@pytest.mark.parametrize("kind", ["string", "binary"])
def test_map_texts_preserves_input_rows_alongside_output(spark, kind):
    docs_df = documents(spark, make_edge_case_rows()).withColumn(
        "text", F.col("text").cast(kind)
    )
    mapped_df = map_texts(
        docs_df, lambda texts: [texts], "content binary", whole_rows=True
    )
    assert sort_null_safe(mapped_df.select("document.*")) == sort_null_safe(docs_df)
    expected = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    assert sort_null_safe(
        mapped_df.select("doc_id", F.col("content").cast("string"))
    ) == sort_null_safe(expected)
