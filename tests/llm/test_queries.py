"""Integration tests for the queries and corpus pipeline on Parquet tables."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from quaybook.catalog import get_module_commands
from quaybook.cli import main
from quaybook.llm import queries
from quaybook.llm.queries import read_table
from tests.llm.corpus import (
    documents,
    sort_null_safe,
    reference_token_ids,
    make_edge_case_rows,
    brute_force_components,
    get_vocabulary_path,
)
from tests.llm.test_embedding_dedup import cosine_similarity_matrix
from tests.llm.test_packing import validate_and_group_sequences
from tests.llm.test_simhash import reference_fingerprint


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def read_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_doc_ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_license_notices_via_cli(spark, small_dir, tmp_path):
    assert (
        main(
            ["license_notices", small_dir, "--out-dir", str(tmp_path), "--show", "0"],
            get_module_commands(queries),
        )
        == 0
    )
    licensed_ids = collect_doc_ids(
        spark.read.parquet(str(tmp_path / "license_notices")).filter(
            "size(licenses) > 0"
        )
    )
    texts = {doc_id: text.lower() for doc_id, text in read_texts(small_dir).items()}
    assert licensed_ids
    assert licensed_ids == {
        doc_id
        for doc_id, text in texts.items()
        if "license" in text or "rights reserved" in text
    }


def test_piece_round_trip(spark, tiny_dir):
    processor = SentencePieceProcessor(
        model_file=get_vocabulary_path("piece_bpe_32k.model")
    )
    encoded = {
        doc_id: processor.encode(text, add_eos=True)
        for doc_id, text in read_texts(tiny_dir).items()
    }
    assert sort_null_safe(queries.piece_round_trip(spark, tiny_dir)) == sort_null_safe(
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    )


def test_archived_pages_match_reference_sql(spark, small_dir, tmp_path):
    pages_df = read_table(spark, small_dir, "pages")
    pages_df.union(
        pages_df.filter("page_id % 3 = 0").withColumn("page_id", 100 - F.col("page_id"))
    ).write.parquet(str(tmp_path / "pages.parquet"))
    connection = duckdb.connect()
    connection.read_parquet(str(tmp_path / "pages.parquet" / "*.parquet")).create_view(
        "pages"
    )
    expected = connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert sort_null_safe(
        queries.archived_pages(spark, str(tmp_path))
    ) == sort_null_safe(expected)


def test_quality_scores_are_accurate_on_held_out_data_without_label_leakage(
    spark, small_dir, tmp_path
):
    labels_df = read_table(spark, small_dir, "labels")
    scores_df = queries.quality_scores(spark, small_dir)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores_df.collect()
    )
    held_out = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.97

    flipped_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    text_only_df = read_table(spark, small_dir, "documents").select("doc_id", "text")
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sort_null_safe(
        queries.quality_scores(spark, str(tmp_path))
    ) == sort_null_safe(scores_df)


def test_pseudo_likelihood_scores_cover_every_word(spark, tiny_dir):
    scores = queries.pseudo_likelihood_scores(spark, tiny_dir).collect()
    word_counts = {
        doc_id: len(text.split()) for doc_id, text in read_texts(tiny_dir).items()
    }
    assert {row.doc_id: row.n_tokens for row in scores} == word_counts
    assert all(row.pseudo_perplexity > 1 for row in scores)


def test_embedding_groups(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    adjacency = cosine_similarity_matrix(np.stack(table["embedding"].to_numpy())) >= 0.9
    expected = zip(
        ids.tolist(),
        (adjacency.sum(axis=1) - 1).tolist(),
        brute_force_components(adjacency, ids).tolist(),
    )
    assert sort_null_safe(
        queries.embedding_groups(spark, medium_dir).drop("kept")
    ) == sort_null_safe(expected)


def test_stored_tokens(spark, tiny_dir):
    encoded = {
        doc_id: reference_token_ids(text)
        for doc_id, text in read_texts(tiny_dir).items()
    }
    lengths = list(map(len, encoded.values()))
    expected = zip(
        encoded,
        accumulate(lengths, initial=0),
        lengths,
        map(checksum, encoded.values()),
    )
    assert sort_null_safe(queries.stored_tokens(spark, tiny_dir)) == sort_null_safe(
        expected
    )


def test_simhash_groups_format_fingerprints_as_hex(spark, tiny_dir):
    expected = (
        (doc_id, f"{reference_fingerprint(text):016x}")
        for doc_id, text in read_texts(tiny_dir).items()
    )
    assert sort_null_safe(
        queries.simhash_groups(spark, tiny_dir).drop("component_id")
    ) == sort_null_safe(expected)


def test_pipeline_filters_deduplicates_and_packs_documents(spark, small_dir, tmp_path):
    chunks = corpus_pipeline.run(spark, small_dir, str(tmp_path)).collect()
    rule_filtered_df, quality_filtered_df, deduped_df = (
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert (
        rule_filtered_df.dtypes
        == quality_filtered_df.dtypes
        == deduped_df.dtypes
        == read_table(spark, small_dir, "documents").dtypes
    )
    assert collect_doc_ids(rule_filtered_df) == collect_doc_ids(
        queries.rule_verdicts(spark, small_dir).filter("kept")
    )
    assert (
        collect_doc_ids(deduped_df)
        < collect_doc_ids(quality_filtered_df)
        <= collect_doc_ids(rule_filtered_df)
    )

    labels_df = read_table(spark, small_dir, "labels")
    assert (
        len(
            collect_doc_ids(quality_filtered_df)
            & collect_doc_ids(labels_df.filter("quality = 0"))
        )
        <= 1
    )
    assert (
        len(
            (collect_doc_ids(rule_filtered_df) - collect_doc_ids(quality_filtered_df))
            & collect_doc_ids(labels_df.filter("quality = 1"))
        )
        <= 1
    )
    assert deduped_df.select("text").distinct().count() == deduped_df.count()

    encoded = {
        row.doc_id: reference_token_ids(row.text) for row in deduped_df.collect()
    }
    assert all(
        row.ids_crc32 == checksum(encoded[row.doc_id][row.start :][: row.length])
        for row in chunks
    )
    assert sum(row.length for row in chunks) == sum(map(len, encoded.values()))
    assert (
        len(validate_and_group_sequences(chunks, 2048))
        <= 1.01 * sum(row.length for row in chunks) / 2048
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(None, 1), (4, None)], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    first_chunks_df = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").select("doc_id")
    )
    expected_df = (
        queries.rule_verdicts(spark, str(tmp_path))
        .filter("kept")
        .select("doc_id")
        .distinct()
    )
    assert sort_null_safe(first_chunks_df) == sort_null_safe(expected_df)
