"""Quality ranker tests. The low-quality text is synthetic."""

import numpy as np
import pytest

from quaybook.llm import quality_ranker
from quaybook.llm.quality_ranker import (
    classify,
    find_threshold,
    fit_ranker,
    preferences_from_labels,
)
from tests.llm.corpus import (
    documents,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"
PAIRS_SCHEMA = "winner_id long, loser_id long"
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text[:40] * 10,
]


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(feature_diffs)) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    fitted_weights = quality_ranker.fit_weights(
        feature_diffs * np.where(first_wins, 1, -1)[:, None], 0.1
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.07)


def test_preference_pairs_are_bounded_and_rank_positives_over_negatives(spark):
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)], LABELS_SCHEMA
    )
    pairs = preferences_from_labels(labels_df).collect()
    assert len(set(pairs)) == len(pairs) == 4 * 300
    assert {pair.winner_id for pair in pairs} == {
        doc_id for doc_id in range(400) if doc_id % 4
    }
    assert {pair.loser_id for pair in pairs} == set(range(0, 400, 4))
    assert preferences_from_labels(labels_df, max_pairs=40).count() == 40
    assert preferences_from_labels(labels_df.filter("quality = 1")).isEmpty()


def test_classifies_unseen_documents_and_scores_edge_case_rows(spark):
    texts = {100 + i: generate_text(i, 60 + i % 90) for i in range(600)}
    corrupted_ids = {doc_id for doc_id in texts if doc_id % 5 == 0}
    rows = [
        (
            doc_id,
            TEXT_CORRUPTIONS[doc_id % 3](text) if doc_id in corrupted_ids else text,
        )
        for doc_id, text in texts.items()
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id not in corrupted_ids)) for doc_id in range(100, 400)],
        LABELS_SCHEMA,
    )
    docs_df = documents(spark, rows + make_edge_case_rows())
    ranker = fit_ranker(docs_df, preferences_from_labels(labels_df))

    scored = classify(docs_df, ranker, labels=labels_df).collect()
    assert len(scored) == len(rows + make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert {
        row.doc_id for row in scored if row.doc_id in texts and not row.predicted
    } == corrupted_ids
    assert len({row.score for row in scored if row.doc_id in (0, 1, 2)}) == 1

    filtered_df = quality_ranker.filter_by_quality(docs_df, ranker, labels=labels_df)
    assert filtered_df.columns == docs_df.columns
    assert sort_null_safe(filtered_df.select("doc_id")) == sort_null_safe(
        (row.doc_id,) for row in scored if row.predicted
    )


def test_learns_word_weights_from_preference_pairs_only(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 48).replace(
                ".", " spam." if doc_id % 2 else " fact."
            ),
        )
        for doc_id in range(400)
    ]
    pairs = [(doc_id, doc_id + 1) for doc_id in range(0, 300, 2)] + [
        (None, 1),
        (9999, 1),
    ]
    ranker = fit_ranker(
        documents(spark, rows), spark.createDataFrame(pairs, PAIRS_SCHEMA)
    )
    scored = classify(documents(spark, rows[300:]), ranker, quantile=0.5).collect()
    assert sum(row.predicted != row.doc_id % 2 for row in scored) >= 96


def test_threshold_is_a_quantile_of_all_rows_and_includes_ties(spark):
    scored_df = spark.createDataFrame(
        enumerate([1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 5.0, 5.0]),
        "doc_id long, strength double",
    )
    assert [
        find_threshold(scored_df, quantile=quantile).quantile
        for quantile in (0, 0.25, 0.5, 1)
    ] == [0, 0.25, 0.25, 0.75]
    calibrated_threshold = find_threshold(
        scored_df, spark.createDataFrame([(0, 0), (3, 0), (6, 1)], LABELS_SCHEMA)
    )
    assert (
        calibrated_threshold.quantile == 5 / 8
        and 3 < calibrated_threshold.strength <= 4
    )
    assert (
        find_threshold(
            scored_df, spark.createDataFrame([(6, 1)], LABELS_SCHEMA)
        ).quantile
        == 0
    )


def test_keeps_all_documents_without_training_pairs(spark):
    labels_df = spark.createDataFrame([(4, 0)], LABELS_SCHEMA)
    ranker = fit_ranker(
        documents(spark, make_edge_case_rows()), spark.createDataFrame([], PAIRS_SCHEMA)
    )
    assert {
        row.predicted
        for row in classify(
            documents(spark, make_edge_case_rows()), ranker, labels=labels_df
        ).collect()
    } == {1}
    assert classify(documents(spark, []), ranker, labels=labels_df).isEmpty()
