"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model, document A is preferred over B with probability sigmoid(strength(A) - strength(B)).
Strength is linear in the text features, so the weights are fitted by logistic regression on feature differences.
Strengths are only defined up to a constant, so the filtering threshold is a quantile over the whole corpus.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.llm.support.counts import TextCounts, compute_text_counts
from quaybook.llm.support.labels import clean_labels
from quaybook.llm.support.tasks import as_list, map_texts
from quaybook.operators.scale.ordering import top_rows
from quaybook.sources.scratch import materialize, materialize_with_metric

MAX_PAIRS = 20_000
KEEP_SCORE_THRESHOLD = 0.3

_WORD_BUCKETS = 128

# Each ratio yields one saturating feature per knee, ratio / (ratio + knee), so weights can respond at different scales.
_KNEES = (0.01, 0.1, 1.0)

# Histogram bin width, which sets the quantile resolution. Features are in [0, 1], so the weights bound the bin count.
_STEP = 1 / 128


class Ranker(NamedTuple):
    """Feature weights and an intercept that centres 0 between the training winners' and losers' mean strengths."""

    weights: np.ndarray
    offset: float


class Threshold(NamedTuple):
    """The minimum strength required to keep a document, and the fraction of the corpus below it."""

    strength: float
    quantile: float


def preferences_from_labels(
    labels: DataFrame, *, max_pairs: int = MAX_PAIRS, pairs_per_doc: int = 4
) -> DataFrame:
    """Build up to `max_pairs` pairs of `winner_id` (label 1) and `loser_id` (label 0); none if a class is missing.

    Each class is ordered by hash. Every document in the majority class is paired with `pairs_per_doc` consecutive
    documents in the minority class, so the pair count is linear in the number of labels rather than quadratic.
    """
    labelled = clean_labels(labels)
    order = [F.xxhash64("doc_id"), "doc_id"]
    class_samples = []
    for id_col, is_good in (("winner_id", True), ("loser_id", False)):
        sample = top_rows(
            labelled.filter(F.col("good") == is_good),
            order,
            max_pairs // pairs_per_doc,
            "number",
        )
        class_samples.append(
            materialize_with_metric(
                sample.select(F.col("doc_id").alias(id_col), "number"), F.count("*")
            )
        )
    (minority, n_minority), (majority, _) = sorted(
        class_samples, key=lambda item: item[1]
    )
    exploded = majority.withColumn(
        "turn", F.explode(F.sequence(F.lit(1), F.lit(pairs_per_doc)))
    )
    exploded = exploded.withColumn(
        "number",
        (F.col("number") * pairs_per_doc + F.col("turn")) % max(1, n_minority) + 1,
    )
    return exploded.join(F.broadcast(minority), "number").select(
        "winner_id", "loser_id"
    )


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 0.01,
) -> Ranker:
    """Fit a ranker on (`winner_id`, `loser_id`) pairs, using features of `text` only.

    Pairs with a null or unknown id are ignored; if none remain, all strengths are 0. Documents are
    deduplicated by id.

    Args:
        max_pairs: maximum number of pairs, sampled by hash, whose features are collected to the driver for fitting.
        l2_penalty: L2 regularization coefficient, relative to the summed loss.
    """
    pairs = preferences.select("winner_id", "loser_id").dropna()
    pairs = materialize(
        pairs.orderBy(
            F.xxhash64("winner_id", "loser_id"), "winner_id", "loser_id"
        ).limit(max_pairs)
    )
    paired_ids = pairs.select(
        F.explode(F.array("winner_id", "loser_id")).alias("doc_id")
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(paired_ids), "doc_id", "left_semi"
    )
    examples = map_texts(
        examples,
        lambda texts: [[row.tobytes() for row in features(texts)]],
        "features binary",
    )
    features_by_id = dict(examples.groupBy("doc_id").agg(F.min("features")).collect())
    valid_pairs = [
        pair
        for pair in pairs.collect()
        if pair.winner_id in features_by_id and pair.loser_id in features_by_id
    ]
    if not valid_pairs:
        return Ranker(np.zeros(features(pa.array([b""])).shape[1]), 0.0)
    winners, losers = (
        np.stack([np.frombuffer(features_by_id[doc_id], np.float32) for doc_id in ids])
        for ids in zip(*valid_pairs)
    )
    weights = fit_weights((winners - losers).astype(float), l2_penalty)
    return Ranker(
        weights,
        -float(winners.mean(axis=0) @ weights + losers.mean(axis=0) @ weights) / 2,
    )


def fit_weights(feature_diffs: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise sum(log(1 + exp(-w . d))) + l2_penalty / 2 * |w|^2 using Newton's method with step halving."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(feature_diffs @ weights)).sum()
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(feature_diffs.shape[1])
    while True:
        error_probs = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = l2_penalty * weights - error_probs @ feature_diffs
        weighted_diffs = (
            feature_diffs * np.sqrt(error_probs * (1 - error_probs))[:, None]
        )
        step = np.linalg.solve(
            weighted_diffs.T @ weighted_diffs + l2_penalty * np.eye(len(weights)),
            gradient,
        )
        current_loss = compute_loss(weights)
        if gradient @ step <= 1e-9 * (1 + current_loss):
            return weights
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step


def features(texts: pa.BinaryArray) -> np.ndarray:
    """Extract one feature vector per full text: length, text composition ratios and hashed word frequencies."""
    contents = as_list(texts)
    counts = TextCounts(*np.array([compute_text_counts(text) for text in contents]).T)
    n_words, n_chars, n_lines = (
        np.maximum(total, 1)
        for total in (counts.n_words, counts.word_chars, counts.n_lines)
    )
    ratios = [
        counts.n_symbols / n_chars,
        counts.n_punctuation / n_chars,
        counts.n_capitals / n_chars,
        counts.n_digits / n_chars,
        counts.n_words / n_chars,
        counts.n_lines / n_words,
        counts.n_repeat_words / n_words,
        counts.n_echo_words / n_words,
        (counts.n_words - counts.n_distinct_words) / n_words,
        counts.n_dup_lines / n_lines,
        1 / n_words,
    ]
    hashes = (
        np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
        for text in contents
    )
    bucket_counts = np.array(
        [
            np.bincount(values % _WORD_BUCKETS, minlength=_WORD_BUCKETS)
            for values in hashes
        ]
    )
    ratio_features = [ratio / (ratio + knee) for ratio in ratios for knee in _KNEES]
    return np.column_stack([*ratio_features, bucket_counts / n_words[:, None]]).astype(
        np.float32
    )


def score_documents(
    documents: DataFrame, ranker: Ranker, *, whole_rows: bool = False
) -> DataFrame:
    """Return `doc_id` and the `strength` of each `text`. Identical texts get exactly the same strength.

    Args:
        whole_rows: also include all input columns in a `document` struct.
    """

    def compute_strengths(texts: pa.BinaryArray) -> list[np.ndarray]:
        return [(features(texts) * ranker.weights).sum(axis=1) + ranker.offset]

    return map_texts(
        documents, compute_strengths, "strength double", whole_rows=whole_rows
    )


def find_threshold(
    scored: DataFrame, labels: DataFrame | None = None, quantile: float | None = None
) -> Threshold:
    """Select a quantile threshold on `strength`. Ties are never split, and the top-scoring rows are always kept.

    Args:
        labels: used instead of `quantile` to select the threshold with the fewest misclassified labels, so an
            already clean corpus loses no rows. Ties go to the threshold whose strength is closest to 0.
        quantile: maximum fraction of rows to reject.
    """
    if (labels is None) == (quantile is None) or not 0 <= (quantile or 0) <= 1:
        raise ValueError("give either labels or a quantile between 0 and 1")
    binned = scored.groupBy(
        "doc_id", F.floor(F.col("strength") / _STEP).alias("step")
    ).count()
    binned = (
        binned.withColumn("good", F.lit(True))
        if labels is None
        else binned.join(clean_labels(labels), "doc_id", "left")
    )
    histogram = (
        binned.groupBy("step")
        .agg(F.sum("count"), F.count_if("good") - F.count_if(~F.col("good")))
        .collect()
    )
    if not histogram:
        return Threshold(0.0, 0.0)
    bins, counts, net_good = np.array(sorted(histogram)).T
    quantiles = (np.cumsum(counts) - counts) / counts.sum()
    errors = np.cumsum(net_good) - net_good
    # Any cutoff in the empty range below a bin gives the same quantile.
    cutoffs = np.clip(0, np.append(-np.inf, bins[:-1] + 1), bins) * _STEP
    best = (
        np.lexsort((abs(cutoffs), errors))[0]
        if quantile is None
        else np.searchsorted(quantiles, quantile, "right") - 1
    )
    return Threshold(float(cutoffs[best]), float(quantiles[best]))


def classify(
    documents: DataFrame,
    ranker: Ranker,
    *,
    labels: DataFrame | None = None,
    quantile: float | None = None,
) -> DataFrame:
    """Return `doc_id`, `strength`, `score` and `predicted` (1 to keep), using the threshold from `find_threshold`.

    The score is the sigmoid of the strength, shifted so that the threshold maps to `KEEP_SCORE_THRESHOLD`. Null
    and empty texts are scored normally, with all counts zero.
    """
    scored = materialize(score_documents(documents, ranker))
    threshold = find_threshold(scored, labels, quantile)
    score = KEEP_SCORE_THRESHOLD / (
        KEEP_SCORE_THRESHOLD
        + (1 - KEEP_SCORE_THRESHOLD) * F.exp(threshold.strength - F.col("strength"))
    )
    return scored.withColumns(
        {"score": score, "predicted": (score >= KEEP_SCORE_THRESHOLD).cast("int")}
    )


def filter_by_quality(
    documents: DataFrame,
    ranker: Ranker,
    *,
    labels: DataFrame | None = None,
    quantile: float | None = None,
) -> DataFrame:
    """Return the input rows that `classify` would keep, unchanged.

    Rows are materialized with their strengths before the threshold is computed, which is cheaper than rescoring.
    """
    scored = materialize(score_documents(documents, ranker, whole_rows=True))
    threshold = find_threshold(scored, labels, quantile)
    return scored.filter(F.col("strength") >= threshold.strength).select("document.*")
