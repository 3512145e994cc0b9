"""Rule-based quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule has a fixed grid of candidate cutoffs, chosen independently of the labelled data. The labels are used
to estimate each cutoff's false rejection rate per stratum. Exact binomial upper bounds on those rates hold
simultaneously for all strata, rules and cutoffs (Bonferroni correction), so they stay valid for any selection; see
Angelopoulos et al., "Learn then Test", 2021.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.llm.support.counts import TextCounts, compute_text_counts
from quaybook.llm.support.labels import clean_labels, prefilter_labelled
from quaybook.llm.support.tasks import as_list, map_groups, map_texts
from quaybook.operators.scale.hot_keys import join_group_stats
from quaybook.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


class Rule(NamedTuple):
    """Rejects a document when `measure`, a SQL expression over its `TextCounts`, exceeds a cutoff.

    Cutoffs are ordered from least to most strict.
    """

    measure: str
    cutoffs: tuple[float, ...]


RULES = {
    "symbols": Rule("try_divide(n_symbols, word_chars)", (0.2, 0.1, 0.05, 0.02, 0.01)),
    "punctuation": Rule("try_divide(n_punctuation, word_chars)", (0.5, 0.3, 0.2)),
    "capitals": Rule("try_divide(n_capitals, word_chars)", (0.6, 0.4, 0.2)),
    "digits": Rule("try_divide(n_digits, word_chars)", (0.6, 0.4, 0.2)),
    "long_words": Rule("try_divide(word_chars, n_words)", (30, 15, 10)),
    "short_words": Rule("try_divide(n_words, word_chars)", (1 / 2, 1 / 3)),
    "repeated_lines": Rule("try_divide(n_dup_lines, n_lines)", (0.7, 0.5, 0.3)),
    "echoed_words": Rule("try_divide(n_echo_words, n_words)", (0.6, 0.4, 0.25)),
}


class RiskConfig(NamedTuple):
    """Risk target: with probability `confidence`, no stratum's false rejection rate exceeds `max_false_rejection`.

    The guarantee covers documents that pass the base rule and follow the same distribution as the labelled data.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95


DEFAULT_RISK = RiskConfig()


def measure(
    documents: DataFrame, stratum: str = "lang", *, whole_rows: bool = False
) -> DataFrame:
    """Return `doc_id`, `stratum`, the `TextCounts` of the full `text`, and `base_failed` for each document.

    The base rule needs no labels. It rejects texts with fewer than 10 words (including null and empty texts) or
    with over 20% of their words in repeated 5-grams. A null stratum is treated as an empty string.

    Args:
        whole_rows: also include all input columns in a `document` struct.
    """

    def compute_batch_counts(texts: pa.BinaryArray) -> np.ndarray:
        return np.array([compute_text_counts(text) for text in as_list(texts)]).T

    passthrough_cols = [
        "doc_id",
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
    ]
    schema = ", ".join(f"{name} long" for name in TextCounts._fields)
    counts = map_texts(
        documents, compute_batch_counts, schema, passthrough_cols, whole_rows=whole_rows
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counts.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, risk: RiskConfig = DEFAULT_RISK
) -> DataFrame:
    """Calibrate per-stratum cutoffs on all labelled documents that pass the base rule.

    Cutoffs are selected greedily by gain (true rejections minus false rejections), provided the gain is positive
    and the sum of their upper bounds stays within the risk budget. A stratum with too few good labels to meet the
    bound gets no cutoffs. Rows with a duplicate id count as one trial, using the worst value of each metric.

    Returns:
        One row per stratum and active rule, with `cutoff`, `n_good`, `good_rejected`, `bad_rejected` and `upper_bound`.
    """
    if not (0 < risk.max_false_rejection < 1 and 0 < risk.confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    max_metrics = [
        F.max(F.expr(rule.measure)).alias(name) for name, rule in RULES.items()
    ]
    trials = (
        metrics.filter(~F.col("base_failed"))
        .groupBy("doc_id", "stratum")
        .agg(*max_metrics)
    )
    candidates = [
        (name, cutoff) for name, rule in RULES.items() for cutoff in rule.cutoffs
    ]

    def count_rejections(condition: Column) -> Column:
        return F.array(
            *[
                F.count_if(condition & (F.col(name) > cutoff))
                for name, cutoff in candidates
            ]
        )

    is_good = F.col("good")
    rejection_counts = materialize(
        trials.join(clean_labels(labels), "doc_id")
        .groupBy("stratum")
        .agg(
            F.count_if(is_good).alias("n_good"),
            count_rejections(is_good).alias("lost"),
            count_rejections(~is_good).alias("caught"),
        )
    )
    alpha = (1 - risk.confidence) / (max(1, rejection_counts.count()) * len(candidates))

    def select_cutoffs(stratum_counts: pa.Table) -> list[list]:
        stratum, n_good, good_rejections, bad_rejections = stratum_counts.to_pylist()[
            0
        ].values()
        selected, total_risk = {}, 0.0
        for (name, cutoff), n_good_rejected, n_bad_rejected in sorted(
            zip(candidates, good_rejections, bad_rejections),
            key=lambda row: row[1] - row[2],
        ):
            if name not in selected and n_bad_rejected > n_good_rejected:
                bound = binomial_upper_bound(n_good_rejected, n_good, alpha)
                if total_risk + bound <= risk.max_false_rejection:
                    selected[name], total_risk = (
                        stratum,
                        name,
                        cutoff,
                        n_good,
                        n_good_rejected,
                        n_bad_rejected,
                        bound,
                    ), total_risk + bound
        return [[row[column] for row in selected.values()] for column in range(7)]

    schema = "stratum string, rule string, cutoff double, n_good long, good_rejected long, bad_rejected long"
    return map_groups(
        rejection_counts, ["stratum"], select_cutoffs, f"{schema}, upper_bound double"
    )


def evaluate_rules(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `failed_rules` and `kept` columns.

    A metric equal to its cutoff passes. Only the base rule applies in strata without cutoffs.
    """
    cutoff_map = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
        "cutoffs"
    )
    joined = join_group_stats(
        metrics, cutoffs.groupBy("stratum").agg(cutoff_map), ["stratum"], "left"
    )
    failures = [
        F.when(F.expr(rule.measure) > F.col("cutoffs")[name], name)
        for name, rule in RULES.items()
    ]
    joined = joined.withColumn(
        "failed_rules", F.array_compact(F.array(*failures))
    ).drop("cutoffs")
    return joined.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def apply_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    risk: RiskConfig = DEFAULT_RISK,
) -> DataFrame:
    """Run `measure`, `calibrate_cutoffs` and `evaluate_rules` with a single scan of the texts."""
    metrics = materialize(measure(documents, stratum))
    return evaluate_rules(metrics, calibrate_cutoffs(metrics, labels, risk))


def filter_by_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    risk: RiskConfig = DEFAULT_RISK,
) -> DataFrame:
    """Return the input rows that `apply_rules` would keep, unchanged.

    The texts are scanned twice to avoid shuffling them. The calibration pass skips most unlabelled documents.
    """
    cutoffs = calibrate_cutoffs(
        measure(prefilter_labelled(documents, labels), stratum), labels, risk
    )
    return (
        evaluate_rules(measure(documents, stratum, whole_rows=True), cutoffs)
        .filter("kept")
        .select("document.*")
    )


def binomial_upper_bound(n_events: int, n_trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which P(at most `n_events` in `n_trials`) is `alpha`."""
    if n_events >= n_trials:
        return 1.0
    counts = np.arange(n_events + 1)
    log_binom_coeffs = np.append(
        0, np.cumsum(np.log(n_trials - counts[:-1]) - np.log(counts[1:]))
    )
    low, high = 0.0, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        log_cdf = np.logaddexp.reduce(
            log_binom_coeffs
            + counts * np.log(rate)
            + (n_trials - counts) * np.log1p(-rate)
        )
        low, high = (rate, high) if log_cdf > np.log(alpha) else (low, rate)
    return high
