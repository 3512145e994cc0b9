"""Quality rule tests. The low-quality text is synthetic."""

import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaybook.llm import quality_rules
from quaybook.llm.quality_rules import RULES, RiskConfig, binomial_upper_bound
from quaybook.llm.support.counts import TextCounts, compute_text_counts
from quaybook.llm.support.labels import FILTER_BITS, prefilter_labelled
from tests.llm.corpus import (
    WORD,
    documents,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
)

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_symbol_metrics(df):
    """Add the metrics of a clean 1,000-character text to each row, leaving `n_symbols` unchanged."""
    defaults = dict.fromkeys(TextCounts._fields, 0) | {
        "n_words": 200,
        "word_chars": 1000,
        "base_failed": False,
    }
    return df.withColumns(
        {name: F.lit(value) for name, value in defaults.items() if name != "n_symbols"}
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*"\n\t\r\x0b\x1c\xa0#<é😀", "a ", "a ", "b ", "a a a "]),
        max_size=60,
    ).map("".join)
)
def test_text_counts_match_reference(text):
    assert compute_text_counts(text.encode())[:5] == reference_counts(text)


@pytest.mark.parametrize(("events", "trials"), [(0, 1), (0, 200), (3, 50), (40, 900)])
def test_upper_bound_matches_exact_binomial_bound(events, trials):
    rate = binomial_upper_bound(events, trials, 0.001)
    probability = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert probability == pytest.approx(0.001)
    assert (
        binomial_upper_bound(trials, trials, 0.001)
        == binomial_upper_bound(0, 0, 0.001)
        == 1
    )


def test_applies_only_base_rule_to_edge_case_rows_without_labels(spark):
    def make_unique_words(start, count):
        return " ".join(f"w{i}" for i in range(start, start + count))

    repeated_prefix = f"{make_unique_words(0, 5)} {make_unique_words(0, 5)} "
    boundary_cases = [
        make_unique_words(0, 9),
        make_unique_words(0, 10),
        repeated_prefix + make_unique_words(5, 39),
        repeated_prefix + make_unique_words(5, 40),
    ]
    rows = [*make_edge_case_rows(), *enumerate(boundary_cases, 60)]
    expected = []
    for doc_id, text in rows:
        counts = reference_counts(text)
        failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        expected.append((doc_id, *counts, failed, not failed))
    assert [row[-1] for row in expected[-4:]] == [False, True, False, True]
    verdicts_df = quality_rules.apply_rules(
        documents(spark, rows), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert sort_null_safe(
        verdicts_df.select("doc_id", *BASE_METRICS, "base_failed", "kept")
    ) == sort_null_safe(expected)


def test_calibrates_cutoffs_independently_per_stratum(spark):
    rows, labels = [], []
    for lang, count in (("plain", 400), ("markup", 400), ("rare", 40), (None, 400)):
        for i in range(count):
            is_low_quality = i % 10 == 0
            text = generate_text(len(rows), 40)
            rows.append(
                (
                    len(rows),
                    (
                        text.replace(" ", "# ")
                        if is_low_quality or lang == "markup"
                        else text
                    ),
                    lang,
                )
            )
            labels += [(rows[-1][0], int(not is_low_quality))] if i >= 20 else []
    docs_df = documents(spark, rows)
    filtered_df = quality_rules.filter_by_rules(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert filtered_df.columns == docs_df.columns
    expected = [
        row for row in rows if row[2] in ("markup", "rare") or "#" not in row[1]
    ]
    assert sort_null_safe(
        filtered_df.select("doc_id", "text", "lang")
    ) == sort_null_safe(expected)


@pytest.mark.parametrize(
    ("bits", "most"), [(FILTER_BITS, 510), (4096, 1300), (1, 5000)]
)
def test_prefilter_keeps_all_labelled_documents_at_any_filter_size(
    spark, monkeypatch, bits, most
):
    monkeypatch.setattr("quaybook.llm.support.labels.FILTER_BITS", bits)
    conflicting_columns = {
        name: F.lit("clash") for name in ("word", "bits", "bitmap", "documents")
    }
    docs_df = spark.range(-2500, 2500).toDF("doc_id").withColumns(conflicting_columns)
    labelled_ids = range(-2500, 2500, 10)
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in (*labelled_ids, 0, None)], "doc_id int, quality int"
    )
    filtered_df = prefilter_labelled(docs_df, labels_df)
    ids = [row.doc_id for row in filtered_df.collect()]
    assert filtered_df.columns == docs_df.columns
    assert set(labelled_ids) <= set(ids)
    assert len(set(ids)) == len(ids) <= most


def test_false_rejection_bound_holds_simultaneously_across_strata(spark):
    # Good documents in stratum s have 30 symbols with probability s / 2000 (up to 10%); bad documents always do.
    docs_df = spark.range(200 * 1200).select(
        F.col("id").alias("doc_id"),
        (F.col("id") % 200).alias("stratum"),
        (F.col("id") < 200 * 800).alias("good"),
    )
    symbol_count = F.when(
        ~F.col("good") | (F.pmod(F.xxhash64("doc_id"), F.lit(2000)) < F.col("stratum")),
        30,
    ).otherwise(0)
    metrics_df = make_symbol_metrics(
        docs_df.select(
            "doc_id", F.col("stratum").cast("string"), symbol_count.alias("n_symbols")
        )
    )
    labels_df = docs_df.select("doc_id", F.col("good").cast("int").alias("quality"))
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics_df, labels_df, RiskConfig(0.05, 0.95)
    ).collect()
    assert all(int(row.stratum) / 2000 <= row.upper_bound <= 0.05 for row in cutoffs)
    assert {str(stratum) for stratum in range(20)} <= {row.stratum for row in cutoffs}
    num_tests = 200 * sum(len(rule.cutoffs) for rule in RULES.values())
    stratum_zero = next(row for row in cutoffs if row.stratum == "0")
    assert stratum_zero[1:] == (
        "symbols",
        0.02,
        800,
        0,
        400,
        pytest.approx(1 - (0.05 / num_tests) ** (1 / 800)),
    )


def test_duplicate_rows_count_as_one_trial_and_metric_at_cutoff_passes(spark):
    schema = "doc_id long, stratum string, n_symbols long"
    duplicates_df = make_symbol_metrics(
        spark.createDataFrame([(1, "", 0)] * 500 + [(2, "", 300)] * 50, schema)
    )
    assert quality_rules.calibrate_cutoffs(
        duplicates_df, spark.createDataFrame([(1, 1), (2, 0)], LABELS_SCHEMA)
    ).isEmpty()

    cutoffs_df = spark.createDataFrame(
        [("", "symbols", 0.02)], "stratum string, rule string, cutoff double"
    )
    verdicts_df = quality_rules.evaluate_rules(
        make_symbol_metrics(spark.createDataFrame([(1, "", 20), (2, "", 21)], schema)),
        cutoffs_df,
    )
    assert sort_null_safe(verdicts_df.select("doc_id", "failed_rules", "kept")) == [
        (1, [], True),
        (2, ["symbols"], False),
    ]


def test_handles_empty_input(spark):
    assert quality_rules.apply_rules(
        documents(spark, []), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    ).isEmpty()
