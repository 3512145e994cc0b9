"""Pseudo-likelihood tests on a synthetic language in which each word has three possible successors."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from quaybook.llm import pseudo_likelihood, window_network
from quaybook.llm.window_network import Optimizer, RowGradient, WindowNetwork
from tests.llm.corpus import WORD, documents, make_edge_case_rows

WORDS = [
    prefix + suffix
    for prefix in ("ba", "de", "ki", "lo", "mu", "ra")
    for suffix in ("n", "sel", "tor", "x", "m")
]


def generate_word_chain(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    word_ids = [rng.randrange(30)]
    while len(word_ids) < count:
        word_ids.append((7 * word_ids[-1] + rng.choice([1, 5, 12])) % 30)
    return [WORDS[word_id] for word_id in word_ids]


def build_token_lookup(vocabulary) -> dict[bytes, int]:
    return {
        piece.ljust(length, b"\0"): token
        for length, pieces in vocabulary.spellings.items()
        for piece, token in zip(
            pieces.tolist(), vocabulary.tokens[length].tolist(), strict=True
        )
    }


def reference_score(model, text):
    token_lookup = build_token_lookup(model.vocabulary)
    network = model.network

    def tokenize(piece: bytes, size: int) -> list[int]:
        if piece in token_lookup:
            return [token_lookup[piece]]
        return [
            token
            for start in range(0, len(piece), size)
            for token in tokenize(piece[start : start + size], 1)
        ]

    words = [word.encode() for word in WORD.findall(text or "")]
    tokens = [token for word in words for token in tokenize(word + b" ", 4)]
    padded = [network.boundary] * 2 + tokens + [network.boundary] * 2
    log_likelihood = 0.0
    for position in range(len(tokens)):
        log_likelihood += network.log_probabilities(
            np.array(padded[position : position + 5]), np.array([2])
        )[0]
    return len(words), log_likelihood


@pytest.fixture
def network():
    random_network = WindowNetwork(np.arange(40, 0, -1.0), radius=2, width=5)
    random_network.parameters = np.random.default_rng(1).normal(
        size=len(random_network.parameters)
    )
    return random_network


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, " ".join(generate_word_chain(doc_id, 200))) for doc_id in range(900)
    ]
    rows += [(None, "some rarer words"), (900, None)]
    return pseudo_likelihood.train(documents(spark, rows))


def test_probabilities_sum_to_one_without_leaking_masked_token(network):
    stream = np.concatenate([[3, 17, token, 39, 40] for token in range(40)])
    assert np.exp(
        network.log_probabilities(stream, np.arange(2, 200, 5))
    ).sum() == pytest.approx(1)


def test_probabilities_are_numerically_stable_with_large_weights(network):
    network.parameters = (200 * network.parameters).astype(np.float32)
    stream = np.concatenate([[3, 17, token, 39, 40] for token in range(40)])
    log_probs = network.log_probabilities(stream, np.arange(2, 200, 5))
    assert np.isfinite(log_probs).all() and np.exp(log_probs).sum() == pytest.approx(1)


@pytest.mark.parametrize("tokens", [1, 2, 3000])
def test_untrained_network_predicts_unigram_distribution(tokens):
    frequencies = 1 / np.arange(1, tokens + 1)
    stream = np.random.default_rng(0).integers(0, tokens, 5000)
    log_probs = WindowNetwork(frequencies, radius=1, width=4).log_probabilities(
        stream, np.arange(1, 4999)
    )
    assert np.exp(log_probs) == pytest.approx(
        frequencies[stream[1:-1]] / frequencies.sum(), rel=1e-4
    )


def test_every_context_token_affects_prediction(network):
    windows = np.array(
        [
            [3, 4, 5, 6, 7],
            [9, 4, 5, 6, 7],
            [3, 9, 5, 6, 7],
            [3, 4, 5, 9, 7],
            [3, 4, 5, 6, 9],
        ]
    )
    assert (
        len(set(network.log_probabilities(windows.ravel(), np.arange(2, 25, 5)))) == 5
    )


def test_gradient_matches_finite_differences(network):
    stream = np.random.default_rng(2).integers(0, 40, 64)
    positions = np.arange(2, 62)
    gradient = np.zeros_like(network.parameters)
    numerical_gradient = np.zeros_like(network.parameters)
    baseline = network.log_probabilities(stream, positions, gradient).sum()
    for i in range(len(gradient)):
        network.parameters[i] += 1e-7
        numerical_gradient[i] = (
            baseline - network.log_probabilities(stream, positions).sum()
        ) / 1e-7
        network.parameters[i] -= 1e-7
    assert gradient == pytest.approx(numerical_gradient, abs=1e-3)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    assert model.words_trained == 900 * 200 + 3
    held_out = [generate_word_chain(seed, 100) for seed in range(5000, 5020)]
    shuffled = [random.Random(0).sample(words, len(words)) for words in held_out]
    scored_df = pseudo_likelihood.score(
        documents(spark, list(enumerate(map(" ".join, held_out + shuffled)))), model
    )
    perplexities = [
        row.pseudo_perplexity for row in scored_df.orderBy("doc_id").collect()
    ]
    # One-sided context leaves three equally likely words, so perplexity below 3 requires both sides.
    assert max(perplexities[:20]) < 3
    assert min(perplexities[20:]) > 30


def test_edge_case_scores_match_reference(spark, model):
    rows = list(enumerate(text and text[:60_000] for _, text in make_edge_case_rows()))
    scored = (
        pseudo_likelihood.score(documents(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, (_, text) in zip(scored, rows, strict=True):
        word_count, log_likelihood = reference_score(model, text)
        assert (row.n_tokens, row.pseudo_log_likelihood) == (
            word_count,
            pytest.approx(log_likelihood, rel=1e-5),
        )
        assert (row.pseudo_perplexity is None) == (word_count == 0)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, " ")], make_edge_case_rows()],
    ids=["empty", "wordless", "odd"],
)
def test_training_handles_empty_and_edge_case_corpora(spark, rows):
    docs_df = documents(spark, rows)
    trained_model = pseudo_likelihood.train(docs_df, averagings=1)
    assert trained_model.words_trained == sum(
        len(WORD.findall(text or "")) for _, text in rows
    )
    scores = [
        row.pseudo_log_likelihood
        for row in pseudo_likelihood.score(docs_df, trained_model).collect()
    ]
    assert len(scores) == len(rows) and all(-math.inf < score <= 0 for score in scores)


def test_large_vocabulary_assigns_one_token_per_frequent_word(spark):
    words = [f"word{i}" for i in range(6000)]
    trained_model = pseudo_likelihood.train(
        documents(spark, list(enumerate([" ".join(words)] * 5))), averagings=1
    )
    windows = pseudo_likelihood._build_context_windows(
        trained_model, pa.array([" ".join(words)], pa.binary())
    )
    assert len(windows.places) == len(set(windows.stream[windows.places])) == len(words)


def test_rare_words_are_tokenized_losslessly(model):
    texts = [b"ban quartz den", b"ban quirtz den", b"ban\0 \0 \xff\xfe kiseltor"]
    windows = pseudo_likelihood._build_context_windows(model, pa.array(texts))
    encoded = [
        tuple(windows.stream[windows.places[windows.owners == i]])
        for i in range(len(texts))
    ]
    assert len(set(encoded)) == len(texts)
    piece_by_token = {
        token: piece for piece, token in build_token_lookup(model.vocabulary).items()
    }
    assert [b"".join(map(piece_by_token.get, tokens)) for tokens in encoded] == [
        text + b" " for text in texts
    ]


def test_vocabulary_frequencies_match_smoothed_token_counts(spark):
    vocabulary = pseudo_likelihood.build_vocabulary(
        documents(spark, make_edge_case_rows()), 5
    )
    words = pa.array(
        [
            word
            for _, text in make_edge_case_rows()
            for word in WORD.findall(text or "")
        ],
        pa.binary(),
    )
    token_counts = np.bincount(
        vocabulary.encode(words).flatten(), minlength=len(vocabulary.frequencies)
    )
    assert (token_counts + 1).tolist() == vocabulary.frequencies.tolist()


def test_hierarchical_softmax_is_normalized_and_has_correct_gradient():
    network = WindowNetwork(np.arange(1.0, 61) ** -3, radius=1, width=3)
    rng = np.random.default_rng(3)
    network.parameters = rng.normal(size=len(network.parameters))
    assert len(network.layers(network.parameters).forks) > 40
    stream = np.concatenate([[50, token, 7] for token in range(60)])
    positions = np.arange(1, 180, 3)
    gradient = np.zeros_like(network.parameters)
    log_probs = network.log_probabilities(stream, positions, gradient)
    assert np.exp(log_probs).sum() == pytest.approx(1)
    for i, derivative in enumerate(gradient):
        network.parameters[i] += 1e-7
        assert (
            log_probs - network.log_probabilities(stream, positions)
        ).sum() / 1e-7 == pytest.approx(derivative, abs=1e-3)
        network.parameters[i] -= 1e-7


def test_lookup_falls_back_to_binary_search_for_a_minority_of_words(spark, monkeypatch):
    words = [b"word%d" % i for i in range(6000)]
    words += [b"the-same-start-%d-the-same-end" % i for i in range(100)]
    vocabulary = pseudo_likelihood.build_vocabulary(
        documents(spark, [(1, b" ".join(words[::2]).decode())]), 1
    )
    token_lookup = build_token_lookup(vocabulary)
    original_search = np.searchsorted
    searched_keys = []
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda array, keys: searched_keys.extend(keys) or original_search(array, keys),
    )
    pieces = [word + b" " for word in words]
    assert vocabulary._look_up(pa.array(pieces)).tolist() == [
        token_lookup.get(piece, -1) for piece in pieces
    ]
    assert 0 < len(searched_keys) < len(words) / 2


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_row_gradient_sums_updates_for_duplicate_indices(count):
    rng = np.random.default_rng(4)
    rows = rng.zipf(1.3, count) % 700
    weights = rng.normal(size=count)
    updates = np.vstack([rng.normal(size=(count, 3)), np.zeros(3)])
    source_indices = rng.permutation(count) // 2
    for weight_args, terms in [
        ((), updates[:-1]),
        ((source_indices, weights), weights[:, None] * updates[source_indices]),
    ]:
        expected = np.zeros((700, 3))
        np.add.at(expected, rows, terms)
        gradient = RowGradient.summed(rows, updates, *weight_args)
        assert sorted(gradient.rows) == sorted(set(rows))
        assert gradient.values == pytest.approx(expected[gradient.rows])


def test_full_batch_scores_and_gradient_match_mini_batches():
    network = WindowNetwork(np.arange(1.0, 301) ** -2, radius=2, width=3)
    rng = np.random.default_rng(5)
    network.parameters = rng.normal(size=len(network.parameters))
    stream = rng.integers(0, 300, 3004)
    positions = np.arange(2, 3002)
    full_gradient = np.zeros_like(network.parameters)
    batch_gradients = np.zeros((30, len(network.parameters)))
    log_probs = [
        network.log_probabilities(stream, batch, gradient)
        for batch, gradient in zip(np.split(positions, 30), batch_gradients)
    ]
    assert network.log_probabilities(stream, positions, full_gradient) == pytest.approx(
        np.concatenate(log_probs)
    )
    assert full_gradient == pytest.approx(batch_gradients.sum(axis=0))


@pytest.fixture
def deep_batch():
    """Return a network with a deep hierarchical softmax and a batch that visits some nodes often and others once."""
    network = WindowNetwork(np.arange(1.0, 20_001) ** -1.5, radius=2, width=3)
    rng = np.random.default_rng(6)
    network.parameters = rng.normal(size=len(network.parameters))
    return network, rng.integers(0, 20_000, 3004), np.arange(2, 3002)


def test_optimizer_step_sorts_targets_and_context_but_not_tree_nodes(
    deep_batch, monkeypatch
):
    (network, stream, positions), original_sort, sort_sizes = (
        deep_batch,
        window_network._sorted,
        [],
    )
    monkeypatch.setattr(
        window_network,
        "_sorted",
        lambda values: sort_sizes.append(len(values)) or original_sort(values),
    )
    Optimizer(network, 0.02).step(stream, positions)
    assert sum(sort_sizes) == (1 + 2 * network.radius) * len(positions)


def test_tree_node_updates_match_adagrad_regardless_of_visit_count(deep_batch):
    network, stream, positions = deep_batch
    optimizer = Optimizer(network, 0.02)
    node_weights = network.layers(network.parameters).forks
    squared_gradient_sum = 0
    for _ in range(2):
        batch_gradients = np.zeros((30, len(network.parameters)))
        for batch, batch_gradient in zip(
            np.split(positions, 30), batch_gradients, strict=True
        ):
            network.log_probabilities(stream, batch, batch_gradient)
        gradient = network.layers(batch_gradients.sum(axis=0)).forks
        squared_gradient_sum += np.square(gradient).mean(axis=1, keepdims=True)
        expected = node_weights - 0.02 * gradient / (
            np.sqrt(squared_gradient_sum) + 0.01
        )
        optimizer.step(stream, positions)
        assert np.abs(node_weights - expected).max() < 1e-12


def test_word_counts_are_shuffled_as_one_row_per_bucket():
    words = [b"the-same-long-start-%d " % i for i in range(6000)]
    batch = pa.record_batch([[b"".join(words), b"".join(words[:100])]], ["text"])
    ((buckets, counts, bucket_words),) = pseudo_likelihood._count_words(
        4, iter([batch])
    )
    assert buckets.tolist() == [0, 1, 2, 3] and max(map(len, counts)) < len(words) / 3
    partial_counts = pa.table({"counts": counts, "spellings": bucket_words})
    totals = []
    for bucket in range(4):
        merged_counts, merged_words = pseudo_likelihood._aggregate_bucket(
            1, partial_counts.take([bucket, bucket])
        )
        totals += zip(merged_words.to_pylist(), merged_counts.to_pylist(), strict=True)
    assert sorted(totals) == sorted(
        (word, 4 if i < 100 else 2) for i, word in enumerate(words)
    )


def test_splits_on_ascii_whitespace_into_space_terminated_words():
    texts = [b"", b" \t a\r\n\vb\f", b"c", b"  ", bytes(range(256)), b"d ", b""]
    words, offsets = pseudo_likelihood._split_words(pa.array(texts))
    actual = [
        words[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [[word + b" " for word in text.split()] for text in texts]


def test_lookup_distinguishes_single_byte_differences_at_any_word_length(spark):
    words = [
        b"a" * prefix_len + b"\0" + b"a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
    ]
    words += [byte * length for byte in (b"a", b"\0") for length in range(1, 40)]
    vocabulary = pseudo_likelihood.build_vocabulary(
        documents(spark, [(1, b" ".join(words[::3]).decode())]), 1
    )
    token_lookup = build_token_lookup(vocabulary)
    pieces = words + [word + b" " for word in words]
    assert vocabulary._look_up(pa.array(pieces)).tolist() == [
        token_lookup.get(piece, -1) for piece in pieces
    ]
