"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked language model scoring", 2020).

Each token is masked in turn and predicted from its left and right context, and the log-probabilities are
summed. Training is data-parallel over the full corpus: each task trains a model replica on its own partition,
and Spark averages the replicas.

Words are split on ASCII whitespace and terminated with a single space. Every word that meets a minimum count gets
its own token, with no cap on vocabulary size. Rare words fall back to subwords, and rare subwords to bytes. Word
encoding is therefore lossless, and the network assigns a probability to every possible word.
"""

import copy
import pickle
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from quaybook.llm.support.files import new_file, open_file
from quaybook.llm.support.tasks import (
    as_list,
    binary_array,
    get_value_bytes,
    map_batches,
    map_groups,
    get_value_offsets,
    release_freed_memory,
    find_runs,
    iter_text_slices,
    to_utf8_bytes,
)
from quaybook.llm.window_network import Optimizer, WindowNetwork, allocate_parameters
from quaybook.session import get_shuffle_partitions
from quaybook.sources.scratch import new_scratch_path
from quaybook.sources.storage import Storage

# Fallback subword sizes: out-of-vocabulary words are split at the first size, and unknown subwords at the next.
_PIECE_BYTES = (4, 1)

# The batch size starts small so that a small corpus gets enough optimizer steps, then grows with the words seen.
_MIN_BATCH = 256
_MAX_BATCH = 8192
_WORDS_PER_BATCH_WORD = 32

_SCORING_BATCH_SIZE = 2**14
_LOOKUP_BATCH_SIZE = 2**14
_SLICES_PER_COUNT = 16
_CHUNK_VALUES = 2**15
_CHUNKS_PER_FETCH = 128
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# A string shorter than this fits in a prefix key along with its length. Mask n keeps the first n bytes of a key.
_KEY_BYTES = 16
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)

_COUNTS_SCHEMA = "count long, spelling binary"
_BUCKETS_SCHEMA = "bucket int, counts array<long>, spellings binary"
_DELTAS_SCHEMA = "chunk int, words long, changes binary"


class Vocabulary(NamedTuple):
    """Lookup tables for encoding words as token ids.

    Attributes:
        spellings: sorted token strings (words, subwords and bytes), keyed by byte length.
        tokens: the matching token ids, keyed by byte length.
        frequencies: the count of each token, with add-one smoothing.
        keys: prefix keys from `_build_prefix_keys`, indexed by token id.
        guesses: hash table holding the most frequent token id for each key hash, or -1 for an empty slot.
    """

    spellings: dict[int, np.ndarray]
    tokens: dict[int, np.ndarray]
    frequencies: np.ndarray
    keys: np.ndarray
    guesses: np.ndarray

    @classmethod
    def build(
        cls, spellings: dict, tokens: dict, frequencies: np.ndarray
    ) -> "Vocabulary":
        keys = np.empty((len(frequencies), 2), np.uint64)
        hash_table = np.full(2 * len(frequencies), -1, np.int32)
        for length, entries in spellings.items():
            keys[tokens[length]] = _build_prefix_keys(
                binary_array(
                    entries.view(np.uint8), length * np.arange(len(entries) + 1)
                )
            )
        np.minimum.at(
            hash_table.view(np.uint32),
            _hash_keys(keys, len(hash_table)),
            np.arange(len(keys), dtype=np.uint32),
        )
        return cls(spellings, tokens, frequencies, keys, hash_table)

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for each word."""
        return self.encode_closed(_append_word_boundary(words))

    def encode_closed(
        self, strings: pa.BinaryArray, subword_sizes: tuple[int, ...] = _PIECE_BYTES
    ) -> pa.ListArray:
        """Encode space-terminated words, recursively splitting out-of-vocabulary ones at `subword_sizes`."""
        token_ids = self._look_up(strings)
        token_counts = np.ones(len(strings), np.intp)
        if len(oov_indices := np.flatnonzero(token_ids < 0)):
            subwords, source_indices = _split_into_subwords(
                strings.take(oov_indices), True, subword_sizes[0]
            )
            encoded = self.encode_closed(subwords, subword_sizes[1:])
            token_counts[oov_indices] = np.bincount(
                source_indices, encoded.value_lengths()
            )
            token_ids = token_ids.repeat(token_counts)
            token_ids[token_ids < 0] = encoded.values
        return pa.ListArray.from_arrays(np.append(0, token_counts.cumsum()), token_ids)

    def _look_up(self, strings: pa.BinaryArray) -> np.ndarray:
        """Return each string's token id, or -1. Only long strings and hash collisions need a binary search."""
        token_ids = np.empty(len(strings), np.int32)
        needs_search = np.diff(get_value_offsets(strings)) >= _KEY_BYTES
        for start in range(0, len(strings), _LOOKUP_BATCH_SIZE):
            batch = slice(start, start + _LOOKUP_BATCH_SIZE)
            keys = _build_prefix_keys(strings[batch])
            token_ids[batch] = self.guesses[_hash_keys(keys, len(self.guesses))]
            keys ^= self.keys.take(token_ids[batch], axis=0)
            needs_search[batch] |= (keys[:, 0] | keys[:, 1]) != 0
        unresolved = np.flatnonzero(needs_search & (token_ids >= 0))
        token_ids[unresolved] = -1
        for length, indices, values in _group_by_length(strings.take(unresolved)):
            if (entries := self.spellings.get(length)) is not None:
                pos = np.minimum(np.searchsorted(entries, values), len(entries) - 1)
                token_ids[unresolved[indices]] = np.where(
                    entries.take(pos) == values, self.tokens[length].take(pos), -1
                )
        return token_ids


class MaskedModel(NamedTuple):
    """A trained masked language model. Each vocabulary token adds about twice the network width in parameters."""

    vocabulary: Vocabulary
    network: WindowNetwork
    words_trained: int


class _SharedModel:
    """A model serialized to shared scratch storage. Unlike a broadcast, it only uses memory while a task runs."""

    def __init__(self, spark: SparkSession) -> None:
        self._uri = Storage(spark).uri(new_scratch_path(spark, "masked-model"))
        self._size = 0

    def write(self, model: MaskedModel) -> None:
        stripped_network = copy.copy(model.network)
        stripped_vocab = model.vocabulary._replace(frequencies=None)
        stripped_network.parameters, self._size = None, len(model.network.parameters)
        with new_file(self._uri) as file:
            file.write(model.network.parameters.view(np.uint8).data)
            pickle.dump(
                model._replace(vocabulary=stripped_vocab, network=stripped_network),
                file,
                protocol=5,
            )

    def read(self) -> MaskedModel:
        parameters = allocate_parameters(self._size)
        with open_file(self._uri) as file:
            file.readinto(parameters.view(np.uint8))
            model = pickle.load(file)
        model.network.parameters = parameters
        return model

    def differences(self, parameters: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the deltas between `parameters` and the saved parameters, one chunk at a time."""
        with open_file(self._uri) as file:
            for start in range(0, self._size, _CHUNK_VALUES):
                chunk = parameters[start : start + _CHUNK_VALUES]
                yield chunk - np.frombuffer(file.read(chunk.nbytes), np.float32)


class _ContextWindows(NamedTuple):
    stream: np.ndarray
    places: np.ndarray
    owners: np.ndarray
    word_counts: np.ndarray


def build_vocabulary(documents: DataFrame, min_count: int) -> Vocabulary:
    """Build a vocabulary of all bytes, plus words and subwords of rare words seen at least `min_count` times."""

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy("spelling")
            .agg(F.sum("count").alias("count"))
            .select("count", "spelling")
        )

    # Use at least one bucket per input partition, so a bucket holds about as many words as a single task emits.
    texts = documents.select(to_utf8_bytes("text"))
    num_buckets = max(
        texts.rdd.getNumPartitions(), get_shuffle_partitions(documents.sparkSession)
    )
    bucketed_counts = map_batches(
        texts, partial(_count_words, num_buckets), _BUCKETS_SCHEMA
    )
    counts = map_groups(
        bucketed_counts,
        ["bucket"],
        partial(_aggregate_bucket, min_count),
        _COUNTS_SCHEMA,
    )
    for size in _PIECE_BYTES[1:]:
        counts = map_batches(
            aggregate_counts(counts),
            partial(_split_rare_tokens, min_count, size),
            _COUNTS_SCHEMA,
        )
    byte_tokens = documents.sparkSession.range(256, numPartitions=1).select(
        F.lit(0), F.unhex(F.hex("id"))
    )
    token_counts, entries = (
        aggregate_counts(counts.union(byte_tokens))
        .toArrow()
        .sort_by("spelling")
        .columns
    )

    frequencies = token_counts.to_numpy() + 1.0
    frequency_order = np.argsort(-frequencies, kind="stable")
    spellings = {}
    tokens = {}
    ranks = np.argsort(frequency_order).astype(np.int32)
    for length, indices, values in _group_by_length(
        entries.cast(pa.binary()).combine_chunks()
    ):
        spellings[length], tokens[length] = values, ranks[indices]
    return Vocabulary.build(spellings, tokens, frequencies[frequency_order])


def train(
    documents: DataFrame,
    *,
    min_count: int = 5,
    radius: int = 2,
    width: int = 16,
    epochs: int = 1,
    averagings: int = 3,
    learning_rate: float = 0.02,
) -> MaskedModel:
    """Train a masked language model on every word in `text`. A corpus with no words returns the initial model.

    Results vary slightly with partitioning and core count, but are unaffected by task retries.

    Args:
        min_count: minimum count for a word or subword to get its own token instead of being split further.
        radius, width: see `WindowNetwork`.
        averagings: number of averaging rounds per epoch. Documents are sharded by `doc_id`, one shard per round,
            and the replicas are averaged after each round, weighted by word count. The learning rate decays per round.
    """
    documents = documents.select("doc_id", "text")
    vocabulary = build_vocabulary(documents, min_count)
    model = MaskedModel(
        vocabulary, WindowNetwork(vocabulary.frequencies, radius, width), 0
    )
    shared_model = _SharedModel(documents.sparkSession)
    # Each replica emits a delta for every parameter, so use at most one replica per core.
    num_replicas = max(
        1,
        min(
            documents.rdd.getNumPartitions(),
            documents.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    for round_idx in range(epochs * averagings):
        shard = documents.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(averagings)) == round_idx % averagings
        ).coalesce(num_replicas)
        model = _train_and_average(
            model,
            shared_model,
            shard,
            learning_rate * (1 - round_idx / (epochs * averagings)),
        )
    return model


def score(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `pseudo_log_likelihood` (natural log) and per-word `pseudo_perplexity` per row.

    `n_tokens` counts words, not subwords. Context windows never cross document boundaries. A text with no
    words has a log-likelihood of 0 and a null perplexity.
    """
    shared_model = _SharedModel(documents.sparkSession)
    shared_model.write(model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        local_model = shared_model.read()
        for doc_ids, texts in iter_text_slices(batches):
            token_ids, positions, doc_indices, word_counts = _build_context_windows(
                local_model, texts
            )
            order = local_model.network.class_order(token_ids[positions])
            log_probs = np.empty(len(positions))
            for start in range(0, len(positions), _SCORING_BATCH_SIZE):
                batch = order[start : start + _SCORING_BATCH_SIZE]
                log_probs[batch] = local_model.network.log_probabilities(
                    token_ids, positions[batch]
                )
            yield [
                doc_ids,
                word_counts,
                np.bincount(doc_indices, log_probs, len(texts)),
            ]

    score_fields = StructType.fromDDL("n_tokens long, pseudo_log_likelihood double")
    schema = StructType([*documents.select("doc_id").schema, *score_fields])
    scored = map_batches(
        documents.select("doc_id", to_utf8_bytes("text")), score_partition, schema
    )
    return scored.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("pseudo_log_likelihood", "n_tokens"))
    )


def _count_words(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield partial word counts for each group of text slices, packed into one row per hash bucket for the shuffle."""
    slices = iter_text_slices(batches)
    while words := [
        _split_words(texts)[0] for (texts,) in islice(slices, _SLICES_PER_COUNT)
    ]:
        distinct, counts = pa.chunked_array(words).value_counts().flatten()
        del words
        bucket_ids = (
            np.fromiter(
                map(xxh3_64_intdigest, as_list(distinct)), np.uint64, len(distinct)
            )
            % buckets
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        offsets = np.array(
            [*(start for start, _ in find_runs(bucket_ids[order])), len(order)]
        )
        distinct = distinct.take(order)
        counts = pa.ListArray.from_arrays(offsets, counts.take(order))
        yield [
            bucket_ids[order[offsets[:-1]]],
            counts,
            binary_array(
                get_value_bytes(distinct), get_value_offsets(distinct)[offsets]
            ),
        ]


def _aggregate_bucket(min_count: int, bucket: pa.Table) -> list[pa.ChunkedArray]:
    """Sum a bucket's word counts, splitting rare words into subwords of the first fallback size."""
    words = [
        _split_words(texts)[0]
        for (texts,) in iter_text_slices(bucket.select(["spellings"]).to_batches())
    ]
    totals = _sum_counts(pc.list_flatten(bucket["counts"]), pa.chunked_array(words))
    column_chunks = zip(
        *_split_rare_tokens(min_count, _PIECE_BYTES[0], totals.to_batches()),
        strict=True,
    )
    return _sum_counts(*map(pa.chunked_array, column_chunks)).columns


def _sum_counts(counts: pa.ChunkedArray, strings: pa.ChunkedArray) -> pa.Table:
    """Sum the counts for each distinct string."""
    encoded = strings.combine_chunks().dictionary_encode()
    return pa.table(
        {
            "count": np.bincount(encoded.indices, counts).astype(np.int64),
            "spelling": encoded.dictionary,
        }
    )


def _split_rare_tokens(
    min_count: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[pa.Array]]:
    """Split tokens seen fewer than `min_count` times into subwords, each inheriting the original count."""
    for counts, strings in iter_text_slices(batches):
        subwords, source_indices = _split_into_subwords(
            strings, counts.to_numpy() < min_count, size
        )
        yield [counts.take(source_indices), subwords]


def _train_and_average(
    model: MaskedModel,
    shared_model: _SharedModel,
    documents: DataFrame,
    learning_rate: float,
) -> MaskedModel:
    """Train one replica per partition and apply the averaged deltas to the network in place.

    Deltas are averaged in a shuffle, so the driver only fetches their mean, one partition at a time.
    """
    shared_model.write(model)
    release_freed_memory()

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        replica = shared_model.read()
        rng = np.random.default_rng(replica.words_trained)
        tokens_seen = 0
        num_words = 0
        optimizer = Optimizer(replica.network, learning_rate)
        for (texts,) in iter_text_slices(batches):
            windows = _build_context_windows(replica, texts)
            positions = rng.permutation(windows.places)
            num_words += windows.word_counts.sum()
            while len(positions):
                size = np.clip(
                    (replica.words_trained + tokens_seen) // _WORDS_PER_BATCH_WORD,
                    _MIN_BATCH,
                    _MAX_BATCH,
                )
                batch, positions = np.split(
                    positions, [size if len(positions) > 1.5 * size else len(positions)]
                )
                optimizer.step(windows.stream, batch)
                tokens_seen += len(batch)
        if num_words:
            for chunk_idx, deltas in enumerate(
                shared_model.differences(replica.network.parameters)
            ):
                yield [[chunk_idx], [num_words], [deltas.astype(np.float16).tobytes()]]

    replica_deltas, num_words = (
        map_batches(
            documents.select(to_utf8_bytes("text")), train_replica, _DELTAS_SCHEMA
        ),
        0,
    )
    mean_deltas = map_groups(replica_deltas, ["chunk"], _average_deltas, _DELTAS_SCHEMA)
    num_partitions = 1 + len(model.network.parameters) // (
        _CHUNKS_PER_FETCH * _CHUNK_VALUES
    )
    for chunk_idx, num_words, deltas in mean_deltas.repartition(
        num_partitions
    ).toLocalIterator():
        model.network.parameters[chunk_idx * _CHUNK_VALUES :][
            :_CHUNK_VALUES
        ] += np.frombuffer(deltas, np.float16)
    return model._replace(words_trained=model.words_trained + num_words)


def _average_deltas(copies: pa.Table) -> list[list]:
    """Average each parameter's nonzero deltas, weighted by word count.

    Zero deltas are excluded so that replicas that never saw a word do not dilute its update.
    """
    weights = copies["words"].to_numpy()
    fp16_deltas = get_value_bytes(
        copies["changes"].cast(pa.binary()).combine_chunks()
    ).view(np.float16)
    deltas = fp16_deltas.astype(np.float64).reshape(len(weights), -1)
    mean = weights @ deltas / np.maximum(1, weights @ (deltas != 0).astype(np.float64))
    return [
        [copies["chunk"][0].as_py()],
        [weights.sum()],
        [mean.astype(np.float16).tobytes()],
    ]


def _build_context_windows(
    model: MaskedModel, texts: pa.BinaryArray
) -> _ContextWindows:
    """Encode texts as a single token stream, padding each document with boundary tokens.

    Also returns each token's stream position and document index, and each document's word count.
    """
    network = model.network
    words, doc_offsets = _split_words(texts)
    encoded = model.vocabulary.encode_closed(words)
    doc_indices = np.repeat(
        np.arange(len(texts)), np.diff(encoded.offsets.to_numpy()[doc_offsets])
    )
    positions = (
        np.arange(network.radius, network.radius + len(doc_indices))
        + network.radius * doc_indices
    )
    token_ids = np.full(
        len(doc_indices) + network.radius * (len(texts) + 1), network.boundary, np.int32
    )
    token_ids[positions] = encoded.values.to_numpy()
    return _ContextWindows(token_ids, positions, doc_indices, np.diff(doc_offsets))


def _split_words(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all space-terminated words, plus offsets: each text's first word index, then the total word count."""
    texts = _append_word_boundary(texts)
    content = get_value_bytes(texts)
    is_space = np.ones(get_value_offsets(texts)[-1] + 1, bool)
    is_control_space = content - ord("\t") <= ord("\r") - ord("\t")
    np.logical_or(content == ord(" "), is_control_space, out=is_space[1:])
    keep_mask = ~(is_space[1:] & is_space[:-1])
    content = content.copy()
    content[is_control_space] = ord(" ")
    content = content[keep_mask]
    word_offsets = np.append(0, np.flatnonzero(content == ord(" ")) + 1)
    text_starts = get_value_offsets(texts) - np.searchsorted(
        np.flatnonzero(~keep_mask), get_value_offsets(texts)
    )
    return binary_array(content, word_offsets), np.searchsorted(
        word_offsets, text_starts
    )


def _append_word_boundary(words: pa.BinaryArray) -> pa.BinaryArray:
    """Append a space to each word as an end-of-word marker, which distinguishes its final subword."""
    return pc.binary_join_element_wise(words, b"", b" ")


def _split_into_subwords(
    strings: pa.BinaryArray, split_mask: np.ndarray | bool, size: int
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split the strings selected by `split_mask` into subwords of at most `size` bytes, leaving the rest intact.

    Also returns the source index of each output string.
    """
    offsets = get_value_offsets(strings)
    counts = np.where(split_mask, -(-np.diff(offsets) // size), 1)
    source_indices = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[source_indices] + size * (
        np.arange(len(source_indices)) - (np.cumsum(counts) - counts)[source_indices]
    )
    return (
        binary_array(get_value_bytes(strings), np.append(starts, offsets[-1])),
        source_indices,
    )


def _group_by_length(
    strings: pa.BinaryArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, indices, values) per byte length, with values in input order as a searchable NumPy array."""
    lengths = np.diff(get_value_offsets(strings))
    order = np.argsort(
        lengths.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
    )
    for start, stop in find_runs(lengths[order]):
        length = int(lengths[order[start]])
        indices = order[start:stop]
        yield length, indices, get_value_bytes(strings.take(indices)).view(f"S{length}")


def _build_prefix_keys(strings: pa.BinaryArray) -> np.ndarray:
    """Pack each string's prefix and length into two uint64s. Keys are unique for strings under `_KEY_BYTES` bytes."""
    offsets = get_value_offsets(strings)
    padded = np.append(get_value_bytes(strings), np.zeros(_KEY_BYTES, np.uint8))
    sliding_windows = np.ndarray(
        len(padded) - _KEY_BYTES, f"V{_KEY_BYTES}", padded, strides=1
    )
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = sliding_windows[offsets[:-1]].view(np.uint64).reshape(-1, 2)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


def _hash_keys(keys: np.ndarray, num_slots: int) -> np.ndarray:
    """Hash each key to a slot index in [0, `num_slots`)."""
    prefix_hash = keys[:, 0] * _HASH_MULTIPLIER
    hashes = (prefix_hash ^ (prefix_hash >> 32) ^ keys[:, 1]) * _HASH_MULTIPLIER
    return ((hashes >> 32) * num_slots >> 32).view(np.int64)
