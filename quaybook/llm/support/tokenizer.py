"""Encode text to token ids using a Hugging Face `tokenizers` vocabulary file."""

import json
import os
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quaybook.llm.support.segments import ID_TYPE, CachedSegmentEncoder, pack_ids
from quaybook.llm.support.tasks import (
    as_list,
    binary_array,
    get_value_bytes,
    get_value_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SEGMENTS_PER_TEXT = 64

_ALL_BYTES = np.arange(256)
_IS_WHITESPACE = np.isin(_ALL_BYTES, list(b" \n"))
_IS_WHITESPACE_OR_PUNCTUATION = np.isin(_ALL_BYTES, list(b" \n,.;:!?"))
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> CachedSegmentEncoder:
    """Return an encoder matching `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Standard byte-level BPE tokenizers are applied word by word; all others are applied to whole texts. The
    encoder is cached and shared by all tasks in a Python worker.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> pa.BinaryArray:
        return pack_ids(
            [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )

    if not _supports_word_splitting(json.loads(definition)):
        return CachedSegmentEncoder(_no_word_boundaries, encode)
    return CachedSegmentEncoder(
        _find_word_boundaries,
        partial(_encode_concatenated, encode, _token_byte_lengths(tokenizer)),
    )


def _encode_concatenated(
    encode: Callable, token_sizes: np.ndarray, segments: list[str]
) -> pa.BinaryArray:
    """Encode segments joined at pre-tokenizer boundaries to cut per-text overhead, then split ids by byte length."""
    words = pa.array(segments, pa.binary())
    content = get_value_bytes(words)
    offsets = get_value_offsets(words)
    joinable = np.append(_find_word_boundaries(content), False)[offsets]
    joinable[::_SEGMENTS_PER_TEXT] = False
    ids = get_value_bytes(
        encode(as_list(binary_array(content, offsets[~joinable]).view(pa.string())))
    ).view(ID_TYPE)
    token_offsets = np.append(0, np.cumsum(token_sizes[ids]))
    return binary_array(ids, np.searchsorted(token_offsets, offsets) * ID_TYPE.itemsize)


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _supports_word_splitting(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(map(_is_single_word_token, definition.get("added_tokens", [])))
    )


def _is_single_word_token(token: dict) -> bool:
    needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        not needs_context
        and not _find_word_boundaries(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()
    )


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Mark where the byte-level regex always splits: whitespace after non-whitespace, punctuation after a letter."""
    candidates = np.flatnonzero(_IS_WHITESPACE_OR_PUNCTUATION[content[1:]]) + 1
    prev1, prev2, prev3 = (
        content.take(candidates - offset, mode="clip") for offset in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    may_follow_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_start = _no_word_boundaries(content)
    is_start[candidates] = np.where(
        _IS_WHITESPACE[content[candidates]], ~may_follow_space, _IS_LETTER[prev1]
    )
    return is_start


def _no_word_boundaries(content: np.ndarray) -> np.ndarray:
    return np.zeros(len(content), bool)
