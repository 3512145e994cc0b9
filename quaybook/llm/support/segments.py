"""Tokenize texts segment by segment, caching the result for each distinct segment.

A segment is a span of text, usually a word, whose token ids do not depend on the surrounding context.
"""

from collections.abc import Callable, Collection
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaybook.llm.support.tasks import (
    as_list,
    binary_array,
    get_value_bytes,
    get_value_offsets,
)

ID_TYPE = np.dtype("<u4")

_BYTES_PER_ENTRY = 130


class CachedSegmentEncoder:
    """Text encoder that caches token ids per segment.

    When the cache is full, the newer half is evicted, since frequent segments tend to be seen first.

    Args:
        boundary_fn: returns a boolean mask over the text bytes, marking where a segment may start.
        encode_fn: returns the token ids of each segment in a list, in the format produced by `pack_ids`.
        cache_bytes: memory budget for the cache.
        segments_per_call: maximum number of segments per `encode_fn` call.
    """

    def __init__(
        self,
        boundary_fn: Callable[[np.ndarray], np.ndarray],
        encode_fn: Callable[[list[str]], pa.BinaryArray],
        cache_bytes: int = 80 * 2**20,
        segments_per_call: int = 4096,
    ) -> None:
        self.cache_bytes = cache_bytes
        self._starts = boundary_fn
        self._encode = encode_fn
        self._segments_per_call = segments_per_call
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(
        self, texts: pa.BinaryArray, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with `eos_id` after each text, and the texts' offsets into it."""
        content = get_value_bytes(texts)
        text_offsets = get_value_offsets(texts)
        is_start = np.append(self._starts(content), True)
        is_start[text_offsets] = True
        boundaries = np.flatnonzero(is_start)
        segments = binary_array(content, boundaries).dictionary_encode()
        encoded = self._look_up(segments.dictionary).take(segments.indices)
        offsets = (
            get_value_offsets(encoded)[np.searchsorted(boundaries, text_offsets)]
            // ID_TYPE.itemsize
        )
        ids = np.insert(get_value_bytes(encoded).view(ID_TYPE), offsets[1:], eos_id)
        return ids, offsets + np.arange(len(offsets))

    def _look_up(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        if self._known_bytes > self.cache_bytes:
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._known_bytes = _estimate_cache_bytes(self._known, self._known.values())
        cached = pa.array(list(map(self._known.get, as_list(segments))), pa.binary())
        misses = as_list(segments.filter(cached.is_null()))
        batch_size = self._segments_per_call
        encoded = [
            self._learn(misses[start : start + batch_size])
            for start in range(0, len(misses), batch_size)
        ]
        return (
            pc.replace_with_mask(cached, cached.is_null(), pa.concat_arrays(encoded))
            if encoded
            else cached
        )

    def _learn(self, segments: list[bytes]) -> pa.BinaryArray:
        encoded = self._encode(
            [segment.decode("utf-8", "replace") for segment in segments]
        )
        packed = as_list(encoded)
        self._known.update(zip(segments, packed, strict=True))
        self._known_bytes += _estimate_cache_bytes(segments, packed)
        return encoded


def pack_ids(id_lists: list[list[int]]) -> pa.BinaryArray:
    """Pack each list of token ids into a binary value of `ID_TYPE` integers."""
    ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
    return binary_array(ids, np.cumsum([0, *map(len, id_lists)]) * ID_TYPE.itemsize)


def _estimate_cache_bytes(
    segments: Collection[bytes], packed: Collection[bytes]
) -> int:
    return (
        _BYTES_PER_ENTRY * len(segments)
        + sum(map(len, segments))
        + sum(map(len, packed))
    )
