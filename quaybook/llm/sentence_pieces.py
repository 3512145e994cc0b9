"""Encode and decode text with a SentencePiece BPE model.

The SentencePiece library loads the model and normalises the text. This module implements BPE merging and
decoding, and can validate each Arrow batch against the library's output.
"""

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from sentencepiece import SentencePieceProcessor

from quaybook.llm.merge_agenda import NO_PIECE, MergeTable
from quaybook.llm.support.files import read_vocabulary
from quaybook.llm.support.segments import ID_TYPE, CachedSegmentEncoder, pack_ids
from quaybook.llm.support.tasks import (
    as_list,
    binary_array,
    get_value_bytes,
    map_batches,
    map_texts,
    get_value_offsets,
    find_runs,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

_IDS_PER_SLICE = 2**19
_CACHE_BYTES = 80 * 2**20
_SEGMENTS_PER_CALL = 2**15

# Matrix-based merging is quadratic in segment length, so longer segments use a heap instead.
_MAX_MATRIX_WIDTH = 24

# Each invalid UTF-8 byte decodes to its own replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class LibraryMismatchError(ValueError):
    """Raised when the output differs from SentencePiece's, e.g. for unigram models or user-defined symbols."""


class PieceCodec:
    """Batch encoder and decoder for a single SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        processor = self._library = SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                self._ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.binary())
        self._priorities = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }

        self._loses_opening_space = np.zeros(len(surfaces), bool)
        if processor.normalize("a").startswith(SPACE_MARKER):
            self._loses_opening_space[
                [i for piece, i in self._ids.items() if piece.startswith(SPACE_MARKER)]
            ] = True

        # Two characters that are never adjacent in any piece cannot be merged, so it is safe to split between them.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        byte_pairs = {
            pair
            for piece in map(str.encode, self._ids)
            for pair in zip(piece, piece[1:])
        }
        self._separable[tuple(zip(*byte_pairs))] = False
        self._table = MergeTable(self._ids, self._priorities)
        self._segments = CachedSegmentEncoder(
            self._segment_starts, self.merge_all, _CACHE_BYTES, _SEGMENTS_PER_CALL
        )

    def merge_all(self, texts: list[str]) -> pa.BinaryArray:
        """Return each text's `merge` result as packed bytes. Vectorised for short texts with no unknown characters."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(lengths) - lengths
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        symbols = self._table.symbols_of("".join(texts))
        needs_fallback = lengths > _MAX_MATRIX_WIDTH
        needs_fallback[text_indices[symbols == NO_PIECE]] = True

        counts = self._table.merge_in_place(
            symbols, starts, np.where(needs_fallback, 0, lengths)
        )
        ids = symbols[np.arange(len(symbols)) < (starts + counts)[text_indices]].astype(
            ID_TYPE
        )
        vectorised_ids = binary_array(
            ids, np.append(0, np.cumsum(counts)) * ID_TYPE.itemsize
        )
        fallback_ids = pack_ids(
            [self.merge(texts[i]) for i in np.flatnonzero(needs_fallback)]
        )
        return pc.replace_with_mask(
            vectorised_ids, pa.array(needs_fallback), fallback_ids
        )

    def merge(self, text: str) -> list[int]:
        """Apply BPE merges to a normalised text and return its token ids.

        A priority queue holds every adjacent symbol pair that forms a piece, ordered by descending score with
        ties broken leftmost first. Each merge enqueues the new pairs on either side; stale entries are skipped
        when popped. Symbols are identified by the index of their first character.
        """
        get_priority = self._priorities.get
        length = len(text)
        ends = list(range(1, length + 1))
        previous = list(range(-1, length))
        heap = [
            (priority, left, left + 1, left + 2)
            for left in range(length - 1)
            if (priority := get_priority(text[left : left + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, left, right, end = heappop(heap)
            if ends[left] != right or ends[right] != end:
                continue
            ends[left], ends[right], previous[end] = end, 0, left
            if (
                left
                and (priority := get_priority(text[previous[left] : end])) is not None
            ):
                heappush(heap, (priority, previous[left], left, end))
            if (
                end < length
                and (priority := get_priority(text[left : ends[end]])) is not None
            ):
                heappush(heap, (priority, left, end, ends[end]))

        ids, start = [], 0
        while start < length:
            symbol = text[start : ends[start]]
            start = ends[start]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            elif self._byte_ids:
                ids += map(self._byte_ids.get, symbol.encode())
            else:
                ids.append(self._library.unk_id())
        return ids

    def encode(self, texts: pa.BinaryArray, check: bool) -> pa.ListArray:
        """Return the token ids of each text, with the EOS id appended."""
        processor = self._library
        strings = [text.decode(errors="replace") for text in as_list(texts)]
        ids, offsets = self._segments.encode(
            pa.array(processor.normalize(strings), pa.binary()), processor.eos_id()
        )
        ids = ids.view(np.int32)
        if not self._byte_ids:
            is_unknown = ids == processor.unk_id()
            repeated_unknowns = np.flatnonzero(is_unknown[1:] & is_unknown[:-1])
            ids = np.delete(ids, repeated_unknowns)
            offsets = offsets - np.searchsorted(repeated_unknowns, offsets)
        if check:
            for text, start, stop in zip(strings, offsets, offsets[1:]):
                if not np.array_equal(
                    ids[start : stop - 1], processor.encode_as_numpy(text)
                ):
                    raise LibraryMismatchError(
                        f"the library encodes otherwise the text that starts {text[:60]!r}"
                    )
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.ListArray, check: bool) -> list[str]:
        """Decode each list of valid token ids, stripping the leading space added during encoding."""
        ids = id_lists.flatten().to_numpy()
        offsets = id_lists.offsets.to_numpy()
        offsets = offsets - offsets[0]
        surfaces = self._surfaces.take(ids)
        byte_offsets = get_value_offsets(surfaces)
        contents = as_list(
            binary_array(get_value_bytes(surfaces), byte_offsets[offsets])
        )
        first_nonempty = (
            np.searchsorted(byte_offsets, byte_offsets[offsets[:-1]], side="right") - 1
        )
        texts = []
        for content, first_index, start, stop in zip(
            contents, first_nonempty, offsets, offsets[1:]
        ):
            # Control tokens emit no bytes, but they terminate any partial UTF-8 sequence from byte tokens.
            token_offsets = byte_offsets[start : stop + 1] - byte_offsets[start]
            boundaries = [
                0,
                *token_offsets[:-1][np.diff(token_offsets) == 0].tolist(),
                len(content),
            ]
            text = "".join(
                _decode_utf8(content[begin:end])
                for begin, end in zip(boundaries, boundaries[1:])
            )
            texts.append(
                text[1:]
                if text and self._loses_opening_space[ids[first_index]]
                else text
            )
            if (
                check
                and start < stop
                and texts[-1] != self._library.decode(ids[start:stop])
            ):
                raise LibraryMismatchError(
                    f"the library decodes otherwise the text that starts {text[:60]!r}"
                )
        return texts

    def _segment_starts(self, content: np.ndarray) -> np.ndarray:
        is_start = np.ones(len(content), bool)
        is_start[1:] = self._separable.take(
            (content[:-1].astype(np.uint16) << 8) | content[1:]
        )
        return is_start


def encode(
    documents: DataFrame, *, model_file: str | None = None, check: bool = True
) -> DataFrame:
    """Return `doc_id` and the untruncated, EOS-terminated `ids` of each `text`. Null or empty text yields only EOS.

    Args:
        check: validate every result against SentencePiece and raise on a mismatch. Doubles the cost.
    """
    model = _read_model(model_file)
    return map_texts(
        documents,
        lambda texts: [_get_codec(model).encode(texts, check)],
        "ids array<int>",
    )


def decode(
    encoded: DataFrame, *, model_file: str | None = None, check: bool = True
) -> DataFrame:
    """Return `doc_id` and the `text` decoded from `ids`. The text is null if `ids` is null or has an invalid id."""
    model = _read_model(model_file)
    vocab_size = SentencePieceProcessor(model_proto=model).get_piece_size()
    valid_ids = F.when(
        F.forall("ids", lambda x: x.between(0, vocab_size - 1)),
        F.col("ids").cast("array<int>"),
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for doc_ids, id_lists in (batch.columns for batch in batches):
            for start, stop in find_runs(
                id_lists.offsets.to_numpy()[:-1] // _IDS_PER_SLICE
            ):
                null_mask = (
                    id_lists[start:stop].is_null().to_numpy(zero_copy_only=False)
                )
                texts = _get_codec(model).decode(id_lists[start:stop], check)
                yield [
                    doc_ids[start:stop],
                    pa.array(texts, pa.string(), mask=null_mask),
                ]

    df = encoded.select("doc_id", valid_ids.alias("ids"))
    return map_batches(
        df, decode_batches, StructType([df.schema[0]]).add("text", StringType())
    )


def round_trip(
    documents: DataFrame, *, model_file: str | None = None, check: bool = True
) -> DataFrame:
    """Encode and decode in a single pass, returning the `encode` columns plus the `decoded` text."""
    model = _read_model(model_file)

    def encode_and_decode(texts: pa.BinaryArray) -> list:
        ids = _get_codec(model).encode(texts, check)
        return [ids, _get_codec(model).decode(ids, check)]

    return map_texts(documents, encode_and_decode, "ids array<int>, decoded string")


def _read_model(model_file: str | None) -> bytes:
    model = read_vocabulary(model_file, DEFAULT_MODEL)
    if SentencePieceProcessor(model_proto=model).eos_id() < 0:
        raise ValueError("the model has no end id")
    return model


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
