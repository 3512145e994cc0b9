"""File format that stores token ids as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is replaced by its frequency rank within the file, and the rank is split into chunks, least significant
bits first. Level 1 holds the first chunk of every token, level 2 the second chunk of those that need one, and
so on. Each level has a bitmap of continuation bits, and the number of set bits before a token is its index in
the next level. A directory stores that count for every 512th token, so random access reads a few bytes per level.

Layout, all little-endian:

    header    magic; uint64 document, symbol and level counts; per level uint64 chunk width, chunk count
    doc_ids   int64 per document
    no_id     uint8 per document, 1 where the id is null
    ends      int64 per document, its exclusive end offset in tokens
    symbols   uint32 per rank, the token id
    per level: chunks, packed eight per `width` bytes; then, except for the last level, the bitmap and uint32 directory
"""

from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAGIC = b"QBDAC\x00\x00\x01"

_MAX_WIDTH = 8
_DIRECTORY_STEP = 512
_BITS_PER_FLAG = 1 + 32 / _DIRECTORY_STEP


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


def write(
    stream: pa.NativeFile, doc_ids: pa.Int64Array, lengths: np.ndarray, ids: np.ndarray
) -> None:
    """Write documents in DAC format. `lengths` must sum to `len(ids)`, which must be at least 1 and below 2**32."""
    frequencies = np.zeros(int(ids.max()) + 1, np.int64)
    np.add.at(frequencies, ids, 1)
    symbols = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    rank_by_id = np.zeros(
        len(frequencies), np.min_scalar_type(max(len(symbols), 2**_MAX_WIDTH))
    )
    rank_by_id[symbols] = np.arange(len(symbols))
    levels = find_optimal_levels(frequencies[symbols])

    stream.write(
        MAGIC
        + np.array(
            [len(lengths), len(symbols), len(levels), *np.ravel(levels)], "<u8"
        ).tobytes()
    )
    stream.write(doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes())
    stream.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
    stream.write(np.cumsum(lengths, dtype="<i8").tobytes())
    stream.write(symbols.astype("<u4").tobytes())
    values = rank_by_id[ids]
    for level_no, (width, _) in enumerate(levels, 1):
        stream.write(_pack_bits(values & (2**width - 1), width))
        if level_no < len(levels):
            values >>= width
            continuation_bits = _reshape_padded(values > 0, _DIRECTORY_STEP)
            bitmap = np.packbits(continuation_bits, axis=1, bitorder="little")
            popcounts = np.bitwise_count(bitmap).sum(axis=1)
            stream.write(
                bitmap.tobytes()
                + (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes()
            )
            values = values.compress(continuation_bits.ravel()[: len(values)])


def find_optimal_levels(frequencies: np.ndarray) -> list[tuple[int, int]]:
    """Return the (chunk width, chunk count) per level that minimises file size, given the frequency of each rank."""
    total_bits = max(1, (len(frequencies) - 1).bit_length())

    @cache
    def find_best_layout(shift: int) -> tuple[float, list[tuple[int, int]]]:
        count = int(frequencies[2**shift if shift else 0 :].sum())
        candidates = (
            [(count * (total_bits - shift), [(total_bits - shift, count)])]
            if total_bits - shift <= _MAX_WIDTH
            else []
        )
        for width in range(1, min(_MAX_WIDTH + 1, total_bits - shift)):
            size, levels = find_best_layout(shift + width)
            candidates.append(
                (size + count * (width + _BITS_PER_FLAG), [(width, count), *levels])
            )
        return min(candidates)

    return find_best_layout(0)[1]


class Reader:
    """Random-access reader for an open DAC file. Reads only the bytes needed for the requested tokens."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        if file.size() < 32 or file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token file")
        self._documents, self._symbol_count, level_count = self._array(
            8, "<u8", 3
        ).tolist()
        level_specs = self._array(32, "<u8", 2 * level_count).reshape(-1, 2).tolist()
        self.n_tokens = level_specs[0][1]
        self._doc_ids_at = 32 + 16 * level_count
        self._symbols_at = self._doc_ids_at + 17 * self._documents
        offset = self._symbols_at + 4 * self._symbol_count
        self._levels = []
        for level_no, (width, count) in enumerate(level_specs, 1):
            num_blocks = -(-count // _DIRECTORY_STEP) if level_no < level_count else 0
            bitmap_offset = offset + -(-count // 8) * width
            self._levels.append(
                _Level(
                    width,
                    offset,
                    bitmap_offset,
                    bitmap_offset + num_blocks * _DIRECTORY_STEP // 8,
                )
            )
            offset = self._levels[-1].directory_at + 4 * num_blocks
        if offset != file.size():
            raise ValueError(
                f"the token file has {file.size()} bytes instead of {offset}"
            )

    def documents(self) -> tuple[pa.Int64Array, np.ndarray]:
        """Return the document ids and token offsets: the start of each document, then the end of the last."""
        offset, count = self._doc_ids_at, self._documents
        doc_ids = pa.array(
            self._array(offset, "<i8", count),
            mask=self._array(offset + 8 * count, "?", count),
        )
        return doc_ids, np.append(0, self._array(offset + 9 * count, "<i8", count))

    def token(self, index: int) -> int:
        """Return the token id at `index`."""
        return int(self.tokens(index, index + 1)[0])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range [start, stop)."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"no tokens {start} to {stop} among {self.n_tokens}")
        return self._symbols.take(self._ranks(0, int(start), int(stop)))

    @cached_property
    def _symbols(self) -> np.ndarray:
        return self._array(self._symbols_at, "<u4", self._symbol_count)

    def _ranks(self, depth: int, start: int, stop: int) -> np.ndarray:
        """Decode the rank bits of chunks [start, stop) from level `depth` on. The range is contiguous at every level."""
        if start == stop:
            return np.zeros(0, np.uint32)
        level = self._levels[depth]
        start_group = start // 8
        stop_group = -(-stop // 8)
        packed = self._array(
            level.chunks_at + start_group * level.width,
            "u1",
            (stop_group - start_group) * level.width,
        )
        values = _unpack_bits(packed, level.width)[start % 8 :][: stop - start]
        if depth + 1 < len(self._levels):
            block, bit_offset = divmod(start, _DIRECTORY_STEP)
            num_bits = bit_offset + stop - start
            bitmap = self._array(
                level.bitmap_at + block * _DIRECTORY_STEP // 8, "u1", -(-num_bits // 8)
            )
            continuation_bits = np.unpackbits(
                bitmap, count=num_bits, bitorder="little"
            ).view(bool)
            next_start = int(
                self._array(level.directory_at + 4 * block, "<u4", 1)[0]
            ) + int(continuation_bits[:bit_offset].sum())
            continued_idx = np.flatnonzero(continuation_bits[bit_offset:])
            values[continued_idx] |= (
                self._ranks(depth + 1, next_start, next_start + len(continued_idx))
                << level.width
            )
        return values

    def _array(self, offset: int, dtype: str, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, offset), dtype, count
        )


def _reshape_padded(values: np.ndarray, width: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % width)).reshape(-1, width)


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    groups = _reshape_padded(values, 8)
    words = np.zeros(len(groups), "<u8")
    for i in range(8):
        words |= groups[:, i].astype("<u8") << (i * width)
    return words.view("u1").reshape(-1, 8)[:, :width].tobytes()


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ndarray(
        len(packed) // width, "<u8", np.append(packed, np.zeros(8, "u1")), strides=width
    )
    values = np.empty((len(words), 8), np.uint32)
    for i in range(8):
        values[:, i] = (words >> (i * width)) & (2**width - 1)
    return values.ravel()
