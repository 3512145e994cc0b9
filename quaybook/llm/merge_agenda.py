"""Vectorized byte-pair encoding (BPE) merges over a batch of short texts.

Each text is a row of symbols, and its merge candidates are the pieces that its adjacent symbol pairs would form.
At each step, every text merges its best pair and shrinks by one symbol. Texts are therefore processed from longest
to shortest, so that all texts with the same number of remaining symbols share one matrix.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd

NO_PIECE = -1

_CODE_POINTS = 0x110000


class MergeTable:
    """Lookup table from pairs of vocabulary pieces to the piece they merge into.

    Args:
        ids, priorities: mappings keyed by piece. The lowest priority value merges first; ties go to the leftmost pair.
    """

    def __init__(self, ids: Mapping[str, int], priorities: Mapping[str, float]) -> None:
        self._size = max(ids.values()) + 1
        merges = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        # Both arrays end with a sentinel entry, which is selected by indexing with NO_PIECE (-1).
        self._pairs = pd.Index(list(merges))
        self._formed = np.array([*merges.values(), NO_PIECE], np.int32)
        self._priorities = np.full(self._size + 1, np.inf, np.float32)
        self._priorities[list(ids.values())] = [priorities[piece] for piece in ids]
        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._letters = np.full(_CODE_POINTS, NO_PIECE, np.int32)
        self._letters[list(char_ids)] = list(char_ids.values())

    def symbols_of(self, text: str) -> np.ndarray:
        """Return the piece ID of each character, or `NO_PIECE` if it is out of vocabulary."""
        return self._letters[np.frombuffer(text.encode("utf-32-le"), "<u4")]

    def merge_in_place(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge each span of `symbols` in place and return the new span lengths.

        Spans must not contain `NO_PIECE`. The merged symbols are written to the start of each span.
        """
        max_length = lengths.max(initial=1)
        merged_lengths = lengths.copy()
        text_ids = np.zeros(0, np.intp)
        rows, candidates = np.zeros((2, 0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_ids = np.flatnonzero(lengths == width)
            new_rows = symbols[starts[new_ids, None] + np.arange(width)]
            new_candidates = np.full_like(new_rows, NO_PIECE)
            new_candidates[:, :-1] = self._piece_of(new_rows[:, :-1], new_rows[:, 1:])
            text_ids, rows, candidates = map(
                np.concatenate,
                [(text_ids, new_ids), (rows, new_rows), (candidates, new_candidates)],
            )

            best_pos = self._priorities.take(candidates).argmin(axis=1)
            can_merge = (
                candidates.take(np.arange(len(best_pos)) * width + best_pos) != NO_PIECE
            )
            finished_ids = text_ids[~can_merge]
            symbols[starts[finished_ids, None] + np.arange(width)] = rows.compress(
                ~can_merge, axis=0
            )
            merged_lengths[finished_ids] = width
            text_ids, rows, candidates, best_pos = (
                arr.compress(can_merge, axis=0)
                for arr in (text_ids, rows, candidates, best_pos)
            )
            rows, candidates = self._merge_at(rows, candidates, best_pos)
        return merged_lengths

    def _merge_at(
        self, rows: np.ndarray, candidates: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at the given position in each row and update the candidates on both sides of the new piece."""
        (num_rows, width), rows, candidates = (
            rows.shape,
            rows.ravel(),
            candidates.ravel(),
        )
        idx = np.arange(num_rows) * width + positions
        rows[idx], candidates[idx] = candidates[idx], NO_PIECE
        idx_with_prev = idx[positions > 0]
        idx_with_next = idx[positions < width - 2]
        candidates[idx_with_prev - 1] = self._piece_of(
            rows[idx_with_prev - 1], rows[idx_with_prev]
        )
        candidates[idx_with_next] = self._piece_of(
            rows[idx_with_next], rows[idx_with_next + 2]
        )
        return np.delete(rows, idx + 1).reshape(num_rows, width - 1), np.delete(
            candidates, idx + 1
        ).reshape(num_rows, width - 1)

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self._size + right
        return self._formed[self._pairs.get_indexer(pair_keys.ravel())].reshape(
            pair_keys.shape
        )
