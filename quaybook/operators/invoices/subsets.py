"""NumPy subset-sum searches for a single invoice code. They run inside Spark tasks on size-limited pools.

A `bill` is any object with `billed_pkgs`, `billed_gw`, `billed_cbm`, `gw_tol`, `cbm_tol` and the pool's
`mean_gw` and `mean_cbm`. Items are passed as arrays of weights and volumes, in pool order.
"""

import heapq
import math
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Treat values this close as equal, so floating-point error cannot break ties between identical packages.
TIE_TOLERANCE = 1e-7

# Weights of the density and size terms in the score used for the initial selection.
DENSITY_WEIGHT = 0.6
SIZE_WEIGHT = 0.4
_MIN_DIVISOR = 1e-6

# For up to this many distinct items, a full scan is faster than pruning.
_MIN_BLOCK_SIZE = 256
_DIRECTIONS = np.array(
    [(1, -1), (1, 0), (1, 1), (-1, -1), (-1, 0), (-1, 1)], dtype=float
)

# Serialize this module with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Choice(NamedTuple):
    """One swap search decision: the target weight and volume, the best error reached, and the item chosen."""

    gw: float
    cbm: float
    value: float
    item: int | None


class Pick(NamedTuple):
    """Selected items (pool position, line ID, unit number), their totals, and whether the sweep limit was hit."""

    picked: np.ndarray
    picked_lines: np.ndarray
    picked_unit_nos: np.ndarray
    picked_gw: float | None
    picked_cbm: float | None
    hit_sweep_limit: bool


PICK_SCHEMA = (
    "picked array<int>, picked_lines array<bigint>, picked_unit_nos array<int>, "
    "picked_gw double, picked_cbm double, hit_sweep_limit boolean"
)


def find_subset(
    bill,
    lines,
    start_positions: np.ndarray,
    exact: bool,
    max_sweeps: int,
    on_choice: Callable | None = None,
) -> Pick:
    """Search the units of `lines`, which must have the arrays `packing_id`, `units`, `gw` and `cbm`.

    Args:
        start_positions: the pool position of each line's first unit.
        on_choice: callback as in `swap_search`, but items are identified by pool position, or 0 for none.
    """
    positions, gw, cbm = expand_lines(
        start_positions, lines.units, lines.gw, lines.cbm, bill.billed_pkgs
    )

    def report_choice(choice: Choice) -> None:
        if on_choice:
            on_choice(
                choice._replace(
                    item=0 if choice.item is None else positions[choice.item]
                )
            )

    selected, hit_sweep_limit = (
        (find_first_fit(bill, gw, cbm), False)
        if exact
        else swap_search(bill, gw, cbm, max_sweeps, report_choice)
    )
    picked = positions[selected]
    line_idx = np.searchsorted(start_positions, picked, "right") - 1
    totals = (
        (gw[selected].sum(), cbm[selected].sum()) if selected.size else (None, None)
    )
    return Pick(
        picked,
        lines.packing_id[line_idx],
        picked - start_positions[line_idx] + 1,
        *totals,
        hit_sweep_limit,
    )


def expand_lines(start_positions, units, unit_gw, unit_cbm, max_per_line: int):
    """Return each unit's pool position, weight and volume, up to the `max_per_line` a selection can use per line."""
    counts = np.minimum(units, np.int64(max_per_line))
    offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return (
        np.repeat(start_positions, counts) + offsets,
        np.repeat(unit_gw, counts),
        np.repeat(unit_cbm, counts),
    )


def find_first_fit(bill, gw: np.ndarray, cbm: np.ndarray) -> np.ndarray:
    """Return the lexicographically first subset of the billed size within tolerance, or an empty array."""
    sizes, sum_gw, sum_cbm = _subset_sums(gw, cbm)
    masks = np.flatnonzero(sizes == bill.billed_pkgs)
    matches = masks[
        _is_within_tolerance(
            bill, bill.billed_gw - sum_gw[masks], bill.billed_cbm - sum_cbm[masks]
        )
    ]
    return _mask_to_indices(matches[-1] if matches.size else 0, len(gw))


def score_items(bill, gw: np.ndarray, cbm: np.ndarray) -> np.ndarray:
    """Score items by deviation from the billed density and the pool's mean size. Lower is better."""
    billed_gw = max(bill.billed_gw, _MIN_DIVISOR)
    billed_cbm = max(bill.billed_cbm, _MIN_DIVISOR)
    density_diff = np.abs(
        gw / np.maximum(cbm, _MIN_DIVISOR) - bill.billed_gw / billed_cbm
    )
    size_diff = (
        np.abs(gw - bill.mean_gw) / billed_gw + np.abs(cbm - bill.mean_cbm) / billed_cbm
    )
    return DENSITY_WEIGHT * density_diff + SIZE_WEIGHT * size_diff


def swap_search(
    bill,
    gw: np.ndarray,
    cbm: np.ndarray,
    max_sweeps: int,
    on_choice: Callable[[Choice], None] = lambda _: None,
) -> tuple[np.ndarray, bool]:
    """Run a local search from the best-scoring items, swapping each for the candidate that most reduces the error.

    Returns the selected indices and whether the search hit `max_sweeps` before converging.

    Args:
        on_choice: called with each decision. The first represents the initial selection and holds its
            worst score. An item outside `gw` and `cbm` affects the result only if it would change a decision.
    """
    item_scores = score_items(bill, gw, cbm)
    selected = _smallest_indices(item_scores, bill.billed_pkgs)
    on_choice(Choice(0.0, 0.0, item_scores[selected].max(), selected.max()))
    candidates = _NearestNeighbourIndex(gw, cbm, selected)
    residual_gw = bill.billed_gw - gw[selected].sum()
    residual_cbm = bill.billed_cbm - cbm[selected].sum()
    found = _is_within_tolerance(bill, residual_gw, residual_cbm)
    stalled_steps, failed_targets = 0, set()

    for step in range(max_sweeps * len(selected)):
        if found or stalled_steps == len(selected):
            break
        current = selected[step % len(selected)]
        target = gw[current] + residual_gw, cbm[current] + residual_cbm
        stalled_steps += 1
        if target in failed_targets:
            continue
        error, replacement = candidates.nearest(
            target, closer_than=abs(residual_gw) + abs(residual_cbm)
        )
        on_choice(Choice(*target, error, replacement))
        if replacement is None:
            failed_targets.add(target)
            continue
        residual_gw = target[0] - gw[replacement]
        residual_cbm = target[1] - cbm[replacement]
        selected[step % len(selected)] = replacement
        candidates.exchange(replacement, current)
        found = _is_within_tolerance(bill, residual_gw, residual_cbm)
        stalled_steps = 0
        failed_targets = set()
    return np.sort(selected), not found and stalled_steps < len(selected)


def find_better_candidates(
    bill, positions: np.ndarray, gw: np.ndarray, cbm: np.ndarray, choices: np.ndarray
) -> Iterator[tuple]:
    """Yield (choice index, item indices, costs) for each swap search decision that unseen items would improve.

    An item is better if its cost is lower, with ties broken by lower pool position. If the initial
    selection can be improved, the later decisions are invalid and are skipped.

    Args:
        choices: one row per `Choice`, with its item's pool position, or 0 for none.
    """
    target_gw, target_cbm, best_cost, best_position = choices.T
    weight_order = np.argsort(gw)
    radius = (
        best_cost + 2 * TIE_TOLERANCE + 8 * np.spacing(np.abs(target_gw) + best_cost)
    )
    starts, stops = np.searchsorted(
        gw[weight_order], [target_gw - radius, target_gw + radius]
    )
    starts[0], stops[0] = 0, len(gw)
    for index in np.flatnonzero(starts < stops):
        items = weight_order[starts[index] : stops[index]]
        if index == 0:
            costs = score_items(bill, gw[items], cbm[items])
        else:
            costs = np.abs(gw[items] - target_gw[index]) + np.abs(
                cbm[items] - target_cbm[index]
            )
        is_better = np.where(
            positions[items] < best_position[index],
            costs <= best_cost[index] + TIE_TOLERANCE,
            costs < best_cost[index] - TIE_TOLERANCE,
        )
        if is_better.any():
            yield index, items[is_better], costs[is_better]
            if index == 0:
                return


def find_closest_subsets(
    bill, gw: np.ndarray, cbm: np.ndarray, sizes: range, top_k: int
) -> list[tuple[np.ndarray, float]]:
    """Return the `top_k` lowest-error subsets of the given sizes, breaking ties by size, then lexicographically.

    Uses meet-in-the-middle: for each subset of the left half, binary search the right half's subsets by
    weight. The nearest pairs give an upper bound on the error, and only pairs within that bound are compared.
    """
    middle = len(gw) // 2
    left_mask, left_size, left_gw, left_cbm = _distinct_subsets(
        gw[:middle], cbm[:middle], top_k
    )
    right_mask, right_size, right_gw, right_cbm = _distinct_subsets(
        gw[middle:], cbm[middle:], top_k
    )
    left_indices = np.repeat(np.arange(len(left_mask)), len(sizes))
    remaining_size = np.tile(sizes, len(left_mask)) - left_size[left_indices]
    # Complex numbers sort by real part first, so they act as a composite (size, weight) sort key.
    keys = right_size + 1j * right_gw
    targets = remaining_size + 1j * (bill.billed_gw - left_gw[left_indices])
    size_start = np.searchsorted(right_size, remaining_size)
    size_stop = np.searchsorted(right_size, remaining_size, "right")

    def evaluate_pairs(start: np.ndarray, stop: np.ndarray):
        start = np.clip(start, size_start, size_stop)
        stop = np.clip(stop, size_start, size_stop)
        left = np.repeat(left_indices, stop - start)
        right = np.arange(len(left)) - np.repeat(
            np.cumsum(stop - start) - stop, stop - start
        )
        error = np.abs(left_gw[left] + right_gw[right] - bill.billed_gw)
        error += np.abs(left_cbm[left] + right_cbm[right] - bill.billed_cbm)
        return left, right, error.round(8).round(6)

    def kth_smallest(errors: np.ndarray) -> float:
        return np.partition(errors, min(top_k, len(errors)) - 1)[:top_k].max()

    nearest = np.searchsorted(keys, targets)
    radius = 1j * (
        kth_smallest(evaluate_pairs(nearest - top_k, nearest + top_k)[2]) + 1e-5
    )
    left, right, error = evaluate_pairs(
        np.searchsorted(keys, targets - radius), np.searchsorted(keys, targets + radius)
    )
    within_bound = error <= kth_smallest(error)
    left, right, error = left[within_bound], right[within_bound], error[within_bound]
    masks = left_mask[left] << (len(gw) - middle) | right_mask[right]
    top_indices = np.lexsort((-masks, left_size[left] + right_size[right], error))[
        :top_k
    ]
    return [
        (_mask_to_indices(masks[index], len(gw)), error[index]) for index in top_indices
    ]


class _NearestNeighbourIndex:
    """Index of unselected items that supports nearest-neighbour lookup without a full scan.

    Items with equal weight and volume share a point, which has a min-heap of their indices. Points are
    split into blocks by weight, and a block's extent along `_DIRECTIONS` gives a lower bound on the
    distance to its points. A point with no available items has infinite distance.
    """

    def __init__(self, gw: np.ndarray, cbm: np.ndarray, picked: np.ndarray) -> None:
        points, item_to_point = np.unique(gw + 1j * cbm, return_inverse=True)
        self._gw = points.real.copy()
        self._cbm = points.imag.copy()
        self._kind_of = item_to_point.tolist()
        self._queues = [[] for _ in points]
        for item in np.delete(np.arange(len(gw)), picked).tolist():
            self._queues[self._kind_of[item]].append(item)
        self._absence = np.array([0.0 if queue else np.inf for queue in self._queues])
        self._along = _DIRECTIONS @ [self._gw, self._cbm]
        self._width = max(_MIN_BLOCK_SIZE, math.isqrt(len(points)))
        self._blocks = [
            slice(start, start + self._width)
            for start in range(0, len(points), self._width)
        ]
        self._extents = np.column_stack([self._extent(block) for block in self._blocks])

    def nearest(
        self, target: tuple[float, float], closer_than: float
    ) -> tuple[float, int | None]:
        """Return the minimum L1 error and the first item with it, or `(closer_than, None)` if no item is closer."""
        lower_bounds = (self._extents - (_DIRECTIONS @ target)[:, None]).max(axis=0)
        epsilon = 2 * TIE_TOLERANCE + 8 * math.ulp(abs(target[0]) + abs(target[1]))
        min_error, scanned_blocks = closer_than, []
        while lower_bounds[block_idx := lower_bounds.argmin()] < min_error + epsilon:
            block, lower_bounds[block_idx] = self._blocks[block_idx], np.inf
            errors = (
                np.abs(self._gw[block] - target[0])
                + np.abs(self._cbm[block] - target[1])
                + self._absence[block]
            )
            min_error = min(min_error, errors[errors.argmin()])
            scanned_blocks.append((block.start, errors))
        if min_error >= closer_than - TIE_TOLERANCE:
            return closer_than, None
        tied_points = [
            start + offset
            for start, errors in scanned_blocks
            for offset in (errors <= min_error + TIE_TOLERANCE).nonzero()[0]
        ]
        return min_error, min(self._queues[point][0] for point in tied_points)

    def exchange(self, selected: int, deselected: int) -> None:
        """Remove `selected`, which must come from `nearest`, from the index and insert `deselected`."""
        heapq.heappop(self._queues[self._kind_of[selected]])
        heapq.heappush(self._queues[self._kind_of[deselected]], deselected)
        for point in (self._kind_of[selected], self._kind_of[deselected]):
            self._absence[point] = 0.0 if self._queues[point] else np.inf
            self._extents[:, point // self._width] = self._extent(
                self._blocks[point // self._width]
            )

    def _extent(self, block: slice) -> np.ndarray:
        return (self._along[:, block] + self._absence[block]).min(axis=1)


def _is_within_tolerance(bill, residual_gw, residual_cbm):
    return (np.abs(residual_gw).round(6) <= bill.gw_tol) & (
        np.abs(residual_cbm).round(6) <= bill.cbm_tol
    )


def _subset_sums(gw: np.ndarray, cbm: np.ndarray) -> np.ndarray:
    """Return the size, weight and volume of every subset, indexed by bitmask.

    The first item is the most significant bit, so among subsets of equal size the higher mask comes first
    lexicographically.
    """
    sums = np.zeros((3, 1 << len(gw)))
    for bit, item in enumerate(np.stack([np.ones(len(gw)), gw, cbm], axis=1)[::-1]):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + item[:, None]
    return sums


def _distinct_subsets(gw: np.ndarray, cbm: np.ndarray, max_ties: int):
    """Return masks and sums sorted by size and weight, keeping the first `max_ties` subsets with equal sums."""
    sums = _subset_sums(gw, cbm).round(9)
    masks = np.lexsort((-np.arange(sums.shape[1]), *sums[::-1]))
    keep = np.ones(len(masks), dtype=bool)
    keep[max_ties:] = (sums[:, masks[max_ties:]] != sums[:, masks[:-max_ties]]).any(
        axis=0
    )
    return masks[keep], *sums[:, masks[keep]]


def _mask_to_indices(mask: int, item_count: int) -> np.ndarray:
    return np.flatnonzero(mask >> np.arange(item_count)[::-1] & 1)


def _smallest_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` smallest values, breaking ties with the remaining minimum by lowest index."""
    order = np.argsort(values, kind="stable")
    tie_ends = np.searchsorted(values[order], values[order] + TIE_TOLERANCE, "right")
    selected = {}
    tie_heap = []
    min_rank = 0
    pushed_count = 0
    while len(selected) < count:
        while order[min_rank] in selected:
            min_rank += 1
        for item in order[pushed_count : tie_ends[min_rank]].tolist():
            heapq.heappush(tie_heap, item)
        pushed_count = tie_ends[min_rank]
        selected[heapq.heappop(tie_heap)] = None
    return np.array(list(selected))
