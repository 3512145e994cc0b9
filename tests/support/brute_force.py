"""Naive reference implementations of the package subset searches. Items are zero-indexed (weight, volume) pairs."""

import heapq
from collections.abc import Mapping, Sequence
from itertools import combinations
from statistics import fmean
from types import SimpleNamespace

Items = Sequence[tuple[float, float]]

TIE_TOLERANCE = 1e-7


def make_bill(
    items: Items, pkgs: int, gw: float, cbm: float, tolerance: float = 0.1
) -> SimpleNamespace:
    mean_gw, mean_cbm = map(fmean, zip(*items, strict=True))
    billed_totals = {"billed_pkgs": pkgs, "billed_gw": gw, "billed_cbm": cbm}
    return SimpleNamespace(
        **billed_totals,
        gw_tol=tolerance,
        cbm_tol=tolerance,
        mean_gw=mean_gw,
        mean_cbm=mean_cbm
    )


def find_first_match(bill, items: Items) -> list[int]:
    subsets = combinations(range(len(items)), bill.billed_pkgs)
    return next(
        (
            list(subset)
            for subset in subsets
            if _is_within_tolerance(bill, items, subset)
        ),
        [],
    )


def swap_search(bill, items: Items) -> list[int]:
    billed_gw = max(bill.billed_gw, 1e-6)
    billed_cbm = max(bill.billed_cbm, 1e-6)
    scores = [
        0.6 * abs(gw / max(cbm, 1e-6) - bill.billed_gw / billed_cbm)
        + 0.4
        * (abs(gw - bill.mean_gw) / billed_gw + abs(cbm - bill.mean_cbm) / billed_cbm)
        for gw, cbm in items
    ]
    subset = []
    while len(subset) < bill.billed_pkgs:
        subset.append(
            _argmin(
                {idx: score for idx, score in enumerate(scores) if idx not in subset}
            )
        )
    for _ in range(300):
        previous_subset = list(subset)
        for position in range(len(subset)):
            if _is_within_tolerance(bill, items, subset):
                return sorted(subset)
            remaining = subset[:position] + subset[position + 1 :]
            errors = {
                idx: _total_error(bill, items, [*remaining, idx])
                for idx in range(len(items))
                if idx not in subset
            }
            if (
                errors
                and min(errors.values())
                < _total_error(bill, items, subset) - TIE_TOLERANCE
            ):
                subset[position] = _argmin(errors)
        if subset == previous_subset:
            break
    return sorted(subset)


def closest_sets(
    bill, items: Items, sizes: range, top_k: int
) -> list[tuple[list[int], float]]:
    subsets = (
        subset for size in sizes for subset in combinations(range(len(items)), size)
    )
    ranked = heapq.nsmallest(
        top_k,
        (
            (round(_total_error(bill, items, subset), 6), len(subset), subset)
            for subset in subsets
        ),
    )
    return [(list(subset), error) for error, _, subset in ranked]


def _absolute_errors(bill, items: Items, subset: Sequence[int]) -> tuple[float, float]:
    gw = sum(items[idx][0] for idx in subset)
    cbm = sum(items[idx][1] for idx in subset)
    return abs(gw - bill.billed_gw), abs(cbm - bill.billed_cbm)


def _total_error(bill, items: Items, subset: Sequence[int]) -> float:
    return sum(_absolute_errors(bill, items, subset))


def _is_within_tolerance(bill, items: Items, subset: Sequence[int]) -> bool:
    gw_error, cbm_error = _absolute_errors(bill, items, subset)
    return round(gw_error, 6) <= bill.gw_tol and round(cbm_error, 6) <= bill.cbm_tol


def _argmin(values: Mapping[int, float]) -> int:
    min_value = min(values.values())
    return min(
        idx for idx, value in values.items() if value <= min_value + TIE_TOLERANCE
    )
