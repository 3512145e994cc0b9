"""Compare package subset searches with brute-force implementations on synthetic pools with many ties."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaybook.operators.invoices import subsets
from tests.support import brute_force

deterministic_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)

MEASURES = st.tuples(
    st.integers(-20, 3000).map(lambda gw: gw / 10),
    st.integers(0, 400).map(lambda cbm: cbm / 100),
)


@st.composite
def billed_pools(draw, most_items: int):
    measure_pairs = draw(st.lists(MEASURES, min_size=1, max_size=most_items))
    items = draw(
        st.lists(st.sampled_from(measure_pairs), min_size=1, max_size=most_items)
    )
    billed = draw(st.permutations(items))[: draw(st.integers(1, len(items)))]
    gw, cbm = (
        sum(values) + draw(st.sampled_from([0, 0.1, -0.11, 7, -900]))
        for values in zip(*billed, strict=True)
    )
    return brute_force.make_bill(items, len(billed), round(gw, 6), round(cbm, 6)), items


@deterministic_settings
@given(billed_pools(most_items=11))
def test_find_first_fit_matches_brute_force(pool):
    bill, items = pool
    assert subsets.find_first_fit(
        bill, *np.transpose(items)
    ).tolist() == brute_force.find_first_match(bill, items)


@deterministic_settings
@given(billed_pools(most_items=40))
def test_swap_search_matches_brute_force(pool):
    bill, items = pool
    assert subsets.swap_search(bill, *np.transpose(items), 300)[
        0
    ].tolist() == brute_force.swap_search(bill, items)


@pytest.mark.parametrize(
    ("gw", "cbm"),
    [(2500.0, 20.0), (1e9, 20.0), (2500.0, 900.0), (10.0, 39.0), (-5.0, 0.0)],
)
def test_swap_search_matches_brute_force_across_multiple_blocks(gw, cbm):
    rng = Random(1)
    measure_pairs = [
        (rng.randrange(500) * 1.1, rng.randrange(400) / 100) for _ in range(2500)
    ]
    items = rng.choices(measure_pairs, k=4000)
    bill = brute_force.make_bill(items, 10, gw, cbm, tolerance=0.001)
    assert subsets.swap_search(bill, *np.transpose(items), 300)[
        0
    ].tolist() == brute_force.swap_search(bill, items)


@deterministic_settings
@given(billed_pools(most_items=11))
def test_find_closest_subsets_matches_brute_force(pool):
    bill, items = pool
    sizes = range(
        max(1, bill.billed_pkgs - 2), min(len(items), bill.billed_pkgs + 2) + 1
    )
    actual = subsets.find_closest_subsets(bill, *np.transpose(items), sizes, 3)
    assert [
        (subset.tolist(), error) for subset, error in actual
    ] == brute_force.closest_sets(bill, items, sizes, 3)


def test_swap_search_reports_when_stopped_by_sweep_limit():
    items = [(10.0, 1.0), (10.0, 1.0), (10.0, 1.0), (500.0, 1.0), (700.0, 1.0)]
    bill = brute_force.make_bill(items, 2, 2000.0, 200.0)
    assert [
        subsets.swap_search(bill, *np.transpose(items), max_sweeps)[1]
        for max_sweeps in (1, 2)
    ] == [True, False]
