"""Tests that approximate aggregates stay within their error bounds when compared with exact values."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

import pytest

from quaybook.jobs.stocktaking import approx_stock_cases
from quaybook.operators.sketches import distinct_stocked_skus
from quaybook.plans.charges import approx_dwell_quantiles
from quaybook.plans.checks import approx_outlier_limits
from tests.support.compare import assert_rows, collect_rows, run_sql_file


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_values(rows: Iterable[tuple]) -> dict[tuple, list]:
    """Collect the values of the last column into lists, grouped by all other columns."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def assert_is_quantile(
    estimate: float, values: Sequence[float], probability: float
) -> None:
    assert estimate in values
    assert sum(value < estimate for value in values) <= (probability + 0.01) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (probability - 0.01) * len(
        values
    )


def test_dwell_quantiles(spark, data_dir):
    visits = run_sql_file(data_dir, "case_visits").filter(
        "kind = 'warehouse' AND left_at IS NOT NULL"
    )
    stays = visits.join(run_sql_file(data_dir, "register_rows"), "row_id")
    days_by_group = group_values(
        stays.select("loc, vendor, date_sub('day', arrived_at, left_at)").fetchall()
    )
    estimates = approx_dwell_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(days_by_group)
    for row in estimates:
        dwell_days = days_by_group[row.warehouse, row.vendor]
        assert (row.stays, row.max_days) == (len(dwell_days), max(dwell_days))
        for estimate, probability in [
            (row.p50_days, 0.5),
            (row.p90_days, 0.9),
            (row.p99_days, 0.99),
        ]:
            assert_is_quantile(estimate, dwell_days, probability)


def test_outlier_limits(spark, data_dir):
    cases = (
        run_sql_file(data_dir, "master_cases")
        .select("vendor, final_location, gw, cbm")
        .fetchall()
    )
    values_by_group = group_values(
        (measure, vendor, location, value)
        for vendor, location, gw, cbm in cases
        for measure, value in [("gw", gw), ("cbm", cbm)]
        if value is not None
    )
    estimates = approx_outlier_limits(spark, data_dir).collect()
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = values_by_group[row.measure, row.vendor, row.final_location]
        assert row.cases == len(values)
        assert_is_quantile(row.approx_median, values, 0.5)
        assert_is_quantile(
            row.approx_mad, [abs(value - row.approx_median) for value in values], 0.5
        )
        max_deviation = 3.5 * (row.approx_mad or 1) / 0.6745
        assert [
            row.low_limit + max_deviation,
            row.high_limit - max_deviation,
        ] == pytest.approx([row.approx_median] * 2, abs=1e-6)


def test_distinct_stocked_skus(spark, data_dir, tmp_path):
    dated_inbound = run_sql_file(data_dir, "stock_entries").filter(
        "direction = 'IN' AND seen_on IS NOT NULL"
    )
    entries = dated_inbound.join(run_sql_file(data_dir, "skus"), "case_no").select(
        "lower(loc), strftime(seen_on, '%Y-%m'), sku"
    )
    skus_by_group = group_values(
        (*key, sku)
        for loc, month, sku in entries.fetchall()
        for key in [
            ("loc_month", loc, month),
            ("loc", loc, None),
            ("month", None, month),
            ("total", None, None),
        ]
    )
    estimates = collect_rows(approx_stock_cases(spark, data_dir, tmp_path))
    assert len(estimates) == len(skus_by_group)
    for *key, entry_count, estimate in estimates:
        skus = skus_by_group[tuple(key)]
        assert entry_count == len(skus)
        assert estimate == pytest.approx(len(set(skus)), rel=0.05, abs=2)
    assert_rows(
        distinct_stocked_skus(spark.read.parquet(str(tmp_path / "sku_sketches"))),
        estimates,
    )
