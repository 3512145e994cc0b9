"""Tests for the dashboard query options."""

import logging

import pytest

from quaybook.operators import reports
from quaybook.plans.cargo import master_search_page
from quaybook.plans.overview import exceptions_by_sku, three_way_verdicts
from quaybook.settings import SettingsError
from tests.support import datasets
from tests.support.compare import assert_rows, collect_rows

CODE = "PROJ-LOT1-AX-0001"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write synthetic cases for one shipment whose closest package subset is 6 kg below the invoiced weight."""
    weights = {
        "A%1": 50.0,
        "A%2": None,
        "A%3": 50.0,
        "A%4": 70.0,
        "A%5": 10.0,
        "AB6": 100.0,
    }
    return datasets.write(
        tmp_path_factory.mktemp("dashboard"),
        case_register=[
            {"case_no": case_no, "shipment_code": CODE, "gw": gw}
            for case_no, gw in weights.items()
        ],
        packing_lines=[{"shipment_code": CODE, "pkg": 20, "gw": 200.0, "cbm": 20.0}],
        invoice_lines=[
            {"shipment_code": CODE, "pkgs": 1, "weight_kg": 16.0, "cbm": 1.0}
        ],
    )


def test_pagination_returns_each_match_exactly_once(spark, data_dir, monkeypatch):
    monkeypatch.setattr(reports, "_MAX_TOP_RANK", 2)
    pages = [
        master_search_page(spark, data_dir, term="a%", page=page, page_size=2)
        for page in range(1, 5)
    ]
    assert [
        sorted(collect_rows(page_df.select("sort_no", "sku", "total_hits")))
        for page_df in pages
    ] == [
        [(1, "A%4", 5), (2, "A%1", 5)],
        [(3, "A%3", 5), (4, "A%5", 5)],
        [(5, "A%2", 5)],
        [],
    ]


@pytest.mark.parametrize("options", [{"page": 0}, {"sort_by": "colour"}])
def test_search_rejects_invalid_page_or_sort_column(spark, data_dir, options):
    with pytest.raises(SettingsError):
        master_search_page(spark, data_dir, **options)


def test_tolerance_percentage_is_applied_per_case(spark, data_dir, caplog):
    caplog.set_level(logging.INFO, "quaybook")
    result_df = three_way_verdicts(spark, data_dir, tolerance_pct=12)
    assert_rows(
        result_df.filter("tolerance_status <> 'WITHIN_TOLERANCE'").select("sku"),
        [("A%5",)],
    )
    assert "'passing': 0, 'failing': 6" in caplog.text


def test_exceptions_by_sku_logs_count_and_mean_absolute_errors(spark, data_dir, caplog):
    caplog.set_level(logging.INFO, "quaybook")
    exceptions_by_sku(spark, data_dir)
    assert (
        "'exceptions': 6, 'mean_abs_err_gw': 6.0, 'mean_abs_err_cbm': 0.0"
        in caplog.text
    )
