"""Test reports that read from a stored master table, using synthetic cases."""

from datetime import date

import pytest

from quaybook.cli import EXIT_ERROR, EXIT_OK, main
from quaybook.jobs.mastering import master_build, stored_master_report
from quaybook.plans import cargo, overview
from quaybook.settings import SettingsError
from tests.support import datasets
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows

PASSING = "PROJ-LOT1-AX-0001"
FAILING = "PROJ-LOT1-AX-0002"
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return the metrics for the published and revised masters, and the job's output directory."""
    base_dir = tmp_path_factory.mktemp("stored-master")
    in_yard = {"status_location": "depot_yard"}
    data_dir = datasets.write(
        base_dir / "in",
        case_register=[
            {
                "case_no": "A",
                "shipment_code": PASSING,
                "gw": 1000.0,
                "cbm": 2.0,
                "sqm": 4.0,
                **in_yard,
            },
            {
                "case_no": "B",
                "shipment_code": FAILING,
                "gw": 500.0,
                "sqm": 0.0,
                **in_yard,
            },
            {"case_no": "C", "gw": 0.0, "cbm": 4.0, **in_yard},
        ],
        case_revisions=[
            {"case_no": "b", "gw": 2000.0, "cbm": 3.0, "status_location": "site_dune"},
            {"case_no": "D", "sqm": 1.5, **in_yard},
        ],
        stock_rows=[
            {"sheet_name": "Count", "case_no": case_no, "date_text": day, "qty": qty}
            for case_no, day, qty in [("A", "2024-01-31", 2), ("B", "2024-03-01", 8)]
        ],
        packing_lines=[{"shipment_code": PASSING, "pkg": 1, "gw": 5.0, "cbm": 1.0}],
        invoice_lines=[
            {"shipment_code": code, "pkgs": 1, "weight_kg": 5.0, "cbm": 1.0}
            for code in (PASSING, FAILING)
        ],
    )
    return (
        collect_rows(stored_master_report(spark, data_dir, base_dir / "out")),
        base_dir / "out",
    )


@pytest.fixture
def revised(report) -> dict:
    return {"master_dir": str(report[1] / "full_master")}


@pytest.fixture(scope="module")
def awkward_master(spark, awkward_dir, tmp_path_factory) -> str:
    out_dir = tmp_path_factory.mktemp("awkward-master")
    master_build(spark, awkward_dir, out_dir)
    return str(out_dir / "sku_master")


def test_reports_metrics_before_and_after_revisions(report):
    metrics, out_dir = report
    assert sorted(metrics) == [
        ("published", 3, 1, 10, 4.0, 1, 2, 2, 2, 2, 1.0, 6.0, 500.0, 3.0, 0.0, 1000.0),
        ("revised", 4, 1, 10, 5.5, 2, 2, 2, 2, 3, 3.0, 9.0, 1000.0, 3.0, 0.0, 2000.0),
    ]
    assert [row["sku"] for row in datasets.published(out_dir / "heaviest_cases")] == [
        "B",
        "A",
        "C",
        "D",
    ]


def test_dashboard_does_not_require_input_tables(spark, revised):
    assert_rows(
        overview.dashboard_kpis(spark, "nowhere", **revised),
        [(4, 1, 1, 2, 25.0, 20.0, 50.0, 50.0, 2)],
    )
    assert_rows(
        overview.stock_heatmap(spark, "nowhere", **revised),
        [
            ("depot_yard", JANUARY, 3, 2, 5.5, 1, 2, 5.5, 2.0, 5.5, 0.25),
            ("site_dune", MARCH, 1, 8, 0.0, 1, 8, 0.0, 8.0, 0.0, 1.0),
        ],
    )


def test_filters_exclude_unseen_and_incomplete_cases(spark, revised):
    heatmap = overview.stock_heatmap(spark, "nowhere", seen_only=True, **revised)
    assert_rows(
        heatmap.select("month_start", "sku_count", "sqm"),
        [(JANUARY, 1, 4.0), (MARCH, 1, 0.0)],
    )
    flow_mix = cargo.vendor_flow_mix(spark, "nowhere", complete_only=True, **revised)
    assert_rows(
        flow_mix.filter("grain = 'total'").select("cases", "avg_gw"), [(3, 1000.0)]
    )


def test_filters_invoice_errors_by_status(spark, revised):
    for status, skus in {"all": "ABCD", "pass": "A", "fail": "BCD"}.items():
        assert_rows(
            overview.sku_invoice_errors(
                spark, "nowhere", status=status, **revised
            ).select("sku"),
            zip(skus),
        )
    with pytest.raises(SettingsError):
        overview.sku_invoice_errors(spark, "nowhere", status="odd", **revised)


def test_cli_reads_master_from_master_dir_option(
    spark, report, revised, tmp_path, capsys
):
    datasets.write_file(
        tmp_path / "dim_location.parquet",
        "dim_location",
        datasets.SETTINGS_TABLES["dim_location"],
    )
    command = [
        "stored_master_report",
        str(tmp_path),
        "--out-dir",
        str(tmp_path / "out"),
        "--master-dir",
    ]
    assert main([*command, revised["master_dir"]]) == EXIT_OK
    (metrics,) = datasets.published(tmp_path / "out/master_figures")
    assert tuple(metrics.values()) == ("stored", *max(report[0])[1:])
    assert main([*command, str(tmp_path / "absent")]) == EXIT_ERROR
    assert "no published table" in capsys.readouterr().err


@pytest.mark.parametrize(
    "query",
    [
        overview.dashboard_kpis,
        overview.three_way_verdicts,
        overview.invoice_status_mix,
        overview.top_invoice_failures,
        overview.stock_heatmap,
        overview.location_seen_counts,
        cargo.vendor_flow_mix,
        cargo.location_flow_counts,
        cargo.location_stats,
        cargo.weight_volume_bands,
        cargo.heaviest_cases,
        cargo.master_search_page,
    ],
)
def test_stored_master_results_match_source_table_results(
    spark, awkward_dir, awkward_master, query
):
    assert_matches_sql(
        query(spark, awkward_dir, master_dir=awkward_master),
        awkward_dir,
        query.__name__,
    )
