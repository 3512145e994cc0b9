"""Tests for batch job outputs, reruns, failure recovery and handling of missing or empty inputs."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from quaybook.jobs.auditing import master_quality_report
from quaybook.jobs.mastering import master_build, master_upsert
from quaybook.jobs.reconciliation import three_source_reconciliation
from quaybook.jobs.refresh import StageFailedError, staged_refresh
from quaybook.jobs.warehouse import (
    flow_traceability,
    monthly_storage_billing,
    warehouse_report,
)
from quaybook.plans.checks import quality_threshold_checks
from quaybook.settings import SettingsError
from quaybook.sources.tables import EmptyInputError, MissingInputError
from quaybook.sources.versioned import VersionedTable
from tests.support import datasets
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.datasets import published

CODE = "PROJ-LOT1-AX-0001"
JANUARY = datetime(2024, 1, 10)
MARCH = datetime(2024, 3, 1)

# Synthetic project with two cases. The first has a duplicate register row and an incorrect invoice.
INPUT_TABLES = {
    "case_register": [
        {
            "case_no": "A1",
            "shipment_code": CODE,
            "pkg": 1,
            "cbm": 5.0,
            "depot_yard": JANUARY,
            "site_dune": MARCH,
        },
        {"case_no": "a1", "pkg": 9},
        {"case_no": "B2", "status_location": "Pre Arrival"},
    ],
    "case_revisions": [{"case_no": "b2", "pkg": 4}, {"case_no": "C3", "pkg": 5}],
    "stock_rows": [
        {
            "sheet_name": "On hand 1",
            "case_no": "0A1",
            "date_text": "2024-02-01",
            "qty": 1,
        }
    ]
    * 3,
    "packing_lines": [{"shipment_code": CODE, "pkg": 1, "gw": 100.0, "cbm": 5.0}],
    "invoice_lines": [
        {"shipment_code": CODE, "pkgs": 1, "weight_kg": 101.0, "cbm": 5.0}
    ],
}


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def project(tmp_path):
    """Return a function that writes the input tables, with optional per-table overrides."""
    return lambda subdir="in", **overrides: datasets.write(
        tmp_path / subdir, **(INPUT_TABLES | overrides)
    )


@pytest.fixture
def settings_file(tmp_path):
    def write_settings(**settings) -> str:
        (tmp_path / "settings.json").write_text(json.dumps(settings))
        return str(tmp_path / "settings.json")

    return write_settings


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_master_build_writes_checks_and_registers_views(spark, project, out):
    master_df = master_build(spark, project(), out)
    assert_rows(
        master_df.select("sku", "stock_qty", "match_status"),
        [("A1", 1, "FAIL"), ("B2", None, None)],
    )
    duplicate_counts = {
        row["side"]: row["repeated_rows"] for row in published(out / "repeated_keys")
    }
    assert duplicate_counts == {"register": 1, "stock": 2, "invoices": 0}
    assert [tuple(row.values()) for row in published(out / "master_checks")] == [
        (2, False, 0.5, 0.5, True)
    ]
    assert [
        spark.table(view).count()
        for view in ("flow_mix", "location_seen_counts", "invoice_failures")
    ] == [2] * 3


def test_master_build_allows_missing_invoices(spark, project):
    master_df = master_build(spark, project(invoice_lines=None))
    assert_rows(master_df.select("sku", "match_status"), [("A1", None), ("B2", None)])


@pytest.mark.parametrize("job", [master_build, three_source_reconciliation])
@pytest.mark.parametrize(
    ("tables", "error"),
    [
        ({"case_register": []}, EmptyInputError),
        ({"stock_rows": None}, MissingInputError),
    ],
)
def test_empty_register_or_missing_stock_fails_before_writing(
    spark, project, out, job, tables, error
):
    with pytest.raises(error):
        job(spark, project(**tables), out)
    assert not out.exists()


def test_master_upsert_is_idempotent(spark, project, out):
    data_dir = project()
    columns = ["sku", "pkg", "change_type"]
    first_run_df = master_upsert(spark, data_dir, out)
    assert_rows(
        first_run_df.select(columns),
        [("A1", 1, "MISSING"), ("B2", 4, "UPDATE"), ("C3", 5, "INSERT")],
    )
    second_run_df = master_upsert(spark, data_dir, out)
    assert_rows(
        second_run_df.select(columns),
        [("A1", 1, "MISSING"), ("B2", 4, "UNCHANGED"), ("C3", 5, "UNCHANGED")],
    )
    initial_version_df = VersionedTable(spark, str(out / "case_master")).read(version=1)
    assert_rows(initial_version_df.select("sku", "pkg"), [("A1", 1), ("B2", None)])


def test_reconciliation_rerun_only_appends_to_run_log(spark, project, out):
    data_dir = project()
    metrics = collect_rows(three_source_reconciliation(spark, data_dir, out))
    tables = ["summary", "vendor_counts", "location_flow_counts", "exceptions_by_code"]
    first_run_outputs = [sorted(map(str, published(out / table))) for table in tables]

    assert_rows(three_source_reconciliation(spark, data_dir, out), metrics)

    assert metrics == [(3, 1, 1, 2, 2, 2, 1, 1, 0.0, 0.5, 0.0)]
    assert [
        sorted(map(str, published(out / table))) for table in tables
    ] == first_run_outputs
    assert [run["total_records"] for run in published(out / "run_log")] == [2, 2]
    assert (
        json.loads((out / "last_run.json").read_text())["figures"]["invoice_fail_count"]
        == 1
    )
    assert spark.table("top_invoice_failures").count() == 2


def test_reconciliation_applies_settings_and_retains_existing_cases(
    spark, project, out, settings_file
):
    three_source_reconciliation(
        spark,
        project("earlier", case_register=[{"case_no": "Z9"}], packing_lines=None),
        out,
    )
    settings_path = settings_file(tolerance=1)
    metrics_df = three_source_reconciliation(
        spark, project(), out, settings_file=settings_path, skip_exceptions=True
    )
    assert_rows(metrics_df.select("total_records", "invoice_pass_rate"), [(3, 1.0)])
    assert json.loads((out / "last_run.json").read_text())["settings"]["tolerance"] == 1
    assert not (out / "exceptions_by_code").exists()


def test_reconciliation_writes_nothing_with_validate_only_or_invalid_settings(
    spark, project, out, settings_file
):
    assert (
        three_source_reconciliation(spark, project(), out, validate_only=True) is None
    )
    with pytest.raises(SettingsError):
        three_source_reconciliation(
            spark, project(), out, settings_file=settings_file(tolerance=-1)
        )
    assert not out.exists()


def test_quality_thresholds_are_read_from_settings(spark, project, settings_file):
    checks_df = quality_threshold_checks(
        spark, project(), settings_file=settings_file(quality_limits={"null_gw": 1})
    )
    assert_rows(
        checks_df.filter("metric LIKE 'null%'"),
        [("null_gw", 1.0, 1.0, "PASS"), ("null_cbm", 2 / 3, 0.05, "FAIL")],
    )


def test_refresh_resumes_and_reruns_only_stale_stages(spark, project, out):
    data_dir = project(transfer_routes=None, invoice_lines=None)
    with pytest.raises(StageFailedError, match="area"):
        staged_refresh(spark, data_dir, out)
    stock_files = list_parquet_files(out / "stock")
    assert not (out / "master").exists()

    datasets.write_file(
        Path(data_dir, "transfer_routes.parquet"), "transfer_routes", []
    )
    statuses = [
        row.status
        for row in staged_refresh(spark, data_dir, out, analytics=False).collect()
    ]
    assert statuses == [
        "completed",
        "completed",
        "completed",
        "failed",
        "completed",
        "skipped",
    ]
    assert {row["match_status"] for row in published(out / "master")} == {None}

    datasets.write_file(
        Path(data_dir, "invoice_lines.parquet"),
        "invoice_lines",
        INPUT_TABLES["invoice_lines"],
    )
    assert [
        row.row_count for row in staged_refresh(spark, data_dir, out).collect()
    ] == [1, 3, 16, 1, 2, 0]
    assert {row["match_status"] for row in published(out / "master")} == {None, "FAIL"}
    assert list_parquet_files(out / "stock") == stock_files


def test_warehouse_report_writes_all_sheets(spark, tiny_dir, out):
    report_df = warehouse_report(
        spark, tiny_dir, out, first_month="2024-01", last_month="2024-02"
    )
    assert [row.year_month for row in report_df.collect()] == [
        "2024-01",
        "2024-02",
        "Total",
    ]
    for name in ("register_summary", "area_ledger", "area_invoice", "area_pivot"):
        assert_matches_sql(spark.read.parquet(str(out / name)), tiny_dir, name)
    assert_matches_sql(
        spark.read.parquet(str(out / "kpis")), tiny_dir, "inbound_outbound_consistency"
    )
    row_counts = json.loads((out / "report.json").read_text())["rows"]
    assert row_counts["site_monthly_stock"] == 3
    assert (
        row_counts["cases_csv"]
        == row_counts["case_sample"]
        == len(datasets.read(tiny_dir, "case_register"))
    )


def test_flow_traceability_writes_nodes_links_and_kpis(spark, project, out):
    flow_traceability(spark, project(), out)
    labels = {row["node"]: row["label"] for row in published(out / "flow_nodes")}
    assert labels == {0: "Port", 1: "depot_yard", 2: "site_dune"}
    assert {
        (row["source_node"], row["target_node"])
        for row in published(out / "flow_links")
    } == {(0, 1), (1, 2)}
    assert published(out / "flow_kpis")[0]["avg_dwell_days"] == 51 / 2


def test_rebilling_one_month_preserves_other_months(spark, project, out):
    monthly_storage_billing(spark, project(), out)
    (metrics,) = published(out / "headline_figures")
    assert (metrics["total_cost"], metrics["active_warehouses"], metrics["cases"]) == (
        80,
        1,
        2,
    )

    corrected_dir = project(
        "corrected", case_register=[{**INPUT_TABLES["case_register"][0], "cbm": 10.0}]
    )
    monthly_storage_billing(spark, corrected_dir, out, month="2024-02")

    totals = {
        row["year_month"]: row["cost"]
        for row in published(out / "storage_bill")
        if row["warehouse"] == "TOTAL"
    }
    assert totals == {"2024-01": 40, "2024-02": 80}
    assert {
        row["event_date"].month for row in published(out / "billing_event_timeline")
    } == {2}
    assert all(
        published(out / table)
        for table in ("billing_in_out_summary", "vendor_summary", "flow_summary")
    )


def test_quality_report_writes_text_file_and_registers_views(spark, tiny_dir, out):
    counts = {
        (row.section, row.item): row.n
        for row in master_quality_report(spark, tiny_dir, out).collect()
    }
    lines = [
        line.split() for line in (out / "quality_report.txt").read_text().splitlines()
    ]
    assert ["unique_skus", f"{counts['totals', 'unique_skus']:,}"] in lines
    assert spark.table("weight_outliers").count() == counts["outliers", "gw"]
    assert spark.table("volume_outliers").count() == counts["outliers", "cbm"]
    assert spark.table("quality_metrics").count() == 10
    for view in ("vendor_stats", "location_stats"):
        assert (
            spark.sql(f"SELECT sum(cases) FROM {view}").first()[0]
            == counts["totals", "unique_skus"]
        )
