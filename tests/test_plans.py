"""Test the physical plan properties that determine how a query scales."""

import pytest
from pyspark.sql import DataFrameWriter

from quaybook.jobs.reconciliation import three_source_reconciliation
from quaybook.jobs.stocktaking import stock_onhand_summary
from quaybook.jobs.warehouse import warehouse_report
from quaybook.operators import stock
from quaybook.plans import cargo, flows, invoices, sightings
from quaybook.sources import tables
from tests.support.compare import get_physical_plan


@pytest.fixture
def scans_of(spark, monkeypatch):
    """Return a function listing each file scan's ReadSchema for a result and all earlier checkpoints and writes."""
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    writer_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda self, df: plans.append(get_physical_plan(df)) or writer_init(self, df),
    )

    def get_scans(result):
        return [
            line
            for plan in (*plans, get_physical_plan(result))
            for line in plan.splitlines()
            if "ReadSchema" in line
        ]

    return get_scans


@pytest.mark.parametrize(
    "query",
    [
        flows.case_visits,
        flows.case_flow_codes,
        flows.case_location_as_of,
        flows.warehouse_transfers,
        flows.warehouse_inbound,
        flows.warehouse_outbound,
        flows.direct_deliveries,
        invoices.packing_units,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(crowded, tiny_dir, query):
    plan = get_physical_plan(query(crowded, tiny_dir))
    assert "Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize("query", [cargo.master_cases, sightings.stock_entries])
def test_deduplication_uses_partial_aggregation_before_single_shuffle(
    crowded, tiny_dir, query
):
    before_shuffle, *after_shuffle = get_physical_plan(query(crowded, tiny_dir)).split(
        ") Exchange"
    )
    assert len(after_shuffle) == 1
    assert "partial_min" in before_shuffle


def test_stock_aggregation_for_master_avoids_sorting(spark, tiny_dir):
    observations = stock.in_stock_observations(
        tables.Tables(spark, tiny_dir).read("stock_rows")
    )
    plan = get_physical_plan(
        stock.sku_date_ranges(stock.aggregate_by_location(observations))
    )
    assert "Sort" not in plan
    assert "ObjectHashAggregate" not in plan


def test_report_prunes_unused_columns(spark, tiny_dir):
    plan = get_physical_plan(cargo.weight_volume_bands(spark, tiny_dir))
    assert (
        "ReadSchema: struct<row_id:bigint,case_no:string,gw:double,cbm:double>" in plan
    )


def test_sheet_filter_is_pushed_down(spark, tiny_dir):
    assert "StringStartsWith(sheet_name,On hand )" in get_physical_plan(
        sightings.stock_snapshot_changes(spark, tiny_dir)
    )


def test_case_number_is_normalised_once_per_row(spark, tiny_dir):
    assert (
        get_physical_plan(sightings.case_flow_stats(spark, tiny_dir)).count(
            "upper(case_no"
        )
        == 1
    )


def test_invoice_pools_use_equi_join(crowded, tiny_dir):
    plan = get_physical_plan(invoices.invoice_pools(crowded, tiny_dir))
    assert "NestedLoop" not in plan
    assert "Cartesian" not in plan


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [(tables.MAX_LOOKUP_BYTES, True), (100, False)]
)
def test_lookup_table_is_broadcast_only_within_file_size_limit(
    crowded, tiny_dir, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(tables, "MAX_LOOKUP_BYTES", limit)
    plan = get_physical_plan(cargo.case_tolerances(crowded, tiny_dir))
    assert ("BroadcastHashJoin" in plan, "SortMergeJoin" in plan) == (
        is_broadcast,
        not is_broadcast,
    )


def test_top_n_query_avoids_full_sort(spark, tiny_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        cargo.heaviest_cases(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    ("job", "deduplications"),
    [
        (three_source_reconciliation, 1),
        (stock_onhand_summary, 0),
        (sightings.stock_register_reconciliation, 1),
        (sightings.stock_loss_audit, 0),
    ],
)
def test_job_does_not_repeat_stock_cleaning_or_register_deduplication(
    spark, tiny_dir, scans_of, job, deduplications
):
    scans = scans_of(job(spark, tiny_dir))
    assert sum("date_text" in scan and "remark" not in scan for scan in scans) == 1
    assert sum("<row_id:bigint,case_no" in scan for scan in scans) == deduplications


def test_warehouse_report_summary_sheets_share_one_scan(spark, tiny_dir, scans_of):
    scans = scans_of(warehouse_report(spark, tiny_dir))
    assert (
        sum(":timestamp" in scan and "description" not in scan for scan in scans) == 1
    )
