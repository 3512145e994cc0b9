"""Test that refresh stages shuffle narrow rows and still handle nulls and duplicates correctly."""

import re
from datetime import date

from quaybook.jobs.refresh import STAGES
from quaybook.operators import stock
from quaybook.plans.shared import routed_cases_of
from quaybook.sources.tables import Tables
from tests.support import datasets
from tests.support.compare import assert_rows, get_physical_plan, collect_rows

STAGE_BUILDERS = {stage.name: stage.build for stage in STAGES}


def test_stock_stage_shuffles_date_sets_without_derived_aggregates(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(stock, "materialize", lambda df: df)
    plan = get_physical_plan(STAGE_BUILDERS["stock"](Tables(spark, tiny_dir), {}))
    assert "partial_collect_set(seen_on" in plan
    assert not re.search(r"partial_(min|max)\(seen_on", plan)
    assert re.search(r"hashpartitioning\(case_no#\d+, \d+\), REPARTITION_BY_COL", plan)


def test_master_stage_does_not_shuffle_row_id_per_column(spark, tiny_dir):
    plan = get_physical_plan(STAGE_BUILDERS["master"](Tables(spark, tiny_dir), {}))
    assert len(re.findall(r"partial_min_by\(\S+ row_id#", plan)) == 2


def test_whole_row_deduplication_matches_per_column_deduplication(
    spark, tmp_path, awkward_dir, empty_dir
):
    register = [
        *[{"row_id": 1, "case_no": "A1"}] * 2,
        {"row_id": 2, "case_no": "0a1", "gw": 5.0, "status_location": "depot_yard"},
        {"row_id": 3, "case_no": None},
        {"row_id": None, "case_no": "B2", "gw": 7.0},
    ]
    for data_dir in (
        datasets.write(tmp_path, case_register=register),
        awkward_dir,
        empty_dir,
    ):
        tables = Tables(spark, data_dir)
        by_row = routed_cases_of(tables, whole_rows=True)
        by_column = routed_cases_of(tables)
        assert by_row.dtypes == by_column.dtypes
        assert_rows(by_row, collect_rows(by_column))


def test_stock_summary_handles_undated_and_duplicate_observations(spark, tmp_path):
    entries = [
        *[("A1", "2024-03-01", "yard")] * 2,
        ("A1", "2024-01-01", None),
        ("A1", None, "shed"),
        ("B2", "", "yard"),
        (None, "2024-05-01", "yard"),
    ]
    rows = [
        {"sheet_name": "On hand", "case_no": case_no, "date_text": day, "loc": loc}
        for case_no, day, loc in entries
    ]
    summary = STAGE_BUILDERS["stock"](
        Tables(spark, datasets.write(tmp_path, stock_rows=rows)), {}
    )
    expected = [
        (
            "A1",
            3,
            date(2024, 1, 1),
            date(2024, 3, 1),
            "2024-01-01, 2024-03-01",
            "yard",
            "IN",
            "",
        ),
        ("B2", 1, None, None, "", "yard", "IN", ""),
    ]
    assert_rows(summary, expected)
