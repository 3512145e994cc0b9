"""Test that every query and job with reference SQL matches it in four data and session configurations."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from operator import itemgetter

import pytest
from pyspark.sql import SparkSession

from quaybook.catalog import discover_commands, build_duckdb_query, sql_files
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    run_sql_file,
)

COMMANDS = discover_commands()
COMMANDS_WITH_SQL = sorted(COMMANDS.keys() & sql_files().keys())

# These commands reject an empty register; their own tests cover that case.
COMMANDS_REQUIRING_CASES = {
    "master_build",
    "staged_refresh",
    "three_source_reconciliation",
}

# These commands use a different code path when a group is too large for one task.
COMMANDS_SPLITTING_LARGE_GROUPS = [
    "case_flow_history",
    "event_transition_matrix",
    "exception_bridge",
    "exception_bridge_short_codes",
    "exceptions_by_sku",
    "invoice_best_strategy",
    "invoice_code_suggestions",
    "invoice_line_results",
    "invoice_overlap_groups",
    "invoice_picked_units",
    "invoice_pools",
    "invoice_swap_match",
    "master_change_log",
    "measure_outliers",
    "stock_event_audit",
    "stream_overdue_arrivals",
    "stream_transition_alerts",
    "three_way_verdicts",
    "unbilled_shipments",
]

COMPARISONS = [
    *[(name, "small_dir", "spark") for name in COMMANDS_WITH_SQL],
    *[(name, "awkward_dir", "spark") for name in COMMANDS_WITH_SQL],
    *[(name, "awkward_dir", "crowded") for name in COMMANDS_SPLITTING_LARGE_GROUPS],
    *[
        (name, "empty_dir", "spark")
        for name in COMMANDS_WITH_SQL
        if name not in COMMANDS_REQUIRING_CASES
    ],
]


def compare(name: str, data_dir: str, spark: SparkSession) -> None:
    assert_matches_sql(COMMANDS[name](spark, data_dir), data_dir, name)


@pytest.fixture(scope="module")
def comparisons(request: pytest.FixtureRequest) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since running one at a time leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if test.originalname == test_result_matches_sql.__name__
    ]
    selected = [
        itemgetter("name", "data", "session")(test.callspec.params) for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, *fixtures): pool.submit(
            compare, name, *map(request.getfixturevalue, fixtures)
        )
        for name, *fixtures in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data", "session"), COMPARISONS)
def test_result_matches_sql(comparisons, name, data, session):
    comparisons[name, data, session].result()


def test_sql_steps_compose_into_one_statement(awkward_dir):
    composed_rows = (
        connect(awkward_dir).sql(build_duckdb_query("master_build")).fetchall()
    )
    assert_same_rows(
        composed_rows, run_sql_file(awkward_dir, "master_build").fetchall()
    )
