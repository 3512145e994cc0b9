"""Test stock status and case history on synthetic data with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from quaybook.jobs.stocktaking import stock_onhand_summary
from quaybook.operators import stock
from quaybook.plans import sightings
from quaybook.plans.shared import get_stock_date_ranges
from quaybook.sources.tables import Tables
from tests.support import datasets
from tests.support.compare import assert_rows

FIRST = "2024-01-04"
SECOND = "2024-03-14"
THIRD = "2024-04-11"


def counted(case_no: str, day: str, loc: str = "depot_yard", qty: int = 1) -> dict:
    return {
        "sheet_name": f"On hand {day}",
        "case_no": case_no,
        "date_text": day,
        "loc": loc,
        "qty": qty,
    }


STOCK_ROWS = [
    *[counted(case_no, FIRST) for case_no in ("STAYS", "SHIPPED", "LOST")],
    counted("LOST", SECOND),
    {"sheet_name": "Gate out", "case_no": "SHIPPED ", "date_text": "14-Mar"},
    counted("STAYS", THIRD, qty=2),
    counted("STAYS", THIRD, "depot_quay", qty=3),
    counted("STAYS", THIRD, qty=4),
    {"sheet_name": "Date trend", "case_no": "Total", "date_text": "2025-01-01"},
]
EVENTS = [
    {"case_no": "lost", "status_location": loc, "ts": ts, "received_at": ts}
    for loc, ts in [
        ("depot_yard", datetime(2024, 1, 4, 23)),
        ("site_dune", datetime(2024, 2, 1)),
    ]
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    register = [{"case_no": "STAYS"}, {"case_no": "LOST"}]
    input_dir = tmp_path_factory.mktemp("stock")
    return datasets.write(
        input_dir, stock_rows=STOCK_ROWS, case_events=EVENTS, case_register=register
    )


def test_case_is_marked_out_by_outbound_sheet_or_absence(spark, data_dir, tmp_path):
    stock_onhand_summary(spark, data_dir, tmp_path)
    summary = stock_onhand_summary(spark, data_dir, tmp_path)
    assert_rows(
        summary.select("case_no", "all_in_dates", "status", "note"),
        [
            ("STAYS", f"{FIRST}, {THIRD}, {THIRD}", stock.IN, ""),
            ("SHIPPED", FIRST, stock.OUT_BY_SHEET, f"OutDates: {SECOND}"),
            (
                "LOST",
                f"{FIRST}, {SECOND}",
                stock.OUT_BY_ABSENCE,
                f"LastSeen: {SECOND} ; GlobalLatest: {THIRD}",
            ),
        ],
    )
    assert [row["cases"] for row in datasets.published(tmp_path / "status_counts")] == [
        1,
        1,
        1,
    ]
    assert [
        row["case_no"] for row in datasets.published(tmp_path / "analysis_rows")
    ] == ["Total"]


def test_duplicate_entry_is_not_treated_as_latest(spark, data_dir):
    date_ranges = get_stock_date_ranges(Tables(spark, data_dir)).filter("sku = 'STAYS'")
    assert_rows(date_ranges.select("last_seen", "stock_qty"), [(date(2024, 4, 11), 3)])


def test_case_reappearing_after_missed_snapshot_counts_as_returned(spark, data_dir):
    assert_rows(
        sightings.stock_snapshot_changes(spark, data_dir),
        [
            (f"On hand {FIRST}", 3, 3, 0, 0),
            (f"On hand {SECOND}", 1, 0, 0, 2),
            (f"On hand {THIRD}", 1, 1, 1, 1),
        ],
    )


def test_ageing_includes_only_on_hand_cases(spark, data_dir):
    assert_rows(
        sightings.stock_ageing(spark, data_dir), [("depot_quay", 90, 1, 100.0, 98)]
    )


def test_ageing_matches_stock_and_outbound_rows_on_normalised_case_number(
    spark, tmp_path
):
    rows = [
        counted("003000005474", FIRST),
        counted("0030 00005474", THIRD),
        counted("AB1", THIRD),
    ]
    rows.append({"sheet_name": "Gate out", "case_no": "ab1", "date_text": THIRD})
    ageing = sightings.stock_ageing(spark, datasets.write(tmp_path, stock_rows=rows))
    assert_rows(ageing, [("depot_yard", 90, 1, 100.0, 98)])


def test_extra_analysis_sheets_are_excluded_from_summary(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(stock.EXTRA_ANALYSIS_SHEETS_CONF, '["Warehouse status"]')
    rows = [
        counted("A1", FIRST),
        {"sheet_name": "Warehouse status", "case_no": "depot_yard", "date_text": THIRD},
    ]
    summary = stock_onhand_summary(
        session, datasets.write(tmp_path / "in", stock_rows=rows), tmp_path / "out"
    )
    assert_rows(summary.select("case_no", "status"), [("A1", stock.IN)])
    assert [
        row["case_no"] for row in datasets.published(tmp_path / "out/analysis_rows")
    ] == ["depot_yard"]


def test_loss_audit_ignores_evidence_before_last_seen_date(spark, tmp_path):
    day_before = datetime(2024, 3, 13, 23)
    same_day = datetime(2024, 3, 14, 8)
    later = datetime(2026, 1, 1)
    rows = [
        *[counted(sku, SECOND, "Depot_Yard") for sku in "ABCD"],
        counted("E", THIRD),
        counted("F", "unreadable"),
    ]
    rows += [
        {"sheet_name": "Gate out", "case_no": sku, "date_text": day}
        for sku, day in [("a", THIRD), ("D", None)]
    ]
    data_dir = datasets.write(
        tmp_path,
        stock_rows=rows,
        case_register=[
            {"case_no": "A", "site_dune": same_day},
            {"case_no": "B", "site_dune": day_before},
            {"case_no": "b", "site_alder": later, "site_birch": same_day},
        ],
        case_events=[
            {"case_no": "C", "stage": 4, "ts": later},
            {"case_no": "D", "stage": 4, "ts": day_before},
        ],
    )
    absence_fields = (date(2024, 3, 14), "depot_yard", 28)
    assert_rows(
        sightings.stock_loss_audit(spark, data_dir),
        [
            ("A", *absence_fields, "DISPATCHED", date(2024, 4, 11), True),
            ("B", *absence_fields, "DELIVERED", same_day.date(), True),
            ("C", *absence_fields, "TRACKED_TO_SITE", later.date(), False),
            ("D", *absence_fields, "UNACCOUNTED", None, False),
        ],
    )


def test_event_audit_compares_stock_count_with_events_as_of_end_of_day(spark, data_dir):
    audit = sightings.stock_event_audit(spark, data_dir).filter("sku <> 'STAYS'")
    assert_rows(
        audit.select("sku", "event_id", "finding"),
        [("SHIPPED", None, "NO_EVENT"), ("LOST", 1, "MATCH"), ("LOST", 2, "MISMATCH")],
    )


@pytest.mark.parametrize(
    ("sku", "source_type"), [(" lost", "event"), ("0stays", "simulated")]
)
def test_case_history_normalises_sku_filter(spark, data_dir, sku, source_type):
    history = sightings.case_flow_history(spark, data_dir, sku=sku)
    assert_rows(
        history.select("seq_no", "source_type"), [(1, source_type), (2, source_type)]
    )


def test_latest_entry_is_chosen_by_date_then_row_id_including_extreme_ids(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    rows = [
        ("LATER", min_id, date(2024, 1, 4), 1),
        ("LATER", max_id, date(2024, 1, 5), 2),
        ("TIED", max_id, date(2024, 1, 4), 1),
        ("TIED", min_id, date(2024, 1, 4), None),
        ("DATED", min_id, None, 1),
        ("DATED", max_id, date(1900, 1, 1), 2),
        ("UNDATED", 7, None, 1),
        ("UNDATED", 6, None, 2),
    ]
    schema = "case_no string, stock_row_id long, seen_on date, qty int, direction string, loc string"
    df = spark.createDataFrame([(*row, stock.IN, "depot_yard") for row in rows], schema)
    quantities = dict(
        stock.sku_date_ranges(stock.aggregate_by_location(df))
        .select("sku", "stock_qty")
        .collect()
    )
    assert quantities == {"LATER": 2, "TIED": None, "DATED": 2, "UNDATED": 2}
