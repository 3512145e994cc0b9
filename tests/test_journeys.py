"""Tests for movements, floor area and charges, using four synthetic cases with hand-calculated expected values."""

from datetime import date, datetime

import pytest

from quaybook.plans import charges, checks, flows
from tests.support import datasets
from tests.support.compare import assert_rows

JAN_10 = datetime(2024, 1, 10)
JAN_10_NOON = datetime(2024, 1, 10, 12)
JAN_20 = datetime(2024, 1, 20)
FEB_15 = datetime(2024, 2, 15)
MAR_1 = datetime(2024, 3, 1)

TRANSFERRED, STORED_TWICE, DIRECT, AWAITED = range(1, 5)
REGISTER = [
    {
        "case_no": "A1",
        "pkg": 2,
        "sqm": 10.0,
        "depot_indoor": JAN_10,
        "depot_central": JAN_10_NOON,
        "site_dune": FEB_15,
    },
    {
        "case_no": "B2",
        "pkg": 0,
        "cbm": 5.0,
        "depot_yard": JAN_10,
        "marine_base": JAN_20,
        "site_alder": MAR_1,
    },
    {"case_no": "C3", "pkg": 3, "site_birch": JAN_20, "status_location": "site_birch"},
    {"case_no": "D4", "etd": JAN_10, "status_location": "PRE ARRIVAL (hold)"},
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("journeys"), case_register=REGISTER)


def test_flow_code_reflects_warehouse_count(spark, data_dir):
    assert_rows(
        flows.case_flow_codes(spark, data_dir).select(
            "row_id", "flow_code", "packages", "area_sqm"
        ),
        [
            (TRANSFERRED, 3, 2, 10.0),
            (STORED_TWICE, 3, 1, 1.5),
            (DIRECT, 1, 3, 4.5),
            (AWAITED, 0, 1, 1.5),
        ],
    )


def test_inbound_excludes_transfer_destinations(spark, data_dir):
    assert_rows(
        flows.warehouse_inbound(spark, data_dir).select("row_id", "warehouse"),
        [
            (TRANSFERRED, "depot_indoor"),
            (STORED_TWICE, "depot_yard"),
            (STORED_TWICE, "marine_base"),
        ],
    )


def test_outbound_attributes_each_delivery_to_one_warehouse(spark, data_dir):
    assert_rows(
        flows.warehouse_outbound(spark, data_dir).select(
            "row_id", "from_loc", "to_loc", "moved_at"
        ),
        [
            (TRANSFERRED, "depot_indoor", "depot_central", JAN_10),
            (TRANSFERRED, "depot_central", "site_dune", FEB_15),
            (STORED_TWICE, "depot_yard", "site_alder", MAR_1),
        ],
    )


def test_floor_area_is_released_in_every_visited_warehouse(spark, data_dir):
    ledger_df = charges.area_ledger(spark, data_dir).filter(
        "in_sqm + out_sqm + balance_sqm > 0"
    )
    assert_rows(
        ledger_df.select("warehouse", "year_month", "in_sqm", "out_sqm", "balance_sqm"),
        [
            ("depot_indoor", "2024-01", 10.0, 10.0, 0.0),
            ("depot_central", "2024-01", 10.0, 0.0, 10.0),
            ("depot_central", "2024-02", 0.0, 10.0, 0.0),
            *[
                (warehouse, "2024-01", 1.5, 0.0, 1.5)
                for warehouse in ("depot_yard", "marine_base")
            ],
            *[
                (warehouse, "2024-02", 0.0, 0.0, 1.5)
                for warehouse in ("depot_yard", "marine_base")
            ],
            *[
                (warehouse, "2024-03", 0.0, 1.5, 0.0)
                for warehouse in ("depot_yard", "marine_base")
            ],
        ],
    )


def test_storage_charges_are_prorated_daily_with_one_day_minimum(spark, data_dir):
    assert_rows(
        charges.prorated_storage_charges(spark, data_dir).select(
            "sku", "warehouse", "billed_days", "charge"
        ),
        [
            ("A1", "depot_indoor", 1, 0.0),
            ("A1", "depot_central", 22, 0.0),
            ("A1", "depot_central", 14, 0.0),
            ("B2", "depot_yard", 10, 2 * 20 * 10 / 31),
            ("B2", "marine_base", 12, 2 * 40 * 12 / 31),
            ("B2", "marine_base", 29, 2 * 40.0),
        ],
    )


def test_daily_billing_ends_on_closing_date(spark, data_dir):
    daily_df = charges.daily_occupancy_billing(
        spark, data_dir, closing_date=date(2024, 1, 21)
    )
    expected = [(date(2024, 1, day), 3 if day < 20 else 6) for day in range(10, 22)]
    assert_rows(daily_df.select("day", "packages"), expected)


def test_as_of_location_ignores_later_visits(spark, data_dir):
    assert_rows(
        flows.case_location_as_of(spark, data_dir, moment=JAN_10).select(
            "row_id", "loc"
        ),
        [
            (TRANSFERRED, "depot_indoor"),
            (STORED_TWICE, "depot_yard"),
            (DIRECT, "Unknown"),
            (AWAITED, "Unknown"),
        ],
    )


def test_date_rules_use_given_reference_date(spark, data_dir):
    assert_rows(
        checks.flow_date_violations(spark, data_dir, today=date(2024, 2, 10)).select(
            "row_id", "rule"
        ),
        [
            (TRANSFERRED, "ORDER"),
            (STORED_TWICE, "FUTURE"),
            (AWAITED, "PRE_ARRIVAL_OVERDUE"),
        ],
    )


def test_year_month_is_independent_of_session_time_zone(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Lima")
    deliveries_df = flows.warehouse_outbound(session, data_dir).filter(
        "to_loc = 'site_alder'"
    )
    assert_rows(deliveries_df.select("year_month"), [("2024-03",)])
