"""Check hand-calculated results on small synthetic datasets covering ties, nulls and boundary values."""

from datetime import date, datetime

from quaybook.jobs.invoicing import exception_bridge_short_codes
from quaybook.plans import cargo, charges, checks, flows, invoices, sightings
from tests.support import datasets
from tests.support.compare import assert_rows


def march(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 3, day, hour)


def test_outliers_use_median_absolute_deviation_per_group(spark, tmp_path):
    weights = {
        "Axminter": [10.0, 12.0, 14.0, 16.0, 18.0, 115.0, None],
        "Borrow & Co": [7.0, 7.0, 7.0, 12.0, 1.0],
        "Solo": [9000.0],
    }
    register = [
        {"case_no": f"{vendor[0]}{index}", "vendor": vendor, "gw": gw}
        for vendor in weights
        for index, gw in enumerate(weights[vendor])
    ]
    assert_rows(
        checks.measure_outliers(
            spark, datasets.write(tmp_path, case_register=register)
        ),
        [
            ("A5", "gw", "Axminter", "Unknown", 115.0, 15.0, 3.0, 22.483333),
            ("B4", "gw", "Borrow & Co", "Unknown", 1.0, 7.0, 1.0, -4.047),
        ],
    )


def test_tolerances_fall_back_from_warehouse_to_vendor_to_default(spark, tmp_path):
    cases = [
        ("Axminter", "depot_indoor"),
        ("Axminter", "Depot_Indoor"),
        ("Borland", None),
        ("Zed", "depot_yard"),
    ]
    register = [
        {"case_no": f"A{n}", "vendor": vendor, "status_location": loc}
        for n, (vendor, loc) in enumerate(cases)
    ]
    assert_rows(
        cargo.case_tolerances(
            spark, datasets.write(tmp_path / "all", case_register=register)
        ),
        [
            ("A0", "AX", "depot_indoor", 1, 5.0, 0.5),
            ("A1", "AX", "Depot_Indoor", 4, 0.1, 0.1),
            ("A2", "BOR", "Unknown", 2, 0.25, 0.05),
            ("A3", "ZED", "depot_yard", 4, 0.1, 0.1),
        ],
    )
    no_profiles_dir = datasets.write(
        tmp_path / "none", case_register=register[:1], tolerance_profiles=[]
    )
    assert_rows(
        cargo.case_tolerances(spark, no_profiles_dir),
        [("A0", "AX", "depot_indoor", None, 0.1, 0.1)],
    )


def test_transfer_requires_same_day_monitored_route_and_higher_priority(
    spark, tmp_path
):
    register = [
        {
            "pkg": 0,
            "hazmat_store": march(1, 23),
            "depot_indoor": march(1, 8),
            "depot_central": march(1, 8),
        },
        {
            "case_no": "NEXT-DAY",
            "depot_indoor": march(1, 23),
            "depot_central": march(2),
        },
        {"case_no": "DOWNHILL", "depot_indoor": march(1), "depot_yard": march(1)},
        {"case_no": "UNWATCHED", "depot_quay": march(1), "depot_yard": march(1)},
    ]
    assert_rows(
        flows.warehouse_transfers(
            spark, datasets.write(tmp_path, case_register=register)
        ),
        [
            (1, "hazmat_store", "depot_indoor", None, march(1, 23), 1),
            (1, "hazmat_store", "depot_central", None, march(1, 23), 1),
            (1, "depot_indoor", "depot_central", None, march(1, 8), 1),
        ],
    )


def test_join_key_audit_counts_duplicates_and_joined_rows(spark, tmp_path):
    data_dir = datasets.write(
        tmp_path,
        case_register=[{"case_no": case_no} for case_no in ("A1", " a1", "B2", None)],
        packing_lines=[
            {"case_no": case_no} for case_no in ("A1", "0A1", "a1", "C3", None)
        ],
        case_events=[{"case_no": "b2"}],
    )
    assert_rows(
        checks.join_key_audit(spark, data_dir),
        [
            ("packing_lines", 4, 5, 1, 2, 2, 1, 8),
            ("case_events", 4, 1, 1, 0, 1, 0, 4),
            ("stock_rows", 4, 0, 1, 0, 0, 0, 4),
        ],
    )


def test_duplicates_are_compared_only_with_first_occurrence(spark, tmp_path):
    first = {"case_no": "A1", "shipment_code": "P-L-AX-1", "gw": 5.0}
    conflicting = {
        **first,
        "gw": None,
        "depot_yard": march(1),
        "source_file": "late.xlsx",
    }
    register = [
        first,
        {**first, "case_no": "0a1", "shipment_code": "p-l--ax-1"},
        conflicting,
        conflicting,
        {},
        {},
    ]
    assert_rows(
        cargo.register_duplicate_conflicts(
            spark, datasets.write(tmp_path, case_register=register)
        ),
        [
            (2, "A1", 1, "cases.xlsx", [], False),
            (3, "A1", 1, "late.xlsx", ["gw", "flow_code"], True),
            (4, "A1", 1, "late.xlsx", ["gw", "flow_code"], True),
        ],
    )


def test_change_log_orders_revisions_by_timestamp(spark, tmp_path):
    revisions = [
        ("A1", march(2), 1),
        ("A1", march(2), 1),
        ("A1", None, 2),
        ("A1", march(1), None),
        ("B2", None, None),
    ]
    data_dir = datasets.write(
        tmp_path,
        case_register=[{"case_no": "A1", "pkg": 1}],
        case_revisions=[
            {"case_no": case_no, "revised_at": ts, "pkg": pkg}
            for case_no, ts, pkg in revisions
        ],
    )
    tracked_columns = [
        "code_norm",
        "vendor",
        "pkg",
        "gw",
        "cbm",
        "sqm",
        "final_location",
    ]
    assert_rows(
        cargo.master_change_log(spark, data_dir),
        [
            (3, "A1", 1, "UPDATE", ["pkg"], None, False),
            (4, "A1", 2, "UPDATE", ["pkg"], march(1), False),
            (1, "A1", 3, "UPDATE", ["pkg"], march(2), True),
            (5, "B2", 1, "INSERT", tracked_columns, None, True),
        ],
    )


def test_inventory_cross_check_flags_differences_above_ten_packages(spark, tmp_path):
    register = [
        {"pkg": 10, "depot_central": march(1), "status_location": "site_dune"},
        {
            "pkg": None,
            "depot_central": march(2),
            "depot_yard": march(3),
            "status_location": "depot_yard",
        },
        {"pkg": 11, "depot_yard": march(4), "status_location": "depot_yard"},
    ]
    month_end = date(2024, 3, 31)
    assert_rows(
        checks.inventory_cross_check(
            spark, datasets.write(tmp_path, case_register=register)
        ),
        [
            ("site_dune", month_end, 10, 0, 0, 10, False),
            ("depot_central", month_end, 0, 10, 0, -10, False),
            ("depot_yard", month_end, 0, 11, 0, -11, True),
        ],
    )


def test_balance_check_passes_at_five_percent_and_alerts_at_ten(spark, tmp_path):
    # A transfer to another warehouse on a later day is not recorded as an outbound movement.
    transfers = [
        (5, datetime(2024, 3, 31, 23)),
        (1, datetime(2024, 4, 1)),
        (4, datetime(2024, 5, 1)),
        (90, None),
    ]
    register = [
        {"pkg": pkg if pkg > 1 else None, "depot_yard": march(1), "depot_quay": ts}
        for pkg, ts in transfers
    ]
    balances_df = checks.warehouse_balance_checks(
        spark, datasets.write(tmp_path, case_register=register)
    )
    assert_rows(
        balances_df.filter(
            "warehouse = 'depot_yard' AND year_month BETWEEN '2024-02' AND '2024-05'"
        ).drop("warehouse"),
        [
            ("2024-02", 0, 0, 0, 0, "PASS", "PASS"),
            ("2024-03", 100, 0, 100, 95, "PASS", "PASS"),
            ("2024-04", 100, 0, 100, 94, "PASS", "FAIL"),
            ("2024-05", 100, 0, 100, 90, "PASS", "ALERT"),
        ],
    )


def test_daily_occupancy_flags_utilization_above_85_percent(spark, tmp_path):
    register = [
        {"pkg": 3, "sqm": 85.0, "marine_base": march(1, 23), "site_dune": march(3, 23)},
        {"marine_base": march(2)},
        {"sqm": 50.0, "marine_base": march(1), "site_dune": march(1, 20)},
    ]
    occupancy_df = charges.warehouse_daily_occupancy(
        spark, datasets.write(tmp_path, case_register=register)
    )
    assert_rows(
        occupancy_df.filter(
            "warehouse = 'marine_base' AND day BETWEEN '2024-02-29' AND '2024-03-03'"
        ).drop("warehouse"),
        [
            (date(2024, 2, 29), 0, 0, 0.0, False),
            (date(2024, 3, 1), 1, 3, 85.0, False),
            (date(2024, 3, 2), 2, 4, 86.5, True),
            (date(2024, 3, 3), 1, 1, 1.5, False),
        ],
    )


def test_best_strategy_prefers_exact_over_swap_and_line_over_unit(spark, tmp_path):
    pools = {"BOTH": [1, 1], "SPLIT": [4], "MANY": [20], "WHOLE": [20], "NONE": [None]}
    weights = {"BOTH": 10.0, "SPLIT": 10.1, "MANY": 10.0, "WHOLE": 200.0, "NONE": 99.0}
    data_dir = datasets.write(
        tmp_path,
        packing_lines=[
            {
                "shipment_code": f"P-L-AX-{name}",
                "pkg": pkg,
                "gw": 10.0 * (pkg or 1),
                "cbm": 0.0,
            }
            for name in pools
            for pkg in pools[name]
        ],
        invoice_lines=[
            {"shipment_code": f"P-L-AX-{name}", "pkgs": 1, "weight_kg": weights[name]}
            for name in pools
        ],
    )
    assert_rows(
        invoices.invoice_best_strategy(spark, data_dir),
        [
            ("P-L-AX-BOTH", True, "LINE", "exact", 0.0),
            ("P-L-AX-SPLIT", True, "UNIT", "exact", 0.1),
            ("P-L-AX-MANY", True, "UNIT", "swap", 0.0),
            ("P-L-AX-WHOLE", True, "LINE", "exact", 0.0),
            ("P-L-AX-NONE", False, None, None, None),
        ],
    )


def test_short_codes_match_sku_digits_following_a_letter(spark, tmp_path):
    data_dir = datasets.write(
        tmp_path,
        case_register=[
            {"case_no": case_no}
            for case_no in ("kv416923", "7B4124", "X0087", "994169", "Y0005", None)
        ],
        invoice_lines=[
            {"shipment_code": code} for code in ("4169, 24,24,5", "87", "4169-1")
        ],
    )
    assert_rows(
        exception_bridge_short_codes(spark, data_dir).select(
            "invoice_code", "sku", "short_code", "err_gw"
        ),
        [
            ("4169, 24,24,5", "KV416923", "4169", None),
            ("4169, 24,24,5", "7B4124", "4124", None),
            ("87", "X0087", "0087", None),
        ],
    )


def test_transition_matrix_orders_by_event_time_and_ignores_duplicates(spark, tmp_path):
    scans = [
        ("A", 3, 4),
        ("A", 1, 1),
        ("A", 3, 2),
        ("a", 3, 4),
        ("A", 2, None),
        ("B", 1, 1),
        ("B", 2, 4),
        ("B", 3, 4),
    ]
    events = [
        {"case_no": case_no, "ts": march(day), "stage": stage}
        for case_no, day, stage in scans
    ]
    assert_rows(
        sightings.event_transition_matrix(
            spark, datasets.write(tmp_path, case_events=events)
        ),
        [(1, 4, 2, 2, True), (4, 2, 1, 1, False), (4, 4, 1, 1, False)],
    )


def test_reconciles_latest_stock_count_with_register(spark, tmp_path):
    stock = [
        ("A", "Depot_Yard", 2),
        ("a", "depot_quay", 2),
        ("B", None, 2),
        ("C", "x", 1),
        ("D", "x", 2),
        ("E", "x", 2),
    ]
    locations = {
        "A": "depot_yard",
        "B": "depot_yard",
        "C": "depot_yard",
        "D": None,
        "F": "site_dune",
    }
    data_dir = datasets.write(
        tmp_path,
        stock_rows=[
            {
                "sheet_name": "Count",
                "case_no": case_no,
                "loc": loc,
                "date_text": f"2024-03-0{day}",
            }
            for case_no, loc, day in stock
        ],
        case_register=[
            {"case_no": case_no, "status_location": loc}
            for case_no, loc in locations.items()
        ],
    )
    assert_rows(
        sightings.stock_register_reconciliation(spark, data_dir),
        [
            ("A", "depot_yard", ["depot_quay", "depot_yard"], "MATCH"),
            ("B", "depot_yard", [""], "WRONG_WAREHOUSE"),
            ("C", "depot_yard", [], "NOT_COUNTED"),
            ("D", "Unknown", ["x"], "NOT_EXPECTED"),
            ("E", None, ["x"], "NOT_REGISTERED"),
        ],
    )


def test_packing_lines_are_aggregated_before_comparison_with_register(spark, tmp_path):
    lines = [
        ("A", 1, 4.0),
        ("a", 1, 6.1),
        ("B", 2, 10.11),
        ("C", 3, 99.0),
        ("D", None, None),
        ("F", 1, 1.0),
    ]
    data_dir = datasets.write(
        tmp_path,
        case_register=[
            {"case_no": case_no, "pkg": 2, "gw": 10.0} for case_no in "ABCDE"
        ],
        packing_lines=[
            {"case_no": case_no, "pkg": pkg, "gw": gw} for case_no, pkg, gw in lines
        ],
    )
    assert_rows(
        checks.register_packing_differences(spark, data_dir).select("sku", "finding"),
        [
            ("B", "WEIGHT_DIFFERS"),
            ("C", "PACKAGES_DIFFER"),
            ("E", "NOT_PACKED"),
            ("F", "NOT_REGISTERED"),
        ],
    )
