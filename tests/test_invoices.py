"""Tests for invoice matching and its reports. Codes and measures are synthetic, with some deliberate typos."""

import json
from datetime import datetime
from random import Random

import pytest

from quaybook.jobs.invoicing import (
    exception_bridge,
    invoice_alternatives,
    invoice_input_screening,
    invoice_validation,
)
from quaybook.operators.invoices import search, suggestions
from quaybook.plans import invoices
from quaybook.settings import SettingsError
from tests.support import brute_force, datasets
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    run_sql_file,
)

FITS, ON_THE_LIMIT, TOO_HEAVY = (f"PROJ-LOT1-AX-000{number}" for number in (1, 2, 3))
COMBINED = f"{ON_THE_LIMIT}, 3"
UNLISTED = "PROJ-LOT1-ZZ-0001"
JANUARY = datetime(2024, 1, 5)
MARCH = datetime(2024, 3, 5)

PACKING_LINES = [
    {
        "shipment_code": code,
        "pkg": pkg,
        "gw": gw,
        "cbm": gw / 100,
        "received_at": received_at,
    }
    for code, pkg, gw, received_at in [
        (FITS, 1, 100.0, JANUARY),
        (f"{FITS.lower()}-2", 2, 500.0, MARCH),
        (FITS, 1, 400.05, MARCH),
        (ON_THE_LIMIT, 1, 70.0, MARCH),
        (TOO_HEAVY, 1, 30.0, JANUARY),
        (UNLISTED, 1, 10.0, MARCH),
    ]
]
INVOICE_LINES = [
    {
        "shipment_code": code,
        "pkgs": pkgs,
        "weight_kg": gw,
        "cbm": gw / 100,
        "operation_date": MARCH,
        "rev_no": rev_no,
    }
    for code, pkgs, gw, rev_no in [
        (FITS, 3, 600.0, 10),
        (FITS, -1, -100.0, 9),
        (ON_THE_LIMIT, 1, 70.1, 9),
        (TOO_HEAVY, 1, 32.0, None),
        (COMBINED, 2, 100.0, 2),
        (UNLISTED, 1, 10.0, 2),
    ]
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    register = [
        {"case_no": case_no, "shipment_code": TOO_HEAVY.lower()}
        for case_no in ("A1", "B2")
    ]
    input_dir = tmp_path_factory.mktemp("invoices")
    return datasets.write(
        input_dir,
        packing_lines=PACKING_LINES,
        invoice_lines=INVOICE_LINES,
        case_register=register,
    )


def collect_failed_codes(results_df) -> set[str]:
    return {
        row.invoice_code for row in results_df.collect() if row.match_status == "FAIL"
    }


def make_packing_lines(code: str, *weights: float) -> list[dict]:
    return [{"shipment_code": code, "pkg": 1, "gw": gw, "cbm": 1.0} for gw in weights]


def make_invoice_line(code: str, pkgs: int, gw: float) -> dict:
    return {"shipment_code": code, "pkgs": pkgs, "weight_kg": gw, "cbm": float(pkgs)}


def test_exact_match_prefers_first_subset_within_tolerance_over_closest(
    spark, data_dir
):
    assert_rows(
        invoices.invoice_exact_match(spark, data_dir).select("invoice_code", "picked"),
        [(FITS, [1, 4]), (ON_THE_LIMIT, [1]), (TOO_HEAVY, []), (COMBINED, [1, 2])],
    )


def test_validation_writes_sorted_reports(spark, data_dir, tmp_path):
    assert collect_failed_codes(invoice_validation(spark, data_dir, tmp_path)) == {
        TOO_HEAVY,
        UNLISTED,
    }
    assert [
        row["line_id"] for row in datasets.published(tmp_path / "line_results")
    ] == [5, 6, 2, 3, 1, 4]
    for table in ("exceptions", "worst_exceptions"):
        assert [
            row["invoice_code"] for row in datasets.published(tmp_path / table)
        ] == [TOO_HEAVY, UNLISTED]
    assert len(datasets.published(tmp_path / "picked_units")) == 5
    assert {
        row["method"]: row["pass_pct"]
        for row in datasets.published(tmp_path / "method_kpis")
    }["ALL"] == 60


def test_validation_accepts_tolerance_month_filter_and_path_overrides(
    spark, data_dir, tmp_path
):
    paths = {
        name: f"{data_dir}/{name}.parquet"
        for name in ("invoice_lines", "packing_lines", "vendor_codes")
    }
    results_df = invoice_validation(
        spark, str(tmp_path), paths=paths, tolerance=2.0, same_month_only=True
    )
    assert_rows(
        results_df.filter("match_status = 'PASS'").select("invoice_code", "picked_gw"),
        [(FITS, 500.0), (ON_THE_LIMIT, 70.0)],
    )


def test_billing_month_tolerance_overrides_profile(spark, data_dir):
    results_df = invoices.invoice_profile_match(
        spark, data_dir, monthly_tolerances={"2024-03": 2, "2024-04": 9}
    )
    assert_rows(
        results_df.filter("changed").select("invoice_code", "gw_tol"),
        [(TOO_HEAVY, 2.0)],
    )


def test_combined_code_links_shipments_into_one_overlap_group(spark, data_dir):
    assert_rows(
        invoices.invoice_overlap_groups(spark, data_dir).select(
            "invoice_code", "group_code", "overbilled"
        ),
        [
            (FITS, FITS, False),
            *[
                (code, ON_THE_LIMIT, True)
                for code in (ON_THE_LIMIT, TOO_HEAVY, COMBINED)
            ],
        ],
    )


def test_shipment_invoiced_by_unlisted_vendor_is_unbilled(spark, data_dir):
    assert_rows(
        invoices.unbilled_shipments(spark, data_dir),
        [(UNLISTED, 1, 1, 10.0, 0.1, MARCH)],
    )


def test_exceptions_are_mapped_to_skus_and_summarised(spark, data_dir, tmp_path):
    bridge_df = exception_bridge(spark, data_dir, tmp_path)
    assert_rows(
        bridge_df.select("invoice_code", "sku"),
        [(TOO_HEAVY, "A1"), (TOO_HEAVY, "B2"), (UNLISTED, None)],
    )
    summary = {
        row["mapping_status"]: row["exceptions"]
        for row in datasets.published(tmp_path / "mapping_summary")
    }
    assert summary == {"Mapped": 2, "Unmapped": 1}
    assert [
        row["sku"] for row in datasets.published(tmp_path / "most_affected_skus")
    ] == ["A1", "B2"]
    assert len(datasets.published(tmp_path / "exceptions_per_method")) == 2
    (overview,) = datasets.published(tmp_path / "exception_overview")
    assert (overview["affected_skus"], overview["max_per_sku"]) == (2, 1)


def test_distributed_swap_search_matches_reference_implementation(crowded, tmp_path):
    rng = Random(6)
    unit_measures = [
        (rng.randrange(1, 3000) / 10, rng.randrange(1, 400) / 100) for _ in range(150)
    ]
    lines = [(rng.choice([1, 1, 3]), *rng.choice(unit_measures)) for _ in range(200)]
    items = [
        (gw * pkg / pkg, cbm * pkg / pkg) for pkg, gw, cbm in lines for _ in range(pkg)
    ]
    bills = {
        f"{FITS}-A": (12, 1800.0, 24.0),
        f"{FITS}-B": (7, 1e6, 3.0),
        f"{FITS}-C": (20, 900.0, 500.0),
    }
    data_dir = datasets.write(
        tmp_path,
        packing_lines=[
            {"shipment_code": FITS, "pkg": pkg, "gw": gw * pkg, "cbm": cbm * pkg}
            for pkg, gw, cbm in lines
        ],
        invoice_lines=[
            {"shipment_code": code, "pkgs": pkgs, "weight_kg": gw, "cbm": cbm}
            for code, (pkgs, gw, cbm) in bills.items()
        ],
    )
    subsets = {
        code: brute_force.swap_search(brute_force.make_bill(items, *bill), items)
        for code, bill in bills.items()
    }
    assert_rows(
        invoices.invoice_swap_match(crowded, data_dir).select("invoice_code", "picked"),
        [(code, [index + 1 for index in subset]) for code, subset in subsets.items()],
    )


def test_alternatives_match_brute_force_closest_subsets(spark, tmp_path):
    rng = Random(2)
    codes = [f"PROJ-LOT1-AX-{i:04}" for i in range(12)]
    packing_lines = [
        {
            "shipment_code": rng.choice([codes[0], *codes[: rng.randrange(1, 12)]])
            + rng.choice(["", "-1"]),
            "pkg": rng.choice([1, 1, 1, 2, 5, 0, None]),
            "gw": rng.choice(
                [50.0, rng.randrange(9000) / 10, rng.randrange(9000) / 10, None]
            ),
            "cbm": rng.choice([1.0, 0.0, 2.5]),
        }
        for _ in range(120)
    ]
    invoice_lines = [
        {
            "shipment_code": code,
            "pkgs": pkgs,
            "weight_kg": rng.randrange(900) + 0.25,
            "cbm": 3.0,
        }
        for code, pkgs in zip(
            [*codes, f"{codes[1]},2"],
            [3, 1, -1, -2, 0, 2, 4, None, 9, 5, 2, 1, 2],
            strict=True,
        )
    ]
    data_dir = datasets.write(
        tmp_path / "in", packing_lines=packing_lines, invoice_lines=invoice_lines
    )

    units = (
        run_sql_file(data_dir, "numbered_units")
        .order("pool_no")
        .select("invoice_code, unit_gw, unit_cbm")
        .fetchall()
    )
    failures = run_sql_file(data_dir, "invoice_validation").filter(
        "match_status = 'FAIL'"
    )
    expected = []
    for code, pkgs, gw, cbm in failures.select(
        "invoice_code, billed_pkgs, billed_gw, billed_cbm"
    ).fetchall():
        if items := [unit[1:] for unit in units if unit[0] == code][:22]:
            bill = brute_force.make_bill(items, pkgs, gw, cbm)
            sizes = range(max(1, pkgs - 2), pkgs + 3)
            for rank, (subset, error) in enumerate(
                brute_force.closest_sets(bill, items, sizes, 3), start=1
            ):
                sums = map(sum, zip(*[items[index] for index in subset], strict=True))
                expected.append(
                    (code, rank, [index + 1 for index in subset], *sums, error)
                )

    assert_rows(invoice_alternatives(spark, data_dir, tmp_path / "out"), expected)
    json_rows = [
        (row["invoice_code"], *alternative.values())
        for row in datasets.published(tmp_path / "out/alternatives_json")
        for alternative in json.loads(row["alternatives"])
    ]
    assert_same_rows(json_rows, expected)


def test_suggestions_match_all_pairs_comparison(spark, tmp_path):
    rng = Random(3)

    def add_typos(code: str) -> str:
        for _ in range(rng.randrange(1, 5)):
            index = rng.choice([0, *range(len(code) // 2, len(code) + 1)])
            code = (
                code[:index]
                + rng.choice(["", "", "0", "1", "A", "-"])
                + code[index + rng.randrange(2) :]
            )
        return code

    prefixes = [
        "PROJ-LOT0001-AX",
        "A-A-A",
        "AA-A-AAAAAAAAA",
        "LONGPROJECTNAME-LONGLOTNAME0001-AX",
    ]
    suffixes = [
        "".join(rng.choices("012-", k=rng.choice([0, 3, 4, 4, 6, 9, 14])))
        for _ in range(150)
    ]
    known_codes = [
        f"{rng.choice(['', '', '', '-'])}{prefix}-{suffix}"
        for prefix in prefixes
        for suffix in suffixes
    ]
    data_dir = datasets.write(
        tmp_path,
        packing_lines=[{"shipment_code": code} for code in known_codes],
        invoice_lines=[{"shipment_code": add_typos(code)} for code in known_codes * 2],
    )
    assert_matches_sql(
        invoices.invoice_code_suggestions(spark, data_dir),
        data_dir,
        "invoice_code_suggestions",
    )


def test_suggestions_for_long_codes_with_unusual_suffixes_match_sql(crowded, tmp_path):
    rng = Random(4)
    prefixes = [
        "LONGPROJECTNAME-LONGLOTNAME000000001-AX",
        "A-A-" + "A" * 45,
        "A-A-AAAAA",
    ]

    def make_code_rows(alphabet: str) -> list[dict]:
        suffixes = [
            "".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(40)
        ]
        return [
            {"shipment_code": f"{rng.choice(['', '', '-'])}{prefix}-{suffix}"}
            for prefix in prefixes
            for suffix in suffixes
        ]

    data_dir = datasets.write(
        tmp_path,
        packing_lines=make_code_rows("01234567A"),
        invoice_lines=make_code_rows("7UVWXYZ-"),
    )
    assert_matches_sql(
        invoices.invoice_code_suggestions(crowded, data_dir),
        data_dir,
        "invoice_code_suggestions",
    )


@pytest.mark.parametrize("count", [1000, 4000])
def test_candidate_pairs_are_bounded_for_long_codes_with_shared_prefix(
    spark, tmp_path, monkeypatch, count
):
    original_fn, pair_dfs = suggestions._nearest, []
    monkeypatch.setattr(
        suggestions,
        "_nearest",
        lambda df: pair_dfs.append(df.distinct()) or original_fn(df),
    )
    known_codes = [f"LONGPROJECTNAME-LONGLOTNAME01-AX-{i:04}" for i in range(count)]
    mistyped_codes = [f"{code[:-1]}X" for code in known_codes[::10]]
    data_dir = datasets.write(
        tmp_path,
        packing_lines=[{"shipment_code": code} for code in known_codes],
        invoice_lines=[{"shipment_code": code} for code in mistyped_codes],
    )
    suggestions_df = invoices.invoice_code_suggestions(spark, data_dir).select(
        "invoice_code", "suggested_code"
    )
    assert_rows(suggestions_df, zip(mistyped_codes, known_codes[::10], strict=True))
    assert len(known_codes[0]) == 37 and sum(df.count() for df in pair_dfs) < 40 * len(
        mistyped_codes
    )


def test_shared_pool_lines_are_not_duplicated_per_invoice_code(
    spark, tmp_path, monkeypatch
):
    original_fn, pool_dfs = search._pool_lines, []
    monkeypatch.setattr(
        search,
        "_pool_lines",
        lambda *args: pool_dfs.append(original_fn(*args)) or pool_dfs[-1],
    )
    weights = [100.0 + 3 * i for i in range(3000)]
    invoice_lines = [
        make_invoice_line(f"{FITS}-{i}", 1, weights[7 * i]) for i in range(300)
    ]
    data_dir = datasets.write(
        tmp_path,
        packing_lines=make_packing_lines(FITS, *weights),
        invoice_lines=invoice_lines,
    )
    units_df = invoices.invoice_picked_units(spark, data_dir).select(
        "invoice_code", "packing_id", "unit_no", "pool_no"
    )
    assert_rows(
        units_df, [(f"{FITS}-{i}", 7 * i + 1, 1, 7 * i + 1) for i in range(300)]
    )
    assert sum(df.count() for df in pool_dfs) <= 2 * len(weights)


def test_alternatives_support_full_pool_search_and_report_truncation(spark, tmp_path):
    late_match_code = FITS
    large_subset_code = ON_THE_LIMIT
    empty_pool_code = TOO_HEAVY
    data_dir = datasets.write(
        tmp_path / "in",
        packing_lines=make_packing_lines(late_match_code, *[10.0] * 28, 700.0, 900.0)
        + make_packing_lines(large_subset_code, *[10.0] * 30),
        invoice_lines=[
            make_invoice_line(late_match_code, 3, 1600.0),
            make_invoice_line(large_subset_code, 28, 300.0),
            make_invoice_line(empty_pool_code, 1, 5.0),
        ],
    )

    def run(name: str, **options) -> tuple[dict, dict]:
        top_choices = (
            invoice_alternatives(spark, data_dir, tmp_path / name, **options)
            .filter("choice_no = 1")
            .collect()
        )
        coverage = datasets.published(tmp_path / name / "search_coverage")
        best_by_code = {
            choice.invoice_code: (choice.picked, choice.total_error)
            for choice in top_choices
        }
        return best_by_code, {
            row["invoice_code"]: (row["units_searched"], row["no_choice_because"])
            for row in coverage
        }

    assert run("leading") == (
        {late_match_code: ([1, 2, 3, 4, 5], 1552.0)},
        {
            late_match_code: (22, None),
            large_subset_code: (22, "BEYOND_SEARCHED_UNITS"),
            empty_pool_code: (0, "EMPTY_POOL"),
        },
    )
    expected_full_search = (
        {
            late_match_code: ([29, 30], 1.0),
            large_subset_code: (list(range(1, 31)), 2.0),
        },
        {
            late_match_code: (30, None),
            large_subset_code: (30, None),
            empty_pool_code: (0, "EMPTY_POOL"),
        },
    )
    assert (
        run("whole", whole_pool=True)
        == run("longer", proposal_units=30)
        == expected_full_search
    )


def test_swap_search_failure_is_reported_as_unproven_and_resolved_by_wider_exact_search(
    spark, tmp_path
):
    # Only the last two units match the invoice, and no single swap moves the search towards them.
    lines = make_packing_lines(FITS, 400.0, 420.0, *[501.0] * 16, 1.0, 999.0)
    data_dir = datasets.write(
        tmp_path / "in",
        packing_lines=lines,
        invoice_lines=[make_invoice_line(FITS, 2, 1000.0)],
    )
    assert collect_failed_codes(
        invoice_validation(spark, data_dir, tmp_path / "out")
    ) == {FITS}
    assert [
        row["hit_sweep_limit"]
        for row in datasets.published(tmp_path / "out/unproven_failures")
    ] == [False]
    assert (
        collect_failed_codes(invoice_validation(spark, data_dir, exact_items=20))
        == set()
    )


def test_exception_bridge_reads_saved_validation_results(spark, data_dir, tmp_path):
    invoice_validation(spark, data_dir, tmp_path, tolerance=2.0)
    bridge_df = exception_bridge(
        spark, data_dir, verdicts_dir=str(tmp_path / "invoice_validation")
    )
    assert_rows(bridge_df.select("invoice_code", "sku"), [(UNLISTED, None)])


def test_error_band_upper_bounds_are_inclusive(spark, tmp_path):
    codes = [f"PROJ-LOT1-AX-001{i}" for i in range(3)]
    unit_weights = [190.0, 189.0, 400.0]
    data_dir = datasets.write(
        tmp_path,
        packing_lines=[
            line
            for code, gw in zip(codes, unit_weights, strict=True)
            for line in make_packing_lines(code, *[gw] * 19)
        ],
        invoice_lines=[
            make_invoice_line(code, 1, 200.0) for code in [*codes, UNLISTED]
        ],
        case_register=[
            {"case_no": f"A{i}", "shipment_code": codes[i % 2]} for i in range(3)
        ],
    )
    assert_rows(
        invoices.invoice_error_bands(spark, data_dir),
        [
            ("gw", "LOW", 1, 10.0, 2, 0),
            ("gw", "MEDIUM", 1, 11.0, 1, 1),
            ("gw", "OVER_LIMIT", 1, 200.0, 0, 0),
            ("cbm", "LOW", 3, 0.0, 3, 1),
            *[(measure, "UNRATED", 1, 0.0, 0, 0) for measure in ("gw", "cbm")],
        ],
    )
    custom_bands_df = invoices.invoice_error_bands(
        spark, data_dir, limits=[1, 2, 3, 100]
    ).filter("measure = 'gw'")
    assert_rows(
        custom_bands_df.select("band", "codes"), [("VERY_HIGH", 3), ("UNRATED", 1)]
    )


def test_screening_quarantines_invalid_lines_and_writes_clean_data_dir(spark, tmp_path):
    data_dir = datasets.write(
        tmp_path / "in",
        packing_lines=[
            *make_packing_lines(FITS, 50.0, 0.1, 0.09, 50.0),
            {"shipment_code": "\t", "pkg": -1, "cbm": float("nan")},
        ],
        invoice_lines=[
            make_invoice_line(FITS, 2, 100.0),
            make_invoice_line(FITS, -1, -50.0),
            make_invoice_line(FITS, 2, 100.0),
        ],
    )
    assert_rows(
        invoice_input_screening(spark, data_dir, tmp_path / "out").drop(
            "shipment_code"
        ),
        [
            ("packing_lines", 3, ["LOW_WEIGHT"], None),
            ("packing_lines", 4, ["REPEAT"], 1),
            (
                "packing_lines",
                5,
                ["NO_CODE", "NO_PACKAGES", "LOW_WEIGHT", "LOW_VOLUME"],
                None,
            ),
            ("invoice_lines", 3, ["REPEAT"], 1),
        ],
    )
    report = json.loads((tmp_path / "out/screening.json").read_text())
    assert report["packing_lines"] == {"read": 5, "accepted": 2, "quarantined": 3}
    assert [
        row["weight_kg"]
        for row in datasets.published(tmp_path / "out/quarantined_invoice_lines")
    ] == [100.0]
    assert invoice_input_screening(spark, str(tmp_path / "out")).isEmpty()
    assert_rows(
        invoices.invoice_exact_match(spark, str(tmp_path / "out")).select("found"),
        [(True,)],
    )
    with pytest.raises(SettingsError, match="must not be the data folder"):
        invoice_input_screening(spark, data_dir, f"{data_dir}/")
