"""Evaluate models on held-out data and compare placement plans with brute-force optima."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product
from random import Random
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Row

from quaybook.models.anomalies import route_anomaly_scores
from quaybook.models.delivery import (
    delivery_time_model,
    late_delivery_risk,
    predict_days,
    predict_risk,
)
from quaybook.models.forecast import area_cost_forecast
from quaybook.models.placement import plan_placement, storage_cost_plan, summarise_plan
from quaybook.network import Location, Network
from quaybook.sources.tables import Tables
from tests.support import datasets
from tests.support.compare import assert_rows, collect_rows, run_sql_file

CUTOFF = datetime(2024, 10, 1)
INFERENCE_COLUMNS = ["row_id", "vendor", "category", "pkg", "gw", "cbm", "etd", "eta"]


def deliveries(
    data_dir: str,
) -> list[tuple[int, datetime, datetime | None, int | None]]:
    """Return (row ID, port ETA, first site arrival, delivery days) for each row that has an ETA."""
    records = []
    for row in datasets.read(data_dir, "case_register"):
        site_ts = min(
            (row[name] for name in row if name in datasets.SITES and row[name]),
            default=None,
        )
        if eta := row["eta"]:
            records.append(
                (
                    row["row_id"],
                    eta,
                    site_ts,
                    site_ts and (site_ts.date() - eta.date()).days,
                )
            )
    return records


def read_new_cases(spark, data_dir: str):
    return (
        Tables(spark, data_dir)
        .register.filter(f"eta >= '{CUTOFF}'")
        .select(INFERENCE_COLUMNS)
    )


def test_delivery_model_beats_median_baseline(spark, small_dir, tmp_path):
    records = [
        (*row, days if days is not None and days >= 0 else None)
        for *row, days in deliveries(small_dir)
    ]
    median_days = median(
        days for _, _, site_ts, days in records if days is not None and site_ts < CUTOFF
    )

    predictions = delivery_time_model(spark, small_dir, tmp_path)

    expected = [(row_id, days) for row_id, eta, _, days in records if eta >= CUTOFF]
    assert_rows(predictions.select("row_id", "actual_days"), expected)
    delivered = collect_rows(predictions.dropna().drop("row_id"))
    model_mae = fmean(abs(actual - predicted) for actual, predicted in delivered)
    baseline_mae = fmean(abs(actual - median_days) for actual, _ in delivered)
    assert model_mae <= 0.95 * baseline_mae
    report = json.loads((tmp_path / "delivery_time_quality.json").read_text())
    assert [report["model_mae_days"], report["median_mae_days"]] == pytest.approx(
        [model_mae, baseline_mae]
    )
    scored = predict_days(
        PipelineModel.load(str(tmp_path / "delivery_time_model")),
        read_new_cases(spark, small_dir),
    )
    assert_rows(
        scored.select("row_id", "predicted_days"),
        collect_rows(predictions.drop("actual_days")),
    )


def test_risk_model_ranks_late_cases_higher_and_is_calibrated(
    spark, small_dir, tmp_path
):
    predictions = late_delivery_risk(spark, small_dir, tmp_path)

    expected = [
        (row_id, (days is None or days > 60) if eta < datetime(2025, 6, 1) else None)
        for row_id, eta, _, days in deliveries(small_dir)
        if eta >= CUTOFF
    ]
    assert_rows(predictions.select("row_id", "is_late"), expected)
    labelled = collect_rows(predictions.dropna().drop("row_id"))
    late, on_time = (
        [risk for is_late, risk in labelled if is_late == label]
        for label in (True, False)
    )
    roc_auc = fmean((a > b) + (a == b) / 2 for a, b in product(late, on_time))
    assert roc_auc >= 0.75
    assert fmean(late + on_time) == pytest.approx(len(late) / len(labelled), abs=0.10)
    assert json.loads((tmp_path / "late_risk_quality.json").read_text())[
        "roc_auc"
    ] == pytest.approx(roc_auc)
    scored = predict_risk(
        PipelineModel.load(str(tmp_path / "late_risk_model")),
        read_new_cases(spark, small_dir),
    )
    assert_rows(
        scored.select("row_id", "risk"), collect_rows(predictions.drop("is_late"))
    )


@pytest.mark.parametrize(
    ("model", "highest"), [(delivery_time_model, 10_000), (late_delivery_risk, 1)]
)
def test_scores_stay_in_range_on_edge_case_data(spark, awkward_dir, model, highest):
    scores = [score for _, _, score in collect_rows(model(spark, awkward_dir))]
    assert scores
    assert all(0 <= score <= highest for score in scores)


@pytest.mark.parametrize("model", [delivery_time_model, late_delivery_risk])
def test_models_return_scores_without_training_data(spark, tmp_path, model):
    ((_, _, score),) = collect_rows(
        model(spark, datasets.write(tmp_path, case_register=[{"eta": CUTOFF}]))
    )
    assert 0 <= score <= 1


def test_area_forecast_error_is_within_tolerance(spark, medium_dir):
    forecast = area_cost_forecast(spark, medium_dir)
    days = run_sql_file(medium_dir, "warehouse_daily_occupancy").filter(
        "day > '2025-05-01' AND day = last_day(day)"
    )
    actual = days.select("warehouse, day, used_sqm").fetchall()
    assert_rows(forecast.select("warehouse", "month_end", "actual_sqm"), actual)
    assert (
        forecast.selectExpr(
            "sum(abs(forecast_sqm - actual_sqm)) / sum(actual_sqm)"
        ).first()[0]
        <= 0.20
    )


def test_delivery_model_fits_only_training_rows_and_extrapolates_weight(
    spark, tmp_path
):
    def make_case(gw: float | None, days: int) -> dict:
        return {
            "gw": gw,
            "eta": datetime(2024, 1, 1),
            "site_dune": datetime(2024, 1, 1) + timedelta(days),
        }

    training_rows = [
        make_case(100.0, 4),
        make_case(1000.0, 9),
        make_case(10_000.0, 16),
        make_case(None, 49),
    ]
    register = [{"gw": 1e6, "eta": CUTOFF}, {"eta": CUTOFF}, *training_rows * 3]
    predictions = delivery_time_model(
        spark, datasets.write(tmp_path, case_register=register)
    ).orderBy("row_id")

    # Closed-form ridge regression of sqrt(days) on log10(weight) and a non-null weight indicator.
    features = np.array([[2, 1], [3, 1], [4, 1], [0, 0]])
    targets = np.array([2, 3, 4, 7])
    centred = features - features.mean(axis=0)
    penalty = len(targets) * 0.01 / targets.std() * np.diag(features.var(axis=0))
    coefficients = np.linalg.solve(centred.T @ centred + penalty, centred.T @ targets)
    expected = (
        ([[6, 1], [0, 0]] - features.mean(axis=0)) @ coefficients + targets.mean()
    ) ** 2
    assert [row.predicted_days for row in predictions.collect()] == pytest.approx(
        expected, abs=0.02
    )


def test_area_forecast_does_not_leak_future_data(spark, tmp_path):
    register = [
        {
            "sqm": 10.0,
            "depot_yard": datetime(2023, 3, 1),
            "site_dune": datetime(2025, 5, 1),
        },
        {"sqm": 70.0, "depot_quay": datetime(2025, 5, 1)},
    ]
    forecast = area_cost_forecast(
        spark, datasets.write(tmp_path, case_register=register), months=1
    )
    assert_rows(
        forecast.filter("actual_sqm + forecast_sqm > 0").drop("rate"),
        [
            ("depot_yard", date(2025, 5, 31), 0.0, 10.0, 185.0),
            ("depot_quay", date(2025, 5, 31), 70.0, 0.0, 0.0),
        ],
    )


def test_injected_anomalies_rank_first_with_expected_reasons(spark, tmp_path):
    def make_case(
        case_no: str, warehouse: str, days: int, category: str = "steel"
    ) -> dict:
        stops = {
            "eta": CUTOFF,
            warehouse: CUTOFF + timedelta(2),
            "site_dune": CUTOFF + timedelta(2 + days),
        }
        return {"case_no": case_no, "category": category, **stops}

    # Synthetic routes: patterns that are anomalous for steel are normal for chemicals.
    register = [
        *[make_case(f"S{i}", "depot_yard", 10 + i % 5) for i in range(100)],
        *[make_case(f"C{i}", "hazmat_store", 200, "chemicals") for i in range(50)],
        make_case("DETOUR", "hazmat_store", 12),
        make_case("FORGOTTEN", "depot_yard", 200),
        make_case("STRAYED", "depot_yard", 12),
    ]
    events = [
        {"case_no": "strayed", "status_location": "marine_base", "received_at": CUTOFF}
    ]
    scores = route_anomaly_scores(
        spark, datasets.write(tmp_path, case_register=register, case_events=events)
    )
    assert scores.count() == len(register)
    assert_rows(
        scores.filter("rank_no <= 3").select("sku", "main_reason"),
        [
            ("DETOUR", "RARE_ROUTE"),
            ("FORGOTTEN", "UNUSUAL_WAIT"),
            ("STRAYED", "UNLISTED_STOPS"),
        ],
    )


def test_detects_route_anomaly_in_single_case_category(spark, tmp_path):
    normal = {"eta": CUTOFF, "depot_yard": CUTOFF, "site_dune": CUTOFF + timedelta(10)}
    anomalous = {"eta": CUTOFF, "hazmat_store": CUTOFF + timedelta(90)}
    register = [
        *[{"case_no": f"S{i}", "category": "steel", **normal} for i in range(100)],
        {
            "case_no": "ODD-STEEL",
            "category": "steel",
            **normal,
            "site_dune": CUTOFF + timedelta(200),
        },
        {"case_no": "ODD-ALONE", "category": "glass", **anomalous},
        {"case_no": "USUAL-ALONE", "category": "timber", **normal},
    ]
    scores = route_anomaly_scores(
        spark, datasets.write(tmp_path / "many", case_register=register)
    )
    assert_rows(
        scores.filter("score > 1").select("rank_no", "sku"),
        [(1, "ODD-ALONE"), (2, "ODD-STEEL")],
    )
    single_case_scores = route_anomaly_scores(
        spark, datasets.write(tmp_path / "one", case_register=register[:1])
    )
    assert_rows(single_case_scores.select("score", "main_reason"), [(0.0, None)])


def test_placement_minimises_cost_for_each_small_storage_class(spark):
    rng = Random(8)
    classes = [((200.0, 0.0), [120.0, 120.0, 60.0, 60.0, 20.0])] + [
        (
            (rng.uniform(20, 150), rng.uniform(20, 300)),
            [rng.randrange(50, 600) / 10 for _ in range(9)],
        )
        for _ in range(15)
    ]
    make_row = Row(
        *"loc kind loc_pos priority capacity_sqm area_rate billing_rate surcharge storage_class".split()
    )
    network = Network(
        Location.from_row(
            make_row(
                f"{i}/{rank}",
                "warehouse",
                i,
                1,
                capacity,
                10 + 5.0 * rank,
                None,
                1,
                str(i),
            )
        )
        for i, (capacities, _) in enumerate(classes)
        for rank, capacity in enumerate(capacities)
    )
    rows = [
        (f"{i}-{j}", area, f"{i}/{rng.randrange(2)}")
        for i, (_, areas) in enumerate(classes)
        for j, area in enumerate(areas)
    ]
    plan = plan_placement(
        spark.createDataFrame(rows, "sku string, area_sqm double, current_loc string"),
        network,
    )
    summary = {
        int(row.storage_class): row for row in summarise_plan(plan, network).collect()
    }
    for i, ((cheap_capacity, expensive_capacity), areas) in enumerate(classes):
        subset_sums = map(sum, product(*[(0, area) for area in areas]))
        max_cheap_area = max(total for total in subset_sums if total <= cheap_capacity)
        assert summary[i].planned_charge == pytest.approx(
            15 * sum(areas) - 5 * max_cheap_area
        )
        assert summary[i].gap_to_bound == pytest.approx(
            5 * (cheap_capacity - max_cheap_area), abs=1e-5
        )
        assert (
            sum(areas) - max_cheap_area - summary[i].overflow_sqm
            <= expensive_capacity + 1e-6
        )
    assert_rows(
        plan.filter("storage_class = '0' AND action = 'NO_ROOM'").select("area_sqm"),
        [(120.0,), (60.0,)],
    )


def test_each_route_gets_one_score_on_edge_case_data(crowded, awkward_dir):
    visits = run_sql_file(awkward_dir, "master_cases").join(
        run_sql_file(awkward_dir, "case_visits"), "row_id"
    )
    scores = route_anomaly_scores(crowded, awkward_dir).filter(
        "score BETWEEN 0 AND 1000"
    )
    assert_rows(scores.select("sku"), visits.select("sku").distinct().fetchall())


def test_placement_cost_matches_brute_force_optimum(spark, empty_dir):
    network = Tables(spark, empty_dir).network
    outdoor = [
        warehouse
        for warehouse in network.warehouses
        if warehouse.storage_class == "Outdoor"
    ]
    rng = Random(5)
    areas = [60.0, 50.0, 30.0, 20.0, 20.0, 10.0, 10.0, 10.0]
    rows = [(f"K{i}", area, rng.choice(outdoor).name) for i, area in enumerate(areas)]

    def get_cost(assignment: tuple) -> float:
        used_sqm = Counter()
        for warehouse, area in zip(assignment, areas, strict=True):
            used_sqm[warehouse] += area
        is_feasible = all(
            area <= warehouse.capacity_sqm for warehouse, area in used_sqm.items()
        )
        return (
            sum(area * warehouse.area_rate for warehouse, area in used_sqm.items())
            if is_feasible
            else float("inf")
        )

    plan = plan_placement(
        spark.createDataFrame(rows, "sku string, area_sqm double, current_loc string"),
        network,
    )
    assert sum(row.planned_charge for row in plan.collect()) == min(
        map(get_cost, product(outdoor, repeat=len(areas)))
    )


def test_placement_respects_capacity_and_storage_class(spark, awkward_dir):
    warehouses = {
        warehouse.name: warehouse
        for warehouse in Tables(spark, awkward_dir).network.warehouses
    }
    plan = storage_cost_plan(spark, awkward_dir).collect()
    free_sqm = {name: warehouse.capacity_sqm for name, warehouse in warehouses.items()}
    for row in plan:
        if row.planned_loc:
            assert warehouses[row.planned_loc].storage_class == row.storage_class
            free_sqm[row.planned_loc] -= row.area_sqm
    assert min(free_sqm.values()) > -1e-6
    for row in plan:
        rate = (
            warehouses[row.planned_loc].area_rate if row.planned_loc else float("inf")
        )
        cheaper = [
            w
            for w in warehouses.values()
            if w.storage_class == row.storage_class and w.area_rate < rate
        ]
        assert all(free_sqm[warehouse.name] < row.area_sqm for warehouse in cheaper)
    assert len({row.sku for row in plan}) == len(plan)
    assert {row.action for row in plan} == {"STAY", "MOVE", "NO_ROOM"}


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_placement_finds_optimal_swaps_among_many_cases(session, request):
    make_row = Row(
        *"loc kind loc_pos priority capacity_sqm area_rate billing_rate surcharge storage_class".split()
    )
    network = Network(
        Location.from_row(
            make_row(name, "warehouse", 1, 1, capacity, rate, None, 1, "Indoor")
        )
        for name, capacity, rate in [("cheap", 405.0, 10.0), ("dear", 9000.0, 15.0)]
    )
    rows = [(f"P{i}", 10.0, "cheap") for i in range(40)]
    rows += [
        (f"W{i}", area, "dear")
        for i, area in enumerate([20.0] * 400 + [12.0, 12.0, 11.0])
    ]
    cases = request.getfixturevalue(session).createDataFrame(
        rows, "sku string, area_sqm double, current_loc string"
    )
    plan = plan_placement(cases, network).collect()
    assert sorted(row.sku for row in plan) == sorted(sku for sku, *_ in rows)
    assert sum(row.area_sqm for row in plan if row.planned_loc == "cheap") == 405
