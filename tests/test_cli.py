"""Tests for the CLI, which reuses the SparkSession started by the test suite."""

from datetime import date, datetime

import pytest

from quaybook.catalog import discover_commands
from quaybook.cli import EXIT_CHECK_FAILED, EXIT_ERROR, EXIT_OK, main
from tests.support import datasets

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_commands()) <= set(capsys.readouterr().out.split())


def test_query_applies_options_then_writes_and_shows_result(tiny_dir, tmp_path, capsys):
    options = [
        "--closing-date",
        "2024-01-31",
        "--out-dir",
        str(tmp_path),
        "--show",
        "2",
    ]
    assert main(["daily_occupancy_billing", tiny_dir, *options]) == EXIT_OK
    assert max(
        row["day"] for row in datasets.published(tmp_path / "daily_occupancy_billing")
    ) == date(2024, 1, 31)
    assert "cumulative_charge" in capsys.readouterr().out


def test_job_requires_out_dir(tiny_dir, capsys):
    with pytest.raises(SystemExit):
        main(["master_build", tiny_dir])
    assert "--out-dir" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("copies", "status", "verdict"),
    [(1, EXIT_OK, "PASS, 4"), (2, EXIT_CHECK_FAILED, "FAIL, 3")],
)
def test_kpi_gate_result_sets_exit_code(tmp_path, caplog, copies, status, verdict):
    routes = [
        dict.fromkeys(datasets.LOCATIONS[:num_stops], datetime(2024, 1, 1))
        for num_stops in range(4)
    ]
    register_rows = [
        {"case_no": f"A{idx}", "pkg": 1, "status_location": "site_dune", **route}
        for idx, route in enumerate([*routes, {"status_location": "Pre Arrival"}])
    ]
    data_dir = datasets.write(tmp_path / "in", case_register=register_rows * copies)
    assert main(["kpi_gate", data_dir, "--out-dir", str(tmp_path / "out")]) == status
    assert f"overall: {verdict} of 4" in caplog.text


def test_missing_input_is_reported_without_traceback(tmp_path, capsys):
    assert (
        main(["kpi_gate", str(tmp_path), "--out-dir", str(tmp_path / "out")])
        == EXIT_ERROR
    )
    assert "error: missing input" in capsys.readouterr().err
