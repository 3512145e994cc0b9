"""Tests for worksheet ingestion and CSV export. The sheets and strings are synthetic and deliberately malformed."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from quaybook.jobs.loading import case_csv_export, import_sheets, vendor_sheet_ingest
from quaybook.plans.flows import case_visits
from quaybook.plans.invoices import invoice_exact_match
from quaybook.plans.sightings import stock_entries
from quaybook.sources.csv_files import read_csv
from quaybook.sources.schemas import register_schema
from quaybook.sources.tables import EmptyInputError, Tables
from tests.support import datasets
from tests.support.compare import assert_rows, collect_rows, run_sql_file

SHEETS = {
    ("Axminter", "aliases.xlsx"): [
        [
            "SKU",
            " Case\N{NO-BREAK SPACE} No. ",
            "PKG",
            "pkg",
            "G.W(kgs)",
            "M2",
            "Size Sqm",
            None,
            "Depot  Yard",
        ],
        [
            "passed over",
            " a1\t",
            "2.9",
            "7",
            "-12.5",
            "1",
            "2",
            "stray",
            "2024-02-29 01:02:03",
            "beyond",
        ],
        ["", None, "99999999999", "", "1,250.5", "", "12 kg", "", "2023-02-29"],
        ["short"],
        [" ", None, "\n"],
        [],
    ],
    ("a/b=c", "plain.xlsx"): [
        ["case_no", "Code", "ETA/ATA"],
        *[["B2", "P-L-AX-1", "0"]] * 20,
    ],
    ("", "no known header.xlsx"): [["remark"], ["C3"]],
    ("箱" * 300, "long vendor.xlsx"): [["sku"], ["E5"]],
    ("Bo", "headers only.xlsx"): [["case_no"]],
}


def number(text: str) -> float | None:
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def whole_number(text: str) -> int | None:
    value = number(text)
    return int(value) if value is not None and -(2**31) <= int(value) < 2**31 else None


def time(text: str) -> datetime | None:
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text)
            else None
        )
    except ValueError:
        return None


COLUMNS = [
    (str, ["case_no.", "sku", "caseno", "case_no"]),
    (str, ["shipment_code", "code"]),
    (whole_number, ["pkg"]),
    *[
        (number, aliases)
        for aliases in (["g.w(kgs)"], ["cbm"], ["sqm"], ["area", "size_sqm", "m2"])
    ],
    (time, ["eta/ata"]),
    (str, ["status_location"]),
    *[(time, [name]) for name in datasets.LOCATIONS],
]


def reference_parse_cases(sheet_rows: list[dict]) -> list[tuple]:
    headers_by_file = {
        row["file_name"]: [
            "_".join((cell or "").lower().split()) for cell in row["cells"]
        ]
        for row in sheet_rows
        if row["row_no"] == 1
    }

    def parse_cell(row: dict, parser, aliases: list[str]):
        headers = headers_by_file.get(row["file_name"], [])
        column_index = next(
            (headers.index(alias) for alias in aliases if alias in headers), None
        )
        text = (dict(enumerate(row["cells"])).get(column_index) or "").strip()
        return parser(text) if text else None

    return [
        (
            row["sheet_row_id"],
            row["file_name"],
            row["vendor"],
            row["row_no"],
            *[parse_cell(row, *spec) for spec in COLUMNS],
        )
        for row in sheet_rows
        if row["row_no"] > 1 and any((cell or "").strip() for cell in row["cells"])
    ]


def write_files(directory: Path, file_contents: dict[str, str]) -> str:
    for name, text in file_contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode("utf-8-sig"))
    return str(directory)


def test_ingest_of_generated_sheets_matches_reference_parser(spark, small_dir):
    expected = reference_parse_cases(datasets.read(small_dir, "vendor_sheet_rows"))
    assert_rows(vendor_sheet_ingest(spark, small_dir), expected)


def test_ingest_handles_malformed_sheets_and_overwrites_previous_load(
    crowded, tiny_dir, tmp_path
):
    sheet_rows = [
        {"vendor": vendor, "file_name": file_name, "row_no": row_no, "cells": cells}
        for (vendor, file_name), rows in SHEETS.items()
        for row_no, cells in enumerate(rows, start=1)
    ]
    headerless_row = {
        "file_name": "lost its headers.xlsx",
        "row_no": 2,
        "cells": ["D4"],
    }
    data_dir = datasets.write(
        tmp_path / "in", vendor_sheet_rows=[*sheet_rows, headerless_row]
    )
    out = tmp_path / "out"
    vendor_sheet_ingest(crowded, tiny_dir, out)

    loaded_df = vendor_sheet_ingest(crowded, data_dir, out)

    assert_rows(
        loaded_df, reference_parse_cases(datasets.read(data_dir, "vendor_sheet_rows"))
    )
    assert len(datasets.published(out / "vendor_cases/of_vendor=Axminter")) == 4
    missing = {
        row["file_name"]: row["missing_locations"]
        for row in datasets.published(out / "missing_locations")
    }
    assert set(datasets.LOCATIONS) - set(missing["aliases.xlsx"]) == {"depot_yard"}
    assert missing["lost its headers.xlsx"] == datasets.LOCATIONS


@pytest.mark.parametrize("job", [vendor_sheet_ingest, import_sheets])
def test_empty_input_raises_error(spark, empty_dir, job):
    with pytest.raises(EmptyInputError):
        job(spark, empty_dir)


def test_imports_vendor_files_into_register(spark, tmp_path):
    file_contents = {
        "Axminter/cases.csv": 'Description,Case No.,PKG\r\n"two\nlines, quoted",A1,2\r\n\r\n,A2\r\n',
        "Borrow & Co/cases.csv": "pkg,SKU,Depot Yard\n3,箱7,2024-03-14\n",
        "Borrow & Co/empty.csv": "",
        "Borrow & Co/notes.txt": "sku\nnot a sheet\n",
    }
    data_dir = datasets.write(tmp_path / "tables", case_register=None)
    import_sheets(spark, write_files(tmp_path / "files", file_contents), data_dir)
    assert_rows(
        Tables(spark, data_dir).register.select(
            "vendor", "case_no", "pkg", "description"
        ),
        [
            ("Axminter", "A1", 2, "two\nlines, quoted"),
            ("Axminter", "A2", None, None),
            ("Borrow & Co", "箱7", 3, None),
        ],
    )
    assert_rows(
        case_visits(spark, data_dir).select("loc", "arrived_at"),
        [("depot_yard", datetime(2024, 3, 14))],
    )


def test_imported_invoice_and_packing_files_can_be_matched(spark, tmp_path):
    csv_by_table = {
        "packing_lines": "Shipment Code,PKG,GW,CBM\nP-L-AX-1,4,100.4,2\n",
        "invoice_lines": "cbm,weight kg,pkgs,shipment code\n1,50.2,2,P-L-AX-1\n",
    }
    data_dir = datasets.write(tmp_path / "tables", **dict.fromkeys(csv_by_table))
    for table, text in csv_by_table.items():
        import_sheets(
            spark,
            write_files(tmp_path / table, {"week 1.csv": text}),
            data_dir,
            table=table,
        )
    assert_rows(
        invoice_exact_match(spark, data_dir), [("P-L-AX-1", True, [1, 2], 50.2, 1.0)]
    )


def test_imports_stock_files_as_stock_entries(spark, tmp_path):
    file_contents = {
        "On hand 2024-03-14.csv": "No,Case, QTY ,Place,,,,Date\n1,A1,3,depot_yard,,,,14-Mar\n,,,\n2,B2\n",
        "SKU summary.csv": "Status,Last_Seen,SKU,Last_Location\nOUT to site,2024-04-01,A1,depot_quay\n",
    }
    import_sheets(
        spark,
        write_files(tmp_path / "files", file_contents),
        tmp_path / "tables",
        table="stock_rows",
    )
    entries_df = stock_entries(spark, str(tmp_path / "tables"))
    assert_rows(
        entries_df.selectExpr("case_no", "direction", "string(seen_on)", "loc"),
        [
            ("A1", "IN", "2024-03-14", "depot_yard"),
            ("B2", "IN", None, ""),
            ("A1", "OUT", "2024-04-01", "depot_quay"),
        ],
    )
    assert_rows(entries_df.select("qty"), [(3,), (None,), (None,)])


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_register_round_trips_through_both_csv_exports(request, spark, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    exported_df = case_csv_export(spark, data_dir, tmp_path)
    derived_cols = ["row_id", "flow_code", "final_location"]
    assert_rows(
        exported_df.select(derived_cols),
        run_sql_file(data_dir, "case_flow_codes").select(*derived_cols).fetchall(),
    )
    register_rows = sorted(collect_rows(Tables(spark, data_dir).register))
    schema = (
        f"{register_schema(datasets.LOCATIONS)}, flow_code int, final_location string"
    )
    for name in ("cases_csv", "cases_by_vendor_csv"):
        reloaded_df = read_csv(spark, str(tmp_path / name), schema).drop(
            "flow_code", "final_location", "of_vendor"
        )
        assert sorted(collect_rows(reloaded_df)) == register_rows


def test_csv_export_preserves_arbitrary_strings(spark, tmp_path):
    chars = [
        "",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "\N{BYTE ORDER MARK}",
        "x",
    ]
    texts = [
        None,
        "null",
        "long " * 20_000,
        *sorted({a + b + c for a in chars for b in chars for c in chars}),
    ]
    register = [
        {"case_no": text, "description": text, "status_location": text}
        for text in texts
    ]
    exported_df = case_csv_export(
        spark, datasets.write(tmp_path, case_register=register)
    ).orderBy("row_id")
    expected = [(text, text, "Unknown" if text is None else text) for text in texts]
    assert (
        collect_rows(exported_df.select("case_no", "description", "final_location"))
        == expected
    )
