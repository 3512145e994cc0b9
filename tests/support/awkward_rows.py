"""Synthetic test tables with deliberately dirty data.

Values are sampled from short lists, so ties, duplicates, missing values and boundary cases are common.
The data is skewed: one hot key accounts for about a third of each table.
"""

import math
from datetime import datetime, timedelta
from random import Random

from tests.support.datasets import LOCATIONS

NBSP = "\N{NO-BREAK SPACE}"
HOT_CASE = "LOOSE-GOODS"
HOT_CODE = "PROJ-LOT0001-AX-0001"

_NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
_VENDORS = ["Axminter", "Axminter", "Borrow & Co", "axminter", "Bo", "a/b=c"]
_STATUSES = [
    *LOCATIONS,
    None,
    "",
    "Pre Arrival",
    "PRE ARRIVAL (hold)",
    " depot_yard",
    "Site_Dune",
    "Unknown",
]
_DAYS = [
    datetime(2022, 12, 31),
    datetime(2023, 2, 1),
    datetime(2024, 2, 29),
    datetime(2024, 12, 31),
    datetime(2025, 7, 1),
    datetime(2025, 7, 31),
    datetime(2025, 8, 7),
]
_TIME_OFFSETS = [timedelta(hours=hours) for hours in (0, 0, 0, 1, 23, 24, -1, -24)] + [
    timedelta(1, microseconds=1)
]
_TEXTS = [
    None,
    "",
    " ",
    'a "b", c',
    "line\nbreak",
    "cr\r\nlf\r",
    "back\\slash\\",
    '""',
    " größer 箱 ",
    "#1",
    "\\N",
]
_DATE_TEXTS = [
    *["2024-03-14", "2024-03-28", "2024-04-11"] * 3,
    *[
        "2024-03-14 00:00:00",
        " 2024-04-11 23:59:59\t",
        "14-Mar",
        "1-APR",
        "29-feb",
        "01-Apr",
    ],
    *[
        None,
        "",
        "TBC",
        "2024-02-30",
        "30-Feb",
        "2024-3-14",
        "2024-03-14 24:00:00",
        "2024-03-14T01:00:00",
        "0-Mar",
    ],
]
_SHEETS = [
    *[
        "On hand 2024-03-14",
        "On hand 2024-03-28",
        "On hand 2024-04-11",
        "On hand 2024-04-25",
    ]
    * 4,
    *[
        "Dispatch 2024-03",
        "Gate OUT",
        "SKU summary",
        "on hand extra",
        "Date trend",
        "Onhand_Summary",
    ],
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every fact table, keyed by table name."""
    rng = Random(seed)
    packing_lines = [_random_packing_line(rng) for _ in range(240)]
    empty_snapshot_row = {"sheet_name": "On hand 2024-04-18", "case_no": "nan"}
    return {
        "case_register": [_random_case(rng) for _ in range(300)],
        "case_revisions": [_random_revision(rng) for _ in range(200)],
        "stock_rows": [
            *(_random_stock_row(rng) for _ in range(600)),
            empty_snapshot_row,
        ],
        "case_events": [_random_event(rng) for _ in range(500)],
        "packing_lines": packing_lines,
        "invoice_lines": [_random_invoice_line(rng, packing_lines) for _ in range(110)],
    }


def _random_case_no(rng: Random, num_cases: int = 150) -> str | None:
    if rng.random() < 0.3:
        return HOT_CASE
    number = rng.randrange(num_cases)
    case_no = f"AB{4100 + number % 7}{number}-1" if number % 3 else f"0030{number}"
    variants = [
        case_no.lower(),
        f" {case_no}{NBSP}",
        case_no.replace("-", "\N{EN DASH}"),
        f"00\t{case_no}",
    ]
    malformed = rng.choice([None, "", f" {NBSP}", "nan", " NaN", "n an", "000", "00-1"])
    return rng.choice([*[case_no] * 6, *variants, malformed])


def _random_shipment_code(rng: Random) -> str:
    if rng.random() < 0.3:
        return HOT_CODE
    number = rng.randrange(2, 30)
    vendor_code = ["AX", "BOR", "AX", "BOR", "ZZ"][number % 5]
    return (
        f"PROJ-LOT0001-{vendor_code}-{number:04}{rng.choice(['', '', '', '-1', '-2'])}"
    )


def _random_code_variant(rng: Random, code: str) -> str | None:
    variants = [
        code.lower(),
        f" {code} ",
        code.replace("-", "--", 1),
        code.replace("-", "- -", 1),
        f"{code}#",
    ]
    malformed = rng.choice(
        [
            None,
            "",
            " ",
            code[:12],
            f"-{code}",
            f"{code}-",
            code[:-1],
            code.replace("00", "O0"),
        ]
    )
    return rng.choice([*[code] * 10, *variants, malformed, malformed])


def _random_measurement(rng: Random, *typical_values: float) -> float | None:
    return rng.choice(
        [
            *typical_values * 4,
            0.0,
            -typical_values[0],
            typical_values[-1] * 1000,
            rng.choice(_NULL_AND_NON_FINITE),
        ]
    )


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(_DAYS) + rng.choice(_TIME_OFFSETS)


def _random_case(rng: Random) -> dict:
    base_date = rng.choice(_DAYS)
    visited = rng.sample(LOCATIONS + LOCATIONS[:3], rng.choice([0, 1, 2, 3, 4, 7]))
    return {
        "case_no": _random_case_no(rng),
        "shipment_code": _random_code_variant(rng, _random_shipment_code(rng)),
        "vendor": rng.choice(_VENDORS),
        "source_file": rng.choice(["cases.xlsx", "DEPOT list.xlsx"]),
        "category": rng.choice(["spares", "steel", None]),
        "description": rng.choice(_TEXTS),
        "pkg": rng.choice([1, 1, 2, 12, 0, -1, None]),
        "gw": _random_measurement(rng, 499.99, 500.0, 1000.0, 0.1 + 0.2, 5000.0),
        "cbm": _random_measurement(rng, 0.5, 2.5, 5.0, 15.0, 30.0),
        "sqm": _random_measurement(rng, 1.1, 8.5),
        "area": _random_measurement(rng, 2.25),
        "etd": rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
        "eta": rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
        **{
            loc: rng.choice(
                [base_date + rng.choice(_TIME_OFFSETS), _random_timestamp(rng)]
            )
            for loc in visited
        },
        "status_location": rng.choice([*_STATUSES, *visited * 3]),
        "total_handling": rng.choice([None, 0, 4]),
    }


def _random_revision(rng: Random) -> dict:
    return {
        "batch_no": rng.choice([1, 2, 10]),
        "revised_at": rng.choice([None, *_DAYS[-3:]]),
        "case_no": _random_case_no(rng, 170),
        "shipment_code": rng.choice([HOT_CODE, HOT_CODE.lower(), f" {HOT_CODE}", None]),
        "pkg": rng.choice([1, 1, 1, None]),
        "gw": rng.choice([500.0, *_NULL_AND_NON_FINITE]),
        "status_location": rng.choice([None, "Unknown", "depot_yard"]),
    }


def _random_stock_row(rng: Random) -> dict:
    return {
        "sheet_name": rng.choice(_SHEETS),
        "case_no": _random_case_no(rng, 170),
        "loc": rng.choice([*LOCATIONS[:5], "Depot_Yard ", "", " ", None]),
        "date_text": rng.choice(_DATE_TEXTS),
        "qty": rng.choice([1, 2, 3, 0, -5, None]),
        "status": rng.choice([None, "IN", "OUT", "OUT to site", "out"]),
    }


def _random_event(rng: Random) -> dict:
    ts = datetime(2025, 6, 2) + timedelta(
        hours=rng.choice([0, 1, 24, 25, 48, 719, 720, 721, 744, 1500])
    )
    delay = timedelta(hours=rng.choice([0, 0, 1, 100, 168, 169, 900, -1200]))
    return {
        "case_no": _random_case_no(rng, 60),
        "status_location": rng.choice(
            [*LOCATIONS[3:5], "DEPOT_YARD ", "Port", "Unknown", None]
        ),
        "stage": rng.choice([0, 0, 1, 2, 3, 4, 4, -1, 9, None]),
        "ts": rng.choice([*[ts] * 12, None]),
        "received_at": ts + delay,
    }


def _random_packing_line(rng: Random) -> dict:
    pkg = rng.choice([1, 1, 1, 1, 1, 2, 3, 0, -1, None])
    gw, cbm = rng.choice(
        [
            (100.1, 0.7),
            (100.1, 0.7),
            (rng.randrange(9000) / 10, rng.randrange(400) / 100),
        ]
    )
    return {
        "shipment_code": _random_code_variant(rng, _random_shipment_code(rng)),
        "vendor_code": rng.choice([*[None] * 12, "nan", " None", "", " ax ", "BOR"]),
        "case_no": _random_case_no(rng),
        "pkg": pkg,
        "gw": rng.choice(
            [*[gw * max(pkg or 1, 1)] * 15, rng.choice(_NULL_AND_NON_FINITE)]
        ),
        "cbm": rng.choice([*[cbm * max(pkg or 1, 1)] * 15, 0.0, None]),
        "received_at": rng.choice([None, *_DAYS[3:5]]),
        "loc": rng.choice(
            [
                None,
                "quay",
                "DEPOT_YARD / bay 7",
                "site_dune via depot_indoor",
                "courier_store",
            ]
        ),
    }


def _random_invoice_line(rng: Random, packing_lines: list[dict]) -> dict:
    code = _random_shipment_code(rng)
    shipment_lines = [
        line
        for line in packing_lines
        if line["shipment_code"] == code and (line["pkg"] or 0) > 0
    ]
    billed_lines = rng.sample(
        shipment_lines, min(len(shipment_lines), rng.choice([1, 2, 3, 6]))
    )
    shorthand_codes = [
        f"{code}, {rng.randrange(30)}",
        f"{code},,{rng.randrange(30):04}-2, x",
        "4101,02, 3,103",
        ",",
    ]
    return {
        "rev_no": rng.choice([None, 2, 9, 10]),
        "shipment_code": rng.choice(
            [
                _random_code_variant(rng, code),
                f"{code[:20]}-{rng.randrange(99)}",
                rng.choice(shorthand_codes),
            ]
        ),
        "pkgs": rng.choice(
            [*[sum(line["pkg"] for line in billed_lines)] * 9, None, -1, 25]
        ),
        "weight_kg": sum(line["gw"] or 0 for line in billed_lines)
        + rng.choice([0, 0, 0, 0.1, -0.1, 0.11, 0.2, 40]),
        "cbm": sum(line["cbm"] or 0 for line in billed_lines)
        + rng.choice([0, 0, 0, 0.1, 0.3]),
        "operation_date": rng.choice([None, *_DAYS[3:6]]),
        "warehouse": rng.choice([None, "depot_indoor", "depot_yard"]),
    }
