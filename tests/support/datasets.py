"""Helpers for writing small test datasets and reading Parquet tables. All data is synthetic."""

from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quaybook.sources.schemas import SCHEMAS, register_schema

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# The null and zero location settings and the duplicate route are intentional.
SETTINGS_TABLES = {
    "dim_location": [
        ("hazmat_store", "warehouse", 1, 4, 20.0, 20.0, 22.0, 1.15, "Dangerous"),
        ("depot_central", "warehouse", 2, 1, 120.0, 25.5, 25.0, 1.0, "Indoor"),
        ("depot_indoor", "warehouse", 3, 2, 85.0, 28.0, 30.0, 1.0, "Indoor"),
        ("depot_quay", "warehouse", 4, 6, 0.0, 22.0, 35.0, 1.0, "Outdoor"),
        ("depot_yard", "warehouse", 5, 3, 150.0, 18.5, 20.0, 1.0, "Outdoor"),
        ("carrier_shed", "warehouse", 6, 6, 10.0, 24.0, 28.0, 1.0, "Indoor"),
        ("marine_base", "warehouse", 7, 7, 100.0, 15.0, 40.0, 1.0, "Outdoor"),
        ("courier_store", "warehouse", 8, 8, None, None, None, 1.1, None),
        ("site_alder", "site", 9, 9, None, None, None, 1.0, "Site"),
        ("site_birch", "site", 10, 10, None, None, None, 1.0, "Site"),
        ("site_cedar", "site", 11, 11, None, None, None, 1.0, "Site"),
        ("site_dune", "site", 12, 12, None, None, None, 1.0, "Site"),
    ],
    "transfer_routes": [
        ("depot_indoor", "depot_central"),
        ("depot_indoor", "depot_central"),
        ("depot_indoor", "depot_yard"),
        ("hazmat_store", "depot_central"),
        ("hazmat_store", "depot_indoor"),
        ("marine_base", "depot_yard"),
        ("closed_store", "depot_yard"),
    ],
    "vendor_codes": [
        ("AX", "Axminter", "PRIMARY_VENDOR"),
        ("AXM", "Axminter", "EXTENDED_VENDOR"),
        ("BOR", "Borrow & Co", "EXTENDED_VENDOR"),
    ],
    "tolerance_profiles": [
        (1, "AX", "depot_indoor", 5.0, 0.5),
        (2, "BOR", "*", 0.25, 0.05),
        (3, "*", "depot_yard", 9.0, 9.0),
        (4, "*", "*", 0.1, 0.1),
    ],
    "flow_steps": [
        (11, 1, "PORT_ARRIVAL", "Port", 0, False, False),
        (12, 1, "SITE_DELIVERY", None, 1, True, True),
        (21, 2, "WH_INBOUND", "Warehouse", 0, True, False),
        (22, 2, "WH_INBOUND", "Warehouse", 3, True, False),
        (23, 2, "WH_OUTBOUND", "Warehouse", 14, False, True),
        (31, 3, "WH_OUTBOUND", "marine_base", 45, False, True),
    ],
}
LOCATIONS = [row[0] for row in SETTINGS_TABLES["dim_location"]]
SITES = [row[0] for row in SETTINGS_TABLES["dim_location"] if row[1] == "site"]

_DEFAULTS = {"vendor": "Axminter", "source_file": "cases.xlsx", "batch_no": 1}


def write(data_dir: Path, **tables: Sequence[Mapping | tuple] | None) -> str:
    """Write a test dataset. Unspecified tables default to SETTINGS_TABLES or are empty; pass None to skip a table."""
    for name in SCHEMAS:
        rows = tables.get(name, SETTINGS_TABLES.get(name, []))
        if rows is not None:
            write_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_file(path: Path, table: str, rows: Sequence[Mapping | tuple]) -> None:
    """Write one table to Parquet. Mapping rows may omit columns; their ID defaults to the 1-based row number."""
    schema_ddl = (
        register_schema(LOCATIONS) if table == "case_register" else SCHEMAS[table]
    )
    columns = [column.replace("`", "").split() for column in schema_ddl.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        (
            dict(zip(schema.names, row, strict=True))
            if isinstance(row, tuple)
            else {schema.names[0]: row_number, **_DEFAULTS, **row}
        )
        for row_number, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def read(data_dir: str, table: str) -> list[dict]:
    """Read the rows of an input table."""
    return published(Path(data_dir, f"{table}.parquet"))


def published(path: Path) -> list[dict]:
    """Read the rows of a Parquet table in file order."""
    return pq.read_table(path).to_pylist()
