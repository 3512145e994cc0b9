"""Worksheet ingestion and CSV export of cases."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaybook.functions.text import sanitize_folder_name
from quaybook.operators import cases, sheets
from quaybook.operators.scale.ordering import number_rows
from quaybook.session import run_concurrently, use_utc
from quaybook.settings import SettingsError
from quaybook.sources.csv_files import read_csv, write_csv
from quaybook.sources.output import Output
from quaybook.sources.schemas import SCHEMAS
from quaybook.sources.sheets import read_sheets
from quaybook.sources.tables import EmptyInputError, Tables

log = logging.getLogger(__name__)

VENDOR_PARTITION_COLUMN = "of_vendor"

_MAX_LOGGED_FILES = 20
_EXPORT_OVERVIEW_COLUMNS = (
    "row_id",
    "vendor",
    "case_no",
    "shipment_code",
    "description",
    "pkg",
    "gw",
    "cbm",
    "eta",
    "flow_code",
    "final_location",
)


def import_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "case_register",
) -> DataFrame:
    """Import a directory of CSV worksheets as one input table in the data directory `out_dir`.

    `case_register` and `vendor_sheet_rows` expect one subdirectory per vendor; the register also
    requires `dim_location` in `out_dir`. For `stock_rows`, each file is named after its sheet. For
    `packing_lines` and `invoice_lines`, the headers must match the table's column names.
    """
    writer = Output(spark, out_dir, "tables")
    converters = {
        "case_register": lambda df: sheets.register_rows(
            df, Tables(spark, writer.folder).network
        ),
        "vendor_sheet_rows": lambda df: df,
        "stock_rows": sheets.stock_rows,
        "packing_lines": lambda df: sheets.parse_lines(
            df, StructType.fromDDL(SCHEMAS[table])
        ),
        "invoice_lines": lambda df: sheets.parse_lines(
            df, StructType.fromDDL(SCHEMAS[table])
        ),
    }
    if table not in converters:
        raise SettingsError(f"the table must be one of {', '.join(converters)}")
    use_utc(spark)
    # Number rows by file path and position so that ids are deterministic across runs.
    sheet_rows = number_rows(
        read_sheets(spark, data_dir), ["file_name", "row_no"], "sheet_row_id"
    )
    if sheet_rows.isEmpty():
        raise EmptyInputError(f"no CSV rows below {data_dir}")
    return writer.write(f"{table}.parquet", converters[table](sheet_rows))


def vendor_sheet_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest vendor workbooks with varying headers into one typed table.

    Writes `vendor_cases`, partitioned by vendor, and `missing_locations`, the location columns missing from
    each file. Fails if there are no workbooks, since an empty table would overwrite the last good output.
    """
    tables = Tables(spark, data_dir)
    tables.require_rows("vendor_sheet_rows")
    sheet_rows = tables.read("vendor_sheet_rows")
    writer = Output(spark, out_dir, "vendor-sheets")
    parsed_df = _with_vendor_partition(sheets.parse_cases(sheet_rows, tables.network))
    vendor_cases_df, missing_locations_df = run_concurrently(
        spark,
        partial(writer.write, "vendor_cases", parsed_df, [VENDOR_PARTITION_COLUMN]),
        partial(
            writer.write,
            "missing_locations",
            sheets.missing_locations(sheet_rows, tables.network),
        ),
    )
    incomplete_df = missing_locations_df.filter(F.size("missing_locations") > 0)
    for row in incomplete_df.orderBy("file_name").take(_MAX_LOGGED_FILES):
        log.info(
            "%s has no column for %s", row.file_name, ", ".join(row.missing_locations)
        )
    log.info(
        "%d files in all lack location columns; missing_locations lists every one",
        incomplete_df.count(),
    )
    return vendor_cases_df.drop(VENDOR_PARTITION_COLUMN)


def case_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the register with flow codes and final locations as CSV, combined and partitioned by vendor.

    Returns the main columns of the combined export, read back from the written files.
    """
    tables = Tables(spark, data_dir)
    cases_df = cases.enrich_register(tables.register, tables.network)
    return write_case_exports(cases_df, Output(spark, out_dir, "case-export")).select(
        *_EXPORT_OVERVIEW_COLUMNS
    )


def write_case_exports(cases_df: DataFrame, writer: Output) -> DataFrame:
    """Write `cases_csv` and `cases_by_vendor_csv`, then read back and return `cases_csv`."""
    run_concurrently(
        writer.spark,
        partial(write_csv, cases_df, writer.path("cases_csv")),
        partial(
            write_csv,
            _with_vendor_partition(cases_df),
            writer.path("cases_by_vendor_csv"),
            [VENDOR_PARTITION_COLUMN],
        ),
    )
    return read_csv(writer.spark, writer.path("cases_csv"), cases_df.schema)


def _with_vendor_partition(df: DataFrame) -> DataFrame:
    """Add a sanitized partition column. Not every vendor name is path-safe, so `vendor` stays in the data files."""
    return df.withColumn(VENDOR_PARTITION_COLUMN, sanitize_folder_name("vendor"))
