"""Parse raw worksheet cells into typed tables, resolving headers per file."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaybook.functions import as_column, bind_once
from quaybook.functions.dates import parse_timestamp
from quaybook.functions.numbers import parse_number, parse_whole_number
from quaybook.functions.text import empty_to_null, is_not_blank, normalise_header, trim
from quaybook.network import Network
from quaybook.operators.reshape import union_all
from quaybook.operators.scale.hot_keys import find_hot_keys, salted_join
from quaybook.operators.stock import MANUAL_SHEET

HEADER_ROW = 1
PROVENANCE_COLUMNS = ("sheet_row_id", "file_name", "vendor", "row_no")


class Field(NamedTuple):
    """An output column with its accepted headers, in priority order, and its parser."""

    name: str
    headers: tuple[str, ...]
    parse: Callable[[Column], Column] = as_column


CASE_FIELDS = (
    Field("case_no", ("case_no.", "sku", "caseno", "case_no")),
    Field("shipment_code", ("shipment_code", "code")),
    Field("pkg", ("pkg",), parse_whole_number),
    Field("gw", ("g.w(kgs)",), parse_number),
    Field("cbm", ("cbm",), parse_number),
    Field("sqm", ("sqm",), parse_number),
    Field("area", ("area", "size_sqm", "m2"), parse_number),
    Field("eta", ("eta/ata",), parse_timestamp),
    Field("status_location", ("status_location",)),
)

# Additional columns for the case register.
REGISTER_FIELDS = (
    *[Field(name, (name,)) for name in ("category", "description")],
    Field("etd", ("etd/atd", "etd"), parse_timestamp),
    *[
        Field(name, (name,), parse_whole_number)
        for name in ("wh_handling", "site_handling", "total_handling")
    ],
)

# Parsers by data type for invoices and packing lists, whose headers match their tables' column names.
_PARSERS = {
    "string": as_column,
    "int": parse_whole_number,
    "double": parse_number,
    "timestamp": parse_timestamp,
}

# The manually maintained stock sheet is parsed by header, all others by position (columns B, D and H).
# Quantity is resolved by header on every sheet.
QUANTITY_FIELD = Field("qty", ("qty", "quantity", "stock_qty"), parse_whole_number)
MANUAL_SHEET_FIELDS = (
    Field("case_no", ("sku",)),
    Field("loc", ("last_location",)),
    Field("date_text", ("last_seen",)),
    Field("status", ("status",)),
    QUANTITY_FIELD,
)
STOCK_CELL_POSITIONS = {"case_no": 1, "loc": 3, "date_text": 7}


def parse_cases(
    sheet_rows: DataFrame, network: Network, fields: Sequence[Field] = CASE_FIELDS
) -> DataFrame:
    """Parse each non-empty vendor sheet row into a typed case record. Unparseable cells become null."""
    arrival_fields = [
        Field(name, (name,), parse_timestamp) for name in network.location_names
    ]
    return _extract_fields_by_header(
        sheet_rows, [*fields, *arrival_fields], keep=PROVENANCE_COLUMNS
    )


def register_rows(sheet_rows: DataFrame, network: Network) -> DataFrame:
    """Parse vendor sheets into case register rows."""
    parsed = parse_cases(sheet_rows, network, [*CASE_FIELDS, *REGISTER_FIELDS])
    return parsed.withColumnsRenamed(
        {"sheet_row_id": "row_id", "file_name": "source_file"}
    ).drop("row_no")


def parse_lines(sheet_rows: DataFrame, schema: StructType) -> DataFrame:
    """Parse sheet rows into `schema`, whose first column holds the load-order row ID."""
    id_column, *columns = schema
    fields = [
        Field(column.name, (column.name,), _PARSERS[column.dataType.simpleString()])
        for column in columns
    ]
    return _extract_fields_by_header(
        sheet_rows, fields, keep=["sheet_row_id"]
    ).withColumnRenamed("sheet_row_id", id_column.name)


def missing_locations(sheet_rows: DataFrame, network: Network) -> DataFrame:
    """List the location columns missing from each file. Its cases are treated as never visiting those locations."""
    headers = F.coalesce(F.array_compact("headers"), F.array())
    missing = F.filter(
        F.lit(network.location_names),
        lambda name: ~F.array_contains(headers, normalise_header(name)),
    )
    return _get_file_headers(sheet_rows).select(
        "file_name", missing.alias("missing_locations")
    )


def stock_rows(sheet_rows: DataFrame) -> DataFrame:
    """Parse each non-empty stock sheet row into a stock record. The sheet name is derived from the file name."""
    sheets = sheet_rows.withColumn(
        "sheet_name", F.regexp_extract("file_name", r"([^/]*)\.\w+\z", 1)
    )
    keep = ["sheet_row_id", "sheet_name"]
    is_manual_sheet = F.col("sheet_name") == MANUAL_SHEET
    by_position = _extract_fields_by_header(
        sheets.filter(~is_manual_sheet), [QUANTITY_FIELD], [*keep, "cells"]
    ).select(
        *keep,
        "qty",
        *[
            F.get("cells", index).alias(name)
            for name, index in STOCK_CELL_POSITIONS.items()
        ]
    )
    by_headers = _extract_fields_by_header(
        sheets.filter(is_manual_sheet), MANUAL_SHEET_FIELDS, keep
    )
    return union_all(by_position, by_headers).withColumnRenamed(
        "sheet_row_id", "stock_row_id"
    )


def _is_data_row() -> Column:
    return (F.col("row_no") > HEADER_ROW) & is_not_blank(F.concat_ws("", "cells"))


def _extract_fields_by_header(
    sheet_rows: DataFrame, fields: Sequence[Field], keep: Sequence[str]
) -> DataFrame:
    """Extract and parse `fields`. Headers are resolved once per file, so data rows only need index lookups."""
    positions = F.transform(
        F.lit([list(field.headers) for field in fields]), _header_index
    ).alias("positions")
    layouts = _get_file_headers(
        sheet_rows.filter(F.col("row_no") == HEADER_ROW)
    ).select("file_name", positions)
    data_rows = sheet_rows.filter(_is_data_row())
    hot_files = find_hot_keys(sheet_rows, "file_name")
    joined = salted_join(
        data_rows,
        layouts,
        "file_name",
        "left",
        hot_keys=hot_files,
        spread_by="sheet_row_id",
    )
    extracted = joined.withColumn(
        "texts",
        F.transform("positions", lambda i: empty_to_null(trim(F.get("cells", i)))),
    )
    values = [
        bind_once(F.get("texts", index), field.parse).alias(field.name)
        for index, field in enumerate(fields)
    ]
    return extracted.select(*keep, *values)


def _get_file_headers(sheet_rows: DataFrame) -> DataFrame:
    """Return each file's normalised headers, using the first header row loaded if there are duplicates."""
    header_row_id = F.when(F.col("row_no") == HEADER_ROW, F.col("sheet_row_id"))
    header_rows = sheet_rows.groupBy("file_name").agg(
        F.min_by("cells", header_row_id).alias("cells")
    )
    return header_rows.select(
        "file_name", F.transform("cells", normalise_header).alias("headers")
    )


def _header_index(names: Column) -> Column:
    """Return the zero-based index in `headers` of the first of `names` that matches, or null if none does."""
    positions = F.transform(
        names, lambda name: F.array_position("headers", normalise_header(name))
    )
    return (F.get(F.array_remove(positions, 0), 0) - 1).cast("int")
