"""Input table schemas. A declared column that is missing from a file is read as null."""

from collections.abc import Iterable

from quaybook.functions import quote_identifier


def register_schema(location_names: Iterable[str] = ()) -> str:
    """Return the case register's DDL schema, with one arrival timestamp column per location."""
    arrival_columns = "".join(
        f"{quote_identifier(name)} timestamp, " for name in location_names
    )
    return (
        "row_id bigint, case_no string, shipment_code string, vendor string, source_file string, "
        "category string, description string, pkg int, gw double, cbm double, sqm double, area double, "
        f"etd timestamp, eta timestamp, {arrival_columns}"
        "status_location string, wh_handling int, site_handling int, total_handling int"
    )


SCHEMAS = {
    "case_register": register_schema(),
    "case_revisions": (
        "revision_id bigint, batch_no int, revised_at timestamp, case_no string, shipment_code string, "
        "vendor string, pkg int, gw double, cbm double, sqm double, status_location string"
    ),
    "vendor_sheet_rows": (
        "sheet_row_id bigint, file_name string, vendor string, row_no int, cells array<string>"
    ),
    "stock_rows": (
        "stock_row_id bigint, sheet_name string, case_no string, loc string, bay string, "
        "date_text string, qty int, status string, remark string"
    ),
    "case_events": (
        "event_id bigint, case_no string, status_location string, stage int, ts timestamp, "
        "received_at timestamp"
    ),
    "packing_lines": (
        "packing_id bigint, shipment_code string, vendor_code string, case_no string, pkg int, "
        "gw double, cbm double, received_at timestamp, loc string"
    ),
    "invoice_lines": (
        "line_id bigint, rev_no int, shipment_code string, pkgs int, weight_kg double, cbm double, "
        "operation_date timestamp, warehouse string, remark string"
    ),
    "dim_location": (
        "loc string, kind string, loc_pos int, priority int, capacity_sqm double, area_rate double, "
        "billing_rate double, surcharge double, storage_class string"
    ),
    "transfer_routes": "from_loc string, to_loc string",
    "vendor_codes": "vendor_code string, vendor string, tier string",
    "tolerance_profiles": (
        "profile_id bigint, vendor_code string, warehouse string, gw_tol double, cbm_tol double"
    ),
    "flow_steps": (
        "step_id bigint, flow_code int, event_type string, event_loc string, day_offset int, "
        "is_inbound boolean, is_outbound boolean"
    ),
}
