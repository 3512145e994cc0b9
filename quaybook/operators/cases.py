"""Row-level transformations that derive a case's flow code, size and visits from the register.

All arrivals of a case are stored in the same row, so nothing here requires a shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions import ColumnOrName, prevent_inlining, greatest_of, least_of
from quaybook.functions.text import contains_ignoring_case, map_lookup
from quaybook.network import PRE_ARRIVAL, UNKNOWN, Location, Network
from quaybook.operators.reshape import record

FLOW_DESCRIPTIONS = {
    0: "Pre Arrival",
    1: "Port → Site",
    2: "Port → WH → Site",
    3: "Port → WH → Base → Site",
    4: "Port → WH → WH → Base → Site",
}
PRE_ARRIVAL_FLOW = 0
DIRECT_FLOW = 1

ESTIMATED_SQM_PER_PACKAGE = 1.5


def packages() -> Column:
    """Return the case's package count, defaulting to 1 when null or zero."""
    return F.coalesce(F.nullif("pkg", F.lit(0)), F.lit(1)).alias("packages")


def is_pre_arrival(status: ColumnOrName = "status_location") -> Column:
    """Check whether the status contains "Pre Arrival" (not yet at the port), case-insensitively."""
    return contains_ignoring_case(status, PRE_ARRIVAL)


def final_location() -> Column:
    """Return the manually recorded `status_location`, or `UNKNOWN` if it is null."""
    return F.coalesce("status_location", F.lit(UNKNOWN)).alias("final_location")


def flow_code(network: Network) -> Column:
    """Return 0 for pre-arrival cases, otherwise 1 plus the number of warehouses visited, capped at 4."""
    visit_flags = [
        warehouse.arrival.isNotNull().cast("int") for warehouse in network.warehouses
    ]
    route_code = F.least(
        sum(visit_flags, F.lit(DIRECT_FLOW)), F.lit(max(FLOW_DESCRIPTIONS))
    )
    return (
        F.when(is_pre_arrival(), PRE_ARRIVAL_FLOW)
        .otherwise(route_code)
        .alias("flow_code")
    )


def flow_description() -> Column:
    """Map the `flow_code` column to its description."""
    return map_lookup("flow_code", FLOW_DESCRIPTIONS).alias("flow_desc")


def distinct_flow_codes() -> Column:
    """Count distinct `flow_code` values with a bitset aggregate, avoiding the shuffle of a distinct count."""
    return F.expr("coalesce(bit_count(bit_or(shiftleft(1, flow_code))), 0L)")


def floor_area() -> Column:
    """Return the measured floor area, falling back to an estimate from the package count."""
    return F.coalesce(_measured_area(), packages() * ESTIMATED_SQM_PER_PACKAGE).alias(
        "area_sqm"
    )


def area_source() -> Column:
    """Return 'ACTUAL' if `floor_area` is measured, otherwise 'ESTIMATED'."""
    return (
        F.when(_measured_area().isNull(), "ESTIMATED")
        .otherwise("ACTUAL")
        .alias("area_source")
    )


def _measured_area() -> Column:
    return F.when(F.col("sqm") > 0, F.col("sqm")).when(F.col("area") > 0, F.col("area"))


def first_arrival(locations: Sequence[Location]) -> Column:
    """Return the earliest arrival timestamp across the locations."""
    return least_of([location.arrival for location in locations]).cast("timestamp")


def last_arrival(locations: Sequence[Location]) -> Column:
    """Return the latest arrival timestamp across the locations."""
    return greatest_of([location.arrival for location in locations]).cast("timestamp")


def stops(
    locations: Sequence[Location],
    after: Column | None = None,
    until: Column | None = None,
) -> list[Column]:
    """Return a struct (`at`, `rank`, `loc`) per location, null unless it was visited in the given time range.

    The structs sort by timestamp, with ties broken by the order of `locations`.
    """

    def build_stop(rank: int, location: Location) -> Column:
        is_visited = (
            location.arrival.isNotNull() if after is None else location.arrival > after
        )
        if until is not None:
            is_visited &= location.arrival <= until
        return F.when(
            is_visited,
            record(at=location.arrival, rank=F.lit(rank), loc=F.lit(location.name)),
        )

    null_stop = F.lit(None).cast("struct<at: timestamp, rank: int, loc: string>")
    return [build_stop(rank, location) for rank, location in enumerate(locations)] or [
        null_stop
    ]


def sort_locations_by_priority(network: Network) -> list[Location]:
    """Sort locations so that, on tied timestamps, the one with the highest priority is the final stop."""
    return sorted(
        network.locations,
        key=lambda location: (location.priority, location.position),
        reverse=True,
    )


def arrivals(
    register_df: DataFrame, locations: Sequence[Location], *keep_cols: ColumnOrName
) -> DataFrame:
    """Unpivot to one row per visit with `loc` and `arrived_at`. Cheaper than `visits` when order is not needed."""
    arrival_cols = [location.arrival for location in locations] or [
        F.lit(None).cast("timestamp").alias("none")
    ]
    return register_df.unpivot(
        list(keep_cols), arrival_cols, "loc", "arrived_at"
    ).filter(F.col("arrived_at").isNotNull())


def visits(
    register_df: DataFrame, locations: Sequence[Location], *keep_cols: ColumnOrName
) -> DataFrame:
    """Return one row per visit, numbered chronologically with ties broken by the order of `locations`.

    Adds `visit_no`, `loc`, `arrived_at`, `left_at` (the next arrival), and `previous_loc` and
    `previous_at` for the preceding visit.
    """
    journeys_df = register_df.select(
        *keep_cols,
        F.sort_array(F.array_compact(F.array(*stops(locations)))).alias("_stops"),
    )
    exploded_df = journeys_df.select(
        "*", F.posexplode_outer("_stops").alias("_index", "_stop")
    )
    index = F.col("_index")
    return exploded_df.filter(index.isNotNull()).select(
        *journeys_df.columns[:-1],
        (index + 1).alias("visit_no"),
        F.col("_stop.loc").alias("loc"),
        F.col("_stop.at").alias("arrived_at"),
        F.get("_stops", index + 1)["at"].alias("left_at"),
        F.get("_stops", index - 1)["loc"].alias("previous_loc"),
        F.get("_stops", index - 1)["at"].alias("previous_at"),
    )


def case_visits(register_df: DataFrame, network: Network) -> DataFrame:
    """Convert the register to long format: one numbered row per arrival, with its departure time."""
    return visits(
        register_df, network.locations, "row_id", "case_no", packages()
    ).select(
        "row_id",
        "loc",
        "case_no",
        network.kind_of("loc").alias("kind"),
        "visit_no",
        "arrived_at",
        "left_at",
        "packages",
    )


def flow_codes(register_df: DataFrame, network: Network) -> DataFrame:
    """Derive each row's flow code, final location, packages, floor area and handling count, filling nulls."""
    return register_df.select("*", flow_code(network)).select(
        "row_id",
        "flow_code",
        flow_description(),
        final_location(),
        packages(),
        floor_area(),
        area_source(),
        F.coalesce("total_handling", "pkg", F.lit(1)).alias("handling"),
    )


def enrich_register(register_df: DataFrame, network: Network) -> DataFrame:
    """Append the `flow_code` and `final_location` columns to the register."""
    return register_df.select("*", flow_code(network), final_location())


def location_as_of(
    register_df: DataFrame, network: Network, as_of: datetime, *keep_cols: ColumnOrName
) -> DataFrame:
    """Return each row's location at `as_of` (UTC), based on its arrival timestamps rather than its status."""
    until = F.lit(as_of.isoformat()).cast("timestamp")
    latest_stop_df = register_df.withColumn(
        "_stop",
        prevent_inlining(
            greatest_of(stops(sort_locations_by_priority(network), until=until))
        ),
    )
    return latest_stop_df.select(
        *keep_cols,
        F.coalesce("_stop.loc", F.lit(UNKNOWN)).alias("loc"),
        network.kind_of("_stop.loc").alias("kind"),
        F.col("_stop.at").alias("arrived_at"),
    )
