"""Inbound, transfer and outbound warehouse movements.

Movements are derived from the arrival times within one register row, so each result needs a single scan
and no join. Every candidate movement is a struct that is null unless it applies to the row.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions import ColumnOrName, least_of, bind_once
from quaybook.functions.dates import year_month
from quaybook.network import Location, Network, Route
from quaybook.operators import cases
from quaybook.operators.reshape import explode_records, record

INBOUND = "warehouse_inbound"
TRANSFER = "warehouse_transfer"
DELIVERY = "warehouse_to_site"


def is_transfer(route: Route) -> Column:
    """Check whether the case arrived at both ends of the route on the same day; null if either is missing."""
    return F.datediff(route.source.arrival, route.target.arrival) == 0


def not_transferred_from(warehouse: Location, routes: Sequence[Route]) -> Column:
    """Check that the case was not transferred out of the warehouse."""
    return _has_no_transfer(route for route in routes if route.source == warehouse)


def transfers(register: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Return same-day moves on the permitted routes, dated by the arrival at the source warehouse."""
    moves = _explode_case_moves(register, transfer_moves(routes))
    return moves.select(
        "row_id", "from_loc", "to_loc", "case_no", "moved_at", "packages"
    )


def inbound(
    register: DataFrame, network: Network, routes: Sequence[Route]
) -> DataFrame:
    """Return warehouse arrivals, excluding incoming transfers."""
    return _explode_case_moves(register, inbound_moves(network, routes)).select(
        "row_id",
        F.col("to_loc").alias("warehouse"),
        "case_no",
        F.col("moved_at").alias("arrived_at"),
        year_month("moved_at").alias("year_month"),
        "packages",
    )


def outbound(
    register: DataFrame, network: Network, routes: Sequence[Route]
) -> DataFrame:
    """Return warehouse departures: all transfers, and at most one site delivery per register row."""
    return _explode_case_moves(register, outbound_moves(network, routes)).select(
        "row_id",
        "from_loc",
        "to_loc",
        "move_type",
        "moved_at",
        year_month("moved_at").alias("year_month"),
        "packages",
    )


def direct_deliveries(register: DataFrame, network: Network) -> DataFrame:
    """Return site arrivals for cases that did not pass through a warehouse."""
    direct_cases = register.filter(cases.flow_code(network) == cases.DIRECT_FLOW)
    return cases.arrivals(
        direct_cases, network.sites, "row_id", "case_no", cases.packages()
    ).select(
        "row_id",
        F.col("loc").alias("site"),
        "case_no",
        F.col("arrived_at").alias("delivered_at"),
        year_month("arrived_at").alias("year_month"),
        "packages",
    )


def explode_moves(
    register: DataFrame,
    candidate_moves: Sequence[Column],
    keep_cols: Sequence[ColumnOrName],
) -> DataFrame:
    """Explode each register row into one row per non-null move, with the move's fields and `keep_cols`."""
    null_move = F.lit(None).cast(
        "struct<from_loc:string, to_loc:string, move_type:string, moved_at:timestamp>"
    )
    return explode_records(register, keep_cols, candidate_moves or [null_move])


def move(
    source: str | Column | None,
    target: str | Column | None,
    move_type: str,
    moved_at: Column,
) -> Column:
    """Build a move struct. Pass None for a source or target outside the network."""
    return record(
        from_loc=F.lit(source).cast("string"),
        to_loc=F.lit(target).cast("string"),
        move_type=F.lit(move_type),
        moved_at=moved_at,
    )


def transfer_moves(routes: Sequence[Route]) -> list[Column]:
    """Build the candidate move expressions for `transfers`."""
    return [
        F.when(
            is_transfer(route),
            move(route.source.name, route.target.name, TRANSFER, route.source.arrival),
        )
        for route in routes
    ]


def inbound_moves(network: Network, routes: Sequence[Route]) -> list[Column]:
    """Build the candidate move expressions for `inbound`."""
    return [
        F.when(
            warehouse.arrival.isNotNull()
            & _has_no_transfer(route for route in routes if route.target == warehouse),
            move(None, warehouse.name, INBOUND, warehouse.arrival),
        )
        for warehouse in network.warehouses
    ]


def outbound_moves(network: Network, routes: Sequence[Route]) -> list[Column]:
    """Build the candidate move expressions for `outbound`."""
    return [*transfer_moves(routes), _delivery_move(network, routes)]


def _explode_case_moves(
    register: DataFrame, candidate_moves: Sequence[Column]
) -> DataFrame:
    return explode_moves(
        register, candidate_moves, ["row_id", "case_no", cases.packages()]
    )


def _has_no_transfer(routes: Iterable[Route]) -> Column:
    return ~reduce(
        lambda acc, route: acc | is_transfer(route), routes, F.lit(False)
    ).eqNullSafe(True)


def _delivery_move(network: Network, routes: Sequence[Route]) -> Column:
    """Build the delivery from the first warehouse (in column order) that shipped to a site, to the next site reached."""
    last_delivery = cases.last_arrival(network.sites)
    source = F.coalesce(
        *[
            F.when(
                (warehouse.arrival < last_delivery)
                & not_transferred_from(warehouse, routes),
                record(loc=F.lit(warehouse.name), at=warehouse.arrival),
            )
            for warehouse in network.warehouses
        ]
    )

    def build_delivery(origin: Column) -> Column:
        site = least_of(cases.stops(network.sites, after=origin["at"]))
        return F.when(
            origin.isNotNull(), move(origin["loc"], site["loc"], DELIVERY, site["at"])
        )

    return bind_once(source, build_delivery)
