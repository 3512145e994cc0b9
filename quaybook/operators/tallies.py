"""Monthly aggregates of the register, used to build the summary sheets and their checks.

The grain is one row per `move_type`, `from_loc`, `to_loc` and `month`, with a source row count (`rows`) and sums
of `pkg` (raw value), `packages` (at least one per row) and `area_sqm`. There are three types besides the movements:

- `ARRIVAL`: any visit to `to_loc`, also grouped by the declared `status_location`;
- `RELEASE`: the floor area freed in `from_loc` when the case next reaches a site;
- `CASE`: the register row itself, with no location or month, grouped by `vendor`, `flow_code` and `area_source`.

A single sheet aggregates only the types it needs. A report aggregates all types in one scan and one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions import least_of
from quaybook.functions.dates import month_start
from quaybook.network import Location, Network, Route
from quaybook.operators import cases, movements
from quaybook.operators.movements import DELIVERY, INBOUND, TRANSFER
from quaybook.operators.reshape import record
from quaybook.sources.scratch import materialize

ARRIVAL = "arrival"
RELEASE = "floor_release"
CASE = "case"


def aggregate_all(
    register: DataFrame, network: Network, routes: Sequence[Route]
) -> DataFrame:
    """Aggregate all move types and materialize the result for reuse across sheets."""
    entries = [
        _case_entry(),
        *_arrival_entries(network.locations),
        *_release_entries(network, routes),
        *_movement_entries(network, routes),
    ]
    return materialize(
        _aggregate_entries(
            register, entries, _arrival_group_keys() | _case_group_keys(network)
        )
    )


def aggregate_balance(
    register: DataFrame, network: Network, routes: Sequence[Route]
) -> DataFrame:
    """Materialize aggregates for reconciling movements with declared stock, with no releases and one `CASE` row."""
    entries = [
        _case_entry(),
        *_arrival_entries(network.locations),
        *_movement_entries(network, routes),
    ]
    return materialize(_aggregate_entries(register, entries, _arrival_group_keys()))


def aggregate_cases(register: DataFrame, network: Network) -> DataFrame:
    """Return the `CASE` aggregates."""
    return _aggregate_entries(register, [_case_entry()], _case_group_keys(network))


def aggregate_arrivals(register: DataFrame, locations: Sequence[Location]) -> DataFrame:
    """Return the `ARRIVAL` aggregates for the given locations."""
    return _aggregate_entries(
        register, _arrival_entries(locations), _arrival_group_keys()
    )


def aggregate_movements(
    register: DataFrame, network: Network, routes: Sequence[Route]
) -> DataFrame:
    """Aggregate inbound, transfer and outbound warehouse movements."""
    return _aggregate_entries(register, _movement_entries(network, routes), {})


def aggregate_floor_area(
    register: DataFrame, network: Network, routes: Sequence[Route]
) -> DataFrame:
    """Aggregate the arrivals, releases and transfers that occupy or free warehouse floor area."""
    entries = [
        *_arrival_entries(network.warehouses),
        *_release_entries(network, routes),
        *movements.transfer_moves(routes),
    ]
    return _aggregate_entries(register, entries, {})


def is_move_type(*move_types: str) -> Column:
    """Return a predicate matching any of the given move types."""
    return F.col("move_type").isin(*move_types)


def to_ledger_entries(aggregates: DataFrame, network: Network) -> DataFrame:
    """Convert movement aggregates to ledger entries with `warehouse`, `month`, `packages_in` and `packages_out`.

    A transfer produces two entries: outbound from the source warehouse and inbound to the destination.
    """
    zero = F.lit(0).cast("bigint")
    entry_pair = F.array(
        record(warehouse="to_loc", packages_in="packages", packages_out=zero),
        record(warehouse="from_loc", packages_in=zero, packages_out="packages"),
    )
    ledger_entries = aggregates.filter(
        is_move_type(INBOUND, TRANSFER, DELIVERY)
    ).select("month", F.inline(entry_pair))
    return ledger_entries.filter(F.col("warehouse").isin(network.warehouse_names))


def _aggregate_entries(
    register: DataFrame,
    entries: Sequence[Column],
    extra_keys: dict[str, tuple[str, Column]],
) -> DataFrame:
    """Aggregate the entries. Each of `extra_keys` is a grouping key for its own move type and null for the others."""
    key_columns = [expr.alias(name) for name, (_, expr) in extra_keys.items()]
    group_keys = [
        F.when(is_move_type(move_type), F.col(name)).alias(name)
        for name, (move_type, _) in extra_keys.items()
    ]
    return (
        movements.explode_moves(
            register,
            entries,
            ["pkg", cases.packages(), cases.floor_area(), *key_columns],
        )
        .groupBy(
            "move_type",
            "from_loc",
            "to_loc",
            month_start("moved_at").alias("month"),
            *group_keys
        )
        .agg(
            F.count("*").alias("rows"),
            *[F.sum(name).alias(name) for name in ("pkg", "packages", "area_sqm")]
        )
    )


def _case_entry() -> Column:
    return movements.move(None, None, CASE, F.lit(None).cast("timestamp"))


def _case_group_keys(network: Network) -> dict[str, tuple[str, Column]]:
    key_exprs = {
        "vendor": F.col("vendor"),
        "flow_code": cases.flow_code(network),
        "area_source": cases.area_source(),
    }
    return {name: (CASE, expr) for name, expr in key_exprs.items()}


def _arrival_entries(locations: Sequence[Location]) -> list[Column]:
    return [
        F.when(
            location.arrival.isNotNull(),
            movements.move(None, location.name, ARRIVAL, location.arrival),
        )
        for location in locations
    ]


def _arrival_group_keys() -> dict[str, tuple[str, Column]]:
    return {"status_location": (ARRIVAL, F.col("status_location"))}


def _release_entries(network: Network, routes: Sequence[Route]) -> list[Column]:
    def build_release_entry(warehouse: Location) -> Column:
        delivered_at = least_of(
            [
                F.when(site.arrival > warehouse.arrival, site.arrival)
                for site in network.sites
            ]
        )
        is_delivered = warehouse.arrival < cases.last_arrival(network.sites)
        entry = movements.move(
            warehouse.name, None, RELEASE, delivered_at.cast("timestamp")
        )
        return F.when(
            is_delivered & movements.not_transferred_from(warehouse, routes), entry
        )

    return [build_release_entry(warehouse) for warehouse in network.warehouses]


def _movement_entries(network: Network, routes: Sequence[Route]) -> list[Column]:
    return [
        *movements.inbound_moves(network, routes),
        *movements.outbound_moves(network, routes),
    ]
