"""The warehouses and sites that cargo passes through.

The register has one arrival column per location, so the list of locations determines the structure
of the query plans. It is therefore held as plain Python objects rather than as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from quaybook.functions import ColumnOrName, quote_identifier
from quaybook.functions.text import map_lookup

WAREHOUSE = "warehouse"
SITE = "site"

# Locations that business rules reference by name.
PORT = "Port"
PRE_ARRIVAL = "Pre Arrival"
UNKNOWN = "Unknown"
MARINE_BASE = "marine_base"
COURIER_STORE = "courier_store"

# Defaults for missing warehouse terms: capacity in square metres, rates per square metre per month.
DEFAULT_CAPACITY_SQM = 1000.0
DEFAULT_AREA_RATE = 20.0
DEFAULT_BILLING_RATE = 25.0


@dataclass(frozen=True)
class Location:
    """A warehouse or site. `billing_rate` includes the location's surcharge."""

    name: str
    kind: str
    position: int
    priority: int
    capacity_sqm: float = DEFAULT_CAPACITY_SQM
    area_rate: float = DEFAULT_AREA_RATE
    billing_rate: float = DEFAULT_BILLING_RATE
    storage_class: str | None = None

    @classmethod
    def from_row(cls, row: Row) -> Location:
        """Build a location from a row of the location table, using defaults for null terms."""

        def get_or_default(name: str, default: float) -> float:
            return default if row[name] is None else row[name]

        return cls(
            name=row["loc"],
            kind=row["kind"],
            position=row["loc_pos"],
            priority=row["priority"],
            capacity_sqm=get_or_default("capacity_sqm", DEFAULT_CAPACITY_SQM),
            area_rate=get_or_default("area_rate", DEFAULT_AREA_RATE),
            billing_rate=get_or_default("billing_rate", DEFAULT_BILLING_RATE)
            * get_or_default("surcharge", 1.0),
            storage_class=row["storage_class"],
        )

    @cached_property
    def arrival(self) -> Column:
        """The register column holding the arrival timestamp for this location."""
        return F.col(quote_identifier(self.name))


@dataclass(frozen=True)
class Route:
    """A pair of locations between which a same-day move counts as a transfer."""

    source: Location
    target: Location


class Network:
    """All locations, in register column order."""

    def __init__(self, locations: Iterable[Location]) -> None:
        self.locations = sorted(
            locations, key=lambda location: (location.position, location.name)
        )
        self.warehouses = [
            location for location in self.locations if location.kind == WAREHOUSE
        ]
        self.sites = [location for location in self.locations if location.kind == SITE]
        self.location_names = [location.name for location in self.locations]
        self.warehouse_names = [warehouse.name for warehouse in self.warehouses]
        self.site_names = [site.name for site in self.sites]

    @property
    def freight_locations(self) -> list[Location]:
        """All locations except the courier store, whose parcels do not follow the freight route."""
        return [
            location for location in self.locations if location.name != COURIER_STORE
        ]

    def permitted_routes(self, pairs: Iterable[tuple[str, str]]) -> list[Route]:
        """Return a route for each distinct pair whose target has a higher priority (a lower number)."""
        distinct_pairs = set(pairs)
        return [
            Route(source, target)
            for source in self.locations
            for target in self.locations
            if (source.name, target.name) in distinct_pairs
            and source.priority > target.priority
        ]

    def kind_of(self, name: ColumnOrName) -> Column:
        """Look up a location's kind by name; null for unknown names."""
        return map_lookup(
            name, {location.name: location.kind for location in self.locations}
        )

    def warehouse_term(self, name: ColumnOrName, attribute: str) -> Column:
        """Look up a warehouse's `capacity_sqm`, `area_rate` or `billing_rate` by warehouse name."""
        values_by_warehouse = {
            warehouse.name: getattr(warehouse, attribute)
            for warehouse in self.warehouses
        }
        return map_lookup(name, values_by_warehouse, "double")
