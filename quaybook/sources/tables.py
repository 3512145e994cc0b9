"""Readers for the input tables in a data directory and for the settings file."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from quaybook.functions import quote_identifier
from quaybook.functions.numbers import finite
from quaybook.network import Location, Network, Route
from quaybook.session import use_utc
from quaybook.settings import DEFAULT_SETTINGS, Settings, SettingsError
from quaybook.sources.schemas import SCHEMAS, register_schema
from quaybook.sources.storage import Storage, join

# Locations and routes become columns and expressions in the query plan, so their number must stay small.
MAX_LAYOUT_ROWS = 1000

# These tables have low-cardinality join keys, which would skew a shuffle join. They get a broadcast
# hint if their files are small enough; otherwise they rely on Spark's skew handling.
LOOKUP_TABLES = ("vendor_codes", "tolerance_profiles", "flow_steps")
MAX_LOOKUP_BYTES = 2**20


class MissingInputError(FileNotFoundError):
    """Raised when a required input table does not exist."""


class EmptyInputError(ValueError):
    """Raised when a required input table is empty."""


class Tables:
    """Reads `<folder>/<table>.parquet`, either a file or a directory, with the table's declared schema.

    Sets the session time zone to UTC and replaces NaN and infinity with null, so operators do not have to.

    Args:
        paths: path overrides, keyed by table name.
    """

    def __init__(
        self, spark: SparkSession, folder: str, paths: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._paths = dict(paths or {})
        if unknown_tables := sorted(self._paths.keys() - SCHEMAS.keys()):
            raise SettingsError(f"unknown tables: {', '.join(unknown_tables)}")
        use_utc(spark)

    def path(self, name: str) -> str:
        """Return the table's path, using its override if one is set."""
        return self._paths.get(name) or join(self._folder, f"{name}.parquet")

    def missing(self, *names: str) -> list[str]:
        """Return the names of the given tables that do not exist."""
        storage = Storage(self.spark)
        return [name for name in names if not storage.exists(self.path(name))]

    def require(self, *names: str) -> None:
        """Raise if any of the given tables is missing, so that a job fails before writing output."""
        if missing_tables := self.missing(*names):
            raise MissingInputError(
                f"missing input: {', '.join(map(self.path, missing_tables))}"
            )

    def require_rows(self, name: str) -> None:
        """Raise if the table is missing or empty."""
        self.require(name)
        if self.read(name).isEmpty():
            raise EmptyInputError(f"no rows in {self.path(name)}")

    def read(self, name: str) -> DataFrame:
        """Read a table by name. The case register is read without arrival columns; use `register` for those."""
        df = self._read(name, SCHEMAS[name])
        is_small_lookup = (
            name in LOOKUP_TABLES
            and Storage(self.spark).size(self.path(name)) <= MAX_LOOKUP_BYTES
        )
        return df.hint("broadcast") if is_small_lookup else df

    @cached_property
    def register(self) -> DataFrame:
        """The case register with one arrival column per location. Columns missing from the file are null."""
        return self._read("case_register", register_schema(self.network.location_names))

    @cached_property
    def network(self) -> Network:
        """The network of warehouses and sites."""
        return Network(map(Location.from_row, self._layout_rows("dim_location")))

    @cached_property
    def routes(self) -> list[Route]:
        """The routes on which a same-day move counts as a transfer."""
        return self.network.permitted_routes(
            map(tuple, self._layout_rows("transfer_routes"))
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return nullify_non_finite(
            self.spark.read.schema(schema).parquet(self.path(name))
        )

    def _layout_rows(self, name: str) -> list[Row]:
        rows = self.read(name).take(MAX_LAYOUT_ROWS + 1)
        if len(rows) > MAX_LAYOUT_ROWS:
            raise SettingsError(f"{name} has more than {MAX_LAYOUT_ROWS} rows")
        return rows


def read_settings(spark: SparkSession, path: str | None) -> Settings:
    """Read settings from a JSON file, or return the defaults if no path is given."""
    return (
        Settings.from_json(Storage(spark).read_text(path)) if path else DEFAULT_SETTINGS
    )


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    return rows.withColumns(
        {
            name: finite(quote_identifier(name))
            for name, dtype in rows.dtypes
            if dtype == "double"
        }
    )
