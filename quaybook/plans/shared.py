"""Intermediate results shared by multiple queries and jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quaybook.operators import exceptions, master, stock
from quaybook.operators.invoices import results
from quaybook.operators.invoices.pools import Pools
from quaybook.session import run_concurrently
from quaybook.settings import DEFAULT_SETTINGS, Settings
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Tables
from quaybook.sources.versioned import read_published

INVOICE_TABLES = ("invoice_lines", "packing_lines", "vendor_codes")


def cases_of(tables: Tables) -> DataFrame:
    """Return one row per SKU, using only the case register."""
    return master.master_cases(tables.read("case_register"))


def routed_cases_of(tables: Tables, *, whole_rows: bool = False) -> DataFrame:
    """Return one row per SKU with its flow code. See `master.master_cases` for `whole_rows`."""
    return master.master_cases(tables.register, tables.network, whole_rows=whole_rows)


def get_stock_date_ranges(tables: Tables) -> DataFrame:
    """Return one row per SKU in the stock counts, with its observed date range."""
    return stock.sku_date_ranges(
        stock.aggregate_by_location(
            stock.in_stock_observations(tables.read("stock_rows"))
        )
    )


def stocked_cases_of(tables: Tables) -> DataFrame:
    """Return one row per SKU, enriched with stock count data."""
    return master.with_stock(cases_of(tables), get_stock_date_ranges(tables))


def invoiced_cases_of(tables: Tables) -> DataFrame:
    """Return one row per SKU with the invoice validation result for its shipment code."""
    hot_codes = master.find_hot_codes(tables.read("case_register"))
    return master.with_verdicts(cases_of(tables), verdicts_of(tables), hot_codes)


def build_candidate_pools(
    tables: Tables, settings: Settings = DEFAULT_SETTINGS
) -> Pools:
    """Build the pool of candidate packing lines for each invoice code."""
    return Pools(
        *map(tables.read, INVOICE_TABLES), same_month_only=settings.same_month_only
    )


def verdicts_of(tables: Tables, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the validation result for each invoice code."""
    return results.validate(build_candidate_pools(tables, settings), settings)


def join_exceptions_to_skus(
    tables: Tables, validation_dir: str | None = None
) -> DataFrame:
    """Join failed invoice codes to SKUs on shipment code."""
    validation_results, hot_codes = run_concurrently(
        tables.spark,
        lambda: read_or_build(verdicts_of, tables, validation_dir),
        lambda: master.find_hot_codes(tables.read("case_register")),
    )
    return exceptions.map_to_skus(validation_results, cases_of(tables), hot_codes)


def read_or_build(
    build_fn: Callable[[Tables], DataFrame], tables: Tables, published_dir: str | None
) -> DataFrame:
    """Read the table in `published_dir` if set, without reading any inputs; otherwise call `build_fn`."""
    return (
        read_published(tables.spark, published_dir)
        if published_dir
        else build_fn(tables)
    )


def master_of(tables: Tables) -> DataFrame:
    """Build the full master table. Invoice matching takes several short steps, so stock is aggregated concurrently."""
    validation_results, stock_date_ranges, hot_codes = run_concurrently(
        tables.spark,
        lambda: verdicts_of(tables),
        lambda: materialize(get_stock_date_ranges(tables)),
        lambda: master.find_hot_codes(tables.register),
    )
    return master.build(
        routed_cases_of(tables), stock_date_ranges, validation_results, hot_codes
    )
