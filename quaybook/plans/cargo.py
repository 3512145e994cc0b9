"""Queries on the case master: cargo by vendor, case locations and revision history.

When `master_dir` is set, a report reads that published master, including revisions, instead of the register.
"""

from pyspark.sql import DataFrame, SparkSession

from quaybook.operators import master, reports, revisions, tolerances
from quaybook.plans.shared import cases_of, routed_cases_of, read_or_build
from quaybook.sources.tables import Tables


def master_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first register row for each SKU, with its origin."""
    return routed_cases_of(Tables(spark, data_dir))


def register_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register rows dropped as duplicates and the fields that conflict with the master record."""
    tables = Tables(spark, data_dir)
    return master.duplicate_conflicts(tables.register, tables.network)


def master_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU revision and its changed fields, excluding no-op revisions."""
    tables = Tables(spark, data_dir)
    return revisions.change_log(cases_of(tables), tables.read("case_revisions"))


def case_tolerances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching tolerances that apply to each case."""
    tables = Tables(spark, data_dir)
    profiles = tables.read("tolerance_profiles")
    return tolerances.case_tolerances(
        cases_of(tables), tables.read("vendor_codes"), profiles
    )


def vendor_flow_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    complete_only: bool = False,
    master_dir: str | None = None,
) -> DataFrame:
    """Aggregate cargo by vendor and flow code, with subtotals for each and a grand total.

    If `complete_only` is set, include only cases that have both a weight and a volume.
    """
    cases = read_or_build(routed_cases_of, Tables(spark, data_dir), master_dir)
    return reports.vendor_flow_mix(
        cases.filter(reports.is_complete()) if complete_only else cases
    )


def location_flow_counts(
    spark: SparkSession, data_dir: str, *, master_dir: str | None = None
) -> DataFrame:
    """Count cases by final location and flow code to show which routes supply each location."""
    cases = read_or_build(routed_cases_of, Tables(spark, data_dir), master_dir)
    return reports.case_counts(cases, "final_location", "flow_code")


def location_stats(
    spark: SparkSession, data_dir: str, *, master_dir: str | None = None
) -> DataFrame:
    """Summarise the stock in each warehouse and the deliveries to each site."""
    tables = Tables(spark, data_dir)
    return reports.location_stats(
        read_or_build(cases_of, tables, master_dir), tables.network
    )


def weight_volume_bands(
    spark: SparkSession, data_dir: str, *, master_dir: str | None = None
) -> DataFrame:
    """Count cases per standard weight band and per standard volume band."""
    return reports.weight_volume_bands(
        read_or_build(cases_of, Tables(spark, data_dir), master_dir)
    )


def heaviest_cases(
    spark: SparkSession, data_dir: str, *, count: int = 5, master_dir: str | None = None
) -> DataFrame:
    """Return the top `count` cases by weight, with their delivery routes."""
    return reports.heaviest_cases(
        read_or_build(routed_cases_of, Tables(spark, data_dir), master_dir), count
    )


def master_search_page(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = "Depot",
    sort_by: str = "gw",
    descending: bool = True,
    page: int = 2,
    page_size: int = 50,
    master_dir: str | None = None,
) -> DataFrame:
    """Return one sorted page of the cases that contain the search term in any text column."""
    cases = read_or_build(cases_of, Tables(spark, data_dir), master_dir)
    return reports.search_page(
        cases,
        term,
        sort_by=sort_by,
        descending=descending,
        page=page,
        page_size=page_size,
    )
