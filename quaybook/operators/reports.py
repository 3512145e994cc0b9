"""Standard reports over the cases in the master table.

Shares and ranks are computed after aggregation, over one row per vendor, flow code, location or band.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions import ColumnOrName
from quaybook.functions.numbers import band, percent
from quaybook.functions.text import contains_ignoring_case, map_lookup
from quaybook.network import PRE_ARRIVAL, Network
from quaybook.operators import cases
from quaybook.operators.scale.ordering import number_rows, top_rows
from quaybook.settings import SettingsError
from quaybook.sources.scratch import materialize_with_metric

# Upper bounds of the standard weight (kg) and volume (cubic metre) bands.
BAND_LIMITS = {"gw": (500, 1000, 2000, 5000), "cbm": (5, 15, 30)}

# Warehouse space efficiency thresholds, in cubic metres per case.
EFFICIENCY_LIMITS = (1, 2)
EFFICIENCY_GRADES = ("HIGH", "GOOD", "POOR")

DELIVERY_TYPES = {1: "Direct Delivery", 2: "Via Warehouse", 3: "Via Base"}

SEARCHED_COLUMNS = ("sku", "code_norm", "vendor", "final_location", "source_file")

# Grouping set names for the cube over vendor and flow code, keyed by grouping ID.
_GRAIN_BY_GROUPING_ID = {0: "vendor_flow", 1: "vendor", 2: "flow", 3: "total"}

# Pages up to this rank use a top-k query; deeper pages require numbering all matching rows.
_MAX_TOP_RANK = 10_000


def case_counts(master: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count cases grouped by the given keys."""
    return master.groupBy(*keys).agg(F.count("*").alias("cases"))


def is_complete() -> Column:
    """Return a condition that is true if the case has both a weight and a volume."""
    return F.col("gw").isNotNull() & F.col("cbm").isNotNull()


def with_share(df: DataFrame, *partition_cols: str, of: str = "cases") -> DataFrame:
    """Add `share_pct`, each row's percentage of the `of` total, overall or within `partition_cols`."""
    columns = df.columns
    share = percent(of, F.sum(of).over(Window.partitionBy(*partition_cols))).alias(
        "share_pct"
    )
    insert_index = columns.index(of) + 1
    return df.select(*columns[:insert_index], share, *columns[insert_index:])


def vendor_flow_mix(master: DataFrame) -> DataFrame:
    """Aggregate cases, packages, weight and volume by vendor and flow code, with subtotals and a grand total."""
    pre_aggregated = master.groupBy("vendor", "flow_code").agg(
        F.count("*").alias("cases"),
        *[F.sum(name).alias(name) for name in ("pkg", "gw", "cbm")],
        F.count("gw").alias("weighed"),
        F.count("cbm").alias("measured"),
        F.min("gw").alias("min_gw"),
        F.max("gw").alias("max_gw"),
    )
    cubed = pre_aggregated.cube("vendor", "flow_code").agg(
        map_lookup(F.grouping_id(), _GRAIN_BY_GROUPING_ID).alias("grain"),
        F.sum("cases").alias("cases"),
        F.sum("pkg").alias("packages"),
        F.sum("gw").alias("total_gw"),
        F.sum("cbm").alias("total_cbm"),
        F.try_divide(F.sum("gw"), F.sum("weighed")).alias("avg_gw"),
        F.try_divide(F.sum("cbm"), F.sum("measured")).alias("avg_cbm"),
        F.min("min_gw").alias("min_gw"),
        F.max("max_gw").alias("max_gw"),
    )
    return with_share(
        cubed.select("grain", *[name for name in cubed.columns if name != "grain"]),
        "grain",
    )


def vendor_stats(master: DataFrame) -> DataFrame:
    """Return case and package counts, and total and mean weight and volume, per vendor."""
    return with_share(master.groupBy("vendor").agg(*_cargo_totals()))


def flow_mix(master: DataFrame) -> DataFrame:
    """Return case and package counts, and total and mean weight and volume, per flow code."""
    return with_share(
        master.groupBy("flow_code", cases.flow_description()).agg(*_cargo_totals())
    )


def location_stats(master: DataFrame, network: Network) -> DataFrame:
    """Return cargo totals and rank by case count per final location, with a space efficiency grade for warehouses."""
    location_classes = {
        PRE_ARRIVAL: "PRE_ARRIVAL",
        **dict.fromkeys(network.warehouse_names, "WAREHOUSE"),
        **dict.fromkeys(network.site_names, "SITE_DELIVERED"),
    }
    cbm_per_case = F.col("total_cbm") / F.col("cases")
    grade = band(F.round(cbm_per_case, 3), EFFICIENCY_LIMITS, EFFICIENCY_GRADES)
    return with_share(master.groupBy("final_location").agg(*_cargo_totals())).select(
        "final_location",
        F.coalesce(
            map_lookup("final_location", location_classes), F.lit("OTHER")
        ).alias("location_class"),
        "cases",
        "share_pct",
        F.row_number()
        .over(Window.orderBy(F.desc("cases"), "final_location"))
        .alias("rank_no"),
        "packages",
        (F.col("total_gw") / 1000).alias("tons"),
        "avg_gw",
        "total_cbm",
        cbm_per_case.alias("cbm_per_case"),
        F.when(F.col("final_location").isin(network.warehouse_names), grade).alias(
            "efficiency"
        ),
    )


def weight_volume_bands(master: DataFrame) -> DataFrame:
    """Return the distribution of cases across the weight bands and across the volume bands."""
    band_no = F.coalesce(
        *[
            F.when(
                F.col("measure") == measure,
                band("value", limits, range(1, len(limits) + 2)),
            )
            for measure, limits in BAND_LIMITS.items()
        ]
    )
    unpivoted = master.unpivot([], list(BAND_LIMITS), "measure", "value").filter(
        F.col("value").isNotNull()
    )
    band_stats = unpivoted.groupBy("measure", band_no.alias("band")).agg(
        F.count("*").alias("cases"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.avg("value").alias("mean"),
        F.sum("value").alias("total"),
    )
    return with_share(band_stats, "measure")


def heaviest_cases(master: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` cases by gross weight, with their delivery type."""
    delivery_type = F.coalesce(
        map_lookup("flow_code", DELIVERY_TYPES), F.lit("Other")
    ).alias("delivery_type")
    return top_rows(master, [F.desc_nulls_last("gw"), "sku"], count, "rank_no").select(
        "rank_no", "sku", "vendor", "final_location", delivery_type, "pkg", "gw", "cbm"
    )


def search_page(
    master: DataFrame,
    term: str,
    *,
    sort_by: str,
    descending: bool,
    page: int,
    page_size: int,
) -> DataFrame:
    """Return one page of cases with `term` in a searched column. SKU breaks ties, so pages never overlap."""
    if page < 1 or page_size < 1:
        raise SettingsError("page and page_size start at 1")
    if sort_by not in master.columns:
        raise SettingsError(f"sort_by must be one of {', '.join(master.columns)}")
    output_cols = ["sku", "code_norm", "vendor", "final_location", "gw"]
    is_hit = F.greatest(
        *[contains_ignoring_case(name, term) for name in SEARCHED_COLUMNS]
    )
    hits = master.filter(is_hit).select(
        *output_cols, F.col(sort_by).alias("sort_value")
    )
    hits, total_hits = materialize_with_metric(hits, F.count("*"))

    order_by = [
        (F.desc_nulls_last if descending else F.asc_nulls_last)("sort_value"),
        "sku",
    ]
    last_rank = page * page_size
    if last_rank <= _MAX_TOP_RANK:
        numbered = top_rows(hits, order_by, last_rank, "sort_no")
    else:
        numbered = number_rows(hits, order_by, "sort_no")
    return numbered.filter(
        F.col("sort_no").between(last_rank - page_size + 1, last_rank)
    ).select(
        F.col("sort_no").cast("bigint"),
        *output_cols,
        F.lit(total_hits).cast("bigint").alias("total_hits"),
    )


def _cargo_totals() -> list[Column]:
    return [
        F.count("*").alias("cases"),
        F.sum("pkg").alias("packages"),
        F.sum("gw").alias("total_gw"),
        F.sum("cbm").alias("total_cbm"),
        F.avg("gw").alias("avg_gw"),
        F.avg("cbm").alias("avg_cbm"),
    ]
