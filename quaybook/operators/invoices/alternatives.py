"""Suggest alternatives for failed invoice codes: the package subsets closest to the billed totals."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions.numbers import null_to_zero, round_measure, total_error
from quaybook.operators.invoices import subsets
from quaybook.operators.invoices.pools import Pools
from quaybook.operators.invoices.results import failed, select_picks
from quaybook.operators.invoices.search import attempt, search
from quaybook.operators.reshape import union_all
from quaybook.session import get_shuffle_partitions
from quaybook.settings import DEFAULT_SETTINGS, Settings

# Alternatives are hints for manual review, so a few subsets near the billed package count are enough.
MAX_ALTERNATIVES = 3
PACKAGE_COUNT_TOLERANCE = 2

_ALTERNATIVE_COLUMN_TYPES = {
    "invoice_code": "string",
    "choice_no": "int",
    "picked": "array<int>",
    "picked_gw": "double",
    "picked_cbm": "double",
    "total_error": "double",
}


def closest_combinations(
    verdicts: DataFrame, pools: Pools, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return up to `MAX_ALTERNATIVES` subsets per failed code, best first.

    The search is exhaustive over the first `proposal_units` units of each pool.
    """
    max_units = settings.proposal_units
    members = pools.members(
        failed(verdicts).where(
            _is_count_feasible(F.least("pool_units", F.lit(max_units)))
        ),
        max_units,
    )
    rank = F.row_number().over(Window.partitionBy("invoice_code").orderBy("packing_id"))
    grouped_pools = (
        members.withColumn("rank", rank)
        .where(F.col("rank") <= max_units)
        .groupBy("invoice_code", "billed_pkgs", "billed_gw", "billed_cbm")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("packing_id", "pkg", "gw", "cbm"))
            ).alias("lines")
        )
        .select("*", "lines.pkg", "lines.gw", "lines.cbm")
        .drop("lines")
        .repartition(get_shuffle_partitions(verdicts.sparkSession))
    )

    def find_alternatives(pool) -> Iterator[tuple]:
        counts = np.minimum(pool.pkg, max_units)
        gw, cbm = (
            np.repeat(measure / pool.pkg, counts)[:max_units]
            for measure in (pool.gw, pool.cbm)
        )
        sizes = range(
            max(1, pool.billed_pkgs - PACKAGE_COUNT_TOLERANCE),
            min(len(gw), pool.billed_pkgs + PACKAGE_COUNT_TOLERANCE) + 1,
        )
        for choice_no, (indices, error) in enumerate(
            subsets.find_closest_subsets(pool, gw, cbm, sizes, MAX_ALTERNATIVES),
            start=1,
        ):
            yield pool.invoice_code, choice_no, indices + 1, gw[indices].sum(), cbm[
                indices
            ].sum(), error

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                alternative
                for pool in batch.itertuples()
                for alternative in find_alternatives(pool)
            ]
            yield pd.DataFrame(rows, columns=list(_ALTERNATIVE_COLUMN_TYPES))

    alternatives = grouped_pools.mapInPandas(
        process_batches,
        ", ".join(
            f"{name} {dtype}" for name, dtype in _ALTERNATIVE_COLUMN_TYPES.items()
        ),
    )
    return alternatives.withColumns(
        {name: round_measure(name) for name in ("picked_gw", "picked_cbm")}
    )


def closest_in_whole_pools(
    verdicts: DataFrame, pools: Pools, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extend `closest_combinations` to consider every unit in each pool. Reads `verdicts` twice.

    For pools larger than `proposal_units`, a swap search minimises the error for each package count near the
    billed count. Its results are ranked together with the subsets from `closest_combinations`.
    """
    truncated_pools = (
        failed(verdicts)
        .where(F.col("pool_units") > settings.proposal_units)
        .select(*pools.totals.columns)
    )
    counts = F.sequence(
        F.col("billed_pkgs") - PACKAGE_COUNT_TOLERANCE,
        F.col("billed_pkgs") + PACKAGE_COUNT_TOLERANCE,
    )
    zero_tolerance_attempt = attempt(
        F.col("billed_pkgs").cast("string"), F.lit(0.0), F.lit(0.0)
    )
    swap_settings = replace(settings, exact_items=0)
    search_results = search(
        pools,
        truncated_pools.withColumn("billed_pkgs", F.explode(counts)),
        zero_tolerance_attempt,
        settings=swap_settings,
    )
    swap_subsets = select_picks(
        search_results.where(F.col("picked_gw").isNotNull()),
        total_error().alias("total_error"),
    )
    candidates = union_all(
        closest_combinations(verdicts, pools, settings), swap_subsets
    ).dropDuplicates(["invoice_code", "picked"])
    rank_window = Window.partitionBy("invoice_code").orderBy(
        "total_error", F.size("picked"), "picked"
    )
    ranked = candidates.withColumn("choice_no", F.row_number().over(rank_window))
    return ranked.where(F.col("choice_no") <= MAX_ALTERNATIVES).select(
        *_ALTERNATIVE_COLUMN_TYPES
    )


def search_coverage(
    verdicts: DataFrame, alternatives: DataFrame, max_units: int | None
) -> DataFrame:
    """Report how much of each failed code's pool was searched, with a reason if no alternative was found.

    Args:
        max_units: the maximum number of units searched per pool, or None if there was no limit.
    """
    units_searched = F.least("pool_units", F.lit(max_units))
    alternative_count = null_to_zero("count")
    reason = (
        F.when(F.col("pool_units") == 0, "EMPTY_POOL")
        .when(_is_count_feasible(F.col("pool_units")), "BEYOND_SEARCHED_UNITS")
        .otherwise("NO_SET_OF_THAT_COUNT")
    )
    codes_with_counts = failed(verdicts).join(
        alternatives.groupBy("invoice_code").count(), "invoice_code", "left"
    )
    return codes_with_counts.select(
        "invoice_code",
        "billed_pkgs",
        "pool_units",
        units_searched.alias("units_searched"),
        alternative_count.alias("choices"),
        F.when(alternative_count == 0, reason).alias("no_choice_because"),
        "hit_sweep_limit",
    )


def collect_as_json(alternatives: DataFrame) -> DataFrame:
    """Return one row per code with its alternatives as a JSON array, for use in a report cell or ticket."""
    sorted_alternatives = F.sort_array(
        F.collect_list(F.struct(*alternatives.columns[1:]))
    )
    return alternatives.groupBy("invoice_code").agg(
        F.to_json(sorted_alternatives).alias("alternatives")
    )


def _is_count_feasible(unit_count: Column) -> Column:
    return F.col("billed_pkgs").between(
        1 - PACKAGE_COUNT_TOLERANCE, unit_count + PACKAGE_COUNT_TOLERANCE
    )
