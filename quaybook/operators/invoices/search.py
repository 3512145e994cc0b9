"""Find the subset of packages that sums to each invoice code's billed totals.

Pool totals determine the strategy for each code before any lines are collected:

- No search is needed if the code bills no packages, the entire pool, or more than the pool contains.
- A pool within the pool limit is collected once per batch of codes that share it, and
  searched by `subsets`.
- A larger pool stays distributed and is searched by `large_pools`.
"""

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions.numbers import round_measure
from quaybook.operators.invoices import large_pools, packing, subsets
from quaybook.operators.invoices.pools import CLAIM_COLUMNS, Pools
from quaybook.operators.reshape import struct_fields, record, union_all
from quaybook.session import run_concurrently, get_shuffle_partitions
from quaybook.settings import DEFAULT_SETTINGS, Settings
from quaybook.sources.scratch import materialize_with_metric

# Measured in packages, each using up to about 200 bytes of task memory. The limit never affects results.
POOL_LIMIT_CONF = "spark.quaybook.poolLimit"
_DEFAULT_POOL_LIMIT = 500_000
_CHUNKS_PER_POOL_LIMIT = 100

# Codes that share a pool are split into batches of this size, each searched by one task.
_CODES_PER_BATCH = 256
_BATCH_KEY = ("pool", "whole_lines", "part", "batch")

_BILL_COLUMNS = (
    "billed_pkgs",
    "billed_gw",
    "billed_cbm",
    "gw_tol",
    "cbm_tol",
    "mean_gw",
    "mean_cbm",
    "item_count",
)


def attempt(
    name: str | Column, gw_tol: Column, cbm_tol: Column, whole_lines: bool = False
) -> Column:
    """Build a struct describing a match attempt: its tolerances and whether to match whole lines or packages."""
    return record(
        attempt=F.lit(name),
        gw_tol=gw_tol,
        cbm_tol=cbm_tol,
        whole_lines=F.lit(whole_lines),
    )


def search(
    pools: Pools,
    codes: DataFrame,
    *attempts: Column,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one search result per code and non-null attempt.

    Adds `item_count`, the selected totals `picked_gw` and `picked_cbm`, `err_gw` and `err_cbm` (selected minus
    billed), `found` and `hit_sweep_limit`. If no match is found, a swap search keeps its last selection,
    whereas an exact search selects nothing. A selection is either the entire pool (`takes_all`) or is listed
    in `picked` (the items' pool positions), with the corresponding `picked_lines` and `picked_unit_nos`.

    Args:
        codes: rows of `pools.totals`, plus any columns that the attempts reference.
        settings: only `exact_items` and `max_sweeps` are used.
    """

    def by_match_level(line_col: str, unit_col: str) -> Column:
        return F.when(F.col("whole_lines"), F.col(line_col)).otherwise(F.col(unit_col))

    item_count = F.col("item_count")
    billed_pkgs = F.col("billed_pkgs")
    total_gw = by_match_level("lines_gw", "units_gw")
    total_cbm = by_match_level("lines_cbm", "units_cbm")
    needs_search = (billed_pkgs >= 1) & (billed_pkgs < item_count)
    takes_all = (billed_pkgs >= 1) & (billed_pkgs == item_count)
    requests = (
        codes.select("*", F.inline(F.array_compact(F.array(*attempts))))
        .withColumn("request", F.concat_ws(":", "attempt", "invoice_code"))
        .withColumn("item_count", by_match_level("measured_lines", "pool_units"))
        .withColumns(
            {
                "mean_gw": F.try_divide(total_gw, item_count),
                "mean_cbm": F.try_divide(total_cbm, item_count),
            }
        )
        .withColumn("takes_all", takes_all)
    )
    pool_limit = int(
        codes.sparkSession.conf.get(POOL_LIMIT_CONF, str(_DEFAULT_POOL_LIMIT))
    )
    is_large = needs_search & (item_count > max(pool_limit, settings.exact_items))
    (requests, large_count), _ = run_concurrently(
        codes.sparkSession,
        lambda: materialize_with_metric(requests, F.count_if(is_large)),
        lambda: pools.hot_links,
    )

    full_pool_totals = {
        "picked_gw": F.when(takes_all, total_gw),
        "picked_cbm": F.when(takes_all, total_cbm),
    }
    results = [
        requests.where(~needs_search).withColumns(full_pool_totals),
        _search_collected_pools(
            pools, requests.where(needs_search & ~is_large), settings
        ),
    ]
    if large_count:
        large_requests = requests.where(is_large)
        # The selection is replicated to every chunk, so make chunks at least that large, capped at the pool limit.
        chunk_units = F.least(
            F.greatest(billed_pkgs, F.lit(pool_limit // _CHUNKS_PER_POOL_LIMIT)),
            F.lit(pool_limit),
        )
        lines = _pool_lines(
            pools,
            large_requests.withColumn("chunk_units", chunk_units),
            "request",
            "chunk_units",
        )
        picks = large_pools.swap_search(
            large_requests.select("request", *_BILL_COLUMNS), lines, settings.max_sweeps
        )
        results.append(large_requests.join(picks, "request"))
    return _judged(union_all(*results), settings.exact_items)


def _pool_lines(pools: Pools, claims: DataFrame, *keys: str) -> DataFrame:
    """Return the pool lines for each row of `claims`, with their `units` count and per-unit `gw` and `cbm`."""
    units = F.when(F.col("whole_lines"), packing.is_measured().cast("int")).otherwise(
        packing.unit_count()
    )
    return (
        pools.members(claims)
        .where(units > 0)
        .select(
            *keys,
            "packing_id",
            units.alias("units"),
            (F.col("gw") / units).alias("gw"),
            (F.col("cbm") / units).alias("cbm"),
        )
    )


def _batch_requests(pools: Pools, requests: DataFrame) -> DataFrame:
    """Return one row per batch with its `bills` and one request's `CLAIM_COLUMNS`. Pools with hot keys are salted."""
    has_hot_key = F.exists("links", lambda key: key.isin(pools.much_claimed_links))
    salt_buckets = F.when(
        has_hot_key, get_shuffle_partitions(requests.sparkSession)
    ).otherwise(1)
    row_index = (
        F.row_number().over(Window.partitionBy(*_BATCH_KEY[:-1]).orderBy("request")) - 1
    )
    return (
        requests.withColumn("part", F.pmod(F.xxhash64("request"), salt_buckets))
        .withColumn("batch", F.floor(row_index / _CODES_PER_BATCH))
        .groupBy(*_BATCH_KEY)
        .agg(
            F.collect_list(F.struct("request", *_BILL_COLUMNS)).alias("bills"),
            F.min(F.struct(*CLAIM_COLUMNS)).alias("claim"),
        )
        .select(*_BATCH_KEY, "bills", "claim.*")
    )


def _search_collected_pools(
    pools: Pools, requests: DataFrame, settings: Settings
) -> DataFrame:
    exact_items = settings.exact_items
    max_sweeps = settings.max_sweeps

    def search_pool(pool) -> Iterator[tuple]:
        start_positions = np.cumsum(pool.units) - pool.units + 1
        for bill in (SimpleNamespace(**fields) for fields in pool.bills):
            yield bill.request, *subsets.find_subset(
                bill, pool, start_positions, bill.item_count <= exact_items, max_sweeps
            )

    def search_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            picks = [
                result for pool in pdf.itertuples() for result in search_pool(pool)
            ]
            yield pd.DataFrame(picks, columns=["request", *subsets.Pick._fields])

    batches = _batch_requests(pools, requests)
    num_partitions = get_shuffle_partitions(requests.sparkSession)
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("packing_id", "units", "gw", "cbm"))
    )
    lines = _pool_lines(pools, batches, *_BATCH_KEY).repartition(
        num_partitions, *_BATCH_KEY
    )
    collected_pools = (
        lines.groupBy(*_BATCH_KEY)
        .agg(sorted_lines.alias("lines"))
        .join(batches, list(_BATCH_KEY))
    )
    search_inputs = collected_pools.select(
        "bills", *struct_fields("lines", "packing_id", "units", "gw", "cbm")
    )
    return requests.join(
        search_inputs.mapInPandas(
            search_partition, f"request string, {subsets.PICK_SCHEMA}"
        ),
        "request",
    )


def _judged(results: DataFrame, exact_items: int) -> DataFrame:
    def error(measure: str) -> Column:
        return round_measure(F.col(f"picked_{measure}") - F.col(f"billed_{measure}"))

    within_tolerance = (F.abs(error("gw")) <= F.col("gw_tol")) & (
        F.abs(error("cbm")) <= F.col("cbm_tol")
    )
    keep_selection = F.col("found") | (F.col("item_count") > exact_items)
    result_cols = {
        "takes_all": keep_selection & F.col("takes_all"),
        "hit_sweep_limit": F.col("hit_sweep_limit").eqNullSafe(True),
    }
    for name in ("picked", "picked_lines", "picked_unit_nos"):
        result_cols[name] = F.coalesce(F.when(keep_selection, F.col(name)), F.array())
    for measure in ("gw", "cbm"):
        result_cols[f"picked_{measure}"] = F.when(
            keep_selection, round_measure(f"picked_{measure}")
        )
        result_cols[f"err_{measure}"] = F.when(keep_selection, error(measure))
    return (
        results.withColumn("found", within_tolerance.eqNullSafe(True))
        .withColumns(result_cols)
        .drop("request")
    )
