"""Distributed swap search for pools too large for one task. Results match the single-task search.

Each search step (`choice`) selects the unused package closest to a target weight and volume.
The search first runs on a small working set of lines (`known`). The full pool, in chunks distributed
across the cluster, is then scanned for lines that would have been selected at any step. These candidates
are added to the working set and the search repeats until none are found. Each iteration finalises at least
one more step, and usually most of them. The working set grows with the subset size, not the pool size.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions.numbers import null_to_zero
from quaybook.operators.invoices import subsets
from quaybook.operators.reshape import struct_fields, union_all
from quaybook.operators.scale.hot_keys import MAX_HOT_KEYS, join_group_stats
from quaybook.operators.scale.ordering import (
    MergeableAggregate,
    with_preceding_aggregates,
)
from quaybook.session import get_shuffle_partitions
from quaybook.sources.scratch import materialize, materialize_with_metric

# Candidates kept per step. The extras cover the slightly different targets of the next iteration.
_CANDIDATES_PER_CHOICE = 32

_LINE_COLUMNS = ("first_no", "packing_id", "units", "gw", "cbm")
_CANDIDATE_SCHEMA = (
    "request string, choice int, value double, quota long, "
    "first_no long, packing_id long, units int, gw double, cbm double"
)


def swap_search(requests: DataFrame, lines: DataFrame, max_sweeps: int) -> DataFrame:
    """Run the distributed swap search and return each `request` with the fields of its `subsets.Pick`.

    Args:
        requests: one row per request, with `item_count` and the billing fields required by `subsets`.
        lines: pool lines, with columns `request`, `packing_id`, `units`, `gw`, `cbm` and the request's `chunk_units`.
    """
    chunks = materialize(_chunk_lines(requests, lines))
    leading_lines = F.filter(
        "chunk", lambda line: line["first_no"] <= F.col("billed_pkgs")
    )
    seed_lines = join_group_stats(chunks, requests, ["request"]).select(
        "request", F.inline(leading_lines)
    )
    active_searches = requests.join(
        _collect_lines_by_request(seed_lines, "known"), "request"
    )
    converged = []
    while True:
        trials = materialize(_search_known_lines(active_searches, max_sweeps))
        candidates, unconverged_count = materialize_with_metric(
            _collect_lines_by_request(_find_better_candidates(chunks, trials), "new"),
            F.count("*"),
        )
        converged.append(trials.join(candidates, "request", "left_anti"))
        if not unconverged_count:
            break
        active_searches = trials.join(candidates, "request").select(
            *requests.columns, F.sort_array(F.concat("known", "new")).alias("known")
        )
    return union_all(*converged).select("request", "trial.*").drop("choices")


def _chunk_lines(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Group lines into arrays of bounded size, adding the pool position of each line's first unit as `first_no`."""
    largest_requests = [
        row.request
        for row in requests.orderBy(F.desc("item_count"))
        .select("request")
        .take(MAX_HOT_KEYS)
    ]
    units_before = {"before": MergeableAggregate(F.sum, F.col("units"))}
    with_offsets = with_preceding_aggregates(
        lines, "request", ["packing_id"], units_before, hot_keys=largest_requests
    )
    return (
        with_offsets.withColumn("first_no", null_to_zero("before") + 1)
        .groupBy("request", F.floor(F.col("first_no") / F.col("chunk_units")))
        .agg(F.sort_array(F.collect_list(F.struct(*_LINE_COLUMNS))).alias("chunk"))
        .select("request", "chunk")
        .repartition(get_shuffle_partitions(lines.sparkSession))
    )


def _collect_lines_by_request(lines: DataFrame, output_col: str) -> DataFrame:
    return lines.groupBy("request").agg(
        F.sort_array(F.collect_set(F.struct(*_LINE_COLUMNS))).alias(output_col)
    )


def _search_known_lines(searches: DataFrame, max_sweeps: int) -> DataFrame:
    """Add a `trial` column with the subset found in the working set and a flat array of four values per step."""

    def search_pool(pool):
        steps = []
        return *subsets.find_subset(
            pool, pool, pool.first_no, False, max_sweeps, steps.append
        ), np.ravel(steps)

    @F.pandas_udf(f"{subsets.PICK_SCHEMA}, choices array<double>")
    def search_udf(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            map(search_pool, batch.itertuples()),
            columns=[*subsets.Pick._fields, "choices"],
        )

    request_cols = [name for name in searches.columns if name != "known"]
    return searches.withColumn(
        "trial",
        search_udf(F.struct(*request_cols, *struct_fields("known", *_LINE_COLUMNS))),
    )


def _find_better_candidates(chunks: DataFrame, trials: DataFrame) -> DataFrame:
    """For each search step, return the top lines outside the working set that outrank the selected line."""

    def scan_chunk(chunk) -> pd.DataFrame:
        is_new = ~np.isin(chunk.first_no, chunk.known_no)
        lines = {name: getattr(chunk, name)[is_new] for name in _LINE_COLUMNS}
        improvements = subsets.find_better_candidates(
            chunk,
            lines["first_no"],
            lines["gw"],
            lines["cbm"],
            chunk.choices.reshape(-1, 4),
        )
        top_candidates = {}
        for step, indices, scores in improvements:
            # A subset far from its target selects the same extreme lines at every step, so keep enough
            # candidates from the first improvable step to fill the whole subset.
            quota = _CANDIDATES_PER_CHOICE + (
                0 if top_candidates else chunk.billed_pkgs
            )
            for position in np.lexsort((lines["first_no"][indices], scores))[:quota]:
                top_candidates.setdefault(
                    indices[position], (chunk.request, step, scores[position], quota)
                )
        candidates_pdf = pd.DataFrame(
            top_candidates.values(),
            index=list(top_candidates),
            columns=["request", "choice", "value", "quota"],
        )
        return candidates_pdf.join(pd.DataFrame(lines))

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from map(scan_chunk, batch.itertuples())

    request_cols = [name for name in trials.columns if name not in ("known", "trial")]
    search_state = trials.select(
        *request_cols, "trial.choices", F.col("known.first_no").alias("known_no")
    )
    scan_input = join_group_stats(chunks, search_state, ["request"]).select(
        *search_state.columns, *struct_fields("chunk", *_LINE_COLUMNS)
    )
    rank = F.row_number().over(
        Window.partitionBy("request", "choice").orderBy("value", "first_no")
    )
    return (
        scan_input.mapInPandas(process_batches, _CANDIDATE_SCHEMA)
        .withColumn("rank", rank)
        .where("rank <= quota")
    )
