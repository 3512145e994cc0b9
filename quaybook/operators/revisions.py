"""Upsert corrected and new cases into the master table and build their change history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.numbers import null_to_zero
from quaybook.functions.text import normalise_code
from quaybook.operators import cases
from quaybook.operators.master import with_sku
from quaybook.operators.reshape import union_all
from quaybook.operators.scale.hot_keys import find_hot_keys
from quaybook.operators.scale.ordering import (
    latest,
    row_count,
    with_preceding_aggregates,
)
from quaybook.sources.scratch import materialize

TRACKED_FIELDS = ("code_norm", "vendor", "pkg", "gw", "cbm", "sqm", "final_location")

INSERT = "INSERT"
UPDATE = "UPDATE"
UNCHANGED = "UNCHANGED"
MISSING = "MISSING"

# Nulls sort first, so register rows precede undated revisions, which precede dated ones.
_REVISION_ORDER = ("revised_at", "revision_id")


def revised_states(revisions: DataFrame) -> DataFrame:
    """Normalise revisions that identify a case to the master's columns. Also supports streaming DataFrames."""
    normalised = with_sku(revisions).select(
        "*", normalise_code("shipment_code").alias("code_norm"), cases.final_location()
    )
    return normalised.select("sku", *TRACKED_FIELDS, "revision_id", "revised_at")


def initial_states(master_cases: DataFrame) -> DataFrame:
    """Convert master rows to the `revised_states` schema, as baseline states that any revision supersedes."""
    return master_cases.select(
        "sku",
        *TRACKED_FIELDS,
        F.lit(None).cast("bigint").alias("revision_id"),
        F.lit(None).cast("timestamp").alias("revised_at"),
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the most recently revised state of each SKU, regardless of arrival order."""
    latest_by_sku = states.groupBy("sku").agg(
        F.max(F.struct(*_REVISION_ORDER, *TRACKED_FIELDS)).alias("state")
    )
    return latest_by_sku.select("sku", "state.*").select(*states.columns)


def upsert(
    target: DataFrame, source: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Upsert `fields` from `source` into `target` by SKU, keeping unmatched rows and adding a `change_type`.

    Both sides must have one row per `sku`. Other columns of `target` keep their values, and are null for a new SKU.
    """
    passthrough_cols = target.drop("sku", "change_type", *fields).columns
    joined = target.select(
        "sku", F.struct(*fields).alias("old"), *passthrough_cols
    ).join(source.select("sku", F.struct(*fields).alias("new")), "sku", "full")
    change_type = (
        F.when(F.col("old").isNull(), INSERT)
        .when(F.col("new").isNull(), MISSING)
        .when(F.col("old") == F.col("new"), UNCHANGED)
        .otherwise(UPDATE)
    )
    merged = joined.withColumns(
        {"state": F.coalesce("new", "old"), "change_type": change_type}
    )
    return merged.select("sku", "state.*", *passthrough_cols, "change_type")


def change_log(master_cases: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return every revision that inserted or updated a SKU, with the fields it changed."""
    revised = revised_states(revisions)
    hot_skus = find_hot_keys(revised, "sku")
    with_previous = with_preceding_aggregates(
        union_all(initial_states(master_cases), revised),
        "sku",
        _REVISION_ORDER,
        {"before": latest(*_REVISION_ORDER, *TRACKED_FIELDS)},
        hot_keys=hot_skus,
    )
    is_new = F.col("before").isNull()
    field_diffs = [
        F.when(is_new | ~F.col(name).eqNullSafe(F.col(f"before.{name}")), name)
        for name in TRACKED_FIELDS
    ]
    changes = with_previous.select(
        "sku",
        *_REVISION_ORDER,
        F.when(is_new, INSERT).otherwise(UPDATE).alias("change_type"),
        F.array_compact(F.array(*field_diffs)).alias("changed_fields"),
    ).filter(F.col("revision_id").isNotNull() & (F.size("changed_fields") > 0))
    if hot_skus:
        changes = materialize(changes)

    newest_first = [F.desc(name) for name in _REVISION_ORDER]
    numbered = with_preceding_aggregates(
        changes, "sku", _REVISION_ORDER, {"earlier": row_count()}, hot_keys=hot_skus
    )
    numbered = with_preceding_aggregates(
        numbered, "sku", newest_first, {"later": row_count()}, hot_keys=hot_skus
    )
    return numbered.select(
        "revision_id",
        "sku",
        (null_to_zero("earlier") + 1).alias("change_no"),
        "change_type",
        "changed_fields",
        "revised_at",
        F.col("later").isNull().alias("is_current"),
    )
