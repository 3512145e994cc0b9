"""Build each invoice code's candidate pool: the packing lines that could cover its billed quantities.

A line is a candidate if its code exactly matches one on the invoice, or if both share a shipment key
(the first four segments of a code). Joining on an OR condition would compare every code with every
line, so both conditions are encoded in a single join key, `link`. Each code is exploded to its join
keys and each line to its two keys, which allows an equi-join.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quaybook.functions import ColumnOrName
from quaybook.functions.codes import clean_code, split_code, expand_shorthand
from quaybook.functions.dates import month_start
from quaybook.functions.numbers import pass_fail, round_measure, sum_or_zero
from quaybook.operators.invoices import packing
from quaybook.operators.scale.hot_keys import find_hot_keys, salted_join

SUMMARY_COLUMNS = (
    "invoice_code",
    "vendor_code",
    "vendor_type",
    "billed_pkgs",
    "billed_gw",
    "billed_cbm",
    "pool_lines",
    "pool_pkgs",
    "pool_units",
    "pkg_status",
)

# Columns required by `Pools.members`. Codes with the same `pool` hash are interchangeable there.
CLAIM_COLUMNS = ("links", "shipment", "billing_month")

_SHIPMENT_KEY_PREFIX = "S"
_CODE_KEY_PREFIX = "C"


def expand_invoice_codes(invoice_lines: DataFrame) -> DataFrame:
    """Expand shorthand codes into one row per invoice code and full shipment code."""
    codes = (
        invoice_lines.select(F.col("shipment_code").alias("invoice_code"))
        .dropna()
        .distinct()
    )
    expanded = codes.select(
        "invoice_code",
        F.posexplode(expand_shorthand("invoice_code")).alias("index", "full_code"),
    )
    return expanded.select(
        "invoice_code", "full_code", (F.col("index") == 0).alias("is_first")
    )


def aggregate_by_invoice_code(
    invoice_lines: DataFrame, vendor_codes: DataFrame
) -> DataFrame:
    """Return one row per raw invoice code with its billed totals and join keys (`links`)."""
    codes = _group_by_invoice_code(invoice_lines).agg(
        sum_or_zero("pkgs").alias("billed_pkgs"),
        round_measure(sum_or_zero("weight_kg")).alias("billed_gw"),
        round_measure(sum_or_zero("cbm")).alias("billed_cbm"),
        F.min("line_id").alias("first_line_id"),
        month_start(
            F.min_by("operation_date", _line_id_if_not_null("operation_date"))
        ).alias("billing_month"),
    )
    return packing.with_vendor_type(
        _with_join_keys(codes), vendor_codes, "vendor_code"
    ).withColumn(
        "links", F.when(F.col("vendor_type") != packing.UNLISTED_VENDOR, F.col("links"))
    )


def billing_details(invoice_lines: DataFrame) -> DataFrame:
    """Return each invoice code's first non-null `warehouse`, last non-null `operation_date` and `billing_runs`."""
    return _group_by_invoice_code(invoice_lines).agg(
        F.min_by("warehouse", _line_id_if_not_null("warehouse")).alias("warehouse"),
        F.max_by("operation_date", _line_id_if_not_null("operation_date")).alias(
            "operation_date"
        ),
        F.sort_array(F.collect_set("rev_no")).alias("billing_runs"),
    )


class Pools:
    """Candidate pools for all invoice codes.

    Args:
        same_month_only: include only lines received in the code's billing month, if it has one.
    """

    def __init__(
        self,
        invoice_lines: DataFrame,
        packing_lines: DataFrame,
        vendor_codes: DataFrame,
        same_month_only: bool = False,
    ) -> None:
        self.codes = aggregate_by_invoice_code(invoice_lines, vendor_codes)
        self.invoice_lines = invoice_lines
        self._same_month_only = same_month_only
        self._packing_lines = packing_lines
        self._line_shipment = _shipment_key(packing.line_segments())
        month_cols = (
            [month_start("received_at").alias("line_month")] if same_month_only else []
        )
        self._offer_key = [
            "link",
            "line_shipment",
            *(["line_month"] if same_month_only else []),
        ]
        self.lines = packing_lines.select(
            "packing_id",
            F.col("shipment_code").alias("packing_code"),
            self._line_shipment.alias("line_shipment"),
            *month_cols,
            "pkg",
            "gw",
            "cbm",
            "received_at",
            "loc",
        )

    @cached_property
    def totals(self) -> DataFrame:
        """Invoice codes with their pool sizes, total weights and volumes, and `pkg_status`.

        Lines are pre-aggregated before the join, so a large shipment yields one row per code and join key.
        `pool` identifies the pool by a 128-bit hash of the join keys that contribute at least one line.
        """
        has_units = packing.unit_count() > 0
        is_measured = packing.is_measured()
        measures = {
            "pool_lines": F.lit(1),
            "pool_pkgs": F.col("pkg"),
            "pool_units": packing.unit_count(),
            "units_gw": F.when(has_units, F.col("gw")),
            "units_cbm": F.when(has_units, F.col("cbm")),
            "measured_lines": is_measured.cast("int"),
            "lines_gw": F.when(is_measured, F.col("gw")),
            "lines_cbm": F.when(is_measured, F.col("cbm")),
        }
        lines_by_key = explode_join_keys(self.lines).groupBy(*self._offer_key)
        key_totals = lines_by_key.agg(
            *[F.sum(measure).alias(name) for name, measure in measures.items()]
        )
        # Codes without join keys get a placeholder key, derived from the code, that matches no line. A null
        # would give the same result, but would skew the join by sending all such codes to one task.
        keyed_codes = self.codes.withColumn(
            "link", F.explode_outer("links")
        ).withColumn("link", F.coalesce("link", _join_key("?", "invoice_code")))
        has_matches = self._admits() & F.col("pool_lines").isNotNull()
        month_cols = ["billing_month"] if self._same_month_only else []
        hashes = [
            F.bit_xor(F.when(has_matches, F.xxhash64(F.lit(seed), "link", *month_cols)))
            for seed in (0, 1)
        ]
        return (
            salted_join(
                keyed_codes,
                key_totals,
                "link",
                "left",
                hot_keys=self.much_claimed_links,
                spread_by="invoice_code",
            )
            .groupBy(*self.codes.columns)
            .agg(
                F.concat_ws(":", *hashes).alias("pool"),
                *[
                    sum_or_zero(F.when(self._admits(), F.col(name))).alias(name)
                    for name in measures
                ],
            )
            .withColumn(
                "pkg_status", pass_fail(F.col("pool_pkgs") >= F.col("billed_pkgs"))
            )
        )

    def summary(self) -> DataFrame:
        """Return each code's billed totals, its pool size, and whether the pool has enough packages."""
        return self.totals.select(*SUMMARY_COLUMNS)

    def members(self, codes: DataFrame, limit_per_key: int | None = None) -> DataFrame:
        """Join each row of `codes` to every line in its pool. Requires the `CLAIM_COLUMNS` from `totals`.

        Args:
            limit_per_key: use only the first N lines with packages per join key, which include the pool's first N.
        """
        keyed_codes = codes.withColumn("link", F.explode("links"))
        keyed_lines = explode_join_keys(self.lines)
        if limit_per_key:
            rank = F.row_number().over(
                Window.partitionBy(*self._offer_key).orderBy("packing_id")
            )
            ranked = keyed_lines.filter(packing.unit_count() > 0).withColumn(
                "rank", rank
            )
            keyed_lines = ranked.filter(F.col("rank") <= limit_per_key).drop("rank")
        joined = salted_join(
            keyed_lines,
            keyed_codes,
            "link",
            "inner",
            hot_keys=self.hot_links,
            spread_by="packing_id",
        )
        return joined.filter(self._admits())

    @cached_property
    def hot_links(self) -> list:
        """Hot join keys in the packing lines, which require a salted join."""
        return find_hot_keys(
            self._packing_lines,
            F.explode(_line_join_keys("shipment_code", self._line_shipment)),
        )

    @cached_property
    def much_claimed_links(self) -> list:
        """Hot join keys in the invoice lines, whose codes must be distributed across tasks."""
        raw_codes = self.invoice_lines.select(
            F.col("shipment_code").alias("invoice_code")
        )
        return find_hot_keys(raw_codes, F.explode("links"), prepare=_with_join_keys)

    def _admits(self) -> Column:
        """Build the pool membership filter. A line matching on both shipment and code counts once, by shipment."""
        same_shipment = (F.col("line_shipment") == F.col("shipment")).eqNullSafe(True)
        is_member = F.col("link").startswith(_SHIPMENT_KEY_PREFIX) | ~same_shipment
        if self._same_month_only:
            is_member &= F.col("billing_month").isNull() | (
                F.col("billing_month") == F.col("line_month")
            )
        return is_member


def explode_join_keys(lines: DataFrame) -> DataFrame:
    """Return one row per packing line and non-null join key (`link`)."""
    keyed_lines = lines.withColumn(
        "link", F.explode(_line_join_keys("packing_code", "line_shipment"))
    )
    return keyed_lines.filter(F.col("link").isNotNull())


def _with_join_keys(codes: DataFrame) -> DataFrame:
    """Derive `full_codes`, `vendor_code`, `shipment` and `links` from `invoice_code`."""
    codes = codes.withColumn("full_codes", expand_shorthand("invoice_code"))
    codes = codes.withColumn("pieces", split_code(clean_code(F.get("full_codes", 0))))
    segments = [F.get("pieces", index) for index in range(4)]
    codes = codes.withColumns(
        {"vendor_code": segments[2], "shipment": _shipment_key(segments)}
    ).drop("pieces")
    code_keys = F.transform(
        "full_codes", lambda code: _join_key(_CODE_KEY_PREFIX, code)
    )
    return codes.withColumn(
        "links",
        F.array_compact(
            F.array_append(code_keys, _join_key(_SHIPMENT_KEY_PREFIX, "shipment"))
        ),
    )


def _group_by_invoice_code(invoice_lines: DataFrame) -> GroupedData:
    lines_with_code = invoice_lines.filter(F.col("shipment_code").isNotNull())
    return lines_with_code.groupBy(F.col("shipment_code").alias("invoice_code"))


def _line_id_if_not_null(col_name: str) -> Column:
    return F.when(F.col(col_name).isNotNull(), F.col("line_id"))


def _shipment_key(segments: list[Column]) -> Column:
    """Concatenate the first four segments. The key is null if any is missing, so it never matches."""
    project, lot, vendor_code, number = segments[:4]
    hyphen = F.lit("-")
    return F.concat(project, hyphen, lot, hyphen, vendor_code, hyphen, number)


def _join_key(prefix: str, value: ColumnOrName) -> Column:
    return F.concat(F.lit(prefix), value)


def _line_join_keys(code: ColumnOrName, shipment: ColumnOrName) -> Column:
    return F.array(
        _join_key(_CODE_KEY_PREFIX, code), _join_key(_SHIPMENT_KEY_PREFIX, shipment)
    )
