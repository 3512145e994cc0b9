"""Audit cases that are missing from the latest stock count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.network import Network
from quaybook.operators import stock
from quaybook.operators.master import with_sku
from quaybook.operators.reshape import union_all
from quaybook.operators.tracking import AT_SITE
from quaybook.sources.scratch import materialize

# Possible explanations for a missing case, from most to least reliable.
EXPLANATIONS = ("DISPATCHED", "DELIVERED", "TRACKED_TO_SITE")
UNACCOUNTED = "UNACCOUNTED"


def audit_missing_stock(
    stock_rows: DataFrame, register: DataFrame, events: DataFrame, network: Network
) -> DataFrame:
    """Return one row per SKU last seen before the latest stock count, with its `finding`.

    An exit sheet, a site arrival in the register or a scan at a site explains the absence if it is dated on or
    after `last_seen`. Evidence is deduplicated by day, so its size per SKU is bounded by the date range.
    """

    def extract_evidence(df: DataFrame, explanation: str, days: Column) -> DataFrame:
        rank = F.lit(EXPLANATIONS.index(explanation))
        return with_sku(df).select(
            "sku",
            rank.alias("rank"),
            F.explode_outer(days.cast("array<date>")).alias("day"),
        )

    stock_by_location = materialize(
        stock.aggregate_by_location(stock.sightings(stock_rows))
    )
    evidence = union_all(
        extract_evidence(
            stock_by_location.filter(F.col("direction") == stock.OUT),
            "DISPATCHED",
            F.col("days"),
        ),
        extract_evidence(
            register,
            "DELIVERED",
            F.array_compact(F.array(*[site.arrival for site in network.sites])),
        ),
        extract_evidence(
            events.filter(F.col("stage") == AT_SITE), "TRACKED_TO_SITE", F.array("ts")
        ),
    )
    evidence_by_sku = evidence.groupBy("sku").agg(
        F.collect_set(F.struct("rank", "day")).alias("clues"),
        F.bool_or(F.col("rank") == EXPLANATIONS.index("DELIVERED")).alias("registered"),
    )
    missing = stock.with_latest_date(
        stock.latest_observations(stock_by_location)
    ).filter(F.col("last_seen") < F.col("latest_date"))
    best_evidence = F.array_min(
        F.filter("clues", lambda item: item["day"] >= F.col("last_seen"))
    )
    return missing.join(evidence_by_sku, "sku", "left").select(
        "sku",
        "last_seen",
        "last_location",
        F.datediff("latest_date", "last_seen").alias("days_absent"),
        F.coalesce(
            F.get(F.lit(list(EXPLANATIONS)), best_evidence["rank"]), F.lit(UNACCOUNTED)
        ).alias("finding"),
        best_evidence["day"].alias("evidence_on"),
        F.col("registered").eqNullSafe(True).alias("registered"),
    )
