"""Daily warehouse occupancy.

Visits are never exploded into one row per day. Each produces one delta on arrival and one on departure;
the deltas are summed per day, and a running sum over the calendar gives the stock level.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaybook.functions.dates import days_in_period, year_month
from quaybook.functions.numbers import null_to_zero, round_measure
from quaybook.network import Network
from quaybook.operators import cases
from quaybook.operators.reshape import build_grid, record, union_all
from quaybook.settings import CLOSING_DATE, REPORTING_PERIOD, Period

CAPACITY_WARNING_SHARE = 0.85

# Inputs to the flat daily charge: floor area per package, and the mean daily rate across warehouses.
SQM_PER_PACKAGE = 0.5
MEAN_DAILY_RATE = 29.0


def stock_changes(
    visits: DataFrame, network: Network, measures: Mapping[str, Column]
) -> DataFrame:
    """Convert each warehouse visit's measures to deltas timestamped `at`: added on arrival, subtracted on departure."""
    endpoints = F.array(
        record(at="arrived_at", sign=F.lit(1)), record(at="left_at", sign=F.lit(-1))
    )
    events = visits.filter(F.col("loc").isin(network.warehouse_names)).select(
        "*", F.inline(endpoints)
    )
    deltas = [
        (value * F.col("sign").cast("bigint")).alias(name)
        for name, value in measures.items()
    ]
    return events.filter(F.col("at").isNotNull()).select(
        F.col("loc").alias("warehouse"), "at", *deltas
    )


def running_totals(
    changes: DataFrame, network: Network, date_col: str, calendar: Column
) -> DataFrame:
    """Compute the running total of each measure column for every warehouse and calendar date."""
    measures = [name for name in changes.columns if name not in ("warehouse", date_col)]
    clamped = changes.filter(F.col(date_col) <= F.array_max(calendar)).withColumn(
        date_col, F.greatest(date_col, F.array_min(calendar))
    )
    date_spine = build_grid(
        changes.sparkSession,
        warehouse=F.lit(network.warehouse_names),
        **{date_col: calendar}
    )
    window = Window.partitionBy("warehouse").orderBy(date_col)
    return (
        union_all(clamped, date_spine)
        .groupBy("warehouse", date_col)
        .agg(
            *[
                null_to_zero(F.sum(F.sum(name)).over(window)).alias(name)
                for name in measures
            ]
        )
    )


def warehouse_days(
    register: DataFrame, network: Network, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return daily cases, packages and floor area per warehouse, flagging days above the capacity warning threshold."""
    visits = cases.visits(
        register, network.locations, cases.packages(), cases.floor_area()
    )
    measures = {
        "cases": F.lit(1),
        "packages": F.col("packages"),
        "used_sqm": F.col("area_sqm"),
    }
    changes = (
        stock_changes(visits, network, measures)
        .withColumn("day", F.to_date("at"))
        .drop("at")
    )
    threshold = round_measure(
        network.warehouse_term("warehouse", "capacity_sqm") * CAPACITY_WARNING_SHARE
    )
    return (
        running_totals(changes, network, "day", days_in_period(period))
        .withColumn("used_sqm", F.round("used_sqm", 4))
        .withColumn("over_limit", F.col("used_sqm") > threshold)
    )


def daily_charges(
    register: DataFrame, network: Network, closing_date: date = CLOSING_DATE
) -> DataFrame:
    """Compute the flat daily charge for all packages received so far at any location, up to the closing date."""
    window = Window.orderBy("day")
    cumulative_arrivals = (
        register.select(
            F.to_date(cases.first_arrival(network.freight_locations)).alias("day"),
            cases.packages(),
        )
        .filter(F.col("day") <= closing_date)
        .groupBy("day")
        .agg(F.sum(F.sum("packages")).over(window).alias("packages"))
    )
    valid_until = F.coalesce(
        F.date_sub(F.lead("day").over(window), 1), F.lit(closing_date)
    )
    forward_filled = cumulative_arrivals.withColumn("until", valid_until).select(
        F.explode(F.sequence("day", "until")).alias("day"), "packages"
    )
    return (
        forward_filled.withColumn("sqm", F.col("packages") * SQM_PER_PACKAGE)
        .withColumn("charge", F.col("sqm") * MEAN_DAILY_RATE)
        .withColumn("cumulative_charge", F.sum("charge").over(window))
    )


def monthly_charges(charges: DataFrame) -> DataFrame:
    """Aggregate the output of `daily_charges` by month."""
    return charges.groupBy(year_month("day").alias("year_month")).agg(
        F.count("*").alias("days"),
        F.sum("packages").alias("package_days"),
        F.sum("sqm").alias("sqm_days"),
        F.sum("charge").alias("total_charge"),
        F.avg("charge").alias("avg_charge"),
        F.max("charge").alias("peak_charge"),
        F.min("charge").alias("lowest_charge"),
    )
