"""Forecast floor area usage and charges for each warehouse."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions.numbers import null_to_zero
from quaybook.network import Network
from quaybook.operators import occupancy
from quaybook.settings import REPORTING_PERIOD, Period
from quaybook.sources.tables import Tables

# The level is the mean of the last four weeks, which smooths out individual shipments; the trend is fitted
# on the last year. Stock plateaus as a project matures, so the trend is damped by a daily factor.
LEVEL_DAYS = 28
TREND_DAYS = 365
DAILY_DAMPING = 0.99


def area_cost_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    known_until: date = date(2025, 4, 30),
    months: int = 3
) -> DataFrame:
    """Forecast each warehouse's floor area and charge for the next month ends, alongside the actual area."""
    tables = Tables(spark, data_dir)
    period = Period(REPORTING_PERIOD.first_day, known_until + timedelta(31 * months))
    daily_usage_df = occupancy.warehouse_days(tables.register, tables.network, period)
    return forecast_month_ends(daily_usage_df, tables.network, known_until, months)


def forecast_month_ends(
    daily_usage_df: DataFrame, network: Network, known_until: date, months: int
) -> DataFrame:
    """Forecast `used_sqm` per warehouse with a damped trend. Rows after `known_until` only supply actuals."""
    days_ahead = F.datediff("day", F.lit(known_until))
    warehouse_window = Window.partitionBy("warehouse")

    def trailing_usage(num_days: int) -> Column:
        return F.when(days_ahead.between(1 - num_days, 0), F.col("used_sqm"))

    fitted_df = daily_usage_df.withColumns(
        {
            "level": null_to_zero(
                F.avg(trailing_usage(LEVEL_DAYS)).over(warehouse_window)
            ),
            "slope": null_to_zero(
                F.regr_slope(trailing_usage(TREND_DAYS), days_ahead).over(
                    warehouse_window
                )
            ),
        }
    )
    damped_days = (
        DAILY_DAMPING
        * (1 - F.pow(DAILY_DAMPING, days_ahead + LEVEL_DAYS / 2))
        / (1 - DAILY_DAMPING)
    )
    forecast = F.round(
        F.greatest(F.col("level") + F.col("slope") * damped_days, F.lit(0.0)), 4
    )
    rate = network.warehouse_term("warehouse", "area_rate")
    last_month_end = F.last_day(
        F.add_months(F.lit(known_until + timedelta(1)), months - 1)
    )
    is_forecast_date = (
        (F.col("day") == F.last_day("day"))
        & (days_ahead > 0)
        & (F.col("day") <= last_month_end)
    )
    return fitted_df.filter(is_forecast_date).select(
        "warehouse",
        F.col("day").alias("month_end"),
        F.col("used_sqm").alias("actual_sqm"),
        rate.alias("rate"),
        forecast.alias("forecast_sqm"),
        (forecast * rate).alias("forecast_charge"),
    )
