"""Numeric parsing for dirty input, safe division, bucketing and pass/fail statuses."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaybook.functions import ColumnOrName, as_column

PASS = "PASS"
FAIL = "FAIL"

_PLAIN_NUMBER_PATTERN = r"\A(-?[0-9]+)(\.[0-9]+)?\z"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinity, which represent empty cells, with null. Spark orders NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def parse_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign and decimal part; '1,250.5' and '12 kg' return null."""
    text = as_column(text)
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), finite(text.try_cast("double")))


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse like `parse_number`, truncating the decimal part; return null on int overflow."""
    return F.regexp_extract(text, _PLAIN_NUMBER_PATTERN, 1).try_cast("int")


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def round_measure(value: ColumnOrName) -> Column:
    """Round to six decimal places so that floating-point summation order does not affect comparisons."""
    return F.round(value, 6)


def total_error(
    err_gw: ColumnOrName = "err_gw", err_cbm: ColumnOrName = "err_cbm"
) -> Column:
    """Add the absolute weight and volume errors, treating null as 0."""
    return round_measure(F.abs(null_to_zero(err_gw)) + F.abs(null_to_zero(err_cbm)))


def band(
    value: ColumnOrName, upper_bounds: Sequence[float], labels: Sequence
) -> Column:
    """Return the label of the first upper bound above `value`; null and all other values get the last label."""
    value = as_column(value)
    branches = [
        F.when(value < bound, label)
        for bound, label in zip(upper_bounds, labels[:-1], strict=True)
    ]
    return F.coalesce(*branches, F.lit(labels[-1]))


def pass_fail(condition: Column) -> Column:
    """Return 'PASS' where the condition is true and 'FAIL' where it is false or null."""
    return F.when(condition, PASS).otherwise(FAIL)
