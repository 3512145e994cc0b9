"""Date parsing for dirty input, plus month, duration and calendar helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaybook.functions import ColumnOrName, as_column
from quaybook.settings import Period

# Spark's casts also accept strings such as '2024' or '2024-3-1x', so validate the format first.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
_DAY_MONTH_PATTERN = r"\A[0-9]{1,2}-[A-Za-z]{3}\z"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-dd or yyyy-MM-dd HH:mm:ss string; return null for anything else."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_date(text: ColumnOrName, default_year: int) -> Column:
    """Parse a date from a `parse_timestamp` format, or from a string like '14-Mar' using `default_year`."""
    text = as_column(text)
    with_year = F.concat(text, F.lit(f"-{default_year}"))
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("date")).when(
        text.rlike(_DAY_MONTH_PATTERN), F.try_to_date(with_year, "d-MMM-yyyy")
    )


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate to the first day of the month. Cheaper to compute and group by than `year_month`."""
    return F.trunc(timestamp, "month")


def year_month(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return F.date_format(timestamp, "yyyy-MM")


def hours(num_hours: int) -> Column:
    """Return an interval of `num_hours` hours for timestamp arithmetic."""
    return F.make_dt_interval(hours=F.lit(num_hours))


def full_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the full 24-hour periods between two timestamps; unlike `datediff`, 23:00 to 01:00 returns 0."""
    return F.extract(F.lit("day"), as_column(end) - as_column(start))


def month_sequence(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return an array with the first day of every month that overlaps the date range."""
    return F.sequence(
        month_start(start_date), month_start(end_date), F.expr("INTERVAL 1 MONTH")
    )


def months_in_period(period: Period) -> Column:
    """Return an array with the first day of every month in the period."""
    return month_sequence(F.lit(period.first_day), F.lit(period.last_day))


def days_in_period(period: Period) -> Column:
    """Return an array of all dates in the period."""
    return F.sequence(F.lit(period.first_day), F.lit(period.last_day))
