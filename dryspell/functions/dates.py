"""Column expressions for dates, months and periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    make_date,
    trunc,
    unix_seconds,
    when,
)

BEFORE = "before"
AFTER = "after"
DAYS_PER_WEEK = 7

_SECONDS_PER_DAY = 86_400


def parse_int_date(date_int: Column) -> Column:
    """Parse a yyyyMMdd integer as a date.

    Returns null unless the value has eight digits and is a valid calendar date.

    Date parts are extracted arithmetically, which is much cheaper than formatting and parsing a
    string. No step can fail for any integer, so the result is independent of ANSI mode and of
    Spark's subexpression evaluation order.
    """
    year = (date_int / 10_000).cast("int")
    month = (date_int / 100).cast("int") % 100
    day = date_int % 100
    month_start = make_date(year, when(month.between(1, 12), month), lit(1))
    date = date_add(month_start, day - 1)
    is_valid_day = day.between(1, 28) | (dayofmonth(date) == day)
    return when(date_int.between(10_000_000, 99_999_999) & is_valid_day, date)


def month_of(date: Column | str) -> Column:
    """Truncate a date to the first of the month, for use as a compact grouping key."""
    return trunc(date, "month")


def month_label(date: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date, "yyyy-MM")


def period_label(date: Column | str, split_year: int) -> Column:
    """Label dates through ``split_year`` as ``before`` and later ones as ``after``; keep nulls."""
    year = F.year(date)
    return when(year <= split_year, BEFORE).when(year > split_year, AFTER)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
