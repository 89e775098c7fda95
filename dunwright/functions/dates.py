"""Conversions for integer-encoded dates and UTC timestamps. All are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunwright.functions.numbers import integer_divide

SECONDS_PER_DAY = 86_400


def date_in_month(year_month: Column, day: Column) -> Column:
    """Build a date from a yyyyMM integer and a day of the month. Return null if the date is invalid."""
    year = integer_divide(year_month, 100)
    month = year_month % 100
    is_valid_month = year.between(1000, 9999) & month.between(1, 12)
    month_start = F.when(is_valid_month, F.make_date(year, month, F.lit(1)))
    return F.when(
        day.between(1, F.dayofmonth(F.last_day(month_start))),
        F.date_add(month_start, day - 1),
    )


def date_of_day(day: Column) -> Column:
    """Convert a yyyyMMdd integer to a date. Return null if the date is invalid."""
    return date_in_month(integer_divide(day, 100), day % 100)


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on `day` as a timestamp literal suitable for predicate pushdown."""
    return F.lit(datetime.combine(day, time.min, UTC))
