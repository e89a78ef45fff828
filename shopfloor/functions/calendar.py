"""Calendar helpers (session time zone is UTC, so timestamps are wall-clock)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_c(col)), "month")


def week_start(col) -> Column:
    """Monday of the week of a date, as a date."""
    return F.to_date(F.date_trunc("week", _c(col)))


def iso_weekday(col) -> Column:
    """ISO day of week: 1 for Monday to 7 for Sunday."""
    return (F.weekday(_c(col)) + 1).cast("int")


def weekday_name(col) -> Column:
    """English day name, 'Monday' to 'Sunday'."""
    return F.date_format(_c(col), "EEEE")


def year_start(year: int) -> Column:
    return F.make_date(F.lit(year), F.lit(1), F.lit(1))


def epoch_days(col) -> Column:
    """Whole days since 1970-01-01 of a date."""
    return F.datediff(_c(col), F.lit("1970-01-01").cast("date"))
