"""Date parsing from day and month strings, and time arithmetic independent of the session zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    find_in_set,
    get,
    hour,
    lit,
    lower,
    make_date,
    make_timestamp_ntz,
    when,
)

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def date_from_parts(day: Column, month: Column, year: int, fallback: date) -> Column:
    """Build a date in `year` from a 1-2 digit day and a case-insensitive three-letter month.

    Returns `fallback` for any other input, including a day that is out of range for the month.
    """
    day_n = when(day.rlike(r"\A[0-9]{1,2}\z"), day).cast("int")
    month_n = find_in_set(lower(month), lit(",".join(MONTHS)))
    # An unknown month maps to index 0, where a length of zero makes every day invalid.
    month_lengths = [0, *(calendar.monthrange(year, n)[1] for n in range(1, 13))]
    is_valid = (day_n >= 1) & (day_n <= get(lit(month_lengths), month_n))
    return when(is_valid, make_date(lit(year), month_n, day_n)).otherwise(
        date_literal(fallback)
    )


def date_literal(value: date) -> Column:
    """Return a date literal that is independent of the time zone."""
    return lit(value.isoformat()).cast("date")


def format_iso_date(date_col: Column) -> Column:
    """Format a date as YYYY-MM-DD."""
    return date_col.cast("string")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. Avoids `date_trunc`, which uses the session zone."""
    zero = lit(0)
    return make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        hour(timestamp),
        zero,
        zero,
    )
