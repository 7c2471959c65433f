"""Calendar arithmetic on month indexes: the integer number of months since January of year 0.

Integers are cheaper to group, compare and explode than dates, and are unaffected by time zones.
"""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    dayofmonth,
    explode,
    last_day,
    lit,
    month,
    sequence,
    when,
)


def to_month_index(day: Column | str) -> Column:
    return F.year(day) * 12 + month(day) - 1


def date_to_month_index(day: date) -> int:
    """Like `to_month_index`, but for a Python date."""
    return day.year * 12 + day.month - 1


def first_day_of_month(month_index: Column | str) -> Column:
    return add_months(lit(date(1970, 1, 1)), _to_column(month_index) - 1970 * 12)


def month_end(month_index: int) -> date:
    year, month_offset = divmod(month_index, 12)
    return date(year, month_offset + 1, calendar.monthrange(year, month_offset + 1)[1])


def explode_months(first: Column | str, last: Column | str) -> Column:
    """Generate one row per month from `first` to `last` inclusive, or no rows if the bounds are reversed or null."""
    first, last = _to_column(first), _to_column(last)
    return explode(when(first <= last, sequence(first, last)))


def whole_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the largest k such that `start` plus k months is on or before `end`; negative if `end` is earlier.

    The day of month is clamped in shorter months: 31 January plus one month is 28 February.
    """
    is_partial_month = (dayofmonth(end) < dayofmonth(start)) & (
        _to_column(end) != last_day(end)
    )
    return to_month_index(end) - to_month_index(start) - is_partial_month.cast("int")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
