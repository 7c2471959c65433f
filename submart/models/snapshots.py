"""Point-in-time subscription snapshots for training models on subsequent outcomes."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    coalesce,
    col,
    date_sub,
    inline,
    lit,
    pmod,
    struct,
)

from submart.cleaning.ledger import FAILED_DAYS, PAID_DAYS, Ledger, count_days
from submart.cleaning.links import within_period
from submart.functions.cycles import cycle_months
from submart.functions.months import (
    month_end,
    date_to_month_index,
    whole_months_between,
)
from submart.schemas import FAILED, SUCCESS

# Transaction statuses that a model's ledger must include.
ATTEMPT_STATUSES = (SUCCESS, FAILED)
RECENT_DAYS = 90


class Period(NamedTuple):
    """A prediction window: data known at the end of `day` is used to predict outcomes through `until`."""

    day: date
    until: date


def periods_before(as_of: date, months: int, count: int) -> list[Period]:
    """Return consecutive periods that start on month ends, latest first. The latest period ends on `as_of`."""
    start_dates = [
        month_end(date_to_month_index(as_of) - n * months) for n in range(1, count + 1)
    ]
    return [
        Period(start, end) for start, end in zip(start_dates, [as_of, *start_dates])
    ]


def count_days_between(days_col: str, after: Column, through: Column) -> Column:
    return count_days(days_col, lambda day: (day > after) & (day <= through))


def build_snapshots(ledger: Ledger, periods: Sequence[Period]) -> DataFrame:
    """Return each subscription's history once per period, with payment and billing cycle features.

    To avoid leakage, no added column depends on a transaction, start or end after the period's `day`,
    even one that was already scheduled.
    """
    day = col("day")
    months_run = col("months_run")
    bounds = (
        struct(lit(p.day).alias("day"), lit(p.until).alias("until")) for p in periods
    )
    last_paid_date = array_max(F.filter(PAID_DAYS, lambda paid_date: paid_date <= day))
    return (
        ledger.histories()
        .select("*", inline(array(*bounds)))
        .withColumns(
            {
                "months_run": whole_months_between("start_date", day),
                "paid_up": coalesce(last_paid_date, "start_date"),
            }
        )
        .withColumns(
            {
                "running": within_period(day).eqNullSafe(True),
                "ended": ((months_run >= 0) & (col("end_date") <= day)).eqNullSafe(
                    True
                ),
                "months_to_renewal": cycle_months() - pmod(months_run, cycle_months()),
                "overdue": add_months("paid_up", cycle_months()) <= day,
                "recent_failures": count_days_between(
                    FAILED_DAYS, date_sub(day, RECENT_DAYS), day
                ),
                "recent_payments": count_days_between(
                    PAID_DAYS, date_sub(day, RECENT_DAYS), day
                ),
            }
        )
    )
