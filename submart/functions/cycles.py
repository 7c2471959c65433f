"""Billing cycles. A subscription is due on its start date, then monthly, or yearly for annual plans."""

from pyspark.sql import Column
from pyspark.sql.functions import add_months, floor, greatest, least, lit, when

from submart.functions.money import is_annual
from submart.functions.months import whole_months_between
from submart.schemas import ANNUAL, MONTHLY


def billed_plan() -> Column:
    return when(is_annual(), ANNUAL).otherwise(MONTHLY)


def cycle_months() -> Column:
    return when(is_annual(), 12).otherwise(1)


def due_date(cycle_index: Column) -> Column:
    """Return the due date of a billing cycle, where cycle 0 is due on the start date."""
    return add_months("start_date", (cycle_index * cycle_months()).cast("int"))


def count_due_dates_through(cutoff_date: Column) -> Column:
    """Count the due dates on or before both `cutoff_date` and the end date. Returns 0 if the start date is null."""
    elapsed_months = whole_months_between("start_date", least("end_date", cutoff_date))
    return greatest(floor(elapsed_months / cycle_months()) + 1, lit(0))
