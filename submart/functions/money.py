"""Exact monetary arithmetic. Amounts are summed as integer twelfths of a cent ("units") and divided once at the end.

Dividing annual prices by twelve first would accumulate rounding error: a price of 100 would sum to 99.999996.
Units are bigints, which can hold any total that fits the output type.
"""

from decimal import Decimal
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, lit, when

from submart.schemas import ANNUAL

MONEY_TYPE = "decimal(18,4)"
UNITS_PER_CENT = 12
UNITS_PER_MAJOR_UNIT = 100 * UNITS_PER_CENT


class Basis(Enum):
    """How a successful payment is valued: at its full price or at its monthly equivalent."""

    CASH = "cash"
    EQUIVALENT = "equivalent"


def is_annual() -> Column:
    """Check for an exact match on the annual plan type. Any other value, including null, is billed monthly."""
    return col("plan_type").eqNullSafe(ANNUAL)


def price_units() -> Column:
    """Return the subscription's full price in units."""
    return _amount_in_cents() * UNITS_PER_CENT


def monthly_units() -> Column:
    """Return the subscription's monthly equivalent price in units."""
    return _amount_in_cents() * when(is_annual(), 1).otherwise(UNITS_PER_CENT)


def payment_units(basis: Basis) -> Column:
    return price_units() if basis is Basis.CASH else monthly_units()


def to_money(units: Column | str, divisor: Column | None = None) -> Column:
    """Convert units to a decimal amount, optionally dividing by a small integer. Rounds half away from zero."""
    units = col(units) if isinstance(units, str) else units
    denominator = (
        lit(UNITS_PER_MAJOR_UNIT) if divisor is None else divisor * UNITS_PER_MAJOR_UNIT
    )
    return (units.cast("decimal(19,0)") / denominator.cast("decimal(9,0)")).cast(
        MONEY_TYPE
    )


def bigint_to_money(units: Column) -> Column:
    """Like `to_money`, but avoids costly decimal division. A unit is 25/3 of 0.0001, so there are no rounding ties."""
    unscaled_value = call_function(
        "div", units * 25 + when(units < 0, -1).otherwise(1), lit(3)
    )
    return (unscaled_value.cast("decimal(18,0)") * lit(Decimal("0.0001"))).cast(
        MONEY_TYPE
    )


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def _amount_in_cents() -> Column:
    return (col("amount") * 100).cast("bigint")
