"""Predicates and counts for transaction statuses. Statuses must match exactly."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

from submart.schemas import FAILED, REFUNDED, STATUSES, SUCCESS

COUNT_NAMES = {SUCCESS: "successes", FAILED: "failures", REFUNDED: "refunds"}


def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def is_free_text(status: Column) -> Column:
    """Check whether the status is outside the documented set.

    After deduplication, a subscription has only a few rows per day with documented statuses, but can have any
    number with free-text statuses.
    """
    return ~status.isin(*STATUSES)


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count successes, failures and refunds."""
    return [
        count_if(has_status(status)).alias(name) for status, name in COUNT_NAMES.items()
    ]
