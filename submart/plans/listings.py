"""Sorted listings of warehouse tables, for inspection and for comparing two loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from submart.cleaning.tables import transactions_clean
from submart.operators.ordering import with_global_row_number
from submart.plans.warehouse import KEPT_TRANSACTIONS, LTV, MART, MRR
from submart.quality.issues import ISSUE_LOG
from submart.reports.lifetime_value import LTV_KEY
from submart.schemas import TRANSACTIONS
from submart.sinks.tables import TableSet

NUMBERED_LISTING = "transactions_numbered"

# All columns sort ascending, with nulls last.
LISTING_ORDER = {
    KEPT_TRANSACTIONS: ("sub_id", "tx_date", "tx_id", "status"),
    ISSUE_LOG: ("issue_type", "sub_id", "tx_id", "details"),
    MART: ("sub_id",),
    MRR: ("month_start",),
    LTV: LTV_KEY,
}


def listing_of(name: str) -> str:
    return f"{name}_listing"


def in_listing_order(name: str, rows: DataFrame) -> DataFrame:
    return rows.orderBy(*_get_sort_columns(name))


def build_numbered_listing(transactions: DataFrame) -> DataFrame:
    return with_global_row_number(
        transactions, _get_sort_columns(KEPT_TRANSACTIONS)
    ).select("position", *TRANSACTIONS.columns)


def _get_sort_columns(name: str) -> list[Column]:
    return [asc_nulls_last(column) for column in LISTING_ORDER[name]]


def transactions_ordered_listing(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Number the deduplicated transactions in listing order and write them as files that preserve that order."""
    stored = TableSet(spark, target)
    with stored.next_release():
        return stored.write(
            NUMBERED_LISTING, build_numbered_listing(transactions_clean(spark, source))
        )
