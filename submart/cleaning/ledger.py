"""Subscriptions with the dates of their successful, failed and refunded payments.

Most reports need no other transaction data. Collecting the dates into sets deduplicates and groups by subscription
in one aggregation, so the largest table is shuffled only once. Set size is bounded by the number of distinct dates,
which limits skew: partial aggregation reduces even a subscription with a third of all rows to one small row per task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_set,
    lit,
    size,
    when,
)

from submart.cleaning.links import join_customers
from submart.cleaning.tables import CleanTables, read_clean
from submart.functions.statuses import has_status
from submart.runtime import run_concurrently, materialize
from submart.schemas import FAILED, REFUNDED, SUCCESS

PAID_DAYS = "paid_days"
FAILED_DAYS = "failed_days"
REFUND_DAYS = "refund_days"
DAYS_COLUMN_BY_STATUS = {SUCCESS: PAID_DAYS, FAILED: FAILED_DAYS, REFUNDED: REFUND_DAYS}


def collect_attempt_days(
    transactions: DataFrame, statuses: Sequence[str] = (SUCCESS,)
) -> DataFrame:
    """Collect the distinct attempt dates per status for each `sub_id`. A null element marks an undated attempt.

    The aggregates ignore duplicates, so Spark optimizes away any upstream deduplication of `transactions`.
    """

    def collect_days(status: str) -> Column:
        dates = collect_set(when(has_status(status), col("tx_date")))
        has_null_date = bool_or(has_status(status) & col("tx_date").isNull())
        return when(
            has_null_date, array_append(dates, lit(None).cast("date"))
        ).otherwise(dates)

    agg_exprs = (
        collect_days(status).alias(DAYS_COLUMN_BY_STATUS[status]) for status in statuses
    )
    return transactions.filter(has_status(*statuses)).groupBy("sub_id").agg(*agg_exprs)


def count_days(
    days: Column | str, condition: Callable[[Column], Column] | None = None
) -> Column:
    return size(F.filter(days, condition) if condition else days).cast("bigint")


@dataclass(frozen=True)
class Ledger:
    """Clean customers and subscriptions, plus transactions aggregated by `collect_attempt_days`."""

    customers: DataFrame
    subscriptions: DataFrame
    attempts: DataFrame

    @classmethod
    def of(cls, tables: CleanTables, statuses: Sequence[str] = (SUCCESS,)) -> Self:
        return cls(
            tables.customers,
            tables.subscriptions,
            collect_attempt_days(tables.transactions, statuses),
        )

    def histories(self) -> DataFrame:
        """Left join subscriptions to their attempt dates, using empty arrays when there are no attempts."""
        day_columns = {
            name: coalesce(name, array())
            for name in self.attempts.columns
            if name != "sub_id"
        }
        return self.subscriptions.join(self.attempts, "sub_id", "left").withColumns(
            day_columns
        )

    def with_customers(self, **metrics: Column) -> DataFrame:
        """Join `histories` to customers. `metrics` are computed first so the date arrays need not be shuffled."""
        return join_customers(
            self.histories().withColumns(metrics),
            self.customers,
            count_in=self.subscriptions,
        )

    def materialized(self) -> Self:
        """Return a materialized copy of the ledger for reuse across reports."""
        tasks = (
            partial(materialize, df)
            for df in (self.customers, self.subscriptions, self.attempts)
        )
        return type(self)(*run_concurrently(self.customers.sparkSession, *tasks))


def read_ledger(
    spark: SparkSession, source: str, statuses: Sequence[str] = (SUCCESS,)
) -> Ledger:
    return Ledger.of(read_clean(spark, source), statuses)
