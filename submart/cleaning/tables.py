"""Build the three clean tables that all reports read from.

Cleaning is lenient: unparseable values become null, and records with a null or conflicting id are dropped.
Neither occurs on input that passes the strict load.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from submart.cleaning.rows import typed
from submart.functions.ids import IdOrder, first_id
from submart.operators.dedupe import deduplicate_dropping_conflicts
from submart.schemas import (
    CUSTOMERS,
    PAYMENT_ORDER,
    SUBSCRIPTIONS,
    TRANSACTIONS,
    Entity,
)
from submart.sources.raw import RawTables, read_extract, read_raw


@dataclass(frozen=True)
class CleanTables:
    """Customers and subscriptions unique by id; transactions unique by subscription, date and status."""

    customers: DataFrame
    subscriptions: DataFrame
    transactions: DataFrame


def clean_records(raw: DataFrame, entity: Entity) -> DataFrame:
    """Cast customer or subscription records and deduplicate them by id."""
    return deduplicate_dropping_conflicts(
        typed(raw.select(*entity.columns), entity), entity.id_column
    )


def dedupe_transactions(
    raw: DataFrame,
    order: IdOrder = IdOrder.NUMBER,
    partitioner: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Cast transactions and deduplicate by subscription, date and status, keeping the first id under `order`.

    The key includes the date, so even a hot subscription is spread across partitions and reduced to a few rows
    per day. For reports that do not use `tx_id`, this costs no more than a plain distinct.

    To control the output partitioning, pass a `partitioner` that adds a column to the typed rows and repartitions
    by it. No further shuffle is then needed.
    """
    typed_df = typed(raw, TRANSACTIONS)
    partitioned_df = partitioner(typed_df) if partitioner else typed_df
    return first_transactions(
        partitioned_df,
        order,
        within=[c for c in partitioned_df.columns if c not in typed_df.columns],
    )


def first_transactions(
    rows: DataFrame, order: IdOrder = IdOrder.NUMBER, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate already typed transactions, keeping the first id under `order`.

    No shuffle occurs if `rows` is partitioned by the `within` columns, which must be equal across duplicates.
    """
    deduped_df = rows.groupBy(*PAYMENT_ORDER, *within).agg(
        first_id(order).alias("tx_id")
    )
    return deduped_df.select(*TRANSACTIONS.columns)


def clean_raw_tables(raw: RawTables, order: IdOrder = IdOrder.NUMBER) -> CleanTables:
    return CleanTables(
        clean_records(raw.customers, CUSTOMERS),
        clean_records(raw.subscriptions, SUBSCRIPTIONS),
        dedupe_transactions(raw.transactions, order),
    )


def read_clean(spark: SparkSession, source: str) -> CleanTables:
    return clean_raw_tables(read_raw(spark, source))


def clean_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return trimmed, typed customers, deduplicated by id.

    Rows that are identical after casting count as duplicates. Ids with conflicting rows are dropped entirely,
    since there is no way to tell which row is correct.
    """
    return clean_records(read_extract(spark, source, CUSTOMERS), CUSTOMERS)


def clean_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """Return trimmed, typed subscriptions, deduplicated by id. A null end date means open-ended.

    Duplicates and conflicts are handled as for customers. Rows with an end date before the start date, a negative
    price or an unknown customer are kept.
    """
    return clean_records(read_extract(spark, source, SUBSCRIPTIONS), SUBSCRIPTIONS)


def transactions_clean(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate transactions by subscription, date and status, keeping the numerically lowest id.

    An id's numeric value is its digits concatenated. Ids without digits sort after those with digits, ties are
    broken lexicographically, and nulls sort last. The retained id is returned untrimmed.
    """
    return dedupe_transactions(
        read_extract(spark, source, TRANSACTIONS), IdOrder.NUMBER
    )


def transactions_clean_lexical(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate transactions by subscription, date and status, keeping the lexicographically lowest id."""
    return dedupe_transactions(read_extract(spark, source, TRANSACTIONS), IdOrder.TEXT)
