"""Merge the feed into the stored transactions.

The table is partitioned by payment month, and a merge reads only the affected partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring, when

from submart.cleaning.rows import is_unparseable
from submart.cleaning.tables import dedupe_transactions, transactions_clean
from submart.functions.ids import id_sort_key
from submart.incremental.arrivals import take_new_deliveries
from submart.operators.joins import null_safe_join
from submart.runtime import run_concurrently, materialize
from submart.schemas import PAYMENT_KEY, TRANSACTIONS
from submart.sinks.tables import TableSet

KEPT = "transactions_clean"
FEED_QUARANTINE = "feed_quarantine"
MONTH = "tx_month"


def has_unparseable_date() -> Column:
    return is_unparseable(TRANSACTIONS, "tx_date")


def with_month(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn(
        MONTH, substring(col("tx_date").cast("string"), 1, len("yyyy-MM"))
    )


def filter_to_delivered_months(table: DataFrame, incoming: DataFrame) -> DataFrame:
    """Prune `table` to the month partitions in `incoming`, plus the null partition.

    The number of distinct months is bounded, so they are safe to collect to the driver.
    """
    months = [
        row[MONTH] for row in incoming.select(MONTH).distinct().dropna().collect()
    ]
    return table.filter(col(MONTH).isin(months) | col(MONTH).isNull())


def seed_transactions(stored: TableSet, transactions: DataFrame) -> None:
    audit_columns = {"action": lit("loaded"), "release": lit(0)}
    rows = with_month(transactions).withColumns(audit_columns)
    stored.write(KEPT, rows, key=[MONTH, *PAYMENT_KEY], partition_by=[MONTH])


def merge_feed(stored: TableSet, feed: DataFrame) -> None:
    """Insert new payment attempts, and replace a stored attempt when an incoming duplicate's id sorts first.

    Every row written records its `action` and `release` for auditing.
    """
    invalid_rows = feed.filter(has_unparseable_date())
    valid_rows = feed.filter(~has_unparseable_date())
    incoming, _ = run_concurrently(
        stored.spark,
        lambda: materialize(with_month(dedupe_transactions(valid_rows))),
        lambda: stored.upsert(FEED_QUARANTINE, invalid_rows, key=["delivery_id"]),
    )
    existing = null_safe_join(
        filter_to_delivered_months(stored.read(KEPT), incoming),
        incoming,
        PAYMENT_KEY,
        "left_semi",
    )
    existing_sort_key = col("rival")
    upserts = null_safe_join(
        incoming,
        existing.select(*PAYMENT_KEY, id_sort_key(col("tx_id")).alias("rival")),
        PAYMENT_KEY,
        "left",
    ).filter(
        existing_sort_key.isNull() | (id_sort_key(col("tx_id")) < existing_sort_key)
    )
    action = when(existing_sort_key.isNull(), "inserted").otherwise("replaced")
    audited = upserts.withColumns(
        {"action": action, "release": lit(stored.release + 1)}
    )
    stored.upsert(KEPT, audited.drop("rival"))


def merge_transaction_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the feed into the deduplicated transactions and return all rows with this run's `action`.

    Incoming rows are deduplicated by the same rule as the initial load, however late they arrive, so the result
    matches a full reload. Rows with an unparseable date are quarantined.
    """
    stored = TableSet(spark, target, job="merge_transaction_feed")
    with stored.next_release():
        if KEPT not in stored:
            seed_transactions(stored, transactions_clean(spark, source))
        merge_feed(stored, take_new_deliveries(stored, source, TRANSACTIONS))
    action = when(col("release") == stored.release, col("action")).otherwise("kept")
    return stored.read(KEPT).select(*TRANSACTIONS.columns, action.alias("action"))
