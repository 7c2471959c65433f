"""A stored `Ledger` of successful payments, holding everything needed to refresh the mart and lifetime value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_except, array_union, coalesce, col, size

from submart.cleaning.ledger import PAID_DAYS, Ledger, collect_attempt_days, read_ledger
from submart.cleaning.rows import typed
from submart.incremental.records import (
    read_current_records,
    read_current_records_by_id,
    seed_records,
)
from submart.runtime import run_concurrently, materialize
from submart.schemas import CUSTOMERS, SUBSCRIPTIONS, TRANSACTIONS
from submart.sinks.tables import TableSet

PAYMENT_DAYS = "payment_days"


def load_or_seed_ledger(stored: TableSet, source: str) -> Ledger:
    """Load the stored ledger, seeding it from the extract if the target is empty."""
    if PAYMENT_DAYS not in stored:
        extract = read_ledger(stored.spark, source)
        run_concurrently(
            stored.spark,
            lambda: seed_records(stored, extract.customers, CUSTOMERS),
            lambda: seed_records(stored, extract.subscriptions, SUBSCRIPTIONS),
            lambda: stored.write(
                PAYMENT_DAYS,
                extract.attempts.dropna(subset="sub_id"),
                key=["sub_id"],
                by_key=True,
            ),
        )
    return Ledger(
        read_current_records(stored, CUSTOMERS),
        read_current_records(stored, SUBSCRIPTIONS),
        stored.read(PAYMENT_DAYS),
    )


def record_payments(stored: TableSet, feed: DataFrame) -> DataFrame:
    """Upsert the feed's new payments and return them in the format of `collect_attempt_days`."""
    incoming = materialize(
        collect_attempt_days(typed(feed, TRANSACTIONS).dropna(subset="sub_id")),
        stored.spark,
    )
    existing = stored.read_matching(
        PAYMENT_DAYS, incoming, ["sub_id"]
    ).withColumnRenamed(PAID_DAYS, "known")
    known_days = coalesce("known", array())
    merged = incoming.join(existing, "sub_id", "left").select(
        "sub_id",
        array_union(known_days, PAID_DAYS).alias(PAID_DAYS),
        array_except(PAID_DAYS, known_days).alias("added"),
    )
    upserted = stored.upsert(PAYMENT_DAYS, merged.filter(size("added") > 0))
    return upserted.select("sub_id", col("added").alias(PAID_DAYS))


def ingest_new_payments(stored: TableSet, feed: DataFrame) -> Ledger:
    """Record the feed's payments and return a ledger of only the new ones, with their subscriptions and customers."""
    new_payments = record_payments(stored, feed)
    return _build_ledger_subset(stored, new_payments, new_payments)


def read_ledger_for_subscriptions(stored: TableSet, sub_ids: DataFrame) -> Ledger:
    """Read the stored ledger, filtered to the subscriptions in `sub_ids`."""
    return _build_ledger_subset(
        stored, sub_ids, stored.read_matching(PAYMENT_DAYS, sub_ids, ["sub_id"])
    )


def _build_ledger_subset(
    stored: TableSet, sub_ids: DataFrame, attempts: DataFrame
) -> Ledger:
    subscriptions = materialize(
        read_current_records_by_id(stored, SUBSCRIPTIONS, sub_ids)
    )
    return Ledger(
        read_current_records_by_id(stored, CUSTOMERS, subscriptions),
        subscriptions,
        attempts,
    )
