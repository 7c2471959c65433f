"""Streaming jobs that incrementally update recurring revenue and customer spend."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from submart.cleaning.ledger import Ledger
from submart.functions.money import to_money
from submart.incremental.ledger import ingest_new_payments, load_or_seed_ledger
from submart.incremental.restatement import REVENUE, open_revenue, restate_revenue
from submart.periods import DELIVERY_DAY
from submart.reports.lifetime_value import customer_values
from submart.runtime import run_concurrently, materialize
from submart.schemas import SUBSCRIPTIONS, TRANSACTIONS
from submart.sinks.tables import TableSet
from submart.streaming.runner import TriggerConfig, ReportingDay, StreamJob

TOTALS = "customer_totals"
# Payment days found only in the feed, keyed by subscription and the release that added them.
FEED_DAYS = "feed_payment_days"


def open_totals(stored: TableSet, source: str, as_of: date) -> None:
    """Seed an empty target from the extract. Recompute when the month changes, as that changes which payments count."""
    if stored.notes.get("month") == f"{as_of:%Y-%m}":
        return
    ledger = load_or_seed_ledger(stored, source)
    feed_days = (
        stored.read(FEED_DAYS).drop("release")
        if FEED_DAYS in stored
        else ledger.attempts.limit(0)
    )
    feed_ledger = Ledger(
        ledger.customers,
        ledger.subscriptions.join(feed_days, "sub_id", "left_semi"),
        feed_days,
    )
    feed_totals = customer_values(feed_ledger, as_of).toDF(
        "customer_id", "new_payments", "new_value"
    )
    totals = (
        customer_values(ledger, as_of)
        .drop("payments")
        .join(feed_totals, "customer_id", "left")
        .fillna(0)
    )
    stored.write(TOTALS, totals, key=["customer_id"], by_key=True)
    stored.publish(month=f"{as_of:%Y-%m}")


def add_payments(stored: TableSet, feed: DataFrame, as_of: date) -> None:
    """Update customer totals with payments not already seen in the extract or an earlier batch."""
    batch_ledger = ingest_new_payments(stored, feed)
    feed_days = batch_ledger.attempts.withColumn("release", lit(stored.release + 1))
    increments, _ = run_concurrently(
        stored.spark,
        lambda: materialize(
            customer_values(batch_ledger, as_of)
            .filter("payments > 0")
            .withColumnRenamed("value", "spend")
        ),
        lambda: stored.upsert(FEED_DAYS, feed_days, key=["sub_id", "release"]),
    )
    totals = stored.read_matching(TOTALS, increments, ["customer_id"]).join(
        increments, "customer_id"
    )
    stored.upsert(
        TOTALS,
        totals.select(
            "customer_id",
            (col("value") + col("spend")).alias("value"),
            (col("new_payments") + col("payments")).alias("new_payments"),
            (col("new_value") + col("spend")).alias("new_value"),
        ),
    )


def stream_mrr(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: ReportingDay = DELIVERY_DAY,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update monthly recurring revenue as subscription changes arrive.

    If `as_of` is a callable, each new month is added when it begins, even if no changes have arrived.
    """
    job = StreamJob(spark, "stream_mrr", source, target, pace)
    job.follow_calendar(as_of, partial(open_revenue, job.stored, source))
    changes = job.deliveries(SUBSCRIPTIONS)
    job.apply_batches(
        REVENUE,
        changes,
        lambda stored, batch_df: restate_revenue(
            stored, materialize(batch_df, spark), job.as_of
        ),
    )
    job.finish()
    return job.stored.read(REVENUE).select("month_start", "subscriptions", "mrr")


def stream_customer_spend(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: ReportingDay = DELIVERY_DAY,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update lifetime value as payments arrive and return the customers with new payments from the feed.

    When `as_of` (a date or a callable) moves to another month, the totals are recomputed from all stored payments.
    """
    job = StreamJob(spark, "stream_customer_spend", source, target, pace)
    job.follow_calendar(as_of, partial(open_totals, job.stored, source))
    feed = job.deliveries(TRANSACTIONS)
    job.apply_batches(
        TOTALS, feed, lambda stored, batch_df: add_payments(stored, batch_df, job.as_of)
    )
    job.finish()
    return (
        job.stored.read(TOTALS)
        .filter(col("new_payments") > 0)
        .select(
            "customer_id",
            "new_payments",
            to_money("new_value").alias("new_spend"),
            to_money("value").alias("cumulative_ltv"),
        )
    )
