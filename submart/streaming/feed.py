"""Streaming jobs for the transaction feed: deduplication, data quality alerts and hourly counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from submart.cleaning.links import join_deliveries_to_subscriptions
from submart.cleaning.rows import typed
from submart.cleaning.tables import clean_subscriptions
from submart.functions.ids import first_id
from submart.functions.instants import utc_day, utc_hour
from submart.functions.statuses import outcome_counts
from submart.incremental.arrivals import claim_new_files
from submart.incremental.transactions import FEED_QUARANTINE, KEPT, has_unparseable_date
from submart.quality.issues import find_rule_violations, get_transaction_rules
from submart.runtime import materialize
from submart.schemas import PAYMENT_KEY, SUBSCRIPTIONS, TRANSACTIONS
from submart.sinks.tables import TableSet
from submart.streaming.runner import TriggerConfig, StreamJob

ALERTS = "dq_alerts"
PERIODS = "subscription_periods"
HOURLY_COUNTS = "hourly_counts"
ALERT_KEY = ("delivery_id", "issue_type")
UNREADABLE_DATE = "unreadable_tx_date"
LATE_AFTER_DAYS = 7


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    return (
        typed(feed.filter(~has_unparseable_date()), TRANSACTIONS)
        .groupBy(*PAYMENT_KEY)
        .agg(
            first_id().alias("tx_id"),
            count("*").alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
        )
        .select(*TRANSACTIONS.columns, "deliveries", "first_received_at")
    )


def build_delivery_alerts(feed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per delivery and violated rule. The join is salted for hot keys in these deliveries."""
    deliveries = typed(
        feed.withColumn("unreadable", has_unparseable_date()), TRANSACTIONS
    )
    rules = {UNREADABLE_DATE: col("unreadable"), **get_transaction_rules()}
    alerts = find_rule_violations(
        join_deliveries_to_subscriptions(deliveries, subscriptions), rules
    )
    return alerts.select(*ALERT_KEY, "received_at", "tx_id", "sub_id")


def log_alerts(stored: TableSet, feed: DataFrame) -> None:
    batch_df = materialize(feed, stored.spark)
    periods = stored.read_matching(PERIODS, typed(batch_df, TRANSACTIONS), ["sub_id"])
    stored.upsert(ALERTS, build_delivery_alerts(batch_df, periods), ALERT_KEY)


def count_deliveries_by_hour(feed: DataFrame) -> DataFrame:
    delay_days = datediff(utc_day("received_at"), "tx_date")
    return (
        typed(feed, TRANSACTIONS)
        .groupBy(utc_hour("received_at").alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            *outcome_counts(),
            count_if(col("tx_date").isNull()).alias("undated"),
            count_if(delay_days > LATE_AFTER_DAYS).alias("late"),
        )
    )


def stream_transactions_clean(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate transactions by subscription, day and status, keeping the lowest id even if it arrives later."""
    job = StreamJob(spark, "stream_transactions_clean", source, target, pace)
    feed = job.deliveries(TRANSACTIONS)
    job.append_to_log(FEED_QUARANTINE, feed.filter(has_unparseable_date()))
    job.apply_batches(
        KEPT,
        deduplicate_deliveries(feed),
        lambda stored, batch_df: stored.upsert(KEPT, batch_df, PAYMENT_KEY),
    )
    job.finish()
    return job.stored.read(KEPT)


def stream_dq_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Log each delivery with an unparseable date, an unknown subscription or a date outside the subscription period.

    Subscription periods are stored, and reloaded at startup if the extract has new files.
    """
    job = StreamJob(spark, "stream_dq_alerts", source, target, pace)
    if (
        claim_new_files(job.stored, source, SUBSCRIPTIONS.raw_table)
        or PERIODS not in job.stored
    ):
        periods = clean_subscriptions(spark, source).select(
            "sub_id", "start_date", "end_date"
        )
        job.stored.write(PERIODS, periods, key=["sub_id"], by_key=True)
        job.stored.publish()
    job.apply_batches(ALERTS, job.deliveries(TRANSACTIONS), log_alerts)
    job.finish()
    return job.stored.read(ALERTS)


def stream_hourly_payment_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count deliveries per UTC hour by outcome, along with those that are undated or over a week late."""
    job = StreamJob(spark, "stream_hourly_payment_counts", source, target, pace)
    counts = count_deliveries_by_hour(job.deliveries(TRANSACTIONS))
    job.apply_batches(
        HOURLY_COUNTS,
        counts,
        lambda stored, batch_df: stored.upsert(HOURLY_COUNTS, batch_df, ["hour_start"]),
    )
    job.finish()
    return job.stored.read(HOURLY_COUNTS)
