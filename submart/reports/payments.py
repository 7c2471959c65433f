"""Payment attempts and their outcomes: failures, retries, refunds and late arrivals.

Windows partitioned by subscription run over deduplicated transactions filtered to two statuses, so even
a hot key has at most two rows per calendar day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    lag,
    last,
    lead,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    try_divide,
    unix_date,
    when,
)

from submart.cleaning.ledger import FAILED_DAYS, PAID_DAYS, collect_attempt_days
from submart.cleaning.links import join_subscriptions
from submart.cleaning.rows import typed
from submart.cleaning.tables import clean_subscriptions, transactions_clean
from submart.functions.instants import utc_day
from submart.functions.money import zero_if_null, price_units, to_money
from submart.functions.months import first_day_of_month, to_month_index
from submart.functions.statuses import has_status, outcome_counts
from submart.schemas import FAILED, REFUNDED, SUCCESS, TRANSACTIONS
from submart.sources.raw import read_deliveries

BASELINE_DAYS = 28
SPIKE_FACTOR = 2
RECOVERY_DAYS = 14


def aggregate_outcomes_by_month(
    transactions: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    def sum_amount(status: str) -> Column:
        return to_money(zero_if_null(F.sum(when(has_status(status), price_units()))))

    successes = col("successes")
    failures = col("failures")
    return (
        join_subscriptions(
            transactions.dropna(subset=["sub_id", "tx_date"]), subscriptions
        )
        .filter("has_subscription")
        .groupBy(to_month_index("tx_date").alias("month"), "plan_type")
        .agg(
            *outcome_counts(),
            count("*").alias("transactions"),
            sum_amount(SUCCESS).alias("collected"),
            sum_amount(REFUNDED).alias("refunded"),
        )
        .select(
            first_day_of_month("month").alias("month_start"),
            "plan_type",
            successes,
            failures,
            "refunds",
            (col("transactions") - successes - failures - col("refunds")).alias(
                "others"
            ),
            "collected",
            "refunded",
            try_divide(failures, successes + failures).alias("failure_rate"),
        )
    )


def detect_failure_spikes(transactions: DataFrame) -> DataFrame:
    daily_counts = (
        transactions.filter(has_status(SUCCESS, FAILED))
        .dropna(subset="tx_date")
        .groupBy("tx_date")
        .agg(count("*").alias("attempts"), count_if(has_status(FAILED)).alias("failed"))
    )
    baseline_window = Window.orderBy(unix_date("tx_date")).rangeBetween(
        -BASELINE_DAYS, -1
    )
    attempts = col("attempts")
    failed = col("failed")
    baseline_attempts = F.sum(attempts).over(baseline_window)
    baseline_failed = F.sum(failed).over(baseline_window)
    # Compare the rates by cross-multiplying. Use decimals because the products can overflow a bigint.
    wide_type = "decimal(19,0)"
    is_spike = failed.cast(wide_type) * baseline_attempts > attempts.cast(wide_type) * (
        baseline_failed * SPIKE_FACTOR
    )
    return daily_counts.select(
        "*",
        (failed / attempts).alias("failure_rate"),
        (baseline_failed / baseline_attempts).alias("baseline_rate"),
        coalesce(is_spike, lit(False)).alias("is_spike"),
    )


def get_attempts_for_failing_subscriptions(transactions: DataFrame) -> DataFrame:
    """Return dated successes and failures for subscriptions with at least one failure, with `day` in epoch days.

    Rows are exploded from per-subscription date arrays, so a window by subscription needs no additional shuffle.
    """
    return (
        collect_attempt_days(transactions.dropna(subset="sub_id"), (SUCCESS, FAILED))
        .filter(size(FAILED_DAYS) > 0)
        .withColumn("successes", size(PAID_DAYS))
        .select(
            "*", posexplode(concat(PAID_DAYS, FAILED_DAYS)).alias("place", "tx_date")
        )
        .dropna(subset="tx_date")
        .select(
            "sub_id",
            unix_date("tx_date").alias("day"),
            (col("place") >= col("successes")).alias("failed"),
        )
    )


def compute_recoveries(transactions: DataFrame) -> DataFrame:
    """Find each failure's recovery, if any. `later_failures` is the difference between two running failure counts."""
    sub_window = Window.partitionBy("sub_id").orderBy("day")
    recovery_window = sub_window.rangeBetween(Window.currentRow, RECOVERY_DAYS)
    day = col("day")
    is_failed = col("failed")
    failure_count = col("failures")
    count_at_recovery = F.min(when(~is_failed, failure_count)).over(recovery_window)
    return (
        get_attempts_for_failing_subscriptions(transactions)
        .withColumn("failures", count_if(is_failed).over(sub_window))
        .withColumns(
            {
                "recovered": F.min(when(~is_failed, day)).over(recovery_window),
                "later_failures": coalesce(
                    count_at_recovery, F.max(failure_count).over(recovery_window)
                )
                - failure_count,
            }
        )
        .filter(is_failed)
        .select(
            "sub_id",
            date_from_unix_date(day).alias("failed_on"),
            date_from_unix_date("recovered").alias("recovered_on"),
            (col("recovered") - day).alias("days_to_recover"),
            "later_failures",
        )
    )


def build_retry_funnel(transactions: DataFrame) -> DataFrame:
    """Build the retry funnel. A retry is the next attempt within two weeks; same-day failures sort before successes."""
    window = Window.partitionBy("sub_id").orderBy("day", desc("failed"))
    day = col("day")
    attempt_number = col("place")
    days_to_next = col("wait")
    window_cols = {
        "place": row_number().over(window),
        "is_retry": lag("failed", default=False).over(window)
        & (day - lag(day).over(window) <= RECOVERY_DAYS),
        "wait": lead(day).over(window) - day,
        "next_failed": lead("failed").over(window),
    }
    streak_start = F.max(when(~col("is_retry"), attempt_number)).over(window)
    is_retried = days_to_next <= RECOVERY_DAYS
    retried_count = count_if(is_retried)
    recovered_count = count_if(is_retried & ~col("next_failed"))
    return (
        get_attempts_for_failing_subscriptions(transactions)
        .withColumns(window_cols)
        .withColumn("failure_number", attempt_number - streak_start + 1)
        .filter("failed")
        .groupBy("failure_number")
        .agg(
            count("*").alias("failures"),
            retried_count.alias("retried"),
            recovered_count.alias("recovered"),
            try_divide(recovered_count, retried_count).alias("recovery_rate"),
            avg(when(is_retried, days_to_next)).alias("mean_days_to_retry"),
        )
    )


def match_refunds_to_payments(transactions: DataFrame) -> DataFrame:
    sub_window = Window.partitionBy("sub_id").orderBy("tx_date", "is_refund")
    running_window = sub_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    payment = when(~col("is_refund"), struct("tx_date", "tx_id"))
    outcome = when(col("payment").isNull(), "no_payment").when(
        col("follows_refund"), "repeat"
    )
    return (
        transactions.filter(has_status(SUCCESS, REFUNDED))
        .dropna(subset=["sub_id", "tx_date"])
        .withColumn("is_refund", has_status(REFUNDED))
        .withColumns(
            {
                "payment": last(payment, ignorenulls=True).over(running_window),
                "follows_refund": lag("is_refund").over(sub_window),
            }
        )
        .filter("is_refund")
        .select(
            "sub_id",
            col("tx_date").alias("refund_date"),
            col("tx_id").alias("refund_tx_id"),
            col("payment.tx_date").alias("payment_date"),
            col("payment.tx_id").alias("payment_tx_id"),
            outcome.otherwise("matched").alias("outcome"),
        )
    )


def get_first_arrivals(feed: DataFrame) -> DataFrame:
    """Deduplicate successful payments on non-null `sub_id` and `tx_date`, keeping the earliest `received_at`."""
    payments = (
        typed(feed, TRANSACTIONS)
        .filter(has_status(SUCCESS))
        .dropna(subset=["sub_id", "tx_date"])
    )
    return payments.groupBy("sub_id", "tx_date").agg(
        F.min("received_at").alias("received_at")
    )


def compute_arrival_delays(feed: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the distribution of arrival delays, excluding redeliveries of payments already in `transactions`."""
    is_redelivery = array_contains(PAID_DAYS, col("tx_date")).eqNullSafe(True)
    running_window = Window.orderBy("days_late")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        get_first_arrivals(feed)
        .join(collect_attempt_days(transactions), "sub_id", "left")
        .filter(~is_redelivery)
        .groupBy(datediff(utc_day("received_at"), "tx_date").alias("days_late"))
        .agg(count("*").alias("payments"))
        .withColumn(
            "cumulative_share",
            F.sum("payments").over(running_window)
            / F.sum("payments").over(full_window),
        )
    )


def payment_outcomes_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Count successes, failures and refunds by month and plan type, with the amounts collected and refunded."""
    return aggregate_outcomes_by_month(
        transactions_clean(spark, source), clean_subscriptions(spark, source)
    )


def daily_failure_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Return daily failure rates, flagging days above twice the rate of the preceding four weeks."""
    return detect_failure_spikes(transactions_clean(spark, source))


def failed_payment_recovery(spark: SparkSession, source: str) -> DataFrame:
    """For each failed payment, return the first success within two weeks and the number of intervening failures."""
    return compute_recoveries(transactions_clean(spark, source))


def refund_matching(spark: SparkSession, source: str) -> DataFrame:
    """Match each refund to the latest payment on or before its date, flagging unmatched and repeat refunds."""
    return match_refunds_to_payments(transactions_clean(spark, source))


def payment_retry_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Return retry success rates by number of consecutive failures, to help decide when to stop retrying."""
    return build_retry_funnel(transactions_clean(spark, source))


def payment_arrival_delays(spark: SparkSession, source: str) -> DataFrame:
    """Count new payments by days from transaction date to first arrival, to help decide when to close a month."""
    return compute_arrival_delays(
        read_deliveries(spark, source, TRANSACTIONS), transactions_clean(spark, source)
    )
