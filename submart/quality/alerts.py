"""One alert report per data quality issue type, with the details needed to act on it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    nullif,
    when,
)

from submart.cleaning.ledger import PAID_DAYS, Ledger, count_days, read_ledger
from submart.cleaning.links import (
    join_deliveries_to_subscriptions,
    ends_before_start,
    is_outside_period,
)
from submart.cleaning.rows import typed
from submart.cleaning.tables import clean_subscriptions, transactions_clean
from submart.functions.ids import first_id
from submart.functions.money import zero_if_null, price_units, to_money
from submart.functions.months import to_month_index
from submart.functions.parsing import normalize_text
from submart.quality.issues import END_BEFORE_START, details
from submart.schemas import PAYMENT_KEY, SUCCESS, TRANSACTIONS
from submart.sources.raw import raw_transactions


def find_reversed_periods(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.filter(ends_before_start()).select(
        "sub_id",
        "start_date",
        "end_date",
        datediff("start_date", "end_date").alias("days_reversed"),
        details(END_BEFORE_START).alias("details"),
        (to_month_index("start_date") == to_month_index("end_date")).alias(
            "counts_in_mrr"
        ),
    )


def find_unknown_subscriptions(
    transactions: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    transaction_stats = transactions.groupBy("sub_id").agg(
        count("*").alias("transactions"),
        count_if(col("status") == SUCCESS).alias("successful"),
        F.min("tx_date").alias("first_tx_date"),
        F.max("tx_date").alias("last_tx_date"),
    )
    unique_matches = (
        subscriptions.groupBy(_normalize_sub_id().alias("spelling"))
        .agg(F.min("sub_id").alias("likely_sub_id"), count("*").alias("matches"))
        .filter((col("matches") == 1) & (col("spelling") != ""))
    )
    # If an id normalizes to an empty string, join on the original: it matches nothing and avoids a skewed key.
    join_key = coalesce(nullif(_normalize_sub_id(), lit("")), "sub_id")
    return (
        transaction_stats.join(subscriptions, "sub_id", "left_anti")
        .withColumn("spelling", join_key)
        .join(unique_matches, "spelling", "left")
        .select(*transaction_stats.columns, "likely_sub_id")
    )


def _normalize_sub_id() -> Column:
    return normalize_text("sub_id", keep="A-Za-z0-9")


def find_orphan_subscriptions(ledger: Ledger) -> DataFrame:
    spend = col("successful_payments") * zero_if_null(price_units())
    return (
        ledger.with_customers(successful_payments=count_days(PAID_DAYS))
        .filter(~col("has_customer"))
        .select(
            "sub_id",
            "customer_id",
            "amount",
            "successful_payments",
            to_money(spend).alias("unattributed_spend"),
        )
    )


def find_transactions_outside_period(
    transactions: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return out-of-period transactions. The typed input may contain duplicates; only flagged rows are deduplicated."""
    is_before_start = col("tx_date") < col("start_date")
    days_outside = when(is_before_start, datediff("start_date", "tx_date")).otherwise(
        datediff("tx_date", "end_date")
    )
    return (
        join_deliveries_to_subscriptions(transactions, subscriptions)
        .filter(is_outside_period())
        .groupBy(
            *PAYMENT_KEY,
            when(is_before_start, "before").otherwise("after").alias("side"),
            days_outside.alias("days_outside")
        )
        .agg(first_id().alias("tx_id"))
        .select(*TRANSACTIONS.columns, "side", "days_outside")
    )


def dq_end_before_start(spark: SparkSession, source: str) -> DataFrame:
    """Report subscriptions that end before they start. They still count in MRR if both dates are in the same month."""
    return find_reversed_periods(clean_subscriptions(spark, source))


def dq_tx_missing_subscription(spark: SparkSession, source: str) -> DataFrame:
    """Report unknown subscription ids in the transactions, suggesting a likely match where one exists.

    Ids are compared case-insensitively on letters and digits only. Ambiguous matches get no suggestion.
    """
    return find_unknown_subscriptions(
        transactions_clean(spark, source), clean_subscriptions(spark, source)
    )


def dq_subscription_missing_customer(spark: SparkSession, source: str) -> DataFrame:
    """Report subscriptions with no matching customer, along with their spend, which is excluded from LTV."""
    return find_orphan_subscriptions(read_ledger(spark, source))


def dq_tx_outside_period(spark: SparkSession, source: str) -> DataFrame:
    """Report transactions dated before or after their subscription period, and by how many days."""
    transactions = typed(raw_transactions(spark, source), TRANSACTIONS)
    return find_transactions_outside_period(
        transactions, clean_subscriptions(spark, source)
    )
