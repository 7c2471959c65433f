"""Foreign key joins between the clean tables. The CRM does not enforce referential integrity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from submart.functions.statuses import is_free_text
from submart.operators.joins import find_hot_keys, salted_join
from submart.schemas import PAYMENT_KEY


def join_customers(
    subscriptions: DataFrame, customers: DataFrame, count_in: DataFrame | None = None
) -> DataFrame:
    """Left join subscriptions to customers and add a `has_customer` flag.

    The join is salted because a reseller can own a large share of all subscriptions. Pass `count_in` to detect
    these hot keys on a DataFrame that is cheaper to evaluate.
    """
    hot_keys = find_hot_keys(
        subscriptions if count_in is None else count_in, ["customer_id"]
    )
    lookup_df = customers.withColumn("has_customer", lit(True))
    joined_df = salted_join(
        subscriptions, lookup_df, ["customer_id"], spread_by=["sub_id"], busy=hot_keys
    )
    return joined_df.withColumn("has_customer", col("has_customer").isNotNull())


def join_subscriptions(
    transactions: DataFrame, subscriptions: DataFrame, salted: bool = True
) -> DataFrame:
    """Left join deduplicated transactions to subscriptions and add a `has_subscription` flag.

    The join salts null ids and subscriptions with many free-text status rows. If the input is known to have no
    skew, pass `salted=False` to skip salting and preserve its partitioning.
    """
    lookup_df = subscriptions.withColumn("has_subscription", lit(True))
    if not salted:
        return _with_subscription_flag(transactions.join(lookup_df, "sub_id", "left"))
    hot_keys = find_hot_keys(
        transactions.filter(is_free_text(col("status"))), ["sub_id"]
    )
    return _with_subscription_flag(
        salted_join(
            transactions, lookup_df, ["sub_id"], spread_by=PAYMENT_KEY, busy=hot_keys
        )
    )


def join_deliveries_to_subscriptions(
    deliveries: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Like `join_subscriptions`, but for typed rows before deduplication, where any `sub_id` can be a hot key."""
    lookup_df = subscriptions.withColumn("has_subscription", lit(True))
    return _with_subscription_flag(
        salted_join(deliveries, lookup_df, ["sub_id"], spread_by=deliveries.columns)
    )


def _with_subscription_flag(joined_df: DataFrame) -> DataFrame:
    return joined_df.withColumn("has_subscription", col("has_subscription").isNotNull())


def within_period(day: Column) -> Column:
    """Check whether `day` is known to fall within the subscription period. A null end date is open-ended."""
    return (day >= col("start_date")) & (
        col("end_date").isNull() | (day <= col("end_date"))
    )


def is_outside_period() -> Column:
    """Check whether a transaction is known to fall outside the subscription period. Null dates can yield null."""
    tx_date = col("tx_date")
    return (tx_date < col("start_date")) | (tx_date > col("end_date"))


def ends_before_start() -> Column:
    return col("end_date") < col("start_date")
