"""Sales mart: one row per subscription, with customer attributes, duration and payment count."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    percentile,
    when,
)

from submart.cleaning.ledger import PAID_DAYS, Ledger, count_days, read_ledger
from submart.cleaning.links import within_period
from submart.operators.joins import MAX_SALT_BUCKETS
from submart.periods import EXTRACT_DAY
from submart.schemas import SUCCESS

DURATION = "subscription_duration_days"
PAYMENTS = "total_successful_payments"
MART_COLUMNS = ("sub_id", "company_name", "country", DURATION, PAYMENTS)

# SQL version of the mart, since catalog views must be SQL. Transactions and subscriptions use a bucketed join
# with no shuffle. The customer join is salted as in `salted_join`, using the stored output of `find_hot_keys`.
MART_VIEW_SQL = f"""
WITH paid AS (
    SELECT sub_id, count(*) AS payments
    FROM {{transactions_clean}} JOIN {{subscriptions}} USING (sub_id)
    WHERE status = '{SUCCESS}' AND tx_date BETWEEN start_date AND coalesce(end_date, tx_date)
    GROUP BY sub_id
),
sliced AS (
    SELECT /*+ BROADCAST(busy) */ *,
           pmod(xxhash64(sub_id), if(customer_id IS NULL, {MAX_SALT_BUCKETS}, coalesce(slices, 1))) AS slice
    FROM {{subscriptions}} LEFT JOIN paid USING (sub_id) LEFT JOIN {{busy_customers}} busy USING (customer_id)
),
copied AS (
    SELECT /*+ BROADCAST(busy) */ *, explode(sequence(0, coalesce(slices, 1) - 1)) AS slice
    FROM {{customers}} LEFT JOIN {{busy_customers}} busy USING (customer_id)
)
SELECT sub_id, company_name, country,
       datediff(coalesce(end_date, {{today}}), start_date) AS {DURATION},
       coalesce(payments, 0) AS {PAYMENTS}
FROM sliced LEFT JOIN copied USING (customer_id, slice)
"""


def build_sales_mart(ledger: Ledger, as_of: date) -> DataFrame:
    """Build the sales mart. For open-ended subscriptions, duration runs to `as_of` but later payments still count."""
    metrics = {
        DURATION: datediff(coalesce("end_date", lit(as_of)), "start_date"),
        PAYMENTS: count_days(PAID_DAYS, within_period),
    }
    return ledger.with_customers(**metrics).select(*MART_COLUMNS)


def build_mart_snapshot(histories: DataFrame, snapshot_date: date) -> DataFrame:
    """Build a point-in-time mart from `Ledger.with_customers` output, excluding activity after `snapshot_date`."""
    cutoff = least("end_date", lit(snapshot_date))
    metrics = {
        DURATION: datediff(cutoff, "start_date"),
        PAYMENTS: count_days(
            PAID_DAYS, lambda paid_day: paid_day.between(col("start_date"), cutoff)
        ),
    }
    return (
        histories.filter(col("start_date") <= snapshot_date)
        .withColumns(metrics)
        .select(*MART_COLUMNS)
    )


def summarize_by_country(mart: DataFrame) -> DataFrame:
    """Aggregate the mart by country. The exact median comes from a histogram with one row per country and duration."""
    histogram = mart.groupBy("country", DURATION).agg(
        count("*").alias("subscriptions"),
        count_if(col(PAYMENTS) == 0).alias("unpaid"),
        F.sum(PAYMENTS).alias("payments"),
    )
    duration = col(DURATION)
    subscription_count = col("subscriptions")
    non_null_count = F.sum(when(duration.isNotNull(), subscription_count))
    return histogram.groupBy("country").agg(
        F.sum(subscription_count).alias("subscriptions"),
        F.sum("unpaid").alias("unpaid_subscriptions"),
        F.sum("payments").alias("successful_payments"),
        (F.sum(duration * subscription_count) / non_null_count).alias(
            "mean_duration_days"
        ),
        percentile(duration, 0.5, subscription_count).alias("median_duration_days"),
    )


def sales_performance_by_country(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return subscription counts, mean and median duration, and payment counts by country."""
    return summarize_by_country(build_sales_mart(read_ledger(spark, source), as_of))
