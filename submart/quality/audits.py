"""Row-level audits that explain where and why the reported metrics differ from billing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, when

from submart.cleaning.ledger import (
    FAILED_DAYS,
    PAID_DAYS,
    REFUND_DAYS,
    Ledger,
    count_days,
    read_ledger,
)
from submart.cleaning.links import (
    ends_before_start,
    join_customers,
    join_subscriptions,
    within_period,
)
from submart.cleaning.tables import clean_customers, clean_subscriptions
from submart.functions.cycles import count_due_dates_through
from submart.functions.money import (
    Basis,
    is_annual,
    monthly_units,
    zero_if_null,
    price_units,
    to_money,
)
from submart.functions.months import (
    first_day_of_month,
    date_to_month_index,
    to_month_index,
)
from submart.operators.spans import compute_monthly_totals
from submart.periods import EXTRACT_DAY
from submart.reports.lifetime_value import compute_cumulative_ltv
from submart.reports.revenue import get_active_spans, with_active_months
from submart.schemas import STATUSES


def audit_annual_recognition(subscriptions: DataFrame, as_of: date) -> DataFrame:
    annual_subscriptions = with_active_months(
        subscriptions.filter(is_annual() & col("amount").isNotNull()), as_of
    )
    months = greatest(col("last_month") - col("first_month") + 1, lit(0))
    recognised_units = months * monthly_units()
    return annual_subscriptions.select(
        "sub_id",
        months.alias("months"),
        to_money(monthly_units()).alias("monthly_contribution"),
        to_money(recognised_units).alias("recognised"),
        to_money(recognised_units - price_units()).alias("excess"),
        when(col("end_date").isNull(), "OPEN")
        .when(months == 12, "PASS")
        .otherwise("FAIL")
        .alias("status"),
    )


def reconcile_payments_with_schedule(ledger: Ledger, as_of: date) -> DataFrame:
    """Compare payment counts with the billing schedule. The ledger must include all three statuses."""
    actual = col("counted")
    expected = col("expected")
    count_exprs = {
        "counted": count_days(PAID_DAYS, within_period),
        "expected": count_due_dates_through(lit(as_of)),
    }
    return (
        ledger.histories()
        .withColumns(count_exprs)
        .select(
            "sub_id",
            actual,
            (count_days(PAID_DAYS) - actual).alias("success_left_out"),
            count_days(FAILED_DAYS).alias("failed"),
            count_days(REFUND_DAYS).alias("refunded"),
            expected,
            when(actual == expected, "PASS").otherwise("FAIL").alias("status"),
        )
    )


def find_ltv_decreases(ledger: Ledger, as_of: date) -> DataFrame:
    """Find months where LTV decreases. These are exactly the months with negative spend, so no date spine is needed."""
    return (
        compute_cumulative_ltv(ledger, Basis.EQUIVALENT, as_of)
        .filter((col("spend") < 0) & (col("month") > col("signup_month")))
        .select(
            "customer_id",
            first_day_of_month("month").alias("month_start"),
            to_money(col("value") - col("spend")).alias("previous_ltv"),
            to_money("value").alias("cumulative_ltv"),
        )
    )


def reconcile_spend(ledger: Ledger, as_of: date) -> DataFrame:
    month = col("month")
    signup_month = col("signup_month")
    category = (
        when(~col("has_subscription"), "no_subscription")
        .when(~col("has_customer"), "no_customer")
        .when(month.isNull() | signup_month.isNull(), "undated")
        .when(month < signup_month, "before_signup")
        .when(month > date_to_month_index(as_of), "after_as_of")
        .otherwise("in_ltv")
    )
    joined_df = join_subscriptions(ledger.attempts, ledger.subscriptions, salted=False)
    return (
        join_customers(joined_df, ledger.customers, count_in=ledger.subscriptions)
        .withColumns(
            {
                "units": zero_if_null(price_units()),
                "signup_month": to_month_index("signup_date"),
            }
        )
        .withColumn("day", explode(PAID_DAYS))
        .withColumn("month", to_month_index("day"))
        .groupBy(category.alias("bucket"), month)
        .agg(count("*").alias("payments"), to_money(F.sum("units")).alias("spend"))
        .select(
            "bucket",
            first_day_of_month(month).alias("month_start"),
            "payments",
            "spend",
        )
    )


def compute_flagged_exposure(
    subscriptions: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    issue_flag = when(ends_before_start() | ~col("has_customer"), 1).otherwise(0)
    spans = get_active_spans(
        join_customers(subscriptions, customers), as_of
    ).withColumns({"flagged": issue_flag, "flagged_units": issue_flag * col("units")})
    measures = ["subscriptions", "units", "flagged", "flagged_units"]
    return (
        compute_monthly_totals(spans, [], measures, through=date_to_month_index(as_of))
        .filter(col("subscriptions") > 0)
        .select(
            first_day_of_month("month").alias("month_start"),
            to_money("units").alias("mrr"),
            to_money("flagged_units").alias("flagged_mrr"),
            to_money(col("units") - col("flagged_units")).alias("trusted_mrr"),
            col("flagged").alias("flagged_subscriptions"),
        )
    )


def qa_mrr_contribution(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Check that each annual subscription's MRR sums to its price. A mid-month start yields 13/12 of the price."""
    return audit_annual_recognition(clean_subscriptions(spark, source), as_of)


def qa_success_count(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Reconcile each subscription's payments in the mart with its due dates, and count excluded transactions.

    A subscription passes if the mart counts exactly one payment for each due date up to its end or `as_of`.
    """
    return reconcile_payments_with_schedule(read_ledger(spark, source, STATUSES), as_of)


def qa_ltv_decreases(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Report the customers and months where negative prices reduce cumulative LTV."""
    return find_ltv_decreases(read_ledger(spark, source), as_of)


def ltv_spend_reconciliation(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Aggregate all successful payments by month and category: included in LTV, or the reason for exclusion."""
    return reconcile_spend(read_ledger(spark, source), as_of)


def mrr_flagged_exposure(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Report how much of each month's MRR comes from subscriptions flagged in the issue log."""
    return compute_flagged_exposure(
        clean_subscriptions(spark, source), clean_customers(spark, source), as_of
    )
