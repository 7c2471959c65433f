"""Recurring revenue movements, retention and cohort reports.

These reports process only the months in which a customer's subscriptions change, rather than every customer-month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lag,
    least,
    lit,
    median,
    struct,
    trunc,
    when,
)

from submart.cleaning.ledger import PAID_DAYS, Ledger, read_ledger
from submart.cleaning.tables import clean_customers, clean_subscriptions
from submart.functions.money import zero_if_null, to_money
from submart.functions.months import (
    explode_months,
    first_day_of_month,
    date_to_month_index,
    to_month_index,
)
from submart.operators.spans import aggregate_spans, compute_monthly_totals
from submart.periods import EXTRACT_DAY
from submart.reports.revenue import get_active_spans, compute_customer_mrr_spans

MRR_MOVEMENTS = (
    "new_mrr",
    "reactivation_mrr",
    "expansion_mrr",
    "contraction_mrr",
    "churn_mrr",
)
MONTHS_PER_YEAR = 12
ACTIVATION_WINDOW_DAYS = 30


def compute_mrr_movements(subscriptions: DataFrame, as_of: date) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("first_month")
    previous_count = lag("subscriptions").over(customer_window)
    change = col("units") - lag("units", default=0).over(customer_window)
    movement = (
        when(previous_count.isNull(), "new_mrr")
        .when(previous_count == 0, "reactivation_mrr")
        .when(col("subscriptions") == 0, "churn_mrr")
        .when(change > 0, "expansion_mrr")
        .otherwise("contraction_mrr")
    )
    changes = compute_customer_mrr_spans(
        subscriptions.dropna(subset="customer_id"), as_of
    ).select("first_month", movement.alias("movement"), change.alias("change"))
    movement_columns = {
        name: when(col("movement") == name, col("change")) for name in MRR_MOVEMENTS
    }
    spans = changes.withColumns({"last_month": col("first_month"), **movement_columns})
    monthly_totals = compute_monthly_totals(
        spans, [], ["change", *MRR_MOVEMENTS], through=date_to_month_index(as_of)
    )
    closing_units = F.sum("change").over(Window.orderBy("month"))
    return monthly_totals.select(
        first_day_of_month("month").alias("month_start"),
        to_money(closing_units - col("change")).alias("opening_mrr"),
        *(to_money(name).alias(name) for name in MRR_MOVEMENTS),
        to_money(closing_units).alias("closing_mrr"),
    )


def compute_yearly_retention(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute year-over-year retention, using a copy of each span shifted forward 12 months as the baseline."""

    def shift_span(offset_months: int, current: Column, base: Column) -> Column:
        bounds = (
            (col(name) + offset_months).alias(name)
            for name in ("first_month", "last_month")
        )
        return struct(*bounds, current.alias("current"), base.alias("base"))

    units = col("units")
    zero = lit(0).cast("bigint")
    span_pair = array(
        shift_span(0, units, zero), shift_span(MONTHS_PER_YEAR, zero, units)
    )
    spans = get_active_spans(subscriptions.dropna(subset="customer_id"), as_of)
    customers = aggregate_spans(
        spans.select("customer_id", inline(span_pair)),
        ["customer_id"],
        ["current", "base"],
    )

    retained_units = greatest("current", lit(0))
    measures = {
        "base_customers": lit(1),
        "retained_customers": (retained_units > 0).cast("int"),
        "net": retained_units,
        "gross": least(retained_units, "base"),
    }
    base_spans = customers.filter(col("base") > 0).withColumns(measures)
    return (
        compute_monthly_totals(
            base_spans, [], [*measures, "base"], through=date_to_month_index(as_of)
        )
        .filter(col("base_customers") > 0)
        .select(
            first_day_of_month("month").alias("month_start"),
            "base_customers",
            "retained_customers",
            to_money("base").alias("base_mrr"),
            (col("net") / col("base")).alias("net_retention"),
            (col("gross") / col("base")).alias("gross_retention"),
        )
    )


def build_cohort_calendar(customers: DataFrame, as_of: date) -> DataFrame:
    """Return one row per signup month (`cohort`) and `month` since signup, with the `cohort_size`."""
    return (
        customers.groupBy(to_month_index("signup_date").alias("cohort"))
        .agg(count("*").alias("cohort_size"))
        .withColumn("month", explode_months("cohort", lit(date_to_month_index(as_of))))
    )


def get_cohort_columns() -> list[Column]:
    age = col("month") - col("cohort")
    return [
        first_day_of_month("cohort").alias("cohort_month"),
        age.alias("months_since_signup"),
        col("cohort_size"),
    ]


def count_active_by_cohort(
    subscriptions: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    cohorts = customers.select(
        "customer_id", to_month_index("signup_date").alias("cohort")
    )
    spans = (
        compute_customer_mrr_spans(subscriptions, as_of)
        .filter(col("subscriptions") > 0)
        .join(cohorts, "customer_id")
        .withColumn("active", lit(1))
    )
    monthly_totals = compute_monthly_totals(
        spans, ["cohort"], ["active"], through=date_to_month_index(as_of)
    )
    active_count = zero_if_null("active")
    return (
        build_cohort_calendar(customers, as_of)
        .join(monthly_totals, ["cohort", "month"], "left")
        .select(
            *get_cohort_columns(),
            active_count.alias("active_customers"),
            (active_count / col("cohort_size")).alias("retention"),
        )
    )


def compute_activation(ledger: Ledger, as_of: date) -> DataFrame:
    """Compute paying customers and days to first payment for each signup cohort.

    A payment before signup gives a negative day count. The exact median keeps one counter per distinct day count.
    """
    first_payments = (
        ledger.histories()
        .groupBy("customer_id")
        .agg(F.min(array_min(PAID_DAYS)).alias("first_paid"))
        .filter(col("first_paid") <= as_of)
    )
    days_to_pay = datediff("first_paid", "signup_date")
    return (
        ledger.customers.filter(col("signup_date") <= as_of)
        .join(first_payments, "customer_id", "left")
        .groupBy(trunc("signup_date", "month").alias("cohort_month"))
        .agg(
            count("*").alias("cohort_size"),
            count(days_to_pay).alias("paying_customers"),
            count_if(days_to_pay <= ACTIVATION_WINDOW_DAYS).alias(
                f"paid_within_{ACTIVATION_WINDOW_DAYS}_days"
            ),
            median(days_to_pay).alias("median_days_to_pay"),
        )
    )


def mrr_movements(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Break down each month's MRR change into new, reactivation, expansion, contraction and churn.

    A customer is new in its first active month, reactivated after a gap, and churned the month after it was last
    active. The movements sum to closing minus opening MRR. Subscriptions without a customer id are excluded.
    """
    return compute_mrr_movements(clean_subscriptions(spark, source), as_of)


def revenue_retention(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return year-over-year customer retention and net and gross revenue retention for each month.

    The base is the customers with positive MRR twelve months earlier. Net retention counts all their current MRR;
    gross retention caps each customer at its base MRR.
    """
    return compute_yearly_retention(clean_subscriptions(spark, source), as_of)


def cohort_retention(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return the share of each signup cohort with an active subscription, by months since signup."""
    return count_active_by_cohort(
        clean_subscriptions(spark, source), clean_customers(spark, source), as_of
    )


def cohort_activation(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return each signup cohort's number of customers who have ever paid, and their time to first payment."""
    return compute_activation(read_ledger(spark, source), as_of)
