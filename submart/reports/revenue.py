"""Monthly recurring revenue (MRR).

A subscription is active in every calendar month it overlaps, with the first and last counted in full. Open-ended
subscriptions are active through the month of `as_of`. Subscriptions flagged in the quality log are still included.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    datediff,
    dayofmonth,
    get,
    greatest,
    grouping_id,
    inline,
    lag,
    last_day,
    lit,
    struct,
    try_divide,
    when,
)

from submart.cleaning.links import join_customers
from submart.cleaning.tables import clean_customers, clean_subscriptions
from submart.functions.money import monthly_units, zero_if_null, to_money
from submart.functions.months import (
    explode_months,
    first_day_of_month,
    date_to_month_index,
    to_month_index,
)
from submart.operators.spans import aggregate_spans, compute_monthly_totals
from submart.periods import EXTRACT_DAY

SPAN_MEASURES = ("subscriptions", "units")


def with_active_months(subscriptions: DataFrame, as_of: date) -> DataFrame:
    return subscriptions.withColumns(
        {
            "first_month": to_month_index("start_date"),
            "last_month": to_month_index(coalesce("end_date", lit(as_of))),
        }
    )


def get_active_spans(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return subscriptions with at least one active month as spans, with a count and monthly `units` as measures."""
    return (
        with_active_months(subscriptions, as_of)
        .filter(col("first_month") <= col("last_month"))
        .withColumns({"subscriptions": lit(1), "units": zero_if_null(monthly_units())})
    )


def compute_customer_mrr_spans(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return spans of constant active subscription count and MRR for each customer id."""
    return aggregate_spans(
        get_active_spans(subscriptions, as_of), ["customer_id"], SPAN_MEASURES
    )


def build_monthly_facts(subscriptions: DataFrame, as_of: date) -> DataFrame:
    return (
        with_active_months(subscriptions, as_of)
        .withColumn("contribution", to_money(monthly_units()))
        .withColumn("month", explode_months("first_month", "last_month"))
        .select(
            "sub_id",
            first_day_of_month("month").alias("month_start"),
            (col("month") - col("first_month") + 1).alias("month_number"),
            "customer_id",
            "plan_type",
            "amount",
            "contribution",
        )
    )


def compute_mrr(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute MRR for each month with an active subscription, including future months; null if none has a price."""
    spans = get_active_spans(subscriptions, as_of).withColumn(
        "priced", col("amount").isNotNull().cast("int")
    )
    return (
        compute_monthly_totals(spans, [], [*SPAN_MEASURES, "priced"])
        .filter(col("subscriptions") > 0)
        .select(
            first_day_of_month("month").alias("month_start"),
            when(col("priced") > 0, to_money("units")).alias("mrr"),
        )
    )


def compute_mrr_by_country_and_plan(
    subscriptions: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    spans = get_active_spans(join_customers(subscriptions, customers), as_of)
    totals = compute_monthly_totals(
        spans,
        ["country", "plan_type"],
        SPAN_MEASURES,
        through=date_to_month_index(as_of),
    )
    grouping_sets = [
        ["month", "country", "plan_type"],
        ["month", "country"],
        ["month", "plan_type"],
        ["month"],
    ]
    level_names = lit(["country_plan", "country", "plan", "total"])
    return (
        totals.filter(col("subscriptions") > 0)
        .groupingSets(grouping_sets, "month", "country", "plan_type")
        .agg(
            get(level_names, grouping_id().cast("int")).alias("level"),
            F.sum("subscriptions").alias("subscriptions"),
            to_money(F.sum("units")).alias("mrr"),
        )
        .select(
            first_day_of_month("month").alias("month_start"),
            "level",
            "country",
            "plan_type",
            "subscriptions",
            "mrr",
        )
    )


def compute_mrr_trend(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly MRR, ARR, active counts and growth rates.

    A customer's MRR spans never overlap, so summing them gives an exact distinct customer count.
    """
    has_customer_id = col("customer_id").isNotNull().cast("int")
    active = compute_customer_mrr_spans(subscriptions, as_of).filter(
        col("subscriptions") > 0
    )
    totals = compute_monthly_totals(
        active.withColumn("customers", has_customer_id),
        [],
        [*SPAN_MEASURES, "customers"],
        date_to_month_index(as_of),
    )

    def growth_rate(lag_months: int) -> Column:
        previous_units = lag("units", lag_months).over(Window.orderBy("month"))
        return try_divide(col("units") - previous_units, previous_units)

    return totals.select(
        first_day_of_month("month").alias("month_start"),
        "subscriptions",
        "customers",
        to_money("units").alias("mrr"),
        to_money(col("units") * 12).alias("arr"),
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
    )


def compute_prorated_mrr(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Prorate MRR by counting active months in full, then subtracting inactive days in the first and last month."""
    start = col("start_date")
    end = coalesce("end_date", lit(as_of))
    first = col("first_month")
    last = col("last_month")
    units = col("units")
    days_before = dayofmonth(start) - 1
    days_after = datediff(last_day(end), greatest(end, date_sub(start, 1)))

    def span(
        first_month: Column, last_month: Column, active_count: int, idle_days: Column
    ) -> Column:
        return struct(
            first_month.alias("first_month"),
            last_month.alias("last_month"),
            lit(active_count).alias("subscriptions"),
            (units * active_count).alias("units"),
            idle_days.alias("idle_days"),
            (units * idle_days).alias("idle_units"),
        )

    parts = array(
        span(first, last, 1, lit(0)),
        span(first, first, 0, days_before),
        span(last, last, 0, days_after),
    )
    spans = get_active_spans(subscriptions, as_of).select(inline(parts))
    totals = compute_monthly_totals(
        spans,
        [],
        [*SPAN_MEASURES, "idle_days", "idle_units"],
        date_to_month_index(as_of),
    )
    days_in_month = dayofmonth(last_day(first_day_of_month("month")))
    return totals.filter(col("subscriptions") > 0).select(
        first_day_of_month("month").alias("month_start"),
        to_money(units).alias("mrr"),
        (col("subscriptions") * days_in_month - col("idle_days")).alias("service_days"),
        to_money(units * days_in_month - col("idle_units"), days_in_month).alias(
            "prorated_revenue"
        ),
        to_money("idle_units", days_in_month).alias("overstatement"),
    )


def subscription_months(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return the revenue fact table: one row per subscription and active month, with its MRR contribution."""
    return build_monthly_facts(clean_subscriptions(spark, source), as_of)


def mrr_monthly(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return monthly recurring revenue, counting annual plans at one twelfth of their price.

    A subscription counts in full in every month it overlaps, through its end date or, if open-ended, through the
    month of `as_of`. Months without an active subscription are omitted.
    """
    return compute_mrr(clean_subscriptions(spark, source), as_of)


def mrr_by_country_plan(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return MRR by country and plan type, with subtotals for each dimension and a monthly total.

    `level` identifies the row's grouping set, which distinguishes a subtotal from an unknown country or plan.
    """
    return compute_mrr_by_country_and_plan(
        clean_subscriptions(spark, source), clean_customers(spark, source), as_of
    )


def mrr_trend(spark: SparkSession, source: str, as_of: date = EXTRACT_DAY) -> DataFrame:
    """Return MRR for every month, with ARR, active counts, and month-over-month and year-over-year growth."""
    return compute_mrr_trend(clean_subscriptions(spark, source), as_of)


def revenue_prorated_by_day(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return revenue prorated by service days, and the overstatement from counting partial months in full."""
    return compute_prorated_mrr(clean_subscriptions(spark, source), as_of)
