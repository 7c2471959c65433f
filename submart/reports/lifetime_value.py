"""Customer lifetime value (LTV): the sum of successful payments from the signup month through the `as_of` month.

Payments outside their subscription's period are included, and refunds are not subtracted.
To limit skew from resellers, payments are pre-aggregated before any shuffle by customer, so each customer
contributes at most one row per calendar month to that shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lead,
    lit,
    row_number,
    trunc,
    when,
)

from submart.cleaning.ledger import PAID_DAYS, Ledger, count_days, read_ledger
from submart.cleaning.tables import clean_customers
from submart.functions.money import (
    MONEY_TYPE,
    Basis,
    bigint_to_money,
    zero_if_null,
    payment_units,
    price_units,
    to_money,
)
from submart.functions.months import (
    explode_months,
    first_day_of_month,
    month_end,
    date_to_month_index,
    to_month_index,
)
from submart.operators.joins import null_safe_join, union_by_name
from submart.operators.ordering import with_global_row_number
from submart.periods import EXTRACT_DAY
from submart.reports.retention import get_cohort_columns, build_cohort_calendar
from submart.runtime import materialize

LTV_KEY = ("customer_id", "month_start")


def is_signed_up(as_of: date) -> Column:
    return col("signup_date") <= month_end(date_to_month_index(as_of))


def get_ltv_payment_days(as_of: date) -> Column:
    """Return the payment dates that count towards LTV. Applies to the output of `Ledger.with_customers`."""
    start = trunc("signup_date", "month")
    end = month_end(date_to_month_index(as_of))
    return F.filter(PAID_DAYS, lambda day: day.between(start, end))


def aggregate_spend_by_month(histories: DataFrame) -> DataFrame:
    """Count `payments` and sum their units by customer and month, with one column named after each revenue basis."""
    return (
        histories.withColumns({basis.value: payment_units(basis) for basis in Basis})
        .withColumn("day", explode(PAID_DAYS))
        .groupBy("customer_id", to_month_index("day").alias("month"))
        .agg(
            count("*").alias("payments"),
            *(F.sum(basis.value).alias(basis.value) for basis in Basis),
        )
    )


def compute_cumulative_ltv(
    ledger: Ledger, basis: Basis, as_of: date, ordered: bool = False
) -> DataFrame:
    """Return `spend` and cumulative `value` for each `month` in which a customer paid.

    Each customer also gets an initial zero-spend row in the signup month. A row is valid from `month` through
    `last_month` (possibly an empty range), and together the rows cover every month since signup. Customer attributes
    are forward-filled from the initial row, which avoids the shuffle and sort of a join with the payments.
    """
    as_of_month = date_to_month_index(as_of)
    month = col("month")
    customers = ledger.customers.filter(is_signed_up(as_of)).select(
        "customer_id",
        "company_name",
        to_month_index("signup_date").alias("signup_month"),
    )
    spend = (
        aggregate_spend_by_month(ledger.histories())
        .filter(month <= as_of_month)
        .select("customer_id", "month", basis.value)
    )
    combined = union_by_name([customers, spend])
    if ordered:
        combined = combined.repartitionByRange("customer_id")
    customer_window = Window.partitionBy("customer_id").orderBy(month.asc_nulls_first())
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        combined.withColumns(
            {
                name: first(name).over(running_window)
                for name in ("company_name", "signup_month")
            }
        )
        .filter(month.isNull() | (month >= col("signup_month")))
        .select(
            *customers.columns,
            month,
            zero_if_null(basis.value).alias("spend"),
            zero_if_null(F.sum(basis.value).over(running_window)).alias("value"),
            (lead(month, default=as_of_month + 1).over(customer_window) - 1).alias(
                "last_month"
            ),
        )
        .withColumn("month", coalesce(month, "signup_month"))
    )


def compute_lifetime_value(
    ledger: Ledger, basis: Basis, as_of: date, ordered: bool = False
) -> DataFrame:
    """Return one row per customer and month since signup, sorted by customer and month if `ordered` is set.

    Months without a payment are filled in last, so the full calendar is neither shuffled nor sorted.
    """
    report_month = col("shown")
    zero = lit(0).cast(MONEY_TYPE)
    return (
        compute_cumulative_ltv(ledger, basis, as_of, ordered)
        .withColumns({name: bigint_to_money(col(name)) for name in ("spend", "value")})
        .withColumn("shown", explode_months("month", "last_month"))
        .select(
            "customer_id",
            "company_name",
            first_day_of_month(report_month).alias("month_start"),
            when(report_month == col("month"), col("spend"))
            .otherwise(zero)
            .alias("monthly_spend"),
            col("value").alias("cumulative_ltv"),
        )
    )


def customer_values(ledger: Ledger, as_of: date, *attributes: str) -> DataFrame:
    """Return `attributes`, the `payments` count and cash `value` for each signed-up customer with a subscription."""
    return (
        ledger.with_customers(units=zero_if_null(price_units()))
        .filter(is_signed_up(as_of))
        .withColumn("payments", count_days(get_ltv_payment_days(as_of)))
        .groupBy("customer_id", *attributes)
        .agg(
            F.sum("payments").alias("payments"),
            F.sum(col("payments") * col("units")).alias("value"),
        )
    )


def build_customer_calendar(customers: DataFrame, as_of: date) -> DataFrame:
    signup_month = to_month_index("signup_date")
    return customers.withColumn(
        "month", explode_months(signup_month, lit(date_to_month_index(as_of)))
    ).select(
        "customer_id",
        "company_name",
        first_day_of_month("month").alias("month_start"),
        (col("month") - signup_month).alias("months_since_signup"),
    )


def compute_spend_on_both_bases(ledger: Ledger) -> DataFrame:
    return aggregate_spend_by_month(
        ledger.with_customers().filter("has_customer")
    ).select(
        "customer_id",
        first_day_of_month("month").alias("month_start"),
        "payments",
        *(to_money(basis.value).alias(f"{basis.value}_spend") for basis in Basis),
    )


def compute_cohort_curves(ledger: Ledger, as_of: date) -> DataFrame:
    cohort_spend = (
        ledger.with_customers(units=price_units())
        .withColumn("cohort", to_month_index("signup_date"))
        .withColumn("day", explode(get_ltv_payment_days(as_of)))
        .groupBy("cohort", to_month_index("day").alias("month"))
        .agg(F.sum("units").alias("spend"))
    )
    cumulative_spend = to_money(
        F.sum(zero_if_null("spend")).over(Window.partitionBy("cohort").orderBy("month"))
    )
    return (
        build_cohort_calendar(ledger.customers, as_of)
        .join(cohort_spend, ["cohort", "month"], "left")
        .select(
            *get_cohort_columns(),
            to_money(zero_if_null("spend")).alias("spend"),
            cumulative_spend.alias("cumulative_spend"),
            (cumulative_spend.cast("double") / col("cohort_size")).alias("average_ltv"),
        )
    )


def get_top_customers_by_country(
    ledger: Ledger, as_of: date, top_n: int = 10
) -> DataFrame:
    """Return each country's `top_n` customers by LTV. The rank filter lets each task prune rows before the shuffle."""
    payers = materialize(
        customer_values(ledger, as_of, "company_name", "country").filter(
            col("value") > 0
        )
    )
    rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("value"), "customer_id")
    )
    top_customers = payers.withColumn("place", rank).filter(col("place") <= top_n)
    country_totals = payers.groupBy("country").agg(
        F.sum("value").alias("country_value")
    )
    return null_safe_join(top_customers, country_totals, ["country"], "inner").select(
        "country",
        "place",
        "customer_id",
        "company_name",
        to_money("value").alias("ltv"),
        (col("value") / col("country_value")).alias("country_share"),
    )


def compute_ltv_concentration(ledger: Ledger, as_of: date) -> DataFrame:
    payers = customer_values(ledger, as_of).filter(col("value") > 0).drop("payments")
    ranked = with_global_row_number(
        payers, [desc("value"), asc("customer_id")], running="value"
    )
    decile_index = call_function("div", (col("position") - 1) * 10, col("row_total"))
    return ranked.select(
        "customer_id",
        to_money("value").alias("ltv"),
        col("position").alias("place"),
        (col("running_total") / col("grand_total")).alias("cumulative_share"),
        (decile_index + 1).cast("int").alias("decile"),
    )


def ltv_cash(spark: SparkSession, source: str, as_of: date = EXTRACT_DAY) -> DataFrame:
    """Return monthly spend and cumulative LTV per customer, valuing each payment at its full price.

    There is a row for every month from signup through the `as_of` month, even without payments. Payments outside this
    range are dropped; `ltv_spend_reconciliation` accounts for them.
    """
    return compute_lifetime_value(read_ledger(spark, source), Basis.CASH, as_of)


def ltv_equivalent(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return monthly spend and cumulative LTV per customer, valuing annual payments at one twelfth of their price."""
    return compute_lifetime_value(read_ledger(spark, source), Basis.EQUIVALENT, as_of)


def customer_months(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return the date spine that dashboards join monthly metrics to: one row per customer and month since signup."""
    return build_customer_calendar(clean_customers(spark, source), as_of)


def monthly_spend(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate known customers' successful payments by month on both revenue bases, with no date filter."""
    return compute_spend_on_both_bases(read_ledger(spark, source))


def cohort_ltv_curves(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return average LTV by signup cohort and cohort age."""
    return compute_cohort_curves(read_ledger(spark, source), as_of)


def top_customers_by_country(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return the top ten customers by LTV in each country, with their share of the country's total."""
    return get_top_customers_by_country(read_ledger(spark, source), as_of)


def ltv_concentration(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Rank all paying customers by LTV, with the cumulative share of total LTV at each rank."""
    return compute_ltv_concentration(read_ledger(spark, source), as_of)
