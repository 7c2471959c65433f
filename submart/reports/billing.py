"""Billing reports: missed billing periods, arrears, upcoming invoices and deferred revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_except,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    trunc,
    when,
)

from submart.cleaning.ledger import (
    FAILED_DAYS,
    PAID_DAYS,
    REFUND_DAYS,
    Ledger,
    read_ledger,
)
from submart.cleaning.links import within_period
from submart.cleaning.tables import clean_subscriptions
from submart.functions.cycles import billed_plan, due_date, count_due_dates_through
from submart.functions.money import (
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
    whole_months_between,
)
from submart.operators.spans import compute_monthly_totals
from submart.periods import EXTRACT_DAY
from submart.schemas import FAILED, MONTHLY, REFUNDED, SUCCESS

# Maps each aging bucket to its maximum days overdue (inclusive).
AGING_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_AGING_BUCKET = "over 90"

DEFERRAL_MOVEMENTS = ("billed", "recognised", "released_by_refunds")


def find_missed_periods(ledger: Ledger, as_of: date) -> DataFrame:
    """Find unpaid billing periods. The ledger must include successes and failures.

    Attempts are mapped to periods by their month offset from the start date, so only missed periods are exploded.
    """

    def to_period_indexes(days_col: str) -> Column:
        return transform(days_col, lambda day: whole_months_between("start_date", day))

    last_started = whole_months_between("start_date", least("end_date", lit(as_of)))
    last_completed = whole_months_between("start_date", date_add(lit(as_of), 1)) - 1
    period, failed = col("period"), col("failed")
    return (
        ledger.histories()
        .withColumn("last_period", least(last_started, last_completed))
        .filter((col("plan_type") == MONTHLY) & (col("last_period") >= 0))
        .withColumn("failed", to_period_indexes(FAILED_DAYS))
        .withColumn(
            "period",
            explode(
                array_except(
                    sequence(lit(0), "last_period"), to_period_indexes(PAID_DAYS)
                )
            ),
        )
        .select(
            "sub_id",
            add_months("start_date", period).alias("period_start"),
            date_sub(add_months("start_date", period + 1), 1).alias("period_end"),
            "amount",
            (size(failed) - size(array_remove(failed, period)))
            .cast("bigint")
            .alias("failed_attempts"),
        )
    )


def compute_arrears(ledger: Ledger, as_of: date) -> DataFrame:
    """Compute arrears, aged from the oldest unpaid invoice. Each in-period payment settles one invoice (FIFO)."""
    as_of_date = lit(as_of)
    days_overdue = col("days_overdue")
    bucket_cases = (
        when(days_overdue <= max_days, label)
        for label, max_days in AGING_BUCKETS.items()
    )
    return (
        ledger.histories()
        .filter(within_period(as_of_date))
        .withColumn(
            "paid",
            F.filter(PAID_DAYS, lambda day: day.between(col("start_date"), as_of_date)),
        )
        .withColumn("open_invoices", count_due_dates_through(as_of_date) - size("paid"))
        .filter(col("open_invoices") > 0)
        .withColumn("days_overdue", datediff(as_of_date, due_date(size("paid"))))
        .select(
            "sub_id",
            "customer_id",
            array_max("paid").alias("last_paid"),
            days_overdue,
            coalesce(*bucket_cases, lit(OLDEST_AGING_BUCKET)).alias("age_band"),
            "open_invoices",
            to_money(col("open_invoices") * zero_if_null(price_units())).alias(
                "amount_owed"
            ),
        )
    )


def get_upcoming_invoices(
    subscriptions: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Aggregate invoices due in the `months` months after `as_of`, excluding those past a subscription's end date."""
    first = count_due_dates_through(lit(as_of))
    last = count_due_dates_through(add_months(lit(as_of), months)) - 1
    return (
        subscriptions.withColumn("units", zero_if_null(price_units()))
        .withColumn("number", explode(when(first <= last, sequence(first, last))))
        .groupBy(
            trunc(due_date(col("number")), "month").alias("month_start"),
            billed_plan().alias("plan"),
        )
        .agg(count("*").alias("invoices"), to_money(F.sum("units")).alias("amount_due"))
    )


def compute_deferred_revenue(ledger: Ledger, as_of: date) -> DataFrame:
    """Compute deferred revenue, recognizing annual payments straight-line over twelve months from the payment month.

    A refund is matched to the latest payment on or before its date, and releases the balance deferred to the refund
    month and later. The ledger must include successes and refunds.
    """
    day = col("day")
    month = col("month")
    monthly_amount = col("part")
    months_earned = col("earned")
    next_payment = array_min(F.filter(PAID_DAYS, lambda paid_day: paid_day > day))
    next_refund = array_min(F.filter(REFUND_DAYS, lambda refund_day: refund_day >= day))
    matched_refund = when(
        next_payment.isNull() | (next_refund < next_payment), next_refund
    )

    def build_span(
        first_month: Column, last_month: Column, **amounts: Column
    ) -> Column:
        movement_cols = (
            amounts.get(name, lit(0)).alias(name) for name in DEFERRAL_MOVEMENTS
        )
        return struct(
            first_month.alias("first_month"),
            last_month.alias("last_month"),
            *movement_cols,
        )

    movements = array(
        build_span(month, month, billed=monthly_amount * 12),
        build_span(month, month + months_earned - 1, recognised=monthly_amount),
        build_span(
            month + months_earned,
            month + months_earned,
            released_by_refunds=monthly_amount * (12 - months_earned),
        ),
    )
    spans = (
        ledger.histories()
        .filter(is_annual())
        .withColumn("day", explode(PAID_DAYS))
        .filter(day <= as_of)
        .withColumns({"month": to_month_index(day), "part": monthly_units()})
        .withColumn("earned", least(to_month_index(matched_refund) - month, lit(12)))
        .select(inline(movements))
    )
    net_change = col("billed") - col("recognised") - col("released_by_refunds")
    return (
        compute_monthly_totals(
            spans, [], DEFERRAL_MOVEMENTS, through=date_to_month_index(as_of)
        )
        .withColumn("closing", F.sum(net_change).over(Window.orderBy(month)))
        .select(
            first_day_of_month(month).alias("month_start"),
            to_money(col("closing") - net_change).alias("opening_balance"),
            *(to_money(name).alias(name) for name in DEFERRAL_MOVEMENTS),
            to_money("closing").alias("closing_balance"),
        )
    )


def missed_billing_months(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return completed but unpaid billing periods of monthly plans. These still count towards recurring revenue.

    A period runs from one monthly anniversary of the start date to the day before the next. The last period is not
    truncated if the subscription ends early.
    """
    return find_missed_periods(read_ledger(spark, source, (SUCCESS, FAILED)), as_of)


def arrears_ageing(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return days overdue and amount owed for active subscriptions with fewer payments than due dates."""
    return compute_arrears(read_ledger(spark, source), as_of)


def billing_schedule(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Project twelve months of billings for existing subscriptions by month and plan, assuming no cancellations."""
    return get_upcoming_invoices(clean_subscriptions(spark, source), as_of)


def deferred_revenue(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return the monthly deferred revenue roll-forward for annual plans, net of refunds."""
    return compute_deferred_revenue(
        read_ledger(spark, source, (SUCCESS, REFUNDED)), as_of
    )
