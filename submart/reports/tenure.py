"""Subscription tenure reports: overlaps, active spells, renewals and survival.

The data is skewed: one reseller may hold a third of all subscriptions. Every step therefore either splits a
customer's rows into ranges, or pre-aggregates them to a few rows per calendar day before partitioning by customer.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    floor,
    get,
    inline,
    least,
    lit,
    log2,
    product,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zip_with,
)

from submart.cleaning.tables import clean_subscriptions
from submart.functions.cycles import billed_plan
from submart.functions.money import monthly_units, zero_if_null, to_money
from submart.functions.months import first_day_of_month, to_month_index
from submart.operators.intervals import sessionize_intervals
from submart.operators.joins import salted_join
from submart.operators.ordering import with_preceding_extreme
from submart.periods import EXTRACT_DAY

RENEWAL_WINDOW_DAYS = 30
CUSTOMER_DAY_KEY = ("customer_id", "first")


def get_service_periods(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return subscriptions with a customer id and a valid date range, adding `first` and `last` as epoch days."""
    bounds = {
        "first": unix_date("start_date"),
        "last": unix_date(coalesce("end_date", lit(as_of))),
    }
    periods = subscriptions.dropna(subset="customer_id").withColumns(bounds)
    return periods.filter(col("first") <= col("last"))


def find_overlaps(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Match each subscription to the customer's earlier overlapping one that ends last, breaking ties by lowest id."""
    periods = get_service_periods(subscriptions, as_of).select(
        "sub_id", *CUSTOMER_DAY_KEY, "last"
    )
    rank_key = struct((-col("last")).alias("minus_last"), "sub_id")
    covering = col("best_before")
    overlap = least("last", -covering["minus_last"]) - col("first") + 1
    return (
        with_preceding_extreme(
            periods, "customer_id", ["first", "sub_id"], rank_key, highest=False
        )
        .filter(-covering["minus_last"] >= col("first"))
        .select(
            "sub_id",
            "customer_id",
            covering["sub_id"].alias("covering_sub_id"),
            overlap.alias("overlap_days"),
        )
    )


def merge_service_periods(subscriptions: DataFrame, as_of: date) -> DataFrame:
    periods_by_start_day = (
        get_service_periods(subscriptions, as_of)
        .groupBy(*CUSTOMER_DAY_KEY)
        .agg(F.max("last").alias("last"), count("*").alias("periods"))
    )
    return (
        sessionize_intervals(periods_by_start_day, ["customer_id"], max_gap=1)
        .groupBy("customer_id", col("run").cast("int").alias("spell_number"))
        .agg(
            date_from_unix_date(F.min("first")).alias("spell_start"),
            date_from_unix_date(F.max("last")).alias("spell_end"),
            F.sum("periods").alias("subscriptions"),
            F.max(when(col("gap") > 1, col("gap") - 1)).alias("gap_days"),
        )
    )


def compute_renewals(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute renewal outcomes by matching each subscription end to the customer's next start.

    Start and end events share one timeline per customer, which is scanned in reverse order.
    Only ends whose full renewal window has elapsed by `as_of` are evaluated.
    """
    periods = get_service_periods(subscriptions, as_of).withColumns(
        {"plan": billed_plan(), "units": zero_if_null(monthly_units())}
    )
    window_elapsed = datediff(lit(as_of), "end_date") >= RENEWAL_WINDOW_DAYS
    start_event = struct(
        col("first").alias("day"), lit(None).cast("string").alias("from_plan")
    )
    end_event = when(
        window_elapsed, struct(col("last").alias("day"), col("plan").alias("from_plan"))
    )
    candidate = when(
        col("from_plan").isNull(), struct("day", "sub_id", "plan", "units")
    )
    timeline = (
        periods.select(
            "customer_id",
            "sub_id",
            "plan",
            "units",
            inline(array(start_event, end_event)),
        )
        .dropna(subset="day")
        .groupBy("customer_id", "day", "from_plan")
        .agg(
            F.min(candidate).alias("starter"),
            count("*").alias("periods"),
            F.sum("units").alias("units"),
        )
    )
    descending_window = Window.partitionBy("customer_id").orderBy(desc("day"))
    next_start = F.min("starter").over(
        descending_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    successor = col("successor")
    return (
        timeline.withColumn("successor", next_start)
        .dropna(subset="from_plan")
        .withColumn(
            "successor",
            when(successor["day"] - col("day") <= RENEWAL_WINDOW_DAYS, successor),
        )
        .groupBy(
            first_day_of_month(to_month_index(date_from_unix_date("day"))).alias(
                "end_month"
            ),
            "from_plan",
            successor.isNotNull().alias("renewed"),
            successor["plan"].alias("to_plan"),
        )
        .agg(
            F.sum("periods").alias("subscriptions"),
            to_money(F.sum("units")).alias("mrr_before"),
            to_money(F.sum(col("periods") * zero_if_null(successor["units"]))).alias(
                "mrr_after"
            ),
        )
    )


def build_renewal_chains(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Link each subscription to its predecessor and the root of its renewal chain.

    Subscriptions that a customer starts on the same day share a predecessor, so each customer has at most one renewal
    link per calendar day. The links are resolved in an array, in one pass over the data regardless of chain length.
    """
    periods = get_service_periods(subscriptions, as_of)
    renewal_links = (
        periods.dropna(subset="end_date")
        .groupBy("customer_id", (col("last") + 1).alias("day"))
        .agg(F.min(struct("sub_id", "first")).alias("giver"))
        .groupBy("customer_id")
        .agg(
            sort_array(
                collect_list(struct("day", "giver.sub_id", "giver.first"))
            ).alias("handovers")
        )
    )
    chain_lookup = renewal_links.select(
        "customer_id", inline(_resolve_chain_roots(col("handovers")))
    )
    return salted_join(
        periods, chain_lookup, CUSTOMER_DAY_KEY, spread_by=["sub_id"]
    ).select(
        "sub_id",
        "previous_sub_id",
        coalesce("root.sub_id", "sub_id").alias("first_sub_id"),
        zero_if_null("renewals").alias("renewals"),
        date_from_unix_date(coalesce("root.first", "first")).alias("chain_start"),
    )


def _resolve_chain_roots(links: Column) -> Column:
    """Resolve the chain root of each renewal link in a sorted array, in O(log n) passes.

    A binary search finds each link's parent; pointer jumping then doubles the distance covered in each pass.
    """
    passes = sequence(floor(log2(size(links))).cast("int"), lit(0))

    def find_parent(link: Column, index: Column) -> Column:
        def advance_search(pos: Column, bit: Column) -> Column:
            next_pos = pos + F.pow(2, bit).cast("int")
            return when(
                get(links, next_pos)["day"] <= link["first"], next_pos
            ).otherwise(pos)

        def to_pointer(pos: Column) -> Column:
            is_parent = get(links, pos)["day"] == link["first"]
            return struct(
                when(is_parent, pos).otherwise(index).alias("to"),
                is_parent.cast("int").alias("steps"),
            )

        return aggregate(passes, lit(0), advance_search, to_pointer)

    def jump_pointers(pointers: Column, _: Column) -> Column:
        def follow_pointer(pointer: Column) -> Column:
            ancestor = get(pointers, pointer["to"])
            return struct(
                ancestor["to"].alias("to"),
                (pointer["steps"] + ancestor["steps"]).alias("steps"),
            )

        return transform(pointers, follow_pointer)

    def to_chain_record(link: Column, root_pointer: Column) -> Column:
        return struct(
            link["day"].alias("first"),
            link["sub_id"].alias("previous_sub_id"),
            get(links, root_pointer["to"]).alias("root"),
            (root_pointer["steps"] + 1).alias("renewals"),
        )

    return zip_with(
        links,
        aggregate(passes, transform(links, find_parent), jump_pointers),
        to_chain_record,
    )


def estimate_survival_curve(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate, treating subscriptions still active at `as_of` as right-censored."""
    cutoff_date = lit(as_of)
    histogram = (
        subscriptions.withColumn(
            "duration_days", datediff(least("end_date", cutoff_date), "start_date")
        )
        .filter(col("duration_days") >= 0)
        .groupBy(billed_plan().alias("plan"), "duration_days")
        .agg(
            count("*").alias("seen"),
            count_if(col("end_date") <= cutoff_date).alias("ended"),
        )
    )
    plan_window = Window.partitionBy("plan")
    conditional_survival = 1 - col("ended") / col("at_risk")
    return (
        histogram.withColumn(
            "at_risk", F.sum("seen").over(plan_window.orderBy(desc("duration_days")))
        )
        .filter(col("ended") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(plan_window.orderBy("duration_days")),
        )
        .select("plan", "duration_days", "at_risk", "ended", "survival")
    )


def subscription_overlaps(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Find possible double billing: subscriptions that start while the same customer has an earlier one active."""
    return find_overlaps(clean_subscriptions(spark, source), as_of)


def customer_active_spells(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return each customer's continuous service periods (spells) and the gaps between them in days.

    Periods are merged if they overlap or one starts the day after another ends. Open-ended periods run through `as_of`.
    """
    return merge_service_periods(clean_subscriptions(spark, source), as_of)


def renewal_outcomes(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Summarize ended subscriptions by month: whether they renewed within 30 days, on which plan and at what price."""
    return compute_renewals(clean_subscriptions(spark, source), as_of)


def renewal_chains(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Trace each subscription back through its renewals, so that tenure can be measured across id changes.

    A subscription renews the same customer's subscription that ended the day before it started. Ties are broken
    by lowest id.
    """
    return build_renewal_chains(clean_subscriptions(spark, source), as_of)


def subscription_survival(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return the share of subscriptions surviving past each duration, by plan, accounting for those still active."""
    return estimate_survival_curve(clean_subscriptions(spark, source), as_of)
