"""Refresh the stored mart, lifetime value and issue history from new deliveries."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from submart.cleaning.tables import CleanTables, dedupe_transactions, read_clean
from submart.functions.money import MONEY_TYPE, Basis
from submart.incremental.arrivals import take_new_deliveries
from submart.incremental.ledger import (
    ingest_new_payments,
    read_ledger_for_subscriptions,
    load_or_seed_ledger,
    record_payments,
)
from submart.incremental.records import (
    read_current_records,
    merge_changes,
    apply_change_log,
)
from submart.incremental.transactions import has_unparseable_date
from submart.operators.compare import diff_snapshots, join_snapshots
from submart.operators.joins import salted_join, union_by_name
from submart.periods import DELIVERY_DAY, EXTRACT_DAY
from submart.quality.issues import find_issues
from submart.reports.lifetime_value import LTV_KEY, compute_lifetime_value
from submart.reports.mart import MART_COLUMNS, build_sales_mart
from submart.runtime import run_concurrently, materialize
from submart.schemas import (
    CUSTOMERS,
    ENTITIES,
    PAYMENT_KEY,
    SUBSCRIPTIONS,
    TRANSACTIONS,
)
from submart.sinks.tables import TableSet
from submart.sources.raw import raw_transactions, read_deliveries

MART = "mart"
LTV = "ltv"
ISSUE_HISTORY = "issue_history"
ISSUE_KEY = ("issue_type", *PAYMENT_KEY)


def refresh_mart(
    stored: TableSet,
    customer_changes: DataFrame,
    subscription_changes: DataFrame,
    feed: DataFrame,
    as_of: date,
) -> DataFrame:
    """Merge the deliveries, recompute only the affected mart rows, and return those that changed."""
    changed_customers, changed_subscriptions, new_payments = run_concurrently(
        stored.spark,
        lambda: merge_changes(stored, customer_changes, CUSTOMERS),
        lambda: merge_changes(stored, subscription_changes, SUBSCRIPTIONS),
        lambda: record_payments(stored, feed),
    )
    affected_dfs = [changed_subscriptions, new_payments]
    # Subscriptions are partitioned by sub_id, so a full scan is needed only when a customer has changed.
    if not changed_customers.isEmpty():
        all_subscriptions = read_current_records(stored, SUBSCRIPTIONS)
        customer_ids = changed_customers.select("customer_id")
        affected_dfs.append(
            salted_join(
                all_subscriptions,
                customer_ids,
                ["customer_id"],
                ["sub_id"],
                "left_semi",
            )
        )
    affected_ids = materialize(
        union_by_name([df.select("sub_id") for df in affected_dfs]).distinct()
    )
    old_mart = stored.read_matching(MART, affected_ids, ["sub_id"])
    ledger = read_ledger_for_subscriptions(stored, affected_ids)
    return stored.apply(
        MART, diff_snapshots(old_mart, build_sales_mart(ledger, as_of), ["sub_id"])
    )


def refresh_lifetime_value(stored: TableSet, feed: DataFrame, as_of: date) -> DataFrame:
    """Add the feed's new payments to the stored lifetime value and return the corrected rows with `ltv_before`.

    Cash-basis values are additive, so the lifetime value of the new payments alone is the delta to apply.
    """
    measures = ("monthly_spend", "cumulative_ltv")
    deltas = materialize(
        compute_lifetime_value(ingest_new_payments(stored, feed), Basis.CASH, as_of)
        .filter((col("monthly_spend") != 0) | (col("cumulative_ltv") != 0))
        .select(*LTV_KEY, struct(*measures).alias("added"))
    )
    corrected = (
        stored.read_matching(LTV, deltas, LTV_KEY)
        .join(deltas, list(LTV_KEY))
        .withColumn("ltv_before", col("cumulative_ltv"))
        .withColumns(
            {
                name: (col(name) + col("added")[name]).cast(MONEY_TYPE)
                for name in measures
            }
        )
    )
    return stored.upsert(LTV, corrected.drop("added"))


def record_issues(stored: TableSet, tables: CleanTables) -> DataFrame:
    """Update the issue history with the data quality issues found in `tables`, retaining resolved issues."""
    current_issues = find_issues(tables).select(*ISSUE_KEY, lit("new").alias("state"))
    if ISSUE_HISTORY not in stored:
        return stored.write(ISSUE_HISTORY, current_issues)
    state = (
        when(col("after").isNull(), "resolved")
        .when(col("before.state") != "resolved", "open")
        .otherwise("new")
    )
    joined = join_snapshots(stored.read(ISSUE_HISTORY), current_issues, ISSUE_KEY)
    return stored.write(ISSUE_HISTORY, joined.select(*ISSUE_KEY, state.alias("state")))


def recompute_clean_tables(spark: SparkSession, source: str) -> CleanTables:
    """Fully recompute the clean tables from the extract, both change logs and the feed, without writing anything."""
    extract = read_clean(spark, source)
    feed = read_deliveries(spark, source, TRANSACTIONS)
    return CleanTables(
        apply_change_log(
            extract.customers, read_deliveries(spark, source, CUSTOMERS), CUSTOMERS
        ),
        apply_change_log(
            extract.subscriptions,
            read_deliveries(spark, source, SUBSCRIPTIONS),
            SUBSCRIPTIONS,
        ),
        dedupe_transactions(
            union_by_name(
                [raw_transactions(spark, source), feed.filter(~has_unparseable_date())]
            )
        ),
    )


def mart_incremental_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DELIVERY_DAY,
) -> DataFrame:
    """Incrementally refresh the stored sales mart from all deliveries and return the changed rows."""
    stored = TableSet(spark, target, job="mart_incremental_refresh")
    with stored.next_release(as_of=as_of.isoformat()):
        # A different as-of date changes the duration of every open subscription, so rebuild in full.
        if stored.notes.get("as_of") != as_of.isoformat():
            stored.write(
                MART,
                build_sales_mart(load_or_seed_ledger(stored, source), as_of),
                key=["sub_id"],
                by_key=True,
            )
        deliveries = run_concurrently(
            spark,
            *(
                partial(take_new_deliveries, stored, source, entity)
                for entity in ENTITIES
            ),
        )
        changed_rows = refresh_mart(stored, *deliveries, as_of)
    return changed_rows.select("sub_id", "action", *MART_COLUMNS[1:])


def ltv_late_payment_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Correct the stored lifetime value for late-arriving payments and return the months that changed."""
    stored = TableSet(spark, target, job="ltv_late_payment_refresh")
    with stored.next_release(month=f"{as_of:%Y-%m}"):
        # A new as-of month adds a row for every customer, so rebuild in full.
        if stored.notes.get("month") != f"{as_of:%Y-%m}":
            stored.write(
                LTV,
                compute_lifetime_value(
                    load_or_seed_ledger(stored, source), Basis.CASH, as_of
                ),
                key=LTV_KEY,
                by_key=True,
            )
        corrected = refresh_lifetime_value(
            stored, take_new_deliveries(stored, source, TRANSACTIONS), as_of
        )
    before = col("ltv_before")
    after = col("cumulative_ltv")
    return corrected.filter(before != after).select(
        *LTV_KEY, before, after.alias("ltv_after")
    )


def dq_issue_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compare data quality issues after the deliveries with the last recorded load (initially the extract).

    Each issue is 'new', 'open' or 'resolved'. Transaction issues are keyed by subscription, date and status,
    so the key stays stable when deduplication keeps a different transaction id.
    """
    stored = TableSet(spark, target, job="dq_issue_changes")
    if ISSUE_HISTORY not in stored:
        record_issues(stored, read_clean(spark, source))
    history = record_issues(stored, recompute_clean_tables(spark, source))
    stored.publish()
    return history
